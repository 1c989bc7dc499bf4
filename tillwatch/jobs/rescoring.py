"""Rescore stored days with updated burst rule settings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.days import validate_days
from tillwatch.jobs.layers import republish_days, score_days
from tillwatch.operators.bursts import BurstRule
from tillwatch.operators.staging import Staged
from tillwatch.schema import USER_DAY_KEY
from tillwatch.sources.serving import ServingTable
from tillwatch.sources.warehouse import Warehouse


def rescore(
    warehouse: Warehouse, serving: ServingTable, days: Sequence[str], rule: BurstRule
) -> DataFrame:
    """Rescore ``days`` from the clean table and overwrite their warehouse and serving alerts.

    Returns one row per user-day with an alert before or after applying ``rule``, with its
    ``outcome`` ('added', 'kept', 'withdrawn' or, outside ``days``, 'untouched') and its resulting
    row counts in both tables.
    """
    days = validate_days(days)
    previous_alerts = Staged(warehouse.alerts.read().select(*USER_DAY_KEY)).rows
    score_days(warehouse.clean, warehouse.alerts, days, rule)
    republish_days(warehouse.alerts.read(days), serving, days)

    tagged_df = previous_alerts.withColumn("before", F.lit(1))
    for source, df in {
        "stored": warehouse.alerts.read(),
        "served": serving.read(),
    }.items():
        tagged_df = tagged_df.unionByName(
            df.select(*USER_DAY_KEY, F.lit(1).alias(source)), True
        )
    outcome = (
        F.when(~F.col("dt").isin(days), "untouched")
        .when(F.count("before") == 0, "added")
        .when(F.count("stored") == 0, "withdrawn")
        .otherwise("kept")
    )
    user_days = tagged_df.groupBy("dt", "user_id").agg(
        outcome.alias("outcome"),
        F.count("stored").alias("alert_rows"),
        F.count("served").alias("served_rows"),
        F.count("before").alias("before"),
    )
    return user_days.filter("before + alert_rows > 0").drop("before")
