"""Serving-layer queries for alert exports, the dashboard and analyst review."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.days import collect_distinct_days
from tillwatch.jobs.layers import export_days, republish_days
from tillwatch.operators import dashboard
from tillwatch.operators.blacklist import sample_for_review
from tillwatch.sources.inputs import read_input
from tillwatch.sources.scratch import ScratchFolder
from tillwatch.sources.serving import ParquetServingTable, ServingTable


def _copy_served_alerts(spark: SparkSession, data_dir: str) -> ServingTable:
    target = ParquetServingTable(ScratchFolder(spark, "served-alerts"))
    target.load(read_input(spark, data_dir, "served_alerts"))
    return target


def export_alerts(
    spark: SparkSession, data_dir: str, target: ServingTable | None = None
) -> DataFrame:
    """Append missing alerts to ``target`` and return its contents.

    ``target`` defaults to a copy of ``served_alerts``. Existing rows are left unchanged, so the
    export is idempotent.
    """
    alerts = read_input(spark, data_dir, "alert_history")
    target = target or _copy_served_alerts(spark, data_dir)
    export_days(alerts, target, collect_distinct_days(alerts))
    return target.read()


def export_replace_days(
    spark: SparkSession, data_dir: str, target: ServingTable | None = None
) -> DataFrame:
    """Overwrite every scored day in ``target`` and return its contents.

    ``target`` defaults to a copy of ``served_alerts``. Use this after rescoring to remove
    withdrawn, stale and duplicate alerts. Other days are left unchanged.
    """
    alerts = read_input(spark, data_dir, "alert_history")
    target = target or _copy_served_alerts(spark, data_dir)
    republish_days(alerts, target, collect_distinct_days(alerts))
    return target.read()


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's summary metrics from live counters and served alerts.

    Always returns one row. Total traffic includes only logins, payments, views and coupon claims.
    """
    counters = read_input(spark, data_dir, "counter_store")
    return dashboard.summary(counters, read_input(spark, data_dir, "served_alerts"))


def latest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50 alerts by check time.

    Alerts from the same run share a timestamp, so ties are broken by day, user and risk type to
    keep the order stable between refreshes.
    """
    return dashboard.latest_alerts(read_input(spark, data_dir, "served_alerts"))


def risk_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count served alerts and users per risk type, most frequent first.

    Counts cover the full table. ``shown_alerts`` counts each type's alerts among the latest 50.
    """
    return dashboard.compute_risk_type_distribution(
        read_input(spark, data_dir, "served_alerts")
    )


def review_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a stratified sample of five alerts per day and risk type for analyst review.

    Sampling is deterministic for a given ``seed``. Weighting the review labels by ``weight``
    estimates the share of false positives among all alerts.
    """
    return sample_for_review(read_input(spark, data_dir, "alert_history"), seed=seed)
