"""The batch pipeline from landed files to the serving table, by stage and end to end."""

import uuid
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tillwatch.days import day_range, collect_distinct_days
from tillwatch.functions.columns import zero_if_null
from tillwatch.functions.times import WEEK_DAYS
from tillwatch.jobs import layers
from tillwatch.jobs.nightly import REPORT_SCHEMA, NightlyBatch
from tillwatch.jobs.rescoring import rescore
from tillwatch.operators.bursts import BurstRule
from tillwatch.operators.rules import with_rules_hit
from tillwatch.schema import USER_DAY_KEY
from tillwatch.sources.inputs import create_literal_df, read_input
from tillwatch.sources.raw_table import RawTable
from tillwatch.sources.scratch import ScratchFolder
from tillwatch.sources.serving import ParquetServingTable
from tillwatch.sources.topic import TopicReplay
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming.intake import RawIngestJob


def _create_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(ScratchFolder(spark, "warehouse"))


def _create_raw_table(lines: DataFrame, warehouse: Warehouse) -> RawTable:
    """Write archived lines to date partitions and register a uniquely named raw table over them."""
    raw_table = RawTable(warehouse.folder / "landing", f"raw_events_{uuid.uuid4().hex}")
    raw_table.land(lines)
    raw_table.declare()
    return raw_table


def _create_nightly_batch(spark: SparkSession, data_dir: str) -> NightlyBatch:
    warehouse = _create_warehouse(spark)
    raw_table = _create_raw_table(read_input(spark, data_dir, "log_lines"), warehouse)
    return NightlyBatch(
        raw_table, warehouse, ParquetServingTable(warehouse.folder / "served_alerts")
    )


def _build_clean_warehouse(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, list[str]]:
    """Load the cleaned behaviour log into a new warehouse; return it and the days processed."""
    raw_events = read_input(spark, data_dir, "behavior_log")
    warehouse = _create_warehouse(spark)
    days = collect_distinct_days(raw_events)
    layers.clean_days(raw_events, warehouse.clean, days)
    return warehouse, days


def ingest_json_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed date partitions into the raw event table and quarantine malformed lines.

    Returns one row per line that is a single JSON object, without deduplication or validation, so
    downstream stages can be rerun from the original input.
    """
    warehouse = _create_warehouse(spark)
    raw_table = _create_raw_table(read_input(spark, data_dir, "log_lines"), warehouse)
    days = raw_table.landed_days()
    raw_table.load(days)
    parsed_lines = raw_table.parse(days)
    layers.quarantine_days(parsed_lines, warehouse.quarantine, days)
    return parsed_lines.events()


def clean_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean event table: drop rows without a user and deduplicate actions per day.

    Collectors resend events, and duplicates must not be mistaken for rapid clicks. Among
    duplicates, the row that sorts first by event type, IP address and device is kept.
    """
    warehouse, _ = _build_clean_warehouse(spark, data_dir)
    return warehouse.clean.read()


def user_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's daily profile from the stored clean table.

    Returns one row per user and day, with the action count, distinct IP count, and first and last
    activity times. Analysts start here when investigating an account.
    """
    warehouse, days = _build_clean_warehouse(spark, data_dir)
    layers.profile_days(warehouse.clean, warehouse.profiles, days)
    return warehouse.profiles.read()


def burst_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a daily alert for each user with five actions within one second.

    That rate indicates automation. Duplicate actions count once, invalid timestamps are skipped,
    and all alerts use the run timestamp.
    """
    warehouse, days = _build_clean_warehouse(spark, data_dir)
    layers.score_days(warehouse.clean, warehouse.alerts, days)
    return warehouse.alerts.read()


def multi_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one alert table for the burst, network-switch and coupon rules.

    Returns one row per user, day and rule. ``rules_hit`` is the number of rules triggered for that
    user-day, so high-confidence cases can be triaged first.
    """
    raw_events = read_input(spark, data_dir, "behavior_log")
    alerts_table = _create_warehouse(spark).alerts
    layers.score_days_with_all_rules(
        raw_events, alerts_table, collect_distinct_days(raw_events)
    )
    return with_rules_hit(alerts_table.read())


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly batch over the landed date range and return one report per calendar day.

    A day without input is reported as 'missing' and does not block other days. Reports include
    the output row count of each stage.
    """
    batch = _create_nightly_batch(spark, data_dir)
    landed_days = batch.raw.landed_days()
    reports = (
        batch.run_days(day_range(landed_days[0], landed_days[-1]))
        if landed_days
        else []
    )
    batch.raw.drop()
    return create_literal_df(spark, map(asdict, reports), REPORT_SCHEMA)


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the nightly batch before its last export, resume it, and count the exported alerts.

    Returns one row per user and day with its row count in the serving table. This exercises
    failure recovery: no day may be lost and no alert exported twice.
    """
    initial_run = _create_nightly_batch(spark, data_dir)
    days = initial_run.raw.landed_days()
    initial_run.run_days(days, stop_before={day: "export" for day in days[-1:]})
    resumed_run = NightlyBatch(
        initial_run.raw, initial_run.warehouse, initial_run.serving
    )
    resumed_run.run_days(days, resume=True)
    resumed_run.raw.drop()
    export_counts = resumed_run.serving.read().groupBy(*USER_DAY_KEY).count()
    profiles = resumed_run.warehouse.profiles.read().join(
        export_counts, list(USER_DAY_KEY), "left"
    )
    return profiles.select(
        "dt", "user_id", "total_actions", zero_if_null("count").alias("exported_alerts")
    )


def topic_nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic and run the nightly batch on it, once midway and once at the end.

    Returns one row per landed day. The second run picks up new data without creating duplicates.
    """
    warehouse = _create_warehouse(spark)
    ingest_job = RawIngestJob(warehouse.folder / "landing")
    serving_table = ParquetServingTable(warehouse.folder / "served_alerts")
    batch = NightlyBatch(ingest_job.landed, warehouse, serving_table)
    with TopicReplay(
        read_input(spark, data_dir, "topic_messages"), batches=2
    ) as replay:
        for remaining_batches in (1, 0):
            replay.feed(ingest_job.start, leave=remaining_batches)
            reports = batch.run_days(ingest_job.landed.landed_days())
    reports_df = create_literal_df(spark, map(asdict, reports), REPORT_SCHEMA).drop(
        "status"
    )
    return reports_df.withColumnsRenamed(
        {"bad_lines": "bad_records", "exported_rows": "served_rows"}
    )


def rescore_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and export all days, then rescore the last week with a different burst threshold.

    The new threshold is eight actions in ten seconds. Returns one row per user-day flagged before
    or after rescoring, showing how the rule change affects the blacklist.
    """
    warehouse, days = _build_clean_warehouse(spark, data_dir)
    serving_table = ParquetServingTable(warehouse.folder / "served_alerts")
    layers.score_days(warehouse.clean, warehouse.alerts, days)
    layers.export_days(warehouse.alerts.read(), serving_table, days)
    last_week = day_range(days[0], days[-1])[-WEEK_DAYS:] if days else []
    return rescore(
        warehouse, serving_table, last_week, BurstRule(min_actions=8, max_seconds=10)
    )
