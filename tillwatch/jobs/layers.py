"""Pipeline steps from landed files to served alerts. Each step writes only the requested days."""

import logging
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillwatch.days import validate_days
from tillwatch.functions.columns import zero_if_null
from tillwatch.operators.bursts import (
    DEFAULT_RULE,
    BurstRule,
    find_burst_users,
    count_clean_actions_per_second,
)
from tillwatch.operators.cleaning import deduplicate_events, drop_null_users
from tillwatch.operators.dashboard import to_serving_format
from tillwatch.operators.profiles import daily_profiles
from tillwatch.operators.rules import build_all_rule_alerts, to_alerts
from tillwatch.operators.sizing import is_large, scan_parallelism
from tillwatch.schema import BURST_RISK
from tillwatch.sources.raw_table import ParsedLines
from tillwatch.sources.serving import ServingTable
from tillwatch.sources.tables import DayPartitionedTable

log = logging.getLogger(__name__)


class RowCounts(NamedTuple):
    """Input and output row counts of a pipeline step."""

    read: int
    written: int


def _filter_days(rows: DataFrame, days: Sequence[str]) -> DataFrame:
    return rows.filter(F.col("dt").isin(validate_days(days)))


def quarantine_days(
    lines: ParsedLines, quarantine: DayPartitionedTable, days: Sequence[str]
) -> int:
    """Write rejected lines for ``days`` to the quarantine table and return the row count."""
    rejected_count = quarantine.replace(
        _filter_days(lines.rejected_lines(), days), days
    )
    log.info("loaded %s: %d lines rejected", days, rejected_count)
    return rejected_count


def clean_days(
    raw: DataFrame, clean: DayPartitionedTable, days: Sequence[str]
) -> RowCounts:
    """Deduplicate events, drop null users and overwrite ``days`` in the clean table."""
    # Count input rows after the shuffle, in the write stage. This avoids a second pass and,
    # unlike a metric at the scan, is not inflated when a lost executor's tasks are recomputed.
    observation = Observation()
    input_count = zero_if_null(F.sum("copies")).alias("rows")
    events = _filter_days(raw, days)
    order_by_day = len(days) > 1 and is_large(events)
    deduped_df = deduplicate_events(
        events, in_day_order=order_by_day, copies=F.count("*")
    )
    with scan_parallelism(events):
        written_count = clean.replace(
            deduped_df,
            days,
            lambda df: drop_null_users(df.observe(observation, input_count)),
            in_day_order=order_by_day,
        )
    counts = RowCounts(observation.get["rows"], written_count)
    log.info("cleaned %s: %d rows read, %d kept", days, *counts)
    return counts


def profile_days(
    clean: DayPartitionedTable, profiles: DayPartitionedTable, days: Sequence[str]
) -> int:
    """Write user profiles for ``days`` and return the row count."""
    profile_count = profiles.replace(
        daily_profiles(clean.read(validate_days(days))), days
    )
    log.info("profiled %s: %d users", days, profile_count)
    return profile_count


def score_days(
    clean: DayPartitionedTable,
    alerts: DayPartitionedTable,
    days: Sequence[str],
    rule: BurstRule = DEFAULT_RULE,
    check_time: datetime | None = None,
) -> int:
    """Write burst alerts for ``days`` and return the row count. ``check_time`` defaults to now."""
    events = clean.read(validate_days(days))
    burst_users = find_burst_users(count_clean_actions_per_second(events), rule)
    with scan_parallelism(events):
        alert_count = alerts.replace(
            to_alerts(burst_users, BURST_RISK, check_time), days
        )
    log.info("scored %s: %d alerts", days, alert_count)
    return alert_count


def score_days_with_all_rules(
    raw: DataFrame,
    alerts: DayPartitionedTable,
    days: Sequence[str],
    rule: BurstRule = DEFAULT_RULE,
    check_time: datetime | None = None,
) -> int:
    """Write alerts from all daily rules for ``days`` and return the row count.

    Takes raw events because cleaning can drop an IP address or payment that a rule depends on.
    """
    with scan_parallelism(raw):
        alert_count = alerts.replace(
            build_all_rule_alerts(_filter_days(raw, days), rule, check_time), days
        )
    log.info("scored %s with all rules: %d alerts", days, alert_count)
    return alert_count


def export_days(
    alerts: DataFrame, target: ServingTable, days: Sequence[str]
) -> RowCounts:
    """Append alerts for ``days`` that are not yet in the serving table. Raises on write failure."""
    serving_df = to_serving_format(_filter_days(alerts, days))
    counts = RowCounts(serving_df.count(), target.add_missing(serving_df, days))
    log.info("exported %s: %d alerts to export, %d appended", days, *counts)
    return counts


def republish_days(alerts: DataFrame, target: ServingTable, days: Sequence[str]) -> int:
    """Overwrite ``days`` in the serving table, removing withdrawn and duplicate alerts."""
    written_count = target.replace_days(
        to_serving_format(_filter_days(alerts, days)), days
    )
    log.info("republished %s: %d alerts", days, written_count)
    return written_count
