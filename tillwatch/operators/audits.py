"""Data quality audits: malformed, missing and duplicate records, and cross-store reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.addresses import is_ipv4
from tillwatch.functions.bits import WORD_BITS, bit_mask
from tillwatch.functions.columns import (
    count_distinct_by_hash,
    prevent_inlining,
    is_non_empty,
    is_event_type,
    zero_if_null,
    sum_if,
)
from tillwatch.functions.payloads import parse_event
from tillwatch.functions.times import (
    DAY,
    day_start,
    epoch_second,
    is_within_clock_tolerance,
)
from tillwatch.operators.cleaning import parse_event_payloads, drop_null_users
from tillwatch.operators.dashboard import to_serving_format
from tillwatch.operators.sizing import repartition_by_keys
from tillwatch.operators.traffic import topic_events
from tillwatch.schema import ACTION_DETAIL_COLUMNS, ACTION_KEY, ALERT_KEY, EVENT_TYPES


def _is_not_true(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)


def audit_log_quality(raw: DataFrame) -> DataFrame:
    """Count, per day, the rows removed by cleaning and the raw rows failing each quality check."""
    seconds_into_day = F.col("second") - day_start("dt")
    violations = {
        "bad_times": F.col("second").isNull(),
        "late_rows": seconds_into_day < 0,
        "early_rows": seconds_into_day >= DAY,
        "bad_types": _is_not_true(is_event_type(*EVENT_TYPES)),
        "bad_addresses": ~is_ipv4("ip_address"),
        "no_device": _is_not_true(is_non_empty("device_id")),
    }
    keys = [*ACTION_KEY, "dt"]
    checked = raw.withColumn(
        "second", prevent_inlining(epoch_second("event_time"))
    ).select(*keys, *(condition.alias(name) for name, condition in violations.items()))
    actions = (
        repartition_by_keys(checked, *keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("copies"),
            *(F.count_if(name).alias(name) for name in violations),
        )
    )
    has_user = F.col("user_id").isNotNull()
    return actions.groupBy("dt").agg(
        F.sum("copies").alias("raw_rows"),
        sum_if(~has_user, "copies").alias("null_users"),
        F.count_if(has_user).alias("clean_rows"),
        sum_if(has_user, F.col("copies") - 1).alias("repeats"),
        *(F.sum(name).alias(name) for name in violations),
    )


def find_duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Find duplicates that differ in event type, IP or device, where deduplication loses data."""

    def has_conflict(name: str) -> Column:
        # Wrap the column in a struct so that min and max do not ignore nulls.
        return F.min(F.struct(name)) != F.max(F.struct(name))

    variants = (
        drop_null_users(raw).groupBy(*ACTION_KEY, "dt", *ACTION_DETAIL_COLUMNS).count()
    )
    actions = variants.groupBy(*ACTION_KEY, "dt").agg(
        F.sum("count").alias("raw_rows"),
        F.count("*").alias("variants"),
        has_conflict("event_type").alias("type_differs"),
        has_conflict("ip_address").alias("ip_differs"),
        has_conflict("device_id").alias("device_differs"),
    )
    return actions.filter(F.col("variants") > 1).select(
        "dt", *actions.drop("dt").columns
    )


def _summarize_offset_ranges(messages: DataFrame) -> DataFrame:
    """Return each partition's message count, offset bounds and number of contiguous offset ranges.

    Offsets are packed into 64-bit bitmap words, and each word's highest bit is carried into the
    next word. A range starts at each set bit whose preceding bit is unset, which avoids a sort.
    """
    offset = F.col("msg_offset")
    word = F.shiftright(offset, 6)
    bit_index = F.pmod(offset, F.lit(WORD_BITS))
    words = F.when(bit_index == WORD_BITS - 1, F.array(word, word + 1)).otherwise(
        F.array(word)
    )
    is_own_word = F.col("word") == word
    bitmaps = (
        messages.withColumn("word", F.explode(words))
        .groupBy("msg_partition", "word")
        .agg(
            F.bit_or(F.when(is_own_word, bit_mask(bit_index)).otherwise(0)).alias(
                "bits"
            ),
            F.max((~is_own_word).cast("bigint")).alias("carry"),
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
        )
    )
    prev_bits = F.shiftleft("bits", 1).bitwiseOR(F.col("carry"))
    return bitmaps.groupBy("msg_partition").agg(
        F.sum(F.bit_count("bits")).alias("messages"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.sum(F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(prev_bits)))).alias(
            "stretches"
        ),
    )


def audit_topic_delivery(messages: DataFrame) -> DataFrame:
    """Count offset gaps and duplicate, malformed and clock-skewed messages per topic partition."""
    is_parsed = F.col("event").isNotNull()
    is_on_time = is_within_clock_tolerance(epoch_second("event.event_time"), "msg_time")
    payload_stats = (
        messages.withColumn("event", parse_event("msg_value", ["event_time"]))
        .groupBy("msg_partition")
        .agg(
            (F.count("msg_value") - count_distinct_by_hash("msg_value")).alias(
                "resent"
            ),
            F.count_if(~is_parsed).alias("unreadable"),
            F.count_if(is_parsed & ~is_on_time).alias("untimely"),
        )
    )
    offset_span = F.col("last_offset") - F.col("first_offset")
    return (
        _summarize_offset_ranges(messages)
        .join(payload_stats, "msg_partition")
        .select(
            "msg_partition",
            "messages",
            "first_offset",
            "last_offset",
            (offset_span - F.col("messages") + 1).alias("missing_offsets"),
            (F.col("stretches") - 1).alias("holes"),
            "resent",
            "unreadable",
            "untimely",
        )
    )


def reconcile_export(alerts: DataFrame, served_alerts: DataFrame) -> DataFrame:
    """Return alert keys that are missing, extra, outdated or duplicated in the serving table."""
    expected = to_serving_format(alerts).withColumnRenamed(
        "check_time", "expected_time"
    )
    actual = served_alerts.groupBy(*ALERT_KEY).agg(
        F.count("*").alias("served_rows"),
        F.when(
            (F.count("check_time") == F.count("*"))
            & (F.min("check_time") == F.max("check_time")),
            F.min("check_time"),
        ).alias("only_time"),
    )
    mismatch_type = (
        F.when(F.col("served_rows").isNull(), "missing")
        .when(F.col("expected_time").isNull(), "extra")
        .when(_is_not_true(F.col("only_time") == F.col("expected_time")), "outdated")
        .when(F.col("served_rows") > 1, "repeated")
    )
    comparison = expected.join(actual, list(ALERT_KEY), "full").select(
        *ALERT_KEY,
        mismatch_type.alias("problem"),
        zero_if_null("served_rows").alias("served_rows"),
        "expected_time",
    )
    return comparison.filter(F.col("problem").isNotNull())


def reconcile_batch_and_stream(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Count file events, topic events and actions found in only one source, per day and type."""
    file_events = parse_event_payloads(lines.select("line_text", "dt"), "line_text")
    events = file_events.withColumn("landed", F.lit(True)).unionByName(
        topic_events(messages).withColumn("landed", F.lit(False))
    )
    actions = (
        events.filter(is_non_empty("event_type"))
        .groupBy("dt", "event_type", *ACTION_KEY)
        .agg(
            F.count_if("landed").alias("in_files"),
            F.count_if(~F.col("landed")).alias("in_topic"),
        )
    )
    return actions.groupBy("dt", "event_type").agg(
        F.sum("in_files").alias("file_events"),
        F.sum("in_topic").alias("topic_events"),
        F.count_if(F.col("in_topic") == 0).alias("only_in_files"),
        F.count_if(F.col("in_files") == 0).alias("only_in_topic"),
    )
