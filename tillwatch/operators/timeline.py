"""Building blocks for per-key work along the time axis.

A window over all of a user's rows would hand a crawler's whole traffic to one task. These
operators first reduce the rows and then cut time into blocks, so what one task sees of a key is
bounded by the clock and not by the traffic. They expect the time in a column named ``second``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwatch.functions.bits import WORD_BITS, bit_mask, low_bits_mask, has_bit
from tillwatch.functions.columns import prevent_inlining, zero_if_null
from tillwatch.functions.times import HOUR, MINUTE, epoch_second, floor_to
from tillwatch.operators.sizing import repartition_by_keys

# This many characters of an IPv4 address settle its first two numbers.
_TIE_BREAK_PREFIX_LENGTH = 7


def timed(events: DataFrame) -> DataFrame:
    """Keep the rows with a valid ``event_time`` and add it as the epoch ``second``."""
    events = events.withColumn("second", prevent_inlining(epoch_second("event_time")))
    return events.filter(F.col("second").isNotNull())


def filter_timed_user_events(events: DataFrame) -> DataFrame:
    """Like :func:`timed`, for the rows that have a user."""
    return timed(events.filter(F.col("user_id").isNotNull()))


def assign_time_blocks(rows: DataFrame, lookback: int) -> DataFrame:
    """Assign rows to a time ``block``, and copy to the next block those it must look back on.

    Compute over :func:`block_window`, then keep :func:`own_rows`.
    """
    length = max(HOUR, 2 * lookback)
    home = floor_to("second", length)
    reaches_next = F.col("second") + lookback >= home + length
    blocks = F.when(reaches_next, F.array(home, home + length)).otherwise(F.array(home))
    return rows.withColumn("block", F.explode(blocks))


def repartition_by_time_block(
    rows: DataFrame, keys: Sequence[str], lookback: int
) -> DataFrame:
    """:func:`in_blocks`, dealt out for the keys' :func:`block_window` in tasks of bounded size."""
    return repartition_by_keys(assign_time_blocks(rows, lookback), *keys, "block")


def block_window(keys: Sequence[str]) -> WindowSpec:
    """The rows of one key and block in time order."""
    return Window.partitionBy(*keys, "block").orderBy("second")


def is_original_row() -> Column:
    """False for the copies that :func:`in_blocks` made."""
    return F.col("second") >= F.col("block")


def trailing_sum(column: str, window: WindowSpec, lookback: int) -> Column:
    """Sum a column over the rows 0 to ``lookback`` seconds back.

    It is the difference of two running sums, since a sliding frame is summed anew for every row.
    """
    until_now = F.sum(column).over(window.rangeBetween(Window.unboundedPreceding, 0))
    too_old = F.sum(column).over(
        window.rangeBetween(Window.unboundedPreceding, -lookback - 1)
    )
    return until_now - zero_if_null(too_old)


def with_previous_distinct_value(
    rows: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """List each key's distinct values of an integer time column, each with the ``previous`` one.

    Values travel as bits, 64 neighbours to a word, so a key that is active in every second of a
    day is 1,350 rows. ``repeats`` sums, per key, to the number of rows that repeated a value.
    """
    value, word = F.col(column), F.col("word")
    words = rows.groupBy(*keys, floor_to(value, WORD_BITS).alias("word")).agg(
        F.bit_or(bit_mask(F.pmod(value, F.lit(WORD_BITS)))).alias("bits"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
        F.count("*").alias("rows"),
    )
    in_order = Window.partitionBy(*keys).orderBy("word")
    words = words.withColumn("before_word", F.lag("highest").over(in_order))
    unpacked = words.withColumn(column, F.explode(F.sequence("lowest", "highest")))
    unpacked = unpacked.filter(has_bit("bits", value - word))
    lower_bits = F.col("bits").bitwiseAND(low_bits_mask(value - word))
    opens_word = value == F.col("lowest")
    return unpacked.select(
        *keys,
        column,
        F.when(opens_word, F.col("before_word"))
        .otherwise(word + F.length(F.bin(lower_bits)) - 1)
        .alias("previous"),
        F.when(opens_word, F.col("rows") - F.bit_count("bits"))
        .otherwise(0)
        .alias("repeats"),
    )


def count_gaps(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count, as ``gaps``, how often each ``gap`` in seconds parts a key's consecutive rows."""
    steps = with_previous_distinct_value(rows, keys, "second")
    to_previous = F.struct(
        (F.col("second") - F.col("previous")).alias("gap"),
        F.lit(1).cast("bigint").alias("gaps"),
    )
    ties = F.struct(
        F.lit(0).cast("bigint").alias("gap"), F.col("repeats").alias("gaps")
    )
    gaps = steps.select(*keys, F.inline(F.array(to_previous, ties)))
    gaps = gaps.filter(F.col("gap").isNotNull() & (F.col("gaps") > 0))
    return gaps.groupBy(*keys, "gap").agg(F.sum("gaps").alias("gaps"))


def with_previous(rows: DataFrame, keys: Sequence[str], tie_break: str) -> DataFrame:
    """Add each key's ``previous`` row as a struct, in the order of ``second`` and ``tie_break``.

    Rows find their predecessor among those of their second whose ``tie_break`` text starts alike.
    Only the first and last of those meet the rest of their minute, and only a minute's first and
    last row meet the key's other minutes.
    """
    order = ["second", tie_break]
    row = F.struct(*(name for name in rows.columns if name not in keys))
    alike = F.xxhash64("second", F.substring(tie_break, 1, _TIE_BREAK_PREFIX_LENGTH))
    rows = rows.withColumns(
        {"previous": F.lit(None), "lane": alike, "inner": F.lit(False)}
    )
    for wider_lane in (floor_to("second", MINUTE), F.lit(None), F.lit(None)):
        lane = Window.partitionBy(*keys, "inner", "lane").orderBy(*order)
        between = (
            F.lag("second").over(lane).isNotNull()
            & F.lead("second").over(lane).isNotNull()
        )
        previous = F.coalesce("previous", F.lag(row).over(lane))
        rows = rows.withColumns(
            {"previous": previous, "inner": F.col("inner") | between}
        )
        rows = rows.withColumn(
            "lane", F.when(F.col("inner"), F.col("lane")).otherwise(wider_lane)
        )
    return rows.drop("lane", "inner")


def merge_spans(
    spans: DataFrame, keys: Sequence[str], max_gap: int, totals: Sequence[str] = ()
) -> DataFrame:
    """Unite a key's spans (``start``, ``end``) that lie at most ``max_gap`` apart.

    The ``totals`` columns are summed. One task sorts a key's spans, so callers reduce them to a
    few per hour or put a time block among the keys.
    """
    in_order = Window.partitionBy(*keys).orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    continues = F.col("start") - reached <= max_gap
    spans = spans.withColumn("opens", F.when(continues, 0).otherwise(1))
    spans = spans.withColumn("span_no", F.sum("opens").over(in_order))
    merged = spans.groupBy(*keys, "span_no").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        *(F.sum(name).alias(name) for name in totals),
    )
    return merged.drop("span_no")


def as_of_join(
    rows: DataFrame, changes: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Give each row the ``value`` of its key's latest change at or before its second, or null.

    Both tables hold at most one row per key and second. They are sorted together hour by hour,
    and each hour starts from the value in force when it begins, so no pairs are formed.
    """
    changes = changes.select(*keys, "second", value)

    def in_force(*partition: str) -> Column:
        changes_first = Window.partitionBy(*partition).orderBy("second", "asks")
        so_far = changes_first.rowsBetween(Window.unboundedPreceding, 0)
        return F.last(value, ignorenulls=True).over(so_far)

    def among(asking: DataFrame, answers: DataFrame) -> DataFrame:
        return asking.withColumn("asks", F.lit(True)).unionByName(
            answers, allowMissingColumns=True
        )

    hours = rows.select(*keys, floor_to("second", HOUR).alias("second")).distinct()
    openings = among(hours, changes).withColumn(value, in_force(*keys)).drop("asks")
    merged = among(rows, openings).withColumn("hour", floor_to("second", HOUR))
    return (
        merged.withColumn(value, in_force(*keys, "hour"))
        .filter("asks")
        .drop("asks", "hour")
    )
