"""On-disk event state that later micro-batches can look up by time and key.

Spark's built-in state is evicted by a watermark, which follows the fastest topic partition and so
drops messages from lagging ones. Events stored here do not expire: a message counts however late
it is read, and a batch reads only the minutes that it affects.
"""

from collections.abc import Iterable, Sequence
from heapq import nlargest
from itertools import chain, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.times import DAY, MINUTE, day_start, epoch_second, floor_to
from tillwatch.operators import joins
from tillwatch.sources.batch_table import BatchTable, MergeFunction
from tillwatch.sources.files import Location

# Size of one key hash in a broadcast table.
_HASH_BYTES = 32

# Maximum number of time ranges per scan; extra ranges are merged across the smallest gaps. Each
# range is tested on every row, and Java cannot compile a generated filter that is too long.
_MAX_RANGES = 16

# Sentinel event time for a stream with no events yet, far earlier than any valid time.
_NOT_STARTED = -(2**60)


class EventBatch(NamedTuple):
    """A micro-batch's events, their row count, and the start times of their distinct minutes."""

    batch_id: int
    rows: DataFrame
    count: int
    minutes: list[int]


def collect_distinct_minutes() -> Column:
    """Return an aggregate of the distinct ``second`` values after truncation to the minute."""
    return F.collect_set(floor_to("second", MINUTE))


def add_index_second(events: DataFrame) -> DataFrame:
    """Add a ``second`` index column that always falls within the event's ``dt``.

    Duplicates of an action get the same value. Invalid times and times outside that day fall back
    to the start of the day.
    """
    # Project both strings to columns so that each is parsed once rather than on every use.
    parsed = events.withColumns(
        {"second": epoch_second("event_time"), "midnight": day_start("dt")}
    )
    midnight = F.col("midnight")
    second = F.col("second")
    valid_second = F.when(second.between(midnight, midnight + DAY - 1), second)
    return parsed.withColumn("second", F.coalesce(valid_second, midnight)).drop(
        "midnight"
    )


def _get_covering_ranges(minutes: Iterable[int], margin: int) -> list[tuple[int, int]]:
    """Return inclusive ranges covering ``minutes``, padded by ``margin`` seconds on each side."""
    minutes = sorted(minutes)
    gaps = [(a, b) for a, b in pairwise(minutes) if b - a > MINUTE + 2 * margin]
    largest_gaps = sorted(
        nlargest(_MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [*minutes[:1], *chain.from_iterable(largest_gaps), *minutes[-1:]]
    return [
        (a - margin, b + MINUTE - 1 + margin) for a, b in zip(bounds[::2], bounds[1::2])
    ]


class EventStateStore(BatchTable):
    """A table of events with the given columns, indexed by an epoch ``second`` column."""

    def __init__(
        self, folder: Location, schema: str, merge_fn: MergeFunction | None = None
    ):
        super().__init__(folder, f"{schema}, second bigint", merge_fn, index="second")

    def clock(self, before: float = float("inf")) -> int:
        """Return the latest stored event time, optionally as of before an in-progress batch."""
        return max(
            (f["high"] for f in self.note(before)["folders"]), default=_NOT_STARTED
        )

    def add(self, events: DataFrame, batch_id: int) -> EventBatch:
        """Write a micro-batch's events and return them as an ``EventBatch``."""
        metrics = self.write(events, batch_id, minutes=collect_distinct_minutes())
        return EventBatch(
            batch_id, self.history(batch_id), metrics["rows"], metrics["minutes"]
        )

    def near(
        self, batch: EventBatch, keys: Sequence[str], margin: int = 0
    ) -> DataFrame:
        """Return stored events that match ``batch`` on ``keys`` within ``margin`` seconds.

        The result may include extra rows. ``new`` flags the rows from ``batch`` itself. Other keys
        are filtered out at the scan if the batch is small enough to broadcast its key hashes.
        """
        events = self.history_in(_get_covering_ranges(batch.minutes, margin))
        if batch.count * _HASH_BYTES <= joins.BROADCAST_BYTES:
            key_hashes = F.broadcast(
                batch.rows.select(F.xxhash64(*keys).alias("touched"))
            )
            events = events.join(
                key_hashes, F.xxhash64(*keys) == F.col("touched"), "semi"
            )
        return events.withColumn("new", F.col("batch_id") == batch.batch_id)

    def first_seen(self, batch: EventBatch, keys: Sequence[str]) -> DataFrame:
        """Return the distinct ``keys`` seen only in ``batch``. They must determine ``second``."""
        grouped = self.near(batch, keys).groupBy(*keys)
        return grouped.agg(F.bool_and("new").alias("new")).filter("new").drop("new")
