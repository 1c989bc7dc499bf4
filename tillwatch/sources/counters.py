"""Key-value store for the dashboard's real-time counters."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from itertools import islice

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillwatch.functions.columns import parse_counter
from tillwatch.schema import COUNTER_PREFIX
from tillwatch.sources.files import Location
from tillwatch.sources.tables import SnapshotTable

# Opens a connection to a key-value server, e.g. ``functools.partial(redis.from_url, url)``.
ConnectionFactory = Callable[[], AbstractContextManager]

_KEYS_PER_REQUEST = 1_000


class CounterStore:
    """String values keyed by ``metric_key``, including counters updated by a single stream.

    When the stream first updates a counter, its existing value is saved as ``opening_count``. The
    counter is then set to that baseline plus the stream's running total. It is never incremented,
    so batch writes are idempotent.
    """

    def __init__(self, folder: Location):
        self._table = SnapshotTable(
            folder, "metric_key string, metric_value string, opening_count bigint"
        )

    def load(self, entries: DataFrame) -> None:
        """Reinitialize from existing entries. Required whenever a stream starts from zero."""
        self._table.publish(
            entries.withColumn("opening_count", F.lit(None).cast("bigint"))
        )

    def read(self) -> DataFrame:
        """Read all entries, including those written by other tools."""
        return self._table.read().drop("opening_count")

    def counts(self) -> DataFrame:
        """Return each counter's current numeric value and its value before the stream started."""
        stored_count = parse_counter("metric_value")
        updated_by_stream = F.col("opening_count").isNotNull()
        current_count = F.when(
            updated_by_stream, F.col("metric_value").try_cast("bigint")
        ).otherwise(stored_count)
        counters = self._table.read().filter(
            F.col("metric_key").startswith(COUNTER_PREFIX)
        )
        return counters.select(
            "metric_key",
            F.coalesce("opening_count", stored_count).alias("opening_count"),
            current_count.alias("event_count"),
        )

    def set_totals(self, totals: DataFrame) -> None:
        """Upsert counters from the stream's running ``total`` per ``metric_key``.

        Other entries are left unchanged.
        """
        has_update = F.col("total").isNotNull()
        opening_count = F.coalesce(
            "opening_count", F.when(has_update, parse_counter("metric_value"))
        )
        new_value = F.coalesce(
            (opening_count + F.col("total")).cast("string"), "metric_value"
        )
        entries = totals.join(self._table.read(), "metric_key", "full")
        self._table.publish(
            entries.withColumns(
                {"metric_value": new_value, "opening_count": opening_count}
            )
        )

    def copy_to(self, connection_factory: ConnectionFactory) -> None:
        """Write the stream's counters to a key-value server from the executors using ``mset``."""

        def write_partition(entries: Iterator[Row]) -> None:
            with connection_factory() as client:
                while chunk := dict(islice(entries, _KEYS_PER_REQUEST)):
                    client.mset(chunk)

        self._table.read().dropna().drop("opening_count").foreachPartition(
            write_partition
        )
