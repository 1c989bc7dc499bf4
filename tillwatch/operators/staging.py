"""Intermediate tables on shared storage, which iterative jobs read and join many times."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillwatch.operators import joins
from tillwatch.sources.scratch import ScratchFolder


class Staged:
    """An intermediate table materialized to shared storage for reuse.

    Materializing truncates the lineage, protects against executor loss and gives Spark accurate
    size statistics. ``totals`` holds the values of any given aggregates, observed during the write.
    When used as a context manager, the table is deleted on exit.
    """

    def __init__(self, rows: DataFrame, **aggregates: Column):
        self._folder = ScratchFolder(rows.sparkSession, "staged")
        self._hot_keys: dict[tuple, DataFrame | None] = {}
        observation = Observation()
        metrics = {"rows": F.count("*"), **aggregates}
        observed = rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
        observed.write.parquet(self._folder.uri)
        self.totals = observation.get
        self.count = self.totals["rows"]
        self.rows = rows.sparkSession.read.schema(rows.schema).parquet(self._folder.uri)

    def __enter__(self) -> "Staged":
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard()

    @staticmethod
    def union(tables: Sequence["Staged"]) -> DataFrame:
        """Read multiple staged tables with the same schema in a single scan."""
        reader = tables[0].rows.sparkSession.read.schema(tables[0].rows.schema)
        return reader.parquet(*(table._folder.uri for table in tables))

    def discard(self) -> None:
        """Delete the table's files. Call only once nothing else needs to read them."""
        self._folder.discard()

    def succeeded_by(self, rows: DataFrame, **aggregates: Column) -> "Staged":
        """Stage ``rows``, then discard this table. ``rows`` must be its last consumer."""
        successor = Staged(rows, **aggregates)
        self.discard()
        return successor

    def hot_keys(self, *keys: str, power: int = 1) -> DataFrame | None:
        """Return memoized salt counts for this table's hot keys; see :func:`joins.hot_keys`."""
        cache_key = (*keys, power)
        if cache_key not in self._hot_keys and self.count**power > joins.HOT_KEY_ROWS:
            self._hot_keys[cache_key] = joins.hot_keys(self.rows, keys, power)
        return self._hot_keys.get(cache_key)

    def crowded_keys(self, *keys: str) -> DataFrame | None:
        """Return :meth:`hot_keys` for operations that are quadratic in the rows per key."""
        return self.hot_keys(*keys, power=2)

    def join(self, other: DataFrame, key: str, how: str = "inner") -> DataFrame:
        """Join with a table of any size, salting this table's hot keys to mitigate skew."""
        return joins.hot_key_join(self.rows, other, key, self.hot_keys(key), how)

    def match(
        self, other: DataFrame, keys: Sequence[str], condition: Column
    ) -> DataFrame:
        """Run a many-to-many inner join with a table that may be as skewed as this one."""
        return joins.many_to_many_join(
            self.rows, other, keys, self.crowded_keys(*keys), condition
        )
