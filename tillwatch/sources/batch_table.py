"""An incrementally written Parquet table and functions for merging rows across its batches."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.sources.files import Location
from tillwatch.sources.inputs import create_empty_df

# Merges rows, retaining the ``batch_id`` column. Must be associative: merging in stages must give
# the same result as merging all rows at once.
MergeFunction = Callable[[DataFrame], DataFrame]

# Folders merged per compaction. Once a level has twice this many, its oldest folders are compacted
# into one folder at the next level.
FOLDED_AT_ONCE = 8
_MAX_COMPACTION_LEVEL = 3

_RETAINED_MANIFESTS = 3


def aggregate_by_key(key: Sequence[str], **aggregates: Column) -> MergeFunction:
    """Return a merge function that groups by key with one aggregate per column, such as a sum."""
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return lambda rows: rows.groupBy(*key).agg(
        *agg_exprs, F.max("batch_id").alias("batch_id")
    )


def keep_latest_by_key(key: Sequence[str]) -> MergeFunction:
    """Return a merge function that keeps the row with the highest ``batch_id`` for each key."""

    def keep_latest(rows: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct(*rows.drop(*key).columns), "batch_id").alias(
            "latest"
        )
        return rows.groupBy(*key).agg(latest).select(*key, "latest.*")

    return keep_latest


class BatchTable:
    """A single-writer table that appends numbered batches, or upserts them if given ``merge_fn``.

    Each batch writes only its own rows to a separate folder and is committed once a manifest lists
    that folder. Writes are idempotent. Old folders are compacted into larger ones and their names
    are eventually reused, so the table keeps one folder per 512 batches plus a few dozen more.
    Files are sorted by the integer column ``index`` to enable data skipping on reads.
    """

    def __init__(
        self,
        folder: Location,
        schema: str,
        merge_fn: MergeFunction | None = None,
        index: str | None = None,
    ):
        self.folder = folder
        self._schema = f"{schema}, batch_id bigint"
        self._columns = StructType.fromDDL(schema).names
        self._combine = merge_fn or (lambda rows: rows)
        self._index = index

    def _note_file(self, version: int) -> Location:
        return self.folder / f"_batches-{version % _RETAINED_MANIFESTS}.json"

    def note(self, before: float = float("inf")) -> dict:
        """Return the latest manifest, or the latest one ``before`` an in-progress batch.

        It contains ``batch_id``, the active ``folders``, and the ``totals`` observed on write.
        """
        manifests = (
            self._note_file(version).read_note()
            for version in range(_RETAINED_MANIFESTS)
        )
        candidates = (
            manifest
            for manifest in manifests
            if manifest and manifest["batch_id"] < before
        )
        empty_manifest = {
            "version": 0,
            "batch_id": -1,
            "folders": [],
            "made": {},
            "totals": {},
        }
        return max(
            candidates, key=lambda manifest: manifest["version"], default=empty_manifest
        )

    def write(self, rows: DataFrame, batch_id: int, **aggregates: Column) -> dict:
        """Write a batch unless already committed; return its ``rows`` count and the aggregates."""
        manifest = self.note()
        if batch_id < manifest["batch_id"]:
            raise ValueError(
                f"{self.folder.uri} already holds batches after {batch_id}"
            )
        if batch_id > manifest["batch_id"]:
            batch_df = rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            metrics = self._store(manifest, batch_df, 0, **aggregates)
            self._fold(manifest)
            manifest.update(
                version=manifest["version"] + 1, batch_id=batch_id, totals=metrics
            )
            self._note_file(manifest["version"]).write_note(manifest)
        return manifest["totals"]

    def _store(
        self, manifest: dict, rows: DataFrame, level: int, **aggregates: Column
    ) -> dict:
        """Write rows to the level's next folder and add it to the manifest if it is non-empty."""
        seq_num = manifest["made"].get(str(level), 0)
        name = f"level-{level}/{seq_num if level == _MAX_COMPACTION_LEVEL else seq_num % (4 * FOLDED_AT_ONCE)}"
        index = self._index or "batch_id"
        observation = Observation()
        range_stats = {
            "low": F.min(index),
            "high": F.max(index),
            "last_batch": F.max("batch_id"),
        }
        metric_exprs = {"rows": F.count("*"), **range_stats, **aggregates}
        rows = rows.sortWithinPartitions(self._index) if self._index else rows
        rows = rows.observe(
            observation, *(expr.alias(name) for name, expr in metric_exprs.items())
        )
        rows.select(*self._columns, "batch_id").write.parquet(
            (self.folder / name).uri, "overwrite"
        )
        metrics = observation.get
        entry = {
            "name": name,
            "level": level,
            **{key: metrics.pop(key) for key in range_stats},
        }
        if metrics["rows"]:
            manifest["folders"].append(entry)
            manifest["made"][str(level)] = seq_num + 1
        return metrics

    def _fold(self, manifest: dict) -> None:
        for level in range(_MAX_COMPACTION_LEVEL):
            folders = [
                folder for folder in manifest["folders"] if folder["level"] == level
            ]
            if len(folders) >= 2 * FOLDED_AT_ONCE:
                oldest = folders[:FOLDED_AT_ONCE]
                self._store(manifest, self._combine(self._read(oldest)), level + 1)
                manifest["folders"] = [
                    folder for folder in manifest["folders"] if folder not in oldest
                ]

    def _read(self, folders: Sequence[dict]) -> DataFrame:
        if not folders:
            return create_empty_df(self.folder.spark, self._schema)
        paths = ((self.folder / folder["name"]).uri for folder in folders)
        return self.folder.spark.read.schema(self._schema).parquet(*paths)

    def read(self) -> DataFrame:
        """Read the current table snapshot."""
        return self._combine(self.history()).select(*self._columns)

    def history(self, min_batch_id: int = 0) -> DataFrame:
        """Read stored rows with their ``batch_id`` from the given batch onward, without merging."""
        folders = [
            folder
            for folder in self.note()["folders"]
            if folder["last_batch"] >= min_batch_id
        ]
        return self._read(folders).filter(F.col("batch_id") >= min_batch_id)

    def history_in(self, ranges: Sequence[tuple[int, int]]) -> DataFrame:
        """Like :meth:`history`, but filter to rows whose index is in any given inclusive range."""
        folders = [
            folder
            for folder in self.note()["folders"]
            if any(
                low <= folder["high"] and folder["low"] <= high for low, high in ranges
            )
        ]
        predicates = (
            f"{self._index} >= {low} and {self._index} <= {high}"
            for low, high in ranges
        )
        return self._read(folders).filter(" or ".join(predicates) or "false")
