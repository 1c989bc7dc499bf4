"""Size shuffles from the input size so that per-task memory stays bounded as the data grows.

By default, Spark sorts or hashes a whole file split before a shuffle, and a fixed fraction of all
rows after it. In memory, events take about 20 times their on-disk size. These helpers repartition
directly after the scan, deriving the partition count from the input file sizes. Input that fits in
one task, or that is not file-based, is left unchanged.
"""

import math
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.columns import row_hash
from tillwatch.sources.files import Location

# Target on-disk input size per task: about 700,000 events in Parquet.
TASK_BYTES = 8 * 2**20

# Beyond this many tasks, scheduling overhead outweighs the cost of spilling.
_MAX_TASKS = 100_000

# Approximate cap on the number of files sampled to estimate the input size.
_MAX_SAMPLED_FILES = 64

_GROUP_COLUMN = "_group"

_MIN_SCAN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"

# Per session: the original minimum scan partition count (0 if unset), then one per active job.
_scan_tasks: dict[SparkSession, list[int]] = {}
_scan_tasks_lock = threading.Lock()


def _estimate_input_bytes(rows: DataFrame) -> float:
    files = [] if rows.isStreaming else sorted(rows.inputFiles())
    sampled_files = files[:: len(files) // _MAX_SAMPLED_FILES + 1]
    sampled_bytes = sum(
        Location(rows.sparkSession, unquote(file)).size() for file in sampled_files
    )
    return sampled_bytes * len(files) / max(len(sampled_files), 1)


def _estimate_num_partitions(rows: DataFrame) -> int | None:
    """Estimate the partition count (at least one per core), or None if the input fits one task."""
    num_partitions = min(
        math.ceil(_estimate_input_bytes(rows) / TASK_BYTES), _MAX_TASKS
    )
    return (
        max(num_partitions, rows.sparkSession.sparkContext.defaultParallelism)
        if num_partitions > 1
        else None
    )


def _set_scan_tasks(spark: SparkSession, num_partitions: int) -> None:
    if num_partitions:
        spark.conf.set(_MIN_SCAN_PARTITIONS_CONF, num_partitions)
    else:
        spark.conf.unset(_MIN_SCAN_PARTITIONS_CONF)


@contextmanager
def scan_parallelism(rows: DataFrame) -> Iterator[None]:
    """Temporarily raise scan parallelism to match the shuffle partition count for ``rows``.

    Before a shuffle with over 200 partitions, Spark buffers a whole file split in memory. Splits
    are therefore also reduced to the per-task target, though never below one Parquet row group.
    This requires a session-level setting, so the last overlapping context to exit restores it.
    """
    spark = rows.sparkSession
    num_partitions = _estimate_num_partitions(rows)
    if not num_partitions:
        yield
        return
    with _scan_tasks_lock:
        requested_counts = _scan_tasks.setdefault(
            spark, [int(spark.conf.get(_MIN_SCAN_PARTITIONS_CONF, None) or 0)]
        )
        requested_counts.append(num_partitions)
        _set_scan_tasks(spark, max(requested_counts))
    try:
        yield
    finally:
        with _scan_tasks_lock:
            requested_counts.remove(num_partitions)
            if len(requested_counts) == 1:
                del _scan_tasks[spark]
            _set_scan_tasks(spark, max(requested_counts))


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by keys with few rows each. Aggregations and windows on them reuse the shuffle."""
    num_partitions = _estimate_num_partitions(rows)
    return rows.repartition(num_partitions, *keys) if num_partitions else rows


def is_large(rows: DataFrame) -> bool:
    """Return whether the input files of ``rows`` exceed the target size for one task."""
    return _estimate_num_partitions(rows) is not None


def repartition_by_key_range(rows: DataFrame, *keys: str) -> DataFrame:
    """Range-partition evenly by ``keys``, so each task gets few values of the first key.

    Sized like :func:`repartition_by_keys`. Sampling the range boundaries costs an extra pass over
    the key columns of ``rows``.
    """
    num_partitions = _estimate_num_partitions(rows)
    return (
        rows.repartitionByRange(num_partitions, *keys)
        if num_partitions
        else rows.repartitionByRange(*keys)
    )


def copartition(
    rows: DataFrame, other: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Co-partition both sides of a join, using the partition count estimated for ``rows``.

    Spark may override the partitioning if only one side is repartitioned.
    """
    num_partitions = _estimate_num_partitions(rows)
    if not num_partitions:
        return rows, other
    return rows.repartition(num_partitions, *keys), other.repartition(
        num_partitions, *keys
    )


def deduplicate_rows(rows: DataFrame) -> DataFrame:
    """Drop duplicate rows, keeping partition sizes bounded."""
    return repartition_by_keys(rows, *rows.columns).distinct()


def cluster_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Partition and locally sort by ``key``, even for small inputs. Assumes few rows per key."""
    num_partitions = _estimate_num_partitions(rows)
    partitioned = (
        rows.repartition(num_partitions, key)
        if num_partitions
        else rows.repartition(key)
    )
    return partitioned.sortWithinPartitions(key)


def rebalance_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Co-locate rows by key so that a subsequent aggregation shuffles only partial aggregates.

    Skewed keys are safe because adaptive query execution splits oversized partitions. It would not
    split them if the aggregation relied on the partitioning, so this rebalances on a key hash.
    """
    num_partitions = _estimate_num_partitions(rows)
    if not num_partitions:
        return rows
    return (
        rows.withColumn(_GROUP_COLUMN, F.xxhash64(*keys))
        .hint("rebalance", num_partitions, _GROUP_COLUMN)
        .drop(_GROUP_COLUMN)
    )


def repartition_by_day_range(rows: DataFrame) -> DataFrame:
    """Range-partition evenly, with few days per partition, for a write partitioned by ``dt``.

    The write sorts every partition. A rebalance is not enough because it cannot split one map
    task's output for a single day.
    """
    num_partitions = _estimate_num_partitions(rows)
    return (
        rows.repartitionByRange(num_partitions, "dt", row_hash(rows))
        if num_partitions
        else rows
    )
