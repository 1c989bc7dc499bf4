"""Skew-aware joins for tables dominated by a single account, device or product."""

from collections.abc import Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tillwatch.functions.columns import zero_if_null, row_hash
from tillwatch.operators.sizing import copartition
from tillwatch.session import get_shuffle_partitions

# Maximum estimated size of a lookup table that can be broadcast.
BROADCAST_BYTES = 64 * 2**20

# A key is hot, and gets salted, if its cost exceeds this many rows or row pairs ...
HOT_KEY_ROWS = 50_000
# ... and exceeds the total cost divided by this value, which also caps the number of hot keys.
_JOIN_SPLITS = 1_000_000

_SALT = "_salt"
_SALTS = "_salts"
_KEY_HASH = "_key_hash"


def _estimate_max_bytes(value: Column, kind: DataType) -> Column:
    """Return an upper bound on a value's size in bytes in a broadcast table."""
    if isinstance(kind, StructType):
        return reduce(
            add,
            (_estimate_max_bytes(value[f.name], f.dataType) for f in kind),
            F.lit(32),
        )
    if isinstance(kind, ArrayType):
        sizes = F.transform(
            value, lambda item: _estimate_max_bytes(item, kind.elementType)
        )
        return (
            zero_if_null(
                F.aggregate(sizes, F.lit(0).cast("long"), lambda acc, x: acc + x)
            )
            + 32
        )
    if isinstance(kind, StringType | BinaryType):
        return zero_if_null(F.octet_length(value)) + 16
    return F.lit(16)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the table's estimated size is within the broadcast limit."""
    row_bytes = _estimate_max_bytes(F.struct("*"), rows.schema)
    return rows.agg(zero_if_null(F.sum(row_bytes))).first()[0] <= BROADCAST_BYTES


def hot_keys(rows: DataFrame, keys: Sequence[str], power: int = 1) -> DataFrame | None:
    """Find hot keys and assign each a number of salts based on its join cost.

    A key's cost is its row count raised to ``power``: 1 for a lookup, 2 for a many-to-many join.
    Returns at most a million narrow rows regardless of input size, or None if no key is hot.
    """
    candidates = (
        rows.groupBy(F.xxhash64(*keys).alias(_KEY_HASH))
        .agg(F.pow(F.count("*"), power).alias("work"))
        .filter(F.col("work") > HOT_KEY_ROWS)
    )
    total_cost = candidates.agg(F.sum("work")).first()[0]
    if total_cost is None:
        return None
    split_cost = max(HOT_KEY_ROWS, total_cost / _JOIN_SPLITS)
    # More than four salts per shuffle partition would not reduce skew any further.
    num_salts = F.least(
        F.ceil(F.col("work") / split_cost),
        F.lit(4 * get_shuffle_partitions(rows.sparkSession)),
    )
    salt_counts = candidates.filter(F.col("work") > split_cost).select(
        _KEY_HASH, num_salts.cast("int").alias(_SALTS)
    )
    return rows.sparkSession.createDataFrame(salt_counts.toArrow(), salt_counts.schema)


def _join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    if where is None:
        return rows.join(other, list(keys), how)
    aliases = {key: f"_other_{key}" for key in keys}
    condition = reduce(
        and_, (F.col(key) == F.col(alias) for key, alias in aliases.items()), where
    )
    return rows.join(other.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _salt_join_inputs(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    salt_counts: DataFrame | None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys in ``rows`` and replicate the matching rows of ``other`` for each salt.

    Returns both sides and their join keys. Salts are deterministic, so task retries are safe.
    """
    if salt_counts is None:
        return rows, other, list(keys)
    num_salts = F.coalesce(_SALTS, F.lit(1))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.join(
            F.broadcast(salt_counts), F.xxhash64(*keys) == F.col(_KEY_HASH), "left"
        )
        return joined.withColumn(_SALT, salt).drop(_KEY_HASH, _SALTS)

    salted = with_salt(rows, F.pmod(row_hash(rows), num_salts).cast("int"))
    return (
        salted,
        with_salt(other, F.explode(F.sequence(F.lit(0), num_salts - 1))),
        [*keys, _SALT],
    )


def hot_key_join(
    rows: DataFrame,
    other: DataFrame,
    key: str,
    salt_counts: DataFrame | None,
    how: str = "inner",
) -> DataFrame:
    """Join with a table of any size, salting the keys found by :func:`hot_keys`."""
    rows, other, keys = _salt_join_inputs(rows, other, [key], salt_counts)
    return rows.join(other, keys, how).drop(_SALT)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Shuffle-join with a table that has few rows per key, salting the hot keys of ``rows``.

    Hot key detection re-evaluates the key columns of ``rows``, so materialize it first if it is
    expensive to compute.
    """
    rows, lookup, keys = _salt_join_inputs(rows, lookup, keys, hot_keys(rows, keys))
    rows, lookup = copartition(rows, lookup, *keys)
    # Spark's size estimate ignores replicated rows, so force a sort-merge join over a broadcast.
    return _join(rows, lookup.hint("merge"), keys, how, where).drop(_SALT)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Broadcast-join with a lookup table if it is small enough; otherwise use a salted join.

    The size check re-evaluates ``lookup``, so materialize it first if it is expensive to compute.
    """
    if fits_broadcast(lookup):
        return _join(rows, F.broadcast(lookup), keys, how, where)
    return salted_join(rows, lookup, keys, how, where)


def many_to_many_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    salt_counts: DataFrame | None,
    where: Column,
) -> DataFrame:
    """Inner-join two tables that both have many rows per key, salting the keys in ``salt_counts``.

    The cost per key is the product of its row counts on both sides, which the byte statistics used
    by adaptive query execution do not reflect. A fixed partition count prevents coalescing.
    """
    rows, other, keys = _salt_join_inputs(rows, other, keys, salt_counts)
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    rows, other = (side.repartition(num_partitions, *keys) for side in (rows, other))
    return _join(rows, other.hint("merge"), keys, "inner", where).drop(_SALT)
