"""Distribution keys for partitioning rows evenly, regardless of schema or duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import quoted_col, row_hash
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.staging import Staged

# Maximum number of identical rows that may share a distribution key.
MAX_IDENTICAL_ROWS = 256

# Duplicates are numbered in batches of this size to cap the copies exploded from one input row.
_BATCH_SIZE = 4096


def _number_duplicates(records_df: DataFrame) -> DataFrame:
    """Collapse duplicates to counts before the shuffle, then explode them into numbered copies."""
    last_index = F.col("count") - 1
    batch_start = F.explode(F.sequence(F.lit(0), last_index, F.lit(_BATCH_SIZE)))
    batches_df = records_df.groupBy("record").count().withColumn("first", batch_start)
    copy_index = F.explode(
        F.sequence("first", F.least(last_index, F.col("first") + _BATCH_SIZE - 1))
    )
    return batches_df.repartition(row_hash(batches_df)).select("record", copy_index)


def with_distribution_key(df: DataFrame, seed: int = 0) -> DataFrame:
    """Wrap each row in a ``record`` struct and add ``lot``, a seeded hash to partition by.

    The key depends only on row contents, so it is deterministic across task retries. If a
    ``doc_id`` has more than MAX_IDENTICAL_ROWS rows, its duplicates are salted to get distinct keys.
    """
    id_hash = F.xxhash64("doc_id").alias("id_hash")
    hot_keys = Staged(
        df.groupBy(id_hash)
        .count()
        .filter(F.col("count") > MAX_IDENTICAL_ROWS)
        .drop("count")
    )
    records_df = df.select(
        id_hash, F.struct(*map(quoted_col, df.columns)).alias("record")
    )
    unsalted_cols = ["record", F.lit(0).cast("long").alias("copy")]
    if hot_keys.count:
        unskewed_df = lookup_join(records_df, hot_keys.rows, ["id_hash"], "anti")
        skewed_df = lookup_join(records_df, hot_keys.rows, ["id_hash"], "semi")
        numbered_df = unskewed_df.select(*unsalted_cols).union(
            _number_duplicates(skewed_df)
        )
    else:
        hot_keys.discard()
        numbered_df = records_df.select(*unsalted_cols)
    return numbered_df.select("record", row_hash(numbered_df, seed).alias("lot"))
