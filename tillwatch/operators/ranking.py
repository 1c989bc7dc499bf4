"""Global row numbering for tables that are too large to sort in a single task."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.staging import Staged

# monotonically_increasing_id stores the row index in this many low bits and the partition ID above.
_ROW_BITS = 33


def with_global_rank(df: DataFrame, *sort_cols: Column) -> DataFrame:
    """Add ``place``, a 1-based row number in sort order. Collects only one count per partition."""
    sorted_df = Staged(
        df.orderBy(*sort_cols).withColumn("place", F.monotonically_increasing_id())
    ).rows
    partition_id = F.shiftright("place", _ROW_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    return sorted_df.withColumn(
        "place", F.lit(list(offsets))[partition_id] + F.col("place") % 2**_ROW_BITS
    )
