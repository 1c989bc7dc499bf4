"""Small general-purpose column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def row_hash(df: DataFrame, seed: int = 0) -> Column:
    """Return a 64-bit hash of all columns. Maps are cast to string as Spark cannot hash them."""
    columns = (
        quoted_col(name).cast("string") if "map<" in dtype else quoted_col(name)
        for name, dtype in df.dtypes
    )
    return F.xxhash64(F.lit(seed), *columns)


def is_non_empty(column: Column | str) -> Column:
    """Return true for a non-empty string. Null input yields null, which filters treat as false."""
    return as_column(column) != ""


def is_event_type(*event_types: str) -> Column:
    """Return true if ``event_type`` exactly matches one of ``event_types``."""
    return F.col("event_type").isin(*event_types)


def event_type_index(*event_types: str) -> Column:
    """Return the zero-based index of ``event_type`` in ``event_types``, or -1 if not found."""
    return F.array_position(F.lit(list(event_types)), F.col("event_type")) - 1


def zero_if_null(column: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(column, F.lit(0))


def sum_if(condition: Column, amount: Column | str) -> Column:
    """Sum ``amount`` over rows matching ``condition``, returning 0 if none match."""
    return zero_if_null(F.sum(F.when(condition, as_column(amount))))


def count_distinct_by_hash(column: Column | str) -> Column:
    """Count distinct values by their SHA-256 digests to avoid shuffling large values."""
    return F.count_distinct(F.unhex(F.sha2(column, 256)))


def prevent_inlining(column: Column) -> Column:
    """Prevent an expensive expression from being inlined into downstream filters.

    Catalyst's predicate pushdown moves a filter below a projection by inlining the projected
    expression, so it is evaluated twice. Generator output is not inlined.
    """
    return F.explode(F.array(column))


def parse_counter(column: Column | str) -> Column:
    """Parse a stored counter of 1 to 18 ASCII digits as a bigint, defaulting to 0 if invalid."""
    column = as_column(column)
    return F.when(
        column.rlike(r"\A[0-9]{1,18}\z"), column.try_cast("bigint")
    ).otherwise(0)
