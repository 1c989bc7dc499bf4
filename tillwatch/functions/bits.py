"""Helpers for 64-bit bitsets, which can be merged with ``bit_or`` in a hash aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.columns import as_column

WORD_BITS = 64


def _shifted(value: int, num_bits: Column | str) -> Column:
    shift = as_column(num_bits).cast("int")
    return F.call_function("shiftleft", F.lit(value).cast("bigint"), shift)


def bit_mask(position: Column | str) -> Column:
    """Return a mask with only the bit at ``position`` (0 to 63) set."""
    return _shifted(1, position)


def low_bits_mask(position: Column | str) -> Column:
    """Return a mask with all bits below ``position`` set."""
    return F.bitwise_not(_shifted(-1, position))


def has_bit(bitset: Column | str, position: Column | str) -> Column:
    """Return true if the bit at ``position`` is set."""
    return as_column(bitset).bitwiseAND(bit_mask(position)) != 0
