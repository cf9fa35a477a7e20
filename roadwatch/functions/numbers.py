"""Overflow-safe integer arithmetic for all 32-bit values, including negative ones."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Column, a column name, or an integer literal.
Operand = Column | str | int


def wide(value: Operand) -> Column:
    """Cast the value to a 64-bit integer so that sums and differences cannot overflow."""
    return (F.col(value) if isinstance(value, str) else F.lit(value)).cast("long")


def floor_div(value: Operand, width: int) -> Column:
    """Floor-divide the value by `width` to get its bucket index; bucket 0 starts at 0."""
    return F.floor(wide(value) / width)


def explode_buckets(low: Operand, high: Operand, width: int) -> Column:
    """Generate one row per bucket of size `width` that overlaps the range [`low`, `high`]."""
    return F.explode(F.sequence(floor_div(low, width), floor_div(high, width)))


def explode_literals(*values: Column | int | bool) -> Column:
    """Generate one row per value in a fixed list."""
    return F.explode(F.array(*[F.lit(value) for value in values]))
