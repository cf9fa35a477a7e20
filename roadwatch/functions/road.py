"""Expressions for direction, distance and speed. Any `dir` other than 0 is westbound."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadwatch.functions.numbers import Operand, explode_buckets, floor_div, wide
from roadwatch.rules import (
    EASTBOUND,
    ENTRY_LANE,
    EXIT_LANE,
    MPH_PER_METRE_PER_SECOND,
    N_SEGMENTS,
    SPEED_LIMIT_MPH,
    TOP_SPEED_MPH,
    Corridor,
)
from roadwatch.schema import INT_MAX, INT_MIN


def is_eastbound() -> Column:
    return F.col("dir") == EASTBOUND


def directional_position(pos: Operand) -> Column:
    """Return the position in metres, signed so that it increases in the direction of travel."""
    return F.when(is_eastbound(), wide(pos)).otherwise(-wide(pos))


def distance_travelled(start_pos: Operand, end_pos: Operand) -> Column:
    """Return the metres covered in the direction of travel; negative for reverse movement."""
    return directional_position(wide(end_pos) - wide(start_pos))


def stretch_index(pos: Operand, length_m: int) -> Column:
    """Return the index of the `length_m`-metre road stretch that contains the position."""
    return floor_div(directional_position(pos), length_m)


def explode_upstream_stretches(pos: Operand, length_m: int) -> Column:
    """Generate one row per stretch overlapping the range 1 to `length_m` metres upstream of `pos`."""
    return explode_buckets(
        directional_position(pos) - length_m, directional_position(pos) - 1, length_m
    )


def segment_offset(seg_lo: Operand, seg_hi: Operand) -> Column:
    """Return a report's offset, in segments, from the start of the range in its direction of travel."""
    return F.when(is_eastbound(), wide("seg") - wide(seg_lo)).otherwise(
        wide(seg_hi) - wide("seg")
    )


def in_corridor(corridor: Corridor) -> Column:
    return F.col("seg").between(corridor.seg_lo, corridor.seg_hi)


def is_valid_segment() -> Column:
    """Return whether the segment number is within the valid range for a highway."""
    return F.col("seg").between(0, N_SEGMENTS - 1)


def is_speeding(limit_mph: Column | int = SPEED_LIMIT_MPH) -> Column:
    """Return whether the reported speed exceeds the limit. Driving at the limit is legal."""
    return F.col("spd") > limit_mph


def is_plausible_speed() -> Column:
    return F.col("spd").between(0, TOP_SPEED_MPH)


def in_travel_lane() -> Column:
    return F.col("lane").between(ENTRY_LANE + 1, EXIT_LANE - 1)


def is_cruising() -> Column:
    """Return whether the reporting vehicle is moving in a travel lane."""
    return in_travel_lane() & F.col("spd").between(1, TOP_SPEED_MPH)


def exact_mph(metres: Column, seconds: Column) -> Column:
    """Return the speed in mph, or null if the elapsed time is zero."""
    return F.try_divide(metres, seconds) * MPH_PER_METRE_PER_SECOND


def enforced_mph(metres: Column, seconds: Column) -> Column:
    """Return the speed used for fines, or null if the elapsed time is zero.

    It is truncated twice in the motorist's favour: to whole metres per second and then to whole
    mph. So 27.97 m/s counts as 60 mph and 28 m/s as 62. The result is clamped to the 32-bit range.
    """
    mph = F.try_divide(metres, seconds).cast("long") * MPH_PER_METRE_PER_SECOND
    return (
        F.when(mph > INT_MAX, INT_MAX)
        .when(mph < INT_MIN, INT_MIN)
        .otherwise(mph.cast("int"))
    )
