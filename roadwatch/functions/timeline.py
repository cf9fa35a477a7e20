"""Column expressions for feed time, which is measured in whole seconds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadwatch.functions.numbers import Operand, floor_div, wide

HOUR_S = 3600


def event_ts(time: Operand = "time_s") -> Column:
    """Convert feed seconds to a timestamp; second 0 is 1970-01-01 00:00:00 UTC."""
    return F.timestamp_seconds(wide(time))


def hour_no(time: Operand = "time_s") -> Column:
    """Return the zero-based index of the hour that contains `time`."""
    return floor_div(time, HOUR_S).cast("int")


def slot_start(time: Operand, width_s: int) -> Column:
    """Round `time` down to a multiple of `width_s`."""
    return floor_div(time, width_s) * width_s


def elapsed_seconds(start: Operand, end: Operand) -> Column:
    """Return the number of seconds from `start` to `end`."""
    return wide(end) - wide(start)


def window_starts(time: Operand, window_s: int, slide_s: int) -> list[Column]:
    """Return the start times of the half-open sliding windows that contain `time`, latest first."""
    return [
        slot_start(time, slide_s) - offset_s for offset_s in range(0, window_s, slide_s)
    ]
