"""Event-time helpers for streaming queries.

Spark's watermark starts at the Unix epoch and silently drops rows at or before it, while feed time
starts at 0 and may be negative. Streams therefore use a timestamp shifted forward by more than any
32-bit time. The offset never appears in results.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadwatch.functions.numbers import Operand, wide

STREAM_TS = "stream_ts"
EPOCH_OFFSET_S = 25_000 * 24 * 3600

# Event time of the end-of-feed marker, well past any possible report time.
END_MARKER_S = 2**32


def to_stream_ts(time_s: Operand) -> Column:
    return F.timestamp_seconds(wide(time_s) + EPOCH_OFFSET_S)


def to_stream_millis(time_s: int) -> int:
    """Convert feed time to the shifted milliseconds used for watermarks and state timeouts."""
    return (time_s + EPOCH_OFFSET_S) * 1000


def to_feed_seconds(timestamp_col: str) -> Column:
    """Convert a stream timestamp back to feed seconds. The inverse of `to_stream_ts`."""
    return F.unix_seconds(timestamp_col) - EPOCH_OFFSET_S


def is_end_marker() -> Column:
    return F.col(STREAM_TS) == to_stream_ts(END_MARKER_S)


def stream_window(
    window_s: int, slide_s: int, timestamp_col: str = STREAM_TS
) -> Column:
    """Return sliding windows aligned to multiples of `slide_s` in feed time."""
    durations = (
        f"{seconds} seconds"
        for seconds in (window_s, slide_s, EPOCH_OFFSET_S % slide_s)
    )
    return F.window(timestamp_col, *durations)
