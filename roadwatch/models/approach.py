"""Look up the reports a vehicle sent while approaching a position, for feature engineering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.analytics.quality import MAX_SPEED_M_PER_S
from roadwatch.functions.numbers import wide
from roadwatch.functions.road import is_plausible_speed, distance_travelled
from roadwatch.functions.timeline import elapsed_seconds
from roadwatch.operators.joins import range_join
from roadwatch.schema import CARRIAGEWAY_KEYS


def join_approach_reports(
    reports: DataFrame, arrivals: DataFrame, lookback_s: int, until: str
) -> DataFrame:
    """Join each arrival at `pos` and `time1` to the same vehicle's reports within a time range.

    The range starts `lookback_s` before the arrival and ends at the time in column `until`. Reports
    from which `pos` could not have been reached in time are excluded, since they come from other
    vehicles that share the id.
    """
    join_keys = ["vid", *CARRIAGEWAY_KEYS]
    valid_reports = reports.filter(is_plausible_speed()).select(
        *join_keys, "time_s", "spd", "lane", F.col("pos").alias("seen_at")
    )
    max_distance_m = MAX_SPEED_M_PER_S * F.greatest(
        elapsed_seconds("time_s", "time1"), F.lit(0)
    )
    joined = range_join(
        valid_reports,
        arrivals,
        join_keys,
        "time_s",
        (wide("time1") - lookback_s, until),
        lookback_s,
    )
    return joined.filter(
        distance_travelled("seen_at", "pos").between(0, max_distance_m)
    )
