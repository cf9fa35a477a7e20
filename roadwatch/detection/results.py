"""Run the three detection rules and combine their results."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.detection.corridor import avg_speed_fines
from roadwatch.detection.speeding import speed_fines
from roadwatch.detection.stops import accidents
from roadwatch.operators.multisets import union_by_name
from roadwatch.rules import Rules
from roadwatch.schema import COMBINED_RESULT_SCHEMA

COMMON_COLUMN_MAPPING = {"time_s": "time1", "spd": "mph", "avg_spd": "mph"}


def run_detections(reports: DataFrame, rules: Rules = Rules()) -> dict[str, DataFrame]:
    """Return speed fines, accident alerts and average-speed fines, keyed by result name."""
    return {
        "speedfines": speed_fines(reports, rules.limit_mph),
        "accidents": accidents(reports, rules.stop),
        "avgspeedfines": avg_speed_fines(reports, rules.corridor),
    }


def union_results(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union the results into the combined schema, with any extra columns at the end."""
    combined = union_by_name(
        *[
            result.withColumnsRenamed(COMMON_COLUMN_MAPPING).withColumn(
                "result_name", F.lit(name)
            )
            for name, result in results.items()
        ]
    )
    extra_cols = [
        name for name in combined.columns if name not in COMBINED_RESULT_SCHEMA.names
    ]
    return combined.select(*COMBINED_RESULT_SCHEMA.names, *extra_cols)
