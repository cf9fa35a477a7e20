"""Speed fines."""

from pyspark.sql import DataFrame

from roadwatch.functions.road import is_speeding
from roadwatch.rules import SPEED_LIMIT_MPH
from roadwatch.schema import SPEED_FINE_SCHEMA


def speed_fines(reports: DataFrame, limit_mph: int = SPEED_LIMIT_MPH) -> DataFrame:
    """Return one fine per report above the limit, in any lane. Supports batch and streaming."""
    return reports.filter(is_speeding(limit_mph)).select(*SPEED_FINE_SCHEMA.names)
