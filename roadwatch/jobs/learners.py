"""Training, persistence and scoring of the supervised models on a directory of tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession

from roadwatch.detection.corridor import find_corridor_crossings
from roadwatch.detection.stops import build_accident_episodes, accidents
from roadwatch.models import crashes, speed_forecast, travel_time, vehicle_class
from roadwatch.sources import files
from roadwatch.sources.scratch import checkpoint
from roadwatch.sources.tables import read_reports, read_table


@dataclass(frozen=True)
class ModelSpec:
    """A model's functions for loading labelled examples, training and scoring."""

    examples: Callable[[SparkSession, str], DataFrame]
    train: Callable[[DataFrame], PipelineModel]
    score: Callable[[PipelineModel, DataFrame], DataFrame]

    def train_and_keep(self, spark: SparkSession, tables: str, model_path: str) -> None:
        """Train on all examples and save the model to `model_path`, which must not already exist."""
        files.raise_if_exists(spark, model_path)
        self.train(checkpoint(self.examples(spark, tables))).save(model_path)

    def score_with_kept(
        self, spark: SparkSession, tables: str, model_path: str
    ) -> DataFrame:
        """Score all examples with the model saved at `model_path`."""
        return self.score(PipelineModel.load(model_path), self.examples(spark, tables))

    def backtest(
        self,
        spark: SparkSession,
        tables: str,
        model_path: str,
        train_filter: Column,
        test_filter: Column,
    ) -> DataFrame:
        """Train on the training split, save the model to `model_path`, and score the test split."""
        examples = checkpoint(self.examples(spark, tables))
        model = self.train(examples.filter(train_filter))
        model.save(model_path)
        return self.score(model, examples.filter(test_filter))


def _load_stop_examples(spark: SparkSession, tables: str) -> DataFrame:
    reports = read_reports(spark, tables)
    episodes = checkpoint(build_accident_episodes(accidents(reports)))
    stops = checkpoint(crashes.examples(reports, episodes))
    return crashes.with_labels(stops, read_table(spark, tables, "incident_log"))


def _load_crossing_examples(spark: SparkSession, tables: str) -> DataFrame:
    reports = read_reports(spark, tables)
    crossings = checkpoint(find_corridor_crossings(reports).filter("time2 > time1"))
    return travel_time.examples(reports, crossings)


def _cells(spark: SparkSession, tables: str) -> DataFrame:
    return speed_forecast.examples(read_reports(spark, tables))


def _load_vehicle_examples(spark: SparkSession, tables: str) -> DataFrame:
    profiles = vehicle_class.examples(read_reports(spark, tables))
    return vehicle_class.with_labels(
        profiles, read_table(spark, tables, "registrations")
    )


MODEL_SPECS = {
    "crashes": ModelSpec(_load_stop_examples, crashes.train, crashes.score),
    "travel_time": ModelSpec(
        _load_crossing_examples, travel_time.train, travel_time.score
    ),
    "speed_forecast": ModelSpec(_cells, speed_forecast.train, speed_forecast.score),
    "vehicle_class": ModelSpec(
        _load_vehicle_examples, vehicle_class.train, vehicle_class.score
    ),
}
