"""Shared training logic for the supervised models.

Each model module provides `examples` (feature engineering), `train` and `score`. A trained model
is a standard `PipelineModel`: persist it with `save` and reload it with `PipelineModel.load`.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame

ROWS_PER_TASK = 20_000


def fit(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    stages: Sequence[Estimator | Transformer],
    untrained: str,
) -> PipelineModel:
    """Assemble `feature_cols` into a vector and fit the pipeline `stages`.

    If `examples` is empty, return a fallback model that only adds the SQL expression `untrained`.
    Examples are repartitioned and sorted by value, so a seeded estimator produces the same model
    regardless of input order.
    """
    n_examples = examples.count()
    if not n_examples:
        return PipelineModel(
            [SQLTransformer(statement=f"SELECT *, {untrained} FROM __THIS__")]
        )
    columns = [*feature_cols, label_col]
    training_data = (
        examples.select(*columns)
        .repartition(1 + n_examples // ROWS_PER_TASK, *columns)
        .sortWithinPartitions(*columns)
    )
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    return Pipeline(stages=[assembler, *stages]).fit(training_data)
