"""Cluster vehicles with similar profiles into driving styles."""

from functools import partial

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.models.profiles import PROFILE_FEATURES
from roadwatch.session import run_concurrently
from roadwatch.sources.scratch import checkpoint


def cluster_driving_styles(
    profiles: DataFrame, n_styles: int = 5, n_init: int = 4, seed: int = 42
) -> DataFrame:
    """Add `style_no` to driving profiles using k-means on their standardised features.

    A single run can converge to a poor local optimum, so the lowest-cost model of `n_init` runs is
    used. Styles are numbered from slowest to fastest.
    """
    profiles = checkpoint(profiles)
    # Spark's k-means fails on fewer than two distinct points.
    if len(profiles.select(*PROFILE_FEATURES).distinct().take(2)) < 2:
        return profiles.withColumn("style_no", F.lit(0))
    scaling_pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(PROFILE_FEATURES), outputCol="traits"),
            StandardScaler(inputCol="traits", outputCol="features", withMean=True),
        ]
    )
    scaled = scaling_pipeline.fit(profiles).transform(profiles)
    estimators = [
        KMeans(k=n_styles, seed=seed + n, maxIter=100, tol=0.01) for n in range(n_init)
    ]
    models = run_concurrently(
        profiles.sparkSession, [partial(kmeans.fit, scaled) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    cluster_to_style = F.lit(
        [sorted(centroids).index(centroid) for centroid in centroids]
    )
    style_no = F.get(cluster_to_style, "prediction").alias("style_no")
    return best_model.transform(scaled).select(*profiles.columns, style_no)
