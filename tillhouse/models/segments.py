"""Customer segmentation using k-means on standardised, log-transformed RFM features."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, stddev_pop

from tillhouse.models.history import LOG_MEASURES, build_customer_history
from tillhouse.schemas import RFM
from tillhouse.session import materialize, run_concurrently


def segment_customers(
    sales: DataFrame, as_of: date, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Return each customer's features with a zero-based ``segment`` ID.

    K-means can converge to a poor local optimum, so the best of ``num_runs`` seeded runs is used.
    """
    customers = materialize(build_customer_history(sales, as_of))
    count, means, stddevs = customers.agg(
        F.count("*"),
        array(*map(avg, LOG_MEASURES)),
        array(*map(stddev_pop, LOG_MEASURES)),
    ).first()
    if count == 0:
        return customers.select(*RFM.names, lit(0).alias("segment"))

    scaled_features = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, mean, stddev in zip(LOG_MEASURES, means, stddevs, strict=True)
    ]
    features_df = customers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = _fit_best_model(features_df, num_segments, num_runs, seeding_steps=2)
    if _count_nonempty_clusters(model) < num_segments:
        # Initialisation with few steps can miss rare points that lie very close to others.
        model = _fit_best_model(
            features_df, num_segments, num_runs, seeding_steps=2 * num_segments
        )
    return model.transform(features_df).select(
        *RFM.names, col("prediction").alias("segment")
    )


def _fit_best_model(
    features_df: DataFrame, num_segments: int, num_runs: int, seeding_steps: int
) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer points than segments.
        return KMeans(
            k=num_segments,
            initSteps=seeding_steps,
            tol=1e-3,
            maxIter=100,
            solver="row",
            seed=seed,
        ).fit(features_df)

    models = run_concurrently(
        features_df.sparkSession, *(partial(fit, seed) for seed in range(num_runs))
    )
    return min(
        models,
        key=lambda model: (
            -_count_nonempty_clusters(model),
            model.summary.trainingCost,
        ),
    )


def _count_nonempty_clusters(model: KMeansModel) -> int:
    return sum(size > 0 for size in model.summary.clusterSizes)
