"""Customer segmentation using k-means on log-transformed recency, frequency and spend (RFM)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, lit, log1p, stddev_pop

from tillbook.session import run_in_parallel

_MEASURES = ("recency_days", "order_count", "net_sales_amount")


def segment_customers(
    rfm_df: DataFrame, num_segments: int = 5, num_runs: int = 4
) -> DataFrame:
    """Add a zero-based ``segment`` to each customer based on recency, frequency and spend.

    k-means can converge to a poor local optimum, so the best of ``num_runs`` seeded runs is used.
    ``rfm_df`` is read several times and should be materialized.
    """
    if rfm_df.isEmpty():
        return rfm_df.withColumn("segment", lit(0))
    features_df = rfm_df.withColumn(
        "features", array_to_vector(_standardize_features(rfm_df))
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=num_segments, seed=seed, tol=0.01, predictionCol="segment").fit(
            features_df
        )

    def count_nonempty_clusters(model: KMeansModel) -> int:
        return sum(size > 0 for size in model.summary.clusterSizes)

    models = run_in_parallel(rfm_df.sparkSession, fit, range(num_runs))
    models.sort(key=lambda model: model.summary.trainingCost)
    # Counting non-empty clusters scans all customers, so check the lowest-cost model first.
    best_model = next(
        (model for model in models if count_nonempty_clusters(model) == num_segments),
        None,
    )
    best_model = best_model or max(models, key=count_nonempty_clusters)
    return best_model.transform(features_df).drop("features")


def _standardize_features(rfm_df: DataFrame) -> Column:
    """Scale the log-transformed measures to zero mean and unit variance; constant ones become 0."""
    log_features = [log1p(name) for name in _MEASURES]
    moments = rfm_df.agg(
        *(array(avg(value), stddev_pop(value)) for value in log_features)
    ).first()
    return array(
        *(
            (value - mean) / stddev if stddev else lit(0.0)
            for value, (mean, stddev) in zip(log_features, moments)
        )
    )
