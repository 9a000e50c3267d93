"""Customer segmentation by volume, order frequency and blend share."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastledger.functions.numbers import total
from roastledger.plans.sales import is_purchase
from roastledger.sources.parallel import parallel_map
from roastledger.sources.scratch import checkpoint


def buying_habits(sales: DataFrame) -> DataFrame:
    """Compute each customer's total pounds, distinct order days and blend share by weight."""
    blend_lbs = total("lbs", where=F.col("blend") == "Blend")
    return (
        sales.where(is_purchase())
        .groupBy("customer_id")
        .agg(
            F.sum("lbs").alias("lbs"),
            F.count_distinct(F.to_date("created_at")).alias("order_days"),
            (blend_lbs / F.sum("lbs")).alias("blend_share"),
        )
    )


def segment_customers(
    sales: DataFrame, num_segments: int = 5, num_runs: int = 4
) -> DataFrame:
    """Add a k-means `segment` to `buying_habits`, numbered from 1 by ascending volume.

    Volume and frequency are log-transformed, and all three features are standardised.
    K-means can converge to a poor local optimum, so the best of `num_runs` seeded runs is used.
    """
    habits = checkpoint(buying_habits(sales))
    if habits.isEmpty():
        return habits.withColumn("segment", F.lit(1))
    feature_vector = array_to_vector(
        F.array(F.log("lbs"), F.log("order_days"), "blend_share")
    )
    features = habits.withColumn("point", feature_vector)
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True)
    scaled = checkpoint(scaler.fit(features).transform(features).drop("point"))

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_segments, seed=seed, initSteps=num_segments - 1, maxIter=100, tol=0.01
        )
        return kmeans.fit(scaled)

    model = min(
        parallel_map(sales.sparkSession, fit_kmeans, range(num_runs)),
        key=_model_selection_key,
    )
    centres = [tuple(centre) for centre in model.clusterCenters()]
    segment_ids = F.lit([sorted(centres).index(centre) + 1 for centre in centres])
    return model.transform(scaled).select(
        *habits.columns, F.get(segment_ids, "prediction").alias("segment")
    )


def _model_selection_key(model: KMeansModel) -> tuple[int, float]:
    return model.summary.clusterSizes.count(0), model.summary.trainingCost
