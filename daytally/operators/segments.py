"""Customer spending segments: k-means over features of each customer's daily totals.

Features per customer come from one aggregation of the daily totals: active days, mean and
largest daily total and total spend, log-scaled and standardised. MLlib's k-means refines the
centres until no centre moves (tolerance 0), that is until assignments settle; a run that has not
settled within the iteration limit raises an error. The feature table has one row per customer and is checkpointed before the
iterations so each one reads it rather than recomputing the totals.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["active_days", "avg_daily_total", "max_daily_total", "total_spend"]


def customer_features(daily: DataFrame) -> DataFrame:
    """One row per customer with the raw features."""
    return daily.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("double").alias("active_days"),
        F.avg("daily_total").alias("avg_daily_total"),
        F.max("daily_total").alias("max_daily_total"),
        F.sum("daily_total").alias("total_spend"),
    )


def segment_customers(daily: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 1000) -> DataFrame:
    """Assign each customer to one of k spending segments; segment 0 spends least on average."""
    features = customer_features(daily)
    logged = features.select(
        "customer_id", *FEATURES, *[F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(f"__l_{c}") for c in FEATURES]
    ).checkpoint(eager=True)
    vectors = VectorAssembler(inputCols=[f"__l_{c}" for c in FEATURES], outputCol="__raw").transform(logged)
    scaled = StandardScaler(inputCol="__raw", outputCol="__features", withMean=True, withStd=True).fit(vectors).transform(vectors)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="__features", predictionCol="__cluster").fit(scaled)
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"segments have not settled after {max_iter} iterations")
    assigned = model.transform(scaled)
    # Number segments by mean spend per active day so that labels are stable and meaningful.
    centres = (
        assigned.groupBy("__cluster")
        .agg(F.avg("avg_daily_total").alias("__m"))
        .withColumn("segment", F.row_number().over(_order_by_spend()) - F.lit(1))
    )
    return assigned.join(F.broadcast(centres), "__cluster").select(
        "customer_id", F.col("segment").cast("int").alias("segment"), *FEATURES
    )


def _order_by_spend():
    from pyspark.sql import Window

    return Window.orderBy(F.col("__m").asc(), F.col("__cluster").asc())
