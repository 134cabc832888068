"""Segment shoppers with k-means on the three measures that define the personas."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartledger.functions.dates import days_spanned
from cartledger.functions.money import ratio_or_zero
from cartledger.operators.frames import union_by_name
from cartledger.operators.ranges.activity import Activity
from cartledger.sources.scratch import materialize
from cartledger.sources.versions import publish_tables

MEASURES = ("refund_pct", "late_night_pct", "shop_day_pct")
NUM_SEGMENTS = 6


def compute_shopper_measures(items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Compute ``MEASURES`` over the full history of each account that has items."""
    daily_purchases = Activity.of_accounts(items, refunds).purchases
    purchases_and_refunds = union_by_name(
        daily_purchases, refunds.select("account_id", "amount")
    )
    # Clamped below: a few credits can create an outlier that would get its own k-means cluster.
    refund_pct = ratio_or_zero(F.sum("amount") * 100, F.sum("spend"))
    span_days = days_spanned(F.min("day"), F.max("day"))
    accounts = purchases_and_refunds.groupBy("account_id").agg(
        F.least(F.greatest(refund_pct, F.lit(0.0)), F.lit(100.0)).alias("refund_pct"),
        ratio_or_zero(F.sum("late_items") * 100, F.sum("items")).alias(
            "late_night_pct"
        ),
        ratio_or_zero(F.sum("shop_days") * 100, span_days).alias("shop_day_pct"),
    )
    return accounts.filter(F.col("shop_day_pct") > 0)


def assign_segments(measures: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add the k-means ``cluster_no``. Measures are standardised so that none dominates."""
    if len(measures.select(*MEASURES).distinct().take(2)) < 2:
        return measures.withColumn("cluster_no", F.lit(0))
    stages = [
        VectorAssembler(inputCols=list(MEASURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        KMeans(
            k=num_segments, predictionCol="cluster_no", maxIter=50, tol=0.01, seed=0
        ),
    ]
    return (
        Pipeline(stages=stages)
        .fit(measures)
        .transform(measures)
        .drop("raw", "features")
    )


def cluster_shoppers(items: DataFrame, refunds: DataFrame, target: str) -> DataFrame:
    """Publish account assignments and each segment's size and means; return the assignments."""
    shoppers = assign_segments(materialize(compute_shopper_measures(items, refunds)))
    profiles = shoppers.groupBy("cluster_no").agg(
        F.count("*").alias("accounts"), *(F.avg(name).alias(name) for name in MEASURES)
    )
    tables = {"shoppers": shoppers, "segments": profiles}
    return publish_tables(items.sparkSession, target, tables)["shoppers"]
