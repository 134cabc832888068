"""Predict the refund probability of new orders, using only what was known at a cutoff date."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartledger.functions.money import money_sum
from cartledger.operators.frames import union_by_name
from cartledger.operators.skew import HotKeys
from cartledger.sources.scratch import materialize
from cartledger.sources.tables import write_table
from cartledger.sources.versions import new_version

# Pseudo-count of orders used to smooth each account's refund rate towards the overall rate.
_PRIOR_ORDERS = 6
# Typical delay between an order and its refund, in days.
_REFUND_DELAY_DAYS = 14
_CATEGORY_HASH_BUCKETS = 1_024
_NUMERIC_FEATURES = ("log_total", "log_items", "account_log_odds", "unsettled")

_log = logging.getLogger(__name__)


def build_order_outcomes(
    items: DataFrame, refunds: DataFrame, cutoff: date
) -> DataFrame:
    """Return one row per order: its attributes, whether it was ever ``refunded``, and a ``label``.

    The training label only reflects refunds paid before the cutoff, and is null for orders placed
    on or after it.
    """
    cutoff_date = F.lit(cutoff)
    items_and_refunds = union_by_name(items, refunds.select("order_key", "refund_date"))
    has_known_refund = F.count_if(F.col("refund_date") < cutoff_date) > 0
    orders = items_and_refunds.groupBy("order_key").agg(
        F.min("account_id").alias("account_id"),
        F.min("local_date").alias("order_date"),
        money_sum("total").alias("order_total"),
        F.count("total").alias("n_items"),
        F.max(F.struct("total", "category"))["category"].alias("main_category"),
        (F.count("refund_date") > 0).cast("double").alias("refunded"),
        F.when(
            F.min("local_date") < cutoff_date, has_known_refund.cast("double")
        ).alias("label"),
    )
    return orders.filter(F.col("n_items") > 0)


def score_orders(orders: DataFrame, cutoff: date) -> DataFrame:
    """Train on labelled orders and return the unlabelled ones with a ``refund_probability``.

    ``orders`` is the output of ``build_order_outcomes``.
    """
    has_label = F.col("label").isNotNull()
    past_orders, past_refunds = orders.agg(F.count("label"), F.sum("label")).first()
    base_rate = ((past_refunds or 0) + 1) / (past_orders + 2)
    if past_refunds in (None, 0, past_orders):
        return orders.filter(~has_label).withColumn(
            "refund_probability", F.lit(base_rate)
        )

    features = _with_features(orders, cutoff, base_rate)
    stages = [
        FeatureHasher(
            inputCols=["main_category"],
            outputCol="slots",
            numFeatures=_CATEGORY_HASH_BUCKETS,
        ),
        VectorAssembler(inputCols=[*_NUMERIC_FEATURES, "slots"], outputCol="features"),
        LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4),
    ]
    model = Pipeline(stages=stages).fit(features.filter(has_label))
    probability = vector_to_array(F.col("probability"))[1].alias("refund_probability")
    return model.transform(features.filter(~has_label)).select(
        *orders.columns, probability
    )


def evaluate_model(scored: DataFrame) -> DataFrame:
    """Return one row of AUC and calibration metrics for ``refund_probability`` vs. ``refunded``."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="refund_probability", labelCol="refunded"
    )
    has_both_classes = F.min("refunded") < F.max("refunded")
    auc = None if scored.isEmpty() else evaluator.evaluate(scored)
    return scored.agg(
        F.count("*").alias("orders"),
        F.when(has_both_classes, F.lit(auc).cast("double")).alias("area_under_roc"),
        F.avg("refund_probability").alias("mean_probability"),
        F.avg("refunded").alias("refunded_share"),
    )


def predict_order_refunds(
    items: DataFrame, refunds: DataFrame, cutoff: date, target: str
) -> DataFrame:
    """Publish scores and metrics for orders on or after ``cutoff``, and return the scores."""
    orders = materialize(build_order_outcomes(items, refunds, cutoff))
    scored = score_orders(orders, cutoff).select(
        "order_key", "order_date", "order_total", "refund_probability", "refunded"
    )
    with new_version(items.sparkSession, target) as version_dir:
        saved_scores = write_table(scored, version_dir, "scores")
        report = write_table(
            evaluate_model(saved_scores), version_dir, "quality"
        ).first()
    _log.info("refund model on the later orders: %s", report.asDict())
    return saved_scores.drop("refunded")


def _with_features(orders: DataFrame, cutoff: date, base_rate: float) -> DataFrame:
    label = F.col("label")
    with_account_totals = HotKeys.find(orders, ["account_id"]).with_totals(
        orders, past_orders=F.count(label), past_refunds=F.count_if(label == 1)
    )
    # Leave-one-out encoding: exclude each order from its account's rate to avoid target leakage.
    other_orders = F.col("past_orders") - label.isNotNull().cast("int")
    other_refunds = F.col("past_refunds") - F.coalesce(label, F.lit(0))
    smoothed_rate = (other_refunds + _PRIOR_ORDERS * base_rate) / (
        other_orders + _PRIOR_ORDERS
    )
    # Orders just before the cutoff are right-censored: their refunds may still be pending.
    # Without this feature, the model would treat them as never refunded.
    censoring_factor = F.exp(
        F.datediff("order_date", F.lit(cutoff)) / _REFUND_DELAY_DAYS
    )
    return with_account_totals.withColumns(
        {
            "log_total": F.log1p(F.greatest("order_total", F.lit(0))),
            "log_items": F.log("n_items"),
            "account_log_odds": F.log(smoothed_rate / (1 - smoothed_rate)),
            "unsettled": F.when(label.isNotNull(), censoring_factor).otherwise(0.0),
        }
    )
