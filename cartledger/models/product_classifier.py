"""A product classifier trained on manual labels, for names that the rules miss or misclassify."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartledger.concurrency import run_concurrently
from cartledger.functions.categories import OTHER_CATEGORY, Classifier
from cartledger.functions.parsing import null_to_empty
from cartledger.sources.filesystem import join_path
from cartledger.sources.scratch import materialize
from cartledger.sources.tables import read_rules, write_table
from cartledger.sources.versions import current_version, new_version

# Number of hashed features. Hashing keeps the model size fixed without dropping any words.
HASH_WIDTH = 2**15

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LearnedClassifier:
    """A classifier backed by a saved model, which can replace the rules during a load."""

    model: PipelineModel

    @classmethod
    def load(cls, spark: SparkSession, target: str) -> LearnedClassifier:
        """Load the latest model published at ``target``."""
        return cls(load_model(spark, target))

    @property
    def categories(self) -> list[str]:
        """All categories that the classifier can assign."""
        return sorted({OTHER_CATEGORY, *self.model.stages[-1].getLabels()})

    def categorize(self, products: DataFrame) -> DataFrame:
        """Add the ``category`` predicted from ``product_name``, or ``Other`` if null or empty."""
        prediction = F.when(F.col("product_name") != "", F.col("predicted"))
        category = prediction.otherwise(OTHER_CATEGORY).alias("category")
        return predict(self.model, products).select(*products.columns, category)


def resolve_classifier(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> Classifier:
    """Load the model published at ``model_path`` if given, otherwise the rules in ``folder``."""
    return (
        LearnedClassifier.load(spark, model_path)
        if model_path
        else read_rules(spark, folder)
    )


def train(examples: DataFrame, num_features: int = HASH_WIDTH) -> PipelineModel:
    """Fit a logistic regression of ``category`` on the words of ``product_name``.

    The model is regularised because most words are uninformative brands or adjectives, and some
    labels are wrong. With no training examples, everything is classified as ``Other``.
    """
    if examples.isEmpty():
        examples = examples.sparkSession.range(1).select(
            F.lit("").alias("product_name"), F.lit(OTHER_CATEGORY).alias("category")
        )
    weighted_examples = materialize(
        _with_words(examples).groupBy("words", "category").count()
    )
    indexer = StringIndexer(
        inputCol="category", outputCol="label", stringOrderType="alphabetAsc"
    )
    indexer_model = indexer.fit(weighted_examples)
    stages = [
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        ),
        LogisticRegression(
            family="multinomial",
            weightCol="count",
            regParam=0.01,
            elasticNetParam=0.3,
            maxIter=20,
        ),
        IndexToString(
            inputCol="prediction", outputCol="predicted", labels=indexer_model.labels
        ),
    ]
    return Pipeline(stages=stages).fit(indexer_model.transform(weighted_examples))


def predict(model: PipelineModel, products: DataFrame) -> DataFrame:
    """Add the ``predicted`` category of ``product_name`` and the model's ``confidence`` in it."""
    confidence = F.array_max(vector_to_array(F.col("probability"))).alias("confidence")
    return model.transform(_with_words(products)).select(
        *products.columns, "predicted", confidence
    )


def load_model(spark: SparkSession, target: str) -> PipelineModel:
    """Load the latest model published at ``target``."""
    return PipelineModel.load(join_path(current_version(spark, target), "model"))


def publish_model(labels: DataFrame, holdout_start: date, target: str) -> None:
    """Train on labels before ``holdout_start``, then publish the model and its holdout accuracy."""
    with new_version(labels.sparkSession, target) as version_dir:
        _train_and_save(labels, holdout_start, version_dir)


def learn_product_categories(
    labels: DataFrame, lines: DataFrame, holdout_start: date, target: str
) -> DataFrame:
    """Like ``publish_model``, but also publish and return each known product name's category."""
    names = (
        labels.select("product_name")
        .union(lines.select("product_name"))
        .dropna()
        .distinct()
    )
    with new_version(labels.sparkSession, target) as version_dir:
        predictions = predict(
            _train_and_save(labels, holdout_start, version_dir), names
        )
        categories = predictions.withColumnRenamed("predicted", "category")
        return write_table(categories, version_dir, "categories")


def _train_and_save(
    labels: DataFrame, holdout_start: date, version_dir: str
) -> PipelineModel:
    valid_labels = labels.dropna(subset=["product_name", "category"])
    is_holdout = F.col("labeled_on") >= F.lit(holdout_start)
    model = train(valid_labels.filter(~is_holdout))

    is_correct = (F.col("predicted") == F.col("category")).cast("int")
    metrics = predict(model, valid_labels.filter(is_holdout)).agg(
        F.count("*").alias("held_out"), F.avg(is_correct).alias("accuracy")
    )
    report, _ = run_concurrently(
        labels.sparkSession,
        [
            lambda: write_table(metrics, version_dir, "quality").first(),
            lambda: model.save(join_path(version_dir, "model")),
        ],
    )
    _log.info("accuracy on %d held-out labels: %s", report.held_out, report.accuracy)
    return model


def _with_words(products: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(
        F.lower(null_to_empty("product_name")), F.lit(r"\p{L}+"), 0
    )
    return products.withColumn("words", F.array_distinct(words))
