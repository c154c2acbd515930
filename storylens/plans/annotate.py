"""Jobs over human stance annotations and learned stance models."""

from __future__ import annotations

import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storylens.operators import annotations as A
from storylens.operators import classify as C
from storylens.operators.reports import sentiment_report
from storylens.operators.zero_shot import model_scorer
from storylens.plans import batch
from storylens.sources.tables import load
from storylens.sources.workspace import stored

log = logging.getLogger(__name__)


def annotation_consensus(spark: SparkSession, root: str) -> DataFrame:
    return A.annotation_consensus(load(spark, root, "stance_annotations"))


def scorer_annotation_agreement(spark: SparkSession, root: str) -> DataFrame:
    return A.scorer_annotation_agreement(batch.classified(spark, root), annotation_consensus(spark, root))


def confidence_curve(spark: SparkSession, root: str) -> DataFrame:
    return A.confidence_curve(batch.classified(spark, root), annotation_consensus(spark, root))


def train_stance_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Train the text stance model on consensus labels (ids divisible by 5
    held out), label every distinct classifiable story, and log the
    held-out agreement."""
    consensus = annotation_consensus(spark, root)
    _, predictions = A.train_stance_classifier(batch.classifiable(spark, root), consensus)
    predictions = stored(predictions, "stance-predictions")
    for row in A.heldout_agreement(predictions, consensus).collect():
        log.info("held-out agreement: %s", row.asDict())
    return predictions


def stance_relevance(spark: SparkSession, root: str) -> DataFrame:
    """How likely each story takes a side on artificial intelligence at all.

    Logs how well that tells neutral from other stories among those held out
    (ids divisible by 5), and the sentiment report over articles that probably
    take a side."""
    sides, held_out = A.train_side_taking(batch.classifiable(spark, root), annotation_consensus(spark, root))
    quality = BinaryClassificationEvaluator(rawPredictionCol="takes_side", labelCol="target").evaluate(held_out)
    log.info("held-out stories are told apart in %.3f of the pairs", quality)
    for row in sentiment_report(batch.classified(spark, root).join(sides.filter("takes_side >= 0.5"), "id", "left_semi")).collect():
        log.info("articles that take a side: %s", row.asDict())
    return sides


def zero_shot_stance(spark: SparkSession, root: str, model: str = "stance-nli-small") -> DataFrame:
    """Score the whole text of every classifiable story with the zero-shot
    model of that name from the table ``nli_models``.

    One row per story id, with its latest landed text: the scores of both
    stances (``optimism``, ``pessimism``), the label and score that
    classification gives them, and an ``error`` for a text that failed.
    """
    texts = A.story_texts(batch.classifiable(spark, root))
    # by size alone these few megabytes would go to one task; the model needs every core
    spread = texts.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "id")
    scored = C.score_labels_with(spread, model_scorer(load(spark, root, "nli_models"), model))
    label, score = C.stance_of(F.col("text"), F.col("labels"), F.col("scores"))
    return scored.select("id", F.col("scores")[0].alias("optimism"), F.col("scores")[1].alias("pessimism"),
                         label.alias("sentiment_label"), score.alias("sentiment_score"), "error")


# The jobs this module offers, by name.
JOBS = (
    "annotation_consensus",
    "scorer_annotation_agreement",
    "confidence_curve",
    "train_stance_classifier",
    "stance_relevance",
    "zero_shot_stance",
)
