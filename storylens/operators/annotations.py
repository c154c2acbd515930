"""Human stance annotations: consensus, agreement with the classifier, and
a learned stance classifier trained on the consensus labels."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storylens.functions.text import strip_unicode
from storylens.sources.workspace import ensure_checkpoint_dir, new_folder, stored

log = logging.getLogger(__name__)

STANCES = ("optimistic", "pessimistic", "neutral")


def annotation_consensus(annotations: DataFrame) -> DataFrame:
    """Majority stance per annotated story.

    Labels are trimmed and lower-cased; only 'optimistic', 'pessimistic'
    and 'neutral' count. Each annotator's latest counted label is their
    vote. ``consensus_label`` is the label with most votes, or 'tie' when
    two labels share the most; ``agreement`` is the top count over the
    annotators. At most three labels exist per story, so the per-story
    vote list is bounded.
    """
    norm = F.lower(strip_unicode(F.col("label")))
    votes = (annotations.select("item_id", "annotator", "annotated_at", norm.alias("label"))
             .filter(F.col("label").isin(*STANCES))
             .groupBy("item_id", "annotator")
             .agg(F.max_by("label", F.struct("annotated_at", "label")).alias("label")))
    tally = votes.groupBy("item_id", "label").agg(F.count(F.lit(1)).alias("n"))
    ranked = (tally.groupBy("item_id")
              .agg(F.sum("n").alias("annotators"),
                   F.sort_array(F.collect_list(F.struct("n", "label")), asc=False).alias("v")))
    top = F.col("v")[0]
    tie = (F.size("v") > 1) & (F.col("v")[1]["n"] == top["n"])
    return ranked.select(
        "item_id",
        F.when(tie, F.lit("tie")).otherwise(top["label"]).alias("consensus_label"),
        F.col("annotators").cast("bigint").alias("annotators"),
        (top["n"] / F.col("annotators")).alias("agreement"))


def scorer_annotation_agreement(classified: DataFrame, consensus: DataFrame) -> DataFrame:
    """Confusion counts of human consensus against classifier labels over
    matched stories (a story landed twice counts twice)."""
    return (classified.join(consensus, classified.id == consensus.item_id, "inner")
            .groupBy("consensus_label", "sentiment_label")
            .agg(F.count(F.lit(1)).alias("stories")))


def confidence_curve(classified: DataFrame, consensus: DataFrame) -> DataFrame:
    """What a least confidence does to the decided articles that people have
    judged: for every ``min_confidence`` that occurs, how many are ``kept`` and
    how many of these agree with the consensus. Ties of the annotators are left
    out; a neutral consensus agrees with neither label."""
    judged = (classified.filter(F.col("sentiment_label").isin("optimistic", "pessimistic"))
              .join(consensus.filter("consensus_label <> 'tie'"), F.col("id") == F.col("item_id")))
    by_score = judged.groupBy(F.col("sentiment_score").alias("min_confidence")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("sentiment_label") == F.col("consensus_label")).alias("same"))
    # one row per score that people have judged, which stays small
    above = Window.orderBy(F.desc("min_confidence"))
    curve = by_score.select("min_confidence", F.sum("n").over(above).alias("kept"), F.sum("same").over(above).alias("agreeing"),
                            F.sum("n").over(Window.partitionBy()).alias("all"))
    return curve.select("min_confidence", "kept", "agreeing", (F.col("kept") / F.col("all")).alias("coverage"),
                        (F.col("agreeing") / F.col("kept")).alias("agreement"))


def stance_pipeline(features: int = 1 << 18, reg: float = 0.03) -> Pipeline:
    """Text-only stance model: a-z word tokens, presence of each word hashed
    into ``features`` columns, and L1-regularised logistic regression, which
    keeps the few words that carry stance. No vocabulary is collected, so
    every word counts at any size of the training set."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern="[a-z]+", gaps=False, toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=features, binary=True),
        LogisticRegression(featuresCol="features", labelCol="target", regParam=reg, elasticNetParam=1.0,
                           maxIter=100),
    ])


def is_held_out(id_col) -> "F.Column":
    """Stories kept out of training for evaluation: id divisible by 5."""
    return F.pmod(id_col, F.lit(5)) == 0


def story_texts(stories: DataFrame) -> DataFrame:
    """One text per distinct story id (the latest landed one)."""
    return (stories.groupBy("id")
            .agg(F.max_by("text", F.struct("scraped_at", "text")).alias("text")))


def train_stance_classifier(stories: DataFrame, consensus: DataFrame,
                            pipeline: Pipeline | None = None) -> tuple[PipelineModel | None, DataFrame]:
    """Fit the stance model on decided consensus labels of non-held-out
    stories and label every distinct story id.

    Returns the fitted model and ``id, predicted_label, probability`` with
    the probability of the predicted label (at least 0.5).
    """
    texts = stored(story_texts(stories), "story-texts")
    decided = consensus.filter(F.col("consensus_label").isin("optimistic", "pessimistic"))
    ensure_checkpoint_dir(stories.sparkSession)
    # the training rows are read by several fitting passes: cut the lineage once
    train = (texts.join(decided, texts.id == decided.item_id, "inner")
             .filter(~is_held_out(F.col("id")))
             .select("id", "text", (F.col("consensus_label") == "optimistic").cast("double").alias("target"))
             .checkpoint())
    n_train = train.count()
    classes = train.select("target").distinct().count()
    if n_train == 0 or classes < 2:
        # nothing to learn a boundary from: every story gets the only known
        # label (or, with no labels, an uninformed optimistic at 0.5)
        only = train.select("target").first()
        label = "pessimistic" if only is not None and only.target == 0.0 else "optimistic"
        prob = 0.5 if only is None else 1.0
        return None, texts.select("id", F.lit(label).alias("predicted_label"), F.lit(prob).alias("probability"))
    # a fitted model holds its session through the training summary and can
    # then not be sent to executors; the stored model has no summary
    path = new_folder(stories.sparkSession, "stance-model")
    (pipeline or stance_pipeline()).fit(train).write().save(path)
    model = PipelineModel.load(path)
    probs = vector_to_array(F.col("probability"))
    scored = model.transform(texts).select("id", probs.alias("p"))
    p_opt = F.col("p")[1]
    out = scored.select(
        "id",
        F.when(p_opt >= 0.5, F.lit("optimistic")).otherwise(F.lit("pessimistic")).alias("predicted_label"),
        F.greatest(p_opt, 1 - p_opt).alias("probability"))
    return model, out


def train_side_taking(stories: DataFrame, consensus: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Learn from annotators what articles read like that take no side.

    Trains a model of all three stances on the consensus of stories that are not
    held out, since optimistic and pessimistic articles share few words. Returns ``id, takes_side`` for every distinct
    story id, the probability that annotators see a side taken, and the held-out
    stories with their ``takes_side`` and ``target`` (1: a side). With examples
    of one stance only, every story counts as one of it; with none, the odds are even.
    """
    texts = stored(story_texts(stories.filter(F.col("id").isNotNull())), "story-texts")
    judged = consensus.filter(F.col("consensus_label").isin("optimistic", "pessimistic", "neutral")).select(
        "item_id", F.array_position(F.lit(["optimistic", "pessimistic"]), F.col("consensus_label")).cast("double").alias("target"))
    train = stored(texts.join(judged, F.col("id") == F.col("item_id")).filter(~is_held_out(F.col("id"))).select("id", "text", "target"), "side-examples")
    kinds = [row.target for row in train.select("target").distinct().collect()]
    if len(kinds) < 2:
        sides = texts.select("id", F.lit(min(kinds[0], 1.0) if kinds else 0.5).alias("takes_side"))
    else:
        path = new_folder(stories.sparkSession, "side-model")
        stance_pipeline().fit(train).write().save(path)
        sides = PipelineModel.load(path).transform(texts).select("id", (1 - vector_to_array(F.col("probability"))[0]).alias("takes_side"))
    sides = stored(sides, "sides")
    return sides, sides.join(judged, F.col("id") == F.col("item_id")).filter(is_held_out(F.col("id"))).select(
        "id", "takes_side", F.least("target", F.lit(1.0)).alias("target"))


def heldout_agreement(predictions: DataFrame, consensus: DataFrame) -> DataFrame:
    """Share of held-out decided stories whose prediction equals the
    consensus: one row ``stories, agreeing, agreement``."""
    decided = consensus.filter(F.col("consensus_label").isin("optimistic", "pessimistic"))
    j = (predictions.filter(is_held_out(F.col("id")))
         .join(decided, predictions.id == decided.item_id, "inner"))
    return j.agg(F.count(F.lit(1)).alias("stories"),
                 F.count_if(F.col("predicted_label") == F.col("consensus_label")).cast("bigint").alias("agreeing")
                 ).withColumn("agreement", F.try_divide(F.col("agreeing"), F.col("stories")))
