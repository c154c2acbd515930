"""Stance classification: scoring texts against candidate labels.

A scorer takes texts and candidate labels and gives, per text, the labels
and their scores (single-label mode, scores summing to 1). Three scorers
plug into the same dataflow:

* the lexicon scorer, pure column expressions (used in tests and as a
  cheap baseline);
* a Python batch scorer (for example a zero-shot language model) run in
  Arrow batches on the executors, loaded once per task;
* replies of a remote scoring service, either fetched through an injected
  transport or read from a stored table of replies.

``classify_sentiment`` turns a score into a label: blank text is
'unknown' and never scored, a failed or malformed reply is 'error', the
top label containing 'optimism' is 'optimistic' and anything else is
'pessimistic'. No row is ever dropped.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storylens.functions import json as J
from storylens.functions.text import is_blank
from storylens.operators.observe import observe_counts
from storylens.sources.tables import STORY_COLUMNS

# The two candidate labels, in order: the writer expresses optimism, or
# pessimism, about artificial intelligence.
STANCE_LABELS = (
    "the author shows optimism about artificial intelligence",
    "the author shows pessimism about artificial intelligence",
)

# Lexicon scorer word lists (arbitrary test words, one list per label in
# the order of STANCE_LABELS). A label scores (hits + 1) / (all hits + 2).
LEXICON_WORDS = (
    ("and", "to", "la"),
    ("of", "in", "de"),
)

# ---------------------------------------------------------------- scorers

def lexicon_scores(text: Column, words: Sequence[Sequence[str]] = LEXICON_WORDS) -> Column:
    """Scores of the lexicon scorer as an array, one per word list.

    Tokens are maximal runs of a-z in the lower-cased text; a word list's
    hits are tokens equal to one of its words.
    """
    lower = F.lower(text)
    hits = [F.regexp_count(lower, F.lit(r"(?<![a-z])(?:" + "|".join(ws) + r")(?![a-z])"))
            for ws in words]
    total = hits[0]
    for h in hits[1:]:
        total = total + h
    k = len(words)
    return F.array(*[((h + 1).cast("double") / (total + k).cast("double")) for h in hits])


def score_labels(stories: DataFrame, text_col: str = "text",
                 candidate_labels: Sequence[str] = STANCE_LABELS,
                 words: Sequence[Sequence[str]] = LEXICON_WORDS) -> DataFrame:
    """``id``, ``labels`` and ``scores`` of each story by the lexicon scorer."""
    return stories.select(
        "id",
        F.array(*[F.lit(x) for x in candidate_labels]).alias("labels"),
        lexicon_scores(F.col(text_col), words).alias("scores"),
    )


BatchScorer = Callable[[list[str], Sequence[str]], list]


def score_labels_with(df: DataFrame, scorer_factory: Callable[[], BatchScorer],
                      text_col: str = "text",
                      candidate_labels: Sequence[str] = STANCE_LABELS) -> DataFrame:
    """Add ``labels``, ``scores`` and ``error`` from a Python batch scorer.

    ``scorer_factory`` is called once per task on the executor (so a model
    is loaded once per task, not per row) and returns ``score(texts,
    labels)`` giving one ``(labels, scores)`` pair per text. Blank texts are
    never sent. When a batch raises, its texts are retried one by one, so
    a bad text fails only its own row. Keep Arrow batches small with
    ``spark.sql.execution.arrow.maxRecordsPerBatch`` for long texts.
    """
    labels = list(candidate_labels)
    out_schema = T.StructType(df.schema.fields + [
        T.StructField("labels", T.ArrayType(T.StringType())),
        T.StructField("scores", T.ArrayType(T.DoubleType())),
        T.StructField("error", T.StringType()),
    ])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        score = scorer_factory()
        for pdf in batches:
            texts = pdf[text_col]
            send = texts.notna() & ~texts.fillna("").str.fullmatch(r"[\x00-\x20]*")
            res_l: list = [None] * len(pdf)
            res_s: list = [None] * len(pdf)
            err: list = [None] * len(pdf)
            idx = [i for i, ok in enumerate(send.tolist()) if ok]
            if idx:
                batch = [texts.iloc[i] for i in idx]
                try:
                    got = list(score(batch, labels))
                    if len(got) != len(batch):
                        raise ValueError("scorer returned a wrong number of results")
                    pairs = list(zip(idx, got))
                except Exception:
                    pairs = []
                    for i in idx:
                        try:
                            pairs.append((i, score([texts.iloc[i]], labels)[0]))
                        except Exception as exc:
                            err[i] = f"scorer failed: {type(exc).__name__}: {exc}"
                for i, result in pairs:
                    try:
                        ls, ss = result
                        res_l[i], res_s[i] = [str(x) for x in ls], [float(x) for x in ss]
                    except Exception as exc:
                        res_l[i] = None
                        err[i] = f"scorer failed: {type(exc).__name__}: {exc}"
            for i, ok in enumerate(send.tolist()):
                if not ok:
                    err[i] = "blank text: not scored"
            yield pdf.assign(labels=res_l, scores=res_s, error=err)

    return df.mapInPandas(run, out_schema)


# ------------------------------------------------------- replies of a service

def with_reply_fields(df: DataFrame, status: str = "http_status", body: str = "body") -> DataFrame:
    """Add ``labels``, ``scores`` and ``error`` parsed from a scorer reply.

    A reply is good when the status is 2xx and the body is a JSON object
    whose ``labels`` is a non-empty array of strings and ``scores`` an array
    of numbers of the same length; otherwise labels and scores are null and
    ``error`` says why. The body is parsed once per row and each member's
    kind computed once, in successive projections.
    """
    keep = df.columns
    text = F.col(body)
    parsed = df.select("*", J.parse(text).alias("_rv"))
    v = F.col("_rv")
    typed = parsed.select(
        "*", J.is_object_text(text, v).alias("_robj"),
        J.kind(v, "$.labels").alias("_rlk"), J.kind(v, "$.scores").alias("_rsk"))
    elem = F.regexp_extract(F.col("_rsk"), r"^ARRAY<(.*)>$", 1)
    arrays = typed.select(
        "*",
        F.when(F.col("_rlk") == "ARRAY<STRING>", F.try_variant_get(v, "$.labels", "array<string>")).alias("_rl"),
        F.when(elem.rlike(J.NUMBER_KIND), F.try_variant_get(v, "$.scores", "array<double>")).alias("_rs"))
    labels, scores, st = F.col("_rl"), F.col("_rs"), F.col(status)
    lab_ok = labels.isNotNull() & (F.size(labels) > 0) & ~F.exists(labels, lambda x: x.isNull())
    sc_ok = scores.isNotNull() & ~F.exists(scores, lambda x: x.isNull())
    error = (F.when(st.isNull(), F.lit("no reply from the scorer"))
             .when((st < 200) | (st > 299), F.concat(F.lit("scorer status "), st.cast("string")))
             .when(~F.col("_robj"), F.lit("reply body is not a JSON object"))
             .when(~lab_ok, F.lit("reply has no labels"))
             .when(~sc_ok, F.lit("reply has no usable scores"))
             .when(F.size(labels) != F.size(scores), F.lit("reply labels and scores differ in length")))
    checked = arrays.select(*keep, "_rl", "_rs", error.alias("error"))
    good = F.col("error").isNull()
    out = checked.select(*keep, F.when(good, F.col("_rl")).alias("labels"),
                         F.when(good, F.col("_rs")).alias("scores"), "error")
    return observe_counts(out, "scorer_replies", F.col("error").isNotNull(), "failed")


def latest_replies(replies: DataFrame) -> DataFrame:
    """The latest reply of each item: ``item_id, http_status, body``.

    An item's reply is its row with the greatest ``requested_at``; repeated
    identical rows count once. Aggregated with ``max_by`` so partial
    aggregation runs before the shuffle, also for an item with many retries.
    """
    return (replies
            .groupBy("item_id")
            .agg(F.max_by(F.struct("http_status", "body"),
                          F.struct("requested_at", "http_status", F.xxhash64("body"))).alias("r"))
            .select("item_id", F.col("r.http_status").alias("http_status"), F.col("r.body").alias("body")))


def stored_reply_scores(replies: DataFrame) -> DataFrame:
    """``item_id, labels, scores, error`` of each item's latest stored reply."""
    return with_reply_fields(latest_replies(replies)).select("item_id", "labels", "scores", "error")


def score_labels_remote(stories: DataFrame, replies: DataFrame) -> DataFrame:
    """Per sent story row (text not blank): ``id, labels, scores, error``
    from the scoring service's stored replies. A missing or bad reply
    fails only its own row (labels and scores null, error set)."""
    sent = stories.filter(~is_blank(F.col("text"))).select("id")
    scored = stored_reply_scores(replies)
    return (sent.join(scored, sent.id == scored.item_id, "left")
            .select("id", "labels", "scores",
                    F.coalesce("error", F.when(F.col("labels").isNull(), F.lit("no reply for this item"))).alias("error")))


Transport = Callable[[str, bytes, float, float], tuple]


def score_labels_via(df: DataFrame, endpoint: str, transport_factory: Callable[[], Transport],
                     text_col: str = "text", candidate_labels: Sequence[str] = STANCE_LABELS,
                     connect_timeout: float = 30.0, read_timeout: float = 30.0) -> DataFrame:
    """Score each row by POSTing ``{text, candidate_labels}`` to a service.

    ``transport_factory()`` (called once per task on the executor) returns
    ``post(url, body_bytes, connect_timeout, read_timeout) -> (status,
    body_text)``. There is one request per non-blank row and no retry; any
    exception or non-2xx status fails only that row. Returns the input
    columns plus ``labels``, ``scores`` and ``error``.
    """
    labels = list(candidate_labels)
    raw_schema = T.StructType(df.schema.fields + [
        T.StructField("_status", T.IntegerType()),
        T.StructField("_body", T.StringType()),
        T.StructField("_fail", T.StringType()),
    ])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        post = transport_factory()
        for pdf in batches:
            status, body, fail = [], [], []
            for text in pdf[text_col].tolist():
                if text is None or all(ord(c) <= 0x20 for c in text):
                    status.append(None), body.append(None), fail.append("blank text: not sent")
                    continue
                payload = json.dumps({"text": text, "candidate_labels": labels}, ensure_ascii=False).encode("utf-8")
                try:
                    s, b = post(endpoint, payload, connect_timeout, read_timeout)
                    status.append(int(s)), body.append(b), fail.append(None)
                except Exception as exc:
                    status.append(None), body.append(None), fail.append(f"request failed: {type(exc).__name__}: {exc}")
            yield pdf.assign(_status=pd.array(status, dtype="Int32"), _body=body, _fail=fail)

    raw = with_reply_fields(df.mapInPandas(run, raw_schema), "_status", "_body")
    return raw.select(*df.columns, "labels", "scores", F.coalesce("_fail", "error").alias("error"))


# ---------------------------------------------------------------- labels

def top_of(labels: Column, scores: Column) -> tuple[Column, Column]:
    """Highest score and the label at the first position holding it."""
    top_score = F.array_max(scores)
    pos = F.array_position(scores, top_score).cast("int")
    return F.try_element_at(labels, pos), top_score


def top_label(replies: DataFrame) -> DataFrame:
    """Per good reply row: ``item_id, requested_at, top_label, top_score``."""
    scored = (with_reply_fields(replies.select("item_id", "requested_at", "http_status", "body"))
              .filter(F.col("error").isNull()))
    label, score = top_of(F.col("labels"), F.col("scores"))
    return scored.select("item_id", "requested_at", label.alias("top_label"), score.alias("top_score"))


def stance_of(text: Column, labels: Column, scores: Column) -> tuple[Column, Column]:
    """``(sentiment_label, sentiment_score)`` of a story with this text."""
    return stance_by(is_blank(text), labels, scores)


def stance_by(blank: Column, labels: Column, scores: Column) -> tuple[Column, Column]:
    """``(sentiment_label, sentiment_score)`` by the classification rules;
    ``blank`` tells whether the story's text is."""
    label, score = top_of(labels, scores)
    good = labels.isNotNull() & scores.isNotNull()
    sentiment = (F.when(blank, F.lit("unknown"))
                 .when(~good, F.lit("error"))
                 .when(label.contains("optimism"), F.lit("optimistic"))
                 .otherwise(F.lit("pessimistic")))
    value = (F.when(blank | ~good, F.lit(0.0))
             .otherwise(score.cast("double")))
    return sentiment, value


def classify_sentiment(stories: DataFrame, replies: DataFrame | None = None,
                       scored: DataFrame | None = None) -> DataFrame:
    """Add ``sentiment_label`` and ``sentiment_score`` to every story row.

    Scores come either from stored service ``replies`` (latest reply per
    item, joined on id) or from an already ``scored`` frame holding the
    story columns plus ``labels`` and ``scores`` (for example the output of
    ``score_labels_with``). Blank text is labelled 'unknown' without
    consulting any score. Never drops a row.
    """
    if scored is None:
        if replies is None:
            raise ValueError("give stored replies or a scored frame")
        rs = stored_reply_scores(replies)
        # found before the join, so that reports without the text don't move it
        stories = stories.withColumn("_blank", is_blank(F.col("text")))
        scored = stories.join(rs, stories.id == rs.item_id, "left").drop("item_id")
    else:
        scored = scored.withColumn("_blank", is_blank(F.col("text")))
    label, value = stance_by(F.col("_blank"), F.col("labels"), F.col("scores"))
    return scored.select(*STORY_COLUMNS, label.alias("sentiment_label"), value.alias("sentiment_score"))


def classify_with_lexicon(stories: DataFrame) -> DataFrame:
    """``classify_sentiment`` scored by the lexicon scorer."""
    scored = stories.select("*", F.array(*[F.lit(x) for x in STANCE_LABELS]).alias("labels"),
                            lexicon_scores(F.col("text")).alias("scores"))
    return classify_sentiment(stories, scored=scored)


__all__ = [
    "STANCE_LABELS", "LEXICON_WORDS", "lexicon_scores", "score_labels", "score_labels_with",
    "with_reply_fields", "latest_replies", "stored_reply_scores", "score_labels_remote",
    "score_labels_via", "top_of", "top_label", "stance_of", "stance_by", "classify_sentiment",
    "classify_with_lexicon",
]
