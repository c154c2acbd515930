"""Hand-built landed stories through the classification chain, the reports
and the serving views, with a stub batch scorer and with stored replies."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from storylens.operators import classify as C
from storylens.operators import reports as R
from storylens.operators import serving as S
from storylens.operators.stories import classifiable_stories, normalize_stories
from storylens.sources.landed import parse_item_lines

OPT, PES = C.STANCE_LABELS


def _text(tag, n):
    return (tag + " ") + "x" * (n - len(tag) - 1)


# id, type, time, url, text, score, descendants, kids (None = absent)
ITEMS = [
    (1, "story", 1764892800, "a", _text("t1", 101), 10, 4, [11, 12]),
    (2, "story", 1764979199, "b", _text("t2", 200), 20, None, None),
    (3, "story", 1764892799, "c", _text("t3", 150), 7, 1, []),
    (4, "story", 1764892900, "d", _text("t4", 100), 99, 9, []),
    (5, "job", 1764892900, "e", _text("t5", 150), 99, 9, []),
    (6, "story", None, "f", _text("t6", 150), 5, 5, []),
    (7, "story", 1764896400, "a", _text("t7", 150), 30, 8, []),
    (8, "story", 1764900000, "h", "\t" * 101, 0, 0, []),
    (9, "story", 1764900000, "i", None, 1, 1, []),
]

def make_stub_scorer():
    """A factory of the stub scorer, built inside a function so that it is
    shipped to the executors by value."""
    # (optimism, pessimism) scores per text tag; t7 makes the model fail
    stub = {"t1": (0.9, 0.1), "t2": (0.25, 0.75), "t3": (0.5, 0.5), "t6": (0.4, 0.6)}

    def factory():
        def score(texts, labels):
            out = []
            for t in texts:
                tag = t.split(" ")[0]
                if tag not in stub:
                    raise RuntimeError("model failed on this text")
                out.append((list(labels), list(stub[tag])))
            return out
        return score
    return factory


def _lines(spark):
    rows = []
    for i, (id_, type_, time_, url, text, score, desc, kids) in enumerate(ITEMS):
        obj = {"id": id_, "type": type_, "by": f"u{id_}", "time": time_, "title": f"T{id_}", "url": url,
               "text": text, "score": score, "descendants": desc}
        if kids is not None:
            obj["kids"] = kids
        rows.append(("f", i + 1, json.dumps(obj)))
    return spark.createDataFrame(rows, "file_name string, line_number int, line string")


@pytest.fixture(scope="module")
def classified(spark):
    stories = normalize_stories(classifiable_stories(parse_item_lines(_lines(spark))))
    scored = C.score_labels_with(stories, make_stub_scorer())
    return C.classify_sentiment(stories, scored=scored).cache()


def test_labels_follow_the_rules(classified):
    got = {r.id: (r.sentiment_label, round(r.sentiment_score, 6)) for r in classified.collect()}
    assert got == {1: ("optimistic", 0.9), 2: ("pessimistic", 0.75), 3: ("optimistic", 0.5),
                   6: ("pessimistic", 0.6), 7: ("error", 0.0), 8: ("unknown", 0.0)}


def test_normalized_shape(classified):
    row2 = classified.filter("id = 2").first()
    assert row2.kids == [] and row2.author == "u2"
    assert row2.date_published == dt.datetime(2025, 12, 5, 23, 59, 59)
    assert classified.filter("id = 6").first().date_published is None


def test_sentiment_report(classified):
    got = {r.sentiment_label: tuple(round(x, 6) if isinstance(x, float) else x for x in r[1:])
           for r in R.sentiment_report(classified).collect()}
    assert got == {"optimistic": (2, 0.7, 8.5, 2.5, 17), "pessimistic": (2, 0.675, 12.5, 5.0, 25)}


def test_distribution_keeps_error_and_unknown(classified):
    got = {r.sentiment_label: (r["count"], r.avg_confidence, r.avg_hn_score)
           for r in R.sentiment_distribution(classified).collect()}
    assert got["error"] == (1, 0.0, 30.0) and got["unknown"] == (1, 0.0, 0.0)


def test_daily_metrics(classified):
    got = [tuple(r) for r in R.daily_metrics(classified).collect()]
    assert got == [(dt.date(2025, 12, 5), 4, 15.0, 4.0), (dt.date(2025, 12, 4), 1, 7.0, 1.0)]


def test_unique_by_url_and_day_lookup(classified):
    unique = S.unique_by_url(S.daily_articles(classified, ordered=False))
    day = S.articles_for_day(unique, "2025-12-05")
    assert [r.title for r in day.collect()] == ["T7", "T2", "T8"]


def test_lookups_validate_the_day(classified):
    daily = R.daily_metrics(classified)
    for bad in ["", "2025-11-31", "2025-1-05", " 2025-12-05", "20251205"]:
        with pytest.raises(ValueError):
            S.stats_for_day(daily, bad)
    assert S.stats_for_day(daily, "2025-12-06").count() == 0
    assert S.stats_for_day(daily, dt.date(2025, 12, 4)).first().article_count == 1


def test_stored_replies(spark):
    """Replies of the scoring service as stored rows: retries, failures,
    malformed bodies, reversed label order, ties and a third label."""
    def body(labels, scores):
        return json.dumps({"sequence": "", "labels": labels, "scores": scores})
    t = dt.datetime(2025, 12, 1)
    replies = spark.createDataFrame([
        (1, t, 500, None),
        (1, t + dt.timedelta(seconds=5), 200, body([PES, OPT], [0.2, 0.8])),
        (2, t, 200, body([OPT, PES], [0.5, 0.5])),
        (3, t, 200, body(["neutral", OPT, PES], [0.6, 0.3, 0.1])),
        (4, t, 200, "not json"),
        (5, t, 200, body([], [])),
        (6, t, None, None),
        (7, t, 200, body([OPT, PES], [0.7])),
        (8, t, 200, json.dumps({"labels": [OPT, PES], "scores": ["0.9", "0.1"]})),
    ], "item_id bigint, requested_at timestamp, http_status int, body string")
    stories = spark.createDataFrame(
        [(i, "a" * 120) for i in range(1, 10)] + [(10, " \n\t")], "id bigint, text string")
    stories = stories.select("id", F.lit("u").alias("author"), F.lit(None).cast("timestamp").alias("date_published"),
                             F.lit("t").alias("title"), F.lit("u").alias("url"), "text",
                             F.lit(1).cast("bigint").alias("score"), F.lit(1).cast("bigint").alias("descendants"),
                             F.array().cast("array<bigint>").alias("kids"))
    got = {r.id: (r.sentiment_label, r.sentiment_score) for r in C.classify_sentiment(stories, replies).collect()}
    assert got == {1: ("optimistic", 0.8), 2: ("optimistic", 0.5), 3: ("pessimistic", 0.6),
                   4: ("error", 0.0), 5: ("error", 0.0), 6: ("error", 0.0), 7: ("error", 0.0),
                   8: ("error", 0.0), 9: ("error", 0.0), 10: ("unknown", 0.0)}
    remote = {r.id: r for r in C.score_labels_remote(stories, replies).collect()}
    assert 10 not in remote and remote[1].error is None and remote[1].labels == [PES, OPT]
    assert all(remote[i].error for i in (4, 5, 6, 7, 8, 9)) and remote[4].labels is None


def test_lexicon_scorer(spark):
    df = spark.createDataFrame([(1, "And the cat sat IN de la Mer; to-to of"), (2, "nothing here")],
                               "id bigint, text string")
    got = {r.id: [round(x, 6) for x in r.scores] for r in C.score_labels(df).collect()}
    # optimism hits: and, la, to, to (4); pessimism hits: in, de, of (3)
    assert got == {1: [round(5 / 9, 6), round(4 / 9, 6)], 2: [0.5, 0.5]}


def test_top_label_first_position_wins_ties(spark):
    replies = spark.createDataFrame([
        (1, dt.datetime(2025, 1, 1), 200, json.dumps({"labels": ["b", "a"], "scores": [0.5, 0.5]})),
        (2, dt.datetime(2025, 1, 1), 200, json.dumps({"labels": ["x", "y", "z"], "scores": [0.1, 0.7, 0.2]})),
        (3, dt.datetime(2025, 1, 1), 404, json.dumps({"labels": ["x"], "scores": [1]})),
    ], "item_id bigint, requested_at timestamp, http_status int, body string")
    got = {r.item_id: (r.top_label, r.top_score) for r in C.top_label(replies).collect()}
    assert got == {1: ("b", 0.5), 2: ("y", 0.7)}
