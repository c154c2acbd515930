"""Annotation consensus rules and the learned stance classifier."""

import datetime as dt
import os

from storylens.operators.annotations import annotation_consensus, heldout_agreement, train_side_taking
from storylens.plans import annotate


def test_consensus_rules(spark):
    t = dt.datetime(2025, 12, 1)
    rows = [
        (1, "a", "Optimistic ", t, None), (1, "b", "optimistic", t, None), (1, "c", "pessimistic", t, None),
        (2, "a", "optimistic", t, None), (2, "b", "pessimistic", t, None),
        (3, "a", "neutral", t, None), (3, "a", "pessimistic", t + dt.timedelta(days=1), "changed mind"),
        (3, "a", "pessimistic", t + dt.timedelta(days=1), "changed mind"),
        (4, "a", None, t, None), (4, "b", "unsure", t, None),
        (5, "a", "\tNEUTRAL\n", t, None), (5, "b", None, t + dt.timedelta(days=1), None),
    ]
    df = spark.createDataFrame(rows, "item_id bigint, annotator string, label string, annotated_at timestamp, note string")
    got = {r.item_id: (r.consensus_label, r.annotators, round(r.agreement, 6)) for r in annotation_consensus(df).collect()}
    assert got == {1: ("optimistic", 3, round(2 / 3, 6)), 2: ("tie", 2, 0.5), 3: ("pessimistic", 1, 1.0),
                   5: ("neutral", 1, 1.0)}


def test_stance_model_agrees_with_held_out_humans(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    predictions = annotate.train_stance_classifier(spark, root)
    rows = predictions.collect()
    assert len(rows) == len({r.id for r in rows})
    assert all(r.predicted_label in ("optimistic", "pessimistic") and 0.5 <= r.probability <= 1 for r in rows)
    report = heldout_agreement(predictions, annotate.annotation_consensus(spark, root)).first()
    assert report.stories >= 50 and report.agreement >= 0.75


def test_stories_that_take_no_side(spark):
    """Made-up texts in which one word tells the stance."""
    cues = {"optimistic": "sunny", "pessimistic": "gloomy", "neutral": "chalky"}
    rows = [(i, f"{cues[label]} words number {'abcdefg'[i % 7]}", "2025-12-01", label) for i, label in enumerate(list(cues) * 20)]
    table = spark.createDataFrame(rows, "id bigint, text string, scraped_at string, consensus_label string")
    consensus = table.withColumnRenamed("id", "item_id").select("item_id", "consensus_label")
    sides, held_out = train_side_taking(table.drop("consensus_label"), consensus)
    found = {row.id: row.takes_side for row in sides.collect()}
    assert len(found) == 60
    assert max(found[i] for i, _, _, label in rows if label == "neutral") < min(found[i] for i, _, _, label in rows if label != "neutral")
    assert {(row.id, row.target) for row in held_out.collect()} == {(i, float(label != "neutral")) for i, _, _, label in rows if i % 5 == 0}
    nothing, _ = train_side_taking(table.drop("consensus_label"), consensus.where("false"))
    assert {row.takes_side for row in nothing.collect()} == {0.5}
