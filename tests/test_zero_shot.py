"""The zero-shot model over whole texts, against single runs of the model."""

import os

import numpy as np
import onnxruntime
import pytest
from tokenizers import Tokenizer

from storylens.operators.classify import STANCE_LABELS, score_labels_with
from storylens.operators.zero_shot import load_model, model_scorer
from storylens.plans.annotate import zero_shot_stance
from storylens.sources.tables import load


@pytest.fixture(scope="module")
def models(spark, data_dir):
    return load(spark, os.path.join(data_dir, "sf0.001"), "nli_models")


def one_by_one(model, text):
    """Each window and label in a run of its own, without padding."""
    tokenizer, session = Tokenizer.from_str(model.tokenizer), onnxruntime.InferenceSession(model.network)
    special = lambda name: tokenizer.token_to_id(name)
    encode = lambda words: tokenizer.encode(words, add_special_tokens=False).ids
    claims = [encode(f"This example is {label}.") for label in STANCE_LABELS]
    room, ids = model.max_length - max(map(len, claims)) - 3, encode(text)
    total = np.zeros(len(claims))
    for at in range(0, max(1, len(ids)), room):
        values = []
        for claim in claims:
            row = np.array([[special("[CLS]"), *ids[at:at + room], special("[SEP]"), *claim, special("[SEP]")]])
            values.append(session.run(None, {"input_ids": row, "attention_mask": np.ones_like(row)})[0][0, 2])
        odds = np.exp(np.array(values, float) - max(values))
        total += odds / odds.sum() * max(1, len(ids[at:at + room]))
    return total / max(1, len(ids))


def test_whole_texts_are_scored(spark, models):
    model = load_model(models, "stance-nli-small")
    texts = ["the model is good", "12 34", "and to la " * 900, "model " * 240, "of in de the system neural " * 50 + "good"]
    rows = spark.createDataFrame([*enumerate(texts), (9, None), (10, " ")], "id long, text string")
    found = {row.id: row for row in score_labels_with(rows, model_scorer(models, "stance-nli-small")).collect()}
    for i, text in enumerate(texts):
        assert np.allclose(found[i].scores, one_by_one(model, text), atol=1e-5)
        assert found[i].labels == list(STANCE_LABELS) and abs(sum(found[i].scores) - 1) < 1e-9
    assert found[9].scores is None and found[10].error == "blank text: not scored"


def test_unknown_model(models):
    with pytest.raises(ValueError, match="no model"):
        load_model(models, "missing")


def test_every_story_gets_a_stance(spark, data_dir):
    rows = zero_shot_stance(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert len(rows) == len({row.id for row in rows}) > 0
    assert all(row.error is None and abs(row.optimism + row.pessimism - 1) < 1e-9 for row in rows)
    assert all(row.sentiment_label == ("optimistic" if row.optimism >= row.pessimism else "pessimistic") for row in rows)
