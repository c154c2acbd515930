"""Zero-shot stance scoring with a language-inference model on the executors.

The model judges, for each candidate label, whether the text entails the
hypothesis "This example is {label}."; a softmax over the labels' entailment
values turns them into scores that sum to 1. A text longer than the model's
input is scored in windows that cover all of it, and the windows' scores are
averaged by their length.

The model is an ONNX file with a ``tokenizers`` file in JSON, both stored in a
table row. They are sent to every executor once and loaded once per task; the
factory plugs into ``classify.score_labels_with``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HYPOTHESIS = "This example is {}."
ENTAILMENT = 2
#: Tokens of one model call, padding included, and texts prepared at a time.
CALL_TOKENS, TEXTS = 1 << 14, 64
#: Largest model that is sent to the executors this way.
MAX_MODEL_BYTES = 1 << 31


@dataclass(frozen=True)
class Model:
    """An ONNX network, its tokenizer and the most tokens it takes."""
    network: bytes
    tokenizer: str
    max_length: int


def load_model(models: DataFrame, name: str) -> Model:
    """The model of that name from a table ``name, model, tokenizer, max_length``."""
    named = models.where(F.col("name") == name)
    size = named.agg(F.max(F.octet_length("model"))).first()[0]
    if size is None:
        raise ValueError(f"there is no model {name}")
    if size > MAX_MODEL_BYTES:
        raise ValueError(f"{name} has {size} bytes; install it on the executors instead")
    row = named.select("model", "tokenizer", "max_length").first()
    return Model(bytes(row.model), row.tokenizer, row.max_length)


class Scorer:
    """Scores texts against labels with a model loaded into this process."""

    def __init__(self, model: Model, hypothesis: str = HYPOTHESIS):
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = options.inter_op_num_threads = 1       # Spark runs one task per core
        self.session = onnxruntime.InferenceSession(model.network, options, providers=["CPUExecutionProvider"])
        self.tokenizer = Tokenizer.from_str(model.tokenizer)
        self.start, self.stop, self.pad = (self.tokenizer.token_to_id(token) for token in ("[CLS]", "[SEP]", "[PAD]"))
        self.max_length, self.hypothesis = model.max_length, hypothesis

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def entailment(self, inputs: list[list[int]]) -> np.ndarray:
        """The entailment value of every input, computed in batches of like length."""
        found = np.empty(len(inputs))
        order = sorted(range(len(inputs)), key=lambda i: len(inputs[i]))
        while order:
            width = len(inputs[order[-1]])
            batch = order[-max(1, CALL_TOKENS // width):]
            del order[-len(batch):]
            ids = np.full((len(batch), width), self.pad, np.int64)
            mask = np.zeros((len(batch), width), np.int64)
            for row, i in enumerate(batch):
                ids[row, :len(inputs[i])] = inputs[i]
                mask[row, :len(inputs[i])] = 1
            found[batch] = self.session.run(["logits"], {"input_ids": ids, "attention_mask": mask})[0][:, ENTAILMENT]
        return found

    def __call__(self, texts: Sequence[str], labels: Sequence[str]) -> list[tuple[list[str], list[float]]]:
        return [scored for at in range(0, len(texts), TEXTS) for scored in self.score(texts[at:at + TEXTS], labels)]

    def score(self, texts: Sequence[str], labels: Sequence[str]) -> list[tuple[list[str], list[float]]]:
        claims = [self.ids(self.hypothesis.format(label)) for label in labels]
        room = self.max_length - max(map(len, claims)) - 3
        if room < 1:
            raise ValueError("the labels leave no room for a text")
        inputs, owners = [], []
        for owner, text in enumerate(texts):
            ids = self.ids(text)
            for at in range(0, max(1, len(ids)), room):
                window = ids[at:at + room]
                owners.append((owner, max(1, len(window))))
                inputs += [[self.start, *window, self.stop, *claim, self.stop] for claim in claims]
        values = self.entailment(inputs).reshape(len(owners), len(labels))
        odds = np.exp(values - values.max(axis=1, keepdims=True))
        owner, length = np.array(owners).T
        total = np.zeros((len(texts), len(labels)))
        np.add.at(total, owner, odds / odds.sum(axis=1, keepdims=True) * length[:, None])
        scores = total / np.bincount(owner, length, len(texts))[:, None]
        return [(list(labels), row) for row in scores.tolist()]


def model_scorer(models: DataFrame, name: str) -> Callable[[], Scorer]:
    """A scorer factory for ``score_labels_with``, with a model from a table."""
    shared = models.sparkSession.sparkContext.broadcast(load_model(models, name))
    return lambda: Scorer(shared.value)
