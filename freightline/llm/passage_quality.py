"""Quality of documents by attention-based multiple-instance learning.

Labels belong to whole documents, yet a few passages may decide them. Every passage
is encoded; a gated attention network, learned from the documents' labels alone,
weighs the passages; and the weighted mean of their codes gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightline.llm.arrays import Hasher, slices, text_bytes, words
from freightline.llm.learning import Adam, held_out, sample_per_label, sigmoid

PASSAGE = 512
#: Passages of one document that training takes at most, unless told otherwise.
TRAINED_PASSAGES = 64
CODE = 16

# Kinds of bytes: lower case, upper case, digits, space, line end, points, exclamation, other signs, beyond ASCII.
KINDS = 9
KIND = np.full(256, 7, np.uint8)
KIND[97:123], KIND[65:91], KIND[48:58], KIND[128:] = 0, 1, 2, 8
KIND[[0x20, 0x09, 0x0D]], KIND[0x0A] = 3, 4
KIND[[*b".,;:'\"-()"]], KIND[[*b"!?"]] = 5, 6
FEATURES = KINDS * KINDS + 2


def passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and the index of each text's first passage (one more entry for the end).

    A text is cut every PASSAGE bytes; an empty one has one passage of zeros. Features
    are the shares of pairs of byte kinds, the share of words equal to the word
    before, and of words seen up to seven words before.
    """
    first = np.concatenate([[0], np.cumsum(np.maximum(-(-np.diff(offsets) // PASSAGE), 1))])
    out = np.zeros((int(first[-1]), FEATURES), np.float32)
    if not len(data):
        return out, first
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    passage = first[text] + (np.arange(len(data)) - offsets[text]) // PASSAGE
    kind = KIND[data].astype(np.int64)
    pair = (passage[1:] * KINDS * KINDS + kind[:-1] * KINDS + kind[1:])[text[1:] == text[:-1]]
    pairs = np.bincount(pair, minlength=len(out) * KINDS * KINDS)
    out[:, : KINDS * KINDS] = np.sqrt(pairs.reshape(len(out), -1) / np.maximum(np.bincount(passage, minlength=len(out)), 1)[:, None])
    found = words(data, offsets)
    if len(found.start):
        hashes, at = Hasher(data).spans(found.start, found.end), passage[found.start]
        count, again = np.bincount(at, minlength=len(out)), np.zeros(len(hashes), bool)
        for back in range(1, 8):
            again[back:] |= (hashes[back:] == hashes[:-back]) & (at[back:] == at[:-back])
            if back in (1, 7):
                out[:, KINDS * KINDS + (back == 7)] = np.bincount(at, again, len(out)) / np.maximum(count, 1)
    return out, first


class PassageModel:
    def __init__(self, seed: int = 3):
        draw = np.random.default_rng(seed)
        self.weights = {k: draw.normal(0, 0.3, shape).astype(np.float32) for k, shape in {"code": (FEATURES, CODE), "shift": (CODE,), "tanh": (CODE, CODE), "gate": (CODE, CODE), "attend": (CODE,), "out": (CODE,), "bias": (1,)}.items()}

    def _forward(self, features: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w, sizes = self.weights, np.diff(first)
        code = np.tanh(features @ w["code"] + w["shift"])
        a, b = np.tanh(code @ w["tanh"]), sigmoid(code @ w["gate"])
        weight = np.exp((a * b) @ w["attend"])
        weight /= np.repeat(np.add.reduceat(weight, first[:-1]), sizes)
        pooled = np.add.reduceat(weight[:, None] * code, first[:-1], axis=0)
        return {"code": code, "a": a, "b": b, "weight": weight, "pooled": pooled, "score": sigmoid(pooled @ w["out"] + w["bias"])}

    def score(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each text."""
        return self._forward(features, first)["score"]

    def attention(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """How much each passage counts in its text; the weights of a text add up to 1."""
        return self._forward(features, first)["weight"]

    def gradients(self, features: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over texts."""
        w, f, sizes = self.weights, self._forward(features, first), np.diff(first)
        error = ((f["score"] - label) / len(label)).astype(np.float32)
        to_pooled = np.repeat(error[:, None] * w["out"], sizes, axis=0)
        pull = (to_pooled * (f["code"] - np.repeat(f["pooled"], sizes, axis=0))).sum(axis=1) * f["weight"]
        to_ab = pull[:, None] * w["attend"]
        to_a, to_b = to_ab * f["b"] * (1 - f["a"] ** 2), to_ab * f["a"] * f["b"] * (1 - f["b"])
        to_code = (to_pooled * f["weight"][:, None] + to_a @ w["tanh"].T + to_b @ w["gate"].T) * (1 - f["code"] ** 2)
        return {
            "code": features.T @ to_code, "shift": to_code.sum(axis=0), "tanh": f["code"].T @ to_a, "gate": f["code"].T @ to_b,
            "attend": (f["a"] * f["b"]).T @ pull, "out": f["pooled"].T @ error, "bias": error.sum(keepdims=True),
        }

    def train(self, bags: list[np.ndarray], label: np.ndarray, steps: int = 1500, batch: int = 128, seed: int = 4) -> None:
        draw, adam = np.random.default_rng(seed), Adam(self.weights, 0.01)
        for step in range(steps):
            adam.rate = 0.01 * (1 - step / steps) + 0.0005
            rows = draw.integers(0, len(bags), batch)
            chosen = [bags[r] for r in rows]
            adam.step(self.gradients(np.concatenate(chosen), np.cumsum([0, *map(len, chosen)]), label[rows]))


def train_quality_model(docs: DataFrame, labels: DataFrame, label: str = "quality", documents_per_label: int = 1500, passages_per_document: int = TRAINED_PASSAGES) -> PassageModel:
    """Fit on about ``documents_per_label`` documents for each value of ``label`` (0 or 1), and on
    ``passages_per_document`` passages of each at most, spread over its text.

    ``docs`` has doc_id and text, ``labels`` doc_id and the label. Held-out documents
    and null labels are not learned from; without labelled documents every score is
    that of an untrained model. Each label's share of the sample is even, so a score
    of 0.5 means that the text fits both labels alike.
    """

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            features, first = passages(*text_bytes(rows.column("text")))
            kept = [np.unique(np.linspace(a, b - 1, min(b - a, passages_per_document)).astype(int)) for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("label"), pa.array([features[k].tobytes() for k in kept], pa.binary())], ["doc_id", "label", "features"])

    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(~held_out(F.col("doc_id")))
    # At most a few thousand rows, whatever the tables' size.
    sample = F.broadcast(sample_per_label(known, "label", documents_per_label))
    found = docs.select("doc_id", "text").join(sample, "doc_id").select(F.col("doc_id").cast("long"), "label", "text")
    table = found.mapInArrow(bags, "doc_id long, label int, features binary").toArrow().sort_by([("doc_id", "ascending"), ("label", "ascending")])
    model = PassageModel()
    if len(table):
        model.train([np.frombuffer(b, np.float32).reshape(-1, FEATURES) for b in table["features"].to_pylist()], table["label"].to_numpy().astype(np.float32))
    return model


def score_quality(docs: DataFrame, model: PassageModel, threshold: float = 0.3) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, score (0 to 1), and predicted (1 from ``threshold`` on, else 0).

    Null counts as an empty text, which has a score too. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, max_bytes=1 << 20):
            score = model.score(*passages(*text_bytes(rows.column("text")))).astype(np.float64)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(score), pa.array((score >= threshold).astype(np.int32))], ["doc_id", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double, predicted int")
