"""Language of texts by a bidirectional gated recurrent network over bytes.

The network reads stretches of a text forwards and backwards, gives every byte a
probability for each language, and a text's probabilities are the mean over its
bytes. It is trained in numpy by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightline.llm.arrays import slices, text_bytes
from freightline.llm.learning import Adam, held_out, sample_per_label

HIDDEN = 6
#: Bytes that the network reads in a row; longer texts are read in several stretches.
STRETCH = 128
TRAINED_STRETCH = 64
#: Training stretches taken from one document.
PER_DOCUMENT = 4
#: Stretches worked on at once.
WIDTH = 2048


class ByteNetwork:
    """Arrays have units first and stretches last: bytes are (steps, stretches), states (HIDDEN, stretches)."""

    def __init__(self, languages: list[str], seed: int = 1):
        draw = np.random.default_rng(seed)
        self.languages = languages
        self.weights = {"out": np.zeros((len(languages), 2 * HIDDEN), np.float32), "bias": np.zeros((len(languages), 1), np.float32)}
        for way in "fb":
            self.weights["in" + way] = draw.normal(0, 0.3, (3 * HIDDEN, 256)).astype(np.float32)
            self.weights["own" + way] = draw.normal(0, 0.3, (3 * HIDDEN, HIDDEN)).astype(np.float32)

    def _read(self, way: str, text: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each byte. Update and reset gates are piecewise linear sigmoids."""
        inside, own, h = self.weights["in" + way], self.weights["own" + way], HIDDEN
        state, states = np.zeros((h, text.shape[1]), np.float32), np.empty((len(text), h, text.shape[1]), np.float32)
        for t in range(len(text)) if way == "f" else range(len(text) - 1, -1, -1):
            given, carried = np.take(inside, text[t], axis=1, mode="clip"), own @ state
            gates = given[: 2 * h]
            gates += carried[: 2 * h]
            gates *= 0.25
            gates += 0.5
            np.clip(gates, 0, 1, out=gates)
            fresh = carried[2 * h :] * gates[h:]
            fresh += given[2 * h :]
            np.tanh(fresh, out=fresh)
            if trace is not None:
                trace.append((t, state, gates, carried[2 * h :], fresh))
            change = fresh - state
            change *= gates[:h]
            state = np.add(state, change, out=states[t])
        return states

    def probabilities(self, text: np.ndarray, traces: dict[str, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Language probabilities (steps, languages, stretches) of every byte, and the states they come from."""
        states = np.concatenate([self._read(way, text, None if traces is None else traces[way]) for way in "fb"], axis=1)
        score = np.matmul(self.weights["out"], states)
        score += self.weights["bias"]
        np.exp(score, out=score)  # states lie between -1 and 1, so scores stay small
        score /= score.sum(axis=1, keepdims=True)
        return score, states

    def gradients(self, text: np.ndarray, language: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over all bytes, by backpropagation through time."""
        traces, h = {"f": [], "b": []}, HIDDEN
        error, states = self.probabilities(text, traces)
        error[:, language, np.arange(text.shape[1])] -= 1
        error /= text.size
        out = {"out": np.einsum("tkn,thn->kh", error, states, optimize=True), "bias": error.sum(axis=(0, 2))[:, None]}
        wanted = np.matmul(self.weights["out"].T, error)
        for k, way in enumerate("fb"):
            own, back = self.weights["own" + way], np.zeros((h, text.shape[1]), np.float32)
            to_inputs, carried_to = np.empty((3 * h, *text.shape), np.float32), np.zeros_like(own)
            for t, state, gates, carried, fresh in reversed(traces[way]):
                back = back + wanted[t, k * h : (k + 1) * h]
                update, reset = gates[:h], gates[h:]
                to_fresh = back * update * (1 - fresh * fresh)
                to_gates = np.concatenate([back * (fresh - state), to_fresh * carried]) * (0.25 * ((gates > 0) & (gates < 1)))
                to_carried = np.concatenate([to_gates, to_fresh * reset])
                to_inputs[: 2 * h, t], to_inputs[2 * h :, t] = to_gates, to_fresh
                carried_to += to_carried @ state.T
                back = back * (1 - update) + own.T @ to_carried
            inside = np.stack([np.bincount(text.ravel(), g.ravel(), 256) for g in to_inputs])
            out |= {"in" + way: inside, "own" + way: carried_to}
        return out

    def train(self, text: np.ndarray, language: np.ndarray, steps: int = 150, batch: int = 256, seed: int = 2) -> None:
        draw, adam = np.random.default_rng(seed), Adam(self.weights, 0.02)
        for step in range(steps):
            adam.rate = 0.02 * (1 - step / steps) + 0.001
            rows = draw.integers(0, text.shape[1], batch)
            adam.step({k: np.clip(g, -1, 1) for k, g in self.gradients(text[:, rows], language[rows]).items()})

    def documents(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean probabilities (texts, languages) over all bytes of each text; zeros for an empty one."""
        size = np.diff(offsets)
        parts = -(-size // STRETCH)
        owner = np.repeat(np.arange(len(size)), parts)
        begin = offsets[owner] + (np.arange(len(owner)) - (np.cumsum(parts) - parts)[owner]) * STRETCH
        length = np.minimum(STRETCH, offsets[owner + 1] - begin)
        order = np.argsort(-length, kind="stable")  # stretches of like length together: few steps past a text's end
        total = np.zeros((len(size), len(self.languages)))
        for at in range(0, len(order), WIDTH):
            rows = order[at : at + WIDTH]
            steps = np.arange(length[rows[0]])[:, None]
            inside = steps < length[rows]
            text = np.where(inside, data[np.minimum(begin[rows] + steps, len(data) - 1)], 0x20).astype(np.intp)
            found = self.probabilities(text)[0]
            if not inside.all():
                found *= inside[:, None]
            np.add.at(total, owner[rows], found.sum(axis=0).T)
        return total / np.maximum(size, 1)[:, None]


def train_language_model(docs: DataFrame, documents_per_language: int = 600) -> ByteNetwork:
    """Fit on ``docs`` (doc_id, text, lang): a few stretches of about ``documents_per_language`` documents of each language.

    Rows with a null text or language, and held-out rows, are not learned from.
    """

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            lang, bytes_ = [], []
            for language, text in zip(rows.column("lang").to_pylist(), rows.column("text").to_pylist()):
                text = text.encode()
                for at in np.linspace(0, max(len(text) - TRAINED_STRETCH, 0), min(PER_DOCUMENT, -(-len(text) // TRAINED_STRETCH))).astype(int):
                    lang.append(language)
                    bytes_.append(text[at : at + TRAINED_STRETCH].ljust(TRAINED_STRETCH))
            yield pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), pa.array(bytes_, pa.binary())], ["lang", "bytes"])

    usable = docs.select("doc_id", "text", "lang").where(~held_out(F.col("doc_id")) & F.col("text").rlike(r"\p{L}"))
    sample = sample_per_label(usable, "lang", documents_per_language).select("text", "lang").mapInArrow(stretches, "lang string, bytes binary").toArrow()
    languages = sorted(set(sample["lang"].to_pylist()))
    model = ByteNetwork(languages)
    if len(languages) > 1:
        text = np.frombuffer(b"".join(sample["bytes"].to_pylist()), np.uint8).reshape(-1, TRAINED_STRETCH).T.astype(np.intp)
        kind = np.array([*map(languages.index, sample["lang"].to_pylist())])
        order = np.lexsort((*text[:8], kind))  # the same model, however Spark orders the sample
        model.train(text[:, order], kind[order])
    return model


def predict_language(docs: DataFrame, model: ByteNetwork) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, lang_pred and score, the probability of that language.

    A text that is null or has no letter is ``und`` with score 0. Every row of the
    input gives one row; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, "und"], object)
        for rows in slices(batches, max_bytes=1 << 20):
            found = model.documents(*text_bytes(rows.column("text")))
            readable = rows.column("readable").to_numpy(zero_copy_only=False).astype(bool) & bool(model.languages)
            best = np.where(readable, found.argmax(axis=1) if model.languages else 0, len(model.languages))
            score = np.where(readable, found.max(axis=1, initial=0), 0.0)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(names[best], pa.string()), pa.array(np.minimum(score, 1.0))], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("readable")
    return docs.select("doc_id", "text", readable).mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def keep_readable(docs: DataFrame, model: ByteNetwork, least_score: float = 0.3) -> DataFrame:
    """The rows of ``docs`` in a language that the model knows, with all columns.

    Texts that are null or have no letter go, and those whose best language scores
    under ``least_score``.
    """
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, max_bytes=1 << 20):
            found = model.documents(*text_bytes(rows.column(columns.index("text"))))
            good = (found.max(axis=1, initial=0) >= least_score) & rows.column(len(columns)).to_numpy(zero_copy_only=False).astype(bool)
            yield rows.select(range(len(columns))).filter(pa.array(good))

    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select("*", readable.alias("has letters")).mapInArrow(run, docs.schema)
