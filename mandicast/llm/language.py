"""Language identification by a bidirectional gated recurrent network over bytes.

Two small gated recurrent units read a text byte by byte, one from each end.
Their states at a byte give the probability of each language there, and the
mean over all bytes is the text's. The network is trained in numpy by
backpropagation through time, on a bounded sample of labelled texts. Texts are
read in stretches of :data:`STRETCH` bytes, thousands at once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mandicast.llm.arrays import text_buffers, with_text_columns

STRETCH = 64
HIDDEN = 8
# The training sample: at most so many texts of each language, and from each at
# most so many characters around a random place.
SAMPLE_TEXTS, SAMPLE_CHARS = 400, 768
EPOCHS, BATCH, LEARNING_RATE = 8, 256, 0.02

UNDETERMINED = "und"


def gates(steps: np.ndarray, inputs: np.ndarray, recurrent: np.ndarray, keep: bool = False):
    """States of one direction after every step, features first.

    ``steps`` holds the bytes by step and stretch. The gates are straight
    lines cut off at 0 and 1. With ``keep``, also what training needs.
    """
    n, h = steps.shape[1], recurrent.shape[1]
    states = np.zeros((len(steps) + 1, h, n), np.float32)
    kept = []
    for t, now in enumerate(steps):
        x = np.take(inputs, now, axis=0).T
        u = recurrent @ states[t]
        gate = x[: 2 * h] + u[: 2 * h]
        np.clip(gate, 0, 1, out=gate)
        new = gate[h:] * u[2 * h :]
        new += x[2 * h :]
        np.tanh(new, out=new)
        if keep:
            kept.append((gate, u[2 * h :], new))
            states[t + 1] = states[t] + gate[:h] * (new - states[t])
        else:
            new -= states[t]
            new *= gate[:h]
            np.add(states[t], new, out=states[t + 1])
    return states, kept


def gradients(
    steps: np.ndarray, recurrent: np.ndarray, states: np.ndarray, kept: list, slopes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of inputs and recurrent weights, given those of every state."""
    h = recurrent.shape[1]
    of_recurrent = np.zeros_like(recurrent)
    of_inputs = np.empty((len(steps), 3 * h, steps.shape[1]), np.float32)
    carried = np.zeros_like(states[0])
    for t in range(len(steps) - 1, -1, -1):
        gate, u, new = kept[t]
        carried = carried + slopes[t]
        of_new = carried * gate[:h] * (1 - new * new)
        of_gate = np.concatenate([carried * (new - states[t]), of_new * u]) * ((gate > 0) & (gate < 1))
        of_inputs[t] = np.concatenate([of_gate, of_new])
        of_u = np.concatenate([of_gate, of_new * gate[h:]])
        of_recurrent += of_u @ states[t].T
        carried = carried * (1 - gate[:h]) + recurrent.T @ of_u
    flat = steps.ravel()
    by_byte = [np.bincount(flat, of_inputs[:, k].ravel(), 256) for k in range(3 * h)]
    return np.array(by_byte, np.float32).T, of_recurrent


def softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=-2, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=-2, keepdims=True)
    return logits


@dataclass
class LanguageModel:
    """Weights: ``inputs`` and ``recurrent`` for each direction, and ``output``."""

    languages: list[str]
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        random = np.random.default_rng(0)
        for way in ("ahead", "back"):
            table = random.normal(0, 0.3, (256, 3 * HIDDEN))
            table[:, : 2 * HIDDEN] += 0.5
            self.weights[f"{way}_inputs"] = table
            self.weights[f"{way}_recurrent"] = random.normal(0, 0.3, (3 * HIDDEN, HIDDEN))
        self.weights["output"] = random.normal(0, 0.3, (len(self.languages), 2 * HIDDEN))
        self.weights["bias"] = np.zeros((len(self.languages), 1))
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def slopes(self, steps: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean cross-entropy over all positions."""
        w, ways = self.weights, {"ahead": steps, "back": steps[::-1]}
        passes = {k: gates(s, w[f"{k}_inputs"], w[f"{k}_recurrent"], keep=True) for k, s in ways.items()}
        both = np.concatenate([passes["ahead"][0][1:], passes["back"][0][:0:-1]], axis=1)
        error = softmax(w["output"] @ both + w["bias"])
        error[:, labels, np.arange(steps.shape[1])] -= 1
        error /= steps.size
        of_states = w["output"].T @ error
        result = {"output": np.einsum("tcn,thn->ch", error, both), "bias": error.sum(axis=(0, 2))[:, None]}
        for k, own in (("ahead", of_states[:, :HIDDEN]), ("back", of_states[::-1, HIDDEN:])):
            found = gradients(ways[k], w[f"{k}_recurrent"], *passes[k], own)
            result[f"{k}_inputs"], result[f"{k}_recurrent"] = found
        return result

    def fit(self, data: np.ndarray, offsets: np.ndarray, labels: np.ndarray) -> None:
        """Train on whole stretches of labelled texts, with Adam."""
        count = np.diff(offsets) // STRETCH
        text = np.repeat(np.arange(len(count)), count)
        first = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
        first = offsets[text] + first * STRETCH
        if not len(first):
            return
        random = np.random.default_rng(1)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        total, done = EPOCHS * -(-len(first) // BATCH), 0
        for _ in range(EPOCHS):
            order = random.permutation(len(first))
            for at in range(0, len(order), BATCH):
                own = order[at : at + BATCH]
                steps = data[first[own] + np.arange(STRETCH)[:, None]]
                done += 1
                rate = LEARNING_RATE * (1 - (done - 1) / total)
                for k, slope in self.slopes(steps, labels[text[own]]).items():
                    mean[k] += 0.1 * (slope - mean[k])
                    square[k] += 0.01 * (slope * slope - square[k])
                    scale = np.sqrt(square[k] / (1 - 0.99**done)) + 1e-8
                    self.weights[k] -= rate * mean[k] / (1 - 0.9**done) / scale

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean probability of each language over all bytes of each text."""
        size = np.diff(offsets)
        count = -(-size // STRETCH)
        text = np.repeat(np.arange(len(size)), count)
        first = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
        first = offsets[text] + first * STRETCH
        result = np.zeros((len(size), len(self.languages)))
        w = self.weights
        for at in range(0, len(first), 4096):
            own, owner = first[at : at + 4096], text[at : at + 4096]
            steps = data[np.minimum(own + np.arange(STRETCH)[:, None], len(data) - 1)]
            ahead, _ = gates(steps, w["ahead_inputs"], w["ahead_recurrent"])
            # A short last stretch is read backwards from its own end: bytes
            # beyond it leave the state as it is.
            inside = own + np.arange(STRETCH)[:, None] < offsets[owner + 1]
            back = self._backwards(steps, inside)
            pooled = np.zeros((len(self.languages), len(own)), np.float32)
            left, right = w["output"][:, :HIDDEN], w["output"][:, HIDDEN:]
            for t in range(STRETCH):
                pooled += softmax(left @ ahead[t + 1] + right @ back[STRETCH - t] + w["bias"]) * inside[t]
            for k, values in enumerate(pooled):
                result[:, k] += np.bincount(owner, values, len(size))
        return result / np.maximum(size, 1)[:, None]

    def _backwards(self, steps: np.ndarray, inside: np.ndarray) -> np.ndarray:
        inputs, recurrent = self.weights["back_inputs"], self.weights["back_recurrent"]
        states, _ = gates(steps[::-1], inputs, recurrent)
        short = np.flatnonzero(~inside[-1])
        if len(short):
            own, length = steps[:, short], inside[:, short].sum(axis=0)
            place = (length - 1 - np.arange(STRETCH)[:, None]) % STRETCH
            turned, _ = gates(np.take_along_axis(own, place, axis=0), inputs, recurrent)
            # State s of the turned stretch belongs to byte length - s.
            shift = (np.arange(STRETCH + 1)[:, None] - STRETCH + length) % (STRETCH + 1)
            states[:, :, short] = np.take_along_axis(turned, shift[:, None, :], axis=0)
        return states


def train(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS, sample_chars: int = SAMPLE_CHARS) -> LanguageModel:
    """A model of the languages in ``labelled(text, lang)``.

    Learns from at most ``sample_texts`` different texts of each language, picked
    by hash, and from at most ``sample_chars`` characters of each, at a place
    picked by hash. Rows without text or language are left out.
    """
    known = labelled.filter("text is not null and lang is not null")
    known = known.select("lang", "text", F.xxhash64("text").alias("_pick"))
    # Hashes are numbered without their texts, so only the sample's texts move.
    order = Window.partitionBy("lang").orderBy("_pick")
    picks = known.select("lang", "_pick").distinct().withColumn("_k", F.row_number().over(order))
    picked = known.join(F.broadcast(picks.filter(F.col("_k") <= sample_texts)), ["lang", "_pick"], "left_semi")
    room = F.greatest(F.char_length("text") - sample_chars, F.lit(0)) + 1
    cut = F.substring("text", (F.pmod("_pick", room) + 1).cast("int"), F.lit(sample_chars))
    sample = picked.select("lang", "_pick", cut.alias("text")).distinct().orderBy("lang", "text").toArrow()
    names = sample["lang"].to_pylist()
    model = LanguageModel(sorted(set(names)))
    number = {name: i for i, name in enumerate(model.languages)}
    model.fit(*text_buffers(sample["text"]), np.array([number[name] for name in names], np.int64))
    return model


def has_letter() -> Column:
    """Whether ``text`` holds a letter of any script; false for null."""
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the mean probability of it.

    Texts that are null or hold no letter get ``und`` and a score of 0, and so
    does every text if the model knows no language. Only the text is read.
    Input columns named like a result are replaced.
    """

    def compute(data: np.ndarray, offsets: np.ndarray, rows: pa.RecordBatch) -> dict[str, object]:
        if not model.languages:
            return {"lang_pred": pa.nulls(rows.num_rows, pa.string()), "score": np.zeros(rows.num_rows)}
        chances = model.probabilities(data, offsets)
        best = pa.array(chances.argmax(axis=1))
        return {"lang_pred": pa.array(model.languages).take(best), "score": chances.max(axis=1)}

    guessed = with_text_columns(docs, {"lang_pred": "string", "score": "double"}, compute)
    lettered = has_letter() & F.col("lang_pred").isNotNull()
    score = F.when(lettered, F.least("score", F.lit(1.0))).otherwise(0.0)
    language = F.when(lettered, F.col("lang_pred")).otherwise(UNDETERMINED)
    return guessed.select(*[c for c in guessed.columns if c not in ("lang_pred", "score")], language.alias("lang_pred"), score.alias("score"))


def held_out() -> Column:
    """A quarter of the documents, kept from training to measure accuracy."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train(docs.filter(~held_out()))
    guessed = identify(docs.select("doc_id", "text"), model)
    return guessed.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
