"""Language identification with a bidirectional gated recurrent network over bytes.

One recurrent layer reads a text's bytes forwards and one backwards; from both states each
position gets a probability for every language, and a document's probabilities are the mean over
all its positions.  Texts are read in spans of fixed length, so texts of any length are read whole
and many spans move through the network side by side.  The network is trained here, by
backpropagation through time in numpy, on excerpts of labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from stayflow.llm.batches import ROWS_AT_ONCE, each_text

SPAN = 64
HIDDEN = 8
# Spans that go through the network together; their states fit a processor's cache.
SPANS_AT_ONCE = 2048
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
PREDICTION = StructType([StructField("lang", StringType()), StructField("score", DoubleType())])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def run_layer(bytes_in: np.ndarray, inputs: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """States after each step of a gated recurrent layer, and what training needs of each step.

    ``bytes_in`` is (steps, spans); ``inputs`` has a row of gate inputs for each byte value.
    """
    h = recurrent.shape[0]
    state = np.zeros((bytes_in.shape[1], h), np.float32)
    states, steps = np.empty((*bytes_in.shape, h), np.float32), []
    for t, column in enumerate(bytes_in):
        x, r = inputs[column], state @ recurrent
        gates = _sigmoid(x[:, : 2 * h] + r[:, : 2 * h])
        update, reset = gates[:, :h], gates[:, h:]
        new = np.tanh(x[:, 2 * h :] + reset * r[:, 2 * h :])
        steps.append((state, update, reset, new, r[:, 2 * h :]))
        state = new + update * (state - new)
        states[t] = state
    return states, steps


def layer_gradients(bytes_in: np.ndarray, recurrent: np.ndarray, steps: list[tuple], d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagation through time: gradients of a layer's two weight tables."""
    h = recurrent.shape[0]
    d_inputs, d_recurrent = np.zeros((256, 3 * h), np.float32), np.zeros_like(recurrent)
    d_state = np.zeros_like(d_states[0])
    for t in range(len(bytes_in) - 1, -1, -1):
        state, update, reset, new, r = steps[t]
        d_state = d_state + d_states[t]
        d_new = d_state * (1 - update) * (1 - new * new)
        d_update = d_state * (state - new) * update * (1 - update)
        d_reset = d_new * r * reset * (1 - reset)
        d_x = np.hstack([d_update, d_reset, d_new])
        d_r = np.hstack([d_update, d_reset, d_new * reset])
        np.add.at(d_inputs, bytes_in[t], d_x)
        d_recurrent += state.T @ d_r
        d_state = d_state * update + d_r @ recurrent.T
    return d_inputs, d_recurrent


class Scan:
    """One layer for prediction only: the gates' tables lie apart and constants are folded in."""

    def __init__(self, inputs: np.ndarray, recurrent: np.ndarray):
        h = recurrent.shape[0]
        halves = np.array([0.5, 0.5, 1], np.float32)[:, None, None]  # a sigmoid is a tanh of half its input
        self.inputs = np.ascontiguousarray(inputs.reshape(256, 3, h).transpose(1, 0, 2) * halves)
        self.recurrent = np.ascontiguousarray(recurrent.reshape(h, 3, h).transpose(1, 0, 2) * np.float32(0.5))

    def states(self, bytes_in: np.ndarray, backwards: bool) -> np.ndarray:
        """The same states as ``run_layer``, at their bytes' places."""
        steps, spans = bytes_in.shape
        h = self.recurrent.shape[1]
        out = np.empty((steps, spans, h), np.float32)
        x, r, change = np.empty((3, spans, h), np.float32), np.empty((3, spans, h), np.float32), np.empty((spans, h), np.float32)
        state = np.zeros((spans, h), np.float32)
        for t in range(steps - 1, -1, -1) if backwards else range(steps):
            for gate in range(3):
                np.take(self.inputs[gate], bytes_in[t], axis=0, out=x[gate], mode="clip")
            np.matmul(state, self.recurrent, out=r)
            gates, new = x[:2], x[2]
            gates += r[:2]
            np.tanh(gates, out=gates)
            new += r[2]
            r[2] *= gates[1]
            new += r[2]
            np.tanh(new, out=new)
            np.subtract(state, new, out=change)
            change *= 0.5
            state = out[t]
            np.add(new, change, out=state)
            change *= gates[0]
            state += change
        return out


@dataclass
class Network:
    languages: list[str]
    weights: list[np.ndarray]  # inputs and recurrent weights forwards, the same backwards, output, output bias

    def __post_init__(self):
        if self.languages:
            self.ahead, self.back = Scan(*self.weights[:2]), Scan(*self.weights[2:4])

    def position_probabilities(self, bytes_in: np.ndarray) -> np.ndarray:
        """Language probabilities of every byte: (languages, steps, spans)."""
        index = bytes_in.astype(np.intp)
        output, bias = self.weights[4:]
        h = len(output) // 2
        flat = lambda states: states.reshape(-1, h).T
        values = output[:h].T @ flat(self.ahead.states(index, False))
        values += output[h:].T @ flat(self.back.states(index, True))
        values += bias[:, None]
        values -= values.max(axis=0)
        np.exp(values, out=values)
        values /= values.sum(axis=0)
        return values.reshape(-1, *bytes_in.shape)

    def document_probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Mean probabilities over all bytes of each text (zeros for an empty one)."""
        counts = [-(-len(t) // SPAN) for t in texts]
        spans = np.frombuffer(b"".join(t.ljust(n * SPAN, b" ") for t, n in zip(texts, counts)), np.uint8).reshape(-1, SPAN)
        owner = np.repeat(np.arange(len(texts)), counts)
        inside = np.full(len(spans), SPAN)
        inside[[end - 1 for end, n in zip(np.cumsum(counts), counts) if n]] = [(len(t) - 1) % SPAN + 1 for t in texts if t]
        total = np.zeros((len(texts), len(self.languages)))
        for at in range(0, len(spans), SPANS_AT_ONCE):
            part = slice(at, at + SPANS_AT_ONCE)
            probabilities = self.position_probabilities(np.ascontiguousarray(spans[part].T))
            probabilities *= np.arange(SPAN)[:, None] < inside[part]
            np.add.at(total, owner[part], probabilities.sum(axis=1).T)
        return total / np.maximum([[len(t)] for t in texts], 1)


def train(texts: list[str], labels: list[str], epochs: int = 4, batch: int = 256, rate: float = 0.01, seed: int = 1) -> Network:
    """Fit a network to labelled excerpts with Adam; the same input gives the same network."""
    languages = sorted(set(labels))
    rnd = np.random.default_rng(seed)
    spans, answers = [], []
    for text, label in zip(texts, labels):
        data = text.encode()
        for at in range(0, max(1, len(data) - SPAN + 1), SPAN):
            spans.append(data[at : at + SPAN].ljust(SPAN, b" "))
            answers.append(languages.index(label))
    rows, answers = np.frombuffer(b"".join(spans), np.uint8).reshape(-1, SPAN), np.array(answers)
    start = lambda *shape: (rnd.standard_normal(shape) * 0.3).astype(np.float32)
    k = len(languages)
    weights = [start(256, 3 * HIDDEN), start(HIDDEN, 3 * HIDDEN), start(256, 3 * HIDDEN), start(HIDDEN, 3 * HIDDEN), start(2 * HIDDEN, k), np.zeros(k, np.float32)]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    # Every language weighs the same, however many excerpts it has.
    share = len(answers) / (k * np.bincount(answers, minlength=k))
    step = 0
    for _ in range(epochs):
        for part in np.array_split(rnd.permutation(len(rows)), -(-len(rows) // batch)):
            x, y = rows[part].T, answers[part]
            ahead, steps_ahead = run_layer(x, *weights[:2])
            back, steps_back = run_layer(x[::-1], *weights[2:4])
            states = np.concatenate([ahead, back[::-1]], axis=2)
            error = _softmax(states @ weights[4] + weights[5])
            error[:, np.arange(len(y)), y] -= 1
            error *= (share[y] / (len(y) * SPAN)).astype(np.float32)[None, :, None]
            d_states = error @ weights[4].T
            gradients = [
                *layer_gradients(x, weights[1], steps_ahead, d_states[:, :, :HIDDEN]),
                *layer_gradients(x[::-1], weights[3], steps_back, d_states[::-1, :, HIDDEN:]),
                np.tensordot(states, error, axes=([0, 1], [0, 1])), error.sum(axis=(0, 1)),
            ]
            step += 1
            for w, g, m, s in zip(weights, gradients, mean, square):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return Network(languages, weights)


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = 400, excerpt: int = 320) -> Network:
    """Train on at most ``per_language`` excerpts of each language, ``excerpt`` characters each.

    Documents and the places of their excerpts are chosen by hashes, so the choice is repeatable and
    spread over the table.  Rows with a null text or language are left out; if none are left, the
    network knows no languages.
    """
    text, at = F.col(text_col), F.xxhash64(id_col, F.lit("excerpt"))
    chosen = labelled.where(F.col(lang_col).isNotNull() & text.isNotNull()).select(
        F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("draw"),
        F.substring(text, F.pmod(at, F.greatest(F.length(text) - excerpt, F.lit(1))).cast("int") + 1, F.lit(excerpt)).alias("text"),
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    rows = chosen.withColumn("place", place).where(F.col("place") <= per_language).orderBy("lang", "place").collect()
    if not rows:
        return Network([], [])
    return train([r.text for r in rows], [r.lang for r in rows])


def identify(text: Column, network: Network) -> Column:
    """Language (``lang``) and its probability (``score``) of a text column.

    A text that is null or has no letter is ``und`` with score 0, and so is every text for a
    network that knows no languages.
    """
    if not network.languages:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))

    @F.arrow_udf(PREDICTION)
    def run(texts: pa.Array) -> pa.Array:
        found: list[tuple[str, float]] = []
        for some in batched(each_text(texts), ROWS_AT_ONCE):
            shares = network.document_probabilities([t.encode() if LETTER.search(t) else b"" for t in some])
            for row, best in zip(shares, shares.argmax(axis=1)):
                found.append((network.languages[best], min(row[best], 1.0)) if row[best] else (UNKNOWN, 0.0))
        lang, score = zip(*found) if found else ((), ())
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

    # Not repeated for each use: Spark would otherwise run the network again in a filter on its result.
    return run.asNondeterministic()(text)
