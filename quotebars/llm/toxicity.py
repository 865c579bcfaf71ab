"""Toxicity scores from a small recurrent network that reads every part of a text.

A text is read in overlapping windows of words.  Each word enters with two
learned vectors, one of the word if it is known and one of its character
trigrams.  A gated recurrent network runs over a window in both directions, an
attention query weighs the positions, and a linear layer turns their mean into
a score.  The most toxic window speaks for the text, in training as well:
there, each text teaches by its own highest windows.  All of it is numpy.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from quotebars.llm.text import PLAIN_WORD, Words, per_slice

#: Words of a window, and between the starts of two windows.
WINDOW, STRIDE = 32, 24
#: Size of each direction's state, of a word's vector and of its trigrams' vector.
STATE, WORD, CHARS = 8, 8, 8
TRIGRAMS = 1 << 12
#: Labelled texts of each class that a model is fitted on at most.
SAMPLE = 1500
#: A word has a vector of its own if it occurs in so many texts of the sample.
KNOWN = 4
STEPS, BATCH, RATE, DECAY = 500, 128, 0.015, 1e-4
#: Windows scored at once.
TOGETHER = 1024


@dataclass
class Windows:
    """The words of some texts, each different one once, and the windows that hold them."""

    hashes: np.ndarray  # different words
    trigrams: np.ndarray  # their trigrams, word by word
    bounds: np.ndarray  # where each word's trigrams start
    places: np.ndarray  # one row for each window: which word stands where; len(hashes) where none does
    texts: np.ndarray  # the text of each window, ascending


def windows_of(column: pa.Array) -> Windows:
    """Cut texts into windows; one without words is one empty window."""
    words = Words(column, PLAIN_WORD)
    hashes, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    starts, sizes = words.starts[first], words.ends[first] - words.starts[first]
    # each word between two blanks, so that it has as many trigrams as bytes
    ends = np.cumsum(sizes + 2)
    letters = np.zeros(int(ends[-1]) if len(ends) else 0, np.int64)
    inside = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    spelled = words.data[np.repeat(starts, sizes) + inside].astype(np.int64)
    letters[np.repeat(ends - sizes - 1, sizes) + inside] = np.where((spelled >= 65) & (spelled <= 90), spelled + 32, spelled)
    middle = np.repeat(ends - sizes - 1, sizes) + inside
    codes = (letters[middle - 1] << 16 | letters[middle] << 8 | letters[middle + 1]) * 0x9E3779B1 >> 15 & (TRIGRAMS - 1)

    counts = np.diff(words.bounds)
    n_windows = np.maximum(0, -(-(counts - WINDOW) // STRIDE)) + 1
    texts = np.repeat(np.arange(len(counts)), n_windows)
    nth = np.arange(len(texts)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
    places = (words.bounds[texts] + nth * STRIDE)[:, None] + np.arange(WINDOW)
    missing = places >= words.bounds[texts + 1][:, None]
    which = np.append(which, len(hashes)).astype(np.int32)
    return Windows(hashes, codes, np.append(0, np.cumsum(sizes)), which[np.where(missing, len(which) - 1, places)], texts)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    out = np.exp(-x)
    out += 1
    return np.reciprocal(out, out=out)


def _gates(x: np.ndarray, state: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """One step of a gated recurrent unit on columns: the new state, and what its derivative takes."""
    n = len(state)
    passed = weights[:, :n] @ state + weights[:, n:]
    both = _sigmoid(x[: 2 * n] + passed[: 2 * n])
    reset, keep = both[:n], both[n:]
    fresh = np.tanh(x[2 * n :] + reset * passed[2 * n :])
    return fresh + keep * (state - fresh), reset, keep, fresh, passed[2 * n :]


def _add_rows(table: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """Add each of ``rows`` to the row of ``table`` that ``at`` names, repeats included."""
    if len(at):
        order = np.argsort(at, kind="stable")
        firsts = np.flatnonzero(np.append(True, np.diff(at[order]) > 0))
        table[at[order][firsts]] += np.add.reduceat(rows[order], firsts)


class Network:
    """Weights by name; ``known`` holds the hashes of the words with a vector of their own."""

    def __init__(self, known: np.ndarray, seed: int = 3) -> None:
        random = np.random.default_rng(seed)
        normal = lambda *shape, scale: (random.normal(size=shape) * scale).astype(np.float32)
        self.known, self.shift = known, 0.0
        self.weights = {
            "words": normal(len(known) + 1, WORD, scale=0.3),
            "trigrams": normal(TRIGRAMS, CHARS, scale=0.3),
            "inputs": normal(WORD + CHARS + 1, 6 * STATE, scale=0.4),
            "forward": normal(3 * STATE, STATE + 1, scale=0.3),
            "backward": normal(3 * STATE, STATE + 1, scale=0.3),
            "attention": normal(2 * STATE, scale=0.3),
            "output": normal(2 * STATE + 1, scale=0.3),
        }

    def vectors(self, found: Windows, some: np.ndarray | slice = slice(None)) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Input vectors of different words (the last, for no word, is zero), with the rows of the tables they came from."""
        some = np.arange(len(found.hashes) + 1)[some]
        real = some[some < len(found.hashes)]
        at = np.minimum(np.searchsorted(self.known, found.hashes[real]), max(0, len(self.known) - 1))
        own = np.where(self.known[at] == found.hashes[real], at + 1, 0) if len(self.known) else np.zeros(len(real), int)
        sizes = (found.bounds[real + 1] - found.bounds[real]).astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        trigrams = found.trigrams[np.arange(int(sizes.sum())) + np.repeat(found.bounds[real] - starts, sizes)]
        table = np.zeros((len(some), WORD + CHARS + 1), np.float32)
        if len(real):
            table[: len(real), :WORD] = self.weights["words"][own]
            table[: len(real), WORD:-1] = np.add.reduceat(self.weights["trigrams"][trigrams], starts) / np.sqrt(sizes)[:, None]
        table[:, -1] = 1
        return table, own, trigrams, sizes

    def read(self, inputs: np.ndarray, places: np.ndarray, empty: int, trace: list | None = None) -> np.ndarray:
        """Scores of windows (rows of ``places``) whose words have the gate inputs ``inputs``; ``trace`` gets the steps."""
        steps, n = places.T, len(places)
        states = np.empty((2, WINDOW, STATE, n), np.float32)
        kept = []
        for side, name in enumerate(("forward", "backward")):
            own, state = np.ascontiguousarray(inputs[:, 3 * STATE * side : 3 * STATE * (side + 1)]), np.zeros((STATE, n), np.float32)
            for t in range(WINDOW) if side == 0 else reversed(range(WINDOW)):
                before = state
                state, *gates = _gates(np.ascontiguousarray(own[steps[t]].T), state, self.weights[name])
                states[side, t] = state
                if trace is not None:
                    kept.append((side, t, before, *gates))
        query = self.weights["attention"].reshape(2, STATE)
        looks = np.einsum("sh,sthn->tn", query, states, optimize=True)
        looks = np.where(steps == empty, -30, looks)
        looks = np.exp(looks - looks.max(0))
        looks /= looks.sum(0)
        summary = np.einsum("tn,sthn->shn", looks, states, optimize=True).reshape(2 * STATE, n)
        if trace is not None:
            trace.append((kept, states, looks, summary))
        return self.weights["output"][:-1] @ summary + self.weights["output"][-1]

    def scores(self, found: Windows) -> np.ndarray:
        """The score of every window."""
        inputs = self.vectors(found)[0] @ self.weights["inputs"]
        parts = [self.read(inputs, found.places[k : k + TOGETHER], len(found.hashes)) for k in range(0, len(found.places), TOGETHER)]
        return np.concatenate(parts) if parts else np.zeros(0, np.float32)

    def gradients(self, found: Windows, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Derivatives of the mean logistic loss of some windows, by back-propagation through time."""
        some, places = np.unique(found.places[windows], return_inverse=True)
        if some[-1] != len(found.hashes):
            some = np.append(some, len(found.hashes))
        table, own, trigrams, sizes = self.vectors(found, some)
        places, trace = places.reshape(len(windows), WINDOW), []
        logits = self.read(table @ self.weights["inputs"], places, len(some) - 1, trace)
        kept, states, looks, summary = trace[0]
        error = ((_sigmoid(logits) - labels) / len(windows)).astype(np.float32)
        out = {k: np.zeros_like(v) for k, v in self.weights.items()}
        out["output"][:-1], out["output"][-1] = summary @ error, error.sum()
        to_summary = (self.weights["output"][:-1, None] * error).reshape(2, STATE, -1)
        to_looks = np.einsum("shn,sthn->tn", to_summary, states, optimize=True)
        to_looks = looks * (to_looks - (looks * to_looks).sum(0))
        out["attention"] = np.einsum("tn,sthn->sh", to_looks, states, optimize=True).reshape(-1)
        to_states = looks[None, :, None] * to_summary[:, None] + to_looks[None, :, None] * self.weights["attention"].reshape(2, 1, STATE, 1)
        to_steps = np.empty((2, WINDOW, len(windows), 3 * STATE), np.float32)
        carried = np.zeros((2, STATE, len(windows)), np.float32)
        for side, t, before, reset, keep, fresh, passed in reversed(kept):
            weights, name = self.weights[("forward", "backward")[side]], ("forward", "backward")[side]
            to_state = to_states[side, t] + carried[side]
            to_fresh = to_state * (1 - keep) * (1 - fresh**2)
            to_keep = to_state * (before - fresh) * keep * (1 - keep)
            to_reset = to_fresh * passed * reset * (1 - reset)
            to_x = np.concatenate([to_reset, to_keep, to_fresh])
            to_passed = np.concatenate([to_reset, to_keep, to_fresh * reset])
            out[name][:, :STATE] += to_passed @ before.T
            out[name][:, STATE] += to_passed.sum(1)
            carried[side] = to_state * keep + weights[:, :STATE].T @ to_passed
            to_steps[side, t] = to_x.T
        to_inputs = np.zeros((len(some), 6 * STATE), np.float32)
        _add_rows(to_inputs, places.T.reshape(-1), np.concatenate(to_steps.reshape(2, -1, 3 * STATE), axis=1))
        out["inputs"] = table.T @ to_inputs
        to_table = (to_inputs @ self.weights["inputs"].T)[: len(own)]
        _add_rows(out["words"], own, to_table[:, :WORD])
        _add_rows(out["trigrams"], trigrams, np.repeat(to_table[:, WORD:-1] / np.sqrt(sizes)[:, None], sizes, axis=0))
        return out


def _highest(scores: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """The place of each text's highest score."""
    order = np.lexsort((scores, texts))
    return order[np.append(np.flatnonzero(np.diff(texts[order])), len(order) - 1)] if len(order) else order


def fit(texts: list[str | None], toxic: list[int], share: float | None = None, steps: int = STEPS) -> Network:
    """Train a network; ``share`` is the share of toxic texts where it will be used, if not that of ``toxic``.

    With texts of one class only, or none, every text scores the same.
    """
    if len(set(toxic)) < 2:
        net = Network(np.zeros(0, np.uint64))
        net.weights["output"][:] = 0
        net.shift = 4.0 if 1 in toxic else -4.0
        return net
    labels = np.array(toxic, np.float32)
    found, random = windows_of(pa.array(texts, pa.string())), np.random.default_rng(11)
    pairs = np.unique(np.stack([np.repeat(found.texts, WINDOW), found.places.reshape(-1)]), axis=1)[1]
    net = Network(found.hashes[np.bincount(pairs, minlength=len(found.hashes) + 1)[:-1] >= KNOWN])
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.weights.items()}
    step = 0
    while step < steps:
        # at first any window stands for its text, then the highest
        marks = net.scores(found) if step > steps / 8 else random.random(len(found.texts))
        chosen = np.unique(np.concatenate([_highest(marks, found.texts), _highest(random.random(len(found.texts)), found.texts)[labels == 0]]))
        # both classes weigh alike
        per_class = [chosen[labels[found.texts[chosen]] == c] for c in (0, 1)]
        mixed = np.stack([np.resize(random.permutation(c), max(map(len, per_class))) for c in per_class], 1).reshape(-1)
        for batch in (mixed[k : k + BATCH] for k in range(0, len(mixed), BATCH)):
            step += 1
            rate = RATE * min(1, max(0.05, 2 * (1 - step / steps)))
            for name, slope in net.gradients(found, batch, labels[found.texts[batch]]).items():
                mean, square = moments[name]
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                weight = net.weights[name]
                weight -= rate * (mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6) + DECAY * weight)
    share = min(max(labels.mean() if share is None else share, 1e-3), 1 - 1e-3)
    net.shift = float(np.log(share / (1 - share)))
    return net


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Network:
    """Fit on ``docs`` (``doc_id``, ``text``) by ``labels`` (``doc_id``, ``toxic``: 0 or 1).

    At most ``sample`` whole texts of each class take part, those with the
    smallest hash of their id.  Rows without id or label are passed over; of
    several labels of one id the larger counts.  One task trains, and only
    the network comes to the driver.
    """
    marks = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["n"] for r in marks.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    place = F.xxhash64("doc_id")
    # few more than needed pass the limit on the hash, so that little is sorted
    wanted = {c: min(1.0, (1.2 * sample + 50) / n) for c, n in sizes.items()}
    classes = [marks.where((F.col("toxic") == c) & (place / 2.0**63 < 2 * share - 1)).orderBy(place).limit(sample) for c, share in wanted.items()]
    if not classes:
        return fit([], [])
    picked = classes[0] if len(classes) == 1 else classes[0].unionByName(classes[1])
    share = sizes.get(1, 0) / sum(sizes.values())

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches([b for b in batches if b.num_rows] or [pa.record_batch([[], []], names=["text", "toxic"])])
        net = fit(table.column("text").to_pylist(), table.column("toxic").to_pylist(), share)
        yield pa.record_batch([pa.array([pickle.dumps(net)], pa.binary())], names=["network"])

    # two numbers for each of a bounded count of rows: small enough to send to every task
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").repartition(1).sortWithinPartitions("doc_id", "text")
    return pickle.loads(texts.select("text", "toxic").mapInArrow(train, "network binary").first()["network"])


def score_toxicity(docs: DataFrame, network: Network) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ...) as ``(doc_id, score, n_windows, worst_word)``.

    ``score`` is the chance from 0 to 1 that the text is toxic, judged by its
    worst window, which starts at word ``worst_word`` (from 0).  A text
    without words, or null, is one window without words.  Each row is scored
    by itself.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)
    key = docs.schema["doc_id"].dataType.simpleString()

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = windows_of(batch.column("text"))
        scores = shared.value.scores(found)
        worst, first = _highest(scores, found.texts), np.searchsorted(found.texts, np.arange(batch.num_rows))
        chance = _sigmoid(scores[worst].astype(float) + shared.value.shift)
        columns = [chance, np.bincount(found.texts, minlength=batch.num_rows), (worst - first) * STRIDE]
        return pa.record_batch([batch.column("doc_id"), *map(pa.array, columns)], names=["doc_id", "score", "n_windows", "worst_word"])

    return docs.select("doc_id", "text").mapInArrow(per_slice(work, "text"), f"doc_id {key}, score double, n_windows long, worst_word long")
