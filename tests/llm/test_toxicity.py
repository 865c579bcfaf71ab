"""The toxicity network: its derivatives, held-out accuracy, and odd rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quotebars.llm.toxicity import STRIDE, WINDOW, Network, fit_toxicity_model, score_toxicity, windows_of


def test_derivatives_equal_finite_differences():
    texts = ["a b c rude word " * 9, "x y z " * 20, "", "good day to you all"] * 2  # made up for the test
    labels, found = np.array([1, 0, 0, 1] * 2), windows_of(pa.array(texts))
    net = Network(found.hashes[:5])
    net.weights = {k: v.astype(float) for k, v in net.weights.items()}
    marks = labels[found.texts]
    slopes = net.gradients(found, np.arange(len(found.texts)), marks)
    loss = lambda: np.log1p(np.exp(-net.scores(found).astype(float) * (2 * marks - 1))).mean()
    for name, weight in net.weights.items():
        flat, place = weight.reshape(-1), int(np.abs(slopes[name]).argmax())
        flat[place] += 1e-3
        above = loss()
        flat[place] -= 2e-3
        below = loss()
        flat[place] += 1e-3
        assert slopes[name].reshape(-1)[place] == pytest.approx((above - below) / 2e-3, rel=0.02, abs=1e-5), name


def test_windows_cover_every_word_and_overlap():
    words = [f"w{k}" for k in range(WINDOW + 3 * STRIDE + 1)]
    found = windows_of(pa.array([" ".join(words), None, "one"]))
    assert found.texts.tolist() == [0] * 5 + [1, 2]
    none = len(found.hashes)
    assert set(found.places[:5].reshape(-1).tolist()) | set(found.places[6].tolist()) == set(range(none + 1))
    assert (found.places[0, STRIDE:] == found.places[1, : WINDOW - STRIDE]).all() and (found.places[5] == none).all()


def test_held_out_documents(spark):
    """Made-up texts: some hold one rude word somewhere, at times misspelled."""
    random, rude = np.random.default_rng(2), ["blockhead", "blockheads", "nitwit", "nitwits"]
    plain = [f"{a}{b}" for a in ("sun", "tree", "lake", "wind", "stone") for b in ("", "s", "ly", "ing", "less", "ward")]
    rows, marks = [], []
    for i in range(900):
        words = list(random.choice(plain, int(random.integers(5, 200))))
        if i % 3 == 0:
            words.insert(int(random.integers(len(words))), str(random.choice(rude)))
        rows.append((i, " ".join(words), "made up"))
        marks.append((i, int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame(marks, "doc_id long, toxic int")
    network = fit_toxicity_model(docs, labels.where("doc_id < 700"), sample=250)
    found = score_toxicity(docs, network).where("doc_id >= 700").join(labels, "doc_id")
    right = found.where((F.col("score") >= 0.5).cast("int") == F.col("toxic")).count()
    assert right >= 0.95 * found.count()


def test_odd_rows_and_one_class(spark, odd_docs):
    labels = spark.createDataFrame([(1, 0), (2, None), (None, 1)], "doc_id long, toxic int")
    for marks in (labels, labels.limit(0)):
        found = score_toxicity(odd_docs, fit_toxicity_model(odd_docs, marks)).collect()
        assert len(found) == odd_docs.count() and all(0 <= r["score"] < 0.5 for r in found)
    assert score_toxicity(odd_docs.limit(0), Network(np.zeros(0, np.uint64))).count() == 0
