"""The filter audit and hard-negative mining, against brute force."""

from __future__ import annotations

import math
import re
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotebars.llm.filter_audit import audit_filters, shapley_weights, tally_text_filters
from quotebars.llm.hard_negatives import mine_hard_negatives

LETTERS = "ABCDE"


def fails(text: str, repeated: bool) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    checks = [
        len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        bool(re.search(r"[#$%&*|]", text)), repeated,
    ]
    return {letter for letter, failed in zip(LETTERS, checks) if failed}


def audited(docs: list[tuple], labels: dict[int, tuple]) -> dict[tuple, list[int]]:
    """Apply the filters in every order, one document at a time."""
    seen, failed = set(), []
    for doc_id, text, lang in sorted(docs, key=lambda d: d[0]):
        failed.append((lang or "", fails(text or "", (text or "") in seen), labels.get(doc_id, (0, 0))))
        seen.add(text or "")
    out = {}
    for part in {f[0] for f in failed}:
        own, shares = [f for f in failed if f[0] == part], dict.fromkeys(LETTERS, 0)
        for order in map("".join, permutations(LETTERS)):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [f for f in left if letter in f[1]]
                left = [f for f in left if letter not in f[1]]
                shares[letter] += len(gone)
                out[part, order, step] = [
                    len(left), len(gone), sum(letter in f[1] for f in own) - len(gone), sum(f[1] == {letter} for f in own),
                    sum(f[2][0] == 1 for f in gone), sum(f[2][1] == 1 for f in gone),
                ]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shares[order[step - 1]])
    return out


def test_filter_audit_equals_running_every_order(spark):
    long = " ".join(f"w{k}" for k in range(230))  # made up for the test, like all texts here
    texts = [
        (1, long, "en"), (2, long, "de"), (3, None, "en"), (4, "", None), (5, "few words", "en"), (6, "a " * 300, "en"), (7, "ABC " * 250, "de"),
        (8, f"{long} #1", "de"), (9, long.upper(), "en"), (10, "\x0b " + long, "fr"), (11, "few words", "en"), (12, f"{long} $ " + "X" * 400, "de"),
    ]
    marks = {1: (1, 0), 2: (1, 1), 5: (0, 1), 7: (1, None), 11: (None, 1)}
    docs = spark.createDataFrame([(*t, "made up", 3) for t in texts], "doc_id long, text string, lang string, part string, fails int")
    labels = spark.createDataFrame([(k, *v) for k, v in marks.items()], "doc_id long, quality int, toxic int")
    found = audit_filters(tally_text_filters(docs, labels), LETTERS, {"good_lost": "good", "toxic_lost": "toxic"})
    assert {(r[0], r[1], r[2]): list(r[3:]) for r in found.collect()} == audited(texts, marks)
    assert audit_filters(tally_text_filters(docs.limit(0), labels.limit(0)), LETTERS, {"good_lost": "good"}).count() == 0


def test_shapley_weights_are_those_of_all_orders():
    for n in (2, 3, 5):
        for i, weights in enumerate(shapley_weights(n)):
            exact = [0] * (1 << n)
            for order in permutations(range(n)):
                before = sum(1 << f for f in order[: order.index(i)])
                exact[before] -= 1
                exact[before | 1 << i] += 1
            assert weights[1:] == exact[1:]  # an empty coalition removes nothing


def mined(rows: list[tuple], each: int, scale: int = 256) -> set[tuple]:
    """Hard negatives by comparing every pair."""
    usable = {i: (label, [math.floor(x * scale) for x in v]) for i, v, label in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a, (label, anchor) in usable.items():
        if a % each:
            continue
        scores = sorted((-sum(x * y for x, y in zip(anchor, v)), i, own) for i, (own, v) in usable.items() if i != a)
        for minus, positive, _ in [s for s in scores if s[2] == label][:5]:
            fitting = [s for s in scores if s[2] != label and -30 * minus <= -100 * s[0] <= -90 * minus][:10]
            out |= {(a, positive, rank, i, -minus, -score) for rank, (score, i, _) in enumerate(fitting, 1)}
    return out


@pytest.mark.parametrize("size", [1, 3000])
def test_hard_negatives_equal_all_pairs(spark, size):
    random = np.random.default_rng(5)
    centres = random.normal(size=(4, 6))
    rows = []
    for i in range(900):
        label = int(random.integers(4))
        vector = (centres[label] * 0.3 + random.normal(size=6) * 0.4 + 0.2).astype(np.float32) * size
        rows.append((i, [float(x) for x in vector], label))
    rows += [(1000 + i, rows[20][1], i % 3) for i in range(60)]  # copies of one vector tie
    rows += [(2000, None, 1), (2010, [1.0] * 6, None), (2020, [1.0, None] * 3, 1), (2030, [float("nan")] * 6, 1), (2040, [float("inf")] * 6, 2), (2050, [0.0] * 6, 2)]
    vectors = spark.createDataFrame([(*r, "made up") for r in rows], "vec_id long, embedding array<float>, label int, score string")
    found = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in found.collect()} == mined(rows, 10)
    assert found.count() == len(mined(rows, 10))
    assert mine_hard_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0
