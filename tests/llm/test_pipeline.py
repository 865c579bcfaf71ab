"""The corpus pipeline's stages on a small made-up corpus with columns of awkward names."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from quotebars.llm.tables import written

COLUMNS = "doc_id long, text string, lines string, stays int, numbers int, nth int, kept_numbers string, n_chars int"


def sentences(seed: int, n: int) -> str:
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcdefghijklmnoprstuvwyz") for _ in range(draw.randint(3, 8)))
    return "\n".join(" ".join(word() for _ in range(12)) + "." for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder, shared = str(tmp_path_factory.mktemp("corpus")), "This notice stands at the end of several documents and says little."
    passage = sentences(90, 3)
    texts = {
        1: sentences(1, 20), 2: sentences(1, 20) + " indeed", 3: sentences(3, 15) + "\n" + shared, 4: shared + "\n" + sentences(4, 15),
        5: passage + "\n" + sentences(5, 5), 6: "too short", 7: None, 8: "", 9: "again and again and " * 60, 10: sentences(10, 700),
    }
    rows = [(i, t, "x", 1, 2, 3, "y", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("b1", passage), ("b2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_effect(spark, corpus, tokenizer):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    whole, left = {r["doc_id"]: r["text"] for r in docs.collect()}, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, corpus), "stage")
        assert docs.dtypes == spark.read.parquet(f"{corpus}/documents.parquet").dtypes, name
        assert docs.where("lines <> 'x' OR stays <> 1 OR numbers <> 2 OR nth <> 3 OR kept_numbers <> 'y' OR n_chars <> length(text)").count() == 0
        left.append({r["doc_id"]: r["text"] for r in docs.collect()})
    quality, lines, near, clean = left
    assert set(quality) == {1, 2, 3, 4, 5, 10} and all(quality[i] == whole[i] for i in quality)
    assert "notice" in lines[3] and "notice" not in lines[4]  # the first document keeps the line
    assert set(lines) - set(near) <= {2} and set(near) - set(clean) == {5}
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, corpus).collect()
    assert {r["doc_id"] for r in packed} == set(clean)
    assert [tuple(r)[:2] for r in sorted(corpus_pipeline.run(spark, corpus).collect())] == [tuple(r)[:2] for r in sorted(packed)]


def test_an_empty_corpus(spark, tmp_path, corpus):
    spark.read.parquet(f"{corpus}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{corpus}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
