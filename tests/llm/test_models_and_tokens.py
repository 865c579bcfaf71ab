"""Token files, packing, languages, URLs and licences."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quotebars.llm.language import fit, fit_language_model, identify_language
from quotebars.llm.licenses import NOTICES, Templates, scan_licenses
from quotebars.llm.packing import packed_documents, packing_plan
from quotebars.llm.range_coder import decode, encode
from quotebars.llm.token_store import read_token_ids, write_token_ids
from quotebars.llm.tokens import ChunkEncoder
from quotebars.llm.url_filter import judge_urls


@pytest.mark.parametrize("ids", [[], [5], [0] * 5000, [131071] * 3000, list(range(700)) * 9])
def test_range_coder_round_trip(ids):
    ids = np.array(ids, np.uint32)
    assert (decode(len(ids), *encode(ids)) == ids).all()


def test_frequent_ids_take_few_bits():
    """Made-up ids without order, half of them one of four: about 9 bits each are needed."""
    rng = np.random.default_rng(5)
    ids = np.where(rng.random(400_000) < 0.5, rng.integers(0, 4, 400_000) * 9000, rng.integers(0, 16384, 400_000)).astype(np.uint32)
    width, sizes, checks, words = encode(ids)
    assert 32 * len(words) < 10.5 * len(ids)
    assert (decode(len(ids), width, sizes, checks, words) == ids).all()


def test_words_that_come_again_are_tokenized_once(tokenizer):
    """Made-up texts in which few words come again and again, in several spellings."""
    texts = ["Ab ab, AB!", None, "", " \n", "ab\tété 漢字 x<|endoftext|>y don't 12", "ß÷Ü 'S ab, 漢字"] * 50
    encoder, model, asked = ChunkEncoder(tokenizer), Tokenizer.from_file(tokenizer), []

    class Counted:
        def tokenize(self, word):
            asked.append(word)
            return model.model.tokenize(word)

    encoder._model = Counted()
    ids, lengths = encoder.encode_column(pa.array(texts).slice(1))
    expected = [model.encode(t or "", add_special_tokens=False).ids for t in texts[1:]]
    assert lengths.tolist() == [len(x) for x in expected] and ids.tolist() == [i for x in expected for i in x]
    assert asked and len(asked) == len(set(asked))


def test_damaged_block_is_refused():
    width, sizes, checks, words = encode(np.arange(3000, dtype=np.uint32))
    words[5] ^= 1
    with pytest.raises(ValueError):
        decode(3000, width, sizes, checks, words)


def test_token_files_hold_every_text(spark, odd_docs, tokenizer, tmp_path):
    write_token_ids(odd_docs, tokenizer, 2, f"{tmp_path}/ids")
    model, start = Tokenizer.from_file(tokenizer), 0
    found = sorted(read_token_ids(spark, f"{tmp_path}/ids").collect(), key=lambda r: r.start)
    rows = sorted(((r.doc_id, r.text) for r in odd_docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0))
    assert len(found) == len(rows)
    for r, (doc_id, text) in zip(found, rows):
        ids = [*model.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r.doc_id, r.start, r.n_tokens, r.ids) == (doc_id, start, len(ids), ids)
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_packing_is_gapless_and_tight(odd_docs, tokenizer):
    found = sorted(packed_documents(odd_docs, tokenizer, size=512).collect(), key=lambda r: (r.sequence_id, r.offset))
    at = {}
    for r in found:
        assert r.offset == at.get(r.sequence_id, 0)
        at[r.sequence_id] = r.offset + r.length
    assert max(at.values()) <= 512 and len(at) == -(-sum(r.length for r in found) // 512)


def test_packing_plan_uses_every_length_once():
    plan = list(packing_plan({6: 3, 5: 2, 4: 3, 1: 1}, 10))
    assert sum(n for _, n in plan) == 5
    assert {k: sum(c[k] * n for c, n in plan) for k in (6, 5, 4, 1)} == {6: 3, 5: 2, 4: 3, 1: 1}


def test_held_out_languages(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = fit_language_model(docs.where("doc_id % 4 <> 2"))
    found = identify_language(docs, model).join(docs, "doc_id").where("doc_id % 4 = 2 AND lang IS NOT NULL")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()


def test_texts_without_letters_or_labels(spark, odd_docs):
    found = {r.doc_id: r.lang_pred for r in identify_language(odd_docs, fit(["one two", "uno dos"], ["en", "es"])).collect()}
    assert [found[k] for k in (4, 5, 6, 13)] == ["und"] * 4 and found[7] == "en"
    assert {r.lang_pred for r in identify_language(odd_docs, fit([], [])).collect()} == {"und"}


def test_urls(spark):
    urls = ["https://A.example.org/es/1?x", "http://example.org/en/12", "ftp://x.org/a#b", "no scheme", None, "http://a.com/de/", "http://notorg/", "http://org", "http://b.net/de/7"]
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert [(found[k].host, found[k].path, found[k].rule) for k in range(9)] == [
        ("a.example.org", "/es/1", "example.org/es/"), ("example.org", "/en/12", "example.org/en/1"), ("x.org", "/a", "org/"),
        ("", "", None), ("", "", None), ("a.com", "/de/", "com/de/"), ("notorg", "/", None), ("org", "", None), ("b.net", "/de/7", None),
    ]
    assert [found[k].verdict for k in (0, 1, 2, 5)] == ["block", "block", "allow", "block"]
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).collect() == []


def test_licences(spark):
    texts = ["Some text.\nreleased under the MIT license", "Licensed under\nthe Apache License,\nVersion 2.0", "The licence of a poet.", None, ""]
    found = {r.doc_id: r.licenses for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [(x.license, x.first_line, x.last_line) for x in found[0]] == [("MIT", 1, 1)]
    assert [(x.license, x.first_line, x.last_line) for x in found[1]] == [("Apache-2.0", 0, 2)]
    assert found[2] == found[3] == found[4] == []


def test_licences_inside_other_text():
    templates = Templates(NOTICES, 0.8)
    gnu = "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    texts = {
        "Apache-2.0": "We hope you like it. Licensed under the Apache License, Version 2.0. " + "Other words follow here. " * 500,
        "GPL-3.0": f"A tool for birds. This program is free software: you can redistribute it and/or modify {gnu} It sings.",
        "MIT": "Some words before. " + NOTICES["MIT"][-1] + " Some words after.",
        "GPL-2.0": "Some words before. " + max(NOTICES["GPL-2.0"], key=len),
    }
    assert {name: {x[2] for x in templates.passages(text)} for name, text in texts.items()} == {name: {name} for name in texts}


def test_languages_are_learned_from_whole_texts(spark):
    """Made-up texts that open with the same long notice and only then differ."""
    notice = "general terms apply to all of this " * 120
    words = {"xx": "zork blix zorka ", "yy": "mumu naloo nalo "}
    rows = [(i, notice + words[lang] * 40, lang) for i in range(60) for lang in words]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_language_model(docs, sample=40)
    tests = spark.createDataFrame([(1, "zorka blix zork"), (2, "nalo mumu naloo")], "doc_id long, text string")
    assert [r.lang_pred for r in identify_language(tests, model).orderBy("doc_id").collect()] == ["xx", "yy"]
