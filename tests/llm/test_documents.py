"""Document operators against brute-force versions on small made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quotebars.llm import line_dedup
from quotebars.llm.components import connected_components
from quotebars.llm.decontaminate import benchmark_overlap
from quotebars.llm.line_dedup import BAND_OF_LINE, BANDS, CACHED, cached_blocks, dedupe_lines, line_buckets, line_shingles, packed_bands, signatures
from quotebars.llm.near_dedup import least_overlap, near_duplicates
from quotebars.llm.quality import RULES, judge_quality, keep_good
from quotebars.llm.repeats import remove_repeats

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def shingles(text: str | None) -> frozenset[str]:
    words = SPACED.findall(lower(text))
    return frozenset(" ".join(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def linked(pairs, nodes):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in pairs:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def test_components_of_a_path_a_star_and_a_self_link(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3), (200, 200)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert dict(found) == {**{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 130)}}
    assert len(found) == 71


def test_near_duplicates_match_brute_force(spark, odd_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    sets = {i: shingles(t) for i, t in rows if i is not None}
    near = lambda a, b: a and b and 100 * len(a & b) >= 75 * len(a | b)
    want = linked([(i, j) for i in sets for j in sets if i < j and near(sets[i], sets[j])], sets)
    found = near_duplicates(odd_docs).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), want[r.doc_id], want[r.doc_id] == r.doc_id)


def test_near_duplicates_meet_across_blocks(spark):
    words = [f"w{k}" for k in range(200)]
    docs = [(k, " ".join([*words[:k], f"new{k}", *words[k + 1 :]])) for k in range(0, 60)]
    found = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), block_shingles=1500).collect()
    assert {r.component_id for r in found} == {0}


@pytest.mark.parametrize("n", [1, 5, 72, 75, 96, 128, 5000])
def test_overlap_bound_holds_for_subsets(n):
    assert 1 <= least_overlap(n, 0.75) <= max(1, -(-3 * n // 4))


def test_line_dedup_keeps_one_line_of_each_group(spark, odd_docs):
    found = {r.doc_id: r for r in dedupe_lines(odd_docs.where("doc_id > 8")).collect()}
    assert found[9].n_removed == 0 and found[10].text == "something else entirely goes here"
    assert found[11].text == "the third has a line of its own too"
    assert found[12].component_id == "made up"
    blank = {r.doc_id: r.text for r in dedupe_lines(odd_docs.where("doc_id in (4, 5, 6)")).collect()}
    assert blank == {4: None, 5: "", 6: " \n\t "}


def test_near_copies_meet_when_the_first_line_of_their_bucket_is_unlike_both(spark):
    rng = random.Random(5)
    made_up = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n)).replace("  ", "xy")
    shared = made_up(240)  # boilerplate that all lines carry, too little to make them similar
    own = [(made_up(20), made_up(20), made_up(20)) for _ in range(200)]
    docs = [(1000 * k + n, shared + mark.join(x)) for n, x in enumerate(own) for k, mark in enumerate("-+")]
    found = dedupe_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if r.n_removed} == set(range(1000, 1200))


def test_short_lines_that_differ_in_one_character_are_similar(spark):
    lines = ["Copyright 2023 Example Corp. All rights reserved.", "Copyright 2024 Example Corp. All rights reserved.", "Copyright of the photographs is reserved by others."]
    found = dedupe_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed for r in found} == {0: 0, 1: 1, 2: 0}


def test_quality_statistics_match_brute_force(spark, odd_docs):
    texts = [r.text or "" for r in odd_docs.collect()]
    want = []
    for text in texts:
        words = SPACED.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if SPACED.search(x)]
        want.append((len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)))
    found = judge_quality(odd_docs).collect()
    assert sorted(want) == sorted((r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found)
    kept = sorted(str(r.doc_id) for r in found if r.kept)
    assert kept == sorted(["1", "2", "3", "14", "None"])
    assert sorted(str(r.doc_id) for r in keep_good(odd_docs, dict(reversed(RULES.items()))).collect()) == kept


@pytest.mark.parametrize("shard", [2_000_000, 600])
def test_repeat_removal_matches_brute_force(spark, odd_docs, shard):
    rows = [(r.doc_id, (r.text or "").encode()) for r in odd_docs.collect()]
    seen = Counter(t[k : k + 200] for _, t in rows for k in range(len(t) - 199))
    want = []
    for i, text in rows:
        gone = {k + j for k in range(len(text) - 199) if seen[text[k : k + 200]] > 1 for j in range(200)}
        want.append((str(i), len(text), bytes(b for k, b in enumerate(text) if k not in gone)))
    found = remove_repeats(odd_docs, shard=shard).collect()
    assert sorted(want) == sorted((str(r.doc_id), r.n_bytes, bytes(r.kept)) for r in found)


def test_benchmark_overlap_over_several_blocks(spark, odd_docs):
    words = [f"WORD{k}é" for k in range(120)]
    items = [(1, " ".join(words[10:30])), (2, "one, two"), (3, " ".join(f"absent{k}" for k in range(20))), (4, None), (5, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (2_000_000, 1):
        found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in benchmark_overlap(odd_docs, benchmark, block_words=block).collect()}
        assert found[1] == (120, 20, ["1"]) and found[7] == (2, 2, ["2"]) and found[4] == (0, 0, [])
        assert found[14] == (9000, 0, [])


def test_empty_tables(spark, odd_docs):
    none = odd_docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for operator in (near_duplicates, dedupe_lines, judge_quality, remove_repeats, lambda d: benchmark_overlap(d, benchmark)):
        assert operator(none).collect() == []


def test_an_id_with_several_texts_joins_their_copies(spark):
    one, other = "one two three four five six", "red orange yellow green blue violet"
    rows = [(1, one), (2, other), (9, one), (9, other), (12, one), (12, None), (20, "none of these"), (20, None)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.component_id) for r in found.where("n_shingles > 0").collect()) == [(1, 1), (2, 1), (9, 1), (9, 1), (12, 1), (20, 20)]


def test_lines_are_worked_on_in_small_parts(monkeypatch):
    lines = [b"%d bottles of beer on the wall " % i * (1 + i % 40) for i in range(2000)] + [b"x" * (CACHED + 1), b"y"]
    sizes = []

    def watched(part, *width):
        sizes.append((len(part), sum(map(len, part))))
        return line_shingles(part, *width)

    monkeypatch.setattr(line_dedup, "line_shingles", watched)
    hashes, bands = signatures(lines)
    assert sum(n for n, _ in sizes) == len(lines) and all(n == 1 or size <= CACHED for n, size in sizes)
    for k in (0, 777, 1999, 2000, 2001):
        alone = signatures([lines[k]])
        assert alone[0][0] == hashes[k] and (alone[1][0] == bands[k]).all()


def test_blocks_of_lines_stay_whole_in_small_parts():
    sizes = [1, 3, 1, 5000, 2] * 20
    blocks = [k for k, n in enumerate(sizes) for _ in range(n)]
    table = pa.table({"block": blocks, "content": pa.array([b"some line of text"] * len(blocks))})
    parts = list(cached_blocks(table))
    assert pa.concat_tables(parts) == table and len(parts) > 10
    found = [set(part.column("block").to_pylist()) for part in parts]
    assert sum(map(len, found)) == len(sizes)
    assert all(len(f) == 1 or part.num_rows * 17 <= CACHED for f, part in zip(found, parts))


def test_band_values_travel_packed(spark):
    rng = random.Random(3)
    lines = [(n, 10 + n, [rng.randrange(2000) for _ in range(BANDS)]) for n in range(300)]
    lines += [(7, 17, lines[7][2]), (1000, 5, lines[7][2])]  # a repeated line, and another one with the same bands
    packed = [(line, size, np.array(bands, np.uint64).tobytes()) for line, size, bands in lines]
    schema = pa.schema([("line", pa.int64()), ("size", pa.int32()), ("bands", pa.binary())])
    rows = packed_bands(pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*packed), schema)], schema=schema), 20)
    assert rows.num_rows == 20 and sum(map(len, rows.column("values").to_pylist())) == len(lines) * BANDS * BAND_OF_LINE.itemsize

    want = {frozenset((line, size) for line, size, bands in lines if value in bands) for value in range(2000)}
    found = {}
    for r in line_buckets(spark.createDataFrame([*packed, (2000, 9, b"")], "line long, size int, bands binary")).collect():
        found.setdefault(r.leader, []).append((r.node, r["size"]))
    assert sorted(map(sorted, found.values())) == sorted(sorted(x) for x in want if len(x) > 1)
