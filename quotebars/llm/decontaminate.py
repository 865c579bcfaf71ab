"""Benchmark passages in training documents, found by an FM-index for each shard of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from quotebars.llm.suffixes import FMIndex
from quotebars.llm.text import PLAIN_WORD, Words, per_slice

WINDOW = 13
#: Words of benchmark text that one broadcast holds at most; larger benchmarks take several passes.
BLOCK_WORDS = 2_000_000


class Phrases:
    """The distinct word windows of some benchmark items, grouped by length."""

    def __init__(self, ids: list[str], texts: list[str], window: int) -> None:
        words = Words(pa.array(texts, pa.string()), PLAIN_WORD)
        self.ids = ids
        self.known = np.unique(words.hashes)
        codes = np.searchsorted(self.known, words.hashes) + 2  # 1 stands for any other word
        found: dict[int, dict[bytes, set[int]]] = {}
        for item, (start, stop) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
            size = min(window, stop - start)
            for at in range(start, stop - size + 1) if size else ():
                found.setdefault(size, {}).setdefault(codes[at : at + size].tobytes(), set()).add(item)
        self.by_size = {
            size: (np.frombuffer(b"".join(of), codes.dtype).reshape(-1, size), [sorted(x) for x in of.values()])
            for size, of in found.items()
        }

    def mark(self, words: Words) -> tuple[np.ndarray, list[set[int]]]:
        """Which words lie in an occurrence of a phrase, and the items found in each text."""
        n_texts = len(words.bounds) - 1
        hit, items = np.zeros(len(words.hashes) + 1, np.int64), [set() for _ in range(n_texts)]
        if not self.by_size or not len(words.hashes):
            return hit[:-1] > 0, items
        at = np.minimum(np.searchsorted(self.known, words.hashes), len(self.known) - 1)
        codes = np.where(self.known[at] == words.hashes, at + 2, 1)
        # only runs of known words of one text that are as long as the shortest phrase can hold one
        new = np.append(True, (codes[1:] > 1) != (codes[:-1] > 1))
        new[words.bounds[:-1][words.bounds[:-1] < len(codes)]] = True
        heads = np.flatnonzero(new)
        lengths = np.diff(np.append(heads, len(codes)))
        runs = (codes[heads] > 1) & (lengths >= min(self.by_size))
        heads, lengths = heads[runs], lengths[runs] + 1  # and one place that no phrase crosses
        if not len(heads):
            return hit[:-1] > 0, items
        origin = np.repeat(heads - np.append(0, np.cumsum(lengths)[:-1]), lengths) + np.arange(lengths.sum())
        shard = codes[np.minimum(origin, len(codes) - 1)]
        shard[np.cumsum(lengths) - 1] = 1
        index = FMIndex(shard, len(self.known) + 1)
        for size, (phrases, of) in self.by_size.items():
            phrase, position = index.search(phrases)
            start = origin[position]
            np.add.at(hit, start, 1)
            np.add.at(hit, start + size, -1)
            text = np.searchsorted(words.bounds, start, "right") - 1
            for pair in np.unique(text * len(of) + phrase).tolist():
                items[pair // len(of)].update(of[pair % len(of)])
        return np.cumsum(hit)[:-1] > 0, items


def _blocks(benchmark: DataFrame, window: int, most: int) -> Iterator[Phrases]:
    ids, texts, size = [], [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").where("text IS NOT NULL AND item_id IS NOT NULL").toLocalIterator():
        ids.append(item)
        texts.append(text)
        size += len(text) // 4
        if size >= most:
            yield Phrases(ids, texts, window)
            ids, texts, size = [], [], 0
    yield Phrases(ids, texts, window)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``(doc_id, n_words, n_hit, items, spans)`` for each row of ``docs`` (``doc_id``, ``text``).

    Words are runs of ASCII letters, digits and characters outside ASCII, in
    lower case.  A word is hit when it lies in an occurrence of ``window``
    consecutive words of a benchmark text, or of the whole text if it is
    shorter.  ``items`` are the ``item_id`` values found, sorted as strings;
    ``spans`` are the byte ranges to remove.  Null and empty texts have no
    words; benchmark rows without text or id are passed over.
    """
    spark = docs.sparkSession
    frame = docs.select("doc_id", "text", F.lit(None).cast("binary").alias("hits"), F.lit(None).cast("array<string>").alias("items"))
    key = docs.schema["doc_id"].dataType.simpleString()

    def search(shared):
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            words = Words(batch.column("text"), PLAIN_WORD)
            hit, items = shared.value.mark(words)
            hits, found = [], []
            for k, (a, b, old, had) in enumerate(zip(words.bounds[:-1], words.bounds[1:], batch.column("hits").to_pylist(), batch.column("items").to_pylist())):
                mine = hit[a:b] | (np.frombuffer(old, bool) if old else False)
                hits.append(mine.tobytes())
                found.append(sorted({*(had or ()), *(shared.value.ids[i] for i in items[k])}))
            return pa.record_batch([batch.column("doc_id"), batch.column("text"), pa.array(hits, pa.binary()), pa.array(found, pa.list_(pa.string()))], names=["doc_id", "text", "hits", "items"])

        return per_slice(work, "text")

    def spans(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words(batch.column("text"), PLAIN_WORD)
        n_hit, cut = [], []
        for a, b, offset, hits in zip(words.bounds[:-1], words.bounds[1:], words.offsets, batch.column("hits").to_pylist()):
            edge = np.diff(np.concatenate([[0], np.frombuffer(hits, np.int8), [0]]))
            first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1
            n_hit.append(int((last - first + 1).sum()))
            cut.append([{"start": int(s), "end": int(e)} for s, e in zip(words.starts[a + first] - offset, words.ends[a + last] - offset)])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.record_batch([batch.column("doc_id"), pa.array(np.diff(words.bounds)), pa.array(n_hit, pa.int64()), batch.column("items"), pa.array(cut, kind)], names=["doc_id", "n_words", "n_hit", "items", "spans"])

    for phrases in _blocks(benchmark, window, block_words):
        frame = frame.mapInArrow(search(spark.sparkContext.broadcast(phrases)), f"doc_id {key}, text string, hits binary, items array<string>")
    return frame.mapInArrow(per_slice(spans, "text"), f"doc_id {key}, n_words long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>")


def contaminated(n_hit: str = "n_hit", n_words: str = "n_words"):
    """Whether benchmark passages make up a twentieth of a document's words."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))
