"""Long byte strings that occur more than once in a collection, found by suffix arrays.

A string of ``length`` bytes holds an anchor: the place in it whose next bytes
have the smallest hash.  Equal strings have equal anchors, so only texts with
an anchor that comes again can repeat anything, and only there.  Those
passages meet in shards of bounded size.  A shard sorts its suffixes by
Larsson-Sadakane refinement and reads repeats off the common prefixes of
neighbours; what two shards of one group share is found by binary search of
one's strings in the other's suffix array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from quotebars.llm.components import meeting_blocks
from quotebars.llm.suffixes import suffix_array
from quotebars.llm.tables import MembershipFilter, written
from quotebars.llm.text import key_runs, mix, slices

#: Bytes from an anchor on that are hashed; shorter repeats bring no texts together.
ANCHOR = 96
#: Bytes of a shard, about.
SHARD = 2_000_000


def _sliding(data: np.ndarray, order: str = "<") -> np.ndarray:
    """The eight bytes from each place on, as one number; ``data`` ends with seven bytes to spare."""
    return np.ndarray((max(0, len(data) - 7),), order + "u8", np.ascontiguousarray(data), strides=(1,)).astype(np.uint64)


def _extreme(values: np.ndarray, width: int, best: np.ufunc, worst: int) -> np.ndarray:
    """``best`` of each ``width`` neighbouring values."""
    blocks = np.append(values, np.full(-len(values) % width + width, worst, np.uint64)).reshape(-1, width)
    forward = best.accumulate(blocks, 1).reshape(-1)
    backward = best.accumulate(blocks[:, ::-1], 1)[:, ::-1].reshape(-1)
    n = len(values) - width + 1
    return best(backward[:n], forward[width - 1 : width - 1 + n])


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all strings of ``length`` bytes in a text."""
    if len(text) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    join = lambda a, b, by: mix(a[: len(b) - by] * np.uint64(3) + b[by:])
    h8 = _sliding(np.frombuffer(text, np.uint8))
    h16 = join(h8, h8, 8)
    h32 = join(h16, h16, 16)
    h64 = join(h32, h32, 32)
    hashes = join(h64, h32, 64)
    width = length - ANCHOR + 1
    least = _extreme(hashes, width, np.minimum, 2**64 - 1)
    # a place is an anchor if it is the least of some window that holds it
    padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    places = np.flatnonzero(_extreme(padded, width, np.maximum, 0) == hashes)
    return places, hashes[places]


def _compare(words: np.ndarray, a: np.ndarray, other: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """-1, 0 or 1: how the ``length`` bytes from each ``a`` on compare with those from ``b`` on; big-endian words."""
    out, open_ = np.zeros(len(a), np.int8), np.arange(len(a))
    for step in [*range(0, length - 7, 8), length - 8]:
        x, y = words[a[open_] + step], other[b[open_] + step]
        differ = x != y
        out[open_[differ]] = np.where(x[differ] < y[differ], -1, 1)
        open_ = open_[~differ]
        if not len(open_):
            break
    return out


class Shard:
    """The suffix array of some passages; bytes 255, which no UTF-8 text holds, part them."""

    def __init__(self, passages: list[bytes], length: int) -> None:
        self.length = length
        data = np.frombuffer(b"\xff".join([*passages, bytes(length + 8)]), np.uint8)
        self.words = _sliding(data, ">")
        self.starts = np.append(0, np.cumsum([len(x) + 1 for x in passages], dtype=np.int64))
        ends = np.repeat(self.starts[1:] - 1, np.diff(self.starts))
        self.whole = np.arange(len(ends)) + length <= ends  # where a string of full length begins
        self.order = suffix_array(self.words[: len(ends)], 8, length)

    def repeats(self) -> np.ndarray:
        """Places whose string of full length occurs elsewhere in the shard."""
        n = len(self.order)
        before = np.full(n, -1)
        before[self.order[1:]] = self.order[:-1]
        # Kasai's rule for the common prefixes with these neighbours, in text order: where
        # both places follow a matching pair, they have one byte less in common than it has
        first_byte = self.words[: n + 1] >> np.uint64(56)
        follows = (before[1:] == before[:-1] + 1) & (before[:-1] >= 0) & (first_byte[: n - 1] == first_byte[before[:-1]])
        fresh = np.append(True, ~follows)
        heads = np.flatnonzero(fresh)
        common, open_ = np.zeros(len(heads), np.int64), np.flatnonzero(before[heads] >= 0)
        while len(open_):
            a, b = heads[open_] + common[open_], before[heads[open_]] + common[open_]
            inside = np.maximum(a, b) < n
            same = inside & (self.words[np.minimum(a, n)] == self.words[np.minimum(b, n)])
            tail = open_[inside & ~same]
            differ = self.words[heads[tail] + common[tail]] ^ self.words[before[heads[tail]] + common[tail]]
            common[tail] += sum((differ >> np.uint64(8 * k) == 0).astype(np.int64) for k in range(1, 8))
            open_ = open_[same]
            common[open_] += 8
        which = np.cumsum(fresh) - 1
        shared = (common[which] - (np.arange(n) - heads[which]) >= self.length) & self.whole
        found = shared.copy()
        found[before[shared]] = True
        return found & self.whole

    def shared_with(self, other: "Shard") -> tuple[np.ndarray, np.ndarray]:
        """Places of both shards whose strings of full length occur in the two, by binary search."""
        mine, theirs = np.zeros(len(self.order), bool), np.zeros(len(other.order), bool)
        wanted = np.flatnonzero(other.whole)
        if not len(self.order) or not len(wanted):
            return mine, theirs
        heads = self.words[self.order]
        low, high = np.searchsorted(heads, other.words[wanted], "left"), np.searchsorted(heads, other.words[wanted], "right")
        some = high > low
        wanted, low, high = wanted[some], low[some], high[some]
        ends = high.copy()
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            less = _compare(self.words, self.order[middle], other.words, wanted[open_], self.length) < 0
            low[open_[less]], high[open_[~less]] = middle[less] + 1, middle[~less]
        some = low < ends
        wanted, low = wanted[some], low[some]
        equal = _compare(self.words, self.order[low], other.words, wanted, self.length) == 0
        theirs[wanted[equal]], mine[self.order[low[equal]]] = True, True
        return mine, theirs


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], end)
        else:
            out.append((start, end))
    return out


def _passages(texts: DataFrame, length: int) -> DataFrame:
    """``(node, first, last, passage, key)``: where texts hold anchors that come again, and in which passage."""

    def found(keep):
        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (part for b in batches for part in slices(b, "text")):
                nodes, seen = batch.column("node").to_pylist(), set()
                rows = []
                for node, text in zip(nodes, batch.column("text").cast(pa.binary()).to_pylist()):
                    if text and node not in seen:
                        seen.add(node)
                        places, hashes = anchors(text, length)
                        some = keep(hashes.view(np.int64))
                        rows.append((np.full(some.sum(), node), places[some], hashes.view(np.int64)[some]))
                if rows:
                    yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*rows)], names=["node", "place", "key"])

        return work

    schema = "node long, place long, key long"
    keys = texts.mapInArrow(found(lambda x: np.ones(len(x), bool)), schema).groupBy("key").agg(F.count("*").alias("n"))
    again = written(keys.where("n > 1").select("key"), "repeated-anchors")
    rows = texts.mapInArrow(found(MembershipFilter(again)), schema).join(again, "key").distinct()
    by_place = Window.partitionBy("node").orderBy("place", "key")
    # strings around neighbouring anchors overlap unless they are this far apart
    new = F.coalesce((F.col("place") - F.lag("place").over(by_place) > 2 * length - ANCHOR).cast("int"), F.lit(1))
    rows = rows.withColumn("new", new).withColumn("nth", F.sum("new").over(by_place))
    whole = Window.partitionBy("node", "nth")
    return written(
        rows.select(
            "node", "key", F.xxhash64("node", "nth").alias("passage"),
            F.greatest(F.min("place").over(whole) - (length - ANCHOR), F.lit(0)).alias("first"),
            (F.max("place").over(whole) + length).alias("last"),
        ),
        "repeat-passages",
    )


def repeated_spans(texts: DataFrame, length: int, shard: int = SHARD) -> DataFrame:
    """``(node, start, end)``: where strings that occur elsewhere in ``texts`` (``node``, ``text``) lie.

    Rows of one ``node`` have the same text and count once.
    """
    held = _passages(texts, length)
    leaders = held.groupBy("key").agg(F.min("passage").alias("leader"), F.count("*").alias("n")).where("n > 1")
    members = held.join(leaders, "key").select("leader", F.col("passage").alias("node"), (F.col("last") - F.col("first")).alias("size"))
    met = meeting_blocks(written(members.distinct(), "repeat-groups"), shard, least=1).withColumnRenamed("node", "passage")
    passages = held.join(leaders, "key", "left_semi").select("node", "passage", "first", "last").distinct()
    wanted = MembershipFilter(passages.select("node"))

    def some_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(wanted(batch.column("node").fill_null(0).to_numpy())))

    def found_in(rows: list[tuple[int, int, bytes]], own: Shard, marks: np.ndarray) -> pa.RecordBatch:
        edge = np.flatnonzero(np.diff(np.concatenate([[0], marks.view(np.int8), [0]])))
        starts, ends = edge[::2], edge[1::2] - 1 + length
        which = np.searchsorted(own.starts, starts, "right") - 1
        node, first = np.array([r[:2] for r in rows], np.int64).T
        shift = first[which] - own.starts[which]
        return pa.record_batch([pa.array(node[which]), pa.array(starts + shift), pa.array(ends + shift)], names=["node", "start", "end"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # small groups share a shard, where a passage that several of them hold counts once
        held: dict[int, tuple[int, int, bytes]] = {}
        size = 0
        for run in key_runs(batches, "block"):
            sides = run.column("side").to_numpy()
            rows = list(zip(*(run.column(c).to_pylist() for c in ("node", "first", "bytes"))))
            if sides.any():
                parts = [[r for r, side in zip(rows, sides) if side == k] for k in (0, 1)]
                if parts[0]:
                    shards = [Shard([r[2] for r in part], length) for part in parts]
                    yield from map(found_in, parts, shards, shards[0].shared_with(shards[1]))
                continue
            for passage, row in zip(run.column("passage").to_pylist(), rows):
                if passage not in held:
                    held[passage] = row
                    size += len(row[2])
            if size >= shard:
                own = Shard([r[2] for r in held.values()], length)
                yield found_in(list(held.values()), own, own.repeats())
                held, size = {}, 0
        if held:
            own = Shard([r[2] for r in held.values()], length)
            yield found_in(list(held.values()), own, own.repeats())

    cut = F.substr(F.col("text").cast("binary"), (F.col("first") + 1).cast("int"), (F.col("last") - F.col("first")).cast("int"))
    pieces = (
        texts.mapInArrow(some_texts, "node long, text string").dropDuplicates(["node"])
        .join(passages, "node").select("passage", "node", "first", cut.alias("bytes"))
    )
    return met.join(pieces, "passage").repartition("block").sortWithinPartitions("block").mapInArrow(search, "node long, start long, end long")


def remove_repeats(docs: DataFrame, length: int = 200, shard: int = SHARD) -> DataFrame:
    """``(doc_id, n_bytes, spans, kept)`` for each row of ``docs`` (``doc_id``, ``text``).

    Every byte covered by a string of ``length`` bytes that also starts
    anywhere else, in the same text or another, is removed, wherever it occurs;
    strings never cross texts and are judged on the input.  ``spans`` are the
    removed ranges, ``kept`` the remaining bytes, which need not be whole
    characters.  A null text counts as empty.
    """
    docs = docs.select("doc_id", "text", F.when(F.octet_length("text") >= length, F.xxhash64("text")).alias("node"))
    texts = docs.where("node IS NOT NULL").select("node", "text")
    copies = texts.groupBy("node").agg(F.count("*").alias("n")).where("n > 1").select("node", F.lit(0).alias("start"), F.lit(2**62).alias("end"))
    spans = repeated_spans(texts, length, shard).unionByName(copies).groupBy("node").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    key = docs.schema["doc_id"].dataType.simpleString()
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in slices(b, "text")):
            sizes, removed, kept = [], [], []
            for text, found in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("spans").to_pylist()):
                text, at, left = text or b"", 0, []
                gone = _merged([(x["start"], min(x["end"], len(text))) for x in found or ()])
                for start, end in gone:
                    left.append(text[at:start])
                    at = end
                sizes.append(len(text))
                removed.append([{"start": a, "end": b} for a, b in gone])
                kept.append(b"".join([*left, text[at:]]))
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, kind), pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "spans", "kept"])

    return docs.join(spans, "node", "left").select("doc_id", "text", "spans").mapInArrow(cut, f"doc_id {key}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
