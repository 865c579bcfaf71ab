"""Pack documents into training sequences of a fixed size by minimum bin slack."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from quotebars.llm.tables import written
from quotebars.llm.text import slices
from quotebars.llm.tokens import encoder

#: Rows of one length that are numbered by one task, about.
RANKED_TOGETHER = 1_000_000


def fullest(counts: dict[int, int], room: int) -> Counter[int]:
    """The lengths, each taken ``counts`` times at most, whose sum comes closest to ``room`` from below."""
    every, reach, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            more = reach | (reach << length & every)
            if more == reach:
                break
            steps.append((length, reach))
            reach = more
        if reach >> room & 1:
            break
    left, chosen = reach.bit_length() - 1, Counter()
    for length, before in reversed(steps):
        if not before >> left & 1:
            chosen[length] += 1
            left -= length
    return chosen


def packing_plan(counts: dict[int, int], size: int) -> Iterator[tuple[Counter[int], int]]:
    """``(lengths of a bin, number of such bins)`` until every length is used up.

    Each bin starts with the largest length left; a subset-sum table over the
    others, held as the bits of one integer, finds the combination that fills
    it best.  The same combination serves as many bins as the counts allow,
    so the work depends on the number of different lengths alone.
    """
    counts = {k: n for k, n in counts.items() if n}
    while counts:
        first = max(counts)
        rest = counts | {first: counts[first] - 1}
        chosen = fullest({k: n for k, n in rest.items() if n}, size - first) + Counter([first])
        times = min(counts[k] // n for k, n in chosen.items())
        for k, n in chosen.items():
            counts[k] -= n * times
            if not counts[k]:
                del counts[k]
        yield chosen, times


def pack(pieces: DataFrame, size: int, order: list[str]) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its place in sequences of at most ``size``.

    ``pieces`` has a column ``length`` from 1 to ``size``; ``order`` names the
    columns that tell its rows apart.  It is read more than once, so pass a
    written table.  Only the number of pieces of each length reaches the
    Spark driver, at most ``size`` numbers.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    if any(k is None or not 1 <= k <= size for k in counts):
        raise ValueError(f"lengths must lie between 1 and {size}")
    ranges, bins, used = [], 0, Counter()  # length, first rank, number per bin, first bin, offset
    for chosen, times in packing_plan(counts, size):
        offset = 0
        for length, n in sorted(chosen.items(), reverse=True):
            ranges.append((length, used[length], n, bins, offset))
            used[length] += n * times
            offset += n * length
        bins += times
    table = np.array(sorted(ranges), np.int64).reshape(-1, 5)
    shared = spark.sparkContext.broadcast(table)

    # number the pieces of each length, in parts so that no task gets all of a frequent length
    parts = max(16, sum(counts.values()) // RANKED_TOGETHER)
    dealt = pieces.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("length", "_part").agg(F.count("*").alias("n")).withColumn("_start", F.coalesce(F.sum("n").over(before), F.lit(0)))
    inside = Window.partitionBy("length", "_part").orderBy(*order)
    ranked = (
        dealt.withColumn("_rank", F.row_number().over(inside) - 1)
        .join(starts.drop("n"), ["length", "_part"])
        .withColumn("_rank", F.col("_rank") + F.col("_start"))
        .select(*pieces.columns, "_rank")
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = shared.value
        keys = (rows[:, 0] << 46) + rows[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy().astype(np.int64) for c in ("length", "_rank"))
            _, first, n, bin_, offset = rows[np.searchsorted(keys, (length << 46) + rank, "right") - 1].T
            columns = [c for name, c in zip(batch.schema.names, batch.columns) if name != "_rank"]
            nth, slot = np.divmod(rank - first, n)
            names = [x for x in batch.schema.names if x != "_rank"]
            yield pa.record_batch([*columns, pa.array(bin_ + nth), pa.array(offset + slot * length)], names=[*names, "sequence_id", "offset"])

    schema = ", ".join(f"`{c}` {kind}" for c, kind in pieces.dtypes)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def token_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int, with_ids: bool = False) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32[, ids])``: the ids of each text with ``end_id`` after them.

    A document of more than ``size`` ids is cut into pieces of that size, of
    which the last may be shorter.  A null text counts as empty: one piece
    that holds the end id.  ``ids_crc32`` covers the ids as little-endian
    unsigned 32-bit integers.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    end = np.array([end_id], np.uint32)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in (part for b in batches for part in slices(b, "text")):
            rows, held = [], []
            for k, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                ids = np.append(encode(text or b""), end)
                for piece, start in enumerate(range(0, len(ids), size)):
                    some = ids[start : start + size]
                    rows.append((k, piece, start, len(some), zlib.crc32(some.tobytes())))
                    if with_ids:
                        held.append(some)
            k, piece, start, length, crc = np.array(rows, np.int64).T
            columns = [batch.column("doc_id").take(pa.array(k)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array(held, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.record_batch(columns, names=names)

    schema = f"doc_id {key}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def packed_documents(docs: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """Every piece of :func:`token_pieces` with its ``sequence_id`` and ``offset``.

    Sequences hold at most ``size`` ids, without gaps from offset 0 on.
    """
    pieces = written(token_pieces(docs, tokenizer, size, end_id, with_ids), "pieces")
    return pack(pieces, size, ["doc_id", "piece", "ids_crc32"])
