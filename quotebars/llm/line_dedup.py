"""Lines that repeat across documents, exactly or nearly, cut down to one each.

Equal lines meet by their hash.  Different ones get a MinHash signature of
their character shingles, and lines that agree on a whole band of it share a
bucket.  All lines of a bucket meet, those of a large one in blocks of bounded
size, and every pair that is not connected yet is compared on its full shingle
sets.  A distributed union-find joins the similar lines, and each component
keeps its first line.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from quotebars.llm.components import connected_components, meeting_blocks
from quotebars.llm.near_dedup import spanning_links
from quotebars.llm.tables import MembershipFilter, unused, written
from quotebars.llm.text import key_runs, mix, slices

#: Lines are compared on shingles of so many bytes of the stripped line, with A-Z in lower case: a changed character costs four.
COMPARED = 4
#: Signatures take longer shingles, which unlike lines rarely share.
SHINGLE = 8
#: An edit costs about twice as many long shingles as short ones, so lines of similarity 0.8 share about 0.62 of the long ones.
#: Such lines agree on at least one band in 98 of 100 cases, those of similarity 0.9 almost always.
BANDS, ROWS = 16, 3
#: Band values are searched for equal ones in groups of about so many; those of so many lines are packed at a time.
GROUPED, PACKED = 50_000, 50_000
#: A band value and the line that has it.
BAND_OF_LINE = np.dtype([("band", "<u8"), ("line", "<i8"), ("size", "<i4")])
#: A block of lines that meet holds about so many bytes; a short line counts as ``LEAST_BYTES``, which bounds their number.
BLOCK_BYTES, LEAST_BYTES = 500_000, 250
#: All lines of a block of so many are compared in one go, together with other blocks.
SMALL = 32
#: Bytes of lines that are worked on at a time: their arrays fit into a processor's cache, which more than halves the time.
CACHED = 100_000
_RANDOM = np.random.Generator(np.random.PCG64(7)).integers(1, 2**32, (2, BANDS * ROWS), dtype=np.uint32) | np.uint32(1)


def line_shingles(lines: list[bytes], width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of 4 or 8 bytes of all lines, and where each line's begin and end (two numbers a line)."""
    data = np.frombuffer((bytes(width)).join(lines) + bytes(2 * width), np.uint8)
    lengths = np.array([len(x) for x in lines], np.int64)
    starts = np.append(0, np.cumsum(lengths + width)[:-1])
    words = np.ndarray((len(data) - width + 1,), f"<u{width}", data, strides=(1,)).astype(np.uint64)
    return mix(words + np.uint64(1)), np.stack([starts, starts + np.maximum(lengths - width + 1, 1)], 1)


def cache_parts(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut items of these sizes into runs (start, stop) of ``CACHED`` bytes, or of one item."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + CACHED, "right")))
        yield start, stop
        start = stop


def line_parts(lines: list[bytes]) -> Iterator[list[bytes]]:
    """The lines in parts of half of ``CACHED`` bytes, as signatures take two arrays of them."""
    return (lines[start:stop] for start, stop in cache_parts(np.array([2 * (len(x) + SHINGLE) for x in lines])))


def line_hashes(lines: list[bytes]) -> np.ndarray:
    """A hash of each line's text."""
    return np.frombuffer(b"".join([blake2b(x, digest_size=8).digest() for x in lines]), np.int64)


def signatures(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each line's text and its ``BANDS`` band values."""
    least = []
    for part in line_parts(lines):
        shingles, bounds = line_shingles(part)
        counts = bounds[:, 1] - bounds[:, 0]
        starts = np.cumsum(counts) - counts
        own = np.arange(int(counts.sum())) + np.repeat(bounds[:, 0] - starts, counts)  # leaves out what lies between lines
        small = (shingles[own] >> np.uint64(32)).astype(np.uint32)
        hashed, found = np.empty_like(small), np.empty((BANDS * ROWS, len(part)), np.uint32)
        for k, (a, b) in enumerate(_RANDOM.T):
            np.multiply(small, a, out=hashed)
            hashed += b
            np.minimum.reduceat(hashed, starts, out=found[k])
        least.append(found)
    bands = np.zeros((BANDS, len(lines)), np.uint64)
    for k, values in enumerate(np.concatenate(least, axis=1)):
        bands[k // ROWS] = mix(bands[k // ROWS] + values + np.uint64(k + 1))
    return line_hashes(lines), np.ascontiguousarray(bands.T)


def _cleaned(text: bytes | None) -> list[tuple[int, bytes]]:
    """Number and normal form of each line that holds more than white space."""
    return [(k, x) for k, line in enumerate((text or b"").split(b"\n")) if (x := line.strip().lower())]


def _distinct_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[int], list[int], list[bytes], list[int]]]:
    """For each part of a batch: it, row and number of each line, the distinct lines, and which one each line is."""
    for batch in (part for b in batches for part in slices(b, "text")):
        rows, numbers, which, seen = [], [], [], {}
        for row, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
            for number, line in _cleaned(text):
                rows.append(row)
                numbers.append(number)
                which.append(seen.setdefault(line, len(seen)))
        if seen:
            yield batch, rows, numbers, list(seen), which


def _all_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, rows, numbers, lines, which in _distinct_lines(batches):
        hashes, bands = signatures(lines)
        first = np.append(True, np.diff(np.maximum.accumulate(which)) > 0)  # where a line is new in this part
        ends = np.append(0, np.cumsum(first) * bands.itemsize * BANDS).astype(np.int32)
        packed = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(bands)])
        rows, sizes = pa.array(rows), np.array([len(x) for x in lines], np.int32)
        yield pa.record_batch(
            [batch.column("doc_id").take(rows), batch.column("print").take(rows), pa.array(numbers, pa.int32()), pa.array(hashes[which]), pa.array(sizes[which]), packed],
            names=["doc_id", "print", "number", "line", "size", "bands"],
        )


def packed_bands(lines: pa.RecordBatch | pa.Table, groups: int) -> pa.RecordBatch:
    """The band values of some lines, packed into one row for each group of values."""
    bands = np.frombuffer(b"".join(lines.column("bands").to_pylist()), np.uint64)
    found = np.empty(len(bands), BAND_OF_LINE)
    found["band"] = bands
    found["line"], found["size"] = (np.repeat(lines.column(c).to_numpy(), BANDS) for c in ("line", "size"))
    group = (bands % np.uint64(groups)).astype(np.uint16 if groups < 2**16 else np.uint32)  # short numbers sort faster
    order = np.argsort(group, kind="stable")
    found, group = found[order], group[order]
    cuts = np.flatnonzero(np.diff(group.astype(np.int64), prepend=-1, append=-1))
    values = [found[start:stop].tobytes() for start, stop in zip(cuts, cuts[1:])]
    return pa.record_batch([pa.array(group[cuts[:-1]].astype(np.int32)), pa.array(values, pa.binary())], names=["group", "values"])


def shared_bands(found: np.ndarray) -> pa.RecordBatch:
    """The different lines of each band value that has at least two; ``leader`` is the same for values with the same lines."""
    bands = np.ascontiguousarray(found["band"])
    order = np.argsort(bands)
    bands = bands[order]
    again = bands[1:] == bands[:-1]
    found = found[order[np.append(again, False) | np.append(False, again)]]
    found = found[np.lexsort((found["line"], found["band"]))]
    found = found[np.append(True, (found["band"][1:] != found["band"][:-1]) | (found["line"][1:] != found["line"][:-1]))[: len(found)]]
    firsts = np.flatnonzero(np.append(True, found["band"][1:] != found["band"][:-1])[: len(found)])
    counts = np.diff(np.append(firsts, len(found)))
    nodes = found["line"].astype(np.uint64)
    leaders = mix(np.add.reduceat(mix(nodes), firsts) + counts.astype(np.uint64)) if len(firsts) else nodes
    some = np.repeat(counts > 1, counts)
    columns = np.repeat(leaders, counts).view(np.int64), found["line"], found["size"]
    return pa.record_batch([pa.array(x[some]) for x in columns], names=["leader", "node", "size"])


def line_buckets(lines: DataFrame) -> DataFrame:
    """``(leader, node, size)``: the lines of each bucket of at least two; of buckets with the same lines, one.

    The values of all bands are many times as many as the lines, and few of
    them are shared.  They travel packed, a group of values together, and only
    lines that share one become rows.
    """
    groups = 1 + lines.count() * BANDS // GROUPED

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= PACKED:
                yield packed_bands(pa.Table.from_batches(held), groups)
                held = []
        if held:
            yield packed_bands(pa.Table.from_batches(held), groups)

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_runs(batches, "group"):
            yield shared_bands(np.frombuffer(b"".join(table.column("values").to_pylist()), BAND_OF_LINE))

    values = lines.select("line", "size", "bands").where(F.length("bands") > 0).mapInArrow(packed, "group int, values binary")
    return values.repartition("group").sortWithinPartitions("group").mapInArrow(shared, "leader long, node long, size int").distinct()


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of whole blocks from batches that are sorted by ``block``."""
    held: list[pa.RecordBatch] = []
    for batch in (b for b in batches if b.num_rows):
        blocks = batch.column("block").to_numpy()
        last = int(np.argmax(blocks == blocks[-1]))
        if held and (last or held[-1].column("block")[0].as_py() != blocks[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def cached_blocks(table: pa.Table) -> Iterator[pa.Table]:
    """Cut a table of whole blocks into such tables with ``CACHED`` bytes of content, or of one block."""
    if table.num_rows:
        blocks = table.column("block").to_numpy()
        firsts = np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1]))
        sizes = np.add.reduceat(pc.binary_length(table.column("content")).to_numpy(), firsts, dtype=np.int64)
        firsts = np.append(firsts, len(blocks))
        for start, stop in cache_parts(sizes):
            yield table.slice(firsts[start], firsts[stop] - firsts[start])


class LineSets:
    """The sets of 4-byte shingles of some lines, sorted by line and shingle."""

    def __init__(self, lines: list[bytes]) -> None:
        data = np.frombuffer(b"".join(x.ljust(COMPARED, b"\0") for x in lines) + bytes(COMPARED), np.uint8)
        lengths = np.maximum([len(x) for x in lines], COMPARED)
        words = np.ndarray((len(data) - COMPARED + 1,), "<u4", data, strides=(1,))
        counts = lengths - COMPARED + 1
        rows = np.repeat(np.arange(len(lines)), counts)
        at = np.arange(len(rows)) + rows * (COMPARED - 1)
        keys = np.sort(rows.astype(np.uint64) << np.uint64(32) | words[at])  # several times as fast as numpy's unique
        self.keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
        self.ends = np.searchsorted(self.keys, np.arange(1, len(lines) + 1, dtype=np.uint64) << np.uint64(32))
        self.sizes = np.diff(self.ends, prepend=0)

    def __getitem__(self, row: int) -> np.ndarray:
        return self.keys[self.ends[row] - self.sizes[row] : self.ends[row]] & np.uint64(2**32 - 1)

    def alike(self, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
        """Whether lines ``i`` and ``j`` are similar enough, pair by pair."""
        few, many = np.minimum(self.sizes[i], self.sizes[j]), np.maximum(self.sizes[i], self.sizes[j])
        out = 100 * few >= percent * many  # no other pair can be
        i, j = i[out], j[out]
        if len(i):
            sizes = self.sizes[j]
            starts = np.cumsum(sizes) - sizes
            own = self.keys[np.arange(int(sizes.sum())) + np.repeat(self.ends[j] - sizes - starts, sizes)]
            wanted = np.repeat(i.astype(np.uint64) << np.uint64(32), sizes) | own & np.uint64(2**32 - 1)
            found = self.keys[np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)] == wanted
            common = np.add.reduceat(found, starts, dtype=np.int64)
            out[out] = 100 * common >= percent * (self.sizes[i] + sizes - common)
        return out


def similar_in_blocks(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Links (``a``, ``b``) that connect all similar lines which meet in a block; batches are sorted by ``block`` and ``side``."""
    percent = round(similarity * 100)
    for table in (part for whole in whole_blocks(batches) for part in cached_blocks(whole)):
        nodes, sides, blocks = (table.column(c).to_numpy() for c in ("node", "side", "block"))
        sets = LineSets(table.column("content").to_pylist())
        rows = np.arange(len(nodes))
        firsts = np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1]))
        sizes = np.diff(np.append(firsts, len(nodes)))
        first, size = np.repeat(firsts, sizes), np.repeat(sizes, sizes)
        # lines like the first need no look at each other, so a large group of near copies costs little
        others = rows[rows != first]
        near = np.zeros(len(nodes), bool)
        near[others] = sets.alike(first[others], others, percent)
        near[sides[first] == 1] = False
        found = [(first[near], rows[near])]
        for gap in range(1, min(SMALL, int(sizes.max())) - 1):
            i = rows[: max(0, len(rows) - gap)]
            i = i[(first[i] == first[i + gap]) & (size[i] <= SMALL) & (i > first[i]) & ~(near[i] & near[i + gap]) & (sides[i] == 0)]
            if not len(i):
                continue
            i = i[sets.alike(i, i + gap, percent)]
            found.append((i, i + gap))
        for start, n in zip(firsts[sizes > SMALL].tolist(), sizes[sizes > SMALL].tolist()):
            own = np.arange(start, start + n)
            joined = near[own]
            joined[0] = True
            own = own[np.argsort(~joined, kind="stable")]
            pairs = list(spanning_links([sets[k] for k in own], sides[own], similarity, int(joined.sum())))
            if pairs:
                i, j = np.array(pairs).T
                found.append((own[i], own[j]))
        i, j = (np.concatenate(x) for x in zip(*found))
        yield pa.record_batch([pa.array(nodes[i]), pa.array(nodes[j])], names=["a", "b"])


def similar_lines(docs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """Links (``a``, ``b``) between the hashes of different lines that connect all that are similar enough."""
    members = written(line_buckets(lines).withColumn("size", F.greatest("size", F.lit(LEAST_BYTES))), "line-members")
    wanted = MembershipFilter(members.select("node"))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, found, _ in _distinct_lines(batches):
            hashes = line_hashes(found)
            some = np.flatnonzero(wanted(hashes))
            yield pa.record_batch([pa.array(hashes[some]), pa.array([found[k] for k in some], pa.binary())], names=["node", "content"])

    contents = docs.mapInArrow(texts, "node long, content binary").repartition("node").dropDuplicates(["node"])
    met = meeting_blocks(members, BLOCK_BYTES).join(contents, "node")
    return met.repartition("block").sortWithinPartitions("block", "side").mapInArrow(lambda batches: similar_in_blocks(batches, similarity), "a long, b long")


def dedupe_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any others) without repeated lines, plus ``n_lines`` and ``n_removed``.

    Lines are compared without the white space around them and with A-Z in
    lower case, by the Jaccard similarity of their sets of 4-byte shingles.  Of
    each group of equal or similar lines, linked over others if need be, the
    one in the smallest ``doc_id`` stays, there the first; blank lines stay.
    Rows equal in ``doc_id`` and text count as one row, and a row without an id
    comes last.  A null text stays null.  ``n_lines`` counts the lines that are
    not blank.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    fingerprint = F.conv(F.substring(F.md5(docs["text"]), 1, 15), 16, 10).cast("long")  # lines carry it, so it is short
    texts = docs.select("doc_id", "text", fingerprint.alias("print"))
    lines = written(texts.mapInArrow(_all_lines, f"doc_id {key}, print long, number int, line long, size int, bands binary"), "lines")
    joined = connected_components(similar_lines(texts, lines, similarity))
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "print", "number")
    firsts = lines.groupBy("line").agg(F.min(place).alias("place"))
    classes = written(firsts.join(joined.withColumnRenamed("node", "line"), "line", "left").select("component", "place"), "line-groups")
    keepers = classes.where("component IS NOT NULL").groupBy("component").agg(F.min("place").alias("keeper")).select("keeper")
    keepers = keepers.unionByName(classes.where("component IS NULL").select(F.col("place").alias("keeper")))
    kept = keepers.select(F.col("keeper.doc_id").alias("doc_id"), F.col("keeper.print").alias("print"), F.col("keeper.number").alias("number"))
    kept = kept.groupBy("doc_id", "print").agg(F.collect_list("number").alias("numbers"))

    same = (fingerprint == kept["print"]) & docs["doc_id"].eqNullSafe(kept["doc_id"])
    lines, stays, kept_numbers = (unused(docs, name) for name in ("lines", "stays", "kept_numbers"))
    is_blank = lambda x: ~x.rlike(r"[^ \t-\r]")
    out = docs.join(kept.hint("shuffle_hash"), same, "left").select(*(docs[c] for c in docs.columns), F.split(docs["text"], "\n", -1).alias(lines), kept["numbers"].alias(kept_numbers))
    numbers = F.coalesce(F.col(kept_numbers), F.array().cast("array<int>"))
    out = out.withColumn(stays, F.filter(lines, lambda x, i: F.array_contains(numbers, i) | is_blank(x)))
    n_lines = F.size(F.filter(lines, lambda x: ~is_blank(x)))
    return out.select(
        *(c for c in docs.columns if c not in ("text", "n_lines", "n_removed")),
        F.array_join(stays, "\n").alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(n_lines).cast("long").alias("n_lines"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines) - F.size(stays)).cast("long").alias("n_removed"),
    )
