"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders the shingles of a document; the ``k`` smallest
values are its sketch.  The work runs in four steps:

1. Documents with the same shingle set collapse to one class.
2. Inverted lists of the retained values show which classes overlap.  Two
   sets that are similar enough share many retained values, so a class is
   looked up only under its rarest ones: boilerplate that thousands of
   documents share brings none of them together.
3. Every list has a leader, its smallest document.  A class joins the
   neighbourhoods of its leaders, so two similar classes meet in at least
   one.  Large neighbourhoods are cut into blocks of bounded size, and every
   pair of blocks meets in one place.
4. Inside a block the inverted lists give the overlap of each pair of
   sketches, the sketch of the union estimates the similarity, and the
   promising pairs are verified on the full sets.  Pairs that are connected
   already are skipped, and only the spanning links leave the task.

A distributed union-find then joins the links to components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from quotebars.llm.components import connected_components, meeting_blocks
from quotebars.llm.tables import MembershipFilter, written
from quotebars.llm.text import key_runs, mix, per_slice, shingle_sets

SKETCH = 96
#: Standard deviations below the expected overlap of two sketches that still count.
CAUTION = 6.0


def least_overlap(n: int, similarity: float, k: int = SKETCH) -> int:
    """Retained values that a set of ``n`` shares with any set as similar as ``similarity``.

    Sketches that hold both full sets share the whole intersection, at least
    ``similarity * n`` values.  Otherwise the overlap follows the
    hypergeometric distribution, and the bound lies six standard deviations
    below its mean.
    """
    whole = int(np.ceil(similarity * n - 1e-9))
    union = n / similarity
    if union <= k:
        return whole
    spread = (union - k) / (union - 1)
    return max(1, min(whole, int(similarity * k - CAUTION * np.sqrt(similarity * (1 - similarity) * k * spread))))


def sketches(docs: DataFrame, similarity: float, words: int) -> DataFrame:
    """``(doc_id, n_shingles, print, sketch, n_rare)`` for each row of ``docs`` (``doc_id``, ``text``).

    ``print`` identifies the shingle set; it is null for a text without words.
    ``n_rare`` says under how many of its retained values a set is looked up.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, prints, kept, rare = [], [], [], []
        for s in shingle_sets(batch.column("text"), words):
            sketch = np.sort(mix(s + np.uint64(1)))[:SKETCH]
            sizes.append(len(s))
            prints.append(np.array([s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)]).tobytes() if len(s) else None)
            kept.append(sketch.view(np.int64))
            rare.append(max(0, len(sketch) - least_overlap(len(s), similarity) + 1) if len(s) else 0)
        ends = np.cumsum([0, *map(len, kept)], dtype=np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(kept) if kept else [], pa.int64()))
        return pa.record_batch(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), lists, pa.array(rare, pa.int32())],
            names=["doc_id", "n_shingles", "print", "sketch", "n_rare"],
        )

    return docs.mapInArrow(per_slice(work, "text"), "doc_id long, n_shingles long, print binary, sketch array<long>, n_rare int")


def neighbourhoods(classes: DataFrame) -> DataFrame:
    """``(leader, node, size)``: the neighbourhoods each class (``node``, ``sketch``, ``n_rare``) belongs to."""
    lists = classes.select("node", "n_shingles", "n_rare", F.size("sketch").alias("k"), F.explode("sketch").alias("value"))
    shared = lists.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    by_doc = (
        lists.join(shared, "value")
        .groupBy("node", "n_shingles", "n_rare", "k")
        .agg(F.array_sort(F.collect_list(F.struct("n", "value"))).alias("found"))
    )
    # values that no other class retains are the rarest and need no look-up
    use = F.greatest(F.lit(0), F.col("n_rare") - (F.col("k") - F.size("found")))
    rare = written(by_doc.select("node", "n_shingles", F.explode(F.slice("found", F.lit(1), use)).alias("f")).select("node", "n_shingles", "f.value"), "rare-values")
    leaders = rare.groupBy("value").agg(F.min("node").alias("leader"), F.count("*").alias("n")).where("n > 1")
    return rare.join(leaders, "value").select("leader", "node", F.col("n_shingles").alias("size")).distinct()


def shared_values(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """How many values of the sorted set ``one`` each of ``others`` holds."""
    values = np.concatenate(others)
    at = np.searchsorted(one, values)
    hit = one[np.minimum(at, len(one) - 1)] == values
    return np.add.reduceat(hit, np.cumsum([0, *(len(x) for x in others[:-1])]), dtype=np.int64)


def spanning_links(sets: list[np.ndarray], sides: np.ndarray, similarity: float, linked: int = 1) -> Iterator[tuple[int, int]]:
    """Links that connect what the pairs of similar ``sets`` connect; pairs within side 1 are left out.

    The first ``linked`` sets are connected already.
    """
    percent, n = round(similarity * 100), len(sets)
    sizes = np.array([len(s) for s in sets])
    kept = [np.sort(mix(s + np.uint64(1)))[:SKETCH] for s in sets]
    table = np.full((n, SKETCH), np.iinfo(np.uint64).max)
    for row, sketch in zip(table, kept):
        row[: len(sketch)] = sketch
    # up to its limit a sketch holds all values of its set
    limits = np.where(sizes > SKETCH, table[:, -1], np.iinfo(np.uint64).max - np.uint64(1))
    values, owners = np.concatenate(kept), np.repeat(np.arange(n), [len(s) for s in kept])
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    component = np.arange(n)
    component[:linked] = 0
    for i in range(linked, n):
        low, high = np.searchsorted(values, kept[i], "left"), np.searchsorted(values, kept[i], "right")
        spans = high - low
        at = np.repeat(low - np.append(0, np.cumsum(spans)[:-1]), spans) + np.arange(spans.sum())
        overlap = np.bincount(owners[at], minlength=n)[:i]
        alike = 100 * np.minimum(sizes[:i], sizes[i]) >= percent * np.maximum(sizes[:i], sizes[i])
        near = np.flatnonzero((overlap > 0) & alike & (component[:i] != component[i]) & ((sides[:i] == 0) | (sides[i] == 0)))
        limit = np.minimum(limits[near], limits[i])
        union = (table[near] <= limit[:, None]).sum(1) + np.searchsorted(kept[i], limit, "right") - overlap[near]
        estimate = overlap[near] / union
        slack = np.where(np.maximum(sizes[near], sizes[i]) > SKETCH, CAUTION * np.sqrt(similarity * (1 - similarity) / union), 0)
        best = np.argsort(-estimate, kind="stable")
        near, chunk = near[best][(estimate >= similarity - slack - 1e-9)[best]], 1
        while len(near):
            some, near = near[:chunk], near[chunk:]
            common = shared_values(sets[i], [sets[j] for j in some])
            for j in some[100 * common >= percent * (sizes[some] + sizes[i] - common)].tolist():
                if component[i] != component[j]:
                    component[component == component[j]] = component[i]
                    yield i, j
            near, chunk = near[component[near] != component[i]], chunk * 4


def near_duplicates(docs: DataFrame, similarity: float = 0.75, words: int = 5, block_shingles: int = 500_000) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for each row of ``docs`` (``doc_id``, ``text``).

    Texts are linked when the Jaccard similarity of their sets of
    ``words``-word shingles (A-Z in lower case) is at least ``similarity``.
    A component carries the smallest ``doc_id`` that can be reached over
    links, and ``kept`` marks that document.  A text without words, or a null
    text, is a component of its own.  Rows that share an id count as one
    document.  A row without an id is linked with nothing: its component is
    null and it is kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    made = written(sketches(docs, similarity, words), "sketches")
    found = made.where("print IS NOT NULL AND doc_id IS NOT NULL")
    classes = written(found.groupBy("print").agg(F.min("doc_id").alias("node")), "classes")
    first = found.join(classes.select("print", F.col("node").alias("doc_id")), ["print", "doc_id"]).dropDuplicates(["print"])
    members = written(neighbourhoods(first.withColumnRenamed("doc_id", "node")), "neighbourhoods")
    met = meeting_blocks(members, block_shingles)

    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in key_runs(batches, "block"):
            nodes = run.column("node").to_numpy()
            sets = [np.frombuffer(x, np.uint64) for x in run.column("shingles").to_pylist()]
            pairs = list(spanning_links(sets, run.column("side").to_numpy(), similarity))
            if pairs:
                i, j = np.array(pairs).T
                yield pa.record_batch([pa.array(nodes[i]), pa.array(nodes[j])], schema=schema)

    def full_sets(batch: pa.RecordBatch) -> pa.RecordBatch:
        batch = batch.filter(pa.array(wanted(batch.column("doc_id").fill_null(-1).to_numpy())))
        packed = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"), words)], pa.binary())
        return pa.record_batch([batch.column("doc_id"), packed], names=["node", "shingles"])

    wanted = MembershipFilter(members.select("node"))
    sets = docs.mapInArrow(per_slice(full_sets, "text"), "node long, shingles binary")
    links = met.join(sets, "node").repartition("block").sortWithinPartitions("block", "side").mapInArrow(verify, "a long, b long")
    # an id with several texts connects their classes
    placed = found.join(classes, "print").select("doc_id", "node")
    several = placed.groupBy("doc_id").agg(F.min("node").alias("b"), F.max("node").alias("most")).where("b <> most")
    joined = connected_components(links.unionByName(placed.join(several, "doc_id").select(F.col("node").alias("a"), "b")))
    final = classes.join(joined, "node", "left").select("print", F.coalesce("component", "node").alias("component"))
    out = made.select("doc_id", "n_shingles", "print").join(final, "print", "left")
    component = F.when(F.col("doc_id").isNull(), None).otherwise(F.coalesce("component", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )
