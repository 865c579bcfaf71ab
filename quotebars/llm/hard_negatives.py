"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Every anchor meets every row, block by block, once to find its positives and
once to find their negatives.  A positive accepts negatives in a window of
scores below its own.  The upper limits of an anchor's positives cut the
scores into disjoint slots; each block keeps only the best rows of each slot,
and so does the merge of the blocks.  The negatives of a positive are then the
best of its own slot and the slots below, so overlapping windows share one
search.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from quotebars.llm.tables import written

#: Rows that one task holds at most, and scores that it computes at once.
BLOCK_ROWS, SCORES = 1 << 18, 1 << 23
#: Smaller tables are cut finer, so that more tasks share the work.
LEAST_ROWS = 1 << 12


def usable_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``: components times ``scale``, rounded down, of rows without nulls or non-finite numbers.

    Of rows that share an id, the smallest counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(finite)
    rounded = whole.select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    return rounded.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")


def _matrix(column: pa.Array, width: int, kind: type) -> np.ndarray:
    """One row for each vector; missing components of a short one are 0."""
    values, rows = column.flatten().to_numpy(), pc.list_parent_indices(column).to_numpy()
    table = np.zeros((len(column), width), kind)
    sizes = pc.list_value_length(column).to_numpy()
    table[rows, np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return table


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, of equal ones those of the smallest ids, in that order."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above, level = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        level = level[np.argsort(ids[level], kind="stable")[: k - len(above)]]
        places = np.concatenate([above, level])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))]


Pick = Callable[[np.ndarray, np.ndarray, np.ndarray, dict], Iterator[tuple[int, np.ndarray]]]


def meet_all(anchors: DataFrame, rows: DataFrame, width: int, kind: type, blocks: int, pick: Pick) -> DataFrame:
    """``(anchor_id, slot, vec_id, score)`` of what ``pick`` takes when each anchor meets each block of ``rows``.

    ``pick`` gets the scores of one anchor with a block, the block's ids and
    labels and the anchor's row, and yields slots with places in the block.
    A task holds one block of rows while the anchors stream past.  ``kind`` is
    a number type that holds the inner products exactly.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        ready = None
        for batch in batches:
            n_rows = batch.num_rows - int(pc.sum(batch.column("is_anchor").cast(pa.int64())).as_py() or 0)
            if n_rows:
                held.append(batch.slice(0, n_rows))
            streamed = batch.slice(n_rows)
            if not streamed.num_rows or not held:
                continue
            if ready is None:
                table = pa.Table.from_batches(held).combine_chunks()
                vectors = _matrix(table.column("vector").combine_chunks(), width, kind)
                ready = vectors, table.column("vec_id").to_numpy(), table.column("label").to_numpy()
            vectors, ids, labels = ready
            chunk = max(1, SCORES // len(ids))
            for part in (streamed.slice(k, chunk) for k in range(0, streamed.num_rows, chunk)):
                anchor_ids, slots, found, values = [], [], [], []
                products = _matrix(part.column("vector"), width, kind) @ vectors.T
                for anchor, scores in zip(part.drop_columns(["vector"]).to_pylist(), products):
                    for slot, places in pick(scores, ids, labels, anchor):
                        anchor_ids.append(np.full(len(places), anchor["vec_id"]))
                        slots.append(np.full(len(places), slot, np.int32))
                        found.append(ids[places])
                        values.append(scores[places].astype(np.int64))
                if found:
                    columns = (np.concatenate(x) for x in (anchor_ids, slots, found, values))
                    yield pa.record_batch([pa.array(x) for x in columns], names=["anchor_id", "slot", "vec_id", "score"])

    own = rows.select((F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).cast("int").alias("block"), F.lit(False).alias("is_anchor"), *rows.columns)
    each = anchors.withColumn("is_anchor", F.lit(True)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    met = own.unionByName(each, allowMissingColumns=True).repartitionById(blocks, "block").sortWithinPartitions("is_anchor")
    return met.drop("block").mapInArrow(scan, "anchor_id long, slot int, vec_id long, score long")


def _first(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` rows of each slot of an anchor."""
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place")


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), scale: int = 256
) -> DataFrame:
    """For each anchor and positive the hardest negatives: ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``vectors`` has an integer ``vec_id``, an integer ``label`` and
    ``embedding``.  A score is the inner product with the anchor of the
    components times ``scale``, rounded down, and must fit a long.  An
    anchor's positives are its ``positives`` best other rows of the same
    label.  Their negatives are the best rows of other labels whose score is
    at least ``window[0]`` and at most ``window[1]`` per cent of the
    positive's.  The smaller id wins among equal scores.

    Rows without id, label or vector, or with a null or non-finite component
    take no part; of rows that share an id one does.  Copies of a vector are
    rows like any other.  A vector shorter than the longest ends in zeros.
    An anchor without positives, and a positive without negatives, have no
    rows.
    """
    low, high = window
    rows = written(usable_vectors(vectors, scale), "vectors")
    most = F.greatest(F.abs(F.array_max("vector").cast("double")), F.abs(F.array_min("vector").cast("double")))
    size = rows.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width"), F.max(most).alias("most")).first()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, -(-size["n"] // BLOCK_ROWS), min(cores, size["n"] // LEAST_ROWS))
    width, anchors = size["width"] or 0, rows.where(is_anchor)
    bound = width * (size["most"] or 0) ** 2
    kind = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64

    def same_label(scores: np.ndarray, ids: np.ndarray, labels: np.ndarray, anchor: dict) -> Iterator[tuple[int, np.ndarray]]:
        places = np.flatnonzero(labels == anchor["label"])
        places = places[ids[places] != anchor["vec_id"]]
        yield 0, places[best(scores[places], ids[places], positives)]

    def by_slot(scores: np.ndarray, ids: np.ndarray, labels: np.ndarray, anchor: dict) -> Iterator[tuple[int, np.ndarray]]:
        uppers = anchor["uppers"]
        places = np.flatnonzero((scores <= uppers[0]) & (scores >= anchor["least"]))
        places = places[labels[places] != anchor["label"]]
        for slot, upper in enumerate(uppers):
            inside = scores[places] <= upper
            if slot + 1 < len(uppers):
                inside &= scores[places] > uppers[slot + 1]
            own = places[inside]
            yield slot, own[best(scores[own], ids[own], negatives)]

    found = _first(meet_all(anchors, rows, width, kind, blocks, same_label), positives)
    # integer division rounds towards zero, which is down for the scores that have a window at all
    limits = found.where("score >= 0").select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.expr(f"({low} * score + 99) div 100").alias("lower"), F.expr(f"{high} * score div 100").alias("upper"),
    ).where("lower <= upper")
    searches = written(
        limits.groupBy("anchor_id").agg(
            F.sort_array(F.collect_set("upper"), asc=False).alias("uppers"), F.min("lower").alias("least"),
            F.collect_list(F.struct("positive_id", "positive_score", "lower", "upper")).alias("positives"),
        ),
        "positives",
    )
    searching = anchors.join(searches.select(F.col("anchor_id").alias("vec_id"), "uppers", "least"), "vec_id")
    slots = _first(meet_all(searching, rows, width, kind, blocks, by_slot), negatives)
    merged = slots.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), F.col("vec_id")))).alias("found"))
    taken = F.slice(F.filter("found", lambda r: (-r["minus"]).between(F.col("p.lower"), F.col("p.upper"))), 1, negatives)
    pairs = searches.join(merged, "anchor_id").select("anchor_id", F.explode("positives").alias("p"), "found")
    ranked = pairs.select("anchor_id", "p", F.posexplode(taken).alias("place", "negative"))
    return ranked.select(
        "anchor_id", "p.positive_id", (F.col("place") + 1).alias("rank"), F.col("negative.vec_id").alias("negative_id"),
        "p.positive_score", (-F.col("negative.minus")).alias("negative_score"),
    )
