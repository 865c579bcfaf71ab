"""Token ids of a collection as compressed files in the order of its documents.

The files are Parquet.  A row holds the ids of consecutive documents:
``part`` and ``row`` give its place, ``doc_ids`` and ``lengths`` its documents,
``width``, ``sizes``, ``checks`` and ``words`` the blocks of the range coder,
which are read together.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quotebars.llm.range_coder import decode, encode
from quotebars.llm.text import slices
from quotebars.llm.tokens import encoder

#: Bytes of text whose ids are coded side by side.
TOGETHER = 8_000_000
_FORMAT = "part int, row int, doc_ids array<{key}>, lengths array<int>, width int, sizes array<int>, checks array<long>, words binary"


def write_token_ids(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Write the ids of each text of ``docs`` (``doc_id``, ``text``), and ``end_id`` after it, to new files in ``path``.

    Documents come in ascending order of ``doc_id``, first those without one,
    and of the text where it repeats.  A null text counts as empty.
    """
    key = docs.schema["doc_id"].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part, row = encoder(tokenizer).encode_column, TaskContext.get().partitionId(), 0
        for batch in (x for b in batches for x in slices(b, "text", TOGETHER)):
            found, lengths = tokens(batch.column("text"))
            lengths += 1
            ids, ends = np.full(lengths.sum(), end_id, np.uint32), np.cumsum(lengths) - 1
            inside = np.ones(len(ids), bool)
            inside[ends] = False
            ids[inside] = found
            width, sizes, checks, words = encode(ids)
            columns = {
                "part": pa.array([part], pa.int32()),
                "row": pa.array([row], pa.int32()),
                "doc_ids": pa.ListArray.from_arrays(pa.array([0, len(lengths)], pa.int32()), batch.column("doc_id")),
                "lengths": pa.array([lengths.astype(np.int32)]),
                "width": pa.array([width], pa.int32()),
                "sizes": pa.array([sizes]),
                "checks": pa.array([checks.astype(np.int64)]),
                "words": pa.array([words.astype("<u4").tobytes()], pa.binary()),
            }
            yield pa.record_batch(list(columns.values()), names=list(columns))
            row += 1

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(work, _FORMAT.format(key=key)).write.parquet(path)


def read_token_ids(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32[, ids])`` of every document in the files of ``path``.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` covers
    its ids as little-endian unsigned 32-bit integers.
    """
    stored = spark.read.parquet(path)
    key = stored.schema["doc_ids"].dataType.elementType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, 1) for b in batches for k in range(b.num_rows)):
            lengths, sizes, checks = (batch.column(c).values.slice(*_range(batch.column(c))).to_numpy() for c in ("lengths", "sizes", "checks"))
            doc_ids = batch.column("doc_ids").flatten()
            words = np.frombuffer(batch.column("words")[0].as_py(), "<u4")
            ids = decode(int(lengths.sum(dtype=np.int64)), batch.column("width")[0].as_py(), sizes, checks, words)
            bounds = np.append(0, np.cumsum(lengths, dtype=np.int64))
            data = memoryview(ids.tobytes())
            sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(bounds[:-1], bounds[1:])]
            n = len(lengths)
            columns = [pa.array(np.full(n, batch.column(c)[0].as_py(), np.int32)) for c in ("part", "row")]
            columns += [doc_ids, pa.array(bounds[:-1]), pa.array(lengths.astype(np.int64)), pa.array(sums, pa.int64())]
            names = ["part", "row", "doc_id", "inside", "n_tokens", "ids_crc32"]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32))))
                names.append("ids")
            yield pa.record_batch(columns, names=names)

    schema = f"part int, row int, doc_id {key}, inside long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    sizes = stored.select("part", "row", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    # one number for each part reaches the Spark driver
    before, parts = 0, []
    for part, n in sizes.groupBy("part").agg(F.sum("n")).orderBy("part").collect():
        parts.append((part, before))
        before += n
    earlier = Window.partitionBy("part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", "row", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_before"))
    starts = starts.join(F.broadcast(spark.createDataFrame(parts, "part int, parts_before long")), "part")
    found = stored.mapInArrow(work, schema).join(starts, ["part", "row"])
    columns = ["doc_id", (F.col("parts_before") + F.col("rows_before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"]
    return found.select(*columns, *["ids"] * with_ids)


def _range(column: pa.ListArray) -> tuple[int, int]:
    start, end = column.offsets[0].as_py(), column.offsets[1].as_py()
    return start, end - start
