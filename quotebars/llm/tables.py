"""Intermediate tables in the shared folder the session names."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from quotebars.config import work_dir


def written(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: what follows survives the loss of any executor
    and is computed once, however often it is used.
    """
    spark = frame.sparkSession
    path = work_dir(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def unused(frame: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``frame`` has it."""
    taken = {c.lower() for c in frame.columns}
    while name in taken:
        name += "_"
    return name


def small_batches(spark: SparkSession, most_bytes: str = "8m") -> None:
    """Hand texts to Python in batches of at most ``most_bytes``, so that tasks with whole documents stay small.

    It sets ``spark.sql.execution.arrow.maxBytesPerBatch`` of the session, which plans read when they run.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", most_bytes)


#: Places of a membership filter: 16 MB, whatever the input.
FILTER_BITS = 27


class MembershipFilter:
    """Says of 64-bit ids whether a table may hold them, from a bitmap of fixed size.

    It only spares a shuffle rows that no join partner waits for; the join
    that follows decides.  On tables with far more ids than the bitmap has
    places, it lets most rows through.
    """

    def __init__(self, ids: DataFrame) -> None:
        # Spark numbers the places of a bitmap from 1 on
        place = F.col(ids.columns[0]).bitwiseAND((1 << FILTER_BITS) - 1)
        parts = ids.select((place + 1).alias("p")).groupBy(F.bitmap_bucket_number("p").alias("k")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits"))
        bitmap = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
        for part in parts.collect():
            bitmap[(part["k"] - 1) * 4096 :][:4096] = np.frombuffer(part["bits"], np.uint8)
        self._shared = ids.sparkSession.sparkContext.broadcast(bitmap)

    def __call__(self, ids: np.ndarray) -> np.ndarray:
        place = ids.astype(np.int64) & ((1 << FILTER_BITS) - 1)
        return (self._shared.value[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
