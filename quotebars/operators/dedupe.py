"""Deduplication: the last-arrived row per key, and one row per stored key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_last(df: DataFrame, keys: list[str], order_col: str = "seq") -> DataFrame:
    """The whole row with the highest ``order_col`` per key.

    Planned as a ``row_number() = 1`` filter, which Spark turns into a
    partial per-key limit before the shuffle (``WindowGroupLimit``), so
    revisions are dropped map-side.  Rows sharing the top ``order_col`` must
    be identical (true of repeated records).
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc_nulls_last())
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def dedupe_keys(df: DataFrame, keys: list[str], order_cols: list[str] | None = None) -> DataFrame:
    """One row per key: the first in ascending order of the remaining columns.

    NaN sorts after every number and NULL sorts last, so the survivor is
    deterministic; exact repeats collapse to one.
    """
    order_cols = order_cols or [c for c in df.columns if c not in keys]
    order: list[Column] = [F.col(c).asc_nulls_last() for c in order_cols]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")
