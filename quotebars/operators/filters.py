"""Range and month filters, and the projection to the product's eight columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotebars import schemas
from quotebars.config import TimeRange, require_utc_session
from quotebars.functions import format_time, month_key


def filter_time_range(df: DataFrame, rng: TimeRange, col: str = "ts") -> DataFrame:
    """Keep ``start <= col <= end``, inclusive at both ends, on a timestamp column."""
    return df.where(F.col(col).between(F.lit(rng.start), F.lit(rng.end)))


def filter_epoch_ms_range(df: DataFrame, rng: TimeRange, col: str = "datetime") -> DataFrame:
    """The same on a raw epoch-milliseconds column, which Parquet can push down."""
    return df.where(F.col(col).between(rng.start_ms, rng.end_ms))


def in_months_ms(col: Column, rng: TimeRange) -> Column:
    """``col`` (epoch ms) falls in the whole calendar months spanned by ``rng``."""
    lo, hi = rng.months_ms()
    return (col >= lo) & (col < hi)


def filter_months(df: DataFrame, rng: TimeRange, col: str = "datetime") -> DataFrame:
    """Keep rows of the whole calendar months from start's month to end's month.

    Filters on the raw epoch column (pushed down to the scan) and adds the
    month text as ``month``.
    """
    ms = F.col(col)
    return df.where(in_months_ms(ms, rng)).withColumn("month", month_key(F.timestamp_millis(ms)))


def to_spread_bars(df: DataFrame) -> DataFrame:
    """Emit the product's eight columns in order, with ``TIME`` as text.

    Expects ``symbol, ts, open, high, low, close`` plus ``TICK_VOLUME`` and
    ``SPREAD`` already resolved.  The session zone must be UTC.
    """
    require_utc_session(df.sparkSession)
    return df.select(
        F.col("symbol").alias("SYMBOL"),
        format_time("ts").alias("TIME"),
        F.col("open").alias("OPEN"),
        F.col("high").alias("HIGH"),
        F.col("low").alias("LOW"),
        F.col("close").alias("CLOSE"),
        F.col("TICK_VOLUME").cast("bigint").alias("TICK_VOLUME"),
        F.col("SPREAD").cast("double").alias("SPREAD"),
    ).select(*schemas.SPREAD_COLUMNS)


def sort_by_time(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread bars in ascending ``TIME`` within each symbol.

    Range-partitions on ``(SYMBOL, TIME)`` and sorts inside each partition:
    a hot symbol spans several ordered partitions instead of one task, and a
    writer that partitions by ``SYMBOL`` keeps the order inside each file.
    The text ``TIME`` is zero-padded and year-first, so it sorts
    chronologically.  Without ``partitions``, adaptive execution sizes them
    to the data.
    """
    count = [partitions] if partitions else []
    return df.repartitionByRange(*count, "SYMBOL", "TIME").sortWithinPartitions("SYMBOL", "TIME")


def union_batches(*dfs: DataFrame) -> DataFrame:
    """UNION ALL of batches, matching columns by name; duplicates are kept."""
    if not dfs:
        raise ValueError("union_batches needs at least one DataFrame")
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out
