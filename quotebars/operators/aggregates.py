"""Aggregations: minute statistics of tick feeds, new-row counts, key checks.

Every aggregation groups on ``(symbol, minute)`` or finer, or is a
per-symbol count that Spark combines map-side, so a hot symbol never lands
in a single task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotebars.config import TimeRange
from quotebars.functions import floor_minute


def tick_minute_stats(ticks: DataFrame) -> DataFrame:
    """Per symbol and UTC minute: ``spread_tick``, ``tick_count``, ``tick_vol_sum``.

    ``spread_tick`` is mean(ask) - mean(bid) over non-NULL values (NULL when
    a side has none), a difference of means rather than a mean of
    differences.  ``tick_count`` counts rows whatever their prices.
    ``tick_vol_sum`` sums non-NULL ``vol`` (0 when all are NULL) or, for a
    feed without a ``vol`` column, equals the row count.  Prices must already
    have NaN turned into NULL (the readers do this).
    """
    count = F.count(F.lit(1))
    if "vol" in ticks.columns:
        vol_sum = F.coalesce(F.sum("vol"), F.lit(0.0))
    else:
        vol_sum = count.cast("double")
    return ticks.groupBy("symbol", floor_minute("ts").alias("minute")).agg(
        (F.avg("ask") - F.avg("bid")).alias("spread_tick"),
        count.alias("tick_count"),
        vol_sum.alias("tick_vol_sum"),
    )


def fallback_minute_stats(ticks: DataFrame) -> DataFrame:
    """Minute statistics of the backup feed: the volume sum is the row count."""
    return tick_minute_stats(ticks.drop("vol"))


def minute_spread(ticks: DataFrame) -> DataFrame:
    """Terminal form: per symbol and minute, mean(ask) - mean(bid) only.

    Zero prices are values like any other; repeats count again.
    """
    return ticks.groupBy("symbol", floor_minute("ts").alias("minute")).agg(
        (F.avg("ask") - F.avg("bid")).alias("spread")
    )


def duplicate_keys(df: DataFrame, keys: list[str], count_col: str = "rows") -> DataFrame:
    """Keys held by more than one row, with their number of rows."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)


def count_new_rows(batch: DataFrame, stored: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per symbol of the batch, how many rows an insert-only load would add.

    A batch row is new when no stored row has the same key; symbols with no
    new rows report 0.  Nothing is written.
    """
    keys = keys or ["SYMBOL", "TIME"]
    known = stored.select(*keys).distinct().withColumn("_stored", F.lit(True))
    offered = batch.select(*dict.fromkeys(["SYMBOL", *keys])).join(known, keys, "left")
    return offered.groupBy("SYMBOL").agg(F.count_if(F.col("_stored").isNull()).alias("new_rows"))


def chunk_bounds(rng: TimeRange, interval_days: int) -> list[tuple]:
    """Chunks ``(chunk_no, chunk_start, chunk_end, is_last)`` covering the range.

    Chunks start at ``start``, ``start + n``, ... while before ``end``; each is
    half-open ``[chunk_start, chunk_end)`` with the last one clipped to ``end``
    and closed.  A range with ``start >= end`` has no chunks.
    """
    if interval_days <= 0:
        raise ValueError("interval_days must be positive")
    step = timedelta(days=interval_days)
    rows = []
    cur, n = rng.start, 1
    while cur < rng.end:
        nxt = min(cur + step, rng.end)
        rows.append((n, cur, nxt, nxt == rng.end))
        cur, n = nxt, n + 1
    return rows


def chunk_grid(spark: SparkSession, rng: TimeRange, interval_days: int) -> DataFrame:
    """The chunks of :func:`chunk_bounds` as a small table built from ``spark.range``."""
    n = len(chunk_bounds(rng, interval_days))
    span = interval_days * 86400
    i = F.col("id")
    start = F.lit(rng.start_s) + i * span
    end = F.least(start + span, F.lit(rng.end_s))
    return spark.range(n).select(
        (i + 1).cast("int").alias("chunk_no"),
        F.timestamp_seconds(start).alias("chunk_start"),
        F.timestamp_seconds(end).alias("chunk_end"),
        (i == n - 1).alias("is_last"),
    )


def in_chunk(ts: str = "ts"):
    """Membership of ``ts`` in a chunk row: half-open, the last chunk closed."""
    t = F.col(ts)
    return (t >= F.col("chunk_start")) & (
        (t < F.col("chunk_end")) | (F.col("is_last") & (t == F.col("chunk_end")))
    )


def chunk_coverage(
    bars: DataFrame, instruments: DataFrame, rng: TimeRange, interval_days: int = 30
) -> DataFrame:
    """Per listed symbol with bars and per chunk: distinct bar times, 0 when none.

    Bars are assigned to chunks arithmetically (no range join); the grid of
    symbols and chunks is the product of two small tables.
    """
    spark = bars.sparkSession
    grid = chunk_grid(spark, rng, interval_days)
    span_s = interval_days * 86400
    t = F.unix_seconds("ts")
    n_chunks = F.lit(len(chunk_bounds(rng, interval_days)))
    idx = F.floor((t - F.lit(rng.start_s)) / F.lit(span_s)).cast("int") + 1
    chunk_no = F.when(
        (t >= rng.start_s) & (t <= rng.end_s), F.least(idx, n_chunks)
    )
    listed = bars.join(instruments.select("symbol"), "symbol", "left_semi")
    counts = (
        listed.select("symbol", "ts", chunk_no.alias("chunk_no"))
        .where(F.col("chunk_no").isNotNull())
        .groupBy("symbol", "chunk_no")
        .agg(F.count_distinct("ts").alias("bars"))
    )
    # One cell per symbol and chunk: each symbol row is expanded to the
    # (small, fixed) number of chunks, then the chunk bounds are looked up.
    cells = (
        listed.select("symbol")
        .distinct()
        .withColumn("chunk_no", F.explode(F.sequence(F.lit(1), n_chunks)))
        .join(F.broadcast(grid.drop("is_last")), "chunk_no")
    )
    return cells.join(counts, ["symbol", "chunk_no"], "left").select(
        "symbol",
        "chunk_no",
        "chunk_start",
        "chunk_end",
        F.coalesce("bars", F.lit(0)).cast("bigint").alias("bars"),
    )
