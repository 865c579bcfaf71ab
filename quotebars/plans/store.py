"""Loading spread bars into stores and datasets.

The public job's batch is compared with the stored table on ``(SYMBOL,
TIME)``: only unseen keys are inserted, stored values always win, and the
sorted per-symbol export is refreshed afterwards.  Stores and exports are
written under a fresh folder in the session's shared checkpoint location.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quotebars import schemas
from quotebars.config import FIRST_QUARTER_2024, TimeRange, utc_session, work_dir
from quotebars.functions import text_month
from quotebars.operators.aggregates import chunk_bounds, count_new_rows
from quotebars.operators.filters import union_batches
from quotebars.operators.joins import new_rows
from quotebars.plans.public import PublicFeeds, public_spread_bars
from quotebars.plans.terminal import terminal_spread_bars_from_tables
from quotebars.sinks.corrections import CorrectedStore
from quotebars.sinks.datasets import append_rows, overwrite_partitions, overwrite_symbols, snapshot_table, write_if_absent
from quotebars.sinks.store import SpreadStore, compact, export_sorted, refresh_export
from quotebars.sources.feeds import FeedTables

# The three monthly runs of a first-quarter backfill, inclusive ends.
MONTHLY_RUNS_2024Q1 = [
    TimeRange.of("2024-01-01 00:00:00", "2024-02-01 00:00:00"),
    TimeRange.of("2024-02-01 00:00:00", "2024-03-01 00:00:00"),
    TimeRange.of("2024-03-01 00:00:00", "2024-03-31 00:00:00"),
]


def _tables(spark: SparkSession, root: str) -> FeedTables:
    utc_session(spark)
    return FeedTables(spark, root)


def _batch(tables: FeedTables, rng: TimeRange) -> DataFrame:
    return public_spread_bars(PublicFeeds.from_tables(tables), rng)


# ---- read-only comparisons with the store ----------------------------------------


def store_batch_conflicts(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Keys both stored and in the batch; ``differs`` when no stored version equals the batch row.

    Values compare exactly with NULL equal to NULL and NaN equal to NaN.
    """
    values = [c for c in schemas.SPREAD_COLUMNS if c not in schemas.SPREAD_KEY]
    b = batch.select(*schemas.SPREAD_KEY, *[F.col(c).alias(f"b_{c}") for c in values])
    # Exact stored copies collapse map-side into one row with a count, so a
    # key stored many times costs one row per version in the join.
    versions = stored.groupBy(*schemas.SPREAD_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    same = F.lit(True)
    for c in values:
        same = same & F.col(c).eqNullSafe(F.col(f"b_{c}"))
    return (
        versions.join(b, schemas.SPREAD_KEY)
        .groupBy(*schemas.SPREAD_KEY)
        .agg(F.sum("copies").cast("bigint").alias("stored_rows"), (~F.bool_or(same)).alias("differs"))
    )


def run_new_spread_rows(spark: SparkSession, root: str, rng: TimeRange = FIRST_QUARTER_2024) -> DataFrame:
    """Spread bars of the batch whose key is not stored yet."""
    t = _tables(spark, root)
    return new_rows(_batch(t, rng), t.spread_store(), schemas.SPREAD_KEY)


def run_new_row_counts(spark: SparkSession, root: str, rng: TimeRange = FIRST_QUARTER_2024) -> DataFrame:
    """Per symbol of the batch, rows an insert-only load would add; nothing is written."""
    t = _tables(spark, root)
    return count_new_rows(_batch(t, rng), t.spread_store())


def run_store_batch_conflicts(spark: SparkSession, root: str, rng: TimeRange = FIRST_QUARTER_2024) -> DataFrame:
    """Keys present in both store and batch, flagging ignored batch values that differ."""
    t = _tables(spark, root)
    return store_batch_conflicts(_batch(t, rng), t.spread_store())


def run_union_spread_batches(spark: SparkSession, root: str, rng: TimeRange = FIRST_QUARTER_2024) -> DataFrame:
    """Stored rows and a new batch stacked by column name, duplicates kept."""
    t = _tables(spark, root)
    return union_batches(t.spread_store(), _batch(t, rng))


# ---- loads --------------------------------------------------------------------------


def incremental_spread_load(
    store: SpreadStore, batch: DataFrame, export_path: str, compact_path: str | None = None
) -> DataFrame:
    """Insert-only load of ``batch``, then a refresh of the sorted export.

    With ``compact_path``, the whole stored table is also rewritten there
    with one row per key (never over the store itself).  Returns the new-row
    counts per symbol of the batch (0 included).
    """
    counts = store.insert_new(batch)
    refresh_export(store, export_path)
    if compact_path is not None:
        compact(store.read(), compact_path)
    return counts


def run_incremental_spread_load(spark: SparkSession, root: str, rng: TimeRange = FIRST_QUARTER_2024) -> DataFrame:
    """Load the batch into a store grown from ``spread_store``; new rows per symbol."""
    t = _tables(spark, root)
    work = work_dir(spark, "incremental-load")
    store = SpreadStore(spark, f"{work}/store", base=t.path("spread_store"))
    return incremental_spread_load(store, _batch(t, rng), f"{work}/export")


def run_store_correction_merge(spark: SparkSession, root: str, rng: TimeRange = FIRST_QUARTER_2024) -> DataFrame:
    """The stored bars after those the public job now computes have taken the place of their old versions."""
    t = _tables(spark, root)
    store = CorrectedStore(spark, f"{work_dir(spark, 'corrections')}/store", base=t.spread_store())
    store.merge(_batch(t, rng))
    return store.read()


def monthly_backfill(store: SpreadStore, tables: FeedTables, runs: list[TimeRange]) -> DataFrame:
    """Successive insert-only loads, strictly in order; new rows per run and symbol."""
    results = None
    for rng in runs:
        counts = store.insert_new(_batch(tables, rng)).select(
            F.lit(rng.start.strftime("%Y-%m")).alias("load_month"), "SYMBOL", "new_rows"
        )
        results = counts if results is None else results.unionByName(counts)
    return results


def run_monthly_backfill_loads(spark: SparkSession, root: str) -> DataFrame:
    """Backfill an empty store month by month; new rows per load and symbol."""
    t = _tables(spark, root)
    store = SpreadStore(spark, f"{work_dir(spark, 'monthly-backfill')}/store")
    return monthly_backfill(store, t, MONTHLY_RUNS_2024Q1)


def run_store_load_history(spark: SparkSession, root: str) -> DataFrame:
    """The loads of a month-by-month backfill, one row per committed load with its rows added."""
    t = _tables(spark, root)
    store = SpreadStore(spark, f"{work_dir(spark, 'load-history')}/store")
    monthly_backfill(store, t, MONTHLY_RUNS_2024Q1)
    return store.history()


# ---- rewrites of the stored table ------------------------------------------------------


def run_compact_spread_store(spark: SparkSession, root: str) -> DataFrame:
    """The stored table with one row per key, written to a new location and read back."""
    t = _tables(spark, root)
    return compact(t.spread_store(), f"{work_dir(spark, 'compact')}/store")


def run_export_sorted_history(spark: SparkSession, root: str) -> DataFrame:
    """Per-symbol export of the whole stored history in time order, read back.

    The export is written twice to show that the second replaces the first.
    """
    t = _tables(spark, root)
    path = f"{work_dir(spark, 'export')}/history"
    export_sorted(t.spread_store().where(F.col("TIME") < "2024.01.15"), path)
    return export_sorted(t.spread_store(), path)


def run_snapshot_spread_table(spark: SparkSession, root: str) -> DataFrame:
    """A named copy of the stored table, created once and never refreshed."""
    t = _tables(spark, root)
    work = work_dir(spark, "snapshot")
    name = "spread_snapshot_" + work.rsplit("-", 1)[-1]
    snapshot_table(t.spread_store(), name, f"{work}/table")
    return snapshot_table(t.spread_store().where(F.col("TIME") < "2024.01.15"), name, f"{work}/table")


def with_month(df: DataFrame) -> DataFrame:
    """Spread bars with ``month`` ('yyyy-MM') taken from ``TIME``."""
    return df.withColumn("month", text_month("TIME"))


def month_partitioned(df: DataFrame, path: str) -> DataFrame:
    """Write spread bars partitioned by symbol and month; replace only those partitions."""
    overwrite_partitions(with_month(df), path, ["SYMBOL", "month"])
    schema = StructType([*schemas.SPREAD_BARS.fields, StructField("month", StringType())])
    return df.sparkSession.read.schema(schema).parquet(path).select(*schemas.SPREAD_COLUMNS, "month")


def run_month_partitioned_spread_bars(
    spark: SparkSession, root: str, rng: TimeRange = FIRST_QUARTER_2024
) -> DataFrame:
    """Spread bars written by symbol and month, then read back."""
    t = _tables(spark, root)
    path = f"{work_dir(spark, 'by-month')}/bars"
    bars = _batch(t, rng)
    month_partitioned(bars, path)
    # Rewriting January replaces only the January partitions.
    return month_partitioned(bars.where(F.col("TIME") < "2024.02"), path)


# ---- terminal datasets -----------------------------------------------------------------

FEBRUARY_2024 = TimeRange.of("2024-02-01 00:00:00", datetime(2024, 3, 1, tzinfo=timezone.utc) - timedelta(milliseconds=1))


def run_terminal_spread_store(spark: SparkSession, root: str, rng: TimeRange = FIRST_QUARTER_2024) -> DataFrame:
    """Terminal spread bars by symbol; a second run replaces one symbol's rows.

    Run 1 writes every symbol and snapshots the dataset into a named table;
    run 2 rewrites only the first symbol (alphabetically) with its February
    bars, none where it has none.  Returns the dataset after run 2.
    """
    t = _tables(spark, root)
    work = work_dir(spark, "terminal-store")
    path = f"{work}/bars"
    first = terminal_spread_bars_from_tables(t, rng)
    overwrite_symbols(first, path)
    stored = spark.read.parquet(path).select(*schemas.SPREAD_COLUMNS)
    snapshot_table(stored, "terminal_snapshot_" + work.rsplit("-", 1)[-1], f"{work}/snapshot")
    symbol = stored.agg(F.min("SYMBOL")).first()[0]
    if symbol is not None:
        second = terminal_spread_bars_from_tables(t, FEBRUARY_2024).where(F.col("SYMBOL") == symbol)
        overwrite_symbols(second, path, [symbol])
    return spark.read.parquet(path).select(*schemas.SPREAD_COLUMNS)


def chunked_terminal_backfill(tables: FeedTables, path: str, rng: TimeRange, interval_days: int = 30) -> DataFrame:
    """Terminal spread bars built chunk by chunk and appended to ``path``.

    Chunks are half-open except the last, so a bar on a boundary is produced
    by exactly one chunk.  A zero or negative interval is rejected.
    """
    spark = tables.spark
    for _, start, end, is_last in chunk_bounds(rng, interval_days):
        chunk_end = end if is_last else end - timedelta(seconds=1)
        rows = terminal_spread_bars_from_tables(tables, TimeRange(start, chunk_end))
        rows.write.mode("append").parquet(path)
    try:
        return spark.read.schema(schemas.SPREAD_BARS).parquet(path).select(*schemas.SPREAD_COLUMNS)
    except AnalysisException:
        return spark.createDataFrame([], schemas.SPREAD_BARS)


def run_chunked_terminal_backfill(spark: SparkSession, root: str, rng: TimeRange = FIRST_QUARTER_2024) -> DataFrame:
    """Terminal spread bars appended chunk by chunk over 30-day windows."""
    t = _tables(spark, root)
    return chunked_terminal_backfill(t, f"{work_dir(spark, 'terminal-chunks')}/bars", rng, 30)


# ---- demo datasets ---------------------------------------------------------------------------


def run_demo_append_rows(spark: SparkSession, root: str) -> DataFrame:
    """All demo rows, then those with valor > 10 twice more, appended to a new dataset."""
    rows = _tables(spark, root).demo_rows()
    path = f"{work_dir(spark, 'demo-append')}/rows"
    append_rows(rows, path)
    big = rows.where(F.col("valor") > 10)
    append_rows(big, path)
    return append_rows(big, path)


def run_demo_write_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """Even-valued demo rows written once; a second offer of all rows changes nothing."""
    rows = _tables(spark, root).demo_rows()
    path = f"{work_dir(spark, 'demo-once')}/rows"
    write_if_absent(rows.where(F.col("valor") % 2 == 0), path)
    return write_if_absent(rows, path)


# ---- DuckDB statements -------------------------------------------------------------------------

NEW_SPREAD_ROWS_SQL = """
SELECT * FROM psb p
WHERE NOT EXISTS (SELECT 1 FROM spread_store s WHERE s.SYMBOL = p.SYMBOL AND s."TIME" = p."TIME")
"""

NEW_ROW_COUNTS_SQL = """
SELECT SYMBOL, count(*) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM spread_store s WHERE s.SYMBOL = p.SYMBOL AND s."TIME" = p."TIME")) AS new_rows
FROM psb p GROUP BY SYMBOL
"""

STORE_BATCH_CONFLICTS_SQL = """
SELECT p.SYMBOL, p."TIME", count(*) AS stored_rows,
       NOT bool_or(s.OPEN IS NOT DISTINCT FROM p.OPEN AND s.HIGH IS NOT DISTINCT FROM p.HIGH
                   AND s.LOW IS NOT DISTINCT FROM p.LOW AND s.CLOSE IS NOT DISTINCT FROM p.CLOSE
                   AND s.TICK_VOLUME IS NOT DISTINCT FROM p.TICK_VOLUME
                   AND s.SPREAD IS NOT DISTINCT FROM p.SPREAD) AS differs
FROM psb p JOIN spread_store s ON s.SYMBOL = p.SYMBOL AND s."TIME" = p."TIME"
GROUP BY 1, 2
"""

STORE_CORRECTION_MERGE_SQL = """
SELECT * FROM psb UNION ALL
SELECT SYMBOL, "TIME", OPEN, HIGH, LOW, CLOSE, TICK_VOLUME, SPREAD FROM spread_store s
WHERE NOT EXISTS (SELECT 1 FROM psb p WHERE s.SYMBOL = p.SYMBOL AND s."TIME" = p."TIME")
"""

UNION_SPREAD_BATCHES_SQL = """
SELECT SYMBOL, "TIME", OPEN, HIGH, LOW, CLOSE, TICK_VOLUME, SPREAD FROM spread_store
UNION ALL SELECT * FROM psb
"""

COMPACT_SPREAD_STORE_SQL = """
SELECT SYMBOL, "TIME", OPEN, HIGH, LOW, CLOSE, TICK_VOLUME, SPREAD FROM spread_store
QUALIFY row_number() OVER (PARTITION BY SYMBOL, "TIME"
  ORDER BY OPEN ASC NULLS LAST, HIGH ASC NULLS LAST, LOW ASC NULLS LAST, CLOSE ASC NULLS LAST,
           TICK_VOLUME ASC NULLS LAST, SPREAD ASC NULLS LAST) = 1
"""

STORED_ROWS_SQL = """
SELECT SYMBOL, "TIME", OPEN, HIGH, LOW, CLOSE, TICK_VOLUME, SPREAD FROM spread_store
"""

MONTH_PARTITIONED_SPREAD_BARS_SQL = """
SELECT *, replace(substr("TIME", 1, 7), '.', '-') AS month FROM psb
"""

DEMO_APPEND_ROWS_SQL = """
SELECT nome, valor FROM demo_rows
UNION ALL SELECT nome, valor FROM demo_rows WHERE valor > 10
UNION ALL SELECT nome, valor FROM demo_rows WHERE valor > 10
"""

DEMO_WRITE_IF_ABSENT_SQL = "SELECT nome, valor FROM demo_rows WHERE valor % 2 = 0"

TERMINAL_SPREAD_STORE_SQL = """
WITH t AS ({terminal}), f AS (SELECT min(SYMBOL) AS s FROM t)
SELECT * FROM t WHERE SYMBOL <> (SELECT s FROM f)
UNION ALL
SELECT * FROM t WHERE SYMBOL = (SELECT s FROM f) AND "TIME" >= '2024.02.01' AND "TIME" < '2024.03.01'
"""

MONTHLY_BACKFILL_LOADS_SQL = """
WITH r1 AS ({run1}), r2 AS ({run2}), r3 AS ({run3})
SELECT '2024-01' AS load_month, SYMBOL, count(*) AS new_rows FROM r1 GROUP BY SYMBOL
UNION ALL
SELECT '2024-02', SYMBOL, count(*) FILTER (WHERE NOT EXISTS (
    SELECT 1 FROM r1 WHERE r1.SYMBOL = r2.SYMBOL AND r1."TIME" = r2."TIME"))
FROM r2 GROUP BY SYMBOL
UNION ALL
SELECT '2024-03', SYMBOL, count(*) FILTER (WHERE NOT EXISTS (
    SELECT 1 FROM r1 WHERE r1.SYMBOL = r3.SYMBOL AND r1."TIME" = r3."TIME") AND NOT EXISTS (
    SELECT 1 FROM r2 WHERE r2.SYMBOL = r3.SYMBOL AND r2."TIME" = r3."TIME"))
FROM r3 GROUP BY SYMBOL
"""


def oracle_statements() -> dict[str, str]:
    """DuckDB statements of the loading jobs, by job name."""
    from quotebars.plans.public import public_spread_bars_sql, with_public_spread_bars_sql
    from quotebars.plans.terminal import terminal_spread_bars_sql

    psb = with_public_spread_bars_sql
    runs = [public_spread_bars_sql(r) for r in MONTHLY_RUNS_2024Q1]
    return {
        "new_spread_rows": psb(NEW_SPREAD_ROWS_SQL),
        "new_row_counts": psb(NEW_ROW_COUNTS_SQL),
        "incremental_spread_load": psb(NEW_ROW_COUNTS_SQL),
        "store_batch_conflicts": psb(STORE_BATCH_CONFLICTS_SQL),
        "store_correction_merge": psb(STORE_CORRECTION_MERGE_SQL),
        "union_spread_batches": psb(UNION_SPREAD_BATCHES_SQL),
        "compact_spread_store": COMPACT_SPREAD_STORE_SQL,
        "export_sorted_history": STORED_ROWS_SQL,
        "snapshot_spread_table": STORED_ROWS_SQL,
        "month_partitioned_spread_bars": psb(MONTH_PARTITIONED_SPREAD_BARS_SQL),
        "demo_append_rows": DEMO_APPEND_ROWS_SQL,
        "demo_write_if_absent": DEMO_WRITE_IF_ABSENT_SQL,
        "terminal_spread_store": TERMINAL_SPREAD_STORE_SQL.format(terminal=terminal_spread_bars_sql()),
        "chunked_terminal_backfill": terminal_spread_bars_sql(),
        "monthly_backfill_loads": MONTHLY_BACKFILL_LOADS_SQL.format(run1=runs[0], run2=runs[1], run3=runs[2]),
    }
