"""Feed-level jobs: normalised reads, minute statistics, symbol lists, filters.

Each ``run_*`` function takes ``(spark, root)`` where ``root`` holds the
tables as ``<name>.parquet``; the ``*_SQL`` constants state the same results
in DuckDB over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotebars.config import FIRST_QUARTER_2024, TimeRange, utc_session, work_dir
from quotebars.functions import floor_minute, from_epoch_ms, from_epoch_s, local_time_text
from quotebars.operators.aggregates import (
    chunk_coverage,
    duplicate_keys,
    fallback_minute_stats,
    minute_spread,
    tick_minute_stats,
)
from quotebars.operators.dedupe import keep_last
from quotebars.operators.filters import filter_epoch_ms_range, filter_months
from quotebars.operators.joins import active_symbols, join_tick_stats, skipped_symbols
from quotebars.sources.feeds import (
    FeedTables,
    normalize_ticks,
    read_backup_ticks,
    read_public_bars,
    read_public_ticks,
    read_terminal_bars,
    read_terminal_ticks,
    readable_backup_ticks,
)

# Window of the range and month filter examples: 2024-02-10 to 2024-03-05.
FEB_TO_EARLY_MARCH_2024 = TimeRange.of("2024-02-10 00:00:00", "2024-03-05 00:00:00")

# Zone of the wall-clock rendering example.
NEW_YORK = "America/New_York"


def _tables(spark: SparkSession, root: str) -> FeedTables:
    utc_session(spark)
    return FeedTables(spark, root)


# ---- building blocks shared with other jobs ---------------------------------


def all_tick_minute_stats(tables: FeedTables) -> DataFrame:
    """Minute statistics of every primary tick with a known time (all symbols)."""
    return tick_minute_stats(normalize_ticks(tables.quote_ticks()))


def all_backup_minute_stats(tables: FeedTables) -> DataFrame:
    """Minute statistics of every readable backup tick (all symbols)."""
    return fallback_minute_stats(readable_backup_ticks(tables.backup_ticks()))


def latest_bar_per_minute(bars_raw: DataFrame) -> DataFrame:
    """The last-arrived raw bar per symbol and UTC minute, values as given."""
    bars = bars_raw.withColumn("minute", floor_minute(from_epoch_ms("datetime")))
    return keep_last(bars, ["symbol", "minute"], "seq").select(
        "symbol", "minute", "seq", "datetime", "open", "high", "low", "close", "vol"
    )


# ---- runners ----------------------------------------------------------------


def run_tick_minute_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and minute of primary ticks: spread as a difference of means, count, volume."""
    return all_tick_minute_stats(_tables(spark, root))


def run_backup_minute_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and minute of readable backup ticks: spread, count, count as volume."""
    return all_backup_minute_stats(_tables(spark, root))


def run_terminal_minute_spread(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and minute of terminal ticks: mean ask minus mean bid."""
    t = _tables(spark, root).terminal_ticks()
    return minute_spread(t.select("symbol", from_epoch_s("time").alias("ts"), "bid", "ask"))


def run_latest_bar_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """The highest-seq public bar of every symbol and minute."""
    return latest_bar_per_minute(_tables(spark, root).quote_bars())


def run_read_public_bars(spark: SparkSession, root: str) -> DataFrame:
    """Public bars of the listed symbols in the normalised schema."""
    t = _tables(spark, root)
    return read_public_bars(spark, t.path("quote_bars"), t.instruments())


def run_read_public_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Primary ticks of the listed symbols in the normalised schema."""
    t = _tables(spark, root)
    return read_public_ticks(spark, t.path("quote_ticks"), t.instruments())


def run_read_backup_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Readable backup ticks of the listed symbols; unreadable times go to a quarantine.

    The quarantine (raw values and a reason) is written under a fresh folder;
    the readable rows are returned.
    """
    t = _tables(spark, root)
    clean, rejected = read_backup_ticks(spark, t.path("backup_ticks"), t.instruments())
    rejected.write.parquet(f"{work_dir(spark, 'backup-quarantine')}/rows")
    return clean


def run_read_terminal_bars(spark: SparkSession, root: str, rng: TimeRange = FIRST_QUARTER_2024) -> DataFrame:
    """Terminal bars in the range with UTC instants."""
    t = _tables(spark, root)
    return read_terminal_bars(spark, t.path("terminal_bars"), rng)


def run_read_terminal_ticks(spark: SparkSession, root: str, rng: TimeRange = FIRST_QUARTER_2024) -> DataFrame:
    """Terminal ticks from the range start to the end of its last minute."""
    t = _tables(spark, root)
    return read_terminal_ticks(spark, t.path("terminal_ticks"), rng)


def run_read_spread_store(spark: SparkSession, root: str) -> DataFrame:
    """The stored spread bars in their fixed eight-column order."""
    return _tables(spark, root).spread_store()


def run_listed_instruments(spark: SparkSession, root: str) -> DataFrame:
    """The validated instrument list: symbol and contract size."""
    return _tables(spark, root).instruments()


def _bars_in(tables: FeedTables, rng: TimeRange) -> DataFrame:
    return filter_epoch_ms_range(tables.quote_bars(), rng)


def run_active_symbols(spark: SparkSession, root: str, rng: TimeRange = FIRST_QUARTER_2024) -> DataFrame:
    """Listed symbols with public bars in the range, with contract sizes."""
    t = _tables(spark, root)
    return active_symbols(t.instruments(), _bars_in(t, rng))


def run_skipped_symbols(spark: SparkSession, root: str, rng: TimeRange = FIRST_QUARTER_2024) -> DataFrame:
    """Listed symbols without bars in the range, flagging those with ticks in it."""
    t = _tables(spark, root)
    skipped = skipped_symbols(t.instruments(), _bars_in(t, rng)).select("symbol")
    primary = filter_epoch_ms_range(t.quote_ticks(), rng).select("symbol")
    backup_ts = F.col("ts")
    backup = (
        readable_backup_ticks(t.backup_ticks())
        .where(backup_ts.between(F.lit(rng.start), F.lit(rng.end)))
        .select("symbol")
    )
    with_ticks = primary.unionByName(backup).distinct().withColumn("__t", F.lit(True))
    return skipped.join(with_ticks, "symbol", "left").select(
        "symbol", F.coalesce("__t", F.lit(False)).alias("has_ticks")
    )


def feed_row_counts(tables: FeedTables) -> DataFrame:
    """Per symbol seen in any of the five feeds: rows in each (0 when absent).

    Each feed is counted per symbol map-side first, so only one small row per
    symbol and task is shuffled whatever the skew.
    """
    feeds = {
        "bars": tables.quote_bars(),
        "ticks": tables.quote_ticks(),
        "backup": tables.backup_ticks(),
        "terminal_bars": tables.terminal_bars(),
        "terminal_ticks": tables.terminal_ticks(),
    }
    parts = []
    for name, df in feeds.items():
        counts = df.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            counts.select(
                "symbol", *[(F.col("n") if n == name else F.lit(0).cast("bigint")).alias(n) for n in feeds]
            )
        )
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("symbol").agg(*[F.sum(n).cast("bigint").alias(n) for n in feeds])


def run_unlisted_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Symbols found in a feed but not in the instrument list, with rows per feed."""
    t = _tables(spark, root)
    counts = feed_row_counts(t).join(t.instruments().select("symbol"), "symbol", "left_anti")
    return counts.select(
        "symbol",
        F.col("bars").alias("bar_rows"),
        F.col("ticks").alias("tick_rows"),
        F.col("backup").alias("backup_rows"),
        F.col("terminal_bars").alias("terminal_bar_rows"),
        F.col("terminal_ticks").alias("terminal_tick_rows"),
    )


def run_bar_tick_join(spark: SparkSession, root: str) -> DataFrame:
    """Latest bars with the primary minute statistics of the same minute."""
    t = _tables(spark, root)
    bars = latest_bar_per_minute(t.quote_bars()).select("symbol", "minute", "seq")
    stats = all_tick_minute_stats(t).select("symbol", "minute", "spread_tick", "tick_count")
    return join_tick_stats(bars, stats)


def run_one_to_one_join_check(spark: SparkSession, root: str, rng: TimeRange = FIRST_QUARTER_2024) -> DataFrame:
    """Keys that break a one-to-one join of raw bars in range and minute statistics."""
    t = _tables(spark, root)
    bars = _bars_in(t, rng).select("symbol", floor_minute(from_epoch_ms("datetime")).alias("minute"))
    stats = all_tick_minute_stats(t).select("symbol", "minute")
    return (
        duplicate_keys(bars, ["symbol", "minute"])
        .select(F.lit("bars").alias("side"), "symbol", "minute", "rows")
        .unionByName(
            duplicate_keys(stats, ["symbol", "minute"]).select(
                F.lit("ticks").alias("side"), "symbol", "minute", "rows"
            )
        )
    )


def run_bars_in_months(spark: SparkSession, root: str, rng: TimeRange = FEB_TO_EARLY_MARCH_2024) -> DataFrame:
    """Public bars of the whole months from start's month to end's month."""
    return filter_months(_tables(spark, root).quote_bars(), rng)


def run_bars_in_range(spark: SparkSession, root: str, rng: TimeRange = FEB_TO_EARLY_MARCH_2024) -> DataFrame:
    """Public bars between two instants, inclusive at both ends."""
    return filter_epoch_ms_range(_tables(spark, root).quote_bars(), rng)


def run_terminal_duplicate_bars(spark: SparkSession, root: str) -> DataFrame:
    """Terminal bar keys delivered more than once."""
    return duplicate_keys(_tables(spark, root).terminal_bars(), ["symbol", "time"])


def run_terminal_local_times(spark: SparkSession, root: str, tz: str = NEW_YORK) -> DataFrame:
    """Terminal bar instants with their wall-clock text in ``tz``."""
    keys = _tables(spark, root).terminal_bars().select("symbol", "time").distinct()
    ts = from_epoch_s("time")
    return keys.select("symbol", "time", ts.alias("ts"), local_time_text(ts, tz).alias("local_text"))


def run_chunk_coverage(
    spark: SparkSession, root: str, rng: TimeRange = FIRST_QUARTER_2024, interval_days: int = 30
) -> DataFrame:
    """Terminal bars per symbol and fixed-length chunk of the range, empty chunks included."""
    t = _tables(spark, root)
    bars = t.terminal_bars().select("symbol", from_epoch_s("time").alias("ts"))
    return chunk_coverage(bars, t.instruments(), rng, interval_days)


# ---- DuckDB statements --------------------------------------------------------

TICK_MINUTE_STATS_SQL = """
SELECT symbol, date_trunc('minute', epoch_ms(datetime)) AS minute,
       avg(CASE WHEN isfinite(ask) OR isinf(ask) THEN ask END)
         - avg(CASE WHEN isfinite(bid) OR isinf(bid) THEN bid END) AS spread_tick,
       count(*) AS tick_count,
       coalesce(sum(CASE WHEN isfinite(vol) OR isinf(vol) THEN vol END), 0)::DOUBLE AS tick_vol_sum
FROM quote_ticks WHERE datetime IS NOT NULL
GROUP BY 1, 2
"""

BACKUP_MINUTE_STATS_SQL = """
WITH bt AS (
  SELECT symbol, {backup_ts} AS ts,
         CASE WHEN isfinite(bid) OR isinf(bid) THEN bid END AS bid,
         CASE WHEN isfinite(ask) OR isinf(ask) THEN ask END AS ask
  FROM backup_ticks)
SELECT symbol, date_trunc('minute', ts) AS minute, avg(ask) - avg(bid) AS spread_tick,
       count(*) AS tick_count, count(*)::DOUBLE AS tick_vol_sum
FROM bt WHERE ts IS NOT NULL GROUP BY 1, 2
"""

TERMINAL_MINUTE_SPREAD_SQL = """
SELECT symbol, date_trunc('minute', epoch_ms(time * 1000)) AS minute, avg(ask) - avg(bid) AS spread
FROM terminal_ticks GROUP BY 1, 2
"""

LATEST_BAR_PER_MINUTE_SQL = """
SELECT symbol, date_trunc('minute', epoch_ms(datetime)) AS minute, seq, datetime, open, high, low, close, vol
FROM quote_bars
QUALIFY row_number() OVER (PARTITION BY symbol, date_trunc('minute', epoch_ms(datetime)) ORDER BY seq DESC) = 1
"""

READ_PUBLIC_BARS_SQL = """
SELECT symbol, epoch_ms(datetime) AS ts,
       CASE WHEN isfinite(open) OR isinf(open) THEN open END AS open,
       CASE WHEN isfinite(high) OR isinf(high) THEN high END AS high,
       CASE WHEN isfinite(low) OR isinf(low) THEN low END AS low,
       CASE WHEN isfinite(close) OR isinf(close) THEN close END AS close,
       vol AS tick_volume, seq
FROM quote_bars WHERE symbol IN (SELECT symbol FROM instruments)
"""

READ_PUBLIC_TICKS_SQL = """
SELECT symbol, epoch_ms(datetime) AS ts,
       CASE WHEN isfinite(bid) OR isinf(bid) THEN bid END AS bid,
       CASE WHEN isfinite(ask) OR isinf(ask) THEN ask END AS ask,
       CASE WHEN isfinite(vol) OR isinf(vol) THEN vol END AS vol, seq
FROM quote_ticks WHERE datetime IS NOT NULL AND symbol IN (SELECT symbol FROM instruments)
"""

READ_BACKUP_TICKS_SQL = """
SELECT * FROM (
  SELECT symbol, {backup_ts} AS ts,
         CASE WHEN isfinite(bid) OR isinf(bid) THEN bid END AS bid,
         CASE WHEN isfinite(ask) OR isinf(ask) THEN ask END AS ask
  FROM backup_ticks WHERE symbol IN (SELECT symbol FROM instruments))
WHERE ts IS NOT NULL
"""

READ_TERMINAL_BARS_SQL = """
SELECT symbol, epoch_ms(time * 1000) AS ts, open, high, low, close, tick_volume
FROM terminal_bars WHERE time BETWEEN {start_s} AND {end_s}
"""

READ_TERMINAL_TICKS_SQL = """
SELECT symbol, epoch_ms(time_msc) AS ts, bid, ask
FROM terminal_ticks WHERE time BETWEEN {start_s} AND {end_s} + 59
"""

READ_SPREAD_STORE_SQL = """
SELECT SYMBOL, "TIME", OPEN, HIGH, LOW, CLOSE, TICK_VOLUME, SPREAD FROM spread_store
"""

LISTED_INSTRUMENTS_SQL = "SELECT symbol, contract FROM instruments"

ACTIVE_SYMBOLS_SQL = """
SELECT symbol, contract FROM instruments i
WHERE EXISTS (SELECT 1 FROM quote_bars b WHERE b.symbol = i.symbol
              AND b.datetime BETWEEN {start_ms} AND {end_ms})
"""

SKIPPED_SYMBOLS_SQL = """
WITH bt AS (SELECT symbol, {backup_ts} AS ts FROM backup_ticks)
SELECT symbol,
       EXISTS (SELECT 1 FROM quote_ticks q WHERE q.symbol = i.symbol
               AND q.datetime BETWEEN {start_ms} AND {end_ms})
       OR EXISTS (SELECT 1 FROM bt WHERE bt.symbol = i.symbol
                  AND bt.ts BETWEEN epoch_ms({start_ms}) AND epoch_ms({end_ms})) AS has_ticks
FROM instruments i
WHERE NOT EXISTS (SELECT 1 FROM quote_bars b WHERE b.symbol = i.symbol
                  AND b.datetime BETWEEN {start_ms} AND {end_ms})
"""

UNLISTED_SYMBOLS_SQL = """
WITH c AS (
  SELECT symbol, count(*) AS bars, 0 AS ticks, 0 AS backup, 0 AS tb, 0 AS tt FROM quote_bars GROUP BY 1
  UNION ALL SELECT symbol, 0, count(*), 0, 0, 0 FROM quote_ticks GROUP BY 1
  UNION ALL SELECT symbol, 0, 0, count(*), 0, 0 FROM backup_ticks GROUP BY 1
  UNION ALL SELECT symbol, 0, 0, 0, count(*), 0 FROM terminal_bars GROUP BY 1
  UNION ALL SELECT symbol, 0, 0, 0, 0, count(*) FROM terminal_ticks GROUP BY 1)
SELECT symbol, sum(bars)::BIGINT AS bar_rows, sum(ticks)::BIGINT AS tick_rows,
       sum(backup)::BIGINT AS backup_rows, sum(tb)::BIGINT AS terminal_bar_rows,
       sum(tt)::BIGINT AS terminal_tick_rows
FROM c WHERE symbol NOT IN (SELECT symbol FROM instruments)
GROUP BY symbol
"""

BAR_TICK_JOIN_SQL = """
WITH b AS ({latest}),
s AS ({stats})
SELECT b.symbol, b.minute, b.seq, s.spread_tick, s.tick_count
FROM b LEFT JOIN s ON s.symbol = b.symbol AND s.minute = b.minute
"""

ONE_TO_ONE_JOIN_CHECK_SQL = """
SELECT 'bars' AS side, symbol, date_trunc('minute', epoch_ms(datetime)) AS minute, count(*) AS rows
FROM quote_bars WHERE datetime BETWEEN {start_ms} AND {end_ms}
GROUP BY 2, 3 HAVING count(*) > 1
"""

BARS_IN_MONTHS_SQL = """
SELECT *, strftime(epoch_ms(datetime), '%Y-%m') AS month FROM quote_bars
WHERE datetime >= {m0} AND datetime < {m1}
"""

BARS_IN_RANGE_SQL = "SELECT * FROM quote_bars WHERE datetime BETWEEN {start_ms} AND {end_ms}"

TERMINAL_DUPLICATE_BARS_SQL = """
SELECT symbol, time, count(*) AS rows FROM terminal_bars GROUP BY 1, 2 HAVING count(*) > 1
"""

TERMINAL_LOCAL_TIMES_SQL = """
SELECT DISTINCT symbol, time, epoch_ms(time * 1000) AS ts,
       strftime(timezone('{tz}', to_timestamp(time)), '%Y.%m.%d %H:%M:%S') AS local_text
FROM terminal_bars
"""

CHUNK_COVERAGE_SQL = """
WITH chunks AS (
  SELECT row_number() OVER (ORDER BY s) AS chunk_no, s AS chunk_start,
         least(s + INTERVAL ({days}) DAY, epoch_ms({end_ms})) AS chunk_end
  FROM (SELECT unnest(generate_series(epoch_ms({start_ms}), epoch_ms({end_ms}) - INTERVAL 1 MICROSECOND,
                                      INTERVAL ({days}) DAY)) AS s)),
syms AS (SELECT DISTINCT symbol FROM terminal_bars WHERE symbol IN (SELECT symbol FROM instruments)),
tb AS (SELECT DISTINCT symbol, epoch_ms(time * 1000) AS ts FROM terminal_bars)
SELECT y.symbol, c.chunk_no::INTEGER AS chunk_no, c.chunk_start, c.chunk_end,
       (SELECT count(*) FROM tb WHERE tb.symbol = y.symbol AND tb.ts >= c.chunk_start
          AND (tb.ts < c.chunk_end OR (c.chunk_end = epoch_ms({end_ms}) AND tb.ts = c.chunk_end))) AS bars
FROM syms y, chunks c
"""


def _fmt(sql: str, rng: TimeRange | None = None, **extra: object) -> str:
    from quotebars.plans.public import DUCKDB_BACKUP_TS

    values: dict[str, object] = {"backup_ts": DUCKDB_BACKUP_TS}
    if rng is not None:
        m0, m1 = rng.months_ms()
        values.update(
            start_ms=rng.start_ms, end_ms=rng.end_ms, start_s=rng.start_s, end_s=rng.end_s, m0=m0, m1=m1
        )
    values.update(extra)
    return sql.format(**values)


def oracle_statements() -> dict[str, str]:
    """DuckDB statements of the feed-level jobs, by job name."""
    q1, feb = FIRST_QUARTER_2024, FEB_TO_EARLY_MARCH_2024
    return {
        "tick_minute_stats": TICK_MINUTE_STATS_SQL,
        "backup_minute_stats": _fmt(BACKUP_MINUTE_STATS_SQL),
        "terminal_minute_spread": TERMINAL_MINUTE_SPREAD_SQL,
        "latest_bar_per_minute": LATEST_BAR_PER_MINUTE_SQL,
        "read_public_bars": READ_PUBLIC_BARS_SQL,
        "read_public_ticks": READ_PUBLIC_TICKS_SQL,
        "read_backup_ticks": _fmt(READ_BACKUP_TICKS_SQL),
        "read_terminal_bars": _fmt(READ_TERMINAL_BARS_SQL, q1),
        "read_terminal_ticks": _fmt(READ_TERMINAL_TICKS_SQL, q1),
        "read_spread_store": READ_SPREAD_STORE_SQL,
        "listed_instruments": LISTED_INSTRUMENTS_SQL,
        "active_symbols": _fmt(ACTIVE_SYMBOLS_SQL, q1),
        "skipped_symbols": _fmt(SKIPPED_SYMBOLS_SQL, q1),
        "unlisted_symbols": UNLISTED_SYMBOLS_SQL,
        "bar_tick_join": BAR_TICK_JOIN_SQL.format(latest=LATEST_BAR_PER_MINUTE_SQL, stats=TICK_MINUTE_STATS_SQL),
        "one_to_one_join_check": _fmt(ONE_TO_ONE_JOIN_CHECK_SQL, q1),
        "bars_in_months": _fmt(BARS_IN_MONTHS_SQL, feb),
        "bars_in_range": _fmt(BARS_IN_RANGE_SQL, feb),
        "terminal_duplicate_bars": TERMINAL_DUPLICATE_BARS_SQL,
        "terminal_local_times": TERMINAL_LOCAL_TIMES_SQL.format(tz=NEW_YORK),
        "chunk_coverage": _fmt(CHUNK_COVERAGE_SQL, q1, days=30),
    }
