"""The public spread-bar job and the per-symbol decisions it makes.

For every listed symbol and bar minute in the run's range it keeps the
last-arrived public bar, attaches the minute statistics of the symbol's tick
feed, and derives a contract-scaled spread and a tick volume.

Plan shape (one lazy plan for all symbols):

* bars: range filter on the raw epoch column (pushed into the scan), broadcast
  join to the per-symbol table, keep-last per ``(symbol, minute)``;
* ticks: primary ticks of the range's minutes plus backup ticks of the symbols
  that fail over, unioned and aggregated once per ``(symbol, minute)``;
* bars and statistics meet in a join on ``(symbol, minute)`` whose two sides
  are already hash-partitioned on that key, so the one-to-one check and the
  join need no extra shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotebars import schemas
from quotebars.config import FIRST_QUARTER_2024, TimeRange, utc_session, work_dir
from quotebars.functions import floor_minute, resolve_spread, resolve_tick_volume
from quotebars.operators.aggregates import tick_minute_stats
from quotebars.operators.dedupe import keep_last
from quotebars.operators.filters import in_months_ms, to_spread_bars
from quotebars.operators.joins import choose_tick_feed, join_one_to_one
from quotebars.sources.feeds import FeedTables, normalize_bars, normalize_ticks, read_text_feed, readable_backup_ticks, split_backup_ticks


@dataclass(frozen=True)
class PublicFeeds:
    """The inputs of a public spread run."""

    instruments: DataFrame  # validated (symbol, contract)
    quote_bars: DataFrame  # raw public bars
    quote_ticks: DataFrame  # raw primary ticks
    backup_ticks: DataFrame  # raw backup ticks (text times)

    @classmethod
    def from_tables(cls, tables: FeedTables) -> "PublicFeeds":
        return cls(
            tables.instruments(),
            tables.quote_bars(),
            tables.quote_ticks(),
            tables.backup_ticks(),
        )

    @classmethod
    def from_text(cls, tables: FeedTables, bars: str, ticks: str, options: dict[str, str] | None = None) -> "PublicFeeds":
        """Bars and primary ticks from delimited text at the given paths, the rest from ``tables``."""
        return cls(
            tables.instruments(),
            read_text_feed(tables.spark, bars, schemas.QUOTE_BARS_TEXT, options),
            read_text_feed(tables.spark, ticks, schemas.QUOTE_TICKS_RAW, options),
            tables.backup_ticks(),
        )

    @cached_property
    def backup_clean(self) -> DataFrame:
        """Readable backup ticks; unreadable times are set aside by the reader."""
        return readable_backup_ticks(self.backup_ticks)


def primary_symbols(feeds: PublicFeeds, rng: TimeRange) -> DataFrame:
    """Symbols with a primary tick (known time) in the whole months of the run."""
    dt = F.col("datetime")
    return feeds.quote_ticks.where(dt.isNotNull() & in_months_ms(dt, rng)).select("symbol").distinct()


def backup_symbols(feeds: PublicFeeds, rng: TimeRange) -> DataFrame:
    """Symbols with a readable backup tick in the whole months of the run."""
    lo, hi = rng.months()
    ts = F.col("ts")
    return feeds.backup_clean.where((ts >= F.lit(lo)) & (ts < F.lit(hi))).select("symbol").distinct()


def feed_choice(feeds: PublicFeeds, rng: TimeRange) -> DataFrame:
    """Per listed symbol: ``symbol, contract, feed`` (primary, backup or none).

    Failover is judged per symbol on whole calendar months, never per minute.
    The result has one row per instrument; Spark broadcasts it to the joins
    while it is under the broadcast threshold (checked on the plan's size
    estimate and again at run time), and shuffles it beyond that.
    """
    return choose_tick_feed(feeds.instruments, primary_symbols(feeds, rng), backup_symbols(feeds, rng))


def chosen_minute_stats(feeds: PublicFeeds, rng: TimeRange, flags: DataFrame) -> DataFrame:
    """Minute statistics of each symbol's chosen feed, for the run's minutes.

    Primary ticks are cut to the minutes that can hold a bar of the range
    (``[minute of start, end of end's minute)``), on the raw epoch column so the
    scan skips the rest.  Backup rows count as volume 1 each, which makes their
    volume sum the row count; both feeds are then aggregated in one pass.
    """
    dt = F.col("datetime")
    primary = normalize_ticks(
        feeds.quote_ticks.where((dt >= rng.first_minute_ms) & (dt < rng.after_last_minute_ms))
    ).select("symbol", "ts", "bid", "ask", "vol")
    lo = F.timestamp_millis(F.lit(rng.first_minute_ms))
    hi = F.timestamp_millis(F.lit(rng.after_last_minute_ms))
    ts = F.col("ts")
    backup = (
        feeds.backup_clean
        .where((ts >= lo) & (ts < hi))
        .join(flags.where(F.col("feed") == "backup").select("symbol"), "symbol", "left_semi")
        .select("symbol", "ts", "bid", "ask", F.lit(1.0).alias("vol"))
    )
    # Every symbol with a primary tick in these minutes has chosen the primary
    # feed, since the minutes lie inside the months the choice is judged on.
    return tick_minute_stats(primary.unionByName(backup))


def latest_bars_in_range(feeds: PublicFeeds, rng: TimeRange, flags: DataFrame) -> DataFrame:
    """Listed bars with ``start <= datetime <= end``, the highest ``seq`` per minute."""
    raw = feeds.quote_bars.where(F.col("datetime").between(rng.start_ms, rng.end_ms))
    bars = normalize_bars(raw).join(flags, "symbol").withColumn("minute", floor_minute("ts"))
    return keep_last(bars, ["symbol", "minute"], "seq")


def public_spread_detail(feeds: PublicFeeds, rng: TimeRange, flags: DataFrame | None = None) -> DataFrame:
    """Every kept bar with its feed, minute statistics and resolved values.

    Columns: the bar (``symbol, minute, ts, open, high, low, close, seq`` and
    its own volume as ``bar_volume``), ``contract, feed, spread_tick,
    tick_count`` and the resolved ``SPREAD`` and ``TICK_VOLUME``.  (Column
    names resolve case-insensitively, hence ``bar_volume``.)  ``flags`` (from
    :func:`feed_choice`) may be given when ``feeds`` hold only part of the
    data, e.g. the minutes an incremental refresh recomputes.
    """
    flags = flags if flags is not None else feed_choice(feeds, rng)
    bars = latest_bars_in_range(feeds, rng, flags)
    stats = chosen_minute_stats(feeds, rng, flags).select("symbol", "minute", "spread_tick", "tick_count")
    joined = join_one_to_one(bars, stats, ["symbol", "minute"], "left")
    return joined.select(
        "symbol", "minute", "ts", "open", "high", "low", "close", "seq",
        F.col("tick_volume").alias("bar_volume"),
        "contract", "feed", "spread_tick", "tick_count",
        resolve_spread("spread_tick", "high", "low", "contract").alias("SPREAD"),
        resolve_tick_volume("tick_volume", "tick_count", F.col("feed") != "none").alias("TICK_VOLUME"),
    )


def public_spread_bars(feeds: PublicFeeds, rng: TimeRange) -> DataFrame:
    """Spread bars: one row per listed symbol and kept bar minute (eight columns)."""
    return to_spread_bars(public_spread_detail(feeds, rng))


def spread_source_audit(feeds: PublicFeeds, rng: TimeRange) -> DataFrame:
    """Per output symbol: where spreads and tick volumes came from."""
    d = public_spread_detail(feeds, rng)
    has_feed = F.col("feed") != "none"
    tick = F.col("spread_tick").isNotNull()
    from_bar = has_feed & F.col("bar_volume").isNotNull()
    from_ticks = has_feed & F.col("bar_volume").isNull() & F.col("tick_count").isNotNull()
    return d.groupBy(F.col("symbol").alias("SYMBOL"), "feed").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_if(tick).alias("tick_spread"),
        F.count_if(~tick).alias("proxy"),
        F.count_if(from_bar).alias("vol_from_bar"),
        F.count_if(from_ticks).alias("vol_from_ticks"),
        F.count_if(~from_bar & ~from_ticks).alias("vol_zero"),
    )


# ---- runners over a folder of tables ---------------------------------------


def set_aside_backup_ticks(feeds: PublicFeeds, path: str) -> DataFrame:
    """Write the backup rows that a run cannot use, for want of a readable time, to ``path`` with their reasons."""
    split_backup_ticks(feeds.backup_ticks)[1].write.parquet(path)
    return feeds.backup_ticks.sparkSession.read.parquet(path)


def run_public_spread_bars(
    spark: SparkSession, root: str, rng: TimeRange = FIRST_QUARTER_2024, quarantine: str | None = None
) -> DataFrame:
    """Spread bars of the listed symbols for the range, from the tables in ``root``.

    Backup rows with an unreadable time are set aside in ``quarantine``, a
    fresh folder in the shared checkpoint location unless one is given.
    """
    utc_session(spark)
    feeds = PublicFeeds.from_tables(FeedTables(spark, root))
    set_aside_backup_ticks(feeds, quarantine or f"{work_dir(spark, 'public-spread-bars')}/unreadable-backup-ticks")
    return public_spread_bars(feeds, rng)


def run_tick_feed_choice(spark: SparkSession, root: str, rng: TimeRange = FIRST_QUARTER_2024) -> DataFrame:
    """Per listed symbol, the tick feed a spread run over ``rng`` uses."""
    utc_session(spark)
    return feed_choice(PublicFeeds.from_tables(FeedTables(spark, root)), rng).select("symbol", "feed")


def run_spread_source_audit(spark: SparkSession, root: str, rng: TimeRange = FIRST_QUARTER_2024) -> DataFrame:
    """Per symbol of the spread job: tick spread vs proxy, and tick-volume sources."""
    utc_session(spark)
    return spread_source_audit(PublicFeeds.from_tables(FeedTables(spark, root)), rng)


# ---- DuckDB statements of the same results, used by the tests ----------------

# Backup time text read as a UTC instant in DuckDB (NULL when unreadable).
DUCKDB_BACKUP_TS = r"""
CASE WHEN regexp_matches(trim(datetime),
       '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$')
     THEN CASE WHEN regexp_matches(trim(datetime), '(Z|[+-]\d{2}:\d{2})$')
               THEN try_cast(trim(datetime) AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
               ELSE try_cast(trim(datetime) AS TIMESTAMP) END
END"""

PUBLIC_SPREAD_BARS_SQL = r"""
WITH inst AS (SELECT symbol, contract FROM instruments),
pt AS (
  SELECT symbol, datetime,
         CASE WHEN isfinite(bid) OR isinf(bid) THEN bid END AS bid,
         CASE WHEN isfinite(ask) OR isinf(ask) THEN ask END AS ask
  FROM quote_ticks WHERE datetime IS NOT NULL),
bt AS (
  SELECT * FROM (
    SELECT symbol, {backup_ts} AS ts,
           CASE WHEN isfinite(bid) OR isinf(bid) THEN bid END AS bid,
           CASE WHEN isfinite(ask) OR isinf(ask) THEN ask END AS ask
    FROM backup_ticks) WHERE ts IS NOT NULL),
psym AS (SELECT DISTINCT symbol FROM pt
         WHERE datetime >= {m0} AND datetime < {m1}),
bsym AS (SELECT DISTINCT symbol FROM bt
         WHERE ts >= epoch_ms({m0}) AND ts < epoch_ms({m1})),
feed AS (
  SELECT i.symbol, i.contract,
         CASE WHEN p.symbol IS NOT NULL THEN 'primary'
              WHEN b.symbol IS NOT NULL THEN 'backup' ELSE 'none' END AS feed
  FROM inst i LEFT JOIN psym p ON p.symbol = i.symbol LEFT JOIN bsym b ON b.symbol = i.symbol),
stats AS (
  SELECT symbol, date_trunc('minute', epoch_ms(datetime)) AS minute,
         avg(ask) - avg(bid) AS spread_tick, count(*) AS tick_count
  FROM pt WHERE symbol IN (SELECT symbol FROM feed WHERE feed = 'primary') GROUP BY 1, 2
  UNION ALL
  SELECT symbol, date_trunc('minute', ts), avg(ask) - avg(bid), count(*)
  FROM bt WHERE symbol IN (SELECT symbol FROM feed WHERE feed = 'backup') GROUP BY 1, 2),
bars AS (
  SELECT symbol, seq, epoch_ms(datetime) AS ts, date_trunc('minute', epoch_ms(datetime)) AS minute,
         CASE WHEN isfinite(open) OR isinf(open) THEN open END AS open,
         CASE WHEN isfinite(high) OR isinf(high) THEN high END AS high,
         CASE WHEN isfinite(low) OR isinf(low) THEN low END AS low,
         CASE WHEN isfinite(close) OR isinf(close) THEN close END AS close,
         vol
  FROM quote_bars
  WHERE datetime BETWEEN {start_ms} AND {end_ms} AND symbol IN (SELECT symbol FROM inst)
  QUALIFY row_number() OVER (PARTITION BY symbol, date_trunc('minute', epoch_ms(datetime))
                             ORDER BY seq DESC) = 1),
detail AS (
  SELECT b.*, f.feed, f.contract, s.spread_tick, s.tick_count
  FROM bars b JOIN feed f ON f.symbol = b.symbol
  LEFT JOIN stats s ON s.symbol = b.symbol AND s.minute = b.minute)
{final}
"""

PUBLIC_SPREAD_BARS_FINAL = """
SELECT symbol AS SYMBOL, strftime(ts, '%Y.%m.%d %H:%M:%S') AS "TIME",
       open AS OPEN, high AS HIGH, low AS LOW, close AS CLOSE,
       CAST(CASE WHEN feed = 'none' THEN 0 ELSE coalesce(vol, tick_count, 0) END AS BIGINT) AS TICK_VOLUME,
       contract * coalesce(spread_tick, high - low) AS SPREAD
FROM detail
"""

SPREAD_SOURCE_AUDIT_FINAL = """
SELECT symbol AS SYMBOL, feed, count(*) AS bars,
       count(*) FILTER (WHERE spread_tick IS NOT NULL) AS tick_spread,
       count(*) FILTER (WHERE spread_tick IS NULL) AS proxy,
       count(*) FILTER (WHERE feed <> 'none' AND vol IS NOT NULL) AS vol_from_bar,
       count(*) FILTER (WHERE feed <> 'none' AND vol IS NULL AND tick_count IS NOT NULL) AS vol_from_ticks,
       count(*) FILTER (WHERE NOT (feed <> 'none' AND (vol IS NOT NULL OR tick_count IS NOT NULL))) AS vol_zero
FROM detail GROUP BY symbol, feed
"""


def public_spread_bars_sql(rng: TimeRange = FIRST_QUARTER_2024, final: str = PUBLIC_SPREAD_BARS_FINAL) -> str:
    """DuckDB SQL of :func:`public_spread_bars` over views named after the tables."""
    m0, m1 = rng.months_ms()
    return PUBLIC_SPREAD_BARS_SQL.format(
        backup_ts=DUCKDB_BACKUP_TS, m0=m0, m1=m1, start_ms=rng.start_ms, end_ms=rng.end_ms, final=final
    )


def spread_source_audit_sql(rng: TimeRange = FIRST_QUARTER_2024) -> str:
    """DuckDB SQL of :func:`spread_source_audit`."""
    return public_spread_bars_sql(rng, SPREAD_SOURCE_AUDIT_FINAL)


def with_public_spread_bars_sql(select: str, rng: TimeRange = FIRST_QUARTER_2024) -> str:
    """Wrap ``select`` so it can read the spread bars as ``psb``."""
    return f"WITH psb AS ({public_spread_bars_sql(rng)})\n{select}"


TICK_FEED_CHOICE_SQL = r"""
WITH bt AS (SELECT symbol, {backup_ts} AS ts FROM backup_ticks)
SELECT i.symbol,
       CASE WHEN EXISTS (SELECT 1 FROM quote_ticks q WHERE q.symbol = i.symbol
                         AND q.datetime >= {m0} AND q.datetime < {m1}) THEN 'primary'
            WHEN EXISTS (SELECT 1 FROM bt WHERE bt.symbol = i.symbol AND bt.ts IS NOT NULL
                         AND bt.ts >= epoch_ms({m0}) AND bt.ts < epoch_ms({m1})) THEN 'backup'
            ELSE 'none' END AS feed
FROM instruments i
"""


def tick_feed_choice_sql(rng: TimeRange = FIRST_QUARTER_2024) -> str:
    """DuckDB SQL of :func:`run_tick_feed_choice`."""
    m0, m1 = rng.months_ms()
    return TICK_FEED_CHOICE_SQL.format(backup_ts=DUCKDB_BACKUP_TS, m0=m0, m1=m1)
