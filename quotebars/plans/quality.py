"""Data-quality reports over the feeds.

They explain what the spread job drops or repairs: unusable quotes, broken
bars, late and repeated records, unreadable backup times, stamps outside the
range or off the minute, holes in bar series and bar-versus-tick volumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotebars.config import FIRST_QUARTER_2024, MINUTE_MS, TimeRange, utc_session, work_dir
from quotebars.functions import floor_minute, from_epoch_ms, parse_utc
from quotebars.operators.aggregates import duplicate_keys
from quotebars.operators.filters import filter_epoch_ms_range
from quotebars.operators.quality import (
    bar_rejection,
    first_failing,
    late_records,
    null_profile,
    quote_sides,
    series_gaps,
    tick_rejection,
)
from quotebars.plans.feeds import all_tick_minute_stats, latest_bar_per_minute
from quotebars.sinks.datasets import write_split
from quotebars.sources.feeds import FeedTables

# The feed tables whose columns are profiled for NULL, NaN and blank values.
PROFILED_TABLES = ["quote_bars", "quote_ticks", "backup_ticks", "terminal_bars", "terminal_ticks", "spread_store"]


def _tables(spark: SparkSession, root: str) -> FeedTables:
    utc_session(spark)
    return FeedTables(spark, root)


def _minute_of_ms(col: str = "datetime"):
    return floor_minute(from_epoch_ms(col))


def run_quarantine_bad_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Primary ticks split into clean rows and a quarantine; returns the quarantine.

    Both sides are written in one pass under a fresh folder, partitioned by
    verdict (``clean`` or the reason).
    """
    ticks = _tables(spark, root).quote_ticks()
    tagged = ticks.withColumn("verdict", F.coalesce(tick_rejection(), F.lit("clean")))
    rejected = write_split(tagged, f"{work_dir(spark, 'tick-quarantine')}/ticks")
    return rejected.select("seq", "symbol", F.col("verdict").alias("reason"))


def run_quarantine_bad_bars(spark: SparkSession, root: str) -> DataFrame:
    """Public bars split into clean rows and a quarantine; returns the quarantine."""
    bars = _tables(spark, root).quote_bars()
    tagged = bars.withColumn("verdict", F.coalesce(bar_rejection(), F.lit("clean")))
    rejected = write_split(tagged, f"{work_dir(spark, 'bar-quarantine')}/bars")
    return rejected.select("seq", "symbol", "datetime", F.col("verdict").alias("reason"))


def run_crossed_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: crossed, one-sided and empty primary quotes."""
    ticks = _tables(spark, root).quote_ticks().where(F.col("datetime").isNotNull())
    return quote_sides(ticks)


def run_feed_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL, NaN and blank-text counts of every column of every feed table."""
    t = _tables(spark, root)
    parts = [null_profile(spark.read.parquet(t.path(name)), name) for name in PROFILED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_orphan_tick_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Minutes with primary ticks but no public bar, with their tick counts."""
    t = _tables(spark, root)
    ticks = t.quote_ticks().where(F.col("datetime").isNotNull())
    per_minute = ticks.groupBy("symbol", _minute_of_ms().alias("minute")).agg(
        F.count(F.lit(1)).alias("tick_count")
    )
    bar_minutes = t.quote_bars().select("symbol", _minute_of_ms().alias("minute")).distinct()
    return per_minute.join(bar_minutes, ["symbol", "minute"], "left_anti")


def run_bars_without_ticks(spark: SparkSession, root: str, rng: TimeRange = FIRST_QUARTER_2024) -> DataFrame:
    """Per symbol: bar minutes in the range and those without a primary tick."""
    t = _tables(spark, root)
    bars = filter_epoch_ms_range(t.quote_bars(), rng).select("symbol", _minute_of_ms().alias("minute")).distinct()
    # Only tick minutes that can meet a bar of the range are needed.
    dt = F.col("datetime")
    tick_minutes = (
        t.quote_ticks()
        .where((dt >= rng.first_minute_ms) & (dt < rng.after_last_minute_ms))
        .select("symbol", _minute_of_ms().alias("minute"))
        .distinct()
        .withColumn("__t", F.lit(True))
    )
    return (
        bars.join(tick_minutes, ["symbol", "minute"], "left")
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("bar_minutes"), F.count_if(F.col("__t").isNull()).alias("without_ticks"))
    )


def run_late_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Primary tick records more than a minute behind the symbol's newest earlier record."""
    return late_records(_tables(spark, root).quote_ticks())


def run_bar_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Bars delivered in several versions for one symbol and minute."""
    bars = _tables(spark, root).quote_bars()
    records = bars.select("seq", "symbol", "datetime", "close").distinct()
    per_minute = records.groupBy("symbol", _minute_of_ms().alias("minute")).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min_by("close", "seq").alias("first_close"),
        F.max_by("close", "seq").alias("last_close"),
    )
    return per_minute.where(F.col("versions") > 1).select(
        "symbol",
        "minute",
        "versions",
        "first_seq",
        "last_seq",
        (~F.col("first_close").eqNullSafe(F.col("last_close"))).alias("close_changed"),
    )


def run_duplicate_tick_records(spark: SparkSession, root: str) -> DataFrame:
    """Primary tick records delivered more than once."""
    return duplicate_keys(_tables(spark, root).quote_ticks(), ["seq", "symbol"], "copies")


def run_backup_time_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol of the backup feed: readable, missing and unreadable times."""
    raw = _tables(spark, root).backup_ticks()
    text = F.col("datetime").cast("string")
    readable = parse_utc(text).isNotNull()
    return raw.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(readable).alias("readable"),
        F.count_if(text.isNull()).alias("missing"),
        F.count_if(text.isNotNull() & ~readable).alias("unreadable"),
    )


def run_out_of_span_bars(spark: SparkSession, root: str, rng: TimeRange = FIRST_QUARTER_2024) -> DataFrame:
    """Public bars stamped before or after the range, or inside a minute."""
    dt = F.col("datetime")
    issue = first_failing(
        [
            ("before_start", dt < rng.start_ms),
            ("after_end", dt > rng.end_ms),
            ("inside_minute", F.pmod(dt, F.lit(MINUTE_MS)) != 0),
        ]
    )
    bars = _tables(spark, root).quote_bars().select("seq", "symbol", "datetime").distinct()
    return bars.select("seq", "symbol", "datetime", issue.alias("issue")).where(F.col("issue").isNotNull())


def run_bar_minute_gaps(spark: SparkSession, root: str, rng: TimeRange = FIRST_QUARTER_2024) -> DataFrame:
    """Holes inside each symbol's bar series in the range."""
    bars = filter_epoch_ms_range(_tables(spark, root).quote_bars(), rng)
    return series_gaps(bars.select("symbol", _minute_of_ms().alias("minute")), "symbol", "minute")


def run_volume_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: bar volumes against the primary tick count of the same minute."""
    t = _tables(spark, root)
    bars = latest_bar_per_minute(t.quote_bars()).where(F.col("vol").isNotNull()).select("symbol", "minute", "vol")
    stats = all_tick_minute_stats(t).select("symbol", "minute", "tick_count")
    j = bars.join(stats, ["symbol", "minute"], "left")
    has = F.col("tick_count").isNotNull()
    return j.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_if(has).alias("with_ticks"),
        F.count_if(has & (F.col("vol") == F.col("tick_count"))).alias("equal"),
        F.coalesce(F.sum(F.when(has, F.abs(F.col("vol") - F.col("tick_count")))), F.lit(0))
        .cast("bigint")
        .alias("abs_diff_sum"),
    )


def run_store_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Stored keys held more than once, with the number of distinct versions."""
    store = _tables(spark, root).spread_store()
    versions = store.groupBy(*store.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("SYMBOL", "TIME")
        .agg(F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("rows") > 1)
    )


# ---- DuckDB statements --------------------------------------------------------

# NaN test that also catches the NaN payloads DuckDB's isnan() misses.
_NAN = "({c} IS NOT NULL AND NOT isfinite({c}) AND NOT isinf({c}))"


def _nan(c: str) -> str:
    return _NAN.format(c=c)


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR {_nan(c)})"


QUARANTINE_BAD_TICKS_SQL = f"""
SELECT seq, symbol, CASE WHEN datetime IS NULL THEN 'no_time'
                         WHEN {_missing_sql('bid')} THEN 'no_bid'
                         WHEN {_missing_sql('ask')} THEN 'no_ask'
                         WHEN ask < bid THEN 'crossed' END AS reason
FROM quote_ticks
WHERE datetime IS NULL OR {_missing_sql('bid')} OR {_missing_sql('ask')} OR ask < bid
"""

QUARANTINE_BAD_BARS_SQL = f"""
SELECT * FROM (
  SELECT seq, symbol, datetime,
         CASE WHEN {_missing_sql('open')} OR {_missing_sql('high')} OR {_missing_sql('low')}
                   OR {_missing_sql('close')} THEN 'missing_price'
              WHEN high < low THEN 'high_below_low'
              WHEN NOT (open BETWEEN low AND high) THEN 'open_outside'
              WHEN NOT (close BETWEEN low AND high) THEN 'close_outside' END AS reason
  FROM quote_bars) WHERE reason IS NOT NULL
"""

CROSSED_QUOTES_SQL = f"""
WITH t AS (SELECT symbol, NOT {_missing_sql('bid')} AS hb, NOT {_missing_sql('ask')} AS ha, bid, ask
           FROM quote_ticks WHERE datetime IS NOT NULL)
SELECT symbol, count(*) AS ticks, count(*) FILTER (WHERE hb AND ha AND ask < bid) AS crossed,
       count(*) FILTER (WHERE hb <> ha) AS one_sided, count(*) FILTER (WHERE NOT hb AND NOT ha) AS empty
FROM t GROUP BY symbol
"""

ORPHAN_TICK_MINUTES_SQL = """
SELECT symbol, date_trunc('minute', epoch_ms(datetime)) AS minute, count(*) AS tick_count
FROM quote_ticks t WHERE datetime IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM quote_bars b WHERE b.symbol = t.symbol
                  AND date_trunc('minute', epoch_ms(b.datetime)) = date_trunc('minute', epoch_ms(t.datetime)))
GROUP BY 1, 2
"""

BARS_WITHOUT_TICKS_SQL = """
WITH b AS (SELECT DISTINCT symbol, date_trunc('minute', epoch_ms(datetime)) AS minute FROM quote_bars
           WHERE datetime BETWEEN {start_ms} AND {end_ms}),
t AS (SELECT DISTINCT symbol, date_trunc('minute', epoch_ms(datetime)) AS minute FROM quote_ticks
      WHERE datetime IS NOT NULL)
SELECT b.symbol, count(*) AS bar_minutes, count(*) FILTER (WHERE t.symbol IS NULL) AS without_ticks
FROM b LEFT JOIN t ON t.symbol = b.symbol AND t.minute = b.minute GROUP BY b.symbol
"""

LATE_TICKS_SQL = """
WITH r AS (SELECT DISTINCT seq, symbol, datetime FROM quote_ticks),
n AS (SELECT seq, symbol, datetime,
             max(datetime) OVER (PARTITION BY symbol ORDER BY seq
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
      FROM r)
SELECT seq, symbol, datetime, newest_before - datetime AS lateness_ms FROM n
WHERE datetime IS NOT NULL AND datetime < newest_before - 60000
"""

BAR_REVISIONS_SQL = f"""
WITH r AS (SELECT DISTINCT seq, symbol, datetime, close FROM quote_bars),
g AS (SELECT symbol, date_trunc('minute', epoch_ms(datetime)) AS minute, count(*) AS versions,
             min(seq) AS first_seq, max(seq) AS last_seq,
             arg_min_null(close, seq) AS c1, arg_max_null(close, seq) AS c2
      FROM r GROUP BY 1, 2 HAVING count(*) > 1)
SELECT symbol, minute, versions, first_seq, last_seq,
       CASE WHEN {_nan('c1')} AND {_nan('c2')} THEN false
            WHEN {_nan('c1')} OR {_nan('c2')} THEN true
            ELSE c1 IS DISTINCT FROM c2 END AS close_changed
FROM g
"""

DUPLICATE_TICK_RECORDS_SQL = """
SELECT seq, symbol, count(*) AS copies FROM quote_ticks GROUP BY 1, 2 HAVING count(*) > 1
"""

BACKUP_TIME_QUALITY_SQL = """
WITH b AS (SELECT symbol, datetime, {backup_ts} AS ts FROM backup_ticks)
SELECT symbol, count(*) AS rows, count(ts) AS readable, count(*) FILTER (WHERE datetime IS NULL) AS missing,
       count(*) FILTER (WHERE datetime IS NOT NULL AND ts IS NULL) AS unreadable
FROM b GROUP BY symbol
"""

OUT_OF_SPAN_BARS_SQL = """
SELECT * FROM (
  SELECT DISTINCT seq, symbol, datetime,
         CASE WHEN datetime < {start_ms} THEN 'before_start' WHEN datetime > {end_ms} THEN 'after_end'
              WHEN datetime % 60000 <> 0 THEN 'inside_minute' END AS issue
  FROM quote_bars) WHERE issue IS NOT NULL
"""

BAR_MINUTE_GAPS_SQL = """
WITH m AS (SELECT DISTINCT symbol, date_trunc('minute', epoch_ms(datetime)) AS minute FROM quote_bars
           WHERE datetime BETWEEN {start_ms} AND {end_ms}),
p AS (SELECT symbol, lag(minute) OVER (PARTITION BY symbol ORDER BY minute) AS gap_start, minute AS gap_end FROM m)
SELECT symbol, gap_start, gap_end,
       (epoch(gap_end) - epoch(gap_start))::BIGINT // 60 - 1 AS missing
FROM p WHERE gap_start IS NOT NULL AND gap_end - gap_start > INTERVAL 1 MINUTE
"""

VOLUME_RECONCILIATION_SQL = """
WITH b AS ({latest}), s AS ({stats}),
j AS (SELECT b.symbol, b.vol, s.tick_count FROM b LEFT JOIN s ON s.symbol = b.symbol AND s.minute = b.minute
      WHERE b.vol IS NOT NULL)
SELECT symbol, count(*) AS bars, count(tick_count) AS with_ticks,
       count(*) FILTER (WHERE vol = tick_count) AS equal,
       coalesce(sum(abs(vol - tick_count)), 0)::BIGINT AS abs_diff_sum
FROM j GROUP BY symbol
"""

STORE_DUPLICATE_KEYS_SQL = """
WITH v AS (SELECT SYMBOL, "TIME", count(*) AS n FROM spread_store
           GROUP BY SYMBOL, "TIME", OPEN, HIGH, LOW, CLOSE, TICK_VOLUME, SPREAD)
SELECT SYMBOL, "TIME", sum(n)::BIGINT AS rows, count(*) AS versions FROM v
GROUP BY 1, 2 HAVING sum(n) > 1
"""


def oracle_statements() -> dict[str, str]:
    """DuckDB statements of the quality reports, by report name."""
    from quotebars.plans.feeds import LATEST_BAR_PER_MINUTE_SQL, TICK_MINUTE_STATS_SQL, _fmt

    q1 = FIRST_QUARTER_2024
    return {
        "quarantine_bad_ticks": QUARANTINE_BAD_TICKS_SQL,
        "quarantine_bad_bars": QUARANTINE_BAD_BARS_SQL,
        "crossed_quotes": CROSSED_QUOTES_SQL,
        "orphan_tick_minutes": ORPHAN_TICK_MINUTES_SQL,
        "bars_without_ticks": _fmt(BARS_WITHOUT_TICKS_SQL, q1),
        "late_ticks": LATE_TICKS_SQL,
        "bar_revisions": BAR_REVISIONS_SQL,
        "duplicate_tick_records": DUPLICATE_TICK_RECORDS_SQL,
        "backup_time_quality": _fmt(BACKUP_TIME_QUALITY_SQL),
        "out_of_span_bars": _fmt(OUT_OF_SPAN_BARS_SQL, q1),
        "bar_minute_gaps": _fmt(BAR_MINUTE_GAPS_SQL, q1),
        "volume_reconciliation": VOLUME_RECONCILIATION_SQL.format(
            latest=LATEST_BAR_PER_MINUTE_SQL, stats=TICK_MINUTE_STATS_SQL
        ),
        "store_duplicate_keys": STORE_DUPLICATE_KEYS_SQL,
        "feed_null_profile": feed_null_profile_sql(),
    }


def feed_null_profile_sql() -> str:
    """DuckDB statement of :func:`run_feed_null_profile`, built from the declared schemas."""
    from quotebars import schemas

    declared = {
        "quote_bars": schemas.QUOTE_BARS_RAW,
        "quote_ticks": schemas.QUOTE_TICKS_RAW,
        "backup_ticks": schemas.BACKUP_TICKS_RAW,
        "terminal_bars": schemas.TERMINAL_BARS_RAW,
        "terminal_ticks": schemas.TERMINAL_TICKS_RAW,
        "spread_store": schemas.SPREAD_BARS,
    }
    parts = []
    for table in PROFILED_TABLES:
        for field in declared[table].fields:
            c = f'"{field.name}"'
            is_float = field.dataType.typeName() in ("double", "float")
            is_text = field.dataType.typeName() == "string"
            nans = f"count(*) FILTER (WHERE {_nan(c)})" if is_float else "0"
            empty = f"count(*) FILTER (WHERE trim({c}) = '')" if is_text else "0"
            parts.append(
                f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS rows, "
                f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, ({nans})::BIGINT AS nans, "
                f"({empty})::BIGINT AS empty_text FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)
