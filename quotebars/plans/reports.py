"""Reports over spread bars and feeds: summaries, coverage, comparisons, top lists.

Reports that read the spread bars build on the public job's plan, so one
run scans each feed once per report and Catalyst prunes what a report does
not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotebars.config import FIRST_QUARTER_2024, TimeRange, utc_session
from quotebars.functions import floor_minute, from_epoch_ms, month_key
from quotebars.operators.approx import approx_distinct, approx_quantiles, bernoulli_sample, heavy_keys, top_n_per_key
from quotebars.operators.dedupe import dedupe_keys
from quotebars.operators.filters import in_months_ms
from quotebars.plans.feeds import all_backup_minute_stats, all_tick_minute_stats, feed_row_counts
from quotebars.plans.public import PublicFeeds, public_spread_bars, public_spread_detail
from quotebars.plans.terminal import terminal_spread_bars_from_tables
from quotebars.sources.feeds import FeedTables, readable_backup_ticks

# Sampling fraction of the tick audit.
AUDIT_FRACTION = 0.01

# Share of all ticks above which a symbol is reported as heavy: between the
# 4 % that must never be reported and the 5 % that must always be.
HEAVY_SHARE = 0.045


def _tables(spark: SparkSession, root: str) -> FeedTables:
    utc_session(spark)
    return FeedTables(spark, root)


def _detail(spark: SparkSession, root: str, rng: TimeRange) -> DataFrame:
    return public_spread_detail(PublicFeeds.from_tables(_tables(spark, root)), rng)


def run_daily_spread_summary(spark: SparkSession, root: str, rng: TimeRange = FIRST_QUARTER_2024) -> DataFrame:
    """Per symbol and UTC day of the spread bars: bars, mean and largest spread, tick volume."""
    d = _detail(spark, root, rng)
    return d.groupBy(F.col("symbol").alias("SYMBOL"), F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("bars"),
        F.avg("SPREAD").alias("mean_spread"),
        F.max("SPREAD").alias("max_spread"),
        F.sum("TICK_VOLUME").cast("bigint").alias("tick_volume"),
    )


def run_hourly_spread_profile(spark: SparkSession, root: str, rng: TimeRange = FIRST_QUARTER_2024) -> DataFrame:
    """Per symbol and UTC hour of day: bars and mean spread over the range."""
    d = _detail(spark, root, rng)
    return d.groupBy(F.col("symbol").alias("SYMBOL"), F.hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("bars"), F.avg("SPREAD").alias("mean_spread")
    )


def run_monthly_symbol_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and month: distinct bar minutes, primary ticks, first and last bar."""
    t = _tables(spark, root)
    bars = t.quote_bars().select("symbol", from_epoch_ms("datetime").alias("ts"))
    bar_part = bars.groupBy("symbol", month_key("ts").alias("month")).agg(
        F.count_distinct(floor_minute("ts")).alias("bar_minutes"),
        F.lit(0).cast("bigint").alias("ticks"),
        F.min("ts").alias("first_bar"),
        F.max("ts").alias("last_bar"),
    )
    ticks = t.quote_ticks().where(F.col("datetime").isNotNull())
    tick_part = ticks.groupBy("symbol", month_key(from_epoch_ms("datetime")).alias("month")).agg(
        F.lit(0).cast("bigint").alias("bar_minutes"),
        F.count(F.lit(1)).alias("ticks"),
        F.lit(None).cast("timestamp").alias("first_bar"),
        F.lit(None).cast("timestamp").alias("last_bar"),
    )
    return (
        bar_part.unionByName(tick_part)
        .groupBy("symbol", "month")
        .agg(
            F.sum("bar_minutes").cast("bigint").alias("bar_minutes"),
            F.sum("ticks").cast("bigint").alias("ticks"),
            F.min("first_bar").alias("first_bar"),
            F.max("last_bar").alias("last_bar"),
        )
    )


def run_symbol_coverage(spark: SparkSession, root: str) -> DataFrame:
    """One row per symbol seen anywhere: listed or not, rows per feed, bar time span."""
    t = _tables(spark, root)
    feeds = ["bars", "ticks", "backup", "terminal_bars", "terminal_ticks"]
    counts = feed_row_counts(t).select(
        "symbol", F.lit(False).alias("listed"), *feeds,
        F.lit(None).cast("timestamp").alias("first_ts"), F.lit(None).cast("timestamp").alias("last_ts"),
    )
    span = t.quote_bars().groupBy("symbol").agg(
        F.min(from_epoch_ms("datetime")).alias("first_ts"), F.max(from_epoch_ms("datetime")).alias("last_ts")
    ).select(
        "symbol", F.lit(False).alias("listed"), *[F.lit(0).cast("bigint").alias(f) for f in feeds], "first_ts", "last_ts"
    )
    listed = t.instruments().select(
        "symbol", F.lit(True).alias("listed"), *[F.lit(0).cast("bigint").alias(f) for f in feeds],
        F.lit(None).cast("timestamp").alias("first_ts"), F.lit(None).cast("timestamp").alias("last_ts"),
    )
    return (
        counts.unionByName(span)
        .unionByName(listed)
        .groupBy("symbol")
        .agg(
            F.bool_or("listed").alias("listed"),
            *[F.sum(f).cast("bigint").alias(f) for f in feeds],
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )


def run_feed_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Primary against backup minute spreads where both feeds quote the minute."""
    t = _tables(spark, root)
    p = all_tick_minute_stats(t).where(F.col("spread_tick").isNotNull())
    b = all_backup_minute_stats(t).where(F.col("spread_tick").isNotNull())
    return p.select("symbol", "minute", F.col("spread_tick").alias("primary_spread")).join(
        b.select("symbol", "minute", F.col("spread_tick").alias("backup_spread")), ["symbol", "minute"]
    ).withColumn("diff", F.col("backup_spread") - F.col("primary_spread"))


def run_terminal_vs_public_spread(
    spark: SparkSession, root: str, rng: TimeRange = FIRST_QUARTER_2024
) -> DataFrame:
    """Spread and volume of the public and terminal jobs for the same symbol and bar time."""
    t = _tables(spark, root)
    pub = public_spread_bars(PublicFeeds.from_tables(t), rng).select(
        "SYMBOL", "TIME", F.col("SPREAD").alias("public_spread"), F.col("TICK_VOLUME").alias("public_volume")
    )
    term = terminal_spread_bars_from_tables(t, rng).distinct().select(
        "SYMBOL", "TIME", F.col("SPREAD").alias("terminal_spread"), F.col("TICK_VOLUME").alias("terminal_volume")
    )
    return pub.join(term, ["SYMBOL", "TIME"]).select(
        "SYMBOL", "TIME", "public_spread", "terminal_spread", "public_volume", "terminal_volume"
    )


def run_top_spread_minutes(spark: SparkSession, root: str, rng: TimeRange = FIRST_QUARTER_2024, n: int = 5) -> DataFrame:
    """Per symbol, the bars with the widest spread (ties by earlier time)."""
    bars = public_spread_bars(PublicFeeds.from_tables(_tables(spark, root)), rng).where(F.col("SPREAD").isNotNull())
    top = top_n_per_key(bars, "SYMBOL", [F.col("SPREAD").desc(), F.col("TIME").asc()], n)
    return top.select("SYMBOL", F.col("rank").cast("int").alias("rank"), "TIME", "SPREAD")


def run_top_tick_symbols(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The symbols with most primary ticks and their share of all ticks."""
    ticks = _tables(spark, root).quote_ticks().where(F.col("datetime").isNotNull())
    per_symbol = ticks.groupBy("symbol").agg(F.count(F.lit(1)).alias("ticks"))
    everything = Window.partitionBy()
    ranked = per_symbol.select(
        "symbol",
        "ticks",
        (F.col("ticks") / F.sum("ticks").over(everything)).alias("share"),
        F.row_number().over(Window.orderBy(F.col("ticks").desc(), F.col("symbol").asc())).alias("rank"),
    )
    return ranked.where(F.col("rank") <= n).select(F.col("rank").cast("int").alias("rank"), "symbol", "ticks", "share")


def run_approx_spread_quantiles(spark: SparkSession, root: str, rng: TimeRange = FIRST_QUARTER_2024) -> DataFrame:
    """Per symbol: exact count and approximate median, 90th and 99th percentile of the spread."""
    bars = public_spread_bars(PublicFeeds.from_tables(_tables(spark, root)), rng)
    return approx_quantiles(bars, "SYMBOL", "SPREAD", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def run_approx_tick_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: approximate number of distinct minutes with primary ticks."""
    ticks = _tables(spark, root).quote_ticks().where(F.col("datetime").isNotNull())
    minute = F.col("datetime") - F.pmod("datetime", F.lit(60_000))
    return approx_distinct(ticks, "symbol", minute, "minutes")


def run_sampled_tick_audit(spark: SparkSession, root: str, fraction: float = AUDIT_FRACTION) -> DataFrame:
    """A Bernoulli sample of primary tick rows, all columns unchanged."""
    return bernoulli_sample(_tables(spark, root).quote_ticks(), fraction)


def run_approx_heavy_tick_symbols(spark: SparkSession, root: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Symbols holding a large share of primary ticks, with their counts."""
    return heavy_keys(_tables(spark, root).quote_ticks(), "symbol", share, "approx_ticks")


def run_monthly_feed_choice(spark: SparkSession, root: str, rng: TimeRange = FIRST_QUARTER_2024) -> DataFrame:
    """Per listed symbol and month with ticks, the feed a one-month run would use."""
    t = _tables(spark, root)
    dt = F.col("datetime")
    primary = (
        t.quote_ticks()
        .where(dt.isNotNull() & in_months_ms(dt, rng))
        .select("symbol", month_key(from_epoch_ms(dt)).alias("month"), F.lit(1).alias("is_primary"))
    )
    lo, hi = rng.months()
    ts = F.col("ts")
    backup = (
        readable_backup_ticks(t.backup_ticks())
        .where((ts >= F.lit(lo)) & (ts < F.lit(hi)))
        .select("symbol", month_key(ts).alias("month"), F.lit(0).alias("is_primary"))
    )
    months = primary.unionByName(backup).groupBy("symbol", "month").agg(F.max("is_primary").alias("p"))
    return months.join(t.instruments().select("symbol"), "symbol", "left_semi").select(
        "symbol", "month", F.when(F.col("p") == 1, "primary").otherwise("backup").alias("feed")
    )


def spread_bar_drift(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """Per symbol and day: how far stored spread bars differ from a fresh run.

    A key stored in several versions is compared through its first version in
    value order (the one compaction keeps).  ``differing`` counts keys whose
    six values are not all equal (NULL equal to NULL, NaN equal to NaN);
    ``max_abs_spread_diff`` is the largest absolute spread difference where
    both spreads are numbers; ``volume_diff_sum`` sums absolute tick-volume
    differences.
    """
    values = ["OPEN", "HIGH", "LOW", "CLOSE", "TICK_VOLUME", "SPREAD"]
    first = dedupe_keys(stored, ["SYMBOL", "TIME"]).select(
        "SYMBOL", "TIME", *[F.col(c).alias(f"s_{c}") for c in values]
    )
    j = fresh.join(first, ["SYMBOL", "TIME"])
    same = F.lit(True)
    for c in values:
        same = same & F.col(c).eqNullSafe(F.col(f"s_{c}"))
    both = ~F.isnan("SPREAD") & ~F.isnan("s_SPREAD")
    return j.groupBy("SYMBOL", F.to_date(F.to_timestamp("TIME", "yyyy.MM.dd HH:mm:ss")).alias("day")).agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(~same).alias("differing"),
        F.max(F.when(both, F.abs(F.col("SPREAD") - F.col("s_SPREAD")))).alias("max_abs_spread_diff"),
        F.coalesce(F.sum(F.abs(F.col("TICK_VOLUME") - F.col("s_TICK_VOLUME"))), F.lit(0))
        .cast("bigint")
        .alias("volume_diff_sum"),
    )


def run_spread_bar_drift(spark: SparkSession, root: str, rng: TimeRange = FIRST_QUARTER_2024) -> DataFrame:
    """Stored spread bars against a fresh run of the public job, per symbol and day."""
    t = _tables(spark, root)
    return spread_bar_drift(public_spread_bars(PublicFeeds.from_tables(t), rng), t.spread_store())


def run_symbol_feed_switches(spark: SparkSession, root: str, rng: TimeRange = FIRST_QUARTER_2024) -> DataFrame:
    """Per listed symbol and month with ticks: the feed, the previous month's feed, and a switch flag."""
    months = run_monthly_feed_choice(spark, root, rng)
    w = Window.partitionBy("symbol").orderBy("month")
    prev = F.lag("feed").over(w)
    return months.select(
        "symbol",
        "month",
        "feed",
        prev.alias("previous_feed"),
        (prev.isNotNull() & (F.col("feed") != prev)).alias("switched"),
    )


# ---- DuckDB statements --------------------------------------------------------

DAILY_SPREAD_SUMMARY_SQL = """
SELECT SYMBOL, strptime(substr("TIME", 1, 10), '%Y.%m.%d')::DATE AS day, count(*) AS bars,
       avg(SPREAD) AS mean_spread, max(SPREAD) AS max_spread, sum(TICK_VOLUME)::BIGINT AS tick_volume
FROM psb GROUP BY 1, 2
"""

HOURLY_SPREAD_PROFILE_SQL = """
SELECT SYMBOL, CAST(substr("TIME", 12, 2) AS INTEGER) AS hour, count(*) AS bars, avg(SPREAD) AS mean_spread
FROM psb GROUP BY 1, 2
"""

MONTHLY_SYMBOL_SUMMARY_SQL = """
WITH b AS (SELECT symbol, strftime(epoch_ms(datetime), '%Y-%m') AS month,
                  count(DISTINCT date_trunc('minute', epoch_ms(datetime))) AS bar_minutes,
                  min(epoch_ms(datetime)) AS first_bar, max(epoch_ms(datetime)) AS last_bar
           FROM quote_bars GROUP BY 1, 2),
t AS (SELECT symbol, strftime(epoch_ms(datetime), '%Y-%m') AS month, count(*) AS ticks
      FROM quote_ticks WHERE datetime IS NOT NULL GROUP BY 1, 2),
k AS (SELECT symbol, month FROM b UNION SELECT symbol, month FROM t)
SELECT k.symbol, k.month, coalesce(b.bar_minutes, 0) AS bar_minutes, coalesce(t.ticks, 0) AS ticks,
       b.first_bar, b.last_bar
FROM k LEFT JOIN b ON b.symbol = k.symbol AND b.month = k.month
LEFT JOIN t ON t.symbol = k.symbol AND t.month = k.month
"""

SYMBOL_COVERAGE_SQL = """
WITH s AS (SELECT symbol FROM instruments UNION SELECT symbol FROM quote_bars UNION SELECT symbol FROM quote_ticks
           UNION SELECT symbol FROM backup_ticks UNION SELECT symbol FROM terminal_bars
           UNION SELECT symbol FROM terminal_ticks)
SELECT s.symbol, s.symbol IN (SELECT symbol FROM instruments) AS listed,
       (SELECT count(*) FROM quote_bars x WHERE x.symbol = s.symbol) AS bars,
       (SELECT count(*) FROM quote_ticks x WHERE x.symbol = s.symbol) AS ticks,
       (SELECT count(*) FROM backup_ticks x WHERE x.symbol = s.symbol) AS backup,
       (SELECT count(*) FROM terminal_bars x WHERE x.symbol = s.symbol) AS terminal_bars,
       (SELECT count(*) FROM terminal_ticks x WHERE x.symbol = s.symbol) AS terminal_ticks,
       (SELECT min(epoch_ms(datetime)) FROM quote_bars x WHERE x.symbol = s.symbol) AS first_ts,
       (SELECT max(epoch_ms(datetime)) FROM quote_bars x WHERE x.symbol = s.symbol) AS last_ts
FROM s WHERE s.symbol IS NOT NULL
"""

FEED_AGREEMENT_SQL = """
WITH p AS ({primary}), b AS ({backup})
SELECT p.symbol, p.minute, p.spread_tick AS primary_spread, b.spread_tick AS backup_spread,
       b.spread_tick - p.spread_tick AS diff
FROM p JOIN b ON b.symbol = p.symbol AND b.minute = p.minute
WHERE p.spread_tick IS NOT NULL AND b.spread_tick IS NOT NULL
"""

TERMINAL_VS_PUBLIC_SPREAD_SQL = """
SELECT p.SYMBOL, p."TIME", p.SPREAD AS public_spread, t.SPREAD AS terminal_spread,
       p.TICK_VOLUME AS public_volume, t.TICK_VOLUME AS terminal_volume
FROM psb p JOIN (SELECT DISTINCT * FROM ({terminal})) t ON t.SYMBOL = p.SYMBOL AND t."TIME" = p."TIME"
"""

TOP_SPREAD_MINUTES_SQL = """
SELECT SYMBOL, rank::INTEGER AS rank, "TIME", SPREAD FROM (
  SELECT SYMBOL, "TIME", SPREAD,
         row_number() OVER (PARTITION BY SYMBOL ORDER BY SPREAD DESC, "TIME" ASC) AS rank
  FROM psb WHERE SPREAD IS NOT NULL) WHERE rank <= 5
"""

TOP_TICK_SYMBOLS_SQL = """
WITH c AS (SELECT symbol, count(*) AS ticks FROM quote_ticks WHERE datetime IS NOT NULL GROUP BY 1)
SELECT rank::INTEGER AS rank, symbol, ticks, share FROM (
  SELECT symbol, ticks, ticks / sum(ticks) OVER () AS share,
         row_number() OVER (ORDER BY ticks DESC, symbol ASC) AS rank FROM c) WHERE rank <= 10
"""

MONTHLY_FEED_CHOICE_SQL = """
WITH p AS (SELECT DISTINCT symbol, strftime(epoch_ms(datetime), '%Y-%m') AS month FROM quote_ticks
           WHERE datetime >= {m0} AND datetime < {m1}),
b AS (SELECT DISTINCT symbol, strftime(ts, '%Y-%m') AS month FROM
        (SELECT symbol, {backup_ts} AS ts FROM backup_ticks)
      WHERE ts >= epoch_ms({m0}) AND ts < epoch_ms({m1})),
k AS (SELECT symbol, month FROM p UNION SELECT symbol, month FROM b)
SELECT k.symbol, k.month,
       CASE WHEN EXISTS (SELECT 1 FROM p WHERE p.symbol = k.symbol AND p.month = k.month)
            THEN 'primary' ELSE 'backup' END AS feed
FROM k WHERE k.symbol IN (SELECT symbol FROM instruments)
"""

SPREAD_BAR_DRIFT_SQL = """
SELECT p.SYMBOL, strptime(substr(p."TIME", 1, 10), '%Y.%m.%d')::DATE AS day, count(*) AS keys,
       count(*) FILTER (WHERE NOT (
         p.OPEN IS NOT DISTINCT FROM s.OPEN AND p.HIGH IS NOT DISTINCT FROM s.HIGH
         AND p.LOW IS NOT DISTINCT FROM s.LOW AND p.CLOSE IS NOT DISTINCT FROM s.CLOSE
         AND p.TICK_VOLUME IS NOT DISTINCT FROM s.TICK_VOLUME AND p.SPREAD IS NOT DISTINCT FROM s.SPREAD)) AS differing,
       max(CASE WHEN (isfinite(s.SPREAD) OR isinf(s.SPREAD) OR s.SPREAD IS NULL)
                THEN abs(p.SPREAD - s.SPREAD) END) AS max_abs_spread_diff,
       coalesce(sum(abs(p.TICK_VOLUME - s.TICK_VOLUME)), 0)::BIGINT AS volume_diff_sum
FROM psb p JOIN (
  SELECT * FROM spread_store
  QUALIFY row_number() OVER (PARTITION BY SYMBOL, "TIME"
    ORDER BY OPEN ASC NULLS LAST, HIGH ASC NULLS LAST, LOW ASC NULLS LAST, CLOSE ASC NULLS LAST,
             TICK_VOLUME ASC NULLS LAST, SPREAD ASC NULLS LAST) = 1) s
  ON s.SYMBOL = p.SYMBOL AND s."TIME" = p."TIME"
GROUP BY 1, 2
"""

SYMBOL_FEED_SWITCHES_SQL = """
SELECT symbol, month, feed, previous_feed,
       previous_feed IS NOT NULL AND feed <> previous_feed AS switched
FROM (
  SELECT symbol, month, feed, lag(feed) OVER (PARTITION BY symbol ORDER BY month) AS previous_feed
  FROM ({choice}))
"""


def oracle_statements() -> dict[str, str]:
    """DuckDB statements of the reports, by report name."""
    from quotebars.plans.feeds import BACKUP_MINUTE_STATS_SQL, TICK_MINUTE_STATS_SQL, _fmt
    from quotebars.plans.public import with_public_spread_bars_sql
    from quotebars.plans.terminal import terminal_spread_bars_sql

    q1 = FIRST_QUARTER_2024
    return {
        "daily_spread_summary": with_public_spread_bars_sql(DAILY_SPREAD_SUMMARY_SQL),
        "hourly_spread_profile": with_public_spread_bars_sql(HOURLY_SPREAD_PROFILE_SQL),
        "monthly_symbol_summary": MONTHLY_SYMBOL_SUMMARY_SQL,
        "symbol_coverage": SYMBOL_COVERAGE_SQL,
        "feed_agreement": FEED_AGREEMENT_SQL.format(
            primary=TICK_MINUTE_STATS_SQL, backup=_fmt(BACKUP_MINUTE_STATS_SQL)
        ),
        "terminal_vs_public_spread": with_public_spread_bars_sql(
            TERMINAL_VS_PUBLIC_SPREAD_SQL.format(terminal=terminal_spread_bars_sql())
        ),
        "top_spread_minutes": with_public_spread_bars_sql(TOP_SPREAD_MINUTES_SQL),
        "top_tick_symbols": TOP_TICK_SYMBOLS_SQL,
        "monthly_feed_choice": _fmt(MONTHLY_FEED_CHOICE_SQL, q1),
        "terminal_spread_bars": terminal_spread_bars_sql(),
        "spread_bar_drift": with_public_spread_bars_sql(SPREAD_BAR_DRIFT_SQL),
        "symbol_feed_switches": SYMBOL_FEED_SWITCHES_SQL.format(choice=_fmt(MONTHLY_FEED_CHOICE_SQL, q1)),
    }
