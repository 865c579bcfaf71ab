"""Bar histories and price checks: timeframes, filled minutes, frozen feeds, spread jumps, broker deviation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotebars.config import FIRST_QUARTER_2024, TimeRange, utc_session
from quotebars.functions import floor_minute, from_epoch_ms, from_epoch_s, nan_to_null
from quotebars.plans.public import PublicFeeds, public_spread_detail, with_public_spread_bars_sql
from quotebars.sources.feeds import FeedTables, normalize_bars, normalize_ticks

# Minutes of each timeframe; each divides the day, so periods start at 00:00 UTC.
TIMEFRAMES = {"M5": 5, "M15": 15, "H1": 60, "H4": 240, "D1": 1440}

# Milliseconds after which a public quote no longer counts as current.
QUOTE_AGE_MS = 60_000

# Quotes are matched in blocks of this length, so that a busy symbol is spread over many tasks.
BLOCK_MS = 3_600_000

# Ticks of whole minutes that one task compares, about; more ticks make more tasks, not larger ones.
TASK_TICKS = 500_000

_PRICES = ["open", "high", "low", "close"]


def _period(c: Column, minutes: Column) -> Column:
    seconds = F.unix_seconds(c)
    return F.timestamp_seconds(seconds - F.pmod(seconds, minutes * 60))


def timeframe_bars(bars: DataFrame) -> DataFrame:
    """One-minute bars (``symbol, ts``, prices, ``TICK_VOLUME, SPREAD``) rolled up to every timeframe.

    Minutes are first combined to five-minute bars; the longer timeframes are
    built from those, so only a fifth of the rows is repeated per timeframe.
    """
    opened, closed = (F.when(F.col(c).isNotNull(), F.col("ts")) for c in ("open", "close"))
    short = bars.groupBy("symbol", _period(F.col("ts"), F.lit(TIMEFRAMES["M5"])).alias("start")).agg(
        F.min_by("open", opened).alias("open"),
        F.min(opened).alias("opened"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", closed).alias("close"),
        F.max(closed).alias("closed"),
        F.sum("TICK_VOLUME").alias("volume"),
        F.sum("SPREAD").alias("spread_sum"),
        F.count("SPREAD").alias("spreads"),
        F.count(F.lit(1)).alias("bars"),
    )
    frames = F.explode(F.array(*[F.struct(F.lit(k).alias("name"), F.lit(n).alias("minutes")) for k, n in TIMEFRAMES.items()]))
    period = _period(F.col("start"), F.col("frame.minutes"))
    return short.withColumn("frame", frames).groupBy(
        F.col("symbol").alias("SYMBOL"), F.col("frame.name").alias("timeframe"), period.alias("period_start")
    ).agg(
        F.min_by("open", "opened").alias("OPEN"),
        F.max("high").alias("HIGH"),
        F.min("low").alias("LOW"),
        F.max_by("close", "closed").alias("CLOSE"),
        F.sum("volume").alias("TICK_VOLUME"),
        F.try_divide(F.sum("spread_sum"), F.sum("spreads")).alias("SPREAD"),
        F.sum("bars").alias("bars"),
    )


def stale_quote_minutes(ticks: DataFrame) -> DataFrame:
    """Per symbol and minute of normalised ``ticks``: records, distinct prices, and whether the quote stood still.

    Rows that share a ``seq`` are one record.  A minute is stale if two or
    more full quotes came and neither side ever changed.  Ticks are counted
    first, and shuffled once, so that a task's memory does not grow with them.
    """
    tasks = max(int(ticks.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-ticks.count() // TASK_TICKS))
    by_minute = ticks.select("symbol", floor_minute("ts").alias("minute"), "seq", "bid", "ask").repartition(tasks, "symbol", "minute")
    records = by_minute.groupBy("symbol", "minute", "seq").agg(F.first("bid").alias("bid"), F.first("ask").alias("ask"))
    stats = records.groupBy("symbol", "minute").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("bid").isNotNull() & F.col("ask").isNotNull()).alias("quotes"),
        # sets of one minute are small, and need no further shuffle; adding 0.0 makes -0.0 equal to it
        F.size(F.collect_set(F.col("bid") + 0.0)).cast("bigint").alias("bids"),
        F.size(F.collect_set(F.col("ask") + 0.0)).cast("bigint").alias("asks"),
    )
    return stats.withColumn("stale", (F.col("quotes") >= 2) & (F.col("bids") == 1) & (F.col("asks") == 1))


def spread_jumps(bars: DataFrame, factor: float = 2.0) -> DataFrame:
    """Per symbol and trading day but the first: the median spread against the previous trading day's.

    ``jump`` marks medians that differ by more than ``factor`` or in sign.
    """
    days = bars.where(F.col("SPREAD").isNotNull()).groupBy(F.col("symbol").alias("SYMBOL"), F.to_date("ts").alias("day")).agg(
        F.median("SPREAD").alias("median_spread")
    )
    by_day = Window.partitionBy("SYMBOL").orderBy("day")
    now, then = F.col("median_spread"), F.col("previous_median")
    wide, narrow = F.greatest(F.abs(now), F.abs(then)), F.least(F.abs(now), F.abs(then))
    return (
        days.withColumn("previous_day", F.lag("day").over(by_day))
        .withColumn("previous_median", F.lag("median_spread").over(by_day))
        .where(F.col("previous_day").isNotNull())
        .select("SYMBOL", "day", "previous_day", now, then, ((wide > narrow * factor) | (F.signum(now) * F.signum(then) < 0)).alias("jump"))
    )


def complete_minute_history(instruments: DataFrame, bars: DataFrame, terminal_bars: DataFrame, ticks: DataFrame) -> DataFrame:
    """One bar per listed symbol and minute: the public one, else the terminal's, else one built from ticks.

    ``bars`` and ``ticks`` are normalised; ``terminal_bars`` has ``symbol, ts``, prices and
    ``tick_volume``.  Bars that lack a price do not count, and a row never mixes sources.
    """
    whole = F.lit(True)
    for c in _PRICES:
        whole = whole & F.col(c).isNotNull()
    minute = floor_minute("ts").alias("minute")

    def from_bars(frame: DataFrame, source: str, rank: int, order: Column) -> DataFrame:
        return frame.where(whole).select(
            "symbol", minute, F.lit(source).alias("source"), F.lit(rank).alias("rank"), order.alias("latest"), *_PRICES, F.col("tick_volume").alias("volume")
        )

    arrival = F.struct("ts", "seq")
    built = ticks.where(F.col("bid").isNotNull()).groupBy("symbol", minute).agg(
        F.min_by("bid", arrival).alias("open"),
        F.max("bid").alias("high"),
        F.min("bid").alias("low"),
        F.max_by("bid", arrival).alias("close"),
        F.count_distinct("seq").alias("volume"),
    )
    every = (
        from_bars(bars, "public", 0, F.col("seq"))
        .unionByName(from_bars(terminal_bars, "terminal", 1, F.unix_micros("ts")))
        .unionByName(built.select("symbol", "minute", F.lit("ticks").alias("source"), F.lit(2).alias("rank"), F.lit(0).cast("long").alias("latest"), *_PRICES, "volume"))
        .join(instruments.select("symbol"), "symbol", "left_semi")
    )
    best = Window.partitionBy("symbol", "minute").orderBy("rank", F.col("latest").desc())
    return every.withColumn("nth", F.row_number().over(best)).where("nth = 1").select("symbol", "minute", "source", *_PRICES, "volume")


def _mid() -> Column:
    return (nan_to_null("bid") + nan_to_null("ask")) / 2


def broker_mids(ticks: DataFrame) -> DataFrame:
    """Terminal ticks as ``symbol, at, mid``; ``mid`` is NULL unless both sides were quoted."""
    return ticks.select("symbol", F.col("time_msc").alias("at"), F.when((F.col("bid") != 0) & (F.col("ask") != 0), _mid()).alias("mid"))


def public_mids(ticks: DataFrame) -> DataFrame:
    """Primary ticks as ``symbol, at, seq, mid``; ``mid`` is NULL unless both sides were quoted."""
    return ticks.select("symbol", F.col("datetime").alias("at"), "seq", _mid().alias("mid"))


def broker_price_deviation(broker: DataFrame, public: DataFrame, age_ms: int = QUOTE_AGE_MS) -> DataFrame:
    """Per symbol and day: how far the broker's mid prices lie from the latest public ones.

    Both inputs hold ``symbol``, ``at`` (epoch milliseconds) and ``mid``;
    ``public`` also ``seq``, which decides among equal times.  A public quote
    counts for ``age_ms`` at most.  Quotes meet in blocks of time; a public
    quote also enters the next block where it can still count there.
    """
    block = F.floor(F.col("at") / BLOCK_MS)
    blocks = F.sequence(block, F.floor((F.col("at") + age_ms) / BLOCK_MS))
    quote = F.struct("at", "mid")
    both = public.select("symbol", F.explode(blocks).alias("block"), "at", "seq", quote.alias("quote"), F.lit(None).cast("double").alias("mid"), F.lit(0).alias("side"))
    both = both.unionByName(broker.select("symbol", block.alias("block"), "at", "mid", F.lit(1).alias("side")), allowMissingColumns=True)
    until_now = Window.partitionBy("symbol", "block").orderBy("at", "side", "seq").rowsBetween(Window.unboundedPreceding, 0)
    matched = both.withColumn("latest", F.last("quote", ignorenulls=True).over(until_now)).where("side = 1")
    deviation = F.when(F.col("at") - F.col("latest.at") <= age_ms, F.abs(F.col("mid") - F.col("latest.mid")))
    return matched.select("symbol", F.to_date(from_epoch_ms("at")).alias("day"), deviation.alias("deviation")).groupBy("symbol", "day").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count("deviation").alias("matched"),
        F.avg("deviation").alias("mean_deviation"),
        F.max("deviation").alias("max_deviation"),
    )


# ---- runners over a folder of tables ---------------------------------------


def _tables(spark: SparkSession, root: str) -> FeedTables:
    return FeedTables(utc_session(spark), root)


def run_timeframe_bars(spark: SparkSession, root: str, rng: TimeRange = FIRST_QUARTER_2024) -> DataFrame:
    """The public spread bars in periods of 5 and 15 minutes, 1 and 4 hours, and a day."""
    return timeframe_bars(public_spread_detail(PublicFeeds.from_tables(_tables(spark, root)), rng))


def run_stale_quote_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Minutes of the primary ticks, with those marked in which the quote never moved."""
    return stale_quote_minutes(normalize_ticks(_tables(spark, root).quote_ticks()))


def run_spread_jumps(spark: SparkSession, root: str, rng: TimeRange = FIRST_QUARTER_2024) -> DataFrame:
    """Days whose median spread is compared with that of the trading day before."""
    return spread_jumps(public_spread_detail(PublicFeeds.from_tables(_tables(spark, root)), rng))


def run_complete_minute_history(spark: SparkSession, root: str, rng: TimeRange = FIRST_QUARTER_2024) -> DataFrame:
    """Minute bars of the listed symbols over the range, with holes filled from the terminal and from ticks."""
    t = _tables(spark, root)
    inside = lambda ms: (ms >= rng.first_minute_ms) & (ms < rng.after_last_minute_ms)
    terminal = t.terminal_bars().where(inside(F.col("time") * 1000)).select(
        "symbol", from_epoch_s("time").alias("ts"), *[nan_to_null(c).alias(c) for c in _PRICES], "tick_volume"
    )
    bars, ticks = (frame.where(inside(F.col("datetime"))) for frame in (t.quote_bars(), t.quote_ticks()))
    return complete_minute_history(t.instruments(), normalize_bars(bars), terminal, normalize_ticks(ticks))


def run_broker_price_deviation(spark: SparkSession, root: str) -> DataFrame:
    """The broker terminal's quotes against the public ones of the minute before."""
    t = _tables(spark, root)
    broker, public = broker_mids(t.terminal_ticks()), public_mids(t.quote_ticks())
    return broker_price_deviation(broker.where("mid IS NOT NULL"), public.where("at IS NOT NULL AND mid IS NOT NULL"))


# ---- DuckDB statements of the same results, used by the tests ----------------

TIMEFRAME_BARS_SQL = """
SELECT SYMBOL, timeframe, time_bucket(to_minutes(minutes), ts, TIMESTAMP '2000-01-01') AS period_start,
       arg_min(OPEN, ts) AS OPEN, max(HIGH) AS HIGH, min(LOW) AS LOW, arg_max(CLOSE, ts) AS CLOSE,
       sum(TICK_VOLUME)::BIGINT AS TICK_VOLUME, avg(SPREAD) AS SPREAD, count(*) AS bars
FROM (SELECT *, strptime("TIME", '%Y.%m.%d %H:%M:%S') AS ts FROM psb),
     (VALUES ('M5', 5), ('M15', 15), ('H1', 60), ('H4', 240), ('D1', 1440)) f(timeframe, minutes)
GROUP BY 1, 2, 3
"""

STALE_QUOTE_MINUTES_SQL = """
SELECT *, quotes >= 2 AND bids = 1 AND asks = 1 AS stale FROM (
  SELECT symbol, date_trunc('minute', epoch_ms(datetime)) AS minute, count(*) AS records,
         count(*) FILTER (WHERE bid IS NOT NULL AND ask IS NOT NULL) AS quotes,
         count(DISTINCT bid) AS bids, count(DISTINCT ask) AS asks
  FROM (SELECT DISTINCT seq, symbol, datetime,
               CASE WHEN isfinite(bid) OR isinf(bid) THEN bid END AS bid,
               CASE WHEN isfinite(ask) OR isinf(ask) THEN ask END AS ask
        FROM quote_ticks WHERE datetime IS NOT NULL)
  GROUP BY 1, 2)
"""

SPREAD_JUMPS_SQL = """
SELECT SYMBOL, day, previous_day, median_spread, previous_median,
       greatest(abs(median_spread), abs(previous_median)) > 2 * least(abs(median_spread), abs(previous_median))
       OR sign(median_spread) * sign(previous_median) < 0 AS jump
FROM (
  SELECT *, lag(day) OVER w AS previous_day, lag(median_spread) OVER w AS previous_median
  FROM (SELECT SYMBOL, strptime("TIME", '%Y.%m.%d %H:%M:%S')::DATE AS day, median(SPREAD) AS median_spread
        FROM psb WHERE SPREAD IS NOT NULL GROUP BY 1, 2)
  WINDOW w AS (PARTITION BY SYMBOL ORDER BY day))
WHERE previous_day IS NOT NULL
"""

COMPLETE_MINUTE_HISTORY_SQL = """
WITH p AS (
  SELECT symbol, date_trunc('minute', epoch_ms(datetime)) AS minute, 'public' AS source, 0 AS rank, seq AS latest,
         open, high, low, close, vol AS volume FROM quote_bars),
t AS (
  SELECT symbol, date_trunc('minute', epoch_ms(time * 1000)), 'terminal', 1, time, open, high, low, close, tick_volume
  FROM terminal_bars),
k AS (
  SELECT symbol, date_trunc('minute', epoch_ms(datetime)), 'ticks', 2, 0,
         first(bid ORDER BY datetime, seq), max(bid), min(bid), last(bid ORDER BY datetime, seq), count(DISTINCT seq)
  FROM quote_ticks WHERE datetime IS NOT NULL AND (isfinite(bid) OR isinf(bid)) GROUP BY 1, 2)
SELECT symbol, minute, source, open, high, low, close, volume
FROM (SELECT * FROM p UNION ALL SELECT * FROM t UNION ALL SELECT * FROM k)
WHERE symbol IN (SELECT symbol FROM instruments)
  AND minute BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-03-31'
  AND (isfinite(open) OR isinf(open)) AND (isfinite(high) OR isinf(high))
  AND (isfinite(low) OR isinf(low)) AND (isfinite(close) OR isinf(close))
QUALIFY row_number() OVER (PARTITION BY symbol, minute ORDER BY rank, latest DESC) = 1
"""

BROKER_PRICE_DEVIATION_SQL = """
WITH q AS (
  SELECT symbol, datetime, arg_max((bid + ask) / 2, seq) AS mid FROM quote_ticks
  WHERE datetime IS NOT NULL AND (isfinite(bid) OR isinf(bid)) AND (isfinite(ask) OR isinf(ask)) GROUP BY 1, 2),
b AS (
  SELECT symbol, time_msc, (bid + ask) / 2 AS mid FROM terminal_ticks
  WHERE bid <> 0 AND ask <> 0 AND (isfinite(bid) OR isinf(bid)) AND (isfinite(ask) OR isinf(ask)))
SELECT symbol, day, count(*) AS quotes, count(deviation) AS matched, avg(deviation) AS mean_deviation, max(deviation) AS max_deviation
FROM (SELECT b.symbol, epoch_ms(b.time_msc)::DATE AS day,
             CASE WHEN b.time_msc - q.datetime <= 60000 THEN abs(b.mid - q.mid) END AS deviation
      FROM b ASOF LEFT JOIN q ON q.symbol = b.symbol AND q.datetime <= b.time_msc)
GROUP BY 1, 2
"""


def oracle_statements() -> dict[str, str]:
    """DuckDB statements of the jobs of this module, by job name."""
    return {
        "timeframe_bars": with_public_spread_bars_sql(TIMEFRAME_BARS_SQL),
        "stale_quote_minutes": STALE_QUOTE_MINUTES_SQL,
        "spread_jumps": with_public_spread_bars_sql(SPREAD_JUMPS_SQL),
        "complete_minute_history": COMPLETE_MINUTE_HISTORY_SQL,
        "broker_price_deviation": BROKER_PRICE_DEVIATION_SQL,
    }
