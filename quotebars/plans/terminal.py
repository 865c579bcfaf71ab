"""The terminal spread-bar job.

Terminal bars carry their own tick volume and are used as delivered (no
deduplication: a repeated bar gives repeated rows).  The spread comes from
the terminal's ticks of the bar's minute, averaged per side, or from the
bar's range when the minute has no ticks.  Bars and ticks meet on the UTC
instant of the minute; a zone only changes the ``TIME`` text, so a repeated
daylight-saving hour never merges two minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotebars.config import FIRST_QUARTER_2024, TimeRange, require_utc_session, utc_session
from quotebars.functions import floor_minute, from_epoch_s, local_time_text, resolve_spread
from quotebars.operators.aggregates import minute_spread
from quotebars.operators.joins import with_contract
from quotebars.sources.feeds import FeedTables, read_terminal_bars


def terminal_spread_bars(
    bars: DataFrame, ticks: DataFrame, instruments: DataFrame, tz: str = "UTC"
) -> DataFrame:
    """Spread bars from terminal bars and ticks (already cut to the run's range).

    ``bars`` is ``symbol, ts, open, high, low, close, tick_volume``; ``ticks``
    is ``symbol, ts, bid, ask``.  Symbols without bars give no rows.
    """
    require_utc_session(bars.sparkSession)
    spreads = minute_spread(ticks)
    listed = with_contract(bars, instruments).withColumn("minute", floor_minute("ts"))
    joined = listed.join(spreads, ["symbol", "minute"], "left")
    return joined.select(
        F.col("symbol").alias("SYMBOL"),
        local_time_text("ts", tz).alias("TIME"),
        F.col("open").alias("OPEN"),
        F.col("high").alias("HIGH"),
        F.col("low").alias("LOW"),
        F.col("close").alias("CLOSE"),
        F.col("tick_volume").cast("bigint").alias("TICK_VOLUME"),
        resolve_spread("spread", "high", "low", "contract").alias("SPREAD"),
    )


def terminal_spread_bars_from_tables(tables: FeedTables, rng: TimeRange, tz: str = "UTC") -> DataFrame:
    """The terminal job over the tables of one deployment."""
    bars = read_terminal_bars(tables.spark, tables.path("terminal_bars"), rng)
    # Ticks are bucketed by their epoch-seconds time, the terminal's own clock.
    ticks = (
        tables.terminal_ticks()
        .where(F.col("time").between(rng.start_s, rng.end_s + 59))
        .select("symbol", from_epoch_s("time").alias("ts"), "bid", "ask")
    )
    return terminal_spread_bars(bars, ticks, tables.instruments(), tz)


def run_terminal_spread_bars(
    spark: SparkSession, root: str, rng: TimeRange = FIRST_QUARTER_2024, tz: str = "UTC"
) -> DataFrame:
    """Terminal spread bars of the listed symbols for the range, times as UTC text."""
    utc_session(spark)
    return terminal_spread_bars_from_tables(FeedTables(spark, root), rng, tz)


TERMINAL_SPREAD_BARS_SQL = """
WITH s AS (SELECT symbol, date_trunc('minute', epoch_ms(time * 1000)) AS minute, avg(ask) - avg(bid) AS spread
           FROM terminal_ticks WHERE time BETWEEN {start_s} AND {end_s} + 59 GROUP BY 1, 2)
SELECT b.symbol AS SYMBOL, strftime(epoch_ms(b.time * 1000), '%Y.%m.%d %H:%M:%S') AS "TIME",
       b.open AS OPEN, b.high AS HIGH, b.low AS LOW, b.close AS CLOSE, b.tick_volume AS TICK_VOLUME,
       i.contract * coalesce(s.spread, b.high - b.low) AS SPREAD
FROM terminal_bars b JOIN instruments i ON i.symbol = b.symbol
LEFT JOIN s ON s.symbol = b.symbol AND s.minute = date_trunc('minute', epoch_ms(b.time * 1000))
WHERE b.time BETWEEN {start_s} AND {end_s}
"""


def terminal_spread_bars_sql(rng: TimeRange = FIRST_QUARTER_2024) -> str:
    """DuckDB SQL of :func:`run_terminal_spread_bars` (zone UTC)."""
    return TERMINAL_SPREAD_BARS_SQL.format(start_s=rng.start_s, end_s=rng.end_s)
