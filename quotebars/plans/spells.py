"""Spells in which the public price stood still, and what the broker quoted meanwhile.

Both steps work in blocks of time, so a busy symbol is spread over many tasks:
a quote is compared with the one before it, which may lie in an earlier block,
and a spell meets the broker's quotes in every block that it touches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotebars.config import utc_session
from quotebars.functions import from_epoch_ms
from quotebars.sources.feeds import FeedTables

BLOCK_MS = 3_600_000

#: A price that stands still for less is no spell.
LEAST_SPELL_MS = 120_000


def _block(at: str) -> Column:
    return F.floor(F.col(at) / BLOCK_MS)


def with_neighbour(rows: DataFrame, name: str, value: Column, ahead: bool = False) -> DataFrame:
    """``rows`` (``symbol, at, seq``, ...) with ``value`` of the symbol's row before, or after with ``ahead``, in order of ``at`` and ``seq``.

    Inside a block a window finds the neighbour; a block's outer row takes it
    from the nearest block that has rows, over one summary row per block.
    """
    step = F.lead if ahead else F.lag
    cut = rows.withColumn("block", _block("at")).withColumn("__value", value)
    inside = Window.partitionBy("symbol", "block").orderBy("at", "seq")
    edge = (F.min_by if ahead else F.max_by)("__value", F.struct("at", "seq"))
    blocks = cut.groupBy("symbol", "block").agg(edge.alias("edge"))
    outer = blocks.select("symbol", "block", step("edge").over(Window.partitionBy("symbol").orderBy("block")).alias("__outer"))
    return (
        cut.withColumn("__inner", step("__value").over(inside))
        .join(outer, ["symbol", "block"])
        .withColumn(name, F.coalesce("__inner", "__outer"))
        .drop("block", "__value", "__inner", "__outer")
    )


def frozen_price_spells(public: DataFrame, broker: DataFrame, least_ms: int = LEAST_SPELL_MS) -> DataFrame:
    """Spells of at least ``least_ms`` without a change of the public quote, with the broker's quotes inside them.

    ``public`` has ``symbol, at, seq, bid, ask`` and ``broker`` has ``symbol,
    at, bid``, times in epoch milliseconds.  A spell ends with the first quote
    at another price, so silence counts as standing still; a symbol's last
    price has no end and is no spell.
    """
    price = F.struct("bid", "ask")
    changes = with_neighbour(public, "before", price).where(~price.eqNullSafe(F.col("before"))).drop("before")
    spells = with_neighbour(changes, "until", F.col("at"), ahead=True).where(F.col("until") - F.col("at") >= least_ms)
    spells = spells.select("symbol", F.col("at").alias("since"), "until", "bid", "ask")

    blocks = F.explode(F.sequence(_block("since"), _block("until"))).alias("block")
    cut = spells.select("symbol", "since", "until", blocks)
    quotes = broker.select("symbol", _block("at").alias("block"), "at", F.col("bid").alias("price"))
    inside = cut.join(quotes, ["symbol", "block"]).where((F.col("at") > F.col("since")) & (F.col("at") < F.col("until")))
    seen = inside.groupBy("symbol", "since").agg(F.count(F.lit(1)).alias("n"), F.min("price").alias("low"), F.max("price").alias("high"))
    return spells.join(seen, ["symbol", "since"], "left").select(
        "symbol", from_epoch_ms("since").alias("spell_start"), from_epoch_ms("until").alias("spell_end"), "bid", "ask",
        F.coalesce("n", F.lit(0)).alias("broker_quotes"), F.col("low").alias("broker_low"), F.col("high").alias("broker_high"),
    )


def run_frozen_price_spells(spark: SparkSession, root: str) -> DataFrame:
    """Spells of two minutes or more without a new public price."""
    tables = FeedTables(utc_session(spark), root)
    finite: Callable[[str], Column] = lambda c: F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    public = tables.quote_ticks().where(F.col("datetime").isNotNull() & finite("bid") & finite("ask"))
    broker = tables.terminal_ticks().where(finite("bid") & finite("ask") & (F.col("bid") != 0) & (F.col("ask") != 0))
    return frozen_price_spells(
        public.select("symbol", F.col("datetime").alias("at"), "seq", "bid", "ask"), broker.select("symbol", F.col("time_msc").alias("at"), "bid")
    )


FROZEN_PRICE_SPELLS_SQL = """
WITH q AS (SELECT *, lag(bid) OVER w AS b, lag(ask) OVER w AS a FROM quote_ticks
           WHERE datetime IS NOT NULL AND isfinite(bid) AND isfinite(ask) WINDOW w AS (PARTITION BY symbol ORDER BY datetime, seq)),
c AS (SELECT symbol, datetime AS since, bid, ask, lead(datetime) OVER (PARTITION BY symbol ORDER BY datetime, seq) AS until
      FROM q WHERE b IS NULL OR b <> bid OR a <> ask),
s AS (SELECT * FROM c WHERE until - since >= 120000),
t AS (SELECT * FROM terminal_ticks WHERE isfinite(bid) AND isfinite(ask) AND bid <> 0 AND ask <> 0)
SELECT s.symbol, epoch_ms(since) AS spell_start, epoch_ms(until) AS spell_end, s.bid, s.ask,
       count(t.bid) AS broker_quotes, min(t.bid) AS broker_low, max(t.bid) AS broker_high
FROM s LEFT JOIN t ON t.symbol = s.symbol AND t.time_msc > since AND t.time_msc < until GROUP BY s.symbol, since, until, s.bid, s.ask
"""
