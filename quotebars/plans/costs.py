"""Trading cost by asset class, symbol and month, with totals at every level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotebars import schemas
from quotebars.config import FIRST_QUARTER_2024, TimeRange, utc_session
from quotebars.plans.public import PublicFeeds, public_spread_bars, with_public_spread_bars_sql
from quotebars.sources.feeds import FeedTables

#: What a row of the overview covers, by name.
LEVELS = {
    "symbol_month": ["asset_class", "SYMBOL", "month"],
    "symbol": ["asset_class", "SYMBOL"],
    "class_month": ["asset_class", "month"],
    "class": ["asset_class"],
    "month": ["month"],
    "all": [],
}


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))


def trading_cost_overview(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """The spread of each bar in ten-thousandths of the traded value, summed up at all :data:`LEVELS`.

    ``bars`` are spread bars, ``instruments`` has ``symbol, contract,
    asset_class``.  Bars without a spread, or without a positive value, do not
    count.  Sums per symbol and month are made first and every level is added
    up from those in one pass, so a mean is always that of the bars themselves.
    """
    value = F.col("contract") * F.col("CLOSE")
    listed = instruments.select(F.col("symbol").alias("SYMBOL"), "contract", "asset_class")
    priced = bars.join(listed, "SYMBOL").where(_finite(F.col("SPREAD")) & _finite(value) & (value > 0))
    month = F.translate(F.substring("TIME", 1, 7), ".", "-").alias("month")
    cost = 10_000 * F.col("SPREAD") / value
    monthly = priced.groupBy("asset_class", "SYMBOL", month).agg(F.count(F.lit(1)).alias("n"), F.sum(cost).alias("total"), F.max(cost).alias("most"))
    keys = LEVELS["symbol_month"]
    number = {sum(4 >> i for i, c in enumerate(keys) if c not in named): level for level, named in LEVELS.items()}
    level = F.element_at(F.create_map(*(F.lit(x) for pair in number.items() for x in pair)), F.grouping_id().cast("int"))
    return (
        monthly.withColumn("name", F.col("SYMBOL"))
        .groupingSets([[F.col(c) for c in named] for named in LEVELS.values()], *keys)
        .agg(
            level.alias("level"), F.sum("n").alias("bars"), F.count_distinct("name").alias("symbols"),
            (F.sum("total") / F.sum("n")).alias("mean_cost"), F.max("most").alias("max_cost"),
        )
        .select("level", *keys, "bars", "symbols", "mean_cost", "max_cost")
    )


def run_trading_cost_overview(spark: SparkSession, root: str, rng: TimeRange = FIRST_QUARTER_2024) -> DataFrame:
    """Cost of trading each listed symbol over the range."""
    tables = FeedTables(utc_session(spark), root)
    bars = public_spread_bars(PublicFeeds.from_tables(tables), rng)
    return trading_cost_overview(bars, tables.raw("instruments", schemas.INSTRUMENTS_RAW))


TRADING_COST_OVERVIEW_SQL = """
, c AS (SELECT asset_class, psb.SYMBOL, replace(substr("TIME", 1, 7), '.', '-') AS month, 10000 * SPREAD / (contract * CLOSE) AS cost
        FROM psb JOIN instruments i ON i.symbol = psb.SYMBOL WHERE isfinite(SPREAD) AND isfinite(contract * CLOSE) AND contract * CLOSE > 0)
SELECT 'symbol_month' AS level, asset_class, SYMBOL, month, count(*) AS bars, count(DISTINCT SYMBOL) AS symbols, avg(cost) AS mean_cost, max(cost) AS max_cost FROM c GROUP BY ALL
UNION ALL SELECT 'symbol', asset_class, SYMBOL, NULL, count(*), count(DISTINCT SYMBOL), avg(cost), max(cost) FROM c GROUP BY ALL
UNION ALL SELECT 'class_month', asset_class, NULL, month, count(*), count(DISTINCT SYMBOL), avg(cost), max(cost) FROM c GROUP BY ALL
UNION ALL SELECT 'class', asset_class, NULL, NULL, count(*), count(DISTINCT SYMBOL), avg(cost), max(cost) FROM c GROUP BY ALL
UNION ALL SELECT 'month', NULL, NULL, month, count(*), count(DISTINCT SYMBOL), avg(cost), max(cost) FROM c GROUP BY ALL
UNION ALL SELECT 'all', NULL, NULL, NULL, count(*), count(DISTINCT SYMBOL), avg(cost), max(cost) FROM c HAVING count(*) > 0
"""


def trading_cost_overview_sql(rng: TimeRange = FIRST_QUARTER_2024) -> str:
    """DuckDB SQL of :func:`run_trading_cost_overview`, one ``GROUP BY`` for each level."""
    return with_public_spread_bars_sql(TRADING_COST_OVERVIEW_SQL, rng)
