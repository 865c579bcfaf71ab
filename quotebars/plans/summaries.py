"""Stored summaries that new data is added to: quantile sketches of the tick spread, and daily figures of a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotebars import schemas
from quotebars.config import FIRST_QUARTER_2024, TimeRange, utc_session, work_dir
from quotebars.functions import from_epoch_ms, nan_to_null
from quotebars.plans.public import PublicFeeds, public_spread_bars, with_public_spread_bars_sql
from quotebars.sinks.folders import FolderSet
from quotebars.sinks.store import SpreadStore
from quotebars.sources.feeds import FeedTables

#: Size of a quantile sketch: at most about 40 kB, and ranks within 0.3 % of all values but for one case in a hundred.
SKETCH_SIZE = 2000


class SpreadSketches:
    """One quantile sketch of the tick spread per symbol and UTC day, kept by month.

    Sketches of any days merge into one of the same accuracy, so quantiles of
    every period follow without the ticks.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folders = FolderSet(spark, path)

    def read(self) -> DataFrame:
        return self.folders.read(schemas.SPREAD_SKETCHES, self.folders.state())

    def add(self, ticks: DataFrame, load_id: str) -> None:
        """Add raw primary ticks to the days they belong to.

        Only stored sketches are read, not their ticks.  A load that was the
        last to be added is not added again.
        """
        state = self.folders.state()
        if state.last_update == load_id:
            return
        finite = lambda c: F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
        day = F.date_format(from_epoch_ms("datetime"), "yyyy-MM-dd").alias("day")
        quoted = ticks.where(F.col("datetime").isNotNull() & finite("bid") & finite("ask"))
        fresh = quoted.groupBy("symbol", day).agg(F.kll_sketch_agg_double(F.col("ask") - F.col("bid"), F.lit(SKETCH_SIZE)).alias("sketch"))
        staged = self.folders.write(fresh.withColumn("month", F.substring("day", 1, 7)), "month")
        new = self.folders.spark.read.schema(schemas.SPREAD_SKETCHES).parquet(f"{self.folders.path}/data/{staged}").select(*schemas.SPREAD_SKETCHES.names)
        months = [r[0] for r in new.select(F.substring("day", 1, 7)).distinct().collect()]
        if any(m in state.folders for m in months):
            both = self.folders.read(schemas.SPREAD_SKETCHES, state, months).unionByName(new)
            merged = both.groupBy("symbol", "day").agg(F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
            staged = self.folders.write(merged.withColumn("month", F.substring("day", 1, 7)), "month")
        self.folders.commit(state, dict.fromkeys(months, staged), load_id)

    def quantiles(self) -> DataFrame:
        """Number of spreads, median and 99th percentile per symbol, for each month and for ``all`` days."""
        periods = F.explode(F.array(F.substring("day", 1, 7), F.lit("all"))).alias("period")
        merged = self.read().select("symbol", periods, "sketch").groupBy("symbol", "period").agg(
            F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch")
        )
        at = lambda q: F.kll_sketch_get_quantile_double("sketch", F.lit(q))
        return merged.select("symbol", "period", F.kll_sketch_get_n_double("sketch").alias("n"), at(0.5).alias("p50"), at(0.99).alias("p99"))


def run_tick_spread_quantile_store(spark: SparkSession, root: str) -> DataFrame:
    """Spread quantiles from stored sketches; the ticks are added in two loads, the late ones last."""
    ticks = FeedTables(utc_session(spark), root).quote_ticks()
    sketches = SpreadSketches(spark, f"{work_dir(spark, 'spread-sketches')}/store")
    middle = ticks.agg(F.expr("(min(seq) + max(seq)) div 2")).first()[0] or 0
    sketches.add(ticks.where(F.col("seq") <= middle), "first")
    sketches.add(ticks.where(F.col("seq") > middle), "second")
    return sketches.quantiles()


class DailySummary:
    """Bars, spread and volume per symbol and day of a :class:`SpreadStore`, brought up to date after each load.

    ``last_load`` is the number of the latest load that added rows to a day.
    The summary remembers the last load it reflects, so one that was stopped
    between store and summary is caught up by running it again.
    """

    def __init__(self, store: SpreadStore, path: str):
        self.store = store
        self.folders = FolderSet(store.spark, path)

    def read(self) -> DataFrame:
        return self.folders.read(schemas.DAILY_SUMMARY, self.folders.state())

    def _write(self, rows: DataFrame) -> str:
        return self.folders.write(rows.select(*schemas.DAILY_SUMMARY.names).withColumn("month", F.substring("day", 1, 7)), "month")

    def _months(self, rows: DataFrame) -> list[str]:
        return [r[0] for r in rows.select(F.substring("day", 1, 7)).distinct().collect()]

    @staticmethod
    def of(bars: DataFrame, load: int) -> DataFrame:
        """The summary of some bars, as left by load number ``load``."""
        spread = nan_to_null("SPREAD")
        return bars.groupBy("SYMBOL", F.substring("TIME", 1, 10).alias("day")).agg(
            F.count(F.lit(1)).alias("bars"), F.avg(spread).alias("mean_spread"), F.max(spread).alias("max_spread"),
            F.coalesce(F.sum("TICK_VOLUME"), F.lit(0)).alias("tick_volume"), F.lit(load).alias("last_load"),
        )

    def build(self) -> None:
        """Summarise the whole store as load 0, unless that was done before."""
        state = self.folders.state()
        if state.version == 0:
            rows = self._write(self.of(self.store.read(), 0))
            stored = self.folders.spark.read.schema(schemas.DAILY_SUMMARY).parquet(f"{self.folders.path}/data/{rows}")
            self.folders.commit(state, dict.fromkeys(self._months(stored), rows), "0")

    def load(self, batch: DataFrame, number: int) -> None:
        """Insert ``batch`` into the store as load ``number`` and recompute the days that got new rows."""
        load_id = f"daily-{number:06d}"
        self.store.insert_new(batch, load_id=load_id)
        state = self.folders.state()
        if int(state.last_update) >= number:
            return
        day = F.substring("TIME", 1, 10).alias("day")
        touched = self.store.load_rows(load_id).select("SYMBOL", day).distinct()
        span = touched.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
        changed = {}
        if span["first"] is not None:
            bars = self.store.read().where(F.col("TIME").between(span["first"], span["last"] + chr(0x10FFFF)))
            again = bars.withColumn("day", day).join(touched, ["SYMBOL", "day"], "left_semi")
            months = self._months(touched)
            kept = self.folders.read(schemas.DAILY_SUMMARY, state, months).join(touched, ["SYMBOL", "day"], "left_anti")
            changed = dict.fromkeys(months, self._write(kept.unionByName(self.of(again, number))))
        self.folders.commit(state, changed, str(number))


def run_maintained_daily_summary(spark: SparkSession, root: str, rng: TimeRange = FIRST_QUARTER_2024) -> DataFrame:
    """The daily summary of the stored bars after three monthly loads of the public job's bars."""
    tables, work = FeedTables(utc_session(spark), root), work_dir(spark, "daily-summary")
    public_spread_bars(PublicFeeds.from_tables(tables), rng).write.parquet(f"{work}/bars")
    bars = spark.read.schema(schemas.SPREAD_BARS).parquet(f"{work}/bars")
    summary = DailySummary(SpreadStore(spark, f"{work}/store", base=tables.path("spread_store")), f"{work}/summary")
    summary.build()
    for number, month in enumerate(rng.month_keys(), 1):
        summary.load(bars.where(F.col("TIME").startswith(month.replace("-", "."))), number)
    return summary.read()


MAINTAINED_DAILY_SUMMARY_SQL = """
, fresh AS (SELECT * FROM psb p WHERE NOT EXISTS (SELECT 1 FROM spread_store s WHERE s.SYMBOL = p.SYMBOL AND s."TIME" = p."TIME")),
every AS (SELECT SYMBOL, "TIME", SPREAD, TICK_VOLUME, 0 AS load FROM spread_store
          UNION ALL SELECT SYMBOL, "TIME", SPREAD, TICK_VOLUME, substr("TIME", 6, 2)::INT FROM fresh)
SELECT SYMBOL, substr("TIME", 1, 10) AS day, count(*) AS bars,
       avg(SPREAD) FILTER (WHERE isfinite(SPREAD) OR isinf(SPREAD)) AS mean_spread,
       max(SPREAD) FILTER (WHERE isfinite(SPREAD) OR isinf(SPREAD)) AS max_spread,
       coalesce(sum(TICK_VOLUME), 0)::BIGINT AS tick_volume, max(load)::INT AS last_load
FROM every GROUP BY 1, 2
"""


def maintained_daily_summary_sql() -> str:
    """DuckDB SQL of :func:`run_maintained_daily_summary` for the first quarter of 2024."""
    return with_public_spread_bars_sql(MAINTAINED_DAILY_SUMMARY_SQL)
