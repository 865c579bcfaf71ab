"""Tables built live from the tick stream, corrected however late a tick comes.

Each micro-batch is reduced to small rows that can be merged with stored ones:
partial one-minute bars, or the spells of a day in which a symbol was quoted.
The days a micro-batch touches are merged and replaced together, so readers
never see half of one.  The marker that switches them over names the
micro-batch, so a replay after a restart counts no tick twice.  No tick is
dropped and no state is kept besides the tables themselves.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quotebars import schemas
from quotebars.functions import floor_minute, from_epoch_ms, nan_to_null
from quotebars.sinks.datasets import write_if_absent
from quotebars.sinks.folders import FolderSet
from quotebars.streaming.ticks import StreamPaths, tick_stream

#: A symbol without a tick for so long starts a new session.
SESSION_GAP_MS = 600_000


def start_merged(
    spark: SparkSession, paths: StreamPaths, schema: StructType, reduce: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame], max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep a table of merged rows in ``paths.sink`` up to date with the ticks that land in ``paths.source``.

    ``reduce`` turns ticks with a known time into rows of ``schema``, which
    has a ``day``; ``merge`` combines the rows of whole days.  One stream
    writes to a table at a time.
    """
    folders = FolderSet(spark, paths.sink)
    own = spark.range(1).select(F.lit(uuid.uuid4().hex[:12]).alias("run"))
    run = write_if_absent(own, f"{paths.checkpoint.rstrip('/')}/table-run").first()["run"]

    def update(batch: DataFrame, batch_id: int) -> None:
        state = folders.state()
        last_run, _, last_batch = state.last_update.partition(" ")
        if last_run == run and int(last_batch) >= batch_id:
            return
        staged = folders.write(reduce(batch.where(F.col("datetime").isNotNull())), "day")
        fresh = spark.read.schema(schema).parquet(f"{folders.path}/data/{staged}").select(*schema.names)
        days = [r["day"] for r in fresh.select("day").distinct().collect()]
        known = [day for day in days if day in state.folders]
        changed = dict.fromkeys(days, staged)
        if known:  # only days with stored rows need a merge
            both = folders.read(schema, state, known).unionByName(fresh.where(F.col("day").isin(known)))
            changed |= dict.fromkeys(known, folders.write(merge(both), "day"))
        folders.commit(state, changed, f"{run} {batch_id}")

    ticks = tick_stream(spark, paths.source, max_files_per_trigger)
    return ticks.writeStream.foreachBatch(update).option("checkpointLocation", paths.checkpoint).start()


# ---- one-minute bars ---------------------------------------------------------


def partial_bars(ticks: DataFrame) -> DataFrame:
    """Ticks as mergeable minute bars; prices are bids."""
    bid, ask = nan_to_null("bid"), nan_to_null("ask")
    quote = F.when(bid.isNotNull(), F.struct(F.col("datetime").alias("at"), "seq", bid.alias("bid")))
    minute = floor_minute(from_epoch_ms("datetime"))
    return ticks.groupBy("symbol", minute.alias("minute")).agg(
        F.min(quote).alias("first"), F.max(quote).alias("last"), F.max(bid).alias("high"), F.min(bid).alias("low"),
        F.sum(bid).alias("bid_sum"), F.count(bid).alias("bids"), F.sum(ask).alias("ask_sum"), F.count(ask).alias("asks"),
        F.count(F.lit(1)).alias("ticks"),
    ).withColumn("day", F.date_format("minute", "yyyy-MM-dd")).select(*schemas.PARTIAL_BARS.names)


def merge_bars(parts: DataFrame) -> DataFrame:
    """Partial bars of the same symbol and minute as one."""
    how = {"first": F.min, "last": F.max, "high": F.max, "low": F.min}
    values = [c for c in schemas.PARTIAL_BARS.names if c not in ("symbol", "day", "minute")]
    return parts.groupBy("symbol", "day", "minute").agg(*(how.get(c, F.sum)(c).alias(c) for c in values)).select(*schemas.PARTIAL_BARS.names)


def start_live_bars(spark: SparkSession, paths: StreamPaths, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """One-minute bars from primary ticks as they land; read them with :func:`read_live_bars`."""
    return start_merged(spark, paths, schemas.PARTIAL_BARS, partial_bars, merge_bars, max_files_per_trigger)


def read_live_bars(spark: SparkSession, sink: str) -> DataFrame:
    """Bars of all minutes with a bid: prices, the mean spread, and the number of ticks."""
    folders = FolderSet(spark, sink)
    spread = F.try_divide("ask_sum", "asks") - F.try_divide("bid_sum", "bids")
    return folders.read(schemas.PARTIAL_BARS, folders.state()).where("bids > 0").select(
        "symbol", "minute", F.col("first.bid").alias("open"), "high", "low", F.col("last.bid").alias("close"),
        spread.alias("spread"), F.col("ticks").alias("tick_count"),
    )


# ---- quoting sessions ----------------------------------------------------------


def _joined(spells: DataFrame, keys: list[str]) -> DataFrame:
    """Spells less than a session gap apart as one."""
    in_order = Window.partitionBy(*keys).orderBy("first", "last")
    quiet_since = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    numbered = spells.withColumn("opens", F.coalesce((F.col("first") - quiet_since >= SESSION_GAP_MS).cast("int"), F.lit(0)))
    numbered = numbered.withColumn("session", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "session").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("ticks").alias("ticks")).drop("session")


def merge_spells(spells: DataFrame) -> DataFrame:
    """Spells of the same symbol and day, joined where no long pause lies between them."""
    return _joined(spells, ["symbol", "day"]).select(*schemas.QUOTED_SPELLS.names)


def daily_spells(ticks: DataFrame) -> DataFrame:
    """Ticks as spells within a day; ticks of one minute are never a session gap apart, so they are counted first."""
    minutes = ticks.groupBy("symbol", floor_minute(from_epoch_ms("datetime")).alias("minute")).agg(
        F.min("datetime").alias("first"), F.max("datetime").alias("last"), F.count(F.lit(1)).alias("ticks")
    )
    return merge_spells(minutes.withColumn("day", F.date_format("minute", "yyyy-MM-dd")))


def start_quoting_sessions(spark: SparkSession, paths: StreamPaths, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """The spells in which each symbol is quoted, as ticks land; read them with :func:`read_quoting_sessions`."""
    return start_merged(spark, paths, schemas.QUOTED_SPELLS, daily_spells, merge_spells, max_files_per_trigger)


def read_quoting_sessions(spark: SparkSession, sink: str) -> DataFrame:
    """One row per symbol and session; spells that go on after midnight are joined here."""
    folders = FolderSet(spark, sink)
    sessions = _joined(folders.read(schemas.QUOTED_SPELLS, folders.state()), ["symbol"])
    return sessions.select("symbol", from_epoch_ms("first").alias("session_start"), from_epoch_ms("last").alias("session_end"), "ticks")
