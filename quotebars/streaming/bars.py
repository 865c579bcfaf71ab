"""Streaming jobs over bars and spread bars.

* latest bars: every micro-batch keeps its last bar per ``(symbol, minute)``
  and appends it to a merge-on-read table; readers see the highest ``seq`` per
  key, so late revisions replace earlier versions whenever they arrive and a
  replayed micro-batch changes nothing;
* store append: every micro-batch is an insert-only load into a
  :class:`~quotebars.sinks.store.SpreadStore` under a load id derived from the
  batch id, so a replay after a restart writes nothing twice;
* spread bars: every micro-batch of landed bars or ticks recomputes the spread
  bars of the minutes it touched and upserts them the same way.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from quotebars import schemas
from quotebars.config import TimeRange
from quotebars.functions import floor_minute, from_epoch_ms
from quotebars.operators.dedupe import keep_last
from quotebars.operators.joins import choose_tick_feed
from quotebars.plans.public import PublicFeeds, backup_symbols, public_spread_detail
from quotebars.sinks.datasets import write_if_absent
from quotebars.operators.filters import to_spread_bars
from quotebars.sinks.store import SpreadStore
from quotebars.streaming.ticks import StreamPaths

#: The tick feed of each symbol, as chosen in a micro-batch.
FEEDS = "symbol string, feed string, batch_id long"

LATEST_BAR_COLUMNS = ["symbol", "minute", "seq", "datetime", "open", "high", "low", "close", "vol"]


def bar_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Public bars landing in ``source`` as a stream (declared schema)."""
    reader = spark.readStream.schema(schemas.QUOTE_BARS_RAW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _latest(bars: DataFrame) -> DataFrame:
    with_minute = bars.withColumn("minute", floor_minute(from_epoch_ms("datetime")))
    return keep_last(with_minute, ["symbol", "minute"], "seq").select(*LATEST_BAR_COLUMNS)


def start_latest_bars(spark: SparkSession, paths: StreamPaths, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain the latest bar per symbol and minute in ``paths.sink``."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _latest(batch).withColumn("batch_id", F.lit(batch_id)).write.mode("append").partitionBy(
            "batch_id"
        ).parquet(paths.sink)

    return (
        bar_stream(spark, paths.source, max_files_per_trigger)
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", paths.checkpoint)
        .start()
    )


def read_latest_bars(spark: SparkSession, sink: str) -> DataFrame:
    """The upserted table: the highest-``seq`` bar of every symbol and minute."""
    fields = [
        StructField("symbol", schemas.QUOTE_BARS_RAW["symbol"].dataType),
        StructField("minute", schemas.MINUTE_STATS["minute"].dataType),
        *[schemas.QUOTE_BARS_RAW[c] for c in LATEST_BAR_COLUMNS[2:]],
        StructField("batch_id", LongType()),
    ]
    try:
        rows = spark.read.schema(StructType(fields)).parquet(sink)
    except AnalysisException:
        return spark.createDataFrame([], StructType(fields[:-1]))
    return keep_last(rows.drop("batch_id"), ["symbol", "minute"], "seq")


def spread_bar_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Spread bars landing in ``source`` as a stream."""
    reader = spark.readStream.schema(schemas.SPREAD_BARS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def stream_load_id(name: str, run: str, batch_id: int) -> str:
    """The store load id of one micro-batch of a named stream with the checkpoint ``run``."""
    return f"{name}-{run}-{batch_id:012d}"


def _load_run(spark: SparkSession, checkpoint: str) -> str:
    """The id that a store load keeps beside its checkpoint; made on the first start."""
    own = spark.range(1).select(F.lit(uuid.uuid4().hex[:12]).alias("run"))
    return write_if_absent(own, f"{checkpoint.rstrip('/')}/load-run").first()["run"]


def start_store_append(
    spark: SparkSession,
    source: str,
    store: SpreadStore,
    checkpoint: str,
    name: str = "stream",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Insert-only load of each micro-batch of spread bars into ``store``.

    Load ids hold an id that lives beside the checkpoint, so a replayed batch is
    known again, while another stream, or a fresh checkpoint, under the same
    name loads its own rows.
    """
    run = _load_run(spark, checkpoint)

    def load(batch: DataFrame, batch_id: int) -> None:
        store.insert_new(batch, load_id=stream_load_id(name, run, batch_id))

    return (
        spread_bar_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def stream_new_row_counts(store: SpreadStore, checkpoint: str, name: str = "stream") -> DataFrame:
    """Per micro-batch and symbol of the stream with this name and checkpoint: rows it added (0 included)."""
    spark = store.spark
    prefix = f"{name}-{_load_run(spark, checkpoint)}-"
    parts = []
    for load_id in store.committed_loads():
        if load_id.startswith(prefix):
            batch_id = int(load_id.rsplit("-", 1)[1])
            parts.append(store.load_counts(load_id).select(F.lit(batch_id).cast("bigint").alias("batch_id"), "*"))
    if not parts:
        return spark.createDataFrame([], "batch_id bigint, SYMBOL string, new_rows bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def start_spread_bars(
    spark: SparkSession,
    feeds_root: str,
    bars_source: str,
    ticks_source: str,
    sink: str,
    checkpoint: str,
    rng: TimeRange,
    instruments: DataFrame,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """The public spread job kept up to date as bars and ticks land.

    Each micro-batch of either stream names the ``(symbol, minute)`` keys it
    touched; the job recomputes those minutes from what has landed (bars in
    ``bars_source``, ticks in ``ticks_source``, the backup feed in
    ``feeds_root``) and appends them, tagged with the batch id, to the
    merge-on-read result in ``sink/rows``.

    Work per micro-batch stays proportional to what it touched: the scans of
    landed bars and ticks are bounded to the touched time span (pushed into
    the Parquet scans), the symbols with primary ticks are kept as a small
    side table that each batch extends, and the feed choice of every symbol is
    kept per batch so that a symbol whose choice changes is recomputed whole.
    The backup feed is looked up in each micro-batch, so a symbol whose backup
    ticks arrive while the stream runs is recomputed with the next bar or tick.
    """
    lo_ms, hi_ms = rng.months_ms()
    minute = floor_minute(from_epoch_ms("datetime"))
    bars = bar_stream(spark, bars_source, max_files_per_trigger).select(
        "symbol", minute.alias("minute"), F.lit(False).alias("in_months")
    )
    ticks = (
        spark.readStream.schema(schemas.QUOTE_TICKS_RAW)
        .parquet(ticks_source)
        .where(F.col("datetime").isNotNull())
        .select("symbol", minute.alias("minute"), F.col("datetime").between(lo_ms, hi_ms - 1).alias("in_months"))
    )

    def refresh(batch: DataFrame, batch_id: int) -> None:
        # Symbols with primary ticks in the run's months: extended by this batch.
        batch.where("in_months").select("symbol").distinct().withColumn("batch_id", F.lit(batch_id)).write.mode(
            "append"
        ).parquet(f"{sink}/primary_symbols")
        primary = spark.read.parquet(f"{sink}/primary_symbols").select("symbol").distinct()
        backup = backup_symbols(PublicFeeds(instruments, None, None, _backup(spark, feeds_root)), rng)
        # Written first, so that every step below sees one choice even if the backup feed grows meanwhile.
        choice = choose_tick_feed(instruments, primary, backup).select("symbol", "feed").withColumn("batch_id", F.lit(batch_id))
        choice.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{sink}/feeds")
        chosen = spark.read.schema(FEEDS).parquet(f"{sink}/feeds").where(F.col("batch_id") == batch_id)
        flags = instruments.join(chosen.drop("batch_id"), "symbol")
        changed = flags.select("symbol", "feed").join(_previous_feeds(spark, sink, batch_id), ["symbol", "feed"], "left_anti")

        bars_all = spark.read.schema(schemas.QUOTE_BARS_RAW).parquet(bars_source)
        redo = bars_all.join(changed.select("symbol"), "symbol", "left_semi").select("symbol", minute.alias("minute"))
        keys = batch.select("symbol", "minute").unionByName(redo).distinct()
        span = keys.agg(F.min("minute").alias("lo"), F.max("minute").alias("hi")).first()
        if span["lo"] is not None:
            lo = int(span["lo"].timestamp() * 1000)
            hi = int(span["hi"].timestamp() * 1000) + 60_000

            def only(df: DataFrame) -> DataFrame:
                bounded = df.where((F.col("datetime") >= lo) & (F.col("datetime") < hi))
                return bounded.withColumn("minute", minute).join(keys, ["symbol", "minute"], "left_semi").drop("minute")

            part = PublicFeeds(
                instruments,
                only(bars_all),
                only(spark.read.schema(schemas.QUOTE_TICKS_RAW).parquet(ticks_source)),
                _backup(spark, feeds_root).join(keys.select("symbol").distinct(), "symbol", "left_semi"),
            )
            rows = to_spread_bars(public_spread_detail(part, rng, flags))
            rows.withColumn("batch_id", F.lit(batch_id)).write.mode("append").partitionBy("batch_id").parquet(
                f"{sink}/rows"
            )

    return bars.unionByName(ticks).writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint).start()


def _backup(spark: SparkSession, feeds_root: str) -> DataFrame:
    return spark.read.parquet(f"{feeds_root.rstrip('/')}/backup_ticks.parquet")


def _previous_feeds(spark: SparkSession, sink: str, batch_id: int) -> DataFrame:
    """Feed choice per symbol as of the last earlier micro-batch."""
    try:
        rows = spark.read.schema(FEEDS).parquet(f"{sink}/feeds")
    except AnalysisException:
        return spark.createDataFrame([], "symbol string, feed string")
    earlier = rows.where(F.col("batch_id") < batch_id)
    return keep_last(earlier, ["symbol"], "batch_id").select("symbol", "feed")


def read_spread_bars(spark: SparkSession, sink: str) -> DataFrame:
    """The continuously maintained spread bars: the latest version of each key."""
    try:
        rows = spark.read.schema(StructType([*schemas.SPREAD_BARS.fields, StructField("batch_id", LongType())])).parquet(
            f"{sink}/rows"
        )
    except AnalysisException:
        return spark.createDataFrame([], schemas.SPREAD_BARS)
    return keep_last(rows, schemas.SPREAD_KEY, "batch_id").select(*schemas.SPREAD_COLUMNS)
