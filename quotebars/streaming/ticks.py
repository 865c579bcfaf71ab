"""Streaming jobs over the primary and backup tick feeds.

Sources are folders of landed Parquet files read with a declared schema;
each query keeps its progress in a checkpoint folder, and results go to
Spark's file sink, whose commit log makes every micro-batch land exactly
once even when a batch is replayed after a restart.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from quotebars import schemas
from quotebars.functions import from_epoch_ms, nan_to_null, parse_utc
from quotebars.operators.aggregates import tick_minute_stats

# How far behind the newest quote a tick may arrive and still count.
TICK_LATENESS = "6 hours"
TICK_LATENESS_MS = 6 * 3600 * 1000


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job reads, writes and keeps its progress."""

    source: str
    sink: str
    checkpoint: str


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None):
    """Start a stateful query with ``partitions`` state partitions.

    A stateful query fixes its number of state partitions (the session's
    shuffle partitions) when it first starts and keeps it in its checkpoint;
    the setting is applied only while the query starts, and restarts reuse
    what the checkpoint recorded.
    """
    if partitions is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def tick_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Primary ticks landing in ``source`` as a stream (declared schema)."""
    reader = spark.readStream.schema(schemas.QUOTE_TICKS_RAW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def streaming_tick_minute_stats(ticks: DataFrame, lateness: str = TICK_LATENESS) -> DataFrame:
    """Minute statistics of a tick stream, each minute emitted once when final.

    Event time is the quote time; the watermark trails the newest quote seen
    in earlier micro-batches by ``lateness``.  A row whose ``symbol`` is NULL
    is a heartbeat: it advances event time and is not counted, which lets a
    quiet feed close its last minutes.
    """
    timed = ticks.where(F.col("datetime").isNotNull()).select(
        "symbol",
        from_epoch_ms("datetime").alias("ts"),
        nan_to_null("bid").alias("bid"),
        nan_to_null("ask").alias("ask"),
        nan_to_null("vol").alias("vol"),
    )
    # The heartbeat filter mentions the event-time column so that the optimizer
    # keeps it above the watermark (filters on other columns are pushed below
    # it, and the heartbeat would then never move event time).
    watermarked = timed.withWatermark("ts", lateness).where(F.col("symbol").isNotNull() | F.col("ts").isNull())
    stats = watermarked.groupBy("symbol", F.window("ts", "1 minute").alias("w")).agg(
        (F.avg("ask") - F.avg("bid")).alias("spread_tick"),
        F.count(F.lit(1)).alias("tick_count"),
        F.coalesce(F.sum("vol"), F.lit(0.0)).alias("tick_vol_sum"),
    )
    return stats.select("symbol", F.col("w.start").alias("minute"), "spread_tick", "tick_count", "tick_vol_sum")


def start_tick_minute_stats(
    spark: SparkSession,
    paths: StreamPaths,
    max_files_per_trigger: int | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Run :func:`streaming_tick_minute_stats` into a Parquet sink (append mode).

    ``partitions`` sets the number of state partitions on the first start.
    """
    stats = streaming_tick_minute_stats(tick_stream(spark, paths.source, max_files_per_trigger))
    with state_partitions(spark, partitions):
        return (
            stats.writeStream.format("parquet")
            .outputMode("append")
            .option("checkpointLocation", paths.checkpoint)
            .start(paths.sink)
        )


def start_tick_dedupe(
    spark: SparkSession,
    paths: StreamPaths,
    max_files_per_trigger: int | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Drop re-delivered tick records (same ``seq``) from the stream.

    The set of seen ``seq`` values lives in the checkpointed state store, so
    a restart neither re-emits nor loses records.  Rows with a NULL time are
    kept.  ``partitions`` sets the number of state partitions on the first
    start.
    """
    ticks = tick_stream(spark, paths.source, max_files_per_trigger)
    with state_partitions(spark, partitions):
        return (
            ticks.dropDuplicates(["seq"])
            .writeStream.format("parquet")
            .outputMode("append")
            .option("checkpointLocation", paths.checkpoint)
            .start(paths.sink)
        )


def late_tick_split(batch: DataFrame, newest_before_ms: int | None, lateness_ms: int = TICK_LATENESS_MS) -> DataFrame:
    """Rows of a micro-batch more than ``lateness_ms`` behind the newest earlier quote."""
    if newest_before_ms is None:
        return batch.limit(0)
    return batch.where(F.col("datetime") < F.lit(newest_before_ms - lateness_ms))


def start_late_tick_quarantine(
    spark: SparkSession, paths: StreamPaths, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Side output of ticks that arrive too late for the streaming minute statistics.

    Spark drops a row from a windowed aggregation when its event time is
    behind the watermark of the previous micro-batch, i.e. more than the
    allowed lateness behind the newest quote of the micro-batches before
    that one.  This job applies the same rule with the same trigger settings,
    so it quarantines exactly the rows the statistics leave out.  The newest
    quote time of each micro-batch is kept as one small row next to the
    quarantine, so a restart resumes it.
    """
    marks = f"{paths.sink}/_progress"
    rows = f"{paths.sink}/rows"

    def handle(batch: DataFrame, batch_id: int) -> None:
        try:
            earlier = (
                spark.read.schema("batch_id long, newest long")
                .parquet(marks)
                .where(F.col("batch_id") < batch_id - 1)
            )
            newest_before = earlier.agg(F.max("newest")).first()[0]
        except AnalysisException:
            newest_before = None
        late = late_tick_split(batch, newest_before).withColumn("batch_id", F.lit(batch_id))
        # A replayed micro-batch rewrites only its own partition.
        late.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(rows)
        newest = batch.agg(F.max("datetime")).first()[0]
        spark.createDataFrame([(batch_id, newest)], "batch_id long, newest long").write.mode("append").parquet(marks)

    ticks = tick_stream(spark, paths.source, max_files_per_trigger)
    return ticks.writeStream.foreachBatch(handle).option("checkpointLocation", paths.checkpoint).start()


def read_late_tick_quarantine(spark: SparkSession, sink: str) -> DataFrame:
    """The quarantined late ticks (each micro-batch's partition written once)."""
    schema = StructType([*schemas.QUOTE_TICKS_RAW.fields, StructField("batch_id", LongType())])
    try:
        return spark.read.schema(schema).parquet(f"{sink}/rows").drop("batch_id")
    except AnalysisException:
        return spark.createDataFrame([], schemas.QUOTE_TICKS_RAW)


def backup_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The backup feed landing in ``source`` as a stream (text times)."""
    reader = spark.readStream.schema(schemas.BACKUP_TICKS_RAW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_backup_ticks_parse(
    spark: SparkSession, paths: StreamPaths, quarantine: str, max_files_per_trigger: int | None = None
) -> tuple[StreamingQuery, StreamingQuery]:
    """Parse backup ticks as they arrive; unreadable times go to a quarantine sink.

    Two queries over the same source, each with its own checkpoint and an
    exactly-once file sink: readable rows ``(symbol, ts, bid, ask)`` and the
    quarantine with the raw values.
    """
    raw = backup_stream(spark, paths.source, max_files_per_trigger)
    parsed = raw.select(
        "symbol",
        F.col("datetime").alias("raw_time"),
        parse_utc("datetime").alias("ts"),
        "bid",
        "ask",
    )
    good = parsed.where(F.col("ts").isNotNull()).select(
        "symbol", "ts", nan_to_null("bid").alias("bid"), nan_to_null("ask").alias("ask")
    )
    bad = parsed.where(F.col("ts").isNull()).select("symbol", "raw_time", "bid", "ask")
    q_good = good.writeStream.format("parquet").option("checkpointLocation", paths.checkpoint).start(paths.sink)
    q_bad = (
        bad.writeStream.format("parquet")
        .option("checkpointLocation", paths.checkpoint + "-quarantine")
        .start(quarantine)
    )
    return q_good, q_bad


def batch_tick_minute_stats(ticks_raw: DataFrame) -> DataFrame:
    """The batch form of the streaming statistics, for comparison."""
    from quotebars.sources.feeds import normalize_ticks

    return tick_minute_stats(normalize_ticks(ticks_raw))
