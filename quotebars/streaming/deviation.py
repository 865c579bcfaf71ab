"""The broker's quotes against the public feed while both stream in.

A broker quote is compared with the latest public quote of the minute before
it, so a minute needs its own quotes and the last public one of the minute
before.  Each public quote is therefore handed to its own minute and, as a
candidate, to the next; of the candidates only the latest is kept.  The state
of a busy symbol is spread over tasks by minute, and the watermark, which
follows the slower of the two streams, closes a minute once and forgets it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotebars import schemas
from quotebars.functions import floor_minute, from_epoch_ms
from quotebars.plans.history import QUOTE_AGE_MS, broker_mids, public_mids
from quotebars.streaming.ticks import state_partitions, tick_stream

#: Feeds deliver one hour after the other, the quotes of an hour in any order; a
#: public quote also enters the next minute.
LATENESS = "61 minutes"

_SEEN = "struct<at: bigint, mid: double, quotes: bigint, matched: bigint, total: double, most: double>"


def _compare(seen: Column, quote: Column) -> Column:
    """One step through a minute's quotes in order: remember a public one, compare a broker's."""
    public = quote["public"]
    deviation = F.when(~public & (quote["at"] - seen["at"] <= QUOTE_AGE_MS), F.abs(quote["mid"] - seen["mid"]))
    return F.struct(
        F.when(public, quote["at"]).otherwise(seen["at"]).alias("at"),
        F.when(public, quote["mid"]).otherwise(seen["mid"]).alias("mid"),
        (seen["quotes"] + (~public).cast("bigint")).alias("quotes"),
        (seen["matched"] + deviation.isNotNull().cast("bigint")).alias("matched"),
        (seen["total"] + F.coalesce(deviation, F.lit(0.0))).alias("total"),
        F.greatest(seen["most"], deviation).alias("most"),
    )


def minute_deviation(broker: DataFrame, public: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Per symbol and minute with broker quotes: how far their mid prices lie from the latest public ones.

    Both inputs, streams or not, hold ``symbol``, ``at`` (epoch milliseconds)
    and ``mid``; ``public`` also ``seq``, which decides among equal times.  A
    row whose symbol is NULL is a heartbeat: it only moves its stream's time on.
    """
    quote = F.struct("at", (~F.col("public")).alias("after"), "seq", "mid", "public")
    minute = floor_minute(from_epoch_ms(F.col("at") + F.when(F.col("next"), 60_000).otherwise(0)))
    asked = broker.select("symbol", "at", F.lit(None).cast("bigint").alias("seq"), "mid", F.lit(False).alias("public"), F.lit(False).alias("next"))
    given = public.select("symbol", "at", "seq", "mid", F.lit(True).alias("public"), F.explode(F.array(F.lit(False), F.lit(True))).alias("next"))
    asked, given = (side.select("symbol", minute.alias("minute"), "next", quote.alias("quote")).withWatermark("minute", lateness) for side in (asked, given))
    # Naming the minute keeps this filter above the watermark, which heartbeats have to reach.
    both = asked.unionByName(given).where(F.col("symbol").isNotNull() | F.col("minute").isNull())
    grouped = both.groupBy("symbol", "minute").agg(
        F.collect_list(F.when(~F.col("next"), F.col("quote"))).alias("own"), F.max(F.when(F.col("next"), F.col("quote"))).alias("before")
    )
    in_order = F.sort_array(F.concat("own", F.array_compact(F.array("before"))))
    nothing = F.from_json(F.lit('{"quotes": 0, "matched": 0, "total": 0.0}'), _SEEN)
    found = grouped.select("symbol", "minute", F.aggregate(in_order, nothing, _compare).alias("found")).where("found.quotes > 0")
    return found.select(
        "symbol", "minute", "found.quotes", "found.matched",
        F.try_divide("found.total", "found.matched").alias("mean_deviation"), F.col("found.most").alias("max_deviation"),
    )


def start_broker_deviation(
    spark: SparkSession, broker_source: str, public_source: str, sink: str, checkpoint: str,
    max_files_per_trigger: int | None = None, partitions: int | None = None,
) -> StreamingQuery:
    """Run :func:`minute_deviation` over landing terminal and primary ticks into a Parquet sink.

    ``partitions`` sets the number of state partitions on the first start.
    """
    reader = spark.readStream.schema(schemas.TERMINAL_TICKS_RAW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = F.col("at").isNotNull() & (F.col("mid").isNotNull() | F.col("symbol").isNull())
    broker = broker_mids(reader.parquet(broker_source)).where(counts)
    public = public_mids(tick_stream(spark, public_source, max_files_per_trigger)).where(counts)
    with state_partitions(spark, partitions):
        return (
            minute_deviation(broker, public)
            .writeStream.format("parquet")
            .outputMode("append")
            .option("checkpointLocation", checkpoint)
            .start(sink)
        )


def read_broker_deviation(spark: SparkSession, sink: str) -> DataFrame:
    """The minutes closed so far."""
    return spark.read.schema(schemas.MINUTE_DEVIATION).parquet(sink)
