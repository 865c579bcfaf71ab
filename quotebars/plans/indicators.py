"""Chart indicators of the spread bars: moving average, Bollinger bands, true range, relative strength.

Each symbol's bars are one long series, but no task gets a whole one: the
series is cut into days.  A day starts with copies of the bars before it, as
many as the longest moving window looks back.  The smoothed averages of the
relative strength reach back to a symbol's first bar.  They are a linear
recurrence, so each day is reduced to one factor and one sum, and chaining
those gives every day the average it starts from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotebars.config import FIRST_QUARTER_2024, TimeRange, utc_session, work_dir
from quotebars.plans.public import PublicFeeds, public_spread_bars
from quotebars.sources.feeds import FeedTables

#: Bars of the moving average and the bands, and of the true range and the relative strength.
AVERAGE_BARS, STRENGTH_BARS = 20, 14
BAND_WIDTH = 2

_DAY = ["SYMBOL", "day"]


def _with_earlier_bars(bars: DataFrame, count: int) -> DataFrame:
    """``bars`` (``SYMBOL, day, TIME``, prices) plus, for each day, the last ``count`` bars before it.

    ``place`` numbers a symbol's bars from 1; ``own`` is false for the copies.
    """
    prices = [c for c in bars.columns if c not in _DAY]
    latest_first = lambda c: F.slice(F.sort_array(c, asc=False), 1, count)
    days = bars.groupBy(*_DAY).agg(F.count(F.lit(1)).alias("n"), latest_first(F.collect_list(F.struct(*prices))).alias("tail"))
    earlier = Window.partitionBy("SYMBOL").orderBy("day")
    # each day has a bar, so the days of the last `count` rows hold enough
    near = F.flatten(F.collect_list("tail").over(earlier.rowsBetween(-count, -1)))
    before = days.select(*_DAY, latest_first(near).alias("tail"), F.sum("n").over(earlier.rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    copies = before.select(*_DAY, (F.col("before") - F.size("tail")).alias("skipped"), F.explode("tail").alias("bar")).select(*_DAY, "bar.*", "skipped")
    both = bars.withColumn("own", F.lit(True)).unionByName(copies.withColumn("own", F.lit(False)), allowMissingColumns=True)
    day = Window.partitionBy(*_DAY)
    place = F.coalesce(F.max("skipped").over(day), F.lit(0)) + F.row_number().over(day.orderBy("TIME"))
    return both.withColumn("place", place).drop("skipped")


def _chained(days: DataFrame, names: list[str]) -> DataFrame:
    """The averages each day starts from: ``days`` holds a ``factor`` and, for each name, the ``sum`` it adds."""
    zero = F.struct(*(F.lit(0.0).alias(c) for c in names))
    start = F.struct(zero.alias("now"), F.array().cast(f"array<struct<day:string,{','.join(f'{c}:double' for c in names)}>>").alias("days"))

    def step(state: Column, day: Column) -> Column:
        after = F.struct(*((day["factor"] * state["now"][c] + day[c]).alias(c) for c in names))
        return F.struct(after.alias("now"), F.concat(state["days"], F.array(F.struct(day["day"].alias("day"), *(state["now"][c].alias(c) for c in names)))).alias("days"))

    in_order = F.array_sort(F.collect_list(F.struct("day", "factor", *names)))
    chained = days.groupBy("SYMBOL").agg(in_order.alias("days")).select("SYMBOL", F.aggregate("days", start, step)["days"].alias("days"))
    return chained.select("SYMBOL", F.inline("days"))


def technical_indicators(bars: DataFrame) -> DataFrame:
    """Indicators of one-minute spread bars (``SYMBOL, TIME, HIGH, LOW, CLOSE``), one row per bar with all three prices.

    Bars count in ``TIME`` order, whatever time lies between them.  An
    indicator is NULL until its window is full.
    """
    whole = F.col("HIGH").isNotNull() & F.col("LOW").isNotNull() & F.col("CLOSE").isNotNull()
    rows = _with_earlier_bars(bars.where(whole).select("SYMBOL", F.substring("TIME", 1, 10).alias("day"), "TIME", "HIGH", "LOW", "CLOSE"), AVERAGE_BARS - 1)

    in_day = Window.partitionBy(*_DAY).orderBy("TIME")
    last = lambda n: in_day.rowsBetween(1 - n, 0)
    before, change = F.lag("CLOSE").over(in_day), F.col("CLOSE") - F.col("before")
    rows = rows.withColumn("before", before).withColumn("range", F.when(F.col("before").isNotNull(), F.greatest("HIGH", "before") - F.least("LOW", "before")))
    full = lambda n, value: F.when(F.col("place") >= n, value)
    sma, deviation = F.avg("CLOSE").over(last(AVERAGE_BARS)), F.stddev_pop("CLOSE").over(last(AVERAGE_BARS))

    # From bar 15 on, an average keeps 13/14 of itself and adds 1/14 of the new value; until then it adds up the
    # first mean.  A value is scaled by the decay that lies between the start of the day and itself.
    keep = 1 - 1 / STRENGTH_BARS
    decays = F.greatest(F.col("place") - STRENGTH_BARS - 1, F.lit(0))
    first_place = F.min(F.when(F.col("own"), F.col("place"))).over(Window.partitionBy(*_DAY))
    since = decays - F.greatest(first_place - STRENGTH_BARS - 2, F.lit(0))
    scaled = lambda value: F.when(F.col("own"), F.greatest(value, F.lit(0.0)) / STRENGTH_BARS * F.pow(F.lit(keep), -F.col("since")))
    so_far = lambda value: F.coalesce(F.sum(scaled(value)).over(in_day), F.lit(0.0))
    values = rows.withColumn("since", since).select(
        *_DAY, "TIME", "CLOSE", "own", "place",
        full(AVERAGE_BARS, sma).alias("sma"),
        full(AVERAGE_BARS, deviation).alias("deviation"),
        full(STRENGTH_BARS + 1, F.avg("range").over(last(STRENGTH_BARS))).alias("atr"),
        F.pow(F.lit(keep), F.col("since")).alias("factor"),
        so_far(change).alias("gain"),
        so_far(-change).alias("loss"),
    ).where("own")

    latest = F.max_by(F.struct("factor", "gain", "loss"), "place").alias("d")
    days = values.groupBy(*_DAY).agg(latest).select(*_DAY, "d.factor", *((F.col("d.factor") * F.col(f"d.{c}")).alias(c) for c in ("gain", "loss")))
    starts = _chained(days, ["gain", "loss"]).withColumnsRenamed({"gain": "first_gain", "loss": "first_loss"})
    gain, loss = (F.col("factor") * (F.col(f"first_{c}") + F.col(c)) for c in ("gain", "loss"))
    strength = F.when(gain + loss == 0, 50.0).otherwise(100 * gain / F.nullif(gain + loss, F.lit(0.0)))
    return values.join(starts, _DAY).select(
        "SYMBOL", "TIME", "CLOSE", "sma",
        (F.col("sma") + BAND_WIDTH * F.col("deviation")).alias("bb_upper"),
        (F.col("sma") - BAND_WIDTH * F.col("deviation")).alias("bb_lower"),
        "atr",
        full(STRENGTH_BARS + 1, strength).alias("rsi"),
    )


def run_technical_indicators(spark: SparkSession, root: str, rng: TimeRange = FIRST_QUARTER_2024) -> DataFrame:
    """Indicators of the public spread bars; the bars are stored first, as several passes read them."""
    path = f"{work_dir(utc_session(spark), 'indicators')}/bars"
    bars = public_spread_bars(PublicFeeds.from_tables(FeedTables(spark, root)), rng).select("SYMBOL", "TIME", "HIGH", "LOW", "CLOSE")
    bars.write.parquet(path)
    return technical_indicators(spark.read.schema(bars.schema).parquet(path))

