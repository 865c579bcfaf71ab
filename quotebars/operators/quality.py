"""Data-quality operators: quarantines, null profiles, arrival-order checks.

The arrival-order checks (late ticks, gaps in a bar series) need an ordered
scan per symbol.  A window partitioned by symbol alone would send a hot
symbol to a single task, so both are computed in two levels: an ordered
window inside bounded blocks (a range of ``seq``, or a UTC day), and a small
window over one summary row per block that carries state across blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

# Records per arrival block of the late-tick check.  ``seq`` is a global
# record number, so a block never holds more rows than this, whatever the
# symbol mix.
SEQ_BLOCK = 1 << 20


def _missing(c: str) -> Column:
    return F.col(c).isNull() | F.isnan(c)


def first_failing(checks: list[tuple[str, Column]]) -> Column:
    """The name of the first check that holds, or NULL when none does."""
    expr = None
    for reason, cond in checks:
        expr = F.when(cond, reason) if expr is None else expr.when(cond, reason)
    return expr


def tick_rejection() -> Column:
    """The first failing check of a primary tick, or NULL for a usable one.

    Reasons in order: ``no_time``, ``no_bid``, ``no_ask`` (NULL or NaN),
    ``crossed`` (ask below bid).  A quote with ask equal to bid is fine.
    """
    return first_failing(
        [
            ("no_time", F.col("datetime").isNull()),
            ("no_bid", _missing("bid")),
            ("no_ask", _missing("ask")),
            ("crossed", F.col("ask") < F.col("bid")),
        ]
    )


def split_ticks(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Primary ticks into ``(clean, rejected)``; rejected rows carry a ``reason``."""
    tagged = raw.withColumn("reason", tick_rejection())
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def bar_rejection() -> Column:
    """The first failing check of a public bar, or NULL for a consistent one.

    Reasons in order: ``missing_price`` (a NULL or NaN price),
    ``high_below_low``, ``open_outside`` and ``close_outside`` (outside
    ``[low, high]``, inclusive).
    """
    missing = F.lit(False)
    for p in ("open", "high", "low", "close"):
        missing = missing | _missing(p)
    lo, hi = F.col("low"), F.col("high")
    return first_failing(
        [
            ("missing_price", missing),
            ("high_below_low", hi < lo),
            ("open_outside", ~F.col("open").between(lo, hi)),
            ("close_outside", ~F.col("close").between(lo, hi)),
        ]
    )


def bar_quarantine(raw: DataFrame) -> DataFrame:
    """Public bars with missing or inconsistent prices, with the first failing reason."""
    return raw.select("seq", "symbol", "datetime", bar_rejection().alias("reason")).where(
        F.col("reason").isNotNull()
    )


def quote_sides(ticks: DataFrame) -> DataFrame:
    """Per symbol: ticks, crossed, one-sided and empty quotes (NaN counts as missing)."""
    has_bid = ~_missing("bid")
    has_ask = ~_missing("ask")
    return ticks.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count_if(has_bid & has_ask & (F.col("ask") < F.col("bid"))).alias("crossed"),
        F.count_if(has_bid != has_ask).alias("one_sided"),
        F.count_if(~has_bid & ~has_ask).alias("empty"),
    )


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, NULLs, NaNs (float columns) and blank text.

    The whole table is profiled in a single aggregation pass, then turned
    into rows with ``stack``.
    """
    aggs, names = [], []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        is_float = isinstance(field.dataType, (DoubleType, FloatType))
        is_text = isinstance(field.dataType, StringType)
        aggs += [
            F.count_if(c.isNull()).alias(f"n{len(names)}"),
            (F.count_if(F.isnan(c)) if is_float else F.lit(0).cast("bigint")).alias(f"f{len(names)}"),
            (F.count_if(~c.rlike(r"\S")) if is_text else F.lit(0).cast("bigint")).alias(f"e{len(names)}"),
        ]
        names.append(field.name)
    wide = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    pairs = ", ".join(
        f"'{n.replace(chr(39), chr(39) * 2)}', n{i}, f{i}, e{i}" for i, n in enumerate(names)
    )
    long = wide.selectExpr("rows", f"stack({len(names)}, {pairs}) AS (column_name, nulls, nans, empty_text)")
    return long.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("nulls").cast("bigint").alias("nulls"),
        F.col("nans").cast("bigint").alias("nans"),
        F.col("empty_text").cast("bigint").alias("empty_text"),
    )


def late_records(ticks: DataFrame, threshold_ms: int = 60_000, block: int = SEQ_BLOCK) -> DataFrame:
    """Records far behind the newest earlier record of the same symbol.

    Arrival order is ascending ``seq``; rows sharing a ``seq`` are one record.
    ``newest_before`` is the largest non-NULL ``datetime`` among earlier
    records of the symbol; a record is late when its ``datetime`` is more
    than ``threshold_ms`` behind it.  Returns ``seq, symbol, datetime,
    lateness_ms``.
    """
    rec = ticks.select("seq", "symbol", "datetime").distinct().withColumn("block", F.floor(F.col("seq") / block))
    # Newest time of each (symbol, block), then the newest of all earlier blocks.
    per_block = rec.groupBy("symbol", "block").agg(F.max("datetime").alias("block_max"))
    earlier_blocks = Window.partitionBy("symbol").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select("symbol", "block", F.max("block_max").over(earlier_blocks).alias("carried_max"))
    # Newest time of earlier records inside the same block.
    inside = Window.partitionBy("symbol", "block").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    local = rec.withColumn("local_max", F.max("datetime").over(inside))
    newest = F.greatest("local_max", "carried_max")
    return (
        local.join(carried, ["symbol", "block"], "left")
        .where(F.col("datetime").isNotNull())
        .select("seq", "symbol", "datetime", (newest - F.col("datetime")).alias("lateness_ms"))
        .where(F.col("lateness_ms") > threshold_ms)
    )


def series_gaps(points: DataFrame, key: str, t: str, step_s: int = 60) -> DataFrame:
    """Holes in each key's series of distinct instants ``t`` spaced ``step_s`` apart.

    Returns ``key, gap_start, gap_end, missing`` for consecutive instants more
    than one step apart.  Consecutive pairs inside a UTC day come from a
    window over ``(key, day)``; pairs that straddle days come from a window
    over one summary row per key and day.
    """
    pts = points.select(key, t).distinct().withColumn("__day", F.date_trunc("day", t))
    in_day = Window.partitionBy(key, "__day").orderBy(t)
    within = pts.select(key, F.lag(t).over(in_day).alias("gap_start"), F.col(t).alias("gap_end"))
    days = pts.groupBy(key, "__day").agg(F.min(t).alias("first_t"), F.max(t).alias("last_t"))
    across = days.select(
        key,
        F.lag("last_t").over(Window.partitionBy(key).orderBy("__day")).alias("gap_start"),
        F.col("first_t").alias("gap_end"),
    )
    gaps = within.unionByName(across).where(F.col("gap_start").isNotNull())
    missing = ((F.unix_seconds("gap_end") - F.unix_seconds("gap_start")) / step_s - 1).cast("bigint")
    return gaps.select(key, "gap_start", "gap_end", missing.alias("missing")).where(F.col("missing") > 0)
