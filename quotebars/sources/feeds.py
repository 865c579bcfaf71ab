"""Feed readers.

Each reader scans with a declared schema, so nothing is inferred and the
Parquet scan reads only the referenced columns.  Time filters are applied to
the raw epoch column, which Parquet can push down; a filter on a derived
timestamp would not reach the file footers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotebars import schemas
from quotebars.config import TimeRange
from quotebars.functions import from_epoch_ms, from_epoch_s, nan_to_null, parse_utc
from quotebars.functions.prices import to_long_or_zero
from quotebars.sources.instruments import listed_instruments


@dataclass(frozen=True)
class FeedTables:
    """Where the feeds of one deployment live: ``<root>/<table>.parquet``."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}.parquet"

    def raw(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))

    def instruments(self) -> DataFrame:
        return listed_instruments(self.spark, self.path("instruments"))

    def quote_bars(self) -> DataFrame:
        return self.raw("quote_bars", schemas.QUOTE_BARS_RAW)

    def quote_ticks(self) -> DataFrame:
        return self.raw("quote_ticks", schemas.QUOTE_TICKS_RAW)

    def backup_ticks(self) -> DataFrame:
        return self.spark.read.parquet(self.path("backup_ticks"))

    def terminal_bars(self) -> DataFrame:
        return self.raw("terminal_bars", schemas.TERMINAL_BARS_RAW)

    def terminal_ticks(self) -> DataFrame:
        return self.raw("terminal_ticks", schemas.TERMINAL_TICKS_RAW)

    def spread_store(self) -> DataFrame:
        return read_spread_store(self.spark, self.path("spread_store"))

    def demo_rows(self) -> DataFrame:
        return self.raw("demo_rows", schemas.DEMO_ROWS)


def read_feed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Scan landed files of any Spark format with a declared schema."""
    reader = spark.read.schema(schema).format(fmt)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path)


def read_text_feed(spark: SparkSession, path: str, schema: StructType, options: dict[str, str] | None = None) -> DataFrame:
    """Scan delimited text with a declared schema and a header that names the same columns in the same order.

    An empty field is NULL, and quotes inside a quoted field are doubled.  A
    column that may hold malformed numbers is declared as text.
    """
    return read_feed(spark, path, schema, "csv", {"header": "true", "enforceSchema": "false", "escape": '"', **(options or {})})


def read_dataset(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a stored Parquet dataset back, columns in the declared order.

    A partition column comes back last from a partitioned layout, so the
    columns are re-selected by name.
    """
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def from_rows(spark: SparkSession, rows: list[tuple], schema: StructType) -> DataFrame:
    """A small table from literal rows (a hand-made batch or a dimension)."""
    return spark.createDataFrame(rows, schema)


# ---- name resolution ------------------------------------------------------


def _find(df: DataFrame, name: str) -> str | None:
    """The actual column called ``name`` in any letter case, if present."""
    for actual in df.columns:
        if actual.lower() == name:
            return actual
    return None


def _required(df: DataFrame, name: str) -> Column:
    actual = _find(df, name)
    if actual is None:
        raise ValueError(f"feed has no column '{name}' (in any case): {df.columns}")
    return F.col(f"`{actual}`")


def _optional(df: DataFrame, name: str, dtype: str) -> Column:
    actual = _find(df, name)
    return F.col(f"`{actual}`").cast(dtype) if actual else F.lit(None).cast(dtype)


# ---- bars and ticks -------------------------------------------------------


def _volume(raw: DataFrame) -> Column:
    if {name.lower(): kind for name, kind in raw.dtypes}.get("vol") != "string":
        return _optional(raw, "vol", "bigint")
    text = _optional(raw, "vol", "string")
    return F.when(text.isNotNull(), to_long_or_zero(text))


def normalize_bars(raw: DataFrame, order_col: str = "seq") -> DataFrame:
    """Public bars to ``(symbol, ts, open, high, low, close, tick_volume, seq)``.

    Names match in any case; ``datetime`` is epoch milliseconds; NaN prices
    become NULL; a missing ``vol`` column gives a NULL volume.  Volumes in text
    lose their fractions, and text that is no number counts as 0.
    """
    return raw.select(
        _required(raw, "symbol").cast("string").alias("symbol"),
        from_epoch_ms(_required(raw, "datetime").cast("bigint")).alias("ts"),
        *[nan_to_null(_required(raw, c).cast("double")).alias(c) for c in ("open", "high", "low", "close")],
        _volume(raw).alias("tick_volume"),
        _optional(raw, order_col, "bigint").alias("seq"),
    )


def normalize_ticks(raw: DataFrame) -> DataFrame:
    """Primary ticks to ``(symbol, ts, bid, ask[, vol], seq)``; NULL times dropped.

    ``vol`` is left out when the feed has none, because the minute statistics
    then count rows instead of summing volume.
    """
    vol = _find(raw, "vol")
    cols = [
        _required(raw, "symbol").cast("string").alias("symbol"),
        from_epoch_ms(_required(raw, "datetime").cast("bigint")).alias("ts"),
        nan_to_null(_required(raw, "bid").cast("double")).alias("bid"),
        nan_to_null(_required(raw, "ask").cast("double")).alias("ask"),
    ]
    if vol is not None:
        cols.append(nan_to_null(F.col(f"`{vol}`").cast("double")).alias("vol"))
    cols.append(_optional(raw, "seq", "bigint").alias("seq"))
    return raw.where(_required(raw, "datetime").isNotNull()).select(*cols)


def _restrict(df: DataFrame, instruments: DataFrame | None) -> DataFrame:
    if instruments is None:
        return df
    return df.join(instruments.select("symbol"), "symbol", "left_semi")


def _scan(
    spark: SparkSession, path: str, schema: StructType, fmt: str, options: dict[str, str] | None
) -> DataFrame:
    """Parquet with the declared schema; text formats by header, as strings.

    Parquet matches declared names in any letter case.  A text file's header
    may use any case too, so it is read without a schema and the normalisers
    resolve and cast the columns.
    """
    if fmt == "parquet":
        # Declare only the columns the files have, so an optional column
        # (a tick feed's ``vol``) stays absent instead of reading as NULL.
        present = {c.lower() for c in spark.read.options(**(options or {})).parquet(path).columns}
        declared = StructType([f for f in schema.fields if f.name.lower() in present])
        return spark.read.schema(declared).options(**(options or {})).parquet(path)
    opts = {"header": "true", **(options or {})}
    return spark.read.format(fmt).options(**opts).load(path)


def read_public_bars(
    spark: SparkSession,
    path: str,
    instruments: DataFrame | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Public one-minute bars of the listed symbols, all rows kept."""
    raw = _scan(spark, path, schemas.QUOTE_BARS_RAW, fmt, options)
    return _restrict(normalize_bars(raw), instruments)


def read_public_ticks(
    spark: SparkSession,
    path: str,
    instruments: DataFrame | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Primary bid/ask ticks of the listed symbols with a known time."""
    raw = _scan(spark, path, schemas.QUOTE_TICKS_RAW, fmt, options)
    return _restrict(normalize_ticks(raw), instruments)


# ---- backup feed ----------------------------------------------------------


def split_backup_ticks(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the backup feed into readable ticks and a quarantine.

    The time comes from ``datetime`` or else the first column; ``bid`` and
    ``ask`` must exist with exactly those names, otherwise the feed is
    rejected and both outputs are empty.  Readable rows become
    ``(symbol, ts, bid, ask)``; rows with a NULL, empty or unreadable time go
    to the quarantine with their raw values and a reason.
    """
    if "bid" not in raw.columns or "ask" not in raw.columns:
        spark = raw.sparkSession
        empty_q = spark.createDataFrame([], "symbol string, raw_time string, bid double, ask double, reason string")
        return spark.createDataFrame([], schemas.BACKUP_TICKS), empty_q
    time_col = "datetime" if "datetime" in raw.columns else raw.columns[0]
    text = F.col(f"`{time_col}`").cast("string")
    parsed = raw.select(
        F.col("symbol").cast("string").alias("symbol"),
        text.alias("raw_time"),
        parse_utc(text).alias("ts"),
        nan_to_null(F.col("bid").cast("double")).alias("bid"),
        nan_to_null(F.col("ask").cast("double")).alias("ask"),
        F.col("bid").cast("double").alias("raw_bid"),
        F.col("ask").cast("double").alias("raw_ask"),
    )
    clean = parsed.where(F.col("ts").isNotNull()).select("symbol", "ts", "bid", "ask")
    rejected = parsed.where(F.col("ts").isNull()).select(
        "symbol",
        "raw_time",
        F.col("raw_bid").alias("bid"),
        F.col("raw_ask").alias("ask"),
        F.when(F.col("raw_time").isNull(), "no_time")
        .when(F.trim("raw_time") == "", "empty_time")
        .otherwise("unreadable_time")
        .alias("reason"),
    )
    return clean, rejected


def readable_backup_ticks(raw: DataFrame) -> DataFrame:
    """Readable rows of the backup feed as ``(symbol, ts, bid, ask)``.

    The same rows as the first output of :func:`split_backup_ticks`, without
    building the quarantine.
    """
    if "bid" not in raw.columns or "ask" not in raw.columns:
        return raw.sparkSession.createDataFrame([], schemas.BACKUP_TICKS)
    time_col = "datetime" if "datetime" in raw.columns else raw.columns[0]
    ts = parse_utc(F.col(f"`{time_col}`").cast("string"))
    return raw.select(
        F.col("symbol").cast("string").alias("symbol"),
        ts.alias("ts"),
        nan_to_null(F.col("bid").cast("double")).alias("bid"),
        nan_to_null(F.col("ask").cast("double")).alias("ask"),
    ).where(F.col("ts").isNotNull())


def normalize_backup_ticks(raw: DataFrame) -> DataFrame:
    """Readable rows of the backup feed as ``(symbol, ts, bid, ask)``."""
    return readable_backup_ticks(raw)


def read_backup_ticks(
    spark: SparkSession,
    path: str,
    instruments: DataFrame | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The backup tick feed of the listed symbols: ``(clean, quarantine)``.

    The feed is optional: a path that does not exist means no backup ticks,
    not an error.
    """
    try:
        if fmt == "parquet":
            raw = spark.read.options(**(options or {})).parquet(path)
        else:
            raw = spark.read.format(fmt).options(**{"header": "true", **(options or {})}).load(path)
    except AnalysisException:
        raw = spark.createDataFrame([], schemas.BACKUP_TICKS_RAW)
    clean, rejected = split_backup_ticks(raw)
    return _restrict(clean, instruments), _restrict(rejected, instruments)


# ---- terminal feeds -------------------------------------------------------


def normalize_terminal_bars(raw: DataFrame) -> DataFrame:
    """Terminal bars to ``(symbol, time, open, high, low, close, tick_volume)``, names in any case."""
    return raw.select(
        _required(raw, "symbol").cast("string").alias("symbol"),
        _required(raw, "time").cast("bigint").alias("time"),
        *[_required(raw, c).cast("double").alias(c) for c in ("open", "high", "low", "close")],
        _required(raw, "tick_volume").cast("bigint").alias("tick_volume"),
    )


def normalize_terminal_ticks(raw: DataFrame) -> DataFrame:
    """Terminal ticks to ``(symbol, time, time_msc, bid, ask)``, names in any case."""
    return raw.select(
        _required(raw, "symbol").cast("string").alias("symbol"),
        _required(raw, "time").cast("bigint").alias("time"),
        _required(raw, "time_msc").cast("bigint").alias("time_msc"),
        _required(raw, "bid").cast("double").alias("bid"),
        _required(raw, "ask").cast("double").alias("ask"),
    )


def read_terminal_bars(
    spark: SparkSession, path: str, rng: TimeRange, fmt: str = "parquet", options: dict[str, str] | None = None
) -> DataFrame:
    """Terminal bars with ``start <= time <= end`` (epoch seconds), repeats kept."""
    raw = normalize_terminal_bars(_scan(spark, path, schemas.TERMINAL_BARS_RAW, fmt, options))
    return raw.where(F.col("time").between(rng.start_s, rng.end_s)).select(
        "symbol",
        from_epoch_s("time").alias("ts"),
        "open",
        "high",
        "low",
        "close",
        "tick_volume",
    )


def read_terminal_ticks(
    spark: SparkSession, path: str, rng: TimeRange, fmt: str = "parquet", options: dict[str, str] | None = None
) -> DataFrame:
    """Terminal ticks from ``start`` to the end of the last bar's minute.

    The range is ``[start, end + 59 s]`` on the epoch-seconds column, so the
    bar at ``end`` gets its whole minute of quotes; ``ts`` keeps milliseconds.
    """
    raw = normalize_terminal_ticks(_scan(spark, path, schemas.TERMINAL_TICKS_RAW, fmt, options))
    return raw.where(F.col("time").between(rng.start_s, rng.end_s + 59)).select(
        "symbol", from_epoch_ms("time_msc").alias("ts"), "bid", "ask"
    )


def read_spread_store(spark: SparkSession, path: str) -> DataFrame:
    """A stored spread-bar dataset in its fixed eight-column order; NaN kept."""
    return spark.read.schema(schemas.SPREAD_BARS).parquet(path).select(*schemas.SPREAD_COLUMNS)
