"""Declared schemas of the feeds and of the products.

Raw feeds are read with a declared schema (no inference); normalised frames
and products keep these column orders.
"""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# ---- raw feeds, as landed -------------------------------------------------

INSTRUMENTS_RAW = _schema(
    ("symbol", StringType()),
    ("contract", DoubleType()),
    ("digits", IntegerType()),
    ("asset_class", StringType()),
)

QUOTE_BARS_RAW = _schema(
    ("seq", LongType()),
    ("symbol", StringType()),
    ("datetime", LongType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("vol", LongType()),
)

# Delimited bars, whose volumes may be malformed.
QUOTE_BARS_TEXT = StructType([StructField(f.name, StringType()) if f.name == "vol" else f for f in QUOTE_BARS_RAW.fields])

QUOTE_TICKS_RAW = _schema(
    ("seq", LongType()),
    ("symbol", StringType()),
    ("datetime", LongType()),
    ("bid", DoubleType()),
    ("ask", DoubleType()),
    ("vol", DoubleType()),
)

BACKUP_TICKS_RAW = _schema(
    ("symbol", StringType()),
    ("datetime", StringType()),
    ("bid", DoubleType()),
    ("ask", DoubleType()),
)

TERMINAL_BARS_RAW = _schema(
    ("symbol", StringType()),
    ("time", LongType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("tick_volume", LongType()),
)

TERMINAL_TICKS_RAW = _schema(
    ("symbol", StringType()),
    ("time", LongType()),
    ("time_msc", LongType()),
    ("bid", DoubleType()),
    ("ask", DoubleType()),
    ("flags", IntegerType()),
)

DEMO_ROWS = _schema(("nome", StringType()), ("valor", LongType()))

# ---- normalised frames ----------------------------------------------------

INSTRUMENTS = _schema(("symbol", StringType()), ("contract", DoubleType()))

BARS = _schema(
    ("symbol", StringType()),
    ("ts", TimestampType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("tick_volume", LongType()),
    ("seq", LongType()),
)

TICKS = _schema(
    ("symbol", StringType()),
    ("ts", TimestampType()),
    ("bid", DoubleType()),
    ("ask", DoubleType()),
    ("vol", DoubleType()),
    ("seq", LongType()),
)

BACKUP_TICKS = _schema(
    ("symbol", StringType()),
    ("ts", TimestampType()),
    ("bid", DoubleType()),
    ("ask", DoubleType()),
)

TERMINAL_BARS = _schema(
    ("symbol", StringType()),
    ("ts", TimestampType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("tick_volume", LongType()),
)

TERMINAL_TICKS = _schema(
    ("symbol", StringType()),
    ("ts", TimestampType()),
    ("bid", DoubleType()),
    ("ask", DoubleType()),
)

MINUTE_STATS = _schema(
    ("symbol", StringType()),
    ("minute", TimestampType()),
    ("spread_tick", DoubleType()),
    ("tick_count", LongType()),
    ("tick_vol_sum", DoubleType()),
)

MINUTE_DEVIATION = _schema(
    ("symbol", StringType()),
    ("minute", TimestampType()),
    ("quotes", LongType()),
    ("matched", LongType()),
    ("mean_deviation", DoubleType()),
    ("max_deviation", DoubleType()),
)

# ---- the product ----------------------------------------------------------

SPREAD_BARS = _schema(
    ("SYMBOL", StringType()),
    ("TIME", StringType()),
    ("OPEN", DoubleType()),
    ("HIGH", DoubleType()),
    ("LOW", DoubleType()),
    ("CLOSE", DoubleType()),
    ("TICK_VOLUME", LongType()),
    ("SPREAD", DoubleType()),
)

SPREAD_COLUMNS = [f.name for f in SPREAD_BARS.fields]
SPREAD_KEY = ["SYMBOL", "TIME"]

NEW_ROW_COUNTS = _schema(("SYMBOL", StringType()), ("new_rows", LongType()))

# ---- rows that later ticks are merged into ------------------------------------

_QUOTE = _schema(("at", LongType()), ("seq", LongType()), ("bid", DoubleType()))

PARTIAL_BARS = _schema(
    ("symbol", StringType()),
    ("day", StringType()),
    ("minute", TimestampType()),
    ("first", _QUOTE),
    ("last", _QUOTE),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("bid_sum", DoubleType()),
    ("bids", LongType()),
    ("ask_sum", DoubleType()),
    ("asks", LongType()),
    ("ticks", LongType()),
)

QUOTED_SPELLS = _schema(
    ("symbol", StringType()), ("day", StringType()), ("first", LongType()), ("last", LongType()), ("ticks", LongType())
)

SPREAD_SKETCHES = _schema(("symbol", StringType()), ("day", StringType()), ("sketch", BinaryType()))

DAILY_SUMMARY = _schema(
    ("SYMBOL", StringType()),
    ("day", StringType()),
    ("bars", LongType()),
    ("mean_spread", DoubleType()),
    ("max_spread", DoubleType()),
    ("tick_volume", LongType()),
    ("last_load", IntegerType()),
)
