"""Joins: bars to minute statistics, feed choice, symbol restriction, new keys.

All are equi-joins.  Per-symbol tables (one row per instrument) are small
and bounded by the instrument list, so Spark broadcasts them; the large
joins meet on ``(symbol, minute)`` or ``(SYMBOL, TIME)`` so that a hot symbol
spreads over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F


class JoinCardinalityError(RuntimeError):
    """A join that must be one-to-one met a repeated key."""


def join_tick_stats(bars: DataFrame, stats: DataFrame) -> DataFrame:
    """Left join on the exact ``(symbol, minute)``.

    Bars without ticks stay with NULL statistics; tick minutes without a bar
    vanish; nothing is carried from neighbouring minutes.
    """
    return bars.join(stats, ["symbol", "minute"], "left")


def join_one_to_one(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "left"
) -> DataFrame:
    """Join that fails when either side repeats a key, whether or not it finds a partner.

    The check is part of the plan: each side counts its rows per key where
    the join needs them clustered by ``keys`` anyway, and a repeated key
    raises when the result is computed.
    """
    return _checked_unique(left, keys).join(_checked_unique(right, keys), keys, how)


def _checked_unique(df: DataFrame, keys: list[str]) -> DataFrame:
    counted = df.withColumn("__rows_per_key", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    return counted.where(
        F.when(
            F.col("__rows_per_key") > 1,
            F.raise_error(F.lit("join is not one-to-one: a key repeats on one side")),
        ).otherwise(F.lit(True))
    ).drop("__rows_per_key")


def assert_unique(df: DataFrame, keys: list[str], label: str = "input") -> None:
    """Raise :class:`JoinCardinalityError` when ``keys`` repeat in ``df`` (one job)."""
    dup = df.groupBy(*keys).count().where("count > 1").limit(1).collect()
    if dup:
        raise JoinCardinalityError(f"{label} repeats key {[dup[0][k] for k in keys]}")


def new_rows(batch: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Batch rows whose key is not stored yet (anti join; NULL never matches).

    Stored keys are made distinct first, which Spark does map-side, so a key
    stored in very many copies does not pile up in one task of the join.
    """
    return batch.join(stored.select(*keys).distinct(), keys, "left_anti")


def with_contract(df: DataFrame, instruments: DataFrame) -> DataFrame:
    """Restrict to the listed symbols and attach each one's contract size."""
    return df.join(instruments.select("symbol", "contract"), "symbol")


def active_symbols(instruments: DataFrame, bars: DataFrame) -> DataFrame:
    """Listed symbols that have at least one bar (semi join).

    The bars are reduced to their distinct symbols first (map-side), so the
    join never shuffles bar rows by symbol.
    """
    return instruments.join(bars.select("symbol").distinct(), "symbol", "left_semi")


def skipped_symbols(instruments: DataFrame, bars: DataFrame) -> DataFrame:
    """Listed symbols without any bar (anti join on the bars' distinct symbols)."""
    return instruments.join(bars.select("symbol").distinct(), "symbol", "left_anti")


def choose_tick_feed(
    instruments: DataFrame, primary_symbols: DataFrame, backup_symbols: DataFrame
) -> DataFrame:
    """Per listed symbol, the tick feed a spread run uses.

    ``primary`` when the symbol has primary ticks, else ``backup`` when it has
    readable backup ticks, else ``none``.  The choice is per symbol, never per
    minute.  The inputs are one-column tables of symbols (distinct or not).

    Semi and anti joins keep the size Spark expects of the result at a few
    instrument lists, so that a later join can broadcast it, under Spark's own
    check, and need not shuffle bars or ticks by symbol.
    """
    primary, backup = primary_symbols.select("symbol").distinct(), backup_symbols.select("symbol").distinct()
    others = instruments.join(primary, "symbol", "left_anti")
    feeds = {
        "primary": instruments.join(primary, "symbol", "left_semi"),
        "backup": others.join(backup, "symbol", "left_semi"),
        "none": others.join(backup, "symbol", "left_anti"),
    }
    return reduce(DataFrame.unionByName, (rows.select(*instruments.columns, F.lit(feed).alias("feed")) for feed, rows in feeds.items()))
