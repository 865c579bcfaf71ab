"""Price expressions: NaN handling, spread rules and the tick-volume fill."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so that averages skip it and fallbacks fire.

    One NaN would otherwise make ``avg`` NaN, and ``coalesce`` does not skip NaN.
    """
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def spread_proxy(high: Column | str, low: Column | str, contract: Column | str) -> Column:
    """``contract * (high - low)``: the stand-in for a missing quoted spread."""
    return _col(contract) * (_col(high) - _col(low))


def resolve_spread(
    spread_tick: Column | str, high: Column | str, low: Column | str, contract: Column | str
) -> Column:
    """The minute's quoted spread times the contract size, else the range proxy.

    Zero and negative quoted spreads are real values and are kept.
    """
    return _col(contract) * F.coalesce(_col(spread_tick), _col(high) - _col(low))


def resolve_tick_volume(
    bar_volume: Column | str, tick_count: Column | str, has_ticks: Column | str
) -> Column:
    """The bar's own volume, else the minute's tick count, else 0.

    A symbol without any tick feed always gets 0, even when its bar carries a
    volume; a bar volume of 0 counts as present and beats the tick count.
    """
    return F.when(
        _col(has_ticks),
        F.coalesce(_col(bar_volume).cast("bigint"), _col(tick_count).cast("bigint"), F.lit(0).cast("bigint")),
    ).otherwise(F.lit(0).cast("bigint"))


def to_long_or_zero(c: Column | str) -> Column:
    """A 64-bit integer, fractions truncated toward zero; junk and NULL become 0.

    Integer text is cast directly, so digits above 2**53 survive; other text
    goes through a double.
    """
    text = _col(c).cast("string")
    return F.coalesce(
        text.try_cast("bigint"),
        text.try_cast("double").try_cast("bigint"),
        F.lit(0).cast("bigint"),
    )
