"""Chart indicators against a plain loop over each symbol's bars."""

from __future__ import annotations

import random
from statistics import fmean, pstdev

import pytest

from quotebars.plans.indicators import run_technical_indicators, technical_indicators
from quotebars.plans.public import run_public_spread_bars


def looped(bars: list[tuple]) -> dict[tuple, tuple]:
    """Indicators of ``(SYMBOL, TIME, HIGH, LOW, CLOSE)`` rows, one bar after the other."""
    out, series = {}, {}
    for symbol, time, high, low, close in sorted((b for b in bars if None not in b[2:]), key=lambda b: b[:2]):
        s = series.setdefault(symbol, {"close": [], "range": [], "gain": [], "loss": [], "averages": None})
        if s["close"]:
            last = s["close"][-1]
            s["range"].append(max(high, last) - min(low, last))
            new = max(close - last, 0), max(last - close, 0)
            s["gain"].append(new[0])
            s["loss"].append(new[1])
            if len(s["gain"]) == 14:
                s["averages"] = fmean(s["gain"]), fmean(s["loss"])
            elif s["averages"]:
                s["averages"] = tuple((13 * a + v) / 14 for a, v in zip(s["averages"], new))
        s["close"].append(close)
        sma = bands = atr = rsi = None
        if len(s["close"]) >= 20:
            sma, width = fmean(s["close"][-20:]), 2 * pstdev(s["close"][-20:])
            bands = sma + width, sma - width
        if s["averages"]:
            atr, (gain, loss) = fmean(s["range"][-14:]), s["averages"]
            rsi = 50.0 if gain + loss == 0 else 100 * gain / (gain + loss)
        out[symbol, time] = close, sma, *(bands or (None, None)), atr, rsi
    return out


def assert_equal(found: list, expected: dict) -> None:
    assert len(found) == len(expected)
    for row in found:
        for value, other in zip(row[2:], expected[row[0], row[1]], strict=True):
            assert value == other if other is None else value == pytest.approx(other, rel=1e-7, abs=1e-7), (row, expected[row[0], row[1]])


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_public_bars(spark, data_dir, table_set):
    root = f"{data_dir}/{table_set}"
    bars = run_public_spread_bars(spark, root).select("SYMBOL", "TIME", "HIGH", "LOW", "CLOSE").collect()
    assert_equal(run_technical_indicators(spark, root).collect(), looped([tuple(b) for b in bars]))


def test_long_flat_and_sparse_series(spark):
    draw, rows = random.Random(4), []
    for day in range(1, 9):  # A trades often, then stands still for two days
        for minute in range(700):
            close = 5.0 if day in (5, 6) else draw.choice([4.5, 5.0, 5.25, 6.0])
            rows.append(("A", f"2024.01.{day:02d} {minute // 60:02d}:{minute % 60:02d}:00", close + 0.5, close - 0.25, close))
    for day in range(1, 29):  # B has one bar a day and C never moves; some prices are missing
        rows.append(("B", f"2024.01.{day:02d} 12:00:00", 2.0 + day, 1.0, None if day == 9 else 1.0 + day % 5))
        rows.append(("C", f"2024.01.{day:02d} 12:00:00", 2.0, 2.0, 2.0))
    bars = spark.createDataFrame(rows, "SYMBOL string, TIME string, HIGH double, LOW double, CLOSE double")
    assert_equal(technical_indicators(bars).collect(), looped(rows))
    assert technical_indicators(bars.limit(0)).count() == 0
