"""Column expressions against plain-Python definitions on generated values."""

from __future__ import annotations

import math
from datetime import datetime, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotebars.functions import (
    floor_minute,
    format_time,
    from_epoch_ms,
    month_key,
    resolve_spread,
    resolve_tick_volume,
    to_long_or_zero,
)

EPOCH_MS = st.integers(min_value=0, max_value=4_102_444_800_000)  # 1970 to 2100
PRICE = st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False))


@settings(max_examples=5, deadline=None)
@given(st.lists(EPOCH_MS, min_size=1, max_size=40))
def test_time_text_minute_and_month(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "ms long")
    ts = from_epoch_ms("ms")
    rows = df.select(
        "ms", format_time(ts).alias("text"), F.unix_millis(floor_minute(ts)).alias("minute"), month_key(ts).alias("month")
    ).collect()
    for r in rows:
        dt = datetime.fromtimestamp(r.ms / 1000, tz=timezone.utc)
        assert r.text == dt.strftime("%Y.%m.%d %H:%M:%S")
        assert r.minute == r.ms - r.ms % 60_000
        assert r.month == dt.strftime("%Y-%m")


def _long_or_zero(text):
    if text is None:
        return 0
    try:
        return int(text)
    except ValueError:
        try:
            value = float(text)
        except ValueError:
            return 0
        if math.isnan(value) or math.isinf(value) or abs(value) >= 2**63:
            return 0
        return int(value)


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.none(),
            st.integers(min_value=-(2**62), max_value=2**62).map(str),
            st.floats(min_value=-1e12, max_value=1e12, allow_nan=False).map(repr),
            st.sampled_from(["abc", "NaN", "", "1e3", "-0.5", "12.7"]),
        ),
        min_size=1,
        max_size=40,
    )
)
def test_to_long_or_zero_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(to_long_or_zero("v")).collect()]
    assert got == [_long_or_zero(t) for t in texts]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(PRICE, PRICE, PRICE, st.floats(min_value=0.5, max_value=1e5)), min_size=1, max_size=30))
def test_resolve_spread(spark, rows):
    df = spark.createDataFrame(rows, "tick double, high double, low double, contract double")
    got = [r[0] for r in df.select(resolve_spread("tick", "high", "low", "contract")).collect()]
    for (tick, high, low, contract), value in zip(rows, got):
        if tick is not None:
            expected = contract * tick
        elif high is not None and low is not None:
            expected = contract * (high - low)
        else:
            expected = None
        assert (value is None and expected is None) or math.isclose(value, expected, rel_tol=1e-12, abs_tol=1e-9)


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.tuples(st.one_of(st.none(), st.integers(0, 10**6)), st.one_of(st.none(), st.integers(0, 10**6)), st.booleans()),
        min_size=1,
        max_size=30,
    )
)
def test_resolve_tick_volume(spark, rows):
    df = spark.createDataFrame(rows, "vol long, cnt long, has boolean")
    got = [r[0] for r in df.select(resolve_tick_volume("vol", "cnt", "has")).collect()]
    for (vol, cnt, has), value in zip(rows, got):
        expected = (vol if vol is not None else cnt if cnt is not None else 0) if has else 0
        assert value == expected
