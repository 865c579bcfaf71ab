"""Invariants of the spread job and the store on the odd tables (nulls, repeats, repeated keys)."""

from __future__ import annotations

import uuid

import pytest

from quotebars.config import FIRST_QUARTER_2024
from quotebars.plans.public import run_public_spread_bars
from quotebars.sinks.store import SpreadStore
from quotebars.sources.feeds import FeedTables


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/odd"


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_spread_bar_keys_are_unique(spark, root):
    bars = run_public_spread_bars(spark, root)
    assert bars.count() == bars.select("SYMBOL", "TIME").distinct().count()


def test_result_does_not_depend_on_partitioning(spark, root):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = _rows(run_public_spread_bars(spark, root))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = _rows(run_public_spread_bars(spark, root))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(one) == len(many)
    assert [r.split("SPREAD=")[0] for r in one] == [r.split("SPREAD=")[0] for r in many]


def test_loading_twice_equals_loading_once_and_stored_rows_never_change(spark, root):
    t = FeedTables(spark, root)
    store = SpreadStore(spark, f"{spark.sparkContext.getCheckpointDir()}/inv-{uuid.uuid4().hex[:8]}", base=t.path("spread_store"))
    stored_before = _rows(t.spread_store())
    batch = run_public_spread_bars(spark, root, FIRST_QUARTER_2024)
    first = {r.SYMBOL: r.new_rows for r in store.insert_new(batch).collect()}
    after_one = _rows(store.read())
    second = {r.SYMBOL: r.new_rows for r in store.insert_new(batch).collect()}
    assert set(second.values()) == {0} and set(first) == set(second)
    assert _rows(store.read()) == after_one
    assert sum(first.values()) == len(after_one) - len(stored_before)
    kept = set(stored_before)
    assert kept <= set(after_one)
