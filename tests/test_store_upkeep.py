"""What loads leave behind: staged batches, months of the export, emptied symbols, unusable backup rows."""

from __future__ import annotations

import os

from quotebars import schemas
from quotebars.plans.public import PublicFeeds, set_aside_backup_ticks
from quotebars.sinks.datasets import overwrite_symbols
from quotebars.sinks.store import DuplicateBatchKeys, SpreadStore, refresh_export


def bars(spark, *keys, value=1.0):
    return spark.createDataFrame([(s, t, value, value, value, value, 1, 0.1) for s, t in keys], schemas.SPREAD_BARS)


def test_a_finished_load_leaves_no_staged_batch_and_keeps_its_counts(spark, tmp_path):
    store = SpreadStore(spark, str(tmp_path / "store"))
    batch = bars(spark, ("A", "2024.01.01 00:00:00"), ("B", "2024.01.01 00:00:00"))
    store.insert_new(batch.where("SYMBOL = 'A'"), load_id="first")
    expected = {"A": 0, "B": 1}
    assert {r.SYMBOL: r.new_rows for r in store.insert_new(batch, load_id="second").collect()} == expected
    try:
        store.insert_new(batch.unionAll(batch))
        raise AssertionError("repeated keys were loaded")
    except DuplicateBatchKeys:
        pass
    assert os.listdir(tmp_path / "store" / "staging") == []
    assert {r.SYMBOL: r.new_rows for r in store.insert_new(batch, load_id="second").collect()} == expected


def test_a_refresh_rewrites_only_the_months_that_changed(spark, tmp_path):
    store, export = SpreadStore(spark, str(tmp_path / "store")), tmp_path / "export"
    files = lambda: {str(f.relative_to(export)) for f in export.rglob("*.parquet")}
    store.insert_new(bars(spark, ("A", "2024.01.31 23:59:00"), ("A", "2024.02.01 00:00:00"), ("A", "2024.02.29 23:59:00"), ("B", "2024.02.01 00:00:00")))
    refresh_export(store, str(export))
    before = files()
    store.insert_new(bars(spark, ("A", "2024.02.10 00:00:00")))
    rows = refresh_export(store, str(export)).where("SYMBOL = 'A'").select("TIME").collect()
    assert sorted(r.TIME for r in rows) == ["2024.01.31 23:59:00", "2024.02.01 00:00:00", "2024.02.10 00:00:00", "2024.02.29 23:59:00"]
    assert {f.rsplit("/", 1)[0] for f in before - files()} == {"SYMBOL=A/month=2024-02"}


def test_a_named_symbol_without_new_rows_is_emptied(spark, tmp_path):
    path = str(tmp_path / "bars")
    overwrite_symbols(bars(spark, ("A'/B", "t1"), ("C", "t1"), ("D", "t1")), path)
    overwrite_symbols(bars(spark, ("C", "t2")), path, ["A'/B", "C"])
    stored = spark.read.schema(schemas.SPREAD_BARS).parquet(path)
    assert sorted((r.SYMBOL, r.TIME) for r in stored.collect()) == [("C", "t2"), ("D", "t1")]


def test_backup_rows_without_a_readable_time_are_set_aside(spark, tmp_path):
    raw = [("A", "2024-01-01 00:00:00", 1.0, 2.0), ("A", "n/a", 3.0, None), ("B", None, 1.0, 2.0), ("B", " ", 1.0, 2.0), ("B", "2024-02-30 00:00:00", 1.0, 2.0)]
    feeds = PublicFeeds(None, None, None, spark.createDataFrame(raw, schemas.BACKUP_TICKS_RAW))
    rows = set_aside_backup_ticks(feeds, str(tmp_path / "unreadable")).collect()
    assert sorted((r.symbol, str(r.raw_time), r.bid, r.reason) for r in rows) == [
        ("A", "n/a", 3.0, "unreadable_time"), ("B", " ", 1.0, "empty_time"), ("B", "2024-02-30 00:00:00", 1.0, "unreadable_time"), ("B", "None", 1.0, "no_time")
    ]
