"""Streaming jobs on small streams the tests land themselves."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from quotebars import schemas
from quotebars.config import FIRST_QUARTER_2024
from quotebars.sinks.store import SpreadStore
from quotebars.streaming import bars as bar_jobs
from quotebars.streaming import ticks as tick_jobs
from quotebars.streaming.ticks import StreamPaths

T0 = int(datetime(2024, 1, 1, tzinfo=timezone.utc).timestamp() * 1000)
HOUR = 3600 * 1000


@pytest.fixture()
def paths(spark):
    work = f"{spark.sparkContext.getCheckpointDir()}/stream-{uuid.uuid4().hex[:10]}"
    return StreamPaths(f"{work}/source", f"{work}/sink", f"{work}/checkpoint")


def land(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def drain(query):
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def test_minute_stats_drop_late_rows_and_close_with_heartbeats(spark, paths):
    land(spark, [(1, "A", T0 + 1_000, 1.0, 1.5, 2.0), (2, "A", T0 + 2_000, 1.0, float("nan"), None)],
         schemas.QUOTE_TICKS_RAW, paths.source)
    land(spark, [(3, "A", T0 + 10 * HOUR, 2.0, 2.5, 1.0)], schemas.QUOTE_TICKS_RAW, paths.source)
    land(spark, [(4, "A", T0 + 10 * HOUR + 1_000, 2.0, 2.5, 1.0)], schemas.QUOTE_TICKS_RAW, paths.source)
    # Far behind the newest quote: dropped once the watermark has moved past
    # them (Spark judges late rows against the previous batch's watermark).
    land(spark, [(5, "A", T0 + 3 * HOUR, 9.0, 9.5, 1.0), (6, "A", T0 + 5_000, 9.0, 9.5, 1.0)],
         schemas.QUOTE_TICKS_RAW, paths.source)
    # Heartbeats (NULL symbol) far after the data close the last minutes.
    land(spark, [(7, None, T0 + 40 * HOUR, None, None, None)], schemas.QUOTE_TICKS_RAW, paths.source)
    land(spark, [(8, None, T0 + 41 * HOUR, None, None, None)], schemas.QUOTE_TICKS_RAW, paths.source)
    drain(tick_jobs.start_tick_minute_stats(spark, paths, max_files_per_trigger=1))
    got = {
        (r.minute.hour, r.minute.minute): (r.tick_count, r.spread_tick, r.tick_vol_sum)
        for r in spark.read.schema(schemas.MINUTE_STATS).parquet(paths.sink).collect()
    }
    assert got[(0, 0)] == (2, pytest.approx(0.5), 2.0)
    assert got[(10, 0)] == (2, pytest.approx(0.5), 2.0)
    assert set(got) == {(0, 0), (10, 0)}


def test_dedupe_survives_a_restart(spark, paths):
    rows = [(1, "A", T0, 1.0, 1.1, None), (2, "A", None, 1.0, 1.1, None)]
    land(spark, rows + rows[:1], schemas.QUOTE_TICKS_RAW, paths.source)
    drain(tick_jobs.start_tick_dedupe(spark, paths))
    land(spark, rows + [(3, "B", T0, 2.0, 2.1, 0.5)], schemas.QUOTE_TICKS_RAW, paths.source)
    drain(tick_jobs.start_tick_dedupe(spark, paths))
    got = sorted(r.seq for r in spark.read.schema(schemas.QUOTE_TICKS_RAW).parquet(paths.sink).collect())
    assert got == [1, 2, 3]


def test_latest_bars_take_late_revisions(spark, paths):
    land(spark, [(5, "A", T0, 1.0, 1.0, 1.0, 1.0, 1)], schemas.QUOTE_BARS_RAW, paths.source)
    land(spark, [(3, "A", T0, 2.0, 2.0, 2.0, 2.0, 2), (9, "A", T0 + 60_000, 3.0, 3.0, 3.0, 3.0, 3)],
         schemas.QUOTE_BARS_RAW, paths.source)
    land(spark, [(7, "A", T0, 4.0, 4.0, 4.0, 4.0, None)], schemas.QUOTE_BARS_RAW, paths.source)
    drain(bar_jobs.start_latest_bars(spark, paths, max_files_per_trigger=1))
    got = {r.minute.minute: r.seq for r in bar_jobs.read_latest_bars(spark, paths.sink).collect()}
    assert got == {0: 7, 1: 9}


def test_store_append_writes_each_key_once(spark, paths):
    store = SpreadStore(spark, paths.sink)
    row = ("A", "2024.01.01 00:00:00", 1.0, 1.0, 1.0, 1.0, 1, 0.1)
    land(spark, [row], schemas.SPREAD_BARS, paths.source)
    drain(bar_jobs.start_store_append(spark, paths.source, store, paths.checkpoint, "t"))
    # A replay of the committed micro-batch writes nothing.
    store.insert_new(spark.createDataFrame([row], schemas.SPREAD_BARS), load_id=next(i for i in store.committed_loads() if i.startswith("t-")))
    land(spark, [row, ("A", "2024.01.01 00:01:00", 2.0, 2.0, 2.0, 2.0, 2, 0.2)], schemas.SPREAD_BARS, paths.source)
    drain(bar_jobs.start_store_append(spark, paths.source, store, paths.checkpoint, "t"))
    assert store.read().count() == 2
    counts = sorted((r.batch_id, r.new_rows) for r in bar_jobs.stream_new_row_counts(store, paths.checkpoint, "t").collect())
    assert counts == [(0, 1), (1, 1)]
    # a stream of a longer name and a fresh checkpoint of the same name count for themselves
    drain(bar_jobs.start_store_append(spark, paths.source, store, f"{paths.checkpoint}-eu", "t-eu", max_files_per_trigger=1))
    drain(bar_jobs.start_store_append(spark, paths.source, store, f"{paths.checkpoint}-new", "t", max_files_per_trigger=1))
    assert sorted((r.batch_id, r.new_rows) for r in bar_jobs.stream_new_row_counts(store, paths.checkpoint, "t").collect()) == counts


def test_backup_parse_splits_readable_and_quarantined(spark, paths):
    # Time texts made up for the test, one of them unreadable.
    land(spark, [("A", "2024-01-01T00:00:01Z", 1.0, 2.0), ("A", "n/a", 1.0, 2.0), ("A", None, float("nan"), 2.0)],
         schemas.BACKUP_TICKS_RAW, paths.source)
    good, bad = tick_jobs.start_backup_ticks_parse(spark, paths, paths.sink + "-q")
    drain(good)
    drain(bad)
    assert spark.read.parquet(paths.sink).count() == 1
    assert spark.read.parquet(paths.sink + "-q").count() == 2


def test_late_quarantine_uses_earlier_batches_only(spark, paths):
    land(spark, [(1, "A", T0 + 10 * HOUR, 1.0, 1.1, None)], schemas.QUOTE_TICKS_RAW, paths.source)
    land(spark, [(4, "A", T0 + 10 * HOUR + 1_000, 1.0, 1.1, None)], schemas.QUOTE_TICKS_RAW, paths.source)
    land(spark, [(2, "A", T0, 1.0, 1.1, None), (3, "A", T0 + 9 * HOUR, 1.0, 1.1, None)],
         schemas.QUOTE_TICKS_RAW, paths.source)
    drain(tick_jobs.start_late_tick_quarantine(spark, paths, max_files_per_trigger=1))
    got = [r.seq for r in tick_jobs.read_late_tick_quarantine(spark, paths.sink).collect()]
    assert got == [2]
    assert tick_jobs.read_late_tick_quarantine(spark, paths.sink).where(F.col("seq") == 3).count() == 0


def test_spread_bars_follow_a_feed_switch(spark, paths):
    from quotebars.config import TimeRange
    from quotebars.plans.public import PublicFeeds, public_spread_bars

    work = paths.sink.rsplit("/", 1)[0]
    feeds_root, bars_src, ticks_src = f"{work}/feeds", f"{work}/bars", f"{work}/ticks"
    rng = TimeRange.of("2024-01-01 00:00:00", "2024-01-01 01:00:00")
    instruments = spark.createDataFrame([("A", 10.0)], schemas.INSTRUMENTS)
    spark.createDataFrame([("A", "2024-01-01 00:00:10", 1.0, 1.5)], schemas.BACKUP_TICKS_RAW).write.parquet(
        f"{feeds_root}/backup_ticks.parquet"
    )
    land(spark, [(1, "A", T0, 1.0, 2.0, 1.0, 1.5, None), (2, "A", T0 + 60_000, 1.0, 3.0, 1.0, 2.0, None)],
         schemas.QUOTE_BARS_RAW, bars_src)
    land(spark, [(9, "Z", T0, 1.0, 1.1, None)], schemas.QUOTE_TICKS_RAW, ticks_src)
    q = bar_jobs.start_spread_bars(spark, feeds_root, bars_src, ticks_src, paths.sink, paths.checkpoint, rng, instruments)
    drain(q)
    first = {r.TIME[-5:]: r.SPREAD for r in bar_jobs.read_spread_bars(spark, paths.sink).collect()}
    assert first == {"00:00": pytest.approx(5.0), "01:00": pytest.approx(20.0)}
    # A primary tick arrives: the symbol switches feed and every minute is redone.
    land(spark, [(10, "A", T0 + 61_000, 1.0, 1.2, 3.0)], schemas.QUOTE_TICKS_RAW, ticks_src)
    drain(bar_jobs.start_spread_bars(spark, feeds_root, bars_src, ticks_src, paths.sink, paths.checkpoint, rng, instruments))
    got = {r.TIME: (r.SPREAD, r.TICK_VOLUME) for r in bar_jobs.read_spread_bars(spark, paths.sink).collect()}
    batch = PublicFeeds(
        instruments,
        spark.read.parquet(bars_src),
        spark.read.parquet(ticks_src),
        spark.read.parquet(f"{feeds_root}/backup_ticks.parquet"),
    )
    expected = {r.TIME: (r.SPREAD, r.TICK_VOLUME) for r in public_spread_bars(batch, rng).collect()}
    assert got == expected
    assert got["2024.01.01 00:00:00"][0] == pytest.approx(10.0)


def test_a_symbol_whose_backup_ticks_come_later_is_recomputed(spark, tmp_path):
    bars, ticks, feeds = (str(tmp_path / p) for p in ("bars", "ticks", "feeds"))
    instruments = spark.createDataFrame([("A", 10.0)], schemas.INSTRUMENTS)
    backup = lambda *rows: spark.createDataFrame(rows, schemas.BACKUP_TICKS_RAW).write.mode("append").parquet(f"{feeds}/backup_ticks.parquet")
    january = 1_704_067_200_000

    def run(seq):
        bar = (seq, "A", january + seq * 60_000, 1.0, 3.0, 1.0, 2.0, None)
        spark.createDataFrame([bar], schemas.QUOTE_BARS_RAW).write.mode("append").parquet(bars)
        query = bar_jobs.start_spread_bars(spark, feeds, bars, ticks, str(tmp_path / "sink"), str(tmp_path / "checkpoint"), FIRST_QUARTER_2024, instruments)
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return sorted((r.TIME[-5:], r.SPREAD, r.TICK_VOLUME) for r in bar_jobs.read_spread_bars(spark, str(tmp_path / "sink")).collect())

    spark.createDataFrame([], schemas.QUOTE_TICKS_RAW).write.parquet(ticks)
    backup(("B", "2024-01-01 00:00:00", 1.0, 2.0))
    assert run(0) == [("00:00", 20.0, 0)]
    backup(("A", "2024-01-01 00:00:30", 1.0, 1.5), ("A", "2024-01-01 00:00:40", 1.0, 1.5))
    assert run(1) == [("00:00", 5.0, 2), ("01:00", 20.0, 0)]
