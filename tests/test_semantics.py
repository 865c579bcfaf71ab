"""Hand-computed cases of the spread rules, on small rows built here."""

from __future__ import annotations

import glob
import os
import uuid
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quotebars import schemas
from quotebars.config import TimeRange
from quotebars.functions import from_epoch_s, local_time_text, parse_utc, to_long_or_zero
from quotebars.operators.aggregates import chunk_bounds, chunk_coverage
from quotebars.operators.quality import late_records, series_gaps
from quotebars.plans.public import PublicFeeds, public_spread_bars
from quotebars.plans.terminal import terminal_spread_bars
from quotebars.sinks.datasets import append_rows, overwrite_symbols, snapshot_table, write_if_absent
from quotebars.sinks.store import DuplicateBatchKeys, SpreadStore, compact, export_sorted

T0 = int(datetime(2024, 1, 1, tzinfo=timezone.utc).timestamp() * 1000)
NAN = float("nan")


def ms(minute: int, second: float = 0.0) -> int:
    return T0 + minute * 60_000 + int(round(second * 1000))


@pytest.fixture()
def scratch(spark):
    root = spark.sparkContext.getCheckpointDir()
    return f"{root}/test-{uuid.uuid4().hex[:10]}"


def hand_feeds(spark):
    instruments = spark.createDataFrame(
        [("AAA", 100.0, 5, "fx"), ("BBB", 1.0, 5, "fx"), ("CCC", 10.0, 5, "fx"), ("DDD", 1.0, 5, "fx")],
        schemas.INSTRUMENTS_RAW,
    ).select("symbol", "contract")
    bars = spark.createDataFrame(
        [
            (1, "AAA", ms(0), 1.0, 1.5, 1.0, 1.25, None),
            (2, "AAA", ms(1), 1.25, 2.0, 1.25, 1.5, 7),
            (3, "AAA", ms(1), 1.25, 2.0, 1.0, 1.75, 0),
            (4, "AAA", ms(2), 1.75, 2.0, 1.5, 2.0, None),
            (5, "AAA", ms(3), 2.0, 2.25, 2.0, 2.25, None),
            (6, "AAA", ms(4), 2.25, 2.5, 2.0, 2.5, 4),
            (7, "BBB", ms(0), 3.0, 3.5, 3.0, 3.25, 9),
            (8, "CCC", ms(0), 4.0, 5.0, 4.0, 4.5, None),
        ],
        schemas.QUOTE_BARS_RAW,
    )
    ticks = spark.createDataFrame(
        [
            (1, "AAA", ms(0), 1.0, 1.25, None),
            (2, "AAA", ms(0, 59.999), 1.5, 2.0, None),
            (3, "AAA", ms(1), 1.5, 1.25, None),
            (4, "AAA", ms(3, 10), 2.0, NAN, None),
            (5, "DDD", ms(0), 1.0, 2.0, None),
        ],
        schemas.QUOTE_TICKS_RAW,
    )
    backup = spark.createDataFrame(
        [
            ("AAA", "2024-01-01 00:02:30", 1.0, 9.0),
            ("CCC", "2024-01-01T00:00:10Z", 4.0, 4.5),
            ("CCC", "2024-01-01T02:00:20+02:00", 4.5, None),
            ("CCC", "n/a", 1.0, 1.0),  # an unreadable time, made up for the test
        ],
        schemas.BACKUP_TICKS_RAW,
    )
    return PublicFeeds(instruments, bars, ticks, backup)


def test_hand_computed_spread_bars(spark):
    rng = TimeRange.of("2024-01-01 00:00:00", "2024-01-01 00:03:00")
    got = {(r.SYMBOL, r.TIME): r for r in public_spread_bars(hand_feeds(spark), rng).collect()}
    expected = {
        ("AAA", "2024.01.01 00:00:00"): (1.0, 1.5, 1.0, 1.25, 2, 37.5),
        ("AAA", "2024.01.01 00:01:00"): (1.25, 2.0, 1.0, 1.75, 0, -25.0),
        ("AAA", "2024.01.01 00:02:00"): (1.75, 2.0, 1.5, 2.0, 0, 50.0),
        ("AAA", "2024.01.01 00:03:00"): (2.0, 2.25, 2.0, 2.25, 1, 25.0),
        ("BBB", "2024.01.01 00:00:00"): (3.0, 3.5, 3.0, 3.25, 0, 0.5),
        ("CCC", "2024.01.01 00:00:00"): (4.0, 5.0, 4.0, 4.5, 2, 2.5),
    }
    assert set(got) == set(expected)
    for key, (o, h, lo, c, vol, spread) in expected.items():
        r = got[key]
        assert (r.OPEN, r.HIGH, r.LOW, r.CLOSE, r.TICK_VOLUME) == (o, h, lo, c, vol), key
        assert r.SPREAD == pytest.approx(spread), key


def test_terminal_job_keeps_repeats_and_own_volume(spark):
    feeds = hand_feeds(spark)
    bars = feeds.quote_bars.select(
        "symbol", F.timestamp_millis("datetime").alias("ts"), "open", "high", "low", "close",
        F.coalesce("vol", F.lit(9)).cast("bigint").alias("tick_volume"),
    )
    ticks = feeds.quote_ticks.where(F.col("symbol") == "AAA").select(
        "symbol", F.timestamp_millis("datetime").alias("ts"), "bid", F.coalesce(F.nanvl("ask", F.lit(2.5)), F.lit(2.5)).alias("ask")
    )
    rows = terminal_spread_bars(bars, ticks, feeds.instruments).collect()
    assert len(rows) == 8
    aaa1 = [r for r in rows if r.SYMBOL == "AAA" and r.TIME == "2024.01.01 00:01:00"]
    assert len(aaa1) == 2
    ccc = [r for r in rows if r.SYMBOL == "CCC"][0]
    assert ccc.SPREAD == pytest.approx(10.0)
    bbb = [r for r in rows if r.SYMBOL == "BBB"][0]
    assert bbb.TICK_VOLUME == 9


def test_to_long_or_zero(spark):
    df = spark.createDataFrame([("12",), ("12.7",), ("-12.7",), ("abc",), ("NaN",), (None,)], "v string")
    assert [r[0] for r in df.select(to_long_or_zero("v")).collect()] == [12, 12, -12, 0, 0, 0]


def test_daylight_saving_keeps_instants_apart(spark):
    df = spark.createDataFrame([(1730611800,), (1730615400,)], "t long")
    rows = df.select(from_epoch_s("t").alias("ts")).select("ts", local_time_text("ts", "America/New_York").alias("x")).collect()
    assert [r.x for r in rows] == ["2024.11.03 01:30:00", "2024.11.03 01:30:00"]
    assert rows[0].ts != rows[1].ts


def test_parse_utc_accepts_zones_and_rejects_junk(spark):
    # Time texts made up for the test, readable and not.
    texts = [
        ("2024-02-03 10:15:23.456", "2024-02-03 10:15:23.456"),
        ("2024-02-03T10:15:23Z", "2024-02-03 10:15:23"),
        ("2024-02-03T12:15:23+02:00", "2024-02-03 10:15:23"),
        ("2024-02-03T05:15:23.5-05:00", "2024-02-03 10:15:23.5"),
        ("2024-02-30 10:00:00", None),
        ("2024-13-01T00:00:00Z", None),
        ("n/a", None),
        ("", None),
        ("1.7e12", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r[0] for r in df.select(parse_utc("t").cast("string")).collect()]
    assert got == [e for _, e in texts]


def test_chunks_are_half_open_with_a_closed_last(spark):
    rng = TimeRange.of("2024-01-01", "2024-03-05")
    starts = [c[1].strftime("%m-%d") for c in chunk_bounds(rng, 30)]
    assert starts == ["01-01", "01-31", "03-01"]
    with pytest.raises(ValueError):
        chunk_bounds(rng, 0)
    assert chunk_bounds(TimeRange.of("2024-01-02", "2024-01-01"), 30) == []
    inst = spark.createDataFrame([("AAA", 1.0)], schemas.INSTRUMENTS)
    bars = spark.createDataFrame(
        [("AAA", datetime(2024, 1, 31, tzinfo=timezone.utc)), ("AAA", datetime(2024, 1, 31, tzinfo=timezone.utc)),
         ("AAA", datetime(2024, 3, 5, tzinfo=timezone.utc))],
        "symbol string, ts timestamp",
    )
    cov = {r.chunk_no: r.bars for r in chunk_coverage(bars, inst, rng, 30).collect()}
    assert cov == {1: 0, 2: 1, 3: 1}


def test_late_records_match_a_brute_force(spark):
    rows = [(1, "A", 10_000_000), (2, "A", 10_000_000 - 61_000), (3, "B", 5), (3, "B", 5),
            (4, "A", None), (5, "A", 9_000_000), (6, "B", 4), (7, "A", 10_000_000 - 59_000)]
    df = spark.createDataFrame(rows, "seq long, symbol string, datetime long")
    got = sorted((r.seq, r.lateness_ms) for r in late_records(df, block=3).collect())
    expected = []
    recs = sorted(set(rows))
    for seq, sym, dt in recs:
        prior = [d for s2, y, d in recs if y == sym and s2 < seq and d is not None]
        if dt is not None and prior and dt < max(prior) - 60_000:
            expected.append((seq, max(prior) - dt))
    assert got == sorted(expected)


def test_series_gaps_match_a_brute_force(spark):
    minutes = [0, 1, 2, 5, 1439, 1441, 3000]
    pts = [("A", datetime.fromtimestamp(T0 / 1000 + m * 60, tz=timezone.utc)) for m in minutes]
    df = spark.createDataFrame(pts + [("B", pts[0][1])], "symbol string, minute timestamp")
    got = sorted((r.symbol, r.missing) for r in series_gaps(df, "symbol", "minute").collect())
    expected = sorted(("A", b - a - 1) for a, b in zip(minutes, minutes[1:]) if b - a > 1)
    assert got == expected


def _spread_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.SPREAD_BARS)


def test_store_inserts_only_new_keys_and_reruns_add_nothing(spark, scratch):
    first = _spread_rows(spark, [("A", "2024.01.01 00:00:00", 1.0, 1.0, 1.0, 1.0, 1, 0.1),
                                 ("B", "2024.01.01 00:00:00", 1.0, 1.0, 1.0, 1.0, 1, 0.1)])
    store = SpreadStore(spark, f"{scratch}/store")
    store.ensure()
    assert store.read().count() == 0
    assert {r.SYMBOL: r.new_rows for r in store.insert_new(first).collect()} == {"A": 1, "B": 1}
    changed = _spread_rows(spark, [("A", "2024.01.01 00:00:00", 9.0, 9.0, 9.0, 9.0, 9, 9.9),
                                   ("A", "2024.01.01 00:01:00", 2.0, 2.0, 2.0, 2.0, 2, 0.2)])
    assert {r.SYMBOL: r.new_rows for r in store.insert_new(changed).collect()} == {"A": 1}
    assert {r.SYMBOL: r.new_rows for r in store.insert_new(changed).collect()} == {"A": 0}
    stored = {(r.SYMBOL, r.TIME): r.OPEN for r in store.read().collect()}
    assert stored == {("A", "2024.01.01 00:00:00"): 1.0, ("B", "2024.01.01 00:00:00"): 1.0,
                      ("A", "2024.01.01 00:01:00"): 2.0}


def test_store_rejects_repeated_batch_keys_and_writes_nothing(spark, scratch):
    store = SpreadStore(spark, f"{scratch}/store")
    dup = _spread_rows(spark, [("A", "2024.01.01 00:00:00", 1.0, 1.0, 1.0, 1.0, 1, 0.1),
                               ("A", "2024.01.01 00:00:00", 2.0, 1.0, 1.0, 1.0, 1, 0.1)])
    with pytest.raises(DuplicateBatchKeys):
        store.insert_new(dup)
    assert store.read().count() == 0


def test_a_stopped_load_stays_invisible_and_the_rerun_is_clean(spark, scratch):
    store = SpreadStore(spark, f"{scratch}/store")
    batch = _spread_rows(spark, [("A", f"2024.01.01 00:0{i}:00", 1.0, 1.0, 1.0, 1.0, 1, 0.1) for i in range(5)])
    store.stage(batch)  # written, never committed
    assert store.read().count() == 0
    store.insert_new(batch)
    store.insert_new(batch)
    assert store.read().count() == 5


def test_overwrite_symbols_leaves_other_symbols(spark, scratch):
    path = f"{scratch}/by-symbol"
    overwrite_symbols(_spread_rows(spark, [("A", "t1", 1.0, 1.0, 1.0, 1.0, 1, 0.1),
                                           ("B", "t1", 1.0, 1.0, 1.0, 1.0, 1, 0.1)]), path)
    overwrite_symbols(_spread_rows(spark, [("A", "t2", 2.0, 2.0, 2.0, 2.0, 2, 0.2)]), path)
    got = sorted((r.SYMBOL, r.TIME) for r in spark.read.parquet(path).collect())
    assert got == [("A", "t2"), ("B", "t1")]


def test_append_write_if_absent_and_snapshot(spark, scratch):
    rows = spark.createDataFrame([("x", 1), ("y", 2)], schemas.DEMO_ROWS)
    more = spark.createDataFrame([("a", 4), ("b", 5), ("c", 6)], schemas.DEMO_ROWS)
    path = f"{scratch}/append"
    assert append_rows(rows, path).count() == 2
    assert append_rows(more, path).count() == 5
    assert append_rows(more, path).count() == 8
    once = f"{scratch}/once"
    write_if_absent(rows, once)
    assert write_if_absent(more, once).count() == 2
    name = f"snap_{uuid.uuid4().hex[:8]}"
    snapshot_table(rows, name, f"{scratch}/snap")
    assert snapshot_table(more, name, f"{scratch}/snap").count() == 2


def test_compact_picks_the_first_row_in_value_order(spark, scratch):
    rows = _spread_rows(spark, [("A", "t", 2.0, 1.0, 1.0, 1.0, 1, 0.1), ("A", "t", NAN, 1.0, 1.0, 1.0, 1, 0.1),
                                ("A", "t", None, 1.0, 1.0, 1.0, 1, 0.1), ("A", "t", 1.5, 1.0, 1.0, 1.0, 1, 0.1),
                                ("B", "t", 1.0, 1.0, 1.0, 1.0, 1, NAN), ("B", "t", 1.0, 1.0, 1.0, 1.0, 1, NAN)])
    got = {r.SYMBOL: r.OPEN for r in compact(rows, f"{scratch}/compact").collect()}
    assert got == {"A": 1.5, "B": 1.0}


def test_export_files_are_in_time_order(spark, scratch):
    rows = [("A", f"2024.01.{d:02d} 00:00:00", 1.0, 1.0, 1.0, 1.0, 1, 0.1) for d in range(28, 0, -1)]
    rows += [("B", "2024.01.01 00:00:00", 1.0, 1.0, 1.0, 1.0, 1, 0.1)]
    path = f"{scratch}/export"
    export_sorted(_spread_rows(spark, rows), path, partitions=4)
    export_sorted(_spread_rows(spark, rows[:5]), path, partitions=4)
    local = path.replace("file:", "")
    symbols = sorted(os.path.basename(d) for d in glob.glob(f"{local}/SYMBOL=*"))
    assert symbols == ["SYMBOL=A"]
    times = []
    for f in sorted(glob.glob(f"{local}/SYMBOL=A/month=*/*.parquet")):
        times += pq.read_table(f).column("TIME").to_pylist()
    assert times == sorted(times) and len(times) == 5


def test_plans_push_filters_and_run_no_python(spark, data_dir, capsys):
    from quotebars.plans.public import run_public_spread_bars

    run_public_spread_bars(spark, f"{data_dir}/sf0.001").explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(datetime," in plan
    assert "Python" not in plan


def test_incremental_load_exports_and_compacts_on_request(spark, scratch):
    from quotebars.plans.store import incremental_spread_load

    base = f"{scratch}/base"
    _spread_rows(spark, [("A", "2024.01.01 00:00:00", 1.0, 1.0, 1.0, 1.0, 1, 0.1),
                         ("A", "2024.01.01 00:00:00", 0.5, 1.0, 1.0, 1.0, 1, 0.1)]).write.parquet(base)
    store = SpreadStore(spark, f"{scratch}/store", base=base)
    batch = _spread_rows(spark, [("A", "2024.01.01 00:00:00", 9.0, 9.0, 9.0, 9.0, 9, 9.9),
                                 ("B", "2024.01.01 00:00:00", 2.0, 2.0, 2.0, 2.0, 2, 0.2)])
    counts = {r.SYMBOL: r.new_rows for r in incremental_spread_load(
        store, batch, f"{scratch}/export", f"{scratch}/compact").collect()}
    assert counts == {"A": 0, "B": 1}
    assert spark.read.parquet(f"{scratch}/export").count() == 3
    compacted = {(r.SYMBOL, r.OPEN) for r in spark.read.parquet(f"{scratch}/compact").collect()}
    assert compacted == {("A", 0.5), ("B", 2.0)}


def test_export_refresh_rewrites_only_changed_symbols(spark, scratch):
    from quotebars.sinks.store import refresh_export

    store = SpreadStore(spark, f"{scratch}/store")
    store.insert_new(_spread_rows(spark, [("A", "2024.01.01 00:00:00", 1.0, 1.0, 1.0, 1.0, 1, 0.1),
                                          ("B", "2024.01.01 00:00:00", 1.0, 1.0, 1.0, 1.0, 1, 0.1)]))
    path = f"{scratch}/export"
    refresh_export(store, path)
    local = path.replace("file:", "")
    assert glob.glob(f"{local}/SYMBOL=B/month=*/*.parquet")
    b_files = sorted(glob.glob(f"{local}/SYMBOL=B/month=*/*.parquet"))
    store.insert_new(_spread_rows(spark, [("A", "2024.01.01 00:01:00", 2.0, 2.0, 2.0, 2.0, 2, 0.2),
                                          ("B", "2024.01.01 00:00:00", 9.0, 9.0, 9.0, 9.0, 9, 9.9)]))
    exported = refresh_export(store, path)
    assert sorted(glob.glob(f"{local}/SYMBOL=B/month=*/*.parquet")) == b_files
    assert sorted(map(repr, exported.collect())) == sorted(map(repr, store.read().collect()))
    times = []
    for f in sorted(glob.glob(f"{local}/SYMBOL=A/month=*/*.parquet")):
        times += pq.read_table(f).column("TIME").to_pylist()
    assert times == ["2024.01.01 00:00:00", "2024.01.01 00:01:00"]
    # Nothing new: the refresh leaves the export as it is.
    a_files = sorted(glob.glob(f"{local}/SYMBOL=A/month=*/*.parquet"))
    refresh_export(store, path)
    assert sorted(glob.glob(f"{local}/SYMBOL=A/month=*/*.parquet")) == a_files


def test_store_history_lists_loads_and_rows(spark, scratch):
    store = SpreadStore(spark, f"{scratch}/store")
    store.insert_new(_spread_rows(spark, [("A", "t1", 1.0, 1.0, 1.0, 1.0, 1, 0.1), ("B", "t1", 1.0, 1.0, 1.0, 1.0, 1, 0.1)]),
                     load_id="first")
    store.insert_new(_spread_rows(spark, [("A", "t1", 2.0, 1.0, 1.0, 1.0, 1, 0.1), ("A", "t2", 1.0, 1.0, 1.0, 1.0, 1, 0.1)]),
                     load_id="second")
    store.insert_new(_spread_rows(spark, [("A", "t1", 3.0, 1.0, 1.0, 1.0, 1, 0.1)]), load_id="third")
    got = {r.load_id: r.rows for r in store.history().collect()}
    assert got == {"first": 2, "second": 1, "third": 0}


def test_one_to_one_join_fails_on_repeated_raw_bars(spark, data_dir):
    from pyspark.errors import PySparkException

    from quotebars.functions import floor_minute, from_epoch_ms
    from quotebars.operators.joins import join_one_to_one
    from quotebars.plans.feeds import all_tick_minute_stats
    from quotebars.sources.feeds import FeedTables

    t = FeedTables(spark, f"{data_dir}/odd")
    raw = t.quote_bars().select("symbol", floor_minute(from_epoch_ms("datetime")).alias("minute"), "seq")
    stats = all_tick_minute_stats(t)
    with pytest.raises(PySparkException):
        join_one_to_one(raw, stats, ["symbol", "minute"]).collect()


def test_export_refuses_the_store_folder(spark, scratch):
    from quotebars.sinks.store import refresh_export

    store = SpreadStore(spark, f"{scratch}/store")
    with pytest.raises(ValueError):
        refresh_export(store, f"{scratch}/store/export")


def test_spread_bars_refuse_a_non_utc_session(spark):
    rng = TimeRange.of("2024-01-01 00:00:00", "2024-01-01 00:03:00")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        with pytest.raises(ValueError):
            public_spread_bars(hand_feeds(spark), rng)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_store_survives_a_cut_off_marker_and_reports_missing_loads(spark, scratch):
    import os

    from pyspark.errors import AnalysisException

    store = SpreadStore(spark, f"{scratch}/store")
    row = lambda symbol: _spread_rows(spark, [(symbol, "2024.01.01 00:00:00", 1.0, 1.0, 1.0, 1.0, 1, 0.1)])
    os.makedirs(f"{scratch}/store/commits/first.stopped".replace("file:", ""))  # an attempt that ended while writing its marker
    store.insert_new(row("A"), load_id="first")
    store.insert_new(row("B"), load_id="second")
    assert {r.SYMBOL for r in store.read().collect()} == {"A", "B"}
    gone = f"{store.loads_path}/load={store.committed()['second']}".replace("file:", "")
    os.rename(gone, gone.replace("load=", "moved="))
    with pytest.raises(AnalysisException):
        store.read().collect()


def test_one_to_one_join_sees_repeats_without_a_partner(spark):
    from pyspark.errors import PySparkException

    from quotebars.operators.joins import join_one_to_one

    one = spark.createDataFrame([(1, "a")], "k int, x string")
    with pytest.raises(PySparkException):
        join_one_to_one(one, spark.createDataFrame([(2, "b"), (2, "c")], "k int, y string"), ["k"]).collect()
    assert join_one_to_one(one, spark.createDataFrame([(1, "b")], "k int, y string"), ["k"]).collect() == [(1, "a", "b")]


def test_text_volumes_load_as_whole_numbers(spark):
    from quotebars.sources.feeds import normalize_bars

    rows = [("A", 0, 1.0, 1.0, 1.0, 1.0, v, i) for i, v in enumerate(["12.7", "abc", None, "5"])]
    bars = spark.createDataFrame(rows, "symbol string, datetime long, open double, high double, low double, close double, vol string, seq long")
    assert [r.tick_volume for r in normalize_bars(bars).orderBy("seq").collect()] == [12, 0, None, 5]
