"""Cost overview, frozen prices, spread sketches and the daily summary, against DuckDB and brute force."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from quotebars import schemas
from quotebars.plans import costs, spells, summaries
from quotebars.sinks.folders import FolderSet
from quotebars.sinks.store import SpreadStore
from tests.oracle import assert_same, duck

JOBS = {
    "trading_cost_overview": (costs.run_trading_cost_overview, costs.trading_cost_overview_sql()),
    "frozen_price_spells": (spells.run_frozen_price_spells, spells.FROZEN_PRICE_SPELLS_SQL),
    "maintained_daily_summary": (summaries.run_maintained_daily_summary, summaries.maintained_daily_summary_sql()),
}


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_duckdb(spark, data_dir, table_set, name):
    run, sql = JOBS[name]
    root = f"{data_dir}/{table_set}"
    assert assert_same(run(spark, root), duck(root), sql)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_stored_quantiles_are_close_in_rank(spark, data_dir, table_set):
    root = f"{data_dir}/{table_set}"
    exact = duck(root).execute(
        """WITH s AS (SELECT symbol, strftime(epoch_ms(datetime), '%Y-%m') AS month, ask - bid AS spread FROM quote_ticks
                      WHERE datetime IS NOT NULL AND isfinite(bid) AND isfinite(ask))
           SELECT symbol, month, list(spread) FROM s GROUP BY ALL UNION ALL SELECT symbol, 'all', list(spread) FROM s GROUP BY ALL"""
    ).fetchall()
    spreads = {(s, p): sorted(v) for s, p, v in exact}
    found = summaries.run_tick_spread_quantile_store(spark, root).collect()
    assert {(r.symbol, r.period) for r in found} == set(spreads) and len(found) == len(spreads)
    for r in found:
        values = spreads[r.symbol, r.period]
        assert r.n == len(values)
        for q, value in ((0.5, r.p50), (0.99, r.p99)):
            places = [k for k, v in enumerate(values, 1) if v == value]
            assert places and min(abs(k - math.ceil(q * r.n)) for k in places) <= math.ceil(0.005 * r.n)


def test_sketches_take_late_ticks_once(spark, tmp_path):
    store = summaries.SpreadSketches(spark, str(tmp_path / "sketches"))
    ticks = spark.createDataFrame([(k, "A", k * 60_000, 1.0, 1.0 + k, None) for k in range(1, 100)], schemas.QUOTE_TICKS_RAW)
    for load in ("first", "first", "second"):
        store.add(ticks, load)
    assert [r.n for r in store.quantiles().where("period = 'all'").collect()] == [198]
    assert store.read().count() == 1


def test_a_summary_stopped_after_its_store_catches_up(spark, tmp_path, monkeypatch):
    day = lambda d, n: [("A", f"2024.01.{d:02d} 00:0{k}:00", 1.0, 1.0, 1.0, 1.0, k, float(k)) for k in range(n)]
    bars = lambda rows: spark.createDataFrame(rows, schemas.SPREAD_BARS)
    summary = summaries.DailySummary(SpreadStore(spark, str(tmp_path / "store")), str(tmp_path / "summary"))
    summary.build()
    summary.load(bars(day(1, 2) + day(2, 2)), 1)
    commit = FolderSet.commit

    def stopped(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr(FolderSet, "commit", stopped)
    with pytest.raises(KeyboardInterrupt):
        summary.load(bars(day(2, 5) + day(1, 1)), 2)
    monkeypatch.setattr(FolderSet, "commit", commit)
    for _ in range(2):
        summary.load(bars(day(2, 5) + day(1, 1)), 2)
        rows = sorted((r.day, r.bars, r.tick_volume, r.last_load) for r in summary.read().collect())
        assert rows == [("2024.01.01", 2, 1, 1), ("2024.01.02", 5, 10, 2)]


def test_spells_cross_blocks_and_stop_at_the_last_price(spark):
    hour = spells.BLOCK_MS
    public = [("A", 0, 1, 1.0, 2.0), ("A", 10, 2, 1.0, 2.0), ("A", 5 * hour, 3, 1.0, 2.0), ("A", 6 * hour, 4, 1.0, 3.0), ("A", 6 * hour, 5, 1.0, 2.0), ("A", 9 * hour, 6, 1.0, 2.0)]
    broker = [("A", 0, 7.0), ("A", 1, 8.0), ("A", 1, 8.0), ("A", 3 * hour, 4.0), ("A", 6 * hour, 9.0), ("B", 5, 1.0)]
    found = spells.frozen_price_spells(
        spark.createDataFrame(public, "symbol string, at long, seq long, bid double, ask double"), spark.createDataFrame(broker, "symbol string, at long, bid double")
    )
    ms = found.select(F.unix_millis("spell_start"), F.unix_millis("spell_end"), "ask", "broker_quotes", "broker_low", "broker_high").collect()
    assert [tuple(r) for r in ms] == [(0, 6 * hour, 2.0, 3, 4.0, 8.0)]
