"""Reports against DuckDB statements, and approximate reports against exact ones."""

from __future__ import annotations

import math

import pytest

from quotebars.plans import public, reports, terminal
from tests.oracle import assert_same, duck

JOBS = sorted(reports.oracle_statements())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def _runner(name):
    for module in (reports, terminal):
        if hasattr(module, f"run_{name}"):
            return getattr(module, f"run_{name}")
    raise KeyError(name)


@pytest.mark.parametrize("name", JOBS)
def test_report_matches_duckdb(spark, root, name):
    assert_same(_runner(name)(spark, root), duck(root), reports.oracle_statements()[name])


def test_spread_quantiles_are_rank_close(spark, root):
    got = {r["SYMBOL"]: r for r in reports.run_approx_spread_quantiles(spark, root).collect()}
    exact = public.run_public_spread_bars(spark, root).where("SPREAD IS NOT NULL").select("SYMBOL", "SPREAD").toPandas()
    assert set(got) == set(exact["SYMBOL"])
    for sym, grp in exact.groupby("SYMBOL"):
        values = sorted(grp["SPREAD"].tolist())
        n = len(values)
        assert got[sym]["n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target, slack = math.ceil(q * n), math.ceil(0.01 * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got[sym][col]]
            assert positions, (sym, col)
            assert min(abs(p - target) for p in positions) <= slack, (sym, col)


def test_tick_minutes_within_five_percent(spark, root):
    got = {r["symbol"]: r["minutes"] for r in reports.run_approx_tick_minutes(spark, root).collect()}
    exact = dict(
        duck(root).execute(
            "SELECT symbol, count(DISTINCT datetime // 60000) FROM quote_ticks WHERE datetime IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    assert set(got) == set(exact)
    for sym, n in exact.items():
        assert abs(got[sym] - n) <= 0.05 * n, (sym, got[sym], n)


def test_sample_is_a_sub_multiset_of_the_right_size(spark, root):
    con = duck(root)
    n = con.execute("SELECT count(*) FROM quote_ticks").fetchone()[0]
    sample = reports.run_sampled_tick_audit(spark, root).toPandas()
    k = len(sample)
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)
    seqs = set(con.execute("SELECT DISTINCT seq FROM quote_ticks").df()["seq"])
    assert set(sample["seq"]) <= seqs
    assert list(sample.columns) == ["seq", "symbol", "datetime", "bid", "ask", "vol"]


def test_heavy_symbols_respect_the_thresholds(spark, root):
    con = duck(root)
    n = con.execute("SELECT count(*) FROM quote_ticks").fetchone()[0]
    exact = dict(con.execute("SELECT symbol, count(*) FROM quote_ticks GROUP BY 1").fetchall())
    got = {r["symbol"]: r["approx_ticks"] for r in reports.run_approx_heavy_tick_symbols(spark, root).collect()}
    for sym, c in exact.items():
        if c > 0.05 * n:
            assert sym in got
        if c < 0.04 * n:
            assert sym not in got
    for sym, c in got.items():
        assert abs(c - exact[sym]) <= 0.005 * n
