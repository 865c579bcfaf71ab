"""Feed-level jobs against their DuckDB statements, on sf0.01 and the odd tables."""

from __future__ import annotations

import pytest

from quotebars.plans import feeds, public
from tests.oracle import assert_same, duck

FEED_JOBS = sorted(feeds.oracle_statements())
PUBLIC_JOBS = {
    "public_spread_bars": public.public_spread_bars_sql(),
    "tick_feed_choice": public.tick_feed_choice_sql(),
    "spread_source_audit": public.spread_source_audit_sql(),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("name", FEED_JOBS)
def test_feed_job_matches_duckdb(spark, root, name):
    run = getattr(feeds, f"run_{name}")
    assert_same(run(spark, root), duck(root), feeds.oracle_statements()[name])


@pytest.mark.parametrize("name", sorted(PUBLIC_JOBS))
def test_public_job_matches_duckdb(spark, root, name):
    run = getattr(public, f"run_{name}")
    assert_same(run(spark, root), duck(root), PUBLIC_JOBS[name])
