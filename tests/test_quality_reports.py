"""Quality reports against their DuckDB statements, on sf0.01 and the odd tables."""

from __future__ import annotations

import pytest

from quotebars.plans import quality
from tests.oracle import assert_same, duck

JOBS = sorted(quality.oracle_statements())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("name", JOBS)
def test_quality_report_matches_duckdb(spark, root, name):
    run = getattr(quality, f"run_{name}")
    assert_same(run(spark, root), duck(root), quality.oracle_statements()[name])
