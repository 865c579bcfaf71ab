"""Bar histories and price checks against DuckDB statements and hand-computed rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from quotebars.plans import history
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(history.oracle_statements()))
def test_job_matches_duckdb(spark, data_dir, table_set, name):
    root = f"{data_dir}/{table_set}"
    assert assert_same(getattr(history, f"run_{name}")(spark, root), duck(root), history.oracle_statements()[name])


def test_a_public_quote_counts_for_a_minute_across_blocks(spark):
    hour = history.BLOCK_MS
    public = spark.createDataFrame([("A", hour - 1000, 1, 10.0), ("A", hour - 1000, 2, 11.0)], "symbol string, at long, seq long, mid double")
    broker = spark.createDataFrame([("A", hour - 2000, 9.0), ("A", hour + 59_000, 12.0), ("A", hour + 59_001, 50.0)], "symbol string, at long, mid double")
    row = history.broker_price_deviation(broker, public).first()
    assert (row.quotes, row.matched, row.mean_deviation, row.max_deviation) == (3, 1, 1.0, 1.0)


def test_one_repeated_quote_is_not_stale(spark):
    ticks = spark.createDataFrame(
        [("A", 0, 1, 1.0, 2.0), ("A", 0, 1, 1.0, 2.0), ("B", 0, 2, 1.0, 2.0), ("B", 5, 3, 1.0, 2.0), ("C", 0, 4, 1.0, None), ("C", 1, 5, 1.0, 2.0)],
        "symbol string, s long, seq long, bid double, ask double",
    ).selectExpr("symbol", "timestamp_seconds(s) AS ts", "seq", "bid", "ask")
    rows = {r.symbol: (r.records, r.quotes, r.stale) for r in history.stale_quote_minutes(ticks).collect()}
    assert rows == {"A": (1, 1, False), "B": (2, 2, True), "C": (2, 1, False)}


def test_more_ticks_make_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(history, "TASK_TICKS", 100)
    ticks = spark.range(4000).selectExpr("char(65 + id div 2000) AS symbol", "timestamp_seconds(id * 6) AS ts", "id AS seq", "1.0D AS bid", "id % 20 * 1.0D AS ask")
    found = history.stale_quote_minutes(ticks).withColumn("task", F.spark_partition_id()).collect()
    assert len({r.task for r in found}) > 8 and max(Counter(r.task for r in found).values()) <= 50
    assert {(r.records, r.quotes, r.bids, r.asks, r.stale) for r in found} == {(10, 10, 1, 10, False)} and len(found) == 400


def test_a_change_of_sign_is_a_jump(spark):
    # three days with median spreads 1, 2 and -2
    bars = spark.createDataFrame([("A", 0, 0.5), ("A", 60, 1.5), ("A", 86400, 2.0), ("A", 5 * 86400, -2.0), ("A", 6 * 86400, None)], "symbol string, s long, SPREAD double")
    rows = history.spread_jumps(bars.selectExpr("symbol", "timestamp_seconds(s) AS ts", "SPREAD")).orderBy("day").collect()
    assert [(r.median_spread, r.previous_median, r.jump) for r in rows] == [(2.0, 1.0, False), (-2.0, 2.0, True)]
