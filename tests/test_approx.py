"""Approximate operators on small hand-built rows, against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from quotebars.operators.approx import approx_distinct, approx_quantiles, bernoulli_sample, heavy_keys, top_n_per_key


def test_quantiles_ignore_nulls_and_handle_ties(spark):
    rows = [("A", float(v)) for v in [5, 1, 3, 3, 3, 2, 4]] + [("A", None), ("B", 7.0), ("C", None)]
    got = {r.k: r for r in approx_quantiles(spark.createDataFrame(rows, "k string, v double"), "k", "v", [0.5, 0.9], ["p50", "p90"]).collect()}
    assert set(got) == {"A", "B"}
    assert got["A"].n == 7 and got["A"].p50 == 3.0 and got["A"].p90 == 5.0
    assert got["B"].n == 1 and got["B"].p50 == got["B"].p90 == 7.0


def test_distinct_counts_are_exact_on_small_groups(spark):
    rows = [("A", i % 37) for i in range(500)] + [("B", None), ("B", 1), ("B", 1)]
    got = {r.k: r.n for r in approx_distinct(spark.createDataFrame(rows, "k string, v long"), "k", F.col("v"), "n").collect()}
    assert got == {"A": 37, "B": 1}


def test_heavy_keys_respect_the_share(spark):
    rows = [("hot",)] * 60 + [("warm",)] * 30 + [(f"k{i}",) for i in range(10)] + [(None,)] * 5
    got = {r.k: r.n for r in heavy_keys(spark.createDataFrame(rows, "k string"), "k", 0.2, "n").collect()}
    assert got == {"hot": 60, "warm": 30}


def test_sample_keeps_whole_rows_at_about_the_fraction(spark):
    df = spark.range(20_000).withColumn("v", F.col("id") * 2)
    sample = bernoulli_sample(df, 0.01)
    k = sample.count()
    assert abs(k - 200) <= 4 * math.sqrt(0.0099 * 20_000)
    assert sample.where(F.col("v") != F.col("id") * 2).count() == 0


def test_top_n_breaks_ties_by_the_next_key(spark):
    rows = [("A", 1.0, "t1"), ("A", 3.0, "t2"), ("A", 3.0, "t0"), ("A", 2.0, "t3"), ("B", None, "t9")]
    df = spark.createDataFrame(rows, "k string, v double, t string")
    got = [(r.k, r.rank, r.t) for r in top_n_per_key(df, "k", [F.col("v").desc(), F.col("t")], 2).orderBy("k", "rank").collect()]
    assert got == [("A", 1, "t0"), ("A", 2, "t2"), ("B", 1, "t9")]
