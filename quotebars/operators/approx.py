"""Approximate and sampled statistics.

All of them are mergeable aggregates (sketches combined map-side) or
per-row Bernoulli sampling, so a hot symbol costs no more than its scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sketch accuracy of ``percentile_approx``: the rank error is at most
# n / accuracy, i.e. 0.01 % of a group.
QUANTILE_ACCURACY = 10_000

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_quantiles(df: DataFrame, key: str, value: str, qs: list[float], names: list[str]) -> DataFrame:
    """Per key: exact count ``n`` and rank-approximate quantiles of ``value``."""
    p = F.percentile_approx(value, qs, QUANTILE_ACCURACY)
    rows = df.where(F.col(value).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"), p.alias("__q"))
    return rows.select(key, "n", *[F.col("__q")[i].alias(name) for i, name in enumerate(names)])


def approx_distinct(df: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    """Per key: the approximate number of distinct ``value`` (HyperLogLog++)."""
    return df.groupBy(key).agg(F.approx_count_distinct(value, DISTINCT_RSD).alias(name))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int | None = None) -> DataFrame:
    """Each row kept independently with probability ``fraction``, without replacement."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def heavy_keys(df: DataFrame, key: str, share: float, count_name: str) -> DataFrame:
    """Keys holding more than ``share`` of all rows, with their row counts.

    Counts are combined map-side, so only one row per key and task is
    shuffled; the total comes from the per-key table (one row per key).
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy())
    return per_key.withColumn("__total", total).where(F.col(count_name) > F.col("__total") * share).drop("__total")


def top_n_per_key(df: DataFrame, key: str, order: list[Column], n: int, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each key in ``order``; Spark limits each key before the shuffle."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)
