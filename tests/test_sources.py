"""Readers: any-case names, text and Parquet round trips, optional and rejected feeds."""

from __future__ import annotations

import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quotebars import schemas
from quotebars.operators.aggregates import tick_minute_stats
from quotebars.sources import (
    listed_instruments,
    read_backup_ticks,
    read_public_bars,
    read_public_ticks,
    split_backup_ticks,
    validate_instruments,
)


@pytest.fixture()
def scratch(spark):
    return f"{spark.sparkContext.getCheckpointDir()}/src-{uuid.uuid4().hex[:10]}"


def _rows(df):
    return sorted((tuple((v is None, v if v is not None else 0) for v in r) for r in df.collect()), key=repr)


def test_csv_and_parquet_bars_agree(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    parquet = read_public_bars(spark, f"{root}/quote_bars.parquet")
    raw = spark.read.parquet(f"{root}/quote_bars.parquet").where(~F.isnan("close") | F.col("close").isNull())
    # Header names in another letter case, as a text export might have them.
    renamed = raw.select(*[F.col(c).alias(c.upper() if c != "datetime" else "DateTime") for c in raw.columns])
    renamed.write.option("header", "true").csv(f"{scratch}/bars_csv")
    csv = read_public_bars(spark, f"{scratch}/bars_csv", fmt="csv")
    expected = parquet.join(raw.select("seq"), "seq", "left_semi").select(*parquet.columns)
    assert csv.columns == expected.columns
    assert _rows(csv) == _rows(expected)


def test_ticks_without_volume_count_rows(spark, scratch):
    df = spark.createDataFrame(
        [(1, "A", 1704067200000, 1.0, 1.5), (2, "A", 1704067201000, 1.0, None)],
        "seq long, Symbol string, DATETIME long, Bid double, ASK double",
    )
    df.write.parquet(f"{scratch}/ticks")
    ticks = read_public_ticks(spark, f"{scratch}/ticks")
    assert "vol" not in ticks.columns
    stats = tick_minute_stats(ticks).collect()
    assert stats[0].tick_vol_sum == stats[0].tick_count == 2


def test_missing_backup_feed_means_no_ticks(spark, scratch):
    clean, rejected = read_backup_ticks(spark, f"{scratch}/nowhere")
    assert clean.count() == 0 and rejected.count() == 0
    assert clean.columns == ["symbol", "ts", "bid", "ask"]


def test_backup_feed_without_ask_is_rejected(spark):
    raw = spark.createDataFrame([("A", "2024-01-01 00:00:00", 1.0)], "symbol string, datetime string, bid double")
    clean, _ = split_backup_ticks(raw)
    assert clean.count() == 0


def test_backup_time_falls_back_to_the_first_column(spark):
    raw = spark.createDataFrame([("2024-01-01 00:00:01", "A", 1.0, 2.0)], "stamp string, symbol string, bid double, ask double")
    clean, rejected = split_backup_ticks(raw)
    assert clean.count() == 1 and rejected.count() == 0


def test_unreadable_backup_rows_go_to_quarantine(spark):
    # Corrupted time texts, made up for the test.
    raw = spark.createDataFrame(
        [("A", None, 1.0, 2.0), ("A", "", 1.0, 2.0), ("A", "2024-02-30 10:00:00", 1.0, 2.0), ("A", "2024-01-01T00:00:00Z", 1.0, 2.0)],
        schemas.BACKUP_TICKS_RAW,
    )
    clean, rejected = split_backup_ticks(raw)
    assert clean.count() == 1
    assert sorted(r.reason for r in rejected.collect()) == ["empty_time", "no_time", "unreadable_time"]


@pytest.mark.parametrize(
    "rows",
    [
        [("A", 1.0), ("A", 2.0)],
        [(None, 1.0)],
        [("A", 0.0)],
        [("A", float("nan"))],
        [("A", None)],
    ],
)
def test_bad_instrument_lists_fail(spark, rows):
    df = spark.createDataFrame(rows, "symbol string, contract double")
    with pytest.raises(PySparkException):
        validate_instruments(df).collect()


def test_listed_instruments_reads_a_clean_list(spark, data_dir):
    df = listed_instruments(spark, f"{data_dir}/sf0.001/instruments.parquet")
    assert df.columns == ["symbol", "contract"]
    assert df.count() == spark.read.parquet(f"{data_dir}/sf0.001/instruments.parquet").count()


def test_terminal_csv_and_parquet_agree(spark, data_dir, scratch):
    from quotebars.config import TimeRange
    from quotebars.sources import read_terminal_bars, read_terminal_ticks

    root = f"{data_dir}/odd"
    rng = TimeRange.of("2024-01-01 00:00:00", "2024-03-31 00:00:00")
    for name, reader in (("terminal_bars", read_terminal_bars), ("terminal_ticks", read_terminal_ticks)):
        raw = spark.read.parquet(f"{root}/{name}.parquet")
        # Upper-case headers, as a text export might write them.
        raw.select(*[F.col(c).alias(c.upper()) for c in raw.columns]).write.option("header", "true").csv(f"{scratch}/{name}")
        csv = reader(spark, f"{scratch}/{name}", rng, fmt="csv")
        parquet = reader(spark, f"{root}/{name}.parquet", rng)
        assert csv.columns == parquet.columns
        assert _rows(csv) == _rows(parquet)
