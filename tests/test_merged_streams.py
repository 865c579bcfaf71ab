"""Live bars and quoting sessions: late ticks, other batches, a stop before the marker, a replay."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quotebars import schemas
from quotebars.sinks.folders import FolderSet
from quotebars.streaming import merged
from quotebars.streaming.ticks import StreamPaths

MINUTE, DAY = 60_000, 86_400_000
NAN = float("nan")


def land(spark, path, *rows):
    spark.createDataFrame([(*r, 1.0) for r in rows], schemas.QUOTE_TICKS_RAW).coalesce(1).write.mode("append").parquet(path)


def run(query):
    query.processAllAvailable()
    query.stop()


def paths(tmp_path) -> StreamPaths:
    return StreamPaths(*(str(tmp_path / p) for p in ("source", "sink", "checkpoint")))


def sessions(spark, p):
    ms = lambda c: (F.unix_millis(c)).alias(c)
    return sorted(tuple(r) for r in merged.read_quoting_sessions(spark, p.sink).select("symbol", ms("session_start"), ms("session_end"), "ticks").collect())


def test_a_late_tick_joins_sessions_and_extends_one_past_midnight(spark, tmp_path):
    p = paths(tmp_path)
    land(spark, p.source, (1, "A", DAY - 20 * MINUTE, 1.0, 2.0), (2, "A", DAY - 5 * MINUTE, 1.0, 2.0), (3, "A", DAY + 2 * MINUTE, None, None), (4, "A", None, 1.0, 2.0))
    run(merged.start_quoting_sessions(spark, p))
    assert sessions(spark, p) == [("A", DAY - 20 * MINUTE, DAY - 20 * MINUTE, 1), ("A", DAY - 5 * MINUTE, DAY + 2 * MINUTE, 2)]
    land(spark, p.source, (5, "A", DAY - 12 * MINUTE, 1.0, 2.0), (6, "B", 0, 1.0, 2.0), (7, "B", 10 * MINUTE, 1.0, 2.0))
    run(merged.start_quoting_sessions(spark, p))
    # two ticks exactly a gap apart are two sessions
    assert sessions(spark, p) == [("A", DAY - 20 * MINUTE, DAY + 2 * MINUTE, 4), ("B", 0, 0, 1), ("B", 10 * MINUTE, 10 * MINUTE, 1)]


def test_bars_do_not_depend_on_batches_stops_or_replays(spark, tmp_path, monkeypatch):
    p, commit = paths(tmp_path), FolderSet.commit
    land(spark, p.source, (2, "A", 30_000, 3.0, 4.0), (3, "A", 30_000, 2.0, NAN), (4, "B", 0, None, 1.0))
    run(merged.start_live_bars(spark, p))
    land(spark, p.source, (5, "A", 10_000, 5.0, 6.0), (1, "A", 30_000, 9.0, None), (5, "A", 10_000, 5.0, 6.0))

    def stopped(*args):
        raise RuntimeError("stopped before the marker")

    monkeypatch.setattr(FolderSet, "commit", stopped)
    with pytest.raises(Exception, match="stopped before the marker"):
        run(merged.start_live_bars(spark, p))

    def marked_only(*args):
        commit(*args)
        raise RuntimeError("stopped after the marker")

    monkeypatch.setattr(FolderSet, "commit", marked_only)
    with pytest.raises(Exception, match="stopped after the marker"):
        run(merged.start_live_bars(spark, p))
    monkeypatch.setattr(FolderSet, "commit", commit)
    run(merged.start_live_bars(spark, p))  # replays the last micro-batch
    rows = merged.read_live_bars(spark, p.sink).collect()
    assert [tuple(r)[2:] for r in rows] == [(5.0, 9.0, 2.0, 2.0, pytest.approx(16 / 3 - 24 / 5), 5)]
