"""The corrected store: newest bars win, replaced versions are logged, a stopped merge changes nothing."""

from __future__ import annotations

from collections import Counter

import pytest

from quotebars import schemas
from quotebars.plans import store as jobs
from quotebars.sinks.corrections import CorrectedStore
from quotebars.sinks.folders import FolderSet
from quotebars.sinks.store import DuplicateBatchKeys
from tests.oracle import assert_same, duck

NAN = float("nan")


def bars(spark, *rows):
    return spark.createDataFrame([(s, t, 1.0, 2.0, 0.5, close, volume, spread) for s, t, close, volume, spread in rows], schemas.SPREAD_BARS)


def rows_of(df) -> Counter:
    return Counter(repr(tuple(r)) for r in df.collect())


@pytest.fixture
def archive(spark):
    return bars(
        spark,
        ("A", "2024.01.01 00:00:00", 1.0, 5, NAN), ("A", "2024.01.01 00:01:00", 1.0, 5, 1.0), ("A", "2024.01.01 00:01:00", 1.0, 5, 1.0),
        ("A", "2024.01.01 00:01:00", 1.5, None, 1.0), ("B", "2024.02.01 00:00:00", None, None, 3.0), ("B", "2024.03.01 00:00:00", 1.0, 1, NAN),
    )


@pytest.fixture
def batch(spark):
    return bars(
        spark,
        ("A", "2024.01.01 00:00:00", 1.0, 5, NAN), ("A", "2024.01.01 00:01:00", 1.5, None, 1.0),
        ("A", "2024.01.02 00:00:00", 9.0, 9, 9.0), ("B", "2024.02.01 00:00:00", None, None, 3.0),
    )


def expected(spark, archive, batch) -> Counter:
    return rows_of(batch) + rows_of(archive.where("TIME LIKE '2024.03%'"))


def test_job_matches_duckdb(spark, data_dir):
    for table_set in ("sf0.01", "odd"):
        root = f"{data_dir}/{table_set}"
        assert assert_same(jobs.run_store_correction_merge(spark, root), duck(root), jobs.oracle_statements()["store_correction_merge"])


def test_merge_replaces_and_logs_once(spark, tmp_path, archive, batch):
    store = CorrectedStore(spark, str(tmp_path / "store"), archive)
    for _ in range(2):
        store.merge(batch)
        assert rows_of(store.read()) == expected(spark, archive, batch)
        assert [(r.SYMBOL, r.CLOSE, r.TICK_VOLUME, r.copies) for r in store.changes().collect()] == [("A", 1.0, 5, 2)]
    state = store.folders.state()
    # February holds the same values already, March is not in the batch
    assert state.version == 1 and {p for p in state.folders if p.startswith("bars/")} == {"bars/2024.01"}
    store.merge(bars(spark, ("B", "2024.03.01 00:00:00", 2.0, 1, None)))
    assert store.changes().count() == 2 and store.read().count() == 5


def test_repeated_key_changes_nothing(spark, tmp_path, archive, batch):
    store = CorrectedStore(spark, str(tmp_path / "store"), archive)
    with pytest.raises(DuplicateBatchKeys):
        store.merge(batch.union(batch.limit(1)))
    assert rows_of(store.read()) == rows_of(archive) and store.changes().count() == 0
    store.merge(batch.limit(0))
    assert store.folders.state().version == 0


def test_a_merge_stopped_anywhere_loses_nothing(spark, tmp_path, monkeypatch, archive, batch):
    store, write, commit = CorrectedStore(spark, str(tmp_path / "store"), archive), FolderSet.write, FolderSet.commit
    for stop in range(4):  # after each of the three writes, and before the marker
        done = []

        def stopping(self, rows, part):
            folder = write(self, rows, part)
            done.append(folder)
            if len(done) == stop + 1:
                raise KeyboardInterrupt
            return folder

        def never(self, *args):
            raise KeyboardInterrupt

        monkeypatch.setattr(FolderSet, "write", stopping)
        monkeypatch.setattr(FolderSet, "commit", never)
        with pytest.raises(KeyboardInterrupt):
            store.merge(batch)
        assert rows_of(store.read()) == rows_of(archive) and store.changes().count() == 0
    monkeypatch.setattr(FolderSet, "write", write)
    monkeypatch.setattr(FolderSet, "commit", commit)
    store.merge(batch)
    assert rows_of(store.read()) == expected(spark, archive, batch) and store.changes().count() == 1
