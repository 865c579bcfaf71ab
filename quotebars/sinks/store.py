"""The insert-only spread store.

Layout under the store's path:

* ``loads/load=<id>/SYMBOL=<symbol>/part-*.parquet`` - rows added by one load;
* ``commits/<id>/part-*.json``                     - one marker per finished load;
* ``counts/<id>/``                                 - new rows per symbol of the load;
* ``staging/<id>/``                                - the batch as the load saw it, until it commits.

Readers see the optional *base* dataset (an existing archive the store
grows from, never rewritten) plus the loads that have a commit marker.  A
load writes its rows first and its marker last, so a load stopped at any
moment leaves nothing visible, and running it again adds each new key once.
Plain Parquet offers no multi-file transaction; the marker is that
transaction.  The store assumes one writer at a time.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quotebars import schemas
from quotebars.functions import text_month
from quotebars.operators.dedupe import dedupe_keys
from quotebars.operators.filters import sort_by_time
from quotebars.operators.joins import JoinCardinalityError

COMMIT_SCHEMA = StructType(
    [
        StructField("load_id", StringType()),
        StructField("attempt", StringType()),
        StructField("rows", LongType()),
        StructField("committed_at", StringType()),
    ]
)

LOAD_ROWS_SCHEMA = StructType(
    [*schemas.SPREAD_BARS.fields, StructField("load", StringType())]
)


class DuplicateBatchKeys(JoinCardinalityError):
    """The batch repeats a ``(SYMBOL, TIME)`` key; the load writes nothing."""


@dataclass(frozen=True)
class StagedLoad:
    """A load whose rows are written but not yet committed."""

    load_id: str
    attempt: str
    counts: DataFrame  # new rows per symbol of the batch, 0 included

    @property
    def folder(self) -> str:
        return f"{self.load_id}.{self.attempt}"


class SpreadStore:
    """Insert-only store of spread bars keyed by ``(SYMBOL, TIME)``."""

    def __init__(self, spark: SparkSession, path: str, base: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base = base

    # ---- layout -------------------------------------------------------------

    @property
    def loads_path(self) -> str:
        return f"{self.path}/loads"

    @property
    def commits_path(self) -> str:
        return f"{self.path}/commits"

    def staging_path(self, load_id: str) -> str:
        return f"{self.path}/staging/{load_id}"

    # ---- reading ------------------------------------------------------------

    def exists(self) -> bool:
        return bool(self._commit_rows())

    def _commit_rows(self) -> list:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.commits_path}/*").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def committed(self) -> dict[str, str]:
        """Finished loads: load id to the folder of the attempt that committed it."""
        out: dict[str, str] = {}
        for r in sorted(self._commit_rows(), key=lambda r: r["committed_at"] or ""):
            out.setdefault(r["load_id"], f"{r['load_id']}.{r['attempt']}")
        return out

    def committed_loads(self) -> list[str]:
        """Ids of the finished loads (one small marker per load)."""
        return sorted(self.committed())

    def _base(self) -> DataFrame | None:
        if self.base is None:
            return None
        return self.spark.read.schema(schemas.SPREAD_BARS).parquet(self.base).select(*schemas.SPREAD_COLUMNS)

    def _load_rows(self, folders: list[str]) -> DataFrame:
        """Rows of the given load attempts, read by their folders only.

        Listing just the committed folders keeps reads independent of stopped
        attempts and of how many loads the store holds.  A committed folder
        that is missing fails the read: its rows would be loaded again.
        """
        if not folders:
            return self.spark.createDataFrame([], LOAD_ROWS_SCHEMA)
        paths = [f"{self.loads_path}/load={f}" for f in folders]
        return self.spark.read.schema(LOAD_ROWS_SCHEMA).option("basePath", self.loads_path).parquet(*paths)

    def load_rows(self, load_id: str) -> DataFrame:
        """The rows that a committed load added."""
        return self._load_rows([self.committed()[load_id]]).select(*schemas.SPREAD_COLUMNS)

    def added_rows(self, load_ids: list[str], committed: dict[str, str] | None = None) -> DataFrame:
        """The rows that the given committed loads added."""
        committed = self.committed() if committed is None else committed
        folders = [committed[i] for i in load_ids if i in committed and i != "created"]
        return self._load_rows(folders).select(*schemas.SPREAD_COLUMNS)

    def read(self, committed: dict[str, str] | None = None) -> DataFrame:
        """Every stored row: the base plus committed loads, eight columns in order."""
        committed = self.committed() if committed is None else committed
        folders = [f for load_id, f in committed.items() if load_id != "created"]
        added = self._load_rows(folders).select(*schemas.SPREAD_COLUMNS)
        base = self._base()
        return added if base is None else base.unionByName(added)

    def history(self) -> DataFrame:
        """One row per committed load: ``load_id``, ``committed_at``, ``rows`` added.

        Derived from the commit markers (the first commit of a load id counts)
        and one aggregate over the committed folders.  Creating an empty store
        is no load.
        """
        markers = self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.commits_path}/*").where("load_id <> 'created'")
        first = markers.groupBy("load_id").agg(
            F.min("committed_at").alias("committed_at"),
            F.min_by("attempt", "committed_at").alias("attempt"),
        )
        folders = [f for i, f in self.committed().items() if i != "created"]
        per_folder = self._load_rows(folders).groupBy("load").agg(F.count(F.lit(1)).alias("rows"))
        return first.join(
            per_folder, F.concat_ws(".", first["load_id"], first["attempt"]) == per_folder["load"], "left"
        ).select("load_id", "committed_at", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))

    # ---- writing ------------------------------------------------------------

    def ensure(self) -> dict[str, str]:
        """Create the store, empty with the eight columns, when it does not exist.

        Returns the committed loads, read once.
        """
        committed = self.committed()
        if not committed:
            attempt = uuid.uuid4().hex[:12]
            self._commit("created", attempt)
            committed = {"created": f"created.{attempt}"}
        return committed

    def _commit(self, load_id: str, attempt: str) -> None:
        """Write the marker of one attempt; the earliest complete marker of a load id counts.

        Each attempt has a folder of its own, so one that was cut off while
        writing its marker never stands in the way of the next.
        """
        marker = self.spark.createDataFrame(
            [(load_id, attempt, None, datetime.now(timezone.utc).isoformat())], COMMIT_SCHEMA
        )
        marker.coalesce(1).write.mode("errorifexists").json(f"{self.commits_path}/{load_id}.{attempt}")

    def stage(self, batch: DataFrame, keys: list[str] | None = None, load_id: str | None = None) -> StagedLoad:
        """Write the batch and its new rows, without making them visible.

        The batch is written once to the staging folder (so the plan that
        produced it runs once); one aggregate over the staged rows checks for
        repeated keys and finds the ``TIME`` range; the rows whose key is not
        committed yet are written as an uncommitted attempt of the load.
        """
        keys = keys or schemas.SPREAD_KEY
        committed = self.ensure()
        load_id = load_id or f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        attempt = uuid.uuid4().hex[:12]
        folder = f"{load_id}.{attempt}"
        batch.select(*schemas.SPREAD_COLUMNS).write.parquet(self.staging_path(folder))
        staged = self.spark.read.schema(schemas.SPREAD_BARS).parquet(self.staging_path(folder))

        check = (
            staged.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"), F.min("TIME").alias("t"))
            .agg(F.max("n").alias("most"), F.min("t").alias("lo"), F.max("t").alias("hi"))
            .first()
        )
        if check["most"] is not None and check["most"] > 1:
            self._drop_staging(folder)
            raise DuplicateBatchKeys("the batch repeats a (SYMBOL, TIME) key; nothing was loaded")

        stored = self.read(committed).select(*keys)
        if check["lo"] is not None:
            stored = stored.where(F.col("TIME").between(check["lo"], check["hi"]))
        stored = stored.join(staged.select("SYMBOL").distinct(), "SYMBOL", "left_semi").distinct()
        new = staged.join(stored, keys, "left_anti")
        # Sorted by time inside each file, so later loads' time bounds skip
        # row groups when they compare their batch with the store.  Rebalancing
        # gives a symbol one file, or several where it is large.
        placed = new.hint("rebalance", F.col("SYMBOL")).sortWithinPartitions("SYMBOL", "TIME")
        placed.write.partitionBy("SYMBOL").parquet(f"{self.loads_path}/load={folder}")
        written = self.spark.read.schema(schemas.SPREAD_BARS).parquet(f"{self.loads_path}/load={folder}")
        both = staged.select("SYMBOL", F.lit(0).alias("new")).unionByName(written.select("SYMBOL", F.lit(1).alias("new")))
        both.groupBy("SYMBOL").agg(F.sum("new").alias("new_rows")).write.parquet(f"{self.path}/counts/{folder}")
        return StagedLoad(load_id, attempt, self._counts(folder))

    def _counts(self, folder: str) -> DataFrame:
        """New rows per symbol of a load attempt's batch (0 included)."""
        return self.spark.read.schema(schemas.NEW_ROW_COUNTS).parquet(f"{self.path}/counts/{folder}")

    def _drop_staging(self, folder: str) -> None:
        """Remove the batch that this run staged under an id of its own."""
        staged = self.spark._jvm.org.apache.hadoop.fs.Path(self.staging_path(folder))
        staged.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(staged, True)

    def commit(self, staged: StagedLoad) -> DataFrame:
        """Make a staged load visible and drop its staged batch; returns its new-row counts per symbol."""
        self._commit(staged.load_id, staged.attempt)
        self._drop_staging(staged.folder)
        return staged.counts

    def load_counts(self, load_id: str, committed: dict[str, str] | None = None) -> DataFrame:
        """New rows per symbol that a committed load added."""
        committed = self.committed() if committed is None else committed
        return self._counts(committed[load_id])

    def insert_new(
        self, batch: DataFrame, keys: list[str] | None = None, load_id: str | None = None
    ) -> DataFrame:
        """Append the batch rows whose key is not stored yet; stored rows always win.

        Returns one row per symbol of the batch with ``new_rows`` (0 included).
        Fails, writing nothing visible, when the batch repeats a key.  A rerun
        with the same batch adds nothing; a rerun with the same ``load_id``
        after that load committed writes nothing and returns its counts.
        """
        if load_id is not None:
            committed = self.committed()
            if load_id in committed:
                return self.load_counts(load_id, committed)
        return self.commit(self.stage(batch, keys, load_id))


def _refuse_own_path(target: str, sources: list[str]) -> None:
    """Refuse to write inside, or over, a folder the data is read from."""
    t = target.rstrip("/")
    for src in sources:
        s = src.rstrip("/")
        if t == s or t.startswith(s + "/") or s.startswith(t + "/"):
            raise ValueError(f"refusing to write {target!r}: it overlaps the source {src!r}")


def compact(source: DataFrame, target: str, keys: list[str] | None = None) -> DataFrame:
    """Rewrite ``source`` with one row per key into a new location and read it back.

    The survivor of a key is the first row in ascending order of the other
    columns (NaN after numbers, NULL last).  ``target`` must differ from the
    source's own location; the write refuses to replace an existing dataset.
    """
    keys = keys or schemas.SPREAD_KEY
    deduped = dedupe_keys(source, keys).hint("rebalance", F.col("SYMBOL"))
    deduped.write.mode("errorifexists").partitionBy("SYMBOL").parquet(target)
    return source.sparkSession.read.schema(schemas.SPREAD_BARS).parquet(target).select(*source.columns)


def export_sorted(
    df: DataFrame, path: str, partitions: int | None = None, months: DataFrame | None = None
) -> DataFrame:
    """Export every row per symbol in ascending ``TIME``, replacing the last export.

    Rows are range-partitioned on ``(SYMBOL, TIME)`` and sorted inside each
    partition, so a hot symbol is spread over several ordered files and
    reading a symbol's files in name order yields ascending ``TIME``.  Each
    symbol has a folder per month.  With ``months`` (a table of ``SYMBOL`` and
    ``month``), only those folders are rewritten.
    """
    rows = df.withColumn("month", text_month("TIME"))
    if months is not None:
        rows = rows.join(months, ["SYMBOL", "month"], "left_semi")
    writer = sort_by_time(rows, partitions).sortWithinPartitions("SYMBOL", "month", "TIME").write.mode("overwrite").partitionBy("SYMBOL", "month")
    writer.option("partitionOverwriteMode", "static" if months is None else "dynamic").parquet(path)
    return df.sparkSession.read.schema(schemas.SPREAD_BARS).parquet(path).select(*schemas.SPREAD_COLUMNS)


EXPORTED_SCHEMA = StructType([StructField("load_id", StringType())])


def refresh_export(store: SpreadStore, path: str) -> DataFrame:
    """Bring the store's sorted per-symbol export up to date; returns the export.

    The export records which loads it reflects (small markers under
    ``<path>/_exported``).  A first refresh writes every symbol; later ones
    rewrite only the months of each symbol that loads committed since have
    added to, so a refresh costs what changed and not the whole history.
    """
    _refuse_own_path(path, [store.path] + ([store.base] if store.base else []))
    spark = store.spark
    committed = store.committed()
    try:
        done = {r["load_id"] for r in spark.read.schema(EXPORTED_SCHEMA).json(f"{path}/_exported/*").collect()}
    except AnalysisException:
        done = set()
    pending = [i for i in committed if i not in done]
    stored = store.read(committed)
    if not done:
        export_sorted(stored, path)
    elif pending:
        added = store.added_rows(pending, committed)
        span = added.agg(F.min("TIME").alias("first"), F.max("TIME").alias("last")).first()
        if span["first"] is not None:
            # Time text is sorted inside the stored files, so these bounds skip other months ("/" follows ".").
            near = stored.where(F.col("TIME").between(span["first"][:7], span["last"][:7] + "/"))
            export_sorted(near, path, months=added.select("SYMBOL", text_month("TIME").alias("month")).distinct())
    if pending or not done:
        marker = spark.createDataFrame([(i,) for i in committed], EXPORTED_SCHEMA)
        marker.coalesce(1).write.json(f"{path}/_exported/{uuid.uuid4().hex[:12]}")
    return spark.read.schema(schemas.SPREAD_BARS).parquet(path).select(*schemas.SPREAD_COLUMNS)
