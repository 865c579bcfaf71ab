"""A spread store whose rows can be corrected, with a log of what was replaced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quotebars import schemas
from quotebars.sinks.folders import FolderSet
from quotebars.sinks.store import DuplicateBatchKeys

VALUES = [c for c in schemas.SPREAD_COLUMNS if c not in schemas.SPREAD_KEY]

#: A replaced version of a bar, how many stored rows held it, and the merge that replaced it.
CHANGE_LOG = StructType([*schemas.SPREAD_BARS.fields, StructField("copies", LongType()), StructField("merge", LongType())])

_BARS, _LOG = "bars/", "log/"


def _month() -> Column:
    return F.substring("TIME", 1, 7)


class CorrectedStore:
    """Spread bars keyed by ``(SYMBOL, TIME)``, where the newest batch wins.

    The store is kept by month.  A merge reads and rewrites only months in
    which the batch changes something; bars and log entries become visible
    together.  The store may grow from an archive (``base``), which is read
    for the months no merge has changed and never written.
    """

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None):
        self.folders = FolderSet(spark, path)
        self.base = base

    def read(self, months: list[str] | None = None) -> DataFrame:
        """The stored rows, of all months or of some."""
        state = self.folders.state()
        stored = self.folders.read(schemas.SPREAD_BARS, state, months, _BARS)
        if self.base is None:
            return stored
        kept = self.base.select(*schemas.SPREAD_COLUMNS).where(~_month().isin([p[len(_BARS) :] for p in state.folders if p.startswith(_BARS)]))
        if months is not None:
            # bounds on TIME itself reach the archive's files
            kept = kept.where(_month().isin(months) & F.col("TIME").between(min(months), max(months) + chr(0x10FFFF)))
        return kept.unionByName(stored)

    def changes(self) -> DataFrame:
        """The change log: every replaced version that differed from the bar that took its place."""
        return self.folders.read(CHANGE_LOG, self.folders.state(), prefix=_LOG)

    def merge(self, batch: DataFrame) -> None:
        """Put every bar of ``batch`` in place of all stored rows with its key.

        Values are compared with NULL equal to NULL and NaN to NaN.  A batch
        that repeats a key fails and changes nothing, as does one whose bars
        are all stored already, once each.
        """
        state = self.folders.state()
        staged_as = self.folders.write(batch.select(*schemas.SPREAD_COLUMNS).withColumn("month", _month()), "month")
        staged = self.folders.spark.read.schema(schemas.SPREAD_BARS).parquet(f"{self.folders.path}/data/{staged_as}").select(*schemas.SPREAD_COLUMNS)
        if staged.groupBy(*schemas.SPREAD_KEY).count().where("count > 1").limit(1).count():
            raise DuplicateBatchKeys("the batch repeats a (SYMBOL, TIME) key; nothing was merged")
        touched = [r[0] for r in staged.select(_month()).distinct().collect()]
        if not touched:
            return
        stored = self.read(touched)

        # Equal stored rows become one before the join, so that a key stored very often stays small.
        versions = stored.groupBy(*schemas.SPREAD_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
        fresh = staged.select(*schemas.SPREAD_KEY, F.struct(*VALUES).alias("new"))
        met = fresh.join(versions, schemas.SPREAD_KEY, "left")
        same = F.lit(True)
        for c in VALUES:
            same = same & F.col(c).eqNullSafe(F.col(f"new.{c}"))
        compared = met.select(*schemas.SPREAD_COLUMNS, "copies", _month().alias("month"), same.alias("same"))
        settled = F.col("copies").isNotNull() & F.col("same") & (F.col("copies") == 1)
        months = [r["month"] for r in compared.where(~settled).select("month").distinct().collect()]
        if not months:
            return

        merge_id = state.version + 1
        replaced = compared.where(F.col("copies").isNotNull() & ~F.col("same")).withColumn("merge", F.lit(merge_id).cast("long"))
        log = self.folders.write(replaced.select(*CHANGE_LOG.names).withColumn("part", F.lit(str(merge_id))), "part")
        kept = stored.where(_month().isin(months)).join(staged.select(*schemas.SPREAD_KEY), schemas.SPREAD_KEY, "left_anti")
        rows = kept.unionByName(staged.where(_month().isin(months)))
        bars = self.folders.write(rows.withColumn("month", _month()), "month")
        self.folders.commit(state, {**{_BARS + m: bars for m in months}, f"{_LOG}{merge_id}": log}, f"merge {merge_id}")
