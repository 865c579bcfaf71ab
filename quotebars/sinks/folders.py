"""Tables made of named folders that change together.

A table that is updated by key is cut into parts, such as months or days, and
each part lives in a folder of its own.  An update writes the parts it changes
into new folders and then one small marker that says which folder now holds
which part.  Readers follow the newest marker, so they see all of an update or
nothing of it, and an update that was stopped leaves only folders that no
marker names.  One writer at a time is assumed.  Folders that are no longer
named stay where they are, for readers that still use them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

MARKER = "last_update string, name string, folder string"
#: Partition column of the written folders; it never appears in a table.
PART = "__part"


@dataclass(frozen=True)
class FolderState:
    """What the newest marker says: its number, the update that wrote it, and the folder of each part."""

    version: int = 0
    last_update: str = ""
    folders: dict[str, str] = field(default_factory=dict)


class FolderSet:
    """The parts of one or more tables under ``path``, switched over by markers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def state(self) -> FolderState:
        """The present state; version 0 before the first update."""
        try:
            # the scan lists the markers and opens none of them
            files = self.spark.read.format("binaryFile").load(f"{self.path}/versions/*/*.json").select("path")
            newest = files.agg(F.max(F.regexp_extract("path", r"versions/([^/]+)/", 1))).first()[0]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return FolderState()
        rows = self.spark.read.schema(MARKER).json(f"{self.path}/versions/{newest}").collect()
        return FolderState(int(newest.split("-")[0]), rows[0]["last_update"], {r["name"]: r["folder"] for r in rows if r["name"] is not None})

    def write(self, rows: DataFrame, part: str) -> str:
        """Write rows, one partition for each value of ``part``, into a new folder that no marker names yet."""
        folder = uuid.uuid4().hex[:16]
        placed = rows.withColumn(PART, F.col(part).cast("string")).hint("rebalance", F.col(PART))
        placed.write.partitionBy(PART).parquet(f"{self.path}/data/{folder}")
        return folder

    def read(self, schema: StructType, state: FolderState, parts: Iterable[str] | None = None, prefix: str = "") -> DataFrame:
        """The rows of the given parts, or of all whose name starts with ``prefix``."""
        wanted = [p for p in state.folders if p.startswith(prefix)] if parts is None else [prefix + p for p in parts if prefix + p in state.folders]
        by_folder: dict[str, list[str]] = {}
        for name in wanted:
            by_folder.setdefault(state.folders[name], []).append(name[len(prefix) :])
        stored = StructType([*schema.fields, StructField(PART, StringType())])
        reads = [
            self.spark.read.schema(stored).parquet(f"{self.path}/data/{folder}").where(F.col(PART).isin(names)).select(*schema.names)
            for folder, names in by_folder.items()
        ]
        nothing = self.spark.range(0).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields))
        return reduce(DataFrame.unionByName, reads) if reads else nothing

    def commit(self, before: FolderState, changed: dict[str, str], last_update: str) -> FolderState:
        """Switch the parts of ``changed`` to their new folders, all at once."""
        after = FolderState(before.version + 1, last_update, {**before.folders, **changed})
        rows = [(last_update, name, folder) for name, folder in after.folders.items()] or [(last_update, None, None)]
        marker = self.spark.createDataFrame(rows, MARKER).coalesce(1)
        marker.write.json(f"{self.path}/versions/{after.version:012d}-{uuid.uuid4().hex[:12]}")
        return after
