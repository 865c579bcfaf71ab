"""Dataset writers: partition overwrite, write-if-absent, append, named tables.

These are plain Spark writers.  A dataset is never overwritten while a plan
that reads it is running: appends add files, and replacements go to
partitions or locations the plan does not read.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotebars import schemas


def dataset_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet dataset can be read at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions stay.

    Uses dynamic partition overwrite.  Rows are rebalanced on the partition
    columns: a small partition becomes one file, and a hot symbol is split
    over several tasks.
    """
    keyed = df.hint("rebalance", *[F.col(c) for c in partition_cols])
    (
        keyed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def overwrite_symbols(df: DataFrame, path: str, symbols: Sequence[str] = ()) -> None:
    """Replace the stored rows of each symbol in ``df``; other symbols are untouched.

    ``symbols`` names those that are replaced in any case: without rows in
    ``df`` they have none afterwards.
    """
    overwrite_partitions(df, path, ["SYMBOL"])
    if symbols:
        written = {r["SYMBOL"] for r in df.where(F.col("SYMBOL").isin(*symbols)).select("SYMBOL").distinct().collect()}
        for symbol in sorted(set(symbols) - written):
            _empty_symbol(df, path, symbol)


def _empty_symbol(df: DataFrame, path: str, symbol: str) -> None:
    """Overwrite one symbol's partition with no rows; a dynamic overwrite leaves partitions without rows alone."""
    spark, stored = df.sparkSession, f"stored_{uuid.uuid4().hex}"
    quoted = symbol.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TEMPORARY VIEW {stored} ({_ddl(df.schema)}) USING parquet OPTIONS (path '{path}')")
    try:
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in df.schema.fields if f.name != "SYMBOL")
        spark.sql(f"INSERT OVERWRITE TABLE {stored} PARTITION (SYMBOL = '{quoted}') SELECT {nothing} WHERE false")
    finally:
        spark.catalog.dropTempView(stored)


def write_if_absent(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` only when nothing is stored at ``path``; return what is stored."""
    df.write.mode("ignore").parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def append_rows(df: DataFrame, path: str) -> DataFrame:
    """Add rows to a dataset, creating it when missing; duplicates are kept."""
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def ensure_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType = schemas.SPREAD_BARS,
    partition_col: str = "SYMBOL",
) -> DataFrame:
    """Create the table over ``path`` if missing and register existing partitions.

    Files already laid out as ``<path>/<partition_col>=<value>/`` become
    readable through the table; calling again changes nothing.  Columns come
    back in the declared order (a partition column is otherwise last).
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet "
        f"PARTITIONED BY (`{partition_col}`) LOCATION '{path}'"
    )
    if dataset_exists(spark, path):
        spark.catalog.recoverPartitions(name)
    return spark.table(name).select(*[f.name for f in schema.fields])


def snapshot_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Copy ``df`` into a named table once; later calls leave the table unchanged."""
    df.write.mode("ignore").format("parquet").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name).select(*df.columns)


def write_split(tagged: DataFrame, path: str, verdict_col: str = "verdict") -> DataFrame:
    """Write clean and rejected rows in one pass, partitioned by their verdict.

    ``tagged`` carries a ``verdict`` column: ``clean`` for usable rows, or the
    rejection reason.  Returns the rejected rows read back (the quarantine);
    later jobs read ``<path>/verdict=clean`` for the clean rows.
    """
    tagged.write.mode("append").partitionBy(verdict_col).parquet(path)
    return tagged.sparkSession.read.parquet(path).where(F.col(verdict_col) != "clean")
