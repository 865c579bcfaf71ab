"""The instrument list: which symbols a job handles and their contract sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotebars import schemas


def validate_instruments(instruments: DataFrame) -> DataFrame:
    """``(symbol, contract)`` of a list that must be clean, checked inside the plan.

    A NULL or repeated symbol (exact comparison) or a NULL, NaN or
    non-positive contract makes the query that reads the list fail, so a job
    over a bad list returns nothing.  The check is a window over the list
    itself, so it costs no separate job.  Joins with the result are
    broadcast by Spark while the list is under the broadcast threshold and
    shuffled beyond it.
    """
    df = instruments.select(
        "symbol",
        F.col("contract").cast("double").alias("contract"),
        F.count(F.lit(1)).over(Window.partitionBy("symbol")).alias("__rows"),
    )
    per_symbol = F.col("__rows")
    contract = F.col("contract")
    problem = (
        F.when(F.col("symbol").isNull(), F.lit("a NULL symbol"))
        .when(per_symbol > 1, F.concat(F.lit("repeated symbol "), F.col("symbol")))
        .when(contract.isNull() | F.isnan(contract) | (contract <= 0), F.concat(F.lit("bad contract of "), F.col("symbol")))
    )
    return df.where(
        F.when(problem.isNotNull(), F.raise_error(F.concat(F.lit("invalid instrument list: "), problem))).otherwise(
            F.lit(True)
        )
    ).drop("__rows")


def listed_instruments(spark: SparkSession, path: str) -> DataFrame:
    """Read the instrument list and validate it as part of the reading plan."""
    return validate_instruments(spark.read.schema(schemas.INSTRUMENTS_RAW).parquet(path))
