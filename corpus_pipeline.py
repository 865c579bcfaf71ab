"""From raw documents to packed training sequences, in five stages.

``run(spark, folder)`` reads ``documents.parquet`` and ``benchmark.parquet`` in
the folder.  Each stage's result is written to the folder that
``spark.checkpoint.dir`` names and read back by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quotebars.llm.decontaminate import benchmark_overlap, contaminated
from quotebars.llm.line_dedup import dedupe_lines
from quotebars.llm.near_dedup import near_duplicates
from quotebars.llm.packing import packed_documents
from quotebars.llm.quality import keep_good
from quotebars.llm.queries import tokenizer_path
from quotebars.llm.tables import small_batches, unused, written


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    small_batches(spark)
    return keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that another place keeps; a document that loses all its lines goes."""
    small_batches(spark)
    found = dedupe_lines(docs).where("n_removed = 0 OR n_removed < n_lines")
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies; of rows equal in id and text, one."""
    small_batches(spark)
    copies = written(near_duplicates(docs).where("NOT kept").select("doc_id").distinct(), "near-copies")
    same = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    left = docs.join(copies, "doc_id", "left_anti")
    nth = unused(docs, "nth")
    return left.withColumn(nth, F.row_number().over(same)).where((F.col(nth) == 1) | F.col("doc_id").isNull()).select(docs.columns)


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth."""
    small_batches(spark)
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = written(benchmark_overlap(docs, benchmark).where(contaminated()).select("doc_id").distinct(), "contaminated")
    return docs.join(found, docs["doc_id"].eqNullSafe(found["doc_id"]), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each remaining document in sequences of 4096 tokens."""
    small_batches(spark)
    return packed_documents(docs, tokenizer_path())


STAGES = [
    ("quality rules", drop_poor_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated_documents),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences that the documents of ``sf_dir`` give."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
