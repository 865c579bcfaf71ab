"""The operators of this package over whole tables.

Each function takes the session and a folder that holds the tables as
``<name>.parquet``.  ``TOKENIZER_DIR`` names the folder of tokenizer files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from quotebars.config import work_dir
from quotebars.llm.decontaminate import benchmark_overlap, contaminated
from quotebars.llm.filter_audit import TEXT_FILTERS, audit_filters, tally_text_filters
from quotebars.llm.language import fit_language_model, identify_language
from quotebars.llm.licenses import scan_licenses
from quotebars.llm.line_dedup import dedupe_lines
from quotebars.llm.near_dedup import near_duplicates
from quotebars.llm.packing import packed_documents
from quotebars.llm.quality import judge_quality
from quotebars.llm.repeats import remove_repeats
from quotebars.llm.token_store import read_token_ids, write_token_ids
from quotebars.llm.toxicity import fit_toxicity_model, score_toxicity
from quotebars.llm.url_filter import judge_urls

TOKENIZER = "word_bpe_49k.json"


def tokenizer_path(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def run_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of all documents to compressed files, read them back and say where each document lies."""
    path = work_dir(spark, "token-ids")
    write_token_ids(_table(spark, sf_dir, "documents"), tokenizer_path(), 2, path)
    return read_token_ids(spark, path, with_ids=False)


def run_license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in each document: how many, which licences, and the best score."""
    found = scan_licenses(_table(spark, sf_dir, "documents"))
    names = F.array_join(F.array_sort(F.array_distinct("licenses.license")), ",")
    return found.select("doc_id", F.size("licenses").alias("n_notices"), names.alias("licenses"), F.array_max("licenses.score").alias("best_score"))


def run_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and which document stays."""
    return near_duplicates(_table(spark, sf_dir, "documents"))


def run_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by its URL."""
    return judge_urls(_table(spark, sf_dir, "pages"))


def run_line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's text without lines that another place keeps."""
    return dedupe_lines(_table(spark, sf_dir, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def run_quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of each document and whether it passes the quality rules."""
    return judge_quality(_table(spark, sf_dir, "documents"))


def run_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them; ``held_out`` marks the rest."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = _table(spark, sf_dir, "documents")
    model = fit_language_model(docs.where(~held_out))
    return identify_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def run_repeat_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur more than once."""
    found = remove_repeats(_table(spark, sf_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def run_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages in each document, and whether they make it unfit for training."""
    found = benchmark_overlap(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )


def run_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of each document in training sequences of 4096 tokens."""
    return packed_documents(_table(spark, sf_dir, "documents"), tokenizer_path())


def run_filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each of five text filters removes at each step of every order, by language."""
    tally = tally_text_filters(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))
    return audit_filters(tally, "".join(TEXT_FILTERS), {"good_lost": "good", "toxic_lost": "toxic"})


def run_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How toxic each document is, learned from the labels of four fifths of them; ``held_out`` marks the rest."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = _table(spark, sf_dir, "documents")
    network = fit_toxicity_model(docs, _table(spark, sf_dir, "labels").where(~held_out))
    scored = score_toxicity(docs, network)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
