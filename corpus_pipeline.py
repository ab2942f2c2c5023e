"""From raw documents to token shards: five stages, each working on all rows that the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm import queries
from barsmith.llm.decontamination import find_benchmark_passages, is_contaminated
from barsmith.llm.language import UNKNOWN, identify
from barsmith.llm.near_duplicates import near_duplicate_classes, one_of_each_class
from barsmith.session import new_run_folder


def _rows(docs: DataFrame) -> DataFrame:
    """Whole rows next to their texts, so that operators can carry them through."""
    return docs.select(F.struct("*").alias("row"), "text")


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a recognised language; those without a language get the recognised one."""
    found = identify(_rows(docs), queries.train_language_model(docs), id_col="row").where(F.col("lang_pred") != UNKNOWN)
    return found.select(*[F.coalesce("row.lang", "lang_pred").alias("lang") if c == "lang" else F.col("row")[c].alias(c)
                          for c in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each_class(docs, near_duplicate_classes(spark, docs, new_run_folder(spark, "near-duplicates")))


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not contaminated by the benchmark."""
    found = find_benchmark_passages(_rows(docs), spark.read.parquet(f"{folder}/benchmark.parquet"), id_col="row")
    return found.where(~is_contaminated(F.col("n_hit"), F.col("n_words"))).select("row.*")


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn at the rates that reach the target shares of clean, poor and toxic words.

    A document stays if a number derived from its id and text, even over 0 to 1, is below its rate.
    """
    scores, _ = queries.fitted_rates(spark, docs, folder, whole_rows=True)
    draw = F.pmod(F.xxhash64("row.doc_id", "row.text"), F.lit(1 << 30)) / (1 << 30)
    return scores.where(draw < F.col("rate")).select("row.*")


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's place, length and checksum in the token shards written."""
    return queries.token_digests(spark, docs)


STAGES = [
    ("language", known_languages),
    ("near duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("mixing", mixed),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each result is written and read again."""
    work = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
