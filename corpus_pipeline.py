"""From raw documents to token files: the stages of a training corpus in order.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. ``run`` writes
every stage's result to the cluster's shared folder and reads it again for the next one,
so a lost executor costs one stage's tasks at most. All stages but the last return the
columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import find_leaks
from tillroll.llm.language import UNKNOWN, fit_languages, identify_language
from tillroll.llm.mixing import mix_sources
from tillroll.llm.near_duplicates import near_duplicates
from tillroll.llm.text import stored
from tillroll.llm.token_files import (default_tokenizer, new_folder, read_token_files,
                                      write_token_files)
from tillroll.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no known language: null texts and texts without letters.

    If no document has a ``lang``, no language can be learned; the texts are then not judged
    by the model, and only null ones and those without letters are dropped.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    judged = docs.select(F.struct("*").alias("row"), F.col("text").alias("text"))
    return (identify_language(judged, model)
            .filter(F.col("lang_pred") != UNKNOWN).select("row.*"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates."""
    return _without(docs, near_duplicates(docs).filter("NOT kept"))


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return _without(docs, find_leaks(docs, read_table(spark, tables_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each document as often as its source's target asks: not at all, once or twice.

    Documents without words are never taken.
    """
    taken = (mix_sources(docs).filter("taken > 0")
             .select(F.col("doc_id").alias("_taken_doc"),
                     (F.col("taken") / F.col("size")).cast("int").alias("_times")))
    return (docs.join(taken, F.col("doc_id") == F.col("_taken_doc"))
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_times"))))
            .drop("_taken_doc", "_times", "_copy"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write token files and return what they hold, one row per document taken."""
    return read_token_files(spark, write_token_files(docs, new_folder(spark), default_tokenizer()))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    gone = dropped.select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, F.col("doc_id") == F.col("_gone"), "left_anti")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_leaks),
    ("mix", mix),
    ("token_files", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
