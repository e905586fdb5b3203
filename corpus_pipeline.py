"""From raw documents to token ids for training, in five stages.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, with the
columns of the ``documents`` table; the last one returns the token store's contents.
``run`` writes every stage's result to the shared work folder and goes on from there, so a
lost executor never costs more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from flowtriage.llm import decontamination, jaccard_join, language_id, queries, source_mixing
from flowtriage.llm.key_filter import rows_without
from flowtriage.session import run_folder
from flowtriage.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language and name the language of those that came without one.

    Null and empty texts, and texts without letters, have none.  Repeated rows stay or go together.
    Without any labelled document there is nothing to tell languages by, and all stay.
    """
    model = language_id.train_language_chain(docs.where(~queries.held_out()))
    if not model.languages:
        return docs
    found = language_id.with_language(docs.withColumn("given_lang", F.col("lang")), model)
    return (found.where(F.col("lang") != language_id.UNKNOWN)
            .withColumn("lang", F.coalesce("given_lang", "lang")).select(*docs.columns))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies keep the document with the smallest id.

    Texts without words are no copies of each other.  Rows that repeat an id stay or go together.
    """
    path = os.path.join(run_folder(spark, "near-copies"), "found")
    jaccard_join.similar_groups(docs).where("doc_id != component_id").select("doc_id").write.parquet(path)
    return rows_without(docs, spark.read.parquet(path), "doc_id")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that give a benchmark item away; null and empty texts give nothing away."""
    leaks = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pass small sources up to twice; every document is used at least once.

    Rows come in the order in which training is to read them.  A null source is one of its own.
    """
    order = ["epoch", "block", "place"]
    return (source_mixing.mix_sources(docs).repartitionByRange(*order).sortWithinPartitions(*order)
            .select(*docs.columns))


def order_in_files(docs: DataFrame) -> list[Column] | None:
    """The order in which the files of a table hold its rows; None if it was not read from files."""
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        return None
    return [F.col("_metadata.file_path"), F.col("_metadata.row_index")]


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token store in the order of the mix and describe each document in it.

    A null or empty text is the end id alone; a document that is passed twice has two places.
    """
    return queries.token_checksums(docs, order_in_files(docs))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
