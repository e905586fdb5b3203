"""Whole-corpus jobs over the tables of a data folder, one function per operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from flowtriage.llm import (decontamination, fill_in_middle, fuzzy_lines, jaccard_join, language_id,
                            personal_data as personal_data_search, quality_rules, source_mixing, suffix_dedup,
                            token_store, vector_search, word_runs)
from flowtriage.session import run_folder
from flowtriage.sources.tables import read_table


def held_out(key: str = "doc_id") -> Column:
    """A fifth of the keys, chosen by checksum, is never learned from."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled rest."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.train_language_chain(docs.where(~held_out()))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as a token store and read place, size and checksum of each back."""
    return token_checksums(read_table(spark, data_dir, "documents"))


def token_checksums(docs: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """Token store of ``docs`` in the shared work folder, by id or in ``order``, read back as one row per document."""
    path = run_folder(docs.sparkSession, "tokens")
    token_store.write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
                             order=order)
    found = token_store.read_tokens(docs.sparkSession, path, token_store.ids_checksum, "long")
    return found.withColumnRenamed("ids", "ids_crc32")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that give benchmark items away, with the item and how much of it they hold."""
    return decontamination.find_leaks(read_table(spark, data_dir, "documents"),
                                      read_table(spark, data_dir, "benchmark"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a training run reads in which pass, with small sources passed up to twice."""
    docs = read_table(spark, data_dir, "documents")
    return source_mixing.mix_sources(docs).select("doc_id", "source", "epoch", "block", "place")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near copies that each document belongs to."""
    return jaccard_join.similar_groups(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data_search.find_personal_data(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document, learned from the labelled documents that are not held out."""
    path = run_folder(spark, "statistics")
    quality_rules.text_statistics(read_table(spark, data_dir, "documents")).write.parquet(path)
    found = spark.read.parquet(path)
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    model = quality_rules.fit_rules(found.where(~held_out()).join(labels, "doc_id"))
    return (found.select("doc_id", held_out().alias("held_out"), model.score().alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return vector_search.nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document that repeat an earlier line of the corpus, also with small changes."""
    return fuzzy_lines.repeated_lines(read_table(spark, data_dir, "documents"))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the strings of 100 bytes that start earlier in the corpus, as sizes and digest."""
    return suffix_dedup.remove_repeats(read_table(spark, data_dir, "documents"), with_kept=False).drop("kept")


def middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle example of every document, as digests of the example and of the text restored from it."""
    made = fill_in_middle.fill_in_middle(read_table(spark, data_dir, "documents"))
    return made.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("example", 256).alias("output_sha256"),
                       F.sha2(fill_in_middle.restored_text(F.col("example"), F.col("form")), 256).alias("restored_sha256"))


def run_summary(docs: DataFrame) -> DataFrame:
    """Number of periodic runs in each document, its longest run, and digests of all runs and of the collapsed text."""
    found = word_runs.periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period)))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return (found.withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.col2")).alias("start"),
                    F.col("longest.length").alias("length"), (-F.col("longest.col3")).alias("period"),
                    F.expr("1000 * longest.length div -longest.col3").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
