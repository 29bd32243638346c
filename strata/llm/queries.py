"""The corpus operators applied to whole tables of a source folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (best_fit, exact_dedup, fill_in_middle, html_extraction, line_dedup, mixing, near_dedup, packing,
                        quality_classifier, quality_rules, sharding, toxicity)
from strata.llm.corpus import ROW, stored, text_or_empty, words
from strata.sources.tables import table_path

SHARDS = 16


def _read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, table))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, equal texts next to each other."""
    text = text_or_empty(F.col("text"))
    sizes = stored(_read(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash")), "document-sizes")
    return (sharding.histogram_sort(sizes, ["text_hash", "doc_id"], "size", SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text counts, posterior quality and verdict of every document."""
    return quality_rules.judge_quality(_read(spark, source_dir, "documents")).select("row.*", "*").drop("row")


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document the first one with the same text, and how many share it."""
    found = exact_dedup.deduplicate(_read(spark, source_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_extraction.extract_main_text(_read(spark, source_dir, "pages"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in a batch, without the texts."""
    return packing.pack(_read(spark, source_dir, "documents")).drop("text")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels that aren't held out."""
    return quality_classifier.score_quality(_read(spark, source_dir, "documents"), _read(spark, source_dir, "labels"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    sizes = stored(_read(spark, source_dir, "documents").select(
        "doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size")), "document-words")
    return (mixing.mix_sources(sizes, "doc_id", "source", "size")
            .select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                    (F.col("size") * F.col("copies")).alias("taken")))


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many lines each document loses to others, and a hash of what is left."""
    left = line_dedup.deduplicate_lines(_read(spark, source_dir, "documents"))
    return left.select(F.col("id").alias("doc_id"), "n_lines", (F.col("n_lines") - F.col("n_kept")).alias("n_dropped"),
                       F.sha2("text", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity scores of all documents, learned from the labels that aren't held out."""
    return toxicity.score_toxicity(_read(spark, source_dir, "documents"), _read(spark, source_dir, "labels"))


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    found = near_dedup.near_duplicates(_read(spark, source_dir, "documents"))
    return found.drop(ROW).withColumnRenamed("id", "doc_id")


def rearranged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, as hashes of the new and the restored text."""
    made = fill_in_middle.fill_in_middle(_read(spark, source_dir, "documents"))
    restored = fill_in_middle.original_text(F.col("output"), F.col("form"))
    return made.select("row.doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def best_fit_sequences(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's pieces in sequences of at most 4,096 tokens, with a checksum of their ids."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = best_fit.token_pieces(_read(spark, source_dir, "documents"), path)
    return best_fit.pack_best_fit(pieces.select("row.doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
