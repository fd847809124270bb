"""The operators applied to the whole tables of a data folder.

Each function takes ``(spark, data_dir)``, reads Parquet tables from the
folder and returns the full result.  Rows held out from training are told by
the CRC-32 of their id, so that accuracy can be measured on them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blackspot.llm import (bpe, exact_dedup, importance, language, line_dedup, main_text, mixing, neighbours, packing,
                           shingle_join, toxicity, warc)
from blackspot.session import checkpoint_dir
from blackspot.sources.tables import read_table


def _held_out(parts: int, part: int):
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    tagger = language.train_tagger(docs.select("doc_id", "text", "lang").filter(~_held_out(4, 2)))
    return (language.identify(docs, tagger)
            .select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_text.main_texts(read_table(spark, data_dir, "pages"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without lines that match an earlier line of the table."""
    return line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return shingle_join.similar_groups(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captures of all pages, read back from WARC archives in index order."""
    path = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    return (warc.capture_index(warc.read_captures(spark, path))
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                    "url_key", "captured_at", "archive", "offset"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    scorer = toxicity.train_scorer(docs, read_table(spark, data_dir, "labels").filter(~_held_out(3, 1)))
    return (toxicity.score_documents(docs, scorer)
            .select("doc_id", _held_out(3, 1).alias("held_out"), "score", "predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the equal one that stays."""
    return exact_dedup.exact_copies(read_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count, and hashes of token ids and decoded text, of every document."""
    return bpe.encode_documents(read_table(spark, data_dir, "documents"), digests=True)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix by source weights takes of every document."""
    return mixing.balanced_mix(read_table(spark, data_dir, "documents"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the longer documents, drawn by their likeness to the benchmark texts."""
    return importance.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2,048."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), digests=True)
