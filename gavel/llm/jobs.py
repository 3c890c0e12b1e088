"""The operators applied to whole tables: every function takes (spark, folder of Parquet tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.best_fit import best_fit_documents
from gavel.llm.byte_bpe import encode_documents, read_ranks
from gavel.llm.filter_audit import audit_filters
from gavel.llm.fingerprints import fingerprint_edits
from gavel.llm.hashing_index import nearest_vectors
from gavel.llm.jaccard_join import near_duplicates
from gavel.llm.main_text import extract_main_text
from gavel.llm.packing import pack_documents
from gavel.llm.quality_rules import fit_rules, score_documents
from gavel.llm.resharding import write_affected_shards
from gavel.llm.substring_dedup import drop_repeated_passages
from gavel.llm.vector_codes import compress_vectors
from gavel.sources.tables import new_output_path

GOOD = 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file in ``folder``, by default the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents over 24 shards of nearly equal bytes, moved from 16 with the fewest bytes."""
    return write_affected_shards(table(spark, folder, "documents"), new_output_path(spark, "shards")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "old_shard"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out for judging it."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_rules(documents, table(spark, folder, "labels").where(~held_out))
    return score_documents(documents, model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= GOOD).cast("int").alias("predicted")
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one."""
    vectors = table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    return fingerprint_edits(table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every text's ids and of what they decode to."""
    return encode_documents(table(spark, folder, "documents"), read_ranks(vocabulary("byte_bpe_multi_50k.tiktoken")), keep_ids=False)


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    return drop_repeated_passages(table(spark, folder, "documents")).drop("text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    return extract_main_text(table(spark, folder, "pages"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicates(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    return pack_documents(table(spark, folder, "documents"), read_ranks(vocabulary("byte_bpe_50k.tiktoken")))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from every language, in all 120 orders."""
    return audit_filters(spark, f"{folder.rstrip('/')}/documents.parquet", table(spark, folder, "labels"))


def best_fit_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in as few training sequences of 1,024 tokens as possible, cutting only longer ones."""
    return best_fit_documents(table(spark, folder, "documents"), read_ranks(vocabulary("byte_bpe_50k.tiktoken")))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector in four bytes, with what that loses per vector and label."""
    return compress_vectors(table(spark, folder, "embeddings"))
