"""From raw documents to packed training sequences.

Each stage takes (spark, documents, folder of tables) and returns a frame that is written as Parquet
before the next stage reads it: low quality is rejected, one document of each group of near copies
stays, passages repeated across documents are cut out, and what is left is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavel.llm.byte_bpe import read_ranks
from gavel.llm.jaccard_join import near_duplicates
from gavel.llm.jobs import GOOD, table, vocabulary
from gavel.llm.packing import pack_documents
from gavel.llm.quality_rules import fit_rules, score_documents
from gavel.llm.substring_dedup import drop_repeated_passages
from gavel.sources.tables import new_output_path, write_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects documents whose quality score, learned from ``labels``, is below the bound.

    Where the labels teach no rule (none fits a document, or all say the same), nothing tells good texts from bad
    ones, and all documents stay.
    """
    model = fit_rules(docs, table(spark, sf_dir, "labels"))
    if not model.rules:
        return docs
    return score_documents(docs, model).where(F.col("quality_score") >= GOOD).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates, and one row of each document."""
    kept = near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    copy = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    return docs.join(kept, "doc_id", "left_semi").withColumn("_copy", copy).where("_copy = 1").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that occur more than once out of the texts; n_chars follows the text. Documents need distinct ids."""
    texts = drop_repeated_passages(docs).select("doc_id", "text", F.length("text").cast("long").alias("n_chars"))
    return docs.drop("text", "n_chars").join(texts, "doc_id").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every document's token ids in training sequences of 1,024."""
    return pack_documents(docs, read_ranks(vocabulary("byte_bpe_50k.tiktoken")), keep_ids=True)


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), new_output_path(spark, name.replace(" ", "_")))
    return docs
