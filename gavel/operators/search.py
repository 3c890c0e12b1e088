"""Ranked text search of listings for many phrases at once.

A listing's score for a phrase sums over the phrase's terms that it holds (Okapi BM25 with k1 = 1.2 and b = 0.75), so
what a term gives a listing is worked out once for all phrases. Common terms would bring nearly every listing
to nearly every phrase. They don't have to: the k-th best gain of a single term is a score that k listings
reach, and a listing that holds only terms whose highest gains sum to less can't be among the k best. Such terms
find no candidates; they only add to the scores of those that the other terms find.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from gavel.sources.tables import new_output_path, write_table

DECIMALS = 6


@pandas_udf(StringType())
def _folded(text: pd.Series) -> pd.Series:
    return text.map(lambda t: unicodedata.normalize("NFKC", t).lower())


def terms(*texts: str) -> Column:
    """The runs of letters and digits in the given columns, NFKC-normalised and lower-cased. NULL is empty."""
    joined = F.concat_ws(" ", *texts)
    return F.regexp_extract_all(_folded(joined), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))


def term_gains(item: DataFrame, asked: DataFrame) -> DataFrame:
    """item_id, term, gain: what each of the asked terms (term) adds to the score of each listing that holds it."""
    spark = item.sparkSession
    listings = write_table(item.select("item_id", terms("title", "description").alias("terms")), new_output_path(spark, "listing_terms"))
    total, mean = (listings.select(c).scalar() for c in (F.count("*"), F.avg(F.size("terms"))))
    held = (
        listings.select("item_id", F.size("terms").alias("length"), F.explode("terms").alias("term"))
        .join(asked, "term", "left_semi").groupBy("item_id", "length", "term").agg(F.count("*").alias("f"))
    )
    held = held.join(held.groupBy("term").agg(F.count("*").alias("n")), "term")
    rarity = F.log(1 + (total - F.col("n") + 0.5) / (F.col("n") + 0.5))
    return held.select("item_id", "term", (rarity * 2.2 * F.col("f") / (F.col("f") + 0.3 + 0.9 * F.col("length") / mean)).alias("gain"))


def leading_terms(phrases: DataFrame, gains: DataFrame, k: int) -> DataFrame:
    """Those terms of each phrase (category_id, term) of which every one of its k best listings holds at least one."""
    rank = F.row_number().over(Window.partitionBy("term").orderBy(F.desc("gain")))
    best = gains.select("term", "gain").withColumn("rank", rank).where(F.col("rank") <= k).groupBy("term").agg(
        F.max("gain").alias("most"), F.max(F.when(F.col("rank") == k, F.col("gain"))).alias("kth"))
    phrase = Window.partitionBy("category_id")
    reach = F.sum("most").over(phrase.orderBy("most", "term").rowsBetween(Window.unboundedPreceding, 0))
    reached = F.coalesce(F.max("kth").over(phrase), F.lit(0.0)) - 2 * 10**-DECIMALS  # scores are compared once rounded
    return phrases.join(best, "term").select("category_id", "term", (reach >= reached).alias("leads")).where("leads").drop("leads")


def listing_search(item: DataFrame, category: DataFrame, k: int = 10) -> DataFrame:
    """The k listings that match each category's name and description best: category_id, position, item_id, score.

    Only scores above 0 count, so a category whose words no listing holds has no row. Ties go to the lower item_id.
    """
    spark = item.sparkSession
    phrases = category.select("category_id", F.explode(F.array_distinct(terms("category_name", "category_description"))).alias("term"))
    phrases = write_table(phrases, new_output_path(spark, "search_phrases"))
    gains = write_table(term_gains(item, phrases.select("term").distinct()), new_output_path(spark, "term_gains"))
    candidates = leading_terms(phrases, gains, k).join(gains, "term").select("category_id", "item_id").distinct()
    scores = candidates.join(gains, "item_id").join(phrases, ["category_id", "term"]).groupBy("category_id", "item_id").agg(
        F.round(F.sum("gain"), DECIMALS).alias("score")).where("score > 0")
    position = F.row_number().over(Window.partitionBy("category_id").orderBy(F.desc("score"), "item_id"))
    return scores.withColumn("position", position).where(F.col("position") <= k).select("category_id", "position", "item_id", "score")
