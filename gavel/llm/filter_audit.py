"""Shows how text filters interact: what each of them removes in every order they can run in.

The files of a table are read as a stream of few micro-batches. Most filters judge a text alone; one
removes texts that a smaller id already holds, so its verdict can change while the stream runs.
A stored table keeps, for every text, the rows with the smallest id so far. When a smaller one
arrives, the rows that it displaces are retracted: they leave their counter and enter the one that
also fails the repeat filter. What remains at the end are counters per part and set of failed
filters, from which every order of the filters can be told without reading a text again.

A micro-batch writes only folders named after itself, from folders of earlier ones, so one that is
repeated after a failure writes the same again and nothing is counted twice.
"""

from __future__ import annotations

import json
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavel.sources.tables import new_output_path
from gavel.streaming.epochs import write_epoch

BLANKS = " \t\n\x0b\f\r"
REPEAT = "E"
COUNTER = ["part", "fails", "good", "toxic"]


def text_filters(text: Column) -> dict[str, Column]:
    """When a text fails: A, under 100 words; B, under 80% distinct words; C, over 10% capitals; D, marks of code or prices."""
    bare = F.trim(text, F.lit(BLANKS))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, f"[{BLANKS}]+"))
    return {
        "A": F.size(words) < 100,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 80,
        "C": F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.char_length(text) * 10,
        "D": text.rlike("[#$%&*|]"),
    }


def _judged(documents: DataFrame, filters) -> DataFrame:
    """doc_id, part, the text's digest and the filters it fails by itself, as bits in the filters' order."""
    text = F.coalesce("text", F.lit(""))
    bits = [F.when(fails, F.lit(1 << i)).otherwise(0) for i, fails in enumerate(filters(text).values())]
    return documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.md5(text)).alias("text"), sum(bits, F.lit(0)).alias("fails"),
    )


def _count_batch(judged: DataFrame, labels: DataFrame, out: str, epoch: int, repeat: int) -> None:
    """Adds a micro-batch to the counters, and the smallest ids it brings to the state of its texts."""
    spark = judged.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        write_epoch(df, f"{out}/{name}", epoch)
        return spark.read.schema(df.schema).parquet(f"{out}/{name}/epoch={epoch}")

    flags = [F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]
    rows = stored(judged.join(labels, "doc_id", "left").select("doc_id", "part", "text", "fails", *flags), "rows")
    lowest = rows.groupBy("text").agg(F.min("doc_id").alias("doc_id"))
    state = rows.join(lowest, ["text", "doc_id"]).groupBy("text", "doc_id", *COUNTER).agg(F.count("*").alias("n")).withColumn("known", F.lit(False))
    if epoch:
        full = state.withColumn("lowest", F.col("doc_id")).schema
        earlier = spark.read.schema(full).parquet(f"{out}/texts/epoch={epoch - 1}").where("doc_id = lowest")
        state = state.unionByName(earlier.drop("lowest").withColumn("known", F.lit(True)))
    state = stored(state.withColumn("lowest", F.min("doc_id").over(Window.partitionBy("text"))), "texts")
    # Every new row counts as a repeat until it proves to hold the smallest id of its text.
    repeats = F.col("fails").bitwiseOR(repeat)
    first = F.col("doc_id") == F.col("lowest")
    moved = state.where(first != F.col("known")).withColumn("n", F.when(first, F.col("n")).otherwise(-F.col("n")))
    changes = (
        rows.groupBy(*COUNTER).agg(F.count("*").alias("n")).withColumn("fails", repeats)
        .unionByName(moved.select(*COUNTER, "n"))
        .unionByName(moved.select(*COUNTER, -F.col("n")).toDF(*COUNTER, "n").withColumn("fails", repeats))
    )
    write_epoch(changes.groupBy(*COUNTER).agg(F.sum("n").alias("n")), f"{out}/counters", epoch)


def filter_orders(counters: DataFrame, letters: str) -> DataFrame:
    """What each step of every order of the filters keeps and removes.

    counters (part, fails, good, toxic, n), with the failed filters as bits in the order of ``letters`` -> part,
    filter_order, step and counts, one row per part, order and step. Filters are few, so the steps are a short list.
    """
    bit = {letter: 1 << i for i, letter in enumerate(letters)}
    steps = [
        {"filter_order": "".join(order), "step": i + 1, "own": bit[letter], "earlier": sum(bit[x] for x in order[:i])}
        for order in permutations(letters) for i, letter in enumerate(order)
    ]
    listed = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, own: int, earlier: int>>")
    per_set = counters.groupBy("part", "fails").agg(
        F.sum("n").alias("n"), *(F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in ("good", "toxic"))
    )
    own, clean = F.col("fails").bitwiseAND(F.col("own")) != 0, F.col("fails").bitwiseAND(F.col("earlier")) == 0
    # Over all orders, each of a row's failed filters is the first of them equally often.
    share = F.floor(F.lit(factorial(len(letters))) / F.bit_count("fails"))
    total = lambda condition, n="n": F.sum(F.when(condition, F.col(n) if isinstance(n, str) else n).otherwise(0))
    return per_set.select("*", F.inline(listed)).groupBy("part", "filter_order", "step").agg(
        total(clean & ~own).alias("kept"), total(clean & own).alias("removed"), total(~clean & own).alias("redundant"),
        total(F.col("fails") == F.col("own")).alias("unique_fails"), total(clean & own, "good").alias("good_lost"),
        total(clean & own, "toxic").alias("toxic_lost"), total(own, F.col("n") * share).alias("shapley"),
    )


def audit_filters(spark: SparkSession, documents: str, labels: DataFrame, filters=text_filters, batches: int = 4) -> DataFrame:
    """What every filter removes from the Parquet table at ``documents``, in every order of the filters.

    The table has doc_id, text and lang; labels has doc_id, quality and toxic. ``filters`` maps a text column to
    conditions under which it fails, by letter; E is added to them: a smaller doc_id holds the same text.
    Returns, per part (value of lang), filter_order and step (from 1; its filter is that letter):
    kept after the step and removed by it; redundant, failing its filter but removed before; unique_fails, failing
    only its filter; good_lost and toxic_lost, removed rows labelled so; shapley, what its filter removes summed
    over all orders.

    A null text is an empty one, a null lang an empty part. Rows without an id come after all others. Rows that
    share an id count each and are no repeats of each other. Of several labels for an id the highest holds.
    An empty table gives no rows. The files are read in about ``batches`` micro-batches; each reads the digests
    and ids of all earlier texts once, no text twice.
    """
    table, out = spark.read.parquet(documents), new_output_path(spark, "filter_audit")
    letters = "".join(filters(F.lit(""))) + REPEAT
    marks = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    stream = (
        spark.readStream.schema(table.schema).option("maxFilesPerTrigger", max(1, -(-len(table.inputFiles()) // batches)))
        # A pattern, as a stream's path may otherwise only name a folder.
        .parquet(f"{documents[:-1]}[{documents[-1]}]")
    )
    query = (
        _judged(stream, filters).writeStream.trigger(availableNow=True).option("checkpointLocation", f"{out}/checkpoint")
        .foreachBatch(lambda batch, epoch: _count_batch(batch, marks, out, epoch, 1 << len(letters) - 1)).start()
    )
    query.awaitTermination()
    counters = "part string, fails int, good boolean, toxic boolean, n long"
    if query.lastProgress is None and not table.inputFiles():
        return filter_orders(spark.createDataFrame([], counters), letters)
    return filter_orders(spark.read.schema(counters).parquet(f"{out}/counters"), letters)
