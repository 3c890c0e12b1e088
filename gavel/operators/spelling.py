"""Accounts whose usernames differ in at most two letters.

Two spellings at most two edits apart become equal once at most two letters are deleted from each, so an
index from every such shortened spelling to the names behind it finds all pairs. Its size grows with the
square of a name's length, so long names are found by their pieces instead: two edits leave one of three
pieces of a name whole, and the other name holds it at most two places away. Candidates are then compared
exactly. Keys are long and each is shared by few names, and Spark may split the join of a common one.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from itertools import combinations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

EDITS = 2
LONG = 32


def _letters(name: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFKC", name).lower() if c.isalpha())


@pandas_udf(T.StringType())
def letters_only(name: pd.Series) -> pd.Series:
    """Names NFKC-normalised, in lower case and without anything but letters."""
    return name.map(lambda n: None if n is None else _letters(n))


def spelling_keys(name: str) -> set[str]:
    """Keys of which names at most two edits apart share at least one."""
    keys, n = set(), len(name)
    if n <= LONG + EDITS:
        for gone in range(min(EDITS, n) + 1):
            for at in combinations(range(n), gone):
                keys.add("".join(name[i:j] for i, j in zip((0, *(k + 1 for k in at)), (*at, n))))
    if n > LONG:
        for longer in range(n, n + EDITS + 1):
            cuts = [longer * i // 3 for i in range(4)]
            for i, (start, end) in enumerate(zip(cuts, cuts[1:])):
                for at in range(max(0, start - EDITS), min(start + EDITS, n - (end - start)) + 1):
                    keys.add(f"{longer}:{i}:{name[at:at + end - start]}")
    return keys


def _keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for names in (batch["name"][i:i + 500] for i in range(0, len(batch), 500)):
            yield pd.DataFrame([(key, name) for name in names for key in spelling_keys(name)], columns=["key", "name"])


def similar_accounts(user_account: DataFrame) -> DataFrame:
    """Pairs of names one or two edits apart, and names of several accounts: name_a, name_b, distance, users_a, users_b.

    A name is a username's letters in lower case. The users are those holding each name, ascending.
    """
    held = user_account.select(letters_only("username").alias("name"), "user_id").where("name <> ''").distinct()
    users = held.groupBy("name").agg(F.sort_array(F.collect_list("user_id")).alias("users"))
    # A name has about a hundred keys. Spark's estimate, made from the names, doesn't see that: it would put all names
    # in one task and broadcast their keys.
    tasks = int(user_account.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = held.select("name").repartition(tasks, "name").distinct().mapInPandas(_keyed, "key string, name string")
    keys = keys.select(F.xxhash64("key").alias("key"), "name")
    pairs = keys.withColumnRenamed("name", "name_a").join(
        keys.withColumnRenamed("name", "name_b").hint("merge"), "key").where("name_a < name_b")
    apart = pairs.withColumn("distance", F.levenshtein("name_a", "name_b", EDITS)).where("distance >= 0").select("name_a", "name_b", "distance").distinct()
    near = apart.join(users.select(F.col("name").alias("name_a"), F.col("users").alias("users_a")), "name_a").join(
        users.select(F.col("name").alias("name_b"), F.col("users").alias("users_b")), "name_b")
    same = users.where(F.size("users") > 1).select(
        F.col("name").alias("name_a"), F.col("name").alias("name_b"), F.lit(0).alias("distance"), F.col("users").alias("users_a"), F.col("users").alias("users_b"))
    return near.select(same.columns).unionByName(same)
