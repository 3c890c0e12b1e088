"""Walking the category hierarchy.

Each category points to an optional parent, and nothing forbids cycles or parents that do not
exist. The walk keeps one row per category with the path found so far. Each round appends the path
of the category that it ends at, so paths double in length and a chain of any depth takes a logarithmic
number of equi-joins. The state is checkpointed every round to cut lineage. A walk ends at a NULL parent, at a
missing parent (dangling), or when it reaches a category it has already seen (a cycle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.sources.tables import ensure_checkpoint_dir


def walk_categories(category: DataFrame) -> DataFrame:
    """Per category: visited ids (self first, then ancestors), names, end state and top.

    Returns category_id, category_name, visited (array of ids, self first), names (array, self
    first), dangling, in_cycle and top_id (the last existing category of the chain, NULL when the
    chain is a cycle).
    """
    ensure_checkpoint_dir(category.sparkSession)
    nodes = category.select("category_id", "category_name", "parent_category_id").dropDuplicates(["category_id"])
    state = nodes.select(
        "category_id", "category_name", F.array("category_id").alias("visited"), F.array("category_name").alias("names"),
        F.col("parent_category_id").alias("next_id"), F.lit(False).alias("dangling"), F.lit(False).alias("in_cycle"),
    ).checkpoint()
    while not state.where("next_id is not null").isEmpty():
        ahead = state.select(
            F.col("category_id").alias("next_id"), F.col("visited").alias("_visited"), F.col("names").alias("_names"),
            F.col("next_id").alias("_next"), F.col("dangling").alias("_dangling"), F.col("in_cycle").alias("_in_cycle"),
        )
        met = F.array_intersect("_visited", "visited")  # in the order of the path ahead
        cycle = F.coalesce(F.size(met) > 0, F.lit(False))
        fresh = F.when(cycle, F.array_position("_visited", F.get(met, F.lit(0))) - 1).otherwise(F.size("_visited")).cast("int")
        moved = F.col("_visited").isNotNull()
        state = state.join(ahead, "next_id", "left").select(
            "category_id", "category_name",
            *(F.when(moved, F.concat(c, F.slice(f"_{c}", F.lit(1), fresh))).otherwise(F.col(c)).alias(c) for c in ("visited", "names")),
            F.when(~cycle, F.col("_next")).alias("next_id"),
            (F.col("dangling") | (F.col("next_id").isNotNull() & ~moved) | F.coalesce(F.col("_dangling") & ~cycle, F.lit(False))).alias("dangling"),
            (F.col("in_cycle") | cycle | F.coalesce("_in_cycle", F.lit(False))).alias("in_cycle"),
        ).checkpoint()
    return state.select(
        "category_id", "category_name", "visited", "names", "dangling", "in_cycle",
        F.when(~F.col("in_cycle"), F.element_at("visited", -1)).alias("top_id"),
    )


def category_roots(category: DataFrame) -> DataFrame:
    """category_id -> root_category_id (top of its chain); cyclic categories get NULL."""
    return walk_categories(category).select(
        "category_id", F.col("top_id").alias("root_category_id")
    )


def with_root_category(df: DataFrame, category: DataFrame, category_col: str = "category_id") -> DataFrame:
    """Adds root_category_id to rows carrying a category id; NULL for uncategorised, unknown or
    cyclic categories. The roots table has one row per category, so it is small next to df."""
    roots = category_roots(category).withColumnRenamed("category_id", "_cat")
    return df.join(roots, df[category_col] == roots["_cat"], "left").drop("_cat")


def category_rollup(category: DataFrame, item: DataFrame) -> DataFrame:
    """Path, depth, dangling and cycle flags, direct and subtree item counts per category."""
    walked = walk_categories(category)
    direct = item.where(F.col("category_id").isNotNull()).groupBy("category_id").agg(
        F.count("*").alias("direct_items")
    )
    ancestors = walked.select(
        F.col("category_id").alias("_from"), F.explode("visited").alias("_ancestor")
    )
    subtree = (
        ancestors.join(direct, ancestors._from == direct.category_id)
        .groupBy("_ancestor").agg(F.sum("direct_items").alias("subtree_items"))
    )
    out = (
        walked.join(direct, "category_id", "left")
        .join(subtree, walked.category_id == subtree._ancestor, "left")
    )
    return out.select(
        "category_id",
        F.when(F.col("in_cycle"), F.lit(None).cast("string"))
        .otherwise(F.array_join(F.reverse("names"), " > ")).alias("path"),
        F.when(F.col("in_cycle"), F.lit(None).cast("int"))
        .otherwise(F.size("visited") - 1).cast("int").alias("depth"),
        "dangling", "in_cycle",
        F.coalesce("direct_items", F.lit(0)).cast("bigint").alias("direct_items"),
        F.coalesce("subtree_items", F.lit(0)).cast("bigint").alias("subtree_items"),
    )
