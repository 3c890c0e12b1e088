"""Graph computations on user relationships, as iterated DataFrame joins.

Connected components use the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014), which converge in a logarithmic
number of rounds; each round is a few aggregates and joins on node ids and the edge set is
checkpointed every round to cut lineage. PageRank is power iteration over a weighted edge table.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.sources.tables import ensure_checkpoint_dir


def _both_ways(e: DataFrame) -> DataFrame:
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    n = _both_ways(e)
    m = n.groupBy("src").agg(F.min("dst").alias("m")).withColumn("m", F.least("m", "src"))
    return (
        n.join(m, "src").where(F.col("dst") > F.col("src"))
        .select(F.col("dst").alias("src"), F.col("m").alias("dst")).distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    n = _both_ways(e).where(F.col("dst") < F.col("src"))
    m = n.groupBy("src").agg(F.min("dst").alias("m"))
    others = n.join(m, "src").where(F.col("dst") != F.col("m")).select(
        F.col("dst").alias("src"), F.col("m").alias("dst")
    )
    return others.unionByName(m.select("src", F.col("m").alias("dst"))).distinct()


def _unfinished(e: DataFrame) -> bool:
    """Whether some node still has several edges, or points at a node that itself points further."""
    ends = e.select(F.col("src").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")).unionByName(
        e.select(F.col("dst").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("into"))
    )
    marks = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    return not marks.where("out > 1 or out = 1 and into = 1").isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """nodes (node), edges (src, dst) -> (node, component_id = smallest node id of its component).

    Rounds go on until every node has one edge, to the root of its star.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = edges.where(F.col("src") != F.col("dst"))
    e = e.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct().checkpoint()
    while _unfinished(e):
        e = _small_star(_large_star(e)).checkpoint()
    parent = e.select(F.col("src").alias("node"), F.col("dst").alias("component_id"))
    return nodes.select("node").distinct().join(parent, "node", "left").select(
        "node", F.coalesce("component_id", "node").alias("component_id")
    )


def with_component_sizes(components: DataFrame) -> DataFrame:
    sizes = components.groupBy("component_id").agg(F.count("*").alias("component_size"))
    return components.join(sizes, "component_id")


def message_components(message: DataFrame) -> DataFrame:
    m = message.select(F.col("sender_id").alias("src"), F.col("receiver_id").alias("dst"))
    nodes = m.select(F.col("src").alias("node")).unionByName(m.select(F.col("dst").alias("node")))
    cc = with_component_sizes(connected_components(nodes, m))
    return cc.select(F.col("node").alias("user_id"), "component_id", "component_size")


def bidder_seller_components(bid: DataFrame, item: DataFrame) -> DataFrame:
    """Users linked by bids (bidder to the item's seller); sellers counts seller nodes."""
    links = bid.select("item_id", "bidder_id").distinct().join(item.select("item_id", "seller_id"), "item_id")
    e = links.select(F.col("bidder_id").alias("src"), F.col("seller_id").alias("dst")).distinct()
    nodes = e.select(F.col("src").alias("node")).unionByName(e.select(F.col("dst").alias("node")))
    sellers = e.select(F.col("dst").alias("node")).distinct().withColumn("_seller", F.lit(1))
    cc = connected_components(nodes, e).join(sellers, "node", "left")
    per = cc.groupBy("component_id").agg(
        F.count("*").alias("component_size"), F.count("_seller").alias("sellers")
    )
    return cc.join(per, "component_id").select(
        F.col("node").alias("user_id"), "component_id", "component_size", "sellers"
    )


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             checkpoint_every: int = 10) -> DataFrame:
    """nodes (node), edges (src, dst, w) with src != dst -> (node, rank); ranks sum to 1.

    r(v) = (1 - d)/N + d * (sum over a->v of r(a) w(a,v)/out(a) + dangling mass / N), iterated
    until the L1 change is below tol. Each round reads the previous ranks once: a static table
    holds every edge's share of its source plus one self row per node, so one join and one
    aggregate give the incoming mass, the previous rank and the dangling flag together. Only
    scalars (N, dangling mass, change) reach the driver. Table and ranks stay split by node into as many
    parts as their rows need, so a round moves the flows once, broadcasts nothing and has few tasks.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    nodes = nodes.select("node").distinct().checkpoint()
    n = nodes.count()
    out = edges.groupBy("src").agg(F.sum("w").alias("_out"))
    flow = edges.join(out, "src").select(
        "src", "dst", (F.col("w") / F.col("_out")).alias("_share"), F.lit(False).alias("_self")
    )
    selfs = nodes.join(out, nodes.node == out.src, "left").select(
        F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("_share"), F.lit(True).alias("_self")
    )
    table = flow.unionByName(selfs).join(
        out.select(F.col("src").alias("_s"), F.lit(True).alias("_has_out")), F.col("src") == F.col("_s"), "left"
    ).select("src", "dst", "_share", "_self", F.coalesce("_has_out", F.lit(False)).alias("_has_out")).checkpoint()
    parts = max(spark.sparkContext.defaultParallelism, table.count() // 1_000_000)
    table = table.repartition(parts, "src").sortWithinPartitions("src").cache()
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank")).repartition(parts, "node")
    dangling = table.where(F.col("_self") & ~F.col("_has_out")).count() / n
    cached = None
    for i in count(1):
        flows = table.join(ranks.hint("merge"), table.src == ranks.node).repartition(parts, "dst")
        moved = flows.groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("_share")).alias("_in"),
            F.sum(F.when(F.col("_self"), F.col("rank")).otherwise(0.0)).alias("_old"),
            F.max(F.when(F.col("_self"), F.col("_has_out"))).alias("_has_out"),
        )
        step = moved.select(
            F.col("dst").alias("node"), "_old", "_has_out",
            (F.lit((1 - damping) / n) + F.lit(damping) * (F.col("_in") + F.lit(dangling / n))).alias("rank"),
        )
        new = (step.checkpoint().repartition(parts, "node") if i % checkpoint_every == 0 else step).cache()
        change, dangling = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("_old"))),
            F.coalesce(F.sum(F.when(~F.col("_has_out"), F.col("rank"))), F.lit(0.0)),
        ).first()
        if cached is not None:
            cached.unpersist()
        cached = new
        ranks = new.select("node", "rank")
        if change < tol:
            break
    table.unpersist()
    return ranks


def user_influence_rank(message: DataFrame) -> DataFrame:
    m = message.select("message_id", "sender_id", "receiver_id").dropDuplicates(["message_id"])
    nodes = m.select(F.col("sender_id").alias("node")).unionByName(m.select(F.col("receiver_id").alias("node")))
    edges = m.where(F.col("sender_id") != F.col("receiver_id")).groupBy(
        F.col("sender_id").alias("src"), F.col("receiver_id").alias("dst")
    ).agg(F.count("*").cast("double").alias("w"))
    return pagerank(nodes, edges).select(F.col("node").alias("user_id"), "rank")
