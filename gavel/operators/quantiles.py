"""Exact nearest-rank quantiles per group without collecting a group into one task.

For quantile q of a group of n values, the answer is the value at 1-based position ceil(q * n)
in ascending order. A quantile sketch per group first gives two borders around each position, a small
share of the group apart. One pass then counts the values below the lower border, and another
ranks the distinct values between the borders. Borders follow the data, so a long tail doesn't crowd
them. Groups may hold NULL keys: they are matched through a JSON key of the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.sources.tables import ensure_checkpoint_dir

ACCURACY = 10_000


def exact_quantiles(df: DataFrame, group: list[str], value: str, quantiles: dict[str, float],
                    margin: float = 0.001) -> DataFrame:
    """One row per group: the group columns, n (count of non-NULL values) and one column per
    entry of `quantiles` (name -> q) holding the value at position ceil(q * n). The borders lie `margin`
    of the group to each side; the sketch errs by a tenth of that at most."""
    ensure_checkpoint_dir(df.sparkSession)
    # Read by three passes below; materialized once so the input's own plan runs once.
    v = df.where(F.col(value).isNotNull()).select(
        F.to_json(F.struct(*group)).alias("_g"), *group, F.col(value).alias("_v"), F.col(value).cast("double").alias("_d")
    ).checkpoint()
    names = list(quantiles)
    asked = [min(1.0, max(0.0, q + side)) for q in quantiles.values() for side in (-margin, margin)]
    borders = v.groupBy("_g", *group).agg(
        F.count("*").alias("n"), F.min("_d").alias("_min"), F.max("_d").alias("_max"),
        F.percentile_approx("_d", asked, ACCURACY).alias("_b"),
    )
    ends = []
    for i in range(len(names)):
        low = F.col("_min") if asked[2 * i] == 0 else F.col("_b")[2 * i]
        high = F.col("_max") if asked[2 * i + 1] == 1 else F.col("_b")[2 * i + 1]
        ends += [low.alias(f"_low{i}"), high.alias(f"_high{i}")]
    placed = v.select("_g", "_v", "_d").join(borders.select("_g", *ends), "_g")
    below = placed.groupBy("_g").agg(*(F.count_if(F.col("_d") < F.col(f"_low{i}")).alias(f"_below{i}") for i in range(len(names))))
    inside = placed.select("_g", "_v", F.explode(F.array_compact(F.array(*(
        F.when(F.col("_d").between(F.col(f"_low{i}"), F.col(f"_high{i}")), F.lit(i)) for i in range(len(names))
    )))).alias("_q")).groupBy("_g", "_q", "_v").agg(F.count("*").alias("_c"))
    upto = F.sum("_c").over(Window.partitionBy("_g", "_q").orderBy("_v"))
    wanted = borders.join(below, "_g").select("_g", F.inline(F.array(*(
        F.struct(F.lit(i).alias("_q"), (F.ceil(F.lit(q) * F.col("n")) - F.col(f"_below{i}")).alias("_rank"))
        for i, q in enumerate(quantiles.values())
    ))))
    picked = inside.withColumn("_upto", upto).join(wanted, ["_g", "_q"]).where("_upto >= _rank").groupBy("_g").agg(
        *(F.min(F.when(F.col("_q") == i, F.col("_v"))).alias(name) for i, name in enumerate(names))
    )
    return borders.select("_g", *group, "n").join(picked, "_g", "left").drop("_g")
