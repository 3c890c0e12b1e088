"""Result tables kept current by micro-batches.

Each micro-batch writes the rows it changed to ``<root>/epoch=<batch id>`` with overwrite, so a
batch that is replayed after a failure rewrites exactly its own folder and nothing is counted
twice. The current table is, per key, the row from the latest epoch that holds the key.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_epoch(df: DataFrame, root: str, epoch_id: int, partition_by=None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/epoch={epoch_id}")


def read_epochs(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None,
                through: int | None = None) -> DataFrame:
    """All epoch rows (with an `epoch` column), optionally only epochs < before or <= through."""
    full = T.StructType(list(schema.fields) + [T.StructField("epoch", T.LongType())])
    try:
        df = spark.read.schema(full).parquet(root)
    except AnalysisException:
        # No micro-batch has written this table yet.
        return spark.createDataFrame([], full)
    if before is not None:
        df = df.where(F.col("epoch") < before)
    if through is not None:
        df = df.where(F.col("epoch") <= through)
    return df


def latest(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the columns of the row from the largest epoch (one partial aggregate)."""
    others = [c for c in df.columns if c not in keys and c != "epoch"]
    packed = F.max(F.struct(F.col("epoch"), *[F.col(c) for c in others])).alias("_m")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_m.{c}").alias(c) for c in others])


def state_before(spark: SparkSession, root: str, schema: T.StructType, keys: list[str], epoch_id: int, whole_every: int) -> DataFrame:
    """Per key, the latest row written before this micro-batch.

    Every ``whole_every`` batches the table is also written whole to ``<root>_whole``, one row per key and
    ordered by the first key. A batch reads the last whole table and the epochs since, so its work
    doesn't grow with the age of the stream. A replayed batch reads and writes the same again.
    """
    start = epoch_id - epoch_id % whole_every
    if start and start == epoch_id:
        rows = latest(_epochs_between(spark, root, schema, start - whole_every, start), keys)
        write_epoch(rows.repartitionByRange(keys[0]).sortWithinPartitions(keys[0]), f"{root}_whole", start - 1)
    return latest(_epochs_between(spark, root, schema, start, epoch_id), keys)


def _epochs_between(spark: SparkSession, root: str, schema: T.StructType, start: int, end: int) -> DataFrame:
    """The whole table as of epoch ``start``, if there is one, and the rows of epochs start to end - 1."""
    full = T.StructType(list(schema.fields) + [T.StructField("epoch", T.LongType())])
    rows = spark.createDataFrame([], full)
    for base, epochs in ((f"{root}_whole", [start - 1] if start else []), (root, range(start, end))):
        if epochs:
            rows = rows.unionByName(spark.read.schema(full).option("basePath", base).parquet(*(f"{base}/epoch={e}" for e in epochs)))
    return rows
