"""Reading tables under their declared schemas, and the shared folder for written tables.

Each marketplace table is one Parquet dataset named ``<root>/<table>.parquet``. Reads always use
the declared schema, so column pruning and filter pushdown reach the Parquet scan and a file with
extra or reordered columns cannot change a job's types.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from gavel.schema import CARRIED, TABLES, Snapshot


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table under its declared schema."""
    return spark.read.schema(TABLES[name].schema).parquet(table_path(root, name))


def load_snapshot(spark: SparkSession, root: str, names=None) -> Snapshot:
    """Lazily read the named (default: all carried) tables into a snapshot."""
    return Snapshot({n: scan_table(spark, root, n) for n in (names or CARRIED)})


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Taken from the session: ``spark.checkpoint.dir`` or the context's checkpoint directory.
    Jobs that write intermediate or result tables put them under this folder so that every
    executor can read them and lineage can be cut safely.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return configured.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the context checkpoints into the session's shared folder; return it."""
    root = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_output_path(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder; never an existing path."""
    return f"{shared_dir(spark)}/gavel/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Write a frame as Parquet to a new path and return it read back (lineage cut)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def side_by_side(spark: SparkSession, steps: list[Callable[[], DataFrame]], most: int = 4) -> list[DataFrame]:
    """Run steps that don't build on each other, ``most`` at a time, and return their results in order.
    While one step's last tasks run, the others' tasks keep the remaining cores busy."""
    with ThreadPoolExecutor(most) as pool:
        return [begun.result() for begun in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]]
