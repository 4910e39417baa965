"""Session helpers: folders for a job's intermediate tables and for lasting ones.

Small join sides are left to the planner: tables read back from files carry
their size, so a side is broadcast only when its estimate is below
``spark.sql.autoBroadcastJoinThreshold``.  Adaptive execution splits skewed
partitions only of joins whose two sides both come straight from a shuffle.

Jobs write their intermediate tables (splits, per-key sums, models, stream
state) to a workspace under the cluster's shared checkpoint folder, named by
``spark.checkpoint.dir``.  Writing and reading back a table cuts the lineage
and survives the loss of executors, unlike an in-memory or local checkpoint.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

STORE_CONF = "spark.ratewise.store"


@dataclass(frozen=True)
class Workspace:
    """A folder owned by one Spark application; every job writes below it."""

    root: str

    def path(self, *parts: str) -> str:
        clean = [re.sub(r"[^A-Za-z0-9_.=-]", "_", p) for p in parts]
        return "/".join([self.root, *clean])


def workspace(spark: SparkSession) -> Workspace:
    """Return this application's workspace below ``spark.checkpoint.dir``.

    The setting must name a folder every executor can reach; only a local
    (single-machine) session without it gets a scratch folder instead.  The
    application id keeps runs apart, so a job only ever replaces what it
    wrote itself in the same run.
    """
    base = spark.conf.get(CHECKPOINT_CONF, None)
    sc = spark.sparkContext
    if not base:
        base = sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a shared folder "
                "(for example on HDFS or an object store) before running jobs"
            )
        # A single-machine session has no shared storage to name; it gets a
        # fresh scratch folder of its own.
        base = tempfile.mkdtemp(prefix="ratewise-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return Workspace(f"{base.rstrip('/')}/ratewise/{sc.applicationId}")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (a workspace path) and read it back.

    Only call this with paths inside the current workspace: the folder is
    replaced if this run wrote it before.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_folder(spark: SparkSession, name: str) -> str:
    """Path for one call's own files in the workspace; no other call gets it."""
    return workspace(spark).path(f"{name}-{uuid.uuid4().hex[:12]}")


def stored_keys(df: DataFrame) -> DataFrame:
    """Write a grouped table of keys and read it back, for a join with rows that may have hot keys.

    The planner then knows its size and broadcasts it if small.  Otherwise both sides of the join
    come straight from a shuffle, so adaptive execution can split a hot key's partition.
    """
    return write_table(df, new_folder(df.sparkSession, "keys"))


def store(spark: SparkSession) -> Workspace:
    """The folder for what later applications read again: snapshots and stream progress.

    ``spark.ratewise.store`` names it.  Without the setting it lies in the
    application's own workspace and later applications do not find it.
    """
    named = spark.conf.get(STORE_CONF, None)
    return Workspace(named.rstrip("/")) if named else Workspace(workspace(spark).path("store"))
