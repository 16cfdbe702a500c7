"""Reading the input tables and finding the shared work folder.

Every job takes a folder of Parquet tables as an argument; nothing here names
a fixed location.  Tables with a declared schema are read with it.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas

DECLARED = {
    "customer_scores": schemas.CUSTOMER_SCORES,
    "forecast_rows": schemas.FORECAST_ROWS,
    "sku_inventory": schemas.SKU_INVENTORY,
    "metric_runs": schemas.METRIC_RUNS,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``data_dir``; declared tables keep their schema."""
    path = table_path(data_dir, name)
    if name in DECLARED:
        return spark.read.schema(DECLARED[name]).parquet(path)
    return spark.read.parquet(path)


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh private folder; a
    cluster session without a shared folder is an error, since a folder on one
    machine is invisible to the executors of another.
    """
    sc = spark.sparkContext
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if conf:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(conf)
        return conf
    existing = sc.getCheckpointDir()
    if existing:
        return existing
    if sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="tillroll-")
        sc.setCheckpointDir(path)
        return sc.getCheckpointDir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder every executor can reach before running this job"
    )


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work root for one run of one job."""
    return os.path.join(work_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint in the shared folder.

    Used where a plan is reused by several later steps (model training loops,
    iterative jobs) so that a lost executor recomputes from the checkpoint,
    not from the raw scan.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def published(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table for later use, and read back.

    Every run leaves a version of its own under ``published/name`` of the shared
    folder, named by its time, so those who read the last one are not disturbed.
    """
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = os.path.join(work_root(df.sparkSession), "published", name, f"{now}-{uuid.uuid4().hex[:6]}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def input_signature(spark: SparkSession, paths: list[str]) -> tuple:
    """Each path with a checksum of its files' names, sizes and times."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    sig = []
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        fs = hp.getFileSystem(conf)
        if fs.exists(hp):
            # Only the listing is read, not the files' content.
            files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(p)
            files = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
            sig.append((p, *files.first()))
        else:
            sig.append((p, None, None))
    return tuple(sig)


def plan_fingerprint(df: DataFrame) -> str:
    """The analysed plan of ``df`` without expression ids: changes when the logic changes."""
    import re

    return re.sub(r"#\d+L?", "", df._jdf.queryExecution().analyzed().toString())


def materialized(
    spark: SparkSession, name: str, inputs: list[str], build, partition_by: list[str] | None = None
) -> DataFrame:
    """A derived table written once per version of its inputs, then read back.

    The table lives in the shared work folder under a name that includes a
    digest of the input paths, sizes and modification times, so later jobs
    over the same inputs read it instead of recomputing it, and changed inputs
    get a new table.  Reading it back also cuts the lineage: a lost executor
    re-reads files instead of recomputing the whole plan.
    """
    import hashlib

    plan = build()
    key = repr((input_signature(spark, inputs), plan_fingerprint(plan), partition_by))
    digest = hashlib.sha1(key.encode()).hexdigest()[:16]
    path = os.path.join(work_root(spark), "tables", f"{name}-{digest}")
    jvm = spark.sparkContext._jvm
    done = jvm.org.apache.hadoop.fs.Path(os.path.join(path, "_SUCCESS"))
    fs = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(done):
        # Written under a name of its own, so that jobs that start together don't disturb each other.
        own = f"{path}-{uuid.uuid4().hex[:12]}"
        plan.write.parquet(own, partitionBy=partition_by)
        if fs.exists(done) or not fs.rename(jvm.org.apache.hadoop.fs.Path(own), done.getParent()):
            path = own
    # Without a row there is no file to take the columns from.
    table = spark.read.schema(plan.schema).parquet(path)
    if partition_by:
        rest = [c for c in table.columns if c not in partition_by]
        table = table.select(*rest, *partition_by)
    return table


def spread_if_narrow(df: DataFrame) -> DataFrame:
    """Spread a scan that has fewer partitions than the cluster has cores.

    A small table stored as a few large row groups is read by a few tasks; the
    text parsing that follows is CPU-bound, so such a scan is redistributed
    round-robin over all cores.  A large input already has more partitions
    than cores and is returned unchanged (no extra shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
