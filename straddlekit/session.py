"""Session helpers: where jobs may write their intermediate tables.

Jobs that write stages or cut lineage put their files below the shared folder
the cluster names in ``spark.checkpoint.dir``.  When that setting is missing,
they go below ``spark.sql.warehouse.dir``, which all executors share as well.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings a data team would start from for these jobs at large scale.  They
# are suggestions for the session builder; the library never changes a
# running session's settings on its own.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def work_dir(spark: SparkSession) -> str:
    """Root folder for written intermediate tables and lineage checkpoints."""
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "straddlekit-work")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def job_dir(spark: SparkSession, name: str, base: str) -> str:
    """The lasting folder below :func:`work_dir` of one job over one input folder."""
    return os.path.join(work_dir(spark), f"{name}-{hashlib.sha256(base.rstrip('/').encode()).hexdigest()[:12]}")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below :func:`work_dir` for one run of one job."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(spark: SparkSession, df):
    """Materialize ``df`` as a reliable checkpoint below :func:`work_dir`.

    Used where a plan would otherwise recompute the same input in several
    branches (a self-join, an offsets join); the checkpoint lives on the
    shared folder, so a lost executor does not force a recomputation from the
    raw files.
    """
    work_dir(spark)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared work folder, read back.

    The table outlives its executors and ends the lineage, so whatever reads it
    repeatedly does not compute it again.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
