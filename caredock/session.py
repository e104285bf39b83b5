"""Session settings and the shared work folder.

Jobs that write intermediate or published tables put them under the folder
named by the cluster's ``spark.checkpoint.dir``. That folder is shared by all
executors (HDFS, S3, a cluster file system), so a lost executor never takes
written data with it. A machine-local temporary folder is never used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are planned for. AQE re-plans joins at runtime: it turns
# a sort-merge join into a broadcast join only when the shuffled side is
# measured below the threshold, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str | None = None, app_name: str = "caredock", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; an error when none is set."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/caredock/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Compute ``df`` once for several consumers.

    ``df`` is written to the shared checkpoint folder as a Parquet table
    (computed once) and read back, which cuts lineage and lets each consumer
    read only the columns it needs.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "shared")
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)
