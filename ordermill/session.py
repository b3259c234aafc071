"""Session settings and the shared scratch location.

Anything jobs must write between steps (checkpoints, stored totals, stream
progress) goes under the folder the cluster names in ``spark.checkpoint.dir``.
Only in local mode, where one process on one machine does all the work, is a
temporary folder used when that setting is missing.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. Adaptive execution coalesces small shuffle
# partitions and splits skewed join partitions at run time, which matters
# because one customer account can hold a large share of all order lines.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Remove a job's checkpoint files once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "ordermill",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; on a cluster, raises when none is set."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        root = sc.getConf().get("spark.checkpoint.dir", None)
        if not root:
            if sc.master != "local" and not sc.master.startswith("local["):
                raise RuntimeError(
                    "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
            root = tempfile.mkdtemp(prefix="ordermill-")
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` evaluated once, written to the shared checkpoint folder and read back.

    That cuts the lineage, and a lost executor costs a re-read, not a new
    evaluation. Unlike ``DataFrame.checkpoint`` the result carries its true size
    instead of an estimate, which after a few joins in a loop would be so large
    that no table is broadcast and planning itself takes minutes.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
