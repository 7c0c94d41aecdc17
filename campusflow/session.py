"""Session helpers: recommended settings and the shared work folder.

Jobs that write (staging, core and mart loads, streams) keep their tables and
checkpoints under the folder that the cluster names in ``spark.checkpoint.dir``,
which must be visible to every executor (HDFS, S3, a shared mount).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job may rely on. They are applied only where the session has no
# value of its own, so a cluster's configuration always wins.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", app_name: str = "campusflow", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create a session for local runs and tests; clusters supply their own."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. When it is unset and Spark runs in local
    mode, a fresh folder is created and registered; on a cluster an unset value
    is an error, because a machine-local folder is not visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="campusflow-")
        spark.sparkContext.setCheckpointDir(root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name under the checkpoint root; Spark makes the folder when it writes."""
    root = checkpoint_root(spark)
    return f"{root}/campusflow/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    Later steps then start from files that survive lost executors instead of
    recomputing (or half recomputing) what came before.
    """
    path = f"{new_work_dir(df.sparkSession, purpose)}/data"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
