"""Session helpers: a tuned SparkSession and the shared working folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "riskframe",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Return a SparkSession set up for the jobs in this package.

    UTC session time, adaptive query execution with partition coalescing and
    skew-join splitting, Arrow transfer for the few pandas steps, and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write tables and cut lineage there. A local session without the
    setting gets a folder of its own; on a cluster the setting is needed, as a
    machine-local folder would not be seen by the other machines.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        path = tempfile.mkdtemp(prefix="riskframe-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/riskframe-out/{job}/{uuid.uuid4().hex}"


def checkpointed(df):
    """Cut lineage by writing ``df`` to the shared checkpoint folder (survives executor loss)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, job: str):
    """Write ``df`` as Parquet to the shared folder and read it back, so that later passes read only their columns."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
