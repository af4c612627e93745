"""Session and storage helpers.

Jobs never create machine-local scratch space: lineage is cut and outputs
are written under the shared folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "pitwall", shuffle_partitions: int | None = None):
    """A session with the settings these jobs are tuned for (AQE on, UI off)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    The session's checkpoint directory is set from it when it is not set yet,
    so ``DataFrame.checkpoint()`` writes to the same shared place.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if current is None:
        if configured is None:
            raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for checkpoints and outputs")
        sc.setCheckpointDir(configured)
    return (configured or sc.getCheckpointDir()).rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/pitwall/{name}/{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on whatever file system ``path`` names."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the stored copy.

    Used where one intermediate result feeds several branches of a plan, so
    it is computed once instead of once per branch (and its lineage is cut).
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store_rows(df):
    """Like :func:`materialize`, for tables as large as telemetry: stored by column and compressed, read only as far as needed."""
    path = run_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
