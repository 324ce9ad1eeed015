"""Session settings every job relies on, and the shared working folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings that change results, applied to whatever session runs a job.
# All times are read and written as UTC wall-clock time.
RESULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
}

# Rows handed to Python at once. A row may be a long text, and both sides hold
# copies of the batch: Spark's default of 10,000 takes hundreds of megabytes.
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
DEFAULT_BATCH_ROWS, SMALL_BATCH_ROWS = "10000", "1000"


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings that results depend on to ``spark`` and return it.

    Where the session keeps Spark's default batch size for Python, it gets a smaller one.
    """
    for key, value in RESULT_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    if spark.conf.get(BATCH_ROWS) == DEFAULT_BATCH_ROWS:
        spark.conf.set(BATCH_ROWS, SMALL_BATCH_ROWS)
    return spark


def build_session(master: str = "local[*]", app_name: str = "taxiwave",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create a session for local runs and tests.

    On a cluster, the submitter owns the session; the jobs only call
    :func:`prepare` on it.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return prepare(spark)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, staged rows and result tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session may run
    without one; it then gets a fresh folder of its own, recorded in the
    setting so every job of the session shares it.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="taxiwave-")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir()
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the working folder for one run of a job."""
    import uuid

    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
