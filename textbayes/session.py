"""Session settings, table access and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit every job of this library: adaptive execution (runtime
# re-planning, partition coalescing and skew-join splitting), UTC time and no UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "textbayes", **conf: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        try:
            found = spark.sparkContext.getCheckpointDir()
        except Exception:
            found = None
    if not found:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that write tables need a shared folder"
            )
        # A single-machine session has no shared storage to name: its own scratch folder serves.
        found = tempfile.mkdtemp(prefix="textbayes-checkpoints-")
        spark.sparkContext.setCheckpointDir(found)
    return found.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder, set up for single-machine sessions where none is named."""
    return checkpoint_dir(spark)


def stored_as_partitioned(df: DataFrame) -> DataFrame:
    """Checkpoint a table whose rows were dealt and sorted by a key, and keep that known to later joins.

    Spark forgets it when the table's own plan is adaptive, so that plan alone is not.  Sorted rows are added up
    as they come, not in hash tables.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.execution.replaceHashWithSortAgg": "true"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        return df.checkpoint()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def new_job_folder(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/textbayes/{job}-{uuid.uuid4().hex}"


def stored_as_parquet(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a fresh folder and continue from there.  It takes far less room than a checkpoint."""
    folder = new_job_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Raise when an output folder already exists, so that no earlier result is overwritten."""
    for path in paths:
        if path_exists(spark, path):
            raise FileExistsError(f"output already exists: {path}")
