"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Re-plan joins and partition counts from runtime statistics: AQE turns a
    # sort-merge join into a broadcast join only when the measured side is
    # small, and splits skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Day arithmetic and epoch seconds are defined in UTC.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Zip archives reach Python tasks in Arrow batches; cap a batch by bytes
    # so a run of large archives is not handed over all at once.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
}


def build_session(app_name: str = "meteomart", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or return a session with the settings this library relies on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def work_dir(spark: SparkSession) -> str:
    """Shared folder for tables, models, stream checkpoints and quarantines.

    It is the folder named by ``spark.checkpoint.dir``, which on a cluster must
    be shared storage that every executor can reach.  Only a local-mode session
    without that setting gets a fresh private folder of its own.
    """
    configured = _conf(spark, "spark.checkpoint.dir")
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "that all executors can reach")
    folder = tempfile.mkdtemp(prefix="meteomart-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the work folder, e.g. ``job_dir(spark, "tables", "t")``."""
    return os.path.join(work_dir(spark), "meteomart", *parts)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write into the shared work folder."""
    work_dir(spark)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared work folder.

    Each run writes only below its own folder, so a run never replaces files
    that another run made.
    """
    import uuid
    return job_dir(spark, "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def stored(df, job: str):
    """Write ``df`` once to a fresh run folder and continue from there, so that later steps that read it
    several times, such as a distributed sort, don't work it out again."""
    path = f"{run_folder(df.sparkSession, job)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df):
    """Write ``df`` to the shared checkpoint folder and continue from there.

    The rows are cached while the checkpoint is written, so the plan runs
    once rather than once for the count and again for the write.
    """
    from pyspark import StorageLevel
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
