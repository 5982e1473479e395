"""Spark session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every millrace job relies on: UTC timestamps, ANSI casts (a bad number
# fails the job instead of turning into null) and adaptive execution, which
# coalesces small shuffles, splits skewed join partitions and turns joins with a
# small measured side into broadcast joins at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Small tables still spread over the cores: a file open is costed at 1 MiB
    # rather than 4 MiB when packing files into read tasks.
    "spark.sql.files.openCostInBytes": "1048576",
}


def build_session(master: str = "local[*]", app_name: str = "millrace",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings millrace expects."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


# Options that jobs over large tables need, with Spark's default.  Stored rows are packed
# about tenfold, so a task that reads 128 MB of them has to hold gigabytes.  The JVM never
# compiles methods of more than 8000 bytes; above that size Spark cuts the work into smaller ones.
LARGE_TABLE_CONF = {
    "spark.sql.files.maxPartitionBytes": ("134217728b", "32m"),
    "spark.sql.codegen.hugeMethodLimit": ("65535", "8000"),
}


def apply_job_conf(spark: SparkSession) -> None:
    """Set the session options that change results (time zone, ANSI casts), and those for large tables if still at their default."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    for key, (default, value) in LARGE_TABLE_CONF.items():
        if spark.conf.get(key, default) == default:
            spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster names a folder every executor can reach.  Only when the session has
    none (a local run or a test) is a fresh local folder created and registered.
    """
    sc = spark.sparkContext
    for getter in (lambda: spark.conf.get("spark.checkpoint.dir", None),
                   lambda: sc.getConf().get("spark.checkpoint.dir", None),
                   lambda: sc.getCheckpointDir()):
        try:
            value = getter()
        except Exception:
            value = None
        if value:
            if sc.getCheckpointDir() is None:
                sc.setCheckpointDir(value)
            return str(value).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set: name a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="millrace-ckpt-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's outputs, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/millrace/{purpose}-{uuid.uuid4().hex[:12]}"
