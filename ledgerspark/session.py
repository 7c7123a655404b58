"""Session settings the library relies on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
LOCAL_WORK_DIR_KEY = "ledgerspark.local.work.dir"


def ensure_utc(spark: SparkSession) -> None:
    """Month buckets, day gaps and CSV timestamps are defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this folder must be set by whoever launches the job, because
    every executor has to reach it. In local mode a private temporary folder is
    used when the setting is missing (it is a static setting, so the folder is
    registered with the context and remembered under a library key instead).
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.conf.get(LOCAL_WORK_DIR_KEY, None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder all executors share"
        )
    root = tempfile.mkdtemp(prefix="ledgerspark-")
    spark.conf.set(LOCAL_WORK_DIR_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work root."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


def write_parquet_all(outputs: dict[str, DataFrame], threads: int = 4) -> None:
    """Write independent results concurrently, each to its own new path.

    Every write is a separate Spark job; submitting them from a few driver
    threads lets the scheduler overlap their stages instead of leaving cores
    idle at the end of each small job. Files are compressed with Zstandard, which
    takes less disk than Spark's default.
    """
    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        futures = [pool.submit(df.write.parquet, path, compression="zstd") for path, df in outputs.items()]
        for f in futures:
            f.result()


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it yields fewer partitions than there are cores.

    A table stored as a few large Parquet row groups would otherwise run every
    narrow step (projection, partial aggregation) on a few cores. On a cluster
    reading many files the scan already has enough partitions and this does
    nothing. Rows are spread round-robin, not by key, so a user holding a large
    share of the rows is not gathered into one task.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the library expects (tests, small runs)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("ledgerspark")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
