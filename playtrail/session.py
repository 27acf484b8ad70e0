"""Session settings and the shared work folder.

Jobs pin the session time zone to UTC (event text carries no offset).  Jobs
that write intermediate tables put them under the cluster's shared
checkpoint folder, ``spark.checkpoint.dir``; a folder is created only when
the session has none set, as in local tests.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a fresh local one if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not re.match(r"local($|\[)", spark.sparkContext.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="playtrail-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def reliable_checkpoint(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of executors (unlike a local
    checkpoint or a cache); the folder is the session's own, set only when
    the session has none.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/playtrail/{name}-{uuid.uuid4().hex[:12]}"


def stored(df, name: str):
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage: later steps survive the loss of executors without
    working anything out again, and every reader sees the same rows and reads
    only the columns it needs.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_session(app: str = "playtrail", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and command-line runs."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def run_concurrently(jobs, max_workers: int = 4) -> None:
    """Run independent Spark jobs from driver threads so their stages overlap.

    Spark schedules jobs from several threads at once; small jobs then share
    the cluster instead of running one after another.  The first error is
    raised after all jobs finish.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [pool.submit(j) for j in jobs]
    for f in futures:
        f.result()
