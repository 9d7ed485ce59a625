"""Session helpers: a configured SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: UTC session clock, adaptive execution for runtime
# re-planning (partition coalescing, skew join splitting, broadcast switching).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "ackrelay",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder.

    This is the folder named by ``spark.checkpoint.dir``, which on a cluster must be
    shared storage that every executor and the driver can reach. Only a local-mode
    session (a test or a single-machine run) without the setting gets a fresh folder
    of its own; a cluster session without it is refused, because checkpoints on one
    machine's disk would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or _runtime_conf(spark) or sc.getCheckpointDir()
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a shared folder for the ack jobs")
        configured = tempfile.mkdtemp(prefix="ackrelay-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured


def _runtime_conf(spark: SparkSession) -> str | None:
    try:
        return spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        return None


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one job's output."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def side_by_side(*jobs: Callable[[], object]) -> None:
    """Run independent jobs at once, so that one uses the cores that another leaves idle; fails if one of them does."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        for job in [pool.submit(job) for job in jobs]:
            job.result()


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows down in a fresh folder under the shared checkpoint folder and read them back from there.

    Later jobs read only the columns that they need. The files are compressed; a checkpoint's
    rows take several times the space.
    """
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
