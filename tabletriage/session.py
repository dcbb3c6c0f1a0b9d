"""Session defaults and the shared work folder.

Jobs that keep state between runs (current tables, stream checkpoints, landed
output) write under the folder the cluster names in ``spark.checkpoint.dir``,
which every executor can reach. Only a local-mode session without that setting
gets a private scratch folder, so tests and laptops work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # De-duplication state keeps every key seen; RocksDB keeps it on local disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def get_session(app_name: str = "tabletriage", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """A SparkSession with the settings the jobs assume (UTC session time, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset on a local-mode session, a private scratch folder is made
    and registered; on a cluster an unset value is an error, because a folder
    local to the driver machine is not visible to executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="tabletriage-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def work_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder for one job's state under the shared checkpoint folder.

    ``fresh`` adds a unique suffix so that two runs never share state by accident.
    """
    root = checkpoint_root(spark)
    suffix = f"-{uuid.uuid4().hex[:12]}" if fresh else ""
    return f"{root}/tabletriage/{name}{suffix}"
