"""Session settings shared by every job.

All time arithmetic in the library works on UTC instants, so the session time
zone is pinned to UTC.  Adaptive execution is switched on so that join
strategies, partition counts and skewed partitions are re-planned from
runtime statistics.
"""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone

from pyspark.sql import SparkSession

#: Evaluation times of this process for jobs that are given none, by session setting; see ``use_evaluation_time``.
_process_times: dict[str, str | None] = {}

#: Session settings that name the time at which jobs judge the data.
AS_OF_SETTING = "deskpulse.as_of"
WATCH_SETTING = "deskpulse.watch_at"

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "deskpulse",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(_SESSION_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings every job depends on, on an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def use_evaluation_time(as_of: str | None, setting: str = AS_OF_SETTING) -> str | None:
    """Evaluate this process's jobs at ``as_of`` where they are given no other time; None: at the current time.

    Returns the time used before.
    """
    before, _process_times[setting] = _process_times.get(setting), as_of
    return before


def evaluation_time(spark: SparkSession, as_of: str | None = None, setting: str = AS_OF_SETTING) -> str:
    """The cut-off that closes open status intervals and ends open SLA pauses.

    It is the argument, else the session's ``setting``, else the process's time
    (``use_evaluation_time``), else the current time in UTC.
    """
    now = datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    return as_of or spark.conf.get(setting, None) or _process_times.get(setting) or now


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this must already be set to shared storage.  Only in local
    mode, when nothing is configured, does the library fall back to a fresh
    folder of its own so that tests can run.
    """
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get(
        "spark.checkpoint.dir", None)
    if configured:
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="deskpulse-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def warehouse_root(spark: SparkSession) -> str:
    """Default location for tables the jobs write: a folder in the session's warehouse."""
    root = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "deskpulse")
