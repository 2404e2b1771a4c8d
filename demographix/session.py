"""Session construction and the shared working folder."""

from __future__ import annotations

import tempfile
import threading

from pyspark.sql import SparkSession

# Settings every job of the library relies on: adaptive execution for runtime
# re-planning (partition coalescing, skew splitting, join strategy changes),
# a fixed session time zone so DATE values never shift, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # GBK and other legacy Java charsets are only accepted with this flag.
    "spark.sql.legacy.javaCharsets": "true",
}

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Working folders of local sessions started without spark.checkpoint.dir.
_LOCAL_ROOTS: dict[str, str] = {}
_LOCK = threading.Lock()


def build_session(
    master: str | None = None,
    app_name: str = "demographix",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    On a cluster leave ``master`` unset and pass ``spark.checkpoint.dir`` as a
    shared folder (HDFS, S3, ...); it holds saved tables and stream progress.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for saved tables, versions and stream checkpoints.

    It is the session's ``spark.checkpoint.dir``. A local session without one
    gets a fresh folder of its own, which is also registered as the checkpoint
    folder; any other session must name a shared folder.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach")
    with _LOCK:
        key = sc.applicationId
        if key not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="demographix-")
            if sc.getCheckpointDir() is None:
                sc.setCheckpointDir(_LOCAL_ROOTS[key] + "/rdd-checkpoints")
        return _LOCAL_ROOTS[key]
