"""Session settings and the shared working folder.

Jobs that write tables or keep streaming state put them under the folder the
cluster names in ``spark.checkpoint.dir``.  That folder is read from the
session; a private temporary folder is only created for local sessions where
the setting is missing (tests, notebooks).
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution (runtime
# partition coalescing, skew-join splitting, broadcast conversion by measured
# size) and Arrow for the grouped-map steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "lodgewise",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ensure_work_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_work_dir(spark: SparkSession) -> str:
    """Return the shared folder for written tables and streaming state.

    Uses ``spark.checkpoint.dir``.  Only a local session without that setting
    gets a fresh private folder; a cluster session without it is an error,
    because a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        path = tempfile.mkdtemp(prefix="lodgewise-")
        spark.conf.set("spark.checkpoint.dir", path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def _tag(path: str) -> str:
    """Short name of a source path; different paths get different names."""
    return hashlib.sha256(path.rstrip("/").encode()).hexdigest()[:20]


def table_path(spark: SparkSession, name: str, root: str) -> str:
    """Folder of the versions of table ``name`` built from the input folder ``root``."""
    return f"{ensure_work_dir(spark)}/lodgewise/tables/{_tag(root)}/{name}"


def stream_dir(spark: SparkSession, name: str, source: str) -> str:
    """Stable folder for a streaming job's checkpoint and stored loads.

    The folder depends on the job name and its source path only, so a job that
    is started again over the same source resumes from its last committed batch.
    """
    return f"{ensure_work_dir(spark)}/lodgewise/streams/{name}/{_tag(source)}"
