"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session zone (bar times are zone-less but
# broker times are instants), map building that keeps the last of repeated keys
# instead of failing, and adaptive execution so partition counts and skewed
# joins are re-planned from measured sizes.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


# Jobs run headless; ``build_session(**{"spark.ui.enabled": "true"})`` serves the web UI.
HEADLESS_CONF = {"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"}


def build_session(master: str | None = None, app_name: str = "barsmith", **conf: str) -> SparkSession:
    """Create or get a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**HEADLESS_CONF, **RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Apply the settings the jobs need on an existing session."""
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")


def shared_work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    Jobs that write intermediate tables, stream checkpoints or stores put them
    below this folder, which on a cluster must be visible to every executor. A local
    session that names none gets a temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master:
        # Driver and executors are one process here, so a folder of this machine is shared by all.
        root = f"file://{tempfile.mkdtemp(prefix='barsmith-')}"
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder (for example on "
            "the cluster file system) before running jobs that write state"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared work root."""
    return f"{shared_work_root(spark)}/barsmith/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in any storage that Spark reaches."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
