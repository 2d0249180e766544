"""Session settings the operators rely on, and the shared work folder.

Every operator works on whatever session it is given; ``ensure_settings`` only
sets the few SQL options whose defaults would change results:

* the session time zone is UTC, because every stored time is UTC;
* duplicate keys in a parsed JSON map keep the last value, as a JSON object
  read into a dictionary does (the default policy raises an error).

``work_dir`` returns the shared folder named by ``spark.checkpoint.dir``, where
jobs keep stream checkpoints, quarantined rows and lineage-cutting tables.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}


def ensure_settings(spark: SparkSession) -> None:
    """Apply the result-affecting SQL settings to ``spark`` and make the package importable by its workers."""
    for key, value in REQUIRED_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    ship_package(spark)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to a local session's Python workers once per context.

    Pandas UDFs and grouped maps refer to functions in this package, which the
    worker processes must import. Cluster deployments install the package on
    the executors (or pass it with ``--py-files``); a local session started
    from any folder gets a zip of the package through ``addPyFile``.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # a remote (Spark Connect) session has no local context to ship through
        return
    if not sc.master.startswith("local") or sc.applicationId in _SHIPPED:
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="tidepool-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "tidepool"), "zip", os.path.dirname(package_dir),
                                  os.path.basename(package_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def build_session(master: str = "local[*]", app_name: str = "tidepool", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off; for local runs and tests."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in REQUIRED_SETTINGS.items():
        builder = builder.config(key, value)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_settings(spark)
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder). On a
    cluster it must be set to shared storage. Only a local-mode session without
    one gets a fresh folder of its own, which is then registered as the
    checkpoint folder so later calls reuse it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tidepool jobs on a cluster")
    folder = tempfile.mkdtemp(prefix="tidepool-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused sub-folder of the work folder for one run of one job."""
    return os.path.join(work_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """A ``fresh_folder`` for one job's intermediate tables, deleted when the job ends."""
    folder = fresh_folder(spark, purpose)
    try:
        yield folder
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
