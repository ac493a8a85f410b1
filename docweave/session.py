"""Spark session settings the jobs are written for, and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins and splits skewed partitions at run time; the
# broadcast threshold is Catalyst's own size check before it broadcasts a join side.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Small inputs still get several tasks after a shuffle, for CPU-heavy stages.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "docweave",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings above, plus any overrides in ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_LOCAL_WORK: dict[str, str] = {}


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    A cluster names it in ``spark.checkpoint.dir``; it is read from the session and is
    also where ``DataFrame.checkpoint()`` writes. Only when neither that setting nor a
    checkpoint folder is set (a local run) is a temporary folder made, once per
    application, and registered as the checkpoint folder; on a cluster its executors
    could not share one, so there an error is raised.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        # A Spark Connect session: its server may be another machine.
        if not folder:
            raise RuntimeError("set spark.checkpoint.dir to a folder that the server's executors share") from None
        return folder.rstrip("/")
    if not folder:
        folder = sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        folder = _LOCAL_WORK.setdefault(sc.applicationId, tempfile.mkdtemp(prefix="docweave-"))
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


_SHIPPED: set[str] = set()


def _package_zip() -> bytes:
    """This package's modules and SQL files as a zip archive, built in memory."""
    import io
    import os
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _, files in os.walk(pkg_dir):
            for name in sorted(files):
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    return buf.getvalue()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per Spark application.

    Equivalent to ``--py-files``: the package is zipped into the shared work folder
    (through Hadoop's file system, so any cluster store works) and added with
    ``addPyFile``. Needed only by steps that run Python on executors (pandas UDFs
    and ``mapInPandas``).
    """
    try:
        sc = spark.sparkContext
    except Exception:
        _ship_to_connect(spark)
        return
    app = sc.applicationId
    if app in _SHIPPED:
        return
    archive = f"{work_dir(spark)}/docweave-{app}.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(archive)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(path):
        out = fs.create(path, False)
        try:
            out.write(bytearray(_package_zip()))
        finally:
            out.close()
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def _ship_to_connect(spark: SparkSession) -> None:
    """Upload the package as a Python artifact of a Spark Connect session."""
    import os

    if "connect" in _SHIPPED:
        return
    folder = tempfile.mkdtemp(prefix="docweave-lib-")
    archive = os.path.join(folder, "docweave.zip")
    with open(archive, "wb") as f:
        f.write(_package_zip())
    spark.addArtifacts(archive, pyfile=True)
    _SHIPPED.add("connect")
