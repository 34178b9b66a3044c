"""Spark session settings and the shared folder for checkpoints and written tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def build_session(app_name: str = "sightline", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Session with adaptive execution on and the web UI off.

    On a cluster, leave ``master`` and ``shuffle_partitions`` unset: the
    cluster manager supplies the master, and AQE coalesces the (large)
    default shuffle partition count down to what the data needs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if driver_memory:
        # Only effective when this call starts the JVM (local mode).
        builder = builder.config("spark.driver.memory", driver_memory)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder all executors can reach, for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint dir).
    Only a local-mode session without one gets a fresh temporary folder,
    since there every task runs on the same machine.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None)
    if path:
        return path.rstrip("/")
    if sc in _LOCAL_DIRS:
        return _LOCAL_DIRS[sc]
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="sightline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(path, "rdd"))
    _LOCAL_DIRS[sc] = path
    return path


_LOCAL_DIRS: dict = {}


def output_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """Target folder of a written table: ``out_dir/name`` or under the shared folder."""
    base = out_dir.rstrip("/") if out_dir else shared_dir(spark) + "/tables"
    return f"{base}/{name}"


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per SparkContext).

    Python steps that run in tasks (``applyInPandas``) refer to functions of
    this package by module name, so executors need the package itself. It is
    zipped into a local temporary folder; ``addPyFile`` sends the archive to
    the executors. A deployment that already ships the package (``--py-files``,
    an installed wheel) loses nothing.
    """
    import zipfile

    sc = spark.sparkContext
    if sc in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="sightline-py-"), "sightline.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(package):
            for name in names:
                if name.endswith(".py") or name.endswith(".sql"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc)
