"""Session and workspace helpers.

Jobs that must cut lineage or stage intermediate tables write them under the
checkpoint folder the cluster names in ``spark.checkpoint.dir`` (a shared
file system on a cluster). Each job takes a fresh sub-folder so reruns never
collide and nothing a caller passed in is ever removed.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app: str = "adwright", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Session with the settings the jobs assume: UTC, AQE, UI off."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf or {})
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the running context first, then from ``spark.checkpoint.dir``.
    When neither is set, a session that runs in one process gets a temporary
    folder; a cluster, where such a folder would be lost with its executor,
    gets an error.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root and re.match(r"local(\[|$)", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="adwright-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def workspace(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/adwright-{name}-{uuid.uuid4().hex[:16]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its (possibly remote) file system."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (staging output)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per context.

    Steps that run Python on executors (pandas UDFs, grouped maps) pickle
    their functions by reference. When the package is not installed on
    the executors, a zip of it is added with ``addPyFile`` so each worker
    puts it on its path.
    """
    import os
    import zipfile

    context = spark.sparkContext
    if id(context) in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="adwright-pyfiles-"), "adwright.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    context.addPyFile(archive)
    _SHIPPED.add(id(context))
