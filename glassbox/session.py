"""Session and scratch-space helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "glassbox",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the settings the operators expect.

    Timestamps are compared in UTC, adaptive execution re-plans joins and
    splits skewed partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables and job outputs.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without
    that setting gets a fresh folder of its own; a cluster session must name
    a shared folder, since executors cannot see a machine-local one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="glassbox-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique path under the checkpoint root for one run's output.

    The folder itself is not created: writers create it, and since writers
    refuse to replace an existing path, nothing is ever written over.
    """
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/glassbox/{purpose}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``glassbox`` importable by Python workers of this session.

    Operators that run Python on executors (pandas UDFs, grouped maps) call
    this once per session. Installed packages need nothing; otherwise the
    package is zipped and added with ``addPyFile``, which Spark distributes
    to every executor.
    """
    import importlib.util
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    site = importlib.util.find_spec("glassbox")
    if site is not None and "site-packages" in (site.origin or ""):
        _SHIPPED.add(key)
        return
    out_dir = tempfile.mkdtemp(prefix="glassbox-pkg-")
    archive = os.path.join(out_dir, "glassbox.zip")
    root = os.path.dirname(pkg_dir)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, dirs, files in os.walk(pkg_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
