"""Session helpers: the shared work folder and a session builder for command-line runs.

Jobs that cut lineage or stage tables write under the folder the cluster names in
``spark.checkpoint.dir``. On a cluster that folder must be shared storage; only a local-mode
session without that setting gets a private temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Uses the session's checkpoint folder. A local-mode session without one gets a fresh
    temporary folder; any other session without one is an error, because a machine-local
    folder is not visible to the executors of a cluster.
    """
    sc = spark.sparkContext
    root = _configured_checkpoint_dir(spark)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="ticksnap-")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under :func:`work_root` for the tables of one job run."""
    root = work_root(spark).rstrip("/")
    return f"{root}/ticksnap-runs/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Run a block under one SQL setting and put the caller's own back afterwards."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def build_session(app_name: str = "ticksnap", master: str | None = None) -> SparkSession:
    """A session for command-line runs; cluster settings come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", os.environ.get("TICKSNAP_TZ", "UTC"))
        .config("spark.ui.enabled", "false")
    )
    return builder.getOrCreate()


_SHIPPED: set[int] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per SparkContext).

    Jobs that run Python on executors (pandas functions over groups, the REST fetcher) need the
    package there. The package is zipped on the driver and added with ``addPyFile``, which
    distributes it to every executor, like ``spark-submit --py-files``.
    """
    import zipfile

    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="ticksnap-pyfiles-"), "ticksnap.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
