"""Session helpers: a configured SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import SparkSession


def get_spark(master: str | None = None, app_name: str = "lifetable", partitions: int | None = None) -> SparkSession:
    """Return the active session, or build one with settings that suit the library.

    AQE stays on so shuffle partition counts and skewed joins are re-planned at run time.
    Python call-site capture for DataFrame error messages is off: it costs several gateway round
    trips per column function, and the analyses here build plans of thousands of expressions.
    """
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    if partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Read from ``spark.checkpoint.dir``. Where it is unset, a local session gets a fresh private folder;
    on a cluster that is an error, as executors would write to disks of their own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="lifetable-ckpt-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared checkpoint folder for a written intermediate table."""
    base = checkpoint_dir(spark)
    unique = f"{name}-{os.getpid()}-{next(_counter)}-{os.urandom(4).hex()}"
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "lifetable", unique)


def _count():
    i = 0
    while True:
        i += 1
        yield i


_counter = _count()


_shipped: set[int] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per SparkContext).

    Operators that run Python on executors call this. It zips the package into a new private
    temporary folder and adds it with ``addPyFile``, as ``--py-files`` would on submission.
    """
    sc = spark.sparkContext
    ident = id(sc._jsc)
    if ident in _shipped:
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    folder = tempfile.mkdtemp(prefix="lifetable-pyfiles-")
    archive = os.path.join(folder, "lifetable.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _shipped.add(ident)
