"""Session-level helpers: where jobs may write, and how tables are loaded.

Jobs that write files (exports, round trips, streaming state, checkpoints)
write below the folder the session names in ``spark.checkpoint.dir``: on a
cluster that is the shared folder every executor can reach.  Only a local
session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for this application's files.

    Uses the checkpoint folder of the running context, then the
    ``spark.checkpoint.dir`` setting.  Only a local-mode session with neither
    gets a new temporary folder, which also becomes its checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-"))
    return sc.getCheckpointDir().rstrip("/")


_MADE: set = set()


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder below :func:`work_root`.  It is
    remembered as made by this run, so writers may replace its contents."""
    path = f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    _MADE.add(path)
    return path


def made_this_run(path: str) -> bool:
    """True when ``path`` is, or lies below, a folder :func:`fresh_dir`
    handed out in this process."""
    clean = path.rstrip("/")
    return any(clean == m or clean.startswith(m + "/") for m in _MADE)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the Parquet table ``name`` from a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def filesystem(uri: str):
    """``(pyarrow filesystem, path)`` for a local path or a URI such as
    ``file:/...``, ``hdfs://...`` or ``s3://...``."""
    from pyarrow import fs as pafs
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri
    return pafs.FileSystem.from_uri(uri)


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (pandas functions and
    the binary-record data source run there).  Zips the package once per
    application and adds it with ``addPyFile``."""
    import os
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(pkg_dir)
    target = os.path.join(tempfile.mkdtemp(prefix="tessera-pkg-"), "tessera.zip")
    with zipfile.ZipFile(target, "w") as z:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    z.write(full, os.path.relpath(full, base))
    sc.addPyFile(target)
    _SHIPPED.add(key)
