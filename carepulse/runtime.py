"""Where jobs keep what they write between stages: the cluster's shared checkpoint folder.

Iterative jobs cut their lineage with ``DataFrame.checkpoint()`` and streaming jobs keep their progress in
checkpoint folders. Both belong in the shared folder the cluster names in ``spark.checkpoint.dir``. A session
on one machine (a laptop or a test) that has none gets one under its warehouse folder; on a cluster a missing
setting is an error.
"""

from __future__ import annotations

import datetime
import hashlib
import os
import uuid

from pyspark.sql import SparkSession


def _configured(spark: SparkSession) -> str | None:
    for getter in (lambda: spark.conf.get("spark.checkpoint.dir", None),
                   lambda: spark.sparkContext.getConf().get("spark.checkpoint.dir", None)):
        try:
            value = getter()
        except Exception:
            value = None
        if value:
            return value
    return None


def shared_dir(spark: SparkSession) -> str:
    """The shared working folder of this session, setting the checkpoint folder only when it is unset."""
    root = _configured(spark)
    if root is not None:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_carepulse"
    spark.sparkContext.setCheckpointDir(root + "/checkpoints")
    return root


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job over one input location, so a rerun resumes or replaces its own output."""
    digest = hashlib.sha1(os.path.abspath(source).encode() if "://" not in source else source.encode())
    return f"{shared_dir(spark)}/{job}/{digest.hexdigest()[:16]}"


def _status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath) if fs.exists(hpath) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any file system the cluster can read."""
    return _status(spark, path) is not None


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path is a single file (rather than a folder of part files)."""
    status = _status(spark, path)
    return status is not None and status.isFile()


# --- append-only output folders ------------------------------------------------------------------------
#
# Jobs that rerun (ingestion) or write after every micro-batch (streams) never delete or overwrite earlier
# output: each run or batch writes a new folder and marks it complete when done, and readers take the
# latest complete folder. A run that stopped half-way leaves an unmarked folder that readers ignore, and a
# rerun supersedes earlier output without duplicating rows. Superseded folders stay until an operator
# removes them.

COMPLETE_MARKER = "_COMPLETE"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def new_output_dir(base: str, label: str) -> str:
    """A fresh, sortable folder name under ``base``: ``<label>-<UTC time>-<random>``."""
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{base.rstrip('/')}/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def mark_complete(spark: SparkSession, folder: str) -> None:
    fs, hpath = _fs(spark, f"{folder}/{COMPLETE_MARKER}")
    fs.create(hpath, False).close()


def latest_complete(spark: SparkSession, base: str, label: str) -> str | None:
    """The newest folder ``base/<label>-...`` that carries the completion marker, or None."""
    fs, hpath = _fs(spark, base)
    if not fs.exists(hpath):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()), reverse=True)
    for name in names:
        if name.startswith(f"{label}-") and fs.exists(_fs(spark, f"{base.rstrip('/')}/{name}/{COMPLETE_MARKER}")[1]):
            return f"{base.rstrip('/')}/{name}"
    return None


def complete_folders(spark: SparkSession, base: str, label: str) -> dict[int, str]:
    """The newest complete folder for each number n of ``base/<label>-<n>-...``, in order of n."""
    fs, hpath = _fs(spark, base)
    names = sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()) if fs.exists(hpath) else []
    return {int(name.split("-")[1]): f"{base.rstrip('/')}/{name}" for name in names
            if name.startswith(f"{label}-") and path_exists(spark, f"{base.rstrip('/')}/{name}/{COMPLETE_MARKER}")}
