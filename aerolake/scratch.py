"""Scratch storage for intermediate results that survive executor loss.

Data is written to a per-process subfolder of the shared folder configured in
``spark.checkpoint.dir``. The subfolder is deleted when the application exits.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from aerolake.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()
_app_folders: dict[str, str] = {}


@cache
def _get_process_temp_folder() -> tempfile.TemporaryDirectory:
    """Return this process's temporary folder, which is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="aerolake-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, using it for checkpoints if none is set.

    The folder must be configured except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
        if not folder:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {SHARED_FOLDER_SETTING} to a folder that executors share"
                )
            folder = _get_process_temp_folder().name
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder that is cleaned up on application exit."""
    return f"{_get_app_folder(spark, get_shared_folder(spark))}/{prefix}-{uuid.uuid4().hex}"


def _get_app_folder(spark: SparkSession, shared_folder: str) -> str:
    with _setup_lock:
        if shared_folder not in _app_folders:
            _app_folders[shared_folder] = files.make_temporary_folder(
                spark, f"{shared_folder}/aerolake"
            )
        return _app_folders[shared_folder]


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, truncating lineage to avoid recomputation on reuse."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    Slightly more expensive than :func:`checkpoint`, but later reads can prune columns, and the
    planner sees the actual size instead of an estimate that is multiplied by every join.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
