"""File and folder operations using the Hadoop FileSystem that Spark resolves for a path."""

from __future__ import annotations

import re
import uuid
from contextlib import closing
from functools import lru_cache
from typing import Any

from pyspark.sql import SparkSession

_SCHEME_AND_AUTHORITY = re.compile(r"(?:[^/:]+:)?(?://[^/]*)?")


def require_paths(**paths: str | None) -> None:
    """Raise ``ValueError`` if any of the named paths is ``None`` or blank."""
    missing = [name for name, path in paths.items() if not (path and path.strip())]
    if missing:
        raise ValueError(f"no path given for: {', '.join(missing)}")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    fs, path_class = _get_file_system(spark, _SCHEME_AND_AUTHORITY.match(path)[0])
    return fs, path_class(path)


@lru_cache(maxsize=16)
def _get_file_system(spark: SparkSession, root: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem for ``root`` and the Path class.

    Cached because each lookup copies the entire session configuration.
    """
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return path_class(f"{root}/").getFileSystem(hadoop_conf), path_class


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Check whether ``path`` is a regular file."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not (fs.exists(hadoop_path) or fs.mkdirs(hadoop_path)):
        raise OSError(f"cannot create the folder {path}")


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a randomly named folder that is deleted when the Spark JVM exits."""
    path = f"{parent}/{uuid.uuid4().hex}"
    make_folder(spark, path)
    fs, hadoop_path = _resolve_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    _, temp_path = _resolve_path(
        spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    )
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match the glob ``pattern``."""
    fs, hadoop_path = _resolve_path(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )
