"""Shared folders and files that executors and the driver can all reach."""

from __future__ import annotations

import re
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyarrow import fs
from pyspark.sql import SparkSession


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new folder below the session's ``spark.checkpoint.dir``.

    In a local session without that setting a new temporary folder stands in for
    it. On a cluster the other machines could not read that, so there it fails.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and not re.fullmatch(r"local(\[[^]]*\])?", spark.sparkContext.master):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at storage shared by the cluster")
    if not root:
        root = tempfile.mkdtemp(prefix="strata-")
        spark.conf.set("spark.checkpoint.dir", root)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return fs.FileSystem.from_uri(path)


def create_file(folder: str, stem: str, suffix: str):
    """Open a new file for writing; returns its path and the stream.

    The name is unique to this attempt, so that a task which is run again or
    twice never writes into another attempt's file. Only the files named by
    the rows of successful tasks count.
    """
    path = f"{folder}/{stem}-{uuid.uuid4().hex[:12]}{suffix}"
    files, inner = file_system(path)
    files.create_dir(inner.rpartition("/")[0], recursive=True)
    return path, files.open_output_stream(inner)


_SHIPPED: set[str] = set()
#: Bytes of rows that a task hands to Python at a time; what is made of them takes many times as much.
ARROW_BYTES = 8 << 20


def ship_package(spark: SparkSession) -> None:
    """Give the executors this package, once per application, so that it need not be installed there.

    The session then also passes rows to Python in batches of ``ARROW_BYTES``.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BYTES)
    context = spark.sparkContext
    if context.applicationId not in _SHIPPED:
        package = Path(__file__).resolve().parents[1]
        path = f"{tempfile.mkdtemp(prefix='strata-')}/{package.name}-package.zip"
        with zipfile.ZipFile(path, "w") as packed:
            for file in sorted(package.rglob("*.py")):
                packed.write(file, file.relative_to(package.parent))
        context.addPyFile(path)
        _SHIPPED.add(context.applicationId)
