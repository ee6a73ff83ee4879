"""Where a run keeps its stage outputs.

Stages hand data to each other through Parquet written in a shared folder,
which both cuts lineage and lets a stopped job resume. The folder comes from
the session's ``spark.checkpoint.dir``: on a cluster that is shared storage
that every executor and a restarted driver can read.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from strata.sources.tables import hadoop_path, path_exists, write_report, write_stage


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; fails when the session names none."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        got = spark.sparkContext.getCheckpointDir()
        d = got if got else None
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by the cluster"
        )
    return d.rstrip("/")


def fingerprint(*parts: object) -> str:
    """Short stable digest of the inputs and parameters a stored result depends on."""
    text = "|".join(str(p) for p in parts)
    return hashlib.sha1(text.encode()).hexdigest()[:16]


class StageStore:
    """Named stage outputs under one root folder, every run's in a folder of its own.

    Nothing is overwritten: a new version counts from the moment its marker is
    written, after all of its data, and results that read an earlier version go
    on reading it. A run that stops half-way leaves the version before in force.
    Old versions stay until the site clears them.
    """

    MARKER = "_COMPLETE"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self, name: str) -> list[str]:
        folder = f"{self.root}/{name}"
        fs, path = hadoop_path(self.spark, folder)
        if not fs.exists(path):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory())

    def _latest(self, name: str) -> str | None:
        for version in reversed(self._versions(name)):
            if path_exists(self.spark, f"{self.root}/{name}/{version}/{self.MARKER}"):
                return f"{self.root}/{name}/{version}"
        return None

    def has(self, name: str) -> bool:
        """Whether an earlier run stored ``name`` completely."""
        return self._latest(name) is not None

    def path(self, name: str) -> str:
        """The folder of the latest complete version of ``name``."""
        latest = self._latest(name)
        if latest is None:
            raise FileNotFoundError(f"no stored {name!r} in {self.root}")
        return latest

    @contextmanager
    def new(self, name: str) -> Iterator[str]:
        """A folder for a new version of ``name``, in force once the block ends without an error."""
        number = max((int(v.partition("-")[0]) for v in self._versions(name)), default=0) + 1
        folder = f"{self.root}/{name}/{number:08d}-{uuid.uuid4().hex[:12]}"
        yield folder
        fs, marker = hadoop_path(self.spark, f"{folder}/{self.MARKER}")
        fs.create(marker, False).close()

    def write(self, name: str, df: DataFrame) -> None:
        """Store a stage's output as Parquet."""
        with self.new(name) as folder:
            write_stage(df, folder)

    def report(self, name: str, df: DataFrame) -> None:
        """Store a small report table as CSV."""
        with self.new(name) as folder:
            write_report(df, folder)
