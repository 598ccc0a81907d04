"""Versioned Parquet tables with atomic replacement.

A table location holds one folder per committed version::

    <location>/v000000003-<attempt>/part-*.parquet, _SUCCESS

A write goes to a fresh attempt folder, and Spark's file committer writes
``_SUCCESS`` only after every part file is in place. Readers take the highest
version that has ``_SUCCESS``, so a write that fails or is stopped halfway is
never visible and the previous version stays readable. Two committed attempts
of the same version hold the same rows (writers are deterministic), so a
reader takes the first by name. Old versions are kept; removing them is left
to the table's owner.

Listing goes through Hadoop's FileSystem API, so the same code works on local
disks, HDFS and object stores.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_VERSION_DIR = re.compile(r"^v(\d{9})-([0-9a-zA-Z]+)$")
SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class Snapshot:
    version: int
    path: str


class SnapshotTable:
    """A Parquet table at ``location`` that is replaced one whole version at a time."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.location)
        return root, root.getFileSystem(conf), jvm

    def _version_dirs(self):
        root, fs, jvm = self._fs()
        if not fs.exists(root):
            return []
        return [(s, _VERSION_DIR.match(s.getPath().getName())) for s in fs.listStatus(root) if s.isDirectory()]

    def highest_attempted(self) -> int:
        """Highest version number of any folder, committed or not (0 when none)."""
        return max((int(m.group(1)) for _, m in self._version_dirs() if m), default=0)

    def committed(self, after: int = 0) -> list[Snapshot]:
        """Committed versions above ``after``, oldest first."""
        root, fs, jvm = self._fs()
        if not fs.exists(root):
            return []
        found: dict[int, str] = {}
        for status in fs.listStatus(root):
            if not status.isDirectory():
                continue
            name = status.getPath().getName()
            m = _VERSION_DIR.match(name)
            if not m or int(m.group(1)) <= after:
                continue
            if not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS_MARKER)):
                continue
            version = int(m.group(1))
            path = f"{self.location}/{name}"
            if version not in found or path < found[version]:
                found[version] = path
        return [Snapshot(v, found[v]) for v in sorted(found)]

    def latest(self) -> Snapshot | None:
        snaps = self.committed()
        return snaps[-1] if snaps else None

    def exists(self) -> bool:
        return self.latest() is not None

    def read(self) -> DataFrame:
        """Rows of the latest committed version."""
        snap = self.latest()
        if snap is None:
            raise FileNotFoundError(f"no committed version under {self.location}")
        return self.spark.read.parquet(snap.path)

    def write(self, df: DataFrame, version: int | None = None) -> Snapshot:
        """Writes ``df`` as a new version and returns it once committed.

        By default the version number is one more than any folder present,
        committed or abandoned, so a new write never shares a number with a
        failed one. An explicit ``version`` is for writers that are
        deterministic per version (a rerun writes the same rows).
        """
        if version is None:
            version = self.highest_attempted() + 1
        path = f"{self.location}/v{version:09d}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return Snapshot(version, path)
