"""Tables kept as numbered snapshots, written once per micro-batch.

Streaming jobs that replace rows (upserts, updated windows) write a complete
new snapshot per micro-batch under ``<path>/v=<batch>/a=<attempt>`` and mark
it complete with Spark's ``_SUCCESS`` file. Readers take the newest complete
snapshot. A replayed batch (after a restart) finds its snapshot already
complete and skips the write, so the table is the same as after one
uninterrupted run; a stopped write leaves an incomplete attempt that readers
ignore. Nothing is deleted.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v=(\d+)$")


class SnapshotTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _children(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory()]

    def _complete_attempt(self, version: int) -> str | None:
        base = f"{self.path}/v={version}"
        for name in sorted(self._children(base)):
            candidate = f"{base}/{name}"
            if self._fs.exists(self._Path(f"{candidate}/_SUCCESS")):
                return candidate
        return None

    def versions(self) -> list[int]:
        found = [_VERSION.match(n) for n in self._children(self.path)]
        return sorted(int(m.group(1)) for m in found if m)

    def latest(self, before: int | None = None) -> str | None:
        """Path of the newest complete snapshot (older than ``before`` if given)."""
        for version in reversed(self.versions()):
            if before is not None and version >= before:
                continue
            attempt = self._complete_attempt(version)
            if attempt:
                return attempt
        return None

    def read(self, before: int | None = None) -> DataFrame | None:
        path = self.latest(before)
        return None if path is None else self.spark.read.parquet(path)

    def write(self, df: DataFrame, version: int) -> None:
        """Write snapshot ``version`` unless a complete one exists already."""
        if self._complete_attempt(version):
            return
        df.write.parquet(f"{self.path}/v={version}/a={uuid.uuid4().hex}")
