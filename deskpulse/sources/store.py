"""Writing result tables as versioned Parquet folders.

Each write of table ``name`` goes to a new folder
``<root>/<name>/v<utc time>_<run id>[_wm<watermark>][_by<writer>]``.  Spark marks a folder
complete with ``_SUCCESS`` when the write commits, so a run stopped midway
leaves an incomplete folder that readers ignore, and a rerun simply writes a
new one.  Readers take the newest complete version: writing "replaces" a
table without ever deleting a folder, and a watermark and writer kept in the folder
name are committed atomically with the data they describe.

The root defaults to a folder in the session's warehouse
(``spark.sql.warehouse.dir``), which on a cluster is shared storage.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from deskpulse.session import warehouse_root

_VERSION = re.compile(r"^v(\d{8}T\d{12})_([0-9a-f]+)(?:_wm(-?\d+))?(?:_by([0-9a-z.-]+))?$")


def source_tag(location: str) -> str:
    """A short stable tag for a source location, to keep stores of different sources apart."""
    return hashlib.sha1(location.encode("utf-8")).hexdigest()[:10]


class TableStore:
    """Versioned result tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")

    # Filesystem access through Hadoop, so any storage Spark can write works.
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _complete_versions(self, name: str) -> list[tuple[str, str, int | None]]:
        fs, p = self._fs_path(f"{self.root}/{name}")
        if not fs.exists(p):
            return []
        found = []
        for status in fs.listStatus(p):
            if not status.isDirectory():
                continue
            folder = status.getPath().getName()
            m = _VERSION.match(folder)
            if not m:
                continue
            success = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(success):
                found.append((folder, m.group(1), int(m.group(3)) if m.group(3) is not None else None))
        return sorted(found, key=lambda v: (v[1], v[0]))

    def latest(self, name: str) -> tuple[str, int | None] | None:
        """(path, watermark) of the newest complete version, or None."""
        versions = self._complete_versions(name)
        if not versions:
            return None
        folder, _, watermark = versions[-1]
        return f"{self.root}/{name}/{folder}", watermark

    def exists(self, name: str) -> bool:
        return self.latest(name) is not None

    def read(self, name: str) -> DataFrame:
        found = self.latest(name)
        if found is None:
            raise FileNotFoundError(f"no complete version of table {name} under {self.root}")
        return self.spark.read.parquet(found[0])

    def watermark(self, name: str) -> int | None:
        found = self.latest(name)
        return None if found is None else found[1]

    def writer(self, name: str) -> str | None:
        """What the writer of the newest complete version noted about itself."""
        found = self.latest(name)
        return None if found is None else _VERSION.match(found[0].rsplit("/", 1)[1]).group(4)

    def write(self, df: DataFrame, name: str, watermark: int | None = None, writer: str | None = None) -> DataFrame:
        """Write a new version of ``name`` and return a DataFrame reading it back.

        ``writer`` may hold digits, lower-case letters, dots and hyphens.
        """
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        folder = f"v{stamp}_{uuid.uuid4().hex[:12]}"
        if watermark is not None:
            folder += f"_wm{int(watermark)}"
        if writer is not None:
            folder += f"_by{writer}"
        path = f"{self.root}/{name}/{folder}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def publish(self, df: DataFrame, name: str, view: str | None = None) -> DataFrame:
        """Write a new version and register a temporary view over it (default: the table name)."""
        stored = self.write(df, name)
        stored.createOrReplaceTempView(view or name)
        return stored
