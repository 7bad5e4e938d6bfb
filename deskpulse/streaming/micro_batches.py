"""Exactly-once bookkeeping for ``foreachBatch`` streaming jobs.

Structured Streaming replays a micro-batch with the same id after a failure.
The jobs here make every batch's effect idempotent:

* ``BatchLog`` keeps the raw rows each batch delivered, one folder per batch
  id (complete when Spark's ``_SUCCESS`` marker is present).  A replayed batch
  whose folder is already complete is not written again, so the log holds
  every delivered row exactly once.
* Result tables are ``TableStore`` versions that record the stream and the batch
  id that produced them; a batch id at or below the stored one is skipped.
  Batch ids of different streams don't compare, so a stream fails on the
  results or logs of another one instead of skipping rows.

Readers of the log only see complete folders, and the streaming checkpoint
(``checkpointLocation``) records which source files were consumed, so a
restart after a stop resumes without loss or double counting.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from deskpulse.sources.store import TableStore

_BATCH = re.compile(r"^b(\d+)_([0-9a-f-]+)_[0-9a-f]+$")


class OtherStreamError(ValueError):
    """A stored table belongs to a stream with another checkpoint."""

    def __init__(self, name: str, owner: str | None, stream: str):
        super().__init__(f"{name} was written by {f'stream {owner}' if owner else 'a batch job'}, not by stream {stream}: "
                         "continue from that stream's checkpoint or choose another table name")


class BatchLog:
    """Raw rows per micro-batch of one stream, stored once per batch id."""

    def __init__(self, store: TableStore, name: str, schema: T.StructType):
        self.store = store
        self.name = name
        self.schema = schema

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    def _complete(self, stream: str | None = None) -> dict[int, str]:
        """Folder of each finished batch; fails where ``stream`` is given and another one wrote the log."""
        fs, root = self.store._fs_path(f"{self.store.root}/{self.name}")
        if not fs.exists(root):
            return {}
        done: dict[int, str] = {}
        jvm = self.spark.sparkContext._jvm
        for status in fs.listStatus(root):
            m = _BATCH.match(status.getPath().getName())
            if m and status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                if stream not in (None, m.group(2)):
                    raise OtherStreamError(self.name, m.group(2), stream)
                done.setdefault(int(m.group(1)), status.getPath().toString())
        return done

    def append(self, rows: DataFrame, batch_id: int, stream: str) -> None:
        """Store the rows of ``batch_id`` unless a complete copy is already stored."""
        if batch_id in self._complete(stream):
            return
        path = f"{self.store.root}/{self.name}/b{batch_id:012d}_{stream}_{uuid.uuid4().hex[:12]}"
        rows.select(*[f.name for f in self.schema.fields]).write.mode("errorifexists").parquet(path)

    def read(self) -> DataFrame:
        """Every row delivered so far, one copy per batch."""
        paths = list(self._complete().values())
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


def already_applied(store: TableStore, name: str, batch_id: int, stream: str) -> bool:
    """Whether the newest version of a stream's result table already holds this batch."""
    found = store.latest(name)
    if found is None:
        return False
    if store.writer(name) != stream:
        raise OtherStreamError(name, store.writer(name), stream)
    return found[1] >= batch_id


def upsert_by_key(current: DataFrame | None, updates: DataFrame, touched: DataFrame,
                  keys: list[str]) -> DataFrame:
    """Replace every row of ``current`` whose key is in ``touched`` by the rows of ``updates``."""
    if current is None:
        return updates
    kept = current.join(touched.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(updates.select(*current.columns))
