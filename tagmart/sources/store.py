"""Stored tables kept as numbered Parquet snapshots under one folder.

A table cannot be overwritten while a plan is still reading it, and Parquet
has no merge, so a refreshed table is written as a new snapshot next to the
old one. Every write attempt goes to a folder of its own
(``snapshot-<number>-<attempt>``), which counts once Spark's job commit has
written its ``_SUCCESS`` marker; readers take the newest committed snapshot.
An interrupted write leaves an uncommitted folder that is never read, and no
write replaces or removes anything already stored.

Writing a number that is already committed does nothing, which makes replays
idempotent: a streaming micro-batch writes the snapshot numbered by its batch
id, so a batch that is run again after a restart is not applied twice.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_SNAPSHOT = re.compile(r"^snapshot-(\d{12})-([0-9a-f]{32})$")


class SnapshotTable:
    """A table at ``path`` stored as numbered snapshot folders."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        return jvm, root.getFileSystem(conf), root

    def _folders(self) -> list[tuple[int, str, bool]]:
        """(number, folder name, committed) of every snapshot folder."""
        jvm, fs, root = self._fs()
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            m = _SNAPSHOT.match(name)
            if m and status.isDirectory():
                done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
                out.append((int(m.group(1)), name, bool(done)))
        return sorted(out)

    def _committed(self) -> dict[int, str]:
        out: dict[int, str] = {}
        for number, name, done in self._folders():
            if done and number not in out:
                out[number] = name
        return out

    def numbers(self) -> list[int]:
        """Numbers of all committed snapshots, ascending."""
        return sorted(self._committed())

    def latest(self, below: int | None = None) -> int | None:
        """Newest committed snapshot number (optionally below a number)."""
        nums = [n for n in self.numbers() if below is None or n < below]
        return nums[-1] if nums else None

    def exists(self) -> bool:
        return self.latest() is not None

    def read(self, number: int | None = None) -> DataFrame:
        """The newest (or the given) committed snapshot."""
        committed = self._committed()
        number = max(committed) if number is None and committed else number
        if number is None or number not in committed:
            raise FileNotFoundError(f"no committed snapshot {number} under {self.path}")
        return self.spark.read.parquet(f"{self.path}/{committed[number]}")

    def read_all(self) -> DataFrame:
        """All committed snapshots as one table (one scan over their
        folders), for append-only logs."""
        committed = self._committed()
        if not committed:
            raise FileNotFoundError(f"no committed snapshot under {self.path}")
        return self.spark.read.parquet(*[f"{self.path}/{committed[n]}" for n in sorted(committed)])

    def new_snapshot_path(self) -> str:
        """A fresh folder for the next snapshot, for writers other than
        :meth:`write` (a table registered in the catalog, for instance)."""
        folders = self._folders()
        number = (folders[-1][0] + 1) if folders else 1
        return f"{self.path}/snapshot-{number:012d}-{uuid.uuid4().hex}"

    def write(self, df: DataFrame, number: int | None = None) -> int:
        """Store ``df`` as snapshot ``number`` (default: the next one) and
        return the number; an already committed number is left as it is."""
        if number is None:
            folders = self._folders()
            number = (folders[-1][0] + 1) if folders else 1
        elif number in self._committed():
            return number
        name = f"snapshot-{number:012d}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(f"{self.path}/{name}")
        return number

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` in place of the current contents and return the stored
        rows (read back, so later plans start from the written files)."""
        return self.read(self.write(df))
