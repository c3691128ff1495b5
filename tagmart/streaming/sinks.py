"""Exactly-once micro-batch sinks built on snapshot tables.

The batch is persisted while a sink reads it, so a stateful plan feeding it
runs once per batch. Spark may run a micro-batch again after a restart (same
id, same rows). Each sink stores one snapshot per batch id, and a batch whose
snapshot is already committed is skipped, so nothing is lost or applied
twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmart.sources.store import SnapshotTable

DEFAULT_COMPACT_EVERY = 10


class KeyedChangelog:
    """A keyed table kept as a compacted base plus per-batch changes.

    A batch writes only its changed rows (one row per key), as the change
    snapshot numbered by its batch; writing costs the batch, not the table.
    Readers take, per key, the row of the newest batch among the base and the
    later changes. Every ``compact_every`` batches the current rows are
    written as a new base covering that batch, which bounds how many changes
    a reader merges.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str],
                 compact_every: int = DEFAULT_COMPACT_EVERY):
        self.spark = spark
        self.keys = list(keys)
        self.compact_every = max(1, compact_every)
        self.base = SnapshotTable(spark, f"{path.rstrip('/')}/base")
        self.changes = SnapshotTable(spark, f"{path.rstrip('/')}/changes")

    def batches(self) -> list[int]:
        """Numbers of the committed change snapshots."""
        return self.changes.numbers()

    def read(self, upto: int | None = None) -> DataFrame:
        """Current rows, optionally as of change number ``upto``."""
        base_no = self.base.latest(below=None if upto is None else upto + 1)
        numbers = [n for n in self.changes.numbers()
                   if (base_no is None or n > base_no) and (upto is None or n <= upto)]
        parts = []
        if base_no is not None:
            parts.append(self.base.read(base_no).withColumn("__batch", F.lit(base_no)))
        for n in numbers:
            parts.append(self.changes.read(n).withColumn("__batch", F.lit(n)))
        if not parts:
            raise FileNotFoundError(f"no rows stored under {self.changes.path}")
        if len(parts) == 1:
            return parts[0].drop("__batch")
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        cols = [c for c in rows.columns if c not in self.keys and c != "__batch"]
        latest = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*cols), F.col("__batch")).alias("__row"))
        return latest.select(*self.keys, *[F.col(f"__row.{c}").alias(c) for c in cols]) \
            .select(*[c for c in parts[0].columns if c != "__batch"])

    def apply(self, rows: DataFrame, number: int) -> None:
        """Store one batch's changed rows as change ``number``, then compact
        when the number is a multiple of ``compact_every``. Both steps skip
        work already committed, so a replay changes nothing."""
        self.changes.write(rows, number=number)
        if number % self.compact_every == 0 and number not in self.base.numbers():
            self.base.write(self.read(upto=number), number=number)


def keyed_upsert_sink(table: KeyedChangelog,
                      shape: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function upserting each batch's rows (one per key)
    into a keyed changelog as change ``batch_id + 1``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        number = batch_id + 1
        if number in table.batches():
            return
        batch.persist()
        try:
            table.apply(shape(batch) if shape else batch, number)
        finally:
            batch.unpersist()

    return apply


def append_sink(table: SnapshotTable, shape: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function appending each batch's rows as its own
    snapshot of an append-only log."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.write(shape(batch) if shape else batch, number=batch_id + 1)

    return apply


def routing_sink(routes: Sequence[tuple[SnapshotTable, Callable[[DataFrame], DataFrame]]]):
    """A ``foreachBatch`` function writing each batch, shaped by each route's
    function, to each route's append-only log."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for table, shape in routes:
                table.write(shape(batch), number=batch_id + 1)
        finally:
            batch.unpersist()

    return apply
