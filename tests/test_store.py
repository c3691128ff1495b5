"""Snapshot tables and exactly-once micro-batch sinks."""

import os
import tempfile

from tagmart.sources.store import SnapshotTable
from tagmart.streaming.sinks import KeyedChangelog, append_sink, keyed_upsert_sink


def test_snapshots_and_uncommitted_folders(spark):
    root = tempfile.mkdtemp(prefix="store-")
    t = SnapshotTable(spark, root)
    assert t.latest() is None
    assert t.write(spark.range(3)) == 1
    # An interrupted write: a folder without the commit marker is never read.
    os.makedirs(os.path.join(root, "snapshot-000000000002-" + "0" * 32))
    assert t.latest() == 1
    assert t.write(spark.range(5)) == 3
    assert t.read().count() == 5 and t.read(1).count() == 3
    assert t.write(spark.range(9), number=3) == 3   # already committed: left as it is
    assert t.read().count() == 5


def test_upsert_sink_replays_are_idempotent(spark):
    t = KeyedChangelog(spark, tempfile.mkdtemp(prefix="sink-"), ["k"], compact_every=2)
    sink = keyed_upsert_sink(t)
    sink(spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string"), 0)
    sink(spark.createDataFrame([(2, "c"), (3, "d")], "k long, v string"), 1)
    sink(spark.createDataFrame([(2, "zzz")], "k long, v string"), 1)   # replayed batch
    assert sorted(tuple(r) for r in t.read().collect()) == [(1, "a"), (2, "c"), (3, "d")]
    assert t.base.numbers() == [2]          # compacted after the second batch
    sink(spark.createDataFrame([(1, "e")], "k long, v string"), 2)
    assert sorted(tuple(r) for r in t.read().collect()) == [(1, "e"), (2, "c"), (3, "d")]
    assert sorted(tuple(r) for r in t.read(upto=1).collect()) == [(1, "a"), (2, "b")]


def test_append_sink(spark):
    t = SnapshotTable(spark, tempfile.mkdtemp(prefix="log-"))
    sink = append_sink(t)
    sink(spark.range(2), 0)
    sink(spark.range(2), 0)
    sink(spark.range(3), 1)
    assert t.read_all().count() == 5
