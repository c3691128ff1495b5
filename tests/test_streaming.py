"""Streaming jobs: exact final results, and restarts that neither lose nor
repeat rows."""

import os
import tempfile

from pyspark.sql import functions as F

from tagmart.jobs import insights, models, quality
from tagmart.plans import staging
from tagmart.sources.reader import read_source, read_source_stream
from tagmart.sources.store import SnapshotTable
from tagmart.streaming import questions
from tagmart.streaming.sinks import KeyedChangelog
from tests.compare import assert_same_rows
from tests.conftest import source_dir


def _split_source(spark, src, parts=3):
    """Copy posts_questions into a folder of several files, so the stream
    sees several arrivals."""
    folder = tempfile.mkdtemp(prefix="arrivals-")
    raw = read_source(spark, src, "posts_questions").withColumn("__part", F.spark_partition_id())
    raw = raw.repartition(parts)
    for i, piece in enumerate(raw.randomSplit([1.0] * parts, seed=7)):
        piece.drop("__part").coalesce(1).write.parquet(os.path.join(folder, f"posts_questions.parquet/{i}"))
    return folder


def _run_upsert(spark, folder, table, checkpoint):
    stream = read_source_stream(spark, folder, "posts_questions", max_files_per_trigger=1)
    questions.start_question_upsert(stream, table, checkpoint).awaitTermination()


def test_upsert_stream_survives_restart(spark):
    src = source_dir("sf0.01")
    folder = _split_source(spark, src)
    state = tempfile.mkdtemp(prefix="stream-state-")
    table = KeyedChangelog(spark, os.path.join(state, "table"), ["question_id"], compact_every=2)
    checkpoint = os.path.join(state, "checkpoint")
    _run_upsert(spark, folder, table, checkpoint)
    first = table.read().toPandas()
    # A restart on the same checkpoint reads nothing again and changes nothing.
    _run_upsert(spark, folder, table, checkpoint)
    assert_same_rows(table.read().toPandas(), first)
    expected = insights.latest_question_versions(spark, src).selectExpr(
        "id as question_id", "creation_date", "accepted_answer_id", "score", "view_count",
        "answer_count", "comment_count", "favorite_count").toPandas()
    assert_same_rows(first, expected)


def test_daily_fact_stream_matches_batch_over_several_batches(spark):
    src = source_dir("sf0.01")
    folder = _split_source(spark, src)
    state = tempfile.mkdtemp(prefix="stream-state-")
    keys = ["tag_name", "date_day"]
    distinct = KeyedChangelog(spark, os.path.join(state, "d"), keys, compact_every=2)
    measures = KeyedChangelog(spark, os.path.join(state, "m"), keys, compact_every=2)
    stream = read_source_stream(spark, folder, "posts_questions", max_files_per_trigger=1)
    tags = staging.stage_tags(read_source(spark, src, "tags"))
    for q in questions.start_fact_tag_daily(stream, distinct, measures,
                                            os.path.join(state, "checkpoint")):
        q.awaitTermination()
    assert len(distinct.batches()) >= 3 and len(measures.batches()) >= 3
    assert_same_rows(questions.read_fact_tag_daily(distinct, measures, tags).toPandas(),
                     models.fact_tag_daily(spark, src).toPandas())


def test_quarantine_stream_matches_batch(spark):
    src = source_dir("sf0.01")
    folder = _split_source(spark, src)
    state = tempfile.mkdtemp(prefix="stream-state-")
    quarantine = SnapshotTable(spark, os.path.join(state, "q"))
    staged = SnapshotTable(spark, os.path.join(state, "s"))
    stream = read_source_stream(spark, folder, "posts_questions", max_files_per_trigger=1)
    questions.start_question_quarantine(stream, quarantine, staged,
                                        os.path.join(state, "checkpoint")).awaitTermination()
    assert_same_rows(quarantine.read_all().toPandas(),
                     quality.question_row_violations(spark, src).toPandas())
    total = read_source(spark, src, "posts_questions").count()
    assert quarantine.read_all().count() + staged.read_all().count() == total
