"""Streaming jobs: read the question table as a stream, run to the end of
the available rows, and return the stored result.

State and checkpoints live under the session's shared storage folder, in a
folder named after the source, so running a job again resumes from its
checkpoint (already processed rows are not read again).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tagmart.jobs.inputs import Models
from tagmart.session import pin_utc, storage_root
from tagmart.sources.reader import read_source_stream
from tagmart.sources.store import SnapshotTable
from tagmart.streaming import questions
from tagmart.streaming.sinks import KeyedChangelog


# Bumped whenever the stored layout of a job's state changes, so a new layout
# never resumes from a checkpoint written for an older one.
STATE_LAYOUT = "changelog-2"


def _state(spark: SparkSession, job: str, source_dir: str) -> str:
    pin_utc(spark)
    key = hashlib.md5(f"{source_dir.rstrip('/')}|{STATE_LAYOUT}".encode()).hexdigest()[:16]
    return f"{storage_root(spark)}/streams/{job}/{key}"


def stream_question_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyed question fact kept current by a stream of question rows."""
    state = _state(spark, "stream_question_upsert", source_dir)
    table = KeyedChangelog(spark, f"{state}/fact_question", ["question_id"])
    q = questions.start_question_upsert(read_source_stream(spark, source_dir, "posts_questions"),
                                        table, f"{state}/checkpoint")
    q.awaitTermination()
    return table.read()


def stream_fact_tag_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily tag fact maintained by a stream of question rows."""
    state = _state(spark, "stream_fact_tag_daily", source_dir)
    keys = ["tag_name", "date_day"]
    distinct = KeyedChangelog(spark, f"{state}/distinct", keys)
    measures = KeyedChangelog(spark, f"{state}/measures", keys)
    for q in questions.start_fact_tag_daily(
            read_source_stream(spark, source_dir, "posts_questions"), distinct, measures,
            f"{state}/checkpoint"):
        q.awaitTermination()
    return questions.read_fact_tag_daily(distinct, measures, Models(spark, source_dir).stg_tags)


def stream_question_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined question rows routed by a stream of question rows."""
    state = _state(spark, "stream_question_quarantine", source_dir)
    quarantine = SnapshotTable(spark, f"{state}/quarantine")
    staged = SnapshotTable(spark, f"{state}/staged")
    q = questions.start_question_quarantine(
        read_source_stream(spark, source_dir, "posts_questions"), quarantine, staged,
        f"{state}/checkpoint")
    q.awaitTermination()
    return quarantine.read_all()
