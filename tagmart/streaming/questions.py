"""Streaming jobs over the question feed.

Rows arrive in delivery order, late and repeated rows included. No watermark
is set: every job keeps exact results however late a row comes, so its state
is kept for the life of the stream (one entry per question, or per tag and
day, or per tag, day and question). Progress and state are checkpointed, and each sink stores one snapshot
per micro-batch id, so a restart neither loses nor repeats a batch. Keyed
results are kept as changelogs: a batch writes only the keys it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagmart.functions.keys import surrogate_key
from tagmart.plans import marts, quality, staging
from tagmart.sources.store import SnapshotTable
from tagmart.streaming.sinks import KeyedChangelog, keyed_upsert_sink, routing_sink

FACT_COLUMNS = list(marts.FACT_QUESTION_COLUMNS)


def latest_versions_stream(posts_questions: DataFrame) -> DataFrame:
    """Per question id, the version with the latest activity so far.

    A streaming aggregate: Spark's state store keeps one row per id, so an
    older version arriving later never replaces a newer one.
    """
    cols = [c for c in posts_questions.columns if c != "id"]
    return posts_questions.groupBy("id").agg(
        F.max_by(F.struct(*cols), F.col("last_activity_date")).alias("__v")) \
        .select("id", "__v.*")


def start_question_upsert(posts_questions: DataFrame, table: KeyedChangelog,
                          checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep a keyed question fact current as rows arrive."""
    updates = latest_versions_stream(posts_questions).select(
        F.col("id").alias("question_id"), *FACT_COLUMNS[1:])
    writer = updates.writeStream.outputMode("update") \
        .option("checkpointLocation", checkpoint) \
        .foreachBatch(keyed_upsert_sink(table))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _daily_pairs(posts_questions: DataFrame) -> DataFrame:
    pairs = marts.tag_pairs(staging.stage_questions(posts_questions).select(
        "question_id", "creation_date", "accepted_answer_id", "answer_count",
        "view_count", "comment_count", "score", "favorite_count", "tags"))
    return pairs.withColumn("date_day", F.date_trunc("day", "creation_date"))


def daily_distinct_stream(posts_questions: DataFrame) -> DataFrame:
    """Distinct questions per (tag, day) as rows arrive.

    The de-duplication state is keyed by (tag, day, question), so it spreads
    over tasks even when one tag and day hold a large share of all rows; the
    count per (tag, day) that follows is a plain counter.
    """
    return _daily_pairs(posts_questions) \
        .dropDuplicates(["tag_name", "date_day", "question_id"]) \
        .groupBy("tag_name", "date_day").agg(F.count(F.lit(1)).alias("total_questions"))


def daily_measures_stream(posts_questions: DataFrame) -> DataFrame:
    """The additive daily measures per (tag, day), counting every pair as the
    batch fact does."""
    return _daily_pairs(posts_questions).groupBy("tag_name", "date_day").agg(
        F.sum("answer_count").alias("total_answers"),
        F.count_if(F.col("accepted_answer_id").isNotNull()).alias("questions_with_accepted_answer"),
        F.count_if(F.col("answer_count") > 0).alias("questions_with_answers"),
        F.sum("view_count").alias("total_views"),
        F.sum("comment_count").alias("total_comments"),
        F.sum("score").alias("total_score"),
        F.sum("favorite_count").alias("total_favorites"),
    )


def start_fact_tag_daily(posts_questions: DataFrame, distinct: KeyedChangelog,
                         measures: KeyedChangelog, checkpoint: str,
                         available_now: bool = True) -> list[StreamingQuery]:
    """Maintain the daily tag fact's two halves; a late row updates its own
    day. Two queries read the same stream, each with its own checkpoint and
    changelog; :func:`read_fact_tag_daily` puts them together."""
    queries = []
    for frame, table, name in ((daily_distinct_stream(posts_questions), distinct, "distinct"),
                               (daily_measures_stream(posts_questions), measures, "measures")):
        writer = frame.writeStream.outputMode("update") \
            .option("checkpointLocation", f"{checkpoint.rstrip('/')}/{name}") \
            .foreachBatch(keyed_upsert_sink(table))
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start())
    return queries


def read_fact_tag_daily(distinct: KeyedChangelog, measures: KeyedChangelog,
                        stg_tags: DataFrame) -> DataFrame:
    """The stored daily tag fact: both halves matched on (tag, day), with the
    tag id looked up and the daily key added."""
    keys = ["tag_name", "date_day"]
    joined = measures.read().join(distinct.read(), keys, "inner")
    lookup = stg_tags.where(F.col("tag_name").isNotNull()) \
        .groupBy(F.col("tag_name").alias("lookup_name")).agg(F.min("tag_id").alias("tag_id"))
    joined = joined.join(lookup, joined["tag_name"] == lookup["lookup_name"], "left")
    return joined.select(
        surrogate_key(F.col("tag_name"), F.date_format("date_day", "yyyy-MM-dd"))
        .alias("tag_daily_id"),
        *[c for c in marts.FACT_TAG_DAILY_COLUMNS if c != "tag_daily_id"])


def start_question_quarantine(posts_questions: DataFrame, quarantine: SnapshotTable,
                              staged: SnapshotTable, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Route arriving rows: those failing a row-level check go to the
    quarantine log with the checks they fail, the rest to the staged log.
    A row's outcome depends on the row alone, so the job is stateless."""
    stg = staging.stage_questions(posts_questions)
    writer = stg.writeStream.option("checkpointLocation", checkpoint).foreachBatch(routing_sink([
        (quarantine, quality.question_row_violations),
        (staged, quality.question_row_passes),
    ]))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
