"""Dimensional models: the canonical tag map, dimensions, facts, calendar.

The canonical group is a pure function of the raw tag string, so the models
that need it (the question dimension, the refreshes) compute it in place from
each row's own tags instead of joining back to the tag-string map: at most a
handful of pieces are sorted per row, which is cheaper than a shuffle join of
the question table against millions of distinct strings, and gives the same
values the map holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmart.functions.keys import NULL_SENTINEL, surrogate_key
from tagmart.functions.tags import canonical_group, tag_pieces
from tagmart.functions.time import today_utc
from tagmart.operators.group_size import with_group_size

CANONICAL_COLUMNS = ("raw_tags", "tags_group", "tag_combination", "tags_group_id",
                     "creation_date", "last_edit_date")

DIM_QUESTION_COLUMNS = (
    "question_id", "title", "body_length", "title_length", "has_been_edited",
    "tag_count", "tags_group", "tag_combination", "tags_group_id",
    "tag_combination_volume", "has_accepted_answer", "creation_date",
    "last_activity_date", "last_edit_date", "owner_user_id", "accepted_answer_id",
)

FACT_QUESTION_COLUMNS = (
    "question_id", "creation_date", "accepted_answer_id", "score", "view_count",
    "answer_count", "comment_count", "favorite_count",
)

FACT_TAG_DAILY_COLUMNS = (
    "tag_daily_id", "tag_id", "tag_name", "date_day", "total_questions",
    "total_answers", "questions_with_accepted_answer", "questions_with_answers",
    "total_views", "total_comments", "total_score", "total_favorites",
)


def group_id(group: Column) -> Column:
    """Key of a canonical group: MD5 of the group, a fixed sentinel for NULL."""
    return F.md5(F.coalesce(group, F.lit(NULL_SENTINEL)))


def canonical_columns(raw: Column) -> list[Column]:
    """tags_group, tag_combination and tags_group_id derived from a raw string
    that is known to be non-NULL."""
    group = canonical_group(raw)
    return [group.alias("tags_group"), group.alias("tag_combination"),
            group_id(group).alias("tags_group_id")]


def canonical_rows(raw_times: DataFrame) -> DataFrame:
    """Shape rows of (raw_tags, creation_date, last_edit_date) into the map."""
    return raw_times.select("raw_tags", *canonical_columns(F.col("raw_tags")),
                            "creation_date", "last_edit_date")


def canonical_tags(stg_questions: DataFrame) -> DataFrame:
    """One row per distinct non-NULL tag string with its canonical group, the
    group key, and the latest creation and edit times seen with the string.

    The grouping runs before any string work, so sorting happens once per
    distinct string, and the max aggregates combine map-side, which keeps a
    hot string from landing whole in one task.
    """
    raw = (stg_questions.where(F.col("tags").isNotNull())
           .groupBy(F.col("tags").alias("raw_tags"))
           .agg(F.max("creation_date").alias("creation_date"),
                F.max("last_edit_date").alias("last_edit_date")))
    return canonical_rows(raw)


def dim_question(stg_questions: DataFrame, volumes: bool = True) -> DataFrame:
    """One row per staged row (repeats kept): attributes, canonical group and
    ``tag_combination_volume``, the rows sharing that group (all NULL-group
    rows form one group). Without ``volumes`` that column is left out, and with
    it a shuffle of all rows by group."""
    tags = F.col("tags")
    group = F.when(tags.isNotNull(), canonical_group(tags))
    rows = stg_questions.select(
        "question_id", "title", "body_length", "title_length", "has_been_edited",
        "tag_count",
        group.alias("tags_group"), group.alias("tag_combination"),
        F.when(tags.isNotNull(), group_id(group)).alias("tags_group_id"),
        "has_accepted_answer", "creation_date", "last_activity_date",
        "last_edit_date", "owner_user_id", "accepted_answer_id")
    if not volumes:
        return rows.select(*[c for c in DIM_QUESTION_COLUMNS if c != "tag_combination_volume"])
    return with_group_size(rows, ["tags_group"], "tag_combination_volume").select(*DIM_QUESTION_COLUMNS)


def fact_question(stg_questions: DataFrame) -> DataFrame:
    """The narrow question fact: one row per staged row, five measures."""
    return stg_questions.select(*FACT_QUESTION_COLUMNS)


def dim_tags(stg_tags: DataFrame) -> DataFrame:
    """The tag dimension; ``tag_volume`` is the source's own counter."""
    return stg_tags.select("tag_id", "tag_name",
                           F.col("questions_count").alias("tag_volume"),
                           "excerpt_post_id", "wiki_post_id")


def tag_pairs(stg_questions: DataFrame) -> DataFrame:
    """One row per (question row, tag piece): empty pieces become the tag ''
    and repeated pieces repeat; NULL tags give no row."""
    return stg_questions.where(F.col("tags").isNotNull()) \
        .select("*", F.explode(tag_pieces(F.col("tags"))).alias("tag_name"))


def fact_tag_daily(stg_questions: DataFrame, stg_tags: DataFrame) -> DataFrame:
    """Questions rolled up by single tag and UTC creation day.

    ``total_questions`` counts distinct questions; the other measures count or
    sum every (row, piece) pair. Spark plans the distinct count as two
    partial aggregations, first on (tag, day, question) and then on (tag, day),
    so a hot tag is combined map-side rather than gathered in one task. The
    tag lookup is a small dimension (one row per known tag): Spark broadcasts
    it when its size is under the broadcast threshold, from file statistics
    or, under adaptive execution, from its actual size, and shuffles it
    otherwise.
    """
    pairs = tag_pairs(stg_questions.select(
        "question_id", "creation_date", "accepted_answer_id", "answer_count",
        "view_count", "comment_count", "score", "favorite_count", "tags"))
    daily = pairs.groupBy("tag_name", F.date_trunc("day", "creation_date").alias("date_day")).agg(
        F.count_distinct("question_id").alias("total_questions"),
        F.sum("answer_count").alias("total_answers"),
        F.count_if(F.col("accepted_answer_id").isNotNull()).alias("questions_with_accepted_answer"),
        F.count_if(F.col("answer_count") > 0).alias("questions_with_answers"),
        F.sum("view_count").alias("total_views"),
        F.sum("comment_count").alias("total_comments"),
        F.sum("score").alias("total_score"),
        F.sum("favorite_count").alias("total_favorites"),
    )
    # One id per exact name (the least, should a name ever repeat), so the
    # lookup can never multiply daily rows.
    lookup = stg_tags.where(F.col("tag_name").isNotNull()) \
        .groupBy(F.col("tag_name").alias("lookup_name")).agg(F.min("tag_id").alias("tag_id"))
    joined = daily.join(lookup, daily["tag_name"] == lookup["lookup_name"], "left")
    return joined.select(
        surrogate_key(F.col("tag_name"), F.date_format("date_day", "yyyy-MM-dd")).alias("tag_daily_id"),
        *[c for c in FACT_TAG_DAILY_COLUMNS if c != "tag_daily_id"])


def time_spine(spark: SparkSession, start: str | dt.date = "2008-01-01",
               as_of: str | dt.date | None = None) -> DataFrame:
    """Every day from ``start`` to one year after ``as_of`` (default: the run
    date), inclusive, as a DATE column ``date_day``."""
    start = dt.date.fromisoformat(start) if isinstance(start, str) else start
    as_of = as_of or today_utc()
    as_of = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    end = F.add_months(F.lit(as_of), 12)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), end, F.expr("INTERVAL 1 DAY"))).alias("date_day"))


def star(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Every (fact row, dimension row) pair with equal ``question_id``.

    Measures come from the fact, attributes from the dimension. Both sides
    hash-partition on ``question_id``, which is near-unique, so the join has
    no hot key.
    """
    f = fact.select("question_id", "answer_count", "comment_count", "score",
                    "view_count", "favorite_count", "accepted_answer_id",
                    F.col("creation_date").alias("fact_creation_date"))
    d = dim.drop("accepted_answer_id")
    return f.join(d, "question_id", "inner")


def canonicalization_impact(stg_questions: DataFrame, canonical: DataFrame) -> DataFrame:
    """One row summarising what canonicalisation collapses.

    ``questions_regrouped`` counts questions whose tag string shares its group
    with at least one other raw string (the NULL group is one group). Both
    inputs are folded into one aggregate over their union, so the summary
    needs no join between single-row results.
    """
    group_sizes = canonical.groupBy("tags_group").agg(F.count(F.lit(1)).alias("raw_strings"))
    shared = group_sizes.where(F.col("raw_strings") >= 2).select(
        F.col("tags_group").alias("shared_group"), F.lit(True).alias("is_shared"))
    q = stg_questions.select(
        "question_id", "tag_count", "tags",
        F.when(F.col("tags").isNotNull(), canonical_group(F.col("tags"))).alias("group"))
    q = q.join(shared, q["group"].eqNullSafe(shared["shared_group"]) & q["tags"].isNotNull(), "left")
    rows = q.select(F.lit(True).alias("is_question"), "question_id", "tag_count",
                    F.coalesce("is_shared", F.lit(False)).alias("is_shared"),
                    F.lit(None).cast("string").alias("tags_group")) \
        .unionByName(canonical.select(
            F.lit(False).alias("is_question"), F.lit(None).cast("long").alias("question_id"),
            F.lit(None).cast("long").alias("tag_count"), F.lit(False).alias("is_shared"),
            "tags_group"))
    is_q = F.col("is_question")
    summary = rows.agg(
        F.count_distinct(F.when(is_q, F.col("question_id"))).alias("total_questions"),
        F.count_distinct(F.when(is_q & (F.col("tag_count") > 1), F.col("question_id")))
        .alias("multi_tag_questions"),
        F.count_if(~is_q).alias("distinct_raw_strings"),
        (F.count_distinct(F.when(~is_q, F.col("tags_group")))
         + F.coalesce(F.max((~is_q & F.col("tags_group").isNull()).cast("long")), F.lit(0)))
        .alias("distinct_groups"),
        F.count_distinct(F.when(is_q & F.col("is_shared"), F.col("question_id")))
        .alias("questions_regrouped"),
    )
    return summary.select(
        "total_questions", "multi_tag_questions", "distinct_raw_strings",
        F.col("distinct_groups").cast("long").alias("distinct_groups"),
        (F.col("distinct_raw_strings") - F.col("distinct_groups")).cast("long").alias("strings_collapsed"),
        "questions_regrouped",
        F.when(F.col("total_questions") > 0,
               1 - F.col("distinct_raw_strings") / F.col("total_questions")).alias("work_saved"),
    )
