"""Further views of the question data: current versions, reconciliations,
tag co-occurrence, unknown tags, approximate screens and an acceptance model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagmart.functions.tags import tag_set
from tagmart.operators.latest import latest_by_key
from tagmart.operators import sketches
from tagmart.plans import marts


def latest_question_versions(posts_questions: DataFrame) -> DataFrame:
    """One row per question id: the version with the latest activity."""
    return latest_by_key(posts_questions, ["id"], "last_activity_date")


def answer_count_reconciliation(latest_questions: DataFrame, posts_answers: DataFrame) -> DataFrame:
    """Questions whose answer counter is NULL or differs from the number of
    distinct answer rows naming them as parent."""
    answer_rows = (posts_answers.where(F.col("parent_id").isNotNull())
                   .groupBy(F.col("parent_id").alias("question_id"))
                   .agg(F.count_distinct("id").alias("answer_rows")))
    q = latest_questions.select(F.col("id").alias("question_id"), "answer_count")
    joined = q.join(answer_rows, "question_id", "left") \
        .withColumn("answer_rows", F.coalesce("answer_rows", F.lit(0)).cast("long"))
    return joined.where(F.col("answer_count").isNull()
                        | (F.col("answer_count") != F.col("answer_rows"))) \
        .select("question_id", "answer_count", "answer_rows")


def tag_cooccurrence_pairs(stg_questions: DataFrame) -> DataFrame:
    """For every unordered pair of different tags seen together on a row,
    the distinct questions carrying both.

    Each row emits the pairs of its own (small) tag set, ordered so that
    tag_a < tag_b; the distinct count aggregates map-side on (pair, question)
    first, so a popular pair is not gathered into one task.
    """
    tags = tag_set(F.col("tags"))
    pairs = F.flatten(F.transform(
        tags, lambda x, i: F.transform(F.slice(tags, i + 2, F.size(tags)),
                                       lambda y: F.struct(x.alias("tag_a"), y.alias("tag_b")))))
    return (stg_questions.where(F.col("tags").isNotNull())
            .select("question_id", F.explode(pairs).alias("__p"))
            .groupBy(F.col("__p.tag_a").alias("tag_a"), F.col("__p.tag_b").alias("tag_b"))
            .agg(F.count_distinct("question_id").alias("questions")))


def tag_volume_reconciliation(dim_tags: DataFrame, fact_tag_daily: DataFrame) -> DataFrame:
    """Each tag's source counter beside the questions the daily fact counts
    for it (matched on tag id), and their difference."""
    counted = (fact_tag_daily.where(F.col("tag_id").isNotNull()).groupBy("tag_id")
               .agg(F.sum("total_questions").alias("counted_questions")))
    return dim_tags.join(counted, "tag_id", "left").select(
        "tag_id", "tag_name", "tag_volume",
        F.coalesce("counted_questions", F.lit(0)).cast("long").alias("counted_questions"),
        (F.col("tag_volume") - F.coalesce("counted_questions", F.lit(0))).cast("long")
        .alias("difference"))


def unknown_tags(fact_tag_daily: DataFrame) -> DataFrame:
    """Tags used on questions that the tag table does not know."""
    return (fact_tag_daily.where(F.col("tag_id").isNull()).groupBy("tag_name")
            .agg(F.sum("total_questions").alias("total_questions"),
                 F.min("date_day").alias("first_day"), F.max("date_day").alias("last_day"))
            .orderBy(F.col("total_questions").desc(), F.col("tag_name").asc()))


def approx_tag_question_counts(stg_questions: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct questions per tag (pieces as the daily fact takes
    them), from one HyperLogLog pass."""
    pairs = marts.tag_pairs(stg_questions.select("question_id", "tags"))
    return sketches.approx_distinct_by(pairs, "tag_name", "question_id", "approx_questions",
                                       relative_sd)


DECILE_POINTS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def approx_length_deciles(stg_questions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate decile cut points of body and title length, both from one
    pass over the unpivoted lengths."""
    long = stg_questions.select(F.explode(F.array(
        F.struct(F.lit("body_length").alias("quality"), F.col("body_length").alias("v")),
        F.struct(F.lit("title_length").alias("quality"), F.col("title_length").alias("v")),
    )).alias("__l")).select("__l.quality", F.col("__l.v").alias("v"))
    out = sketches.approx_quantiles(long, "quality", "v", DECILE_POINTS, accuracy)
    return out.select("quality", "quantile", F.col("value").cast("long").alias("value"))


def approx_top_tags(stg_questions: DataFrame, k: int = 100,
                    max_items_tracked: int = 10_000) -> DataFrame:
    """The most used tags by question-tag pairs, estimated in one pass."""
    pairs = marts.tag_pairs(stg_questions.select("question_id", "tags"))
    top = sketches.approx_heavy_hitters(pairs.select("tag_name"), "tag_name", k, max_items_tracked)
    return top.select("tag_name", F.col("approx_count").alias("approx_pairs")) \
        .orderBy(F.col("approx_pairs").desc(), F.col("tag_name").asc())


def answer_latency(latest_questions: DataFrame, posts_answers: DataFrame,
                   accuracy: int = 10_000) -> DataFrame:
    """Hours from question creation to its first answer, per tag and year.

    Questions are the current versions; only answers created at or after their
    question count (an earlier answer time is a data error). Repeated answer
    rows are exact copies, so they change neither the first answer time nor
    whether there is one, and need no de-duplicating shuffle. A question counts for each distinct non-empty tag
    it carries. Per (tag, UTC creation year): questions, answered questions,
    their share, the mean hours to the first answer and an approximate median
    (rank error about 1/accuracy). Answers are first reduced to one row per
    question (map-side min), so the join meets one row per question.
    """
    answers = posts_answers.where(F.col("parent_id").isNotNull()
                                  & F.col("creation_date").isNotNull()) \
        .select("parent_id", "creation_date")
    questions = latest_questions.select(F.col("id").alias("question_id"), "creation_date",
                                        F.lower("tags").alias("tags"))
    timed = answers.join(questions.select("question_id",
                                          F.col("creation_date").alias("asked_at")),
                         answers["parent_id"] == F.col("question_id"), "inner") \
        .where(F.col("creation_date") >= F.col("asked_at")) \
        .groupBy("question_id").agg(F.min("creation_date").alias("first_answer_at"))
    hours = (F.unix_micros("first_answer_at") - F.unix_micros("creation_date")) / 3.6e9
    per_question = questions.join(timed, "question_id", "left").select(
        "question_id", F.year("creation_date").cast("long").alias("question_year"),
        F.explode(tag_set(F.col("tags"))).alias("tag_name"),
        F.when(F.col("first_answer_at").isNotNull(), hours).alias("hours"))
    return per_question.groupBy("tag_name", "question_year").agg(
        F.count(F.lit(1)).alias("questions"),
        F.count("hours").alias("answered_questions"),
        (F.count("hours") / F.count(F.lit(1))).alias("answered_share"),
        F.avg("hours").alias("avg_hours_to_first_answer"),
        F.percentile_approx("hours", 0.5, accuracy).cast("double")
        .alias("approx_median_hours_to_first_answer"),
    ).orderBy("tag_name", "question_year")
