"""What people do on the site, over all they ask, answer and comment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagmart.functions.tags import tag_set
from tagmart.plans.marts import time_spine
from tagmart.plans.responses import current_questions

FIRST_DAY = dt.date(2008, 1, 1)


def contributions(posts_questions: DataFrame, posts_answers: DataFrame, comments: DataFrame) -> DataFrame:
    """One row per question, answer and comment: its ``kind``, ``user_id``, time
    and, for posts, ``score``. Questions count once, with their newest version."""
    def rows(source: DataFrame, kind: str, user: str, score) -> DataFrame:
        return source.select(F.lit(kind).alias("kind"), F.col(user).alias("user_id"), "creation_date", score.alias("score"))

    questions = current_questions(posts_questions, "owner_user_id", "creation_date", "score")
    answers = posts_answers.select("id", "owner_user_id", "creation_date", "score").dropDuplicates(["id"])
    remarks = comments.select("id", "user_id", "creation_date").dropDuplicates(["id"])
    return rows(questions, "question", "owner_user_id", F.col("score")) \
        .unionByName(rows(answers, "answer", "owner_user_id", F.col("score"))) \
        .unionByName(rows(remarks, "comment", "user_id", F.lit(None).cast("long")))


def accepted_answers(posts_questions: DataFrame, posts_answers: DataFrame) -> DataFrame:
    """Answers that the question they belong to has accepted, with their owner."""
    chosen = current_questions(posts_questions, "accepted_answer_id").where(F.col("accepted_answer_id").isNotNull()) \
        .select(F.col("id").alias("parent_id"), F.col("accepted_answer_id").alias("id"))
    return posts_answers.select("id", "parent_id", F.col("owner_user_id").alias("user_id")).dropDuplicates(["id"]) \
        .join(chosen, ["parent_id", "id"], "left_semi")


def user_activity(users: DataFrame, posts_questions: DataFrame, posts_answers: DataFrame, comments: DataFrame,
                  badges: DataFrame) -> DataFrame:
    """The user dimension: what each user has contributed and earned.

    All events are one tagged list that is aggregated by user once. A very active
    account shrinks to a row per task before anything is shuffled.
    """
    events = contributions(posts_questions, posts_answers, comments) \
        .unionByName(accepted_answers(posts_questions, posts_answers).select(F.lit("accepted").alias("kind"), "user_id"),
                     allowMissingColumns=True) \
        .unionByName(badges.select(F.concat(F.lit("badge "), F.col("class").cast("string")).alias("kind"), "user_id"),
                     allowMissingColumns=True)
    counts = {"questions_asked": "question", "answers_given": "answer", "answers_accepted": "accepted",
              "comments_written": "comment", "gold_badges": "badge 1", "silver_badges": "badge 2", "bronze_badges": "badge 3"}
    totals = events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        *[F.count_if(F.col("kind") == kind).alias(name) for name, kind in counts.items()],
        F.sum("score").alias("post_score"), F.max("creation_date").alias("last_contribution"))

    def total(name: str):
        return F.coalesce(name, F.lit(0)).alias(name)

    return users.select(F.col("id").alias("user_id"), "reputation").join(totals, "user_id", "left").select(
        "user_id", "reputation", total("questions_asked"), total("answers_given"), total("answers_accepted"),
        total("post_score"), total("comments_written"), total("gold_badges"), total("silver_badges"), total("bronze_badges"),
        "last_contribution")


def active_contributors(contributed: DataFrame, days: int = 28) -> DataFrame:
    """For every calendar day, how many different people asked, answered or
    commented in the ``days`` up to it. The counts are exact.

    A user who contributes is active from that day on, until ``days`` have passed
    without another contribution. So each user turns into a few days on which
    activity starts and ends, and running totals of these give the counts.
    """
    rows = contributed.where(F.col("user_id").isNotNull()) \
        .select(F.explode(F.array("kind", F.lit("any"))).alias("kind"), "user_id", F.to_date("creation_date").alias("day"))
    active = rows.distinct()
    in_order = Window.partitionBy("user_id", "kind").orderBy("day")
    spells = active.select(
        "kind", "day", F.coalesce(F.date_diff("day", F.lag("day").over(in_order)) >= days, F.lit(True)).alias("starts"),
        F.coalesce(F.date_diff(F.lead("day").over(in_order), "day") >= days, F.lit(True)).alias("ends"))
    changes = spells.where("starts").select("kind", "day", F.lit(1).alias("change")) \
        .unionByName(spells.where("ends").select("kind", F.date_add("day", days).alias("day"), F.lit(-1).alias("change")))
    series = {"askers": "question", "answerers": "answer", "commenters": "comment", "contributors": "any"}
    by_day = changes.groupBy(F.greatest("day", F.lit(FIRST_DAY)).alias("date_day")).agg(
        *[F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("change"))), F.lit(0)).alias(name) for name, kind in series.items()])
    last = contributed.where(F.col("user_id").isNotNull()).agg(F.to_date(F.max("creation_date"))).first()[0] \
        or FIRST_DAY - dt.timedelta(days=1)
    calendar = time_spine(contributed.sparkSession, FIRST_DAY, as_of=max(last, FIRST_DAY)).where(F.col("date_day") <= F.lit(last))
    # One row for each day of the calendar, so one task can hold them all.
    so_far = Window.orderBy("date_day")
    return calendar.join(by_day, "date_day", "left").select(
        "date_day", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in series])


def contributor_retention(contributed: DataFrame) -> DataFrame:
    """Share of the users who began in a month that contribute in each later one."""
    months = contributed.where(F.col("user_id").isNotNull()) \
        .select("user_id", F.date_trunc("month", "creation_date").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("user_id"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cohorts = months.withColumn("cohort_month", first) \
        .groupBy("cohort_month", since.cast("long").alias("months_since")).agg(F.count("*").alias("active_users"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_month"))
    return cohorts.select("cohort_month", "months_since", size.alias("cohort_users"), "active_users",
                          (F.col("active_users") / size).alias("retention_rate"))


def tag_experts(posts_questions: DataFrame, posts_answers: DataFrame, users: DataFrame, top_n: int = 10) -> DataFrame:
    """Each tag's ``top_n`` users by accepted answers, then by score and number of
    answers. Answers are summed by tag and user first, and Spark keeps only each
    task's best before it ranks them, so a hot tag stays small."""
    questions = current_questions(posts_questions, "tags", "accepted_answer_id") \
        .select(F.col("id").alias("parent_id"), "tags", "accepted_answer_id")
    answers = posts_answers.where(F.col("owner_user_id").isNotNull()) \
        .select("id", "parent_id", F.col("owner_user_id").alias("user_id"), "score").dropDuplicates(["id"])
    totals = answers.join(questions, "parent_id") \
        .select("user_id", "score", (F.col("accepted_answer_id") == F.col("id")).alias("accepted"),
                F.explode(tag_set(F.lower("tags"))).alias("tag_name")) \
        .groupBy("tag_name", "user_id").agg(
            F.count_if("accepted").alias("accepted_answers"), F.coalesce(F.sum("score"), F.lit(0)).alias("answer_score"),
            F.count("*").alias("answers"))
    best = Window.partitionBy("tag_name").orderBy(*[F.desc(c) for c in ("accepted_answers", "answer_score", "answers")], "user_id")
    ranked = totals.withColumn("expert_rank", F.row_number().over(best)).where(F.col("expert_rank") <= top_n)
    return ranked.join(users.select(F.col("id").alias("user_id"), "display_name"), "user_id", "left").select(
        "tag_name", F.col("expert_rank").cast("long").alias("expert_rank"), "user_id", "display_name", "accepted_answers",
        "answer_score", "answers")
