"""What happens to a question after it is asked: its versions, and the answers,
comments and votes it gets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagmart.functions.tags import canonical_group, tag_pieces
from tagmart.operators.latest import latest_by_key

SECOND = 1_000_000.0


def current_questions(posts_questions: DataFrame, *columns: str) -> DataFrame:
    """``id`` and ``columns`` of every question's newest version."""
    return latest_by_key(posts_questions.select("id", "last_activity_date", *columns), ["id"], "last_activity_date")


def question_versions(posts_questions: DataFrame) -> DataFrame:
    """Every version of every question, numbered in order, with the time from
    which its text holds and short stand-ins for its texts. Rows are dealt out by
    question before repeats go, so all that follows needs no other shuffle."""
    group = F.when(F.col("tags").isNotNull(), canonical_group(F.lower("tags")))
    rows = posts_questions.select(
        F.col("id").alias("question_id"), F.col("last_activity_date").alias("valid_from"),
        F.coalesce("last_edit_date", "creation_date").alias("text_from"), F.md5("title").alias("title"),
        F.md5("body").alias("body"), group.alias("tags_group"), F.length("body").cast("long").alias("body_length"))
    in_order = Window.partitionBy("question_id").orderBy("valid_from")
    return rows.repartition("question_id").dropDuplicates(["question_id", "valid_from"]) \
        .withColumn("revision_number", F.row_number().over(in_order).cast("long"))


def fact_post_edits(posts_questions: DataFrame) -> DataFrame:
    """One row per version of a question: how long it was current, and what it
    changed. Texts are compared by their MD5, so no body is moved."""
    in_order = Window.partitionBy("question_id").orderBy("valid_from")
    later = F.col("revision_number") > 1

    def changed(column: str):
        return (later & ~F.col(column).eqNullSafe(F.lag(column).over(in_order))).alias(f"{column.split('_')[0]}_changed")

    return question_versions(posts_questions).select(
        "question_id", "revision_number", "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"),
        changed("title"), changed("body"), changed("tags_group"),
        (F.col("body_length") - F.lag("body_length").over(in_order)).alias("body_length_change"))


def answer_question_versions(posts_answers: DataFrame, posts_questions: DataFrame) -> DataFrame:
    """The version of its question that each answer was written for.

    Versions and answers are put in one order of time, where every answer sees
    the highest version before it: an as-of join without comparing each answer
    with each version. Answers older than any text count for the first version.
    """
    version = F.struct("revision_number", "title", "body", "tags_group")
    versions = question_versions(posts_questions).select(
        "question_id", F.col("text_from").alias("at"), F.lit(None).cast("long").alias("answer_id"), version.alias("version"))
    answers = posts_answers.where(F.col("parent_id").isNotNull()).select(
        F.col("parent_id").alias("question_id"), F.col("creation_date").alias("at"), F.col("id").alias("answer_id")) \
        .dropDuplicates(["answer_id"])
    question = Window.partitionBy("question_id")
    until_then = question.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    seen = versions.unionByName(answers, allowMissingColumns=True).select(
        "question_id", "answer_id", F.coalesce(F.max("version").over(until_then), F.min("version").over(question)).alias("then"),
        F.max("version").over(question).alias("now"))
    return seen.where(F.col("answer_id").isNotNull() & F.col("now").isNotNull()).select(
        "answer_id", "question_id", F.col("then")["revision_number"].alias("revision_number"),
        (F.col("now")["revision_number"] - F.col("then")["revision_number"]).alias("later_revisions"),
        (~F.struct("then.title", "then.body", "then.tags_group")
         .eqNullSafe(F.struct("now.title", "now.body", "now.tags_group"))).alias("is_outdated"))


def fact_answers(posts_answers: DataFrame, posts_questions: DataFrame, users: DataFrame) -> DataFrame:
    """One row per answer: its author's reputation, its length without markup,
    how soon it came and whether the question's author accepted it."""
    plain = F.regexp_replace("body", "<[^>]*>", " ")
    answers = posts_answers.select(
        F.col("id").alias("answer_id"), F.col("parent_id").alias("question_id"), "owner_user_id", "score", "creation_date",
        F.regexp_count(plain, F.lit(r"[^ \t\n\r]+")).cast("long").alias("word_count")).dropDuplicates(["answer_id"])
    questions = current_questions(posts_questions, "accepted_answer_id", "creation_date").select(
        F.col("id").alias("asked_id"), F.col("creation_date").alias("asked"), "accepted_answer_id")
    authors = users.select(F.col("id").alias("author_id"), F.col("reputation").alias("author_reputation"))
    joined = answers.join(questions, F.col("question_id") == F.col("asked_id"), "left") \
        .join(authors, F.col("owner_user_id") == F.col("author_id"), "left")
    return joined.select(
        "answer_id", "question_id", "owner_user_id", "score",
        F.coalesce(F.col("accepted_answer_id") == F.col("answer_id"), F.lit(False)).alias("is_accepted"), "creation_date",
        ((F.unix_micros("creation_date") - F.unix_micros("asked")) / SECOND).alias("latency_seconds"),
        "word_count", "author_reputation")


def fact_votes(votes: DataFrame) -> DataFrame:
    """One row per up or down vote."""
    return votes.where(F.col("vote_type_id").isin(2, 3)).select(
        F.col("id").alias("vote_id"), "post_id", (F.col("vote_type_id") == 2).alias("is_up"), "creation_date") \
        .dropDuplicates(["vote_id"])


def fact_comments(comments: DataFrame) -> DataFrame:
    """One row per comment, without its text."""
    return comments.select(F.col("id").alias("comment_id"), "post_id", "user_id", "score", "creation_date",
                           F.length("text").cast("long").alias("text_length")).dropDuplicates(["comment_id"])


def response_velocity(posts_questions: DataFrame, posts_answers: DataFrame, votes_fact: DataFrame,
                      comments_fact: DataFrame) -> DataFrame:
    """Answers, comments and votes that questions get at each age in days, by
    their number of tags, and all votes up to that age for each question.

    Events are counted by post and day before they meet the questions, so a post
    with very many of them is one row a day.
    """
    kinds = ("answers", "comments", "up_votes", "down_votes")

    def events(rows: DataFrame, post: str, kind) -> DataFrame:
        return rows.groupBy(F.col(post).alias("post_id"), F.to_date("creation_date").alias("day"), kind.alias("kind")).count()

    answers = posts_answers.select("id", "parent_id", "creation_date").dropDuplicates(["id"])
    happened = events(answers, "parent_id", F.lit("answers")) \
        .unionByName(events(comments_fact, "post_id", F.lit("comments"))) \
        .unionByName(events(votes_fact, "post_id", F.when(F.col("is_up"), "up_votes").otherwise("down_votes")))
    questions = current_questions(posts_questions, "creation_date", "tags").select(
        "id", F.to_date("creation_date").alias("asked"),
        F.when(F.col("tags").isNotNull(), F.size(tag_pieces(F.col("tags")))).cast("long").alias("tag_count"))
    by_age = happened.join(questions, F.col("post_id") == F.col("id")) \
        .groupBy("tag_count", F.date_diff("day", "asked").cast("long").alias("age_days")) \
        .agg(*[F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("count"))), F.lit(0)).alias(kind) for kind in kinds])
    asked = questions.groupBy(F.col("tag_count").alias("of")).agg(F.count("*").alias("questions"))
    so_far = Window.partitionBy("tag_count").orderBy("age_days").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return by_age.join(asked, F.col("tag_count").eqNullSafe(F.col("of"))).select(
        "tag_count", "age_days", *kinds,
        (F.sum(F.col("up_votes") + F.col("down_votes")).over(so_far) / F.col("questions")).alias("votes_per_question"))


def acceptance_conversion(posts_questions: DataFrame, posts_answers: DataFrame, window_days: int = 7) -> DataFrame:
    """Share of each month's questions whose accepted answer came within
    ``window_days``. A question names one answer and an answer one question, so
    none counts twice."""
    questions = current_questions(posts_questions, "creation_date", "accepted_answer_id")
    answers = posts_answers.select(F.col("id").alias("answer_id"), "parent_id", F.col("creation_date").alias("answered")) \
        .dropDuplicates(["answer_id"])
    took = F.unix_micros("answered") - F.unix_micros("creation_date")
    joined = questions.join(answers, (F.col("accepted_answer_id") == F.col("answer_id")) & (F.col("id") == F.col("parent_id")),
                            "left")
    return joined.groupBy(F.date_trunc("month", "creation_date").alias("metric_time__month")).agg(
        F.count("*").alias("total_questions"),
        F.count_if(took.between(0, int(window_days * 86_400 * SECOND))).alias("converted_questions")) \
        .withColumn("conversion_rate", F.col("converted_questions") / F.col("total_questions"))
