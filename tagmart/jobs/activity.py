"""Jobs on what people do, and on what happens to questions once asked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagmart.jobs.inputs import Models
from tagmart.jobs.models import published
from tagmart.plans import activity, responses


def fact_post_edits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of every question, published as a mart."""
    return published(responses.fact_post_edits(Models(spark, source_dir).source("posts_questions")), "fact_post_edits", "marts")


def answer_question_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which version of its question each answer was written for, and whether
    the question has changed since."""
    m = Models(spark, source_dir)
    return responses.answer_question_versions(m.source("posts_answers"), m.source("posts_questions"))


def fact_answers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The answer fact, published as a mart."""
    m = Models(spark, source_dir)
    return published(responses.fact_answers(*[m.source(name) for name in ("posts_answers", "posts_questions", "users")]),
                     "fact_answers", "marts")


def response_velocity(spark: SparkSession, source_dir: str) -> DataFrame:
    """How fast answers, comments and votes come. Publishes the vote and comment
    facts, which it reads."""
    m = Models(spark, source_dir)
    votes = published(responses.fact_votes(m.source("votes")), "fact_votes", "marts")
    comments = published(responses.fact_comments(m.source("comments")), "fact_comments", "marts")
    return responses.response_velocity(m.source("posts_questions"), m.source("posts_answers"), votes, comments)


def metrics_acceptance_conversion(spark: SparkSession, source_dir: str, window_days: int = 7) -> DataFrame:
    """Share of each month's questions that get the answer they accept in time."""
    m = Models(spark, source_dir)
    return responses.acceptance_conversion(m.source("posts_questions"), m.source("posts_answers"), window_days)


def user_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The user dimension."""
    m = Models(spark, source_dir)
    return activity.user_activity(*[m.source(name) for name in ("users", "posts_questions", "posts_answers", "comments", "badges")])


def _contributions(m: Models) -> DataFrame:
    return activity.contributions(m.source("posts_questions"), m.source("posts_answers"), m.source("comments"))


def active_contributors(spark: SparkSession, source_dir: str) -> DataFrame:
    """People active in the last 28 days, for every day."""
    return activity.active_contributors(_contributions(Models(spark, source_dir)))


def contributor_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly retention of contributors by the month they began in."""
    return activity.contributor_retention(_contributions(Models(spark, source_dir)))


def tag_experts(spark: SparkSession, source_dir: str, top_n: int = 10) -> DataFrame:
    """The people to ask about each tag."""
    m = Models(spark, source_dir)
    return activity.tag_experts(m.source("posts_questions"), m.source("posts_answers"), m.source("users"), top_n)
