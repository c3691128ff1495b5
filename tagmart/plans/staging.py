"""Staging: rename, lower-case and derive simple columns.

Staging never filters or de-duplicates; repeated rows and newer versions of a
question all pass through, and the data-quality checks report them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagmart.functions.tags import tag_pieces

STAGED_QUESTION_COLUMNS = (
    "question_id", "title", "body", "accepted_answer_id", "has_accepted_answer",
    "answer_count", "comment_count", "creation_date", "favorite_count",
    "last_activity_date", "last_edit_date", "owner_user_id", "score", "tags",
    "view_count", "body_length", "title_length", "has_been_edited", "tag_count",
)


def stage_questions(posts_questions: DataFrame) -> DataFrame:
    """Staged questions: ``id`` becomes ``question_id``, tags are lower-cased,
    two never-NULL flags, character lengths and the number of tag pieces
    (empty pieces included) are added."""
    q = posts_questions
    return q.select(
        F.col("id").alias("question_id"),
        "title", "body", "accepted_answer_id",
        F.col("accepted_answer_id").isNotNull().alias("has_accepted_answer"),
        "answer_count", "comment_count", "creation_date", "favorite_count",
        "last_activity_date", "last_edit_date", "owner_user_id", "score",
        F.lower("tags").alias("tags"),
        "view_count",
        F.length("body").cast("long").alias("body_length"),
        F.length("title").cast("long").alias("title_length"),
        F.col("last_edit_date").isNotNull().alias("has_been_edited"),
        F.when(F.col("tags").isNotNull(), F.size(tag_pieces(F.col("tags"))))
        .cast("long").alias("tag_count"),
    )


def stage_answers(posts_answers: DataFrame) -> DataFrame:
    """Staged answers: ``id`` becomes ``answer_id`` and ``parent_id`` becomes
    ``question_id``."""
    return posts_answers.select(
        F.col("id").alias("answer_id"), "body", "comment_count",
        "creation_date", "last_activity_date", "last_edit_date",
        "owner_user_id", F.col("parent_id").alias("question_id"), "score",
    )


def stage_tags(tags: DataFrame) -> DataFrame:
    """Staged tags: ``id`` becomes ``tag_id`` and ``count`` becomes
    ``questions_count``; names keep their case and spaces."""
    return tags.select(
        F.col("id").alias("tag_id"), "tag_name",
        F.col("count").alias("questions_count"),
        "excerpt_post_id", "wiki_post_id",
    )


def stage_users(users: DataFrame) -> DataFrame:
    """Staged users: ``id`` becomes ``user_id`` and ``views`` becomes
    ``profile_views``."""
    return users.select(
        F.col("id").alias("user_id"), "display_name", "reputation",
        "creation_date", "last_access_date", "location", "about_me",
        F.col("views").alias("profile_views"), "up_votes", "down_votes",
    )
