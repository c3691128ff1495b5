"""Declared column lists and types of the raw sources.

The raw tables carry no enforced schema, so each read casts to these types at
the boundary. Undeclared columns are never read, which also keeps the Parquet
scans narrow.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

SOURCE_SCHEMAS: dict[str, str] = {
    "posts_questions": (
        "id BIGINT, title STRING, body STRING, accepted_answer_id BIGINT, "
        "creation_date TIMESTAMP, score BIGINT, view_count BIGINT, "
        "answer_count BIGINT, comment_count BIGINT, favorite_count BIGINT, "
        "last_activity_date TIMESTAMP, last_edit_date TIMESTAMP, "
        "owner_user_id BIGINT, tags STRING"),
    "posts_answers": (
        "id BIGINT, body STRING, parent_id BIGINT, creation_date TIMESTAMP, "
        "last_activity_date TIMESTAMP, last_edit_date TIMESTAMP, "
        "owner_user_id BIGINT, score BIGINT, comment_count BIGINT"),
    "users": (
        "id BIGINT, display_name STRING, reputation BIGINT, "
        "creation_date TIMESTAMP, last_access_date TIMESTAMP, location STRING, "
        "about_me STRING, views BIGINT, up_votes BIGINT, down_votes BIGINT"),
    "tags": (
        "id BIGINT, tag_name STRING, count BIGINT, excerpt_post_id BIGINT, "
        "wiki_post_id BIGINT"),
    "comments": "id BIGINT, post_id BIGINT, creation_date TIMESTAMP, text STRING, score BIGINT, user_id BIGINT",
    "badges": "id BIGINT, user_id BIGINT, date TIMESTAMP, class BIGINT",
    "votes": "id BIGINT, post_id BIGINT, creation_date TIMESTAMP, vote_type_id BIGINT",
}


def declared_schema(name: str) -> StructType:
    """The declared schema of one source as a StructType."""
    return StructType.fromDDL(SOURCE_SCHEMAS[name])
