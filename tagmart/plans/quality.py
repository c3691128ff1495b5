"""The declared data-quality checks of every model, and their reports.

125 declared checks over ten models, plus two hand-written ones (canonical
ordering of the tag map, and the reconciliation of single-tag questions
against the daily fact). Three foreign-key checks only warn.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from tagmart.operators import checks as C
from tagmart.operators.checks import (
    equal_rowcount, expression, minimum, not_null, regex, relationship, unique,
    unique_combination)

EARLIEST = dt.datetime(2008, 1, 1)

# A lower-case tag name: ASCII letters, digits and + # . -
TAG_NAME_PATTERN = r"[a-z0-9+#.-]+"
# A canonical group: non-empty pieces joined by single separators.
TAGS_GROUP_PATTERN = r"[^|]+([|][^|]+)*"

ACCEPTED_FLAG = "has_accepted_answer = (accepted_answer_id is not null)"
EDITED_FLAG = "has_been_edited = (last_edit_date is not null)"

DECLARED_CHECKS: dict[str, list[C.CheckSpec]] = {
    "stg_questions": [
        *[not_null(c) for c in ("question_id", "title", "has_accepted_answer", "answer_count",
                                "comment_count", "creation_date", "score", "tags", "view_count",
                                "title_length", "has_been_edited", "tag_count")],
        unique("question_id"),
        relationship("owner_user_id", "stg_users", "user_id", severity="warn"),
        *[minimum(c, 0) for c in ("answer_count", "comment_count", "favorite_count", "view_count")],
        minimum("title_length", 1), minimum("tag_count", 1), minimum("creation_date", EARLIEST),
        expression("accepted_flag", ACCEPTED_FLAG),
        expression("edited_flag", EDITED_FLAG),
    ],
    "stg_answers": [
        *[not_null(c) for c in ("answer_id", "comment_count", "creation_date", "question_id",
                                "score")],
        unique("answer_id"),
        relationship("owner_user_id", "stg_users", "user_id", severity="warn"),
        relationship("question_id", "stg_questions", "question_id", severity="warn"),
        minimum("comment_count", 0), minimum("creation_date", EARLIEST),
    ],
    "stg_tags": [
        *[not_null(c) for c in ("tag_id", "tag_name", "questions_count")],
        unique("tag_id"), unique("tag_name"),
        regex("tag_name", TAG_NAME_PATTERN),
        minimum("questions_count", 0),
    ],
    "stg_users": [
        *[not_null(c) for c in ("user_id", "reputation", "creation_date", "profile_views",
                                "up_votes", "down_votes")],
        unique("user_id"),
        minimum("reputation", 1), minimum("creation_date", EARLIEST),
        *[minimum(c, 0) for c in ("profile_views", "up_votes", "down_votes")],
    ],
    "canonical_tags": [
        *[not_null(c) for c in ("raw_tags", "tags_group", "tag_combination", "tags_group_id")],
        unique("raw_tags"),
        regex("tags_group", TAGS_GROUP_PATTERN),
        expression("combination_equals_group", "tag_combination = tags_group"),
    ],
    "dim_question": [
        *[not_null(c) for c in ("question_id", "title", "title_length", "has_been_edited",
                                "tag_count", "tags_group", "tag_combination", "tags_group_id",
                                "tag_combination_volume", "has_accepted_answer", "creation_date")],
        unique("question_id"),
        relationship("question_id", "fact_question", "question_id"),
        minimum("title_length", 1), minimum("tag_count", 1),
        minimum("tag_combination_volume", 1), minimum("creation_date", EARLIEST),
        expression("accepted_flag", ACCEPTED_FLAG),
        expression("edited_flag", EDITED_FLAG),
        expression("combination_equals_group", "tag_combination = tags_group"),
    ],
    "dim_tags": [
        *[not_null(c) for c in ("tag_id", "tag_name", "tag_volume")],
        unique("tag_id"), unique("tag_name"),
        minimum("tag_volume", 0),
    ],
    "fact_question": [
        *[not_null(c) for c in ("question_id", "creation_date", "score", "view_count",
                                "answer_count", "comment_count")],
        unique("question_id"),
        relationship("question_id", "dim_question", "question_id"),
        minimum("creation_date", EARLIEST),
        *[minimum(c, 0) for c in ("view_count", "answer_count", "comment_count", "favorite_count")],
        equal_rowcount("dim_question"),
    ],
    "fact_tag_daily": [
        *[not_null(c) for c in ("tag_daily_id", "tag_name", "date_day", "total_questions",
                                "total_answers", "questions_with_accepted_answer",
                                "questions_with_answers", "total_views", "total_comments",
                                "total_score")],
        unique("tag_daily_id"),
        unique_combination("tag_name", "date_day"),
        minimum("date_day", EARLIEST), minimum("total_questions", 1),
        *[minimum(c, 0) for c in ("total_answers", "questions_with_accepted_answer",
                                  "questions_with_answers", "total_views", "total_comments",
                                  "total_favorites")],
        expression("accepted_le_questions", "questions_with_accepted_answer <= total_questions"),
        expression("answered_le_questions", "questions_with_answers <= total_questions"),
        expression("answers_ge_answered", "total_answers >= questions_with_answers"),
    ],
    "time_spine": [
        not_null("date_day"), unique("date_day"), minimum("date_day", EARLIEST.date()),
    ],
}


# Checks of a model that take more than a rule: what else they read, and the rows that fail.
WRITTEN_CHECKS = {
    "canonical_tags": ("canonical_ordering", (), lambda m: C.check_canonical_ordering(m["canonical_tags"])),
    "fact_tag_daily": ("single_tag_reconciliation", ("dim_question",),
                       lambda m: C.check_tag_reconciliation(m["dim_question"], m["fact_tag_daily"])),
}


def other_model(check: C.CheckSpec) -> str | None:
    """The model that a check compares its own with."""
    return {"relationship": lambda: check.args[1], "equal_rowcount": lambda: check.args[0]}.get(check.kind, lambda: None)()


def models_read(model_name: str, written: bool = True) -> set[str]:
    """The model and all others that its checks read."""
    others = {other_model(check) for check in DECLARED_CHECKS[model_name]} - {None}
    return {model_name, *others, *(WRITTEN_CHECKS.get(model_name, (None, ()))[1] if written else ())}


def model_report(model_name: str, models: Mapping[str, DataFrame], written: bool = False) -> DataFrame:
    """Run the declared checks of one model, and its ``written`` one if asked
    for. Checks that read a model missing from ``models`` are left out."""
    declared = [c for c in DECLARED_CHECKS[model_name] if other_model(c) is None or other_model(c) in models]
    extra = {}
    if written and model_name in WRITTEN_CHECKS:
        name, reads, violations = WRITTEN_CHECKS[model_name]
        if all(other in models for other in reads):
            extra[name] = ("error", violations(models))
    return C.run_checks(model_name, models[model_name], declared, models, extra)


def full_report(models: Mapping[str, DataFrame]) -> DataFrame:
    """All 127 checks, one row each."""
    return reduce(DataFrame.unionByName, [model_report(name, models, written=True) for name in DECLARED_CHECKS])


def question_row_violations(stg_questions: DataFrame) -> DataFrame:
    """Staged question rows failing any row-level declared check, with the
    sorted names of the checks they fail."""
    return C.row_violations(stg_questions, DECLARED_CHECKS["stg_questions"],
                            ["question_id", "last_activity_date"])


def row_passes(staged: DataFrame, checks: Sequence[C.CheckSpec]) -> DataFrame:
    """Rows that pass every row-level check."""
    return staged.where(~reduce(lambda a, b: a | b, [c.violation() for c in checks if c.row_level]))


def question_row_passes(stg_questions: DataFrame) -> DataFrame:
    """Staged question rows that pass every row-level declared check."""
    return row_passes(stg_questions, DECLARED_CHECKS["stg_questions"])
