"""Semantic models and metrics of the question-and-answer marts.

Two facts share only time: the question fact (one row per question) and the
daily tag fact (one row per tag and day). Tag measures add up over days but
not over tags, since a question counts once for each of its tags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagmart.operators.metrics import Measure, Metric, SemanticLayer, SemanticModel


def question_models(fact_question: DataFrame, dim_question: DataFrame) -> list[SemanticModel]:
    """The question fact and the question dimension."""
    fact = SemanticModel(
        name="fact_question", frame=fact_question, primary_entity="question",
        entities={"question": "question_id"},
        time_dimensions={"creation_date": "creation_date"},
        default_time="creation_date",
        measures={m.name: m for m in (
            Measure("total_questions", "count_distinct", "question_id"),
            Measure("total_answers", "sum", "answer_count"),
            Measure("questions_with_accepted_answer", "count_true", "accepted_answer_id is not null"),
            Measure("questions_with_answers", "count_true", "answer_count > 0"),
            Measure("total_views", "sum", "view_count"),
            Measure("total_comments", "sum", "comment_count"),
            Measure("total_score", "sum", "score"),
            Measure("total_favorites", "sum", "favorite_count"),
        )})
    dim = SemanticModel(
        name="dim_question", frame=dim_question, primary_entity="question",
        entities={"question": "question_id", "user": "owner_user_id"},
        dimensions={c: c for c in (
            "title", "body_length", "title_length", "has_been_edited", "tag_count",
            "tags_group", "tag_combination", "tag_combination_volume",
            "has_accepted_answer")},
        time_dimensions={"last_activity_date": "last_activity_date",
                         "last_edit_date": "last_edit_date"})
    return [fact, dim]


def volume_band(col: str):
    """The order of magnitude of a positive count as its lower bound (1, 10,
    100, ...), 0 for zero or less, NULL for NULL; taken from the number of
    digits, so it is exact."""
    v = F.col(col)
    digits = F.length(v.cast("string"))
    return F.when(v <= 0, F.lit(0).cast("long")) \
        .when(v > 0, F.pow(F.lit(10), digits - 1).cast("long"))


def tag_models(fact_tag_daily: DataFrame, dim_tags: DataFrame) -> list[SemanticModel]:
    """The daily tag fact and the tag dimension."""
    fact = SemanticModel(
        name="fact_tag_daily", frame=fact_tag_daily, primary_entity="tag_daily",
        entities={"tag_daily": "tag_daily_id", "tag": "tag_id"},
        dimensions={"tag_name": "tag_name"},
        time_dimensions={"date_day": "date_day"},
        default_time="date_day",
        measures={m.name: m for m in (
            Measure("tag_total_questions", "sum", "total_questions"),
            Measure("tag_total_answers", "sum", "total_answers"),
            Measure("tag_questions_with_accepted_answer", "sum", "questions_with_accepted_answer"),
            Measure("tag_questions_with_answers", "sum", "questions_with_answers"),
            Measure("tag_total_views", "sum", "total_views"),
            Measure("tag_total_comments", "sum", "total_comments"),
            Measure("tag_total_score", "sum", "total_score"),
            Measure("tag_total_favorites", "sum", "total_favorites"),
        )})
    dim = SemanticModel(
        name="dim_tags", frame=dim_tags.withColumn("tag_volume_band", volume_band("tag_volume")),
        primary_entity="tag",
        entities={"tag": "tag_id"},
        dimensions={"tag_name": "tag_name", "tag_volume": "tag_volume",
                    "tag_volume_band": "tag_volume_band"})
    return [fact, dim]


# The published metrics: simple ones name a measure, ratios divide two
# metrics after aggregation.
METRICS = (
    Metric("total_questions", measure="total_questions"),
    Metric("total_answers", measure="total_answers"),
    Metric("questions_with_accepted_answer", measure="questions_with_accepted_answer"),
    Metric("questions_with_answers", measure="questions_with_answers"),
    Metric("total_views", measure="total_views"),
    Metric("total_comments", measure="total_comments"),
    Metric("total_score", measure="total_score"),
    Metric("total_favorites", measure="total_favorites"),
    Metric("tag_total_questions", measure="tag_total_questions"),
    Metric("tag_total_answers", measure="tag_total_answers"),
    Metric("tag_questions_with_accepted_answer", measure="tag_questions_with_accepted_answer"),
    Metric("acceptance_rate", numerator="questions_with_accepted_answer",
           denominator="total_questions"),
    Metric("question_to_answer_ratio", numerator="total_answers", denominator="total_questions"),
    Metric("avg_answers_per_question", numerator="total_answers", denominator="total_questions"),
    Metric("answer_rate", numerator="questions_with_answers", denominator="total_questions"),
    Metric("avg_views_per_question", numerator="total_views", denominator="total_questions"),
    Metric("avg_comments_per_question", numerator="total_comments", denominator="total_questions"),
    Metric("avg_score_per_question", numerator="total_score", denominator="total_questions"),
    Metric("tag_acceptance_rate", numerator="tag_questions_with_accepted_answer",
           denominator="tag_total_questions"),
    Metric("tag_question_to_answer_ratio", numerator="tag_total_answers",
           denominator="tag_total_questions"),
)


def semantic_layer(fact_question: DataFrame, dim_question: DataFrame,
                   fact_tag_daily: DataFrame, dim_tags: DataFrame) -> SemanticLayer:
    """All four semantic models with the published metrics."""
    return SemanticLayer(question_models(fact_question, dim_question)
                         + tag_models(fact_tag_daily, dim_tags), METRICS)
