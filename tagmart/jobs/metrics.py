"""Metric-query jobs over the semantic layer of the marts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tagmart.jobs.inputs import Models
from tagmart.operators.metrics import SemanticLayer
from tagmart.plans.analyses import DEFAULT_TAGS
from tagmart.plans.semantic import semantic_layer


def layer(spark: SparkSession, source_dir: str, volumes: bool = True) -> SemanticLayer:
    """The semantic layer over models built from the raw sources. Requests that
    don't use ``question__tag_combination_volume`` are cheaper without ``volumes``."""
    m = Models(spark, source_dir)
    questions = m.dim_question if volumes else m.question_attributes
    return semantic_layer(m.fact_question, questions, m.fact_tag_daily, m.dim_tags)


def published_layer(spark: SparkSession, target: str = "dev",
                    default_schema: str = "analytics") -> SemanticLayer:
    """The semantic layer over the tables published by ``build_all_models``:
    requests read the stored daily fact and the bucketed question tables."""
    from tagmart.jobs.inputs import PublishedModels
    m = PublishedModels(spark, target, default_schema)
    return semantic_layer(m.fact_question, m.dim_question, m.fact_tag_daily, m.dim_tags)


def _tag_list(tags: Sequence[str]) -> str:
    return ", ".join("'" + t.replace("'", "''") + "'" for t in tags)


def metrics_top_tags(spark: SparkSession, source_dir: str, min_volume: int = 10000,
                     top: int = 10) -> DataFrame:
    """Top tags by tag acceptance rate among tags with a large source volume."""
    return layer(spark, source_dir, volumes=False).query(
        ["tag_total_questions", "tag_total_answers", "tag_questions_with_accepted_answer",
         "tag_acceptance_rate"],
        group_by=["tag_daily__tag_name", "tag__tag_volume"],
        where=f"tag__tag_volume > {int(min_volume)}",
        order_by=["-tag_acceptance_rate", "tag_daily__tag_name"], limit=top)


def metrics_top_combinations(spark: SparkSession, source_dir: str, min_volume: int = 1000,
                             top: int = 10) -> DataFrame:
    """Top canonical tag groups by acceptance rate among large groups."""
    group = ["question__tags_group", "question__tag_count", "question__tag_combination_volume"]
    return layer(spark, source_dir).query(
        ["total_questions", "total_answers", "acceptance_rate"], group_by=group,
        where=f"question__tag_combination_volume > {int(min_volume)}",
        order_by=["-acceptance_rate", *group], limit=top)


def _yearly_single_tags(spark, source_dir, metrics, tags):
    return layer(spark, source_dir, volumes=False).query(
        metrics,
        group_by=["question__tags_group", "metric_time__year", "question__tag_count"],
        where=f"question__tag_count = 1 and question__tags_group in ({_tag_list(tags)})",
        order_by=["metric_time__year", "question__tags_group"])


def metrics_yearly_answer_ratio(spark: SparkSession, source_dir: str,
                                tags: Sequence[str] = DEFAULT_TAGS) -> DataFrame:
    """Yearly questions, answers and answers per question for chosen single tags."""
    return _yearly_single_tags(spark, source_dir,
                               ["total_questions", "total_answers", "question_to_answer_ratio"], tags)


def metrics_yearly_acceptance(spark: SparkSession, source_dir: str,
                              tags: Sequence[str] = DEFAULT_TAGS) -> DataFrame:
    """Yearly questions and acceptance rate for chosen single tags."""
    return _yearly_single_tags(spark, source_dir, ["total_questions", "acceptance_rate"], tags)


def metrics_yearly_comparison(spark: SparkSession, source_dir: str,
                              tags: Sequence[str] = DEFAULT_TAGS) -> DataFrame:
    """Yearly questions, answers, answers per question and acceptance rate."""
    return _yearly_single_tags(
        spark, source_dir,
        ["total_questions", "total_answers", "question_to_answer_ratio", "acceptance_rate"], tags)


OUTCOME_METRICS = ["total_questions", "avg_answers_per_question", "answer_rate", "acceptance_rate"]


def metrics_by_tag_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome metrics for each number of tags on a question."""
    return layer(spark, source_dir, volumes=False).query(
        OUTCOME_METRICS, group_by=["question__tag_count"], order_by=["question__tag_count"])


def metrics_acceptance_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Questions and acceptance by tag count, year and edit flag, with all subtotals."""
    return layer(spark, source_dir, volumes=False).query(
        ["total_questions", "acceptance_rate"], subtotals=True,
        group_by=["question__tag_count", "metric_time__year", "question__has_been_edited"])


def metrics_by_edit_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome metrics for edited against unedited questions."""
    return layer(spark, source_dir, volumes=False).query(OUTCOME_METRICS, group_by=["question__has_been_edited"])


def metrics_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-question engagement averages and rates by edit flag."""
    return layer(spark, source_dir, volumes=False).query(
        ["total_questions", "avg_answers_per_question", "avg_views_per_question",
         "avg_comments_per_question", "avg_score_per_question", "answer_rate",
         "acceptance_rate"],
        group_by=["question__has_been_edited"])


QUESTION_MEASURES = ["total_questions", "total_answers", "questions_with_accepted_answer",
                     "questions_with_answers", "total_views", "total_comments", "total_score",
                     "total_favorites"]
QUESTION_RATIOS = ["acceptance_rate", "answer_rate", "avg_answers_per_question",
                   "question_to_answer_ratio", "avg_views_per_question",
                   "avg_comments_per_question", "avg_score_per_question"]
TAG_MEASURES = ["tag_total_questions", "tag_total_answers", "tag_questions_with_accepted_answer",
                "tag_questions_with_answers", "tag_total_views", "tag_total_comments",
                "tag_total_score", "tag_total_favorites"]


def metrics_question_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every question measure and ratio by month of creation."""
    return layer(spark, source_dir, volumes=False).query(
        QUESTION_MEASURES + QUESTION_RATIOS, group_by=["metric_time__month"],
        order_by=["metric_time__month"])


def metrics_tag_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every daily tag measure and both tag ratios by tag and month."""
    return layer(spark, source_dir, volumes=False).query(
        TAG_MEASURES + ["tag_acceptance_rate", "tag_question_to_answer_ratio"],
        group_by=["tag_daily__tag_name", "metric_time__month"],
        order_by=["tag_daily__tag_name", "metric_time__month"])


def metrics_tag_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly tag totals and both tag ratios for every tag."""
    return layer(spark, source_dir, volumes=False).query(
        ["tag_total_questions", "tag_total_answers", "tag_questions_with_accepted_answer",
         "tag_acceptance_rate", "tag_question_to_answer_ratio"],
        group_by=["tag_daily__tag_name", "metric_time__week"],
        order_by=["tag_daily__tag_name", "metric_time__week"])


def metrics_questions_quarterly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Questions, answer rate and acceptance rate by quarter of creation."""
    return layer(spark, source_dir, volumes=False).query(
        ["total_questions", "questions_with_answers", "questions_with_accepted_answer",
         "answer_rate", "acceptance_rate"],
        group_by=["metric_time__quarter"], order_by=["metric_time__quarter"])


def metrics_daily_questions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Questions, answers and acceptance rate per creation day."""
    return layer(spark, source_dir, volumes=False).query(
        ["total_questions", "total_answers", "acceptance_rate"],
        group_by=["metric_time__day"], order_by=["metric_time__day"])


def metrics_edited_yearly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly questions and acceptance rate of edited questions only."""
    return layer(spark, source_dir, volumes=False).query(
        ["total_questions", "acceptance_rate"], group_by=["metric_time__year"],
        where="question__has_been_edited = true", order_by=["metric_time__year"])


def metrics_by_edit_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Questions and acceptance by month of last edit."""
    return layer(spark, source_dir, volumes=False).query(
        ["total_questions", "questions_with_accepted_answer", "acceptance_rate"],
        group_by=["question__last_edit_date__month"],
        order_by=["question__last_edit_date__month"])


def metrics_tag_volume_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tag acceptance by order-of-magnitude band of the site's own tag volume:
    do widely used tags get answers accepted more often?"""
    return layer(spark, source_dir, volumes=False).query(
        ["tag_total_questions", "tag_questions_with_accepted_answer", "tag_acceptance_rate"],
        group_by=["tag__tag_volume_band"], order_by=["tag__tag_volume_band"])


def metrics_both_facts_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly question totals beside monthly tag totals."""
    return layer(spark, source_dir, volumes=False).query(
        ["total_questions", "acceptance_rate", "tag_total_questions", "tag_acceptance_rate"],
        group_by=["metric_time__month"], order_by=["metric_time__month"])


def metric_query(spark: SparkSession, source_dir: str,
                 metrics: Sequence[str] = ("total_questions", "acceptance_rate",
                                           "avg_score_per_question"),
                 group_by: Sequence[str] = ("question__tag_count", "metric_time__year"),
                 where: str | None = "question__has_accepted_answer is not null",
                 order_by: Sequence[str] = ("metric_time__year", "question__tag_count"),
                 limit: int | None = None) -> DataFrame:
    """Any request of named metrics by reachable dimensions and time grains.

    The defaults ask for questions, acceptance and average score by tag count
    and year; pass other names to ask anything the semantic models reach.
    """
    volumes = "tag_combination_volume" in " ".join([*group_by, *order_by, where or ""])
    return layer(spark, source_dir, volumes).query(list(metrics), group_by=list(group_by), where=where,
                                                   order_by=list(order_by), limit=limit)
