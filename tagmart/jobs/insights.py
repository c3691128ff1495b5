"""Jobs for current versions, reconciliations, co-occurrence, unknown tags,
approximate screens and the acceptance model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagmart.jobs.inputs import Models
from tagmart.plans import insights, staging
from tagmart.plans.propensity import acceptance_propensity


def latest_question_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current row per question id."""
    return insights.latest_question_versions(Models(spark, source_dir).source("posts_questions"))


def answer_count_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Questions whose answer counter disagrees with their answer rows."""
    m = Models(spark, source_dir)
    # Only the columns used are carried into the latest-version aggregate,
    # which Catalyst cannot prune through.
    latest = insights.latest_question_versions(
        m.source("posts_questions").select("id", "last_activity_date", "answer_count"))
    return insights.answer_count_reconciliation(latest, m.source("posts_answers"))


def tag_cooccurrence_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Questions per pair of tags that travel together."""
    return insights.tag_cooccurrence_pairs(Models(spark, source_dir).stg_questions)


def tag_volume_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each tag's source counter beside its counted questions."""
    m = Models(spark, source_dir)
    return insights.tag_volume_reconciliation(m.dim_tags, m.fact_tag_daily)


def unknown_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tags used on questions but missing from the tag table."""
    return insights.unknown_tags(Models(spark, source_dir).fact_tag_daily)


def approx_tag_question_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct questions per tag."""
    return insights.approx_tag_question_counts(Models(spark, source_dir).stg_questions)


def approx_length_deciles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate decile cut points of body and title length."""
    return insights.approx_length_deciles(Models(spark, source_dir).stg_questions)


def approx_top_tags(spark: SparkSession, source_dir: str, k: int = 100) -> DataFrame:
    """Estimated most used tags by question-tag pairs."""
    return insights.approx_top_tags(Models(spark, source_dir).stg_questions, k)


def acceptance_propensity_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every current question scored with its chance of an accepted answer."""
    latest = insights.latest_question_versions(Models(spark, source_dir).source("posts_questions"))
    return acceptance_propensity(staging.stage_questions(latest))


def answer_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours from question creation to first answer, per tag and year."""
    m = Models(spark, source_dir)
    latest = insights.latest_question_versions(
        m.source("posts_questions").select("id", "last_activity_date", "creation_date", "tags"))
    return insights.answer_latency(latest, m.source("posts_answers"))
