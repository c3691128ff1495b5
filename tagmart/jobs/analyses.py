"""Jobs that run one analysis over models built from the raw sources."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tagmart.jobs.inputs import Models
from tagmart.plans import analyses
from tagmart.plans.analyses import DEFAULT_TAGS


def tag_acceptance(spark: SparkSession, source_dir: str, min_questions: int = 10000,
                   ascending: bool = False) -> DataFrame:
    """Tags ranked by acceptance rate, above a question threshold."""
    return analyses.tag_acceptance(Models(spark, source_dir).fact_tag_daily,
                                   min_questions, ascending)


def tag_combination_acceptance(spark: SparkSession, source_dir: str,
                               min_questions: int = 1000) -> DataFrame:
    """Canonical tag combinations ranked by acceptance rate."""
    return analyses.tag_combination_acceptance(Models(spark, source_dir).star, min_questions)


def yoy_answer_ratio(spark: SparkSession, source_dir: str,
                     tags: Sequence[str] = DEFAULT_TAGS,
                     as_of: str | dt.date | None = None, years_back: int = 15) -> DataFrame:
    """Year-over-year answers per question for the chosen single tags, pooled."""
    return analyses.yoy_answer_ratio(Models(spark, source_dir).star, tags, as_of, years_back)


def yoy_acceptance_rate(spark: SparkSession, source_dir: str,
                        tags: Sequence[str] = DEFAULT_TAGS,
                        as_of: str | dt.date | None = None, years_back: int = 15) -> DataFrame:
    """Year-over-year acceptance rate for the chosen single tags, pooled."""
    return analyses.yoy_acceptance_rate(Models(spark, source_dir).star, tags, as_of, years_back)


def yoy_tag_comparison(spark: SparkSession, source_dir: str,
                       tags: Sequence[str] = DEFAULT_TAGS,
                       as_of: str | dt.date | None = None, years_back: int = 15) -> DataFrame:
    """Year-over-year answers and acceptance per chosen single tag."""
    return analyses.yoy_tag_comparison(Models(spark, source_dir).star, tags, as_of, years_back)


def content_length_deciles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome profile over deciles of body and title length."""
    return analyses.content_length_deciles(Models(spark, source_dir).star)


def post_quality_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome profile by tag count and by edit flag."""
    return analyses.post_quality_breakdown(Models(spark, source_dir).star)


def engagement_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome profile over buckets of comments, score and views."""
    return analyses.engagement_quantiles(Models(spark, source_dir).star)
