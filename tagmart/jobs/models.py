"""Jobs that build one model from the raw sources, publish it and return its table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagmart.jobs.inputs import Models
from tagmart.plans import marts
from tagmart.plans.relations import RELATIONS
from tagmart.session import storage_root
from tagmart.sources.publish import publish_model


def published(model: DataFrame, name: str, layer: str) -> DataFrame:
    """Store ``model`` as a table in its layer's schema and read it from there.
    Tables that are bucketed stay so."""
    spark = model.sparkSession
    bucket_by = RELATIONS[name].bucket_by if name in RELATIONS else ()
    return spark.table(publish_model(model, name, layer, f"{storage_root(spark)}/warehouse", bucket_by=bucket_by))


def stage_questions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged questions (every raw row, renamed and derived columns)."""
    return published(Models(spark, source_dir).stg_questions, "stg_questions", "staging")


def stage_answers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged answers with renamed keys."""
    return published(Models(spark, source_dir).stg_answers, "stg_answers", "staging")


def stage_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged tags with renamed columns, names as delivered."""
    return published(Models(spark, source_dir).stg_tags, "stg_tags", "staging")


def stage_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged users with renamed columns."""
    return published(Models(spark, source_dir).stg_users, "stg_users", "staging")


def canonical_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tag-string map: each distinct raw string with its canonical group."""
    return published(Models(spark, source_dir).canonical_tags, "canonical_tags", "intermediate")


def dim_question(spark: SparkSession, source_dir: str) -> DataFrame:
    """The question dimension with canonical groups and group volumes."""
    return published(Models(spark, source_dir).dim_question, "dim_question", "marts")


def fact_question(spark: SparkSession, source_dir: str) -> DataFrame:
    """The narrow question fact."""
    return published(Models(spark, source_dir).fact_question, "fact_question", "marts")


def dim_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tag dimension."""
    return published(Models(spark, source_dir).dim_tags, "dim_tags", "marts")


def fact_tag_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily tag fact."""
    return published(Models(spark, source_dir).fact_tag_daily, "fact_tag_daily", "marts")


def canonicalization_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row summary of what tag canonicalisation collapses."""
    m = Models(spark, source_dir)
    return marts.canonicalization_impact(m.stg_questions, m.canonical_tags)


def read_source_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Comments, typed: what they belong to and when they came."""
    return Models(spark, source_dir).source("comments").select("id", "post_id", "creation_date")


def read_source_votes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Votes, typed: what they belong to."""
    return Models(spark, source_dir).source("votes").select("id", "post_id")


def read_source_badges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Badges, typed: whose they are and since when."""
    return Models(spark, source_dir).source("badges").select("id", "user_id", "date")
