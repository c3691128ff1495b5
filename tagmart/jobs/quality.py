"""Data-quality jobs: single checks, per-model reports and row quarantine."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from tagmart.jobs.inputs import Models, PublishedModels
from tagmart.operators import checks as C
from tagmart.plans import marts, quality
from tagmart.session import storage_root
from tagmart.sources.publish import schema_name
from tagmart.sources.store import SnapshotTable


# Models that take more than one pass over a source: worth storing if read more than once.
DERIVED = ("canonical_tags", "dim_question", "fact_tag_daily")


def _models(m: Models | PublishedModels, *names: str) -> dict[str, DataFrame]:
    """The named models; others, and their sources, are not touched."""
    return {name: marts.time_spine(m.spark) if name == "time_spine" else getattr(m, name) for name in names}


def _report(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return quality.model_report(name, _models(Models(spark, source_dir), *quality.models_read(name, written=False)))


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged questions with a NULL title."""
    stg = Models(spark, source_dir).stg_questions
    return C.check_not_null(stg, "title").select("question_id", "title")


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Question ids on more than one staged row."""
    return C.check_unique(Models(spark, source_dir).stg_questions, "question_id")


def check_unique_combination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated (tag_name, date_day) keys of the daily tag fact."""
    return C.check_unique_combination(Models(spark, source_dir).fact_tag_daily,
                                      ["tag_name", "date_day"])


def check_relationship(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged questions whose owner is not a known user (a warning)."""
    m = Models(spark, source_dir)
    return C.check_relationship(m.stg_questions, "owner_user_id", m.stg_users, "user_id") \
        .select("question_id", "owner_user_id")


def check_between(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged questions created before 2008-01-01 UTC."""
    stg = Models(spark, source_dir).stg_questions
    return C.check_between(stg, "creation_date", min_value=quality.EARLIEST) \
        .select("question_id", "creation_date")


def check_regex(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged tags whose name is not lower-case ASCII letters, digits, + # . -"""
    return C.check_regex(Models(spark, source_dir).stg_tags, "tag_name",
                         quality.TAG_NAME_PATTERN).select("tag_id", "tag_name")


def check_expression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily tag rows with more accepted pairs than distinct questions."""
    return C.check_expression(Models(spark, source_dir).fact_tag_daily,
                              "questions_with_accepted_answer <= total_questions") \
        .select("tag_name", "date_day", "questions_with_accepted_answer", "total_questions")


def check_equal_rowcount(spark: SparkSession, source_dir: str) -> DataFrame:
    """The question fact and dimension row counts, when they differ."""
    m = Models(spark, source_dir)
    return C.check_equal_rowcount(m.fact_question, m.question_attributes)


def check_canonical_ordering(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tag-map rows whose group is not canonical."""
    return C.check_canonical_ordering(Models(spark, source_dir).canonical_tags)


def check_tag_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tags whose daily total falls below their single-tag question rows."""
    m = Models(spark, source_dir)
    return C.check_tag_reconciliation(m.question_attributes, m.fact_tag_daily)


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every declared check of every model plus the two hand-written ones. Each
    derived model is built once, stored, and checked from there."""
    models = _models(Models(spark, source_dir), *quality.DECLARED_CHECKS)
    folder = f"{storage_root(spark)}/quality_report/{uuid.uuid4().hex}"
    for name in DERIVED:
        models[name] = SnapshotTable(spark, f"{folder}/{name}").replace(models[name])
    return quality.full_report(models)


def published_quality_report(spark: SparkSession, target: str = "dev",
                             default_schema: str = "analytics") -> DataFrame:
    """Every declared and hand-written check over the tables published by
    ``build_all_models``, instead of models rebuilt from the raw sources."""
    models = _models(PublishedModels(spark, target, default_schema), *quality.DECLARED_CHECKS)
    models["time_spine"] = spark.table(f"{schema_name('marts', target, default_schema)}.time_spine")
    return quality.full_report(models)


def quality_report_questions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 23 declared checks of the staged questions."""
    return _report(spark, source_dir, "stg_questions")


def quality_report_answers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten declared checks of the staged answers."""
    return _report(spark, source_dir, "stg_answers")


def quality_report_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twelve declared checks of the staged users."""
    return _report(spark, source_dir, "stg_users")


def quality_report_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """The seven declared checks of the staged tags."""
    return _report(spark, source_dir, "stg_tags")


def quality_report_fact_tag_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 23 declared checks of the daily tag fact."""
    return _report(spark, source_dir, "fact_tag_daily")


def question_row_violations(spark: SparkSession, source_dir: str,
                            output_root: str | None = None) -> DataFrame:
    """Quarantine staged question rows that fail a row-level check.

    Stores the failing rows (with the names of the checks they fail) as the
    quarantine table and the passing rows as the validated staged questions,
    each as a new snapshot under ``<root>/quarantine/<source key>`` and
    ``<root>/validated/<source key>`` (root defaults to the session's shared
    storage folder), and returns the quarantined rows as stored.
    """
    stg = Models(spark, source_dir).stg_questions
    root = (output_root or storage_root(spark)).rstrip("/")
    key = hashlib.md5(source_dir.rstrip("/").encode()).hexdigest()[:16]
    SnapshotTable(spark, f"{root}/validated/{key}/stg_questions").write(
        quality.question_row_passes(stg))
    return SnapshotTable(spark, f"{root}/quarantine/{key}/stg_questions").replace(
        quality.question_row_violations(stg))
