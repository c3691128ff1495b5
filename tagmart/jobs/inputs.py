"""Lazily built models over one folder of source tables, shared by the jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tagmart.plans import marts, staging
from tagmart.session import pin_utc
from tagmart.sources.reader import read_source


class Models:
    """The staged sources and marts over ``source_dir``, each built on first
    use. Every attribute is a lazy DataFrame, so a job only plans (and only
    scans) what it touches."""

    def __init__(self, spark: SparkSession, source_dir: str):
        pin_utc(spark)
        self.spark = spark
        self.source_dir = source_dir

    def source(self, name: str) -> DataFrame:
        """One declared source, typed."""
        return read_source(self.spark, self.source_dir, name)

    @cached_property
    def stg_questions(self) -> DataFrame:
        return staging.stage_questions(self.source("posts_questions"))

    @cached_property
    def stg_answers(self) -> DataFrame:
        return staging.stage_answers(self.source("posts_answers"))

    @cached_property
    def stg_tags(self) -> DataFrame:
        return staging.stage_tags(self.source("tags"))

    @cached_property
    def stg_users(self) -> DataFrame:
        return staging.stage_users(self.source("users"))

    @cached_property
    def canonical_tags(self) -> DataFrame:
        return marts.canonical_tags(self.stg_questions)

    @cached_property
    def dim_question(self) -> DataFrame:
        return marts.dim_question(self.stg_questions)

    @cached_property
    def fact_question(self) -> DataFrame:
        return marts.fact_question(self.stg_questions)

    @cached_property
    def dim_tags(self) -> DataFrame:
        return marts.dim_tags(self.stg_tags)

    @cached_property
    def fact_tag_daily(self) -> DataFrame:
        return marts.fact_tag_daily(self.stg_questions, self.stg_tags)

    @cached_property
    def question_attributes(self) -> DataFrame:
        """The question dimension without group volumes, which cost a shuffle."""
        return marts.dim_question(self.stg_questions, volumes=False)

    @cached_property
    def star(self) -> DataFrame:
        return marts.star(self.fact_question, self.question_attributes)


class PublishedModels:
    """The same models read from the tables :func:`build_all_models`
    published, so queries reuse stored results (the daily fact, and the
    question fact and dimension bucketed on ``question_id``) instead of
    rebuilding them from the raw sources."""

    def __init__(self, spark: SparkSession, target: str = "dev",
                 default_schema: str = "analytics"):
        from tagmart.sources.publish import schema_name
        pin_utc(spark)
        self.spark = spark
        self.source_dir = None
        self._schema = {layer: schema_name(layer, target, default_schema)
                        for layer in ("staging", "intermediate", "marts")}

    def _table(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(f"{self._schema[layer]}.{name}")

    @property
    def stg_questions(self) -> DataFrame:
        return self._table("staging", "stg_questions")

    @property
    def stg_answers(self) -> DataFrame:
        return self._table("staging", "stg_answers")

    @property
    def stg_tags(self) -> DataFrame:
        return self._table("staging", "stg_tags")

    @property
    def stg_users(self) -> DataFrame:
        return self._table("staging", "stg_users")

    @property
    def canonical_tags(self) -> DataFrame:
        return self._table("intermediate", "canonical_tags")

    @property
    def dim_question(self) -> DataFrame:
        return self._table("marts", "dim_question")

    @property
    def fact_question(self) -> DataFrame:
        return self._table("marts", "fact_question")

    @property
    def dim_tags(self) -> DataFrame:
        return self._table("marts", "dim_tags")

    @property
    def fact_tag_daily(self) -> DataFrame:
        return self._table("marts", "fact_tag_daily")

    @property
    def star(self) -> DataFrame:
        return marts.star(self.fact_question, self.dim_question)
