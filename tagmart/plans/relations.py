"""The relations of the mart: what each is built from, and how."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tagmart.plans import analyses, marts, staging


@dataclass(frozen=True)
class Tables:
    """What a relation is built from: sources and relations by name."""
    spark: SparkSession
    find: Callable[[str], DataFrame]
    as_of: str | dt.date | None = None

    def __getitem__(self, name: str) -> DataFrame:
        return self.find(name)

    def star(self) -> DataFrame:
        return marts.star(self["fact_question"], self["dim_question"])


@dataclass(frozen=True)
class Relation:
    """A published relation. ``reads`` names the relations it must wait for;
    ``bucket_by`` keeps tables that are often joined dealt out alike."""
    name: str
    layer: str | None
    reads: tuple[str, ...]
    build: Callable[[Tables], DataFrame]
    bucket_by: tuple[str, ...] = ()


_STAR = ("dim_question", "fact_question")

RELATIONS = {r.name: r for r in (
    Relation("stg_questions", "staging", (), lambda t: staging.stage_questions(t["posts_questions"])),
    Relation("stg_answers", "staging", (), lambda t: staging.stage_answers(t["posts_answers"])),
    Relation("stg_tags", "staging", (), lambda t: staging.stage_tags(t["tags"])),
    Relation("stg_users", "staging", (), lambda t: staging.stage_users(t["users"])),
    Relation("canonical_tags", "intermediate", ("stg_questions",), lambda t: marts.canonical_tags(t["stg_questions"])),
    Relation("dim_question", "marts", ("stg_questions", "canonical_tags"),
             lambda t: marts.dim_question(t["stg_questions"]), ("question_id",)),
    Relation("fact_question", "marts", ("stg_questions",),
             lambda t: marts.fact_question(t["stg_questions"]), ("question_id",)),
    Relation("dim_tags", "marts", ("stg_tags",), lambda t: marts.dim_tags(t["stg_tags"])),
    Relation("fact_tag_daily", "marts", ("stg_questions", "stg_tags"),
             lambda t: marts.fact_tag_daily(t["stg_questions"], t["stg_tags"])),
    Relation("time_spine", "marts", (), lambda t: marts.time_spine(t.spark, as_of=t.as_of)),
    Relation("tag_acceptance", None, ("fact_tag_daily",), lambda t: analyses.tag_acceptance(t["fact_tag_daily"])),
    Relation("tag_combination_acceptance", None, _STAR, lambda t: analyses.tag_combination_acceptance(t.star())),
    Relation("yoy_answer_ratio", None, _STAR, lambda t: analyses.yoy_answer_ratio(t.star(), as_of=t.as_of)),
    Relation("yoy_acceptance_rate", None, _STAR, lambda t: analyses.yoy_acceptance_rate(t.star(), as_of=t.as_of)),
    Relation("yoy_tag_comparison", None, _STAR, lambda t: analyses.yoy_tag_comparison(t.star(), as_of=t.as_of)),
    Relation("content_length_deciles", None, _STAR, lambda t: analyses.content_length_deciles(t.star())),
    Relation("post_quality_breakdown", None, _STAR, lambda t: analyses.post_quality_breakdown(t.star())),
    Relation("engagement_quantiles", None, _STAR, lambda t: analyses.engagement_quantiles(t.star())),
)}


def levels() -> list[list[Relation]]:
    """The relations in groups: each reads only those of earlier groups."""
    depth: dict[str, int] = {}
    for relation in RELATIONS.values():  # listed after what they read
        depth[relation.name] = 1 + max((depth[name] for name in relation.reads), default=-1)
    return [[r for r in RELATIONS.values() if depth[r.name] == level] for level in range(max(depth.values()) + 1)]
