"""Build the relations behind a gate: what fails its checks is not published,
and neither is anything that reads it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tagmart.jobs.build import DEFAULT_THREADS, Warehouse
from tagmart.operators.checks import expression, row_violations
from tagmart.plans import quality
from tagmart.plans.insights import latest_question_versions
from tagmart.plans.relations import RELATIONS, Relation, Tables
from tagmart.sources.publish import publish_model
from tagmart.sources.reader import read_source

# A question without any tag has no group and no place in the daily fact.
TAGGED = expression("tagged", "exists(split(tags, '[|]'), tag -> tag <> '')")


def current_rows(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A source without repeated rows and older versions."""
    rows = read_source(spark, source_dir, name)
    if name == "posts_questions":
        return latest_question_versions(rows)
    return rows.dropDuplicates(["id"]) if name == "posts_answers" else rows


class Gate:
    """One gated build: the versions written so far, and what became of them."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.versions: dict[str, str] = {}
        self.models: dict[str, DataFrame] = {}
        self.results: dict[str, tuple] = {}
        self.tables = Tables(warehouse.spark, lambda name: self.models[name] if name in RELATIONS else warehouse.sources(name),
                             warehouse.tables.as_of)

    def status(self, name: str) -> str | None:
        return self.results[name][1] if name in self.results else None

    def write(self, relation: Relation) -> None:
        """Store a version that readers don't see yet. Staged rows that fail a
        row-level check go to the quarantine instead."""
        house = self.warehouse
        rows = relation.build(self.tables)
        if relation.layer == "staging":
            checks = [*quality.DECLARED_CHECKS[relation.name], *([TAGGED] if relation.name == "stg_questions" else [])]
            publish_model(row_violations(rows, checks, rows.columns), relation.name, "quarantine", house.root,
                          house.target, house.default_schema)
            rows = quality.row_passes(rows, checks)
        self.versions[relation.name] = house.write(relation, rows)
        self.models[relation.name] = house.spark.table(f"{house.schema(relation)}.{self.versions[relation.name]}")

    def judge(self, relation: Relation) -> None:
        """Run the relation's checks and publish it unless an error-level one fails."""
        failed = {"fail": 0, "warn": 0}
        if relation.name in quality.DECLARED_CHECKS:
            for row in quality.model_report(relation.name, self.models, written=True).collect():
                if row["status"] in failed:
                    failed[row["status"]] += 1
        if not failed["fail"]:
            self.warehouse.show(relation, self.versions[relation.name])
        self.results[relation.name] = (relation.name, "failed" if failed["fail"] else "published",
                                       self.models[relation.name].count(), failed["fail"], failed["warn"])

    def run(self) -> DataFrame:
        while len(self.results) < len(RELATIONS):
            done = len(self.results) + len(self.models)
            for relation in RELATIONS.values():  # listed after what they read
                if relation.name not in self.results and any(self.status(r) in ("failed", "skipped") for r in relation.reads):
                    self.results[relation.name] = (relation.name, "skipped", None, None, None)
            open_ = [r for r in RELATIONS.values() if r.name not in self.results]
            self.warehouse.side_by_side(self.write, [
                r for r in open_ if r.name not in self.models and all(self.status(n) == "published" for n in r.reads)])
            # Some checks compare two models: they wait for the other one, unless it is skipped.
            self.warehouse.side_by_side(self.judge, [r for r in open_ if r.name in self.models and all(
                n in self.models or self.status(n) for n in self._compared(r.name))])
            if len(self.results) + len(self.models) == done:
                raise RuntimeError("relations wait for each other's checks")
        return self.warehouse.spark.createDataFrame(
            [self.results[name] for name in RELATIONS],
            "model_name string, status string, row_count bigint, failed_errors bigint, failed_warnings bigint")

    def _compared(self, name: str) -> set[str]:
        return quality.models_read(name) if name in quality.DECLARED_CHECKS else set()


def gated_build(spark: SparkSession, source_dir: str, target: str = "dev", default_schema: str = "analytics",
                as_of: str | dt.date | None = None, root: str | None = None, threads: int = DEFAULT_THREADS) -> DataFrame:
    """Build every relation from clean rows, and publish only what passes.

    Repeated rows and older versions of questions are left out, and staged rows
    that fail a row-level check are put into the quarantine schema with the names
    of the checks. Each relation is written, checked and only then published. A
    failed error-level check holds it back, together with all that read it; they
    keep what was published before. Warnings are only counted. One row per relation:
    ``status`` (published, failed or skipped), rows, failed errors and warnings.
    """
    return Gate(Warehouse(spark, lambda name: current_rows(spark, source_dir, name), target, default_schema, as_of,
                          root, threads)).run()
