"""Build, refresh and gate the published relations in dependency order."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmart.jobs.refresh import REFRESH_ORDER, source_version
from tagmart.plans.insights import latest_question_versions
from tagmart.plans.refresh import monthly_differences, replace_months
from tagmart.plans.relations import RELATIONS, Relation, Tables, levels
from tagmart.session import pin_utc, storage_root
from tagmart.sources.publish import (publish_model, schema_name, show_version, version_property,
                                     write_version)
from tagmart.sources.reader import read_source
from tagmart.sources.store import SnapshotTable

# Relations published side by side within one level of the dependency order.
DEFAULT_THREADS = 4
COUNTS = "schema_name string, model_name string, row_count bigint"

Sources = Callable[[str], DataFrame]


class Warehouse:
    """Where the relations of one target are published, and what they read:
    other relations from their published tables, sources from ``sources``."""

    def __init__(self, spark: SparkSession, sources: Sources, target: str = "dev", default_schema: str = "analytics",
                 as_of: str | dt.date | None = None, root: str | None = None, threads: int = DEFAULT_THREADS):
        pin_utc(spark)
        self.spark, self.sources = spark, sources
        self.target, self.default_schema = target, default_schema
        self.root = root or f"{storage_root(spark)}/warehouse"
        self.threads = max(1, threads)
        self.tables = Tables(spark, self._find, as_of)

    def schema(self, relation: Relation) -> str:
        return schema_name(relation.layer, self.target, self.default_schema)

    def qualified(self, relation: Relation) -> str:
        return f"{self.schema(relation)}.{relation.name}"

    def _find(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(RELATIONS[name])) if name in RELATIONS else self.sources(name)

    def publish(self, relation: Relation, rows: DataFrame | None = None, **properties: str) -> None:
        publish_model(relation.build(self.tables) if rows is None else rows, relation.name, relation.layer, self.root,
                      self.target, self.default_schema, bucket_by=relation.bucket_by, properties=properties)

    def write(self, relation: Relation, rows: DataFrame) -> str:
        """Store a version that isn't shown yet."""
        return write_version(rows, relation.name, self.schema(relation), self.root, relation.bucket_by)

    def show(self, relation: Relation, version: str) -> None:
        show_version(self.spark, version, relation.name, self.schema(relation))

    def side_by_side(self, work: Callable, items: Iterable) -> list:
        with ThreadPoolExecutor(max_workers=self.threads) as pool:
            return list(pool.map(work, items))

    def count(self, relation: Relation) -> int:
        return self.spark.table(self.qualified(relation)).count() \
            if self.spark.catalog.tableExists(self.qualified(relation)) else 0


def build_relations(warehouse: Warehouse) -> DataFrame:
    """Publish every relation level by level: each starts from the stored rows
    of earlier levels, and those of one level are written by concurrent jobs.
    Returns each relation's schema and row count."""
    for level in levels():
        warehouse.side_by_side(warehouse.publish, level)
    rows = [(warehouse.schema(r), r.name, warehouse.count(r)) for r in RELATIONS.values()]
    return warehouse.spark.createDataFrame(rows, COUNTS)


def build_all_models(spark: SparkSession, source_dir: str, target: str = "dev",
                     default_schema: str = "analytics", as_of: str | dt.date | None = None,
                     root: str | None = None, threads: int = DEFAULT_THREADS) -> DataFrame:
    """Publish staging, intermediate and mart models, then the analyses; one row
    per relation with its schema and row count. The question fact and dimension
    are stored bucketed on ``question_id``, so the analyses pair them without a
    shuffle."""
    return build_relations(Warehouse(spark, lambda name: read_source(spark, source_dir, name), target, default_schema,
                                     as_of, root, threads))


def refresh_relations(warehouse: Warehouse) -> DataFrame:
    """Bring all published relations up to date with their sources.

    The tag-string map, the question dimension and the question fact are
    refreshed from the questions of the last days and merged into their
    published tables; all others follow from their own inputs. Relations that
    were never published are built. One row per relation: rows before and after.

    A refreshed table is noted together with the state of the source it has
    taken in. So a run that stopped half-way can start again without merging the
    same rows twice, and a run over unchanged questions merges nothing.
    """
    before = dict(zip(RELATIONS, warehouse.side_by_side(warehouse.count, RELATIONS.values())))
    refreshers = {name: refresher for name, _, refresher in REFRESH_ORDER}
    state: list[str] = []

    def bring_up(relation: Relation) -> None:
        name = warehouse.qualified(relation)
        if relation.name not in refreshers:
            return warehouse.publish(relation)
        if version_property(warehouse.spark, name, "questions") == state[0]:
            return None
        rows = None
        if warehouse.spark.catalog.tableExists(name):
            rows, _ = refreshers[relation.name](warehouse.tables[relation.name], warehouse.tables["stg_questions"])
        return warehouse.publish(relation, rows, questions=state[0])

    for level in levels():
        warehouse.side_by_side(bring_up, level)
        if not state:
            state.append(source_version(warehouse.tables["stg_questions"]))
    rows = [(warehouse.schema(r), r.name, before[r.name], warehouse.count(r)) for r in RELATIONS.values()]
    return warehouse.spark.createDataFrame(
        rows, "schema_name string, model_name string, rows_before bigint, rows_after bigint")


def refresh_published_models(spark: SparkSession, source_dir: str, target: str = "dev",
                             default_schema: str = "analytics", as_of: str | dt.date | None = None,
                             root: str | None = None, threads: int = DEFAULT_THREADS) -> DataFrame:
    """Refresh in place what :func:`build_all_models` published once rows have
    arrived; see :func:`refresh_relations`."""
    return refresh_relations(Warehouse(spark, lambda name: read_source(spark, source_dir, name), target, default_schema,
                                       as_of, root, threads))


def repair_published_facts(spark: SparkSession, source_dir: str, target: str = "dev",
                           default_schema: str = "analytics", root: str | None = None) -> DataFrame:
    """Find and mend what lookback refreshes miss in the published question and daily
    tag facts: later votes, views, edits and retagging of old questions.

    Both are compared with what the newest versions of all questions give. One row per
    fact and month with a difference: rows added, removed and changed. Only the rows of
    these months are replaced; a fact never published is built. Each fact is switched over in one step, so a stopped
    repair can start again; a second one finds nothing.
    """
    def sources(name: str) -> DataFrame:
        rows = read_source(spark, source_dir, name)
        return latest_question_versions(rows) if name == "posts_questions" else rows

    warehouse = Warehouse(spark, sources, target, default_schema, root=root)
    staged = {name: RELATIONS[name].build(Tables(spark, sources)) for name in ("stg_questions", "stg_tags")}
    found = []
    for name, keys, time_col in (("fact_question", ["question_id"], "creation_date"),
                                 ("fact_tag_daily", ["tag_name", "date_day"], "date_day")):
        after = RELATIONS[name].build(Tables(spark, staged.__getitem__))
        before = warehouse.tables[name] if spark.catalog.tableExists(warehouse.qualified(RELATIONS[name])) else after.limit(0)
        months = SnapshotTable(spark, f"{warehouse.root}/repairs/{name}").replace(
            monthly_differences(before, after, keys, time_col))
        if not months.isEmpty():
            warehouse.publish(RELATIONS[name], replace_months(before, after, months, time_col))
        found.append(months.select(F.lit(name).alias("model_name"), "*"))
    return found[0].unionByName(found[1])
