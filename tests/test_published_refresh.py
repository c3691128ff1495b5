"""Refreshing the published relations in place."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tagmart.functions.time import utc_instant
from tagmart.jobs import build, refresh
from tagmart.plans.relations import RELATIONS
from tagmart.sources.reader import read_source
from tests.compare import assert_same_rows
from tests.conftest import source_dir

CUTOFF = "2020-01-01 00:00:00"


def warehouse(spark, schema, until=None, root=None):
    src = source_dir("sf0.001")

    def sources(name):
        rows = read_source(spark, src, name)
        return rows.where(F.col("creation_date") < utc_instant(until)) if until and name == "posts_questions" else rows
    return build.Warehouse(spark, sources, default_schema=schema, as_of="2024-05-01",
                           root=root or tempfile.mkdtemp(prefix="warehouse-"))


def contents(house):
    return {name: house.tables[name].toPandas() for name in RELATIONS}


def assert_same_tables(a, b):
    for name in RELATIONS:
        assert_same_rows(a[name], b[name])


def test_refresh_takes_in_new_questions(spark):
    src = source_dir("sf0.001")
    build.build_relations(warehouse(spark, "fresh", CUTOFF))
    house = warehouse(spark, "fresh")
    rows = {r.model_name: r for r in build.refresh_relations(house).collect()}
    assert rows["fact_question"].rows_before < rows["fact_question"].rows_after
    for name in ("canonical_tags", "dim_question", "fact_question"):
        assert_same_rows(house.tables[name].toPandas(), getattr(refresh, f"refresh_{name}")(spark, src, CUTOFF).toPandas())
    # All others equal a full build.
    whole = warehouse(spark, "whole")
    build.build_relations(whole)
    for name in ("stg_questions", "stg_users", "dim_tags", "fact_tag_daily", "time_spine", "tag_acceptance"):
        assert_same_rows(house.tables[name].toPandas(), whole.tables[name].toPandas())
    done = contents(house)
    again = build.refresh_relations(house).collect()
    assert all(r.rows_before == r.rows_after for r in again)
    assert_same_tables(contents(house), done)


def test_stopped_refresh_goes_on(spark, monkeypatch):
    """Rows may arrive in steps, and a run may stop after any relation."""
    runs = {}
    for schema in ("steady", "stopped"):
        build.build_relations(warehouse(spark, schema, CUTOFF))
        build.refresh_relations(warehouse(spark, schema, "2021-06-01 00:00:00"))
        house = runs[schema] = warehouse(spark, schema)
        if schema == "stopped":
            for last in ("stg_questions", "fact_question", "dim_question"):
                publish = house.publish

                def fails(relation, *args, **kwargs):
                    if relation.name == last:
                        raise OSError("made to fail")
                    return publish(relation, *args, **kwargs)
                with monkeypatch.context() as patch:
                    patch.setattr(house, "publish", fails)
                    with pytest.raises(OSError):
                        build.refresh_relations(house)
        build.refresh_relations(house)
    assert_same_tables(contents(runs["stopped"]), contents(runs["steady"]))
