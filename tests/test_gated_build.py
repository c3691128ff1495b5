"""Builds in which failed checks hold relations back. Wrong rows are made up."""

import tempfile

from pyspark.sql import functions as F

from tagmart.jobs import build, gate, quality
from tagmart.sources.reader import read_source
from tests.conftest import source_dir


def run(spark, schema, change=lambda name, rows: rows):
    src = source_dir("sf0.001")
    house = build.Warehouse(spark, lambda name: change(name, gate.current_rows(spark, src, name)), default_schema=schema,
                            as_of="2024-05-01", root=tempfile.mkdtemp(prefix="warehouse-"))
    return {r.model_name: r for r in gate.Gate(house).run().collect()}


def test_clean_rows_pass_and_wrong_ones_are_set_aside(spark):
    rows = run(spark, "clean")
    assert {r.status for r in rows.values()} <= {"published", "failed", "skipped"} and len(rows) == 18
    assert rows["stg_questions"].status == rows["dim_question"].status == "published"
    assert rows["stg_questions"].failed_warnings == 1 and rows["stg_questions"].failed_errors == 0
    held = spark.table("clean_quarantine.stg_questions")
    latest = gate.current_rows(spark, source_dir("sf0.001"), "posts_questions")
    assert held.count() > 0 and held.count() + rows["stg_questions"].row_count == latest.count()
    assert held.where(F.size("failed_checks") == 0).count() == 0
    assert held.where("tags = '|' or tags = ''").count() == latest.where("tags = '|' or tags = ''").count()


def test_an_error_stops_what_depends_on_it_and_a_warning_does_not(spark):
    first = run(spark, "held")
    before = spark.table("held_marts.dim_tags").count()

    def twice(name, rows):
        return rows.unionByName(rows.limit(1)) if name == "tags" else rows
    rows = run(spark, "held", twice)
    assert (rows["stg_tags"].status, rows["stg_tags"].failed_errors) == ("failed", 2)
    for name in ("dim_tags", "fact_tag_daily", "tag_acceptance"):
        assert tuple(rows[name])[1:] == ("skipped", None, None, None)
    for name in ("stg_questions", "stg_answers", "canonical_tags", "dim_question", "fact_question", "yoy_answer_ratio"):
        assert rows[name].status == "published"
    assert rows["stg_answers"].failed_warnings > 0
    assert first["dim_tags"].status == "published" and spark.table("held_marts.dim_tags").count() == before


def test_reports_read_only_their_models(spark, tmp_path):
    read_source(spark, source_dir("sf0.001"), "tags").write.parquet(str(tmp_path / "tags.parquet"))
    assert quality.quality_report_tags(spark, str(tmp_path)).count() == 7
