"""Building and publishing every model."""

import tempfile

import pytest

from tagmart.jobs import analyses, build, models
from tagmart.sources.publish import schema_name
from tests.conftest import source_dir


def test_schema_names():
    assert schema_name(" staging ", "prod", "analytics") == "staging"
    assert schema_name("marts", "dev", "analytics") == "analytics_marts"
    assert schema_name(None, "prod", "analytics") == "analytics"


def test_build_publishes_every_relation(spark):
    src = source_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="warehouse-")
    out = {r.model_name: r for r in build.build_all_models(
        spark, src, target="dev", default_schema="team", as_of="2024-05-01", root=root).collect()}
    assert len(out) == 18
    assert out["stg_questions"].schema_name == "team_staging"
    assert out["canonical_tags"].schema_name == "team_intermediate"
    assert out["fact_tag_daily"].schema_name == "team_marts"
    assert out["tag_acceptance"].schema_name == "team"
    for name in ("stage_questions", "canonical_tags", "dim_question", "fact_question",
                 "fact_tag_daily", "dim_tags"):
        model = {"stage_questions": "stg_questions"}.get(name, name)
        assert out[model].row_count == getattr(models, name)(spark, src).count(), name
    for name in ("content_length_deciles", "post_quality_breakdown", "engagement_quantiles",
                 "tag_acceptance"):
        assert out[name].row_count == getattr(analyses, name)(spark, src).count(), name
    # 2008-01-01 to 2025-05-01 inclusive.
    assert out["time_spine"].row_count == 6331
    # Publishing again replaces the contents under the same names.
    again = {r.model_name: r.row_count for r in build.build_all_models(
        spark, src, target="dev", default_schema="team", as_of="2024-05-01", root=root).collect()}
    assert again == {k: v.row_count for k, v in out.items()}
    assert spark.table("team_marts.fact_question").count() == out["fact_question"].row_count


def test_prod_target_uses_layer_schemas(spark):
    src = source_dir("sf0.001")
    out = {r.model_name: r.schema_name for r in build.build_all_models(
        spark, src, target="prod", root=tempfile.mkdtemp(prefix="warehouse-")).collect()}
    assert out["stg_users"] == "staging" and out["dim_tags"] == "marts"
    assert out["yoy_answer_ratio"] == "analytics"


def test_metrics_over_published_tables_match_raw(spark):
    from tests.compare import assert_same_rows
    src = source_dir("sf0.001")
    build.build_all_models(spark, src, target="dev", default_schema="pub",
                           root=tempfile.mkdtemp(prefix="warehouse-"))
    from tagmart.jobs import metrics
    request = dict(metrics=["total_questions", "acceptance_rate", "tag_total_questions"],
                   group_by=["metric_time__year"], order_by=["metric_time__year"])
    published = metrics.published_layer(spark, "dev", "pub").query(**request).toPandas()
    raw = metrics.layer(spark, src).query(**request).toPandas()
    assert_same_rows(published, raw, ordered=True)
    by_group = dict(metrics=["total_questions", "acceptance_rate"],
                    group_by=["question__tags_group"], where="question__tag_count = 1")
    assert_same_rows(metrics.published_layer(spark, "dev", "pub").query(**by_group).toPandas(),
                     metrics.layer(spark, src).query(**by_group).toPandas())


def test_quality_report_over_published_tables(spark):
    from tagmart.jobs import quality
    src = source_dir("sf0.001")
    build.build_all_models(spark, src, target="dev", default_schema="qual",
                           root=tempfile.mkdtemp(prefix="warehouse-"))
    published = {(r.model_name, r.check_name): r.failures
                 for r in quality.published_quality_report(spark, "dev", "qual").collect()}
    raw = {(r.model_name, r.check_name): r.failures
           for r in quality.quality_report(spark, src).collect()}
    assert len(published) == 127
    # The calendar differs only by its end date; every other check agrees.
    assert {k: v for k, v in published.items() if k[0] != "time_spine"} == \
        {k: v for k, v in raw.items() if k[0] != "time_spine"}


def test_published_question_tables_join_without_a_shuffle(spark):
    from tagmart.jobs.inputs import PublishedModels
    build.build_all_models(spark, source_dir("sf0.001"), target="dev", default_schema="co",
                           root=tempfile.mkdtemp(prefix="warehouse-"))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        star = PublishedModels(spark, "dev", "co").star
        plan = star._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan
        assert "Exchange hashpartitioning(question_id" not in plan
        from tagmart.jobs.inputs import Models
        assert star.count() == Models(spark, source_dir("sf0.001")).star.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_model_jobs_publish_their_tables(spark):
    from tagmart.jobs import models
    src = source_dir("sf0.001")
    for job, table in ((models.stage_tags, "analytics_staging.stg_tags"),
                       (models.canonical_tags, "analytics_intermediate.canonical_tags"),
                       (models.fact_tag_daily, "analytics_marts.fact_tag_daily")):
        assert job(spark, src).count() == spark.table(table).count() > 0


def test_failed_write_leaves_the_published_table(spark, tmp_path):
    from pyspark.sql import functions as F

    from tagmart.sources.publish import publish_model
    good = spark.range(10)
    name = publish_model(good, "kept", "marts", str(tmp_path), bucket_by=["id"], buckets=2)
    with pytest.raises(Exception):
        publish_model(good.select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")), "kept", "marts", str(tmp_path))
    assert spark.table(name).count() == 10
    assert len(spark.table(name).inputFiles()) <= 2
