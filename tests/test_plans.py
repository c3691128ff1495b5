"""Plan shape: no Python in the hot paths, no single-task exchange over fact
rows, and literal bounds pushed down to the scans."""

import pytest

from tagmart.jobs.inputs import Models
from tests.conftest import source_dir
from tests.jobs_index import all_jobs

NO_PYTHON = ["fact_tag_daily", "dim_question", "tag_acceptance", "content_length_deciles",
             "engagement_quantiles", "metrics_top_tags", "metrics_question_catalog",
             "tag_cooccurrence_pairs", "quality_report_questions", "canonicalization_impact"]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NO_PYTHON)
def test_no_python_evaluation(spark, name):
    plan = physical(all_jobs()[name](spark, source_dir("sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, (name, node)


@pytest.mark.parametrize("name", ["fact_tag_daily", "dim_question", "canonical_tags",
                                  "tag_cooccurrence_pairs", "metrics_tag_catalog"])
def test_no_single_partition_exchange(spark, name):
    plan = physical(all_jobs()[name](spark, source_dir("sf0.01")))
    assert "SinglePartition" not in plan, name


def test_year_bound_reaches_the_scan(spark):
    plan = physical(all_jobs()["yoy_answer_ratio"](spark, source_dir("sf0.01")))
    assert "GreaterThanOrEqual(creation_date" in plan


def test_scans_read_only_needed_columns(spark):
    plan = physical(Models(spark, source_dir("sf0.01")).fact_tag_daily)
    scans = [line for line in plan.splitlines() if "posts_questions" in line and "ReadSchema" in line]
    assert scans and all("body" not in s and "title" not in s for s in scans)


@pytest.mark.parametrize("name", ["yoy_answer_ratio", "metrics_by_tag_count",
                                  "metrics_top_combinations", "check_tag_reconciliation",
                                  "answer_count_reconciliation", "answer_latency",
                                  "tag_combination_acceptance", "post_quality_breakdown"])
def test_queries_without_lengths_skip_the_body(spark, name):
    import re
    plan = physical(all_jobs()[name](spark, source_dir("sf0.01")))
    scans = [line for line in plan.splitlines() if "posts_questions.parquet" in line]
    assert scans
    assert not any(re.search(r"ReadSchema: struct<[^>]*\bbody:", s) for s in scans), name


def test_questions_are_scanned_only_as_often_as_needed(spark):
    assert physical(all_jobs()["yoy_answer_ratio"](spark, source_dir("sf0.01"))).count("ReadSchema") == 2
    assert physical(Models(spark, source_dir("sf0.01")).dim_question).count("ReadSchema") == 2
