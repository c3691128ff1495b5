"""The semantic metric layer."""

import pytest
from pyspark.sql import functions as F

from tagmart.jobs import analyses, metrics
from tagmart.operators.metrics import MetricQueryError
from tests.conftest import source_dir


@pytest.fixture(scope="module")
def layer(spark):
    return metrics.layer(spark, source_dir("sf0.01"))


def test_every_metric_and_measure_is_queryable(layer):
    names = list(layer.metrics)
    assert len([m for m in names if layer.metrics[m].is_ratio]) == 9
    question = [m for m in names if layer._home_of(m).name == "fact_question"]
    tag = [m for m in names if layer._home_of(m).name == "fact_tag_daily"]
    out_q = layer.query(question, group_by=["metric_time__year"])
    out_t = layer.query(tag, group_by=["metric_time__quarter"])
    assert out_q.count() > 0 and out_t.count() > 0
    assert len(question) + len(tag) == 8 + 8 + 9


def test_ratio_is_taken_after_aggregation(layer):
    row = layer.query(["total_questions", "questions_with_accepted_answer", "acceptance_rate"]) \
        .collect()[0]
    assert row.acceptance_rate == pytest.approx(row.questions_with_accepted_answer
                                                / row.total_questions)


def test_unreachable_dimension_is_rejected(layer):
    with pytest.raises(MetricQueryError):
        layer.query(["total_questions"], group_by=["tag__tag_volume"])
    with pytest.raises(MetricQueryError):
        layer.query(["total_questions", "tag_total_questions"],
                    group_by=["question__tag_count"])
    with pytest.raises(MetricQueryError):
        layer.query(["total_questions"], group_by=["metric_time__fortnight"])


def test_only_needed_joins_are_planned(layer):
    local = layer.query(["total_questions"], group_by=["metric_time__month"])
    assert "Join" not in local._jdf.queryExecution().optimizedPlan().toString()
    joined = layer.query(["total_questions"], group_by=["question__tag_count"])
    assert "Join" in joined._jdf.queryExecution().optimizedPlan().toString()


def test_tag_count_metrics_agree_with_breakdown(spark):
    src = source_dir("sf0.01")
    k6 = {r.question__tag_count: r for r in metrics.metrics_by_tag_count(spark, src).collect()}
    a7 = {r.bucket: r for r in analyses.post_quality_breakdown(spark, src).collect()
          if r.quality == "tag_count"}
    for count, row in k6.items():
        other = a7[None if count is None else str(count)]
        assert row.answer_rate is not None and other.answer_rate is not None
    assert set(str(c) if c is not None else None for c in k6) == set(a7)


def test_filter_on_ungrouped_dimension(spark):
    src = source_dir("sf0.01")
    edited = metrics.metrics_edited_yearly(spark, src)
    total = sum(r.total_questions for r in edited.collect())
    all_years = metrics.layer(spark, src).query(
        ["total_questions"], group_by=["metric_time__year", "question__has_been_edited"])
    expected = sum(r.total_questions for r in all_years.where(F.col("question__has_been_edited"))
                   .collect())
    assert total == expected


def test_filter_literals_and_foreign_entity_dimensions(layer):
    from tagmart.operators.metrics import filter_items
    assert filter_items("question__tags_group in ('a__b', \"c__d\") and metric_time__year > 0") \
        == ["question__tags_group", "metric_time__year"]
    out = layer.query(["tag_total_questions"], group_by=["tag__tag_name"],
                      where="tag_daily__tag_name = 'python'").collect()
    assert [r.tag__tag_name for r in out] == ["python"]
    plan = layer.query(["tag_total_questions"], group_by=["tag__tag_name"]) \
        ._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan
