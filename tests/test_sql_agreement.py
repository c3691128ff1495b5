"""Every job that has a SQL statement agrees with it at sf0.01."""

import pytest

from tagmart.jobs.sql import available, statement
from tests.compare import assert_same_rows, duck_frame, spark_frame
from tests.conftest import odd_dir, source_dir

# Jobs whose row order is part of the result.
ORDERED = {"tag_acceptance", "tag_combination_acceptance", "yoy_answer_ratio",
           "yoy_acceptance_rate", "yoy_tag_comparison", "content_length_deciles",
           "post_quality_breakdown", "engagement_quantiles", "metrics_top_tags",
           "metrics_top_combinations", "metrics_yearly_answer_ratio",
           "metrics_yearly_acceptance", "metrics_yearly_comparison", "metrics_by_tag_count",
           "metrics_question_catalog", "metrics_tag_catalog", "metrics_tag_weekly",
           "metrics_questions_quarterly", "metrics_daily_questions", "metrics_edited_yearly",
           "metrics_by_edit_month", "metrics_both_facts_monthly", "unknown_tags",
           "metrics_tag_volume_bands"}


def registered_jobs():
    from tests.jobs_index import all_jobs
    return all_jobs()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_sql(spark, name, scale):
    jobs = registered_jobs()
    assert name in jobs, f"no job named {name}"
    src = odd_dir() if scale == "odd" else source_dir(scale)
    actual = spark_frame(jobs[name](spark, src))
    expected = duck_frame(statement(name), src)
    assert_same_rows(actual, expected, ordered=name in ORDERED)
