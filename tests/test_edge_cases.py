"""The models on eleven hand-made rows, clean and dirty."""

import datetime as dt

import pytest

from tagmart.functions.keys import NULL_SENTINEL
from tagmart.plans import analyses, marts, staging
from tests.fixtures import edge_questions, edge_tags


@pytest.fixture(scope="module")
def stg(spark):
    return staging.stage_questions(edge_questions(spark)).cache()


def test_dim_question_groups_and_volumes(stg):
    rows = {r.question_id: r for r in marts.dim_question(stg).collect()}
    expected = {
        1: (2, "pandas|python", 2), 2: (2, "pandas|python", 2), 3: (1, "python", 3),
        4: (1, "python", 3), 5: (1, "pyspark", 2), 6: (1, "pyspark", 2), 7: (3, ".net|c#|regex", 1),
        8: (3, "python", 3), 9: (2, "sql|sql", 1), 10: (1, None, 2), 11: (None, None, 2),
    }
    for qid, (count, group, volume) in expected.items():
        r = rows[qid]
        assert (r.tag_count, r.tags_group, r.tag_combination_volume) == (count, group, volume), qid
        assert r.tag_combination == r.tags_group


def test_canonical_tags_keys(spark, stg):
    import hashlib
    canon = {r.raw_tags: r for r in marts.canonical_tags(stg).collect()}
    assert len(canon) == 8
    assert canon[""].tags_group is None
    assert canon[""].tags_group_id == hashlib.md5(NULL_SENTINEL.encode()).hexdigest()
    assert canon["pandas|python"].tags_group_id == hashlib.md5(b"pandas|python").hexdigest()
    dim = {r.question_id: r for r in marts.dim_question(stg).collect()}
    assert dim[11].tags_group_id is None
    assert dim[10].tags_group_id == canon[""].tags_group_id


def test_fact_tag_daily_pairs(spark, stg):
    ftd = marts.fact_tag_daily(stg, staging.stage_tags(edge_tags(spark))).collect()
    assert len(ftd) == 12
    day = {(r.tag_name, r.date_day.date()): r for r in ftd}
    python = day[("python", dt.date(2020, 1, 1))]
    assert (python.total_questions, python.total_answers, python.questions_with_accepted_answer,
            python.questions_with_answers) == (2, 3, 1, 2)
    empty = day[("", dt.date(2020, 1, 3))]
    assert (empty.total_questions, empty.total_answers, empty.questions_with_accepted_answer,
            empty.questions_with_answers) == (2, 2, 0, 2)
    sql = day[("sql", dt.date(2020, 1, 3))]
    assert (sql.total_questions, sql.total_answers, sql.questions_with_accepted_answer,
            sql.questions_with_answers) == (1, 4, 2, 2)
    assert all(r.total_favorites is None for r in ftd)
    assert python.tag_id == 1 and empty.tag_id is None


def test_yoy_pooled_and_gaps(spark, stg):
    star = marts.star(marts.fact_question(stg), marts.dim_question(stg))
    rows = analyses.yoy_answer_ratio(star, tags=("python", "pyspark"), as_of="2022-06-01").collect()
    assert [r.question_year for r in rows] == [2019, 2020, 2021]
    assert [r.question_to_answer_ratio for r in rows] == [3.0, 0.0, 0.5]
    assert [r.yoy_pct_change for r in rows] == [None, -1.0, None]
    per_tag = analyses.yoy_tag_comparison(star, tags=("python", "pyspark"), as_of="2022-06-01")
    python_2021 = [r for r in per_tag.collect() if r.tag == "python" and r.question_year == 2021][0]
    assert python_2021.prev_year_ratio == 3.0


def test_year_cutoff_excludes_older_years(spark, stg):
    star = marts.star(marts.fact_question(stg), marts.dim_question(stg))
    rows = analyses.yoy_answer_ratio(star, tags=("python", "pyspark"), as_of="2022-06-01",
                                     years_back=1).collect()
    assert [r.question_year for r in rows] == [2021]


def test_canonicalization_impact(spark, stg):
    r = marts.canonicalization_impact(stg, marts.canonical_tags(stg)).collect()[0]
    assert r.total_questions == 11
    assert r.distinct_raw_strings == 8
    # groups: pandas|python, python (x2 raw: 'python', '|python|'), pyspark, .net|c#|regex,
    # sql|sql, NULL
    assert r.distinct_groups == 6
    assert r.strings_collapsed == 2
    # shared groups: pandas|python (ids 1, 2) and python (ids 3, 4, 8)
    assert r.questions_regrouped == 5


def test_dim_question_matches_sql(spark):
    from tagmart.jobs.inputs import Models
    from tagmart.jobs.sql import statement
    from tests.compare import assert_same_rows, duck_frame
    from tests.conftest import source_dir
    src = source_dir("sf0.01")
    dim = marts.dim_question(Models(spark, src).stg_questions)
    assert_same_rows(dim.toPandas(), duck_frame(statement("dim_question"), src))
