"""Approximate jobs stay within their stated error of the exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from tagmart.jobs import insights
from tagmart.jobs.inputs import Models
from tagmart.plans import marts
from tests.conftest import odd_dir, source_dir

SCALES = ["sf0.01", "odd"]


def _src(scale):
    return odd_dir() if scale == "odd" else source_dir(scale)


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_questions_per_tag(spark, scale):
    src = _src(scale)
    stg = Models(spark, src).stg_questions
    exact = {r.tag_name: r.n for r in marts.tag_pairs(stg).groupBy("tag_name")
             .agg(F.count_distinct("question_id").alias("n")).collect()}
    approx = {r.tag_name: r.approx_questions
              for r in insights.approx_tag_question_counts(spark, src).collect()}
    assert set(approx) == set(exact)
    for tag, n in exact.items():
        assert abs(approx[tag] - n) <= max(0.05 * n, 2), (tag, n, approx[tag])


@pytest.mark.parametrize("scale", SCALES)
def test_length_deciles_rank_error(spark, scale):
    src = _src(scale)
    stg = Models(spark, src).stg_questions
    out = insights.approx_length_deciles(spark, src).collect()
    for quality in ("body_length", "title_length"):
        values = sorted(r[quality] for r in stg.select(quality).collect() if r[quality] is not None)
        n = len(values)
        rows = {r.quantile: r.value for r in out if r.quality == quality}
        assert sorted(rows) == [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
        for q, v in rows.items():
            assert v in values
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n, (quality, q, v)


@pytest.mark.parametrize("scale", SCALES)
def test_top_tags_heavy_hitters(spark, scale):
    src = _src(scale)
    k = 100
    pairs = marts.tag_pairs(Models(spark, src).stg_questions)
    exact = {r.tag_name: r.n for r in pairs.groupBy("tag_name").agg(F.count("*").alias("n")).collect()}
    total = sum(exact.values())
    out = insights.approx_top_tags(spark, src, k).collect()
    assert len(out) <= k
    assert [r.approx_pairs for r in out] == sorted((r.approx_pairs for r in out), reverse=True)
    counts = sorted(exact.values(), reverse=True)
    kth = counts[min(k, len(counts)) - 1]
    listed = {r.tag_name: r.approx_pairs for r in out}
    for tag, est in listed.items():
        assert abs(est - exact[tag]) <= 0.001 * total
        assert exact[tag] >= kth - 0.002 * total
    for tag, n in exact.items():
        if n > kth + 0.002 * total:
            assert tag in listed, tag


def test_propensity_model_beats_base_rate_on_held_out_rows(spark):
    out = insights.acceptance_propensity_model(spark, source_dir("sf0.01"))
    rows = out.collect()
    ids = [r.question_id for r in rows]
    assert len(ids) == len(set(ids))
    assert all(0.0 <= r.acceptance_probability <= 1.0 for r in rows)
    train = [r for r in rows if not r.held_out]
    test = [r for r in rows if r.held_out]
    base = sum(r.has_accepted_answer for r in train) / len(train)

    def log_loss(pairs):
        eps = 1e-9
        return -sum(math.log(max(p, eps)) if y else math.log(max(1 - p, eps))
                    for y, p in pairs) / len(pairs)

    model_loss = log_loss([(r.has_accepted_answer, r.acceptance_probability) for r in test])
    base_loss = log_loss([(r.has_accepted_answer, base) for r in test])
    assert model_loss <= base_loss + 0.01, (model_loss, base_loss)


def test_propensity_model_learns_a_planted_signal(spark):
    """Made-up questions whose acceptance follows their score (with noise):
    the held-out ranking must recover it."""
    import random

    from tagmart.plans.propensity import acceptance_propensity
    from tagmart.plans.staging import stage_questions
    from tagmart.sources.schemas import declared_schema
    from tests.fixtures import ts

    rnd = random.Random(3)
    rows = []
    for i in range(3000):
        score = rnd.randint(-10, 10)
        accepted = (score + rnd.gauss(0, 3)) > 0
        created = ts("2020-01-01 00:00:00")
        rows.append((i, "t" * rnd.randint(5, 80), "b" * rnd.randint(10, 900),
                     1000 + i if accepted else None, created, score, rnd.randint(0, 5000),
                     rnd.randint(0, 4), rnd.randint(0, 5), None, created, None, 1, "a|b"))
    raw = spark.createDataFrame(rows, declared_schema("posts_questions"))
    scored = acceptance_propensity(stage_questions(raw)).where("held_out").collect()
    pos = sorted(r.acceptance_probability for r in scored if r.has_accepted_answer)
    neg = sorted(r.acceptance_probability for r in scored if not r.has_accepted_answer)
    import bisect
    wins = sum(bisect.bisect_left(neg, p) for p in pos)
    auc = wins / (len(pos) * len(neg))
    assert auc > 0.8, auc


@pytest.mark.parametrize("scale", SCALES)
def test_answer_latency_against_brute_force(spark, scale):
    src = _src(scale)
    q = insights.latest_question_versions(spark, src).toPandas()
    a = Models(spark, src).source("posts_answers").toPandas()
    a = a[a.parent_id.notna() & a.creation_date.notna()].drop_duplicates("id")
    asked = dict(zip(q.id, q.creation_date))
    first = {}
    for pid, t in zip(a.parent_id, a.creation_date):
        pid = int(pid)
        if pid in asked and t >= asked[pid]:
            first[pid] = min(first.get(pid, t), t)
    expected = {}
    for qid, created, tags in zip(q.id, q.creation_date, q.tags):
        if tags is None:
            continue
        for tag in {t for t in tags.lower().split("|") if t}:
            key = (tag, created.year)
            rec = expected.setdefault(key, [0, []])
            rec[0] += 1
            if qid in first:
                rec[1].append((first[qid] - created).total_seconds() / 3600)
    got = {(r.tag_name, r.question_year): r for r in insights.answer_latency(spark, src).collect()}
    assert set(got) == set(expected)
    for key, (n, hours) in expected.items():
        r = got[key]
        assert r.questions == n and r.answered_questions == len(hours)
        if hours:
            assert r.avg_hours_to_first_answer == pytest.approx(sum(hours) / len(hours), rel=1e-9)
            values = sorted(hours)
            below = sum(1 for h in values if h < r.approx_median_hours_to_first_answer - 1e-6)
            assert below <= 0.5 * len(values) + 1
        else:
            assert r.avg_hours_to_first_answer is None


def test_propensity_model_after_an_observation(spark):
    """A session that has observed a query can still score: nothing of the model is sent to tasks."""
    from pyspark.sql import Observation
    from pyspark.sql import functions as F
    seen = Observation("rows")
    spark.range(5).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get["n"] == 5
    assert insights.acceptance_propensity_model(spark, source_dir("sf0.001")).where("acceptance_probability is null").count() == 0
