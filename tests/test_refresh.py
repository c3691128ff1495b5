"""Laws of the lookback refresh and the keyed merge."""

import datetime as dt

from pyspark.sql import functions as F

from tagmart.functions.time import utc_instant
from tagmart.jobs import refresh as refresh_jobs
from tagmart.jobs.inputs import Models
from tagmart.plans import marts, refresh
from tests.compare import assert_same_rows
from tests.conftest import source_dir


def _rows(df):
    return df.toPandas()


def test_merge_is_idempotent_and_empty_delta_returns_target(spark):
    t = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "question_id long, v string")
    d = spark.createDataFrame([(2, "c"), (2, "c2"), (3, "d")], "question_id long, v string")
    once = refresh.merge_upsert(t, d, "question_id")
    twice = refresh.merge_upsert(once, d, "question_id")
    assert_same_rows(_rows(once), _rows(twice))
    assert sorted((r.question_id or 0, r.v) for r in once.collect()) == \
        [(0, "n"), (1, "a"), (2, "c"), (2, "c2"), (3, "d")]
    assert_same_rows(_rows(refresh.merge_upsert(t, d.limit(0), "question_id")), _rows(t))


def test_lookback_without_bound_takes_everything(spark):
    stg = Models(spark, source_dir("sf0.01")).stg_questions
    empty = stg.limit(0)
    assert refresh.lookback_delta(stg, empty, ["creation_date"]).count() == stg.count()


def test_refresh_equals_rebuild_when_changes_fall_in_window(spark):
    stg = Models(spark, source_dir("sf0.01")).stg_questions
    newest = stg.agg(F.max("creation_date")).first()[0]
    cutoff = newest - dt.timedelta(days=1)
    before = stg.where(F.col("creation_date") < utc_instant(cutoff))
    # Only rows created after the cutoff are new, all within the lookback.
    target = marts.fact_question(before)
    result, _ = refresh.refresh_fact_question(target, stg)
    rebuilt = marts.fact_question(stg)
    ids_after = {r.question_id for r in stg.where(F.col("creation_date") >= utc_instant(cutoff))
                 .select("question_id").collect()}
    ids_before = {r.question_id for r in before.select("question_id").collect()}
    if not ids_after & ids_before:
        assert_same_rows(_rows(result), _rows(rebuilt))
    again, _ = refresh.refresh_fact_question(result, stg)
    assert_same_rows(_rows(again), _rows(result))


def test_canonical_refresh_never_moves_times_back(spark):
    stg = Models(spark, source_dir("sf0.01")).stg_questions
    target = marts.canonical_tags(stg)
    older = stg.withColumn("creation_date", F.col("creation_date") - F.expr("INTERVAL 400 DAYS"))
    result, _ = refresh.refresh_canonical_tags(target, older)
    assert_same_rows(_rows(result.orderBy("raw_tags")), _rows(target.orderBy("raw_tags")))


def test_dim_refresh_recounts_volumes(spark):
    stg = Models(spark, source_dir("sf0.01")).stg_questions
    cutoff = dt.datetime(2020, 1, 1)
    target = marts.dim_question(stg.where(F.col("creation_date") < utc_instant(cutoff)))
    result, _ = refresh.refresh_dim_question(target, stg)
    sizes = result.groupBy("tags_group").agg(F.count("*").alias("n"))
    joined = result.join(sizes, result["tags_group"].eqNullSafe(sizes["tags_group"]))
    assert joined.where(F.col("n") != F.col("tag_combination_volume")).count() == 0


def test_incremental_run_is_repeatable(spark):
    src = source_dir("sf0.001")
    first = _rows(refresh_jobs.incremental_refresh_all(spark, src))
    second = _rows(refresh_jobs.incremental_refresh_all(spark, src))
    assert_same_rows(first, second)
    assert set(first["model_name"]) == {"canonical_tags", "dim_question", "fact_question"}


def test_replay_converges_to_rebuild(spark):
    src = source_dir("sf0.001")
    stg = Models(spark, src).stg_questions
    final = refresh_jobs.replay_monthly_refresh(spark, src, cutoff="2021-01-01 00:00:00")
    # Where every id keeps one creation time, the replay ends at a full rebuild.
    per_id = stg.groupBy("question_id").agg(F.count_distinct("creation_date").alias("c"))
    if per_id.where("c > 1").count() == 0:
        assert_same_rows(_rows(final), _rows(marts.fact_question(stg)))
    else:
        assert final.select("question_id").distinct().count() == \
            stg.select("question_id").distinct().count()


def test_scheduled_refreshes_take_in_rows_that_arrive_later(spark, tmp_path):
    source = spark.read.parquet(f"{source_dir('sf0.001')}/posts_questions.parquet")
    folder, late = str(tmp_path), F.col("creation_date") >= "2022-06-01"
    source.where(~late).write.parquet(f"{folder}/posts_questions.parquet")
    first = refresh_jobs.replay_monthly_refresh(spark, folder).count()
    before = {r.model_name: r.rows_after for r in refresh_jobs.incremental_refresh_all(spark, folder).collect()}
    source.where(late).write.mode("append").parquet(f"{folder}/posts_questions.parquet")
    added = source.where(late).count()
    assert added > 0
    assert refresh_jobs.replay_monthly_refresh(spark, folder).count() > first
    after = {r.model_name: r.rows_after for r in refresh_jobs.incremental_refresh_all(spark, folder).collect()}
    again = {r.model_name: r.rows_after for r in refresh_jobs.incremental_refresh_all(spark, folder).collect()}
    assert after == again and after["fact_question"] > before["fact_question"]
