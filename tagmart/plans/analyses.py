"""Analyses over the marts: rankings, year-over-year trends and profiles.

Rates are fractions (not percentages), never rounded unless stated, and NULL
on a zero or NULL denominator.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagmart.functions.ratios import safe_ratio
from tagmart.functions.time import today_utc, utc_instant
from tagmart.operators.buckets import equal_count_buckets
from tagmart.operators.period_change import with_previous
from tagmart.operators.profiles import finish_profile, outcome_profile_aggs

DEFAULT_TAGS = ("python", "vexql")


def tag_acceptance(fact_tag_daily: DataFrame, min_questions: int = 10000,
                   ascending: bool = False) -> DataFrame:
    """Tags ranked by acceptance rate over all time, keeping tags with more
    than ``min_questions`` questions (summed over days)."""
    per_tag = fact_tag_daily.groupBy(F.col("tag_name").alias("tag")).agg(
        F.sum("total_questions").alias("count_questions"),
        F.sum("questions_with_accepted_answer").alias("questions_with_accepted"))
    rate = safe_ratio(F.col("questions_with_accepted"), F.col("count_questions"))
    out = per_tag.where(F.col("count_questions") > min_questions).select(
        "tag", "count_questions", "questions_with_accepted",
        (F.col("count_questions") - F.col("questions_with_accepted")).alias("questions_without_accepted"),
        rate.alias("acceptance_rate"))
    order = F.col("acceptance_rate").asc_nulls_first() if ascending \
        else F.col("acceptance_rate").desc_nulls_last()
    return out.orderBy(order, F.col("tag").asc())


def tag_combination_acceptance(star: DataFrame, min_questions: int = 1000) -> DataFrame:
    """Canonical combinations (with their tag count) ranked by acceptance
    rate, keeping those with more than ``min_questions`` questions."""
    g = star.groupBy(F.col("tag_combination"), F.col("tag_count").alias("count_tags")).agg(
        F.count_distinct("question_id").alias("count_questions"),
        F.sum("answer_count").alias("count_answers"),
        F.count_if(F.col("has_accepted_answer")).alias("questions_with_accepted"),
        F.count_if(~F.col("has_accepted_answer")).alias("questions_without_accepted"))
    return g.where(F.col("count_questions") > min_questions).select(
        "tag_combination", "count_tags", "count_questions", "count_answers",
        "questions_with_accepted", "questions_without_accepted",
        safe_ratio(F.col("questions_with_accepted"), F.col("count_questions")).alias("acceptance_rate"),
    ).orderBy(F.col("acceptance_rate").desc_nulls_last(),
              F.col("tag_combination").asc_nulls_first(), F.col("count_tags").asc_nulls_first())


def single_tag_years(star: DataFrame, tags: Sequence[str] = DEFAULT_TAGS,
                     as_of: str | dt.date | None = None, years_back: int = 15) -> DataFrame:
    """Star pairs of single-tag questions whose group is in ``tags`` and whose
    creation year is at least year(as_of) - years_back, with ``question_year``.

    The year bound is written as an instant (1 January, UTC), so it reaches
    the scan as a pushed filter instead of a per-row year() test.
    """
    as_of = as_of or today_utc()
    as_of = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    first_year = as_of.year - years_back
    return star.where((F.col("tag_count") == 1)
                      & F.col("tags_group").isin(list(tags))
                      & (F.col("creation_date") >= utc_instant(dt.date(first_year, 1, 1)))) \
        .withColumn("question_year", F.year("creation_date").cast("long"))


def yoy_answer_ratio(star: DataFrame, tags: Sequence[str] = DEFAULT_TAGS,
                     as_of: str | dt.date | None = None, years_back: int = 15) -> DataFrame:
    """Answers per question by year for the chosen single-tag questions,
    pooled, with the previous year present and the change."""
    yearly = single_tag_years(star, tags, as_of, years_back).groupBy("question_year").agg(
        F.count_distinct("question_id").alias("total_questions"),
        F.sum("answer_count").alias("total_answers")) \
        .withColumn("question_to_answer_ratio",
                    safe_ratio(F.col("total_answers"), F.col("total_questions")))
    out = with_previous(yearly, "question_year", {"question_to_answer_ratio": "prev_year_ratio"})
    change = F.col("question_to_answer_ratio") - F.col("prev_year_ratio")
    return out.select("question_year", "total_questions", "total_answers",
                      "question_to_answer_ratio", "prev_year_ratio",
                      change.alias("yoy_change"),
                      safe_ratio(change, F.col("prev_year_ratio")).alias("yoy_pct_change")) \
        .orderBy("question_year")


def yoy_acceptance_rate(star: DataFrame, tags: Sequence[str] = DEFAULT_TAGS,
                        as_of: str | dt.date | None = None, years_back: int = 15) -> DataFrame:
    """Acceptance rate by year for the chosen single-tag questions, pooled,
    with the previous year present and the change."""
    yearly = single_tag_years(star, tags, as_of, years_back).groupBy("question_year").agg(
        F.count_distinct("question_id").alias("total_questions"),
        F.count_if(F.col("has_accepted_answer")).alias("questions_with_accepted")) \
        .withColumn("acceptance_rate",
                    safe_ratio(F.col("questions_with_accepted"), F.col("total_questions")))
    out = with_previous(yearly, "question_year", {"acceptance_rate": "prev_year_rate"})
    change = F.col("acceptance_rate") - F.col("prev_year_rate")
    return out.select("question_year", "total_questions", "questions_with_accepted",
                      "acceptance_rate", "prev_year_rate", change.alias("yoy_change"),
                      safe_ratio(change, F.col("prev_year_rate")).alias("yoy_pct_change")) \
        .orderBy("question_year")


def yoy_tag_comparison(star: DataFrame, tags: Sequence[str] = DEFAULT_TAGS,
                       as_of: str | dt.date | None = None, years_back: int = 15) -> DataFrame:
    """Per chosen tag and year: answers per question and acceptance rate, each
    with the same tag's previous year present and the change."""
    yearly = single_tag_years(star, tags, as_of, years_back) \
        .groupBy(F.col("tags_group").alias("tag"), "question_year").agg(
            F.count_distinct("question_id").alias("total_questions"),
            F.sum("answer_count").alias("total_answers"),
            F.count_if(F.col("has_accepted_answer")).alias("questions_with_accepted")) \
        .withColumns({
            "question_to_answer_ratio": safe_ratio(F.col("total_answers"), F.col("total_questions")),
            "acceptance_rate": safe_ratio(F.col("questions_with_accepted"), F.col("total_questions")),
        })
    out = with_previous(yearly, "question_year",
                        {"question_to_answer_ratio": "prev_year_ratio",
                         "acceptance_rate": "prev_year_acceptance_rate"},
                        partition_cols=["tag"])
    return out.select(
        "tag", "question_year", "total_questions", "total_answers",
        "question_to_answer_ratio", "prev_year_ratio",
        (F.col("question_to_answer_ratio") - F.col("prev_year_ratio")).alias("ratio_yoy_change"),
        "questions_with_accepted", "acceptance_rate", "prev_year_acceptance_rate",
        (F.col("acceptance_rate") - F.col("prev_year_acceptance_rate")).alias("acceptance_yoy_change"),
    ).orderBy("tag", "question_year")


def quantile_profile(star: DataFrame, qualities: dict[str, int],
                     num_partitions: int | None = None) -> DataFrame:
    """Equal-count buckets of each quality column, each bucket profiled.

    ``qualities`` maps a column of ``star`` to its bucket count. All qualities
    are unpivoted into one (quality, value) frame and bucketed and aggregated
    in a single pass, instead of one scan per quality. Rows are ordered by
    value (NULLs first), then question_id, answer_count and the acceptance
    flag; equal values may straddle buckets.
    """
    long = star.select(
        "question_id", "answer_count", "has_accepted_answer",
        F.explode(F.array(*[
            F.struct(F.lit(q).alias("quality"), F.col(q).cast("long").alias("value"),
                     F.lit(k).alias("k"))
            for q, k in qualities.items()])).alias("__q")) \
        .select("question_id", "answer_count", "has_accepted_answer",
                F.col("__q.quality").alias("quality"), F.col("__q.value").alias("value"),
                F.col("__q.k").alias("k"))
    bucketed = equal_count_buckets(
        long, "quality", ["value", "question_id", "answer_count", "has_accepted_answer"],
        "k", out_col="decile", num_partitions=num_partitions)
    agg = bucketed.groupBy("quality", "decile").agg(
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        *outcome_profile_aggs())
    return finish_profile(agg, ["quality", "decile", "min_value", "max_value"]) \
        .orderBy("quality", "decile")


def content_length_deciles(star: DataFrame) -> DataFrame:
    """Ten equal-count buckets of body length and of title length, profiled."""
    return quantile_profile(star, {"body_length": 10, "title_length": 10})


def engagement_quantiles(star: DataFrame) -> DataFrame:
    """Equal-count buckets of comment count (10), score (4) and view count
    (10), profiled; the score buckets are quartiles."""
    return quantile_profile(star, {"comment_count": 10, "score": 4, "view_count": 10})


def post_quality_breakdown(star: DataFrame) -> DataFrame:
    """The outcome profile by each tag count and by the edit flag, stacked.

    Both groupings come out of one aggregate over (quality, bucket) pairs
    exploded from each row. Buckets are strings and sort as strings.
    """
    pairs = star.select(
        "answer_count", "has_accepted_answer",
        F.explode(F.array(
            F.struct(F.lit("tag_count").alias("quality"),
                     F.col("tag_count").cast("string").alias("bucket")),
            F.struct(F.lit("has_been_edited").alias("quality"),
                     F.when(F.col("has_been_edited"), "true")
                     .when(~F.col("has_been_edited"), "false").alias("bucket")),
        )).alias("__p")).select("answer_count", "has_accepted_answer", "__p.quality", "__p.bucket")
    agg = pairs.groupBy("quality", "bucket").agg(*outcome_profile_aggs())
    return finish_profile(agg, ["quality", "bucket"]) \
        .orderBy(F.col("quality").asc(), F.col("bucket").asc_nulls_first())
