"""Outcome profiles per bucket: size, answers per question, answer and
acceptance rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagmart.functions.ratios import round_ratio_half_away, safe_ratio

PROFILE_COLUMNS = ("total_questions", "avg_answers_per_question", "answer_rate",
                   "acceptance_rate")


def outcome_profile_aggs() -> list[Column]:
    """Aggregates over rows holding ``answer_count`` and ``has_accepted_answer``."""
    n = F.count(F.lit(1))
    return [
        n.alias("total_questions"),
        F.sum("answer_count").alias("__answers"),
        F.count_if(F.col("answer_count") > 0).alias("__answered"),
        F.count_if(F.col("has_accepted_answer")).alias("__accepted"),
    ]


def finish_profile(agg: DataFrame, leading: Sequence[str | Column]) -> DataFrame:
    """Turn the raw counts of :func:`outcome_profile_aggs` into the profile."""
    n = F.col("total_questions")
    return agg.select(
        *leading, n,
        round_ratio_half_away(F.col("__answers"), n, 2).alias("avg_answers_per_question"),
        safe_ratio(F.col("__answered"), n).alias("answer_rate"),
        safe_ratio(F.col("__accepted"), n).alias("acceptance_rate"),
    )
