"""Lookback refreshes with keyed merges.

A refresh reads the stored target's latest times, reprocesses only source
rows that fall within a lookback window of them (``lookback_days``, default
three), and merges those rows in by key: a delta row replaces every target
row with its key, new keys are inserted, nothing is deleted. The bounds are
collected as literals before the delta is planned, so they reach the scan as
pushed filters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagmart.functions.time import DAY_MICROS
from tagmart.operators.group_size import with_group_size
from tagmart.plans import marts

DEFAULT_LOOKBACK_DAYS = 3


def latest_times(target: DataFrame, time_cols: Sequence[str]) -> dict[str, int | None]:
    """The target's greatest value of each time column, as epoch
    microseconds (None where the target is empty or the column all NULL).
    One aggregate row comes back to the driver."""
    row = target.agg(*[F.unix_micros(F.max(c)).alias(c) for c in time_cols]).first()
    return {c: (row[c] if row is not None else None) for c in time_cols}


def lookback_condition(bounds: dict[str, int | None], lookback_days: int) -> object:
    """Rows with any time column at or after its bound minus the lookback; a
    missing bound lets every row through (None is returned then)."""
    if any(v is None for v in bounds.values()):
        return None
    cond = None
    for col, micros in bounds.items():
        term = F.col(col) >= F.timestamp_micros(F.lit(micros - lookback_days * DAY_MICROS))
        cond = term if cond is None else cond | term
    return cond


def lookback_delta(source: DataFrame, target: DataFrame, time_cols: Sequence[str],
                   lookback_days: int = DEFAULT_LOOKBACK_DAYS,
                   bounds: dict[str, int | None] | None = None) -> DataFrame:
    """Source rows created or changed within ``lookback_days`` of the
    target's latest times (exact instants; a NULL value fails its test).

    ``bounds`` may pass the target's latest times (epoch microseconds) when
    they are already known, for instance observed while the target was
    written; otherwise they are read from the target first.
    """
    if bounds is None:
        bounds = latest_times(target, time_cols)
    cond = lookback_condition(bounds, lookback_days)
    return source if cond is None else source.where(F.coalesce(cond, F.lit(False)))


def merge_upsert(target: DataFrame, delta: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Target rows whose key is not in the delta, plus every delta row.

    The delta's distinct keys anti-join the target (a shuffle on the key, or
    a broadcast when adaptive execution finds the delta small); target rows
    with a NULL key are never replaced.
    """
    keys = [key] if isinstance(key, str) else list(key)
    delta_keys = delta.select(*keys).distinct()
    kept = target.join(delta_keys, keys, "left_anti").select(*target.columns)
    return kept.unionByName(delta.select(*target.columns))


def refresh_fact_question(target: DataFrame, stg_questions: DataFrame,
                          lookback_days: int = DEFAULT_LOOKBACK_DAYS,
                          latest_creation: int | None | str = "read") -> tuple[DataFrame, DataFrame]:
    """Reprocess questions created within the lookback of the target's
    latest creation time and merge them in by question id.

    ``latest_creation`` may pass that time (epoch microseconds, None for an
    empty target) when it is already known; by default it is read from the
    target. Returns (result, delta fact rows).
    """
    bounds = None if latest_creation == "read" else {"creation_date": latest_creation}
    delta_rows = lookback_delta(stg_questions, target, ["creation_date"], lookback_days, bounds)
    delta = marts.fact_question(delta_rows)
    return merge_upsert(target, delta, "question_id"), delta


def refresh_dim_question(target: DataFrame, stg_questions: DataFrame,
                         lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> tuple[DataFrame, DataFrame]:
    """Reprocess questions created or edited within the lookback, merge them
    in by question id, then recount group volumes over the whole result.

    Returns (result, selected staged rows).
    """
    delta_rows = lookback_delta(stg_questions, target, ["creation_date", "last_edit_date"],
                                lookback_days)
    delta = marts.dim_question(delta_rows, volumes=False)
    merged = merge_upsert(target.drop("tag_combination_volume"), delta, "question_id")
    result = with_group_size(merged, ["tags_group"], "tag_combination_volume") \
        .select(*marts.DIM_QUESTION_COLUMNS)
    return result, delta_rows


def refresh_canonical_tags(target: DataFrame, stg_questions: DataFrame,
                           lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> tuple[DataFrame, DataFrame]:
    """Add new raw tag strings and advance the latest times of known ones;
    times never move backwards and a value beats NULL.

    Returns (result, delta map rows).
    """
    rows = lookback_delta(stg_questions, target, ["creation_date", "last_edit_date"],
                          lookback_days)
    delta = marts.canonical_tags(rows)
    both = target.select("raw_tags", "creation_date", "last_edit_date") \
        .unionByName(delta.select("raw_tags", "creation_date", "last_edit_date"))
    merged = both.groupBy("raw_tags").agg(F.max("creation_date").alias("creation_date"),
                                          F.max("last_edit_date").alias("last_edit_date"))
    return marts.canonical_rows(merged), delta


def monthly_differences(before: DataFrame, after: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """How two states of a table differ, by month of ``time_col``: rows only in
    ``after``, only in ``before``, and in both but with other values. Rows are matched
    on ``keys`` and month; months without a difference give no row."""
    def side(rows: DataFrame, name: str) -> DataFrame:
        values = F.xxhash64(*[F.struct(F.col(c).isNull(), c) for c in sorted(rows.columns) if c not in keys])
        return rows.select(*keys, F.date_trunc("month", time_col).alias("month"), values.alias(name))

    same, old, new = F.col("old") == F.col("new"), F.col("old").isNotNull(), F.col("new").isNotNull()
    return side(before, "old").join(side(after, "new"), [*keys, "month"], "full_outer") \
        .where(~F.coalesce(same, F.lit(False))).groupBy("month").agg(
            F.count_if(~old).alias("rows_added"), F.count_if(~new).alias("rows_removed"),
            F.count_if(old & new).alias("rows_changed"))


def replace_months(before: DataFrame, after: DataFrame, months: DataFrame, time_col: str) -> DataFrame:
    """``before`` with the rows of ``months`` taken from ``after``."""
    changed = months.select(F.col("month").alias("changed"))
    month = F.date_trunc("month", time_col)
    return before.join(changed, month == F.col("changed"), "left_anti").unionByName(
        after.join(changed, month == F.col("changed"), "left_semi").select(*before.columns))
