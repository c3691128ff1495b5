"""Data-quality checks.

Each check returns the violating rows; no rows means the check passes. The
same rules are also available as specifications (:class:`CheckSpec`) so that
a report can count every row-level check of a model in one aggregate pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagmart.functions.tags import canonical_group
from tagmart.functions.time import utc_instant


def full_match(pattern: str) -> str:
    """Anchor a pattern so that it must match the whole string (``\\z``, not
    ``$``, which in Java also matches before a final newline)."""
    return r"\A(?:" + pattern + r")\z"


def bound_literal(value) -> Column:
    """A literal bound; dates and datetimes become UTC instants."""
    if isinstance(value, (dt.date, dt.datetime)):
        return utc_instant(value)
    return F.lit(value)


# -- row-level violation predicates (never NULL) -----------------------------
def null_violation(col: str) -> Column:
    """True where the column is NULL."""
    return F.col(col).isNull()


def range_violation(col: str, min_value=None, max_value=None) -> Column:
    """True where the value lies outside the inclusive bounds; NULL passes."""
    cond = F.lit(False)
    if min_value is not None:
        cond = cond | F.coalesce(F.col(col) < bound_literal(min_value), F.lit(False))
    if max_value is not None:
        cond = cond | F.coalesce(F.col(col) > bound_literal(max_value), F.lit(False))
    return cond


def regex_violation(col: str, pattern: str) -> Column:
    """True where non-NULL text does not match the pattern in full."""
    return F.coalesce(~F.col(col).rlike(full_match(pattern)), F.lit(False))


def expression_violation(predicate: str | Column) -> Column:
    """True where the predicate is false; a NULL outcome passes."""
    pred = F.expr(predicate) if isinstance(predicate, str) else predicate
    return F.coalesce(~pred, F.lit(False))


# -- checks returning violating rows ----------------------------------------
def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(null_violation(col))


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` on two or more rows, with their counts."""
    return (df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("unique_field"))
            .agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def check_unique_combination(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Combinations of ``cols`` on two or more rows (NULL is a value)."""
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` matches no ``field`` of the parent."""
    keys = parent.select(F.col(field).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
    return child.where(F.col(col).isNotNull()) \
        .join(keys, F.col(col) == F.col("__parent_key"), "left_anti")


def check_between(df: DataFrame, col: str, min_value=None, max_value=None) -> DataFrame:
    """Rows whose value lies outside the inclusive bounds; NULL passes."""
    return df.where(range_violation(col, min_value, max_value))


def check_regex(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Rows whose non-NULL text does not match ``pattern`` in full."""
    return df.where(regex_violation(col, pattern))


def check_expression(df: DataFrame, predicate: str | Column) -> DataFrame:
    """Rows where the predicate is false; a NULL outcome passes."""
    return df.where(expression_violation(predicate))


def check_equal_rowcount(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row (count_a, count_b) when the row counts differ, else none.

    Both counts come out of one aggregate over the union of two tagged
    single-column projections.
    """
    tagged = a.select(F.lit(1).alias("__a"), F.lit(0).alias("__b")) \
        .unionByName(b.select(F.lit(0).alias("__a"), F.lit(1).alias("__b")))
    counts = tagged.agg(F.coalesce(F.sum("__a"), F.lit(0)).cast("long").alias("count_a"),
                        F.coalesce(F.sum("__b"), F.lit(0)).cast("long").alias("count_b"))
    return counts.where(F.col("count_a") != F.col("count_b"))


def check_canonical_ordering(canonical: DataFrame) -> DataFrame:
    """Map rows whose group is not in canonical form, or begins or ends with
    the separator; a NULL group passes."""
    group = F.col("tags_group")
    reordered = canonical_group(group)
    bad = group.isNotNull() & (~group.eqNullSafe(reordered)
                               | group.startswith("|") | group.endswith("|"))
    return canonical.select("raw_tags", "tags_group",
                            reordered.alias("reordered_tags_group")).where(bad)


def check_tag_reconciliation(dim_question: DataFrame, fact_tag_daily: DataFrame) -> DataFrame:
    """Tags whose daily-fact question total is below their count of
    single-tag question rows; tags missing from either side pass."""
    dim_counts = (dim_question.where(F.col("tag_count") == 1)
                  .groupBy(F.col("tags_group").alias("tag_name"))
                  .agg(F.count(F.lit(1)).alias("dim_questions_count")))
    mart_counts = (fact_tag_daily.groupBy("tag_name")
                   .agg(F.sum("total_questions").alias("mart_questions_count")))
    return dim_counts.join(mart_counts, "tag_name", "inner") \
        .where(F.col("mart_questions_count") < F.col("dim_questions_count")) \
        .select("tag_name", "dim_questions_count", "mart_questions_count")


# -- declared checks and reports --------------------------------------------
@dataclass(frozen=True)
class CheckSpec:
    """One declared check of a model.

    ``kind`` is one of not_null, unique, unique_combination, relationship,
    min, regex, expression, equal_rowcount. ``args`` holds the column(s) and
    the rule's parameters.
    """
    kind: str
    name: str
    args: tuple = ()
    severity: str = "error"

    @property
    def row_level(self) -> bool:
        """Whether the check is decided by each row alone."""
        return self.kind in ("not_null", "min", "regex", "expression")

    def violation(self) -> Column:
        """A never-NULL column: true on rows that fail the check."""
        if self.kind == "not_null":
            return null_violation(self.args[0])
        if self.kind == "min":
            return range_violation(self.args[0], min_value=self.args[1])
        if self.kind == "regex":
            return regex_violation(self.args[0], self.args[1])
        if self.kind == "expression":
            return expression_violation(self.args[0])
        raise ValueError(f"{self.kind} is not a row-level check")


def not_null(col: str) -> CheckSpec:
    """The column is never NULL."""
    return CheckSpec("not_null", f"not_null:{col}", (col,))


def unique(col: str) -> CheckSpec:
    """No non-NULL value of the column appears twice."""
    return CheckSpec("unique", f"unique:{col}", (col,))


def unique_combination(*cols: str) -> CheckSpec:
    """No combination of the columns appears twice."""
    return CheckSpec("unique_combination", "unique_combination:" + ",".join(cols), tuple(cols))


def relationship(col: str, parent: str, field: str, severity: str = "error") -> CheckSpec:
    """Every non-NULL value of the column is a ``field`` of model ``parent``."""
    return CheckSpec("relationship", f"relationship:{col}", (col, parent, field), severity)


def minimum(col: str, value) -> CheckSpec:
    """The column is at least ``value`` (inclusive); NULL passes."""
    return CheckSpec("min", f"min:{col}", (col, value))


def regex(col: str, pattern: str) -> CheckSpec:
    """Non-NULL text of the column matches ``pattern`` in full."""
    return CheckSpec("regex", f"regex:{col}", (col, pattern))


def expression(name: str, predicate: str) -> CheckSpec:
    """A named row condition holds; a NULL outcome passes."""
    return CheckSpec("expression", f"expression:{name}", (predicate,))


def equal_rowcount(other: str) -> CheckSpec:
    """The model has as many rows as model ``other``."""
    return CheckSpec("equal_rowcount", f"equal_rowcount:{other}", (other,))


REPORT_COLUMNS = ("model_name", "check_name", "severity", "failures", "status")


def _status(failures: Column, severity: Column) -> Column:
    return F.when(failures == 0, "pass").when(severity == "warn", "warn").otherwise("fail")


def run_checks(model_name: str, df: DataFrame, checks: Sequence[CheckSpec],
               models: dict[str, DataFrame] | None = None,
               extra: dict[str, tuple[str, DataFrame]] | None = None) -> DataFrame:
    """One report row per check: model, name, severity, failures, status.

    Row-level checks are all counted in a single aggregate over ``df``.
    Uniqueness and relationship checks each aggregate or anti-join once.
    ``models`` supplies the parents of relationship and row-count checks;
    ``extra`` adds named checks given as (severity, violating rows).
    """
    models = models or {}
    parts: list[DataFrame] = []
    row_checks = [c for c in checks if c.row_level]
    if row_checks:
        counted = df.agg(F.array(*[
            F.struct(F.lit(c.name).alias("check_name"), F.lit(c.severity).alias("severity"),
                     F.count_if(c.violation()).cast("long").alias("failures"))
            for c in row_checks]).alias("__r"))
        parts.append(counted.select(F.explode("__r").alias("__c")).select("__c.*"))
    for c in checks:
        if c.row_level:
            continue
        if c.kind == "unique":
            bad = check_unique(df, c.args[0])
        elif c.kind == "unique_combination":
            bad = check_unique_combination(df, list(c.args))
        elif c.kind == "relationship":
            # Count child rows per key first, so a key held by many rows is
            # one row when it meets the parent keys; failures sum the counts.
            col, parent, field = c.args
            per_key = df.where(F.col(col).isNotNull()).groupBy(col) \
                .agg(F.count(F.lit(1)).alias("__rows"))
            bad = check_relationship(per_key, col, models[parent], field)
            parts.append(bad.agg(F.coalesce(F.sum("__rows"), F.lit(0)).cast("long")
                                 .alias("failures"))
                         .select(F.lit(c.name).alias("check_name"),
                                 F.lit(c.severity).alias("severity"), "failures"))
            continue
        elif c.kind == "equal_rowcount":
            bad = check_equal_rowcount(df, models[c.args[0]]).select(
                F.abs(F.col("count_a") - F.col("count_b")).alias("__n"))
            parts.append(bad.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("failures"))
                         .select(F.lit(c.name).alias("check_name"),
                                 F.lit(c.severity).alias("severity"), "failures"))
            continue
        else:
            raise ValueError(f"unknown check kind {c.kind}")
        parts.append(bad.agg(F.count(F.lit(1)).cast("long").alias("failures"))
                     .select(F.lit(c.name).alias("check_name"),
                             F.lit(c.severity).alias("severity"), "failures"))
    for name, (severity, bad) in (extra or {}).items():
        parts.append(bad.agg(F.count(F.lit(1)).cast("long").alias("failures"))
                     .select(F.lit(name).alias("check_name"), F.lit(severity).alias("severity"),
                             "failures"))
    report = reduce(DataFrame.unionByName, parts)
    return report.select(F.lit(model_name).alias("model_name"), "check_name", "severity",
                         "failures", _status(F.col("failures"), F.col("severity")).alias("status"))


def row_violations(df: DataFrame, checks: Sequence[CheckSpec], keep: Sequence[str]) -> DataFrame:
    """Rows failing at least one row-level check, with ``failed_checks``: the
    names of the checks failed, sorted by code point, without repeats."""
    row_checks = sorted({c.name: c for c in checks if c.row_level}.values(), key=lambda c: c.name)
    failed = F.array_compact(F.array(*[F.when(c.violation(), F.lit(c.name)) for c in row_checks]))
    return df.select(*keep, failed.alias("failed_checks")) \
        .where(F.size("failed_checks") > 0)
