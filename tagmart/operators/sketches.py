"""One-pass approximate aggregates for screens at scale.

All three are Spark built-ins whose partial states merge map-side, so a hot
key costs no more than any other: HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx`` for quantiles, and a
frequent-items sketch for heavy hitters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, key: str, value: str, out: str,
                       relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct ``value`` per ``key`` (HyperLogLog++)."""
    return df.groupBy(key).agg(
        F.approx_count_distinct(value, rsd=relative_sd).cast("double").alias(out))


def approx_quantiles(df: DataFrame, series_col: str, value_col: str,
                     quantiles: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Per series, a value present in the input at each quantile, with rank
    error about 1/accuracy of the series size; NULL values are ignored and a
    series without values gives no rows."""
    qs = [float(q) for q in quantiles]
    cuts = df.groupBy(series_col).agg(
        F.percentile_approx(value_col, qs, accuracy).alias("__cuts"))
    return cuts.where(F.col("__cuts").isNotNull()).select(
        series_col,
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"),
                               F.col("__cuts").alias("value"))).alias("__z")) \
        .select(series_col, F.col("__z.quantile").alias("quantile"),
                F.col("__z.value").alias("value"))


def approx_heavy_hitters(df: DataFrame, item_col: str, k: int,
                         max_items_tracked: int = 10_000) -> DataFrame:
    """The (at most) ``k`` most frequent items with estimated counts, from a
    frequent-items sketch of ``max_items_tracked`` counters; estimates are
    within a small fraction of the total count. Sorted by estimate."""
    top = df.where(F.col(item_col).isNotNull()).agg(
        F.expr(f"approx_top_k({item_col}, {int(k)}, {int(max_items_tracked)})").alias("__top"))
    return top.select(F.explode("__top").alias("__t")).select(
        F.col("__t.item").alias(item_col), F.col("__t.count").cast("long").alias("approx_count"))
