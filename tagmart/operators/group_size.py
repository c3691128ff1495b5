"""Attach to every row the number of rows sharing its group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagmart.operators.joins import null_safe_on


def with_group_size(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: rows of ``df`` with the same ``keys`` (NULL is one group).

    Sizes come from a partial (map-side) aggregate joined back, not a window: a
    window sends a whole group to one task, while adaptive execution splits the
    row side of a join where a group is large.
    """
    keys = list(keys)
    tmp = [f"__gs_key_{i}" for i in range(len(keys))]
    sizes = df.groupBy(*[F.col(k).alias(t) for k, t in zip(keys, tmp)]).agg(F.count(F.lit(1)).alias(name))
    return df.join(sizes, null_safe_on(df, sizes, keys, tmp), "left").drop(*tmp)
