"""Reduce a versioned feed to its newest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``version_col``.

    ``max_by`` aggregates partially on the map side, so delivery order does
    not matter and no sort of the whole table is needed. Rows of one key with
    equal versions must be identical (then any of them is the answer).
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    latest = df.groupBy(*keys).agg(F.max_by(packed, F.col(version_col)).alias("__row"))
    return latest.select(*[F.col(c) for c in df.columns if c in keys],
                         *[F.col(f"__row.{c}").alias(c) for c in others]) \
        .select(*df.columns)
