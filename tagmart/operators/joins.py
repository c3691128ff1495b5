"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str],
                 right_keys: Sequence[str] | None = None) -> Column:
    """Join condition matching NULL to NULL on every key (Spark plans it as
    an ordinary equi-join)."""
    right_keys = list(right_keys or keys)
    cond = None
    for lk, rk in zip(keys, right_keys):
        term = left[lk].eqNullSafe(right[rk])
        cond = term if cond is None else cond & term
    return cond
