"""Period-over-period comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, order_col: str, value_cols: dict[str, str],
                  partition_cols: Sequence[str] = ()) -> DataFrame:
    """Add, for each ``value -> previous`` pair, the value of the closest
    earlier row present (a gap in periods is skipped over, not filled).

    Meant for frames already aggregated to one row per period (and
    partition), so the window is small whatever the input size.
    """
    w = Window.partitionBy(*partition_cols).orderBy(order_col) if partition_cols \
        else Window.orderBy(order_col)
    return df.withColumns({prev: F.lag(val).over(w) for val, prev in value_cols.items()})
