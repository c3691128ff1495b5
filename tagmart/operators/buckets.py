"""Exact equal-count buckets (``ntile``) without a single-partition sort.

``ntile`` over an unpartitioned window sorts the whole table in one task.
Here rows are range-partitioned on the full ordering key, which also splits a
heavily repeated value across partitions by its tie-breakers; each partition
is sorted locally and numbers its rows, and the numbered rows are stored once
with a checkpoint; a small table of per-partition counts
(partitions x series rows, bounded by the partition count) gives every
partition its offset. The rank is offset plus local position, and the bucket
follows from the rank as ``ntile`` defines it: with ``q, r = divmod(n, k)``
the first ``r`` buckets hold ``q + 1`` rows and the rest ``q``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def equal_count_buckets(df: DataFrame, series_col: str, order_cols: Sequence[str],
                        buckets_col: str, out_col: str = "bucket",
                        num_partitions: int | None = None) -> DataFrame:
    """Number each row's bucket within its series, as ``ntile(k)`` would over
    ``partitionBy(series).orderBy(*order_cols)`` with NULLs first.

    ``buckets_col`` holds k for the row's series (it may differ by series).
    ``order_cols`` must order the rows totally up to rows that are alike in
    every column the caller uses afterwards.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(series_col).asc_nulls_first()] + \
        [F.col(c).asc_nulls_first() for c in order_cols]
    # Partition ids and local positions are taken right after the local sort
    # and stored by a reliable checkpoint, so the count pass and the numbering
    # pass read the very same rows (range bounds come from sampling and must
    # not be drawn twice). The checkpoint also cuts the lineage.
    ranged = (df.repartitionByRange(parts, *order)
              .sortWithinPartitions(*order)
              .withColumn("__part", F.spark_partition_id())
              .withColumn("__local", F.monotonically_increasing_id()
                          .bitwiseAND((1 << _LOCAL_BITS) - 1))
              .checkpoint(eager=True))

    # Per (partition, series) counts: at most partitions x series rows.
    counts = ranged.groupBy("__part", series_col).agg(F.count(F.lit(1)).alias("__c"))
    by_series = Window.partitionBy(series_col).orderBy("__part")
    in_part = Window.partitionBy("__part").orderBy(F.col(series_col).asc_nulls_first())
    offsets = counts.select(
        "__part", series_col,
        (F.coalesce(F.sum("__c").over(by_series.rowsBetween(Window.unboundedPreceding, -1)),
                    F.lit(0))).alias("__before"),
        (F.coalesce(F.sum("__c").over(in_part.rowsBetween(Window.unboundedPreceding, -1)),
                    F.lit(0))).alias("__start"),
        F.sum("__c").over(Window.partitionBy(series_col)).alias("__n"),
    )
    # The offsets table is bounded by the partition count, so it is broadcast.
    ranked = ranged.join(F.broadcast(offsets),
                         ranged["__part"].eqNullSafe(offsets["__part"])
                         & ranged[series_col].eqNullSafe(offsets[series_col]), "inner") \
        .drop(offsets["__part"]).drop(offsets[series_col])
    i = F.col("__before") + F.col("__local") - F.col("__start")
    k = F.col(buckets_col).cast("long")
    q = F.floor(F.col("__n") / k)
    r = F.col("__n") - q * k
    big = r * (q + 1)
    bucket = F.when(i < big, F.floor(i / (q + 1)) + 1) \
        .otherwise(r + F.floor((i - big) / q) + 1)
    return ranked.withColumn(out_col, bucket.cast("long")) \
        .drop("__part", "__local", "__before", "__start", "__n")
