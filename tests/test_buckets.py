"""Exact equal-count buckets agree with ntile on awkward inputs."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tagmart.operators.buckets import equal_count_buckets


def _compare(spark, rows, k_by_series, parts):
    df = spark.createDataFrame(rows, "series string, value long, id long, extra long") \
        .withColumn("k", F.create_map(*[x for s, k in k_by_series.items()
                                         for x in (F.lit(s), F.lit(k))])[F.col("series")])
    order = ["value", "id", "extra"]
    got = equal_count_buckets(df, "series", order, "k", num_partitions=parts)
    w = Window.partitionBy("series").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    exp = df.withColumn("expected", F.when(F.col("k") == 4, F.ntile(4).over(w))
                        .otherwise(F.ntile(10).over(w)))
    key = ["series", "value", "id", "extra"]
    def rows_of(frame, col):
        return sorted(tuple((v is None, v) for v in r)
                      for r in frame.select(*key, col).collect())
    a = rows_of(got, "bucket")
    b = rows_of(exp, "expected")
    assert a == b


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_heavy_ties_nulls_and_uneven_sizes(spark, parts):
    rnd = random.Random(parts)
    rows = []
    for i in range(503):
        value = None if i % 37 == 0 else (0 if i % 3 else rnd.randint(-5, 50))
        rows.append(("a", value, i, rnd.randint(0, 2)))
    for i in range(97):
        rows.append(("b", rnd.choice([1, 1, 1, 2, None]), i, 0))
    _compare(spark, rows, {"a": 10, "b": 4}, parts)


def test_fewer_rows_than_buckets(spark):
    rows = [("a", i, i, 0) for i in range(6)] + [("b", 5, 1, 0)]
    _compare(spark, rows, {"a": 10, "b": 10}, 4)


def test_every_row_kept_once(spark):
    rows = [("a", i % 5, i, 0) for i in range(1000)]
    df = spark.createDataFrame(rows, "series string, value long, id long, extra long") \
        .withColumn("k", F.lit(10))
    got = equal_count_buckets(df, "series", ["value", "id"], "k", num_partitions=5)
    sizes = {r.bucket: r.n for r in got.groupBy("bucket").agg(F.count("*").alias("n")).collect()}
    assert sizes == {b: 100 for b in range(1, 11)}


def test_group_size_with_a_hot_group(spark):
    from tagmart.operators.group_size import with_group_size
    rows = [(i, "hot" if i % 3 else None if i % 5 == 0 else f"g{i % 7}") for i in range(600)]
    df = spark.createDataFrame(rows, "id long, grp string")
    plain = {r.id: r.n for r in with_group_size(df, ["grp"], "n").collect()}
    assert len(plain) == 600
    counts = {}
    for _, g in rows:
        counts[g] = counts.get(g, 0) + 1
    assert all(plain[i] == counts[g] for i, g in rows)
