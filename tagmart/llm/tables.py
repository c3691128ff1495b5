"""Stored intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagmart.session import storage_root


def store(df: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Later steps no longer depend on executors that may be lost, nothing is
    computed twice, and Spark knows the real size when it plans a join.
    """
    spark = df.sparkSession
    path = f"{storage_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sized(stored: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """``stored``, a narrow table, to be broadcast if it has at most ``max_rows``
    rows. Larger ones are left to Spark, which then shuffles both sides."""
    return F.broadcast(stored) if stored.count() <= max_rows else stored


def light(stored: DataFrame, max_bytes: int) -> DataFrame:
    """``stored``, to be broadcast if its files hold at most ``max_bytes``.
    Larger tables are left to Spark, which then shuffles both sides."""
    size = stored._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return F.broadcast(stored) if int(str(size)) <= max_bytes else stored
