"""Small hand-made source rows for edge-case tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tagmart.sources.schemas import declared_schema


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


# id, tags, creation time, accepted answer id, answer count. Rows 1-7 are
# clean; 8-11 are dirty on purpose (outer separators, a repeated tag, an empty
# string, NULL tags).
EDGE_ROWS = [
    (1, "python|pandas", "2020-01-01 10:00:00", 101, 2),
    (2, "Pandas|Python", "2020-01-01 23:59:59", None, 1),
    (3, "python", "2019-06-01 00:00:00", 103, 3),
    (4, "python", "2021-06-01 00:00:00", None, 0),
    (5, "pyspark", "2020-03-01 00:00:00", None, 0),
    (6, "pyspark", "2021-03-01 00:00:00", 106, 1),
    (7, "regex|c#|.net", "2020-01-02 00:00:00", None, 1),
    (8, "|python|", "2020-01-03 00:00:00", None, 1),
    (9, "sql|sql", "2020-01-03 00:00:00", 109, 2),
    (10, "", "2020-01-03 00:00:00", None, 0),
    (11, None, "2020-01-03 00:00:00", None, 0),
]


def edge_questions(spark: SparkSession) -> DataFrame:
    """posts_questions rows for the edge cases; other columns hold valid
    constants and favorite_count is NULL."""
    rows = []
    for qid, tags, created, accepted, answers in EDGE_ROWS:
        c = ts(created)
        rows.append((qid, f"title {qid}", "<p>body</p>", accepted, c, 1, 10, answers, 0, None,
                     c, None, 7, tags))
    return spark.createDataFrame(rows, declared_schema("posts_questions"))


def edge_tags(spark: SparkSession) -> DataFrame:
    """A tag table knowing some of the edge tags."""
    rows = [(1, "python", 100, None, None), (2, "pandas", 50, None, None),
            (3, "pyspark", 20, None, None), (4, "sql", 10, None, None)]
    return spark.createDataFrame(rows, declared_schema("tags"))
