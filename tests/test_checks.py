"""Every kind of check passes on good input and fails on bad input."""

import datetime as dt

from tagmart.operators import checks as C
from tagmart.plans import quality


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_not_null(spark):
    df = frame(spark, [(1, "a"), (2, None), (3, "")], "id long, title string")
    assert [r.id for r in C.check_not_null(df, "title").collect()] == [2]
    assert C.check_not_null(df, "id").count() == 0


def test_unique_and_combination(spark):
    df = frame(spark, [(1, "x"), (1, "x"), (2, "y"), (None, "z"), (None, "z")], "id long, k string")
    assert [(r.unique_field, r.n_records) for r in C.check_unique(df, "id").collect()] == [(1, 2)]
    combos = {(r.id, r.k): r.n_records for r in C.check_unique_combination(df, ["id", "k"]).collect()}
    assert combos == {(1, "x"): 2, (None, "z"): 2}
    assert C.check_unique(df.where("k = 'y'"), "id").count() == 0


def test_relationship(spark):
    child = frame(spark, [(1, 10), (2, None), (3, 99), (4, -1)], "id long, owner long")
    parent = frame(spark, [(10,), (-1,)], "user_id long")
    assert [r.id for r in C.check_relationship(child, "owner", parent, "user_id").collect()] == [3]


def test_between_with_instants(spark):
    utc = dt.timezone.utc
    df = frame(spark, [(1, dt.datetime(2007, 12, 31, 23, 59, tzinfo=utc)),
                       (2, dt.datetime(2008, 1, 1, tzinfo=utc)), (3, None)],
               "id long, t timestamp")
    assert [r.id for r in C.check_between(df, "t", min_value=dt.datetime(2008, 1, 1)).collect()] == [1]
    nums = frame(spark, [(1, 5), (2, -1), (3, None), (4, 11)], "id long, v long")
    assert sorted(r.id for r in C.check_between(nums, "v", 0, 10).collect()) == [2, 4]


def test_regex_full_match(spark):
    # Made-up tag names covering the failing shapes.
    names = ["c#", "c++", ".net", "Python", "tag ", "two words", "naïve", "", "ok\n", None]
    df = frame(spark, [(i, n) for i, n in enumerate(names)], "tag_id long, tag_name string")
    bad = {r.tag_name for r in C.check_regex(df, "tag_name", quality.TAG_NAME_PATTERN).collect()}
    assert bad == {"Python", "tag ", "two words", "naïve", "", "ok\n"}


def test_expression_null_passes(spark):
    df = frame(spark, [(1, 1, 2), (2, 3, 2), (3, None, 2)], "id long, a long, b long")
    assert [r.id for r in C.check_expression(df, "a <= b").collect()] == [2]


def test_equal_rowcount(spark):
    a = frame(spark, [(1,), (1,)], "id long")
    b = frame(spark, [(1,)], "id long")
    assert [tuple(r) for r in C.check_equal_rowcount(a, b).collect()] == [(2, 1)]
    assert C.check_equal_rowcount(a, a).count() == 0


def test_canonical_ordering(spark):
    df = frame(spark, [("b|a", "a|b"), ("x", "b|a"), ("y", "|a"), ("z", "a|"), ("w", None),
                       ("v", "a|a")], "raw_tags string, tags_group string")
    bad = {r.raw_tags: r.reordered_tags_group for r in C.check_canonical_ordering(df).collect()}
    assert bad == {"x": "a|b", "y": "a", "z": "a"}


def test_tag_reconciliation(spark):
    dim = frame(spark, [("a", 1), ("a", 1), ("b", 1), ("c", 2)], "tags_group string, tag_count long")
    fact = frame(spark, [("a", 1), ("b", 1), ("d", 0)], "tag_name string, total_questions long")
    out = [tuple(r) for r in C.check_tag_reconciliation(dim, fact).collect()]
    assert out == [("a", 2, 1)]


def test_report_counts_and_status(spark):
    df = frame(spark, [(1, None, -1), (1, "a", 2), (2, "b", None)], "id long, name string, v long")
    checks = [C.not_null("name"), C.unique("id"), C.minimum("v", 0),
              C.relationship("id", "parent", "pid", severity="warn")]
    parent = frame(spark, [(2,)], "pid long")
    rows = {r.check_name: (r.failures, r.status)
            for r in C.run_checks("m", df, checks, {"parent": parent}).collect()}
    assert rows == {"not_null:name": (1, "fail"), "unique:id": (1, "fail"),
                    "min:v": (1, "fail"), "relationship:id": (2, "warn")}


def test_row_violations_sorted(spark):
    df = frame(spark, [(1, None, -1), (2, "a", 2)], "id long, name string, v long")
    out = C.row_violations(df, [C.minimum("v", 0), C.not_null("name")], ["id"]).collect()
    assert [(r.id, r.failed_checks) for r in out] == [(1, ["min:v", "not_null:name"])]


def test_declared_check_count():
    total = sum(len(v) for v in quality.DECLARED_CHECKS.values())
    assert total == 125
    warn = [c.name for v in quality.DECLARED_CHECKS.values() for c in v if c.severity == "warn"]
    assert len(warn) == 3
