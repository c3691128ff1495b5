"""Properties of canonical tag groups and of publishing."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagmart.functions.tags import canonical_group
from tagmart.sources.publish import publish_model

# Made-up tag pieces, including empty ones, spaces, repeats and non-ASCII.
PIECES = st.lists(st.sampled_from(["python", "c#", "c++", ".net", "", " x", "zé", "a b", "sql"]),
                  min_size=0, max_size=6)


@settings(max_examples=5, deadline=None)
@given(st.lists(PIECES, min_size=40, max_size=40))
def test_canonical_group_ignores_order_and_is_idempotent(spark, cases):
    rnd = random.Random(0)
    rows = []
    for pieces in cases:
        shuffled = pieces[:]
        rnd.shuffle(shuffled)
        rows.append(("|".join(pieces), "|".join(shuffled)))
    df = spark.createDataFrame(rows, "a string, b string").select(
        canonical_group(F.col("a")).alias("ga"), canonical_group(F.col("b")).alias("gb"))
    df = df.withColumn("gga", canonical_group(F.col("ga")))
    for r in df.collect():
        assert r.ga == r.gb
        assert r.gga == r.ga
        if r.ga is not None:
            assert not r.ga.startswith("|") and not r.ga.endswith("|") and "||" not in r.ga
            pieces = r.ga.split("|")
            assert pieces == sorted(pieces)


def test_publish_view_mode(spark):
    df = spark.range(3)
    name = publish_model(df, "numbers", "marts", root="unused", target="dev",
                         default_schema="team", mode="view")
    assert name == "team_marts__numbers"
    assert spark.table(name).count() == 3


def test_command_line_runs_a_job(spark, tmp_path):
    from tagmart.__main__ import find_job, main
    from tests.conftest import source_dir
    assert find_job("fact_tag_daily").__name__ == "fact_tag_daily"
    out = str(tmp_path / "result")
    main(["tag_acceptance", source_dir("sf0.001"), "--param", "min_questions=5", "--output", out])
    assert spark.read.parquet(out).count() > 0
