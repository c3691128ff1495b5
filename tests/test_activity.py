"""Versions, answers and people's activity against plain Python versions."""

import collections
import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tagmart.jobs import activity as jobs
from tagmart.plans import activity, responses
from tests.conftest import odd_dir, source_dir


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return odd_dir() if request.param == "odd" else source_dir(request.param)


def rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def once(items):
    return list({row["id"]: row for row in items}.values())


def versions(folder):
    """Each question's versions in order."""
    found = collections.defaultdict(dict)
    for row in rows(folder, "posts_questions"):
        found[row["id"]][row["last_activity_date"]] = row
    return {id_: [of[at] for at in sorted(of)] for id_, of in found.items()}


def group(row):
    return None if row["tags"] is None else "|".join(sorted(t for t in row["tags"].lower().split("|") if t)) or None


def texts(row):
    return row["title"], row["body"], group(row)


def collected(df):
    return sorted((tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r) for r in df.collect()), key=repr)


def expected(found):
    return sorted((tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r) for r in found), key=repr)


def test_post_edits(spark, folder):
    want = []
    for id_, of in versions(folder).items():
        for i, row in enumerate(of):
            old = of[i - 1] if i else row
            sizes = [None if r["body"] is None else len(r["body"]) for r in (row, old)]
            want.append((id_, i + 1, row["last_activity_date"], of[i + 1]["last_activity_date"] if i + 1 < len(of) else None,
                         *[a != b for a, b in zip(texts(row), texts(old))],
                         None if not i or None in sizes else sizes[0] - sizes[1]))
    assert collected(jobs.fact_post_edits(spark, folder)) == expected(want)


def test_answered_versions(spark, folder):
    known, want = versions(folder), []
    for row in once(rows(folder, "posts_answers")):
        if of := known.get(row["parent_id"]):
            seen = [i for i, v in enumerate(of) if (v["last_edit_date"] or v["creation_date"]) <= row["creation_date"]]
            at = max(seen, default=0)
            want.append((row["id"], row["parent_id"], at + 1, len(of) - at - 1, texts(of[at]) != texts(of[-1])))
    assert collected(jobs.answer_question_versions(spark, folder)) == expected(want)


def test_answers(spark, folder):
    known, people, want = versions(folder), {u["id"]: u for u in rows(folder, "users")}, []
    for row in once(rows(folder, "posts_answers")):
        asked = known.get(row["parent_id"], [None])[-1]
        want.append((row["id"], row["parent_id"], row["owner_user_id"], row["score"],
                     bool(asked) and asked["accepted_answer_id"] == row["id"], row["creation_date"],
                     asked and (row["creation_date"] - asked["creation_date"]) / dt.timedelta(seconds=1),
                     None if row["body"] is None else len(re.findall(r"[^ \t\n\r]+", re.sub("<[^>]*>", " ", row["body"]))),
                     people.get(row["owner_user_id"], {}).get("reputation")))
    assert collected(jobs.fact_answers(spark, folder)) == expected(want)


def test_users(spark, folder):
    known = versions(folder)
    done = collections.defaultdict(lambda: {"n": collections.Counter(), "last": []})
    for kind, posts in (("q", [of[-1] for of in known.values()]), ("a", once(rows(folder, "posts_answers"))),
                        ("c", once(rows(folder, "comments")))):
        for row in posts:
            user = done[row["user_id" if kind == "c" else "owner_user_id"]]
            user["n"][kind] += 1
            user["n"]["score"] += 0 if kind == "c" else row["score"] or 0
            user["last"].append(row["creation_date"])
            if kind == "a" and known.get(row["parent_id"], [{}])[-1].get("accepted_answer_id") == row["id"]:
                user["n"]["accepted"] += 1
    for row in rows(folder, "badges"):
        done[row["user_id"]]["n"][row["class"]] += 1
    want = [(u["id"], u["reputation"], *[done[u["id"]]["n"][k] for k in ("q", "a", "accepted", "score", "c", 1, 2, 3)],
             max(done[u["id"]]["last"], default=None)) for u in rows(folder, "users")]
    assert collected(jobs.user_activity(spark, folder)) == expected(want)


def test_velocity(spark, folder):
    known = {id_: of[-1] for id_, of in versions(folder).items()}
    tags = {id_: None if q["tags"] is None else len(q["tags"].split("|")) for id_, q in known.items()}
    sizes, count = collections.Counter(tags.values()), collections.Counter()
    for name, post in (("posts_answers", "parent_id"), ("comments", "post_id"), ("votes", "post_id")):
        for row in once(rows(folder, name)):
            kind = {"votes": row.get("vote_type_id")}.get(name, name)
            if row[post] in known and kind in ("posts_answers", "comments", 2, 3):
                age = (row["creation_date"].date() - known[row[post]]["creation_date"].date()).days
                count[tags[row[post]], age, kind] += 1
    want = [(n, age, *[count[n, age, kind] for kind in ("posts_answers", "comments", 2, 3)],
             sum(c for (m, then, kind), c in count.items() if m == n and then <= age and kind in (2, 3)) / sizes[n])
            for n, age in {key[:2] for key in count}]
    assert collected(jobs.response_velocity(spark, folder)) == expected(want)
    for name in ("fact_votes", "fact_comments"):
        assert spark.table(f"analytics_marts.{name}").count() > 0


def test_activity_windows_and_cohorts(spark):
    """Made-up users: gaps of exactly the window, days before the calendar, unknown times of day."""
    days = {1: ["2007-12-20", "2008-01-16", "2008-02-13", "2008-02-13"], 2: ["2008-01-05"], None: ["2008-03-01"]}
    kinds = ("question", "answer", "comment")
    made = [(kinds[i % 3], user, f"{day} 23:59:59", None) for user, of in days.items() for i, day in enumerate(of)]
    df = spark.createDataFrame(made, "kind string, user_id long, creation_date string, score long") \
        .withColumn("creation_date", F.to_timestamp("creation_date"))
    got = {r.date_day: tuple(r)[1:] for r in activity.active_contributors(df).collect()}
    assert min(got) == dt.date(2008, 1, 1) and max(got) == dt.date(2008, 2, 13) and len(got) == 44
    for day, counts in got.items():
        near = [(k, u) for k, u, at, _ in made if u and 0 <= (day - dt.date.fromisoformat(at[:10])).days < 28]
        assert counts == (*[len({u for k, u in near if k == kind}) for kind in kinds], len({u for _, u in near}))
    kept = {(r.cohort_month.month, r.months_since): (r.cohort_users, r.active_users) for r in activity.contributor_retention(df).collect()}
    assert kept == {(12, 0): (1, 1), (12, 1): (1, 1), (12, 2): (1, 1), (1, 0): (1, 1)}


def test_conversion_limits(spark):
    """Made-up answers at the limit, past it, too early, of another question and without one."""
    asked = dt.datetime(2020, 5, 1, 12)
    moves = [dt.timedelta(days=7), dt.timedelta(days=7, microseconds=1), -dt.timedelta(seconds=1), dt.timedelta(), dt.timedelta()]
    questions = spark.createDataFrame([(i, asked, asked, 100 + i) for i in range(6)],
                                      "id long, last_activity_date timestamp, creation_date timestamp, accepted_answer_id long")
    answers = spark.createDataFrame([(100 + i, {3: 9, 4: None}.get(i, i), asked + move) for i, move in enumerate(moves)] * 2,
                                    "id long, parent_id long, creation_date timestamp")
    row = responses.acceptance_conversion(questions, answers).collect()
    assert [tuple(r)[1:] for r in row] == [(6, 1, 1 / 6)]
