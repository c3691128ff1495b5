"""Lookback-refresh jobs.

Each job seeds stand-in targets from the source rows created before a cutoff,
stores them, refreshes them from the whole source, and stores the results as
new snapshots under the session's shared storage folder. State lives in a
folder named after the source, its rows and the cutoff, so an interrupted run started again
picks up the steps already committed, and a repeated run reads back the same
stored results instead of refreshing twice.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tagmart.functions.time import epoch_micros, utc_instant
from tagmart.jobs.inputs import Models
from tagmart.plans import marts, refresh
from tagmart.session import storage_root
from tagmart.sources.store import SnapshotTable

DEFAULT_CUTOFF = "2020-01-01 00:00:00"


# Bumped whenever the stored layout of a job's state changes, so a new layout
# never resumes from state written for an older one.
STATE_LAYOUT = "snapshots-1"


def source_version(stg_questions: DataFrame) -> str:
    """Changes whenever rows are added, removed or changed. It reads no texts:
    a changed text comes with a later edit or activity time."""
    columns = [*marts.FACT_QUESTION_COLUMNS, "tags", "last_activity_date", "last_edit_date"]
    row = stg_questions.select(F.xxhash64(*dict.fromkeys(columns)).cast("decimal(38,0)").alias("h")) \
        .agg(F.count("*").alias("n"), F.sum("h").alias("total")).first()
    return f"{row['n']}-{row['total']}"


def _state_dir(spark: SparkSession, job: str, source_dir: str, cutoff: str, version: str = "") -> str:
    key = hashlib.md5(f"{source_dir.rstrip('/')}|{cutoff}|{STATE_LAYOUT}|{version}".encode()).hexdigest()[:16]
    return f"{storage_root(spark)}/{job}/{key}"


def _before(stg: DataFrame, cutoff) -> DataFrame:
    return stg.where(F.col("creation_date") < utc_instant(cutoff))


def lookback_delta(spark: SparkSession, source_dir: str, cutoff: str = DEFAULT_CUTOFF,
                   lookback_days: int = refresh.DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Staged rows a refresh of the question dimension must reprocess, for a
    target holding the questions created before ``cutoff``."""
    stg = Models(spark, source_dir).stg_questions
    target = marts.dim_question(_before(stg, cutoff), volumes=False)
    return refresh.lookback_delta(stg, target, ["creation_date", "last_edit_date"], lookback_days)


def merge_upsert(spark: SparkSession, source_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Merge the facts of rows active since ``cutoff`` into a stored fact of
    the rows created before it, and store the merged table in its place."""
    stg = Models(spark, source_dir).stg_questions
    store = SnapshotTable(spark, _state_dir(spark, "merge_upsert", source_dir, cutoff)
                          + "/fact_question")
    target = store.replace(marts.fact_question(_before(stg, cutoff)))
    delta = marts.fact_question(stg.where(F.col("last_activity_date") >= utc_instant(cutoff)))
    return store.replace(refresh.merge_upsert(target, delta, "question_id"))


def _refresh_one(spark, source_dir, cutoff, model, build, refresher):
    stg = Models(spark, source_dir).stg_questions
    store = SnapshotTable(spark, _state_dir(spark, f"refresh_{model}", source_dir, cutoff)
                          + f"/{model}")
    target = store.replace(build(_before(stg, cutoff)))
    result, _ = refresher(target, stg)
    return store.replace(result)


def refresh_fact_question(spark: SparkSession, source_dir: str,
                          cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Lookback refresh of a stored question fact seeded before ``cutoff``."""
    return _refresh_one(spark, source_dir, cutoff, "fact_question", marts.fact_question,
                        refresh.refresh_fact_question)


def refresh_dim_question(spark: SparkSession, source_dir: str,
                         cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Lookback refresh of a stored question dimension seeded before ``cutoff``."""
    return _refresh_one(spark, source_dir, cutoff, "dim_question", marts.dim_question,
                        refresh.refresh_dim_question)


def refresh_canonical_tags(spark: SparkSession, source_dir: str,
                           cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Lookback refresh of a stored tag-string map seeded before ``cutoff``."""
    return _refresh_one(spark, source_dir, cutoff, "canonical_tags", marts.canonical_tags,
                        refresh.refresh_canonical_tags)


REFRESH_ORDER = (
    ("canonical_tags", marts.canonical_tags, refresh.refresh_canonical_tags),
    ("dim_question", marts.dim_question, refresh.refresh_dim_question),
    ("fact_question", marts.fact_question, refresh.refresh_fact_question),
)


def incremental_refresh_all(spark: SparkSession, source_dir: str,
                            cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Refresh the tag-string map, the question dimension and the question
    fact in that order; one row per model with rows before, delta rows and
    rows after.

    Each model's step stores its refreshed table and then its figures; a step
    whose figures are stored is complete and is not run again, so a restarted
    run finishes the remaining steps and a repeated run changes nothing. Steps
    count as stored only for the same source rows: once rows arrive, all run anew.
    """
    stg = Models(spark, source_dir).stg_questions
    state = _state_dir(spark, "incremental_refresh_all", source_dir, cutoff, source_version(stg))
    figures = []
    for model, build, refresher in REFRESH_ORDER:
        stats = SnapshotTable(spark, f"{state}/{model}_figures")
        if not stats.exists():
            target_store = SnapshotTable(spark, f"{state}/{model}")
            target = SnapshotTable(spark, f"{state}/{model}_standin").replace(
                build(_before(stg, cutoff)))
            result, delta = refresher(target, stg)
            stored = target_store.replace(result)
            delta_rows = delta.select("raw_tags").distinct() if model == "canonical_tags" else delta
            row = spark.createDataFrame(
                [(model, target.count(), delta_rows.count(), stored.count())],
                "model_name string, rows_before bigint, delta_rows bigint, rows_after bigint")
            stats.write(row.coalesce(1))
        figures.append(stats.read())
    return reduce(DataFrame.unionByName, figures)


def _add_months(d: dt.datetime, months: int) -> dt.datetime:
    y, m = divmod(d.month - 1 + months, 12)
    return d.replace(year=d.year + y, month=m + 1)


def replay_monthly_refresh(spark: SparkSession, source_dir: str,
                           cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Replay history month by month through the question-fact refresh.

    Starting from the fact of rows created before ``cutoff`` (a month
    start), each step refreshes the stored fact from the rows created before
    the end of the next month. Every step is stored, and a stopped replay
    resumes after the last stored step. Once source rows change, it starts anew.
    """
    stg = Models(spark, source_dir).stg_questions
    state = _state_dir(spark, "replay_monthly_refresh", source_dir, cutoff, source_version(stg))
    start = dt.datetime.fromisoformat(cutoff)
    newest_micros = stg.agg(F.unix_micros(F.max("creation_date")).alias("m")).first()["m"]
    steps = []
    month = start
    while newest_micros is not None and newest_micros >= epoch_micros(month):
        steps.append(month)
        month = _add_months(month, 1)

    def step_store(i: int) -> SnapshotTable:
        return SnapshotTable(spark, f"{state}/step-{i:04d}")

    done = 0
    while done < len(steps) and step_store(done + 1).exists():
        done += 1
    if done == 0 and not step_store(0).exists():
        step_store(0).write(marts.fact_question(_before(stg, start)))
    # The latest creation time of each stored step is observed while the
    # step is written, so the next step needs no separate pass to find it;
    # on resuming it is read from the stored step instead.
    latest: int | None | str = "read"
    for i in range(done, len(steps)):
        target = step_store(i).read()
        source = _before(stg, _add_months(steps[i], 1))
        result, _ = refresh.refresh_fact_question(target, source, latest_creation=latest)
        seen = Observation(f"replay_step_{i + 1}_{uuid.uuid4().hex}")
        step_store(i + 1).write(result.observe(
            seen, F.unix_micros(F.max("creation_date")).alias("latest")))
        latest = seen.get.get("latest")
    return step_store(len(steps)).read()


