"""Pattern matches with their positions, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:bigint,end:bigint,value:string,before:string>>"


def matches(text: Column, pattern: str, needs: str | None = None, context: int = 40) -> Column:
    """Leftmost, non-overlapping matches of a Java ``pattern`` in ``text``:
    start and end (code points, end exclusive), the matched value and up to
    ``context`` characters between the match before and this one. Texts without
    the plain string ``needs`` are not searched."""
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def add(done: Column, next_: Column) -> Column:
        start = done["at"] + F.char_length(next_["gaps"])
        end = start + F.char_length(next_["found"])
        span = F.struct(start.alias("start"), end.alias("end"), next_["found"].alias("value"),
                        F.substring(next_["gaps"], -context, context).alias("before"))
        return F.struct(end.cast("bigint").alias("at"), F.array_append(done["spans"], span).cast(SPANS).alias("spans"))

    pairs = F.filter(F.arrays_zip(gaps.alias("gaps"), found.alias("found")), lambda x: x["found"].isNotNull())
    spans = F.aggregate(pairs, F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPANS).alias("spans")),
                        add, lambda done: done["spans"])
    return F.when(text.contains(needs), spans).otherwise(F.array().cast(SPANS)) if needs else spans


def listed(kind: str, spans: Column) -> Column:
    """The spans as (start, kind:start:end)."""
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"),
        F.concat(F.lit(kind + ":"), s["start"].cast("string"), F.lit(":"), s["end"].cast("string")).alias("label")))


def labels(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: s["label"]), ",")
