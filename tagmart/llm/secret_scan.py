"""Credentials in documents, told from copied examples by who owns them.

A credential in use is known to one owner. An example from a manual is pasted
by many. So the scan hashes every candidate, counts over the whole corpus in
how many repositories and by how many owners it appears in texts of their own,
and reports candidates without a known form unless many have them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagmart.llm.spans import listed, matches
from tagmart.llm.tables import store

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}"
# A long mixed word: both letter cases and digits, as random keys have.
MIXED = (r"(?<![A-Za-z0-9+/_-])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Z0-9+/_-]*+[a-z])(?=[A-Za-z+/_-]*+[0-9])"
         r"[A-Za-z0-9+/_-]{20,}+")


def known_forms(text: Column) -> dict[str, Column]:
    """Spans of each known form in ``text``; an assignment counts if its value
    has eight characters or more."""
    def value(span: Column) -> Column:
        return F.regexp_extract(span["value"], ASSIGN, 1)

    return {"assign": F.filter(matches(text, ASSIGN), lambda s: F.length(value(s)) >= 8),
            "access": matches(text, ACCESS, "AKIA"), "hex": matches(text, HEX)}


def secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
            owner_col: str | None = None, example_sources: int = 5) -> DataFrame:
    """One row per row of ``docs``: its id, arrays ``assign``, ``access``,
    ``hex`` and ``mixed`` of (start, label), and how many of its candidates are
    owner-specific (``n_live``) or examples (``n_example``).

    A value is an example once ``example_sources`` repositories (``source_col``)
    or as many owners in different repositories have it; ``owner_col`` defaults
    to the repository. A text copied as a whole counts for one of its places
    only, since its copies say nothing about who else uses the value. Mixed words are reported unless they are examples or
    overlap a known form. NULL texts are empty, NULL sources are one source.
    Equal texts have equal spans. Other columns are not read.
    """
    text = F.coalesce(text_col, F.lit(""))
    forms = known_forms(text)
    spans = store(docs.select(
        F.col(id_col).alias("doc"), F.md5(text).alias("key"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
        F.coalesce(F.col(owner_col or source_col).cast("string"), F.lit("")).alias("owner"),
        *[s.alias(kind) for kind, s in forms.items()], matches(text, MIXED).alias("mixed")), "candidates")

    def candidates(kind: str, value: Column) -> Column:
        return F.transform(kind, lambda s: F.struct(
            F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
            F.xxhash64(value(s)).alias("secret")))

    every = F.concat(candidates("assign", lambda s: F.regexp_extract(s["value"], ASSIGN, 1)),
                     *[candidates(kind, lambda s: s["value"]) for kind in ("access", "hex", "mixed")])
    seen = spans.select("key", "source", "owner", F.inline(every))
    # Any one place of a text will do, but not always the first by name: texts
    # that share that one would seem to come from it alone.
    place = F.struct(F.xxhash64("key", "source", "owner").alias("draw"), "source", "owner")
    once = seen.groupBy("secret", "key").agg(F.min(place).alias("place")).select("secret", "place.source", "place.owner")
    # First one row per value, repository and owner: a value pasted everywhere is no hot group.
    owned = once.distinct().groupBy("secret", "source") \
        .agg(F.count("*").alias("owners"))
    known = owned.groupBy("secret").agg(F.count("*").alias("sources"), F.sum("owners").alias("owners"))
    example = (F.col("sources") >= example_sources) | ((F.col("sources") > 1) & (F.col("owners") >= example_sources))
    judged = seen.select("key", "kind", "start", "end", "secret").distinct() \
        .join(known.select("secret", example.alias("example")), "secret")
    per_text = store(judged.groupBy("key").agg(
        F.count_distinct(F.when(~F.col("example"), F.col("secret"))).alias("n_live"),
        F.count_distinct(F.when(F.col("example"), F.col("secret"))).alias("n_example"),
        F.collect_set(F.when((F.col("kind") == "mixed") & ~F.col("example"), F.col("start"))).alias("own")), "judged")

    base = F.concat("assign", "access", "hex")
    extra = F.filter("mixed", lambda m: F.array_contains("own", m["start"]) & ~F.exists(
        base, lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    zero = F.lit(0).cast("long")
    own = spans.join(per_text, "key", "left").withColumn(
        "mixed", F.when(F.col("own").isNull(), F.slice("mixed", 1, 0)).otherwise(extra))
    return own.select(
        F.col("doc").alias(id_col), *[listed(kind, F.col(kind)).alias(kind) for kind in (*forms, "mixed")],
        F.coalesce("n_live", zero).alias("n_live"), F.coalesce("n_example", zero).alias("n_example"))
