"""Personal data in documents: known forms, and identifiers found by context.

E-mail and IP addresses, card and phone numbers have known forms. Those found
are seeds. The word before a seed makes a pattern; a
pattern that mostly introduces trusted instances is trusted, and what trusted
patterns introduce is trusted in turn. Spark scores the graph of patterns and
instances in a few rounds, and instances of no known form that score high enough
are reported as ``other``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagmart.llm.spans import SPANS, labels, listed, matches
from tagmart.llm.tables import store

# A match can only begin where a run of its first characters begins or where
# the last match ended; saying so keeps long runs from being searched again and again.
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# A word with a digit in it, as identifiers have.
CODED = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    doubled = F.transform(F.split(F.reverse(number), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int"))
                          .otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def known_forms(text: Column) -> dict[str, Column]:
    """Spans of each known form in ``text``."""
    def small(value: Column) -> Column:
        return F.forall(F.split(value, r"\."), lambda p: F.coalesce(p.try_cast("decimal(38,0)") <= 255, F.lit(False)))

    def card(value: Column) -> Column:
        number = digits(value)
        return F.when(F.length(number).between(16, 19), luhn(number)).otherwise(False)

    return {
        "email": matches(text, EMAIL, "@"),
        "ip": F.filter(matches(text, IP, "."), lambda s: small(s["value"])),
        "card": F.filter(matches(text, CARD), lambda s: card(s["value"])),
        "phone": F.filter(matches(text, PHONE, "+"), lambda s: F.length(digits(s["value"])).between(8, 15)),
    }


def trusted_instances(seen: DataFrame, trust: float = 0.8, min_seeds: int = 5) -> DataFrame:
    """(pattern, instance) pairs whose instance is no seed but scores ``trust``.

    ``seen`` has the distinct pattern, instance and seed (boolean). In each
    round a pattern scores the mean of its instances, and counts only with
    ``min_seeds`` different instances that are seeds or score ``trust`` by then;
    an instance scores its best pattern. Rounds go on until none makes another
    instance trusted.
    """
    graph = store(seen, "pattern-graph").withColumn("score", F.col("seed").cast("double"))
    found, before = 0, -1  # trusted instances after this round and the last
    while found > before:
        patterns = graph.groupBy("pattern").agg(
            F.avg("score").alias("pattern_score"), F.sum((F.col("score") >= trust).cast("long")).alias("seeds")) \
            .where(F.col("seeds") >= min_seeds)
        scored = graph.join(patterns, "pattern")
        best = scored.groupBy("instance").agg(F.max("pattern_score").alias("best"))
        graph = store(graph.select("pattern", "instance", "seed").join(best, "instance", "left").select(
            "pattern", "instance", "seed",
            F.when(F.col("seed"), 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score")), "pattern-graph")
        found, before = graph.where(~F.col("seed") & (F.col("score") >= trust)).count(), found
    good = graph.groupBy("pattern").agg(F.avg("score").alias("pattern_score")).where(F.col("pattern_score") >= trust)
    return graph.where(~F.col("seed") & (F.col("score") >= trust)).join(good, "pattern", "left_semi") \
        .select("pattern", "instance")


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, the known forms as arrays ``email``,
    ``ip``, ``card``, ``phone`` and what context gave away as ``other``, each of
    (start, label). A NULL text is empty. Equal texts have equal results, so
    repeated rows and missing ids do no harm. Other columns are not read.
    """
    text = F.coalesce(text_col, F.lit(""))
    forms = known_forms(text)
    spans = docs.select(F.col(id_col).alias("doc"), F.md5(text).alias("key"), matches(text, CODED).alias("coded"),
                        *[found.alias(kind) for kind, found in forms.items()])
    base = F.concat(*forms)
    # Brackets and quotes may stand between a word and what it introduces.
    known = F.transform(base, lambda s: F.struct(
        F.regexp_extract(F.lower(s["before"]), r"(\S*\p{L}\S*)\s*[^\s\p{L}\p{N}]*$", 1).alias("pattern"),
        F.xxhash64(s["value"]).alias("instance")))
    # Punctuation around an identifier isn't part of it.
    edge = r"(?s)^([^\p{L}\p{N}+]*+)(.*?)[^\p{L}\p{N}]*$"
    coded = F.transform(
        F.filter("coded", lambda c: ~F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))),
        lambda s: F.struct(
            (s["start"] + F.char_length(F.regexp_extract(s["value"], edge, 1))).alias("start"),
            F.regexp_extract(F.lower(s["before"]), r"(\S+)\s*$", 1).alias("pattern"),
            F.regexp_extract(s["value"], edge, 2).alias("value")))
    found = store(spans.withColumn("base", base).select(
        "doc", "key", coded.alias("coded"), known.alias("known"),
        *[listed(kind, F.col(kind)).alias(kind) for kind in forms]), "known-forms")

    # A word before an identifier only says something if it is a word itself.
    worded = F.col("pattern").rlike(r"\p{L}")
    places = found.select("key", F.inline("coded")).where(worded & (F.length("value") >= 5)).select(
        "key", "start", "pattern", F.xxhash64("value").alias("instance"), F.char_length("value").alias("size"))
    seeds = found.select(F.inline("known")).where(worded).withColumn("seed", F.lit(True))
    graph = places.select("pattern", "instance", F.lit(False).alias("seed")).union(seeds) \
        .groupBy("pattern", "instance").agg(F.max("seed").alias("seed"))
    trusted = store(trusted_instances(graph), "trusted")
    extra = places.join(trusted, ["pattern", "instance"]).select("key", "start", "size").distinct().groupBy("key") \
        .agg(F.sort_array(F.collect_list(F.struct("start", (F.col("start") + F.col("size")).alias("end")))).alias("more"))
    more = listed("other", F.coalesce("more", F.array().cast("array<struct<start:bigint,end:bigint>>")))
    return found.join(store(extra, "found-by-context"), "key", "left").select(
        F.col("doc").alias(id_col), "email", "ip", "card", "phone", more.alias("other"))
