"""Allow or block web pages by their URL.

Hand-kept rules decide first. Other URLs go to a multinomial naive Bayes classifier
over the words of host and path. Host names run words together, so they are split
first, into the most probable words by their frequency in the corpus's own URLs.
All counts stay in Spark tables: every name meets just the words it contains, and
every URL just the weights of its own words.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagmart.llm.tables import store
from tagmart.llm.text import ascii_lower

# Words that mark a host as unwanted; they label the classifier's examples.
UNWANTED = {"adult", "bet", "bets", "betting", "casino", "escort", "gambling", "pharmacy", "pills",
            "poker", "porn", "sex", "slots", "spam", "viagra", "xxx"}
# Bad URLs with each unwanted word that are taken as seen beforehand. Their other words
# are those of all URLs, so a word says nothing until it is commoner in one class.
KNOWN_BAD = 20
LONGEST_WORD = 30


def host_of(url: Column) -> Column:
    """From the first :// to the next /, ? or #, with A-Z lower-cased."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """What follows the host, up to ? or #."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: Iterable[str]) -> Column:
    """The longest of the ``rules`` (host and start of path, such as
    ``example.org/en/``) that fits the host or a parent domain; else NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def best_split(name: str, words: Iterable[tuple[str, float]]) -> list[str]:
    """Unigram Viterbi: cuts ``name`` into the ``words`` (with their costs, the
    negative logs of their frequencies) that cost least together. A letter outside
    any word costs as much as two of the rarest words."""
    cost = dict(words)
    unknown = 2 * max(cost.values(), default=1.0) + 1
    best, start = [0.0], [0]
    for end in range(1, len(name) + 1):
        options = [(best[end - 1] + unknown, end - 1)]
        options += [(best[end - len(w)] + c, end - len(w)) for w, c in cost.items() if name.endswith(w, 0, end)]
        least, at = min(options)
        best.append(least)
        start.append(at)
    found, end = [], len(name)
    while end:
        found.append(name[start[end]:end])
        end = start[end]
    return found[::-1]


@F.pandas_udf(T.ArrayType(T.StringType()))
def split_names(names: pd.Series, words: pd.Series) -> pd.Series:
    return pd.Series([best_split(name, [(w["word"], w["cost"]) for w in known]) for name, known in zip(names, words)])


def _with_words(names: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``words``: those of the lexicon that lie within each name."""
    ends = F.sequence(F.lit(2), F.least(F.length("name") - F.col("at") + 1, F.lit(LONGEST_WORD)))
    inside = names.where("length(name) > 1").select("name", F.explode(F.sequence(F.lit(1), F.length("name") - 1)).alias("at")) \
        .select("name", F.explode(F.transform(ends, lambda n: F.substring("name", F.col("at"), n))).alias("word")).distinct()
    found = inside.join(lexicon, "word").groupBy("name").agg(F.collect_list(F.struct("word", "cost")).alias("words"))
    return names.join(found, "name", "left").withColumn(
        "words", F.coalesce("words", F.array().cast("array<struct<word:string,cost:double>>")))


def split_hosts(names: DataFrame) -> DataFrame:
    """(name, parts) of each of the counted host ``names`` (name, n).

    The words are the names themselves, as far as they aren't made of other names
    of at least three letters, and the unwanted words."""
    known = names.where("length(name) > 1").select(F.col("name").alias("word"), "n").unionByName(
        names.sparkSession.createDataFrame([(w, 1) for w in sorted(UNWANTED)], "word string, n long")) \
        .groupBy("word").agg(F.sum("n").alias("n"))
    total = known.agg(F.sum("n")).first()[0] + 1.0
    lexicon = store(known.select("word", (-F.log(F.col("n") / total)).alias("cost")), "url-words")
    others = F.filter("words", lambda w: (w["word"] != F.col("name")) & (F.length(w["word"]) >= 3))
    parts = split_names("name", others)
    made = F.forall(parts, lambda p: F.exists(others, lambda w: w["word"] == p))
    compounds = store(_with_words(lexicon.select(F.col("word").alias("name")), lexicon).select("name", made.alias("made"))
                      .where("made").select(F.col("name").alias("word")), "compound-words")
    simple = lexicon.join(compounds, "word", "left_anti")
    return _with_words(names.select("name"), simple).select("name", split_names("name", "words").alias("parts"))


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per row of ``pages``: id, ``host``, ``path``, the ``rule`` that
    fits (or NULL) and the ``verdict``, allow or block.

    ``rules`` maps each rule to its verdict; it is a short, hand-kept list. A host
    with an unwanted word is an example of what to block, any other of what to allow.
    Counts cover all URLs and words. A NULL URL or one without :// has neither host
    nor path and is allowed. Rows may repeat; no pages give no rows. Other columns are
    not read.
    """
    urls = pages.select(id_col, host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    rule = rule_for(F.col("host"), F.col("path"), rules)
    decided = F.lit(None).cast("string")
    for text, verdict in rules.items():
        decided = F.when(F.col("rule") == text, verdict).otherwise(decided)
    urls = urls.withColumn("rule", rule).withColumn("decided", decided).withColumn(
        "plain", F.regexp_replace(F.lower("path"), "[^a-z]+", "/"))

    # Each different URL once, with its words: the host's names without the last label, and the path's.
    kinds = store(urls.groupBy("host", "plain").agg(F.count("*").alias("n")), "different-urls")
    hosts = kinds.groupBy("host").agg(F.sum("n").alias("n"))
    named = hosts.select("host", "n", F.explode(F.array_remove(F.split(
        F.regexp_replace("host", r"(^|\.)[^.]*$", ""), "[^a-z]+"), "")).alias("name"))
    names = store(named.groupBy("name").agg(F.sum("n").alias("n")), "host-names")
    split = named.join(store(split_hosts(names), "split-names"), "name").groupBy("host") \
        .agg(F.flatten(F.collect_list("parts")).alias("words"))
    bad = F.arrays_overlap("words", F.array(*[F.lit(w) for w in sorted(UNWANTED)]))
    own = F.coalesce("words", F.array().cast("array<string>"))
    steps = F.transform(F.array_remove(F.split("plain", "/"), ""), lambda w: F.concat(F.lit("/"), w))
    told = store(kinds.join(split, "host", "left").select(
        "host", "plain", "n", F.coalesce(bad, F.lit(False)).alias("bad"), F.concat(own, steps).alias("words")), "url-tokens")

    # Multinomial: a class's words in proportion to all its words.
    def count(of: Column) -> Column:
        return F.sum(F.when(of, F.col("n")).otherwise(0)).cast("double")

    counts = store(told.select(F.explode("words").alias("word"), "n", "bad").groupBy("word").agg(
        count(F.col("bad")).alias("bad"), count(~F.col("bad")).alias("good")), "word-counts")
    words = counts.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).first()
    seen = told.agg(count(F.col("bad")).alias("bad"), count(~F.col("bad")).alias("good")).first()
    n_bad, n_good = words["bad"] or 0.0, words["good"] or 0.0
    known = KNOWN_BAD * len(UNWANTED)
    others = known * (n_bad + n_good) / max((seen["bad"] or 0) + (seen["good"] or 0), 1)
    share = (F.col("bad") + F.col("good")) / (n_bad + n_good)
    in_bad = F.col("bad") + others * share + F.when(F.col("word").isin(*UNWANTED), KNOWN_BAD).otherwise(0)
    weight = F.log(in_bad / (n_bad + others + known)) - F.log((F.col("good") + share) / (n_good + 1))
    prior = math.log(((seen["bad"] or 0) + 1) / ((seen["good"] or 0) + 1))
    judged = told.select("host", "plain", F.explode("words").alias("word")) \
        .join(counts.select("word", weight.alias("weight")), "word").groupBy("host", "plain") \
        .agg((F.sum("weight") + prior > 0).alias("unwanted"))
    guess = F.when(F.col("unwanted"), "block").otherwise("allow")
    return urls.join(store(judged, "judged-urls"), ["host", "plain"], "left") \
        .select(id_col, "host", "path", "rule", F.coalesce("decided", guess).alias("verdict"))
