"""Benchmark passages in training documents, found by winnowing.

Of every window of neighbouring word k-gram hashes the smallest is kept. Two
texts that share a passage as long as window and k-gram together share such a
hash for certain, so only documents that share one are compared in full.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagmart.llm.tables import sized, store
from tagmart.llm.text import hashed, slices, words

GRAM = 6


def _grams(df: DataFrame, size: int, *keep: str) -> DataFrame:
    """(``keep``, at, gram) for every run of ``size`` words in column ``w``.

    The outer form matters: for the inner one Spark infers a filter that
    computes all words anew for each of them."""
    return df.withColumn("grams", slices(F.col("w"), size, F.xxhash64)) \
        .select(*keep, F.posexplode_outer("grams").alias("at", "gram")).where("gram is not null")


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                  window: int = 13, share: int = 20) -> DataFrame:
    """One row per row of ``docs``: its id, ``text_key`` (MD5 of the text),
    ``n_words``, ``n_hit`` (words inside an occurrence of ``window`` consecutive
    words of an item), ``items`` (the ids of such items as sorted strings) and
    ``contaminated``: at least one word in ``share`` is hit.

    An item with fewer words than ``window`` counts as one window; one without
    words never occurs. NULL texts have no words. An item without an id marks
    words but is not listed. Equal texts are compared once, so copies, repeated
    rows and missing ids do no harm. Other columns are not read.
    """
    width = window - GRAM + 1
    texts = docs.select(F.col(id_col).alias("doc"), F.coalesce(text_col, F.lit("")).alias("text"))
    key, w = F.md5("text").alias("key"), hashed(words(F.col("text"))).alias("w")
    read = texts.select("doc", key, w)
    marked = read.withColumn("grams", slices(F.col("w"), GRAM, F.xxhash64)).select(
        "doc", "key", F.size("w").cast("long").alias("n_words"),
        F.array_distinct(slices(F.col("grams"), width, F.array_min)).alias("marks"))
    judged = store(marked, "marks")

    items = store(benchmark.select(F.col(item_col).cast("string").alias("item"),
                                   hashed(words(F.col(item_text_col))).alias("w"))
                  .where(F.size("w") > 0).distinct()
                  .withColumn("entry", F.xxhash64("item", "w")), "items")
    long_items = items.where(F.size("w") >= window)
    item_marks = long_items.withColumn("grams", slices(F.col("w"), GRAM, F.xxhash64)) \
        .select(F.explode_outer(slices(F.col("grams"), width, F.array_min)).alias("mark")).distinct()
    shared = judged.select("key", F.explode("marks").alias("mark")) \
        .join(store(item_marks, "item-marks"), "mark", "left_semi").select("key").distinct()

    # Extend: k-grams that match at the same distance from each other form one passage.
    shared = sized(store(shared, "suspects"), max_rows=200_000)
    suspects = texts.join(shared, F.md5("text") == shared["key"], "left_semi").select(key, w)
    item_grams = store(_grams(long_items, GRAM, "item", "entry").withColumnRenamed("at", "item_at"), "item-grams")
    anchors = _grams(suspects, GRAM, "key").join(item_grams, "gram") \
        .select("key", "item", "entry", "at", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    in_line = Window.partitionBy("key", "entry", "shift").orderBy("at")
    passages = anchors.withColumn("run", F.col("at") - F.row_number().over(in_line)) \
        .groupBy("key", "item", "entry", "shift", "run") \
        .agg(F.min("at").alias("first"), (F.max("at") + GRAM - 1).alias("last")) \
        .where(F.col("last") - F.col("first") + 1 >= window).select("key", "item", "first", "last")

    # Shorter items hold no full window of hashes: look for them whole.
    short = items.where(F.size("w") < window).select("item", F.xxhash64("w").alias("gram"),
                                                     F.size("w").alias("n"))
    sizes = [row["n"] for row in short.select("n").distinct().collect()]
    whole = [_grams(read, n, "key").join(short.where(F.col("n") == n), "gram")
             .select("key", "item", F.col("at").alias("first"), (F.col("at") + n - 1).alias("last"))
             for n in sizes]
    hits = store(reduce(DataFrame.unionByName, whole, passages).distinct(), "passages")

    n_hit = hits.select("key", F.explode(F.sequence("first", "last")).alias("at")).distinct() \
        .groupBy("key").agg(F.count("*").alias("n_hit"))
    found = hits.groupBy("key").agg(F.sort_array(F.collect_set("item")).alias("items"))
    result = judged.select("doc", "key", "n_words").join(
        store(n_hit.join(found, "key"), "hits"), "key", "left")
    n = F.coalesce("n_hit", F.lit(0).cast("long"))
    return result.select(F.col("doc").alias(id_col), F.col("key").alias("text_key"), "n_words",
                         n.alias("n_hit"),
                         F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                         ((n > 0) & (share * n >= F.col("n_words"))).alias("contaminated"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **how) -> DataFrame:
    """``docs`` without the contaminated ones; all columns and other rows stay."""
    judged = contamination(docs, benchmark, text_col=text_col, **how)
    bad = sized(store(judged.where("contaminated").select("text_key").distinct(), "contaminated"), max_rows=200_000)
    return docs.join(bad, F.md5(F.coalesce(docs[text_col], F.lit(""))) == bad["text_key"], "left_anti")
