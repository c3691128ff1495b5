"""Corpus jobs: each reads its tables from a folder and returns one result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmart.llm import (decontamination, html_text, importance, line_dedup, packing, pii, recompression, secret_scan,
                         simhash, toxicity, url_filter)
from tagmart.llm.spans import labels

END_OF_TEXT = 1
# Hosts and paths that are always allowed or blocked.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
             "com/fr/": "allow", "com/de/": "block"}


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def tokenizer_file(folder: str) -> str:
    return os.path.join(folder, "byte_bpe_50k.json")


def simhash_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it is in."""
    groups = simhash.simhash_groups(read(spark, source_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def packed_sequences(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document packed into sequences of 2048 tokens, one row per piece."""
    path = tokenizer_file(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    pieces = packing.pack(read(spark, source_dir, "documents"), path, END_OF_TEXT)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every line that repeats across or within documents, with its first place."""
    return line_dedup.repeated_lines(read(spark, source_dir, "documents")) \
        .withColumnsRenamed({"first_id": "first_doc_id"}).drop("of")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document lies in passages of the benchmark."""
    found = decontamination.contamination(read(spark, source_dir, "documents"),
                                          read(spark, source_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled ones."""
    return toxicity.toxicity(read(spark, source_dir, "documents"), read(spark, source_dir, "labels"))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document holds personal data, and how much of each kind."""
    kinds = ("email", "ip", "card", "phone")
    found = pii.personal_data(read(spark, source_dir, "documents"))
    base = F.concat(*kinds)
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in kinds],
                        F.sha2(labels(base), 256).alias("base_sha256"),
                        labels(F.concat(base, "other")).alias("spans"))


def secret_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document holds credentials, and how many look live."""
    kinds = ("assign", "access", "hex")
    found = secret_scan.secrets(read(spark, source_dir, "documents"))

    def ordered(*names: str):
        ranked = [F.transform(k, lambda s, i=i: F.struct(s["start"].alias("start"), F.lit(i).alias("rank"),
                                                         s["label"].alias("label"))) for i, k in enumerate(names)]
        return labels(F.array_sort(F.concat(*ranked)))

    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in kinds],
                        F.sha2(ordered(*kinds), 256).alias("base_sha256"),
                        ordered(*kinds, "mixed").alias("spans"), "n_live", "n_example")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether to keep each page, judged by its URL alone."""
    return url_filter.judge_urls(read(spark, source_dir, "pages"), URL_RULES)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.main_text(read(spark, source_dir, "pages"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document stands in an earlier one, and what is left."""
    found = recompression.drop_repeated_passages(read(spark, source_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def resampled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Draw a tenth of the documents so that their words are like the benchmark's."""
    return importance.resample(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"), max_words=1)
