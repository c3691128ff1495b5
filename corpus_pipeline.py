"""Cleans a document corpus and packs it into training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, source_dir) and
returns a DataFrame; ``run`` stores what a step returns and hands it to the next.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmart.llm import decontamination, line_dedup, packing, simhash, toxicity
from tagmart.llm.queries import END_OF_TEXT, read, tokenizer_file
from tagmart.llm.tables import store


def remove_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the classifier takes for toxic. It is trained on the
    corpus as it came, so that the labels and their texts match."""
    net = toxicity.fit_on_labels(read(spark, source_dir, "documents"), read(spark, source_dir, "labels"))
    return toxicity.drop_toxic(docs, net)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave each repeated line only where it comes first."""
    return line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave one document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontamination.decontaminate(docs, read(spark, source_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens, one row per piece."""
    return packing.pack(docs, tokenizer_file(os.environ["TOKENIZER_DIR"]), END_OF_TEXT)


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("near-copy removal", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``source_dir``."""
    docs = read(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
