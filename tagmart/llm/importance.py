"""Draw documents like a target collection, by importance resampling.

Features are runs of neighbouring words, hashed into buckets. A document weighs
more the more of its buckets are commoner in the target than in the corpus, and
random noise on the weights turns picking the highest into a weighted draw.

A dictionary of the distinct words at hand, each between its delimiters, carries
every word's CRC and length. One scan of the text by an Aho-Corasick automaton
reads them off, and those of neighbours are composed into the CRC of the whole
run, so no run of words is ever built or hashed as text.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagmart.llm.tables import store

# Everything in ASCII that is neither a digit nor a letter separates words.
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
UPPER = bytes(range(ord("A"), ord("Z") + 1))
CLEAN = bytes.maketrans(SEPARATORS + UPPER, b" " * len(SEPARATORS) + UPPER.lower())
CHUNK_BYTES = 4 << 20


def _zero_bytes() -> list[np.ndarray]:
    """For each power of two, what that many zero bytes do to a CRC-32, as one
    table for each of its four bytes."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = np.where(one & 1, one >> 1 ^ 0xEDB88320, one >> 1).astype(np.uint32)
    byte = np.arange(256, dtype=np.uint32)
    tables = [np.stack([one, byte, byte << 8, byte << 16])]
    for _ in range(30):
        tables.append(_through(tables[-1], tables[-1]))
    return tables


def _through(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


ZERO_BYTES = _zero_bytes()


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two strings in a row, from theirs and the second one's length."""
    for power, table in enumerate(ZERO_BYTES[:int(length.max(initial=0)).bit_length()]):
        first = np.where(length >> power & 1, _through(table, first), first)
    return first ^ second


def word_payloads(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC and length of every word, lower-cased, and the text it is in."""
    clean = b"  ".join([b"", *texts, b""]).translate(CLEAN)
    words = list(set(clean.split()))
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for i, word in enumerate(words):
        automaton.add_word(f" {word.decode('latin-1')} ", i)  # one character for each byte
    if not words:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)
    automaton.make_automaton()
    found = np.fromiter(automaton.iter(clean.decode("latin-1")), "i8,i8")
    crc = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))[found["f1"]]
    length = np.fromiter(map(len, words), np.int64, len(words))[found["f1"]]
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 2)
    return crc, length, np.searchsorted(ends, found["f0"])


def feature_buckets(texts: list[bytes], max_words: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of every run of up to ``max_words`` words, the text it is in, and
    the number of words in each text."""
    crc, length, text = word_payloads(texts)
    space, run, runs, owners = np.uint32(zlib.crc32(b" ")), crc, [crc], [text]
    for size in range(1, min(max_words, len(crc))):
        run = joined_crc(joined_crc(run[:-1], space, np.ones(len(run) - 1, np.int64)), crc[size:], length[size:])
        within = text[size:] == text[:len(run)]
        runs.append(run[within])
        owners.append(text[size:][within])
    return np.concatenate(runs) % buckets, np.concatenate(owners), np.bincount(text, minlength=len(texts))


def hashed_features(texts: DataFrame, max_words: int, buckets: int) -> DataFrame:
    """Replace the binary column ``text`` by ``n_words``, ``n_features`` and
    ``features``, the buckets as 32-bit integers in a row."""
    kept = [f for f in texts.schema.fields if f.name != "text"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum([len(t) for t in batch["text"].to_pylist()])
            cuts = np.flatnonzero(np.diff(sizes // CHUNK_BYTES)) + 1
            for start, stop in zip([0, *cuts], [*cuts, len(batch)]):
                part = batch.slice(start, stop - start)
                found, text, n_words = feature_buckets(part["text"].to_pylist(), max_words, buckets)
                n = np.bincount(text, minlength=len(part))
                found = np.split(found[np.argsort(text, kind="stable")].astype("<i4"), np.cumsum(n)[:-1])
                yield pa.RecordBatch.from_arrays(
                    [*[part[f.name] for f in kept], pa.array(n_words), pa.array(n),
                     pa.array([x.tobytes() for x in found], pa.binary())],
                    [*[f.name for f in kept], "n_words", "n_features", "features"])

    schema = T.StructType([*kept]).add("n_words", "long").add("n_features", "long").add("features", "binary")
    return texts.mapInArrow(scan, schema)


def bucket_counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all documents lie in each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["features"].to_pylist()), "<i4"), minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    found = hashed.select("features").mapInArrow(count, "bucket long, n long") \
        .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much commoner each bucket is in the
    target, rounded down. Every bucket counts one more, so none is empty."""
    n = len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1.0) * (corpus.sum() + n) / ((s + 1.0) * (target.sum() + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(id_: Column, seed: str) -> Column:
    """A thousandfold Gumbel draw from the id: adding it to log weights and
    taking the highest draws without replacement, in proportion to the weights."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(seed + ":"), F.coalesce(id_.cast("string"), F.lit(""))), 256), 1, 8),
                   16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 2.0 ** 32))).cast("long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, id_col: str = "doc_id", text_col: str = "text",
             target_text_col: str = "text", max_words: int = 2, buckets: int = 10_000, min_words: int = 20,
             seed: str = "2024") -> DataFrame:
    """Draw ``percent`` of the documents so that they resemble ``target``.

    One row per row of ``docs``: its id, ``n_features`` (runs of up to
    ``max_words`` words), ``weight``, the mean gain of its features, ``score``
    (weight and noise) and ``rank`` among those drawn, or NULL. Only texts of
    ``min_words`` or more can be drawn. Ties go to the smaller id, then to fewer
    features; a NULL id comes last. NULL texts have no words. With an empty
    target all that counts is how rare a document's features are. Other columns
    are not read.
    """
    def texts(rows: DataFrame, column: str, *keep: Column) -> DataFrame:
        return rows.select(*keep, F.coalesce(column, F.lit("")).cast("binary").alias("text"))

    hashed = store(hashed_features(texts(docs, text_col, F.col(id_col).alias("id")), max_words, buckets), "features")
    gain = gains(bucket_counts(hashed, buckets),
                 bucket_counts(hashed_features(texts(target, target_text_col), max_words, buckets), buckets))

    @F.pandas_udf(T.LongType())
    def weight(features: pd.Series) -> pd.Series:
        found = [gain[np.frombuffer(f, "<i4")] for f in features]
        return pd.Series([int(g.sum()) // max(len(g), 1) for g in found], dtype="int64")

    scored = hashed.select("id", "n_words", "n_features", weight("features").alias("weight")) \
        .withColumn("score", F.col("weight") + noise(F.col("id"), seed))
    # Sorted partitions number their rows; their sizes, one row each, give the ranks.
    order = [F.col("out"), F.col("score").desc(), F.col("id").asc_nulls_last(), F.col("n_features"), F.col("weight")]
    ranged = scored.withColumn("out", F.col("n_words") < min_words).repartitionByRange(*order) \
        .sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    ranged = store(ranged.withColumn("part", F.shiftright("at", 33)), "scores")
    parts = ranged.groupBy("part").agg(F.count("*").alias("n"), F.count_if(~F.col("out")).alias("fit"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
                         F.floor(F.sum("fit").over(Window.partitionBy()) * percent / 100).alias("drawn"))
    place = F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1) + 1
    return ranged.join(F.broadcast(parts), "part").select(
        F.col("id").alias(id_col), "n_features", "weight", "score",
        F.when(~F.col("out") & (place <= F.col("drawn")), place).alias("rank"))
