"""Passages that documents share, found by recompression.

Each document's words are compressed in rounds. First every run of one word gets
a name, then pairs of neighbouring symbols do: half of all symbols, drawn by
their hash, may begin a pair and the other half may end one, so pairs never
overlap. Names are hashes of what they stand for. Equal passages therefore
get equal symbols in every document, except for a few at their edges, without
any table of names.

Wherever two symbols meet, the words around that border name it. A passage that
is repeated holds a border that its other place has too, so documents share
passages only around shared borders. There, each window of words is looked up
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagmart.llm.tables import light, store

SPACES = b" \t\n\v\f\r"
NO_ID = (1 << 63) - 1  # documents without an id come after all others
ROUNDS = 3
CHUNK_BYTES = 1 << 19
# Tasks get the shared names as a table of 2^22 words of 64 bits, whatever their
# number. If they are so many that the table fills up, more windows are looked up
# than need be; none is missed.
FILTER_SLOT_BITS = 22
BROADCAST_BYTES = 32 << 20


def mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ np.uint64(salt * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def pair_name(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mixed(mixed(a, 1) + b, 2)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words begin and the last end.
    Words are what ASCII white space separates."""
    raw = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), np.uint8)
    inside = ~np.isin(raw, np.frombuffer(SPACES, np.uint8))
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    eight = np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,))
    h, at, left = (ends - starts).astype(np.uint64), starts, ends - starts
    who = np.arange(len(starts))
    while len(who):
        part = eight[at] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (8 * (8 - np.minimum(left, 8))).astype(np.uint64))
        h[who] = pair_name(h[who], part)
        more = left > 8
        who, at, left = who[more], at[more] + 8, left[more] - 8
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    first = np.searchsorted(starts, np.concatenate([[0], np.cumsum(sizes + 1)]) + 1)
    return h, first


def borders(w: np.ndarray, first: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Borders between the symbols left after ``rounds``: the word each stands
    before, and the first and last (exclusive) of the words that decided it.
    Wherever these words are, the border is. ``first`` has where each text
    begins; borders that hang on a text's edge are decided by words beyond it."""
    n = len(w)
    edge = np.zeros(n + 1, bool)
    edge[first] = edge[n] = True
    # Runs: a border needs different words on both sides.
    at = np.flatnonzero(edge | np.concatenate([[True], w[1:] != w[:-1], [True]]))
    edge = edge[at]
    low, high = np.where(edge, -n, at - 1), np.where(edge, 2 * n, at + 1)
    # Of each symbol: the words that decided what it is made of.
    inner_low, inner_high = at[:-1], at[1:]
    size = np.diff(at)
    symbol = np.where(size > 1, pair_name(w[at[:-1]], size.astype(np.uint64)), w[at[:-1]])
    for step in range(rounds):
        if len(symbol) < 2:
            break
        opens = mixed(symbol, step + 3) >> np.uint64(63) == 1
        joined = np.zeros(len(at), bool)  # across this border
        joined[1:-1] = opens[:-1] & ~opens[1:] & ~edge[1:-1]
        own_low = np.minimum(np.minimum(low[:-1], low[1:]), inner_low)
        own_high = np.maximum(np.maximum(high[:-1], high[1:]), inner_high)
        # A border stays if the symbol before it can't open a pair, or the one
        # after it can't close one. Either will do; take the one with fewer words.
        before = ~opens[:-1]
        after = opens[1:]
        wide = own_high - own_low
        use = np.arange(len(symbol) - 1) + (~before | after & (wide[1:] < wide[:-1]))
        low[1:-1] = np.where(edge[1:-1], low[1:-1], np.minimum(low[1:-1], own_low[use]))
        high[1:-1] = np.where(edge[1:-1], high[1:-1], np.maximum(high[1:-1], own_high[use]))
        kept = np.flatnonzero(~joined)
        first_of, last_of = kept[:-1], kept[1:] - 1  # the same for a symbol left alone
        paired = first_of < last_of
        inner_low = np.where(paired, np.minimum(own_low[first_of], own_low[last_of]), inner_low[first_of])
        inner_high = np.where(paired, np.maximum(own_high[first_of], own_high[last_of]), inner_high[first_of])
        symbol = np.where(paired, pair_name(symbol[first_of], symbol[last_of]), symbol[first_of])
        at, edge, low, high = at[kept], edge[kept], low[kept], high[kept]
    return at, low, high


def run_hashes(w: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on (0 where fewer are left)."""
    out = np.zeros(len(w), np.uint64)
    if len(w) >= size:
        h = np.full(len(w) - size + 1, size, np.uint64)
        for k in range(size):
            h = h * np.uint64(0xD6E8FEB86659FD93) + w[k:k + len(h)]
        out[:len(h)] = mixed(h)
    return out


class Passages:
    """The windows of ``window`` words in some texts, and the names they go by."""

    def __init__(self, texts: list[bytes], window: int):
        self.window, around = window, min(4, window // 2)
        w, first = word_hashes(texts)
        n = len(w)
        at, low, high = borders(w, first)
        self.text = np.repeat(np.arange(len(texts)), np.diff(first))
        end = first[1:][self.text]
        self.hashes = run_hashes(w, window)
        starts = np.arange(n) + window <= end
        # Borders with enough words of their text on both sides.
        inside = (at < n) & (at >= around)
        at, low, high = at[inside], low[inside], high[inside]
        inside = (self.text[at - around] == self.text[at]) & (at + around <= end[at])
        at, low, high = at[inside], low[inside], high[inside]
        self.at, self.around = at, around
        # Windows that hold all that decides a border share it with every equal window.
        low, high = np.minimum(low, at - around), np.maximum(high, at + around)
        self.sure = high - low <= window
        self.low, self.high = low, high
        self.known = self._spread(self.high[self.sure] - window, self.low[self.sure]) & starts
        self.alone = np.flatnonzero(starts & ~self.known)  # go by all their words instead
        self.names = np.concatenate([run_hashes(w, 2 * around)[at - around], mixed(self.hashes[self.alone], 9)])

    def _spread(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Which words lie between any ``first`` and its ``last``, both included."""
        n = len(self.text)
        steps = np.bincount(np.maximum(first, 0), minlength=n + 1) - np.bincount(last + 1, minlength=n + 1)
        return np.cumsum(steps)[:n] > 0

    def named(self) -> tuple[np.ndarray, np.ndarray]:
        """Each name, and how many of the texts have it."""
        text = self.text[np.concatenate([self.at, self.alone])]
        order = np.argsort(self.names, kind="stable")
        names, text = self.names[order], text[order]
        other = np.concatenate([[True], names[1:] != names[:-1]])
        again = other | np.concatenate([[True], text[1:] != text[:-1]])
        heads = np.flatnonzero(other)
        return names[heads], np.add.reduceat(again.astype(np.int64), heads) if len(heads) else heads

    def near(self, shared: np.ndarray) -> np.ndarray:
        """Starts of the windows that may stand in another text, given a table of
        the ``shared`` names: an equal window has the names of all borders that
        are decided within it."""
        hit = (shared[slot(self.names)] >> (self.names & np.uint64(63))) & np.uint64(1) == 1
        hit, whole = hit[:len(self.at)], hit[len(self.at):]
        other = self.sure & ~hit
        asked = self.known & ~self._spread(self.high[other] - self.window, self.low[other])
        # There the border may be decided by fewer words, and go by its own name.
        met = self._spread(self.at[hit] + self.around - self.window, self.at[hit] - self.around)
        asked[self.alone] = whole | met[self.alone]
        return np.flatnonzero(asked)


def slot(names: np.ndarray) -> np.ndarray:
    return (names >> np.uint64(64 - FILTER_SLOT_BITS)).astype(np.int64)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in parts of about ``CHUNK_BYTES`` of text."""
    for batch in batches:
        sizes = np.diff(np.frombuffer(batch["text"].buffers()[1], np.int32)[batch["text"].offset:][:len(batch) + 1])
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK_BYTES)) + 1
        for start, stop in zip([0, *cuts], [*cuts, len(batch)]):
            if start < stop:
                yield batch.slice(start, stop - start)


def shared_names(texts: DataFrame, window: int) -> np.ndarray:
    """A table of bits, set for the names that more than one text has."""
    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            found, n = Passages(part["text"].to_pylist(), window).named()
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["name", "n"])

    counted = texts.select("text").mapInArrow(names, "name long, n long").groupBy("name").agg(F.sum("n").alias("n"))
    bits = counted.where("n > 1").groupBy(F.shiftrightunsigned("name", 64 - FILTER_SLOT_BITS).alias("slot")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("name").bitwiseAND(63).cast("int"))).alias("bits"))
    table = np.zeros(1 << FILTER_SLOT_BITS, np.uint64)
    found = bits.toArrow()
    table[found["slot"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return table


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def covered(starts: pd.Series, window: pd.Series) -> pd.Series:
    """First and last (exclusive) word of each stretch that the windows cover."""
    def merge(at: np.ndarray, size: int) -> np.ndarray:
        at = np.sort(at)
        gap = np.flatnonzero(np.diff(at) > size)
        return np.stack([at[np.append(0, gap + 1)], at[np.append(gap, len(at) - 1)] + size], 1).ravel()
    return pd.Series([merge(np.asarray(a), w) for a, w in zip(starts, window)])


@F.pandas_udf(T.StructType().add("n_words", "long").add("n_removed", "long").add("kept", "string"))
def without(text: pd.Series, stretches: pd.Series, copies: pd.Series, window: pd.Series) -> pd.DataFrame:
    """The words of ``text`` outside the stretches, joined by one space. A copy
    of a whole text keeps none, if it has as many as a window."""
    rows = []
    for content, ranges, is_copy, size in zip(text, stretches, copies, window):
        words = content.split()
        n = len(words)
        if is_copy and n >= size:
            words = []
        elif ranges is not None:
            for start, stop in np.asarray(ranges).reshape(-1, 2)[::-1]:
                del words[start:stop]
        rows.append((n, n - len(words), b" ".join(words).decode(errors="replace")))
    return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           window: int = 13) -> DataFrame:
    """Leave each passage only in the document with the smallest id.

    One row per row of ``docs``: its id, ``n_words``, ``n_removed`` and ``kept``,
    the words left, joined by one space. A word goes if it lies in ``window``
    consecutive words that also stand in a document with a smaller integer id.
    Passages are judged on the texts as they came. Documents without an id come
    last, and rows that repeat an id don't count against each other. NULL texts
    have no words; texts shorter than ``window`` stay whole. Other columns are
    not read.
    """
    spark = docs.sparkSession
    text = F.coalesce(text_col, F.lit(""))
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"), F.xxhash64(text).alias("key"),
                        text.cast("binary").alias("text"), F.col(id_col).alias("id"))
    # Equal texts are one symbol; only the first of them is looked into.
    copied = store(texts.groupBy("key").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
                   .where("first < last").select("key", "first"), "copied-texts")
    texts = texts.join(light(copied, BROADCAST_BYTES), "key", "left") \
        .withColumn("is_copy", F.coalesce(F.col("first") < F.col("doc"), F.lit(False)))
    firsts = texts.where("not is_copy")
    known = spark.sparkContext.broadcast(shared_names(firsts, window))

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            found = Passages(part["text"].to_pylist(), window)
            at = found.near(known.value)
            of = found.text[at]
            begin = np.searchsorted(found.text, of)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.hashes[at].view(np.int64)), part["doc"].take(pa.array(of)),
                 part["key"].take(pa.array(of)), pa.array((at - begin).astype(np.int32))], ["window", "doc", "key", "at"])

    windows = store(firsts.select("doc", "key", "text").mapInArrow(near, "window long, doc long, key long, at int"), "windows")
    # Stored, so that Spark can split the join where one passage is in very many documents.
    first = store(windows.groupBy("window").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
                  .where("first < last").select("window", "first"), "first-places")
    repeats = windows.join(first, "window").where("doc > first") \
        .groupBy("doc", "key").agg(F.collect_set("at").alias("starts"))
    stretches = store(repeats.select("doc", "key", covered("starts", F.lit(window)).alias("stretches")), "stretches")
    cut = texts.join(light(stretches, BROADCAST_BYTES), ["doc", "key"], "left") \
        .select("id", without("text", "stretches", "is_copy", F.lit(window)).alias("cut"))
    return cut.select(F.col("id").alias(id_col), "cut.n_words", "cut.n_removed", "cut.kept")
