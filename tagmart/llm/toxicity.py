"""Toxic documents, scored by a convolutional text classifier.

Words are hashed into an embedding table. Filters over one, two and three
neighbouring words look for the strongest match anywhere in the text, and a
logistic layer weighs those matches. The network is trained with numpy on a
bounded sample of labelled documents; Spark then scores every text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS, SIZE, FILTERS, WIDTHS = 1 << 16, 16, 8, (1, 2, 3)
PAD = 0
WORD = re.compile(r"[^\W\d_]+")
# Frequent function words, enough to tell the languages apart in running text.
FUNCTION_WORDS = {
    "en": "the of and to in that is for with was on are this be at by from it as an",
    "de": "der die und das den von zu mit ist im für auf nicht ein eine auch sich dem des",
    "fr": "le la les des et en du une est que qui dans pour au pas par un sur ce",
    "es": "el la los de que y en las del por con una su para es un se al lo",
}


class WordIds(dict):
    """Bucket of each word, remembered; bucket 0 is padding."""

    def __missing__(self, word: str) -> int:
        if len(self) >= 500_000:
            self.clear()
        self[word] = found = zlib.crc32(word.encode("utf-8", "replace")) % (BUCKETS - 1) + 1
        return found


WORD_IDS = WordIds()
LANGUAGES = ["other", *FUNCTION_WORDS]
LANGUAGE_OF = np.zeros((BUCKETS, len(LANGUAGES)), np.float32)
for _number, _words in enumerate(FUNCTION_WORDS.values(), 1):
    for _word in _words.split():
        LANGUAGE_OF[WORD_IDS[_word], _number] = 1


def word_ids(text: str | None) -> np.ndarray:
    """Buckets of the lower-cased words, then padding for the widest filter."""
    ids = list(map(WORD_IDS.__getitem__, WORD.findall((text or "").lower())))
    return np.array(ids + [PAD] * max(WIDTHS), np.int32)


def language(ids: np.ndarray) -> int:
    """Position in LANGUAGES of the language whose function words are most
    frequent; 0 if there are none."""
    return int(LANGUAGE_OF[ids].sum(0).argmax())


@dataclass
class Network:
    """The classifier; ``cut`` holds the decision threshold of each language."""

    words: np.ndarray
    filters: np.ndarray  # (width step, SIZE, FILTERS), the steps of all widths in a row
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray
    cut: np.ndarray = field(default_factory=lambda: np.zeros(len(LANGUAGES)))

    def matches(self, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest match of every filter and its position. ``steps`` has each
        word's product with every filter step: (words, steps, FILTERS)."""
        best, where, at = [], [], 0
        for width in WIDTHS:
            n = len(steps) - width + 1
            total = steps[:n, at].copy()
            for j in range(1, width):
                total += steps[j:n + j, at + j]
            at += width
            where.append(total.argmax(0))
            best.append(total[where[-1], np.arange(FILTERS)])
        return np.concatenate(best), np.concatenate(where)

    def table(self) -> np.ndarray:
        """Every bucket's product with every filter step, for fast scoring."""
        return np.einsum("bs,ksf->bkf", self.words, self.filters).astype(np.float32)

    def logit(self, ids: np.ndarray, table: np.ndarray) -> float:
        best = np.full(len(self.bias), -np.inf)
        overlap = max(WIDTHS) - 1
        for at in range(0, max(1, len(ids) - overlap), 50_000):  # bounds the memory of long texts
            best = np.maximum(best, self.matches(table[ids[at:at + 50_000 + overlap]])[0])
        return float(np.maximum(best + self.bias, 0) @ self.weights + self.offset[0])


def _prior(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """How much oftener each bucket occurs in toxic texts (log odds, shrunk
    towards 0 for rare words)."""
    seen = np.zeros((2, BUCKETS))
    for ids, label in zip(texts, toxic):
        seen[int(label), np.unique(ids)] += 1
    share = np.clip(toxic.mean(), 0.01, 0.99)
    odds = np.log((seen[1] + 5 * share) / (seen[0] + 5 * (1 - share)) * (1 - share) / share)
    odds[PAD] = 0
    return odds


def train(texts: list[np.ndarray], toxic: np.ndarray, epochs: int = 6, batch: int = 32,
          rate: float = 0.01, seed: int = 7) -> Network:
    """Fit the network with Adam. The first embedding dimension starts from the
    words' log odds, so that the strongest match is a telling word from the start."""
    draw = np.random.default_rng(seed)
    steps, units = sum(WIDTHS), len(WIDTHS) * FILTERS
    words = draw.normal(0, 0.1, (BUCKETS, SIZE))
    words[:, 0] = _prior(texts, toxic) / 2
    words[PAD] = 0
    filters = draw.normal(0, 0.1, (steps, SIZE, FILTERS))
    filters[:, 0] = np.abs(draw.normal(0.5, 0.2, (steps, FILTERS)))
    net = Network(words, filters, np.zeros(units), draw.normal(0.3, 0.05, units), np.array([-1.0]))
    parameters = [net.words, net.filters, net.bias, net.weights, net.offset]
    first, second = ([np.zeros_like(p) for p in parameters] for _ in range(2))
    step_of = np.concatenate([np.full(FILTERS, sum(WIDTHS[:i])) for i in range(len(WIDTHS))])
    width_of, column = np.repeat(WIDTHS, FILTERS), np.tile(np.arange(FILTERS), len(WIDTHS))
    heavy = min(5.0, (len(toxic) - toxic.sum()) / max(1, toxic.sum()))
    moves = 0
    for _ in range(epochs):
        order = draw.permutation(len(texts))
        for low in range(0, len(order), batch):
            slopes = [np.zeros_like(p) if p is not net.words else None for p in parameters]
            touched, pulls = [], []
            for i in order[low:low + batch]:
                ids = texts[i]
                best, where = net.matches(
                    (net.words[ids] @ net.filters.transpose(1, 0, 2).reshape(SIZE, -1)).reshape(-1, steps, FILTERS))
                active = np.maximum(best + net.bias, 0)
                keep = (draw.random(units) > 0.3) / 0.7
                guess = 1 / (1 + np.exp(-(active * keep @ net.weights + net.offset[0])))
                error = (guess - toxic[i]) * (heavy if toxic[i] else 1) / batch
                slopes[3] += error * active * keep
                slopes[4] += error
                back = error * net.weights * keep * (active > 0)
                slopes[2] += back
                for j in range(max(WIDTHS)):
                    unit = np.flatnonzero((width_of > j) & (back != 0))
                    at, of = ids[where[unit] + j], step_of[unit] + j
                    np.add.at(slopes[1], (of, slice(None), column[unit]), back[unit, None] * net.words[at])
                    touched.append(at)
                    pulls.append(back[unit, None] * net.filters[of, :, column[unit]])
            moves += 1
            rows, place = np.unique(np.concatenate(touched), return_inverse=True)
            pull = np.zeros((len(rows), SIZE))
            np.add.at(pull, place, np.concatenate(pulls))
            for k, slope in enumerate([pull, *slopes[1:]]):
                of = rows if k == 0 else slice(None)
                first[k][of] = 0.9 * first[k][of] + 0.1 * slope
                second[k][of] = 0.99 * second[k][of] + 0.01 * slope ** 2
                change = first[k][of] / (1 - 0.9 ** moves) / (np.sqrt(second[k][of] / (1 - 0.99 ** moves)) + 1e-6)
                parameters[k][of] -= rate * (0.3 if k == 0 else 1) * change
            net.words[PAD] = 0
    return net


def _best_cut(logits: np.ndarray, toxic: np.ndarray) -> float:
    """Threshold with the best F1, in the middle of the gap where it lies."""
    order = np.argsort(-logits)
    ranked, hits = logits[order], np.cumsum(toxic[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + toxic.sum())
    f1[:-1][ranked[:-1] == ranked[1:]] = 0  # ties can't be parted
    at = int(f1.argmax())
    return float(ranked[at] + ranked[min(at + 1, len(ranked) - 1)]) / 2


def fit(texts: list[str | None], toxic: np.ndarray, min_toxic: int = 15) -> Network:
    """Train on three quarters of the texts and set the thresholds on the rest:
    one per language (told from the text's own words) with ``min_toxic`` toxic
    texts there, the common one for the others."""
    ids, toxic = [word_ids(t) for t in texts], np.asarray(toxic, float)
    rest = np.arange(len(ids)) % 4 == 3
    if not toxic[~rest].any() or not toxic[rest].any():
        rest[:] = True  # too few examples to hold some back
    used = ~rest if (~rest).any() else rest
    net = train([x for x, u in zip(ids, used) if u], toxic[used]) if len(ids) else train(
        [word_ids("")], np.zeros(1), epochs=1)
    if not toxic.any():
        return net
    table = net.table()
    logits = np.array([net.logit(x, table) for x, r in zip(ids, rest) if r])
    spoken = np.array([language(x) for x, r in zip(ids, rest) if r])
    held = toxic[rest]
    net.cut[:] = _best_cut(logits, held)
    for n in range(len(LANGUAGES)):
        if held[spoken == n].sum() >= min_toxic:
            net.cut[n] = _best_cut(logits[spoken == n], held[spoken == n])
    return net


def scorer(net: Network):
    """Column function from text to score: 0.5 is the language's threshold."""
    table, net = net.table(), Network(np.zeros(0), np.zeros(0), net.bias, net.weights, net.offset, net.cut)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = []
            for text in texts:
                ids = word_ids(text)
                found.append(net.logit(ids, table) - net.cut[language(ids)])
            yield pd.Series(1 / (1 + np.exp(-np.clip(found, -500, 500))), dtype="float64")
        WORD_IDS.clear()  # Spark keeps the worker for later jobs, which need the memory

    return score


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept from training: one in ``folds``, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "toxic", max_rows: int = 10_000) -> Network:
    """Fit on labelled documents that aren't held out: all of them, or
    ``max_rows`` picked by a hash of the id, which is all that the driver holds.
    Rows without an id, label or text are not used; an id that is labelled
    twice is toxic if one label says so, and one that repeats is used once."""
    known = labels.where(~held_out(F.col(id_col))).groupBy(F.col(id_col).alias("of")) \
        .agg(F.max(F.col(label_col).cast("int")).alias("toxic_label")).where("of is not null and toxic_label is not null")
    picked = known.orderBy(F.xxhash64("of"), "of").limit(max_rows)
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("body")) \
        .join(F.broadcast(picked), F.col("doc") == F.col("of")).where("body is not null") \
        .groupBy("doc", "toxic_label").agg(F.min("body").alias("body")).toPandas().sort_values("doc")
    net = fit(list(rows["body"]), rows["toxic_label"].to_numpy())
    WORD_IDS.clear()  # the driver scores nothing itself
    return net


def toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) of
    every row. A NULL text is scored like an empty one, a row without an id
    counts as not held out, repeated rows all appear. Without any toxic example
    scores mean little. Other columns are not read."""
    score = scorer(fit_on_labels(docs, labels, id_col, text_col))
    scored = docs.select(F.col(id_col), held_out(F.col(id_col)).alias("held_out"), score(text_col).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, net: Network, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that ``net`` takes for toxic; all columns are kept."""
    return docs.where(scorer(net)(text_col) < 0.5)
