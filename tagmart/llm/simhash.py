"""Near-duplicate documents by SimHash fingerprints within a few bits.

Two fingerprints within ``max_bits`` differing bits have a common value within
half that distance of each. So every fingerprint stands for all values of its
half-radius ball, and fingerprints that meet on a value are linked. Shipping
every value would multiply the data by thousands. Instead the values are dealt
out by their leading bits: a fingerprint travels once to each block in which it
has values, and the block expands and matches them there.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagmart.llm.components import connected_components
from tagmart.llm.tables import sized, store

BITS = 64
# Fingerprints per block on average, and values expanded at a time in a block.
BLOCK_FINGERPRINTS = 2048
BLOCK_VALUES = 1 << 22


def fingerprint(text: bytes | None, shingle: int = 4) -> int:
    """SimHash of ``text`` (UTF-8): a bit is 1 if over half of the hashes of
    its word shingles have it. Words are split at ASCII white space, A-Z is
    lower-cased; fewer words than a shingle make one shingle, none give 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    spans = zip(starts[:len(words) - size + 1].tolist(), (ends[size - 1:] - 1).tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[s:e], 42) for s, e in spans),
                         ">u8", len(words) - size + 1)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at:at + 65536]
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(text: Column, shingle: int = 4) -> Column:
    """Fingerprint column (long) of a text column."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(text.cast("binary"))


def _ball(bits: int, radius: int) -> np.ndarray:
    """All masks with at most ``radius`` of the lowest ``bits`` bits set."""
    return np.array([sum(1 << b for b in chosen) for r in range(radius + 1)
                     for chosen in combinations(range(bits), r)], np.uint64)


def _meet(values: np.ndarray, owner_bits: int, prints: np.ndarray, max_bits: int):
    """Pairs (positions in ``prints``) that meet on a value: each one with the
    first of its run. Equal upper parts of ``values`` mark a run."""
    run = values >> np.uint64(owner_bits)
    owner = (values & np.uint64((1 << owner_bits) - 1)).astype(np.int64)
    later = np.flatnonzero(run[1:] == run[:-1]) + 1
    if not len(later):
        return later, later
    opens = np.concatenate(([True], later[1:] != later[:-1] + 1))
    head = np.maximum.accumulate(np.where(opens, later - 1, 0))
    a, b = owner[head], owner[later]
    near = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
    pairs = [np.stack((a[near], b[near]))]
    for at in np.unique(head[~near]):  # different values with equal hashes: rare, so compare all
        group = np.unique(np.append(owner[later[head == at]], owner[at]))
        x, y = np.triu_indices(len(group), 1)
        x, y = group[x], group[y]
        ok = np.bitwise_count(prints[x] ^ prints[y]) <= max_bits
        pairs.append(np.stack((x[ok], y[ok])))
    return np.unique(np.concatenate(pairs, axis=1), axis=1)


def _links(prints: np.ndarray, left: np.ndarray, free: int, max_bits: int, found: list) -> None:
    """Append to ``found`` the pairs of ``prints`` that meet on a value whose
    upper bits are fixed; ``left`` of the ``free`` lower bits may still differ.
    Too many values are halved by their next bit first, so memory is bounded."""
    if len(prints) < 2:
        return
    sizes = [int((left == r).sum()) * sum(math.comb(free, k) for k in range(r + 1))
             for r in range(int(left.max()) + 1)]
    if sum(sizes) > BLOCK_VALUES and free > 1:
        bit = (prints >> np.uint64(free - 1)) & np.uint64(1)
        for side in (0, 1):
            after = left - (bit != side)
            _links(prints[after >= 0], after[after >= 0], free - 1, max_bits, found)
        return
    owner_bits = max(1, (len(prints) - 1).bit_length())
    low = prints & np.uint64((1 << free) - 1)
    parts = []
    for r in range(len(sizes)):
        mine = np.flatnonzero(left == r)
        values = (low[mine, None] ^ _ball(free, r)[None, :]) * np.uint64(0x9E3779B97F4A7C15)
        values &= np.uint64(~((1 << owner_bits) - 1) & (2 ** 64 - 1))
        parts.append((values | mine.astype(np.uint64)[:, None]).ravel())
    values = np.concatenate(parts)
    values.sort()
    a, b = _meet(values, owner_bits, prints, max_bits)
    found.append((prints[a], prints[b]))


def _roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace the pairs by one link from each node to its component's first."""
    nodes, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    x, y = at[:len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while True:
        before, low = root.copy(), np.minimum(root[x], root[y])
        np.minimum.at(root, x, low)
        np.minimum.at(root, y, low)
        root = root[root]
        if (root == before).all():
            return nodes, nodes[root]


def near_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) that join all values of the one long column of ``prints``
    (distinct) within ``max_bits`` differing bits of each other: the links
    connect exactly what those pairs would, without listing every pair."""
    radius = (max_bits + 1) // 2
    count = prints.count()
    lead = min(24, max(1, math.ceil(math.log2(max(2, count / BLOCK_FINGERPRINTS)))))
    masks = F.array(*[F.lit(int(m)).cast("long") for m in _ball(lead, radius)])
    dealt = prints.toDF("print").withColumn("block", F.explode(F.transform(
        masks, lambda m: m.bitwiseXOR(F.shiftrightunsigned("print", BITS - lead)))))

    def match(block: pd.DataFrame) -> pd.DataFrame:
        own = block["print"].to_numpy().view(np.uint64)
        off = np.bitwise_count((own >> np.uint64(BITS - lead)) ^ np.uint64(block["block"].iloc[0]))
        found: list = []
        _links(own, radius - off.astype(np.int64), BITS - lead, max_bits, found)
        if not found:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        a, b = _roots(*(np.concatenate(side) for side in zip(*found)))
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)}).query("a != b")

    return dealt.groupBy("block").applyInPandas(match, "a long, b long")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per row of ``docs``: its id, its ``fingerprint`` (long) and its
    ``component_id``, the smallest id reachable over fingerprints within
    ``max_bits`` differing bits, its own included.

    A NULL text counts as empty, and texts without words share fingerprint 0.
    Repeated rows all appear. NULL ids are ignored when the smallest is taken;
    a group of only such rows has component NULL. Other columns are not read.
    """
    ids = store(docs.select(F.col(id_col).alias("doc"),
                            fingerprints(F.col(text_col), shingle).alias("print")), "fingerprints")
    prints = store(ids.groupBy("print").agg(F.min("doc").alias("first")), "distinct-fingerprints")
    found = connected_components(near_links(prints.select("print"), max_bits))
    grouped = store(prints.join(found.withColumnRenamed("node", "print"), "print", "left")
                    .withColumn("component", F.coalesce("component", "print")), "groups")
    first = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    members = grouped.select("print", "component").join(first, "component")
    return ids.join(members, "print").select(F.col("doc").alias(id_col),
                                             F.col("print").alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document left of each group: the one with the smallest
    id. Of rows that repeat an id, one stays. Rows without an id always stay,
    since nothing tells them apart. All columns are kept."""
    groups = store(simhash_groups(docs.where(F.col(id_col).isNotNull()), id_col, text_col,
                                  shingle, max_bits).toDF("doc", "print", "first"), "members")
    copies = sized(store(groups.where("doc <> first").select("doc").distinct(), "copies"))
    repeated = sized(store(groups.groupBy("doc").count().where("count > 1").select("doc"), "repeated"))
    left = docs.join(copies, docs[id_col] == copies["doc"], "left_anti")
    again = left[id_col] == repeated["doc"]
    return left.join(repeated, again, "left_anti").unionByName(
        left.join(repeated, again, "left_semi").dropDuplicates([id_col]))
