"""Repeated passages against a plain search; all texts are made up for the tests."""

import random

import numpy as np
import pytest

from tagmart.llm import recompression


def plain(rows, window):
    """Words left of each row, by comparing every window with every other."""
    rank = {i: (row[0] is None, row[0] or 0) for i, row in enumerate(rows)}
    split = [(row[1] or "").encode().split() for row in rows]
    first = {}
    for i, words in enumerate(split):
        for at in range(len(words) - window + 1):
            key = tuple(words[at:at + window])
            first[key] = min(first.get(key, rank[i]), rank[i])
    out = []
    for i, words in enumerate(split):
        gone = {at + k for at in range(len(words) - window + 1) for k in range(window)
                if first[tuple(words[at:at + window])] < rank[i]}
        out.append((rows[i][0], len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return sorted(out, key=repr)


def texts(seed, n, pool, length):
    """Texts that share passages of all lengths, with runs of one word."""
    draw = random.Random(seed)
    stock = [f"w{draw.randrange(pool)}" for _ in range(400)]
    out = []
    for _ in range(n):
        words = []
        while len(words) < length:
            kind = draw.randrange(4)
            at = draw.randrange(len(stock))
            words += stock[at:at + draw.randrange(8, 30)] if kind < 2 else \
                [draw.choice(stock)] * draw.randrange(1, 20) if kind == 2 else \
                [f"x{draw.randrange(pool)}" for _ in range(draw.randrange(1, 12))]
        out.append(draw.choice([" ", "\n", " \t "]).join(words))
    return out


@pytest.mark.parametrize("pool", [2, 5, 60, 5000])
def test_equal_windows_share_a_name(pool):
    """Whatever stands around them, and however few different words there are."""
    found = recompression.Passages([t.encode() for t in texts(pool, 60, pool, 120)], 13)
    table = np.zeros(1 << recompression.FILTER_SLOT_BITS, np.uint64)
    shared, n = found.named()
    shared = shared[n > 1]
    np.bitwise_or.at(table, recompression.slot(shared), np.uint64(1) << (shared & np.uint64(63)))
    asked = set(found.near(table))
    places = {}
    for at in np.flatnonzero(found.text[12:] == found.text[:-12]):
        places.setdefault(found.hashes[at], []).append(at)
    for same in places.values():
        if len({found.text[at] for at in same}) > 1:
            assert asked.issuperset(same)


def test_repeated_passages_agree_with_a_plain_search(spark):
    rows = [(i * 3 % 50, t) for i, t in enumerate(texts(1, 40, 3000, 150))]
    rows += [(200, rows[3][1]), (None, rows[5][1]), (None, rows[5][1]), (201, None), (None, None), (202, ""), (203, " \n"),
             (7, "another text under an id that repeats " * 3), (7, rows[9][1]), (204, "é ü " * 20), (205, "é ü " * 13),
             (206, " ".join(["long"] * 5000 + texts(2, 1, 50, 20000))), (207, "one " * 30000), (208, "two one " + "one " * 14)]
    df = spark.createDataFrame([(i, t, "x", 1, None) for i, t in rows],
                               "doc_id long, text string, kept string, n_words long, stretches string").repartition(5)
    got = recompression.drop_repeated_passages(df)
    assert got.columns == ["doc_id", "n_words", "n_removed", "kept"]
    assert sorted(map(tuple, got.collect()), key=repr) == plain(rows, 13)
    assert recompression.drop_repeated_passages(df.limit(0)).count() == 0


def test_other_windows(spark):
    rows = [(i, t) for i, t in enumerate(texts(4, 20, 40, 60))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    for window in (2, 5, 30):
        got = recompression.drop_repeated_passages(df, window=window)
        assert sorted(map(tuple, got.collect()), key=repr) == plain(rows, window)
