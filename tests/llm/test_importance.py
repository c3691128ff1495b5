"""Importance resampling against a plain version; all texts are made up."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tagmart.llm import importance


def test_joined_crcs():
    draw = random.Random(1)
    parts = [(draw.randbytes(draw.randrange(9)), draw.randbytes(n)) for n in [0, 1, 2, 7, 300, 70_000]]
    got = importance.joined_crc(*[np.array(x) for x in zip(*[(zlib.crc32(a), zlib.crc32(b), len(b)) for a, b in parts])])
    assert got.tolist() == [zlib.crc32(a + b) for a, b in parts]


def features(text, max_words):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1)]
    return len(words), [zlib.crc32(run.encode()) % 1000 for run in runs]


def plain(rows, target, max_words, percent):
    found = [(id_, *features(text, max_words)) for id_, text in rows]
    corpus = Counter(b for row in found for b in row[2])
    wanted = Counter(b for _, text in target for b in features(text, max_words)[1])
    s, t = sum(corpus.values()), sum(wanted.values())
    out = []
    for id_, n_words, buckets in found:
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 1000) / ((corpus[b] + 1) * (t + 1000)))) for b in buckets]
        weight = math.floor(sum(gains) / len(gains)) if gains else 0
        h = int(hashlib.sha256(f"2024:{'' if id_ is None else id_}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        out.append([id_, len(buckets), weight, score, None, n_words])
    fit = sorted((r for r in out if r[5] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0, r[1]))
    for rank, row in enumerate(fit[:len(fit) * percent // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in out), key=repr)


@pytest.mark.parametrize("max_words", [1, 3])
def test_draw_agrees_with_a_plain_version(spark, max_words):
    draw = random.Random(max_words)
    pool = [f"w{i}" for i in range(300)] + ["É", "é", "straße", "DON'T", "x-y", "3.5", "\x85", " ", "中文"]
    rows = [(i, draw.choice(["  ", " ", "\n"]).join(draw.choices(pool, k=draw.randrange(0, 90)))) for i in range(300)]
    rows += [(1000, None), (None, rows[7][1]), (None, None), (1001, ""), (1002, " ,. "), (5, rows[5][1]), (5, "other words " * 30),
             (1003, "long " * 200_000), (1004, "x" * 300_000)]
    target = [(i, " ".join(draw.choices(pool[:40], k=30))) for i in range(20)] + [(None, None)]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, rank int, features string").repartition(5)
    bench = spark.createDataFrame(target, "item_id long, text string")
    got = importance.resample(df, bench, 20, max_words=max_words, buckets=1000)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect()), key=repr) == plain(rows, target, max_words, 20)
    assert importance.resample(df.limit(0), bench).count() == 0
    assert importance.resample(df, bench.limit(0)).count() == len(rows)


def test_drawn_documents_resemble_the_target(spark):
    draw = random.Random(3)
    rows = [(i, " ".join(draw.choices([f"{'ab'[i % 2]}{k}" for k in range(50)], k=40))) for i in range(400)]
    target = [(0, " ".join(f"b{k}" for k in range(50)) * 100)]
    got = importance.resample(spark.createDataFrame(rows, "doc_id long, text string"),
                              spark.createDataFrame(target, "item_id long, text string"), 25, buckets=300).where("rank is not null")
    assert sum(r.doc_id % 2 for r in got.collect()) > 80
