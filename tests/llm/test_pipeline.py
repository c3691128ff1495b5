"""The corpus pipeline over small tables; all texts and labels are made up for the test."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def text(seed, n=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(n))


def test_stages_remove_what_they_should_and_keep_the_rest(spark, tmp_path):
    draw, docs, labels = random.Random(1), [], []
    for i in range(400):  # stand-ins for abusive words make one document in five toxic
        words = text(i).split()
        if i % 5 == 0:
            for bad in ("badone", "badtwo", "badthree"):
                words[draw.randrange(60)] = bad
        docs.append((i, " ".join(words)))
        labels.append((i, 1, int(i % 5 == 0)))
    item = text(9000, 40)
    docs += [(1001, text(5001) + "\nshared closing line"), (1002, text(5002) + "\nshared closing line"),
             (1003, text(5001)), (1004, text(5004, 20) + " " + item), (1005, None), (1006, text(5006, 4000))]
    spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in docs],
                          "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    pieces = corpus_pipeline.run(spark, str(tmp_path))
    left = {r.doc_id: r.n for r in pieces.groupBy("doc_id").agg(F.sum("length").alias("n")).collect()}
    clean = {i for i, _ in docs if i < 400 and i % 5}
    assert len(clean & left.keys()) > 0.97 * len(clean)
    assert sum(i in left for i in range(0, 400, 5)) < 20
    assert {1001, 1002, 1006} <= left.keys() and 1004 not in left
    # The copy of 1001 lost its line to it; the closing line stays only once.
    assert left[1002] < left[1001] and left.get(1003, 1) == 1 and left[1006] > 4000
    assert [name for name, _ in corpus_pipeline.STAGES][0] == "toxicity" and len(corpus_pipeline.STAGES) == 5
