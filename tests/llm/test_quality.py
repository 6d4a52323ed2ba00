import random

import numpy as np
from pyspark.sql import functions as F

from stockroom.llm import quality


def made_up(i, rnd):
    """An invented text; low quality (0) shows in one passage of it only."""
    lines = [" ".join(rnd.choices(["river", "stone", "cloud", "tree", "house"], k=60)).capitalize() + "." for _ in range(rnd.randint(1, 8))]
    if i % 3 == 0:
        lines[rnd.randrange(len(lines))] = "BUY!! NOW!! " * 30
    return "\n".join(lines), int(i % 3 > 0)


def test_held_out_documents_and_odd_rows(spark):
    rnd = random.Random(1)
    made = [(i, *made_up(i, rnd)) for i in range(600)]
    odd = [(900, None), (901, ""), (902, "river stone " * 200_000), (903, "river stone. " * 20_000 + "BUY!! NOW!! " * 20_000)]
    docs = spark.createDataFrame([(i, t, 1) for i, t, *_ in made] + [(i, t, 1) for i, t in odd], "doc_id long, text string, quality int")
    labels = spark.createDataFrame([(i, q) for i, _, q in made[:400]] + [(900, None), (4000, 1), (3, 0)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in quality.score(docs, quality.train(docs, labels)).collect()}
    assert len(got) == len(made) + 4 and all(0 <= s <= 1 for s in got.values())
    assert sum((got[i] >= 0.5) == bool(q) for i, _, q in made[400:]) >= 196
    assert got[900] == got[901] and got[903] < 0.5 < got[902]
    assert {r.score for r in quality.score(docs, quality.train(docs, labels.where("quality = 1"))).collect()} == {0.5}
    assert quality.train(docs, labels.limit(0)) is None and quality.score(docs.limit(0), None).collect() == []


def test_registered_scores_learn_nothing_from_held_out_labels(spark, scratch):
    rnd = random.Random(2)
    made = [(i, *made_up(i, rnd)) for i in range(300)]
    spark.createDataFrame([(i, t) for i, t, _ in made], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    labels = spark.createDataFrame([(i, q) for i, _, q in made], "doc_id long, quality int").withColumn("held_out", quality.is_held_out(F.col("doc_id")))
    for name, q in [("a", "quality"), ("b", "if(held_out, 1 - quality, quality)")]:
        labels.selectExpr("doc_id", f"{q} as quality").write.parquet(f"{scratch}/{name}/labels.parquet")
        spark.read.parquet(f"{scratch}/documents.parquet").write.parquet(f"{scratch}/{name}/documents.parquet")
    a, b = ({r.doc_id: tuple(r) for r in quality.document_quality(spark, f"{scratch}/{name}").collect()} for name in "ab")
    assert a == b and {r[1] for r in a.values()} == {True, False} and all(r[3] == int(r[2] >= 0.5) for r in a.values())


def test_passages_cover_whole_texts():
    text = b"a" * 1000 + b"!" * 400
    got = quality.encode(text)
    assert len(got) == 4 and got[:2, quality.KINDS - 3].tolist() == [1, 1] and got[3, 0] == 1
    long = quality.encode(b"a" * (3 << 20) + b"!")
    assert len(long) == quality.PASSAGES and long[-1, 0] > 0
    assert np.allclose((long[:, : quality.KINDS] ** 2).sum(axis=1), 1)
