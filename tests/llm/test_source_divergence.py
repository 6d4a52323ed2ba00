import random

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

from stockroom.llm import source_divergence as sd

DOCS = "doc_id long, text string, lang string, source string, value int"


def by_sql(docs):
    con = duckdb.connect()
    con.register("documents", pa.Table.from_pylist([dict(zip(["doc_id", "text", "lang", "source"], d)) for d in docs], pa.schema([("doc_id", pa.int64()), *[(c, pa.string()) for c in ("text", "lang", "source")]])))
    return sorted(con.execute(sd.DOCUMENT_SOURCE_DIVERGENCE_SQL).fetchall())


def test_agrees_with_sql_on_made_up_documents(spark, scratch):
    rnd = random.Random(4)
    words = ["River", "stone", "ÉTÉ", "été", "cloud", "tree's", "house-boat", "x", "日本", "Tree", "STONE"]
    docs = [(i, " ".join(rnd.choices(words[: 4 + i % 8], k=rnd.randint(0, 30))), "ab"[i % 2], f"s{i % 5 * i % 4}") for i in range(150)]
    docs += [(200, None, "a", "silent"), (201, "", "c", "alone"), (202, "12 ?", "c", None), (203, "stone", None, None), (204, "river stone " * 100_000, "a", "s1")]
    docs += [docs[3]] * 40  # one document many times
    spark.createDataFrame([(*d, 7) for d in docs], DOCS).write.parquet(f"{scratch}/documents.parquet")
    got = sd.document_source_divergence(spark, scratch)
    assert dict(got.dtypes) == {"lang": "string", "source": "string", "part": "string", "item": "string", "value": "bigint", "rank": "int"}
    assert sorted(map(tuple, got.collect())) == by_sql(docs)
    assert sd.source_divergence(spark.createDataFrame([], DOCS)).collect() == []


def test_stripes_are_the_same_however_often_a_task_hands_them_on(monkeypatch):
    docs = pa.RecordBatch.from_pydict({"lang": ["a", "a", "b"] * 20, "source": ["s", "t", "s"] * 20, "text": ["x y y", "y z w", "x"] * 20})

    def counted():
        sums = {}
        for b in sd.fold(iter([docs])):
            for r in b.to_pylist():
                for c in r["counts"]:
                    key = r["lang"], r["term"], c["source"]
                    sums[key] = sums.get(key, 0) + c["n"]
        return sums

    whole = counted()
    assert whole["a", "y", "s"] == 40 and whole["a", "y", None] == 40 and whole["a", None, "t"] == 20
    monkeypatch.setattr(sd, "HELD", 3)
    monkeypatch.setattr(sd, "PIECE", 2)
    assert counted() == whole


def test_counts_beyond_64_bits_stay_exact(spark):
    huge = 3 * 10**10
    rows = [("a", "x", [("s", huge), ("t", 1)], [("s", huge + 5), ("t", 1)], 2), ("a", "y", [("s", 5)], [("s", huge + 5), ("t", 1)], 2)]
    cells = "array<struct<source: string, n: long>>"
    df = spark.createDataFrame(rows, f"lang string, term string, counts {cells}, sources array<struct<source: string, total: long>>, terms long")
    found = {(r.part, r.source, r.item): r.value for r in df.mapInArrow(sd.divergences(10), "lang string, source string, part string, item string, value long").groupBy("part", "source", "item").agg(F.sum("value").alias("value")).collect()}

    def share(n, total):
        return 1 + 10**9 * (n + 2) // (total + 4)

    p, q = [share(huge, huge + 5), share(5, huge + 5)], [share(1, 1), share(0, 1)]
    assert found["pair", "s", "t"] == found["pair", "t", "s"] == sum((a - b) ** 2 // (a + b) for a, b in zip(p, q))
