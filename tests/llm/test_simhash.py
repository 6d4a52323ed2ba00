import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from stockroom.llm import simhash
from stockroom.llm.components import connected_components


def slow_bits(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(w[i : i + 3]) for i in range(len(w) - 2)] or ([" ".join(w)] if w else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def slow_groups(bits):
    group = {i: i for i in bits}
    for _ in bits:
        for i in bits:
            for j in bits:
                if (bits[i] ^ bits[j]).bit_count() <= 3:
                    group[i] = group[j] = min(group[i], group[j])
    return group


def test_matches_brute_force_on_odd_documents(spark):
    rnd = random.Random(1)
    words = ["alpha", "Beta", "gämma", "delta", "ÉPSILON", "zeta", "eta"]
    base = " ".join(rnd.choices(words, k=400))
    texts = [None, "", " \t\n", "one", "one two", "one TWO", base, base.upper().replace("Ä", "ä"), base + " x", "a " * 30000]
    texts += [base.replace(w, w + "s", 1) for w in words] + [" ".join(rnd.choices(words, k=40)) for _ in range(20)]
    docs = spark.createDataFrame([(i + 5, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    bits = {i + 5: slow_bits(t) for i, t in enumerate(texts)}
    want = slow_groups(bits)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{bits[i]:016x}", want[i]) for i in bits}
    assert simhash.near_duplicates(docs.limit(0)).collect() == []


def test_large_groups_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LARGE_GROUP", 20)
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 62, 4)
    bits = {}
    for i in range(300):
        x = int(centres[i % 4])
        for b in rng.integers(0, 63, rng.integers(0, 5)):
            x ^= 1 << int(b)
        if x not in bits.values():
            bits[i] = x
    links = simhash.near_links(spark.createDataFrame(list(bits.items()), "id long, bits long"))
    got = {r.id: r.component for r in connected_components(links).collect()}
    assert {i: got.get(i, i) for i in bits} == slow_groups(bits)


def test_components_of_paths_loops_and_nulls(spark):
    edges = [(i, i + 1) for i in range(20, 40)] + [(40, 20), (7, 3), (3, 7), (5, 5), (None, 1), (9, 7)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).orderBy("id")
    assert [tuple(r) for r in got.collect()] == [(3, 3), (7, 3), (9, 3)] + [(i, 20) for i in range(20, 41)]
    assert connected_components(spark.range(0).select(F.col("id").alias("a"), F.col("id").alias("b"))).isEmpty()
