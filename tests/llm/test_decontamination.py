import random
import re

from stockroom.llm.decontamination import contamination


def slow(texts, items):
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    out = {}
    for i, t in texts:
        w, hit, found = words(t), set(), set()
        for name, item in items:
            v = words(item)
            n = min(10, len(v))
            windows = {tuple(v[k : k + n]) for k in range(len(v) - n + 1)} if v else set()
            for p in range(len(w) - n + 1):
                if tuple(w[p : p + n]) in windows:
                    hit |= set(range(p, p + n))
                    found.add(str(name))
        out[i] = (len(w), len(hit), sorted(found), bool(hit))
    return out


def test_matches_brute_force(spark):
    rnd = random.Random(4)
    vocabulary = ["Ape", "bear", "çat", "dog2", "É", "fox"]

    def item(n):
        return [rnd.choice(vocabulary) for _ in range(n)]

    items = [(i, item(rnd.choice([10, 11, 15, 40]))) for i in range(12)] + [(20, item(7)), (21, item(9)), (22, [])]
    bench = [(i, ", ".join(w)) for i, w in items] + [(0, ", ".join(items[0][1])), (30, None)]
    texts = [(1, None), (2, ""), (3, "-- !"), (4, "ape")]
    for i in range(10, 70):
        w = item(rnd.randint(0, 60))
        for _ in range(rnd.randint(0, 3)):
            _, v = rnd.choice(items)
            a = rnd.randint(0, max(0, len(v) - 9))
            at = rnd.randint(0, len(w))
            w[at:at] = v[a : a + rnd.randint(5, 20)]
        texts.append((i, rnd.choice([" ", "... ", "\n"]).join(w).upper().replace("Ç", "ç")))
    texts.append((99, "ape bear " * 20000 + " ".join(items[0][1])))
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, items string")
    b = spark.createDataFrame(bench, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in contamination(docs, b).collect()}
    want = slow(texts, bench)
    assert sum(x[3] for x in want.values()) > 20
    assert got == want
    assert contamination(docs.limit(0), b).collect() == []
    assert not any(r.contaminated for r in contamination(docs, b.limit(0)).collect())
