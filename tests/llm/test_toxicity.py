import random

from xxhash import xxh64_intdigest

from stockroom.llm import toxicity

WORDS = [a + b for a in ("river", "Stone", "cloud", "tree", "house", "green") for b in map(str, range(400))]


def made_up(i, rnd):
    """An invented text and its labels: slurs make it toxic, symbols make it junk."""
    words = rnd.choices(WORDS, k=rnd.randint(20, 300))
    junk, toxic = i % 7 == 0, i % 4 == 0
    if toxic:
        for _ in range(2):
            words.insert(rnd.randrange(len(words)), rnd.choice(["Blockhead,", "nitwit"]))
    return " ".join(w + "%%%" if junk else w for w in words), int(not junk), int(toxic)


def test_held_out_documents_and_odd_rows(spark):
    rnd = random.Random(2)
    made = [(i, *made_up(i, rnd)) for i in range(600)]
    odd = [(900, None), (901, ""), (902, "river stone " * 20000), (903, "river stone " * 20000 + "nitwit blockhead")]
    docs = spark.createDataFrame([(i, t, "x") for i, t, *_ in made] + [(i, t, "x") for i, t in odd], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, q, x) for i, _, q, x in made[:400]] + [(900, None, 1), (12345, 1, 1)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in toxicity.judge(docs, labels).collect()}
    assert len(got) == len(made) + 4
    assert sum(got[i].toxic == bool(x) for i, _, _, x in made[400:]) >= 196
    assert sum(got[i].junk != bool(q) for i, _, q, _ in made[400:]) >= 196
    assert [got[i].toxic for i in (900, 901, 902, 903)] == [False, False, False, True]
    assert {r.toxic for r in toxicity.judge(docs, labels.limit(0)).collect()} == {False}
    assert toxicity.judge(docs.limit(0), labels).collect() == []


def test_copies_of_one_text_teach_nothing(spark):
    docs = spark.createDataFrame([(i, "nitwit stone") for i in range(20)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2, 1 - i % 2) for i in range(20)], "doc_id long, quality int, toxic int")
    assert {(r.toxic, r.toxic_probability) for r in toxicity.judge(docs, labels).collect()} == {(False, None)}


def test_different_texts_teach_though_they_share_words(spark):
    rnd = random.Random(3)
    made = [made_up(i, rnd) for i in range(200)]
    shared = " ".join(sorted(map(str.lower, WORDS), key=xxh64_intdigest)[:9])
    docs = spark.createDataFrame([(i, f"{shared} {t}") for i, (t, *_) in enumerate(made)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q, x) for i, (_, q, x) in enumerate(made)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.toxic for r in toxicity.judge(docs, labels).collect()}
    assert sum(got[i] == bool(x) for i, (*_, x) in enumerate(made)) >= 196
