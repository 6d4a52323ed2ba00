import hashlib
import re

from pyspark.sql import functions as F

from stockroom.llm.personal_data import KINDS, estimate, personal_spans, redact
from stockroom.llm.spans import digest

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# All of this personal data is made up for the test.
TEXTS = [
    None, "", "nothing here", "mail a.b@c.example.org, or x@y@z.com_q@r.s!", "é😀 1.2.3.4 and 300.1.1.1 and 1.2.3.4.5.6.7.8 0001.002.3.0255",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112, 4111  1111 5", "call +1 (275) 555-5927. or +49 30 1234567890123 +1-2", "9" * 50000,
    "a@" * 20000, "1 " * 20000, "a" * 50000, "@a.b" * 500, "ring +44 20 7946 0958 4111111111111111 now", "99999999999999999999.1.1.1 0.0.0.00000000256",
] + [f"please call {n} 555 {n}" for n in range(100, 130)]


def slow(text):
    out = []
    for kind, pattern in BASE.items():
        for m in re.finditer(pattern, text or ""):
            d = [int(c) for c in m[0] if "0" <= c <= "9"]
            luhn = sum(x if i % 2 == 0 else (2 * x - 9 if x > 4 else 2 * x) for i, x in enumerate(d[::-1])) % 10 == 0
            good = {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")), "card": 14 <= len(d) <= 19 and luhn, "phone": 10 <= len(d) <= 15}
            if good[kind]:
                out.append((m.start(), KINDS.index(kind), f"{kind}:{m.start()}:{m.end()}"))
    return [x[-1] for x in sorted(out)]


def test_base_spans_match_a_plain_search(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, kind string")
    got = {r.doc: r for r in digest(docs.select(F.col("doc_id").alias("doc")), personal_spans(docs), KINDS).collect()}
    for i, text in enumerate(TEXTS):
        want = slow(text)
        assert got[i].base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), (text or "")[:80]
        assert set(want) <= set(got[i].spans.split(",")) | {""}
        assert [got[i][f"n_{k}"] for k in KINDS] == [sum(w.startswith(k) for w in want) for k in KINDS]
    assert personal_spans(docs.limit(0)).collect() == []
    clean = {r.doc_id: r.text for r in redact(docs).collect()}
    assert clean[12] == "ring [PHONE] [CARD] now" and clean[2] == TEXTS[2] and clean[0] is None
    assert clean[3].startswith("mail [EMAIL], or x@[EMAIL]")


def test_reliable_labelers_outweigh_an_erring_one():
    patterns = [((1, 1, 1, 0), 400), ((0, 0, 0, 0), 400), ((1, 1, 1, 1), 380), ((0, 0, 0, 1), 390), ((1, 1, None, 0), 20)]
    chances = estimate(patterns)
    assert min(chances[v] for v, _ in patterns if v[0]) > 0.95 and max(chances[v] for v, _ in patterns if not v[0]) < 0.05
