"""Personal data in texts: patterns, and what several weak labelers together suggest."""

from __future__ import annotations

from math import exp, log, prod

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.llm.common import free_name, table
from stockroom.llm.spans import digest, find_spans
from stockroom.staging import saved

KINDS = ["email", "ip", "card", "phone"]
# Possessive, and anchored where a run begins, so that long runs are read once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Anything that might be a number or an address of a person.
CANDIDATES = {
    "number": r"(?<![0-9A-Za-z])\+?\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,18}(?![0-9A-Za-z])",
    "address": r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64}\x20?(?:@|[\[(](?:at|AT)[\])])\x20?[A-Za-z0-9-]{1,63}(?:\x20?(?:\.|[\[(](?:dot|DOT)[\])])\x20?[A-Za-z0-9-]{1,63}){1,5}",
}
#: First digits of payment card numbers.
CARD_PREFIXES = "3[47]|4|5[1-5]|6011|65"
#: Common top-level domains.
DOMAINS = "com|net|org|edu|gov|info|io|de|fr|es|uk|eu"
TELLING = "phone|tel|call|mobile|fax|mail|contact|card|visa|write to|reach"
MISLEADING = "order|invoice|isbn|serial|version|total|price|page|ticket|license"
LABELERS = ["pattern", "shape", "gazetteer", "context"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right."""
    n = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        x = F.substring(digits, n - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, x).otherwise(x * 2 - F.when(x > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), add) % 10 == 0


def valid(kind: Column, value: Column) -> Column:
    """Whether a match of a kind's pattern holds up: parts to 255, 14 to 19 digits that pass Luhn, 10 to 15 digits."""
    digits, octets = _digits(value), F.split(value, r"\.")
    small = F.forall(octets, lambda x: F.length(F.regexp_replace(x, "^0+", "")).between(0, 3) & (F.coalesce(F.try_to_number(F.right(x, F.lit(3)), F.lit("999")), F.lit(0)) <= 255))
    card = F.length(digits).between(14, 19)
    return (
        F.when(kind == "email", True).when(kind == "ip", small).when(kind == "card", card & F.when(card, _luhn(digits)).otherwise(False)).otherwise(F.length(digits).between(10, 15))
    )


def votes(spans: DataFrame) -> DataFrame:
    """Add each labeler's vote on candidate spans: 1 personal, 0 not, null for no opinion."""
    d, near = _digits(F.col("value")), F.lower(F.concat_ws(" ", "before", "after"))
    number = F.col("kind") == "number"
    length = F.length(d)
    plain = F.regexp_replace(F.regexp_replace("value", r"\x20?[\[(](?:at|AT)[\])]\x20?", "@"), r"\x20?[\[(](?:dot|DOT)[\])]\x20?", ".")
    shape = F.when(number, length.between(9, 16) & ~F.col("value").rlike(r"^(?:19|20)[0-9]{2}-")).otherwise(plain.rlike("@[^@]*[A-Za-z]"))
    is_card, is_call = length.between(14, 16), F.col("value").rlike(r"^[+(]")
    return spans.select(
        "*",
        F.when(number, F.when(is_call, length.between(10, 15)).when(length.between(14, 19), _luhn(d))).otherwise(plain.rlike(r"^[^@\x20]+@[^@\x20]+\.[A-Za-z]{2,}$")).cast("int").alias("pattern"),
        shape.cast("int").alias("shape"),
        F.when(number, F.when(is_card, d.rlike(f"^(?:{CARD_PREFIXES})")).when(is_call, F.lit(True))).otherwise(plain.rlike(rf"\.(?:{DOMAINS})$")).cast("int").alias("gazetteer"),
        F.when(near.rlike(rf"\b(?:{TELLING})"), 1).when(near.rlike(rf"\b(?:{MISLEADING})"), 0).alias("context"),
    )


def estimate(patterns: list[tuple[tuple[int | None, ...], int]], rounds: int = 50) -> dict[tuple[int | None, ...], float]:
    """The chance that a span is personal, by its votes: expectation-maximisation over vote patterns and their counts.

    Each labeler has a rate of right votes on personal spans and one on others, and a share of spans is
    personal. Labelers start out as right in 8 of 10 votes, and count as having cast ten such votes before.
    """
    share, rates = 0.5, [(0.8, 0.8)] * len(LABELERS)
    chances: dict = {}
    for _ in range(rounds):
        for votes_, _n in patterns:
            yes = share * prod(r if v else 1 - r for v, (r, _) in zip(votes_, rates) if v is not None)
            no = (1 - share) * prod(1 - r if v else r for v, (_, r) in zip(votes_, rates) if v is not None)
            chances[votes_] = yes / (yes + no)
        total = sum(n for _, n in patterns)
        share = (5 + sum(chances[v] * n for v, n in patterns)) / (10 + total)
        rates = []
        for k in range(len(LABELERS)):
            cast = [(v[k], chances[v], n) for v, n in patterns if v[k] is not None]
            rates.append(((8 + sum(p * n * v for v, p, n in cast)) / (10 + sum(p * n for _, p, n in cast)), (8 + sum((1 - p) * n * (1 - v) for v, p, n in cast)) / (10 + sum((1 - p) * n for _, p, n in cast))))
    return chances


def suggested_spans(texts: DataFrame) -> DataFrame:
    """Spans of `texts` (doc, t) that a classifier trained on the labelers' joint verdict takes for personal data.

    The labelers' votes on all candidates are counted by pattern, their reliabilities estimated from these
    counts, and the resulting chances teach a naive Bayes classifier that sees the span itself: its kind,
    length, separators and the characters around it. Returns doc, kind (one of KINDS), start, end.
    """
    spans = saved(votes(find_spans(texts, CANDIDATES)))
    patterns = [(tuple(r[:-1]), r[-1]) for r in spans.groupBy(*LABELERS).count().collect()]  # 3 ** 4 at most
    if not patterns:
        return spans.select("doc", "kind", "start", "end")
    chances = estimate(patterns)
    key = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in LABELERS])
    chance = F.create_map(*[F.lit(x) for v, p in chances.items() for x in (",".join("-" if k is None else str(k) for k in v), p)])[key]
    d = _digits(F.col("value"))
    features = {
        "length": F.concat_ws(":", "kind", F.least(F.length(d), F.lit(20))),
        "start": F.concat_ws(":", "kind", F.regexp_replace(F.left("value", F.lit(1)), "[A-Za-z]", "a")),
        "marks": F.concat_ws(":", "kind", F.left(F.regexp_replace("value", "[0-9A-Za-z]", ""), F.lit(4))),
        "before": F.coalesce(F.regexp_replace(F.right("before", F.lit(1)), r"[\p{L}]", "a"), F.lit("")),
        "votes": key,
    }
    seen = saved(spans.select("doc", "kind", "start", "end", "value", chance.alias("p"), *[f.alias(f"f_{n}") for n, f in features.items()]))
    whole = seen.agg(F.sum("p"), F.sum(1 - F.col("p"))).first()
    score = F.lit(log((whole[0] + 1) / (whole[1] + 1)))
    for name in features:
        sums = seen.groupBy(f"f_{name}").agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no"))
        weights = sums.select(f"f_{name}", (F.log((F.col("yes") + 1) / (whole[0] + 2)) - F.log((F.col("no") + 1) / (whole[1] + 2))).alias(f"w_{name}"))
        seen = seen.join(weights, f"f_{name}")
        score = score + F.col(f"w_{name}")
    digits = F.length(d)
    kind = F.when(F.col("kind") == "address", "email").when(digits.between(14, 19) & ~F.col("value").startswith("+"), "card").otherwise("phone")
    return seen.where(score > 0).select("doc", kind.alias("kind"), "start", "end")


def personal_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data in whole texts: (doc, kind, start, end, base), positions in code points, end exclusive.

    base spans match a kind's pattern and pass its check; the others are suggested by weak supervision and
    overlap no base span. Null and empty texts have none. Document ids must be unique; the results depend on
    all documents given.
    """
    texts = saved(docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("t")).where(F.col("t").rlike(r"[0-9@]|[\[(](?:at|AT)[\])]")))
    base = saved(find_spans(texts, PATTERNS).where(valid(F.col("kind"), F.col("value"))).select("doc", "kind", "start", "end", F.lit(True).alias("base")))
    more = suggested_spans(texts).withColumn("base", F.lit(False))
    # Base spans reach up to the farthest end so far; a suggestion must begin behind it and end before the next.
    both = base.union(more)
    behind, ahead = Window.partitionBy("doc").orderBy("start", F.desc("base")).rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy("doc").orderBy("start", F.desc("base")).rowsBetween(1, Window.unboundedFollowing)
    end, start = F.max(F.when(F.col("base"), F.col("end"))).over(behind), F.min(F.when(F.col("base"), F.col("start"))).over(ahead)
    free = (F.coalesce(end, F.lit(0)) <= F.col("start")) & F.coalesce(start >= F.col("end"), F.lit(True))
    return both.withColumn("free", free).where("base or free").drop("free")


def redact(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with each stretch of personal data replaced by its kind, as in [EMAIL]. Other columns stay, whatever their names."""
    order = Window.partitionBy("doc").orderBy("start", "end", "kind")
    spans = personal_spans(docs, doc_id, text).withColumn("reach", F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)))
    runs = spans.withColumn("run", F.sum(F.when(F.col("start") < F.col("reach"), 0).otherwise(1)).over(order))
    cuts = runs.groupBy("doc", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("kind", F.struct("start", "end", "kind")).alias("kind"))
    name = free_name(docs, "cuts")
    cuts = saved(cuts.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("start", "end", "kind"))).alias(name)))
    part = F.expr(f"""array_join(transform(sequence(0, size({name})), i -> concat(
        if(i = 0, '', concat('[', upper({name}[i - 1].kind), ']')),
        substring(`{text}`, if(i = 0, 0, {name}[i - 1].end) + 1, if(i = size({name}), length(`{text}`), {name}[i].start) - if(i = 0, 0, {name}[i - 1].end)))), '')""")
    part = F.when(F.col(name).isNull(), F.col(f"`{text}`")).otherwise(part)
    return docs.join(cuts, docs[doc_id] == cuts["doc"], "left").select(*[part.alias(c) if c == text else docs[c] for c in docs.columns])


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = table(spark, folder, "documents")
    return digest(docs.select(F.col("doc_id").alias("doc")), personal_spans(docs), KINDS).withColumnRenamed("doc", "doc_id")
