"""Secrets in texts, weak ones by the parts of a credential that stand together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.llm.common import table
from stockroom.llm.spans import digest, find_spans
from stockroom.staging import saved

KINDS = ["assign", "access", "hex", "identifier", "secret", "endpoint"]
KEYWORDS = "(?i:password|passwd|secret|token|api_?key)"
PATTERNS = {
    "assign": KEYWORDS + r"""["']?\x20*+[:=]\x20*["']?[A-Za-z0-9+/_.=-]++""",
    "access": r"AKIA[A-Z0-9]{16,}+",
    "hex": r"[0-9a-f]{24,}+",
}
#: What each part of a credential may look like. None of them tells much by itself.
PARTS = {
    "identifier": r"""(?<![A-Za-z0-9])(?=[A-Z]++[0-9])[A-Z0-9]{16,}+(?![A-Za-z0-9])|(?<![A-Za-z0-9])(?i:user(?:name)?|login|client_?id|account(?:_?name)?)["']?\x20*+[:=]\x20*+["']?[A-Za-z0-9_.@-]{3,}+""",
    "secret": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Z0-9+/_-]*+[a-z])[A-Za-z0-9+/_-]{20,}+={0,2}+(?![A-Za-z0-9+/=_-])",
    "endpoint": r"""\b(?:https?|ftp|jdbc:[a-z]{2,12}|postgres(?:ql)?|mysql|redis|mongodb|amqp)://[A-Za-z0-9.-]{1,253}(?::[0-9]{1,5})?|(?<![A-Za-z0-9])(?i:host|server|endpoint)["']?\x20*+[:=]\x20*+["']?[A-Za-z0-9.-]{3,}+""",
}
#: Parts belong together when at most this many characters lie between them.
SCOPE = 300


def _long_enough(kind: Column, value: Column) -> Column:
    group = F.regexp_extract(value, PATTERNS["assign"].replace("[A-Za-z0-9+/_.=-]++", "([A-Za-z0-9+/_.=-]++)"), 1)
    return (kind != "assign") | (F.length(group) >= 6)


def linked_parts(parts: DataFrame) -> DataFrame:
    """The rows of `parts` (doc, part, start, end, ...) whose complements stand within SCOPE characters.

    An identifier needs a secret and a secret an identifier or an endpoint; an endpoint needs a secret.
    Each row meets only the nearest others on both sides, so that a long text's parts are never all paired.
    """
    place = Window.partitionBy("doc")
    earlier, later = place.orderBy("start"), place.orderBy(F.desc("start"))

    def near(other: Column) -> Column:
        behind = F.col("start") - F.max(F.when(other, F.col("end"))).over(earlier) <= SCOPE
        return behind | (F.min(F.when(other, F.col("start"))).over(later) - F.col("end") <= SCOPE)

    secret = F.col("part") == "secret"
    return parts.withColumn("near", F.when(secret, near(~secret)).otherwise(near(secret))).where("near").drop("near")


def secret_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Secrets in whole texts: (doc, kind, start, end, base), positions in code points, end exclusive.

    base spans match a pattern that tells by itself. Access identifiers, secrets and endpoints that merely
    look like such are reported only where complementary parts stand together; base spans count as parts,
    and what overlaps one is not reported again. Null and empty texts have none. Document ids must be unique.
    """
    gate = rf"""{KEYWORDS}|AKIA|[0-9a-f]{{24}}|[A-Za-z0-9+/_-]{{20}}|://|(?i:user|login|client|account|host|server|endpoint)[a-zA-Z_]{{0,6}}["']?\x20*+[:=]|[A-Z0-9]{{16}}"""
    texts = saved(docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("t")).where(F.col("t").rlike(gate)))
    base = saved(find_spans(texts, PATTERNS).where(_long_enough(F.col("kind"), F.col("value"))).select("doc", "kind", "start", "end"))
    strong = base.select("doc", "kind", "start", "end", F.when(F.col("kind") == "access", "identifier").otherwise("secret").alias("part"), F.lit(True).alias("base"))
    found = find_spans(texts, PARTS).select("doc", "kind", "start", "end").alias("f")
    again = (F.col("f.doc") == F.col("b.doc")) & (F.col("f.start") < F.col("b.end")) & (F.col("b.start") < F.col("f.end"))
    weak = found.join(base.alias("b"), again, "left_anti").select("doc", "kind", "start", "end", F.col("kind").alias("part"), F.lit(False).alias("base"))
    both = saved(strong.union(weak))
    linked = linked_parts(both).where("not base")
    return both.where("base").union(linked).drop("part")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    docs = table(spark, folder, "documents")
    found = digest(docs.select(F.col("doc_id").alias("doc")), secret_spans(docs), KINDS)
    return found.select(F.col("doc").alias("doc_id"), "n_assign", "n_access", "n_hex", "base_sha256", "spans")
