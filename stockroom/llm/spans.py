"""Where patterns match in texts, as rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def find_spans(docs: DataFrame, patterns: dict[str, str], context: int = 40) -> DataFrame:
    """Every leftmost, non-overlapping match of each pattern in `docs` (doc, t).

    Returns doc, kind, start, end (code points, end exclusive), value, and up to `context` characters
    `before` and `after`, which stop at the same pattern's neighbouring matches. Null texts have none.
    """

    def parts(kind: str, pattern: str) -> Column:
        gaps = F.transform(F.split("t", pattern, -1), lambda g: F.struct(F.length(g).alias("n"), F.right(g, F.lit(context)).alias("tail"), F.left(g, F.lit(context)).alias("head")))
        return F.struct(F.lit(kind).alias("kind"), F.regexp_extract_all("t", F.lit(pattern), 0).alias("found"), gaps.alias("gaps"))

    rows = docs.select("doc", F.inline(F.array(*[parts(k, p) for k, p in patterns.items()]))).where("size(found) > 0")
    rows = rows.select("doc", "kind", F.posexplode(F.expr("transform(found, (v, i) -> struct(v as value, gaps[i].n as skipped, gaps[i].tail as before, gaps[i + 1].head as after))")).alias("i", "m")).select("doc", "kind", "i", "m.*")
    end = F.sum(F.col("skipped") + F.length("value")).over(Window.partitionBy("doc", "kind").orderBy("i"))
    return rows.withColumn("end", end).select("doc", "kind", (F.col("end") - F.length("value")).alias("start"), "end", "value", "before", "after")


def digest(docs: DataFrame, spans: DataFrame, kinds: list[str]) -> DataFrame:
    """Per row of `docs` (doc): n_<kind> and base_sha256 of the base spans, and all spans as text.

    `spans`: doc, kind, start, end, base boolean. Spans are written kind:start:end, in order of start and
    then of `kinds`, joined by commas.
    """
    rank = F.array_position(F.array(*map(F.lit, kinds)), F.col("kind"))
    written = F.concat_ws(":", "kind", "start", "end")
    per_doc = spans.withColumn("s", F.struct("start", rank.alias("rank"), "end", written.alias("w"))).groupBy("doc").agg(
        *[F.count(F.when(F.col("base") & (F.col("kind") == k), 1)).alias(f"n_{k}") for k in kinds],
        F.sort_array(F.collect_list(F.when(F.col("base"), F.col("s")))).alias("b"),
        F.sort_array(F.collect_list("s")).alias("a"),
    )

    def text(c: str) -> Column:
        return F.coalesce(F.array_join(F.col(f"{c}.w"), ","), F.lit(""))

    return docs.select("doc").join(per_doc, "doc", "left").select(
        "doc", *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in kinds], F.sha2(text("b"), 256).alias("base_sha256"), text("a").alias("spans")
    )
