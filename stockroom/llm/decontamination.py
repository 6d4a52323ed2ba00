"""Benchmark passages in documents, found by winnowed fingerprints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.common import table
from stockroom.staging import saved

#: Words of a passage that count as contamination; fingerprints hash GRAM words, and one is kept of each
#: window of PASSAGE - GRAM + 1, so that every shared passage shares one.
PASSAGE, GRAM = 10, 5
#: Up to so many benchmark fingerprints go to every task; more are joined by a shuffle.
BROADCAST_ROWS = 500_000


def words(text: Column) -> Column:
    """Runs of letters, digits and whatever lies beyond ASCII, A-Z taken as a-z. Null has none."""
    low = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(low, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _let(value: Column, body) -> Column:
    """`body` of a value that is computed once a row."""
    return F.transform(F.array(value), body)[0]


def _over(array: Column, length: int, each, kind: str) -> Column:
    """`each` place where `length` elements of the array begin."""
    none = F.array().cast(f"array<{kind}>")
    return F.when(F.size(array) >= length, F.transform(F.sequence(F.lit(0), F.size(array) - length), each)).otherwise(none)


def grams(w: Column, k: int) -> Column:
    return _over(w, k, lambda i: F.xxhash64(F.lit(k), *[w[i + j] for j in range(k)]), "bigint")


def fingerprints(w: Column, shorter: list[int]) -> Column:
    """The lowest gram hash of each window of words, once each, and all grams of the `shorter` lengths."""
    span = PASSAGE - GRAM + 1
    winnowed = _let(grams(w, GRAM), lambda g: _over(g, span, lambda i: F.least(*[g[i + j] for j in range(span)]), "bigint"))
    return F.array_distinct(F.concat(winnowed, *[grams(w, k) for k in shorter]))


def contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Find the benchmark items' windows of PASSAGE words, or whole shorter items, in documents.

    Returns per document doc_id, n_words, n_hit (words inside any window's occurrence), items (sorted
    array of the ids of items with an occurrence, as strings) and contaminated. Shared fingerprints align a
    document with an item; each alignment is extended over the whole item, comparing the words themselves.
    Texts that are null or have no words match nothing. Document ids must be unique; repeated items count once.
    """
    items = saved(benchmark.select(F.col(item_id).cast("string").alias("item"), words(F.col(text)).alias("iw")).where("size(iw) > 0").distinct())
    shorter = sorted(r.n for r in items.where(F.size("iw") < PASSAGE).select(F.size("iw").alias("n")).distinct().collect())
    known = items.where(F.size("iw") >= PASSAGE).select("item", F.posexplode(grams(F.col("iw"), GRAM)).alias("q", "h"))
    for k in shorter:
        known = known.union(items.where(F.size("iw") == k).select("item", F.posexplode(grams(F.col("iw"), k)).alias("q", "h")))
    known = saved(known)
    few = known.count() <= BROADCAST_ROWS
    hint = F.broadcast if few else (lambda df: df)

    texts = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("t"))
    prints = texts.select("doc", F.explode(_let(words(F.col("t")), lambda w: fingerprints(w, shorter))).alias("h"))
    suspects = saved(prints.join(hint(known.select("h").distinct()), "h", "left_semi").select("doc").distinct())
    suspect_words = saved(texts.join(suspects, "doc", "left_semi").select("doc", words(F.col("t")).alias("w")))
    lengths = F.explode(F.array(*[grams(F.col("w"), k) for k in sorted({GRAM, *shorter})])).alias("g")
    every = suspect_words.select("doc", lengths).select("doc", F.posexplode("g").alias("p", "h"))
    aligned = every.join(hint(known), "h").select("doc", "item", (F.col("p") - F.col("q")).alias("shift")).distinct()

    length = F.least(F.size("iw"), F.lit(PASSAGE))

    def same(j: Column) -> Column:
        at = F.col("shift") + j
        return (at >= 0) & (F.slice("w", F.greatest(at, F.lit(0)) + 1, length) == F.slice("iw", j + 1, length))

    starts = F.filter(F.sequence(F.lit(0), F.size("iw") - length), same)
    covered = F.array_distinct(F.flatten(F.transform(F.col("starts"), lambda j: F.sequence(F.col("shift") + j, F.col("shift") + j + length - 1))))
    hits = saved(
        aligned.join(hint(items), "item").join(suspect_words, "doc").select("doc", "item", "shift", "iw", starts.alias("starts")).where("size(starts) > 0").select("doc", "item", covered.alias("at"))
    )
    n_hit = hits.select("doc", F.explode("at").alias("p")).distinct().groupBy("doc").agg(F.count("*").alias("n_hit"))
    found = hits.groupBy("doc").agg(F.sort_array(F.collect_set("item")).alias("items")).join(n_hit, "doc")
    return texts.select("doc", F.size(words(F.col("t"))).cast("long").alias("n_words")).join(found, "doc", "left").select(
        F.col("doc").alias(doc_id), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("n_hit").isNotNull().alias("contaminated")
    )


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats the benchmark, and a digest of the items it repeats."""
    found = contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
