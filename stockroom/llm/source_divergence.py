"""How far the word use of each source diverges from the other sources of its language."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.llm.common import table
from stockroom.staging import saved

#: Counts that a task holds before it hands its stripes on, and bytes of text whose words it holds at once.
HELD, PIECE = 500_000, 1 << 20
#: Shares are whole numbers of parts of this.
WHOLE = 10**9
#: Letters stay, A-Z as a-z, and so does all beyond ASCII; the rest parts words.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def _words(text: bytes) -> Iterator[list[bytes]]:
    text, at = text.translate(_LETTERS), 0
    while at < len(text):
        end = text.find(b" ", at + PIECE)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def _stripes(lang: str, counts: dict[str | None, Counter], documents: Counter) -> pa.RecordBatch:
    terms = {t: k for k, t in enumerate(counts[None])}
    at = [np.fromiter(map(terms.__getitem__, c), np.int64, len(c)) for c in counts.values()] + [np.full(len(documents), len(terms))]
    n = [np.fromiter(c.values(), np.int64, len(c)) for c in (*counts.values(), documents)]
    names = [*counts, *documents]
    source = np.repeat(np.arange(len(names)), [*map(len, counts.values()), *[1] * len(documents)])
    at = np.concatenate(at)
    order = np.argsort(at, kind="stable")
    cells = pa.StructArray.from_arrays([pa.array(names, pa.string()).take(pa.array(source[order])), pa.array(np.concatenate(n)[order])], ["source", "n"])
    starts = np.concatenate([[0], np.cumsum(np.bincount(at, minlength=len(terms) + 1))])
    named = pa.array([*terms, None], pa.binary()).cast(pa.string())
    return pa.RecordBatch.from_arrays([pa.repeat(lang, len(named)), named, pa.ListArray.from_arrays(pa.array(starts, pa.int32()), cells)], ["lang", "term", "counts"])


def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold whole documents (lang, source, text) into one stripe per language and term.

    A stripe lists how often each source uses the term, and, without a source, how many documents hold it.
    The stripe without a term counts each source's documents.
    """
    counts: dict[str, dict[str | None, Counter]] = defaultdict(lambda: defaultdict(Counter))
    documents: dict[str, Counter] = defaultdict(Counter)
    held = 0
    for b in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in b.columns[:2]), b.column(2).cast(pa.binary())):
            documents[lang][source] += 1
            inside, total = counts[lang][None], counts[lang][source]
            held -= len(inside) + len(total)
            seen: set[bytes] = set()
            for words in _words(text.as_py()):
                total.update(words)
                seen.update(words)
            inside.update(seen)
            held += len(inside) + len(total)
            if held > HELD:
                yield from (_stripes(k, counts[k], documents[k]) for k in counts)
                counts.clear()
                documents.clear()
                held = 0
    yield from (_stripes(k, counts[k], documents[k]) for k in counts)


def merged_stripes(docs: DataFrame) -> DataFrame:
    """(lang, term, documents, counts array<struct<source, n>>) over all `docs` (lang, source, text, without nulls)."""
    stripes = docs.select("lang", "source", "text").mapInArrow(fold, "lang string, term string, counts array<struct<source: string, n: long>>")
    # Tasks have summed their own documents, so a frequent term brings a few rows of each task and no more.
    cells = stripes.repartition("lang", "term").select("lang", "term", F.inline("counts"))
    summed = cells.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"))
    used = F.when(F.col("source").isNotNull(), F.struct("source", "n"))
    return summed.groupBy("lang", "term").agg(F.max(F.when(F.col("source").isNull(), F.col("n"))).alias("documents"), F.collect_list(used).alias("counts"))


def _share(count: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    return 1 + WHOLE * (count + 2) // (total + 2 * terms)


def _apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def divergences(top: int):
    """A mapInArrow function from merged stripes to partial sums per pair of sources, and each source's `top` terms."""

    def best(value: np.ndarray, fit: np.ndarray, terms: pa.Array) -> list[tuple[str, int]]:
        at = np.flatnonzero(fit)
        if len(at) > top:
            least = np.partition(value[at], len(at) - top)[len(at) - top]
            at = at[value[at] >= least]
        found = [(terms[int(k)].as_py(), int(value[k])) for k in at]
        return sorted(found, key=lambda f: (-f[1], f[0].encode()))[:top]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, tuple[list[str], np.ndarray]] = {}
        for b in batches:
            for lang in pc.unique(b["lang"]).to_pylist():
                rows = b.filter(pc.equal(b["lang"], lang))
                sources, totals = rows["sources"][0].values.flatten()
                names, terms = sources.to_pylist(), rows["terms"][0].as_py()
                cells = rows["counts"].flatten()
                # Whole numbers of 64 bits hold all products unless a corpus is huge; Python's then do.
                total = totals.to_numpy(zero_copy_only=False)
                kind = np.int64 if (int(total.sum()) + 2) * WHOLE < 2**63 else object
                n = np.zeros((len(rows), len(names)), kind)
                n[pc.list_parent_indices(rows["counts"]).to_numpy(), pc.index_in(cells.field(0), sources).to_numpy()] = cells.field(1).to_numpy()
                p = _share(n, total.astype(kind), terms).astype(np.int64)
                q = _share(n.sum(axis=1), total.astype(kind).sum(), terms).astype(np.int64)
                pairs = sums.setdefault(lang, (names, np.zeros((len(names),) * 2, np.int64)))[1]
                told = []
                for k, name in enumerate(names):
                    pairs[k] += _apart(p[:, k : k + 1], p).sum(axis=0)
                    told += [(name, *t) for t in best(_apart(p[:, k], q), (n[:, k] > 0) & (p[:, k] > q), rows["term"])]
                yield rows_of(lang, "term", told)
        for lang, (names, pairs) in sums.items():
            yield rows_of(lang, "pair", [(a, b, int(pairs[i, j])) for i, a in enumerate(names) for j, b in enumerate(names) if i != j])

    def rows_of(lang: str, part: str, rows: list[tuple[str, str, int]]) -> pa.RecordBatch:
        source, item, value = zip(*rows) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(rows), pa.string()), pa.array(source, pa.string()), pa.array([part] * len(rows), pa.string()), pa.array(item, pa.string()), pa.array(value, pa.int64())], ["lang", "source", "part", "item", "value"])

    return run


def source_divergence(docs: DataFrame, least_documents: int = 10, top: int = 10) -> DataFrame:
    """What sets the sources of each language apart: (lang, source, part, item, value, rank).

    Terms are runs of letters, A-Z taken as a-z; those in fewer than `least_documents` documents of their
    language are left out. A source's share of a term is smoothed by two occurrences, so that it is never
    zero. Part `pair` sums over all terms how far the shares of two sources, source and item, lie apart; part
    `term` names the `top` terms that a source uses more than its language does. Ranks order each source's
    rows by falling value, then by item.

    Null texts, languages and sources count as empty ones, and a source whose documents hold no term still
    has its pairs (0 where the language has no terms). Ties go by the item's UTF-8 bytes; repeated documents
    count each time; other columns are ignored; no documents give no rows. A task keeps a number for each
    pair of sources of a language.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    stripes = saved(merged_stripes(docs).where((F.col("documents") >= least_documents) | F.col("term").isNull()))
    is_term = F.col("term").isNotNull()
    totals = stripes.select("lang", is_term.alias("t"), F.inline("counts")).groupBy("lang", "source").agg(F.sum(F.when(F.col("t"), F.col("n")).otherwise(0)).alias("total"))
    sources = totals.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sources"))
    langs = saved(stripes.groupBy("lang").agg(F.count_if(is_term).alias("terms")).join(sources, "lang"))
    found = saved(stripes.where(is_term).join(langs, "lang").select("lang", "term", "counts", "sources", "terms").mapInArrow(divergences(top), "lang string, source string, part string, item string, value long"))
    names = F.col("sources.source")
    pairs = langs.select("lang", F.explode(names).alias("source"), "sources").select("lang", "source", F.lit("pair").alias("part"), F.explode(names).alias("item"), F.lit(0).cast("long").alias("value")).where("source <> item")
    summed = found.where("part = 'pair'").union(pairs).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return summed.union(found.where("part = 'term'")).withColumn("rank", F.row_number().over(order)).where(F.col("rank").between(1, top) | (F.col("part") == "pair"))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of every source of the documents, over terms in at least ten documents of their language."""
    return source_divergence(table(spark, folder, "documents"))


# Reference SQL (DuckDB) for document_source_divergence.
DOCUMENT_SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (SELECT row_number() OVER () AS k, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text FROM documents),
w AS (SELECT k, lang, source, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM d),
kept AS (SELECT lang, term FROM w GROUP BY ALL HAVING count(DISTINCT k) >= 10),
v AS (SELECT lang, count(*) AS v FROM kept GROUP BY ALL),
g AS (SELECT DISTINCT lang, source FROM d UNION ALL SELECT DISTINCT lang, NULL FROM d),
c AS (SELECT lang, source, term, count(*) AS n FROM w SEMI JOIN kept USING (lang, term) GROUP BY GROUPING SETS ((lang, source, term), (lang, term))),
full_c AS (SELECT g.lang, g.source, kept.term, coalesce(c.n, 0) AS n
           FROM g JOIN kept USING (lang) LEFT JOIN c ON c.lang = g.lang AND c.term = kept.term AND c.source IS NOT DISTINCT FROM g.source),
p AS (SELECT lang, source, term, n, 1 + (1000000000::HUGEINT * (n + 2)) // (sum(n) OVER (PARTITION BY lang, source) + 2 * v.v)::HUGEINT AS p FROM full_c JOIN v USING (lang)),
pair AS (SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
         FROM p a JOIN p b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
r AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(pair.value, 0) AS value
      FROM g a JOIN g b ON a.lang = b.lang AND a.source <> b.source LEFT JOIN pair ON pair.lang = a.lang AND pair.source = a.source AND pair.item = b.source
      UNION ALL
      SELECT a.lang, a.source, 'term', a.term, (a.p - q.p) * (a.p - q.p) // (a.p + q.p)
      FROM p a JOIN p q ON a.lang = q.lang AND a.term = q.term AND q.source IS NULL WHERE a.source IS NOT NULL AND a.n > 0 AND a.p > q.p)
SELECT lang, source, part, item, value::BIGINT AS value, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM r QUALIFY part = 'pair' OR rank <= 10
"""
