"""Toxic documents by a chain of linear classifiers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.common import table

#: Labelled documents that the chain learns from, at most.
LEARNED_FROM = 8000
SIGNS, FOLDS = 200, 4
#: Signs below this chi-squared value are left to chance.
LEAST_CHI = 15
_SPACED = bytes.maketrans(punctuation.encode() + bytes(range(65, 91)), b" " * len(punctuation) + bytes(range(97, 123)))


def signs(text: bytes | None) -> set[bytes]:
    """What a text shows: its words, A-Z taken as a-z, and how densely it uses each punctuation mark."""
    text = text or b""
    words = text.translate(_SPACED).split()
    out = set(words)
    for mark in punctuation.encode():
        if n := text.count(mark):
            out.add(b"%c%d" % (mark, (100 * n // (len(words) + 1)).bit_length()))
    return out


def _fit(x: np.ndarray, y: np.ndarray, penalty: float = 2.0) -> np.ndarray:
    """Logistic regression with a ridge penalty, by Newton's method; the last column of x is all ones."""
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(15):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + np.diag(ridge), x.T @ (y - p) - ridge * w)
        w += step
        if abs(step).max() < 1e-4:
            break
    return w


class Shown(NamedTuple):
    """The signs of several texts: entry k says that text row[k] shows the sign names[code[k]]."""

    names: pa.Array
    row: np.ndarray
    code: np.ndarray
    texts: int

    def has(self, codes: np.ndarray) -> np.ndarray:
        """A row per text and a column per code: 1 where the text shows the sign."""
        at = np.full(len(self.names), -1)
        at[codes] = np.arange(len(codes))
        x, found = np.zeros((self.texts, len(codes))), at[self.code]
        x[self.row[found >= 0], found[found >= 0]] = 1
        return x


def _sigmoid(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


@dataclass
class Link:
    """One category's linear model: weights of signs, of the earlier categories' probabilities, and a bias."""

    signs: dict[bytes, float]
    earlier: np.ndarray
    bias: float
    threshold: float = 0.5

    def chance(self, text: set[bytes], earlier: np.ndarray) -> float:
        return _sigmoid(sum(map(self.signs.__getitem__, text & self.signs.keys())) + self.earlier @ earlier + self.bias)


def _learn(shown: Shown, inside: np.ndarray, earlier: np.ndarray, y: np.ndarray) -> tuple[Link, np.ndarray]:
    """A link learned from the texts marked `inside`, and what it says of every text.

    Uses the signs that tell the classes apart best by the chi-squared statistic.
    """
    used = inside[shown.row]
    both = np.bincount(shown.code[used], minlength=len(shown.names)).astype(float)
    b = np.bincount(shown.code[used], y[shown.row[used]], minlength=len(shown.names))
    n, n1 = inside.sum(), y[inside].sum()
    chi = (b - both * n1 / n) ** 2 * n / np.maximum(both * (1 - both / n) * n1 * (1 - n1 / n), 1e-9)
    chi[both < 3] = -1
    best = np.argsort(-chi, kind="stable")[:SIGNS]
    best = best[chi[best] >= LEAST_CHI]
    x = np.hstack([shown.has(best), earlier, np.ones((shown.texts, 1))])
    w = _fit(x[inside], y[inside])
    return Link(dict(zip(shown.names.take(pa.array(best)).to_pylist(), w)), w[len(best) : -1], w[-1]), _sigmoid(x @ w)


def learn_chain(shown: Shown, labels: np.ndarray) -> list[Link]:
    """One link per column of `labels`. Later links learn from what models that had not seen a text said of it."""
    fold, earlier, chain = np.random.default_rng(0).permutation(shown.texts) % FOLDS, np.zeros((shown.texts, 0)), []
    for y in labels.T.astype(float):
        unseen = np.zeros(shown.texts)
        for k in range(FOLDS):
            unseen[fold == k] = _learn(shown, fold != k, earlier, y)[1][fold == k]
        link, _ = _learn(shown, fold >= 0, earlier, y)
        order = np.argsort(-unseen)
        hits = np.cumsum(y[order])
        best = int(np.argmax(2 * hits / (np.arange(len(y)) + 1 + y.sum() + 1e-9)))  # the highest F1
        after = unseen[order[best + 1]] if best + 1 < len(y) else 0.0
        link.threshold = float(np.clip((unseen[order[best]] + after) / 2, 0.05, 0.95))
        chain.append(link)
        earlier = np.hstack([earlier, unseen[:, None]])
    return chain


def train(docs: DataFrame, labels: DataFrame, categories: list[str], id_col: str = "doc_id", text_col: str = "text") -> list[Link]:
    """Learn a chain from at most LEARNED_FROM rows of `labels` (id_col and 0 or 1 per category), drawn by id.

    Rows with a null or without a document are left out. With fewer than FOLDS + 1 different texts there is
    nothing to learn and the chain is empty.
    """
    drawn = labels.select(F.col(id_col).alias("id"), *categories).dropna().orderBy(F.xxhash64("id"), "id").limit(LEARNED_FROM)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [sorted(signs(t.as_py())) for t in b.column(0).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.binary())), *b.columns[1:]], ["signs", "id", *categories])

    rows = docs.select(F.col(text_col).alias("t"), F.col(id_col).alias("id")).join(F.broadcast(drawn), "id").select("t", F.col("id").cast("long"), *[F.col(c).cast("int") for c in categories])
    got = rows.mapInArrow(run, "signs array<binary>, id long, " + ", ".join(f"{c} int" for c in categories)).toArrow().sort_by("id")
    # Signs stay Arrow data and whole numbers here: as Python sets they take more than ten times the memory.
    lists = got.column("signs").combine_chunks()
    coded = lists.flatten().dictionary_encode()
    order = pc.array_sort_indices(coded.dictionary)
    rank = np.empty(len(order), np.int32)
    rank[order.to_numpy()] = np.arange(len(order), dtype=np.int32)
    code, ends = rank[coded.indices.to_numpy()], np.cumsum(lists.value_lengths().to_numpy())
    # Copies would make chance words of one text look telling; texts that show the same signs count once.
    spans = [slice(a, b) for a, b in zip(np.r_[0, ends], ends)]
    once = list({code[s].tobytes(): k for k, s in enumerate(spans)}.values())
    if len(once) <= FOLDS:
        return []
    row = np.repeat(np.arange(len(once)), [spans[k].stop - spans[k].start for k in once])
    shown = Shown(coded.dictionary.take(order), row, np.concatenate([code[spans[k]] for k in once]), len(once))
    return learn_chain(shown, np.stack([got.column(c).to_numpy()[once] for c in categories], axis=1))


def _chances(texts: pa.Array, chain: list[Link]) -> np.ndarray:
    p = np.zeros((len(texts), len(chain)))
    for row, text in enumerate(texts.cast(pa.binary())):
        shown = signs(text.as_py())
        for k, link in enumerate(chain):
            p[row, k] = link.chance(shown, p[row, :k])
    return p


def classify(docs: DataFrame, chain: list[Link], categories: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, a boolean per category, <category>_probability) of every document's whole text.

    Null and empty texts are judged by the models' biases; an empty chain finds nothing and gives null
    probabilities.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            p = _chances(b.column(1), chain) if chain else np.full((b.num_rows, len(categories)), np.nan)
            least = [link.threshold for link in chain] or [2.0] * len(categories)
            flags = [pa.array(p[:, k] >= least[k]) for k in range(len(categories))]
            yield pa.RecordBatch.from_arrays([b.column(0), *flags, *(pa.array(c, from_pandas=True) for c in p.T)], names)

    names = [id_col, *categories, *(f"{c}_probability" for c in categories)]
    kinds = ["long", *["boolean"] * len(categories), *["double"] * len(categories)]
    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, ", ".join(map(" ".join, zip(names, kinds))))


def _trained(docs: DataFrame, labels: DataFrame) -> list[Link]:
    """Learns whether a text is junk, then, knowing that, whether it is toxic."""
    return train(docs, labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic"), ["junk", "toxic"])


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on labelled documents whether a text is junk, then, knowing that, whether it is toxic; judge all."""
    return classify(docs, _trained(docs, labels), ["junk", "toxic"])


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that judge() doesn't find toxic, all columns unchanged; they are filtered as they are judged."""
    chain = _trained(docs, labels)
    if not chain:
        return docs

    @F.arrow_udf("boolean")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array(_chances(texts, chain)[:, -1] < chain[-1].threshold)

    return docs.where(clean("text"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its chance of being toxic, and whether it is judged so."""
    judged = judge(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return judged.select("doc_id", "toxic", "toxic_probability", "junk_probability")
