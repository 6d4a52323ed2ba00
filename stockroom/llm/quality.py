"""Quality of documents by attention-based multiple-instance learning."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.common import table

#: Labelled documents that the model learns from, at most.
LEARNED_FROM = 4000
#: Bytes of a passage, at least, and passages of a text, at most: those of very long texts are longer.
PASSAGE, PASSAGES = 400, 64
#: Bytes looked at together.
STEP = 1 << 20
HIDDEN, GATES = 24, 12

# What a byte is: a kind of its own for each punctuation mark, else a digit, A-Z, a-z, white space or anything else.
_OTHER = len(punctuation)
_BYTES = np.full(256, _OTHER + 4)
_BYTES[list(punctuation.encode())] = np.arange(_OTHER)
_BYTES[48:58], _BYTES[65:91], _BYTES[97:123], _BYTES[list(b" \t\n\r")] = _OTHER, _OTHER + 1, _OTHER + 2, _OTHER + 3
KINDS = _OTHER + 5
#: Neighbouring bytes are counted too, all punctuation alike.
PAIRS = 6
_COARSE = np.r_[np.zeros(_OTHER, int), 1:PAIRS]


def encode(text: bytes) -> np.ndarray:
    """A row per passage: the square roots of the shares of its kinds of bytes and of neighbouring ones."""
    size = max(PASSAGE, -(-len(text) // PASSAGES))
    n = max(1, -(-len(text) // size))
    single, double = np.zeros(n * KINDS), np.zeros(n * PAIRS**2)
    for at in range(0, len(text), STEP):
        kinds = _BYTES[np.frombuffer(text[at : at + STEP + 1], np.uint8)]
        coarse, passage = _COARSE[kinds], np.arange(at, at + len(kinds)) // size
        single += np.bincount(passage[:STEP] * KINDS + kinds[:STEP], minlength=n * KINDS)
        double += np.bincount((passage[:-1] * PAIRS + coarse[:-1]) * PAIRS + coarse[1:], minlength=n * PAIRS**2)
    length = np.full((n, 1), size, float)
    length[-1] = max(1, len(text) - (n - 1) * size)
    return np.sqrt(np.hstack([single.reshape(n, -1), double.reshape(n, -1)]) / length).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Model:
    """Passages become hidden vectors; gated attention weighs them into one, which a linear model scores."""

    mean: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def start(cls, passages: np.ndarray) -> Model:
        rng, width = np.random.default_rng(0), passages.shape[1]
        shapes = {"encode": (width + 1, HIDDEN), "look": (HIDDEN, GATES), "gate": (HIDDEN, GATES), "attend": (GATES,), "judge": (HIDDEN,), "bias": ()}
        return cls(passages.mean(axis=0), passages.std(axis=0) + 0.02, {k: rng.normal(size=s) / np.sqrt(s[0] if s else np.inf) for k, s in shapes.items()})

    def scores(self, passages: np.ndarray, starts: np.ndarray, labels: np.ndarray | None = None) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Each document's chance of label 1; with labels, also the gradient of the mean log loss.

        A document's passages are the rows from its start to the next.
        """
        w = self.weights
        x = np.hstack([(passages - self.mean) / self.spread, np.ones((len(passages), 1))])
        h = np.tanh(x @ w["encode"])
        look, gate = np.tanh(h @ w["look"]), _sigmoid(h @ w["gate"])
        e = (look * gate) @ w["attend"]
        document = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(x)]))
        a = np.exp(e - np.maximum.reduceat(e, starts)[document])
        a /= np.add.reduceat(a, starts)[document]
        whole = np.add.reduceat(a[:, None] * h, starts)
        p = _sigmoid(whole @ w["judge"] + w["bias"])
        if labels is None:
            return p, {}
        off = (p - labels) / len(labels)
        to_h = off[document, None] * w["judge"]
        to_a = (to_h * h).sum(axis=1)
        to_e = (a * (to_a - np.add.reduceat(a * to_a, starts)[document]))[:, None]
        to_look, to_gate = to_e * w["attend"] * gate * (1 - look**2), to_e * w["attend"] * look * gate * (1 - gate)
        to_h = (a[:, None] * to_h + to_look @ w["look"].T + to_gate @ w["gate"].T) * (1 - h**2)
        return p, {"encode": x.T @ to_h, "look": h.T @ to_look, "gate": h.T @ to_gate, "attend": (to_e * look * gate).sum(axis=0), "judge": whole.T @ off, "bias": off.sum()}


def learn(passages: np.ndarray, starts: np.ndarray, labels: np.ndarray, epochs: int = 40, batch: int = 64, rate: float = 0.01, decay: float = 1e-4) -> Model:
    """Fit a model by Adam, with falling steps."""
    model, rng, step = Model.start(passages), np.random.default_rng(1), 0
    ends = np.r_[starts[1:], len(passages)]
    first, second = ({k: np.zeros_like(v) for k, v in model.weights.items()} for _ in range(2))
    steps = epochs * -(-len(starts) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(starts))
        for chosen in np.split(order, range(batch, len(order), batch)):
            rows = np.concatenate([np.arange(starts[k], ends[k]) for k in chosen])
            at = np.cumsum(np.r_[0, (ends - starts)[chosen][:-1]])
            step += 1
            for k, g in model.scores(passages[rows], at, labels[chosen])[1].items():
                g = g + decay * model.weights[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                model.weights[k] = model.weights[k] - rate * (1 - step / (steps + 1)) * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Model | None:
    """Learn from at most LEARNED_FROM rows of `labels` (id_col, quality 0 or 1), drawn by id; None if they hold one class only.

    Rows with a null or without a document are left out; equal texts count once.
    """
    drawn = labels.select(F.col(id_col).alias("id"), F.col("quality").cast("int").alias("quality")).dropna().orderBy(F.xxhash64("id"), "id", "quality").limit(LEARNED_FROM)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [encode(t.as_py()).ravel() for t in b.column(0).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float32())), *b.columns[1:]], ["passages", "id", "quality", "content"])

    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(text.alias("t"), F.col(id_col).alias("id")).join(F.broadcast(drawn), "id").select("t", F.col("id").cast("long"), "quality", F.xxhash64("t"))
    got = rows.mapInArrow(run, "passages array<float>, id long, quality int, content long").toArrow().sort_by("id")
    once = np.sort(np.unique(got["content"].to_numpy(), return_index=True)[1])
    got = got.take(once).combine_chunks()
    y = got["quality"].to_numpy()
    if len(np.unique(y)) < 2:
        return None
    width = KINDS + PAIRS**2
    lists = got["passages"].chunk(0)
    return learn(lists.flatten().to_numpy().reshape(-1, width), np.r_[0, np.cumsum(lists.value_lengths().to_numpy() // width)[:-1]], y)


def score(docs: DataFrame, model: Model | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, score) of every document's whole text: the chance of quality 1, from 0 to 1.

    Null texts count as empty; without a model every score is 0.5.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            p = np.full(b.num_rows, 0.5)
            for k, text in enumerate(b.column(1).cast(pa.binary())) if model else ():
                p[k] = model.scores(encode(text.as_py()), np.array([0]))[0][0]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(p)], [id_col, "score"])

    return docs.select(F.col(id_col).cast("long"), F.coalesce(text_col, F.lit("")).alias("t")).mapInArrow(run, f"{id_col} long, score double")


def is_held_out(doc_id: Column) -> Column:
    """A third of all documents, by id, teaches nothing."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance of being good, judged by what the labels of two thirds of the ids teach."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    scored = score(docs, train(docs, labels.where(~is_held_out(F.col("doc_id")))))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
