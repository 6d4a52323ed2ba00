"""A hidden Markov language model, trained and applied over all documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stockroom.llm.common import table
from stockroom.staging import saved

STATES, ROUNDS = 8, 6
#: The most frequent words have a class each; other words share classes by their hash.
FREQUENT, SHARED = 4096, 4096
CLASSES = FREQUENT + SHARED
#: Words whose counts are sent to every task, at most; the others' are joined.
LISTED = 1 << 19
#: Training goes through a text's pieces of this many words side by side. Results don't depend on it.
PIECE = 256


def tokens(text: bytes | None) -> np.ndarray:
    """Hashes of a text's words, A-Z taken as a-z, and of its end (the empty word)."""
    words = (text or b"").lower().split()
    words.append(b"")
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def count_words(texts: DataFrame) -> DataFrame:
    """(word long, c long) over the only column of `texts`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part in (b.slice(k, 2000) for k in range(0, b.num_rows, 2000)):
                words, c = np.unique(np.concatenate([tokens(t) for t in part.column(0).cast(pa.binary()).to_pylist()]), return_counts=True)
                yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(c)], ["word", "c"])

    return texts.mapInArrow(run, "word long, c long").groupBy("word").agg(F.sum("c").alias("c"))


@dataclass
class Vocabulary:
    """Word counts: all in `counts`, those of the most frequent words also in arrays sorted by hash."""

    counts: DataFrame
    total: int
    distinct: int
    words: np.ndarray
    listed: np.ndarray
    classes: np.ndarray
    mass: np.ndarray  # of each class: its smoothed count

    @classmethod
    def of(cls, counts: DataFrame) -> Vocabulary:
        level = F.expr("int(log2(c))")
        by_level = sorted((tuple(r) for r in counts.groupBy(level).agg(F.count("*"), F.sum("c")).collect()), reverse=True)
        least, n = 64, 0
        for k, words, _ in by_level:
            if (n := n + words) > LISTED:
                break
            least = k
        head = counts.where(F.col("c") >= F.lit(2.0) ** least).toArrow()
        words, c = (head.column(k).to_numpy() for k in range(2))
        order = np.argsort(words.view(np.uint64))
        words, c = words.view(np.uint64)[order], c[order]
        classes = (words % np.uint64(SHARED)).astype(np.int32) + FREQUENT
        top = np.lexsort((words, -c))[:FREQUENT]
        classes[top] = np.arange(len(top))
        shared = counts.groupBy(F.expr(f"pmod(word, {SHARED})").alias("k")).agg(F.sum("c"), F.count("*")).collect()
        mass = np.full(CLASSES, 0.1)  # for words never seen; frequent words' classes have none
        mass[:FREQUENT] = 1e-9
        for k, total, distinct in shared:
            mass[FREQUENT + k] += total + 0.1 * distinct
        mass[: len(top)] = c[top] + 0.1
        np.subtract.at(mass, (words[top] % np.uint64(SHARED)).astype(np.int64) + FREQUENT, c[top] + 0.1)
        return cls(counts, sum(r[2] for r in by_level), sum(r[1] for r in by_level), words, c, classes, mass)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """What scoring needs of each of `docs` (id, held_out, text): its classes, and its words' counts or rare words."""
    known = docs.sparkSession.sparkContext.broadcast((vocabulary.words, np.log10(vocabulary.listed + 0.1), vocabulary.classes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, logs, classes = known.value
        for b in batches:
            rows = []
            for text in b.column(2).cast(pa.binary()).to_pylist():
                t = tokens(text)
                at = np.searchsorted(words, t)
                at[at == len(words)] = 0
                listed = words[at] == t if len(words) else np.zeros(len(t), bool)
                code = (t % np.uint64(SHARED)).astype(np.uint16) + np.uint16(FREQUENT)
                code[listed] = classes[at[listed]]
                rows.append((code.tobytes(), len(t), int(listed.sum()), float(logs[at[listed]].sum()), t[~listed].view(np.int64)))
            codes, n, n_listed, log, rare = zip(*rows) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(1), pa.array(codes, pa.binary()), pa.array(n, pa.int64()), pa.array(n_listed, pa.int64()), pa.array(log, pa.float64()), pa.array(rare, pa.list_(pa.int64()))],
                ["id", "held_out", "codes", "n", "n_listed", "log_listed", "rare"],
            )

    return docs.mapInArrow(run, "id long, held_out boolean, codes binary, n long, n_listed long, log_listed double, rare array<long>")


@dataclass
class Model:
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # class by state

    @classmethod
    def first(cls, mass: np.ndarray) -> Model:
        """States that stay for long and favour random classes, so that texts of one kind soon gather in one."""
        emit = mass[:, None] * np.exp(np.random.default_rng(1).normal(size=(CLASSES, STATES)))
        return cls(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES), emit / emit.sum(axis=0))


def _ways_through(model: Model, codes: np.ndarray) -> np.ndarray:
    """Weight of all ways from the state before each piece (a column of `codes`) to its last, up to a factor of the piece."""
    weight = (model.emit / model.emit.max(axis=1, keepdims=True)).astype(np.float32)
    step, n = np.ascontiguousarray(model.move.T, np.float32), codes.shape[1]
    ways, moved = np.repeat(np.eye(STATES, dtype=np.float32)[:, :, None], n, axis=2), np.empty((STATES, STATES, n), np.float32)
    for t, now in enumerate(codes):
        np.matmul(step, ways.reshape(STATES, -1), out=moved.reshape(STATES, -1))
        np.multiply(moved, np.ascontiguousarray(weight.take(now, axis=0).T)[:, None], out=ways)
        if t % 4 == 3:  # before single precision runs out
            ways /= ways.sum(axis=(0, 1))
    return ways.transpose(2, 1, 0).astype(np.float64)


def _edges(model: Model, codes: np.ndarray, lengths: np.ndarray, rank: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """States where pieces meet: before each piece's first word, after its last, and the backward weights there.

    A piece is the `rank`-th of its text and follows the piece `before`; all but first pieces have full length.
    """
    prior, last, ahead = np.tile(model.start, (len(rank), 1)), np.ones((len(rank), STATES)), np.ones((len(rank), STATES))
    first = np.sort(before[rank == 1])  # by falling length, as all pieces
    now = prior[first]
    for t in range(lengths[first[0]]):
        a = int(np.searchsorted(-lengths[first], -t))
        now[:a] = (now[:a] @ model.move if t else now[:a]) * model.emit[codes[t, first[:a]]]
        now[:a] /= now[:a].sum(axis=1, keepdims=True)
    last[first] = now
    later = np.flatnonzero(rank)
    ways = _ways_through(model, codes[:, later])
    steps = np.split(np.argsort(rank[later], kind="stable"), np.cumsum(np.bincount(rank[later])[1:])[:-1])
    for k in steps:
        at = later[k]
        prior[at] = last[before[at]] @ model.move
        end = (last[before[at], None, :] @ ways[k])[:, 0]
        last[at] = end / end.sum(axis=1, keepdims=True)
    for k in reversed(steps):
        weight = (ways[k] @ ahead[later[k], :, None])[:, :, 0]
        ahead[before[later[k]]] = weight / weight.sum(axis=1, keepdims=True)
    some = np.union1d(first, later)
    ahead[some] /= (last[some] * ahead[some]).sum(axis=1, keepdims=True)
    return prior, last, ahead


def expected_counts(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """Forward-backward over whole texts of classes: expected emissions, then moves, then starts, by state.

    The ways through each piece of a text tell the exact states at its edges; then all pieces run at once.
    """
    pieces = [(t[max(k - PIECE, 0) : k], r) for t in texts for r, k in enumerate(range((len(t) - 1) % PIECE + 1, len(t) + 1, PIECE))]
    order = np.argsort([-len(p) for p, _ in pieces], kind="stable")
    lengths, rank = np.array([len(pieces[k][0]) for k in order]), np.array([pieces[k][1] for k in order])
    place = np.argsort(order)
    before = place[order - 1]  # of no meaning for a text's first piece
    codes = np.zeros((PIECE, len(pieces)), np.int64)
    for k, p in enumerate(order):
        codes[: lengths[k], k] = pieces[p][0]
    active = [int(np.searchsorted(-lengths, -t)) for t in range(lengths[0])]  # pieces longer than t
    later = np.flatnonzero(rank)
    if len(later):
        prior, last, ends = _edges(model, codes, lengths, rank, before)
    else:
        prior, ends = model.start, np.ones((len(pieces), STATES))
    seen, forward, scale, one = [], [], [], np.ones((STATES, 1))
    for t, a in enumerate(active):
        seen.append(model.emit.take(codes[t, :a], axis=0))
        now = (forward[-1][:a] @ model.move if t else prior) * seen[t]
        scale.append(now @ one)
        forward.append(now / scale[t])
    out, moves = np.zeros((CLASSES + STATES + 1, STATES)), np.zeros((STATES, STATES))
    behind = ends[: active[-1]]
    shares = [forward[-1] * behind]
    for t in range(len(active) - 1, 0, -1):
        a = active[t]
        ahead = seen[t] * behind / scale[t]
        moves += forward[t - 1][:a].T @ ahead
        behind = ends[: active[t - 1]].copy()
        behind[:a] = ahead @ model.move.T
        shares.append(forward[t - 1] * behind)
    if len(later):
        moves += last[before[later]].T @ (seen[0] * behind / scale[0])[later]
    flat, share = np.concatenate([codes[t, :a] for t, a in enumerate(active)][::-1]), np.concatenate(shares)
    for s in range(STATES):
        out[:CLASSES, s] = np.bincount(flat, share[:, s], CLASSES)
    out[CLASSES:-1], out[-1] = moves * model.move, shares[-1][rank == 0].sum(axis=0)
    return out


def train(encoded: DataFrame, mass: np.ndarray, rounds: int = ROUNDS) -> Model:
    """Baum-Welch over all of `encoded` (codes): tasks count, Spark adds, the driver holds one model."""
    model = Model.first(mass)
    names = [f"s{k}" for k in range(STATES)]
    for _ in range(rounds):
        shared = encoded.sparkSession.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros((CLASSES + STATES + 1, STATES))
            held, size = [], 0
            for b in batches:
                for codes in b.column(0):
                    held.append(np.frombuffer(codes.as_py(), np.uint16))
                    if (size := size + len(held[-1])) > 1 << 18:
                        total += expected_counts(shared.value, held)
                        held, size = [], 0
            if held:
                total += expected_counts(shared.value, held)
            at = np.flatnonzero(total.any(axis=1))
            yield pa.record_batch([pa.array(at), *map(pa.array, total[at].T)], ["at", *names])

        counts = np.zeros((CLASSES + STATES + 1, STATES))
        for at, *row in encoded.select("codes").mapInArrow(run, "at long, " + ", ".join(f"{n} double" for n in names)).groupBy("at").agg(*[F.sum(n) for n in names]).collect():
            counts[at] = row
        emit, move, start = counts[:CLASSES] + mass[:, None] / mass.sum() * 10, counts[CLASSES:-1] + 0.1, counts[-1] + 0.1
        model = Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
    return model


def log_likelihoods(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """Exact log10 probability of each whole text of classes, by the scaled forward recursion."""
    order = np.argsort([-len(t) for t in texts], kind="stable")
    lengths = np.array([len(texts[k]) for k in order])
    flat, first = np.concatenate([texts[k] for k in order]), np.cumsum(lengths) - lengths
    now, logs = np.tile(model.start, (len(texts), 1)), np.zeros(len(texts))
    for t in range(lengths[0]):
        a = int(np.searchsorted(-lengths, -t))
        now = (now[:a] @ model.move if t else now[:a]) * model.emit[flat[first[:a] + t]]
        total = now.sum(axis=1)
        logs[:a] += np.log10(total)
        now /= total[:, None]
    out = np.empty(len(texts))
    out[order] = logs
    return out


def score_texts(docs: DataFrame) -> DataFrame:
    """Score `docs` (id long, held_out boolean, text string) by what those not held out teach.

    Returns id, held_out, n_tokens, n_known, train_tokens, base_score and score. base_score is the smoothed
    unigram model's log10 probability of the whole text. In the hidden Markov model each state emits a class
    of words, and the class its word by the smoothed counts; words never seen share a class with others of
    their hash. Null and empty texts are their end alone. Ids must be unique; no rows give no rows.
    """
    docs = docs.select("id", "held_out", "text")
    vocabulary = Vocabulary.of(saved(count_words(docs.where("not held_out").select("text"))))
    encoded = saved(encode(docs, vocabulary))
    model = train(encoded.where("not held_out"), vocabulary.mass)
    shared = docs.sparkSession.sparkContext.broadcast((model, np.log10(vocabulary.mass)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, inside = shared.value
        for b in batches:
            texts = [np.frombuffer(c, np.uint16) for c in b.column(1).to_pylist()]
            gain = log_likelihoods(own, texts) - [inside[t].sum() for t in texts] if texts else np.zeros(0)
            yield pa.record_batch([b.column(0), pa.array(gain)], ["id", "gain"])

    gains = encoded.select("id", "codes").mapInArrow(run, "id long, gain double")
    rare = encoded.select("id", F.explode("rare").alias("word")).join(vocabulary.counts, "word", "left")
    rare = rare.groupBy("id").agg(F.sum(F.log10(F.coalesce("c", F.lit(0)) + 0.1)).alias("log_rare"), F.count("c").alias("n_rare"))
    log = F.col("log_listed") + F.coalesce("log_rare", F.lit(0.0))
    whole = float(np.log10(vocabulary.total + 0.1 * (vocabulary.distinct + 1)))
    return encoded.drop("codes", "rare").join(gains, "id").join(rare, "id", "left").select(
        "id", "held_out", F.col("n").alias("n_tokens"), (F.col("n_listed") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"), (log - F.col("n") * whole).alias("base_score"), (log + F.col("gain")).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents; one in ten, by its id's CRC-32, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    docs = table(spark, folder, "documents").select(F.col("doc_id").cast("long").alias("id"), held_out.alias("held_out"), "text")
    return score_texts(docs).withColumnRenamed("id", "doc_id")
