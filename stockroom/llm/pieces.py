"""Sampled SentencePiece segmentations of whole texts, and back."""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from xxhash import xxh64_intdigest

from stockroom.llm.common import table

MODEL = "piece_bpe_32k.model"
#: Edges of the lattices that a task keeps before it starts afresh.
KEPT_EDGES = 1_500_000
#: Bytes of text whose pieces are drawn at a time, or one longer text.
BLOCK_BYTES = 250_000
_CHUNK = re.compile(r" *[^ ]+| +")
#: Where no piece holds a letter beside something else, chunks may end there too.
_FINE_CHUNK = re.compile(r" *(?:[^\W\d_¹²³]+|(?:[\d_¹²³]|[^\w ])+)| +")
#: Private signs stand for single bytes once a text's own characters are spelt out.
_BYTES = 0x10FF00
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def _mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 hash."""
    x = x + _MIX[0]
    x = (x ^ x >> np.uint64(30)) * _MIX[1]
    x = (x ^ x >> np.uint64(27)) * _MIX[2]
    return x ^ x >> np.uint64(31)


class _Spelling(dict):
    """For str.translate(): characters with a piece stay; others become one sign for each of their bytes."""

    def __init__(self, known: set[str]):
        self.known = known

    def __missing__(self, code: int) -> str:
        c = chr(code)
        self[code] = out = c if c in self.known else "".join(chr(_BYTES + b) for b in c.encode())
        return out


class Lattices(dict):
    """The piece lattice of each chunk (spaces and the letters or other characters after them), filtered forwards.

    Pieces hold spaces at their start only, so a text's lattice is the chain of its chunks' lattices and
    may be sampled chunk by chunk. The edges that end in node v lie together, with keys v + (their
    cumulated chance given v), so that one search for v + u draws an edge. New chunks are filtered together.
    """

    def __init__(self, model: SentencePieceProcessor, sharpness: float):
        ordinary = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        # A BPE model's scores are merge ranks; by Zipf's law a piece's chance falls as its rank.
        whole = math.log(len(ordinary) + 1)
        self.weight = {model.id_to_piece(i).replace("▁", " "): (i, ((1 - model.get_score(i)) * whole) ** -sharpness) for i in ordinary}
        self.chunks = (_FINE_CHUNK if all(map(_FINE_CHUNK.fullmatch, self.weight)) else _CHUNK).findall
        self.spelling = _Spelling({x for x in self.weight if len(x) == 1})
        self.longest = max(map(len, self.weight))
        rare = min(w for _, w in self.weight.values())
        spelt = {chr(_BYTES + int(model.id_to_piece(i)[1:-1], 16)): (i, rare) for i in range(model.get_piece_size()) if model.is_byte(i)}
        steps: dict[int, int] = {}  # the pieces' trie: node and character to node
        ends = [(-1, 0.0)]
        for piece, found in {**self.weight, **spelt}.items():
            at = 0
            for c in piece:
                if (at << 21 | ord(c)) not in steps:
                    steps[at << 21 | ord(c)] = len(ends)
                    ends.append((-1, 0.0))
                at = steps[at << 21 | ord(c)]
            ends[at] = found
        self.steps = np.array(sorted(steps))
        self.next = np.array([steps[k] for k in self.steps.tolist()])
        self.ends, self.weights = np.array([e[0] for e in ends], np.int32), np.array([e[1] for e in ends])
        self.reset()

    def reset(self) -> None:
        self.clear()
        self.start, self.end, self.key, self.prev, self.piece = array("i"), array("i"), array("d"), array("i"), array("i")
        self.nodes, self.new = 0, []

    def __missing__(self, chunk: str) -> int:
        self[chunk] = kind = len(self)
        self.new.append(chunk.translate(self.spelling))
        return kind

    def _filter_new(self) -> None:
        """Build the lattices of the chunks met since the last call."""
        sizes = np.fromiter(map(len, self.new), np.int64, len(self.new))
        codes = np.frombuffer("".join(self.new).encode("utf-32-le"), np.uint32).astype(np.int64)
        self.new = []
        chunk_end = np.repeat(np.cumsum(sizes), sizes)
        live, node, length, found = np.arange(len(codes)), np.zeros(len(codes), np.int64), 0, []
        while len(live):
            step = node << 21 | codes[live + length]
            at = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            on = self.steps[at] == step
            live, node, length = live[on], self.next[at[on]], length + 1
            piece = self.ends[node] >= 0
            found.append((live[piece], np.full(piece.sum(), length), node[piece]))
            on = live + length < chunk_end[live]
            live, node = live[on], node[on]
        begin, length, node = map(np.concatenate, zip(*found))
        # A chunk has a node before each character and one at its end.
        chunk = np.repeat(np.arange(len(sizes)), sizes)
        first = np.cumsum(sizes + 1) - sizes - 1
        begin, origin = begin + chunk[begin], first[chunk[begin]]
        end = begin + length
        order = np.argsort(end - origin, kind="stable")
        steps = np.cumsum(np.bincount(end - origin))
        sums, share = np.zeros(int(first[-1] + sizes[-1] + 1)), np.empty(len(end))
        sums[first] = 1.0
        for a, b in zip(steps, steps[1:]):
            edges = order[a:b]
            e, passing = end[edges], sums[begin[edges]] * self.weights[node[edges]]
            np.add.at(sums, e, passing)
            share[edges] = passing / sums[e]
            low = np.unique(e[sums[e] < 1e-100])  # only the ratios of the sums still in use matter
            if len(low):
                scale, start = 1 / sums[low], first[np.searchsorted(first, low, "right") - 1]
                for back in range(self.longest + 1):
                    inside = low - back >= start
                    sums[low[inside] - back] *= scale[inside]
        order = np.argsort(end, kind="stable")
        end, up_to = end[order], np.cumsum(share[order])
        last = np.r_[end[1:] != end[:-1], True]
        before = np.r_[0.0, up_to[last][:-1]][np.cumsum(last) - last]
        self.key.frombytes((self.nodes + end + np.where(last, 1.0, np.clip(up_to - before, 0.0, 1.0))).tobytes())
        self.prev.frombytes((self.nodes + begin[order]).astype(np.int32).tobytes())
        self.piece.frombytes(self.ends[node[order]].tobytes())
        self.start.frombytes((self.nodes + first).astype(np.int32).tobytes())
        self.end.frombytes((self.nodes + first + sizes).astype(np.int32).tobytes())
        self.nodes += len(sums)

    def sample(self, texts: list[str], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of all texts in a row, and how many each text has; drawn backwards from the chunks' ends."""
        if len(self.key) > KEPT_EDGES:
            self.reset()
        chunks = [self.chunks(" " + t) if t else [] for t in texts]
        sizes = np.fromiter(map(len, chunks), np.int64, len(texts))
        kinds = np.fromiter(map(self.__getitem__, chain.from_iterable(chunks)), np.int64, int(sizes.sum()))
        if not len(kinds):
            return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
        if self.new:
            self._filter_new()
        first = np.repeat(np.cumsum(sizes) - sizes, sizes)
        seed = _mix(np.repeat(seeds, sizes) + np.arange(len(kinds), dtype=np.uint64) - first.astype(np.uint64))
        key, prev, piece = (np.frombuffer(x, t) for x, t in ((self.key, np.float64), (self.prev, np.int32), (self.piece, np.int32)))
        stop, at = np.frombuffer(self.start, np.int32)[kinds], np.frombuffer(self.end, np.int32)[kinds]
        who, count, drawn = np.arange(len(kinds)), np.zeros(len(kinds), np.int64), []
        while len(who):
            chance = (_mix(seed + np.uint64(len(drawn))) >> np.uint64(40)) / 2.0**24
            edge = np.searchsorted(key, at + chance, "right")
            drawn.append((who, piece[edge]))
            count[who] += 1
            at = prev[edge]
            on = at != stop
            who, at, stop, seed = who[on], at[on], stop[on], seed[on]
        ends, out = np.cumsum(count), np.empty(int(count.sum()), np.int32)
        for k, (who, found) in enumerate(drawn):
            out[ends[who] - 1 - k] = found
        per_text = np.zeros(len(texts), np.int64)
        np.add.at(per_text, np.repeat(np.arange(len(texts)), sizes), count)
        return out, per_text


def _model(path: str | None) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


@lru_cache(1)
def _lattices(path: str | None, sharpness: float) -> Lattices:
    """Kept by a Python worker from task to task."""
    return Lattices(_model(path), sharpness)


def _adding(df: DataFrame, **new: T.DataType) -> tuple[DataFrame, T.StructType]:
    rest = df.select(*[F.col(f"`{c}`") for c in df.columns if c not in new])
    return rest, T.StructType([*rest.schema.fields, *(T.StructField(n, kind) for n, kind in new.items())])


class Decoder:
    """Texts from their pieces."""

    def __init__(self, model: SentencePieceProcessor):
        self.spelt = [bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]

    def __call__(self, rows: pa.ListArray) -> Iterator[str | None]:
        ids, ends = rows.values.to_numpy(), rows.offsets.to_numpy()
        for a, b, ok in zip(ends, ends[1:], rows.is_valid().to_pylist()):
            yield b"".join(map(self.spelt.__getitem__, ids[a:b].tolist()))[1:].decode() if ok else None


def encode(df: DataFrame, key: str = "doc_id", text: str = "text", model: str | None = None, sharpness: float = 0.5, seed: int = 0, restored: str | None = None) -> DataFrame:
    """Add `pieces`, a segmentation of the whole text drawn from its piece lattice.

    Sums over all ways to reach each place in the text are filtered forwards, and pieces are drawn
    backwards in proportion to them. `key` and `seed` fix the draws, whatever the partitioning; rows of
    equal keys and texts get equal pieces. A higher `sharpness` favours likely segmentations. Characters
    without a piece are spelt in bytes, so the model's own decoder restores every text. Null texts
    have null pieces, empty ones none. `model` is a file that all executors reach, by default
    piece_bpe_32k.model in TOKENIZER_DIR. A name given as `restored` adds whether decoding the pieces gives
    the text again. Existing columns of the new names are replaced.
    """
    df, schema = _adding(df, pieces=T.ArrayType(T.IntegerType()), **({restored: T.BooleanType()} if restored else {}))
    keys, texts = df.columns.index(key), df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices = _lattices(model, sharpness)
        decode = Decoder(_model(model)) if restored else None
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(texts)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            at = 0
            while at < batch.num_rows:
                before = size[at - 1] if at else 0
                end = max(at + 1, int(np.searchsorted(size, before + BLOCK_BYTES, "right")))
                part = batch.slice(at, end - at)
                found = part.column(texts).to_pylist()
                seeds = np.array([xxh64_intdigest(repr(k), seed) for k in part.column(keys).to_pylist()], np.uint64)
                pieces, counts = lattices.sample([t or "" for t in found], seeds)
                offsets = pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32), mask=np.array([t is None for t in found] + [False]))
                drawn = pa.ListArray.from_arrays(offsets, pieces)
                same = [pa.array([a == b for a, b in zip(found, decode(drawn))], pa.bool_())] if decode else []
                yield pa.RecordBatch.from_arrays([*part.columns, drawn, *same], schema.names)
                at = end

    return df.mapInArrow(run, schema)


def decode(df: DataFrame, model: str | None = None, to: str = "decoded") -> DataFrame:
    """Add the text that `pieces` spell, null for null. An existing column of that name is replaced."""
    df, schema = _adding(df, **{to: T.StringType()})
    column = df.columns.index("pieces")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = Decoder(_model(model))
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts(batch.column(column)), pa.string())], schema.names)

    return df.mapInArrow(run, schema)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled pieces of every document, and whether decoding them gives its text again."""
    done = encode(table(spark, folder, "documents").select("doc_id", "text"), restored="restored")
    return done.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), "restored")
