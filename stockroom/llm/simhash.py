"""Near-duplicate documents by SimHash fingerprints and pivot distance tables."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stockroom.llm.common import table
from stockroom.llm.components import connected_components, find, hook
from stockroom.staging import saved

PIVOTS = 16
#: Groups of more fingerprints than this are split by further bits before they are compared.
LARGE_GROUP = 8192


def simhash(text: bytes | None, words: int = 3) -> int:
    """64-bit SimHash of the shingles of `words` words of a UTF-8 text, as an unsigned number.

    A-Z count as a-z and words lie between ASCII white space. A text of fewer words is one shingle;
    one of no words, or null, has fingerprint 0. A bit is set where over half the hashes set it.
    """
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    if len(parts) < words:
        grams = iter([b" ".join(parts)])
        n = 1
    else:
        grams = map(b" ".join, zip(*(parts[k:] for k in range(words))))
        n = len(parts) - words + 1
    hashes = np.fromiter(map(xxh64_intdigest, grams, repeat(42)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for k in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """(id, bits long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = np.array([simhash(t.as_py(), words) for t in b.column(1).cast(pa.binary())], np.uint64)
            yield pa.record_batch([b.column(0), pa.array(found.view(np.int64))], ["id", "bits"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("t")).mapInArrow(run, "id long, bits long")


def _masks(blocks: list[list[int]], free: int) -> list[int]:
    """One mask for each way to leave out `free` blocks of bits."""
    every = [sum(1 << b for b in block) for block in blocks]
    return [sum(every) - sum(left) for left in combinations(every, free)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Edges (a, b) that connect all of `prints` (id long, bits long, each bits once) at `distance` or fewer bits.

    Two such fingerprints agree in some three of `distance` + 3 blocks of bits, so they meet in a group
    that shares those blocks. Inside a group, each fingerprint's distances to fixed reference
    fingerprints are tabulated; a pair whose distances to any reference differ by more than `distance`
    is discarded, and the survivors' own distance is computed. Each group gives a spanning forest
    rather than its pairs. Groups over LARGE_GROUP are first dealt out by more of their bits.
    """
    blocks = [list(range(64))[k :: distance + 3] for k in range(distance + 3)]
    outer = _masks(blocks, distance)
    keyed = prints.select("id", "bits", F.posexplode(F.array(*[F.col("bits").bitwiseAND(F.lit(_signed(m))) for m in outer])).alias("t", "k"))
    hot = saved(keyed.groupBy("t", "k").count().where(F.col("count") > LARGE_GROUP).select("t", "k"))
    if hot.isEmpty():
        return _compare(keyed, distance)
    small_list = hot.count() <= 100_000
    hot = F.broadcast(hot) if small_list else hot
    inner = []
    for m in outer:
        rest = [b for b in range(64) if not m >> b & 1]
        inner.append([_signed(m | x) for x in _masks([rest[k :: distance + 3] for k in range(distance + 3)], distance)])
    masks = F.array(*[F.array(*map(F.lit, row)) for row in inner])
    finer = (
        keyed.join(hot, ["t", "k"], "left_semi")
        .select("id", "bits", "t", F.posexplode(masks[F.col("t")]).alias("s", "m"))
        .select("id", "bits", (F.col("t") * 1000 + F.col("s")).alias("t"), F.col("bits").bitwiseAND(F.col("m")).alias("k"))
    )
    return _compare(keyed.join(hot, ["t", "k"], "left_anti"), distance).union(_compare(finer, distance))


def _compare(keyed: DataFrame, distance: int) -> DataFrame:
    pivots = np.random.default_rng(7).integers(0, 1 << 64, PIVOTS, np.uint64)

    def edges(t, k, ids, bits) -> pa.RecordBatch:
        """Of rows sorted by group."""
        n = len(ids)
        starts = np.flatnonzero(np.r_[True, (t[1:] != t[:-1]) | (k[1:] != k[:-1])])
        end = np.repeat(np.r_[starts[1:], n], np.diff(np.r_[starts, n]))
        tabled = np.bitwise_count(bits[None, :] ^ pivots[:, None])
        root, left, step = np.arange(n), np.arange(n), 1
        while len(left := left[left + step < end[left]]):
            i, j = left, left + step
            for row in tabled:
                near = row[i] - row[j] + np.uint8(distance) <= 2 * distance
                i, j = i[near], j[near]
            near = np.bitwise_count(bits[i] ^ bits[j]) <= distance
            hook(root, i[near], j[near])
            step += 1
        top = find(root, np.arange(n))
        linked = top != np.arange(n)
        return pa.record_batch([pa.array(ids[linked]), pa.array(ids[top[linked]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for b in batches:
            new = tuple(b.column(c).to_numpy(zero_copy_only=False) for c in range(4))
            if not len(new[0]):
                continue
            held.append(new)
            if held[0][0][0] == new[0][-1] and held[0][1][0] == new[1][-1]:
                continue  # one group so far
            t, k, ids, bits = map(np.concatenate, zip(*held))
            cut = int(np.flatnonzero((t != t[-1]) | (k != k[-1]))[-1]) + 1
            yield edges(t[:cut], k[:cut], ids[:cut], bits[:cut].view(np.uint64))
            held = [(t[cut:], k[cut:], ids[cut:], bits[cut:])]
        if held:
            t, k, ids, bits = map(np.concatenate, zip(*held))
            yield edges(t, k, ids, bits.view(np.uint64))

    rows = keyed.select("t", "k", "id", "bits").repartition("t", "k").sortWithinPartitions("t", "k", "id")
    return rows.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, distance: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of `distance` or fewer bits.

    Returns (id_col, fingerprint, component_id): 16 lowercase hex digits, and the smallest id of the
    group. Equal fingerprints are compared once, however many documents share them. Ids must be unique
    integers; null and empty texts have fingerprint 0 and are linked like any other. An empty table
    gives an empty result, and other columns are ignored.
    """
    prints = saved(fingerprints(docs, id_col, text_col, words))
    classes = saved(prints.groupBy("bits").agg(F.min("id").alias("id")))
    groups = connected_components(near_links(classes, distance))
    named = classes.join(groups, "id", "left").select("bits", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "bits").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def corpus_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over all documents: 3-word shingles, at most 3 differing bits."""
    return near_duplicates(table(spark, folder, "documents"))
