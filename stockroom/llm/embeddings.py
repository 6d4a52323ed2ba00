"""Near-duplicate vectors by learned binary codes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.common import table
from stockroom.llm.components import connected_components, find, hook
from stockroom.staging import saved

#: Vectors that the rotations are learned from, at most. Every vector is coded and searched.
LEARNED_FROM = 20_000
CODE_BITS = 64
#: A bit of two vectors' codes is alike with this chance where their cosine is only just high enough (0.95), and
#: this is how often such a pair should share a key: 1 - exp(-3) is 95 %.
ALIKE, SHARED_KEYS = 0.9, 3
#: Vectors of one bucket that are compared in one piece of work.
BLOCK = 2048


def learn_rotations(sample: np.ndarray, bits: int, rotations: int, steps: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """The mean of the sample, and matrices that turn centred vectors into balanced binary codes.

    Iterative quantisation: the codes are the signs of the rotated principal components; rotation and
    codes are fitted to each other in turn. Each start gives another rotation, so that a pair which one
    set of codes parts may still meet in the next.
    """
    mean = sample.mean(axis=0)
    values, axes = np.linalg.eigh(np.cov((sample - mean).T) + 1e-12 * np.eye(sample.shape[1]))
    axes = axes[:, np.argsort(values)[::-1][:bits]]
    flat, out = (sample - mean) @ axes, []
    for seed in range(rotations):
        turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1],) * 2))[0]
        for _ in range(steps):
            u, _, v = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
            turn = (u @ v).T
        out.append(axes @ turn)
    return mean, np.stack(out)


def index_shape(vectors: int, bits: int) -> tuple[int, int]:
    """How many rotations to learn, and the bits of a key.

    Keys grow with the logarithm of the number of vectors, so that chance fills no bucket at any size, and
    their number grows as they are harder to share.
    """
    key = max(8, vectors.bit_length() + 3)
    return -(-math.ceil(SHARED_KEYS / ALIKE**key) * key // bits), key


def vector_links(vectors: DataFrame, least: float) -> DataFrame:
    """(id, n, root): how many copies are linked to each of `vectors` (id, copies, v: unit array<double>), in parts.

    The codes are cut into keys, see index_shape(); vectors that share one of them meet, and the original vectors
    decide. A pair counts in the first key that it shares only. The rows' edges (id, root) connect what is linked.
    """
    sample = np.array([r.v for r in vectors.select("v").orderBy(F.xxhash64("id")).limit(LEARNED_FROM).collect()])
    if len(sample) < 2:
        return vectors.select("id", F.lit(0).cast("long").alias("n"), F.col("id").alias("root")).limit(0)
    width = min(CODE_BITS, sample.shape[1])
    rotations, key = index_shape(vectors.count(), width)
    mean, turns = learn_rotations(sample, width, rotations)

    @F.pandas_udf("array<long>")
    def keys(vs: pd.Series) -> pd.Series:
        bits = (np.stack(vs) - mean) @ np.concatenate(list(turns), axis=1) > 0
        cut = [bits[:, k : k + key] @ (1 << np.arange(key)) for k in range(0, bits.shape[1] - key + 1, key)]
        return pd.Series(list(np.stack(cut, axis=1)))

    coded = saved(vectors.select("id", "copies", "v", keys("v").alias("keys")))
    meets = coded.select("*", F.posexplode("keys").alias("t", "k"))
    crowded = saved(meets.groupBy("t", "k").count().where("count > 1").select("t", "k", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    # Each block of a crowded bucket meets every other block once, in work of bounded size.
    own = F.pmod(F.xxhash64("id", F.lit("block")), F.col("blocks")).cast("int")
    dealt = meets.join(crowded, ["t", "k"]).withColumn("own", own).select("*", F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
    dealt = dealt.select("id", "copies", "v", "keys", "t", "k", "own", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"))

    def compare(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for rows in groups:
            if len(rows):
                rows = rows if held is None else pd.concat([held, rows])
                last = (rows[["t", "k", "p", "q"]] != rows[["t", "k", "p", "q"]].iloc[-1]).any(axis=1).to_numpy()
                cut = len(rows) - int(np.argmax(last[::-1])) if last.any() else 0
                held = rows.iloc[cut:]
                if cut:
                    yield links(rows.iloc[:cut])
        if held is not None:
            yield links(held)

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        ids, copies, own = (rows[c].to_numpy() for c in ("id", "copies", "own"))
        vs, ks, t = np.stack(rows["v"]), np.stack(rows["keys"]), rows["t"].to_numpy()
        spot = rows[["t", "k", "p", "q"]].to_numpy()
        starts = np.flatnonzero(np.r_[True, (spot[1:] != spot[:-1]).any(axis=1)])
        n, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for a, b in zip(starts, np.r_[starts[1:], len(ids)]):
            i, j = np.nonzero(np.triu(vs[a:b] @ vs[a:b].T >= least, 1))
            across = (own[a + i] != own[a + j]) | (spot[a, 2] == spot[a, 3])
            i, j = a + i[across], a + j[across]
            first = (ks[i] == ks[j]).argmax(axis=1) == t[a]
            i, j = i[first], j[first]
            np.add.at(n, i, copies[j])
            np.add.at(n, j, copies[i])
            hook(root, i, j)
        top, linked = find(root, np.arange(len(ids))), n > 0
        return pd.DataFrame({"id": ids[linked], "n": n[linked], "root": ids[top[linked]]})

    spots = ["t", "k", "p", "q"]
    return dealt.repartition(*spots).sortWithinPartitions(*spots, "id").mapInPandas(compare, "id long, n long, root long")


def near_duplicate_vectors(df: DataFrame, id_col: str = "vec_id", vector: str = "embedding", least: float = 0.95) -> DataFrame:
    """Link vectors of cosine `least` or more and return (id_col, n_links, component_id, kept).

    n_links counts the other vectors linked directly, copies included; component_id is the smallest id
    reachable; one vector of each component is kept. The index is learned on a bounded sample and holds
    every vector; it misses few pairs near `least` and none is linked below it. Vectors that are null, empty,
    zero, of another length than most, or hold null or non-finite parts link with nothing. Ids must be unique.
    """
    good = F.expr(f"size(`{vector}`) > 0 and forall(`{vector}`, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(`{vector}`, x -> x != 0)")
    rows = saved(df.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.when(good, F.col(f"`{vector}`").cast("array<double>")).alias("e")))
    lengths = rows.where("e is not null").groupBy(F.size("e").alias("d")).count().orderBy(F.desc("count"), "d").first()
    usable = rows.where(F.size("e") == (lengths.d if lengths else 0))
    classes = saved(usable.groupBy("e").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    top = F.expr("array_max(transform(e, x -> abs(x)))")  # so that squares stay in range
    scaled = classes.select("id", "copies", "e", top.alias("top")).select("id", "copies", F.expr("transform(e, x -> x / top)").alias("e"))
    length = F.sqrt(F.aggregate("e", F.lit(0.0), lambda s, x: s + x * x))
    unit = saved(scaled.select("id", "copies", "e", length.alias("l")).select("id", "copies", F.expr("transform(e, x -> x / l)").alias("v")))
    found = saved(vector_links(unit, least))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counted = found.groupBy("id").agg(F.sum("n").alias("n"))
    named = classes.join(counted, "id", "left").join(groups, "id", "left").select(
        "e", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "id").alias("c")
    )
    linked = usable.join(named, "e").select("id", "n", "c")
    return rows.select("id").join(linked, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("c", "id").alias("component_id"), F.expr("coalesce(c, id) = id").alias("kept")
    )


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links, components and keepers over all embeddings at cosine 0.95."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"))
