import math
import os
import zlib
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor

from stockroom.llm import pieces, sharding

ODD = [None, "", " ", "a", "  two  spaces ", "▁ mark\n\ttab", "naïve \U0001f600 \x00 ß", "x" * 5000, "the cat " * 3000, "the cat", "the cat"]


def test_pieces_restore_every_text_and_depend_on_the_key_alone(spark):
    rows = [(i, t, "own") for i, t in enumerate(ODD)]
    df = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    got = {r.doc_id: r for r in pieces.decode(pieces.encode(df)).collect()}
    own = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))
    for i, text in enumerate(ODD):
        assert got[i].decoded == text
        assert (own.decode(got[i].pieces) == text) if text is not None else got[i].pieces is None
    again = {r.doc_id: r.pieces for r in pieces.encode(df.repartition(5)).collect()}
    assert again == {i: r.pieces for i, r in got.items()}
    assert pieces.decode(pieces.encode(df.limit(0))).collect() == []


def test_segmentations_are_drawn_by_their_weight():
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))
    lattices = pieces.Lattices(model, 0.5)

    def ways(s):  # every segmentation with its weight
        return [((), 1.0)] if not s else [((p[0], *rest), p[1] * w) for k in range(1, len(s) + 1) if (p := lattices.weight.get(s[:k])) for rest, w in ways(s[k:])]

    want = dict(ways(" then"))
    ids, counts = lattices.sample(["then"] * 20000, np.arange(20000, dtype=np.uint64))
    seen = Counter(tuple(x.tolist()) for x in np.split(ids, np.cumsum(counts)[:-1]))
    assert len(want) > 5 and set(seen) <= set(want)
    for way, weight in want.items():
        share = weight / sum(want.values())
        assert abs(seen[way] / 20000 - share) < 4 * math.sqrt(share / 20000) + 1e-3


def test_shards_are_even_gapless_and_keep_copies_together(spark):
    texts = [None, "", "long " * 300] + ["copy"] * 400 + [f"text {i} " * (i % 50) for i in range(600)]
    rows = [(i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode()), "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, size long, crc long, slot string")
    got = sharding.assign_shards(df, 7, "size", "crc", "doc_id").collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    sizes = [sum(r.size for r in got if r.shard == s) for s in range(7)]
    assert max(sizes) - min(sizes) <= 2 * max(r[1] for r in rows)
    for s in range(7):
        assert sorted(r.slot for r in got if r.shard == s) == list(range(sum(r.shard == s for r in got)))
    copies = sorted((r.shard, r.slot) for r in got if r.crc == zlib.crc32(b"copy"))
    assert all(b == (a[0], a[1] + 1) or b == (a[0] + 1, 0) for a, b in zip(copies, copies[1:]))
    assert sorted(map(tuple, got)) == sorted(map(tuple, sharding.assign_shards(df.repartition(9), 7, "size", "crc", "doc_id").collect()))
    assert sharding.assign_shards(df.limit(0), 7, "size", "crc", "doc_id").collect() == []
