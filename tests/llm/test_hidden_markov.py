import math
from collections import Counter
from itertools import product

import numpy as np
import pytest

from stockroom.llm import hidden_markov as hm


def test_forward_recursion_and_expected_counts_match_enumeration():
    rng = np.random.default_rng(0)
    emit = rng.random((hm.CLASSES, hm.STATES))
    model = hm.Model(rng.dirichlet(np.ones(hm.STATES)), rng.dirichlet(np.ones(hm.STATES), hm.STATES), emit / emit.sum(axis=0))
    text = np.array([5, 9, 5, 7], np.uint16)
    total, emitted, moved = 0.0, np.zeros((10, hm.STATES)), np.zeros((hm.STATES, hm.STATES))
    for path in product(range(hm.STATES), repeat=4):
        p = model.start[path[0]] * math.prod(model.move[a, b] for a, b in zip(path, path[1:])) * math.prod(model.emit[w, s] for w, s in zip(text, path))
        total += p
        for w, s in zip(text, path):
            emitted[w, s] += p
        for a, b in zip(path, path[1:]):
            moved[a, b] += p
    assert hm.log_likelihoods(model, [text[:1], text])[1] == pytest.approx(math.log10(total))
    counts = hm.expected_counts(model, [text, text])
    assert np.allclose(counts[:10], 2 * emitted / total) and np.allclose(counts[hm.CLASSES : -1], 2 * moved / total)


def test_expected_counts_do_not_depend_on_pieces(monkeypatch):
    rng = np.random.default_rng(2)
    emit = rng.random((hm.CLASSES, hm.STATES)) ** 8
    model = hm.Model(rng.dirichlet(np.ones(hm.STATES)), rng.dirichlet(np.ones(hm.STATES) / 4, hm.STATES), emit / emit.sum(axis=0))
    texts = [rng.integers(0, hm.CLASSES, n).astype(np.uint16) for n in (1, 40, 7, 8, 9, 161, 16, 1)]
    monkeypatch.setattr(hm, "PIECE", 1000)
    whole = hm.expected_counts(model, texts)
    assert whole[: hm.CLASSES].sum() == pytest.approx(sum(map(len, texts))) and whole[-1].sum() == pytest.approx(len(texts))
    for piece in (1, 8, 50):
        monkeypatch.setattr(hm, "PIECE", piece)
        assert np.allclose(hm.expected_counts(model, texts), whole, rtol=1e-4, atol=1e-5)


def test_scores_of_small_corpus(spark, monkeypatch):
    monkeypatch.setattr(hm, "LISTED", 6)  # most counts are joined
    rng = np.random.default_rng(1)
    kinds = [[f"{k}{i}" for i in range(12)] for k in ("red", "Blue")]
    rows = [(i, i % 5 == 0, " ".join(rng.choice(kinds[i % 2], 60))) for i in range(120)]
    rows += [(200, True, None), (201, False, ""), (202, True, "never seen RED1\tred1"), (203, False, "red1 " * 3000), (203 + 1, True, "red1 " * 3000)]
    got = {r.id: r for r in hm.score_texts(spark.createDataFrame(rows, "id long, held_out boolean, text string")).collect()}
    c = Counter(w for _, held, t in rows if not held for w in [*(t or "").lower().split(), ""])
    n, v = sum(c.values()), len(c)
    for i, held, t in rows:
        words = [*(t or "").lower().split(), ""]
        assert (got[i].held_out, got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (held, len(words), sum(w in c for w in words), n)
        assert got[i].base_score == pytest.approx(sum(math.log10((c[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words))
    held = [r for r in got.values() if r.held_out and r.id < 200]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 100  # texts keep to one kind of words
    assert hm.score_texts(spark.createDataFrame([], "id long, held_out boolean, text string")).collect() == []
