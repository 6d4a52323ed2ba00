import numpy as np

from stockroom.llm import embeddings


def brute(rows, least=0.95):
    good = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    ids, m = list(good), np.array([good[i] / np.linalg.norm(good[i]) for i in good])
    near = m @ m.T >= least
    group = {i: i for i, _ in rows}
    links = {i: 0 for i, _ in rows}
    for a, i in enumerate(ids):
        links[i] = int(near[a].sum()) - 1
    for _ in ids:
        for a, i in enumerate(ids):
            group[i] = min(group[ids[b]] for b in np.flatnonzero(near[a]))
    return links, group


def test_links_and_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 16)  # so that buckets are split
    rng = np.random.default_rng(5)
    base = rng.normal(size=(12, 32))
    rows = [(i, (base[i % 12] + rng.normal(size=32) * 0.12).astype(np.float32).tolist()) for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(300, 380)] + [(i, rng.normal(size=32).tolist()) for i in range(380, 420)]
    rows += [(500, None), (501, []), (502, [0.0] * 32), (503, [None, *[1.0] * 31]), (504, [float("nan")] * 32), (505, [float("inf"), *[1.0] * 31])]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, n_links int")
    links, group = brute(rows)
    got = {r.vec_id: r for r in embeddings.near_duplicate_vectors(df).collect()}
    assert set(got) == set(links)
    assert sum(r.n_links for r in got.values()) >= 0.97 * sum(links.values())
    assert all(r.n_links <= links[i] for i, r in got.items())
    assert {i: r.component_id for i, r in got.items()} == group
    assert all(r.kept == (i == r.component_id) for i, r in got.items())
    assert embeddings.near_duplicate_vectors(df.limit(0)).collect() == []


def test_keys_grow_with_the_vectors():
    for n in (100, 10_000, 10**6, 10**9):
        rotations, key = embeddings.index_shape(n, 64)
        assert 2**key > 4 * n and 1 - (1 - embeddings.ALIKE**key) ** (rotations * 64 // key) > 0.94
