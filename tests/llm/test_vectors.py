"""Vector operators against brute force on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from boxwise.llm import multi_index, top_k, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label string, node string, cell int"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + rng.normal(scale=0.25, size=8)).astype(np.float32).tolist(), "ab"[i % 2])
            for i in range(150)]
    rows += [(200 + i, rows[0][1], "a") for i in range(5)]
    rows += [(300, None, "a"), (301, [0.0] * 8, "a"), (302, [float("nan")] + [1.0] * 7, "a"), (303, rows[3][1], None),
             (304, [float("inf")] + [1.0] * 7, "b"), (305, [None] + [1.0] * 7, "b"), (306, [], "b"), (307, [1.0, 2.0], "b")]
    return spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)


def usable(rows) -> dict[int, np.ndarray]:
    good = {}
    for r in rows:
        if r.embedding and all(v is not None and np.isfinite(v) for v in r.embedding):
            good[r.vec_id] = np.array(r.embedding + [0.0] * (8 - len(r.embedding)))
    return good


def test_near_duplicates_match_all_pairs(vectors):
    rows = vectors.collect()
    good, label = usable(rows), {r.vec_id: r.label for r in rows}
    links = {r.vec_id: set() for r in rows}
    for a, x in good.items():
        for b, y in good.items():
            if a != b and label[a] and label[a] == label[b] and x.any() and y.any():
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93:
                    links[a].add(b)
    component = {i: i for i in links}
    for _ in links:
        component = {i: min([component[i], *(component[j] for j in links[i])]) for i in links}
    found = multi_index.near_duplicate_vectors(vectors, cosine=0.93).collect()
    assert sum(map(len, links.values())) > 50
    assert {(r.vec_id, r.n_links, r.component_id, r.kept) for r in found} \
        == {(i, len(links[i]), component[i], component[i] == i) for i in links}


def test_top_k_matches_all_scores(vectors):
    whole = {i: np.floor(64 * x) for i, x in usable(vectors.collect()).items()}
    want = set()
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[q] @ x), i) for i, x in whole.items() if i != q)[:7]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    found = top_k.top_k(vectors, "vec_id % 20 = 0", k=7, scale=64.0).collect()
    assert {tuple(r) for r in found} == want


def test_bounds_hold_and_each_entry_is_read_once():
    rng = np.random.default_rng(1)
    x, queries = rng.integers(-60, 60, (3000, 6)), rng.integers(-60, 60, (4, 6))
    lists = top_k.SortedLists(np.arange(3000), x)
    reading, width = top_k.Reading(lists, queries.astype(np.float32)), None
    for depth in (750, 751, 2000):
        reading.read_on(depth)
        lower, upper = reading.bounds()
        assert (lower <= queries @ x.T).all() and (queries @ x.T <= upper).all()
        assert width is None or ((upper - lower) <= width).all()
        width = upper - lower
    reading.read_on(3000)
    assert (reading.scores == queries @ x.T).all()  # an entry read twice or never would show
    found = {query: scores.tolist() for query, _, scores in lists.search(np.arange(-4, 0), queries, 5)}
    assert found == {q: sorted((queries[q] @ x.T).tolist(), reverse=True)[:5] for q in range(-4, 0)}


def test_bounds_decide_for_long_vectors(monkeypatch):
    rng = np.random.default_rng(2)
    x = np.floor(64 * (rng.normal(size=(40, 64))[np.arange(4000) % 40] + rng.normal(scale=0.3, size=(4000, 64))) / 8)
    depths, read_on = [], top_k.Reading.read_on
    monkeypatch.setattr(top_k.Reading, "read_on", lambda self, depth: (depths.append(depth), read_on(self, depth)))
    found = list(top_k.SortedLists(np.arange(4000), x).search(np.arange(50), x[:50], 20))
    assert len(found) == 50 and max(depths) < 4000  # no list is read to its end


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert multi_index.near_duplicate_vectors(none, cosine=0.93).count() == 0
    assert top_k.top_k(none, "vec_id % 20 = 0", k=5, scale=64.0).count() == 0
    whole = vector_codes.whole_vectors(none, scale=1024, parts=4)
    assert vector_codes.encode_vectors(whole, vector_codes.learn_codebooks(whole, parts=4)).count() == 0


def test_products_of_large_numbers_are_exact():
    rng = np.random.default_rng(4)
    for size in (10, 1 << 20, 1 << 27):
        x, y = rng.integers(-size, size, (40, 16)), rng.integers(-size, size, (9, 16))
        assert (vector_codes.exact_products(x, y) == x @ y.T).all()  # integers, so no rounding
    assert len(vector_codes.limbs(np.array([1 << 27, -5]), 24)) == 2
    assert vector_codes.nearest(np.array([[1, 1]]), np.array([[0, 0], [1, 2], [2, 1]]))[0] == [1]  # a tie


def test_codes_match_a_plain_computation(vectors):
    kept = sorted((i, x) for i, x in usable(vectors.collect()).items())
    x = [[int(np.floor(1024 * v)) for v in row] for _, row in kept]
    codebooks = [[row[2 * p:2 * p + 2] for row in x[:16]] for p in range(4)]

    def place(row: list[int], p: int) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(row[2 * p:2 * p + 2], entry)), k) for k, entry in enumerate(codebooks[p]))

    for _ in range(4):
        for p in range(4):
            homes = [place(row, p)[1] for row in x]
            codebooks[p] = [[sum(row[2 * p + c] for row, h in zip(x, homes) if h == k) // homes.count(k) for c in (0, 1)]
                            if k in homes else entry for k, entry in enumerate(codebooks[p])]
    whole = vector_codes.whole_vectors(vectors, scale=1024, parts=4)
    found = vector_codes.learn_codebooks(whole, parts=4, entries=16)
    assert found.tolist() == codebooks
    codes = vector_codes.encode_vectors(whole, found)
    want = {i: [place(row, p) for p in range(4)] for (i, _), row in zip(kept, x)}
    assert {(r.vec_id, r.code, r.error) for r in codes.collect()} \
        == {(i, bytes(k for _, k in at).hex(), sum(d for d, _ in at)) for i, at in want.items()}
    for r in vector_codes.decode_vectors(codes, found, scale=1024).collect():
        assert r.embedding == [v / 1024 for p, (_, k) in enumerate(want[r.vec_id]) for v in codebooks[p][k]]
