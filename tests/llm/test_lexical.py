"""Ranked search against a plain scoring of all documents."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest

from boxwise.llm import lexical

WORDS = [f"w{i}" for i in range(60)] + ["été", "漢字", "x1"]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = np.random.default_rng(8)
    share = 1 / np.arange(1, len(WORDS) + 1)
    made = {i: " ".join(rng.choice(WORDS, rng.integers(1, 60), p=share / share.sum())) for i in range(400)}
    made |= {400: None, 401: "", 402: "-- !", 403: made[7], 404: made[7].upper(), 405: "W1,w2\x00w3_É", 406: "w5 " * 30_000}
    return made


def terms(text: str | None) -> list[str]:
    small = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", small)


def plain(texts: dict, query: str | None, k: int) -> list[tuple[int, int, int]]:
    held = {i: found for i, t in texts.items() if (found := terms(t))}
    total = sum(map(len, held.values()))
    scores = {}
    for term in set(terms(query)):
        holding = [i for i, found in held.items() if term in found]
        weight = math.floor(1000 * math.log((2 * len(held) + 2) / (2 * len(holding) + 1)))
        for i in holding:
            uses, m = held[i].count(term), 10 + 90 * len(held[i]) * len(held) // total
            scores[i] = scores.get(i, 0) + weight * (10 ** 9 * uses // (1000 * uses + 8 * m))
    best = sorted((-s, i) for i, s in scores.items() if s)[:k]
    return [(rank, i, -s) for rank, (s, i) in enumerate(best, 1)]


@pytest.mark.parametrize("block_terms", [200_000, 20])
def test_ranks_match_a_plain_scoring(spark, texts, monkeypatch, block_terms):
    monkeypatch.setattr(lexical, "BLOCK_TERMS", block_terms)
    queries = {1: texts[3], 2: "w1", 3: None, 4: "", 5: "unheard of", 6: "É x1 漢字 W40", 7: " ".join(WORDS), None: "w59"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, item_id string")
    asked = spark.createDataFrame([*queries.items(), (2, "w1")], "item_id int, text string")
    found = {}
    for r in lexical.search_documents(docs, asked, k=9).collect():
        found.setdefault(r.item_id, []).append((r.rank, r.doc_id, r.score))
    assert {i: sorted(rows) for i, rows in found.items()} == {i: rows for i, t in queries.items() if (rows := plain(texts, t, 9))}


def test_most_documents_are_never_looked_up():
    rng = np.random.default_rng(1)
    docs, vocabulary = 20_000, 50
    held = rng.random((docs, vocabulary)) < 1 / np.arange(2, vocabulary + 2)
    owner, term = np.nonzero(held)
    impact = rng.integers(1, 1000, len(term)) * (1 + term)
    lists = lexical.ImpactLists(np.arange(docs), np.cumsum(held.sum(1)), term, impact, vocabulary)
    none = np.empty(0, np.int64)
    query = np.array([3, 10, 40])
    ids, scores = lists.best(query, 10, none, none)
    sums = np.bincount(owner, weights=impact * np.isin(term, query), minlength=docs).astype(int)
    want = np.lexsort((np.arange(docs), -sums))[:10]
    assert (ids == want).all() and (scores == sums[want]).all()
    assert lists.looked_up < 0.5 * held[:, query].any(1).sum()


def test_no_documents_and_no_queries(spark):
    docs, queries = (spark.createDataFrame([(1, "a")], f"{c} long, text string") for c in ("doc_id", "item_id"))
    assert lexical.search_documents(docs.limit(0), queries, k=3).count() == 0
    assert lexical.search_documents(docs, queries.limit(0), k=3).count() == 0
