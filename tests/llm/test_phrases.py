"""Phrase fingerprints against phrase sets found letter by letter."""

from __future__ import annotations

import numpy as np

from boxwise.llm import phrases


def phrase_set(data: bytes) -> set[bytes]:
    found, start = set(), 0
    for end in range(1, len(data) + 1):
        if data[start:end] not in found:
            found.add(data[start:end])
            start = end
    return found


def made_up_texts() -> list[bytes]:
    rng = np.random.default_rng(6)
    words = np.array(["sea", "salt", "harbour", "gull", "rope", "tide", "lantern", "é", "漢字"])
    texts = [" ".join(rng.choice(words, rng.integers(1, 900))).encode() for _ in range(60)]
    return [*texts, b"", b"a", b"aaaa", b"ab" * 4000, bytes(range(256)) * 5, texts[0] + texts[1]]


def test_phrases_are_those_of_a_plain_parser():
    for data in made_up_texts():
        ends = phrases.phrase_ends(data)
        cut = [data[a:b] for a, b in zip([0, *ends], ends)]
        assert b"".join(cut) == data and set(cut) == phrase_set(data)
        assert len(set(cut[:-1])) == len(cut[:-1])


def test_likeness_estimates_the_overlap_of_phrases():
    texts = made_up_texts()
    sets, prints = [phrase_set(t) for t in texts], phrases.fingerprints(texts)
    a, b = (i.ravel() for i in np.meshgrid(np.arange(len(texts)), np.arange(len(texts))))
    overlap = np.array([len(sets[i] & sets[j]) / len(sets[i] | sets[j]) if sets[i] or sets[j] else 1.0 for i, j in zip(a, b)])
    gap = phrases.likeness(prints[a], prints[b]) - overlap
    assert np.abs(gap).max() < 0.2 and gap.std() < 0.04 and abs(gap.mean()) < 0.01
    assert (phrases.likeness(prints[a], prints[b])[a == b] == 1).all()


def test_rows_keep_their_columns(spark):
    long = "tide and rope " * 30_000
    rows = [(1, "gull", "gull", "x"), (2, None, "", "y"), (3, long, long[:-1], None), (3, long, "lantern", None), (None, "é", "e", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, other string, `print` string")
    found = phrases.compare_texts(docs, {"first": "text", "second": "other"}, {"near": ("text", "other")}, ["doc_id", "print"])
    got = {(r.doc_id, r.print, r.near > 0.95): r for r in found.collect()}
    assert set(got) == {(1, "x", True), (2, "y", True), (3, None, True), (3, None, False), (None, "z", False)}
    assert all((r.first == r.second) == (r.near == 1) for r in got.values() if r.doc_id != 3)
    assert got[3, None, True].first == got[3, None, False].first == phrases.fingerprints([long.encode()]).tobytes().hex()
    assert phrases.compare_texts(docs.limit(0), {"first": "text"}, {}, ["doc_id"]).count() == 0
