"""Ranked search for the documents that share the rarest terms with a query.

A document's score is the sum of its impacts, one for each query term it
holds: rare terms weigh more, repeats count less and less, and long documents
are marked down (whole-number BM25).  Each task holds a shard of the documents
as lists by falling impact and searches it by the Best Position Algorithm
(Akbarinia, Pacitti and Valduriez, 2007).  A document met in one list is looked
up in all others at once, which marks its places there as seen.  Behind the
places seen without a gap lies the most that an unseen document can score; the
search stops once that is strictly below the k-th best score.

Documents never move: they are cut into terms where they are read, and only
each task's best results are shuffled.  Queries are searched for in blocks of
bounded size.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from boxwise.llm.storage import written

# Terms are runs of digits, ASCII letters and anything beyond ASCII.
TERM = r"([^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+)"
_LETTERS = (string.digits + string.ascii_lowercase).encode()
TO_TERMS = bytes(b if b >= 0x80 or b in _LETTERS else b + 32 if chr(b) in string.ascii_uppercase else 32 for b in range(256))
# Terms of the queries searched for together, and postings of documents held at once.
BLOCK_TERMS = 200_000
SHARD_POSTINGS = 2_000_000
POSTINGS = "doc_id long, n long, terms array<int>, uses array<int>"


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of all ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(weights: np.ndarray, uses: np.ndarray, n: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What a term adds to the score of a document of ``n`` terms that uses it ``uses`` times."""
    length = 100 - 90 + 90 * n * documents // total
    return weights * (1_000_000_000 * uses // (1000 * uses + 8 * length))


def _ranges(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers from each begin up to its end."""
    sizes = ends - begins
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


class ImpactLists:
    """A shard of documents, by document and as one list by falling impact for each term.

    The postings of document ``i`` are those before ``ends[i]`` and not before
    ``ends[i - 1]``; ``vocabulary`` is the number of terms.
    """

    def __init__(self, doc_ids: np.ndarray, ends: np.ndarray, terms: np.ndarray, impact: np.ndarray, vocabulary: int):
        self.doc_ids, self.terms, self.impact = doc_ids, terms, impact
        self.begins, self.ends = np.concatenate([[0], ends[:-1]]), ends
        by_list = np.lexsort((-impact, terms))
        self.place = np.empty(len(by_list), dtype=np.int64)
        self.place[by_list] = np.arange(len(by_list))
        self.owner = np.repeat(np.arange(len(ends)), self.ends - self.begins)
        self.listed, self.falling = self.owner[by_list], impact[by_list]
        self.first = np.searchsorted(terms[by_list], np.arange(vocabulary + 1))
        self.looked_up = 0

    def best(self, query: np.ndarray, k: int, ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best, among them those found before, by falling score and rising id."""
        at, last = self.first[query], self.first[query + 1]
        query, at, last = query[at < last], at[at < last], last[at < last]
        wanted = np.zeros(len(self.first), dtype=bool)
        wanted[query] = True
        seen, known = np.zeros(len(self.listed), dtype=bool), np.zeros(len(self.doc_ids), dtype=bool)
        step = 8
        while len(at):
            if len(scores) == k and scores[-1] > self.falling[at].sum():
                break
            docs = np.unique(self.listed[_ranges(at, np.minimum(at + step, last))])
            docs = docs[~known[docs]]
            known[docs] = True
            found = _ranges(self.begins[docs], self.ends[docs])
            found = found[wanted[self.terms[found]]]
            seen[self.place[found]] = True
            self.looked_up += len(docs)
            sums = np.add.reduceat(self.impact[found], np.flatnonzero(np.diff(self.owner[found], prepend=-1))) \
                if len(found) else np.empty(0, np.int64)
            ids, scores = np.concatenate([ids, self.doc_ids[docs]]), np.concatenate([scores, sums])
            order = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[order], scores[order]
            for i, (a, b) in enumerate(zip(at.tolist(), last.tolist())):
                gap = int(seen[a:b].argmin())
                at[i] = a + gap if not seen[a + gap] else b
            at, last = at[at < last], last[at < last]
            step *= 2
        return ids, scores


def _postings(vocabulary: dict[bytes, int]):
    """Task function: how many terms each document has, and how often it uses those of the vocabulary."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends, terms, uses = [], [0], [], []
            for text in batch.column(1).cast(pa.binary()):
                words = text.as_py().translate(TO_TERMS).split()
                found = np.array([vocabulary.get(w, -1) for w in words], dtype=np.int32)
                distinct, counts = np.unique(found[found >= 0], return_counts=True)
                sizes.append(len(words))
                terms.append(distinct)
                uses.append(counts.astype(np.int32))
                ends.append(ends[-1] + len(distinct))
            offsets, none = pa.array(ends, pa.int32()), np.empty(0, np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()),
                 *(pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([none, *c]))) for c in (terms, uses))],
                names=["doc_id", "n", "terms", "uses"])

    return cut


def _search(queries: list[np.ndarray], weights: np.ndarray, documents: int, total: int, k: int):
    """Task function: the ``k`` best documents of a task for each query, by its place."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
        held, postings = [], 0

        def finish() -> None:
            table = pa.Table.from_batches(held).combine_chunks()
            terms, uses = (table[c].combine_chunks().flatten().to_numpy() for c in ("terms", "uses"))
            sizes = table["terms"].combine_chunks().value_lengths().to_numpy()
            n = np.repeat(table["n"].to_numpy(), sizes)
            impact = impacts(weights[terms], uses.astype(np.int64), n, documents, total)
            lists = ImpactLists(table["doc_id"].to_numpy(), np.cumsum(sizes), terms, impact, len(weights))
            for place, query in enumerate(queries):
                best[place] = lists.best(query, k, *best[place])

        for batch in batches:
            held.append(batch)
            postings += len(batch.column("terms").flatten())
            if postings > SHARD_POSTINGS:
                finish()
                held, postings = [], 0
        if held:
            finish()
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best]).astype(np.int32)),
             *(pa.array(np.concatenate([np.empty(0, np.int64), *c])) for c in zip(*best))],
            names=["query", "doc_id", "score"])

    return search


def _search_block(rows: DataFrame, block: list, k: int) -> DataFrame:
    """``query`` (its place in ``block``), ``doc_id`` and ``score``: each task's best documents."""
    vocabulary = {t.encode(): i for i, t in enumerate(sorted({t for r in block for t in r["terms"]}))}
    postings = written(rows.mapInArrow(_postings(vocabulary), POSTINGS).where("n > 0"), "postings")
    documents, total = postings.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), dtype=np.int64)
    for term, holding in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = term_weight(documents, holding)
    queries = [np.array([vocabulary[t.encode()] for t in r["terms"]]) for r in block]
    weighty = [q[weights[q] > 0] for q in queries]  # other terms are in no document, or add nothing
    return (postings.where(F.size("terms") > 0)
            .mapInArrow(_search(weighty, weights, documents, total, k), "query int, doc_id long, score long"))


def search_documents(docs: DataFrame, queries: DataFrame, k: int, query_column: str = "item_id") -> DataFrame:
    """The ``k`` best documents (doc_id, text) for each query (``query_column``, text).

    Returns the query's id, ``rank`` from 1, ``doc_id`` and ``score``; equal
    scores rank by ``doc_id``.  Only scores above 0 count, so a query without
    terms, or without any that documents hold, has no rows.  Equal queries are
    answered once; different texts under one id are queries of their own.
    Repeated documents take a rank each.  A null text has no terms, and a
    document without an id takes no part.
    """
    capitals, small = string.ascii_uppercase, string.ascii_lowercase
    asked = (queries.select(F.col(query_column).alias("id"), F.sort_array(F.array_distinct(F.regexp_extract_all(
        F.translate("text", capitals, small), F.lit(TERM)))).alias("terms")).where(F.size("terms") > 0).distinct())
    asked = written(asked.withColumn("spot", F.xxhash64("id", "terms")), "queries")
    blocks = math.ceil((asked.agg(F.sum(F.size("terms"))).first()[0] or 0) / BLOCK_TERMS)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    best = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
    found = asked.select(F.col("id").alias(query_column), F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                         F.lit(0).cast("long").alias("score")).limit(0)
    for number in range(blocks):
        block = asked.where(F.pmod("spot", F.lit(blocks)) == number).orderBy("spot", "id", "terms").collect()
        if not block:
            continue
        names = docs.sparkSession.createDataFrame(
            [(place, r["id"]) for place, r in enumerate(block)], f"query int, id {asked.schema['id'].dataType.simpleString()}")
        ranked = (_search_block(rows, block, k).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
                  .join(F.broadcast(names), "query")  # a name for each query of the block
                  .select(F.col("id").alias(query_column), "rank", "doc_id", "score"))
        found = found.unionByName(written(ranked, "ranked"))
    return found
