"""Ranked lexical search: the best documents of a corpus for each of a set of queries.

A document's score for a query is the sum of its terms' impacts, and an impact grows with the
term's rarity and its count in the document, and shrinks with the document's length.
All of it is integer arithmetic, so scores do not depend on how the work is cut up.

:func:`count_terms` reads the corpus once and keeps, of every document, its length and the counts of
the terms that the queries hold.  Corpus statistics come from that table, and so do
the posting lists, which every task builds for some thousand documents at a time
(:class:`Postings`).

Range-maximum sparse tables over the posting lists tell the largest impact of a term in any
interval of documents.  Their sum over a query's terms bounds every score in
the interval.  The search takes the intervals with the highest bounds first, splits them at their
document of greatest impact, and ends when no bound beats the k-th best score.
Short intervals are scored whole.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize

#: Bytes of UTF-8 text with A-Z in lower case and a space for each ASCII character that is no letter or digit.
FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
QUERY_BYTES = 8 << 20
SHARD_DOCUMENTS = 16_384
SHORT = 64
AT_ONCE = 64


def terms(text: bytes) -> list[bytes]:
    """The terms of UTF-8 text: runs of ASCII letters and digits and of all other characters beyond ASCII."""
    return text.translate(FOLDED).split()


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``(doc_id, n_terms, terms, counts)``: a document's length, and its counts of ``vocabulary``'s terms."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found = [], []
            for text in batch.column(1).cast(pa.binary()):
                words = terms(text.as_py() or b"")
                lengths.append(len(words))
                found.append(own := Counter(map(vocabulary.get, words)))
                own.pop(None, None)
            ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array([x for own in found for x in part(own)], pa.int32()))
                     for part in (Counter.keys, Counter.values)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), *lists],
                                             ["doc_id", "n_terms", "terms", "counts"])
    return docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .mapInArrow(counted, "doc_id long, n_terms long, terms array<int>, counts array<int>")


class Postings:
    """Posting lists of some documents, one after the other, under one range-maximum table.

    ``docs`` and ``impacts`` hold the postings by term, then document.  A range within
    one list is a range of the whole, so ``largest[p, i]``, the posting of greatest impact among
    the ``2 ** p`` from ``i`` on, serves all lists.
    """

    def __init__(self, doc_ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray):
        """``docs`` are positions in the ascending ``doc_ids``."""
        self.doc_ids, self.width = doc_ids, len(doc_ids) + 1
        place = terms.astype(np.int64) * self.width + docs
        order = np.argsort(place, kind="stable")
        self.place, self.docs, self.impacts = place[order], docs[order], impacts[order]
        longest = np.bincount(terms).max(initial=1)
        self.largest = np.empty((int(longest).bit_length(), len(order)), np.int32)
        self.largest[0] = np.arange(len(order))
        for p in range(1, len(self.largest)):
            half, above, row = 1 << p - 1, self.largest[p - 1], self.largest[p]
            row[:] = above
            left, right = above[:-half], above[half:]
            row[:-half] = np.where(self.impacts[left] >= self.impacts[right], left, right)

    def ranges(self, query: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the postings of each term (rows) in each document interval (columns) begin and end."""
        base = query[:, None] * self.width
        return np.searchsorted(self.place, base + low), np.searchsorted(self.place, base + high)

    def bounds(self, query: np.ndarray, times: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each interval, a bound on its documents' scores and its document of greatest impact."""
        begin, end = self.ranges(query, low, high)
        some = end > begin
        power = np.frexp(np.maximum(end - begin, 1))[1] - 1
        last = len(self.place) - 1
        left = self.largest[power, np.minimum(begin, last)]
        right = self.largest[power, np.clip(end - (1 << power), 0, last)]
        best = np.where(self.impacts[left] >= self.impacts[right], left, right)
        impacts = np.where(some, self.impacts[best] * times[:, None], -1)
        top = best[impacts.argmax(0), np.arange(len(low))]
        return np.where(some, impacts, 0).sum(0), self.docs[top]

    def scores(self, query: np.ndarray, times: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The exact scores above 0 in these intervals, and their documents' ids."""
        begin, end = (r.ravel() for r in self.ranges(query, low, high))
        sizes = end - begin
        at = np.arange(sizes.sum()) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)
        total = np.zeros(len(self.doc_ids), np.int64)
        np.add.at(total, self.docs[at], self.impacts[at] * np.repeat(np.repeat(times, len(low)), sizes))
        docs = np.flatnonzero(total)
        return total[docs], self.doc_ids[docs]

    def improve(self, best: tuple[np.ndarray, np.ndarray], query: np.ndarray, times: np.ndarray,
                k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best scores and ids among ``best`` and these documents, ties by smaller id."""
        low, high = np.array([0]), np.array([len(self.doc_ids)])
        bound, split = self.bounds(query, times, low, high)
        while True:
            least, worst_id = (best[0][-1], best[1][-1]) if len(best[0]) == k else (0, np.iinfo(np.int64).min)
            alive = (bound > least) | ((bound == least) & (self.doc_ids[low] < worst_id))
            if not alive.any():
                return best
            low, high, bound, split = low[alive], high[alive], bound[alive], split[alive]
            order = np.lexsort((low, -bound))
            first, later = order[:AT_ONCE], order[AT_ONCE:]
            short = high[first] - low[first] <= SHORT
            if short.any():
                scores, ids = self.scores(query, times, low[first[short]], high[first[short]])
                scores, ids = np.append(best[0], scores), np.append(best[1], ids)
                top = np.lexsort((ids, -scores))[:k]
                best = scores[top], ids[top]
            cut = first[~short]
            new_low = np.concatenate((low[cut], split[cut], split[cut] + 1))
            new_high = np.concatenate((split[cut], split[cut] + 1, high[cut]))
            new_low, new_high = new_low[new_low < new_high], new_high[new_low < new_high]
            new_bound, new_split = self.bounds(query, times, new_low, new_high)
            low, high, bound, split = (np.concatenate((a[later], b)) for a, b in (
                (low, new_low), (high, new_high), (bound, new_bound), (split, new_split)))


def _search(docs: DataFrame, queries: list, k: int) -> DataFrame:
    """The best documents for queries that fit into memory."""
    words = [Counter(terms((text or "").encode())) for _, text in queries]
    vocabulary = {word: i for i, word in enumerate(sorted(set().union(*words)))}
    asked = [(item_id, np.array([vocabulary[w] for w in own], np.int64), np.array(list(own.values()), np.int64))
             for (item_id, _), own in zip(queries, words) if own]
    counted = materialize(count_terms(docs, vocabulary), "term-counts")
    n_docs, n_terms = counted.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    weights = np.zeros(len(vocabulary), np.int64)
    # One row per term of the queries at most.
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = floor(1000 * log((2 * n_docs + 2) / (2 * df + 1)))

    def shard(tables: list[pa.RecordBatch]) -> Postings:
        rows = pa.Table.from_batches(tables).combine_chunks().sort_by("doc_id")
        found, counts = (rows.column(c).combine_chunks() for c in ("terms", "counts"))
        doc = np.repeat(np.arange(len(rows)), np.diff(found.offsets.to_numpy()))
        term, count = found.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
        length = 75 + 25 * rows.column("n_terms").to_numpy() * n_docs // n_terms
        impacts = weights[term] * (1_000_000_000 * count // (1000 * count + 12 * length[doc]))
        return Postings(rows.column("doc_id").to_numpy(), doc, term, impacts)

    def best_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(asked)

        def search(tables: list[pa.RecordBatch]) -> None:
            postings = shard(tables)
            for i, (_, query, times) in enumerate(asked):
                best[i] = postings.improve(best[i], query, times, k)

        held, size = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, SHARD_DOCUMENTS):
                held.append(part := batch.slice(start, SHARD_DOCUMENTS))
                size += part.num_rows
                if size >= SHARD_DOCUMENTS:
                    search(held)
                    held, size = [], 0
        if held:
            search(held)
        for (item_id, *_), (scores, ids) in zip(asked, best):
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array([item_id] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)],
                                                 ["item_id", "doc_id", "score"])

    return counted.where(F.size("terms") > 0).mapInArrow(best_of, "item_id long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best of ``docs`` (``doc_id``, ``text``) for each of ``queries`` (``item_id``, ``text``).

    Returns ``(item_id, rank, doc_id, score)`` for scores above 0, best first, ties by smaller ``doc_id``.
    Queries are taken in blocks of about ``QUERY_BYTES``, and every block reads the documents once.

    A NULL or empty text has no terms: such a query finds nothing and such a document is not
    counted.  Rows without an id are left out.  Of queries that share an id one counts;
    documents that share one rank separately.  Empty tables give no rows; other columns are ignored.
    """
    items = queries.where(F.col("item_id").isNotNull()).groupBy(F.col("item_id").cast("long").alias("item_id")) \
        .agg(F.max("text").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // QUERY_BYTES + 1
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = reduce(DataFrame.union, [_search(docs, items.where(block == b).collect(), k) for b in range(blocks)])
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("item_id", "rank", "doc_id", "score")
