"""Ranked lexical search: the best documents for each of many query texts.

Terms are runs of ASCII letters, digits and all characters beyond ASCII, with only A-Z lower-cased.
Rare terms weigh more, and repeats in a document count less and less, less still in long documents.

Documents are scored in blocks. A block has one row of ``BITS`` bits for every document, a Bloom
signature of the query terms in it, stored as one slice for each bit. A term may be in the documents
whose bits are set in all its slices; never is one missed. Sums of the terms' weights over these
slices bound every score from above. A second signature holds the terms that a document repeats, so
that all others are bounded by one occurrence. Only documents that can still reach a query's best
ones are scored exactly. Every task keeps its own best documents, and only these are shuffled.

Documents without terms, or null, are never found. Repeated rows of queries count once; every row of
documents is one of its own, and among equal scores a null ``doc_id`` comes last.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalmill.llm.batches import prepare_workers, runs_of, slices

BITS = 1024
#: Queries that one pass over the documents answers; more take more passes.
QUERIES_AT_ONCE = 2048
#: Bytes of text whose documents share the slices of one block.
_BLOCK_BYTES = 1 << 20
_TERM_BYTES = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_UNNAMED = (1 << 63) - 1


class Queries:
    """Some query texts: their distinct terms, and how often each query holds each term."""

    def __init__(self, texts: list[str | None]):
        query, terms = runs_of(pa.array(texts, pa.string()), _TERM_BYTES)
        self.terms, term = np.unique(terms, return_inverse=True)
        self.counts = np.zeros((len(texts), len(self.terms)), np.float32)
        np.add.at(self.counts, (query, term), 1)

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Number of terms of every text; then row, term and occurrences of each query term in it."""
        row, terms = runs_of(texts, _TERM_BYTES)
        size = np.bincount(row, minlength=len(texts))
        if not len(self.terms):
            return size, *np.zeros((3, 0), np.int64)
        place = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[place] == terms
        found, times = np.unique(row[known] * len(self.terms) + place[known], return_counts=True)
        return size, found // len(self.terms), found % len(self.terms), times


def _statistics(docs: DataFrame, queries: Queries) -> tuple[int, int, np.ndarray]:
    """Number of documents with terms, number of all terms, and documents that hold each query term."""
    width = len(queries.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width + 2, np.int64)
        for batch in batches:
            for a, b in slices(batch.column(0), _BLOCK_BYTES):
                size, _, term, _ = queries.find(batch.column(0)[a:b])
                total[:width] += np.bincount(term, minlength=width)
                total[width:] += np.count_nonzero(size), size.sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width + 2)), pa.array(total)], ["term", "n"])

    counts = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(width + 2, np.int64)
    total[counts.column("term").to_numpy()] = counts.column("n").to_numpy()
    return int(total[width]), int(total[width + 1]), total[:width]


def _worth(times: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What ``times`` occurrences of a term count in a document with this length factor."""
    return 1_000_000_000 * times // (1000 * times + 12 * length)


class _Slices:
    """Bloom signatures of a block's documents, one slice of documents for each bit."""

    def __init__(self, terms: np.ndarray, size: int):
        self.size, self.bits = size, [(terms % np.uint64(BITS)).astype(np.int64), (terms >> np.uint64(32)).astype(np.int64) % BITS]

    def sums(self, row: np.ndarray, term: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """For every query and document, the weights of the terms that may be in the document."""
        held = np.zeros((BITS, self.size), bool)
        for bits in self.bits:
            held[bits[term], row] = True
        maybe = held[self.bits[0]] & held[self.bits[1]]
        some = np.flatnonzero(maybe.any(1))
        return weights[:, some] @ maybe[some].astype(np.float32)


def search(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: for each row of ``queries`` the ``k`` best rows of ``docs`` with a score above 0.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``.
    """
    prepare_workers(docs.sparkSession)
    schema = T.StructType([queries.schema["item_id"]]).add("item", "long").add("doc_id", "long").add("score", "long")
    found = docs.sparkSession.createDataFrame([], schema)
    rows, first = queries.select("item_id", "text").distinct().toLocalIterator(), 0
    while block := list(islice(rows, QUERIES_AT_ONCE)):
        found = found.unionAll(_best_in_tasks(docs, block, first, k, schema))
        first += len(block)
    order = W.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    named = F.when(F.col("doc_id") != _UNNAMED, F.col("doc_id")).alias("doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", named, "score")


def _best_in_tasks(docs: DataFrame, block: list, first: int, k: int, schema: T.StructType) -> DataFrame:
    """The best ``k`` documents of every task for each query in ``block``."""
    queries = Queries([r.text for r in block])
    n, length, holding = _statistics(docs, queries)
    weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in holding.tolist()], float)
    item_ids = pa.array([r.item_id for r in block])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = queries.counts * weight.astype(np.float32)
        held = [np.flatnonzero(counts) for counts in queries.counts]
        ids, scores = [np.zeros(0, np.int64)] * len(block), [np.zeros(0)] * len(block)
        least = np.zeros(len(block))
        for batch in batches:
            for a, b in slices(batch.column("text"), _BLOCK_BYTES):
                size, row, term, times = queries.find(batch.column("text")[a:b])
                names = batch.column("doc_id")[a:b].fill_null(_UNNAMED).to_numpy()
                factor = 75 + 25 * size * n // max(1, length)
                most = np.ones(b - a, np.int64)
                np.maximum.at(most, row, times)
                index, once = _Slices(queries.terms, b - a), _worth(np.ones(b - a, np.int64), factor)
                bound = once * index.sums(row, term, weights)
                again = times > 1
                bound += (_worth(most, factor) - once) * index.sums(row[again], term[again], weights)
                # A little more than the sums, for rounding.
                near = (bound > 0) & (bound * 1.0001 >= least[:, None])
                exact = np.zeros((len(queries.terms), b - a))
                exact[term, row] = weight[term] * _worth(times, factor[row])
                for q in np.flatnonzero(near.any(1)):
                    some = np.flatnonzero(near[q])
                    found = queries.counts[q, held[q]].astype(float) @ exact[np.ix_(held[q], some)]
                    some, found = some[found > 0], found[found > 0]
                    every, total = np.concatenate([ids[q], names[some]]), np.concatenate([scores[q], found])
                    best = np.lexsort((every, -total))[:k]
                    ids[q], scores[q] = every[best], total[best]
                    if len(best) == k:
                        least[q] = total[best[-1]]
        item = np.repeat(np.arange(len(block)), [len(i) for i in ids])
        columns = [item_ids.take(pa.array(item)), pa.array(item + first), pa.array(np.concatenate(ids)), pa.array(np.concatenate(scores).astype(np.int64))]
        yield pa.RecordBatch.from_arrays([columns[0].cast(pa.int64()), *columns[1:]], schema.names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, schema)
