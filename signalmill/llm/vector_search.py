"""Exact top-k search by inner product in pages of an M-tree.

With one more coordinate all vectors get the same length, so that the highest inner product is the
smallest distance, and a metric tree can search it. Vectors lie in pages around a pivot. A page
stores its covering radius and every vector's distance to the pivot: by the triangle inequality
these rule out pages, and vectors in a page, without computing their distance. Every query visits
pages in order of the smallest distance they can hold and stops when no page can improve its result.

Rows and queries are dealt into blocks of bounded size, and each pair of blocks is one task's work.
Of equal vectors only those with the smallest ids can appear in a result, so only these are indexed.
Null vectors and vectors with null or non-finite components take no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from signalmill.llm.batches import prepare_workers, stored

BLOCK_ROWS = 16_384
PAGE_ROWS = 128


class MTree:
    """Vectors in pages, each with a pivot, a covering radius and distances to the pivot."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, page_rows: int = PAGE_ROWS):
        squares = (vectors**2).sum(1)
        self.reach = squares.max(initial=0)
        points = np.column_stack([vectors, np.sqrt(self.reach - squares)])
        chosen = np.random.default_rng(5).permutation(len(ids))[: -(-len(ids) // page_rows)]
        self.pivots = points[np.sort(chosen)]
        away = self._distances(points)
        page = away.argmin(1)
        self.pages = []
        for k in range(len(self.pivots)):
            rows = np.flatnonzero(page == k)
            rows = rows[np.argsort(away[rows, k], kind="stable")]
            self.pages.append((ids[rows], vectors[rows], away[rows, k]))
        self.radius = np.array([p[2].max(initial=0) for p in self.pages])

    def _distances(self, points: np.ndarray) -> np.ndarray:
        squares = (points**2).sum(1)[:, None] + (self.pivots**2).sum(1) - 2 * points @ self.pivots.T
        return np.sqrt(np.maximum(squares, 0))

    def search(self, own: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(query, ids, scores)`` of the best ``k`` for each query but its own id, ties to smaller ids."""
        away = self._distances(np.column_stack([queries, np.zeros(len(queries))]))
        nearest = np.maximum(away - self.radius, 0)
        length = (queries**2).sum(1)
        for q, order in enumerate(np.argsort(nearest, axis=1, kind="stable")):
            ids, scores, limit = np.zeros(0, np.int64), np.zeros(0), np.inf
            for page in order:
                if nearest[q, page] > limit:
                    break
                names, vectors, parent = self.pages[page]
                a, b = np.searchsorted(parent, [away[q, page] - limit, away[q, page] + limit])
                near = slice(a, min(b + 1, len(names)))
                found = vectors[near] @ queries[q]
                names, found = names[near][names[near] != own[q]], found[names[near] != own[q]]
                ids, scores = np.concatenate([ids, names]), np.concatenate([scores, found])
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
                if len(ids) == k:  # a little more than the distance of the last, for rounding
                    limit = np.sqrt(max(0.0, self.reach + length[q] - 2 * scores[-1])) * (1 + 1e-9) + 1e-3
            yield int(own[q]), ids, scores


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table.column("vector").combine_chunks()
    return table.column("vec_id").to_numpy(), vectors.flatten().to_numpy().reshape(len(vectors), -1)


def search(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` best rows for each row where ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``vector``, an array of doubles with whole values; the score is
    the inner product. All vectors have the same number of components.
    """
    prepare_workers(vectors.sparkSession)
    sound = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = stored(vectors.select("vec_id", "vector", is_query.alias("asks")).where(sound), "vectors")
    total, asked = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, query_blocks = max(1, -(-total // BLOCK_ROWS)), max(1, -(-asked // BLOCK_ROWS))
    equal = W.partitionBy("vector").orderBy("vec_id")
    indexed = rows.withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1)
    indexed = indexed.select(
        "vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("part")
    )
    queries = rows.where("asks").select(
        "vec_id", "vector", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
        F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int").alias("part"),
    )

    def best(held: pa.Table, asking: pa.Table) -> pa.Table:
        found = list(MTree(*_matrix(held)).search(*_matrix(asking), k)) if len(held) and len(asking) else []
        return pa.table({
            "query_id": pa.array([q for q, ids, _ in found for _ in ids], pa.int64()),
            "vec_id": pa.array([i for _, ids, _ in found for i in ids], pa.int64()),
            "score": pa.array([int(s) for _, _, scores in found for s in scores], pa.int64()),
        })

    found = indexed.groupBy("block", "part").cogroup(queries.groupBy("block", "part")).applyInArrow(best, "query_id long, vec_id long, score long")
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
