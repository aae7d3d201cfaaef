"""Compressing vectors to one byte for each part, with codebooks fitted to all vectors.

Vectors are cut into equal parts, and every part position has a codebook of ``ENTRIES`` entries. The
code of a part is its nearest entry. Fitting takes turns: all parts are assigned, then every entry
moves to the mean of its parts, rounded down. Each task adds up its own parts, so only one row for
each entry and task is shuffled, and only the codebooks reach the driver.

The nearest entry is found by Orchard's search. Every entry keeps a list of all entries by distance.
A search follows the list of the best entry so far; a better entry's own list takes over, entries
seen before are not computed again, and entries beyond twice the current distance cannot be nearer,
so the search ends there.

Components are whole numbers up to about 2^24, which doubles add up exactly. All vectors have the
same number of components. An empty table has empty codebooks; with fewer vectors than ``ENTRIES``
there are as many entries as vectors. Repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalmill.llm.batches import prepare_workers

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: A search begins at the nearest of every so many entries.
_START_EVERY = 16
_POINTS_AT_ONCE = 4096


class Orchard:
    """Nearest-entry search over one codebook."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries.astype(float)
        apart = ((self.entries[:, None] - self.entries) ** 2).sum(2)
        self.order = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.order, 1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry of every point, ties to the lower index, and the squared distance.

        All points search at the same time, each along its own list.
        """
        starts = self.entries[::_START_EVERY]
        away = ((points[:, None] - starts) ** 2).sum(2)
        best, least = away.argmin(1) * _START_EVERY, away.min(1)
        seen = np.zeros((len(points), len(self.entries)), bool)
        seen[:, ::_START_EVERY] = True
        searching, place = np.arange(len(points)), np.zeros(len(points), np.int64)
        while len(searching):
            searching = searching[place[searching] < len(self.entries)]
            searching = searching[self.apart[best[searching], place[searching]] <= 4 * least[searching]]
            entry = self.order[best[searching], place[searching]]
            place[searching] += 1
            new = ~seen[searching, entry]
            point, entry = searching[new], entry[new]
            seen[point, entry] = True
            distance = ((points[point] - self.entries[entry]) ** 2).sum(1)
            nearer = (distance < least[point]) | ((distance == least[point]) & (entry < best[point]))
            point = point[nearer]
            best[point], least[point], place[point] = entry[nearer], distance[nearer], 0
        return best, least


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _regrouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at least ``_POINTS_AT_ONCE``, but for the last."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= _POINTS_AT_ONCE:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def _assigned(column: pa.Array, searches: list[Orchard]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """First row and part number of some parts, the parts, their nearest entries and squared distances."""
    for start in range(0, len(column), _POINTS_AT_ONCE):
        vectors = _matrix(column[start : start + _POINTS_AT_ONCE])
        for number, (part, search) in enumerate(zip(np.split(vectors, len(searches), axis=1), searches)):
            yield start, number, part, *search.nearest(part)


def fit(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) for ``vectors``, which has ``vec_id`` and ``vector``, an array of doubles.

    They start as the parts of the vectors with the smallest ids. An entry without parts stays as it is.
    """
    prepare_workers(vectors.sparkSession)
    first = vectors.select("vec_id", "vector").orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    start = np.array([r.vector for r in first]).reshape(len(first), -1 if first else parts)
    books = np.stack(np.split(start, parts, axis=1))
    names = [f"sum{k}" for k in range(books.shape[2])]
    schema = ", ".join(["part int", "entry int", "n long", *(f"{name} double" for name in names)])
    for _ in range(rounds if len(first) else 0):

        def add_up(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            searches = [Orchard(book) for book in books]
            count, sums = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape)
            for batch in _regrouped(batches):
                for _, number, points, entry, _ in _assigned(batch.column(0), searches):
                    count[number] += np.bincount(entry, minlength=books.shape[1])
                    np.add.at(sums[number], entry, points)
            part, entry = np.nonzero(count)
            columns = [part.astype(np.int32), entry.astype(np.int32), count[part, entry], *sums[part, entry].T]
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], ["part", "entry", "n", *names])

        total = vectors.select("vector").mapInArrow(add_up, schema).groupBy("part", "entry").agg(*(F.sum(c).alias(c) for c in ["n", *names])).toArrow()
        sums = np.column_stack([total.column(c).to_numpy() for c in names])
        books = books.copy()
        books[total.column("part").to_numpy(), total.column("entry").to_numpy()] = np.floor(sums / total.column("n").to_numpy()[:, None])
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vectors`` with ``code`` (binary, one byte for each part) and ``error``, its squared distance, in place of ``vector``."""
    prepare_workers(vectors.sparkSession)
    others = [c for c in vectors.columns if c not in ("vector", "code", "error")]
    schema = T.StructType([vectors.schema[c] for c in others]).add("code", "binary").add("error", "long")

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [Orchard(book) for book in books]
        for batch in _regrouped(batches):
            code, error = np.zeros((len(batch), len(books)), np.uint8), np.zeros(len(batch))
            for start, number, points, entry, distance in _assigned(batch.column("vector"), searches):
                code[start : start + len(points), number] = entry
                error[start : start + len(points)] += distance
            codes = pa.array([row.tobytes() for row in code], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), codes, pa.array(error.astype(np.int64))], schema.names)

    return vectors.select(*others, "vector").mapInArrow(assign, schema)
