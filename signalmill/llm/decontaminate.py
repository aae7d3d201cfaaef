"""Finding benchmark passages in training documents by greedy string tiling.

Documents and benchmark items are compared as sequences of lower-case words. Runs of
``SHORTEST_TILE`` words that both share are the seeds. For an item whose seeds could cover
enough of it, the longest common runs are marked again and again, each word at most once, so
that a passage whose sentences were put in another order is still covered. A document is
contaminated by an item when the tiles cover at least ``LEAST_COVERAGE`` of the item's words.

Null and empty texts match nothing, and neither do items shorter than one tile.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from signalmill.llm.batches import range_hashes, slices, prepare_workers, words_of

SHORTEST_TILE = 5
LEAST_COVERAGE = 0.5
#: Benchmark text sent to every task at once; a larger benchmark takes more passes.
BENCHMARK_BYTES = 16 << 20
_FILTER_BITS = 20


def _windows(free: np.ndarray, size: int) -> np.ndarray:
    """Starts of the runs of ``size`` words that are all free."""
    held = np.concatenate([[0], np.cumsum(~free)])
    return np.flatnonzero(held[size:] == held[:-size]) if len(free) >= size else np.zeros(0, np.int64)


def greedy_tiles(item: np.ndarray, text: np.ndarray, shortest: int = SHORTEST_TILE) -> list[tuple[int, int, int]]:
    """Tiles ``(item position, text position, words)``: longest matches first, none overlapping.

    Running Karp-Rabin: hashes of all unmarked runs of the search length find the matches, which
    are extended to their full length. The search length halves when nothing is left to mark.
    """
    free_item, free_text = np.ones(len(item), bool), np.ones(len(text), bool)
    tiles, size = [], max(shortest, len(item) // 2)
    while True:
        at_text, at_item = _windows(free_text, size), _windows(free_item, size)
        index = defaultdict(list)
        hashes = range_hashes(text, at_text, at_text + size)
        wanted = range_hashes(item, at_item, at_item + size)
        near = np.isin(hashes, wanted)
        for h, j in zip(hashes[near].tolist(), at_text[near].tolist()):
            index[h].append(j)
        found = []
        for h, i in zip(wanted.tolist(), at_item.tolist()):
            for j in index.get(h, ()):
                if i and j and item[i - 1] == text[j - 1] and free_item[i - 1] and free_text[j - 1]:
                    continue  # part of a match that begins earlier
                most = min(len(item) - i, len(text) - j)
                same = (item[i : i + most] == text[j : j + most]) & free_item[i : i + most] & free_text[j : j + most]
                length = most if same.all() else int(same.argmin())
                if length >= size:
                    found.append((-length, i, j))
        for length, i, j in sorted(found):
            if free_item[i : i - length].all() and free_text[j : j - length].all():
                free_item[i : i - length] = free_text[j : j - length] = False
                tiles.append((i, j, -length))
        if not found:
            if size == shortest:
                return tiles
            size = max(shortest, size // 2)


@dataclass
class BenchmarkIndex:
    """Words of the items, and the runs of ``shortest`` words in them, sorted by hash."""

    ids: list
    words: list[np.ndarray]
    seed: np.ndarray
    item: np.ndarray
    position: np.ndarray
    present: np.ndarray
    shortest: int
    least: float

    @classmethod
    def of(cls, ids: list, texts: list[str | None], shortest: int, least: float) -> BenchmarkIndex:
        found = words_of(pa.array(texts, pa.string()))
        words = [found.hash[found.row == k] for k in range(len(texts))]
        starts = [np.arange(max(0, len(w) - shortest + 1)) for w in words]
        seed = np.concatenate([range_hashes(w, s, s + shortest) for w, s in zip(words, starts)] or [np.zeros(0, np.uint64)])
        item = np.repeat(np.arange(len(words)), [len(s) for s in starts])
        position = np.concatenate([*starts, np.zeros(0, np.int64)]).astype(np.int64)
        order = np.argsort(seed, kind="stable")
        present = np.zeros(1 << _FILTER_BITS, bool)
        present[seed >> np.uint64(64 - _FILTER_BITS)] = True
        return cls(ids, words, seed[order], item[order], position[order], present, shortest, least)

    def matches(self, column: pa.Array) -> Iterator[tuple[int, object, float, int]]:
        """``(row, item id, coverage, tiles)`` of every item that a text of ``column`` contains."""
        found, k = words_of(column), self.shortest
        at = np.flatnonzero(found.row[k - 1 :] == found.row[: len(found.row) - k + 1]) if len(found.row) >= k else np.zeros(0, np.int64)
        hashes = range_hashes(found.hash, at, at + k)
        near = self.present[hashes >> np.uint64(64 - _FILTER_BITS)]
        at, hashes = at[near], hashes[near]
        low, high = np.searchsorted(self.seed, hashes), np.searchsorted(self.seed, hashes, "right")
        pairs = defaultdict(set)
        for a, lo, hi in zip(at.tolist(), low.tolist(), high.tolist()):
            for seed in range(lo, hi):
                pairs[int(found.row[a]), int(self.item[seed])].add(int(self.position[seed]))
        for (row, item), positions in sorted(pairs.items()):
            words = self.words[item]
            reach = len({p + i for p in positions for i in range(k)})
            if reach < self.least * len(words):
                continue  # no tiling can cover more than the seeds do
            a, b = np.searchsorted(found.row, [row, row + 1])
            tiles = greedy_tiles(words, found.hash[a:b], k)
            coverage = sum(t[2] for t in tiles) / len(words)
            if coverage >= self.least:
                yield row, self.ids[item], coverage, len(tiles)


def index_benchmark(
    benchmark: DataFrame, shortest: int = SHORTEST_TILE, least: float = LEAST_COVERAGE, part_bytes: int = BENCHMARK_BYTES
) -> Iterator[BenchmarkIndex]:
    """The benchmark as indexes of about ``part_bytes`` of text each, one after the other."""
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // part_bytes)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id", "text").collect()
        yield BenchmarkIndex.of([r.item_id for r in rows], [r.text for r in rows], shortest, least)


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, coverage, tiles`` for every document that holds a benchmark item."""
    prepare_workers(docs.sparkSession)
    schema = T.StructType([docs.schema["doc_id"], benchmark.schema["item_id"]]).add("coverage", "double").add("tiles", "integer")
    item_type = to_arrow_type(schema["item_id"].dataType)
    out = docs.sparkSession.createDataFrame([], schema)
    for index in index_benchmark(benchmark):

        def find(batches: Iterator[pa.RecordBatch], index: BenchmarkIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for a, b in slices(batch.column("text")):
                    found = list(index.matches(batch.column("text")[a:b]))
                    rows, items, coverage, tiles = zip(*found) if found else ((), (), (), ())
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column("doc_id")[a:b].take(pa.array(rows, pa.int64())),
                            pa.array(items, item_type),
                            pa.array(coverage, pa.float64()),
                            pa.array(tiles, pa.int32()),
                        ],
                        schema.names,
                    )

        out = out.unionAll(docs.select("doc_id", "text").mapInArrow(find, schema))
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    prepare_workers(docs.sparkSession)
    for index in index_benchmark(benchmark):

        def keep(batches: Iterator[pa.RecordBatch], index: BenchmarkIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for a, b in slices(batch.column("text")):
                    hit = {row for row, *_ in index.matches(batch.column("text")[a:b])}
                    yield batch.slice(a, b - a).filter(pa.array([row not in hit for row in range(b - a)]))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
