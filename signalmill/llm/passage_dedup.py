"""Removing every passage of at least ``LEAST_BYTES`` bytes that occurs more than once.

Texts are UTF-8 bytes; a passage may repeat in another text or in the same one, and passages never
cross texts. Places that can hold the same passage are brought together by content: the smallest
hash of ``ANCHOR_BYTES`` bytes in a passage anchors it, and passages that begin at about the same
distance from their anchor share a core of bytes. Cores that occur once end there. The others'
surroundings are gathered in blocks of bounded size. In a block, intervals of the Burrows-Wheeler
transform are extended backwards, breadth first, one byte a round: round by round this finds where
neighbouring suffixes stop agreeing, and what still agrees after ``LEAST_BYTES`` bytes is repeated.

Null and short texts lose nothing. Every row is a text of its own, also where rows share a ``doc_id``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalmill.llm.batches import ROW, byte_values, numbered, prepare_workers, range_hashes, shuffles_freed, slices, stored, text_bytes
from signalmill.llm.line_dedup import may_repeat, repeated_shingles

LEAST_BYTES = 400
ANCHOR_BYTES = 64
#: Neighbouring starts that share one core.
STARTS = 192
BLOCK_BYTES = 1 << 20
#: Never part of UTF-8.
_SEPARATOR = b"\xff"


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    forth = np.minimum.accumulate(padded.reshape(-1, width), axis=1).ravel()
    back = np.minimum.accumulate(padded.reshape(-1, width)[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:count], forth[width - 1 : width - 1 + count])


def passage_runs(data: np.ndarray, least: int = LEAST_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of passage starts in one text: first start, last start, and hash of their common core."""
    if len(data) < least:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    values = byte_values()[data]
    at = np.arange(len(data) - ANCHOR_BYTES + 1)
    low = np.uint64((1 << 24) - 1)
    keys = (range_hashes(values, at, at + ANCHOR_BYTES) & ~low) | (at.astype(np.uint64) & low)
    start = np.arange(len(data) - least + 1)
    place = (_window_minimum(keys, least - ANCHOR_BYTES + 1) & low).astype(np.int64)
    anchor = start + ((place - start) & int(low))
    core = anchor - (anchor - start) // STARTS * STARTS
    first = np.flatnonzero(np.diff(core, prepend=-1) | np.diff(anchor, prepend=-1))
    return first, np.append(first[1:], len(start)) - 1, range_hashes(values, core[first], core[first] + least - STARTS + 1)


def _suffix_order(text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes sorted by their first ``width`` bytes at least, and the classes of ``STARTS // 2`` bytes or so."""
    padded = np.concatenate([text.astype(np.int64) + 1, np.zeros(8, np.int64)])
    key = np.zeros(len(text), np.int64)
    for k in range(7):
        key = key * 257 + padded[k : k + len(text)]
    # A rank is one more than the number of smaller suffixes. Only ties are sorted further.
    rank, tied, size, classes = np.ones(len(text), np.int64), np.arange(len(text)), 7, None
    while True:
        sort = np.argsort(key)
        tied, place = tied[sort], np.arange(len(tied))
        new, held = np.diff(key[sort], prepend=-1) != 0, rank[tied]
        before = np.maximum.accumulate(np.where(np.diff(held, prepend=0) != 0, place, 0))
        rank[tied] = held + np.maximum.accumulate(np.where(new, place, 0)) - before
        tied = tied[~(new & np.append(new[1:], True)[: len(new)])]
        if classes is None and size >= 28:
            classes, known = rank.copy(), size
        if size >= width:
            return np.argsort(rank, kind="stable"), classes, known
        after = np.append(rank, 0)[np.minimum(tied + size, len(text))]
        key, size = rank[tied] * (len(text) + 1) + after, 2 * size


def repeated_starts(text: np.ndarray, least: int = LEAST_BYTES) -> np.ndarray:
    """Whether the ``least`` bytes from each place of ``text`` also start at another place.

    ``text`` must end with a separator. Entry ``r`` of ``apart`` says that the suffixes ranked
    ``r - 1`` and ``r`` differ within the length reached so far.
    """
    order, classes, length = _suffix_order(text, least + 1)
    ranked = np.empty(len(text), np.int64)
    ranked[order] = np.arange(len(text))
    before = text[order - 1]
    backward = ranked[order - 1]
    apart = np.ones(len(text) + 1, bool)
    apart[1:-1] = np.diff(classes[order]) != 0
    cuts = np.flatnonzero(apart)
    low, high = cuts[:-1], cuts[1:]
    while length < least and len(low):
        sizes = high - low
        interval = np.repeat(np.arange(len(low)), sizes)
        rows = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[interval]
        rows, interval = rows[order[rows] > 0], interval[order[rows] > 0]
        key = interval * 256 + before[rows]
        sort = np.argsort(key, kind="stable")
        key, target = key[sort], backward[rows[sort]]
        first = np.flatnonzero(np.diff(key, prepend=-1))
        low = np.minimum.reduceat(target, first) if len(first) else target
        high = np.maximum.reduceat(target, first) + 1 if len(first) else target
        # An interval that ends at a known place holds the last suffixes of a wider one and tells nothing new.
        new = ~apart[high]
        low, high = low[new], high[new]
        apart[high] = True
        length += 1
    same = ~apart[1:-1]
    repeated = np.zeros(len(text), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    return repeated


def _repeats_in(segments: list[bytes], least: int) -> list[np.ndarray]:
    """For every segment, which of its passages repeat in any of the segments."""
    text = np.frombuffer(_SEPARATOR.join(segments) + _SEPARATOR, np.uint8)
    found = repeated_starts(text, least)
    starts = np.cumsum([0] + [len(s) + 1 for s in segments])
    return [found[a : a + len(s) - least + 1] for a, s in zip(starts, segments)]


def find_repeats(docs: DataFrame, least: int = LEAST_BYTES) -> DataFrame:
    """``doc_id, start, stop``: byte ranges covered by repeated passages; ranges can overlap."""
    prepare_workers(docs.sparkSession)
    docs = docs.select("doc_id", "text").where(F.octet_length("text") >= least)
    key = T.StructField("core", T.LongType())
    doc_id = docs.schema["doc_id"]
    places = T.StructType([key, doc_id, T.StructField("start", T.LongType()), T.StructField("segment", T.BinaryType())])

    def runs(column: pa.Array) -> Iterator[tuple[int, np.ndarray, tuple]]:
        for a, b in slices(column):
            data, bounds = text_bytes(column[a:b])
            for row in range(b - a):
                text = data[bounds[row] : bounds[row + 1]]
                yield a + row, text, passage_runs(text, least)

    def cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.uint64), *(core for _, _, (_, _, core) in runs(batch.column(0)))]
            yield pa.RecordBatch.from_arrays([pa.array((np.concatenate(found) >> np.uint64(32)).astype(np.uint32).view(np.int32))], ["shingle"])

    with shuffles_freed(docs.sparkSession):
        repeated = repeated_shingles(docs.select("text").mapInArrow(cores, "shingle int"))

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: tuple[list, ...] = ([], [], [], [])
            for row, text, (first, last, core) in runs(batch.column("text")):
                near = np.flatnonzero(may_repeat(repeated, (core >> np.uint64(32)).astype(np.uint32)))
                whole = text.tobytes()
                for k in near.tolist():
                    for column, value in zip(out, (int(core[k].view(np.int64)), row, int(first[k]), whole[first[k] : last[k] + least])):
                        column.append(value)
            core, row, start, segment = out
            yield pa.RecordBatch.from_arrays(
                [pa.array(core, pa.int64()), batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(start, pa.int64()), pa.array(segment, pa.binary())],
                places.names,
            )

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by core, with one row for all copies of a segment."""
        held: list[tuple] = []
        size, last = 0, None

        def found() -> pa.RecordBatch:
            out: list[tuple] = []
            # Passages of one segment have one anchor, so no two of them are equal: a core's only segment repeats as a whole or not at all.
            segments = Counter(core for core, *_ in held)
            mixed = [h for h in held if segments[h[0]] > 1]
            out += [(core, digest, 0, len(segment)) for core, digest, segment, copied in held if copied and segments[core] == 1]
            for (core, digest, segment, copied), hit in zip(mixed, _repeats_in([h[2] for h in mixed], least) if mixed else []):
                edges = np.flatnonzero(np.diff(np.concatenate([[False], hit | copied, [False]])))
                out += [(core, digest, a, b + least - 1) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]
            columns = zip(*out) if out else [()] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["core", "digest", "first", "last"])

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("core", "digest", "segment", "copied"))):
                if row[0] != last and size >= BLOCK_BYTES:
                    yield found()
                    held, size = [], 0
                last, size = row[0], size + len(row[2])
                held.append(row)
        yield found()

    # Copies of a segment are counted before anything is gathered, and get its result by a join.
    placed = stored(docs.mapInArrow(surroundings, places).withColumn("digest", F.xxhash64("segment")), "segments")
    distinct = placed.groupBy("core", "digest").agg(F.first("segment").alias("segment"), (F.count(F.lit(1)) > 1).alias("copied"))
    gathered = distinct.repartition("core").sortWithinPartitions("core", "digest")
    ranges = gathered.mapInArrow(expand, "core long, digest long, first long, last long")
    return placed.join(ranges, ["core", "digest"]).select("doc_id", (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last")).alias("stop"))


def remove_repeats(docs: DataFrame, least: int = LEAST_BYTES) -> DataFrame:
    """``doc_id, n_bytes, kept, n_removed, n_spans`` for every row of ``docs``; ``kept`` is binary.

    A cut can fall inside a character, so what is kept need not be valid UTF-8.
    """
    rows = numbered(docs.select("doc_id", "text"))
    found = stored(find_repeats(rows.select(F.col(ROW).alias("doc_id"), "text"), least), "passages")
    ranges = found.groupBy(F.col("doc_id").alias(ROW)).agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))
    joined = rows.join(ranges, ROW, "left").select("doc_id", "text", "ranges")
    schema = T.StructType([docs.schema["doc_id"]]).add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept", "binary")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text"), batch.column("ranges")):
                data = np.frombuffer((text.as_py() or "").encode("utf-8", "surrogatepass"), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                for span in spans.as_py() or ():
                    change[min(span["start"], len(data))] += 1
                    change[min(span["stop"], len(data))] -= 1
                gone = np.cumsum(change[:-1]) > 0
                out.append((len(data), int(gone.sum()), int(np.count_nonzero(np.diff(gone, prepend=False) & gone)), data[~gone].tobytes()))
            size, removed, spans, kept = zip(*out) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                schema.names,
            )

    return joined.mapInArrow(cut, schema)
