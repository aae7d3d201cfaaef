"""Removing lines that repeat an earlier line, exactly or nearly.

A line is the set of its word shingles (``SHINGLE_WORDS`` words; a shorter line is one shingle).
A later line is removed when its Jaccard similarity to any earlier line, by ``doc_id`` and place,
is at least ``SIMILARITY``, whether or not that earlier line is itself kept.

Equal sets are grouped first, by a hash of their shingles' 64-bit hashes. The rest is a similarity
join: every line lists its shingles from rare to frequent, similar lines must share one of the
first few, and size and position in that order rule out most other pairs before the sets are
compared. There a shingle has a 32-bit name. Sets so small that only an equal one is similar take
no part, so two shingles that share a name by chance cannot make different short lines equal.

Lines without a word stay, such as empty lines and closing brackets. A null text stays null. Every
row is a document of its own, also where rows share a ``doc_id``; a null ``doc_id`` comes first.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalmill.llm.batches import ROW, numbered, prepare_workers, range_hashes, shuffles_freed, slices, stored, text_bytes, words_of

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Counters of the frequency table; shingles share them by hash. Any order gives the same result.
COUNTERS = 1 << 16
#: Bits of the filter of repeated shingles: 8 MB, whatever the corpus.
RESIDUES = 1 << 26
#: What is compared at once: bytes of rows, and shingles of pairs of lines.
_BYTES_AT_ONCE = 8 << 20
_SHINGLES_AT_ONCE = 1 << 21


def _line_shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Line of each shingle, its 64-bit hash, and the first line and last line of each row."""
    found = words_of(column)
    breaks = np.flatnonzero(found.text == 10)
    line = np.searchsorted(breaks, found.start) + found.row
    edges = np.searchsorted(breaks, found.bounds) + np.arange(len(found.bounds))
    starts = np.flatnonzero(np.diff(line, prepend=-1))
    ends = np.append(starts[1:], len(line))
    short = ends - starts < SHINGLE_WORDS
    full = np.flatnonzero(line[SHINGLE_WORDS - 1 :] == line[: 1 - SHINGLE_WORDS]) if len(line) >= SHINGLE_WORDS else np.zeros(0, np.int64)
    first = np.concatenate([full, starts[short]])
    hashes = range_hashes(found.hash, first, np.concatenate([full + SHINGLE_WORDS, ends[short]]))
    return line[first], hashes, edges[:-1], edges[1:]


def _names(hashes: np.ndarray) -> np.ndarray:
    """The upper 32 bits of each hash."""
    return (hashes >> np.uint64(32)).astype(np.uint32)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for a, b in slices(batch.column(0)):
            total += np.bincount(_names(_line_shingles(batch.column(0)[a:b])[1]) % COUNTERS, minlength=COUNTERS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(COUNTERS)), pa.array(total)], ["counter", "n"])


def shingle_ranks(docs: DataFrame) -> np.ndarray:
    """For every counter its place from rare to frequent, over all texts."""
    counts = docs.select("text").mapInArrow(_count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(COUNTERS, np.int64)
    total[counts.column("counter").to_numpy()] = counts.column("n").to_numpy()
    ranks = np.empty(COUNTERS, np.uint64)
    ranks[np.argsort(total, kind="stable")] = np.arange(COUNTERS, dtype=np.uint64)
    return ranks


def prefix_length(size: np.ndarray, similarity: float = SIMILARITY) -> np.ndarray:
    """How many of its rarest shingles a set must list to share one with every similar set."""
    return size - np.ceil(similarity * size - 1e-9).astype(np.int64) + 1


def _prefix_places(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Set number and place of every listed shingle, for sets that lie between ``bounds``.

    A set lists nothing if even one more shingle would make it too different.
    """
    size = np.diff(bounds)
    length = np.where(size + 1e-9 >= SIMILARITY * (size + 1), prefix_length(size), 0)
    return np.repeat(np.arange(len(size)), length), np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)


def _ordered_sets(column: pa.Array, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sets of all lines from rare to frequent, with their bounds and hashes, and the lines of each row.

    A shingle is named by its counter's rank and its other 16 bits, so that names sort by rarity.
    """
    line, hashes, first, last = _line_shingles(column)
    shingle = _names(hashes)
    name = (ranks[shingle % COUNTERS] << np.uint64(16)) | (shingle >> np.uint32(16))
    keys = (line.astype(np.uint64) << np.uint64(32)) | name
    order = np.argsort(keys)
    keys = keys[order]
    new = np.diff(keys, prepend=~keys[:1]) != 0
    keys = keys[new]
    sizes = np.bincount((keys >> np.uint64(32)).astype(np.int64), minlength=last[-1])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    return keys.astype(np.uint32), bounds, range_hashes(hashes[order[new]], bounds[:-1], bounds[1:]), first, last


def _residues(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of the filter that stand for each shingle."""
    width = np.uint32(33 - RESIDUES.bit_length())
    return (shingles * np.uint32(0x85EBCA6B)) >> width, (shingles * np.uint32(0x9E3779B1)) >> width


def _set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        residue = np.concatenate(_residues(batch.column(0).to_numpy().view(np.uint32)))
        bits = np.uint32(1) << (residue & np.uint32(31))
        yield pa.RecordBatch.from_arrays([pa.array((residue >> 5).view(np.int32)), pa.array(bits.view(np.int32))], ["word", "bits"])


def repeated_shingles(listed: DataFrame) -> np.ndarray:
    """A bounded filter of the values that occur more than once in the column ``shingle``."""
    return value_filter(listed.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("shingle"))


def value_filter(values: DataFrame) -> np.ndarray:
    """A bounded filter of 32-bit values, for ``may_repeat``.

    Values share bits by chance, so a hit proves nothing; a miss rules a value out.
    """
    words = values.mapInArrow(_set_bits, "word int, bits int").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(RESIDUES // 32, np.int32)
    bits[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return bits


def may_repeat(bits: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    one, two = ((bits.view(np.uint32)[r >> 5] >> (r & np.uint32(31))) & np.uint32(1) for r in _residues(shingles))
    return (one & two) > 0


def listed_shingles(docs: DataFrame, ranks: np.ndarray) -> DataFrame:
    """``shingle``: what every line lists for finding similar lines."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(0)):
                keys, bounds, *_ = _ordered_sets(batch.column(0)[a:b], ranks)
                at, place = _prefix_places(bounds)
                yield pa.RecordBatch.from_arrays([pa.array(keys[bounds[at] + place].view(np.int32))], ["shingle"])

    return docs.select("text").mapInArrow(listed, "shingle int")


def line_sets(docs: DataFrame, ranks: np.ndarray, repeated: np.ndarray) -> DataFrame:
    """``doc_id, row, line, same, shingles`` for every line: the set's hash, and the set from rare to frequent.

    Lines without a word have neither; lines that list no repeated shingle have no set, since
    only an equal line can be similar to them.
    """
    schema = T.StructType([docs.schema["doc_id"], docs.schema["row"]]).add("line", "integer").add("same", "long").add("shingles", "binary")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("text")):
                sets, bounds, same, first, last = _ordered_sets(batch.column("text")[a:b], ranks)
                at, place = _prefix_places(bounds)
                near = np.bincount(at[may_repeat(repeated, sets[bounds[at] + place])], minlength=len(same)) > 0
                sizes = np.where(near, np.diff(bounds), 0)
                held = sets[np.repeat(near, np.diff(bounds))]
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32) * 4
                binary = pa.Array.from_buffers(pa.binary(), len(same), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(held)])
                rows = np.repeat(np.arange(b - a), last - first)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[a:b].take(pa.array(rows)),
                        batch.column("row")[a:b].take(pa.array(rows)),
                        pa.array((np.arange(len(rows)) - first[rows]).astype(np.int32)),
                        pa.array(same.view(np.int64), mask=np.diff(bounds) == 0),
                        binary,
                    ],
                    schema.names,
                )

    return docs.select("doc_id", "row", "text").where("text is not null").mapInArrow(split, schema)


def _shared(sets: np.ndarray, bounds: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many shingles the sets numbered ``a`` and ``b`` share, pair by pair."""
    size, shared = np.diff(bounds), np.zeros(len(a), np.int64)
    for pairs in np.split(np.arange(len(a)), np.flatnonzero(np.diff(np.cumsum(size[a] + size[b]) // _SHINGLES_AT_ONCE)) + 1):
        both = np.concatenate([a[pairs], b[pairs]])
        ends = np.cumsum(size[both])
        at = np.arange(size[both].sum()) + np.repeat(bounds[both] - ends + size[both], size[both])
        pair = np.tile(np.arange(len(pairs), dtype=np.uint64) << np.uint64(32), 2)
        keys = np.sort(np.repeat(pair, size[both]) | sets[at])
        twice = keys[1:][keys[1:] == keys[:-1]] >> np.uint64(32)
        shared[pairs] = np.bincount(twice.astype(np.int64), minlength=len(pairs))
    return shared


def repeats_earlier(shingle: np.ndarray, place: np.ndarray, sets: np.ndarray, bounds: np.ndarray, known: int = 0) -> np.ndarray:
    """Whether each line is similar to an earlier one with the same ``shingle``; lines come sorted by it.

    All lines are compared with their first neighbour before, then those still without a match
    with their second, and so on. The first ``known`` lines are only compared with.
    """
    size, found = np.diff(bounds), np.zeros(len(shingle), bool)
    later, step = np.arange(known, len(shingle)), 0
    while len(later):
        step += 1
        later = later[later >= step]
        later = later[shingle[later] == shingle[later - step]]
        earlier = later - step
        least = np.ceil(SIMILARITY / (1 + SIMILARITY) * (size[later] + size[earlier]) - 1e-9)
        near = np.minimum((size - place)[later], (size - place)[earlier]) >= least
        found[later[near][_shared(sets, bounds, earlier[near], later[near]) >= least[near]]] = True
        later = later[~found[later]]
    return found


def _find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by shingle, then by document and line."""
    held, size, known = [], 0, 0
    for batch in chain(batches, [None]):
        if batch is not None:
            held.append(batch)
            size += batch.nbytes
        if held and (batch is None or size >= _BYTES_AT_ONCE):
            rows = pa.Table.from_batches(held).combine_chunks()
            data, offsets = text_bytes(rows.column("shingles").combine_chunks())
            shingle = rows.column("shingle").to_numpy()
            found = repeats_earlier(shingle, rows.column("place").to_numpy(), np.frombuffer(data.tobytes(), "<u4"), offsets // 4, known)
            yield pa.RecordBatch.from_arrays([rows.column("same").combine_chunks().filter(pa.array(found))], ["same"])
            rows = rows.slice(np.flatnonzero(np.diff(shingle, prepend=shingle[:1])).max(initial=0))
            held, size, known = rows.to_batches(), 0, len(rows)


def kept_lines(docs: DataFrame) -> DataFrame:
    """``row, kept``: the numbers, from 0, of the lines that stay in each row of ``docs``, which has a number in ``row``."""
    prepare_workers(docs.sparkSession)
    with shuffles_freed(docs.sparkSession):
        ranks = shingle_ranks(docs)
        repeated = repeated_shingles(listed_shingles(docs, ranks))
    lines = line_sets(docs, ranks, repeated)
    first = F.min(F.struct("doc_id", "row", "line", "shingles")).alias("first")
    alone = F.when(F.col("same").isNull(), F.struct("row", "line"))
    distinct = stored(lines.groupBy("same", alone.alias("alone")).agg(first).select("same", "first.*"), "lines")
    schema = T.StructType([T.StructField("shingle", T.IntegerType()), T.StructField("place", T.IntegerType()), *distinct.schema])

    def prefixes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Line, place and name of every listed shingle, and the bytes of each line's set."""
        data, offsets = text_bytes(batch.column("shingles"))
        at, place = _prefix_places(offsets // 4)
        return at, place, np.frombuffer(data.tobytes(), "<u4")[offsets[at] // 4 + place], np.diff(offsets)

    def shared_by_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(prefixes(batch)[2].view(np.int32))], ["shingle"])

    # Copies of a line are gone now, so what still repeats is shared by different lines.
    some = distinct.where("octet_length(shingles) > 0")
    with shuffles_freed(docs.sparkSession):
        repeated = repeated_shingles(some.mapInArrow(shared_by_lines, "shingle int"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, _, shingles, size = prefixes(batch)
            yield pa.RecordBatch.from_arrays([pa.array([size.sum()]), pa.array([size[at[may_repeat(repeated, shingles)]].sum()])], ["held", "moved"])

    held, moved = some.mapInArrow(measure, "held long, moved long").agg(F.sum("held"), F.sum("moved")).first()
    # A line's set moves once for every shingle that it lists. Taking the shingles in turns, each
    # turn moves about as much as the lines hold, and its files are gone before the next.
    turns = -(-(moved or 0) // (held or 1))
    repeats = docs.sparkSession.createDataFrame([], "same long")
    for turn in range(turns):

        def list_prefixes(batches: Iterator[pa.RecordBatch], turn: int = turn) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at, place, shingles, _ = prefixes(batch)
                near = np.flatnonzero(shingles % np.uint32(turns) == turn)
                near = near[may_repeat(repeated, shingles[near])]
                columns = [pa.array(shingles[near].view(np.int32)), pa.array(place[near].astype(np.int32)), *batch.take(pa.array(at[near])).columns]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

        compared = (
            some.mapInArrow(list_prefixes, schema)
            .repartition("shingle")
            .sortWithinPartitions("shingle", "doc_id", "row", "line")
            .select("shingle", "place", "same", "shingles")
        )
        repeats = repeats.unionAll(stored(compared.mapInArrow(_find_repeats, "same long").distinct(), "repeats"))
    return distinct.join(repeats, "same", "left_anti").groupBy("row").agg(F.collect_list("line").alias("kept"))


def dedup_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with every repeated line taken out of ``text``; a text can end up empty."""
    rows = numbered(docs)
    lines = kept_lines(rows.select(F.col(ROW).alias("row"), "doc_id", "text"))
    kept = F.array_sort(F.coalesce("kept", F.array().cast("array<int>")))
    # Through an array of one element, the text is split once for all its lines.
    text = F.transform(F.array(F.split("text", "\n")), lambda parts: F.array_join(F.transform(kept, lambda place: parts[place]), "\n"))[0]
    text = F.when(F.col("text").isNotNull(), text)
    joined = rows.join(lines.withColumnRenamed("row", "of"), F.col(ROW) == F.col("of"), "left")
    return joined.select(*[text.alias(c) if c == "text" else rows[c] for c in docs.columns])
