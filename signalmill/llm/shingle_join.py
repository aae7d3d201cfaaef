"""Joining documents whose sets of word shingles are similar.

A document is the set of its shingles of ``SHINGLE_WORDS`` words; a shorter text is one shingle. Two
documents link when their Jaccard similarity is at least ``PERCENT`` percent, and the result names
the class of linked documents that each one belongs to. Equal sets are one set from the start.

Every set lists its rarest shingles, so many that similar sets share one of them. Those who share one
are first compared with just one of them: this joins nearly all copies of one text, however many there
are. What is left are sets that share a shingle but no class yet. They meet in tiles: a tile holds one
shingle's sets of about one size, since sets of other sizes cannot be similar, and large tiles are cut
into pairs of smaller ones. Of shingles that the same sets share only one has tiles. In a tile, hashed bitmaps are compared: every differing bit stands for a
shingle that only one set has, which bounds the overlap from above. Pairs that may still
be similar are decided by their sorted shingles.

Of many such pairs the most alike are tried first, since they may join their classes and save the
others; rounds go on until no pair of different classes is left untried. So not every link inside a
class is computed, but none that would join two classes is missed.

A null or blank text is the empty set and links with nothing. Rows that share a ``doc_id`` are
documents of their own. Shingles are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalmill.llm.batches import drop_tables, mix, noted_tables, prepare_workers, range_hashes, runs_of, slices, stored, text_bytes
from signalmill.llm.components import components
from signalmill.llm.line_dedup import may_repeat, value_filter

SHINGLE_WORDS = 5
PERCENT = 80
COUNTERS = 1 << 16
_SHIFT = np.uint64(65 - COUNTERS.bit_length())
_BELOW = (np.uint64(1) << _SHIFT) - np.uint64(1)
#: Sets of one shingle that are compared in one tile, pairs tried first for each two classes, and how many times more in each later round.
TILE_SETS = 2048
FIRST_PAIRS = 1
MORE_PAIRS = 4096
#: The largest size of a band by its smallest.
BAND = 2.5
_WORD_BYTES = np.array([b not in b" \t\n\v\f\r" for b in range(256)])


def shingles(column: pa.Array, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Row and 64-bit hash of every shingle; a row with fewer words is one shingle."""
    row, hashes = runs_of(column, _WORD_BYTES)
    size = np.bincount(row, minlength=len(column))
    start = np.cumsum(size) - size
    full = np.flatnonzero(row[words - 1 :] == row[: 1 - words]) if len(row) >= words else np.zeros(0, np.int64)
    short = np.flatnonzero((size > 0) & (size < words))
    first = np.concatenate([full, start[short]])
    last = np.concatenate([full + words, (start + size)[short]])
    return row[first], range_hashes(hashes, first, last)


def _ranks(docs: DataFrame) -> np.ndarray:
    """For every counter its place from rare to frequent; shingles share counters by hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for a, b in slices(batch.column(0)):
                total += np.bincount((shingles(batch.column(0)[a:b])[1] >> _SHIFT).astype(np.int64), minlength=COUNTERS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(COUNTERS)), pa.array(total)], ["counter", "n"])

    counts = docs.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(COUNTERS, np.int64)
    total[counts.column("counter").to_numpy()] = counts.column("n").to_numpy()
    ranks = np.empty(COUNTERS, np.uint64)
    ranks[np.argsort(total, kind="stable")] = np.arange(COUNTERS, dtype=np.uint64)
    return ranks


def _ordered(column: pa.Array, ranks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The distinct shingles of every row in order, the bounds of the rows, and a hash of each set; null for the empty one.

    With ``ranks`` rare shingles come first. A shingle keeps all its bits, since a counter's rank takes
    the place of the bits that choose the counter.
    """
    row, hashes = shingles(column)
    names = hashes if ranks is None else (ranks[hashes >> _SHIFT] << _SHIFT) | (hashes & _BELOW)
    order = np.argsort(names)
    order = order[np.argsort(row[order].astype(np.uint32), kind="stable")]
    row, names = row[order], names[order]
    new = (np.diff(row, prepend=-1) != 0) | (np.diff(names, prepend=~names[:1]) != 0)
    bounds = np.append(0, np.cumsum(np.bincount(row[new], minlength=len(column))))
    # The sum does not depend on the order.
    sums = np.append(np.uint64(0), np.cumsum(mix(hashes[order[new]]), dtype=np.uint64))
    same = pa.array(mix(np.diff(sums[bounds])).view(np.int64), mask=np.diff(bounds) == 0)
    return names[new], bounds, same


def _sets(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, size, same, bits, rarest``: each set's size, identity, signature, and the shingles it can be found by."""
    ranks = _ranks(docs)
    schema = T.StructType([docs.schema["doc_id"]]).add("text_hash", "long").add("size", "long").add("same", "long").add("bits", "binary").add("rarest", "binary")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("text")):
                names, bounds, same = _ordered(batch.column("text")[a:b], ranks)
                size = np.diff(bounds)
                row = np.repeat(np.arange(b - a), size)
                width = 1 << np.maximum(8, np.ceil(np.log2(np.maximum(1, size))).astype(np.int64) + 2)
                ends = np.cumsum(width)
                bits = np.zeros(ends[-1], bool)
                bits[(ends - width)[row] + (names & (width - 1).astype(np.uint64)[row]).astype(np.int64)] = True
                # Similar sets share one of so many of their rarest shingles.
                listed = size - -(-PERCENT * size // 100) + 1
                rarest = names[np.arange(len(names)) - bounds[row] < listed[row]]
                offsets = np.append(0, np.cumsum(np.where(size > 0, listed, 0))) * 8
                columns = [
                    batch.column("doc_id")[a:b],
                    batch.column("text_hash")[a:b],
                    pa.array(size),
                    same,
                    pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer(np.append(0, ends // 8).astype(np.int32)), pa.py_buffer(np.packbits(bits))]),
                    pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(rarest)]),
                ]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(split, schema), "sets")


def _least_overlap(total: np.ndarray) -> np.ndarray:
    """How many shingles two sets with ``total`` shingles together must share to be similar."""
    return -(-PERCENT * total // (100 + PERCENT))


def _shared(sets: DataFrame) -> DataFrame:
    """``key, same, hub``: shingles by which several sets can be found, with these sets and the first of them."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("rarest"))
            same = batch.column("same").take(pa.array(np.repeat(np.arange(len(batch)), np.diff(offsets) // 8)))
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(data.tobytes(), "<i8")), same], ["key", "same"])

    keys = sets.where("same is not null").select("same", "rarest").mapInArrow(listed, "key long, same long")
    group = W.partitionBy("key")
    found = keys.withColumn("hub", F.min("same").over(group)).withColumn("last", F.max("same").over(group))
    return found.where("hub <> last").drop("last").distinct()


def _one_of_each(shared: DataFrame) -> DataFrame:
    """``shared`` with one shingle for each group of sets: a passage's shingles are mostly shared by the same sets."""
    groups = shared.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.bit_xor("same").alias("one"), F.bit_xor(F.xxhash64("same")).alias("other"))
    return shared.join(groups.groupBy("n", "one", "other").agg(F.min("key").alias("key")).select("key"), "key", "left_semi")


def _joined(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """``pairs`` (``a``, ``b``) with these columns of both sets."""
    for side in ("b", "a"):
        pairs = pairs.join(sets.select(F.col("same").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in columns)), side)
    return pairs


def _bitmaps(found: list[np.ndarray]) -> np.ndarray:
    """Bitmaps in one width: halves of wider ones are laid over each other."""
    width = min(map(len, found))
    return np.stack([bits if len(bits) == width else np.bitwise_or.reduce(bits.reshape(-1, width)) for bits in found])


def _words(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(bits.as_buffer(), np.uint64) for bits in column]


_PAIR = ["a", "b", "text_a", "text_b"]


def _may_be_similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs that their bitmaps do not rule out, each set with the hash of one of its texts."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()
            both = zip(_words(batch.column("bits_a")), _words(batch.column("bits_b")))
            differ = np.array([np.bitwise_count(np.bitwise_xor(*_bitmaps(pair))).sum(dtype=np.int64) for pair in both], np.int64)
            found = batch.select(["a", "b", "text_hash_a", "text_hash_b"]).filter(pa.array((total - differ) // 2 >= _least_overlap(total)))
            yield found.rename_columns(_PAIR)

    return _joined(pairs, sets, "text_hash", "size", "bits").mapInArrow(compare, "a long, b long, text_a long, text_b long")


def _similar(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs that are similar by their shingles, read again from one text of each set."""
    asked = pairs.select("a", "b", F.explode(F.array("text_a", "text_b")).alias("text_hash"))
    # Only texts that may be asked for are moved.
    wanted = value_filter(asked.select(F.shiftright("text_hash", 32).cast("int").alias("value")))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            high = batch.column("text_hash").to_numpy() >> 32
            yield batch.filter(pa.array(may_repeat(wanted, high.astype(np.int32).view(np.uint32))))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("one")):
                (one, ones, _), (two, twos, _) = (_ordered(batch.column(c)[a:b]) for c in ("one", "other"))
                similar = np.zeros(b - a, bool)
                for k in range(b - a):
                    left, right = one[ones[k] : ones[k + 1]], two[twos[k] : twos[k + 1]]
                    shared = np.count_nonzero(right[np.minimum(np.searchsorted(right, left), len(right) - 1)] == left)
                    similar[k] = shared >= _least_overlap(len(left) + len(right))
                yield batch.select(["a", "b"])[a:b].filter(pa.array(similar))

    texts = docs.where("text is not null").select(F.xxhash64("text").alias("text_hash"), "text").mapInArrow(kept, "text_hash long, text string")
    both = asked.join(texts.dropDuplicates(["text_hash"]).hint("merge"), "text_hash").groupBy("a", "b").agg(F.min("text").alias("one"), F.max("text").alias("other"))
    return stored(both.mapInArrow(compare, "a long, b long"), "similar")


def _tiles(shared: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """Sets that share a shingle with a set of another class, dealt into tiles.

    A tile has the sets of one size band, and as guests the largest ones of the band below. A shingle
    with many sets has a tile for each pair of parts.
    """
    placed = shared.join(classes.withColumnRenamed("node", "same"), "same", "left").withColumn("component", F.coalesce("component", "same"))
    group = W.partitionBy("key")
    placed = placed.select("*", F.count(F.lit(1)).over(group).alias("n"), F.min("component").over(group).alias("one"), F.max("component").over(group).alias("other"))
    mixed = placed.where("one <> other and n > 2").select("key", "same", "component", F.ceil(F.col("n") / TILE_SETS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("same"), F.col("parts")).cast("int")

    def band(size: Column) -> Column:
        return F.floor(F.log(size) / math.log(BAND)).cast("int")

    return (
        mixed.join(sets, "same")
        .select("*", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("facing"))
        .withColumn("low", F.least("part", "facing"))
        .withColumn("high", F.greatest("part", "facing"))
        .withColumn("band", F.explode(F.array_distinct(F.array(band(F.col("size")), band(F.col("size") * 101 / PERCENT)))))
        .withColumn("guest", F.col("band") > band(F.col("size")))
        .select(*_TILE, "same", "text_hash", "component", "size", "bits", "part", "guest")
    )


_TILE = ["key", "band", "low", "high"]


def _untried_pairs(same, text_hash, component, size, guest, part, bits: list[np.ndarray], apart: bool, most: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of one tile that may be similar, up to ``most`` for each two classes, and whether these have more."""
    if (component == component[0]).all() or guest.all():
        return
    bitmaps = _bitmaps(bits)
    # Most pairs are ruled out by a quarter of the width, with its parts laid over each other.
    folded = np.bitwise_or.reduce(bitmaps.reshape(len(same), 4, -1), axis=1)
    step = 1 + (1 << 20) // folded.size
    for start in range(0, len(same), step):
        x = np.arange(start, min(start + step, len(same)))[:, None]
        total = size[x] + size
        differ = np.bitwise_count(folded[x] ^ folded).sum(2, dtype=np.int64)
        near = (np.minimum((total - differ) // 2, np.minimum(size[x], size)) >= _least_overlap(total)) & (component[x] != component)
        near &= (same[x] < same) & ~(guest[x] & guest)
        if apart:
            near &= part[x] != part
        one, two = np.nonzero(near)
        total, differ = total[one, two], np.bitwise_count(bitmaps[start + one] ^ bitmaps[two]).sum(1, dtype=np.int64)
        near = (total - differ) // 2 >= _least_overlap(total)
        one, two, apart_by = one[near], two[near], differ[near] / total[near]
        if len(one):
            first, second = component[start + one], component[two]
            low, high = np.minimum(first, second), np.maximum(first, second)
            order = np.lexsort((apart_by, high, low))
            one, two = one[order], two[order]
            edges = np.flatnonzero((np.diff(low[order], prepend=~low[order[0]]) != 0) | (np.diff(high[order], prepend=0) != 0))
            count = np.diff(np.append(edges, len(one)))
            best = np.arange(len(one)) - np.repeat(edges, count) < most
            one, two = start + one[best], two[best]
            yield same[one], same[two], text_hash[one], text_hash[two], np.repeat(count > most, count)[best]


def _candidates(tiles: DataFrame, most: int) -> DataFrame:
    """Pairs of different classes to try next, and whether their classes have ``more``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):
            held += [] if batch is None else [batch]
            if not sum(map(len, held)):
                continue
            rows = pa.Table.from_batches(held)
            names = np.column_stack([rows.column(c).to_numpy() for c in _TILE])
            edges = np.flatnonzero((np.diff(names, axis=0) != 0).any(1)) + 1
            # The last tile can go on in the next batch.
            edges = np.concatenate([[0], edges, [len(rows)] if batch is None else []]).astype(int).tolist()
            columns = [rows.column(c).to_numpy() for c in ("same", "text_hash", "component", "size", "guest", "part")]
            bits, found = _words(rows.column("bits")), [(*[np.zeros(0, np.int64)] * 4, np.zeros(0, bool))]
            for a, b in pairwise(edges):
                found += _untried_pairs(*(c[a:b] for c in columns), bits[a:b], names[a, 2] != names[a, 3], most)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], [*_PAIR, "more"])
            held = rows.slice(edges[-1]).to_batches()

    sorted_tiles = tiles.repartition(*_TILE).sortWithinPartitions(*_TILE)
    return sorted_tiles.mapInArrow(compare, "a long, b long, text_a long, text_b long, more boolean").groupBy(*_PAIR).agg(F.bool_or("more").alias("more"))


def _classes(docs: DataFrame, shared: DataFrame, sets: DataFrame) -> DataFrame:
    """``node, component`` for every set that is linked with another."""
    pairs = shared.where("hub <> same").select(F.col("hub").alias("a"), F.col("same").alias("b")).distinct()
    classes, most, more = components(_similar(stored(_may_be_similar(pairs, sets), "pairs"), docs)), FIRST_PAIRS, True
    while more:
        tried = stored(_candidates(_tiles(shared.select("key", "same"), classes, sets), most), "pairs")
        if tried.isEmpty():
            break
        new = _similar(tried, docs)
        # Only shingles of classes with pairs left over take part in the next round.
        left = tried.where("more").select(F.col("a").alias("same")).distinct()
        more, most = not left.isEmpty(), most * MORE_PAIRS
        if more:
            shared = stored(shared.join(shared.join(left, "same", "left_semi").select("key").distinct(), "key", "left_semi"), "shared")
        if not new.isEmpty():
            classes = components(classes.toDF("a", "b").unionAll(new))
    return classes


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, size, component_id`` per row of ``docs``: its number of shingles, and the smallest ``doc_id`` of its class."""
    prepare_workers(docs.sparkSession)
    with noted_tables() as made:
        sets = _sets(docs)
        found = stored(_shared(sets), "shared")
    shared = stored(_one_of_each(found), "shared")
    one_set = stored(sets.where("same is not null").select("same", "text_hash", "size", "bits").dropDuplicates(["same"]), "signatures")
    rows = stored(sets.select("doc_id", "size", "same"), "rows")
    drop_tables(docs.sparkSession, made)
    first = rows.where("same is not null").groupBy("same").agg(F.min("doc_id").alias("first"))
    first = first.join(_classes(docs, shared, one_set).withColumnRenamed("node", "same"), "same", "left").withColumn("component", F.coalesce("component", "same"))
    named = first.groupBy("component").agg(F.min("first").alias("component_id"))
    of = first.join(named, "component").select("same", "component_id")
    return rows.join(of, "same", "left").select("doc_id", "size", F.when(F.col("same").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
