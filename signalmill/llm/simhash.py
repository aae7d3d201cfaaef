"""SimHash near-duplicates with deletion-variant signatures.

A document's fingerprint has 64 bits, each the majority of that bit over the hashes of its word
shingles. Fingerprints that differ in at most ``MOST_BITS`` bits are linked. To find them all,
the 64 bits are cut into so few segments that in one of them linked fingerprints differ by one
bit at most: each segment is indexed once for every bit left out, equal variants are joined, and
the join verifies the whole distance.

A text without words, or null, has fingerprint zero and is linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from signalmill.llm.batches import ROW, numbered, prepare_workers, slices, stored
from signalmill.llm.components import components

SHINGLE_WORDS = 4
MOST_BITS = 4
HASH_SEED = 42


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's lower-cased (A-Z) word shingles, repeats included."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(words, len(tokens)) - 1 :].tolist()
    hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts.tolist(), last)], "<u8")
    ones = sum(
        np.unpackbits(hashes[k : k + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        for k in range(0, len(hashes), 4096)
    )
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``fingerprint`` (a signed long) of every row of ``docs``, after its columns besides ``text``."""
    prepare_workers(docs.sparkSession)
    others = [c for c in docs.columns if c != "text"]
    schema = T.StructType([docs.schema[c] for c in others]).add("fingerprint", "long")

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("text")):
                found = np.array([fingerprint(t.as_py(), words) for t in batch.column("text")[a:b]], np.uint64)
                yield pa.RecordBatch.from_arrays([*(batch.column(c)[a:b] for c in others), pa.array(found.view(np.int64))], schema.names)

    return docs.mapInArrow(mark, schema)


def segments(most_bits: int = MOST_BITS) -> list[tuple[int, int]]:
    """First bit and width of each segment: the fewest of which one has at most one differing bit."""
    count = most_bits // 2 + 1
    cuts = [64 * k // count for k in range(count + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _mask(first: int, width: int) -> int:
    mask = ((1 << width) - 1) << first
    return mask - (1 << 64) if mask >> 63 else mask


def close_pairs(marks: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Every pair ``a < b`` of the distinct longs in ``fingerprint`` with at most ``most_bits`` differing bits.

    A pair shares several variants; the join's condition lets only the first of them through. Both sides
    are sorted, since Spark takes the variants for as few as the fingerprints and would broadcast them.
    """
    parts = segments(most_bits)
    variants = F.array(*[
        F.struct(F.lit(k).alias("segment"), F.lit(bit).alias("bit"), F.col("fingerprint").bitwiseAND(F.lit(_mask(first, width) & ~_mask(bit, 1))).alias("rest"))
        for k, (first, width) in enumerate(parts)
        for bit in range(first, first + width)
    ])
    # A few megabytes of fingerprints, which Spark would leave to a few tasks, become many times more rows.
    spread = marks.select("fingerprint").repartition(marks.sparkSession.sparkContext.defaultParallelism, "fingerprint")
    index = spread.select("fingerprint", F.explode(variants).alias("v")).select("fingerprint", "v.*")
    differ = F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))

    def first_shared(k: int) -> Column:
        first, width = parts[k]
        here = differ.bitwiseAND(F.lit(_mask(first, width)))
        alone = F.lit(True)
        for earlier in parts[:k]:
            alone = alone & (F.bit_count(differ.bitwiseAND(F.lit(_mask(*earlier)))) > 1)
        return (F.col("x.segment") == k) & alone & ((here != 0) | (F.col("x.bit") == first))

    chosen = first_shared(0)
    for k in range(1, len(parts)):
        chosen = chosen | first_shared(k)
    same = (F.col("x.segment") == F.col("y.segment")) & (F.col("x.bit") == F.col("y.bit")) & (F.col("x.rest") == F.col("y.rest"))
    near = (F.col("x.fingerprint") < F.col("y.fingerprint")) & (F.bit_count(differ) <= most_bits)
    return index.alias("x").join(index.alias("y").hint("merge"), same & near & chosen).select(F.col("x.fingerprint").alias("a"), F.col("y.fingerprint").alias("b"))


def _rooted(nodes: DataFrame, most_bits: int) -> DataFrame:
    """``nodes``, one row for each ``fingerprint``, with the ``component`` of linked fingerprints."""
    linked = components(stored(close_pairs(nodes.select("fingerprint"), most_bits), "pairs")).withColumnRenamed("node", "fingerprint")
    return nodes.join(linked.hint("merge"), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` per row; a component is named by its smallest ``doc_id``.

    Documents with one fingerprint are one node of the link graph, however many copies there are.
    """
    marked = stored(fingerprints(docs.select("doc_id", "text"), words), "fingerprints")
    rooted = _rooted(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), most_bits)
    named = rooted.groupBy("component").agg(F.min("first").alias("component_id"))
    of = rooted.join(named.hint("merge"), "component").select("fingerprint", "component_id")
    return marked.join(of.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first_of_each(docs: DataFrame, words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """One row of ``docs`` from each component: the one with the smallest ``doc_id``, null last."""
    rows = numbered(docs)
    marked = stored(fingerprints(rows.select(ROW, "doc_id", "text"), words), "fingerprints")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    rooted = _rooted(marked.groupBy("fingerprint").agg(F.min(place).alias("first")), most_bits)
    first = rooted.groupBy("component").agg(F.min("first").getField(ROW).alias("kept"))
    kept = rooted.join(first.hint("merge"), "component").select("fingerprint", "kept")
    # Fewer rows go than stay, so those that go are the cheaper side of the join with the texts.
    gone = marked.join(kept.hint("merge"), "fingerprint").where(F.col(ROW) != F.col("kept")).select(ROW)
    return rows.join(gone, ROW, "left_anti").select(*docs.columns)
