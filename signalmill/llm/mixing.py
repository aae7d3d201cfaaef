"""Mixing sources to target weights.

Every source gets a share of the mix by its weight, but never more than ``most_epochs`` times
what it has; what a small source cannot take goes to the others by weight. Within a source the
documents are in a random but repeatable order, by a hash. The mix takes whole epochs first and
then documents in that order until the source's budget is used up; the last one is cut.

Null texts have size 0 and are taken 0 times; null is a source like any other and comes last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from signalmill.llm.batches import stored

WEIGHTS = (1, 2, 3)
MOST_EPOCHS = 3
#: Ranges of hash keys that a source is sorted in; a source of any size spreads over them.
KEY_RANGES = 1 << 12


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Targets that share out the total of ``sizes`` (``source, source_size``; one row each).

    Sources by code point, null last, take the weights in turn. With the sources in order of the
    level at which each is full, prefix sums give the one level that uses up the whole total.
    """
    named = W.orderBy(F.col("source").asc_nulls_last())
    filling = W.orderBy("full_at", F.col("source").asc_nulls_last())
    before, after = filling.rowsBetween(W.unboundedPreceding, -1), filling.rowsBetween(0, W.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(named) - 1) % len(weights) + 1).cast("int"))
    level = (F.sum("source_size").over(W.partitionBy()) - F.coalesce(F.sum("room").over(before), F.lit(0))) / F.sum("weight").over(after)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("room", F.col("source_size") * most_epochs)
        .withColumn("full_at", F.col("room") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(W.partitionBy()))
        .select("source", "source_size", F.least(F.col("room").cast("double"), F.col("level") * F.col("weight")).alias("target"))
    )


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """``doc_id, source, size, source_size, target, taken`` for every row of ``docs``.

    ``taken`` is the number of words that the mix takes from the document, repeats counted.
    """
    key = F.xxhash64("doc_id", "source", F.lit(2))
    sized = stored(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), key.alias("key")).withColumn(
            "range", F.pmod(F.shiftright("key", 52), F.lit(KEY_RANGES)).cast("int")
        ),
        "sizes",
    )
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("held"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("held").alias("source_size")), weights, most_epochs)
    earlier = W.partitionBy("source").orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    offsets = ranges.select("source", "range", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("offset"))
    offsets = offsets.alias("o").join(targets.alias("t"), F.expr("o.source <=> t.source")).select("o.*", "source_size", "target")
    inside = W.partitionBy("source", "range").orderBy("key", "doc_id").rowsBetween(W.unboundedPreceding, -1)
    placed = sized.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.floor(F.col("target") - epochs * F.col("source_size"))
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before") - F.col("offset")))
    return (
        placed.alias("p")
        .join(offsets.alias("o"), F.expr("p.source <=> o.source and p.range = o.range"))
        .select("doc_id", "p.source", "size", "source_size", "target", (epochs * F.col("size") + part).cast("long").alias("taken"))
    )


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """The rows of ``docs`` that the mix uses, with ``taken``, the words to read from each.

    ``taken`` beyond a text's size means that it is read again from its start. Rows with one
    ``doc_id`` share the words taken from them evenly. A column named ``taken`` is replaced.
    """
    taken = mix_sources(docs, weights, most_epochs).groupBy(F.col("doc_id").alias("of"))
    taken = taken.agg((F.sum("taken") / F.count(F.lit(1))).cast("long").alias("taken")).where("taken > 0")
    docs = docs.drop("taken")
    return docs.join(taken, docs["doc_id"].eqNullSafe(taken["of"])).drop("of")
