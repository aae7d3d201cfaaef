"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from signalmill.llm.batches import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a`` and ``b``) that is linked with another.

    A component is named by its smallest node. In every round each node hangs its neighbours and
    itself on the smallest of them, first those that are larger, then those that are smaller, so that
    chains shorten and stars form. The rounds end once every node is the middle of a star or has no link
    but the one to it; only the number of other nodes reaches the driver. ``links`` is read twice, and each
    later round starts from a written table. No node's neighbours are gathered: minima are aggregated and
    joined back. The join sorts both sides: links to a few roots take little room in files, but far more
    in a broadcast table.
    """
    links = links.select(F.col("a").alias("node"), F.col("b").alias("root")).where("node <> root")
    while True:
        seen = Observation()
        both = links.select(F.inline(F.array(F.struct("node", F.col("root").alias("far")), F.struct(F.col("root").alias("node"), F.col("node").alias("far"))))).repartition("node")
        ends = both.groupBy("node").agg(F.min("far").alias("least"), F.max("far").alias("most"))
        moved = both.join(ends.hint("merge"), "node").where("far > node or far = least")
        moved = moved.select(F.greatest("node", "far").alias("node"), F.least("node", "least").alias("root"), F.expr("least < node and least <> most").alias("open"))
        # After the first step a node has few smaller neighbours.
        hung = moved.repartition("node").groupBy("node", "root").agg(F.bool_or("open").alias("open")).withColumn("first", F.min("root").over(W.partitionBy("node")))
        turned = F.when(F.col("root") == F.col("first"), F.col("node")).otherwise(F.col("root"))
        links = stored(hung.observe(seen, F.count_if("open").alias("open")).select(turned.alias("node"), F.col("first").alias("root")), "links")
        if not seen.get["open"]:
            roots = links.select(F.col("root").alias("node")).distinct()
            return links.select("node", F.col("root").alias("component")).unionAll(roots.select("node", F.col("node").alias("component")))
