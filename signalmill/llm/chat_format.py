"""Formatting conversations as budgeted training windows with a loss mask.

Turns are marked by a chat template; control strings inside a text are escaped, so that the turns
can be read back exactly. Prefix sums of turn tokens cut a long conversation into spans of whole
turns. Every window after the first repeats the system turn and the last turns of the span before
it, up to ``history`` tokens; only the assistant turns that are new in a window count for the loss.

A turn is never cut: one that is longer than half of a window's room gets a window of its own,
which can exceed the budget. Null roles and texts are empty; turns without a number come last, and
rows with one number are ordered by role and text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

BUDGET = 1024
HISTORY = 256
#: Tokens that the template adds to a turn.
TURN_TOKENS = 5
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
#: First characters of control strings of common chat templates, wherever one begins.
CONTROL_START = r"(<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\]))"


def count_tokens(text: Column) -> Column:
    """An estimate of a text's tokens: words, digits and signs."""
    return F.regexp_count(text, F.lit(r"\p{L}+|\p{N}|[^\s\p{L}\p{N}]"))


def escape(text: Column) -> Column:
    """``text`` with every control string broken up after its first character."""
    return F.regexp_replace(F.replace(text, F.lit("~"), F.lit("~0")), CONTROL_START, "$1~1")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.replace(F.replace(text, F.lit("~1"), F.lit("")), F.lit("~0"), F.lit("~"))


def format_chats(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """``conv_id, window, formatted, repeated, loss`` from rows of ``conv_id, turn, role, text``.

    ``repeated`` is the number of turns at the window's start that earlier windows hold too;
    ``loss`` lists the ``start`` and ``end`` of each text to learn, in characters.
    """
    order = [F.col("turn").asc_nulls_last(), "role", "text"]
    chat = W.partitionBy("conv_id")
    running = chat.orderBy(*order)
    before = running.rowsBetween(W.unboundedPreceding, -1)
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = (
        rows.withColumn("tokens", count_tokens(F.col("text")) + TURN_TOKENS)
        .withColumn("place", F.row_number().over(running))
        .withColumn("begins", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
        .withColumn("system", F.first(F.when(F.col("role") == "system", F.col("tokens")).otherwise(0)).over(running))
    )
    # Turns that begin in one cell fill at most two cells, unless the last is longer than a cell.
    cell = F.greatest(F.lit(1), F.floor((F.lit(budget - history) - F.col("system")) / 2))
    running = chat.orderBy("place")
    rows = (
        rows.withColumn("cell", F.floor(F.col("begins") / cell))
        .withColumn("long", F.col("tokens") > cell)
        .withColumn("cut", (F.col("cell") != F.lag("cell").over(running)) | F.col("long") | F.lag("long").over(running))
        .withColumn("span", F.sum(F.coalesce(F.col("cut"), F.lit(False)).cast("int")).over(running))
        .withColumn("last", F.max("span").over(chat))
        .withColumn("span_end", F.max(F.col("begins") + F.col("tokens")).over(W.partitionBy("conv_id", "span")))
    )
    is_system = (F.col("place") == 1) & (F.col("role") == "system")
    none = F.array().cast("array<bigint>")
    again = (
        F.when(is_system & (F.col("last") > F.col("span")), F.sequence(F.col("span") + 1, F.col("last")))
        .when(~is_system & (F.col("last") > F.col("span")) & (F.col("span_end") - F.col("begins") <= history), F.array(F.col("span") + 1))
        .otherwise(none)
    )
    head = F.concat(F.lit(OPEN), F.replace(escape(F.col("role")), F.lit("\n"), F.lit("~2")), F.lit("\n"))
    placed = rows.select(
        "conv_id", "place", "span", (F.col("role") == "assistant").alias("target"), head.alias("head"), escape(F.col("text")).alias("body"),
        F.explode(F.concat(F.array("span"), again)).alias("window"),
    ).withColumn("new", F.col("window") == F.col("span"))
    inside = W.partitionBy("conv_id", "window").orderBy("place").rowsBetween(W.unboundedPreceding, -1)
    size = F.length("head") + F.length("body") + len(CLOSE)
    start = F.coalesce(F.sum(size).over(inside), F.lit(0)) + F.length("head")
    placed = placed.withColumn("start", start)
    loss = F.when(F.col("new") & F.col("target"), F.struct(F.col("start"), (F.col("start") + F.length("body")).alias("end")))
    text = F.transform(F.array_sort(F.collect_list(F.struct("place", F.concat("head", "body", F.lit(CLOSE)).alias("text")))), lambda t: t["text"])
    return placed.groupBy("conv_id", "window").agg(
        F.array_join(text, "").alias("formatted"),
        F.count_if(~F.col("new")).cast("int").alias("repeated"),
        F.array_sort(F.collect_list(loss)).alias("loss"),
    )


def read_back(windows: DataFrame) -> DataFrame:
    """Digests of each conversation, read from its formatted windows alone.

    ``turns_sha256`` covers role and text of every turn, each followed by a line break, and
    ``loss_sha256`` all text under the loss mask.
    """
    parts = F.split("formatted", r"<\|im_end\|>\n")
    turns = F.slice(parts, F.col("repeated") + 1, F.size(parts) - 1 - F.col("repeated"))

    def role(turn: Column) -> Column:
        return F.substring_index(F.substr(turn, F.lit(len(OPEN) + 1)), "\n", 1)

    plain = F.transform(
        turns,
        lambda t: F.concat(
            unescape(F.replace(role(t), F.lit("~2"), F.lit("\n"))), F.lit("\n"), unescape(F.substr(t, F.lit(len(OPEN) + 2) + F.length(role(t)))), F.lit("\n")
        ),
    )
    learnt = F.transform("loss", lambda s: unescape(F.substr("formatted", s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int"))))
    read = windows.select(
        "conv_id",
        F.struct("window", F.array_join(plain, "").alias("turns"), F.array_join(learnt, "").alias("loss")).alias("read"),
        F.size(turns).alias("n"),
        F.length("formatted").alias("chars"),
    )
    whole = read.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.array_sort(F.collect_list("read")).alias("read"), F.sum("chars").alias("formatted_chars"), F.count(F.lit(1)).alias("windows")
    )
    loss = F.array_join("read.loss", "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(F.array_join("read.turns", ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars", "windows",
    )
