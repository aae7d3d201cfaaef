"""Finding licence texts and notices in documents.

A document is cut into sentences and lines, which are normalised to lower-case words. A passage is one
of them, or a run of neighbouring ones that a licence template could hold, so a licence is found over
several lines or paragraphs and inside longer texts. Passages are compared to templates by the Dice
coefficient of their distinct word pairs. Two sets can only reach the threshold if their sizes are
close, so a passage is compared only to templates of fitting size.

Null and empty texts match nothing. Of overlapping passages the closest licence counts, and of equally
close ones the first by name. A document that holds a licence several times gets one row with its
closest and then first passage. Every row of the input is a document of its own, also where rows share
a ``doc_id`` or are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.llm.license_texts import TEMPLATES, Template

LEAST_DICE = 0.8
# So many pieces without the template's words may stand inside a run, such as a list number or a name.
GAP = 1


def once(value: Column, use) -> Column:
    """``use(value)``, where ``value`` is computed once for all its uses."""
    return F.element_at(F.transform(F.array(value), use), 1)


def pieces(text: Column) -> Column:
    """The normalised sentences and lines of a text, without empty ones."""
    cut = F.split(F.lower(text), r"\n|(?<=[.!?])\s+")
    return F.filter(F.transform(cut, lambda p: F.trim(F.array_join(F.split(p, r"[^\p{L}\p{N}]+"), " "))), lambda p: p != "")


def bigrams(passage: Column) -> Column:
    """The distinct pairs of neighbouring words of a normalised passage."""

    def pairs(words: Column) -> Column:
        first = F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0)))
        return F.array_distinct(F.zip_with(first, F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b)))

    return once(F.split(passage, " "), pairs)


def _matches(template: Column, texts: Column, likely: Column, least: float) -> Column:
    """The passages of a document that are similar to ``template``: ``dice, license, start, stop, passage``.

    Dropping a piece from the end of the most similar run would not raise its coefficient, so at least
    ``least / 2`` of that piece's word pairs are the template's. Runs start and end with such pieces.
    """
    wanted = template["wanted"]
    own = F.filter(likely, lambda p: F.size(F.array_intersect(p["pairs"], wanted)) >= least / 2 * F.size(p["pairs"]))

    def runs(at: Column) -> Column:
        starts = F.filter(at, lambda p, i: (i == 0) | (p - F.get(at, i - 1) > GAP + 1))
        stops = F.filter(at, lambda p, i: (i == F.size(at) - 1) | (F.get(at, i + 1) - p > GAP + 1))
        whole = F.zip_with(starts, stops, lambda a, b: F.struct(a.alias("start"), b.alias("stop")))
        return F.array_union(whole, F.transform(at, lambda p: F.struct(p.alias("start"), p.alias("stop"))))

    def compared(run: Column) -> Column:
        passage = F.array_join(F.slice(texts, run["start"] + 1, run["stop"] - run["start"] + 1), " ")

        def scored(found: Column) -> Column:
            small, large = F.least(F.size(found), F.size(wanted)), F.greatest(F.size(found), F.size(wanted))
            fits = 2 * small >= least * (small + large)
            return F.when(fits, 2 * F.size(F.array_intersect(found, wanted)) / (small + large)).otherwise(0.0)

        return F.struct(
            once(bigrams(passage), scored).alias("dice"), template["license"].alias("license"),
            run["start"].alias("start"), run["stop"].alias("stop"), passage.alias("passage"),
        )

    found = F.transform(once(F.transform(own, lambda p: p["at"]), runs), compared)
    return F.filter(found, lambda m: m["dice"] >= least)


def _closest(found: Column) -> Column:
    """Of overlapping passages the closest licence's, and of each licence the closest passage."""

    def better(a: Column, b: Column) -> Column:
        same = a["license"] == b["license"]
        overlap = (a["start"] <= b["stop"]) & (b["start"] <= a["stop"])
        first = F.when(same, F.struct(a["start"], a["stop"]) < F.struct(b["start"], b["stop"])).otherwise(a["license"] < b["license"])
        return (same | overlap) & ((a["dice"] > b["dice"]) | ((a["dice"] == b["dice"]) & first))

    apart = F.filter(found, lambda m: ~F.exists(found, lambda o: (o["license"] != m["license"]) & better(o, m)))
    return once(apart, lambda kept: F.filter(kept, lambda m: ~F.exists(kept, lambda o: (o["license"] == m["license"]) & better(o, m))))


def find_licenses(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES, least: float = LEAST_DICE) -> DataFrame:
    """``doc_id, license, dice, passage``: the licences that each document of ``docs`` holds.

    All work stays inside a document's row. Only documents with a piece that could begin a licence are
    compared to the templates, which are a short list of constants.
    """
    rows = docs.sparkSession.createDataFrame([(t.license, t.text) for t in templates], "license string, text string")
    known = [(r.license, r.wanted) for r in rows.select("license", bigrams(F.array_join(pieces(F.col("text")), " ")).alias("wanted")).collect()]
    vocabulary = sorted({pair for _, wanted in known for pair in wanted})
    listed = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(wanted).alias("wanted")) for name, wanted in known])

    def likely(piece: Column) -> Column:
        return F.size(F.filter(piece["pairs"], lambda b: b.isin(vocabulary))) >= F.greatest(least / 2 * F.size(piece["pairs"]), F.lit(1))

    # Each explode of one element keeps the next step from computing the last one again.
    cut = docs.select("doc_id", F.explode(F.array(pieces(F.col("text")))).alias("texts"))
    numbered = F.transform("texts", lambda text, at: F.struct(at.alias("at"), bigrams(text).alias("pairs")))
    candidates = cut.select("doc_id", "texts", F.explode(F.array(F.filter(numbered, likely))).alias("likely")).where(F.size("likely") > 0)
    found = F.flatten(F.transform(listed, lambda t: _matches(t, F.col("texts"), F.col("likely"), least)))
    matched = candidates.select("doc_id", F.explode(F.array(found)).alias("found")).where(F.size("found") > 0)
    return matched.select("doc_id", F.explode(_closest(F.col("found"))).alias("m")).select("doc_id", "m.license", "m.dice", "m.passage")
