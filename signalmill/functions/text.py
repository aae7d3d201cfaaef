"""Tokenising and keyword ranking as column expressions.

Everything runs inside a row, with no shuffle: the terms of a text are sorted, runs
of equal terms give the counts, and the counted terms are ranked by a second sort.
Each intermediate array gets its own projection so that no array is rebuilt once per
element inside a lambda.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.constants import MIN_TERM_BYTES, STOP_WORDS, TAGS_PER_POST

# Letters (category L) and decimal digits (Nd); everything else separates tokens.
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"


def simple_lower(col: Column) -> Column:
    """Lower-case character by character with the one-to-one Unicode mapping.

    Spark's ``lower`` expands capital dotted I into two code points and applies the
    final-sigma rule; mapping those two capitals first leaves only simple mappings.
    """
    return F.lower(F.replace(F.replace(col, F.lit("İ"), F.lit("i")), F.lit("Σ"), F.lit("σ")))


def post_text(title: Column, body: Column) -> Column:
    """The text a post is tagged from: title, a space, body; NULL parts read as ''."""
    return F.concat(F.coalesce(title, F.lit("")), F.lit(" "), F.coalesce(body, F.lit("")))


def tokens(text: Column) -> Column:
    """Lower-cased maximal runs of letters and digits, in text order."""
    return F.regexp_extract_all(simple_lower(text), F.lit(TOKEN_PATTERN), 0)


def is_kept_term(token: Column) -> Column:
    """A token is a term when it is longer than two UTF-8 bytes and no stop word."""
    return (F.octet_length(token) >= MIN_TERM_BYTES) & ~token.isin(*STOP_WORDS)


def keep_terms(tokens_col: Column) -> Column:
    """The terms among an array of tokens, in order."""
    return F.filter(tokens_col, is_kept_term)


def materialize(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pass ``cols`` through a generator over a one-element array.

    Filters that Spark later places on these columns (for example the non-empty check
    it adds before an explode) then stay above this point instead of being pushed
    down with the columns' defining expressions inlined into them.
    """
    keep = [c for c in df.columns if c not in cols]
    return df.select(*keep, F.inline(F.array(F.struct(*[F.col(c).alias(c) for c in cols]))))


def with_term_counts(df: DataFrame, terms_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: array<struct<term, occurrences>> of the distinct terms of the
    array column ``terms_col``, in ascending term order (UTF-8 bytes).

    The terms are sorted once; a run of equal terms starts where a term differs from
    its predecessor, and a run's length is the distance to the next start. The sorted
    terms are materialised first, since the lambdas look terms up in them.
    """
    s, at = f"__{out_col}_sorted", f"__{out_col}_starts"
    df = materialize(df.withColumn(s, F.sort_array(F.col(terms_col))), [s])
    size = F.size(s)
    starts = F.filter(
        F.sequence(F.lit(0), size - 1), lambda i: ~F.get(F.col(s), i).eqNullSafe(F.get(F.col(s), i - 1))
    )
    df = df.withColumn(at, F.when(size > 0, starts).otherwise(F.array().cast("array<int>")))
    ends = F.when(size > 0, F.concat(F.slice(at, 2, F.size(at)), F.array(size))).otherwise(F.col(at))
    counts = F.zip_with(
        F.col(at), ends,
        lambda a, b: F.struct(F.get(F.col(s), a).alias("term"), (b - a).cast("bigint").alias("occurrences")),
    )
    return materialize(df.withColumn(out_col, counts).drop(s, at), [out_col])


def with_top_terms(df: DataFrame, text_col: Column, out_col: str, n: int = TAGS_PER_POST) -> DataFrame:
    """Add ``out_col``: the ``n`` most frequent terms of ``text_col``, most frequent
    first, ties by ascending UTF-8 bytes; an empty array when there are none.

    The result leaves through a generator over a one-element array, so that later
    filters on it (such as the non-empty check Spark adds before an explode) are not
    pushed down into the tokeniser and evaluated a second time.
    """
    t, c = f"__{out_col}_terms", f"__{out_col}_counts"
    df = df.withColumn(t, keep_terms(tokens(text_col)))
    df = with_term_counts(df, t, c)
    ranked = F.transform(
        F.slice(
            F.sort_array(F.transform(F.col(c), lambda x: F.struct(
                (-x["occurrences"]).alias("neg"), x["term"].alias("term")))),
            1, int(n),
        ),
        lambda x: x["term"],
    )
    keep = [x for x in df.columns if x not in (t, c)]
    return df.select(*keep, F.inline(F.array(F.struct(ranked.alias(out_col)))))


def clamp01(col: Column) -> Column:
    """Limit to [0, 1]; NULL becomes 0."""
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), col))
