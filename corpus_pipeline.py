"""The corpus pipeline: raw documents to a deduplicated, decontaminated and weighted mix.

Each stage works on all documents that the stage before it kept. A stage's result must be written
before the next stage starts, which removes the tables that the stage before it needed on the way.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from signalmill.llm import decontaminate, language_id, line_dedup, mixing, simhash
from signalmill.llm.batches import drop_tables, noted_tables, stored
from signalmill.llm.queries import learn_languages, table


_left: list[str] = []

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _tidy(stage: Stage) -> Stage:
    """``stage``, after removing the tables that the last stage left."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        drop_tables(spark, _left)
        with noted_tables() as made:
            try:
                return stage(spark, docs, sf_dir)
            finally:
                _left.extend(made)

    return run_stage


@_tidy
def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are mostly in one known language."""
    return language_id.keep_identified(docs, learn_languages(docs))


@_tidy
def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that repeat an earlier line; a document with nothing left goes."""
    return line_dedup.dedup_lines(docs).where("text <> ''")


@_tidy
def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_first_of_each(docs)


@_tidy
def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


@_tidy
def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the weighted mix, each with the words to take from it."""
    return mixing.mix_documents(docs)


STAGES = [
    ("language ID", identify_language),
    ("line dedup", remove_repeated_lines),
    ("SimHash near-dedup", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_text),
    ("mixing sources to target weights", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each stage's rows are written and read back."""
    docs, before = table(spark, sf_dir, "documents"), []
    for _, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        with noted_tables() as made:
            docs = stored(result, "corpus")
        drop_tables(spark, before)
        before = made
    drop_tables(spark, _left)
    return docs
