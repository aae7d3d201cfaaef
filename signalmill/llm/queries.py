"""The training-data operators over a folder of tables, as f(spark, data_dir)."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.llm import decontaminate, html_text, language_id, lexical_search, license_scan, line_dedup, mixing, passage_dedup, shingle_join, simhash, vector_codes, vector_search
from signalmill.llm.batches import stored
from signalmill.session import use_utc


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of all, by checksum of the id."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def learn_languages(docs: DataFrame) -> language_id.LanguageModel:
    """The language model of ``docs``, fitted on labelled documents that are not held out."""
    return language_id.learn(docs.where(~held_out(F.col("doc_id"))))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, read from its text, with the spans of mixed texts."""
    docs = table(spark, data_dir, "documents")
    found = language_id.identify(docs, learn_languages(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "spans")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a weighted mix of all sources takes from every document."""
    taken = mixing.mix_sources(table(spark, data_dir, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it is covered."""
    return decontaminate.contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line, exactly or nearly."""
    return line_dedup.dedup_lines(table(spark, data_dir, "documents")).select("doc_id", "text")


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document holds, with the closest passage."""
    return license_scan.find_licenses(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(table(spark, data_dir, "pages"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others, in whole 256ths."""
    vectors = table(spark, data_dir, "embeddings")
    return vector_search.search(vectors.where(finite("embedding")).select("vec_id", in_whole_steps("embedding", 256).alias("vector")), F.col("vec_id") % 50 == 0)


def finite(vector: str) -> Column:
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def in_whole_steps(vector: str, steps: int) -> Column:
    """A vector with its components in whole ``1 / steps``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("double"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector as four bytes, with what the compression costs it and its label."""
    rows = table(spark, data_dir, "embeddings").where(finite("embedding"))
    rows = rows.select("vec_id", "label", in_whole_steps("embedding", 1024).alias("vector"))
    books = vector_codes.fit(rows)
    coded = stored(vector_codes.encode(rows, books), "codes")
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, books.astype(int).ravel().tolist())).encode()).hexdigest()
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return lexical_search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur more than once."""
    cut = passage_dedup.remove_repeats(table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of documents with mostly the same word shingles that every document belongs to."""
    found = shingle_join.similar_documents(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.col("size").alias("n_shingles"), "component_id")
