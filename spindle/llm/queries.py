"""Ready-made runs of the operators over a folder of tables, each over its whole table.

``data_dir`` holds ``documents``, ``labels``, ``pages``, ``embeddings`` and ``benchmark`` as Parquet tables named
``<table>.parquet``. Every function returns one row per document, page, vector, piece or sequence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm import exact_copies, line_rules, mixing, near_texts, near_vectors, packing, pages, quality, repeats, resampling, shards, toxicity
from spindle.llm.tokenizer import default_ranks
from spindle.session import work_dir

# Shares of all tokens after mixing. Languages not named keep their own part, and sources get shares by their sizes.
LANGUAGE_SHARES = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def held_out() -> Column:
    """A third of the documents, whose labels no model sees."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of equal label linked from cosine 0.98 on, with their groups."""
    return near_vectors.near_vectors(table(spark, data_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 0.8 of their five-word runs."""
    return near_texts.near_duplicates(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return pages.main_text(table(spark, data_dir, "pages"))


def site_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document from its text, its source and its language there."""
    labels = table(spark, data_dir, "labels").filter(~held_out())
    return quality.site_quality(table(spark, data_dir, "documents"), labels)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling probability and decision for every document."""
    return mixing.mix_sources(table(spark, data_dir, "documents"), {}, LANGUAGE_SHARES, ranks=default_ranks())


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels stays unseen for measuring it."""
    docs = table(spark, data_dir, "documents")
    model = toxicity.train(docs, table(spark, data_dir, "labels").filter(~held_out()))
    return toxicity.score(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without its boilerplate lines, its quality measures, and whether it holds up."""
    return line_rules.line_frequency(table(spark, data_dir, "documents"))


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all sequences in training order; one row per sequence says where it lies."""
    ordered = shards.training_order(table(spark, data_dir, "documents"), default_ranks())
    path = work_dir(spark, "shards")
    shards.write_shards(ordered, path)
    return ordered.select("slot", "shard", (F.col("slot") % 8192 * 2049).alias("byte_offset"), F.crc32("ids").alias("ids_crc32"), F.concat(F.lit(path + "/shard="), "shard").alias("folder"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    packed = packing.pack(table(spark, data_dir, "documents"), default_ranks())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that no earlier one repeats, as a digest."""
    cut = repeats.remove_repeats(table(spark, data_dir, "documents").select("doc_id", "text"), layout="words")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays for its text."""
    return exact_copies.exact_copies(table(spark, data_dir, "documents"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn toward the word frequencies of the benchmark."""
    return resampling.resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


# Reference SQL (DuckDB dialect).
COPIES_OF_DOCUMENTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS digest
    FROM documents
), placed AS (
    SELECT doc_id, digest, count(*) OVER (PARTITION BY digest) AS group_size,
           first_value(doc_id) OVER (PARTITION BY digest ORDER BY n_chars DESC, doc_id) AS keep_id
    FROM texts
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, digest AS text_sha256 FROM placed
"""
