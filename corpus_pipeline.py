"""Turn raw documents into packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and works on all documents the one before has kept. Its
result is written and read again before the next stage, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm import mixing, near_texts, packing, queries, repeats, toxicity
from spindle.llm.shared import stage
from spindle.llm.tokenizer import default_ranks


def _rows(docs: DataFrame) -> DataFrame:
    """doc_id, text and all columns but the text as ``row``, so that none can clash with those of an operator."""
    return docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c != "text")).alias("row"))


def _columns(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """``rows`` from :func:`_rows` with the columns of ``docs`` again."""
    return rows.select(*(F.col(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents not found toxic by a model fitted on the labelled ones.

    Null and empty texts stay, and repeated rows go or stay together.
    """
    model = toxicity.train(docs, queries.table(spark, data_dir, "labels"))
    return _columns(toxicity.score(_rows(docs), model).filter("predicted = 0"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates.

    Null and short texts are in no group. Rows without a doc_id stay, and rows that share one go or stay together.
    """
    dropped = stage(near_texts.near_duplicates(docs).filter("NOT kept").select(F.col("doc_id").alias("dropped")), "dropped")
    return _columns(_rows(docs).join(dropped, F.col("doc_id") == F.col("dropped"), "left_anti"), docs)


def drop_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; those left empty go.

    Texts without words stay, null ones as empty texts, and so do rows without a doc_id, uncut.
    """
    cut = repeats.remove_repeats(_rows(docs)).filter("n_removed < n_words OR n_words = 0")
    return _columns(cut, docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def sample_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample in which sources, languages and topics have their target shares.

    Rows that share a doc_id, and those without one, are sampled together; null and empty texts at the rate of their kind.
    """
    mixed = mixing.mix_sources(docs, {}, queries.LANGUAGE_SHARES, ranks=default_ranks())
    chosen = stage(mixed.filter("sampled").select(F.col("doc_id").alias("chosen")).distinct(), "chosen")
    return _columns(_rows(docs).join(chosen, F.col("doc_id").eqNullSafe(F.col("chosen")), "left_semi"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences: one row per piece, with its token ids."""
    return packing.pack(docs, default_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeats),
    ("mixing", sample_mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` below ``data_dir``."""
    docs = queries.table(spark, data_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
