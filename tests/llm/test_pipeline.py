"""All stages of the corpus pipeline over a small table."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spindle.llm import mixing, near_texts, repeats
from spindle.llm.shared import stage
from tests.conftest import data_root
from tests.llm.rows import ODD, corpus, prose

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer files")
CLASHES = ["dropped", "chosen", "score", "predicted", "n_words", "n_removed", "row", "id", "kept"]


@needs_tokenizer
def test_stages_pass_odd_rows_and_columns_with_their_own_names(spark, tmp_dir):
    rng = random.Random(8)
    texts = [" ".join(prose(rng, 40)) for _ in range(60)] + ODD
    docs = corpus(spark, texts).withColumns({c: F.concat(F.lit(c), F.col("doc_id").cast("string")) for c in CLASHES})
    docs = docs.unionByName(docs.limit(3).withColumn("doc_id", F.lit(None).cast("long"))).unionByName(docs.limit(2))
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(40)], "doc_id bigint, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    for name, function in corpus_pipeline.STAGES[:-1]:
        rows = function(spark, docs, tmp_dir).collect()
        assert rows and len(rows) <= docs.count(), name
        for row in rows:
            assert row.asDict().keys() == set(docs.columns)
            assert row.doc_id is None or all(row[c] == f"{c}{row.doc_id}" for c in CLASHES)
        assert function(spark, docs.limit(0), tmp_dir).count() == 0
    kept = [corpus_pipeline.drop_near_duplicates(spark, docs, tmp_dir), corpus_pipeline.drop_repeats(spark, docs, tmp_dir)]
    assert all(part.filter("doc_id IS NULL").count() == 3 for part in kept)


@needs_tokenizer
def test_stages_keep_the_columns_and_pack_what_is_left(spark):
    folder = os.path.join(data_root(), "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for _, function in corpus_pipeline.STAGES[:-1]:
        docs = function(spark, docs, folder).cache()
        assert docs.columns == columns and 0 < docs.count() <= rows
        rows = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == rows


@needs_tokenizer
def test_stages_call_each_python_function_once_and_start_no_workers_for_empty_tables(spark, tmp_dir, monkeypatch):
    plans = []

    def noted(df, name):
        plans.append((name, df._jdf.queryExecution().optimizedPlan().toString()))
        return stage(df, name)

    for module in (near_texts, repeats, mixing, corpus_pipeline):
        monkeypatch.setattr(module, "stage", noted)
    rng = random.Random(3)
    docs = corpus(spark, [" ".join(prose(rng, 40)) for _ in range(20)] * 2)
    for function in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_repeats, corpus_pipeline.sample_mix):
        noted(function(spark, docs, tmp_dir), function.__name__)
    called = {name: plan.count("ArrowEvalPython") for name, plan in plans}
    assert {"signatures", "shared-marks", "repeated-windows", "drop_repeats", "cells", "chosen"} <= {name for name, n in called.items() if n}
    assert max(called.values()) == 1
    assert not any("LogicalRDD" in plan for name, plan in plans if name == "near-links")
