"""Physical plans: pruned scans, partial aggregation, bounded broadcasts, no per-row Python."""

from __future__ import annotations

import inspect
import os

import pytest

from spindle.plans import films, records, text, weather
from tests.conftest import data_root


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def test_counts_combine_before_the_shuffle_and_read_one_column(spark, folder):
    plan = plan_of(films.credits_per_year(spark, folder))
    assert "partial_count" in plan
    assert plan.index("Exchange") < plan.index("partial_count")  # the partial step sits below it
    assert "ReadSchema: struct<line:string>" in plan


def test_distinct_titles_shuffle_on_year_and_title_first(spark, folder):
    plan = plan_of(films.titles_per_year(spark, folder))
    assert "hashpartitioning(year" in plan and "title" in plan.split("hashpartitioning(year")[2]


def test_top_lists_use_take_ordered(spark, folder):
    for df in (films.top_actors(spark, folder), text.top_words(spark, folder), films.top_weighted_films(spark, folder)):
        assert "TakeOrderedAndProject" in plan_of(df)


def test_top_weighted_credits_broadcasts_only_the_top_list(spark, folder):
    plan = plan_of(films.top_weighted_credits(spark, folder))
    assert "BroadcastHashJoin" in plan
    assert "BroadcastExchange" in plan.split("BroadcastHashJoin")[1]


def test_weather_reports_prune_to_the_line_column(spark, folder):
    plan = plan_of(weather.max_temperature(spark, folder))
    assert "ReadSchema: struct<line:string>" in plan
    assert "partial_max" in plan


def test_total_order_sort_is_range_partitioned(spark, folder):
    plan = plan_of(records.total_order_sort(spark, folder))
    assert "rangepartitioning(key" in plan and "value" in plan


def test_no_row_at_a_time_python_udfs(spark, folder):
    for module in (films, text, weather, records):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ != module.__name__ or params[:2] != ["spark", "data_dir"]:
                continue
            if name in ("movies_partitioned_table", "bloom_prefilter_credits", "sized_bloom_filter"):
                continue  # these write files or run a sizing job while building the plan
            assert "BatchEvalPython" not in plan_of(fn(spark, folder)), name


def test_bucketed_film_tables_join_without_a_shuffle(spark, folder, tmp_dir):
    from spindle.operators import joins
    from spindle.plans import jobs
    from spindle.sources.lines import read_table

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        credits, current = jobs.prepare_film_tables(
            spark, read_table(spark, folder, "credit_lines"), read_table(spark, folder, "weight_lines"), tmp_dir, 4, prefix="bucket_test"
        )
        out = joins.weights_with_cast(credits, current)
        plan = plan_of(out)
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert out.count() == films.weights_with_cast(spark, folder).count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.sql("DROP TABLE IF EXISTS bucket_test_credits")
        spark.sql("DROP TABLE IF EXISTS bucket_test_weights")


def test_inverted_index_shuffles_once(spark, folder):
    plan = plan_of(text.inverted_index(spark, folder))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_collect_set" in plan


def test_cast_join_and_grouping_share_one_partitioning(spark, folder):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(films.weights_with_cast(spark, folder))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    top = plan.split("SortMergeJoin")[0]
    assert "SortMergeJoin" in plan and "Exchange" not in top  # no shuffle between join and grouping
