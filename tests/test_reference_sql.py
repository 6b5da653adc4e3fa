"""Each report equals its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from spindle.plans import films, records, streams, text, weather
from tests.compare import assert_same, duck
from tests.conftest import data_root

CASES = {
    "credits_per_year": (films.credits_per_year, films.CREDITS_PER_YEAR_SQL),
    "credits_per_actor": (films.credits_per_actor, films.CREDITS_PER_ACTOR_SQL),
    "titles_per_year": (films.titles_per_year, films.TITLES_PER_YEAR_SQL),
    "busy_years": (films.busy_years, films.BUSY_YEARS_SQL),
    "count_bad_credit_lines": (films.count_bad_credit_lines, films.COUNT_BAD_CREDIT_LINES_SQL),
    "read_credit_lines_lenient": (films.read_credit_lines_lenient, films.READ_CREDIT_LINES_LENIENT_SQL),
    "quarantine_bad_credit_lines": (films.quarantine_bad_credit_lines, films.QUARANTINE_GOOD_CREDIT_LINES_SQL),
    "actors_per_film": (films.actors_per_film, films.ACTORS_PER_FILM_SQL),
    "duplicate_credit_lines": (films.duplicate_credit_lines, films.DUPLICATE_CREDIT_LINES_SQL),
    "cast_list_per_film": (films.cast_list_per_film, films.CAST_LIST_PER_FILM_SQL),
    "top_actors": (films.top_actors, films.TOP_ACTORS_SQL),
    "read_weight_lines_lenient": (films.read_weight_lines_lenient, films.READ_WEIGHT_LINES_LENIENT_SQL),
    "latest_weight_per_film": (films.latest_weight_per_film, films.LATEST_WEIGHT_PER_FILM_SQL),
    "max_weight_per_year": (films.max_weight_per_year, films.MAX_WEIGHT_PER_YEAR_SQL),
    "top_weighted_films": (films.top_weighted_films, films.TOP_WEIGHTED_FILMS_SQL),
    "sort_by_year_title": (films.sort_by_year_title, films.SORT_BY_YEAR_TITLE_SQL),
    "sort_movies": (films.sort_movies, films.SORT_MOVIES_SQL),
    "search_credits_with_weight": (films.search_credits_with_weight, films.SEARCH_CREDITS_WITH_WEIGHT_SQL),
    "weights_with_cast": (films.weights_with_cast, films.WEIGHTS_WITH_CAST_SQL),
    "top_weighted_credits": (films.top_weighted_credits, films.TOP_WEIGHTED_CREDITS_SQL),
    "top_weighted_with_cast": (films.top_weighted_with_cast, films.TOP_WEIGHTED_WITH_CAST_SQL),
    "films_without_cast": (films.films_without_cast, films.FILMS_WITHOUT_CAST_SQL),
    "credits_without_weight": (films.credits_without_weight, films.CREDITS_WITHOUT_WEIGHT_SQL),
    "weighted_credits_per_actor": (films.weighted_credits_per_actor, films.WEIGHTED_CREDITS_PER_ACTOR_SQL),
    "credits_to_avro": (films.credits_to_avro, films.CREDITS_TO_AVRO_SQL),
    "weights_to_avro": (films.weights_to_avro, films.WEIGHTS_TO_AVRO_SQL),
    "merged_credit_weight_records": (films.merged_credit_weight_records, films.MERGED_CREDIT_WEIGHT_RECORDS_SQL),
    "credits_to_sequence": (films.credits_to_sequence, films.CREDITS_TO_SEQUENCE_SQL),
    "movies_partitioned_table": (films.movies_partitioned_table, films.MOVIES_PARTITIONED_TABLE_SQL),
    "word_count": (text.word_count, text.WORD_COUNT_SQL),
    "frequent_words": (text.frequent_words, text.FREQUENT_WORDS_SQL),
    "word_count_quotes_parens": (text.word_count_quotes_parens, text.WORD_COUNT_QUOTES_PARENS_SQL),
    "mean_word_length": (text.mean_word_length, text.MEAN_WORD_LENGTH_SQL),
    "grep_count": (text.grep_count, text.GREP_COUNT_SQL),
    "inverted_index": (text.inverted_index, text.INVERTED_INDEX_SQL),
    "search_lines": (text.search_lines, text.SEARCH_LINES_SQL),
    "top_words": (text.top_words, text.TOP_WORDS_SQL),
    "search_hits_per_file": (text.search_hits_per_file, text.SEARCH_HITS_PER_FILE_SQL),
    "word_count_per_month": (text.word_count_per_month, text.WORD_COUNT_PER_MONTH_SQL),
    "words_per_file": (text.words_per_file, text.WORDS_PER_FILE_SQL),
    "max_temperature": (weather.max_temperature, weather.MAX_TEMPERATURE_SQL),
    "valid_weather_readings": (weather.valid_weather_readings, weather.VALID_WEATHER_READINGS_SQL),
    "weather_quality_report": (weather.weather_quality_report, weather.WEATHER_QUALITY_REPORT_SQL),
    "dedupe_weather_records": (weather.dedupe_weather_records, weather.DEDUPE_WEATHER_RECORDS_SQL),
    "late_weather_records": (weather.late_weather_records, weather.LATE_WEATHER_RECORDS_SQL),
    "max_temperature_per_station_year": (weather.max_temperature_per_station_year, weather.MAX_TEMPERATURE_PER_STATION_YEAR_SQL),
    "temperature_range_per_year": (weather.temperature_range_per_year, weather.TEMPERATURE_RANGE_PER_YEAR_SQL),
    "actor_career_span": (films.actor_career_span, films.ACTOR_CAREER_SPAN_SQL),
    "word_length_histogram": (text.word_length_histogram, text.WORD_LENGTH_HISTOGRAM_SQL),
    "weather_readings_per_station": (weather.weather_readings_per_station, weather.WEATHER_READINGS_PER_STATION_SQL),
    "frequent_costars": (films.frequent_costars, films.FREQUENT_COSTARS_SQL),
    "degrees_of_separation": (films.degrees_of_separation, films.DEGREES_OF_SEPARATION_SQL),
    "film_weight_history": (films.film_weight_history, films.FILM_WEIGHT_HISTORY_SQL),
    "match_unweighted_films": (films.match_unweighted_films, films.MATCH_UNWEIGHTED_FILMS_SQL),
    "keywords_per_file": (text.keywords_per_file, text.KEYWORDS_PER_FILE_SQL),
    "search_line_archive": (text.search_line_archive, text.SEARCH_LINE_ARCHIVE_SQL),
    "rank_files_for_queries": (text.rank_files_for_queries, text.RANK_FILES_FOR_QUERIES_SQL),
    "monthly_temperature_anomalies": (weather.monthly_temperature_anomalies, weather.MONTHLY_TEMPERATURE_ANOMALIES_SQL),
    "build_film_catalog": (films.build_film_catalog, films.BUILD_FILM_CATALOG_SQL),
    "load_weather_archive": (weather.load_weather_archive, weather.LOAD_WEATHER_ARCHIVE_SQL),
    "sort_records": (records.sort_records, records.ALL_RECORDS_SQL),
    "total_order_sort": (records.total_order_sort, records.ALL_RECORDS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    """The sf0.01 tables, and the small copy with repeated rows and keys ("odd")."""
    import os

    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder under TEST_DATA_DIR")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, folder, name):
    fn, sql = CASES[name]
    got = fn(spark, folder).collect()
    want = duck(folder).sql(sql).fetchall()
    assert_same(got, want)


STREAM_CASES = {
    "streaming_credits_per_year": (streams.streaming_credits_per_year, streams.STREAMING_CREDITS_PER_YEAR_SQL),
    "streaming_word_count": (streams.streaming_word_count, text.WORD_COUNT_SQL),
    "streaming_max_temperature": (streams.streaming_max_temperature, streams.STREAMING_MAX_TEMPERATURE_SQL),
    "streaming_latest_weight_per_film": (streams.streaming_latest_weight_per_film, streams.STREAMING_LATEST_WEIGHT_PER_FILM_SQL),
    "streaming_search_lines": (streams.streaming_search_lines, text.SEARCH_LINES_SQL),
    "streaming_inverted_index": (streams.streaming_inverted_index, text.INVERTED_INDEX_SQL),
}


@pytest.mark.parametrize("name", sorted(STREAM_CASES))
def test_stream_result_matches_sql(spark, folder, name):
    fn, sql = STREAM_CASES[name]
    got = fn(spark, folder).collect()
    want = duck(folder).sql(sql).fetchall()
    assert_same(got, want)
