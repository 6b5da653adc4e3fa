"""Reports over the text table ``text_lines`` (``file``, ``line``, ``loaded_at``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spindle.operators import text as tx
from spindle.session import work_dir
from spindle.sources import line_archive, word_index
from spindle.sources.lines import read_table

TEXT = "text_lines"
DEFAULT_SEARCH = "map|reduce"
DEFAULT_GREP = "[a-z]+mer"
DEFAULT_PATTERNS = ("mapreduce", "café|naïve", "(data|file)s? (node|disk)", "[^ ]{12}")
DEFAULT_QUERIES = ("join sort memory", "HDFS mapreduce", "naïve café design")


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TEXT).select("file", "line")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each white-space-separated word."""
    return tx.word_count(text_lines(spark, data_dir), "whitespace")


def frequent_words(spark: SparkSession, data_dir: str, min_count: int = 5) -> DataFrame:
    """Words split also on punctuation that occur more than ``min_count`` times."""
    return tx.frequent_words(text_lines(spark, data_dir), min_count)


def word_count_quotes_parens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count breaking on space, '"', ',', parentheses and '*' but not TAB."""
    return tx.word_count(text_lines(spark, data_dir), "quotes_parens")


def mean_word_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count, total UTF-16 length and mean word length."""
    return tx.mean_word_length(text_lines(spark, data_dir))


def grep_count(spark: SparkSession, data_dir: str, regex: str = DEFAULT_GREP, group: int = 0) -> DataFrame:
    """Every match of ``regex`` (or its ``group``) counted, most frequent first."""
    return tx.grep_count(text_lines(spark, data_dir), regex, group)


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each single-space token, the sorted names of the files holding it."""
    return tx.inverted_index(text_lines(spark, data_dir))


def search_lines(spark: SparkSession, data_dir: str, regex: str = DEFAULT_SEARCH) -> DataFrame:
    """Lines matching ``regex``, ASCII case ignored."""
    return tx.search_lines(text_lines(spark, data_dir), regex)


def search_line_archive(spark: SparkSession, data_dir: str, patterns: tuple[str, ...] = DEFAULT_PATTERNS) -> DataFrame:
    """Lines that match each of ``patterns``, found through a new archive of all lines."""
    archive = work_dir(spark, "line_archive")
    line_archive.add_lines(text_lines(spark, data_dir), archive)
    return line_archive.search(spark, archive, patterns)


def rank_files_for_queries(spark: SparkSession, data_dir: str, queries: tuple[str, ...] = DEFAULT_QUERIES, n: int = 10) -> DataFrame:
    """The ``n`` files that best answer each of ``queries``, found through a new word index of all files."""
    index = work_dir(spark, "word_index")
    word_index.add_files(text_lines(spark, data_dir), index)
    return word_index.rank_files(spark, index, queries, n)


def keywords_per_file(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` words that set each document apart from the rest."""
    return tx.keywords_per_file(text_lines(spark, data_dir), n)


def top_words(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent white-space-separated words."""
    return tx.top_words(text_lines(spark, data_dir), n)


def search_hits_per_file(spark: SparkSession, data_dir: str, regex: str = DEFAULT_SEARCH) -> DataFrame:
    """Matching lines per file."""
    return tx.search_hits_per_file(text_lines(spark, data_dir), regex)


def words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each white-space-separated word in each file."""
    return tx.words_per_file(text_lines(spark, data_dir))


def word_count_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each white-space-separated word by the month its file arrived in."""
    return tx.word_count_per_month(read_table(spark, data_dir, TEXT))


def word_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of white-space-separated words of each length (UTF-16 units)."""
    return tx.word_length_histogram(text_lines(spark, data_dir))


# Reference SQL (DuckDB dialect) over ``text_lines``; tests compare each report with it.

_WS = "[^ \\t\\n\\r\\f]+"
WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT unnest(regexp_extract_all(line, '{_WS}')) AS word FROM text_lines)
GROUP BY word"""
FREQUENT_WORDS_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f,.:;?!\\[\\]'']+')) AS word FROM text_lines)
GROUP BY word HAVING count(*) > 5"""
WORD_COUNT_QUOTES_PARENS_SQL = """
SELECT word, count(*) AS count FROM (SELECT unnest(regexp_extract_all(line, '[^ ",()*]+')) AS word FROM text_lines)
GROUP BY word"""
MEAN_WORD_LENGTH_SQL = f"""
SELECT count(*) AS count, coalesce(sum(length(w) + length(regexp_replace(w, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g'))), 0) AS length,
       sum(length(w) + length(regexp_replace(w, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g'))) / nullif(count(*), 0) AS mean
FROM (SELECT unnest(regexp_extract_all(line, '{_WS}')) AS w FROM text_lines)"""
GREP_COUNT_SQL = f"""
SELECT count(*) AS count, match FROM (SELECT unnest(regexp_extract_all(line, '{DEFAULT_GREP}')) AS match FROM text_lines)
GROUP BY match ORDER BY count DESC, match"""
_SINGLE_SPACE_PAIRS_SQL = """
SELECT DISTINCT unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                            ELSE string_split(rtrim(line, ' '), ' ') END) AS word, file
FROM text_lines"""
INVERTED_INDEX_SQL = f"SELECT word, string_agg(file, ',' ORDER BY file) AS files FROM ({_SINGLE_SPACE_PAIRS_SQL}) GROUP BY word"
SEARCH_LINES_SQL = f"SELECT file, line FROM text_lines WHERE regexp_matches(line, '(?i){DEFAULT_SEARCH}')"
TOP_WORDS_SQL = f"SELECT * FROM ({WORD_COUNT_SQL}) ORDER BY count DESC, word LIMIT 10"
SEARCH_HITS_PER_FILE_SQL = f"SELECT file, count(*) AS hits FROM ({SEARCH_LINES_SQL}) GROUP BY file"
WORDS_PER_FILE_SQL = f"""
SELECT file, word, count(*) AS count FROM (SELECT file, unnest(regexp_extract_all(line, '{_WS}')) AS word FROM text_lines)
GROUP BY file, word"""
WORD_COUNT_PER_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', loaded_at) AS DATE) AS month, word, count(*) AS count
FROM (SELECT CAST(loaded_at AS TIMESTAMP) AS loaded_at, unnest(regexp_extract_all(line, '{_WS}')) AS word FROM text_lines)
GROUP BY 1, 2"""
WORD_LENGTH_HISTOGRAM_SQL = f"""
SELECT CAST(length(w) + length(regexp_replace(w, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')) AS INTEGER) AS length,
       count(*) AS words
FROM (SELECT unnest(regexp_extract_all(line, '{_WS}')) AS w FROM text_lines) GROUP BY 1"""
KEYWORDS_PER_FILE_SQL = r"""
WITH found AS (SELECT file, unnest(regexp_extract_all(line, '[\p{L}\p{M}\p{Nd}]+')) AS word FROM text_lines),
counts AS (SELECT file, lower(word) AS word, count(*) AS occurrences FROM found GROUP BY file, lower(word)),
scored AS (
  SELECT file, word, occurrences, occurrences * ln((SELECT count(DISTINCT file) FROM text_lines) / count(*) OVER (PARTITION BY word)) AS score
  FROM counts)
SELECT file, word, occurrences, score FROM scored
QUALIFY row_number() OVER (PARTITION BY file ORDER BY round(score, 6) DESC, word) <= 10"""
# Upper-case ASCII letters are lowered by hand, since the search ignores no other case.
SEARCH_LINE_ARCHIVE_SQL = """
SELECT p.pattern, t.file, t.line
FROM text_lines t, (SELECT unnest(['mapreduce', 'café|naïve', '(data|file)s? (node|disk)', '[^ ]{12}']) AS pattern) p
WHERE regexp_matches(translate(t.line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), p.pattern)"""
RANK_FILES_FOR_QUERIES_SQL = r"""
WITH words AS (
  SELECT file, unnest(list_transform(regexp_extract_all(line, '[\p{L}\p{M}\p{Nd}]+'), lambda w: lower(w))) AS word FROM text_lines
), files AS (
  SELECT f.file, count(w.word) AS length FROM (SELECT DISTINCT file FROM text_lines) f LEFT JOIN words w ON w.file = f.file GROUP BY f.file
), held AS (
  SELECT word, file, count(*) AS n, count(*) OVER (PARTITION BY word) AS d FROM words GROUP BY word, file
), queries AS (
  SELECT DISTINCT query, unnest(list_transform(regexp_extract_all(query, '[\p{L}\p{M}\p{Nd}]+'), lambda w: lower(w))) AS word
  FROM (SELECT unnest(['join sort memory', 'HDFS mapreduce', 'naïve café design']) AS query)
), scored AS (
  SELECT q.query, h.file,
         sum(ln(1 + ((SELECT count(*) FROM files) - h.d + 0.5) / (h.d + 0.5)) * 2.2 * h.n / (h.n + 0.3 + 0.9 * f.length / (SELECT avg(length) FROM files))) AS score
  FROM queries q JOIN held h ON h.word = q.word JOIN files f ON f.file = h.file GROUP BY q.query, h.file
)
SELECT query, CAST(row_number() OVER (PARTITION BY query ORDER BY round(score, 6) DESC, file) AS INTEGER) AS rank, file, score
FROM scored QUALIFY rank <= 10"""
