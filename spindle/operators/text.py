"""Text analysis over ``(file, line)`` rows: word counts, regex search, an inverted index.

Tokens are produced with JVM regular expressions and counted with partial aggregation, so a
frequent word is summed inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindle.functions import tokens as tk


def words(lines: DataFrame, tokenizer: str = "whitespace", keep=()) -> DataFrame:
    """One row ``word`` per token occurrence, with the columns in ``keep``."""
    exploded = lines.select(*keep, F.explode(tk.pieces(F.col("line"), tokenizer)).alias("word"))
    return exploded.filter(F.col("word") != "")


def word_count(lines: DataFrame, tokenizer: str = "whitespace") -> DataFrame:
    """``(word, count)``: occurrences of each token, compared byte for byte."""
    return words(lines, tokenizer).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def frequent_words(lines: DataFrame, min_count: int = 5, tokenizer: str = "punctuation") -> DataFrame:
    """Tokens whose total count is strictly greater than ``min_count``."""
    return word_count(lines, tokenizer).filter(F.col("count") > min_count)


def top_words(lines: DataFrame, n: int = 10, tokenizer: str = "whitespace") -> DataFrame:
    """The ``n`` most frequent tokens, by count descending then word."""
    return word_count(lines, tokenizer).orderBy(F.desc("count"), F.asc("word")).limit(n)


def words_per_file(lines: DataFrame, tokenizer: str = "whitespace") -> DataFrame:
    """``(file, word, count)``: occurrences of each token in each file."""
    return words(lines, tokenizer, keep=("file",)).groupBy("file", "word").agg(F.count(F.lit(1)).alias("count"))


def word_count_per_month(lines: DataFrame, tokenizer: str = "whitespace") -> DataFrame:
    """``(month, word, count)``: occurrences of each token by the UTC month of ``loaded_at``.

    ``month`` is the first day of the month, whatever the session's time zone.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("loaded_at") / 86_400_000_000).cast("int"))
    dated = lines.select("line", F.trunc(day, "month").alias("month"))
    return words(dated, tokenizer, keep=("month",)).groupBy("month", "word").agg(F.count(F.lit(1)).alias("count"))


def mean_word_length(lines: DataFrame) -> DataFrame:
    """One row ``(count, length, mean)`` over white-space tokens.

    ``length`` is in UTF-16 code units. Each line contributes its token count and the UTF-16
    length of its text without separators, so no row is exploded. ``mean`` is null when
    there are no tokens.
    """
    per_line = lines.select(
        F.size(tk.tokens(F.col("line"), "whitespace")).cast("long").alias("n"),
        tk.utf16_length(F.regexp_replace("line", "[ \t\n\r\f]+", "")).alias("len"),
    )
    agg = per_line.agg(F.sum("n").alias("count"), F.sum("len").alias("length"))
    count = F.coalesce(F.col("count"), F.lit(0).cast("long"))
    length = F.coalesce(F.col("length"), F.lit(0).cast("long"))
    return agg.select(
        count.alias("count"),
        length.alias("length"),
        F.when(count > 0, length / count).alias("mean"),
    )


def word_length_histogram(lines: DataFrame) -> DataFrame:
    """``(length, words)``: how many white-space tokens have each length in UTF-16 units."""
    return (
        words(lines)
        .select(tk.utf16_length(F.col("word")).cast("int").alias("length"))
        .groupBy("length")
        .agg(F.count(F.lit(1)).alias("words"))
    )


def grep_count(lines: DataFrame, regex: str, group: int = 0) -> DataFrame:
    """``(count, match)`` for every non-overlapping match of ``regex`` (case-sensitive), or of
    capture ``group`` ('' when it did not take part); most frequent first, then by match."""
    hits = lines.select(F.explode(F.regexp_extract_all("line", F.lit(regex), group)).alias("match"))
    counts = hits.groupBy("match").agg(F.count(F.lit(1)).alias("count"))
    return counts.select("count", "match").orderBy(F.desc("count"), F.asc("match"))


def search_lines(lines: DataFrame, regex: str) -> DataFrame:
    """``(file, line)`` of lines containing a match of ``regex``; ASCII case is ignored."""
    return lines.filter(F.col("line").rlike("(?i)" + regex)).select("file", "line")


def search_hits_per_file(lines: DataFrame, regex: str) -> DataFrame:
    """``(file, hits)``: matching lines per file; files without a match are absent."""
    return search_lines(lines, regex).groupBy("file").agg(F.count(F.lit(1)).alias("hits"))


def word_files(lines: DataFrame) -> DataFrame:
    """Distinct ``(word, file)`` pairs of single-space tokens, the empty token included."""
    return lines.select("file", F.explode(tk.single_space_tokens(F.col("line"))).alias("word")).select("word", "file").distinct()


def inverted_index(lines: DataFrame) -> DataFrame:
    """``(word, files)``: for each single-space token, the distinct base names of the files
    holding it, sorted in byte order and joined by ','.

    Each task keeps one set of file names per word before the single shuffle on the word, so
    a common word costs at most one set per task and the merged set is bounded by the number
    of files.
    """
    tokens = lines.select("file", F.explode(tk.single_space_tokens(F.col("line"))).alias("word"))
    return tokens.groupBy("word").agg(F.array_join(F.array_sort(F.collect_set("file")), ",").alias("files"))


def files_by_word(pairs: DataFrame) -> DataFrame:
    """Fold distinct ``(word, file)`` pairs into ``(word, files)``."""
    return pairs.groupBy("word").agg(F.array_join(F.array_sort(F.collect_list("file")), ",").alias("files"))


def keywords_per_file(lines: DataFrame, n: int = 10) -> DataFrame:
    """``(file, word, occurrences, score)``: the ``n`` words that set each file apart from the others.

    Words are runs of letters, combining marks and decimal digits in lower case. The score is
    the occurrences in the file times ln(files / files that hold the word), so a word of every
    file scores 0. Equal scores, to six decimals, are ranked by word.
    """
    found = lines.select("file", F.explode(F.regexp_extract_all("line", F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))).alias("word"))
    counts = found.groupBy("file", F.lower("word").alias("word")).agg(F.count("*").alias("occurrences"))
    spread = counts.groupBy("word").agg(F.count("*").alias("holders"))
    files = lines.agg(F.count_distinct("file")).scalar()
    scored = counts.join(spread, "word").select("file", "word", "occurrences", (F.col("occurrences") * F.ln(files / F.col("holders"))).alias("score"))
    rank = F.row_number().over(Window.partitionBy("file").orderBy(F.desc(F.round("score", 6)), "word"))
    return scored.withColumn("rank", rank).filter(F.col("rank") <= n).drop("rank")
