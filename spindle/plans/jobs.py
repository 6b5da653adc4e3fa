"""Path-to-path entry points: read raw input files, compute, write the result files.

Each function takes the input path(s), the output path and the job's parameters. Outputs that
a job promises in order are written globally sorted, so the part files read in name order
hold the sorted rows. Converters and top lists replace an existing output once the new one is complete
(:func:`spindle.sources.replacing.replacing`); for all other jobs an existing output folder is an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spindle.functions import fields as fl
from spindle.functions.sizing import broadcast_if_small
from spindle.operators import bloom, joins, movies, ordering, records, text as tx, weather as wx
from spindle.operators import weights as wt
from spindle.operators.numbering import number_within
from spindle.sources import avro, delimited as dl, sequence, tables
from spindle.sources.fs import filesystem, is_directory
from spindle.sources.lines import read_lines, read_lines_with_position
from spindle.sources.replacing import replacing
from spindle.sources.text_out import write_tsv

MOVIE_SCHEMA = avro.record_schema("Movie", [("title", T.StringType()), ("actor", T.StringType()), ("year", T.IntegerType())])
MOVIE_WEIGHTS_SCHEMA = avro.record_schema("MovieWeights", [("title", T.StringType()), ("year", T.IntegerType()), ("weight", T.FloatType())])
MOVIE_COUNT_SCHEMA = avro.record_schema("movieCount", [("year", T.IntegerType()), ("count", T.IntegerType())])
MOVIE_JOIN_SCHEMA = avro.record_schema(
    "MovieJoin",
    [("title", T.StringType()), ("year", T.IntegerType()), ("weight", T.FloatType()), ("actor", T.StringType())],
    nullable=True,
)


def conf_int(spark: SparkSession, key: str, default: int) -> int:
    """An integer job setting from the session configuration, e.g. ``spindle.min_count``."""
    value = spark.conf.get(key, None)
    return int(value) if value is not None else default


# Film credits ----------------------------------------------------------------------------------

def credits_per_year(spark: SparkSession, src: str, dst: str) -> None:
    """Write ``year<TAB>count`` sorted by year; fails when ``dst`` exists or a year is malformed."""
    write_tsv(movies.credits_per_year(dl.read_credits(spark, src)), dst, order_by="year")


def credits_per_actor(spark: SparkSession, src: str, dst: str) -> None:
    """Write ``actor<TAB>count`` sorted by actor."""
    credits = dl.credits(read_lines(spark, src)).select("actor")
    write_tsv(movies.credits_per_actor(credits), dst, order_by="actor")


def titles_per_year(spark: SparkSession, src: str, dst: str) -> dict:
    """Write ``year<TAB>count`` of distinct titles sorted by year; returns the job counters,
    ``bad_records`` being the lines whose field count is not three.

    The counter is gathered during the same scan, through an observation on the scanned lines.
    """
    lines = read_lines(spark, src).select("line", F.size(fl.strict_fields(F.col("line"))).alias("n"))
    obs = Observation("credit_counters")
    observed = lines.observe(obs, F.count_if(F.col("n") != 3).alias("bad_records"))
    counts = movies.titles_per_year(dl.credits(observed.select("line")))
    write_tsv(counts, dst, order_by="year")
    return dict(obs.get)


def busy_years(spark: SparkSession, src: str, dst: str, min_count: int | None = None) -> None:
    """Write years with at least ``min_count`` distinct titles; the default comes from the
    setting ``spindle.min_count``, else 5."""
    n = min_count if min_count is not None else conf_int(spark, "spindle.min_count", 5)
    write_tsv(movies.busy_years(dl.read_credits(spark, src), n), dst, order_by="year")


def top_actors(spark: SparkSession, src: str, dst: str, n: int = 10) -> None:
    """Write ``actor<TAB>count`` of the ``n`` most credited actors, replacing ``dst``."""
    with replacing(spark, dst, src) as new:
        write_tsv(movies.top_actors(dl.read_credits(spark, src, "lenient"), n), new, order_by=[F.desc("count"), "actor"])


QUARANTINE_SCHEMA = (
    "line_no bigint, file string, line string, actor string, title string, year int, reason string, outcome string"
)


def quarantine_credits(spark: SparkSession, src: str, dst: str) -> dict:
    """Validate a credit dump in one pass: every line lands in exactly one of two folders under
    ``dst``: ``outcome=good`` holds typed credits ``(line_no, actor, title, year)``, and
    ``outcome=bad`` holds ``(file, line_no, line, reason)`` with reason 'field_count' or
    'bad_year'. Columns that do not apply to a side are null there and cost next to nothing
    in Parquet; :func:`read_quarantine` reads each side with its own columns, and an empty
    side as no rows.

    ``src`` is a folder of credit files or a Parquet line table with ``line_no``. Returns the
    numbers of good and bad lines, observed while writing.
    """
    lines = spark.read.parquet(src) if src.rstrip("/").endswith(".parquet") else number_lines(spark, src)
    classified = records.classify_credit_lines(lines)
    bad = F.col("reason").isNotNull()
    out = classified.select(
        "line_no",
        F.when(bad, F.col("file")).alias("file"),
        F.when(bad, F.col("line")).alias("line"),
        F.when(~bad, F.col("actor")).alias("actor"),
        F.when(~bad, F.col("title")).alias("title"),
        F.when(~bad, F.col("year")).alias("year"),
        "reason",
        F.when(bad, F.lit("bad")).otherwise(F.lit("good")).alias("outcome"),
    )
    obs = Observation("quarantine_counts")
    counted = out.observe(obs, F.count_if(~bad).alias("good"), F.count_if(bad).alias("bad"))
    counted.write.mode("error").partitionBy("outcome").parquet(dst)
    return dict(obs.get)


def read_quarantine(spark: SparkSession, dst: str) -> tuple[DataFrame, DataFrame]:
    """The typed good credits and the quarantined bad lines written by :func:`quarantine_credits`;
    a side without rows reads as an empty DataFrame."""
    table = spark.read.schema(QUARANTINE_SCHEMA).parquet(dst)
    good = table.filter(F.col("outcome") == "good").select("line_no", "actor", "title", "year")
    bad = table.filter(F.col("outcome") == "bad").select("file", "line_no", "line", "reason")
    return good, bad


def number_lines(spark: SparkSession, src: str) -> DataFrame:
    """``(file, line_no, line)`` for the text files under ``src``: ``line_no`` is the 1-based
    position of the line within its file. Files of one name in several folders are numbered apart."""
    lines = read_lines_with_position(spark, src).select("file", "line", "position.path", "position.block", "position.row")
    numbered = number_within(lines, "path", "row", chunk=F.col("block"))
    return numbered.select("file", F.col("number").alias("line_no"), "line")


def credits_to_sequence(spark: SparkSession, src: str, dst: str) -> list[str]:
    """Write one block-compressed int/text SequenceFile per input file, named
    ``<input file name>.seq``: every line, unvalidated, keyed by its 1-based line number.
    Replaces ``dst`` and returns the names written.

    Each input file goes to the partition given by its rank among the file names, so partition
    ``i`` holds exactly the ``i``-th file; the part files this run wrote are then renamed. The
    list of names (one per input file) is the only thing gathered on the driver.
    """
    # The file names are metadata: one per input file, listed once by a plain scan.
    names = sorted(r.file for r in read_lines(spark, src).select("file").distinct().collect())
    if not names:
        raise ValueError(f"no input lines under {src}")
    ranks = spark.createDataFrame(list(enumerate(names)), "_pid int, file string")
    placed = number_lines(spark, src).join(F.broadcast(ranks), "file")
    ordered = placed.repartitionById(len(names), "_pid").sortWithinPartitions("line_no")
    rows = ordered.select(F.col("line_no").cast("int").alias("key"), F.col("line").alias("value"))
    with replacing(spark, dst, src) as new:
        sequence.write_sequence(rows, new, "key", "value", "int", "text", compression_type="BLOCK")
        return sequence.rename_parts(spark, new, [f"{name}.seq" for name in names])


def sequence_credits_per_year(spark: SparkSession, src: str, dst: str) -> None:
    """Count valid credit lines per year from the values of SequenceFiles (keys ignored) and
    write an int/int SequenceFile of ``(year, count)``."""
    values = sequence.read_sequence(spark, src).select(F.col("value").cast("string").alias("line"))
    counts = movies.credits_per_year(dl.credits(values)).select("year", F.col("count").cast("int").alias("count"))
    sequence.write_sequence(counts.orderBy("year"), dst, "year", "count", "int", "int")


def credits_to_avro(spark: SparkSession, src: str, dst: str) -> None:
    """Write valid credit lines as Avro ``Movie`` records (deflate level 9), in input order, replacing ``dst``."""
    credits = dl.credits(read_lines_with_position(spark, src)).orderBy("position")
    with replacing(spark, dst, src) as new:
        avro.write_avro(credits.select("title", "actor", "year"), new, "Movie", MOVIE_SCHEMA, "deflate", 9)


def weights_to_avro(spark: SparkSession, src: str, dst: str) -> None:
    """Write valid weight lines as Avro ``MovieWeights`` records (weight as float, deflate
    level 9), in input order, replacing ``dst``."""
    weights = dl.weights(read_lines_with_position(spark, src)).orderBy("position")
    out = weights.select("title", "year", F.col("weight").cast("float").alias("weight"))
    with replacing(spark, dst, src) as new:
        avro.write_avro(out, new, "MovieWeights", MOVIE_WEIGHTS_SCHEMA, "deflate", 9)


def avro_credits_per_year(spark: SparkSession, src: str, dst: str, output_format: str = "text") -> None:
    """Count Avro records per ``year``; ``output_format`` 'avro' (any case) writes
    ``movieCount`` records, anything else ``year<TAB>count`` text."""
    counts = movies.credits_per_year(avro.read_avro(spark, src)).select("year", F.col("count").cast("int").alias("count"))
    if output_format.lower() == "avro":
        avro.write_avro(counts.orderBy("year"), dst, "movieCount", MOVIE_COUNT_SCHEMA, codec=None)
    else:
        write_tsv(counts, dst, order_by="year")


def merged_records(spark: SparkSession, *paths: str) -> DataFrame:
    """Read each Avro input with its own embedded schema and union them by field name; fields
    missing from an input are null."""
    return records.union_merged(*[avro.read_avro(spark, p) for p in paths])


def weights_with_cast(spark: SparkSession, credits_src: str, weights_src: str, dst: str) -> None:
    """Read Avro credits and weights, write one ``MovieJoin`` record per weighted film with its
    weight and sorted cast, replacing ``dst``. The last weight record of a film wins."""
    credits = avro.read_avro(spark, credits_src).select("title", "actor", "year")
    weights = avro.read_avro(spark, weights_src, with_position=True).select(
        "title", "year", F.col("weight").cast("double").alias("weight"), "position"
    )
    current = wt.latest_weight_per_film(weights, order="position")
    out = joins.weights_with_cast(credits, current)
    with replacing(spark, dst, credits_src, weights_src) as new:
        avro.write_avro(out, new, "MovieJoin", MOVIE_JOIN_SCHEMA)


def search_credits_with_weight(spark: SparkSession, weights_src: str, src: str, dst: str, regex: str) -> None:
    """Write ``actor<TAB>title<TAB>year<TAB>weight`` for credits whose line matches ``regex``; the
    current weights are shipped whole to every task when their measured size allows."""
    weights = dl.weights(read_lines_with_position(spark, weights_src))
    current = wt.latest_weight_per_film(weights, order="position")
    write_tsv(joins.search_credits_with_weight(dl.credits(read_lines(spark, src), carry=["line"]), current, regex), dst)


def top_weighted_credits(spark: SparkSession, weights_src: str, credits_src: str, dst: str, n: int = 10) -> None:
    """Write the credits of the ``n`` highest-weighted rows as TSV, replacing ``dst``."""
    out = joins.top_weighted_credits(dl.read_weights(spark, weights_src, "lenient"), dl.read_credits(spark, credits_src, "lenient"), n)
    with replacing(spark, dst, weights_src, credits_src) as new:
        write_tsv(out, new)


def top_weighted_with_cast(spark: SparkSession, weights_src: str, credits_src: str, dst: str, n: int = 10) -> None:
    """Write the ``n`` highest-weighted rows with their actors as a bag, replacing ``dst``."""
    out = joins.top_weighted_with_cast(dl.read_weights(spark, weights_src, "lenient"), dl.read_credits(spark, credits_src, "lenient"), n)
    with replacing(spark, dst, weights_src, credits_src) as new:
        write_tsv(out, new, order_by=[F.desc("weight"), "title", "year"])


def max_weight_per_year(spark: SparkSession, src: str, dst: str) -> None:
    """Write ``year<TAB>max_weight`` sorted by year."""
    write_tsv(wt.max_weight_per_year(dl.read_weights(spark, src)), dst, order_by="year")


def sort_by_year_title(spark: SparkSession, src: str, dst: str, partitions: int | None = None) -> None:
    """Write distinct ``year<TAB>title`` in order; with ``partitions`` one file per partition,
    each sorted, and every year in exactly one file."""
    films = dl.weights(read_lines(spark, src)).select("year", "title")
    write_tsv(ordering.sort_by_year_title(films, partitions), dst)


def sort_movies(spark: SparkSession, src: str, dst: str, by: str = "year") -> None:
    """Write ``year<TAB>title`` of every valid weight line ordered by ``by``."""
    films = dl.weights(read_lines(spark, src)).select("year", "title")
    write_tsv(ordering.sort_movies(films, by), dst)


def prepare_film_tables(
    spark: SparkSession,
    credits_lines: DataFrame,
    weight_lines: DataFrame,
    location: str,
    buckets: int,
    prefix: str = "film",
) -> tuple[DataFrame, DataFrame]:
    """Parse a credit dump and a weight file once and save them as tables bucketed by the film
    key ``(title, year)``: ``<prefix>_credits`` (valid credits with ``line_no``) and
    ``<prefix>_weights`` (the current weight of each film).

    Reports that join or group the two by film then read both sides without a shuffle, e.g.
    ``joins.weights_with_cast(spark.table("film_credits"), spark.table("film_weights"))``.
    """
    credits = dl.credits(credits_lines).select("line_no", "actor", "title", "year")
    current = wt.latest_weight_per_film(dl.weights(weight_lines))
    base = location.rstrip("/")
    c = tables.save_bucketed(credits, f"{prefix}_credits", ["title", "year"], buckets, f"{base}/{prefix}_credits")
    w = tables.save_bucketed(current, f"{prefix}_weights", ["title", "year"], buckets, f"{base}/{prefix}_weights")
    return c, w


def movies_table_count(spark: SparkSession, src: str, table: str = "movies") -> DataFrame:
    """Register ``table`` over the credit files at ``src`` in place and return its row count."""
    tables.create_external_table(spark, table, src)
    return tables.table_count(spark, table)


def movies_partitioned_table(spark: SparkSession, src: str, dst: str, table: str = "movies_by_year") -> DataFrame:
    """Lay out the valid credits under ``dst`` in ``year=`` folders and register ``table``."""
    tables.lay_out_by_year(dl.credits_usable(read_lines(spark, src)), dst)
    return tables.create_partitioned_table(spark, table, dst)


# Text ----------------------------------------------------------------------------------------

def word_count(spark: SparkSession, src: str, dst: str, tokenizer: str = "whitespace") -> None:
    """Write ``word<TAB>count`` sorted by word."""
    write_tsv(tx.word_count(read_lines(spark, src), tokenizer), dst, order_by="word")


def frequent_words(spark: SparkSession, src: str, dst: str, min_count: int | None = None) -> None:
    """Write punctuation-split words counted more than ``min_count`` times (setting
    ``spindle.min_count``, else 5)."""
    n = min_count if min_count is not None else conf_int(spark, "spindle.min_count", 5)
    write_tsv(tx.frequent_words(read_lines(spark, src), n), dst, order_by="word")


def mean_word_length(spark: SparkSession, src: str, dst: str) -> None:
    """Write one line ``count<TAB>length<TAB>mean``."""
    write_tsv(tx.mean_word_length(read_lines(spark, src)), dst)


def grep_count(spark: SparkSession, src: str, dst: str, regex: str, group: int = 0) -> None:
    """Write ``count<TAB>match`` most frequent first."""
    write_tsv(tx.grep_count(read_lines(spark, src), regex, group), dst)


def inverted_index(spark: SparkSession, src: str, dst: str) -> None:
    """Write ``word<TAB>files``; file names come from the files the lines were read from."""
    write_tsv(tx.inverted_index(read_lines(spark, src)), dst, order_by="word")


def search_lines(spark: SparkSession, src: str, dst: str, regex: str) -> None:
    """Write ``file<TAB>line`` of matching lines ordered by file, and within a file in input
    order. Sorting on the position as well lets the lines of one huge file span several
    range partitions instead of one."""
    lines = read_lines_with_position(spark, src)
    hits = lines.filter(F.col("line").rlike("(?i)" + regex)).orderBy("file", "position")
    write_tsv(hits.select("file", "line"), dst)


# Weather, records and filters ---------------------------------------------------------------------

def max_temperature(spark: SparkSession, src: str, dst: str) -> None:
    """Write ``year<TAB>max_temperature`` sorted by year from fixed-width records."""
    write_tsv(wx.max_temperature(read_lines(spark, src)), dst, order_by="year")


RECORD_FORMATS = ("sequence", "avro", "parquet")


def read_records(spark: SparkSession, src: str, fmt: str = "sequence") -> DataFrame:
    """``(key, value)`` records from SequenceFiles, Avro or Parquet files, with their own types."""
    if fmt == "sequence":
        return sequence.read_sequence(spark, src)
    if fmt == "avro":
        return avro.read_avro(spark, src).select("key", "value")
    if fmt == "parquet":
        return spark.read.parquet(src).select("key", "value")
    raise ValueError(f"format must be one of {RECORD_FORMATS}")


def write_records(df: DataFrame, dst: str, fmt: str = "sequence") -> None:
    """Write ``(key, value)`` records, one file per partition, keeping the partition order."""
    if fmt == "sequence":
        types = [sequence.writable_type(df, c) for c in ("key", "value")]
        sequence.write_sequence(df, dst, "key", "value", *types)
    elif fmt == "avro":
        avro.write_avro(df, dst, "BytesRecord", codec=None)
    elif fmt == "parquet":
        df.write.mode("error").parquet(dst)
    else:
        raise ValueError(f"format must be one of {RECORD_FORMATS}")


def sort_records(spark: SparkSession, src: str, dst: str, partitions: int | None = None, input_format: str = "sequence", output_format: str = "sequence") -> None:
    """Hash-partition key/value records into ``partitions`` files, each sorted by key, all records
    of a key in one file. Formats: 'sequence' (bytes, text or int; types are kept), 'avro' (bytes),
    'parquet'. Without ``partitions`` Spark's shuffle setting decides."""
    recs = read_records(spark, src, input_format)
    write_records(ordering.sort_records(recs, partitions), dst, output_format)


def total_order_sort(spark: SparkSession, src: str, dst: str, partitions: int | None = None, input_format: str = "sequence", output_format: str = "sequence") -> None:
    """Write ``partitions`` files whose concatenation in name order is sorted by key."""
    recs = read_records(spark, src, input_format)
    write_records(ordering.total_order_sort(recs, partitions), dst, output_format)


def sort_typed_records(
    spark: SparkSession, src: str, dst: str, partitions: int | None = None, total_order: bool = False, key_type: str | None = None, value_type: str | None = None
) -> None:
    """Sort SequenceFiles of int, long, text or binary keys and values into ``partitions`` files, each sorted by key.

    All records of a key lie in one file. With ``total_order`` reading the files in name order
    gives the keys in order as well. Numbers compare by value, text by its UTF-8 bytes, binary keys by unsigned
    bytes; types and values are kept. A ``key_type`` or ``value_type`` ('int', 'long', 'text' or
    'bytes') that differs from the records' fails the job before it writes anything.
    """
    recs = sequence.read_sequence(spark, src)
    for column, declared in (("key", key_type), ("value", value_type)):
        found = sequence.writable_type(recs, column)
        if declared not in (None, found):
            raise ValueError(f"the records under {src} have a {column} of type {found}, not {declared}")
    write_records(ordering.total_order_sort(recs, partitions, tie_breakers=()) if total_order else ordering.sort_records(recs, partitions), dst)


def build_bloom_filter(spark: SparkSession, src: str, dst: str, num_bits: int = 500, num_hashes: int = 3) -> None:
    """Build the Bloom filter of the film keys of the credit files and save it as one Avro record."""
    keys = dl.read_credits(spark, src).select(fl.film_key(F.col("title"), F.col("year")).alias("key"))
    avro.write_avro(bloom.build(keys, "key", num_bits, num_hashes), dst, "BloomFilter")


def merge_bloom_filters(spark: SparkSession, srcs: list[str], dst: str) -> None:
    """Load saved filters, OR them together and save the result; differing shapes fail."""
    loaded = records.union_merged(*[avro.read_avro(spark, p).select("num_bits", "num_hashes", "words") for p in srcs])
    avro.write_avro(bloom.merge(loaded), dst, "BloomFilter")


def bloom_prefilter(spark: SparkSession, filter_src: str, credits_src: str, dst: str) -> None:
    """Load a saved filter and write the credits whose film key it may contain."""
    loaded = avro.read_avro(spark, filter_src)
    credits = dl.read_credits(spark, credits_src).select("actor", "title", "year")
    write_tsv(bloom.probe(credits, fl.film_key(F.col("title"), F.col("year")), loaded), dst)


def upsert_weights(spark: SparkSession, lines: DataFrame, table: str) -> str:
    """Merge weight lines (with ``line_no``) into the film weight table at ``table``.

    The table is a folder of versions ``v=<n>``; a run reads the newest complete version,
    merges the new lines (the larger ``line_no`` wins, never the reverse) and writes version
    ``n+1``. A stopped run leaves an incomplete version that readers skip, and re-running
    produces the same table. Returns the path of the version written.
    """
    current = read_weight_table(spark, table)
    incoming = dl.weights_usable(lines).select("title", "year", "weight", "line_no")
    merged = wt.latest_weight_per_film(incoming if current is None else incoming.unionByName(current))
    version = _next_version(spark, table)
    path = f"{table.rstrip('/')}/v={version}"
    merged.select("title", "year", "weight", "line_no").write.mode("error").parquet(path)
    return path


def read_weight_table(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest complete version of the film weight table, or None when there is none."""
    done = _versions(spark, table, complete=True)
    return spark.read.parquet(f"{table.rstrip('/')}/v={max(done)}") if done else None


def _versions(spark: SparkSession, table: str, complete: bool) -> list[int]:
    jvm, fs, root = filesystem(spark, table)
    if not fs.exists(root):
        return []
    found = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v=") and name[2:].isdigit():
            if not complete or fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                found.append(int(name[2:]))
    return found


def _next_version(spark: SparkSession, table: str) -> int:
    return max(_versions(spark, table, complete=False), default=0) + 1


def _set_aside(classified: DataFrame, dst: str, columns: list[str]) -> dict:
    """Write the lines with a ``reason`` to ``dst``; the numbers of usable and unusable lines, from the same pass."""
    obs = Observation()
    counted = classified.observe(obs, F.count_if(F.col("reason").isNull()).alias("usable"), F.count_if(F.col("reason").isNotNull()).alias("unusable"))
    counted.filter("reason IS NOT NULL").select(*columns, "line", "reason").write.parquet(dst)
    return dict(obs.get)


def build_film_catalog(credit_lines: DataFrame, weight_lines: DataFrame, dst: str) -> dict:
    """Load credit and weight lines ``(file, line_no, line)`` into one film table.

    Writes ``films`` (one row per film with its current weight and cast, in ``year=`` folders) and
    ``unusable/table=<name>`` (each line that can't be read, with its reason) under ``dst``, which must
    not exist. Returns the numbers of usable and unusable lines per input.
    """
    inputs = {"credit_lines": records.classify_credit_lines(credit_lines), "weight_lines": records.classify_weight_lines(weight_lines)}
    report = {name: _set_aside(rows, f"{dst}/unusable/table={name}", ["file", "line_no"]) for name, rows in inputs.items()}
    credits, weights = (rows.filter("reason IS NULL") for rows in inputs.values())
    films = joins.film_catalog(credits, wt.latest_weight_per_film(weights))
    # Ranges of (year, title) let several tasks write a busy year and keep the files few.
    films.repartitionByRange("year", "title").write.partitionBy("year").parquet(f"{dst}/films")
    return report


def read_film_catalog(spark: SparkSession, dst: str) -> DataFrame:
    """The film table written by :func:`build_film_catalog`; a filter on the year reads its folder only."""
    table = spark.read.schema("title string, weight double, actors array<string>, year int").parquet(f"{dst}/films")
    return table.select("title", "year", "weight", "actors")


def load_weather_archive(spark: SparkSession, lines: DataFrame, archive: str) -> dict:
    """Add weather records ``(file, line)`` to the typed archive at ``archive``, each distinct line once.

    ``records`` below it holds the archive in folders by observation year, wherever a late record was
    filed, and ``unusable`` the unreadable ones with file and reason. What the archive has is
    skipped, so loading a file again, or after a stopped run, changes nothing. Only the years that occur in
    ``lines`` are read from the archive. Returns the numbers of usable and unusable lines.
    """
    typed = wx.archive_records(lines)
    report = typed.agg(F.count_if(F.col("reason").isNull()).alias("usable"), F.count_if(F.col("reason").isNotNull()).alias("unusable")).first().asDict()
    bad = typed.filter("reason IS NOT NULL").select("file", "line", "reason").distinct()
    path, aside = f"{archive}/records", f"{archive}/unusable"
    if is_directory(spark, aside):
        bad = bad.join(spark.read.schema(bad.schema).parquet(aside), ["file", "line"], "left_anti").select(bad.columns)
    bad.write.mode("append").parquet(aside)
    new = typed.filter("reason IS NULL").drop("file", "line", "reason").dropDuplicates(["year", "record"])
    if is_directory(spark, path):
        # A record names one of at most 10,000 years.
        years = [r.year for r in new.select("year").distinct().collect()]
        new = new.join(_archived(spark, archive).filter(F.col("year").isin(years)).select("year", "record"), ["year", "record"], "left_anti")
    new.repartitionByRange("year", "record").write.mode("append").partitionBy("year").parquet(path)
    return report


def _archived(spark: SparkSession, archive: str) -> DataFrame:
    return spark.read.schema("station string, observed timestamp, temperature int, quality string, record string, year int").parquet(f"{archive}/records")


def read_weather_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The records loaded by :func:`load_weather_archive`."""
    return _archived(spark, archive).select("station", "observed", "temperature", "quality", "year")
