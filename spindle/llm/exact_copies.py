"""Exact copies of texts, found through an index of live digests that documents can join and leave.

Digests are dealt to parts by their value. Each part has a cuckoo filter with a small mark for every distinct
digest. A digest that the filter misses is new and needs no comparison; one that it reports is compared
with the whole digests of its part. So later loads read a few bytes for each live document, and the
stored digests of the few that are reported.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.cuckoo import CuckooFilter
from spindle.llm.shared import stage

# Live documents per part that a new index is laid out for; filters grow beyond it.
PART = 100_000
# Digests looked up and added at a time.
SLICE = 4096
FILTERS = "part int, marks binary, names binary"
GROUPS = "part int, digest binary, copies bigint, n_chars bigint, doc_id {}"


@dataclass(frozen=True)
class CopyIndex:
    """``live``: doc_id, digest, n_chars and part of each document; ``filters``: one row per part."""

    live: DataFrame
    filters: DataFrame
    parts: int

    def save(self, path: str) -> None:
        """Write the index to a new folder."""
        self.live.write.parquet(f"{path}/live")
        self.filters.withColumn("parts", F.lit(self.parts)).write.parquet(f"{path}/filters")


def load_index(spark: SparkSession, path: str) -> CopyIndex:
    """The index that :meth:`CopyIndex.save` wrote."""
    filters = spark.read.parquet(f"{path}/filters")
    return CopyIndex(spark.read.parquet(f"{path}/live"), filters.drop("parts"), filters.agg(F.max("parts")).first()[0] or 1)


def _digests(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    bare = F.translate(text, " \t\n\x0b\f\r", "")
    return docs.select("doc_id", F.unhex(F.sha2(bare.cast("binary"), 256)).alias("digest"), F.length(text).cast("long").alias("n_chars"))


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(parts)).cast("int")


def _merged(rows: DataFrame) -> DataFrame:
    """One row per digest and batch of rows, so that a text with very many copies stays small: copies, and the longest."""

    def merge(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        every = pc.ScalarAggregateOptions(skip_nulls=False)
        for batch in batches:
            longest_first = pa.Table.from_batches([batch]).sort_by([("n_chars", "descending"), ("doc_id", "ascending")])
            found = longest_first.group_by(["part", "digest"], use_threads=False).aggregate([("digest", "count"), ("n_chars", "first", every), ("doc_id", "first", every)])
            yield from found.select(["part", "digest", "digest_count", "n_chars_first", "doc_id_first"]).rename_columns(["part", "digest", "copies", "n_chars", "doc_id"]).to_batches()

    return rows.select("part", "digest", "n_chars", "doc_id").mapInArrow(merge, GROUPS.format(rows.schema["doc_id"].dataType.simpleString()))


def _names(digests) -> np.ndarray:
    """64-bit names of an Arrow array of digests: their first eight bytes."""
    return np.frombuffer(b"".join(d[:8] for d in digests.to_pylist()), "<u8").copy()


def _filter(rows) -> CuckooFilter:
    if not rows.num_rows:
        return CuckooFilter()
    names = np.frombuffer(rows.column("names")[0].as_py(), np.uint64) if "names" in rows.column_names else None
    return CuckooFilter(names, np.frombuffer(rows.column("marks")[0].as_py(), np.uint16))


def _filter_row(part: int, held: CuckooFilter):
    import pyarrow as pa

    schema = pa.schema([("part", pa.int32()), ("marks", pa.binary()), ("names", pa.binary())])
    return pa.table([[part], [held.table.tobytes()], [held.names.tobytes()]], schema=schema)


def add(index: CopyIndex | None, docs: DataFrame) -> tuple[CopyIndex, DataFrame]:
    """``docs`` joined to an index (None for a new one), and the groups of copies they belong to:
    digest, group_size, keep_id.

    Digests that only one live document has get no group.
    """
    import pyarrow as pa

    spark, new = docs.sparkSession, stage(_digests(docs), "digests")
    parts = index.parts if index else new.count() // PART + 1
    new = new.withColumn("part", _part(parts))
    filters = index.filters if index else spark.createDataFrame([], FILTERS)
    arriving = _merged(new)
    if index:
        arriving = stage(arriving, "arriving")

        def reported(given: pa.Table, held: pa.Table) -> pa.Table:
            digests = given.column("digest").unique()
            return pa.table({"digest": digests.filter(pa.array(_filter(held).has(_names(digests))))})

        hits = arriving.groupBy("part").cogroup(filters.drop("names").groupBy("part")).applyInArrow(reported, "digest binary")
        stored = _merged(index.live.join(hits, "digest", "left_semi").select(*new.columns))
        arriving = arriving.withColumn("old", F.lit(False)).unionByName(stored.withColumn("old", F.lit(True)))
    else:
        arriving = arriving.withColumn("old", F.lit(False))
    id_type = new.schema["doc_id"].dataType.simpleString()

    def enter(given: pa.Table, rows: pa.Table) -> pa.Table:
        """The filter with all digests of ``given``, and these rows as far as other rows may equal them."""
        held, known = _filter(rows), given.column("old").to_numpy()
        names = _names(given.column("digest"))
        fresh = np.zeros(len(names), bool)
        for start in range(0, len(names), SLICE):
            some = np.arange(start, min(start + SLICE, len(names)))
            some = some[~known[some]]
            # Equal names within a slice are equal digests or nearly never; only the first can be new.
            some = some[np.unique(names[some], return_index=True)[1]]
            some = some[~held.has(names[some])]
            held.add(names[some])
            fresh[some] = True
        # Reported digests and those that were there before them are compared as a whole.
        suspect = np.isin(names, names[~fresh]) | (given.column("copies").to_numpy() > 1)
        hit = given.filter(pa.array(suspect))
        whole = hit.column("digest").combine_chunks().dictionary_encode().indices.to_numpy()
        entered = np.zeros(len(whole) + 1, bool)
        np.logical_or.at(entered, whole, (fresh | known)[suspect])
        # A report without an equal digest was wrong: this one is new as well.
        late = np.unique(whole, return_index=True)[1]
        late = late[~entered[whole[late]]]
        held.add(np.setdiff1d(_names(hit.column("digest"))[late], held.names))
        part = (given if given.num_rows else rows).column("part")[0].as_py()
        both = pa.concat_tables([_filter_row(part, held), hit], promote_options="default")
        return both.select(["part", "marks", "names", "digest", "copies", "n_chars", "doc_id"])

    entered = arriving.groupBy("part").cogroup(filters.groupBy("part")).applyInArrow(enter, f"{FILTERS}, digest binary, copies bigint, n_chars bigint, doc_id {id_type}")
    entered = stage(entered, "copies")
    longest = F.min(F.struct((-F.col("n_chars")).alias("short"), F.col("doc_id").isNull().alias("unnamed"), "doc_id"))
    groups = entered.filter("digest IS NOT NULL").groupBy("digest").agg(F.sum("copies").alias("group_size"), longest.alias("keep"))
    groups = groups.filter("group_size > 1").select("digest", "group_size", F.col("keep.doc_id").alias("keep_id"))
    live = index.live.select(*new.columns).unionByName(new) if index else new
    return CopyIndex(live, entered.filter("marks IS NOT NULL").select("part", "marks", "names"), parts), groups


def remove(index: CopyIndex, ids: DataFrame) -> CopyIndex:
    """The index without the documents whose doc_id is in ``ids``."""
    import pyarrow as pa

    ids = stage(ids.select("doc_id").distinct(), "leaving")
    live = stage(index.live.join(ids, "doc_id", "left_anti").select(*index.live.columns), "live")
    # A mark stays while any live digest bears its name.
    name = F.substring("digest", 1, 8).alias("name")
    gone = index.live.join(ids, "doc_id", "left_semi").select("part", "digest", name).join(live.select(name), "name", "left_anti").select("part", "digest")

    def leave(given: pa.Table, rows: pa.Table) -> pa.Table:
        held = _filter(rows)
        held.drop(np.unique(_names(given.column("digest"))))
        return _filter_row(rows.column("part")[0].as_py(), held)

    filters = gone.groupBy("part").cogroup(index.filters.groupBy("part")).applyInArrow(leave, FILTERS)
    return replace(index, live=live, filters=stage(filters, "filters"))


def grouped(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """``docs`` (doc_id, digest) with the group of each: doc_id, keep_id, group_size, kept, text_sha256.

    At most a thousand groups can hold a thousandth of all documents each. These are sent to every task, so no
    task receives all the copies of one text.
    """
    groups = stage(groups, "groups")
    large = F.col("group_size") * 1000 > max(1000, docs.count())
    hot = F.broadcast(groups.filter(large))
    spread = docs.join(hot, "digest").unionByName(docs.join(hot, "digest", "left_anti").join(groups.filter(~large), "digest", "left"), allowMissingColumns=True)
    size = F.coalesce("group_size", F.lit(1)).cast("long")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return spread.select("doc_id", keep.alias("keep_id"), size.alias("group_size"), F.col("doc_id").eqNullSafe(keep).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical without ASCII white space. Of equal texts, the document with the
    most characters in its whole text stays, then that with the smallest doc_id; ``keep_id`` names it.
    ``text_sha256`` is the digest of the text without white space.

    Null texts count as empty. Repeated rows count as copies, and rows with one doc_id are kept together. A
    doc_id of null comes after all others. Other columns are ignored, and an empty table gives an empty table.
    """
    index, groups = add(None, docs)
    return grouped(index.live, groups)
