"""Exact deduplication with an extendible-hash index in shared files.

Every distinct text is one entry of the index.  Its 64-bit key decides its bucket: a
directory maps the leading bits of a key to a bucket, and doubles whenever a bucket
that holds more than its share of entries has to be split by one more bit.  Each
bucket is one key range, written by one owner task as files in the shared folder,
sorted by key.  Texts whose keys collide stay apart, because entries are formed by
comparing whole texts; they are numbered as a chain under their key."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordercraft.llm.tables import text_of, without
from ordercraft.session import drop_staged, stage_path, stage_table

#: Entries that a bucket may hold before it is split.
BUCKET_ENTRIES = 1 << 15
#: Leading key bits that the directory can use: at most a million slots.  Beyond
#: BUCKET_ENTRIES << DIRECTORY_BITS entries, buckets grow instead.
DIRECTORY_BITS = 20

#: Columns of the index besides the document ids.
INDEX = "bucket int, key bigint, chain int, text_sha256 string"


def split_buckets(cells: Mapping[int, int], bits: int, capacity: int) -> list[tuple[int, int]]:
    """Buckets of an extendible-hash directory as (prefix, depth), in key order.

    ``cells`` counts the entries per value of the leading ``bits`` key bits.  Starting
    from one bucket, each bucket over ``capacity`` is split by its next bit until it
    fits or the directory has no more bits."""
    counts: list[dict[int, int]] = [{} for _ in range(bits + 1)]
    counts[bits] = dict(cells)
    for depth in range(bits, 0, -1):
        for prefix, n in counts[depth].items():
            counts[depth - 1][prefix >> 1] = counts[depth - 1].get(prefix >> 1, 0) + n
    buckets, open_buckets = [], [(0, 0)]
    while open_buckets:
        prefix, depth = open_buckets.pop()
        if depth < bits and counts[depth].get(prefix, 0) > capacity:
            open_buckets += [(2 * prefix + 1, depth + 1), (2 * prefix, depth + 1)]
        else:
            buckets.append((prefix, depth))
    return buckets


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_entries: int = BUCKET_ENTRIES) -> tuple[DataFrame, str]:
    """Index the distinct texts of ``docs``; returns the index and its folder.

    Columns: bucket, key (64-bit hash), chain (0 for the first text of a key),
    text_sha256, keep_id (largest id with this text) and copies.  Equal texts are
    combined before the shuffle, so a text with billions of copies costs one row per
    task.  Null texts count as empty."""
    text = text_of(docs, text_col)
    entries = (
        docs.select(F.xxhash64(text).alias("key"), text.alias("body"), docs[id_col].alias("id"))
        .groupBy("key", "body").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("copies"))
        .select("key", F.sha2("body", 256).alias("text_sha256"), "keep_id", "copies")
    )
    entries = stage_table(entries, "distinct-texts")
    cell = F.shiftrightunsigned("key", 64 - DIRECTORY_BITS)
    # The histogram has at most 2^DIRECTORY_BITS rows; only the few leading bits that
    # the number of entries calls for are counted.
    total = entries.count()
    bits = min(DIRECTORY_BITS, max(4, (8 * total // bucket_entries).bit_length()))
    cells = {r[0]: r[1] for r in entries.groupBy(F.shiftrightunsigned(cell, DIRECTORY_BITS - bits)).count().collect()}
    buckets = split_buckets(cells, bits, bucket_entries)
    directory = [n for n, (_, depth) in enumerate(buckets) for _ in range(1 << (bits - depth))]
    slots = docs.sparkSession.createDataFrame(list(enumerate(directory)), "slot bigint, bucket int")
    chain = Window.partitionBy("bucket", "key").orderBy("text_sha256")
    path = stage_path(docs.sparkSession, "exact-index")
    (
        entries.withColumn("slot", F.shiftrightunsigned("key", 64 - bits)).join(F.broadcast(slots), "slot").drop("slot")
        .repartition("bucket").withColumn("chain", F.row_number().over(chain) - 1)
        .write.partitionBy("bucket").parquet(path)
    )
    drop_staged(entries)
    return docs.sparkSession.read.schema(f"{INDEX}, keep_id {entries.schema['keep_id'].dataType.simpleString()}, copies bigint").parquet(path), path


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Documents are equal when their whole texts are; null counts as empty.  The one with
    the largest id stays.  Rows that repeat both id and text are the same document and
    get the same answer; in a group without any id, every row stays.  An empty table
    gives an empty result; other columns of ``docs`` are not looked at."""
    index, _ = build_index(docs, id_col, text_col, bucket_entries)
    groups = index.where("copies > 1").select(F.col("key").alias("_key"), F.col("text_sha256").alias("_sha"), "keep_id", "copies")
    text = text_of(docs, text_col)
    rows = docs.select(docs[id_col].alias("doc_id"), F.xxhash64(text).alias("key"), F.sha2(text, 256).alias("text_sha256"))
    found = rows.join(groups, (rows["key"] == groups["_key"]) & (rows["text_sha256"] == groups["_sha"]), "left")
    keep_id = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("copies", F.lit(1)).cast("bigint").alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents whose text another document with a larger id has."""
    gone = stage_table(exact_duplicates(docs, id_col, text_col).where("not kept").select("doc_id"), "exact-copies")
    return without(docs, gone, id_col)
