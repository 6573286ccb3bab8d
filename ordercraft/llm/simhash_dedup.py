"""Near-duplicate documents by SimHash with covering locality-sensitive hashing.

Each document gets a 64-bit fingerprint of its word shingles.  To find all pairs of
fingerprints that differ in at most ``r`` bits, every bit position is given a vector of
``r + 1`` bits, and every non-zero vector ``v`` makes one mask: it keeps the positions
whose vector has an odd number of ones in common with ``v``.  At most ``r`` differing
positions leave some ``v`` that is even with all of them, so the pair is equal under
that mask: it is never missed.  Documents are then joined through chains of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.llm.components import connected_components
from ordercraft.llm.tables import text_of
from ordercraft.session import drop_staged, stage_table

BITS = 64
#: Groups of fingerprints that agree under a mask are compared in one task up to this
#: size; larger ones are split by further bits first.
GROUP_ROWS = 2000
#: Shingles hashed at a time, so a very long text needs little memory.
SHINGLE_BLOCK = 1 << 16


def fingerprint(text: str, shingle_words: int = 4) -> int:
    """SimHash of a text: bit b is set if more than half of the shingles' 64-bit hashes
    have it set.  ASCII capitals are lowered; a text with fewer words than a shingle has
    one shingle, the whole sequence; one without words has fingerprint 0."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, np.int64)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    for start in range(0, n, SHINGLE_BLOCK):
        block = words[start : start + SHINGLE_BLOCK + shingle_words - 1]
        shingles = zip(*(block[k:] for k in range(shingle_words))) if len(block) >= shingle_words else [block]
        hashes = np.array([digest(join(s), 42) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and fp, the fingerprint as a signed 64-bit number; null text is empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x.as_py(), shingle_words) for x in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fp"])

    rows = docs.select(docs[id_col].cast("bigint").alias("doc_id"), text_of(docs, text_col).alias("text"))
    return rows.mapInArrow(hashed, "doc_id bigint, fp bigint")


def covering_masks(radius: int) -> list[int]:
    """The 2^(radius+1) - 1 masks; each keeps about half of the bits."""
    vectors = [b % ((1 << (radius + 1)) - 1) + 1 for b in range(BITS)]
    return [
        sum(1 << b for b, vector in enumerate(vectors) if (v & vector).bit_count() % 2)
        for v in range(1, 1 << (radius + 1))
    ]


def finer_masks(mask: int, radius: int) -> list[int]:
    """Masks that split a group further without losing a pair: the free bits are dealt
    into radius + 1 blocks, and a pair within the radius agrees in at least one."""
    free = [b for b in range(BITS) if not mask >> b & 1]
    return [mask | sum(1 << b for b in free[k :: radius + 1]) for k in range(radius + 1)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _links(radius: int):
    """Links inside each group of fingerprints: enough of them to connect all that are
    within the radius of each other, at most one less than the group has members."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = [], []
            for members in batch.column(0):
                fps = members.values.to_numpy(zero_copy_only=False).view(np.uint64)
                waiting = np.ones(len(fps), bool)
                while waiting.any():  # one search per connected part, nearest first
                    reached = [int(np.argmax(waiting))]
                    waiting[reached[0]] = False
                    while reached:
                        at = reached.pop()
                        near = np.flatnonzero(waiting & (np.bitwise_count(fps ^ fps[at]) <= radius))
                        waiting[near] = False
                        reached += near.tolist()
                        left.append(np.full(len(near), fps[at]))
                        right.append(fps[near])
            ends = [np.concatenate(x).view(np.int64) if x else np.array([], np.int64) for x in (left, right)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in ends], names=["a", "b"])

    return linked


def fingerprint_links(fps: DataFrame, radius: int = 4, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links (a, b) between distinct fingerprints ``fp`` that connect exactly those
    within ``radius`` bits of each other, directly or through others.

    Fingerprints are grouped by mask and masked value.  A group over ``group_rows`` is
    dealt into finer groups until all are small; once 2^free bits fit in a group it
    cannot be too large, so this ends."""
    spark = fps.sparkSession
    masks, links, old = covering_masks(radius), [], []
    rows = fps.select("fp", F.explode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask"))
    while True:
        rows = rows.withColumn("key", F.col("fp").bitwiseAND(F.col("mask")))
        sizes = stage_table(rows.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "group-sizes")
        small = rows.join(sizes.where(F.col("n") <= group_rows), ["mask", "key"]).groupBy("mask", "key").agg(F.collect_list("fp").alias("members"))
        links.append(stage_table(small.select("members").mapInArrow(_links(radius), "a bigint, b bigint").distinct(), "fingerprint-links"))
        large = sizes.where(F.col("n") > group_rows)
        used = [r[0] for r in large.select("mask").distinct().collect()]  # a few masks, not data
        if not used:
            drop_staged(sizes, *old)
            return links[0] if len(links) == 1 else stage_table(_union(links).distinct(), "fingerprint-links")
        finer = [(m, [_signed(x) for x in finer_masks(m % (1 << 64), radius)]) for m in used]
        finer = spark.createDataFrame(finer, "mask bigint, finer array<bigint>")
        split = rows.join(large.drop("n"), ["mask", "key"]).join(F.broadcast(finer), "mask")
        split = stage_table(split.select("fp", F.explode("finer").alias("mask")).distinct(), "split-groups")
        drop_staged(sizes, *old)
        old, rows = [split], split


def _union(tables: list[DataFrame]) -> DataFrame:
    first, *rest = tables
    for table in rest:
        first = first.unionAll(table)
    return first


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    Documents are linked when their fingerprints differ in at most ``radius`` bits;
    component_id is the smallest id reachable over links.  Texts without words have
    fingerprint zero and are linked like others; a null id is passed over as component
    id unless no other is reachable.  An empty table gives an empty result."""
    prints = stage_table(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    nodes = stage_table(prints.groupBy("fp").agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("n")), "distinct-fingerprints")
    links = fingerprint_links(nodes.select("fp"), radius)
    component = connected_components(links)  # node -> component, for linked fingerprints
    joined = nodes.join(component, nodes["fp"] == component["id"], "left").withColumn("part", F.coalesce("component", "fp"))
    lowest = joined.where("component is not null").groupBy("part").agg(F.min("node").alias("lowest"))
    labels = (
        joined.where("component is not null or n > 1").join(lowest, "part", "left")
        .select(F.col("fp").alias("_fp"), F.coalesce("lowest", "node").alias("lowest"))
    )
    labels = stage_table(labels, "fingerprint-labels")
    drop_staged(nodes, links)
    return prints.join(labels, prints["fp"] == labels["_fp"], "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), F.coalesce("lowest", "doc_id").alias("component_id")
    )
