"""Removes bytes that repeat an earlier passage of 100 bytes or more, with suffix arrays.

A suffix array needs all occurrences of a passage in one place, but not the whole corpus.
Every window of 100 bytes has one anchor: the 20 bytes in it with the smallest hash.
Equal windows have equal anchors, so the windows around one anchor meet in one task.
Only anchors that occur more than once are sent, with the text around them, and equal
surroundings are settled at once; what remains, passages that agree in part, goes into the
suffix array, whose maximal repeats give all occurrences of each repeated passage."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.llm import windows as W
from ordercraft.llm.suffix_arrays import SuffixArray
from ordercraft.llm.tables import lookup_join, text_of, without
from ordercraft.session import drop_staged, stage_table

ANCHOR = 20
_LOW = np.uint64(0xFFFFFFFF)


def anchors(data: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all windows of ``length`` bytes inside one text: hash of each anchor, and
    the first and last window start that it belongs to (positions in ``data``)."""
    n = len(data) - ANCHOR + 1
    width = length - ANCHOR + 1
    if n < width:
        return np.array([], np.uint64), np.array([], np.int64), np.array([], np.int64)
    at = np.arange(n)
    hashes = W.span_hashes(data, at, at + ANCHOR)
    best, span = (hashes & ~_LOW) | at.astype(np.uint64), 1  # leftmost among equals
    while 2 * span <= width:
        best, span = np.minimum(best[:-span], best[span:]), 2 * span
    count = n - width + 1
    best = np.minimum(best[:count], best[width - span : width - span + count])
    left = np.repeat(np.cumsum(sizes), sizes)[:count] - np.arange(count)
    starts = np.flatnonzero(left >= length)
    chosen = (best[starts] & _LOW).astype(np.int64)
    new = np.r_[True, (chosen[1:] != chosen[:-1]) | (starts[1:] != starts[:-1] + 1)] if len(starts) else np.array([], bool)
    heads = np.flatnonzero(new)
    # Chosen hashes are small ones; mixed again, they spread evenly over their owners.
    return W.mixed(hashes[chosen[heads]]), starts[heads], starts[np.r_[heads[1:], len(starts)] - 1]


def _slice_data(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    texts = [x.encode("utf-8", "surrogatepass") for x in batch.column(1).to_pylist()]
    sizes = np.array([len(t) for t in texts], np.int64)
    return np.frombuffer(b"".join(texts), np.uint8), sizes, np.cumsum(sizes) - sizes


def _runs_of(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and size of each run of equal keys."""
    heads = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.array([], np.int64)
    return heads, np.diff(np.r_[heads, len(keys)])


def _anchor_entries(docs: DataFrame, length: int, bits: int) -> DataFrame:
    """Every anchor; one that a slice has several times is settled there and sent once."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            data, sizes, firsts = _slice_data(batch)
            keys, low, _ = anchors(data, sizes, length)
            if len(keys):
                order = np.argsort(keys, kind="stable")
                keys, low = keys[order], low[order]
                heads, n = _runs_of(keys)
                yield W.packed(keys[heads], low[heads], low[np.repeat(n > 1, n)], firsts, batch.column(0).to_numpy(), bits, np.uint32)

    return docs.select("doc_id", "text").mapInArrow(entries, W.ENTRIES)


def _repeated(keys: np.ndarray, ids: np.ndarray, places: np.ndarray) -> np.ndarray:
    order = np.argsort(keys, kind="stable")
    _, n = _runs_of(keys[order])
    return order[np.repeat(n > 1, n)]


SURROUNDINGS = "shard int, keys binary, ids binary, places binary, sizes binary, texts binary, spans binary"


def _surroundings(docs: DataFrame, length: int, bits: int) -> DataFrame:
    """For each anchor in the documents' runs, the text of all its windows.  Where a slice
    has the same text several times, the first goes on and the others are settled."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            data, sizes, firsts = _slice_data(batch)
            keys, low, high = anchors(data, sizes, length)
            near = W.inside(batch, firsts, sizes)[low] if len(low) else np.array([], bool)
            keys, low, high = keys[near], low[near], high[near] + length
            if not len(keys):
                continue
            doc = np.searchsorted(firsts, low, side="right") - 1
            ids, places = batch.column(0).to_numpy()[doc], low - firsts[doc]
            same = W.span_hashes(data, low, high)
            order = np.lexsort((places, ids, same))
            heads, _ = _runs_of(same[order])
            later = np.ones(len(order), bool)
            later[heads] = False
            rows = [(int(ids[0]) % (1 << bits), *[b""] * 5, _pack_spans(ids, places, high - low, order[later]))] if later.any() else []
            first = order[heads]
            owner = (keys[first] >> np.uint64(64 - bits)).astype(np.int64)
            first = first[np.argsort(owner, kind="stable")]
            owner = np.sort(owner)
            heads, n = _runs_of(owner)
            raw = data.tobytes()
            for head, count in zip(heads.tolist(), n.tolist()):
                part = first[head : head + count]
                texts = b"".join([raw[a:b] for a, b in zip(low[part].tolist(), high[part].tolist())])
                rows.append((int(owner[head]), keys[part].tobytes(), ids[part].tobytes(), places[part].tobytes(), (high - low)[part].tobytes(), texts, b""))
            names = [c.split()[0] for c in SURROUNDINGS.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if k == 0 else pa.binary()) for k, c in enumerate(zip(*rows))], names=names)

    return docs.select("doc_id", "text", "starts", "ends").mapInArrow(cut, SURROUNDINGS)


def _pack_spans(ids: np.ndarray, places: np.ndarray, sizes: np.ndarray, chosen: np.ndarray) -> bytes:
    return np.column_stack([ids[chosen], places[chosen], sizes[chosen]]).astype(np.int64).tobytes()


def later_repeats(texts: list[bytes], ids: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """(id, place, size) of occurrences of maximal repeats, without the earliest of each,
    for pieces of text that begin at ``places`` in the documents ``ids``.

    Longer repeats come first, so an occurrence that is not the earliest is reported once,
    with its longest repeat, and passed over in the shorter ones around it."""
    suffixes = SuffixArray(texts, length)
    where = places[suffixes.text] + suffixes.order - suffixes.firsts[suffixes.text]
    owner = ids[suffixes.text]
    order = np.lexsort((where, owner))
    rank = np.empty(len(where), np.int64)
    rank[order] = np.arange(len(where))
    rank = rank.tolist()
    following = list(range(len(rank) + 1))  # the next suffix that is still open
    sizes = np.zeros(len(rank), np.int64)

    def next_open(k: int) -> int:
        while following[k] != k:
            following[k] = following[following[k]]
            k = following[k]
        return k

    for size, low, high in suffixes.maximal_repeats(length):
        best = k = next_open(low)
        while (k := next_open(k + 1)) < high:
            later = k if rank[k] > rank[best] else best
            best = best if later == k else k
            sizes[later], following[later] = size, later + 1
    found = sizes > 0
    return np.column_stack([owner[found], where[found], sizes[found]])


def _repeats(surroundings: DataFrame, length: int, bits: int) -> DataFrame:
    """Packed spans to remove."""

    def decide(table: pa.Table) -> pa.Table:
        def column(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join([x.as_buffer() for x in table.column(name)]), kind)

        keys, ids, places, sizes = (column(name, kind) for name, kind in (("keys", np.uint64), ("ids", np.int64), ("places", np.int64), ("sizes", np.int64)))
        done = [column("spans", np.int64).reshape(-1, 3)]
        texts = column("texts", np.uint8).tobytes()
        if len(keys):
            ends = np.cumsum(sizes)
            pieces = np.array([texts[b - n : b] for b, n in zip(ends.tolist(), sizes.tolist())], object)
            number: dict[bytes, int] = {}
            same = np.array([number.setdefault(p, len(number)) for p in pieces])
            order = np.lexsort((places, ids, same))
            heads, _ = _runs_of(same[order])
            later = np.ones(len(order), bool)
            later[heads] = False
            later, first = order[later], order[heads]
            done.append(np.column_stack([ids[later], places[later], sizes[later]]))
            # Only anchors with different surroundings are left to compare.
            first = first[np.argsort(keys[first], kind="stable")]
            heads, n = _runs_of(keys[first])
            first = first[np.repeat(n > 1, n)]
            # The suffix array takes a few megabytes at a time, never parting an anchor.
            heads, _ = _runs_of(keys[first])
            load = np.cumsum(sizes[first])[np.r_[heads[1:], len(first)] - 1] // W.SLICE_BYTES if len(first) else np.array([])
            cuts = heads[1:][load[1:] != load[:-1]] if len(heads) > 1 else []
            for part in np.split(first, cuts):
                if len(part):
                    done.append(later_repeats(pieces[part].tolist(), ids[part], places[part], length))
        ids, starts, sizes = np.concatenate(done).T
        return W.packed_spans(ids, starts, starts + sizes, bits)

    return surroundings.groupBy("shard").applyInArrow(decide, W.SPANS)


def repeated_bytes(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of bytes to remove: doc_id, starts, ends (end exclusive)."""
    rows = docs.where(docs[id_col].isNotNull()).select(docs[id_col].cast("bigint").alias("doc_id"), text_of(docs, text_col).alias("text"))
    # Whole copies of an earlier document are settled by their digest.
    digests = stage_table(rows.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), F.octet_length("text").cast("bigint").alias("n")), "digests")
    total = digests.agg(F.sum("n")).first()[0] or 0
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copies = digests.join(first, "digest").where(F.col("doc_id") > F.col("first")).select("doc_id", "n")
    copies = stage_table(copies, "whole-copies")
    rest = without(rows, copies.select("doc_id"))

    bits = W.shard_bits(total // 40)
    found = W.owned(_anchor_entries(rest, length, bits), _repeated, np.uint32, bits, before=0, after=length - ANCHOR + 1)
    near = stage_table(W.runs(found).withColumnRenamed("doc_id", "_id"), "repeated-anchors")
    close = lookup_join(rest, near, rest["doc_id"] == near["_id"], "inner")
    bits = W.shard_bits(total // 8)
    parts = W.runs(_repeats(_surroundings(close, length, bits), length, bits))
    size = F.col("n").cast("int")
    whole = copies.where(F.col("n") >= length).select("doc_id", F.array(F.lit(0)).alias("starts"), F.array(size).alias("ends"))
    result = stage_table(parts.unionAll(whole), "repeated-bytes")
    drop_staged(digests, copies, near)
    return result


def remove_repeated_bytes(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and kept, the remaining
    bytes (binary: a repeat can end inside a character).

    A byte goes when a string of ``length`` bytes around it also starts earlier: in a
    document with a smaller id, or before in the same one.  Null text counts as empty; a
    document without an id loses nothing."""
    found = repeated_bytes(docs, length, id_col, text_col).withColumnRenamed("doc_id", "_id")
    rows = docs.select(docs[id_col].cast("bigint").alias("doc_id"), text_of(docs, text_col).alias("text"))
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            out = []
            for text, starts, ends in zip(*(batch.column(k) for k in (1, 2, 3))):
                data = text.as_py().encode("utf-8", "surrogatepass")
                parts, at = [], 0
                for low, high in zip(starts.as_py() or (), ends.as_py() or ()):
                    parts.append(data[at:low])
                    at = high
                kept = b"".join([*parts, data[at:]])
                out.append((len(data), len(data) - len(kept), len(parts), kept))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(zip(*out), kinds))], names=names)

    joined = lookup_join(rows, found, rows["doc_id"] == found["_id"]).select("doc_id", "text", "starts", "ends")
    return joined.mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
