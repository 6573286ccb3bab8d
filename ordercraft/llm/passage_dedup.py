"""Removes passages of words that an earlier document already has.

Every document is cut into blocks of seven words that don't overlap, the anchors.  Any
passage of 13 words contains a whole anchor of the document it is copied from, so each
window of seven words, at any position, is looked up among the anchors.  Hits are then
extended: around them, whole 13-word windows are compared, and neighbouring ones join to
the longest repeats."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.llm import windows as W
from ordercraft.llm.tables import lookup_join, text_of
from ordercraft.session import drop_staged, stage_table

_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts, one after the other, and each text's number of
    words."""
    data = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
    edges = np.flatnonzero(_SPACE[data[1:]] != _SPACE[data[:-1]]) + 1
    starts, ends = edges[::2], edges[1::2]
    limits = np.cumsum([1] + [len(t) + 1 for t in texts])
    return W.span_hashes(data, starts, ends), np.diff(np.searchsorted(starts, limits))


def window_hashes(words: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``length`` words within one text, and their positions."""
    n = len(words) - length + 1
    if n <= 0:
        return np.array([], np.uint64), np.array([], np.int64)
    total = words[:n].copy()
    for k in range(1, length):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[k : k + n]
    left = np.repeat(np.cumsum(sizes), sizes)[:n] - np.arange(n)
    places = np.flatnonzero(left >= length)
    return W.mixed(total[places]), places


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index of each run of equal keys, and the run of every index."""
    new = np.r_[True, keys[1:] != keys[:-1]]
    return np.flatnonzero(new), np.cumsum(new) - 1


def _probes(docs: DataFrame, block: int, bits: int) -> DataFrame:
    """All windows of ``block`` words.  Where documents of one slice share a window, all
    of its places are candidates; one of them, an anchor if there is any, is sent on."""

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            words, sizes = word_hashes([x.encode("utf-8", "surrogatepass") for x in batch.column(1).to_pylist()])
            keys, places = window_hashes(words, sizes, block)
            if not len(keys):
                continue
            firsts = np.cumsum(sizes) - sizes
            doc = np.searchsorted(firsts, places, side="right") - 1
            anchor = (places - firsts[doc]) % block == 0
            order = np.argsort(keys, kind="stable")
            keys, places, doc, anchor = keys[order], places[order], doc[order], anchor[order]
            heads, group = _groups(keys)
            shared = (np.minimum.reduceat(doc, heads) != np.maximum.reduceat(doc, heads))[group]
            # of a shared window, the first anchor goes on, or else the first place
            rank = np.where(anchor, np.arange(len(keys)), np.arange(len(keys)) + len(keys))
            chosen = np.minimum.reduceat(rank, heads)[group] % len(keys) == np.arange(len(keys))
            sent = ~shared | chosen
            yield W.packed(keys[sent], places[sent], places[shared], firsts, batch.column(0).to_numpy(), bits, np.uint32)

    return docs.select("doc_id", "text").mapInArrow(probe, W.ENTRIES)


def _hit_anchors(block: int):
    def wanted(keys: np.ndarray, ids: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Windows that also occur in another document and are an anchor somewhere."""
        order = np.argsort(keys, kind="stable")
        heads, group = _groups(keys[order])
        doc, anchor = ids[order], places[order] % block == 0
        hit = (np.minimum.reduceat(doc, heads) != np.maximum.reduceat(doc, heads)) & np.logical_or.reduceat(anchor, heads)
        return order[hit[group]]

    return wanted


def _later(keys: np.ndarray, ids: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Windows that a document with a smaller id has, too."""
    order = np.argsort(keys, kind="stable")
    heads, group = _groups(keys[order])
    return order[ids[order] > np.minimum.reduceat(ids[order], heads)[group]]


def _extended(docs: DataFrame, length: int, bits: int) -> DataFrame:
    """Windows of ``length`` words that start in the runs of each document.  Of a window
    that a slice has in several documents, only those in the smallest id are sent on."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            words, sizes = word_hashes([x.encode("utf-8", "surrogatepass") for x in batch.column(1).to_pylist()])
            keys, places = window_hashes(words, sizes, length)
            firsts = np.cumsum(sizes) - sizes
            near = W.inside(batch, firsts, sizes)[places] if len(places) else np.array([], bool)
            keys, places = keys[near], places[near]
            if not len(keys):
                continue
            ids = batch.column(0).to_numpy()
            order = np.argsort(keys, kind="stable")
            keys, places = keys[order], places[order]
            heads, group = _groups(keys)
            own = ids[np.searchsorted(firsts, places, side="right") - 1]
            first = own == np.minimum.reduceat(own, heads)[group]
            yield W.packed(keys[first], places[first], places[~first], firsts, ids, bits, np.uint64)

    return docs.select("doc_id", "text", "starts", "ends").mapInArrow(extend, W.ENTRIES)


def repeated_passages(docs: DataFrame, length: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of words to remove: doc_id, starts, ends (word positions, end exclusive).

    A word is in a run when a window of ``length`` words around it also starts in a
    document with a smaller id.  Documents without such words have no row."""
    block = (length + 1) // 2
    rows = docs.where(docs[id_col].isNotNull()).select(docs[id_col].cast("bigint").alias("doc_id"), text_of(docs, text_col).alias("text"))
    bits = W.shard_bits((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 6)
    hits = W.owned(_probes(rows, block, bits), _hit_anchors(block), np.uint32, bits, before=length - block, after=1)
    near = stage_table(W.runs(hits).withColumnRenamed("doc_id", "_id"), "anchor-hits")
    close = lookup_join(rows, near, rows["doc_id"] == near["_id"], "inner")
    later = W.owned(_extended(close, length, bits), _later, np.uint64, bits, before=0, after=length)
    found = stage_table(W.runs(later), "repeated-passages")
    drop_staged(near)
    return found


def remove_repeated_passages(docs: DataFrame, length: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and kept_text, its remaining words
    joined by single spaces.

    Ids tell documents apart: rows that repeat an id and text get the same result, and a
    document without an id loses nothing.  Null text has no words."""
    found = repeated_passages(docs, length, id_col, text_col).withColumnRenamed("doc_id", "_id")
    rows = docs.select(docs[id_col].cast("bigint").alias("doc_id"), text_of(docs, text_col).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            out = []
            for text, starts, ends in zip(*(batch.column(k) for k in (1, 2, 3))):
                words = text.as_py().encode("utf-8", "surrogatepass").split()
                kept = words
                if starts.is_valid:
                    kept, at = [], 0
                    for low, high in zip(starts.as_py(), ends.as_py()):
                        kept += words[at:low]
                        at = high
                    kept += words[at:]
                out.append((len(words), len(words) - len(kept), b" ".join(kept)))
            n, removed, kept = zip(*out)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept_text"])

    joined = lookup_join(rows, found, rows["doc_id"] == found["_id"]).select("doc_id", "text", "starts", "ends")
    return joined.mapInArrow(cut, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")
