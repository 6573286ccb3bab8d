"""Finding equal windows across all documents without moving the documents.

Tasks hash windows of the texts they read and send only hashes and positions to the task
that owns each range of hash values, packed into a few binary rows.  The owner decides
which windows matter, and their positions go back to the documents as runs.  A hash that
is frequent within one task is settled there, so only one of its windows is sent on."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Texts are hashed in slices of about this many bytes; a longer text is one slice.
SLICE_BYTES = 1 << 19
#: Windows that one owner compares.
OWNED_WINDOWS = 3 << 19

#: keys: hashes, ascending, or empty for windows that are settled; places: their
#: positions in the slice; firsts and ids: first position and id of the slice's documents.
ENTRIES = "shard int, keys binary, places binary, firsts binary, ids binary"

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x100000001B3


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit hashes over all others."""
    h = (h ^ (h >> np.uint64(32))) * _MULTIPLIER
    h = (h ^ (h >> np.uint64(29))) * _MULTIPLIER
    return h ^ (h >> np.uint64(32))


class Powers:
    """Powers of the hash base and of its inverse modulo 2^64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            steps = np.ones(n, np.uint64)
            steps[1:] = _BASE
            self.up = np.multiply.accumulate(steps)
            steps[1:] = pow(_BASE, -1, 1 << 64)
            self.down = np.multiply.accumulate(steps)
        return self.up, self.down


_POWERS = Powers()
_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each non-empty span data[start:end]; equal contents, equal hashes."""
    up, down = _POWERS.upto(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts])


def slices(batches: Iterator[pa.RecordBatch], text: int = 1) -> Iterator[pa.RecordBatch]:
    """Batches cut so that each has about SLICE_BYTES of text, or one long text."""
    for batch in batches:
        sizes = np.array([len(x.as_buffer() or b"") if x.is_valid else 0 for x in batch.column(text)])
        low, size = 0, 0
        for k, n in enumerate(sizes):
            if size and size + n > SLICE_BYTES:
                yield batch.slice(low, k - low)
                pa.default_memory_pool().release_unused()  # or it stays with the worker
                low, size = k, 0
            size += n
        if low < batch.num_rows:
            yield batch.slice(low)


def shard_bits(windows: int) -> int:
    """Leading hash bits that choose the owner, for an expected number of windows."""
    return max(2, (windows // OWNED_WINDOWS).bit_length())


def _planes(a: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second ones and so on, which compresses well
    when they are sorted or small."""
    return a.view(np.uint8).reshape(len(a), a.itemsize).T.tobytes()


def _numbers(data: bytes | memoryview, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def packed(keys: np.ndarray, places: np.ndarray, settled: np.ndarray, firsts: np.ndarray, ids: np.ndarray, bits: int, key_type: type) -> pa.RecordBatch:
    """One row per owner for a slice's windows.  ``keys`` must ascend; ``settled`` places
    travel without a key, to an owner chosen by the slice."""
    cuts = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
    rows = []
    if key_type is np.uint32:
        keys = ((keys << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)
    home = (_planes(firsts.astype(np.uint32)), _planes(ids.astype(np.int64)))
    for shard, (k, p) in enumerate(zip(np.split(keys, cuts), np.split(places.astype(np.uint32), cuts))):
        if len(k):
            rows.append((shard, _planes(k), _planes(p), *home))
    if len(settled):
        rows.append((int(ids[0]) % (1 << bits), b"", _planes(np.sort(settled).astype(np.uint32)), *home))
    kinds = [pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.binary()]
    columns = zip(*rows) if rows else [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["shard", "keys", "places", "firsts", "ids"])


#: Stretches of documents, packed by a hash of the document's id.
SPANS = "part int, ids binary, starts binary, ends binary"


def packed_spans(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, bits: int) -> pa.Table:
    """Spans of documents in at most 2^bits rows; the same document, the same part."""
    part = (mixed(ids.astype(np.int64).view(np.uint64)) >> np.uint64(64 - bits)).astype(np.int32)
    order = np.lexsort((starts, ids, part))
    cuts = np.flatnonzero(np.diff(part[order])) + 1
    groups = [g for g in np.split(order, cuts) if len(g)]
    blobs = [[_planes(column[g].astype(kind)) for g in groups] for column, kind in ((ids, np.int64), (starts, np.uint32), (ends, np.uint32))]
    columns = [pa.array([int(part[g[0]]) for g in groups], pa.int32()), *(pa.array(b, pa.binary()) for b in blobs)]
    return pa.Table.from_arrays(columns, names=["part", "ids", "starts", "ends"])


def owned(entries: DataFrame, wanted: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray], key_type: type, bits: int, before: int, after: int) -> DataFrame:
    """Packed spans around the windows that ``wanted(keys, ids, places)`` chooses among all
    windows with the same leading hash bits, and around the settled ones.  A window at p
    gives the span from p - before to p + after."""

    def decide(table: pa.Table) -> pa.Table:
        keys, ids, places, done = [], [], [], []
        for row in zip(*(table.column(c) for c in ("keys", "places", "firsts", "ids"))):
            key, place, first, id_ = (memoryview(x.as_buffer()) for x in row)
            at, firsts = _numbers(place, np.uint32), _numbers(first, np.uint32)
            doc = np.searchsorted(firsts, at, side="right") - 1
            found = _numbers(id_, np.int64)[doc], at - firsts[doc]
            if len(key):
                keys.append(_numbers(key, key_type))
                ids.append(found[0])
                places.append(found[1])
            else:
                done.append(found)
        if keys:
            k, i, p = np.concatenate(keys), np.concatenate(ids), np.concatenate(places)
            del keys, ids, places
            chosen = wanted(k, i, p)
            done.append((i[chosen], p[chosen]))
        found, at = (np.concatenate([d[k] for d in done]) for k in (0, 1))
        return packed_spans(found, np.maximum(at.astype(np.int64) - before, 0), at.astype(np.int64) + after, bits)

    return entries.groupBy("shard").applyInArrow(decide, SPANS)


def runs(spans: DataFrame) -> DataFrame:
    """Packed spans as separate runs, one row per document: doc_id, starts, ends.  Spans
    that overlap or touch are one run."""

    def merge(table: pa.Table) -> pa.Table:
        blobs = [[memoryview(x.as_buffer()) for x in table.column(c)] for c in ("ids", "starts", "ends")]
        ids, starts, ends = (np.concatenate([_numbers(b, kind) for b in column]) for column, kind in zip(blobs, (np.int64, np.uint32, np.uint32)))
        order = np.lexsort((starts, ids))
        ids, starts, ends = ids[order], starts[order].astype(np.int64), ends[order].astype(np.int64)
        new = np.r_[True, ids[1:] != ids[:-1]]
        lift = (np.cumsum(new) - 1) << 33  # keeps documents apart in the running maximum
        reach = np.maximum.accumulate(ends + lift)
        head = np.flatnonzero(np.r_[True, (starts + lift)[1:] > reach[:-1]])
        tail = np.r_[head[1:], len(ids)] - 1
        offsets = pa.array(np.searchsorted(head, np.r_[np.flatnonzero(new), len(ids)]).astype(np.int32))
        lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (starts[head], (reach - lift)[tail])]
        return pa.table({"doc_id": pa.array(ids[new]), "starts": lists[0], "ends": lists[1]})

    return spans.groupBy("part").applyInArrow(merge, "doc_id bigint, starts array<int>, ends array<int>")


def inside(batch: pa.RecordBatch, firsts: np.ndarray, sizes: np.ndarray, starts: int = 2, ends: int = 3) -> np.ndarray:
    """Which positions of a slice lie in the runs in two of its columns; null: none."""
    step = np.zeros(int(sizes.sum()) + 1, np.int32)
    for first, size, low, high in zip(firsts, sizes, batch.column(starts), batch.column(ends)):
        if low.is_valid:
            np.add.at(step, first + np.minimum(low.values.to_numpy(), size), 1)
            np.add.at(step, first + np.minimum(high.values.to_numpy(), size), -1)
    return np.cumsum(step[:-1]) > 0
