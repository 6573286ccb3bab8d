"""Text quality by the perplexity of a word model with interpolated modified Kneser-Ney
smoothing.

The model is trained on all trusted documents and has an open vocabulary: it counts every
word and every pair of neighbouring words, and a word that it doesn't know costs what is
left for unseen words.  A text's end is a word too, and stands before its first one.

The cost of a text is a sum over its words and pairs.  Each known word and pair has a
*gain*: the bits that it saves against words and pairs that aren't known.  Gains stay in
tables that grow with the corpus, spread by a hash; texts send the hashes of their words
and pairs there and get back sums.  Only the most frequent ones, whose number is bounded,
are held by every task.

A trusted document is scored as if it hadn't been trained on: what it shares with no other
trusted text counts as unknown.  A document is rejected when its perplexity is above that
of nearly all trusted documents of its language and length.  A low one never speaks against
a document: copies of trusted text have it."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercraft.llm.tables import lookup_join, text_of, without
from ordercraft.llm.windows import mixed, shard_bits, slices, span_hashes
from ordercraft.session import drop_staged, freed_shuffles, stage_table

#: The word that stands for both ends of a text.
EDGE = 0
#: Words and pairs that make up at least this share of all are held by every task.
FREQUENT = 1 / (1 << 20)
#: Words or pairs that a task gathers before it sends them on.
GATHERED = 1 << 20
#: Documents are scored in so many passes, as the hashes of their words and pairs take about
#: as much disk space as the documents.
PASSES = 2
#: Share of trusted documents beyond the threshold, and the margin beyond it, as a
#: share of the threshold's distance from the median.
TAIL, MARGIN = 0.002, 0.25
#: Few trusted documents say little of how much good text varies.  So the threshold moves
#: out by UNSURE, as a share of the median, times STEADY / (STEADY + their number).
UNSURE, STEADY = 0.15, 20
#: Bands of length, each four times as long as the one before; the last has no end.
BANDS = 8
#: Thresholds are found among costs rounded to this many decimals.
COST_DECIMALS = 3


def _blob(a: np.ndarray) -> bytes:
    """Numbers as compressed bytes: all first bytes, then all second ones and so on."""
    planes = np.ascontiguousarray(a.view(np.uint8).reshape(len(a), a.itemsize).T)
    return len(a).to_bytes(4, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _numbers(blob: pa.Scalar, kind: type) -> np.ndarray:
    data, size = memoryview(blob.as_buffer()), np.dtype(kind).itemsize
    n = int.from_bytes(data[:4], "little")
    planes = np.frombuffer(pa.decompress(data[4:], n * size, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).view(kind).ravel()


def _steps(keys: np.ndarray) -> bytes:
    """Ascending keys as their differences."""
    return _blob(np.diff(keys, prepend=keys.dtype.type(0)))


def _keys(blob: pa.Scalar, kind: type) -> np.ndarray:
    return np.cumsum(_numbers(blob, kind), dtype=kind)


def _cells(hashes: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The stretch of ascending ``hashes`` that belongs to each owner."""
    cuts = np.searchsorted(hashes, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
    for shard, (low, high) in enumerate(zip([0, *cuts], [*cuts, len(hashes)])):
        if high > low:
            yield shard, slice(low, high)


def _short(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The 32 bits after those that choose the owner."""
    return ((hashes << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)


def pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (before.astype(np.uint64) << np.uint64(32)) | words.astype(np.uint64)


def pair_hashes(pairs: np.ndarray) -> np.ndarray:
    return mixed(mixed(pairs) + np.uint64(1))


def word_hashes(words: np.ndarray) -> np.ndarray:
    return mixed(mixed(words.astype(np.uint64)) + np.uint64(2))


def word_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every word of the texts as a 32-bit hash, the one before it, and the number of its
    text.  Each text that has words ends with :data:`EDGE`, which also stands before its
    first word."""
    parts = [t.as_buffer() for t in texts]
    data = np.frombuffer(b" ".join([*parts, b""]), np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    change = np.flatnonzero(np.diff(space, prepend=True, append=True))
    starts, ends = change[::2], change[1::2]
    words = np.maximum(span_hashes(data, starts, ends) >> np.uint64(32), np.uint64(1)).astype(np.uint32)
    text = np.searchsorted(np.cumsum([len(p) + 1 for p in parts]), starts, side="right")
    last = np.flatnonzero(np.diff(text, append=-1)) + 1
    words, text = np.insert(words, last, EDGE), np.insert(text, last, text[last - 1])
    return np.r_[np.uint32(EDGE), words[:-1]].astype(np.uint32), words, text


def pair_counts(texts: DataFrame, bits: int) -> DataFrame:
    """(before, word, n): how often each pair of neighbours occurs in the one text column
    of ``texts``.  Tasks add up their own pairs first and send them on packed."""

    def pack(found: list[np.ndarray]) -> pa.RecordBatch:
        pairs, n = np.unique(np.concatenate(found), return_counts=True)
        hashes = pair_hashes(pairs)
        order = np.argsort(hashes)
        rows = []
        for shard, cell in _cells(hashes[order], bits):
            own = np.sort(order[cell])  # the pairs themselves ascend again
            rows.append((shard, _steps(pairs[own]), _blob(n[own].astype(np.uint32))))
        columns = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int32(), pa.binary(), pa.binary()))], names=["shard", "pairs", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for part in slices(batches, text=0):
            before, words, _ = word_pairs(part.column(0))
            found.append(pair_keys(before, words))
            size += len(words)
            if size >= GATHERED:
                yield pack(found)
                found, size = [], 0
        if size:
            yield pack(found)

    def add(table: pa.Table) -> pa.Table:
        pairs = np.concatenate([_keys(x, np.uint64) for x in table.column("pairs")])
        n = np.concatenate([_numbers(x, np.uint32) for x in table.column("n")])
        order = np.argsort(pairs, kind="stable")
        pairs, n = pairs[order], n[order].astype(np.int64)
        first = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]])
        pairs = pairs[first]
        return pa.table({"before": (pairs >> np.uint64(32)).astype(np.int64), "word": (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64), "n": np.add.reduceat(n, first)})

    packed = texts.mapInArrow(count, "shard int, pairs binary, n binary")
    return packed.groupBy("shard").applyInArrow(add, "before bigint, word bigint, n bigint")


def _discount(counts: DataFrame) -> Column:
    """What is taken off a count ``n``, from the counts of counts: one value each for what
    was seen once, twice and more often."""
    seen = {r[0]: r[1] for r in counts.where("n <= 4").groupBy("n").agg(F.count(F.lit(1))).collect()}
    n1, n2, n3, n4 = (seen.get(k, 0) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    raw = [1 - 2 * y * n2 / n1 if n1 else 0.5, 2 - 3 * y * n3 / n2 if n2 else 1.0, 3 - 4 * y * n4 / n3 if n3 else 1.5]
    d1, d2, d3 = (min(max(x, 0.1), k) for x, k in zip(raw, (0.9, 1.8, 2.7)))
    return F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)


def train(trusted: DataFrame, text_col: str = "text", bits: int = 2) -> tuple[DataFrame, float, tuple[DataFrame, ...]]:
    """The model's gains, (before, word, gain, n, share), the bits that an unknown word costs,
    and the staged tables that the gains are computed from.

    ``before`` is null for the gain of a single word: what it saves against an unknown
    word, less what it costs to leave the pairs that it begins.  A pair's gain is what it
    saves against the same two words as a pair that isn't known.  ``n`` is how often the
    word or pair occurs in the trusted text, ``share`` how much of it that is.

    Pairs use how often they occur; words use how many different words they follow."""
    pairs = stage_table(pair_counts(trusted.select(text_of(trusted, text_col)), bits), "pair-counts")
    left = F.sum(_discount(pairs)).alias("left")
    begun = pairs.groupBy(F.col("before").alias("word")).agg(F.sum("n").alias("total"), left)
    followed = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    known = stage_table(followed.join(begun, "word"), "word-counts")  # a text's words all begin a pair and end one
    off = _discount(known)
    size, pair_types, text_size, taken = known.agg(F.count(F.lit(1)), F.sum("n"), F.sum("total"), F.sum(off)).first()
    if not size:
        return pairs.selectExpr("before", "word", "0f AS gain", "n", "0d AS share"), 1.0, (pairs, known)
    unknown = taken / pair_types / (size + 1)
    words = stage_table(known.select("word", "total", "left", ((F.col("n") - off) / pair_types + unknown).alias("p")), "words")
    single = words.select(
        F.lit(None).cast("bigint").alias("before"), "word",
        F.log2(F.col("p") / unknown * F.col("left") / F.col("total")).cast("float").alias("gain"),
        F.col("total").alias("n"), (F.col("total") / text_size).alias("share"),
    )
    begins, ends = F.col("before") == F.col("_first"), F.col("word") == F.col("_second")
    first, second = words.selectExpr("word AS _first", "left", "total"), words.selectExpr("word AS _second", "p", "total")
    # Most pairs are of frequent words, whose number is bounded; only the others are shuffled.
    common = F.col("total") >= FREQUENT * text_size
    near = pairs.join(F.broadcast(first.where(common).drop("total")), begins, "left").join(F.broadcast(second.where(common).drop("total")), ends, "left")
    settled = F.col("left").isNotNull() & F.col("p").isNotNull()
    rare = near.where(~settled).select(*pairs.columns).join(first.drop("total"), begins).join(second.drop("total"), ends)
    both = near.where(settled).select(*pairs.columns, "left", "p").unionByName(rare.select(*pairs.columns, "left", "p"))
    gain = F.log2(1 + (F.col("n") - _discount(pairs)) / (F.col("left") * F.col("p")))
    gains = both.select("before", "word", gain.cast("float").alias("gain"), "n", (F.col("n") / text_size).alias("share"))
    return single.unionByName(gains), -float(np.log2(unknown)), (pairs, known, words)


def _gain_hashes(before: pa.Array, word: pa.Array) -> np.ndarray:
    words = word.to_numpy(zero_copy_only=False).astype(np.uint64)
    pairs = pair_keys(before.fill_null(0).to_numpy(zero_copy_only=False), words)
    return np.where(before.is_null().to_numpy(zero_copy_only=False), word_hashes(words), pair_hashes(pairs))


def _saved(at: np.ndarray, text: np.ndarray, own: np.ndarray, gain: np.ndarray, n: np.ndarray, size: int) -> np.ndarray:
    """Bits saved in each of ``size`` texts by the gains found ``at`` these places.  Where the
    text was trained on (``own``), its own share of the word's or pair's occurrences is taken
    out of the gain."""
    gains = gain[at].astype(np.float64)
    mine = np.flatnonzero(own)
    _, which, times = np.unique((at[mine].astype(np.int64) << 32) | text[mine], return_inverse=True, return_counts=True)
    others = 1 - np.minimum(times[which] / n[at[mine]], 1)
    gains[mine] = np.log2(1 + (np.exp2(gains[mine]) - 1) * others)
    return np.bincount(text, gains, size)


def _packed_gains(gains: DataFrame, bits: int) -> DataFrame:
    """(shard, keys, gains, n): the gains by their owner."""

    def pack(found: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(found).combine_chunks().to_batches()[0]
        hashes = _gain_hashes(table.column(0), table.column(1))
        order = np.argsort(hashes)
        hashes, gain = hashes[order], table.column(2).to_numpy()[order].astype(np.float16)
        n = np.minimum(table.column(3).to_numpy()[order], 65535).astype(np.uint16)
        rows = [(shard, _steps(_short(hashes[cell], bits)), _blob(gain[cell]), _blob(n[cell])) for shard, cell in _cells(hashes, bits)]
        kinds = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["shard", "keys", "gains", "n"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            if batch.num_rows:
                found.append(batch)
                size += batch.num_rows
            if size >= GATHERED:
                yield pack(found)
                found, size = [], 0
        if size:
            yield pack(found)

    return gains.select("before", "word", "gain", "n").mapInArrow(gather, "shard int, keys binary, gains binary, n binary")


#: What is known of a slice's documents before the owners' sums are there.
_HEAD = pa.schema([("doc_id", pa.int64()), ("lang", pa.string()), ("trusted", pa.bool_()), ("n_words", pa.int64()), ("cost", pa.float64())])


def surprise(docs: DataFrame, top: pa.Table, owned: DataFrame, unknown: float, bits: int) -> DataFrame:
    """doc_id, lang, trusted, n_words and bits: the mean cost of a word, the text's end
    included; null if there is none.  The document's perplexity is 2^bits.  ``docs`` has
    doc_id, lang, trusted and text.

    Tasks settle frequent words and pairs themselves, by the gains in ``top``.  The others go
    to the owners of their hashes in ``owned``, which send back one sum per document."""
    hashes = _gain_hashes(*(pa.concat_arrays(top.column(c).chunks) if top.num_rows else pa.array([], pa.int64()) for c in (0, 1)))
    order = np.argsort(hashes)
    shared = docs.sparkSession.sparkContext.broadcast((hashes[order], top.column(2).to_numpy()[order], top.column(3).to_numpy()[order]))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, gain, times = shared.value
        for number, part in enumerate(slices(batches, text=3)):
            before, words, text = word_pairs(part.column(3))
            trusted = part.column(2).to_numpy(zero_copy_only=False)
            n = np.bincount(text, minlength=part.num_rows)
            keys, text = np.concatenate([word_hashes(words), pair_hashes(pair_keys(before, words))]), np.tile(text, 2)
            order = np.argsort(keys)
            keys, text = keys[order], text[order]
            saved = np.zeros(part.num_rows)
            if len(frequent):
                at = np.minimum(np.searchsorted(frequent, keys), len(frequent) - 1)
                here = frequent[at] == keys
                saved = _saved(at[here], text[here], trusted[text[here]], gain, times, part.num_rows)
                keys, text = keys[~here], text[~here]
            head = pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(np.maximum(n - 1, 0)), pa.array(n * unknown - saved)], schema=_HEAD)
            slice_id = (TaskContext.get().partitionId() << 32) + number
            rows = [(slice_id % (1 << bits), slice_id, part.num_rows, None, None, head.serialize().to_pybytes())]
            for shard, cell in _cells(keys, bits):
                rows.append((shard, slice_id, part.num_rows, _steps(_short(keys[cell], bits)), _blob((text[cell] * 2 + trusted[text[cell]]).astype(np.uint32)), None))
            kinds = (pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["shard", "slice", "size", "keys", "texts", "head"])

    def look_up(sent: pa.Table, owned: pa.Table) -> pa.Table:
        keys = np.concatenate([np.zeros(0, np.uint32), *(_keys(x, np.uint32) for x in owned.column("keys"))])
        gain = np.concatenate([np.zeros(0, np.float16), *(_numbers(x, np.float16) for x in owned.column("gains"))])
        times = np.concatenate([np.zeros(0, np.uint16), *(_numbers(x, np.uint16) for x in owned.column("n"))])
        order = np.argsort(keys)
        keys, gain, times = keys[order], gain[order], times[order]
        found = []
        for slice_id, size, wanted, texts, head in zip(*(sent.column(c) for c in ("slice", "size", "keys", "texts", "head"))):
            if head.is_valid:
                found.append((slice_id.as_py(), None, head.as_py()))
            elif len(keys):
                own = _keys(wanted, np.uint32)
                at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
                here = keys[at] == own
                text = _numbers(texts, np.uint32)[here]
                saved = _saved(at[here], text >> 1, text & 1 > 0, gain, times, size.as_py())
                found.append((slice_id.as_py(), _blob(saved.astype(np.float32)), None))
        columns = zip(*found) if found else [[]] * 3
        return pa.table([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.binary(), pa.binary()))], names=["slice", "saved", "head"])

    def total(table: pa.Table) -> pa.Table:
        head = next(pa.ipc.read_record_batch(pa.py_buffer(h.as_py()), _HEAD) for h in table.column("head") if h.is_valid)
        cost = head.column("cost").to_numpy().copy()
        for saved in table.column("saved"):
            if saved.is_valid:
                cost -= _numbers(saved, np.float32)
        n = head.column("n_words").to_numpy()
        mean = pa.array(cost / (n + 1), mask=n == 0)
        return pa.table([*head.columns[:4], mean], names=["doc_id", "lang", "trusted", "n_words", "bits"])

    sent = docs.select("doc_id", "lang", "trusted", "text").mapInArrow(send, "shard int, slice bigint, size int, keys binary, texts binary, head binary")
    sums = sent.groupBy("shard").cogroup(owned.groupBy("shard")).applyInArrow(look_up, "slice bigint, saved binary, head binary")
    return sums.groupBy("slice").applyInArrow(total, "doc_id bigint, lang string, trusted boolean, n_words bigint, bits double")


def _length_band() -> Column:
    """Documents are compared with trusted ones of similar length: factors of four."""
    return F.least(F.floor(F.log2(F.greatest("n_words", F.lit(1))) / 2), F.lit(BANDS - 1)).cast("int")


def _limit(counts: pd.DataFrame, tail: float, margin: float) -> float:
    n = counts.groupby("bits")["n"].sum()
    middle, high = n.index[np.searchsorted(n.cumsum() / n.sum(), (0.5, 1 - tail))]
    room = 10.0**-COST_DECIMALS + UNSURE * middle * STEADY / (STEADY + n.sum())
    return high + (high - middle) * margin + room


def thresholds(known: DataFrame, tail: float = TAIL, margin: float = MARGIN) -> DataFrame:
    """(limit_lang, limit_band, high) for every band of each language in ``known``,
    the scores of trusted documents.

    They come from the language's trusted documents of that length, or of the nearest
    lengths that have any.  The fewer there are, the higher is the threshold; no number of them
    turns the filter on or off."""
    costs = F.round("bits", COST_DECIMALS).alias("bits")
    counts = known.groupBy("lang", "band", costs).agg(F.count(F.lit(1)).alias("n"))

    def of_language(own: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for band in range(BANDS):
            away = (own["band"] - band).abs()
            rows.append((own["lang"].iloc[0], band, _limit(own[away == away.min()], tail, margin)))
        return pd.DataFrame(rows, columns=["limit_lang", "limit_band", "high"])

    return counts.groupBy("lang").applyInPandas(of_language, "limit_lang string, limit_band int, high double")


def ngram_quality(docs: DataFrame, labels: DataFrame, tail: float = TAIL, margin: float = MARGIN, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per document: doc_id, lang, n_words, perplexity, high, kept.

    Trusted documents are those with quality 1 and toxic 0 in ``labels``.  ``high`` is
    the language's threshold (:func:`thresholds`) for documents of this length; a document
    stays if its perplexity isn't above it, if it is empty or if its language has no trusted
    documents.  Null text counts as empty."""
    good = stage_table(labels.where("quality = 1 and toxic = 0").select(F.col("doc_id").alias("_trusted_id")).distinct(), "trusted-ids")
    rows = docs.select(docs[id_col].cast("bigint").alias("doc_id"), docs[lang_col].cast("string").alias("lang"), text_of(docs, text_col).alias("text"))
    rows = lookup_join(rows, good, rows["doc_id"] == good["_trusted_id"]).withColumn("trusted", F.col("_trusted_id").isNotNull())
    size = docs.agg(F.sum(F.octet_length(text_of(docs, text_col)))).first()[0] or 0
    bits = shard_bits(size // 7)  # about as many words and pairs that aren't frequent
    with freed_shuffles(docs.sparkSession):
        gains, unknown, counts = train(rows.where("trusted"), bits=bits)
        top = gains.where(F.col("share") >= FREQUENT).select("before", "word", "gain", "n").toArrow()
        owned = stage_table(_packed_gains(gains.where(F.col("share") < FREQUENT), bits), "gains")
        drop_staged(*counts)
        turn = F.pmod(F.xxhash64("doc_id"), F.lit(PASSES))
        passes = [surprise(rows.where(turn == k), top, owned, unknown, bits) for k in range(PASSES)]
        scores = reduce(DataFrame.unionByName, [stage_table(s.withColumn("band", _length_band()), "perplexities") for s in passes])
    drop_staged(owned)
    known = scores.where("trusted and n_words > 0")
    limits = stage_table(thresholds(known, tail, margin), "cost-limits")
    found = lookup_join(scores, limits, scores["lang"].eqNullSafe(limits["limit_lang"]) & (scores["band"] == limits["limit_band"]))
    fine = F.col("bits") <= F.col("high")
    kept = F.coalesce(fine, F.lit(True))
    two = F.lit(2.0)
    return found.select(
        "doc_id", "lang", "n_words", F.pow(two, F.col("bits")).alias("perplexity"),
        F.pow(two, F.col("high")).alias("high"), kept.alias("kept"),
    )


def drop_improbable(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the model rejects."""
    return without(docs, stage_table(ngram_quality(docs, labels).where("not kept").select("doc_id"), "improbable"))
