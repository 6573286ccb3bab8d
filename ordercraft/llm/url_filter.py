"""Allows or blocks pages by their URL, with a list of rules and unwanted words.

The list is one file of sorted 64-bit hashes, each with its entry's text.  Spark hands the
file to every executor, where tasks map it into memory, so they share one copy.  Hashes of
everything in a URL that an entry could name are looked up by binary search, a whole batch at
a time, and a hit counts only if the entry's text is the same."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.session import stage_path

ALLOW, BLOCK = "allow", "block"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), CAPITALS, CAPITALS.lower())
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


class UrlList:
    """The list's file: hashes, ends of the texts, verdicts (1: allow) and texts."""

    def __init__(self, file: str, size: int) -> None:
        self.keys = np.memmap(file, np.uint64, "r", 0, size)
        self.ends = np.memmap(file, np.int64, "r", 8 * size, size)
        self.allowed = np.memmap(file, np.uint8, "r", 16 * size, size)
        self.texts = np.memmap(file, np.uint8, "r", 17 * size)

    @staticmethod
    def packed(entries: Iterable[tuple[str, str]]) -> tuple[bytes, int]:
        """The file's content for (entry, verdict) pairs, and their number."""
        rows = sorted((xxhash.xxh64_intdigest(e.encode(), 42), e.encode(), v == ALLOW) for e, v in dict(entries).items())
        keys, texts, allowed = zip(*rows)
        ends = np.cumsum([len(t) for t in texts])
        return b"".join([np.array(keys, np.uint64).tobytes(), ends.astype(np.int64).tobytes(), bytes(allowed), *texts]), len(rows)

    def find(self, keys: np.ndarray, texts: pa.Array) -> Iterator[tuple[int, str, bool]]:
        """(place, entry, allowed) for each of the texts that is listed."""
        first = np.searchsorted(self.keys, keys, "left")
        last = np.searchsorted(self.keys, keys, "right")
        for place in np.flatnonzero(first < last):
            wanted = texts[int(place)].as_py()
            for n in range(first[place], last[place]):
                if self.texts[self.ends[n - 1] if n else 0 : self.ends[n]].tobytes() == wanted.encode():
                    yield int(place), wanted, bool(self.allowed[n])


def share_list(spark: SparkSession, entries: Iterable[tuple[str, str]]) -> tuple[str, int]:
    """Gives the list to all executors; returns the file's name there and its size."""
    content, size = UrlList.packed(entries)
    path = stage_path(spark, "url-list")
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).create(place)
    out.write(bytearray(content))
    out.close()
    spark.sparkContext.addFile(path)
    return os.path.basename(path), size


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], words: Iterable[str] = (), id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, word.

    ``rules`` are (host and path, ``allow`` or ``block``) pairs such as ``("net/", "allow")``.
    A rule fits pages of its host and all subdomains whose path starts with the rule's path.
    The longest rule that fits decides (of two as long, the one with the longer host).
    Without one, a page is blocked if a part of its host is among ``words``: parts lie
    between characters other than a-z, 0-9 and those beyond ASCII.  ``word`` is the first
    such part.  All other pages are allowed, those without a URL too.

    The list is held in memory by the process that calls this, and on every executor's disk:
    about 17 bytes an entry besides its text.  An empty table gives an empty result."""
    rules = dict(rules)
    listed = [*rules.items(), *((w, BLOCK) for w in words)]
    host, path = url_parts(pages[url_col])
    rows = pages.select(pages[id_col].cast("bigint").alias("page_id"), host.alias("host"), path.alias("path"))
    if not listed:
        return rows.select("*", F.lit(None).cast("string").alias("rule"), F.lit(ALLOW).alias("verdict"), F.lit(None).cast("string").alias("word"))
    name, size = share_list(pages.sparkSession, listed)
    # What a rule could say about a page: the last labels of its host with the start of its path.
    hosts = sorted({rule.split("/", 1)[0].count(".") + 1 for rule in rules})
    paths = sorted({len(rule) - rule.index("/") for rule in rules})
    fits = [
        F.when(F.length("path") >= n, F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, n)))
        for labels in hosts for n in paths
    ]
    texts = F.concat(F.array_compact(F.array(*fits)) if fits else F.array().cast("array<string>"), F.split("host", r"[\x00-/:-`{-\x7f]+"))
    rows = rows.withColumn("texts", texts).withColumn("keys", F.transform("texts", lambda text: F.xxhash64(text)))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        urls = UrlList(SparkFiles.get(name), size)
        for batch in batches:
            texts, keys = batch.column("texts"), batch.column("keys")
            page_of = np.repeat(np.arange(batch.num_rows), np.diff(texts.offsets.to_numpy()))
            rule, word = [None] * batch.num_rows, [None] * batch.num_rows
            verdict = [ALLOW] * batch.num_rows
            for place, entry, allowed in urls.find(keys.flatten().to_numpy().view(np.uint64), texts.flatten()):
                page = page_of[place]
                if "/" not in entry:
                    word[page] = word[page] or entry
                elif rule[page] is None or (len(entry), entry.index("/")) > (len(rule[page]), rule[page].index("/")):
                    rule[page], verdict[page] = entry, ALLOW if allowed else BLOCK
            verdict = [BLOCK if w and not r else v for v, r, w in zip(verdict, rule, word)]
            columns = [pa.array(c, pa.string()) for c in (rule, verdict, word)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *columns], names=["page_id", "host", "path", "rule", "verdict", "word"])

    return rows.mapInArrow(judge, "page_id bigint, host string, path string, rule string, verdict string, word string")
