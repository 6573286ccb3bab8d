"""Finds licence notices in documents by conditional compression.

A line that mentions licensing, or the lines around it when the notice is wrapped, is compressed with each licence template as a
raw Zstandard dictionary.  The template that saves the most bytes explains the block
best.  Compression ranks; the decision is exact: the winner's wording is compared word
by word with the block, and the words that differ are reported."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.llm.tables import text_of

_GNU = (
    "This {0} is free software{1} you can redistribute it and/or modify it under the terms of the GNU {2}General Public License "
    "as published by the Free Software Foundation{3} either version {4} of the License, or (at your option) any later version."
)

#: Wordings by SPDX identifier: the usual short notice, the standard header of source
#: files, and the grant or title that opens the licence's full text.  Callers can pass
#: their own, one or several for each licence.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        _GNU.format("program", ";", "", ";", 2),
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        _GNU.format("program", ":", "", ",", 3),
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    ),
    "LGPL-3.0": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        _GNU.format("library", ":", "Lesser ", ",", 3),
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:",
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "all-rights-reserved": "All rights reserved.",
}

#: A line with one of these is a candidate.  Every template has one.
CUES = r"(?i)licen[sc]e|redistribution|all rights reserved"

#: Least share of the template's words that a block must have, in order, and the least
#: share of compressed bytes that the template must save.
LEAST_MATCH, LEAST_SAVING = 0.8, 0.3

#: A wrapped notice may have this many times the template's words.
MOST_SPREAD = 1.5

_WORD = re.compile(r"\w+(?:[.-]\w+)*")

FOUND = (
    "doc_id bigint, block bigint, license string, saving double, similarity double, "
    "missing_words array<string>, block_sha256 string, notice string"
)


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def wording_difference(template: str, block: str) -> tuple[float, list[str], str]:
    """How much of the template's wording the block has, in order, which words it
    lacks, and the part of the block that corresponds to the template."""
    want, spans = _words(template), list(_WORD.finditer(block))
    have = [m.group().lower() for m in spans]
    same = [m for m in SequenceMatcher(None, want, have, autojunk=False).get_matching_blocks() if m.size]
    found = {k for m in same for k in range(m.a, m.a + m.size)}
    notice = block[spans[same[0].b].start() : spans[same[-1].b + same[-1].size - 1].end()] if same else ""
    return len(found) / len(want), [w for k, w in enumerate(want) if k not in found], notice


class TemplateMatcher:
    """Compresses blocks with every template and confirms the best."""

    def __init__(self, templates: Mapping[str, str | Sequence[str]]):
        self.plain = zstandard.ZstdCompressor(level=3, write_content_size=False)
        self.templates = {
            (name, k): text
            for name, texts in sorted(templates.items())
            for k, text in enumerate([texts] if isinstance(texts, str) else texts)
        }
        #: No notice reaches further than this many words from its cue.
        self.reach = int(MOST_SPREAD * max((len(_words(t)) for t in self.templates.values()), default=0))
        self.given = {
            key: zstandard.ZstdCompressor(level=3, write_content_size=False, dict_data=zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))
            for key, text in self.templates.items()
        }

    def best(self, block: str, spread: float = float("inf")) -> tuple[str, float, float, list[str], str] | None:
        """(license, saving, similarity, missing words, notice) of the template whose
        wording the block has, tried in the order of bytes saved; else None.  The notice
        has at most ``spread`` times the template's words."""
        data = block.encode("utf-8", "surrogatepass")
        alone = len(self.plain.compress(data))
        saved = {key: 1 - len(c.compress(data)) / alone for key, c in self.given.items()}
        confirmed = []
        for key in sorted(saved, key=lambda k: (-saved[k], k)):
            if saved[key] < min(LEAST_SAVING, max(saved.values()) / 2):
                break
            similarity, missing, notice = wording_difference(self.templates[key], block)
            if similarity < LEAST_MATCH or len(_words(notice)) > spread * len(_words(self.templates[key])):
                continue
            if not missing:
                return key[0], saved[key], similarity, missing, notice
            confirmed.append((key[0], saved[key], similarity, missing, notice))
        return max(confirmed, key=lambda x: x[2], default=None)

    def around(self, lines: list[str], at: int) -> tuple[int, int]:
        """First and last line of the paragraph or comment block around line ``at``, as
        far as a notice can reach.  Lines without words end it."""
        ends = []
        for step in (-1, 1):
            end, left = at, self.reach
            while left > 0 and 0 <= end + step < len(lines) and (n := len(_words(lines[end + step]))):
                end, left = end + step, left - n
            ends.append(end)
        return ends[0], ends[1]


def find_licenses(docs: DataFrame, templates: Mapping[str, str | Sequence[str]] = TEMPLATES, cues: str = CUES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per notice found: doc_id, block (number of its line, from 0), license,
    saving, similarity, missing_words, block_sha256 and notice (the matching words of
    the document).

    Every line with a licensing cue is judged alone, then with the next line, and then
    with the paragraph or comment block around it, as notices are often wrapped.  A
    wrapped notice is reported once, at its first line with a cue.  Documents without a
    notice, null and empty texts give no row; repeated rows give repeated results."""
    templates = dict(templates)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        matcher = TemplateMatcher(templates)
        known: dict[tuple[str, float], tuple | None] = {}

        def judged(block: str, spread: float = float("inf")) -> tuple | None:
            if (block, spread) not in known:
                if len(known) > 10_000:
                    known.clear()
                known[block, spread] = matcher.best(block, spread)
            return known[block, spread]

        def notices(lines: list[str], cued: list[int]) -> Iterator[tuple]:
            taken: set[int] = set()  # lines of the notices found
            wrapped = []
            for at in cued:
                for end in (at + 1, at + 2):
                    block = "\n".join(lines[at:end])
                    if end <= len(lines) and (end == at + 1 or lines[at + 1]) and (found := judged(block)):
                        taken.update(range(at, end))
                        yield at, block, found
                        break
                else:
                    wrapped.append(at)
            for at in wrapped:
                if at in taken:
                    continue
                first, last = matcher.around(lines, at)
                # Lines of other notices end the block.
                first = max([first, *(k + 1 for k in taken if first <= k < at)])
                last = min([last, *(k - 1 for k in taken if at < k <= last)])
                block = "\n".join(lines[first : last + 1])
                if last > first and (found := judged(block, MOST_SPREAD)):
                    start = first + block[: block.index(found[4])].count("\n")
                    span = range(start, start + found[4].count("\n") + 1)
                    taken.update(span)
                    yield next((k for k in cued if k in span), at), block, found

        for batch in batches:
            out: list[tuple] = []
            for doc_id, text, cued in zip(*(batch.column(k).to_pylist() for k in range(3))):
                for number, block, found in notices(text.split("\n"), cued):
                    digest = hashlib.sha256(block.encode("utf-8", "surrogatepass")).hexdigest()
                    out.append((doc_id, number, *found[:4], digest, found[4]))
            columns = list(zip(*out)) if out else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    names = [c.split()[0] for c in FOUND.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.float64(), pa.list_(pa.string()), pa.string(), pa.string()]
    text = text_of(docs, text_col)
    cued = F.filter(F.transform(F.split(text, "\n"), lambda line, k: F.when(line.rlike(cues), k)), lambda k: k.isNotNull())
    return docs.where(text.rlike(cues)).select(docs[id_col].cast("bigint").alias("doc_id"), text.alias("text"), cued.alias("cued")).mapInArrow(scan, FOUND)
