"""License notices in text, found by conditional compression.

Text around words such as ``license`` or ``copyright`` is compressed on its own and with each known
notice as a raw dictionary.  The notice that saves the most, measured by its own size, is the best
candidate.  Compression only says that much of the wording is there; the words themselves then
tell whether it is the notice, and how it was changed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm.corpus import read_corpus, text_of

GNU = [(short, f"GNU {kind}General Public License", version) for short, kind, versions in (
    ("GPL", "", ("2.0", "3.0")), ("LGPL", "Lesser ", ("2.1", "3.0")), ("AGPL", "Affero ", ("3.0",))) for version in versions]
BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
       "following conditions are met:")
BSD_CLAUSES = ("1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
               "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
               "the following disclaimer in the documentation and/or other materials provided with the distribution.")
# Licenses known by their tag.
TAGGED = ("MIT", "MIT-0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "0BSD", "ISC", "Zlib", "BSL-1.0", "Unlicense", "MPL-2.0", "EPL-2.0",
          *[f"{short}-{version}{later}" for short, _, version in GNU for later in ("-only", "-or-later", "", "+")],
          "CC0-1.0", *[f"CC-{kind}-4.0" for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")])
# Wording of common notices, by the SPDX identifier of their license.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("BSD-3-Clause", BSD),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", f"{BSD} {BSD_CLAUSES}"),
    ("BSD-3-Clause", f"{BSD} {BSD_CLAUSES} 3. Neither the name of the copyright holder nor the names of its contributors may be "
                     "used to endorse or promote products derived from this software without specific prior written permission."),
    ("ISC", "Licensed under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0 Universal."),
    # No license: all rights stay with the owner.
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    *[(f"{short}-{version}-only", f"This work is licensed under the {name}, version {version.removesuffix('.0')}.")
      for short, name, version in GNU],
    *[(f"{short}-{version}-or-later",
       f"This {what} is free software: you can redistribute it and/or modify it under the terms of the {name} as published by "
       f"the Free Software Foundation, either version {version.removesuffix('.0')} of the License, or (at your option) any later version.")
      for short, name, version in GNU for what in (("library", "program") if short == "LGPL" else ("program",))],
    *[(name, f"SPDX-License-Identifier: {name}") for name in TAGGED],
)
REACH = max(len(text) for _, text in NOTICES) + 50
# Longest part of a text that is compressed at once.
PIECE = 4 * REACH
# At most this part of a notice's words is missing, added or exchanged.  Another number is another license.
MOST_CHANGED = 0.1

FOUND = ("doc_id long, license string, notice string, start int, end int, saving double, "
         "changes array<struct<expected:string,found:string>>")
# The plus sign of a version stands for later ones.
_WORD = re.compile(r"[\w.]*(?:\d\+|\w)")
_NUMBER = re.compile(r"\d")


def cues_of(notice: str) -> list[tuple[str, ...]]:
    """Phrases of which every accepted form of a notice has one.

    They come from separate parts, one more than words may be changed, so one part is unchanged.
    """
    words = [w.lower() for w in _WORD.findall(notice)]
    parts = int(MOST_CHANGED * len(words)) + 1
    cuts = [len(words) * k // parts for k in range(parts + 1)]
    return [max((tuple(words[i : min(i + 3, b)]) for i in range(a, max(a + 1, b - 2))), key=lambda c: len("".join(c)))
            for a, b in zip(cuts, cuts[1:])]


CUES = r"(?i)\b(?:" + "|".join(sorted({r"\W+".join(map(re.escape, c)) for _, text in NOTICES for c in cues_of(text)})) + r")(?!\w)"
_CUE = re.compile(CUES)


class NoticeFinder:
    """Finds notices in one text at a time."""

    def __init__(self) -> None:
        self.plain = zstandard.ZstdCompressor(level=3, write_content_size=False)
        self.notices = []
        for name, text in NOTICES:
            raw = zstandard.ZstdCompressionDict(text.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            packer = zstandard.ZstdCompressor(level=3, dict_data=raw, write_content_size=False, write_dict_id=False)
            words = [w.lower() for w in _WORD.findall(text)]
            self.notices.append((name, text, words, packer, len(self.plain.compress(text.lower().encode()))))
        self.cues = [[f" {' '.join(c)} " for c in cues_of(text)] for _, text in NOTICES]

    def ranked(self, block: str, words: list[str]) -> list[tuple[float, int]]:
        """The notices that the block may hold, by the part of their own size that they save, the best first.

        There is no least saving: a short notice saves nothing where the block has its words elsewhere, too.
        """
        spoken = f" {' '.join(words)} "
        possible = [i for i, cues in enumerate(self.cues) if any(c in spoken for c in cues)]
        if not possible:
            return []
        data = " ".join(block.lower().split()).encode("utf-8", "replace")
        alone = len(self.plain.compress(data))
        saved = [((alone - len(self.notices[i][3].compress(data))) / self.notices[i][4], i) for i in possible]
        return sorted(saved, key=lambda s: (-s[0], s[1]))

    @staticmethod
    def differences(words: list[str], expected: list[str]) -> tuple[int, int, list[dict]] | None:
        """Where the expected words stand, and how they differ there; None if they do not match well enough."""
        matcher = SequenceMatcher(None, words, expected, autojunk=False)
        best = matcher.find_longest_match()
        # The notice stands around its longest part that is unchanged.
        slack = int(MOST_CHANGED * len(expected))
        low = max(0, best.a - best.b - slack)
        high = best.a + len(expected) - best.b + slack
        matcher.set_seq1(words[low:high])
        parts = [m for m in matcher.get_matching_blocks() if m.size]
        if not parts:
            return None
        first, last = parts[0].a, parts[-1].a + parts[-1].size
        matcher.set_seq1(words[low + first : low + last])
        changes = [{"expected": " ".join(expected[c:d]), "found": " ".join(words[low + first + a : low + first + b]), "n": max(b - a, d - c)}
                   for kind, a, b, c, d in matcher.get_opcodes() if kind != "equal"]
        if sum(c.pop("n") for c in changes) > MOST_CHANGED * len(expected):
            return None
        if any(_NUMBER.search(c["expected"] + c["found"]) for c in changes):
            return None
        return low + first, low + last, changes

    def find(self, text: str) -> list[dict]:
        blocks: list[list[int]] = []
        for cue in _CUE.finditer(text):
            start, end = max(0, cue.start() - REACH), min(len(text), cue.end() + REACH)
            if blocks and start <= blocks[-1][1]:
                blocks[-1][1] = end
            else:
                blocks.append([start, end])
        found = []
        for start, end in blocks:
            while start < end:
                stop = min(end, start + PIECE)
                # A notice that starts near the end of a piece may be cut off; the next piece has it whole.
                sure = end if stop == end else stop - REACH
                own = [f for f in self.find_in(text, start, stop) if f["start"] < sure]
                found += own
                start = max([sure, *[f["end"] for f in own]])
        return sorted(found, key=lambda f: f["start"])

    def find_in(self, text: str, start: int, end: int) -> list[dict]:
        """The notices between two places of a text, in no order."""
        found = []
        blocks = [(start, end)] if _CUE.search(text, start, end) else []
        while blocks:
            start, end = blocks.pop()
            block = text[start:end]
            places = list(_WORD.finditer(block))
            words = [w.group().lower() for w in places]
            best = None
            for saving, i in self.ranked(block, words):
                where = self.differences(words, self.notices[i][2])
                if not where or best and (where[0] >= best[1][1] or where[1] <= best[1][0]):
                    continue
                # Of notices in one place, the one with most of its words there: some begin alike or hold others.
                changed = sum(len(c["expected"].split()) for c in where[2])
                fit = (len(self.notices[i][2]) - changed, -len(where[2]))
                if best is None or fit > best[0]:
                    best = fit, where, saving, i
            if best:
                _, (first, last, changes), saving, i = best
                a, b = start + places[first].start(), start + places[last - 1].end()
                found.append({"license": self.notices[i][0], "notice": self.notices[i][1], "start": a, "end": b, "saving": saving, "changes": changes})
                # The text before and after may hold other notices.
                blocks += [(x, y) for x, y in ((start, a), (b, end)) if _CUE.search(text, x, y)]
        return found


def _notices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    finder = NoticeFinder()
    changes = pa.list_(pa.struct([("expected", pa.string()), ("found", pa.string())]))
    for batch in batches:
        rows = [(i, f) for i, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")) for f in finder.find(text.as_py())]
        yield pa.record_batch({
            "doc_id": pa.array([i for i, _ in rows], pa.int64()),
            **{c: pa.array([f[c] for _, f in rows], kind) for c, kind in (
                ("license", pa.string()), ("notice", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                ("saving", pa.float64()), ("changes", changes))}})


def find_licenses(docs: DataFrame) -> DataFrame:
    """License notices in documents.

    Takes ``doc_id`` and ``text`` and ignores other columns.  Returns one row per notice: ``doc_id``,
    ``license``, ``notice`` (the known wording), ``start`` and ``end`` (characters, end exclusive), ``saving``
    (bytes saved, as a part of the notice's compressed size) and ``changes``: words that differ from the
    known wording, none for an exact copy.  Case, punctuation and line breaks do not count.  Null and empty
    texts have no notices; repeated rows have theirs repeated.
    """
    cued = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text")).where(F.col("text").rlike(CUES))
    return cued.mapInArrow(_notices, FOUND)


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The license notices in all documents of the corpus."""
    return find_licenses(read_corpus(spark, root))
