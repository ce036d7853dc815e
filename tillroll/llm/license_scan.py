"""License notices in documents, found by conditional compression.

Parts of a text that share most words with a license template are compressed
once alone and once with the template as a raw zstandard dictionary. The
templates are ranked by the bytes that they save. From the first on, each is
then compared with the text word by word; the exact differences in wording
confirm or refuse it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from difflib import SequenceMatcher
from itertools import accumulate

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import read_table

#: Common notices by SPDX identifier, one wording per entry.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "BSD-3-Clause": (
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2.",),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.",),
    "AGPL-3.0": ("This work is licensed under the GNU Affero General Public License, version 3.",),
    "GPL-3.0-or-later": (
        "Licensed under the GNU General Public License, version 3 or later.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    "LGPL-3.0": ("Licensed under the GNU Lesser General Public License, version 3.",),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, Version 2.0.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License.",),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",),
    "CC-BY-ND-4.0": ("Licensed under CC BY-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",),
    "CC0-1.0": ("To the extent possible under law, the author has waived all copyright and related rights to this work.",),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
}

#: Words that every notice above has at least one of.
CUE = re.compile(r"licen[sc]e|permission|copyright|public domain|redistribut|free software", re.I)
#: Sentences may go on over single line breaks, with or without comment signs.
SENTENCE_END = re.compile(r"(?<!\bv)[.!?](?=\s|$)|\n[^\w\n]*\n|$")
TOKEN = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
#: Words that tell licenses apart, besides their version numbers.
DECISIVE = {
    "lesser", "affero", "sharealike", "noncommercial", "noderivatives", "later", "sa", "nc", "nd", "apache", "mit", "mozilla", "bsd",
}
#: Follows a version number where later versions are allowed too.
OR_LATER = re.compile(r"\W+(?:of the license\W+)?or\b[^.!?;]{0,40}\blater\b", re.I)
#: Cues this close belong to one block.
CUE_GAP = 200
FIELDS = ("start", "size", "license", "reduction", "differences")
NOTICES = "array<struct<start:int,size:int,license:string,reduction:double,differences:array<string>>>"


def candidate_blocks(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each run of sentences around neighbouring cues."""
    cues = [(m.start(), m.end()) for m in CUE.finditer(text)]
    at = before = 0
    while at < len(cues):
        first, last = cues[at]
        while at + 1 < len(cues) and cues[at + 1][0] - last <= CUE_GAP:
            at += 1
            last = cues[at][1]
        start = max((m.end() for m in SENTENCE_END.finditer(text, before, first) if m.end() < first), default=before)
        before = SENTENCE_END.search(text, last).end()
        yield start, before
        while at < len(cues) and cues[at][0] < before:
            at += 1


class TemplateRanker:
    """The words of each template and a compressor primed with it."""

    def __init__(self, templates: Mapping[str, tuple[str, ...]], level: int = 19):
        options = {"level": level, "write_content_size": False}
        self.plain = zstandard.ZstdCompressor(**options)
        self.primed = [
            (name, TOKEN.findall(wording.lower()), zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(wording.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT), **options))
            for name, wordings in templates.items() for wording in wordings
        ]

    def sizes(self, part: str, primed: zstandard.ZstdCompressor) -> tuple[int, int]:
        """Compressed size of a part alone and with a template."""
        data = part.lower().encode()
        return len(self.plain.compress(data)), len(primed.compress(data))


def similar_windows(words: list[str], ours: list[str], min_agreement: float) -> Iterator[tuple[int, int]]:
    """Windows of ``words`` that have enough of a template's words in any order.
    They are twice as long as the template and overlap, so that one of them
    holds any notice with up to half as many words put in."""
    known, needed = Counter(ours), min_agreement * len(ours)
    held = [0, *accumulate(word in known for word in words)]
    width, step = 2 * len(ours), max(len(ours) // 2, 1)
    for at in range(0, len(words), step):
        end = min(at + width, len(words))
        if held[end] - held[at] >= needed and (Counter(words[at:end]) & known).total() >= needed:
            yield at, end


def wording_differences(theirs: list[str], ours: list[str]) -> tuple[float, list[str], int, int]:
    """Share of the template's words that a text has in the same order, the
    differences, and the first and last place of a word in common: ``-`` for
    template words missing, ``+`` for words put in between. Text before and
    after the notice is no difference."""
    steps = SequenceMatcher(None, ours, theirs, autojunk=False).get_opcodes()
    equal = [i for i, step in enumerate(steps) if step[0] == "equal"]
    if not equal:
        return 0.0, [f"-{w}" for w in ours], 0, 0
    differences = []
    for i, (kind, a, b, c, d) in enumerate(steps):
        if kind != "equal":
            differences += [f"-{w}" for w in ours[a:b]]
            differences += [f"+{w}" for w in theirs[c:d]] if equal[0] < i < equal[-1] else []
    share = sum(steps[i][2] - steps[i][1] for i in equal) / len(ours)
    return share, differences, steps[equal[0]][3], steps[equal[-1]][4] - 1


def find_notices(text: str | None, ranker: TemplateRanker, min_reduction: float = 0.3, min_agreement: float = 0.8) -> list[tuple]:
    """Confirmed notices of one text as values of ``FIELDS``, in their order.

    Windows of a block that may hold a template are ranked by the bytes that
    the template saves on them. The wording of each is then looked at in this
    order: a notice that differs in a version number or a decisive word is
    refused, and so is one that overlaps a notice confirmed before. At least
    ``min_reduction`` of a notice's compressed size must be saved."""
    text, kept = text or "", []
    for start, end in candidate_blocks(text):
        tokens = list(TOKEN.finditer(text, start, end))
        words = [t.group().lower() for t in tokens]
        ranked = []
        for place, (_, ours, primed) in enumerate(ranker.primed):
            for at, stop in similar_windows(words, ours, min_agreement):
                alone, helped = ranker.sizes(text[tokens[at].start():tokens[stop - 1].end()], primed)
                ranked.append((helped - alone, at, stop, place))
        for _, at, stop, place in sorted(ranked):
            name, ours, primed = ranker.primed[place]
            agreement, differences, first, last = wording_differences(words[at:stop], ours)
            if agreement < min_agreement or any(d[1:2].isdigit() or d[1:] in DECISIVE for d in differences):
                continue
            begin, close = tokens[at + first].start(), tokens[at + last].end()
            if "later" not in ours and OR_LATER.match(text, close) or any(begin < a + size and a < close for a, size, *_ in kept):
                continue
            alone, helped = ranker.sizes(text[begin:close], primed)
            if 1 - helped / alone >= min_reduction:
                kept.append((begin, close - begin, name, 1 - helped / alone, differences))
    return sorted(kept)


def scan_licenses(
    docs: DataFrame, templates: Mapping[str, tuple[str, ...]] = TEMPLATES, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per notice: ``id_col`` and the values of ``FIELDS``, places in
    characters. Texts without a notice, NULL and empty ones give no row;
    repeated rows are scanned each."""
    known = dict(templates)

    @F.pandas_udf(NOTICES)
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ranker = TemplateRanker(known)
        for batch in texts:
            yield pd.Series([[dict(zip(FIELDS, n)) for n in find_notices(t, ranker)] for t in batch], dtype=object)

    return docs.select(F.col(id_col), F.explode(scan(F.col(text_col))).alias("_notice")).select(id_col, "_notice.*")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License notices in all documents."""
    return scan_licenses(read_table(spark, base_dir, "documents"))
