"""License notices found by conditional compression.

Every template holds a phrase that speaks of licensing.  Where a text has one, the words
around it are taken as far as each template reaches, across line breaks.  Such a
window is compressed alone and once more with the template as a raw zstandard
dictionary.  The templates that save most explain it best; they are confirmed by
comparing the words, which also tells apart templates that differ only in a version.
"""

from __future__ import annotations

import bisect
import difflib
import functools
import re
from collections.abc import Iterator

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.text import map_stream

# License id and wording of common notices.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
)

# Every template holds one of these, so text around other words needs no comparison.
CANDIDATE = r"(?i)licen[sc]e|cc by|permission\W+is\W+hereby|redistribution\W+and\W+use"

_PHRASE = re.compile(CANDIDATE)
_WORD = re.compile(r"\w+(?:[-.]\w+)*")


@functools.lru_cache(maxsize=2)
def _compressors(templates: tuple[tuple[str, str], ...]) -> list[zstandard.ZstdCompressor]:
    kind = zstandard.DICT_TYPE_RAWCONTENT
    return [zstandard.ZstdCompressor(level=9, write_content_size=False,
                                     dict_data=zstandard.ZstdCompressionDict(wording.encode(), dict_type=kind))
            for _, wording in templates]


def _differences(wording: str, line: str) -> tuple[int, str]:
    """Differing words between a template and the part of ``line`` it matches, with a readable list."""
    a, b = _WORD.findall(wording.lower()), _WORD.findall(line.lower())
    steps = difflib.SequenceMatcher(None, a, b, autojunk=False).get_opcodes()
    # What stands before the first and after the last common word is other text.
    while steps and steps[0][0] == "insert":
        steps.pop(0)
    while steps and steps[-1][0] == "insert":
        steps.pop()
    changed = [(" ".join(a[i:j]), " ".join(b[k:m]), max(j - i, m - k)) for op, i, j, k, m in steps if op != "equal"]
    return sum(n for *_, n in changed), "; ".join(f"{old or '-'} > {new or '-'}" for old, new, _ in changed)


@functools.lru_cache(maxsize=2)
def _reach(templates: tuple[tuple[str, str], ...]) -> list[list[tuple[int, int]]]:
    """For every template, the words before and from each of its licensing phrases on."""
    reach = []
    for _, wording in templates:
        starts = [word.start() for word in _WORD.finditer(wording)]
        at = {bisect.bisect_right(starts, found.start()) - 1 for found in _PHRASE.finditer(wording)}
        reach.append([(k, len(starts) - k) for k in sorted(at)])
    return reach


def find_notices(text: str, templates: tuple[tuple[str, str], ...] = TEMPLATES, least_saving: float = 0.3, most_changed: float = 0.2,
                 n_best: int = 4) -> list[tuple[int, int, str, float, int, str]]:
    """Notices in a text, none overlapping: start, end, license, share of bytes saved, differing words and their list."""
    words = [word.span() for word in _WORD.finditer(text)]
    starts = [start for start, _ in words]
    windows: dict[tuple[int, int], set[int]] = {}
    for phrase in _PHRASE.finditer(text):
        at = max(bisect.bisect_right(starts, phrase.start()) - 1, 0)
        for i, reach in enumerate(_reach(templates)):
            for before, after in reach:
                window = max(at - before, 0), min(at + after, len(words))
                windows.setdefault(window, set()).add(i)
    plain, found = zstandard.ZstdCompressor(level=9, write_content_size=False), []
    for (first, last), fitting in windows.items():
        start, end = words[first][0], words[last - 1][1]
        data = " ".join(text[start:end].split()).encode("utf-8", "surrogatepass")
        alone = len(plain.compress(data))
        savings = {i: 1 - len(_compressors(templates)[i].compress(data)) / alone for i in fitting}
        for i in sorted(savings, key=lambda i: -savings[i])[:n_best]:
            if savings[i] >= least_saving:
                n, changes = _differences(templates[i][1], text[start:end])
                size = len(_WORD.findall(templates[i][1]))
                if n <= most_changed * size:
                    found.append((n / size, -size, -savings[i], start, end, templates[i][0], n, changes))
    notices = []
    for _, _, saving, start, end, license_id, n, changes in sorted(found):
        if all(end <= other[0] or other[1] <= start for other in notices):
            notices.append((start, end, license_id, -saving, n, changes))
    return sorted(notices)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """One row per license notice in a document, wrapped ones and those within other text included.

    Returns the id, ``line_no`` (from 0) on which the notice begins, ``license``, ``saving``
    (share of the compressed size that the template saves), ``n_changed`` differing words,
    ``changes`` and the ``notice``.  Repeated rows give repeated results, null and
    empty texts none.
    """
    texts = docs.where(F.col(text_col).rlike(CANDIDATE)).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def notices(rows: Iterator[tuple]) -> Iterator[tuple]:
        for i, text in rows:
            for start, end, *found in find_notices(text, templates):
                yield i, text.count("\n", 0, start), *found, text[start:end]

    schema = "id long, line_no int, license string, saving double, n_changed int, changes string, notice string"
    return map_stream(texts, notices, schema).withColumnRenamed("id", id_col)
