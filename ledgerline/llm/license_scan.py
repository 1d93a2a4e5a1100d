"""Finding licence notices in texts.

Templates are indexed by winnowed fingerprints. Where a text shares one, the
template is aligned with the words around it, so notices are found with words
changed, added or left out.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .suffix_repeats import window_minima
from .words import ngram_hashes, split_words, text_slices, word_hashes

GNU_HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms"
              " of the [GNU {name} License] as published by the Free Software Foundation, ")
LATER = "either [version {version}] of the License, or (at your option) [any later version]"
BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met: 1. Redistributions of source code must retain"
    " the above copyright notice, this list of conditions and the following disclaimer."
    " 2. Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the ")


def gnu_notices(name: str, version: str) -> tuple[list[str], list[str]]:
    """The notices of a GNU licence for this version only, and for later ones too."""
    header = GNU_HEADER.format(name=name)
    named = f"licensed under the [GNU {name} License], [version {version}]"
    return ([f"This work is {named}", f"{header}[version {version}] of the License"],
            [f"This work is {named} or [any later version]", f"{header}{LATER.format(version=version)}"])


# Common notices of public licences, by their SPDX identifiers. Words in square
# brackets tell licences apart: they must stand in the text side by side.
NOTICES = {
    "Apache-2.0": ["Licensed under the [Apache License], [Version 2.0]"],
    "BSD-2-Clause": [BSD_CLAUSES + "[distribution. THIS SOFTWARE IS] PROVIDED BY THE COPYRIGHT HOLDERS"
                     " AND CONTRIBUTORS", "Released under the [BSD 2-Clause] License"],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without"
                     " modification, are permitted provided that the following conditions are met",
                     BSD_CLAUSES + "distribution. 3. [Neither the name] of the copyright holder nor the"
                     " names of its contributors may be used to endorse or promote products",
                     "Released under the [BSD 3-Clause] License"],
    "CC0-1.0": ["Licensed under [CC0 1.0]", "To the extent possible under law, the author has [waived all"
                " copyright] and related or neighboring rights to this work"],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the"
                " [Eclipse Public License] [2.0]",
                "This program and the accompanying materials are made available under the terms of the"
                " [Eclipse Public License] [v. 2.0]"],
    "ISC": ["Permission to use, copy, modify, [and/or distribute] this software for any purpose with or"
            " without fee is hereby granted, [provided that the above] copyright notice and this"
            " permission notice appear in all copies", "Released under the [ISC License]"],
    "MIT": ["Released under the [MIT License]",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
            " and associated documentation files (the \"Software\"), to deal in the Software without"
            " restriction, including without limitation the rights to use, copy, modify, merge, publish,"
            " distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom"
            " the Software is furnished to do so, [subject to the following] conditions"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the [Mozilla Public License],"
                " [v. 2.0]"],
    "Unlicense": ["This is free and unencumbered software [released into the public domain]"],
}
for _kind in ("BY", "BY-NC", "BY-ND", "BY-SA", "BY-NC-ND", "BY-NC-SA"):
    for _version in ("3.0", "4.0"):
        NOTICES[f"CC-{_kind}-{_version}"] = [f"Licensed under [CC {_kind} {_version}]"]
for _kind, _full in (("BY", "Attribution"), ("BY-NC", "Attribution-NonCommercial"),
                     ("BY-ND", "Attribution-NoDerivatives"), ("BY-SA", "Attribution-ShareAlike"),
                     ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
                     ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike")):
    NOTICES[f"CC-{_kind}-4.0"].append(
        f"This work is licensed under a [Creative Commons {_full} 4.0] International License")
for _kind, _full, _versions in (("GPL", "General Public", ("2", "3")),
                                ("AGPL", "Affero General Public", ("3",)),
                                ("LGPL", "Lesser General Public", ("2.1", "3"))):
    for _version in _versions:
        _id = f"{_kind}-{_version if '.' in _version else _version + '.0'}"
        NOTICES[f"{_id}-only"], NOTICES[f"{_id}-or-later"] = gnu_notices(_full, _version)
GRAM, WINDOW = 2, 2  # a notice shares a fingerprint with its template if 3 words in a row agree
BAND = 4  # words that may be added or left out
# Words of a notice for each fingerprint that it must share. With a fifth of its words
# changed, it shares one for every five.
WORDS_A_HIT = 10


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, without case and outer punctuation, and where each text starts."""
    words, starts = split_words(pc.ascii_lower(texts))
    return word_hashes(pc.ascii_trim(words, "\"'`.,;:!?()[]<>*#/")), starts


def fingerprints(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The selected n-grams' hashes and positions, none across two texts."""
    grams = ngram_hashes(words, GRAM)
    ends = np.repeat(starts[1:], np.diff(starts))[:len(grams)]
    whole = np.arange(len(grams)) + GRAM <= ends
    grams = np.where(whole, grams, np.iinfo(np.uint64).max)
    places = window_minima(grams, WINDOW)
    places = places[whole[places]]
    return grams[places], places


def aligned(template: np.ndarray, words: np.ndarray, diagonal: int) -> tuple[int, int, int]:
    """The most template words that occur in order near ``diagonal``, and their span in ``words``.

    Word i of the template may match words i + diagonal - BAND to
    i + diagonal + BAND. Of equally good spans, the shortest counts.
    """
    width = 2 * BAND + 1
    before = [(0, 0, -1, -1)] * (width + 1)  # matched, minus the span's length, first, last
    for i, word in enumerate(template):
        row: list[tuple[int, int, int, int]] = []
        for b in range(width):
            j = i + diagonal + b - BAND
            best = before[b + 1]
            if row:
                best = max(best, row[-1])
            if 0 <= j < len(words) and words[j] == word:
                matched, _, first, _ = before[b]
                first = first if matched else j
                best = max(best, (matched + 1, first - j, first, j))
            row.append(best)
        before = [*row, (0, 0, -1, -1)]
    matched, _, first, last = max(before)
    return matched, first, last + 1


def fixed_phrases(notice: str) -> list[list[int]]:
    """The word hashes of each phrase in square brackets."""
    words, starts = plain_words(pa.array(re.findall(r"\[(.*?)\]", notice), pa.string()))
    return [words[a:b].tolist() for a, b in zip(starts[:-1], starts[1:])]


def license_notices(docs: DataFrame, templates: dict[str, str | list[str]] | None = None,
                    least_coverage: float = 0.8) -> DataFrame:
    """Licence notices in all texts: ``doc_id, license, coverage, start, end``.

    ``coverage`` is the share of the template's words found in order, at least
    ``least_coverage``; ``start`` and ``end`` number the text's words from 0,
    ``end`` excluded. Of notices that overlap, the one with the most matched
    words counts, then the one with the higher coverage. ``templates`` maps
    names to one or more notices of three words or more and is sent to every
    task; phrases in square brackets must be in the text as they are. Null and
    empty texts have no notices, repeated rows are reported each, a null id
    stays null, and other columns are ignored.
    """
    templates = NOTICES if templates is None else templates
    pairs = [(name, notice) for name in sorted(templates)
             for notice in ([templates[name]] if isinstance(templates[name], str) else templates[name])]
    names = [name for name, _ in pairs]
    fixed = [fixed_phrases(notice) for _, notice in pairs]
    words, starts = plain_words(pa.array([re.sub(r"[\[\]]", "", notice) for _, notice in pairs], pa.string()))
    patterns = [words[a:b] for a, b in zip(starts[:-1], starts[1:])]
    index = defaultdict(list)
    grams = ngram_hashes(words, GRAM)
    for k, (a, b) in enumerate(zip(starts[:-1], starts[1:])):  # all n-grams: a text selects its own
        for place in range(a, b - GRAM + 1):
            index[int(grams[place])].append((k, place - a))
    keys = np.array(sorted(index), np.uint64)

    def notices(text: np.ndarray, hits: list[tuple[int, int]]) -> list[tuple]:
        spots = Counter((k, place - own) for place, gram in hits for k, own in index[gram])
        found = []
        for k, diagonal in spots:
            near = sum(spots.get((k, diagonal + b), 0) for b in range(-BAND, BAND + 1))
            if near < len(patterns[k]) // WORDS_A_HIT:
                continue
            matched, first, end = aligned(patterns[k], text, diagonal)
            coverage = matched / len(patterns[k])
            if coverage >= least_coverage and all(
                    any(text[at:at + len(phrase)].tolist() == phrase for at in range(first, end))
                    for phrase in fixed[k]):
                found.append((-matched, -coverage, first, end, names[k]))
        kept: list[tuple] = []
        for _, coverage, first, end, name in sorted(found):
            if all(end <= other[2] or first >= other[3] for other in kept):
                kept.append((name, -coverage, first, end))
        return kept

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, starts = plain_words(batch["text"])
            grams, places = fingerprints(words, starts)
            known = np.isin(grams, keys)
            by_text = defaultdict(list)
            for place, gram in zip(places[known], grams[known]):
                text = int(np.searchsorted(starts, place, "right")) - 1
                by_text[text].append((int(place - starts[text]), int(gram)))
            rows = [(batch["doc_id"][text].as_py(), *notice) for text, hits in by_text.items()
                    for notice in notices(words[starts[text]:starts[text + 1]], hits)]
            if rows:
                kinds = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)],
                    ["doc_id", "license", "coverage", "start", "end"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scanned, "doc_id long, license string, coverage double, start long, end long")
