"""License notices in texts, found by MinHash and confirmed by shingle containment.

Texts are read in overlapping windows about twice as long as a notice, so each
notice lies whole in some window.  A window that shares one of many minimum
hashes with a template retrieves it; the number of hashes makes a miss very
unlikely.  The template's shingles are then counted exactly inside the window,
and its name and version must stand there word for word, which tells related
licenses apart.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stormlake.llm.words import NOT_ALPHANUMERIC, Words, blocks, find_words, full_windows, mix

SHINGLE_WORDS = 4
MIN_CONTAINMENT = 0.8
# Bands of one minimum hash.  A window holding 80 % of a notice overlaps it by 0.8 / 2.2 at least:
# all 48 bands miss it with a probability under 1e-9.
BANDS = 48



def _gnu(name: str, version: str) -> list[str]:
    return [
        f"This work is licensed under the *GNU {name}, version {version}*",
        f"you can redistribute it and/or modify it under the terms of the *GNU {name} version {version} as* published by the Free "
        "Software Foundation",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the *GNU {name}* as published "
        f"by the Free Software Foundation, either *version {version} of* the License",
    ]


def _creative_commons(code: str, name: str, version: str) -> list[str]:
    scope = "International" if version == "4.0" else "Unported"
    return [f"Licensed under *CC {code} {version}*", f"This work is licensed under a Creative Commons *{name} {version}* {scope} License"]


BINARY_FORM = ("Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
               "in the documentation and/or other materials provided with the *distribution. THIS SOFTWARE IS PROVIDED*")
SOURCE_FORM = "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"

# Public license notices by SPDX identifier.  Words between asterisks must stand in the text as they are.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "Apache-2.0": [
        "Licensed under the *Apache License, Version 2.0*",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ],
    "GPL-2.0": _gnu("General Public License", "2"),
    "GPL-3.0": _gnu("General Public License", "3"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3"),
    "AGPL-3.0": _gnu("Affero General Public License", "3"),
    **{f"CC-{code}-{version}": _creative_commons(code, name, version) for version in ("3.0", "4.0") for code, name in {
        "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
        "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items()},
    "CC0-1.0": ["Licensed under *CC0 1.0*", "has waived all copyright and related or neighboring rights to"],
    # The opening alone, without the clauses after it, counts as the three-clause license.
    "BSD-3-Clause": [BSD],
    "BSD-2-Clause": [f"{BSD}: {SOURCE_FORM} {BINARY_FORM}", f"{BSD}: 1. {SOURCE_FORM} 2. {BINARY_FORM}"],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby *granted, provided "
        "that* the above copyright notice and this permission notice appear in all copies",
    ],
    "MPL-1.1": ["The contents of this file are subject to the *Mozilla Public License Version 1.1*"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the *Mozilla Public License, v. 2.0*"],
    "EPL-1.0": ["made available under the terms of the *Eclipse Public License v1.0*"],
    "EPL-2.0": ["made available under the terms of the *Eclipse Public License 2.0*", "made available under the terms of the *Eclipse Public License v. 2.0*"],
    "BSL-1.0": ["Distributed under the *Boost Software License, Version 1.0*"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "Zlib": [
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any "
        "damages arising from the use of this software",
    ],
}


def _words(text: bytes) -> Words:
    return find_words(np.frombuffer(text, np.uint8), np.array([0, len(text)]), NOT_ALPHANUMERIC)


def _tightest(shingles: np.ndarray) -> tuple[int, int]:
    """First and last place of the shortest run that holds every distinct value."""
    missing, held, best, i = len(np.unique(shingles)), Counter(), (0, len(shingles) - 1), 0
    for j, h in enumerate(shingles.tolist()):
        missing -= not held[h]
        held[h] += 1
        while held[int(shingles[i])] > 1:
            held[int(shingles[i])] -= 1
            i += 1
        if not missing and j - i < best[1] - best[0]:
            best = i, j
    return best


def _holds(words: np.ndarray, phrase: np.ndarray) -> bool:
    return any(np.array_equal(words[k:k + len(phrase)], phrase) for k in np.flatnonzero(words == phrase[0]))


def _best(found: list[tuple[int, dict]]) -> list[dict]:
    """Of notices that overlap, the one with the most shingles in the shortest span; of each license, the fullest notice."""
    taken: list[dict] = []
    for _, x in sorted(found, key=lambda f: (-f[0], -f[1]["containment"], f[1]["end"] - f[1]["start"], f[1]["start"], f[1]["id"])):
        if all(x["end"] <= y["start"] or y["end"] <= x["start"] for y in taken):
            taken.append(x)
    fullest = {x["id"]: x for x in sorted(taken, key=lambda x: (x["containment"], -x["start"]))}
    return [fullest[name] for name in sorted(fullest)]


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """``doc_id, licenses`` of every row; a license is ``id, containment, start, end`` (characters of bytes in UTF-8).

    Words are runs of ASCII letters and digits and of non-ASCII characters, A-Z lower-cased.  A notice
    counts when a window holds ``min_containment`` of its distinct four-word shingles and all its words between
    asterisks.  Of notices that overlap the longest match counts, and the best place of each license is reported.  Null and empty texts have no license.  Repeated rows are scanned alike; other columns are ignored.
    """
    found_type = pa.list_(pa.struct([("id", pa.string()), ("containment", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = mix(np.arange(3001, 3001 + BANDS, dtype=np.uint64)) | np.uint64(1)
        notices: dict[int, list[tuple[str, np.ndarray, np.ndarray, list[np.ndarray]]]] = {}
        for name, texts in templates.items():
            for text in texts:
                shingles = np.unique(full_windows(_words(text.encode()), SHINGLE_WORDS)[0])
                length = 1 << int(len(shingles) - 1).bit_length()  # notices of like length share their windows
                notices.setdefault(length, []).append((
                    name, shingles, np.array([(shingles * f).min() for f in factors]),
                    [_words(phrase.encode()).hashes for phrase in re.findall(r"\*([^*]+)\*", text)]))
        for batch in batches:
            for row, stop, data, offsets in blocks(batch.column("text")):
                words = find_words(data, offsets, NOT_ALPHANUMERIC)
                hashes, at = full_windows(words, SHINGLE_WORDS)
                found: list[list[tuple[int, dict]]] = [[] for _ in range(row, stop)]
                for length, group in notices.items():
                    # Windows of twice the length, each starting a length after the last; they may run into the next text.
                    starts = np.arange(0, len(hashes), length)
                    retrieved = np.zeros((len(group), len(starts)), bool)
                    for b, factor in enumerate(factors if len(starts) else ()):
                        least = np.minimum.reduceat(hashes * factor, starts)
                        least[:-1] = np.minimum(least[:-1], least[1:])
                        for g, (_, _, signature, _) in enumerate(group):
                            retrieved[g] |= least == signature[b]
                    for g, (name, shingles, _, phrases) in enumerate(group):
                        for s in starts[retrieved[g]]:
                            inside = np.flatnonzero(np.isin(hashes[s:s + 2 * length], shingles)) + s
                            texts = np.searchsorted(words.first, at[inside], "right") - 1
                            for t in np.unique(texts):
                                own = inside[texts == t]
                                matched = len(np.unique(hashes[own]))
                                if matched < min_containment * len(shingles):
                                    continue
                                i, j = _tightest(hashes[own])
                                start, end = at[own[i]], at[own[j]] + SHINGLE_WORDS
                                # An edit beside a phrase at either end leaves it just outside the matched shingles.
                                around = words.hashes[max(start - SHINGLE_WORDS, words.first[t]):min(end + SHINGLE_WORDS, words.first[t + 1])]
                                if all(_holds(around, phrase) for phrase in phrases):
                                    found[t].append((matched, {"id": name, "containment": matched / len(shingles), "start": int(words.start[start] - offsets[t]),
                                                               "end": int(words.end[end - 1] - offsets[t])}))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(row, stop - row).cast(pa.int64()),
                    pa.array([_best(own) for own in found], found_type)], names=["doc_id", "licenses"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, licenses array<struct<id:string,containment:double,start:long,end:long>>")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices of every document of the documents table."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
