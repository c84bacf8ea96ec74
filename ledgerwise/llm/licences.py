"""Licences of files: notices matched to templates, then inherited down the folder tree.

Every word has a TF-IDF weight, taken over all files. A notice may be one line, a
paragraph (a comment header, say) or a whole licence file, so each of these is compared
with every template by cosine. A passage without any of a template's heaviest words
cannot reach the threshold, so only passages that hold such a word are weighed up.

A file without a notice takes the licence of the nearest folder above it that holds a
licence file.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.tables import attach_by_key, stored
from ledgerwise.llm.wordhash import ALPHANUMERIC, hash_words, locate_words, small_batches, string_buffers

THRESHOLD = 0.7

# Notices by which works declare common public licences, keyed by SPDX identifier.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
        "(at your option) any later version.",
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation; either version 2 of the License, or "
        "(at your option) any later version.",
    ),
    "LGPL-2.1": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
        "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the "
        "License, or (at your option) any later version.",
    ),
    "LGPL-3.0": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "Lesser General Public License as published by the Free Software Foundation, either version 3 of the "
        "License, or (at your option) any later version.",
    ),
    "AGPL-3.0": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "Affero General Public License as published by the Free Software Foundation, either version 3 of the "
        "License, or (at your option) any later version.",
    ),
    "BSD-2-Clause": (
        "Licensed under the BSD 2-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "CC-BY-3.0": ("Licensed under CC BY 3.0.", "This work is licensed under a Creative Commons Attribution 3.0 licence."),
    "CC-BY-SA-3.0": ("Licensed under CC BY-SA 3.0.",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 licence."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",),
}


def _template_words(templates: Mapping[str, tuple[str, ...]]) -> list[tuple[str, Counter]]:
    texts = [(name, text) for name, own in templates.items() for text in own]
    return [(name, Counter(hash_words(pa.array([text]), ALPHANUMERIC)[0].tolist())) for name, text in texts]


def word_spread(files: DataFrame, templates: Mapping[str, tuple[str, ...]]) -> tuple[int, dict[int, int]]:
    """The number of files, and for each word of the templates how many files hold it."""
    vocabulary = np.array(sorted({w for _, words in _template_words(templates) for w in words}), dtype=np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, spread = 0, np.zeros(len(vocabulary), dtype=np.int64)
        for batch in small_batches(batches):
            words, bounds = hash_words(batch.column("text"), ALPHANUMERIC)
            at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
            known = np.flatnonzero(vocabulary[at] == words)
            rows = np.searchsorted(bounds, known, side="right")
            spread += np.bincount(np.unique(rows * len(vocabulary) + at[known]) % len(vocabulary), minlength=len(spread))
            total += batch.num_rows
        yield pa.RecordBatch.from_arrays(
            [pa.array([-1, *range(len(spread))], pa.int64()), pa.array([total, *spread], pa.int64())], ["word", "files"]
        )

    sums = files.select("text").mapInArrow(count, "word bigint, files bigint").groupBy("word").agg(F.sum("files"))
    found = {word: n for word, n in sums.collect()}
    return found.pop(-1, 0), {int(vocabulary[word]): n for word, n in found.items()}


class TemplateMatcher:
    """Cosines between passages, given as word hashes, and the templates."""

    def __init__(self, templates: Mapping[str, tuple[str, ...]], threshold: float, files: int, spread: dict[int, int]):
        self.rare = 1 + math.log(1 + files)
        self.weights = {word: 1 + math.log((1 + files) / (1 + n)) for word, n in spread.items()}
        self.templates = []
        anchors: set[int] = set()
        for name, words in _template_words(templates):
            vector = self.vector(words)
            norm = math.sqrt(sum(x * x for x in vector.values()))
            self.templates.append((name, {word: x / norm for word, x in vector.items()}))
            # Without its anchors a template's vector is shorter than the threshold.
            rest = 1.0
            for word, x in sorted(vector.items(), key=lambda item: (-item[1], item[0])):
                if rest < threshold * threshold:
                    break
                anchors.add(word)
                rest -= (x / norm) ** 2
        self.anchors = np.array(sorted(anchors), dtype=np.uint64)

    def vector(self, counts: Mapping[int, int]) -> dict[int, float]:
        return {word: (1 + math.log(n)) * self.weights.get(word, self.rare) for word, n in counts.items()}

    def best(self, words: np.ndarray) -> tuple[float, str]:
        """The highest cosine of a passage with any template, and that template's licence."""
        counts = dict(zip(*(x.tolist() for x in np.unique(words, return_counts=True)), strict=True))
        vector = self.vector(counts)
        norm = math.sqrt(sum(x * x for x in vector.values())) or 1.0
        # Rounded, so that equal matches go to the licence whose name comes last: of two that share a
        # passage, the one with more conditions.
        return max(
            (round(sum(x * vector.get(word, 0.0) for word, x in own.items()) / norm, 9), name)
            for name, own in self.templates
        )

    def anchored(self, words: np.ndarray) -> np.ndarray:
        """Places of words that some template cannot do without."""
        at = np.minimum(np.searchsorted(self.anchors, words), len(self.anchors) - 1)
        return np.flatnonzero(self.anchors[at] == words)


def _breaks(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of line ends in a text's bytes, and of those that end a paragraph.

    A line without a letter or digit ends one, as blank lines do and those in comments that
    hold nothing but the comment's mark.
    """
    lines = np.flatnonzero(raw == 10)
    letters = np.cumsum(ALPHANUMERIC[raw])[lines]
    return lines, lines[1:][np.diff(letters) == 0]


def find_notices(
    files: DataFrame, templates: Mapping[str, tuple[str, ...]] = TEMPLATES, threshold: float = THRESHOLD
) -> DataFrame:
    """file_id, path, licence and score of every row of ``files`` (file_id, path, text).

    Whole texts are read. licence is null when no line, no paragraph and not the whole text reaches the
    threshold; score is the best cosine weighed up. Null and empty texts have none.
    """
    matcher = TemplateMatcher(templates, threshold, *word_spread(files, templates))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = []
            raw, starts = string_buffers(batch.column("text"))
            words, bounds, places = locate_words(batch.column("text"), ALPHANUMERIC)
            marks = matcher.anchored(words)
            rows = np.searchsorted(bounds, marks, side="right") - 1
            by_row = np.searchsorted(rows, np.arange(len(starts)))
            for row in range(batch.num_rows):
                own = marks[by_row[row] : by_row[row + 1]]
                best = (0.0, "")
                if len(own):
                    low, high = bounds[row], bounds[row + 1]
                    passages = {(int(low), int(high))}
                    for breaks in _breaks(raw[starts[row] : starts[row + 1]]):
                        cuts = low + np.searchsorted(places[low:high], breaks + starts[row])
                        cuts = np.concatenate([[low], cuts, [high]])
                        nth = np.unique(np.searchsorted(cuts, own, side="right"))
                        passages.update(zip(cuts[nth - 1].tolist(), cuts[nth].tolist(), strict=True))
                    best = max(matcher.best(words[a:b]) for a, b in passages)
                found.append((best[1] if best[0] >= threshold else None, best[0]))
            licences, scores = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(licences, pa.string()), pa.array(scores, pa.float64())],
                ["file_id", "path", "licence", "score"],
            )

    schema = "file_id bigint, path string, licence string, score double"
    return files.select("file_id", "path", "text").mapInArrow(match, schema)


def folder_of(path: Column) -> Column:
    """The folder part of a path: everything before the last slash, '' at the top."""
    return F.regexp_replace(path, "/?[^/]*\\z", "")


def ancestors(folder: Column) -> Column:
    """A folder and all above it, the top '' included."""
    parts = F.split(folder, "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    return F.array_distinct(F.concat(above, F.array(F.lit(""))))


def scan_licences(
    files: DataFrame, templates: Mapping[str, tuple[str, ...]] = TEMPLATES, threshold: float = THRESHOLD
) -> DataFrame:
    """Per file: file_id, path, licence, score, origin and from_folder.

    ``files`` has file_id, path and text. origin is ``notice`` (the file declares its
    licence), ``inherited`` (from the licence file of from_folder, the nearest folder at
    or above the file's that has one) or ``none``. Licence files are those whose name
    starts with licence, license or copying; of several in one folder the first by path
    and id that declares a licence counts. A null path is the top folder's; null and
    empty texts declare nothing; repeated rows each get a result; rows with a null
    file_id are left out. Other columns are not read.
    """
    rows = files.where("file_id is not null").select(
        F.col("file_id").cast("bigint").alias("file_id"),
        F.coalesce("path", F.lit("")).alias("path"),
        F.col("text").cast("string").alias("text"),
    )
    notices = find_notices(rows, templates, threshold)
    known = stored(notices.withColumn("folder", folder_of(F.col("path"))), "file-licences")
    is_licence_file = F.substring_index("path", "/", -1).rlike("(?i)\\A(licen[cs]e|copying)")
    declared = (
        known.where(is_licence_file & F.col("licence").isNotNull())
        .groupBy(F.col("folder").alias("above"))
        .agg(F.min_by("licence", F.struct("path", "file_id")).alias("inherited"))
    )
    folders = known.groupBy("folder").agg(F.count(F.lit(1)).alias("files"))
    nearest = (
        folders.select("folder", "files", F.explode(ancestors(F.col("folder"))).alias("above"))
        .join(declared, "above", "left")
        .groupBy("folder", "files")
        .agg(
            F.max_by(
                F.struct("inherited", "above"), F.when(F.col("inherited").isNotNull(), F.length("above"))
            ).alias("near")
        )
    )
    placed = attach_by_key(known, stored(nearest, "folder-licences"), "folder", "files", known.count())
    own, near = F.col("licence").isNotNull(), F.col("near.inherited").isNotNull()
    return placed.select(
        "file_id",
        "path",
        F.coalesce("licence", "near.inherited").alias("licence"),
        "score",
        F.when(own, "notice").when(near, "inherited").otherwise("none").alias("origin"),
        F.when(~own & near, F.col("near.above")).alias("from_folder"),
    )
