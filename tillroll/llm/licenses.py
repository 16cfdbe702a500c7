"""Finding licence notices in documents.

Text and templates are normalised to lower-case words without punctuation.  A run of
words is compared with a template by the Dice coefficient of their word pairs: twice
the shared pairs over the pairs of both.  Runs of all lengths that can reach the least
score are compared, so shortened and padded notices are found too.  One running sum over
"is this pair in the template" finds the places worth comparing.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.common import documents, on_workers
from tillroll.llm.textwords import shingle_codes, text_slices, words_of

#: Licence notices as they stand in source files and pages.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
    ),
    ("MIT", "Released under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 3 of the License",
    ),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    (
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    (
        "GPL-2.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 2 of the License",
    ),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    (
        "AGPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "Affero General Public License as published by the Free Software Foundation, either version 3 of the License",
    ),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1"),
    (
        "LGPL-2.1",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License",
    ),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    (
        "LGPL-3.0",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "Lesser General Public License as published by the Free Software Foundation, either version 3 of the License",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met: 1. Redistributions of source code must retain the above "
        "copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form "
        "must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY",
    ),
    (
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met: 1. Redistributions of source code must retain the above "
        "copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form "
        "must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution. 3. Neither the name of the copyright "
        "holder nor the names of its contributors may be used to endorse or promote products derived from this "
        "software without specific prior written permission",
    ),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    (
        "Zlib",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
        "held liable for any damages arising from the use of this software",
    ),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0"),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0"),
    ("CC-BY-3.0", "Licensed under CC BY 3.0"),
    ("CC-BY-SA-3.0", "Licensed under CC BY-SA 3.0"),
]
MIN_DICE = 0.8

MATCHES = "doc_id bigint, license string, score double, n_notices bigint"
_PUNCTUATION = r"""[\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]+"""


def normalised(column: pa.Array) -> pa.Array:
    """Lower-case, with ASCII punctuation read as space."""
    return pc.replace_substring_regex(pc.utf8_lower(column.fill_null("")), _PUNCTUATION, " ")


def word_pairs(texts) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all pairs of neighbouring words, and the text of each pair."""
    words = words_of(texts)
    code, at = shingle_codes(words, 2)
    return code, words.text[at]


class Template:
    def __init__(self, license: str, text: str):
        self.license = license
        _, texts = next(text_slices(normalised(pa.array([text]))))
        code, _ = word_pairs(texts)
        self.pairs, self.length = np.unique(code), len(code)

    def notices(self, code: np.ndarray, text: np.ndarray, least: float) -> list[tuple[int, int, int, float]]:
        """(text, first pair, end, Dice) of the best run from each place where one reaches ``least``."""
        n = len(self.pairs)
        # With x shared pairs, Dice is at most 2x / (x + n); a longer run than ``most`` has too many others.
        fewest, most = least * n / (2 - least), int(self.length * (2 - least) / least)
        known = np.isin(code, self.pairs)
        hits = np.concatenate([[0], np.cumsum(known)])
        starts = np.flatnonzero(known)
        ends = np.minimum(starts + most, np.searchsorted(text, text[starts], side="right"))
        near = hits[ends] - hits[starts] >= fewest - 1e-9
        found = []
        for i, end in zip(starts[near].tolist(), ends[near].tolist()):
            # Pairs count once, where they first stand in the run.
            new = np.zeros(end - i, bool)
            new[np.unique(code[i:end], return_index=True)[1]] = True
            dice = 2 * np.cumsum(new & known[i:end]) / (np.cumsum(new) + n)
            best = int(np.argmax(dice))
            if dice[best] >= least:
                found.append((int(text[i]), i, i + best + 1, float(dice[best])))
        return found


def license_notices(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = MIN_DICE) -> DataFrame:
    """One row per document: doc_id, its best licence, that Dice score, and its number of notices.

    Where notices of several templates overlap, the longest template with the best
    score counts.  A document without a notice, a null or an empty text has a null
    licence, score 0 and no notices; repeated rows give a row each.
    """
    on_workers(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [Template(*t) for t in templates]
        for batch in batches:
            best: list[str | None] = [None] * batch.num_rows
            score, count = np.zeros(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            for low, texts in text_slices(normalised(batch["text"])):
                code, text = word_pairs(texts)
                found = [
                    (row, first, last, dice, t.license)
                    for t in known
                    for row, first, last, dice in t.notices(code, text, least)
                ]
                taken: dict[int, list[tuple[int, int]]] = {}
                for row, first, last, dice, name in sorted(found, key=lambda x: (x[0], -x[3], x[1] - x[2], x[1])):
                    # Taken runs don't overlap, so only the neighbours in their order can meet this one.
                    runs = taken.setdefault(row, [])
                    at = bisect_left(runs, (first, last))
                    if (at and runs[at - 1][1] > first) or (at < len(runs) and runs[at][0] < last):
                        continue
                    runs.insert(at, (first, last))
                    count[low + row] += 1
                    if best[low + row] is None:
                        best[low + row], score[low + row] = name, dice
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(best, pa.string()), pa.array(score), pa.array(count)],
                ["doc_id", "license", "score", "n_notices"],
            )

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(run, MATCHES)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices of every document."""
    return license_notices(documents(spark, data_dir))
