"""Licence notices in text.

Every text is cut into windows that overlap, so that a notice of any length lies whole in one of them. The
MinHash values of a window's shingles, taken in bands, are looked up among those of the notices. There
are as many bands as it takes for a window that holds a notice to meet it with the probability asked for.
What is found is verified: the share of the notice's shingles that the window really has.

Long licences are known by their whole text as well. It is cut into passages that overlap by half, each sought like a notice,
and passages of one licence that touch are reported as one.

Words are runs of digits, A-Z regardless of case, and all characters beyond ASCII. Texts that are null
or shorter than a shingle have no notices, and notices shorter than a shingle can't be found. Repeated rows have
the same notices each.
"""

from __future__ import annotations

import itertools
import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeprep.llm.arrays import each_utf8

_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
_BSD_2 = f"""{_BSD}: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_NAMES = """nor the names of its contributors may be used to endorse or promote products derived from this software
without specific prior written permission."""
_BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO
EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_FSF = "as published by the Free Software Foundation, either version"

#: Notices in common use, by SPDX identifier: names, titles, telling clauses, and whole texts where they are short.
NOTICES = {
    "MIT": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "Apache License Version 2.0, January 2004",
                   "you may not use this file except in compliance with the License. You may obtain a copy of the License at"],
    "GPL-3.0": ["GNU General Public License Version 3, 29 June 2007", "licensed under the GNU General Public License, version 3",
                "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "GPL-2.0": ["GNU General Public License Version 2, June 1991", "licensed under the GNU General Public License, version 2",
                "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "BSD-3-Clause": [f"{_BSD_2} 3. Neither the name of the copyright holder {_BSD_NAMES} {_BSD_END}", _BSD_NAMES,
                     "Licensed under the BSD 3-Clause License", "Released under the BSD 3-Clause License"],
    "BSD-2-Clause": [f"{_BSD_2} {_BSD_END}", "Licensed under the BSD 2-Clause License", "Released under the BSD 2-Clause License"],
    # By itself this sentence does not tell which of the two it is.
    "BSD-2-Clause OR BSD-3-Clause": [_BSD],
    "LGPL-3.0": ["licensed under the GNU Lesser General Public License, version 3", "GNU Lesser General Public License Version 3, 29 June 2007",
                 f"under the terms of the GNU Lesser General Public License {_FSF} 3 of the License"],
    "LGPL-2.1": ["licensed under the GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License Version 2.1, February 1999",
                 f"under the terms of the GNU Lesser General Public License {_FSF} 2.1 of the License"],
    "AGPL-3.0": ["licensed under the GNU Affero General Public License, version 3", "GNU Affero General Public License Version 3, 19 November 2007",
                 f"under the terms of the GNU Affero General Public License {_FSF} 3 of the License"],
    "Unlicense": ["This is free and unencumbered software released into the public domain",
                  "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary",
                  "Released under the Unlicense license"],
    "CC0-1.0": ["Creative Commons CC0 1.0 Universal", "Licensed under CC0 1.0", "has waived all copyright and related or neighboring rights to this work"],
    "EPL-2.0": ["made available under the terms of the Eclipse Public License 2.0", "made available under the terms of the Eclipse Public License v. 2.0",
                "Eclipse Public License - v 2.0", "licensed under the Eclipse Public License 2.0"],
    "EPL-1.0": ["made available under the terms of the Eclipse Public License v1.0", "Eclipse Public License - v 1.0"],
    "Zlib": ["This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0", "Boost Software License - Version 1.0 - August 17th, 2003"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
}

_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_ROWS = 2
_CHUNK = 1 << 17


#: Words of a passage of a long licence.
_PASSAGE = 80


def license_texts() -> dict[str, str]:
    """Whole texts of common licences that are too long to be quoted in full as notices, by SPDX identifier."""
    folder = resources.files("lakeprep.llm") / "license_texts"
    return {file.name.removesuffix(".txt"): file.read_text("utf-8") for file in folder.iterdir()}


def bands_needed(containment: float, probability: float, longer: float = 1.25) -> int:
    """Bands of two values after which a window with a notice has met it with ``probability``.

    The window has ``longer`` times as many shingles as the notice, and the share ``containment`` of the notice's.
    """
    alike = containment / (longer + 1 - containment)
    return math.ceil(math.log(1 - probability) / math.log(1 - alike**_ROWS))


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    total = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : len(words) - size + 1 + i]
    return total


def _hashes(words: list[bytes]) -> np.ndarray:
    """Numbers for words; they hold within one process, which compares with nothing from outside."""
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


class _Finder:
    def __init__(self, notices: Mapping[str, list[str]], size: int, containment: float, probability: float, wholes: Mapping[str, str] | None = None) -> None:
        self.size, self.containment = size, containment
        self.names: list[str] = []
        self.sets: list[np.ndarray] = []
        for name, texts in notices.items():
            for text in texts:
                if len(found := np.unique(_shingles(_hashes(text.encode().translate(_FOLD).split()), size))):
                    self.names.append(name)
                    self.sets.append(found)
        self.quoted = len(self.sets)
        for name, text in sorted((wholes or {}).items()):
            words = _hashes(text.encode().translate(_FOLD).split())
            for start in range(0, max(len(words) - _PASSAGE // 2, 1), _PASSAGE // 2):
                if len(found := np.unique(_shingles(words[start : start + _PASSAGE], size))):
                    self.names.append(name)
                    self.sets.append(found)
        # Notices of like length share windows: (shingles to a block, blocks to a window).
        self.shapes: dict[tuple[int, int], list[int]] = defaultdict(list)
        for i, own in enumerate(self.sets):
            block = 1 << max(0, (len(own) // 4).bit_length() - 1)
            self.shapes[block, -(-(len(own) + block - 1) // block)].append(i)
        self.bands = {(block, width): bands_needed(containment, probability, block * width / min(len(self.sets[i]) for i in own))
                      for (block, width), own in self.shapes.items()}
        random = np.random.default_rng(7)
        self.factors = random.integers(1 << 62, size=(max(self.bands.values(), default=0), _ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        # For each band and shape the notices by key, and which keys' last 16 bits occur at all.
        self.keys: list[dict[tuple[int, int], tuple[np.ndarray, dict[int, list[int]]]]] = []
        for band in self.factors:
            self.keys.append({})
            for shape, own in self.shapes.items():
                known: dict[int, list[int]] = defaultdict(list)
                for i in own:
                    known[int(self._key([self._mixed(self.sets[i], f).min(keepdims=True) for f in band])[0])].append(i)
                occurs = np.zeros(1 << 16, bool)
                occurs[[key & 0xFFFF for key in known]] = True
                self.keys[-1][shape] = occurs, dict(known)

    @staticmethod
    def _mixed(shingles: np.ndarray, factor: np.uint64) -> np.ndarray:
        mixed = shingles * factor
        return mixed ^ (mixed >> np.uint64(29))

    @staticmethod
    def _key(values: list[np.ndarray]) -> np.ndarray:
        return values[0] * np.uint64(0xC2B2AE3D27D4EB4F) + values[1]

    def candidates(self, shingles: np.ndarray) -> set[tuple[int, int, int]]:
        """(notice, first, end) of windows that share a band with a notice."""
        found: set[tuple[int, int, int]] = set()
        largest = max(block for block, _ in self.shapes)
        padded = np.concatenate([shingles, np.full(-len(shingles) % largest, shingles[-1])])
        for number, (band, keys) in enumerate(zip(self.factors, self.keys, strict=True)):
            blocks = {1: [self._mixed(padded, f) for f in band]}
            for level in (1 << i for i in range(1, largest.bit_length())):
                blocks[level] = [np.minimum(x[::2], x[1::2]) for x in blocks[level // 2]]
            for (block, width), (occurs, known) in keys.items():
                if number >= self.bands[block, width]:
                    continue
                least = []
                for values in blocks[block]:
                    length, reach = max(len(values) - width + 1, 1), 1
                    while reach < width and reach < len(values):
                        step = min(reach, width - reach, len(values) - 1)
                        values = np.minimum(values[:-step], values[step:])
                        reach += step
                    least.append(values[:length])
                at = self._key(least)
                near = np.flatnonzero(occurs[at & np.uint64(0xFFFF)])
                found.update((i, w * block, (w + width) * block) for w, key in zip(near.tolist(), at[near].tolist(), strict=True) for i in known.get(key, ()))
        return found

    def find(self, texts: list[bytes]) -> list[list[tuple[str, int, int, float]]]:
        """(notice, first word, end, share of its shingles) for each text."""
        found: list[list[tuple[str, int, int, float]]] = [[] for _ in texts]
        words = [text.translate(_FOLD).split() for text in texts]
        starts = np.cumsum([0, *map(len, words)])
        shingles = _shingles(_hashes([w for own in words for w in own]), self.size)
        if not len(shingles) or not self.sets:
            return found
        spans: dict[tuple[int, int], list[list[float]]] = defaultdict(list)
        for i, first, end in sorted(self.candidates(shingles)):
            place = first + np.flatnonzero(np.isin(shingles[first:end], self.sets[i]))
            text = np.searchsorted(starts, place, "right") - 1
            whole = place + self.size <= starts[text + 1]
            for t in np.unique(text[whole]).tolist():
                own = place[whole & (text == t)]
                share = len(np.unique(shingles[own])) / len(self.sets[i])
                if share >= self.containment:
                    a, b = int(own[0] - starts[t]), int(own[-1] - starts[t]) + self.size
                    last = spans[t, i][-1] if spans[t, i] else None
                    if last and a < last[1]:
                        last[1:] = [max(last[1], b), max(last[2], share)]
                    else:
                        spans[t, i].append([a, b, share])
        places = [(share, len(self.sets[i]), t, int(a), int(b), i) for (t, i), own in spans.items() if i < self.quoted for a, b, share in own]
        passages = sorted((t, self.names[i], a, b, share, i) for (t, i), own in spans.items() if i >= self.quoted for a, b, share in own)
        for (t, _), group in itertools.groupby(passages, key=lambda x: x[:2]):
            joined: list[list] = []
            for *_, first, end, share, i in group:
                if joined and first <= joined[-1][1]:
                    joined[-1][1:3] = max(joined[-1][1], end), max(joined[-1][2], share)
                else:
                    joined.append([first, end, share, i])
            places += [(share, end - first, t, int(first), int(end), i) for first, end, share, i in joined]
        for share, _, t, a, b, i in sorted(places, key=lambda x: (-round(x[0] * x[1]), -x[0], x[2:])):
            # Notices that differ in a version or a clause are found together; the one with most of the text has the place.
            if all(b <= first or end <= a for _, first, end, _ in found[t]):
                found[t].append((self.names[i], a, b, share))
        return found


_NOTICE = pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("containment", pa.float64())])


def licenses_in(text: Column, notices: Mapping[str, list[str]] = NOTICES, wholes: Mapping[str, str] | None = None, *, shingle_words: int = 5,
                containment: float = 0.8, probability: float = 0.999) -> Column:
    """Array of (license, start, end, containment) for the notices in each text, by place; positions count code points.

    ``wholes`` are whole texts of licences, of which longer passages are found; ``license_texts`` has some.
    """

    @F.arrow_udf("array<struct<license: string, start: int, end: int, containment: double>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = _Finder(notices, shingle_words, containment, probability, wholes)

        def rows(texts: list[bytes]) -> Iterator[list[dict]]:
            for text, found in zip(texts, finder.find(texts), strict=True):
                places = [m.span() for m in _WORD.finditer(text.decode())] if found else []
                yield [{"license": name, "start": places[a][0], "end": places[b - 1][1], "containment": share}
                       for name, a, b, share in sorted(found, key=lambda x: (x[1], x[2], x[0]))]

        for texts in batches:
            out, waiting, size = [], [], 0
            for text in each_utf8(texts):
                waiting.append(text)
                size += len(text)
                if size >= 8 * _CHUNK:
                    out += rows(waiting)
                    waiting, size = [], 0
            yield pa.array(out + list(rows(waiting)), pa.list_(_NOTICE))

    return find(text)
