"""Licence notices in texts, found by their likeness to templates.

A passage (a line, a paragraph, the whole text, or a window of about the template's
length anywhere in it) and a template are compared by
the Dice coefficient of their sets of word pairs: twice the pairs in common,
divided by the pairs of both. Two sets can only reach a coefficient d if the
smaller has at least d / (2 - d) times as many pairs as the larger, so most
templates are ruled out by their size alone. For the same reason a window must
share that part of the template's pairs. So one of any few pairs more than the rest
must occur in the text, and only texts with one of them are searched for windows.
Where passages of different licences overlap, the nearest template counts, so the full
text of a licence is not taken for the notices that it quotes.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Mapping
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, types as T

from tablecast.llm.common import map_texts, slices, texts
from tablecast.sources.tables import read_table

SIMILARITY = 0.8

# Short licence texts and the notices that usually stand for longer ones, by SPDX identifier.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
        CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
        permissions and limitations under the License.""",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY
        KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
        PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR
        ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
        OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ],
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ],
    "AGPL-3.0-only": ["This work is licensed under the GNU Affero General Public License, version 3."],
    "AGPL-3.0-or-later": [
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version.""",
    ],
    "GPL-2.0-only": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-2.0-or-later": [
        """This program is free software; you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 2 of the License, or
        (at your option) any later version.""",
    ],
    "LGPL-2.1-only": ["This work is licensed under the GNU Lesser General Public License, version 2.1."],
    "LGPL-2.1-or-later": [
        """This library is free software; you can redistribute it and/or modify it under the terms of the GNU
        Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or
        (at your option) any later version.""",
    ],
    "LGPL-3.0-only": ["This work is licensed under the GNU Lesser General Public License, version 3."],
    "LGPL-3.0-or-later": [
        """This library is free software: you can redistribute it and/or modify it under the terms of the GNU
        Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version.""",
    ],
    "GPL-3.0-only": ["This work is licensed under the GNU General Public License, version 3."],
    "GPL-3.0-or-later": [
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version.""",
    ],
    "MPL-2.0": [
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-ND-4.0": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "CC-BY-NC-SA-4.0": [
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC-ND-4.0": [
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ],
    "CC-BY-3.0": [
        "Licensed under CC BY 3.0.",
        "This work is licensed under a Creative Commons Attribution 3.0 Unported License.",
    ],
    "CC-BY-SA-3.0": [
        "Licensed under CC BY-SA 3.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.",
    ],
    "CC0-1.0": [
        "Licensed under CC0 1.0.",
        """To the extent possible under law, the author has waived all copyright and related or neighboring rights to
        this work.""",
    ],
    "BSD-2-Clause": [
        "Licensed under the BSD 2-Clause License.",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: 1. Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must
        reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT
        HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
        IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
        SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
        EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
        SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
        LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
        ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: 1. Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must
        reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution. 3. Neither the name of the copyright
        holder nor the names of its contributors may be used to endorse or promote products derived from this
        software without specific prior written permission. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT
        HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
        IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
        SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
        EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
        SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
        LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
        ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
    ],
    "LicenseRef-all-rights-reserved": ["All rights reserved."],
}


def standard_templates() -> dict[str, list[str]]:
    """The notices above and the full texts in ``licence_texts``, whose files are named by SPDX identifier."""
    templates = {name: list(versions) for name, versions in NOTICES.items()}
    for file in files(__package__).joinpath("licence_texts").iterdir():
        templates.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text("utf-8"))
    return templates


# Letters of any language and digits; the rest separates words.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_PARAGRAPH = re.compile(rb"\n[ \t\r\x0b\x0c]*\n")


def word_pairs(text: bytes) -> frozenset[tuple[bytes, bytes]]:
    """The pairs of neighbouring words of the lower-cased text without punctuation."""
    words = _WORD.findall(text.lower())
    return frozenset(zip(words, words[1:]))


class Templates:
    """Templates in order of size, with an index of all their word pairs."""

    def __init__(self, templates: Mapping[str, Iterable[str]], similarity: float):
        found = [(word_pairs(text.encode()), name) for name, versions in templates.items() for text in versions]
        found.sort(key=lambda x: (len(x[0]), x[1]))
        self.pairs, self.names = [p for p, _ in found], [n for _, n in found]
        self.sizes = [len(p) for p in self.pairs]
        self.any_pair = frozenset().union(*self.pairs)
        self.similarity = similarity
        self.bound = similarity / (2 - similarity)
        self.least = [max(1, math.ceil(size * self.bound - 1e-9)) for size in self.sizes]
        self.anchors: dict[tuple[bytes, bytes], list[int]] = {}
        for i, template in enumerate(self.pairs):
            # Pairs of long words are rare in other texts.
            longest = sorted(template, key=lambda p: (-len(p[0]) - len(p[1]), p))
            for pair in longest[: self.sizes[i] - self.least[i] + 1]:
                self.anchors.setdefault(pair, []).append(i)

    def match(self, pairs: frozenset[tuple[bytes, bytes]]) -> tuple[int, str, float] | None:
        """The best template for a passage's pairs, if one is similar enough; of equals, the first by name.

        Gives the pairs in common less those that only one side has, the name and the coefficient.
        """
        low = bisect_left(self.sizes, len(pairs) * self.bound)
        high = bisect_right(self.sizes, len(pairs) / self.bound)
        if low == high or not pairs or pairs.isdisjoint(self.any_pair):
            return None
        common = {i: len(pairs & self.pairs[i]) for i in range(low, high)}
        score, name, i = min((-2 * n / (len(pairs) + self.sizes[i]), self.names[i], i) for i, n in common.items())
        return (3 * common[i] - len(pairs) - self.sizes[i], name, -score) if -score >= self.similarity else None

    def windows(self, pairs: list[tuple[bytes, bytes]], i: int) -> Iterator[tuple[int, float, int, int]]:
        """For each place where template ``i`` can begin, the nearest window if it is similar enough.

        Gives the pairs in common less those that only one side has, the coefficient, and both ends.
        """
        template, size, least = self.pairs[i], self.sizes[i], self.least[i]
        longest = math.ceil(size / self.bound)
        inside = np.fromiter((pair in template for pair in pairs), bool, len(pairs))
        last: dict[tuple[bytes, bytes], int] = {}
        before = np.empty(len(pairs), np.int64)  # where each pair stood last
        for k, pair in enumerate(pairs):
            before[k] = last.get(pair, -1)
            last[pair] = k
        places = np.flatnonzero(inside)
        for start, enough in zip(places.tolist(), places[least - 1 :].tolist()):
            if enough - start >= longest:
                continue
            new = before[start : start + longest] < start
            shared = new & inside[start : start + longest]
            seen, common = np.cumsum(new), np.cumsum(shared)
            scores = np.where(shared, 2 * common / (seen + size), 0.0)
            best = len(scores) - 1 - int(np.argmax(scores[::-1]))  # of equals, the longest
            if scores[best] >= self.similarity:
                yield int(3 * common[best] - seen[best]) - size, float(scores[best]), start, start + best + 1

    def scan(self, text: bytes) -> dict[str, float]:
        """Every licence found in the text, with its highest coefficient."""
        lines, paragraphs = text.split(b"\n"), _PARAGRAPH.split(text)
        passages = lines + (paragraphs if len(paragraphs) < len(lines) else [])
        whole = word_pairs(text)
        found: dict[str, float] = {}
        near = sorted({i for pair in self.anchors.keys() & whole for i in self.anchors[pair]})
        near = [i for i in near if len(whole) >= self.least[i] and len(self.pairs[i] & whole) >= self.least[i]]
        if not near:
            return found
        words = _WORD.findall(text.lower())
        ordered = list(zip(words, words[1:]))
        windows = [(-gain, self.names[i], -score, start, end) for i in near for gain, score, start, end in self.windows(ordered, i)]
        matches = {passage: self.match(word_pairs(passage)) for passage in dict.fromkeys(passages)}
        for split in (lines, paragraphs, [text]):
            start = 0
            for passage in split:
                end = start + len(_WORD.findall(passage.lower()))
                match = self.match(whole) if passage is text else matches.get(passage)
                if match:
                    windows.append((-match[0], match[1], -match[2], start, end - 1))
                start = end
        taken: list[tuple[int, int, str]] = []  # apart from one another, in order
        for _, name, score, start, end in sorted(windows):
            low = bisect_right(taken, start, key=lambda x: x[1])
            high = bisect_left(taken, end, key=lambda x: x[0])
            if all(other == name for _, _, other in taken[low:high]):
                found[name] = max(-score, found.get(name, 0.0))
                if low >= high:
                    taken.insert(low, (start, end, name))
        return found


def find_licences(
    docs: DataFrame, templates: Mapping[str, Iterable[str]] | None = None, similarity: float = SIMILARITY
) -> DataFrame:
    """(doc_id, licence, score): one row for every licence found in a row of ``docs`` (doc_id, text).

    NULL and empty texts have none. The templates, by default :func:`standard_templates`, are
    constants of the job and go to every task.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    templates = standard_templates() if templates is None else templates

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Templates(templates, similarity)
        for part in slices(batches):
            found = [(i, name, score) for i, t in enumerate(texts(part)) for name, score in sorted(known.scan(t).items())]
            at, names, scores = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").take(pa.array(at, pa.int64())),
                    pa.array(names, pa.string()),
                    pa.array(scores, pa.float64()),
                ],
                ["doc_id", "licence", "score"],
            )

    found = [T.StructField("licence", T.StringType()), T.StructField("score", T.DoubleType())]
    return map_texts(docs.select("doc_id", "text"), run, T.StructType([docs.schema["doc_id"], *found]))


def document_licences(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licences(read_table(spark, base, "documents"))
