"""Licence notices and texts in documents: short word sequences find candidates, alignment measures them."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Customary notices, standard headers and short full texts of common licences.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        'copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY'
        " KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A "
        "PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR "
        "ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,"
        " OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR '
        "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation; either version 3 of the License, or "
        "(at your option) any later version. This program is distributed in the hope that it will be useful, but "
        "WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR "
        "PURPOSE. See the GNU General Public License for more details.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation; either version 2 of the License, or "
        "(at your option) any later version. This program is distributed in the hope that it will be useful, but "
        "WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR "
        "PURPOSE. See the GNU General Public License for more details.",
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser"
        " General Public License as published by the Free Software Foundation; either version 3 of the License, or"
        " (at your option) any later version. This library is distributed in the hope that it will be useful, but "
        "WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR "
        "PURPOSE. See the GNU Lesser General Public License for more details.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL"
        " was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "BSD-3-Clause": [
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: 1. Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must "
        "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution. 3. Neither the name of the copyright"
        " holder nor the names of its contributors may be used to endorse or promote products derived from this "
        "software without specific prior written permission. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "
        'AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE '
        "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT "
        "SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, "
        "EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
        "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF "
        "LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN "
        "ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
    ],
    "BSD-2-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: 1. Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must "
        "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE "
        'COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT '
        "LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
        "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, "
        "INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF "
        "SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND"
        " ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR "
        "OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH"
        " DAMAGE.",
    ],
}
GRAM, BAND = 3, 8
_WORD = re.compile(r"\w+")


def scan_licences(docs: DataFrame, notices: dict[str, list[str]] = NOTICES, coverage: float = 0.8) -> DataFrame:
    """Finds notices of which at least ``coverage`` of the words occur in order.

    Returns doc_id, licence, coverage, start and end (characters of the text) and
    matched, a row for each place. Of notices that overlap, the one with the most
    matched words counts, then the best covered, then the first by name. Case and
    punctuation don't count. Null and empty texts have no notices.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = NoticeIndex(notices, coverage)
        for batch in batches:
            found = [(doc, *hit) for doc, text in zip(batch.column(0).to_pylist(), batch.column(1))
                     for hit in index.scan(text.as_py() or "", coverage)]
            columns = list(zip(*found)) or [[]] * 6
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, _TYPES)], _NAMES)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        scan, "doc_id long, licence string, coverage double, start long, end long, matched string")


_NAMES = ["doc_id", "licence", "coverage", "start", "end", "matched"]
_TYPES = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.string()]


class NoticeIndex:
    """An inverted index of all short word sequences of the notices.

    They have ``GRAM`` words, or fewer in a notice so short that changing all but
    ``coverage`` of its words could leave no sequence of that length whole.
    """

    def __init__(self, notices: dict[str, list[str]], coverage: float):
        self.notices = [(name, _WORD.findall(text.lower())) for name, texts in notices.items() for text in texts]
        self.counts = [Counter(words) for _, words in self.notices]
        self.index: dict[tuple[str, ...], list[tuple[int, int]]] = defaultdict(list)
        for which, (_, words) in enumerate(self.notices):
            least = max(1, math.ceil(coverage * len(words) - 1e-9))
            size = min(GRAM, math.ceil(least / (len(words) - least + 1)))
            for i in range(len(words) - size + 1):
                self.index[tuple(words[i:i + size])].append((which, i))
        self.sizes = sorted({len(gram) for gram in self.index})

    def scan(self, text: str, coverage: float) -> list[tuple[str, float, int, int, str]]:
        words = _WORD.findall(text.lower())
        places = {(which, i - at) for size in self.sizes for i, gram in enumerate(zip(*(words[k:] for k in range(size))))
                  if gram in self.index for which, at in self.index[gram]}
        if not places:
            return []
        hits = []
        for which, start in places:
            (name, notice), first = self.notices[which], max(0, start - BAND)
            around = words[first:max(0, start + len(notice) + BAND)]
            if (self.counts[which] & Counter(around)).total() < coverage * len(notice):
                continue  # too few of its words, in whatever order
            matched = align(notice, around)
            if matched and len(matched) >= coverage * len(notice):
                hits.append((-len(matched), -len(matched) / len(notice), name, first + matched[0], first + matched[-1]))
        spans, taken, found = [m.span() for m in _WORD.finditer(text)], [], []
        if len(spans) != len(words):  # lower case has changed the number of words
            spans = [m.span() for m in _WORD.finditer(text.lower())]
        for _, part, name, a, b in sorted(hits):
            if all(b < c or a > d for c, d in taken):
                taken.append((a, b))
                start, end = spans[a][0], spans[b][1]
                found.append((name, -part, start, end, text[start:end]))
        return sorted(found, key=lambda hit: hit[2])


def align(notice: list[str], words: list[str]) -> list[int]:
    """Positions in ``words`` of the most notice words that occur in order, within a band."""
    best: list[list[int]] = [[] for _ in range(len(words) + 1)]
    for i, wanted in enumerate(notice):
        row = [[]]
        for j, word in enumerate(words):
            longest = max(best[j + 1], row[j], key=len)
            if word == wanted and abs(i + BAND - j) <= 2 * BAND and len(best[j]) >= len(longest):
                longest = [*best[j], j]
            row.append(longest)
        best = row
    return best[-1]
