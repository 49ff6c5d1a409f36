"""Find licence notices and texts inside documents, whatever surrounds them."""

from __future__ import annotations

import re
from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from clicktrail.llm.batches import map_batches, read_documents, text_column
from clicktrail.llm.words import WordHashes, sequences

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution. {}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED "
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR "
    "PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, "
    "INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS "
    "OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF "
    "THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_NOT_ENDORSED = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission. "
)
_GNU = (
    "This {what} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
    "the Free Software Foundation; either version {version} of the License, or (at your option) any later version. This {what} "
    "is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details. You should have received a copy "
    "of the GNU {name} along with this {what}; if not, "
)
_POST = "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA."
_SITE = "see <https://www.gnu.org/licenses/>."
_GPL, _LGPL, _AGPL = (f"{kind}General Public License" for kind in ("", "Lesser ", "Affero "))

_CC_NAMES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
_SPDX = (
    "MIT", "ISC", "Unlicense", "Apache-2.0", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0",
    *(f"{name}-{which}" for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0") for which in ("only", "or-later")),
)

#: Common licence notices and short licence texts, as their authors publish them.
TEMPLATES = {
    "All-rights-reserved": "All rights reserved.",
    "BSD-2-Clause-notice": "Released under the BSD 2-Clause License.",
    "BSD-3-Clause-notice": "Released under the BSD 3-Clause License.",
    "GPL-2.0-notice": "This work is licensed under the GNU General Public License, version 2.",
    "LGPL-2.1-notice": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL-3.0-notice": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0-notice": "This work is licensed under the GNU Affero General Public License, version 3.",
    "MPL-2.0-notice": "Licensed under the Mozilla Public License, Version 2.0.",
    **{f"CC-{kind}-{version}-notice": f"Licensed under CC {kind} {version}." for kind in _CC_NAMES for version in _CC_VERSIONS},
    **{
        f"CC-{kind}-{version}-named": f"This work is licensed under a Creative Commons {name} {version} {scope} License."
        for kind, name in _CC_NAMES.items()
        for version, scope in _CC_VERSIONS.items()
    },
    **{
        f"CC-{kind}-{version}-available": f"Available under the Creative Commons {name} License {version}."
        for kind, name in _CC_NAMES.items()
        for version in _CC_VERSIONS
    },
    **{f"{name}-identifier": f"SPDX-License-Identifier: {name}" for name in _SPDX},
    **{
        f"{kind}-{version}.0-short-{'gnu-' if maker else ''}notice": f"Licensed under the {maker}{kind} v{version}."
        for kind, version in (("GPL", 2), ("GPL", 3), ("LGPL", 3), ("AGPL", 3))
        for maker in ("", "GNU ")
    },
    "CC0-1.0-notice": "Released under CC0 1.0 Universal.",
    "BSD-2-Clause": _BSD.format(""),
    "BSD-3-Clause": _BSD.format(_NOT_ENDORSED),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    ),
    "CC0-1.0": (
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to "
        "this software to the public domain worldwide. This software is distributed without any warranty. You should have "
        "received a copy of the CC0 Public Domain Dedication along with this software. If not, see "
        "<http://creativecommons.org/publicdomain/zero/1.0/>."
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
        "compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, "
        "commercial or non-commercial, and by any means."
    ),
    "GPL-2.0-or-later": _GNU.format(what="program", name=_GPL, version="2") + _POST,
    "LGPL-2.1-or-later": _GNU.format(what="library", name=_LGPL, version="2.1") + _POST,
    "LGPL-3.0-or-later": _GNU.format(what="program", name=_LGPL, version="3") + _SITE,
    "AGPL-3.0-or-later": _GNU.format(what="program", name=_AGPL, version="3") + _SITE,
    "MIT-notice": "Released under the MIT License.",
    "Apache-2.0-notice": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0-notice": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
        "notice and this permission notice shall be included in all copies or substantial portions of the Software. THE "
        "SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
        "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS "
        "OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
        "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS "
        "PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED "
        "WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, "
        "OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION "
        "OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF "
        "THIS SOFTWARE."
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
        "applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
        "governing permissions and limitations under the License."
    ),
    "GPL-3.0-or-later": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later "
        "version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
        "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more "
        "details. You should have received a copy of the GNU General Public License along with this program. If not, see "
        "<https://www.gnu.org/licenses/>."
    ),
}
LIKENESS = 0.8
_WORD = re.compile(r"\w+")
_SHORT = re.compile(r"v\d")
_BEFORE_VERSION = {"version", "v", "bsd", "cc0", "by", "sa", "nc", "nd"}
_HASHES = WordHashes()


def word_pairs(text: str) -> np.ndarray:
    """Hashes of the text's neighbouring words, in order; case and punctuation don't count."""
    return sequences(_HASHES.of([w.encode() for w in _WORD.findall(text.lower())]), 2)


def _telling(text: str) -> np.ndarray:
    """Which of the text's word pairs tell licences apart.

    They hold a version, which is a short number after another, ``version`` or a licence's short name, or one
    like ``v3``, or they hold the name after ``identifier``.
    """
    words = _WORD.findall(text.lower())
    short = [w.isdigit() and len(w) < 3 for w in words]
    return np.array(
        [
            short[i] and (short[i - 1] or words[i - 1] in _BEFORE_VERSION) or words[i - 1] == "identifier" or bool(_SHORT.fullmatch(words[i]))
            for i in range(1, len(words))
        ],
        bool,
    )


@dataclass
class Found:
    licence: str
    likeness: float
    first_word: int
    n_words: int


class LicenceScanner:
    """Compares passages of a text with licence templates by the Dice coefficient of their word pairs."""

    def __init__(self, templates: dict[str, str], likeness: float):
        self._likeness = likeness
        self._names = list(templates)
        self._sets = [np.unique(word_pairs(templates[name])) for name in self._names]
        if not 0 < likeness <= 1 or not all(map(len, self._sets)):
            raise ValueError("templates need two words at least, and a likeness above 0")
        # a passage must name the template's version or identifier, so that others are not taken for it
        self._versions = [word_pairs(t)[_telling(t)] for t in templates.values()]
        self._all = np.unique(np.concatenate(self._sets))
        self._has = np.array([np.isin(self._all, own) for own in self._sets])

    def scan(self, text: str) -> list[Found]:
        """The best passages that don't overlap, in order."""
        pairs = word_pairs(text)
        at = np.minimum(np.searchsorted(self._all, pairs), len(self._all) - 1)
        hits = np.flatnonzero(self._all[at] == pairs)
        found = []
        counts = self._has[:, at[hits]].sum(axis=1)
        for name, own, has, version, count in zip(self._names, self._sets, self._has, self._versions, counts.tolist()):
            # a passage that is alike enough shares at least so many pairs, and is at most so long
            shared = int(np.ceil(len(own) * self._likeness / (2 - self._likeness) - 1e-9))
            if count < shared:
                continue
            longest = int(len(own) * (2 - self._likeness) / self._likeness + 1e-9)
            mine = hits[has[at[hits]]]
            ends = np.searchsorted(mine, mine + longest)
            for i in np.flatnonzero(ends - np.arange(len(mine)) >= shared).tolist():
                best = self._best_end(pairs, own, mine[i : ends[i]], shared)
                if best and np.isin(version, pairs[mine[i] : mine[i] + best[1] - 1]).all():
                    found.append(Found(name, best[0], int(mine[i]), best[1]))
        kept: list[Found] = []  # in order, never overlapping
        for one in sorted(found, key=lambda f: (-f.likeness, -f.n_words, f.first_word)):
            i = bisect_left(kept, one.first_word, key=lambda f: f.first_word)
            free = i == 0 or kept[i - 1].first_word + kept[i - 1].n_words <= one.first_word
            if free and (i == len(kept) or one.first_word + one.n_words <= kept[i].first_word):
                kept.insert(i, one)
        return kept

    def _best_end(self, pairs: np.ndarray, own: np.ndarray, hits: np.ndarray, shared: int) -> tuple[float, int] | None:
        """The likeness and number of words of the best passage from the first hit to another."""
        window = pairs[hits[0] : hits[-1] + 1]
        _, firsts = np.unique(window, return_index=True)
        size = np.zeros(len(window), np.int64)
        size[firsts] = 1
        common = np.zeros(len(window), np.int64)
        common[firsts] = np.isin(window[firsts], own, assume_unique=True)
        dice = 2 * common.cumsum() / (size.cumsum() + len(own))
        end = int(dice.argmax())
        return (float(dice[end]), end + 2) if dice[end] >= self._likeness - 1e-12 else None


def scan_licences(docs: DataFrame, templates: dict[str, str] | None = None, likeness: float = LIKENESS) -> DataFrame:
    """``doc_id, licence, likeness, first_word, n_words``: a row for each licence passage found in a whole text.

    Words are runs of letters, digits and ``_``, counted from 0.  Where passages overlap, the one
    most like its template stays (ties: the longer, then the earlier, then the template named
    first).  A text that is null, empty or free of licences gives no row; repeated rows are each
    scanned, and other columns are ignored.
    """
    scanner = LicenceScanner(templates or TEMPLATES, likeness)
    sent = docs.sparkSession.sparkContext.broadcast(scanner)  # as small as the templates

    def scan(batch):
        rows = [
            (doc, f.licence, f.likeness, f.first_word, f.n_words)
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
            for f in sent.value.scan(text)
        ]
        names = ("doc_id", "licence", "likeness", "first_word", "n_words")
        return dict(zip(names, zip(*rows))) if rows else dict.fromkeys(names, ())

    schema = "doc_id long, licence string, likeness double, first_word long, n_words long"
    return map_batches(docs.select("doc_id", text_column()), scan, schema)


def scan_licences_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licence passages in the stored documents."""
    return scan_licences(read_documents(spark, folder))
