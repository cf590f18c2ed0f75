"""License notices in documents, found by conditional compression.

The text around license vocabulary is compared with templates word by word, so
line breaks and other text beside a notice do not matter.  A stretch of words
counts if its exact difference from a template's wording is small.  It is then
compressed alone and with the template as a raw zstandard dictionary; of
overlapping stretches, the one whose template saves most is the notice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import cached_property

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetide.llm.texts import map_texts

#: Names under which licenses are referred to, by identifier.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal Public Domain Dedication"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPLv3"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL 2.0"],
}
#: Sentences that refer to a license by name.
REFERENCES = ["Licensed under {}.", "Released under {}.", "This work is licensed under {}.", "SPDX-License-Identifier: {}"]
#: Public license notices that are reproduced in full in files.
NOTICES = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "GPL-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "GPL-2.0": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
}
#: Every template has some of these words; texts without them are not searched.
VOCABULARY = r"(?i)licen[sc]e|released\W+under|spdx|copyright|permission\W+(is|to)|redistribut|free\W+software"
#: Words may go on after a dot or hyphen, also when a line ends at the hyphen.
_WORD = re.compile(r"[A-Za-z0-9]+(?:(?:[.-]|-[ \t\r]*\n[^A-Za-z0-9\n]*)[A-Za-z0-9]+)*")


def templates() -> list[tuple[str, str]]:
    """Identifier and wording of every known notice and reference."""
    named = [(i, r.format(n)) for i, names in NAMES.items() for n in [*names, i] for r in REFERENCES]
    return named + list(NOTICES.items())


def _words(text: str) -> tuple[list[str], list[tuple[int, int]]]:
    """Words in lower case without articles, and where each begins and ends."""
    found = [(re.sub(r"-\s[^a-z0-9]*", "-", m[0].lower()), m.span()) for m in _WORD.finditer(text)]
    found = [f for f in found if f[0] not in ("the", "a")]
    return [w for w, _ in found], [at for _, at in found]


class LicenseScanner:
    """Finds the wording of templates in texts."""

    def __init__(self, known: list[tuple[str, str]], max_difference: float = 0.1):
        self.known, self.max_difference = known, max_difference
        covered = all(re.search(VOCABULARY, t) for _, t in known)
        self.vocabulary = VOCABULARY if covered else r"[A-Za-z0-9]"

    def __getstate__(self) -> dict:
        return {k: getattr(self, k) for k in ("known", "max_difference", "vocabulary")}

    @cached_property
    def _plain(self) -> zstandard.ZstdCompressor:
        return zstandard.ZstdCompressor(level=3)

    @cached_property
    def _primed(self) -> list[zstandard.ZstdCompressor]:
        raw = zstandard.DICT_TYPE_RAWCONTENT
        dictionaries = [zstandard.ZstdCompressionDict(t.encode(), dict_type=raw) for _, t in self.known]
        return [zstandard.ZstdCompressor(level=3, dict_data=d) for d in dictionaries]

    @cached_property
    def _wanted(self) -> list[list[str]]:
        return [_words(t)[0] for _, t in self.known]

    @cached_property
    def _pieces(self) -> dict[str, list[tuple[list[str], int, int]]]:
        """Pieces of all templates by first word, with template and offset.

        A template is cut into one piece more than the words that may differ,
        so each notice holds at least one piece unchanged.
        """
        pieces: dict[str, list] = {}
        for i, wanted in enumerate(self._wanted):
            n = int(self.max_difference * len(wanted)) + 1
            cuts = [len(wanted) * k // n for k in range(n + 1)]
            for begin, end in zip(cuts, cuts[1:]):
                if begin < end:
                    pieces.setdefault(wanted[begin], []).append((wanted[begin:end], i, begin))
        return pieces

    def _regions(self, text: str) -> Iterator[str]:
        """Parts of a text that are near license vocabulary, room for the longest template on both sides."""
        room, begin, end = 2 * max((len(t) for _, t in self.known), default=0), 0, 0
        for hit in re.finditer(self.vocabulary, text):
            if hit.start() - room > end:
                if end:
                    yield text[begin:end]
                begin = hit.start() - room
            end = hit.end() + room
        if end:
            yield text[begin:end]

    def _closest(self, wanted: list[str], words: list[str]) -> tuple[int, int, int] | None:
        """Differing words, begin and end of the stretch of ``words`` that is closest to ``wanted``."""
        parts = [m for m in SequenceMatcher(None, wanted, words, False).get_matching_blocks() if m.size]
        best = None
        for i, first in enumerate(parts):
            common = 0
            for last in parts[i:]:
                common += last.size
                end = last.b + last.size
                option = (len(wanted) + end - first.b - 2 * common, first.b, end)
                best = min(best or option, option)
        return best

    def _confirmed(self, words: list[str]) -> set[tuple[int, int, int, int]]:
        """Begin, end, template and differing words of all stretches close enough to a template."""
        found, tried = set(), {}
        for at, word in enumerate(words):
            for piece, i, offset in self._pieces.get(word, ()):
                if words[at : at + len(piece)] != piece:
                    continue
                wanted, start = self._wanted[i], at - offset
                spare = int(self.max_difference * len(wanted))
                if i in tried and abs(start - tried[i]) <= spare:
                    continue
                tried[i] = start
                low = max(start - 2 * spare, 0)
                window = words[low : start + len(wanted) + 2 * spare]
                different, begin, end = self._closest(wanted, window)
                numbers = {w for w in wanted if w[0].isdigit()}
                if different <= spare and numbers <= set(window[begin:end]):
                    found.add((low + begin, low + end, i, different))
        return found

    def scan(self, text: str) -> list[tuple[str, float, int, str]]:
        """License, share of bytes saved, differing words and wording of every notice, in order."""
        notices = []
        for region in self._regions(text):
            words, places = _words(region)
            options = []
            for begin, end, i, different in self._confirmed(words):
                notice = region[places[begin][0] : places[end - 1][1]]
                notice += re.match(r"[^\w\s]*", region[places[end - 1][1] :])[0]
                alone = len(self._plain.compress(notice.encode()))
                saved = alone - len(self._primed[i].compress(notice.encode()))
                row = (self.known[i][0], saved / alone, different, notice.replace("\n", " "))
                options.append((-saved, different, begin, end, i, row))
            chosen: list[tuple] = []
            for _, _, begin, end, _, row in sorted(options):
                if all(end <= b or begin >= e for b, e, _ in chosen):
                    chosen.append((begin, end, row))
            notices += [row for _, _, row in sorted(chosen)]
        return notices


def license_notices(docs: DataFrame, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """doc_id, license, saved, different_words and notice of every confirmed notice.

    Documents without one, null and empty texts give no row; a notice that
    recurs in a text, and repeated documents, give a row each time.
    """
    scanner = LicenseScanner(templates() if known is None else known)

    def run(rows, texts):
        found = [(i, *m) for i, t in zip(rows[0], texts) for m in scanner.scan(t.decode())]
        names = ("doc_id", "license", "saved", "different_words", "notice")
        return {name: [f[k] for f in found] for k, name in enumerate(names)}

    schema = "doc_id bigint, license string, saved double, different_words bigint, notice string"
    return map_texts(docs.where(F.col("text").rlike(scanner.vocabulary)), ["doc_id"], run, schema)
