"""Find licence notices by conditional compression.

A block of text that repeats a notice compresses much better once the compressor
knows the notice. Each candidate block is compressed with every template as a
raw zstandard dictionary, and the templates are ranked by the bytes they save.
The words in which the block differs from the best template then decide: a notice
may gain or lose a few words, but not those that tell licences apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Common notices, as authors put them into texts, and the standard headers and first sentences of licence texts. Names
# before a colon are those of licences.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "BSD-3-Clause": "Released under the BSD 3-Clause License.",
    "MPL-2.0": "This work is subject to the terms of the Mozilla Public License, version 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0.",
    "CC0-1.0": "Released under CC0 1.0.",
    "all-rights-reserved": "All rights reserved.",
    "MIT: heading": "MIT License",
    "MIT: text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "BSD: text": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "GPL-2.0: header": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
    "GPL-3.0: header": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
    "LGPL-3.0: header": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License",
    "AGPL-3.0: header": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License",
}
CUES = r"(?i)licen[sc]e|copyright|copyleft|rights\s+reserved|released\s+under|public\s+domain|subject\s+to\s+the\s+terms|permission\s+is\s+hereby\s+granted|redistribution\s+and\s+use"
# A block is a sentence, also one wrapped over several lines. A full stop inside a number such as 4.0 doesn't end it.
END = re.compile(r"\.(?!\w)|\n[ \t\r]*\n")
REACH = 600  # characters of a block on each side of its cue; notices are shorter
WORD = re.compile(r"\w+(?:[.-]\w+)*")
# Words that may be missing or added without changing which licence is meant.
LOOSE = set("a an the this that is are of to and or in on by with for work works text document content file software under terms license licensed licence licenced released distributed available published version copyright c see details".split())


@dataclass(frozen=True)
class Match:
    licence: str
    saved: float  # bytes that the template saves, as a share of its own compressed size
    added: list[str]
    missing: list[str]


class NoticeFinder:
    def __init__(self, notices: dict[str, str], least_saved: float) -> None:
        self.least_saved = least_saved
        self.words = {name: WORD.findall(text.lower()) for name, text in notices.items()}
        self.plain = zstandard.ZstdCompressor(level=3, write_checksum=False, write_content_size=False)
        empty = len(self.plain.compress(b""))
        self.sizes = {name: len(self.plain.compress(text.encode())) - empty for name, text in notices.items()}
        self.primed = {
            name: zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT), write_checksum=False, write_content_size=False, write_dict_id=False)
            for name, text in notices.items()
        }

    def match(self, block: str) -> Match | None:
        """The template that saves most of its own size and whose wording agrees; None if there is none."""
        body = block.strip().encode()
        alone = len(self.plain.compress(body))
        ranked = sorted((((alone - len(tool.compress(body))) / self.sizes[name], name) for name, tool in self.primed.items()), key=lambda x: (-x[0], x[1]))
        own = WORD.findall(block.lower())
        for share, name in ranked:
            if share < self.least_saved:
                break
            steps = SequenceMatcher(None, self.words[name], own, autojunk=False).get_opcodes()
            missing = [w for kind, a, b, _, _ in steps if kind != "equal" for w in self.words[name][a:b]]
            added = [w for kind, _, _, a, b in steps if kind != "equal" for w in own[a:b]]
            inside = [w for kind, a, _, c, d in steps if kind in ("replace", "insert") and 0 < a < len(self.words[name]) for w in own[c:d]]
            if LOOSE.issuperset(missing) and LOOSE.issuperset(inside) and 2 * len(missing) < len(self.words[name]):
                return Match(name.split(":")[0], share, added, missing)
        return None


def find_licences(docs: DataFrame, notices: dict[str, str] = NOTICES, least_saved: float = 0.3) -> DataFrame:
    """Every licence notice in every text, one row each.

    ``docs`` has doc_id and text; other columns are ignored. Returns doc_id, licence, begin and end (code points), notice (the block's
    text), saved, and the words added to and missing from the template. Texts without a notice, null and
    empty ones have no row; repeated notices have one each. Candidate blocks are the sentences with a word that licences use; of several notices in one
    sentence, the best match counts. Only the licences of ``notices`` are known.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder, cue = NoticeFinder(notices, least_saved), re.compile(CUES)
        known: dict[str, Match | None] = {}
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                done = -1
                for hint in cue.finditer(text):
                    if hint.start() < done:
                        continue
                    begin = max(hint.start() - REACH, done, 0)
                    begin = max([begin, *(end.end() for end in END.finditer(text, begin, hint.start()))])
                    stop = END.search(text, hint.end(), hint.end() + REACH)
                    done = stop.end() if stop else min(hint.end() + REACH, len(text))
                    # A notice may also stand on a line of its own within a long block.
                    line = max(begin, text.rfind("\n", begin, hint.start()) + 1), text.find("\n", hint.end(), done) % (done + 1)
                    for first, last in ((begin, done), line):
                        first += len(text[first:last]) - len(text[first:last].lstrip())
                        block = text[first:last].rstrip()
                        if block not in known:
                            if len(known) > 100_000:
                                known.clear()
                            known[block] = finder.match(block)
                        if found := known[block]:
                            rows.append((doc_id, found.licence, first, first + len(block), block, found.saved, found.added, found.missing))
                            break
            yield pd.DataFrame(rows, columns=["doc_id", "licence", "begin", "end", "notice", "saved", "added", "missing"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").where(F.col("text").rlike(CUES)).mapInPandas(find, f"doc_id {kind}, licence string, begin int, end int, notice string, saved double, added array<string>, missing array<string>")
