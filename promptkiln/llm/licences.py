"""Recognise licences in texts by their sentences.

Sentences are normalised to lower-case words and looked up among known licence
sentences.  The identifiers found, in the order of the text, are then matched with
ordered rules: a licence is there if all sentences of one of its rules follow each
other, possibly with others in between.  Notices such as "this project is licensed
under ..." are recognised by the licence they name.
"""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from promptkiln.llm.storage import corpus_table
from promptkiln.llm.words import text_slices

#: Sentences of common licences and notices, by identifier, without punctuation.
SENTENCES = {
    "mit-notice": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-condition": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "as-is": "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "apache-notice": "licensed under the apache license version 2 0",
    "apache-header": "licensed under the apache license version 2 0 the license",
    "apache-compliance": "you may not use this file except in compliance with the license",
    "gpl3-notice": "this work is licensed under the gnu general public license version 3",
    "gpl3-program": "this program is licensed under the gnu general public license version 3",
    "by-nc-notice": "licensed under cc by nc 4 0",
    "by-notice": "licensed under cc by 4 0",
    "by-sa-notice": "licensed under cc by sa 4 0",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "mpl-terms": "this source code form is subject to the terms of the mozilla public license v",
    "mpl-copy": "if a copy of the mpl was not distributed with this file you can obtain one at https mozilla org mpl 2 0",
    "mpl-copy-http": "if a copy of the mpl was not distributed with this file you can obtain one at http mozilla org mpl 2 0",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-and": "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "0bsd-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "unlicense": "this is free and unencumbered software released into the public domain",
}
#: Headers of the GNU licences, after "free software:".  Some have a semicolon before the version, which ends a sentence.
GNU = {"AGPL-3.0": ("affero general", "3"), "LGPL-3.0": ("lesser general", "3"), "LGPL-2.1": ("lesser general", "2 1"),
       "LGPL-2.0": ("library general", "2"), "GPL-3.0": ("general", "3"), "GPL-2.0": ("general", "2")}
for _licence, (_kind, _version) in GNU.items():
    _terms = f"you can redistribute it and or modify it under the terms of the gnu {_kind} public license as published by the free software foundation"
    _later = f"either version {_version} of the license or at your option any later version"
    SENTENCES |= {f"{_kind} terms": _terms, f"version {_version} or later": _later, f"{_licence} header": f"{_terms} {_later}"}
#: Names of licences in notices, as normalised words.
GNU_VERSION = r"(?: public licen[sc]e)?(?: as published by the free software foundation)?(?: version| v)? ?v?"
NAMES = {
    "MIT": r"mit(?: licen[sc]e|$| or | and )|expat licen[sc]e",
    "Apache-2.0": r"apache(?: software)?(?: public)?(?: licen[sc]e)?(?: version| v)? ?v?2\b",
    "AGPL-3.0": rf"(?:affero general|agpl){GNU_VERSION}3\b",
    "LGPL-3.0": rf"(?:lesser general|lgpl){GNU_VERSION}3\b", "LGPL-2.1": rf"(?:lesser general|lgpl){GNU_VERSION}2 1\b",
    "GPL-3.0": rf"(?:gnu general|gpl){GNU_VERSION}3\b", "GPL-2.0": rf"(?:gnu general|gpl){GNU_VERSION}2\b",
    "MPL-2.0": r"(?:mozilla public licen[sc]e|mpl)(?: version| v)? ?v?2\b",
    "BSD-3-Clause": r"bsd 3 clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd",
    "BSD-2-Clause": r"bsd 2 clause|(?:2|two) clause bsd|simplified bsd|freebsd licen[sc]e",
    "ISC": r"isc licen[sc]e", "BSL-1.0": r"boost software licen[sc]e", "EPL-2.0": r"eclipse public licen[sc]e(?: version| v)? ?v?2\b",
    "CC-BY-NC-SA-4.0": r"(?:cc by|attribution) (?:nc|non ?commercial) (?:sa|share ?alike) 4 0",
    "CC-BY-NC-ND-4.0": r"(?:cc by|attribution) (?:nc|non ?commercial) (?:nd|no ?deriv\w+) 4 0",
    "CC-BY-NC-4.0": r"(?:cc by|attribution) (?:nc|non ?commercial) 4 0", "CC-BY-SA-4.0": r"(?:cc by|attribution) (?:sa|share ?alike) 4 0",
    "CC-BY-ND-4.0": r"(?:cc by|attribution) (?:nd|no ?deriv\w+) 4 0", "CC-BY-4.0": r"(?:cc by|attribution) 4 0", "CC0-1.0": r"cc0\b",
    "0BSD": r"0bsd", "Unlicense": r"the unlicense",
}
NAMED = [(licence, re.compile(rf"\b(?:{name})")) for licence, name in NAMES.items()]
#: What leads to the name in a notice, what denies it before that, and where what the notice grants ends.
NOTICE = re.compile(r"\b(?:licen[sc]ed|released|distributed|available|published|provided|covered) (?:under|by)\b")
DENIALS = {"not", "never", "nor", "t", "unless", "if", "formerly", "previously", "longer"}
TURN = re.compile(r"\b(?:not|unlike|except|instead|rather|but|while|whereas)\b")
ENDORSEMENT = re.compile(r"neither the names? of .{1,200} may be used to endorse or promote products derived from this software without specific prior written permission")
SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*([^\n]+)")
#: Sentence identifiers that make a licence, in order.  The first matching rule names it.
RULES = (
    ("MIT", ("mit-grant", "mit-condition", "as-is")), ("MIT", ("mit-notice",)), ("MIT", ("mit-licensed",)),
    ("Apache-2.0", ("apache-header", "apache-compliance")), ("Apache-2.0", ("apache-notice",)),
    ("GPL-3.0", ("gpl3-notice",)), ("GPL-3.0", ("gpl3-program",)),
    *((licence, (f"{licence} header",)) for licence in GNU),
    *((licence, (f"{kind} terms", f"version {version} or later")) for licence, (kind, version) in GNU.items()),
    ("CC-BY-NC-4.0", ("by-nc-notice",)), ("CC-BY-4.0", ("by-notice",)), ("CC-BY-SA-4.0", ("by-sa-notice",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MPL-2.0", ("mpl-terms", "mpl-copy")), ("MPL-2.0", ("mpl-terms", "mpl-copy-http")),
    ("ISC", ("isc-grant",)), ("ISC", ("isc-grant-and",)), ("0BSD", ("0bsd-grant",)), ("Unlicense", ("unlicense",)),
    *((licence, (f"{licence} named",)) for licence in NAMES),
)
IDENTIFIERS = {sentence: name for name, sentence in SENTENCES.items()}
#: Every known sentence holds one of these.
HINT = "licen[sc]e|permission|redistribut|warranty|unencumbered|(?:released|distributed|available|published|provided|covered)\\s+(?:under|by)"
#: Sentences end at a sign before white space, or at a line break if the text isn't wrapped.
ENDS = (re.compile(r"(?<=[.:;!?])\s+|\n\s*\n"), re.compile(r"(?<=[.:;!?])\s+|\n"))


def named_licences(words: str) -> list[str]:
    """Licences that a notice in the normalised sentence ``words`` grants."""
    notice = NOTICE.search(words)
    if not notice or DENIALS & set(words[:notice.start()].split()[-4:]):
        return []
    granted = TURN.split(words[notice.end():])[0]
    return [licence for licence, name in NAMED if name.search(granted)]


def known_sentences(text: str) -> list[tuple[int, str]]:
    """Place and identifier of each known licence sentence, in order."""
    found = set()
    for end in ENDS:
        begin = 0
        for stop, after in [*((m.start(), m.end()) for m in end.finditer(text)), (len(text), len(text))]:
            words = " ".join(re.findall(r"[^\W_]+", text[begin:stop].lower()))
            if words in IDENTIFIERS:
                found.add((begin, IDENTIFIERS[words]))
            elif ENDORSEMENT.fullmatch(words):
                found.add((begin, "bsd-endorsement"))
            elif end is ENDS[0]:  # half a wrapped sentence may lack its "not"
                found |= {(begin, f"{licence} named") for licence in named_licences(words)}
            begin = after
    for tag in SPDX.finditer(text):
        names = {re.sub(r"-only$|-or-later$|\+$", "", name) for name in re.findall(r"[\w.+-]+", tag[1])}
        found |= {(tag.start(), f"{licence} named") for licence in names & NAMES.keys()}
    return sorted(found)


def match_rules(names: list[str]) -> list[str]:
    """Licences whose rules the sequence of sentences meets.  A sentence counts for one licence only."""
    licences, left = [], list(names)
    for licence, rule in RULES:
        while True:
            places, begin = [], 0
            for name in rule:
                if name not in left[begin:]:
                    break
                places.append(left.index(name, begin))
                begin = places[-1] + 1
            if len(places) < len(rule):
                break
            left = [name for i, name in enumerate(left) if i not in places]
            if licence not in licences:
                licences.append(licence)
    return licences


def find_licences(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``licences`` and the ``sentences`` they were recognised by (``start`` in characters, ``name``).

    Documents without any have empty lists, null texts too.
    """
    def run(batches):
        for batch in text_slices(batches, "text"):
            texts = batch.column("text")
            sentences: list[list[dict]] = [[] for _ in texts]
            licences: list[list[str]] = [[] for _ in texts]
            likely = pc.fill_null(pc.match_substring_regex(texts, HINT, ignore_case=True), False)
            for i in pc.indices_nonzero(likely).to_pylist():
                found = known_sentences(texts[i].as_py())
                sentences[i] = [{"start": start, "name": name} for start, name in found]
                licences[i] = match_rules([name for _, name in found])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "licences": pa.array(licences, pa.list_(pa.string())),
                "sentences": pa.array(sentences, pa.list_(pa.struct([("start", pa.int32()), ("name", pa.string())])))})

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, licences array<string>, sentences array<struct<start int, name string>>")


def document_licences(spark, sf_dir: str) -> DataFrame:
    """Licences that each document states, with the sentences that show it."""
    return find_licences(corpus_table(spark, sf_dir, "documents"))
