"""Licence recognition from sentences.

Known licence sentences carry identifiers. A text is cut into sentences, these are
normalised and looked up, and the sequence of identifiers is matched against rules:
a licence applies if its sentences follow each other in order, with no other licence
sentence between them. All steps are column expressions on one row, so a corpus is
scanned without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import read_table

# Names of licences as short notices have them, after "licensed under" and the like.
NAMES = {
    "MIT": ["MIT License", "MIT License (MIT)", "MIT/X11 License", "X11 License", "Expat License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache Software License, Version 2.0"],
    "ISC": ["ISC License"],
    "0BSD": ["0BSD License", "Zero-Clause BSD License", "BSD Zero Clause License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "FreeBSD License"],
    "BSD-3-Clause": [
        "BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "Revised BSD License",
        'BSD 3-Clause "New" or "Revised" License',
    ],
    "MPL-1.1": ["Mozilla Public License, v. 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "MPL 2.0"],
    "EPL-1.0": ["Eclipse Public License v1.0", "EPL 1.0"],
    "EPL-2.0": ["Eclipse Public License v2.0", "EPL 2.0"],
    "EUPL-1.2": ["European Union Public Licence, version 1.2", "EUPL 1.2"],
    "CDDL-1.0": ["Common Development and Distribution License, version 1.0", "CDDL 1.0"],
    "CDDL-1.1": ["Common Development and Distribution License, version 1.1", "CDDL 1.1"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "BSL 1.0"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1", "OFL 1.1"],
    "MS-PL": ["Microsoft Public License", "MS-PL"],
    "Zlib": ["zlib License", "zlib/libpng License"],
    "Unlicense": ["Unlicense"],
    "WTFPL": ["WTFPL", "Do What The Fuck You Want To Public License"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal", "CC0 1.0", "Creative Commons Zero v1.0 Universal", "Creative Commons CC0 1.0 Universal License"],
}
for _terms, _name in {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        NAMES[f"CC-{_terms}-{_version}"] = [f"CC {_terms} {_version}", f"Creative Commons {_name} {_version} International License"]

# Sentences of public licence texts and notices, each as the part that a text is cut into:
# what stands before a colon, such as "This program is free software:", is one of its own.
SENTENCES = {
    "apache-notice": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache-warranty": 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    "apache-limits": "See the License for the specific language governing permissions and limitations under the License.",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "mit-warranty": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.',
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-names-end": "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "mpl-1.1-notice": 'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file except in compliance with the License.',
    "bsl-grant": 'Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following:',
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "unlicense-grant": "This is free and unencumbered software released into the public domain.",
    "cc0-grant": "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide.",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "reserved": "All rights reserved.",
}

# Licence, and the identifiers that must follow each other in a text.
RULES = [
    ("Apache-2.0", ("apache-notice",)),
    ("Apache-2.0", ("apache-notice", "apache-copy")),
    ("Apache-2.0", ("apache-notice", "apache-warranty")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-and",)),
    ("0BSD", ("0bsd-grant",)),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names-end")),
    ("MPL-1.1", ("mpl-1.1-notice",)),
    ("MPL-2.0", ("mpl-notice",)),
    ("BSL-1.0", ("bsl-grant",)),
    ("Zlib", ("zlib-grant",)),
    ("Unlicense", ("unlicense-grant",)),
    ("CC0-1.0", ("cc0-grant",)),
    ("all rights reserved", ("reserved",)),
]

# The GNU licences, by version: "or later" and that version alone.
for _short, _name, _version in (
    ("GPL", "General", "2.0"), ("GPL", "General", "3.0"), ("LGPL", "Library General", "2.0"), ("LGPL", "Lesser General", "2.1"),
    ("LGPL", "Lesser General", "3.0"), ("AGPL", "Affero General", "3.0"),
):
    _grant = f"you can redistribute it and/or modify it under the terms of the GNU {_name} Public License"
    _by, _number, _id = "as published by the Free Software Foundation", _version.removesuffix(".0"), f"{_short}-{_version}"
    for _licence, _later, _texts in (
        (_id, "", [f"{_grant} {_by}; version {_number} of the License.", f"{_grant} version {_number} {_by}."]),
        (f"{_id}-or-later", " or later", [f"{_grant} {_by}; either version {_number} of the License, or (at your option) any later version."]),
    ):
        NAMES[_licence] = [f"{name} {_version}{_later}" for name in (f"GNU {_name} Public License, version", f"GNU {_short}", _short)]
        for _i, _text in enumerate(_texts):
            SENTENCES[f"{_licence.lower()}-grant-{_i}"] = _text
            RULES.append((_licence, (f"{_licence.lower()}-grant-{_i}",)))

for _licence, _names in NAMES.items():
    _notices = [*(f"Licensed under the {name}." for name in _names), f"SPDX-License-Identifier: {_licence}"]
    for _i, _text in enumerate(_notices):
        SENTENCES[f"{_licence.lower()}-short-{_i}"] = _text
        RULES.append((_licence, (f"{_licence.lower()}-short-{_i}",)))

# A sentence ends at a full stop, colon, exclamation or question mark before a space
# that does not follow a lone "v." or stand within a licence tag. The name of a program
# before "is free software;" is cut off too.
_END = r"(?<=[.:!?]|\bsoftware;)(?<!\bv\.)(?<!SPDX-License-Identifier:)\s+"
# A line without words parts paragraphs.
_GAP = r"\n[^\w\n]*(?=\n)"
# The number or letter of a list item, as in "1)" or "(a)".
_ITEM = r"^\W*\w{1,3}\)\s+"


# What makes no difference between notices, after "+" and all marks are gone: how versions
# are written, the word licence, whose name a text protects, where to read more, and how a
# notice begins. A beginning that denies or asks stays, so such a sentence is not known.
_SAME = (
    (r" ?v(?:ersion)? ?(?=\d)", " "),
    (r"(?<=\d) 0\b", ""),
    (r"(?<=\d) (?:only|international|unported|generic)\b", ""),
    (r"(?: at your option)? any(?= later\b)", ""),
    (r"(?<= later) version\b", ""),
    (r" ?\blicen[sc]es?\b", ""),
    (r"(?<=\bnon) (?=commercial)", ""),
    (r"(?<=\bshare) (?=alike)", ""),
    (r"(?<=^neither) the names? of .+(?= nor the names? of)", ""),
    (r" see\b.*$", ""),
    (r" (?:which|and) (?:accompanies|is available)\b.*$", ""),
    (
        r"^(?:(?!(?:no|not|none|nothing|neither|never|if|unless|wh\w+)\b)(?:\w+ ){1,6}?(?:is|are) )?(?:made )?"
        r"(?:licen[sc]ed|released|distributed|published|available|provided) under (?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?",
        "under ",
    ),
)


def _letters(text: str) -> str:
    return re.sub(r"[^a-z0-9]+", " ", re.sub(r"(?<=\d)\+", " or later", text.lower())).strip()


def _normalise(sentence: Column) -> Column:
    """Lower-cased letters and digits with single spaces between words."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(sentence), r"(?<=\d)\+", " or later"), r"[^a-z0-9]+", " "))


def _key(text: str) -> str:
    return reduce(lambda found, same: re.sub(*same, found), _SAME, _letters(text)).strip()


def _key_of(normalised: Column) -> Column:
    """What sentences that say the same have in common."""
    return F.trim(reduce(lambda found, same: F.regexp_replace(found, *map(F.lit, same)), _SAME, normalised))


def _cue(sentences: Mapping[str, str]) -> str:
    """A pattern of words such that every known sentence has one of them. Other
    sentences need no normalising."""
    waiting = [set(_key(s).split()) for s in sentences.values()]
    cues = []
    while waiting:
        words = sorted({w for s in waiting for w in s if len(w) > 4} or {w for s in waiting for w in s})
        cues.append(max(words, key=lambda w: sum(w in s for s in waiting)))
        waiting = [s for s in waiting if cues[-1] not in s]
    return "(?i)(" + "|".join(cues) + ")"


def sentence_ids(text, sentences: Mapping[str, str] = SENTENCES) -> Column:
    """Identifiers of the known sentences of a text, in order.

    A known sentence may stand on one line, or begin on one line and end on a later one.
    It ends with its line or as sentences do. Marks of comments and lists do not matter.
    """
    text = F.coalesce(F.col(text).cast("string"), F.lit(""))
    # Of sentences that say the same the first gives the identifier.
    names = {_key(s): name for name, s in reversed(sentences.items())}
    known = F.create_map(*[F.lit(x) for item in names.items() for x in item])
    cue = _cue(sentences)
    # Each line has a word at least, so no known sentence covers more lines than this.
    most = max(len(_letters(s).split()) for s in sentences.values())

    def look_up(sentence: Column) -> Column:
        return F.element_at(known, _key_of(sentence))

    def from_each(lines: Column) -> Column:
        """For each line, the known sentence that begins there and ends with the last one."""

        def begins(_: Column, i: Column) -> Column:
            left = F.size(lines) - i
            return F.when(left <= most, look_up(F.array_join(F.slice(lines, i + 1, left), " ")))

        return F.transform(lines, begins)

    def in_lines(both: Column) -> Column:
        """The longest sentence that ends with the last line, after what single lines before it hold."""
        lines, ends = both["lines"], both["ends"]
        at = F.array_position(F.transform(ends, lambda name: name.isNotNull()), F.lit(True)).cast("int")
        before = F.slice(lines, 1, F.greatest(F.when(at > 0, at).otherwise(F.size(lines)) - 1, F.lit(0)))
        return F.concat(F.transform(before, look_up), F.slice(F.filter(ends, lambda name: name.isNotNull()), 1, 1))

    def in_sentence(sentence: Column) -> Column:
        lines = F.filter(F.transform(F.split(F.regexp_replace(sentence, _ITEM, ""), "\n"), _normalise), lambda line: line != "")
        # Arrays of one element give a name to what is used more than once, so that it is made once.
        both = F.transform(F.array(lines), lambda lines: F.struct(lines.alias("lines"), from_each(lines).alias("ends")))
        return F.flatten(F.transform(both, in_lines))

    parts = F.filter(F.split(text, rf"{_GAP}|{_END}"), lambda s: s.rlike(cue))
    found = F.filter(F.flatten(F.transform(parts, in_sentence)), lambda name: name.isNotNull())
    return F.when(text.rlike(cue), found).otherwise(F.array().cast("array<string>"))


def matched_licences(ids, rules: Sequence[tuple[str, Sequence[str]]] = RULES) -> Column:
    """Licences whose rule is met by a sequence of identifiers; where a longer rule is met
    at the same sentences, only that one counts."""

    def marked(of: Sequence[str]) -> str:
        return "".join(f"|{name}|" for name in of)

    def entry(licence: str, of: Sequence[str]) -> Column:
        longer = sorted({marked(other) for _, other in rules if marked(of) in marked(other)} - {marked(of)}, key=len, reverse=True)
        return F.struct(F.lit(licence).alias("licence"), F.lit(marked(of)).alias("ids"), F.lit("\n".join(longer)).alias("longer"))

    sequence = F.array_join(F.transform(F.col(ids), lambda name: F.concat(F.lit("|"), name, F.lit("|"))), "")

    def met_alone(rule: Column) -> Column:
        """Whether a rule is met where no longer one is: those are taken out first."""
        left = F.aggregate(F.split(rule["longer"], "\n"), sequence, lambda rest, longer: F.replace(rest, longer, F.lit(" ")))
        return F.contains(left, rule["ids"])

    table = F.array(*[entry(*rule) for rule in rules])
    met = F.filter(table, lambda rule: F.contains(sequence, rule["ids"]) & ((rule["longer"] == "") | met_alone(rule)))
    return F.array_sort(F.array_distinct(F.transform(met, lambda rule: rule["licence"])))


def recognise_licences(docs: DataFrame) -> DataFrame:
    """One row per input row: doc_id, sentences (identifiers in order), licences.

    A null or empty text has neither; an empty table gives an empty result; other
    columns of the input are ignored.
    """
    found = docs.select("doc_id", sentence_ids("text").alias("sentences"))
    return found.select("doc_id", "sentences", matched_licences("sentences").alias("licences"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in each document."""
    return recognise_licences(read_table(spark, data_dir, "documents"))
