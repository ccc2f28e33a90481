"""Licence recognition by sentences.

A text is cut into sentences, each sentence is normalised (lower case, letters and digits only)
and looked up among sentences known from licence texts and notices.  Headings, table rows and code
often lack a full stop, so a known sentence may also start or end at any line break.  The
identifiers found, in reading order, are compared with the ordered identifiers of every licence.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm.common import read_table

# Normalised sentences of well-known licence texts and notices, by identifier.
SENTENCES = {
    "mit-notice": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-condition": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "apache2-notice": "licensed under the apache license version 2 0",
    "apache2-notice-long": "licensed under the apache license version 2 0 the license",
    "apache2-compliance": "you may not use this file except in compliance with the license",
    "gpl2-notice": "this work is licensed under the gnu general public license version 2",
    "gpl3-notice": "this work is licensed under the gnu general public license version 3",
    "gpl-terms": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "cc-by-4": "licensed under cc by 4 0",
    "cc-by-sa-4": "licensed under cc by sa 4 0",
    "cc-by-nc-4": "licensed under cc by nc 4 0",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-endorse": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-and": "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "mpl2-form": "this source code form is subject to the terms of the mozilla public license v",  # "v." ends the sentence
    "cc0-waiver": "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "all-rights-reserved": "all rights reserved",
}

# Stands for the end of the text in a sequence: no known sentence follows.
END = "."

# Licences by SPDX identifier: sequences of sentence identifiers, each of which states it.
LICENCES = {
    "MIT": [["mit-notice"], ["mit-licensed"], ["mit-grant", "mit-condition"]],
    "Apache-2.0": [["apache2-notice"], ["apache2-notice-long", "apache2-compliance"]],
    "GPL-2.0": [["gpl2-notice"]],
    "GPL-3.0": [["gpl3-notice"], ["gpl-terms"]],
    "CC-BY-4.0": [["cc-by-4"]],
    "CC-BY-SA-4.0": [["cc-by-sa-4"]],
    "CC-BY-NC-4.0": [["cc-by-nc-4"]],
    "BSD-2-Clause": [["bsd-source", "bsd-binary"]],
    "BSD-3-Clause": [["bsd-source", "bsd-binary", "bsd-endorse"]],
    "ISC": [["isc-grant"], ["isc-grant-and"]],
    "MPL-2.0": [["mpl2-form"]],
    "CC0-1.0": [["cc0-waiver"]],
    "Unlicense": [["unlicense"]],
    # Before a licence these words only belong to its copyright line.
    "Proprietary": [["all-rights-reserved", END]],
}

# Names that follow "licensed under" and the like, besides the SPDX identifier.
NAMES = {
    "MIT": ["mit license", "expat license", "mit x11 license"],
    "Apache-2.0": ["apache license version 2 0", "apache license 2 0", "apache license v2 0", "apache 2 0 license", "apache license version 2", "apache 2 license"],
    "BSD-2-Clause": ["bsd 2 clause license", "2 clause bsd license", "simplified bsd license"],
    "BSD-3-Clause": ["bsd 3 clause license", "3 clause bsd license", "new bsd license", "modified bsd license"],
    "ISC": ["isc license"],
    "MPL-2.0": ["mozilla public license 2 0", "mozilla public license version 2 0", "mpl 2 0 license"],
    "CC0-1.0": ["cc0", "cc0 1 0 universal", "creative commons zero", "creative commons cc0 1 0 universal license"],
    "Unlicense": [], "0BSD": [], "Zlib": ["zlib license"], "BSL-1.0": ["boost software license version 1 0"],
    "EPL-1.0": ["eclipse public license 1 0"], "EPL-2.0": ["eclipse public license 2 0", "eclipse public license version 2 0"],
    "Artistic-2.0": ["artistic license 2 0"], "EUPL-1.2": [], "OFL-1.1": ["sil open font license version 1 1"], "ODbL-1.0": ["open database license"],
}
for _short, _long, _version in [("GPL", "general", "2.0"), ("GPL", "general", "3.0"), ("LGPL", "library general", "2.0"), ("LGPL", "lesser general", "2.1"),
                                ("LGPL", "lesser general", "3.0"), ("AGPL", "affero general", "3.0")]:
    _name, _v = f"{_short}-{_version}", _version.removesuffix(".0").replace(".", " ")
    _full, _brief = f"gnu {_long} public license", _short.lower()
    _titles = [f"{a} {b}{_v}" for a, b in product((_full, _brief, f"gnu {_brief}"), ("", "v", "version "))] + [f"{_brief}v{_v}", f"{_brief} {_version.replace('.', ' ')}"]
    NAMES[_name] = [t + later for t, later in product(_titles, ("", " only", " or later", " or any later version"))]
    _terms = f"you can redistribute it and or modify it under the terms of the {_full} as published by the free software foundation"
    _or_later = f"either version {_v} of the license or at your option any later version"
    SENTENCES |= {f"{_brief}-{_long.split()[0]}-terms": _terms, f"version-{_version}-or-later": _or_later, f"version-{_version}": f"version {_v} of the license",
                  f"{_name}-terms-or-later": f"{_terms} {_or_later}", f"{_name}-terms-only": f"{_terms} version {_v} of the license"}
    LICENCES.setdefault(_name, []).extend([
        [f"{_brief}-{_long.split()[0]}-terms", f"version-{_version}-or-later"], [f"{_brief}-{_long.split()[0]}-terms", f"version-{_version}"],
        [f"{_name}-terms-or-later"], [f"{_name}-terms-only"]])
for _parts, _version in product(("by", "by sa", "by nc", "by nd", "by nc sa", "by nc nd"), ("1 0", "2 0", "2 5", "3 0", "4 0")):
    _words = " ".join({"by": "attribution", "sa": "sharealike", "nc": "noncommercial", "nd": "noderivatives"}[x] for x in _parts.split())
    NAMES[f"CC-{_parts.upper().replace(' ', '-')}-{_version.replace(' ', '.')}"] = [f"cc {_parts} {_version} license"] + [
        f"creative commons {_words} {_version}{a}{b}" for a, b in product(("", " international", " unported", " generic"), ("", " license"))]
for _name, _names in NAMES.items():
    for _title in [re.sub(r"\W+", " ", _name.lower()), *_names]:
        SENTENCES[f"{_name}:{_title.replace(' ', '-')}"] = f"licensed under {_title}"
        LICENCES.setdefault(_name, []).append([f"{_name}:{_title.replace(' ', '-')}"])

# Replaced in the text before it is cut: holders' names, which may hold full stops, and SPDX lines.
_SPDX = r"(?<=SPDX-License-Identifier:[^\n]{0,200})"
REWRITTEN = {
    r"(?i)\ball\s+rights\s+reserved\b": "\n$0\n",
    r"(?i)\bneither\W+the\W+names?\W+of\W+(?s:.{1,200}?)\W+nor\W+the\W+names\W+of\W+(?:its\W+|their\W+)?contributors\b":
        "neither the name of the copyright holder nor the names of its contributors",
    r"(?i)\bto\W+the\W+extent\W+possible\W+under\W+law\W+(?s:.{1,200}?)\W+has\W+waived\b": "to the extent possible under law the author has waived",
    rf"[ )]WITH [\w.-]+{_SPDX}": "",
    rf"[ )](?:OR|AND)[ (]{_SPDX}": "\nLicensed under ",
    r"(?i)\bSPDX-License-Identifier:[ \t(]*([\w.+-]+)": "\nLicensed under $1\n",
}
# Ways to begin a statement, all reduced to "under".
OPENING = (r"(?<![^\n])(?:(?:this|the|our|all)[ \n](?:[^ \n]+[ \n]){1,4}(?:is|are)[ \n])?(?:licensed|released|distributed|published|available|provided)"
           r"[ \n]under[ \n](?:the[ \n]terms[ \n]of[ \n])?(?:(?:the|an?)[ \n])?")

# Sentences end at a full stop, colon, semicolon, question or exclamation mark before white
# space or the end, and at blank lines.
SENTENCE_END = r"[.:;!?]+(?:\s+|$)|\n\s*\n"


def _any_of(sentences: Iterable[list[str]]) -> str:
    """Expression for the longest of the sentences that goes up to the end of a line; its words
    may stand on several lines.  Common beginnings are shared, so that a text is compared with
    all sentences at once."""
    following: dict[str, list[list[str]]] = {}
    for first, *rest in sentences:
        following.setdefault(first, []).append(rest)
    options = []
    for word, rests in following.items():
        longer = [r for r in rests if r]
        more = rf"[ \n]{_any_of(longer)}" if longer else ""
        options.append(word + (f"(?:{more})?" if more and [] in rests else more))
    return options[0] if len(options) == 1 else f"(?:{'|'.join(options)})"


def sentence_ids(text: Column, sentences: Mapping[str, str] = SENTENCES) -> Column:
    """Identifiers of the known licence sentences of a text, in reading order."""
    names: dict[str, str] = {}
    for name, words in sentences.items():
        names.setdefault(re.sub(OPENING, "under ", words), name)
    known = F.from_json(F.lit(json.dumps(names)), "map<string,string>")
    at_lines = F.lit(rf"(?<![^\n]){_any_of(s.split() for s in names)}(?![^\n])")
    for pattern, plain in REWRITTEN.items():
        text = F.regexp_replace(text, pattern, plain)

    def found(sentence: Column) -> Column:
        words = F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}\n]+", " ")
        lines = F.trim(F.regexp_replace(words, r" ?\n[ \n]*", "\n"))
        return F.regexp_extract_all(F.regexp_replace(F.replace(lines, F.lit("licence"), F.lit("license")), OPENING, "under "), at_lines, F.lit(0))

    stated = F.flatten(F.transform(F.split(text, SENTENCE_END), found))
    return F.transform(stated, lambda s: known[F.translate(s, "\n", " ")])


def find_licences(docs: DataFrame, sentences: Mapping[str, str] = SENTENCES,
                  licences: Mapping[str, list[list[str]]] = LICENCES) -> DataFrame:
    """(doc_id, licences, sentences) for every row of ``docs``.

    ``sentences`` are the licence sentences recognised, ``licences`` the licences of which one
    sequence occurs among them in order and without another known sentence in between.  Of two
    BSD licences only the longer is reported.  Both are empty for null and empty texts.
    Other rules than the default ones can be given as ``sentences`` and ``licences``.
    """
    found = F.coalesce(sentence_ids(F.col("text"), sentences), F.array().cast("array<string>"))
    line = F.concat(F.lit(" "), F.array_join("sentences", " "), F.lit(f" {END} "))

    rules = F.from_json(F.lit(json.dumps([{"name": name, "ids": f" {' '.join(ids)} "} for name, sequences in licences.items() for ids in sequences])),
                        "array<struct<name:string,ids:string>>")
    stated = F.array_distinct(F.transform(F.filter(rules, lambda r: F.contains(F.col("line"), r["ids"])), lambda r: r["name"]))
    stated = F.when(F.size("sentences") > 0, stated).otherwise(F.array().cast("array<string>"))
    longest = F.when(F.array_contains(stated, "BSD-3-Clause"), F.array_remove(stated, "BSD-2-Clause")).otherwise(stated)
    return (
        docs.select("doc_id", found.alias("sentences")).withColumn("line", line)
        .select("doc_id", longest.alias("licences"), "sentences")
    )


def licence_report(spark: SparkSession, root: str) -> DataFrame:
    """Licences stated in every document."""
    return find_licences(read_table(spark, root, "documents"))
