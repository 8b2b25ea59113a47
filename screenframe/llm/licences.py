"""Recognise licences in texts by the sentences they are made of.

A text is normalised and searched for known licence sentences, and the sequence of the
identifiers found is matched against rules: a licence holds where its sentences follow one
another in order, with any other text between them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known sentences of licence texts and notices, some in several wordings. Case, punctuation and line
#: breaks don't matter; what ``<names>`` and ``<under>`` stand for is in ``PLACEHOLDERS``.
SENTENCES: dict[str, str | list[str]] = {
    "mit-notice": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                 "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                 "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                 "furnished to do so, subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or "
                     "substantial portions of the Software.",
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-compliance": "you may not use this file except in compliance with the License.",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-header": "This program is free software:",
    "gpl3-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                  "published by the Free Software Foundation, either version 3 of the License, or (at your option) "
                  "any later version.",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0.",
    "cc-by-notice": "Licensed under CC BY 4.0.",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions "
                  "and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                  "and the following disclaimer in the documentation and/or other materials provided with the "
                  "distribution.",
    "bsd-endorsement": "Neither the name of <names> nor the names of its contributors may be used to "
                       "endorse or promote products derived from this software without specific prior written "
                       "permission.",
    "bsd-warranty": "This software is provided by <names> \"as is\" and any express or "
                    "implied warranties, including, but not limited to, the implied warranties of merchantability and "
                    "fitness for a particular purpose are disclaimed.",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the "
                       "following acknowledgement:",
    "bsd-author": "The name of <names> may not be used to endorse or promote products derived from this software "
                  "without specific prior written permission.",
    "mit-condition-next": "The above copyright notice and this permission notice (including the next paragraph) shall "
                          "be included in all copies or substantial portions of the Software.",
}

#: Sentences that make a licence by themselves: titles of full texts, grants and file headers.
SUFFICIENT = {
    "Apache-2.0": ["Apache License Version 2.0, January 2004"],
    "MIT-0": ["to permit persons to whom the Software is furnished to do so. The software is provided \"as is\", "
              "without warranty of any kind"],
    "ISC": [f"Permission to use, copy, modify, {x} distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
            for x in ("and", "and/or")],
    "0BSD": [f"Permission to use, copy, modify, {x} distribute this software for any purpose with or without fee is "
             "hereby granted. The software is provided \"as is\"" for x in ("and", "and/or")],
    "MPL-1.1": ["Mozilla Public License Version 1.1",
                "The contents of this file are subject to the Mozilla Public License Version 1.1"],
    "MPL-2.0": ["Mozilla Public License Version 2.0",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "EPL-1.0": ["Eclipse Public License - v 1.0", "This program and the accompanying materials are made available under "
                "the terms of the Eclipse Public License v1.0"],
    "EPL-2.0": ["Eclipse Public License - v 2.0", "This program and the accompanying materials are made available under "
                "the terms of the Eclipse Public License 2.0"],
    "CDDL-1.0": ["Common Development and Distribution License (CDDL) Version 1.0"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "Zlib": ["The origin of this software must not be misrepresented; you must not claim that you wrote the original "
             "software."],
    "BSL-1.0": ["Boost Software License - Version 1.0 - August 17th, 2003"],
    "Artistic-1.0": ["The intent of this document is to state the conditions under which a Package may be copied, such "
                     "that the Copyright Holder maintains some semblance of artistic control"],
    "Artistic-2.0": ["The Artistic License 2.0"],
    "OFL-1.1": ["SIL Open Font License Version 1.1 - 26 February 2007"],
    "WTFPL": ["Do what the fuck you want to public license Version 2, December 2004"],
}

#: Names by which notices call a licence, after words such as "licensed under the" or "License:".
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "MIT-0": ["MIT-0", "MIT No Attribution License"],
    "ISC": ["ISC License", "ISC"],
    "0BSD": ["0BSD", "Zero-Clause BSD License"],
    "BSD-2-Clause": ["BSD-2-Clause", "BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD-3-Clause", "BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "Apache-2.0": ["Apache-2.0", "Apache-2.0 License", "Apache License 2.0", "Apache License, Version 2.0",
                   "Apache License v2.0", "Apache 2 License"],
    "MPL-1.1": ["MPL-1.1", "Mozilla Public License 1.1", "Mozilla Public License, Version 1.1"],
    "MPL-2.0": ["MPL-2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0",
                "Mozilla Public License, Version 2.0"],
    "EPL-1.0": ["EPL-1.0", "Eclipse Public License 1.0", "Eclipse Public License v1.0"],
    "EPL-2.0": ["EPL-2.0", "Eclipse Public License 2.0", "Eclipse Public License v2.0"],
    "CDDL-1.0": ["CDDL-1.0"],
    "CC0-1.0": ["CC0-1.0", "CC0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["Zlib", "Zlib License"],
    "BSL-1.0": ["BSL-1.0", "Boost Software License 1.0", "Boost Software License, Version 1.0"],
    "Artistic-2.0": ["Artistic-2.0", "Artistic License 2.0"],
    "OFL-1.1": ["OFL-1.1", "SIL Open Font License 1.1", "SIL Open Font License, Version 1.1"],
    "WTFPL": ["WTFPL"],
}

for _licence, _short, _title, _version, _date in [
    ("GPL-1.0", "GPL", "General Public License", "1", "February 1989"),
    ("GPL-2.0", "GPL", "General Public License", "2", "June 1991"),
    ("GPL-3.0", "GPL", "General Public License", "3", "29 June 2007"),
    ("LGPL-2.0", "LGPL", "Library General Public License", "2", "June 1991"),
    ("LGPL-2.1", "LGPL", "Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "LGPL", "Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "AGPL", "Affero General Public License", "3", "19 November 2007"),
]:
    _terms = f"it under the terms of the GNU {_title}"
    _published = "as published by the Free Software Foundation"
    SUFFICIENT[_licence] = [
        f"GNU {_title} Version {_version}, {_date}",
        *(f"{_terms} {_published}, {x}" for x in (
            f"either version {_version} of the License", f"either version {_version}, or (at your option)",
            f"version {_version} of the License", f"version {_version}.")),
        f"{_terms} version {_version} {_published}", f"{_terms}, version {_version}, {_published}"]
    NAMES[_licence] = [
        f"{name}{version}{later}" for name in (f"GNU {_title} ", f"GNU {_short} ", f"{_short} ", f"GNU {_short}", _short)
        for version in {f"v{_version}", f"v{_licence[-3:]}", *(() if name[-1] != " " else (
            _version, _licence[-3:], f"version {_version}", f"version {_licence[-3:]}"))}
        for later in ("", " only", " or later", " or any later version", ", or (at your option) any later version")]

for _version in ("1.2", "1.3"):
    SUFFICIENT[f"GFDL-{_version}"] = [
        f"GNU Free Documentation License Version {_version}, {'November 2002' if _version == '1.2' else '3 November 2008'}",
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        f"Documentation License, Version {_version}"]
    NAMES[f"GFDL-{_version}"] = [f"GFDL-{_version}", f"GNU Free Documentation License, Version {_version}"]

for _code, _titles in {
    "BY": ["Attribution"],
    "BY-SA": ["Attribution-ShareAlike", "Attribution-Share Alike"],
    "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivative Works"],
    "BY-NC": ["Attribution-NonCommercial", "Attribution-Non-Commercial"],
    "BY-NC-SA": ["Attribution-NonCommercial-ShareAlike", "Attribution-Noncommercial-Share Alike"],
    "BY-NC-ND": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"],
}.items():
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        _area = {"3.0": "Unported", "4.0": "International"}.get(_version, "Generic")
        SUFFICIENT[f"CC-{_code}-{_version}"] = [
            *(f"Creative Commons {t} {_version} {_area} Public License" for t in _titles),
            *(f"{t} {_version} {x} Creative Commons Corporation is not a law firm" for t in _titles for x in (_area, ""))]
        NAMES[f"CC-{_code}-{_version}"] = [f"CC {_code} {_version}", f"CC {_code} {_version} License"] + [
            f"Creative Commons {t} {_version}{x}{y}" for t in _titles
            for x in ("", " License", f" {_area}", f" {_area} License") for y in ("", f" (CC {_code} {_version})")]

SENTENCES |= {f"{licence.lower()}-text": wordings for licence, wordings in SUFFICIENT.items()}
SENTENCES |= {f"{licence.lower()}-named": [f"{before} {n}" for before in ("<under>", "<also>") for n in names]
              for licence, names in NAMES.items()}

#: Licences by the sentences that make them up, in order.
RULES = [
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-licensed"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("Apache-2.0", ["apache-notice"]),
    ("Apache-2.0", ["apache-header", "apache-compliance"]),
    ("GPL-3.0", ["gpl3-notice"]),
    ("GPL-3.0", ["gpl-header", "gpl3-terms"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]),
    ("CC-BY-4.0", ["cc-by-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-notice"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-warranty"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement", "bsd-warranty"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-author", "bsd-warranty"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorsement", "bsd-warranty"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-author", "bsd-warranty"]),
    ("MIT", ["mit-grant", "mit-condition-next"]),
    *((licence, [f"{licence.lower()}-text"]) for licence in SUFFICIENT),
    *((licence, [f"{licence.lower()}-named"]) for licence in NAMES),
]

#: What stands for any names, up to 40 words, for the words before a licence's name in a notice, and for those
#: between it and the next name. The last hold only where the sentence before ends: ``\G`` in a text, the start
#: in a sentence that was cut out.
PLACEHOLDERS = {
    "<names>": r"(?:[ \n][a-z0-9]++){0,40}?",
    "<under>": r"(?:(?:[ \n](?:it|(?:this|the|all)(?:[ \n][a-z0-9]++){1,3}?)[ \n](?:is|are))?"
               r"(?:[ \n](?:dual|also))?[ \n](?:licensed|released|distributed|published|available|made[ \n]available)[ \n]under"
               r"(?:[ \n]the[ \n]terms[ \n]of)?(?:[ \n](?:either|any|both)(?:[ \n]of)?)?(?:[ \n](?:the|an?))?"
               r"|(?:[ \n]spdx)?[ \n]license(?:[ \n]identifier)?)",
    "<also>": r"(?:(?<=[a-z0-9])\G|\A)[ \n](?:and[ \n]or|and|or)(?:[ \n](?:the|an?))?",
}


#: A sentence of so many words is known inside a line as well; a shorter one could be part of a
#: statement that says something else, so only these words may follow it in its line.
LONG_WORDS = 16
_GOES_ON = r"(?=\n| (?:see|and|or|with|at[ \n]your[ \n]option)[ \n])"


def _parts(sentence: str) -> list[str]:
    """Regular expressions that match, one after the other, a sentence in a normalised text."""
    words = re.findall("<[a-z]+>|[a-z0-9]+", sentence.lower())
    parts = [PLACEHOLDERS.get(w, "[ \n]" + w) for w in words]
    if len(words) >= LONG_WORDS:
        return [*parts, "(?=[ \n])"]
    return [*parts, _GOES_ON] if words[0] == "<also>" else ["(?=\n)", *parts, _GOES_ON]


def _any_of(sequences: list[list[str]]) -> str:
    """One regular expression for all sequences of parts, in which equal beginnings stand once."""
    following: dict[str, list[list[str]]] = {}
    for part, *rest in sequences:
        following.setdefault(part, []).append(rest)
    ways = [part + (_any_of(rests) if rests[0] else "") for part, rests in following.items()]
    return ways[0] if len(ways) == 1 else f"(?:{'|'.join(ways)})"


def _normal(text: Column) -> Column:
    """Lower-case words with one character between them: a line break where a line or a sentence ends, else a space."""
    text = F.concat(F.lit("\n"), F.lower(F.coalesce(text.cast("string"), F.lit(""))), F.lit("\n"))
    text = F.regexp_replace(text, r"[.!?:;][\"')\]*_]*\s", "\n")
    text = F.regexp_replace(F.regexp_replace(text, "[^a-z0-9\r\n]+", " "), " ?[\r\n][\r\n ]*", "\n")
    return F.concat(F.lit("\n"), text)  # so that no text begins as if it went on


def known_sentences(text: Column, sentences: dict[str, str | list[str]] | None = None) -> Column:
    """Identifiers of the known licence sentences of a text, in order of appearance.

    A sentence may run over several lines. It starts and ends with a line or at punctuation before
    white space; one of ``LONG_WORDS`` words or more may have other words before and after it in its line.
    """
    known = {name: sorted(map(_parts, [s] if isinstance(s, str) else s), key=len, reverse=True)
             for name, s in (sentences or SENTENCES).items()}
    longest_first = sorted((parts for wordings in known.values() for parts in wordings), key=len, reverse=True)
    found = F.regexp_extract_all(_normal(text), F.lit(_any_of(longest_first)), F.lit(0))

    def name_of(sentence: Column) -> Column:
        line = F.concat(sentence, F.lit("\n"))
        return F.coalesce(*[F.when(line.rlike(rf"\A{_any_of(wordings)}\n\z"), F.lit(name))
                            for name, wordings in known.items()])

    return F.transform(found, name_of)


def _in_order(ids: list[str], rules: list[tuple[str, list[str]]]) -> str:
    """A regular expression for sentences that follow one another with others in between.

    What may not stand between them are sentences that would make the rule a longer one: a licence of four
    clauses isn't also one of three.
    """
    longer = {i for _, others in rules if set(ids) < set(others) for i in others} - set(ids)
    return "".join(
        (rf"(?:\|(?!(?:{'|'.join(map(re.escape, sorted({i, *longer})))})\|)[^|]++)*+" if n else "") + rf"\|{re.escape(i)}(?=\|)"
        for n, i in enumerate(ids))


def licences(sentence_ids: Column, rules: list[tuple[str, list[str]]] | None = None) -> Column:
    """Sorted names of the licences whose rule the sequence of sentence identifiers meets."""
    rules = rules or RULES
    line = F.concat(F.lit("|"), F.array_join(sentence_ids, "|"), F.lit("|"))
    met = [F.when(line.rlike(_in_order(ids, rules)) if len(ids) > 1 else F.array_contains(sentence_ids, ids[0]), F.lit(name))
           for name, ids in rules]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*met))))


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, its licence ``sentences`` in order, and the ``licences`` they amount to.

    A text without known sentences, an empty or a null one has two empty arrays; sentences without
    their licence's others leave ``licences`` empty.
    """
    found = docs.select(F.col(id_col).alias("doc_id"), known_sentences(F.col(text_col)).alias("sentences"))
    return found.withColumn("licences", licences(F.col("sentences")))
