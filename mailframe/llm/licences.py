"""Licence notices in documents, recognised by their sentences.

Sentences are normalised to lower-case words and looked up in a catalogue of
known licence sentences. A document thereby becomes a short sequence of
sentence identifiers, and a licence is found where its rule's identifiers occur
in order. Only built-in functions are used, and no row is moved.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known sentences by identifier, cut where `_SENTENCE_ENDS` cuts and normalised
# as `_normal` does.
SENTENCES = {
    "mit-notice": "released under the mit license",
    "mit-notice-2": "licensed under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files the software to deal in the software without restriction including without "
    "limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software "
    "and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-keep": "the above copyright notice and this permission notice shall be included in all copies or substantial "
    "portions of the software",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is "
    "hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-2": "permission to use copy modify and distribute this software for any purpose with or without fee is "
    "hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "apache-notice": "licensed under the apache license version 2 0",
    "apache-header": "licensed under the apache license version 2 0 the license",
    "apache-header-2": "the asf licenses this file to you under the apache license version 2 0 the license",
    "apache-use": "you may not use this file except in compliance with the license",
    "apache-header-3": "licensed under the apache license version 2 0 the license you may not use this file except in "
    "compliance with the license",
    "apache-terms": "see the license for the specific language governing permissions and limitations under the license",
    "gpl3-notice": "this work is licensed under the gnu general public license version 3",
    "mpl2-header": "this source code form is subject to the terms of the mozilla public license v",
    "mpl2-copy": "if a copy of the mpl was not distributed with this file you can obtain one at https mozilla org mpl 2 0",
    "mpl2-copy-2": "if a copy of the mpl was not distributed with this file you can obtain one at http mozilla org mpl 2 0",
    "cc-by-nc-notice": "licensed under cc by nc 4 0",
    "cc-by-notice": "licensed under cc by 4 0",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and "
    "the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions "
    "and the following disclaimer in the documentation and or other materials provided with the distribution",
}

# Licences and the identifiers that must occur in this order. Others may stand
# between two items, but not between identifiers inside one item.
RULES = [
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-notice-2",)),
    ("MIT", ("mit-grant", "mit-keep")),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-2",)),
    ("Apache-2.0", ("apache-notice",)),
    ("Apache-2.0", ("apache-header apache-use",)),
    ("Apache-2.0", ("apache-header-2 apache-use",)),
    ("Apache-2.0", ("apache-header-3",)),
    ("GPL-3.0", ("gpl3-notice",)),
    ("MPL-2.0", ("mpl2-header mpl2-copy",)),
    ("MPL-2.0", ("mpl2-header mpl2-copy-2",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-notice",)),
    ("CC-BY-4.0", ("cc-by-notice",)),
    ("BSD", ("bsd-grant", "bsd-source", "bsd-binary")),
]

# One-line notices: what follows "licensed under" and the like.
_NOTICES = {
    "mit": ("MIT", "the mit license"),
    "isc": ("ISC", "the isc license"),
    "apache": ("Apache-2.0", "the apache license version 2 0"),
    "apache-short": ("Apache-2.0", "the apache license 2 0"),
    "gpl2": ("GPL-2.0", "the gnu general public license version 2"),
    "gpl3": ("GPL-3.0", "the gnu general public license version 3"),
    "lgpl21": ("LGPL-2.1", "the gnu lesser general public license version 2 1"),
    "lgpl3": ("LGPL-3.0", "the gnu lesser general public license version 3"),
    "agpl3": ("AGPL-3.0", "the gnu affero general public license version 3"),
    "mpl2": ("MPL-2.0", "the mozilla public license version 2 0"),
    "cc0": ("CC0-1.0", "cc0 1 0"),
    "cc0-long": ("CC0-1.0", "cc0 1 0 universal"),
    "cc-by": ("CC-BY-4.0", "cc by 4 0"),
    "cc-by-long": ("CC-BY-4.0", "a creative commons attribution 4 0 international license"),
    "cc-by-sa": ("CC-BY-SA-4.0", "cc by sa 4 0"),
    "cc-by-sa-long": ("CC-BY-SA-4.0", "a creative commons attribution sharealike 4 0 international license"),
    "cc-by-nc": ("CC-BY-NC-4.0", "cc by nc 4 0"),
    "cc-by-nc-long": ("CC-BY-NC-4.0", "a creative commons attribution noncommercial 4 0 international license"),
}
_OPENINGS = {
    "licensed": "licensed under",
    "released": "released under",
    "work": "this work is licensed under",
    "project": "this project is licensed under",
    "marked": "this work is marked with",
}
# The GNU headers differ in the licence, the version and the marks between their
# clauses, so that the version is a sentence of its own or ends the grant.
_GNU = {
    "gpl": ("GPL", "general", {"2": "2.0", "3": "3.0"}),
    "lgpl": ("LGPL", "lesser general", {"2 1": "2.1", "3": "3.0"}),
    "agpl": ("AGPL", "affero general", {"3": "3.0"}),
}


def _add(identifier: str, sentence: str, licence: str | None = None) -> None:
    """A further sentence, unless known; with a licence, it shows that alone."""
    if sentence not in SENTENCES.values():
        SENTENCES[identifier] = sentence
        if licence:
            RULES.append((licence, (identifier,)))


for _key, (_licence, _name) in _NOTICES.items():
    for _start, _words in _OPENINGS.items():
        _add(f"{_key}-{_start}", f"{_words} {_name}", _licence)
_add("cc0-title", "cc0 1 0 universal", "CC0-1.0")
for _key, (_short, _name, _versions) in _GNU.items():
    _terms = f"you can redistribute it and or modify it under the terms of the gnu {_name} public license"
    _grant = f"{_terms} as published by the free software foundation"
    _add(f"{_key}-grant", _grant)
    for _version, _number in _versions.items():
        _id = _key + _version.replace(" ", "")
        _later = f"either version {_version} of the license or at your option any later version"
        _later_id, _only_id = (f"gnu{_version.replace(' ', '')}-{kind}" for kind in ("later", "only"))
        _add(_later_id, _later)
        _add(_only_id, f"version {_version} of the license")
        _add(f"{_id}-grant", f"{_grant} {_later}", f"{_short}-{_number}-or-later")
        _add(f"{_id}-grant-run", f"this program is free software {_grant} {_later}", f"{_short}-{_number}-or-later")
        _add(f"{_id}-only", f"{_grant} version {_version} of the license", f"{_short}-{_number}")
        _add(f"{_id}-only-2", f"{_terms} version {_version} as published by the free software foundation", f"{_short}-{_number}")
        RULES.append((f"{_short}-{_number}-or-later", (f"{_key}-grant {_later_id}",)))
        RULES.append((f"{_short}-{_number}", (f"{_key}-grant {_only_id}",)))

# Tags that name a licence by its standard identifier; GNU ones also say -only.
_TAGGED = ("MIT", "ISC", "Apache-2.0", "MPL-2.0", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0")
_TAG = "spdx license identifier"
for _licence in _TAGGED:
    _add(f"tag-{_licence.lower()}", f"{_TAG} {_licence.lower().replace('-', ' ').replace('.', ' ')}", _licence)
for _clauses in ("2", "3"):
    _add(f"tag-bsd-{_clauses}", f"{_TAG} bsd {_clauses} clause", "BSD")
for _short, _, _versions in _GNU.values():
    for _number in _versions.values():
        _name = f"{_short} {_number}".lower().replace(".", " ")
        for _ending, _suffix in (("", ""), (" only", ""), (" or later", "-or-later")):
            _add(f"tag-{_name}{_ending}".replace(" ", "-"), f"{_TAG} {_name}{_ending}", f"{_short}-{_number}{_suffix}")

# Every rule has a sentence with one of these; other texts need no look-up.
_ANCHORS = r"(?i)licen[sc]e|permission|redistribut|cc0"
# Lines without words, such as the empty lines of a comment, part paragraphs.
_SENTENCE_ENDS = r"(?<=[.!?:;])\s+|\n[^\p{L}\p{N}\n]*\n"
# A copyright line ends a sentence without a mark, and a tag's colon ends none.
_COPYRIGHT_LINE = r"(?im)^([^\p{L}\n]*(?:copyright|\(c\)|©)[^\n]*)\n"
_TAG_START = r"(?i)SPDX-License-Identifier:[ \t]*"
# Where a licence may begin within a sentence: after a title, or after its subject.
_BEGINNINGS = (
    r"^.*?\b(permission is hereby granted free of charge .*|permission to use copy modify .*"
    r"|redistribution and use in source and binary forms .*)$"
    r"|^this (?:\w+ ){1,3}(?:is|are) ((?:licensed|released) under .*)$"
)


def _normal(sentence: Column) -> Column:
    """Lower-case words and numbers with single spaces between them; a list
    number before the first word goes."""
    words = F.trim(F.regexp_replace(F.lower(sentence), r"[^a-z0-9]+", " "))
    return F.regexp_replace(words, r"^\d+ (?=redistributions )", "")


def _identifiers(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in order. A sentence that
    is not known as a whole is looked up from where a licence may begin in it, and
    line by line."""
    catalogue = F.create_map(*(F.lit(x) for x in chain.from_iterable((s, i) for i, s in SENTENCES.items())))
    text = F.regexp_replace(F.regexp_replace(text, _COPYRIGHT_LINE, "$1\n\n"), _TAG_START, f"\n\n{_TAG} ")
    later = lambda s: F.concat(F.regexp_extract(s, _BEGINNINGS, 1), F.regexp_extract(s, _BEGINNINGS, 2))
    known = lambda s: F.coalesce(F.try_element_at(catalogue, _normal(s)), F.try_element_at(catalogue, later(_normal(s))))
    read = F.transform(
        F.split(text, _SENTENCE_ENDS),
        lambda s: F.when(s.contains("\n") & known(s).isNull(), F.transform(F.split(s, "\n"), known)).otherwise(F.array(known(s))),
    )
    return F.filter(F.flatten(read), lambda i: i.isNotNull())


def licences(documents: DataFrame) -> DataFrame:
    """Licences named in `documents` (doc_id, text).

    Returns one row per input row: doc_id, sentences (identifiers in order) and
    licences (sorted names, each once); both arrays are empty where nothing is
    known, and for null and empty texts. Sentences may end at a line end or run
    over several lines, both in one document.
    """
    text = F.col("text")
    none = F.array().cast("array<string>")
    found = documents.select("doc_id", F.coalesce(F.when(text.rlike(_ANCHORS), _identifiers(text)), none).alias("sentences"))
    sequence = F.concat(F.lit(" "), F.array_join("sentences", " "), F.lit(" "))
    # A rule's identifiers in order, others may stand between.
    matches = [F.when(sequence.rlike(" " + r" (?:\S+ )*".join(rule) + " "), F.lit(name)) for name, rule in RULES]
    return found.select("doc_id", "sentences", F.array_sort(F.array_distinct(F.array_compact(F.array(*matches)))).alias("licences"))
