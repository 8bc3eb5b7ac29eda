"""Licences named or quoted in texts, by sentence rules.

A text is split into sentences.  Each is normalised and mapped to the identifier
of the licence sentence that it holds, or of the licences that it names in a
phrase such as "licensed under".  The sequence of identifiers is matched against
ordered rules, the most demanding first.  Everything runs as DataFrame
expressions in one pass, without a shuffle.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Between two sentences: after a closing mark, unless a number follows as in "v. 2.0", or at an empty line.
BETWEEN = r"(?<=[.;!?])\s+(?![0-9\s])|\n[ \t\r]*+\n\s*+"

_VERSION = r"[ -]?(?:version |v\.? ?)?"
_LATER = r"(?:\+|[ -]or[ -](?:at your option )?(?:any )?later(?: versions?)?)"


def _gnu_names(short: str, words: str, versions: list[str]) -> dict[str, str]:
    plain = rf"(?:gnu )?(?:{short.lower()}|{words} license(?: {short.lower()})?)"
    names = {}
    for version in versions:
        number = re.escape(version).replace(r"\.0", r"(?:\.0)?")
        full = rf"{plain}(?: as published by the free software foundation)?(?: either)?{_VERSION}{number}(?: of the license)?"
        names[f"{short}-{version}-or-later"] = full + _LATER
        names[f"{short}-{version}"] = rf"{full}(?:[ -]only)?"
    return names | {short: plain}


def _creative_commons_names() -> dict[str, str]:
    words = {
        "by": "attribution",
        "nc": "non-?commercial",
        "sa": "share[ -]?alike",
        "nd": "no[ -]?deriv(?:ative)?s?(?: works)?",
    }
    names = {}
    for kind in ("by-nc-sa", "by-nc-nd", "by-nc", "by-sa", "by-nd", "by"):
        parts = kind.split("-")
        plain = rf"(?:cc[ -]{'[ -]'.join(parts)}|creative commons {'[ -]'.join(words[x] for x in parts)})(?: license)?"
        for version in ("4.0", "3.0", "2.5", "2.0", "1.0"):
            names[f"CC-{kind.upper()}-{version}"] = rf"{plain}{_VERSION}{re.escape(version)}(?: international| unported)?"
        names[f"CC-{kind.upper()}"] = plain
    return names


# How licences are named in a sentence such as "Released under the MIT License";
# "license" may follow each.  Names that are the beginning of others come later.
NAMES = {
    "MIT": "mit|expat",
    "ISC": "isc",
    "BSD-2-Clause": r"bsd(?: license)?[ -](?:2|two)[ -]clause|(?:2|two)[ -]clause bsd|(?:simplified|free) ?bsd",
    "BSD-3-Clause": r"bsd(?: license)?[ -](?:3|three)[ -]clause|(?:3|three)[ -]clause bsd|(?:new|revised|modified) bsd",
    "BSD": "bsd",
    "Apache-2.0": rf"apache(?: software)?(?: license)?{_VERSION}2(?:\.0)?",
    "Apache": "apache(?: software)?(?= license)",
    **_gnu_names("AGPL", "affero general public", ["3.0"]),
    **_gnu_names("LGPL", "(?:lesser|library) general public", ["2.0", "2.1", "3.0"]),
    **_gnu_names("GPL", "general public", ["2.0", "3.0"]),
    "MPL-2.0": rf"(?:mpl|mozilla public license){_VERSION}2(?:\.0)?",
    **{f"EPL-{v}": rf"(?:epl|eclipse public license){_VERSION}{re.escape(v)}" for v in ("2.0", "1.0")},
    "EPL": "epl|eclipse public license",
    "CC0-1.0": rf"(?:cc0|creative commons (?:cc0|zero))(?:{_VERSION}1\.0)?(?: universal)?",
    "Unlicense": "unlicense",
    **_creative_commons_names(),
}
NAMES = {name: rf"(?:{form})(?: public)?(?: license)?".replace("license", "licen[sc]e") for name, form in NAMES.items()}

# Beginnings of the sentences of common licence texts and notices, normalised.
SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies": "mit-notice",
    "permission to use copy modify and or distribute this software for any purpose": "isc-grant",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd-terms",
    "redistributions of source code must retain the above copyright notice": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice": "bsd-binary",
    "all advertising materials mentioning features or use of this software must display": "bsd-advertising",
    "neither the name of": "bsd-names",
    "neither the names of": "bsd-names",
    "the name of the author may not be used to endorse or promote products": "bsd-names",
    "the names of the authors may not be used to endorse or promote products": "bsd-names",
    "the names of its contributors may not be used to endorse or promote products": "bsd-names",
    "you may not use this file except in compliance with the license": "apache-file",
    "you may obtain a copy of the license at": "apache-copy",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public"
    " license as published by the free software foundation either version 2": "gpl2-terms",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public"
    " license as published by the free software foundation either version 3": "gpl3-terms",
    "this source code form is subject to the terms of the mozilla public license v. 2.0": "mpl-terms",
    "this is free and unencumbered software released into the public domain": "unlicense-terms",
}

# Each known sentence has its longest word, and each phrase one of the others.  A text or sentence without any of
# them has no identifier, so it need not be normalised.
HINTS = sorted({max(sentence.split(), key=len) for sentence in SENTENCES if "license" not in sentence} | {"under", "licen"})

# Sequences of sentences and the licence that each stands for; earlier rules go first.
RULES = [
    ("bsd-terms bsd-source bsd-binary bsd-advertising bsd-names", "BSD-4-Clause"),
    ("bsd-terms bsd-source bsd-binary bsd-names", "BSD-3-Clause"),
    ("bsd-terms bsd-source bsd-binary", "BSD-2-Clause"),
    ("mit-grant mit-notice", "MIT"),
    ("isc-grant", "ISC"),
    ("name:Apache-2.0 apache-file apache-copy", "Apache-2.0"),
    ("apache-file apache-copy", "Apache-2.0"),
    ("gpl2-terms", "GPL-2.0-or-later"),
    ("gpl3-terms", "GPL-3.0-or-later"),
    ("mpl-terms", "MPL-2.0"),
    ("unlicense-terms", "Unlicense"),
    *[(f"name:{name}", name) for name in NAMES],
]

_NAME = rf"(?<![a-z0-9.+-])(?:{'|'.join(NAMES.values())})(?![a-z0-9+]|[.-]+[a-z0-9])"
_FILLERS = (
    r"(?:(?:the|an?|and|or|either|both|of|at your option|terms|conditions|following|permissive|free|open[ -]source) )*+"
)
_GIVEN = r"(?:licen[sc]ed|released|distributed|redistributed|available|published|provided|offered|shared)"
# What puts something under a licence.  Without such a verb, a short name that could mean something else does not count
# in the middle of a sentence.
_GRANT = (
    rf"(?:(?:spdx-license-identifier|license-is|(?<!\b(?:not|never|longer) ){_GIVEN} under) {_FILLERS}"
    rf"|(?<!{_GIVEN} )under {_FILLERS}(?!(?:mit|isc|bsd) (?!licen[sc]e|and |or |[0-9]|two|three)))"
)
_FOUND = rf"\b(?:{'|'.join(map(re.escape, SENTENCES))}|{_GRANT}{_NAME}(?: {_FILLERS}{_NAME})*+)".replace(r"\ ", " ")


def normalised(text: Column) -> Column:
    """Small letters, digits and the marks within words, with single spaces."""
    labelled = F.regexp_replace(F.lower(text), r"\blicen[sc]e[*_]*\s*:", F.lit(" license-is "))
    return F.regexp_replace(labelled, r"[^a-z0-9.+-]++(?:[.+-]++[^a-z0-9.+-]++)*+", F.lit(" "))


def sentence_ids(text: Column) -> Column:
    """Identifiers of the licence sentences of a text, in order.

    A sentence may run over several lines.  One that names several licences
    gives an identifier for each.
    """
    known = F.create_map(*[F.lit(x) for pair in SENTENCES.items() for x in pair])

    def named(name: Column) -> Column:
        return F.coalesce(*[F.when(name.rlike(f"^(?:{form})$"), F.lit(f"name:{x}")) for x, form in NAMES.items()])

    def of(found: Column) -> Column:
        names = F.array_distinct(F.transform(F.regexp_extract_all(found, F.lit(_NAME), F.lit(0)), named))
        return F.when(F.map_contains_key(known, found), F.array(F.try_element_at(known, found))).otherwise(names)

    def identified(sentence: Column) -> Column:
        return F.flatten(F.transform(F.regexp_extract_all(normalised(sentence), F.lit(_FOUND), F.lit(0)), of))

    def hinted(part: Column) -> Column:
        return reduce(Column.__or__, [F.lower(part).contains(word) for word in HINTS])

    return F.when(hinted(text), F.flatten(F.transform(F.filter(F.split(text, BETWEEN), hinted), identified)))


def licences(docs: DataFrame) -> DataFrame:
    """Every document with the licences that its text states.

    Returns ``doc_id``, ``sentences`` (identifiers of the licence sentences, in
    order) and ``licences`` (distinct, in the order of the rules).  Null, empty
    and other texts without a licence get empty lists; every row is kept, also
    those with the same or no id.
    """
    none = F.array().cast("array<string>")
    found = docs.select("doc_id", F.coalesce(sentence_ids(F.col("text")), none).alias("sentences"))
    # Each rule takes its sentences out of the sequence, so that a part of a longer text is not counted again.
    left = F.concat(F.lit(" "), F.array_join("sentences", "  "), F.lit(" "))
    steps = F.array(*[F.struct(F.lit(f" {'  '.join(seq.split())} ").alias("seq"), F.lit(name).alias("name")) for seq, name in RULES])
    start = F.struct(left.alias("left"), none.alias("names"))

    def apply(state: Column, rule: Column) -> Column:
        hit = state["left"].contains(rule["seq"])
        return F.struct(
            F.when(hit, F.replace(state["left"], rule["seq"], F.lit(" "))).otherwise(state["left"]).alias("left"),
            F.when(hit, F.array_append(state["names"], rule["name"])).otherwise(state["names"]).alias("names"),
        )

    names = F.aggregate(steps, start, apply, lambda state: F.array_distinct(state["names"]))
    return found.select("doc_id", "sentences", F.when(F.size("sentences") > 0, names).otherwise(none).alias("licences"))
