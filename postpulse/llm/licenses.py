"""Which licence a file is under, by its own notice or its directory's licence file."""

from __future__ import annotations

import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

_CC_VARIANTS = ["", "-NonCommercial", "-ShareAlike", "-NoDerivatives", "-NonCommercial-ShareAlike", "-NonCommercial-NoDerivatives"]
_CC_SHORT = ["BY", "BY-NC", "BY-SA", "BY-ND", "BY-NC-SA", "BY-NC-ND"]
_GNU = ["General", "Lesser General", "Library General", "Affero General"]

# Usual notices, titles and first sentences of common licences, as their stewards recommend them or as projects
# shorten them. GPL, CC, BSD, Apache, MPL, EPL, GFDL and Artistic stand for all their versions and variants, which exact_name tells apart.
NOTICES = [
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
            "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, "
            "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
            "furnished to do so, subject to the following conditions:"),
    ("Apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("Apache", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification"),
    ("MPL", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL", "Mozilla Public License Version 2.0"),
    ("EPL", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("EPL", "Eclipse Public License - v 2.0"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
                "accompanying documentation covered by this license"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications"),
    ("GFDL", "GNU Free Documentation License Version 1.3, 3 November 2008"),
    ("GFDL", "GNU Free Documentation License Version 1.2, November 2002"),
    ("GFDL", "under the terms of the GNU Free Documentation License, Version 1.3 or any later version published by the Free Software Foundation"),
    ("PSF-2.0", "Python Software Foundation License Version 2"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC0-1.0", "Released under CC0 1.0."),
    ("CC0-1.0", "This work is dedicated to the public domain under the Creative Commons CC0 1.0 Universal Public Domain Dedication."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work. CC0"),
    *((name, text.format(title)) for name, title in [
        ("MIT", "MIT"), ("Apache", "Apache"), ("BSD", "BSD"), ("BSD", "BSD 3-Clause"), ("ISC", "ISC"), ("Unlicense", "Unlicense"), ("Zlib", "zlib"), ("Artistic", "Artistic"),
        ("MPL", "Mozilla Public"), ("EPL", "Eclipse Public"), *(("GPL", f"GNU {kind} Public") for kind in _GNU)]
      for text in ("Released under the {} License.", "The {} License", "Licensed under the {} License, Version 2.0.")),
    *(("GPL", text.format(kind)) for kind in _GNU for text in (
        "This work is licensed under the GNU {} Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License",
        "it under the terms of the GNU {} Public License as published by the Free Software Foundation",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published "
        "by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
        "GNU {} Public License Version 3, 29 June 2007")),
    *(("GPL", f"Licensed under the {kind}{version}.") for kind in ("GPL", "LGPL", "AGPL") for version in ("", "v2", "v3", " version 3", "-3.0")),
    *(("CC", text.format(variant)) for variant in _CC_VARIANTS for text in (
        "This work is licensed under a Creative Commons Attribution{} 4.0 International License.",
        "Creative Commons Attribution{} 4.0 International Public License")),
    *(("CC", f"Licensed under CC {variant} 4.0.") for variant in _CC_SHORT),
    *((name, f"SPDX-License-Identifier: {tag}") for name, tag in [
        ("MIT", "MIT"), ("Apache", "Apache-2.0"), ("BSD", "BSD-3-Clause"), ("ISC", "ISC"), ("Unlicense", "Unlicense"), ("Zlib", "Zlib"), ("MPL", "MPL-2.0"),
        ("EPL", "EPL-2.0"), ("BSL-1.0", "BSL-1.0"), ("CC0-1.0", "CC0-1.0"), *(("GPL", f"{kind}-3.0-or-later") for kind in ("GPL", "LGPL", "AGPL")),
        *(("CC", f"CC-{variant}-4.0") for variant in _CC_SHORT)]),
]
# A text is only like a notice if it holds all those of these words that the notice holds: another licence's notice may differ in its name alone.
NAMING = frozenset("mit apache bsd isc unlicense zlib boost bsl mozilla mpl eclipse epl general gpl gplv2 gplv3 lgpl lgplv2 lgplv3 agpl agplv2 agplv3 "
                   "artistic python attribution cc cc0 by unencumbered".split())
WORD = re.compile(r"[^\W\d_]*\d+(?:\.\d+)*|[^\W_]+")
_VERSION = r"([1-4](?:\.\d)?)(?:\.0)?(?![\d.])"
# A version belongs to a licence's name if no other licence is named between them.
_LATER = re.compile(rf"(?: licen[sc]e)?(?:(?: (?!licen[sc]e|public)\S+){{0,12}}? (?:version |v ?)| ){_VERSION}")
_EARLIER = re.compile(rf"(?:version |v){_VERSION} of the (?:gnu |mozilla |eclipse )?$")
_NAMES = {
    "GPL": re.compile(r"\b(?:(affero|lesser|library) )?general public\b|\b([al]?)gpl(?=v?\d|\b)"),
    "CC": re.compile(r"\b(?:attribution|cc by|licenses by)\b((?: (?:non ?commercial|nc|share ?alike|sa|no ?deriv(?:ative)?s|nd)\b)*)"),
    "GFDL": re.compile(r"\bfree documentation\b"), "Artistic": re.compile(r"\bartistic\b"), "Apache": re.compile(r"\bapache\b"), "MPL": re.compile(r"\b(?:mozilla public|mpl)\b"), "EPL": re.compile(r"\b(?:eclipse public|epl)\b"),
}
LICENSE_FILE = r"^(?i:licen[sc]e|copying|notice)(?:$|[.\-_])"
TERM = re.compile(r"(?!\d\b)\w+")
_FOUND = StructType([StructField("license", StringType()), StructField("similarity", DoubleType())])


def terms(text: str) -> list[str]:
    """Lower-cased words and numbers, without single digits: the versions they tell are read by ``exact_name``."""
    return TERM.findall(text.lower())


def exact_name(name: str, text: str, start: int) -> str:
    """The SPDX id, with version and variant, of the licence ``name`` whose notice begins at ``start``.

    Where the text leaves them out, so does the id: ``GPL`` is any version of it.
    """
    before = " ".join(WORD.findall(text[max(0, start - 100):start].lower())[-6:] + [""])
    words = before + " ".join(WORD.findall(text[start:start + 4000].lower()))
    if name == "BSD":
        if "all advertising materials" in words:
            return "BSD-4-Clause"
        if re.search(r"endorse or promote|\b(?:3|three) clause|\b(?:new|modified|revised) bsd", words):
            return "BSD-3-Clause"
        return "BSD-2-Clause" if re.search(r"binary form must reproduce|\b(?:2|two) clause|\b(?:simplified|freebsd)\b", words) else name
    if name == "ISC" and "hereby granted" in words and "isc" not in words.split():
        return "HPND" if "its documentation" in words else name if "granted provided" in words else "0BSD"
    if name == "MIT" and re.search(r"furnished to do so (?!subject)|\bmit 0\b", words):
        return "MIT-0"
    if name not in _NAMES:
        return name
    found = next((m for m in _NAMES[name].finditer(words) if m.end() > len(before)), None)
    if found is None:
        return name
    if name == "GPL":
        name = {"affero": "AGPL", "lesser": "LGPL", "library": "LGPL", "a": "AGPL", "l": "LGPL"}.get(found[1] or found[2], name)
    elif name == "CC":
        variant = found[1].replace(" ", "")
        name = "CC-BY" + "".join(mark for mark, words_of in (("-NC", "nc|commercial"), ("-ND", "nd|noderiv"), ("-SA", "sa|sharealike"))
                                 if re.search(words_of, variant))
    after = words[found.end():]
    after = re.sub(r"^ licen[sc]e\b", "", after)
    version = re.match(r"v?" + _VERSION, after) or _LATER.match(after) or _EARLIER.search(words[:found.start()])
    return name if version is None else f"{name}-{version[1]}" + ("" if "." in version[1] else ".0")


class NoticeIndex:
    """Sparse TF-IDF vectors of the notices, and the nearest one for a line of text.

    A term that no notice has weighs as much as a term that no document has.
    """

    def __init__(self, notices: list[tuple[str, str]], containing: dict[str, int], n_documents: int):
        self._rarest = math.log(n_documents + 1) + 1
        self._weights = {term: math.log((n_documents + 1) / (containing.get(term, 0) + 1)) + 1
                         for _, text in notices for term in terms(text)}
        self._notices = [(name, NAMING.intersection(terms(text))) for name, text in notices]
        self._holding: dict[str, list[tuple[int, float]]] = {}
        for i, (_, text) in enumerate(notices):
            for term, x in self._vector(terms(text)).items():
                self._holding.setdefault(term, []).append((i, x))

    def _vector(self, words: list[str]) -> dict[str, float]:
        vector = {term: count * self._weights.get(term, self._rarest) for term, count in Counter(words).items()}
        norm = math.sqrt(sum(x * x for x in vector.values()))
        return {term: x / norm for term, x in vector.items()}

    def best(self, text: str, least: float) -> tuple[str | None, float]:
        """The licence of the notice most like any line or paragraph of ``text``, if at least ``least`` alike."""
        found, at = (None, 0.0), 0
        start = 0
        for paragraph in re.split(r"(\n\s*\n)", text):
            lines = paragraph.split("\n")
            place = start
            for part in [*lines, paragraph] if len(lines) > 1 else lines:
                name, cosine = self._nearest(terms(part), least)
                if name and cosine > found[1] + 1e-12:
                    found, at = (name, cosine), start if part is paragraph else place
                place += len(part) + 1
            start += len(paragraph)
        return (exact_name(found[0], text, at), found[1]) if found[0] else found

    def _nearest(self, words: list[str], least: float) -> tuple[str | None, float]:
        if self._weights.keys().isdisjoint(words):
            return None, 0.0
        vector = self._vector(words)
        # No cosine can exceed the part of the vector that lies on the notices' terms.
        if sum(x * x for term, x in vector.items() if term in self._weights) < least * least:
            return None, 0.0
        cosines: dict[int, float] = {}
        for term, x in vector.items():
            for i, y in self._holding.get(term, ()):
                cosines[i] = cosines.get(i, 0.0) + x * y
        alike = [(cosine, -i) for i, cosine in cosines.items() if cosine >= least and self._notices[i][1] <= vector.keys()]
        if not alike:
            return None, 0.0
        cosine, i = max(alike)
        return self._notices[-i][0], cosine


def _other_columns(files: DataFrame, *names: str) -> list[str]:
    return [c for c in files.columns if c.lower() not in names]


def scan_notices(files: DataFrame, notices: list[tuple[str, str]] = NOTICES, least: float = 0.7) -> DataFrame:
    """``files`` with ``own_license`` and ``similarity``: the notice found in each whole text, or null and 0. They
    take the place of columns with these names.

    Document frequencies of the notices' terms are counted over all files.
    """
    vocabulary = frozenset(term for _, text in notices for term in terms(text))

    @F.pandas_udf(ArrayType(StringType()))
    def held(text: pd.Series) -> pd.Series:
        return text.fillna("").map(lambda t: sorted(vocabulary.intersection(terms(t))))

    mentioned = files.select(F.explode(F.concat(F.array(F.lit("")), held("text"))).alias("term"))
    counted = mentioned.groupBy("term").count().collect()
    containing = {row["term"]: row["count"] for row in counted}
    index = NoticeIndex(notices, containing, containing.get("", 0))

    @F.pandas_udf(_FOUND)
    def nearest(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([index.best(t, least) for t in text.fillna("")], columns=["license", "similarity"])

    return (files.withColumn("_found", nearest("text"))
            .select(*_other_columns(files, "own_license", "similarity"), F.col("_found.license").alias("own_license"), F.col("_found.similarity").alias("similarity")))


def resolve_licenses(files: DataFrame, notices: list[tuple[str, str]] = NOTICES, least: float = 0.7) -> DataFrame:
    """``files`` without their text, with ``own_license``, ``similarity``, ``license`` and ``inherited_from``.

    A file without a notice of its own inherits from the nearest directory above
    it, or its own, that holds a licence file; of several there, the most similar
    one counts, then the first by name. ``path`` uses ``/``; a null path belongs
    to no directory. Null and empty texts have no notice. The results take the place of columns with their names.
    """
    directory = F.regexp_extract("path", r"^(.*?)/?[^/]*$", 1)
    kept = _other_columns(files, "text", "own_license", "similarity", "license", "inherited_from")
    scanned = (scan_notices(files, notices, least).select(*kept, "own_license", "similarity", directory.alias("_directory")).checkpoint())
    licensed = (scanned.where(F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENSE_FILE) & F.col("own_license").isNotNull())
                .groupBy(F.col("_directory").alias("ancestor"))
                .agg(F.min(F.struct(-F.col("similarity"), "own_license")).alias("best"))
                .select("ancestor", F.col("best.own_license").alias("given")))
    parts = F.split("_directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (scanned.select("_directory").distinct().withColumn("ancestor", F.explode(F.array_distinct(above)))
               .join(licensed, "ancestor").groupBy("_directory")
               .agg(F.max(F.struct(F.length("ancestor").alias("depth"), "ancestor", "given")).alias("near"))
               .select("_directory", "near.ancestor", "near.given"))
    return (scanned.join(nearest, "_directory", "left")
            .select(*kept, "own_license", "similarity", F.coalesce("own_license", "given").alias("license"),
                    F.when(F.col("own_license").isNull(), F.col("ancestor")).alias("inherited_from")))
