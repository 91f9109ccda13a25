"""Licence statements in documents, found by likeness to licence templates.

Texts are normalised to lower-case words and compared with each template by the Dice
coefficient of their sets of word pairs. Compared are every line, every paragraph, the
whole text, and stretches as long as the template anywhere in it, so a statement
counts inside a longer sentence or comment too. Templates are standard notices, short licences,
and the openings of long ones. Few texts share enough word pairs with a template to reach the
threshold at all, and only these are compared.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FSF_NOTICE = (
    "This {kind} is free software; you can redistribute it and/or modify it under the terms of the {{{name}}} Public "
    "License as published by the Free Software Foundation; either {{version {version}}} of the License, or (at your "
    "option) any later version.")
_FSF_ONLY = (
    "This {kind} is free software; you can redistribute it and/or modify it under the terms of the {{{name}}} Public "
    "License {{version {version}}} as published by the Free Software Foundation.")
_FSF_SHORT = "licensed under the {{{name}}} Public License, {{version {version}}}."
_FSF_OPENING = (
    "{{{name}}} PUBLIC LICENSE {{Version {version}}}, {date} Copyright (C) {years} Free Software Foundation, Inc. {address} "
    "Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed.")
_STREET = "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA"
_SITE = "<https://fsf.org/>"
_FSF = [
    ("GPL-2.0", "program", "GNU General", "2", "June 1991", "1989, 1991", _STREET),
    ("GPL-3.0", "program", "GNU General", "3", "29 June 2007", "2007", _SITE),
    ("LGPL-2.1", "library", "GNU Lesser General", "2.1", "February 1999", "1991, 1999", _STREET),
    ("LGPL-3.0", "library", "GNU Lesser General", "3", "29 June 2007", "2007", _SITE),
    ("AGPL-3.0", "program", "GNU Affero General", "3", "19 November 2007", "2007", _SITE),
]
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the ")
_CC = [
    ("CC-BY-4.0", "BY", "Attribution"),
    ("CC-BY-SA-4.0", "BY-SA", "Attribution-ShareAlike"),
    ("CC-BY-NC-4.0", "BY-NC", "Attribution-NonCommercial"),
]

# Licence identifiers with a text by which each is declared. Licences of one family differ in few words:
# a stretch without the words in braces is another licence, however alike the rest.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under {the MIT} License. See LICENSE in the project root for license information."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under {the Apache} License, {Version 2.0} (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Apache License {Version 2.0}, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, "
                   "REPRODUCTION, AND DISTRIBUTION"),
    *((licence, f"This work is {_FSF_SHORT.format(name=name, version=version)}") for licence, _, name, version, *_ in _FSF),
    *((licence, _FSF_SHORT.format(name=name, version=version)) for licence, _, name, version, *_ in _FSF),
    *((licence, notice.format(kind=kind, name=name, version=version))
      for licence, kind, name, version, *_ in _FSF for notice in (_FSF_NOTICE, _FSF_ONLY)),
    *((licence, _FSF_OPENING.format(name=name, version=version, date=date, years=years, address=address))
      for licence, _, name, version, date, years, address in _FSF),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the {Mozilla Public} License, {v. 2.0}."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the {Mozilla Public} License, {v. 2.0}. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("MPL-2.0", "{Mozilla Public} License {Version 2.0} 1. Definitions 1.1. \"Contributor\" means each individual or legal "
                "entity that creates, contributes to the creation of, or owns Covered Software."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", _BSD + "distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be "
                            "used to {endorse or promote} products derived from this software without specific prior written "
                            "permission. {THIS SOFTWARE IS PROVIDED}"),
    ("BSD-2-Clause", _BSD + "{distribution. THIS} SOFTWARE IS PROVIDED"),
    *((licence, f"Licensed under CC {{{short} 4.0}}.") for licence, short, _ in _CC),
    *((licence, f"licensed under a Creative Commons {{{name} 4.0}} International License.") for licence, _, name in _CC),
    *((licence, f"By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and "
                f"conditions of this Creative Commons {{{name} 4.0}} International Public License") for licence, _, name in _CC),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("CC0-1.0", "Creative Commons Legal Code {CC0 1.0} Universal CREATIVE COMMONS CORPORATION IS NOT A LAW FIRM AND DOES NOT "
                "PROVIDE LEGAL SERVICES."),
]


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def word_pairs(text: Column) -> Column:
    """Hashes of the pairs of neighbouring words in text order; punctuation and case do not count."""
    words = F.split(F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")
    return let(words, lambda w: F.transform(F.slice(w, 2, F.size(w)), lambda x, i: F.xxhash64(F.get(w, i), x)))


def passages(text: Column) -> Column:
    """The lines, paragraphs and whole of a text, each once."""
    return F.array_distinct(F.concat(F.split(text, "\n"), F.split(text, r"\n\s*\n"), F.array(text)))


def stretches(pairs: Column, template: Column) -> Column:
    """Runs of `pairs` that begin and end with a pair of the template, are no longer than it, and share enough with it."""
    places = F.filter(
        F.sequence(F.lit(0), F.size(pairs) - 1), lambda i: F.array_contains(template["pairs"], F.get(pairs, i)))

    def runs(at: Column) -> Column:
        # Enough shared pairs must follow within the template's length.
        starts = F.filter(F.sequence(F.lit(0), F.size(at) - 1), lambda j: F.coalesce(
            F.get(at, j + template["least"] - 1) < F.get(at, j) + template["length"], F.lit(False)))
        return F.transform(starts, lambda j: let(F.get(at, j), lambda first: F.slice(
            pairs, first + 1, F.array_max(F.filter(
                F.slice(at, j + 1, template["length"]), lambda x: x < first + template["length"])) - first + 1)))

    return let(places, runs)


def find_licences(
    docs: DataFrame, threshold: float = 0.8, templates: list[tuple[str, str]] = TEMPLATES,
) -> DataFrame:
    """`(doc_id, licence, likeness, licences)` for every row of `docs` (doc_id, text; other columns are ignored).

    licence is the best match of any passage (the first template at ties) and
    likeness its Dice coefficient; both are null without a match. licences lists all
    that were found, in alphabetical order. Null and empty texts have none.
    """
    spark = docs.sparkSession
    texts = [(k, part) for k, (_, text) in enumerate(templates) for part in (text, *re.findall(r"\{(.+?)\}", text))]
    hashed = spark.createDataFrame(texts, "k int, text string").select("k", word_pairs(F.col("text"))).collect()
    low, high = threshold / (2 - threshold), (2 - threshold) / threshold
    listed, every = [], set()
    for k, (name, _) in enumerate(templates):  # a few short rows for each template
        whole, *marks = [pairs for number, pairs in hashed if number == k]
        own = sorted(set(whole))
        every.update(own)
        listed.append(F.struct(
            F.lit(name).alias("licence"), F.lit(-k).alias("order"), F.lit(own).cast("array<bigint>").alias("pairs"),
            F.lit(sorted({x for pairs in marks for x in pairs})).cast("array<bigint>").alias("marks"),
            F.lit(len(whole)).alias("length"), F.lit(math.ceil(low * len(own) - 1e-9)).alias("least")))

    def holds_marks(found: Column, template: Column) -> Column:
        return F.forall(template["marks"], lambda x: F.array_contains(found, x))

    def likeness(found: Column, template: Column) -> Column:
        own, size = F.size(template["pairs"]), F.size(found)
        return F.when(
            size.between(low * own, high * own) & holds_marks(found, template),
            2.0 * F.size(F.array_intersect(found, template["pairs"])) / (size + own)).otherwise(0.0)

    def compared(text: Column, pairs: Column, near: Column) -> Column:
        parts = F.transform(passages(text), lambda x: F.array_distinct(word_pairs(x)))
        return let(parts, lambda whole: F.transform(near, lambda t: F.struct(
            F.array_max(F.transform(
                F.concat(whole, F.transform(stretches(pairs, t), F.array_distinct)), lambda x: likeness(x, t))).alias("likeness"),
            t["order"].alias("order"), t["licence"].alias("licence"))))

    def matches(text: Column, pairs: Column) -> Column:
        shared = F.array_intersect(F.lit(sorted(every)).cast("array<bigint>"), pairs)
        near = let(shared, lambda known: F.filter(F.array(*listed), lambda t: (F.size(known) >= t["least"]) & holds_marks(
            known, t) & (F.size(F.array_intersect(known, t["pairs"])) >= t["least"])))
        return let(near, lambda some: F.when(F.size(some) > 0, compared(text, pairs, some)))

    text = F.coalesce("text", F.lit(""))
    found = F.filter(let(word_pairs(text), lambda pairs: matches(text, pairs)), lambda m: m["likeness"] >= threshold)
    top = F.array_max("found")
    return docs.select("doc_id", F.coalesce(found, F.array()).alias("found")).select(
        "doc_id", top["licence"].alias("licence"), top["likeness"].alias("likeness"),
        F.array_sort(F.array_distinct(F.transform("found", lambda m: m["licence"]))).alias("licences"))
