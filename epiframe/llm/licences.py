"""Find licence notices and full licence texts with built-in SQL expressions only.

A text is normalised as a whole (lower case, letters and digits only), so line
breaks and comment marks don't matter. Spans of it, each as long as a template,
are compared with that template by the Dice coefficient over word bigrams.

Two sets can only reach a coefficient of t if they share t / (2 - t) of either
one's bigrams. So of each template only its rarest bigrams are looked for, enough
of them that any span close to the template must hold some. Where one stands
in the text, it tells where the span would start. Most texts hold none and are
done; spans too short for their template are ruled out by size.

Of overlapping matches the one with the most bigrams in common counts. Null and
empty texts hold no notice. A tie goes to the template named first in
alphabetical order.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from functools import lru_cache
from math import ceil
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiframe.llm.line_quality import bind

#: Notices as projects print them, by SPDX identifier.
NOTICES = {
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3."],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
        "except in compliance with the License.",
    ],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License."],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC0-1.0": ["Released into the public domain under CC0 1.0."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted."],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3."],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files, to deal in the Software without restriction.",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}
#: What the GNU licences ask for at the top of source files.
GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
    "as published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
    "later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without "
    "even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more "
    "details.")
#: Headers of source files, by SPDX identifier.
HEADERS = {
    "AGPL-3.0": GNU_HEADER.format(name="Affero General Public License", version="3"),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software "
        "distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY "
        "KIND, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License."),
    "GPL-2.0": GNU_HEADER.format(name="General Public License", version="2"),
    "GPL-3.0": GNU_HEADER.format(name="General Public License", version="3"),
    "LGPL-2.1": GNU_HEADER.format(name="Lesser General Public License", version="2.1"),
    "LGPL-3.0": GNU_HEADER.format(name="Lesser General Public License", version="3"),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
}
#: What the Affero licence says where the GPL has its section 13; the two are alike in nearly all else.
AFFERO_SECTION = """13. Remote Network Interaction; Use with the GNU General Public License.
Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently
offer all users interacting with it remotely through a computer network (if your version supports such interaction) an
opportunity to receive the Corresponding Source of your version by providing access to the Corresponding Source from a
network server at no charge, through some standard or customary means of facilitating copying of software. This
Corresponding Source shall include the Corresponding Source for any work covered by version 3 of the GNU General Public
License that is incorporated pursuant to the following paragraph.
Notwithstanding any other provision of this License, you have permission to link or combine any covered work with a work
licensed under version 3 of the GNU General Public License into a single combined work, and to convey the resulting
work. The terms of this License will continue to apply to the part which is the covered work, but the work with which it
is combined will remain governed by version 3 of the GNU General Public License.
"""
NOT_WORD = r"[^\p{L}\p{N}]+"
#: Words that make a bigram a poor sign of a licence.
COMMON_WORDS = set("a an and any as at be by for from in is it its not of on or that the this to with you your".split())
#: A candidate is a template's number times PLACES, plus MIDDLE, plus the word at which its span starts.
PLACES, MIDDLE = 1 << 40, 1 << 20


@lru_cache(maxsize=1)
def known_texts() -> dict[str, list[str]]:
    """Notices, headers and full texts by SPDX identifier."""
    texts = defaultdict(list, {name: list(own) for name, own in NOTICES.items()})
    for name, header in HEADERS.items():
        texts[name].append(header)
    for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt")):
        texts[path.stem].append(path.read_text(encoding="utf-8"))
    general = texts["GPL-3.0"][-1]
    start, end = general.index("13. Use with the GNU Affero"), general.index("14. Revised Versions")
    named = [re.sub(r"(?i)GNU\s+General", "GNU Affero General", part) for part in (general[:start], general[end:])]
    texts["AGPL-3.0"].append(named[0] + AFFERO_SECTION + named[1])
    return dict(texts)


def _template_bigrams(text: str) -> list[str]:
    words = re.sub(r"[\W_]+", " ", text.lower()).split()
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def _signs(templates: list[tuple[str, list[str]]], low: float) -> tuple[dict[str, list[int]], list[int]]:
    """Bigrams to look for, with the candidates they stand for at word 0, and how many a match holds at least."""
    signs, least = defaultdict(list), []
    for k, (_, grams) in enumerate(templates):
        counts = Counter(grams)
        extra = len(counts) // 10
        rare = sorted(counts, key=lambda g: (counts[g], sum(w in COMMON_WORDS for w in g.split()), -len(g), g))
        chosen = set(rare[:len(counts) - ceil(low * len(counts)) + 1 + extra])
        least.append(1 + extra)
        for at, gram in enumerate(grams):
            if gram in chosen:
                signs[gram].append(k * PLACES + MIDDLE - at)
    return signs, least


def _words(text: Column) -> Column:
    return F.filter(F.split(F.regexp_replace(F.lower(text), NOT_WORD, " "), " "), lambda w: w != "")


def _bigram(words: Column, i: Column) -> Column:
    return F.concat(F.get(words, i), F.lit(" "), F.get(words, i + 1))


def _line_of(text: Column, word: Column) -> Column:
    """Number from 1 of the line that holds a word, counted from 0."""
    return F.aggregate(
        F.transform(F.split(text, "\n"), lambda l: F.size(_words(l))),
        F.struct(F.lit(0).alias("seen"), F.lit(1).alias("line")),
        lambda a, n: F.struct((a["seen"] + n).alias("seen"),
                              (a["line"] + (a["seen"] + n <= word).cast("int")).alias("line")),
        lambda a: a["line"])


def notices_in(text: Column, notices: dict[str, list[str]], threshold: float = 0.8) -> Column:
    """Array of (licence, score, line) for the spans of a text that are close to a template."""
    templates = [(name, grams) for name in sorted(notices) for n in notices[name] if (grams := _template_bigrams(n))]
    low = threshold / (2 - threshold)
    signs, least = _signs(templates, low)
    listed = lambda texts: F.split(F.lit(",".join(texts)), ",")
    numbers = lambda values: F.array(*map(F.lit, values))
    keys, places = listed(signs), listed(" ".join(map(str, own)) for own in signs.values())
    own_grams = F.array(*[listed(sorted(set(g))) for _, g in templates])
    own_sizes, own_words = numbers(len(set(g)) for _, g in templates), numbers(len(g) + 1 for _, g in templates)

    def candidates(words: Column, marks: Column) -> Column:
        return F.flatten(F.transform(marks, lambda i: F.transform(
            F.split(F.get(places, F.array_position(keys, _bigram(words, i)).cast("int") - 1), " "),
            lambda c: c.cast("bigint") + i)))

    def compare(words: Column, all_found: Column) -> Column:
        template = lambda c: F.shiftright(c, 40).cast("int")
        of_template = F.transform(all_found, template)
        enough = bind(of_template, lambda t: F.filter(F.array_distinct(t), lambda k: (
            F.size(F.filter(t, lambda other: other == k)) >= F.get(numbers(least), k))))
        spans = bind(enough, lambda e: F.transform(
            F.filter(F.array_distinct(all_found), lambda c: F.array_contains(e, template(c))),
            lambda c: F.struct(template(c).alias("k"), (c.bitwiseAND(F.lit(PLACES - 1)) - MIDDLE).cast("int").alias("at"))))
        placed = F.transform(spans, lambda s: F.struct(
            s["k"].alias("k"), F.greatest(s["at"], F.lit(0)).alias("start"),
            F.least(s["at"] + F.get(own_words, s["k"]), F.size(words)).alias("end")))
        sized = F.filter(placed, lambda s: s["end"] - s["start"] - 1 >= low * F.get(own_sizes, s["k"]))

        def score(s: Column) -> Column:
            grams = F.array_distinct(F.transform(F.sequence(s["start"], s["end"] - 2), lambda i: _bigram(words, i)))
            return bind(grams, lambda g: bind(F.size(F.array_intersect(g, F.get(own_grams, s["k"]))), lambda n: F.struct(
                n.alias("shared"), (2.0 * n / (F.size(g) + F.get(own_sizes, s["k"]))).alias("score"),
                (-s["k"]).alias("order"), s["start"].alias("start"), s["end"].alias("end"))))

        close = F.filter(F.transform(sized, score), lambda h: h["score"] >= threshold)
        return bind(F.sort_array(close, asc=False), lambda hits: F.aggregate(
            hits, F.slice(hits, 1, 0), lambda kept, h: F.when(
                F.exists(kept, lambda o: (o["start"] < h["end"]) & (h["start"] < o["end"])), kept)
            .otherwise(F.concat(kept, F.array(h)))))

    def describe(hits: Column) -> Column:
        in_order = F.array_sort(F.transform(hits, lambda h: F.struct(h["start"].alias("start"), h.alias("hit"))))
        return F.transform(in_order, lambda h: F.struct(
            F.get(listed(name for name, _ in templates), -h["hit"]["order"]).alias("licence"),
            h["hit"]["score"].alias("score"), _line_of(text, h["start"]).alias("line")))

    def search(words: Column) -> Column:
        marks = F.filter(F.sequence(F.lit(0), F.size(words)), lambda i: _bigram(words, i).isin(list(signs)))
        return bind(marks, lambda m: F.when(F.size(m) > 0, bind(candidates(words, m), lambda c: describe(compare(words, c)))))

    nothing = F.array().cast("array<struct<licence:string,score:double,line:int>>")
    return F.coalesce(bind(_words(text), search), nothing)


def scan_licences(docs: DataFrame, text: str = "text", notices: dict[str, list[str]] | None = None,
                  threshold: float = 0.8) -> DataFrame:
    """Per row, its own columns in struct ``row`` and the notices found in array ``found``.

    Each entry of ``found`` has the licence, its score and the number from 1 of
    the line it starts in. ``notices`` takes the place of the known texts.
    """
    found = notices_in(F.coalesce(F.col(f"`{text}`"), F.lit("")), notices or known_texts(), threshold)
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), found.alias("found"))
