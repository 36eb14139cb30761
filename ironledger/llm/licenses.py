"""Licences named or quoted in documents, recognised sentence by sentence.

Sentences are normalised (case, marks and white space don't count) and looked up among
known licence sentences. The identifiers found, in the order of the text, are matched with
rules: a licence is recognised where all its sentences follow each other, so a longer
licence is told from a shorter one that shares its wording.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What licences are called where a text names its own.
NAMES = {
    "names-mit": ["the MIT License"],
    "names-apache-2": ["the Apache License, Version 2.0", 'the Apache License, Version 2.0 (the "License")'],
    "names-gpl-2": ["the GNU General Public License, version 2", "the GNU General Public License v2.0"],
    "names-gpl-3": ["the GNU General Public License, version 3", "the GNU General Public License v3.0"],
    "names-lgpl-2": ["the GNU Lesser General Public License, version 2.1", "the GNU Lesser General Public License v2.1"],
    "names-lgpl-3": ["the GNU Lesser General Public License, version 3", "the GNU Lesser General Public License v3.0"],
    "names-agpl-3": ["the GNU Affero General Public License, version 3", "the GNU Affero General Public License v3.0"],
    "names-mpl-2": ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0"],
    "names-isc": ["the ISC License"],
    "names-bsd-2": ["the BSD 2-Clause License"],
    "names-bsd-3": ["the BSD 3-Clause License"],
    "names-cc0": ["CC0 1.0", "CC0 1.0 Universal"],
    "names-cc-by-4": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    "names-cc-by-sa-4": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "names-cc-by-nd-4": ["CC BY-ND 4.0", "a Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "names-cc-by-nc-4": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "names-cc-by-nc-sa-4": ["CC BY-NC-SA 4.0",
                            "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "names-cc-by-nc-nd-4": ["CC BY-NC-ND 4.0",
                            "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
}

_GNU = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation"
_GNU_3 = _GNU + ", either version 3 of the License, or (at your option) any later version."

#: Known sentences of licences, by identifier.
SENTENCES = {i: [f"{start} under {name}." for name in names for start in (
    "Released", "Licensed", "This work is licensed", "This project is licensed")] for i, names in NAMES.items()} | {
    "reserved": ["All rights reserved."],
    "gpl-terms": [_GNU.format("General Public License")],
    "lgpl-terms": [_GNU.format("Lesser General Public License")],
    "version-2": ["either version 2 of the License, or (at your option) any later version."],
    "version-2-1": ["either version 2.1 of the License, or (at your option) any later version."],
    "gpl-3-terms": [_GNU_3.format("General Public License")],
    "lgpl-3-terms": [_GNU_3.format("Lesser General Public License")],
    "agpl-3-terms": [_GNU_3.format("Affero General Public License")],
    # "v. 2.0" is cut after its first mark; earlier versions begin with other words.
    "mpl-2-terms": ["This Source Code Form is subject to the terms of the Mozilla Public License, v."],
    "isc-grant": [f"Permission to use, copy, modify, {both} distribute this software for any purpose with or without fee "
                  "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
                  "copies." for both in ("and", "and/or")],
    "apache-comply": ["you may not use this file except in compliance with the License."],
    "apache-copy": ["You may obtain a copy of the License at"],
    "free-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                   'and associated documentation files (the "Software"), to deal in the Software without '
                   "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
                   "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
                   "Software is furnished to do so, subject to the following conditions:"],
    "notice-kept": ["The above copyright notice and this permission notice shall be included in all copies or "
                    "substantial portions of the Software."],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met:"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions "
                   "and the following disclaimer."],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of "
                   "conditions and the following disclaimer in the documentation and/or other materials provided "
                   "with the distribution."],
    "bsd-names": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                  "or promote products derived from this software without specific prior written permission."],
}

#: Licences and the sentences that make them, in order; longer rules are tried first.
RULES = [
    ("BSD-3-Clause", ["reserved", "bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["reserved", "bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["names-apache-2", "apache-comply", "apache-copy"]),
    ("MIT", ["free-grant", "notice-kept"]),
    ("GPL-2.0", ["gpl-terms", "version-2"]),
    ("LGPL-2.1", ["lgpl-terms", "version-2-1"]),
    ("GPL-3.0", ["gpl-3-terms"]),
    ("LGPL-3.0", ["lgpl-3-terms"]),
    ("AGPL-3.0", ["agpl-3-terms"]),
    ("MPL-2.0", ["mpl-2-terms"]),
    ("ISC", ["isc-grant"]),
    ("MIT", ["names-mit"]),
    ("Apache-2.0", ["names-apache-2"]),
    ("GPL-2.0", ["names-gpl-2"]),
    ("GPL-3.0", ["names-gpl-3"]),
    ("LGPL-2.1", ["names-lgpl-2"]),
    ("LGPL-3.0", ["names-lgpl-3"]),
    ("AGPL-3.0", ["names-agpl-3"]),
    ("MPL-2.0", ["names-mpl-2"]),
    ("ISC", ["names-isc"]),
    ("BSD-2-Clause", ["names-bsd-2"]),
    ("BSD-3-Clause", ["names-bsd-3"]),
    ("CC0-1.0", ["names-cc0"]),
    ("CC-BY-NC-SA-4.0", ["names-cc-by-nc-sa-4"]),
    ("CC-BY-NC-ND-4.0", ["names-cc-by-nc-nd-4"]),
    ("CC-BY-NC-4.0", ["names-cc-by-nc-4"]),
    ("CC-BY-SA-4.0", ["names-cc-by-sa-4"]),
    ("CC-BY-ND-4.0", ["names-cc-by-nd-4"]),
    ("CC-BY-4.0", ["names-cc-by-4"]),
    ("All rights reserved", ["reserved"]),
]


def normalised(sentence: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))


def sentences(text: Column) -> Column:
    """A text cut after ``. ; : ! ?`` before white space, and at blank lines and list marks."""
    return F.split(text, r"(?<=[.;:!?])\s+(?:[*-]\s+|\d[.)]\s+)?|\n\s*\n")


def licences(docs: DataFrame, known: dict = SENTENCES, rules: list = RULES) -> DataFrame:
    """``doc_id, licences, sentence_ids`` for each document with a known licence sentence.

    ``licences`` are those of which all sentences follow each other, by rule order; known
    sentences that complete no rule give an empty list. A line break within a sentence
    counts as a space; sentences on lines of their own need no closing mark. Null and empty
    texts, and texts without such a sentence, give no row; nor does an empty table. Repeated rows count once.
    """
    table = docs.sparkSession.createDataFrame(
        [(i, s) for i, group in known.items() for s in group], "sentence_id string, sentence string")
    table = table.select("sentence_id", normalised(F.col("sentence")).alias("sentence")).distinct()
    # Whole sentences first; single lines catch headings and notes without a closing mark.
    whole = F.transform(sentences(F.col("text")), lambda s: F.struct(s.alias("s"), F.split(s, "\n").alias("lines")))
    parts = F.flatten(F.transform(whole, lambda p: F.when(F.size(p["lines"]) > 1, F.concat(F.array(p["s"]), p["lines"]))
                                  .otherwise(F.array(p["s"]))))
    found = (docs.select("doc_id", F.posexplode(parts).alias("at", "sentence"))
             .select("doc_id", "at", normalised(F.col("sentence")).alias("sentence"))
             .join(F.broadcast(table), "sentence")  # as many rows as there are known sentences
             .groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("at", "sentence_id"))).alias("_found"))
             .select("doc_id", F.col("_found.sentence_id").alias("sentence_ids")))
    left = F.concat(F.lit("|"), F.array_join("sentence_ids", "||"), F.lit("|"))
    steps = F.array(*[F.struct(F.lit("".join(f"|{s}|" for s in sequence)).alias("pattern"), F.lit(name).alias("name"))
                      for name, sequence in rules])
    names = F.aggregate(  # what one rule has matched is not there for the next
        steps, F.struct(left.alias("left"), F.array().cast("array<string>").alias("names")),
        lambda so_far, rule: F.struct(
            F.replace(so_far["left"], rule["pattern"], F.lit("|+|")).alias("left"),
            F.when(so_far["left"].contains(rule["pattern"]), F.array_append(so_far["names"], rule["name"]))
            .otherwise(so_far["names"]).alias("names")),
        lambda so_far: F.array_distinct(so_far["names"]))
    return found.select("doc_id", names.alias("licences"), "sentence_ids")
