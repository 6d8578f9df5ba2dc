"""Licences named or quoted in text, recognised sentence by sentence.

Sentences are normalised and looked up among known licence sentences.  A text thus becomes a sequence
of sentence identifiers, and ordered rules say which sequences make which licence.  A rule takes the
sentences it matches, so a later, more general rule does not name them again.

Everything runs as DataFrame expressions on one row at a time: no shuffle, no Python.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Identifier and wording of known licence sentences.
SENTENCES = {
    "apache-ref": "Licensed under the Apache License, Version 2.0.",
    "apache-grant": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-comply": "you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache-copy-tls": "You may obtain a copy of the License at https://www.apache.org/licenses/LICENSE-2.0",
    "apache-as-is": 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    "mit-ref": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "mit-as-is": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.',
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "gpl3-ref": "This work is licensed under the GNU General Public License, version 3.",
    "gpl3-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl2-later": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "lgpl3-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "lgpl21-later": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "agpl3-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "mpl2-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "cc-by-nc-4": "Licensed under CC BY-NC 4.0.",
    "cc-by-4": "Licensed under CC BY 4.0.",
    "cc-by-sa-4": "Licensed under CC BY-SA 4.0.",
    "cc-by-4-work": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa-4-work": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "cc0-dedication": "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
}

#: Licences and the sentences that make them, in the order in which the rules apply.
RULES = [
    ("Apache-2.0", ["apache-grant", "apache-comply", "apache-copy", "apache-as-is"]),
    ("Apache-2.0", ["apache-grant", "apache-comply", "apache-copy-tls", "apache-as-is"]),
    ("Apache-2.0", ["apache-grant", "apache-comply"]),
    ("Apache-2.0", ["apache-ref"]),
    ("MIT", ["mit-grant", "mit-notice", "mit-as-is"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-ref"]),
    ("MIT", ["mit-licensed"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("ISC", ["isc-grant"]),
    ("GPL-3.0-or-later", ["gpl3-later"]),
    ("GPL-2.0-or-later", ["gpl2-later"]),
    ("GPL-3.0-only", ["gpl3-ref"]),
    ("LGPL-3.0-or-later", ["lgpl3-later"]),
    ("LGPL-2.1-or-later", ["lgpl21-later"]),
    ("AGPL-3.0-or-later", ["agpl3-later"]),
    ("MPL-2.0", ["mpl2-terms"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]),
    ("CC-BY-4.0", ["cc-by-4"]),
    ("CC-BY-4.0", ["cc-by-4-work"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4-work"]),
    ("CC0-1.0", ["cc0-dedication"]),
    ("Unlicense", ["unlicense"]),
]

# Source files often name their licence in a tag line only.
_TAGS = {f"spdx-{name.lower()}": name for name, _ in RULES}
SENTENCES |= {tag: f"SPDX-License-Identifier: {name}" for tag, name in _TAGS.items()}
RULES += [(name, [tag]) for tag, name in _TAGS.items()]

#: Sentences end at these marks before white space, and at empty lines.
SENTENCE_END = r"(?<=[.;:!?])\s+|\n[ \t\r]*\n"
#: Every known sentence has one of these in lower case.
CLUES = ("licen", "redistribut", "permission", "copyright notice", "merchantability", "neighboring", "unencumbered")


def _normalised(text: Column) -> Column:
    """Words in lower case, line by line, with an empty line after each sentence."""
    ended = F.regexp_replace(F.lower(text), SENTENCE_END, "\n\n")
    words = F.regexp_replace(ended, r"[^\p{L}\p{N}.\n]+|\.(?!\d)", " ")
    return F.trim(F.regexp_replace(words, r" *\n *", "\n"))


def _sentence_ids(text: Column, sentences: dict[str, str]) -> Column:
    """Identifiers of the sentences of a text in order, '?' for unknown ones.

    A known wording may itself hold marks that end a sentence; it is found as a whole.  It may wrap over
    several lines, and begins and ends with a line or sentence, so lines without an end mark around it do
    not hide it.
    """

    def unwrapped(sentence: Column) -> Column:
        return F.regexp_replace(sentence, r"(?<!\n)\n(?!\n)", " ")

    wordings = {name: unwrapped(_normalised(F.lit(wording))) for name, wording in sentences.items()}
    known = F.create_map(*(part for name, wording in wordings.items() for part in (wording, F.lit(name))))
    # The longest comes first, as one wording may begin with another.
    longest = sorted(sentences, key=lambda name: -sum(map(str.isalnum, sentences[name])))
    choices = F.concat_ws("|", *(F.replace(F.replace(wordings[name], F.lit("."), F.lit("[.]")), F.lit(" "), F.lit(r"[ \n]")) for name in longest))
    pattern = F.concat(F.lit("(?m)^(?:"), choices, F.lit(r"|.*\p{L}.*)$"))
    found = F.regexp_extract_all(_normalised(text), pattern, F.lit(0))
    return F.transform(found, lambda sentence: F.coalesce(F.try_element_at(known, unwrapped(sentence)), F.lit("?")))


def scan_licences(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    sentences: dict[str, str] = SENTENCES,
    rules: list[tuple[str, list[str]]] = RULES,
    clues: tuple[str, ...] = CLUES,
) -> DataFrame:
    """Licences of every document that holds a known licence sentence.

    Columns: the id, ``licences`` (each once, in rule order), ``sentences`` (identifiers as they
    stand in the text) and ``unmatched`` (those that no rule took).  Every sentence must have one of the
    ``clues`` in lower case; texts without any are passed over.

    Documents without a known sentence, null and empty texts have no row.  Repeated rows each have
    one, and a row without an id keeps its null.
    """
    texts = docs.select(F.col(id_col), F.col(text_col).alias("text"), F.lower(text_col).alias("lower"))
    marked = texts.where(reduce(Column.__or__, (F.contains("lower", F.lit(clue)) for clue in clues)))
    marked = marked.select(id_col, _sentence_ids(F.col("text"), sentences).alias("ids"))
    marked = marked.where(F.exists("ids", lambda name: name != "?"))
    start = F.struct(
        F.concat(F.lit(" "), F.array_join("ids", "  "), F.lit(" ")).alias("rest"), F.array().cast("array<string>").alias("found")
    )
    ordered = F.array(
        *(F.struct(F.lit(name).alias("licence"), F.lit("  ".join(needed)).alias("needed")) for name, needed in rules)
    )

    def apply_rule(state: Column, rule: Column) -> Column:
        needed = F.concat(F.lit(" "), rule["needed"], F.lit(" "))
        # Taken sentences leave a mark, so that what stood around them does not become neighbours.
        return F.struct(
            F.replace(state["rest"], needed, F.lit(" ? ")).alias("rest"),
            F.when(F.contains(state["rest"], needed), F.array_union(state["found"], F.array(rule["licence"])))
            .otherwise(state["found"])
            .alias("found"),
        )

    matched = marked.withColumn("state", F.aggregate(ordered, start, apply_rule))

    def known(ids: Column) -> Column:
        return F.filter(ids, lambda name: ~name.isin("?", ""))

    return matched.select(
        id_col,
        F.col("state.found").alias("licences"),
        known(F.col("ids")).alias("sentences"),
        known(F.split("state.rest", " ")).alias("unmatched"),
    )
