"""Finds known license notices in documents.

A text and each template are cut into overlapping windows of five-word shingles.
The least hash of a window under each of several hash functions is a band, and a
template that shares a band with a text is a candidate. It is found if the whole
text holds most of its shingles. A template is compared in windows that are no
longer than itself, so words around a short notice don't hide it. Everything is
a column expression on the document's own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from posada.llm.words import words_of

# Customary wordings of common notices. A template needs five words at least.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                         "except in compliance with the License.",
    "MIT": "Released under the MIT License.",
    "MIT grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL header": "under the terms of the GNU General Public License as published by the Free Software Foundation",
    "LGPL header": "under the terms of the GNU Lesser General Public License as published by the Free Software "
                   "Foundation",
    "AGPL header": "under the terms of the GNU Affero General Public License as published by the Free Software "
                   "Foundation",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public "
               "License 2.0",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "Zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors "
            "be held liable for any damages arising from the use of this software.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "MIT text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
                "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
                "subject to the following conditions: The above copyright notice and this permission notice shall be "
                "included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", "
                "WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
                "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS "
                "OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
                "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR "
                "OTHER DEALINGS IN THE SOFTWARE.",
}

# Left out, so that a notice is found inside a sentence, a comment or a list.
PUNCTUATION = ".,;:!?\"'()*#/"
SHINGLES = """transform(slice(words, 1, greatest(size(words) - 4, 0)),
    (w, i) -> xxhash64(w, words[i + 1], words[i + 2], words[i + 3], words[i + 4]))"""

# Shingles in a window of a long notice. Windows of a text start half a window apart,
# so a notice of one and a half windows, LONG shingles, holds a whole one wherever it
# stands. In shorter notices each shingle is a window.
WINDOW = 8
LONG = WINDOW + WINDOW // 2 - 1
# Turns over every other bit of a hash.
MASK = 0x5555555555555555
TURNED = f"transform(shingles, x -> x ^ {MASK}L)"


def _bands(step: int) -> str:
    """SQL for the bands of the windows of ``shingles``, whose hashes with other
    bits turned over are ``turned``. The least and the greatest of each are minima
    under four hash functions, one for each band. A window that shares three fifths of
    its shingles with one of the template's, about the least in a notice that
    passes the exact check, shares no band with a chance of 0.4 ** 4; an
    unchanged notice always shares one. The mask keeps them apart from shingles."""
    starts = f"sequence(1, greatest(size(shingles) - {WINDOW - 1}, 1), {step})"
    return "concat(" + ", ".join(
        f"transform({starts}, i -> {least}(slice({hashes}, i, {WINDOW})) ^ {MASK + k}L)"
        for k, (least, hashes) in enumerate((f, h) for f in ("array_min", "array_max") for h in ("shingles", "turned"))) + ")"


def _plain_words(text: Column) -> Column:
    """Words in lower case without punctuation, across line breaks."""
    return words_of(F.translate(F.lower(text), PUNCTUATION, ""))


def _shingled(rows: DataFrame, text: str) -> DataFrame:
    """Every row as the struct ``row``, with the columns ``shingles`` and ``turned``.
    The generators keep later steps from computing them again."""
    words = rows.select(F.struct("*").alias("row"), _plain_words(F.col(text)).alias("words"))
    shingled = words.select(F.inline(F.array(F.struct("row", F.expr(SHINGLES).alias("shingles")))))
    return shingled.select(F.inline(F.array(F.struct("row", "shingles", F.expr(TURNED).alias("turned")))))


def template_bands(spark: SparkSession, notices: dict[str, str]) -> DataFrame:
    """Name, distinct shingles and bands of each template of five words or more.
    The windows of a template start at each of its shingles."""
    rows = spark.createDataFrame(list(notices.items()), "license string, text string")
    bands = F.when(F.size("shingles") < LONG, F.col("shingles")).otherwise(F.expr(_bands(1)))
    return _shingled(rows, "text").filter(F.size("shingles") > 0).select(
        "row.license", F.array_distinct("shingles").alias("shingles"), F.array_distinct(bands).alias("bands"))


def find_licenses(docs: DataFrame, notices: dict[str, str] | None = None, text: str = "text",
                  least_containment: float = 0.8) -> DataFrame:
    """One row for each template in each row of ``docs``, with its columns and
    ``license`` and ``containment``, the share of the template's distinct
    shingles that the whole text holds, ``least_containment`` or more.

    Case, punctuation and line breaks don't count. NULL and short texts hold no
    template; repeated rows are found alike; an empty table gives no rows. Input
    columns named like a result are replaced. The templates reach the tasks as
    the result of a subquery, so the plan is the same for any number of them."""
    templates = template_bands(docs.sparkSession, NOTICES if notices is None else notices)
    every = templates.agg(F.array_distinct(F.flatten(F.collect_list("bands")))).scalar()
    each = templates.agg(F.collect_list(F.struct("*"))).scalar()
    bands = F.concat("shingles", F.expr(_bands(WINDOW // 2)))
    banded = _shingled(docs, text).select(F.inline(F.array(F.struct("row", "shingles", bands.alias("bands")))))
    near = (banded.filter(F.arrays_overlap("bands", every))
            .select("row", "shingles", "bands", F.inline(each).alias("license", "template", "template_bands"))
            .filter(F.arrays_overlap("template_bands", "bands")))
    held = F.size(F.array_intersect("template", "shingles")) / F.size("template")
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in ("license", "containment")]
    return (near.select("row", "license", held.alias("containment")).filter(F.col("containment") >= least_containment)
            .select(*kept, "license", "containment"))
