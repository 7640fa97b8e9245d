"""License notices in documents: MinHash bands retrieve templates for text windows, containment confirms them.

Windows of twice a template's size overlap by half, so each occurrence lies
wholly in one of them. A window that holds a share c of a template of n
shingles has a similarity of at least c / 5 to it. With ``HASHES`` bands of one
value each, they meet in some band with a probability of 1 - (1 - c/5)^HASHES:
0.9998 at c = 0.8.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftoff.llm.common import cut, small_side
from liftoff.llm.passages import WORDS, shared_places, with_shingles, words_of

HASHES = 48

#: Notices by which documents state their license.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "All-Rights-Reserved": "All rights reserved.",
}

#: Passages of the licenses' own texts and standard file headers, as published. Versions and variants differ in them.
PASSAGES = [
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "GPL-2.0",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; "
        "either version 2 of the License",
    ),
    (
        "GPL-3.0",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, "
        "either version 3 of the License",
    ),
    (
        "LGPL-3.0",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, "
        "either version 3 of the License",
    ),
    (
        "AGPL-3.0",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, "
        "either version 3 of the License",
    ),
    (
        "BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


def scan_licenses(docs: DataFrame, templates: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, percent: int = 80) -> DataFrame:
    """(doc_id, license, containment, place): the templates that documents contain.

    ``templates`` has the columns license and text; several texts may share a
    license. A template counts as contained if at least ``percent`` per cent of
    its distinct shingles of five words occur in one window; one with fewer words
    is a single shingle, and has to occur as a whole. A document has one
    row for each license, with its highest containment and the first place
    (shingle number from 0) of a window that has it. Rows that share an id count
    as one document; texts without words have no rows.
    """
    known = cut(templates.select("license", F.col("text").alias("template"), F.least(F.size(words_of("text")), F.lit(WORDS)).alias("width")))
    widths = sorted(r.width for r in known.filter("width > 0").select("width").distinct().collect()) or [WORDS]
    found = [_contained(with_shingles(docs, id_col, text_col, "doc_id", w), known.filter(F.col("width") == w), w, percent) for w in widths]
    return (
        reduce(DataFrame.union, found)
        .groupBy("doc_id", "license")
        .agg(F.max(F.struct("containment", (-F.col("place")).alias("back"))).alias("best"))
        .select("doc_id", "license", "best.containment", (-F.col("best.back")).alias("place"))
    )


def _contained(docs: DataFrame, known: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, license, containment, place) for each window that holds a template, by shingles of ``words`` words."""
    known = cut(
        with_shingles(known, "license", "template", "license", words)
        .filter("shingles IS NOT NULL")
        .withColumn("shingles", F.array_distinct("shingles"))
        .withColumn("span", F.pow(F.lit(2), F.ceil(F.log2(F.size("shingles")))).cast("int"))
    )
    places = shared_places(docs, known.select("span", F.explode("shingles").alias("shingle")), "span")
    at = F.floor(F.col("place") / F.col("span"))
    windows = (
        places.select("doc_id", "shingles", "span", F.explode(F.array(at - 1, at)).alias("step"))
        .filter("step >= 0 OR size(shingles) <= span")
        .select("doc_id", "span", F.greatest(F.col("step"), F.lit(0)).alias("step"), "shingles")
        .select("doc_id", "span", (F.col("step") * F.col("span")).cast("int").alias("place"), F.slice("shingles", (F.col("step") * F.col("span") + 1).cast("int"), F.col("span") * 2).alias("window"))
        .distinct()
    )
    lowest = lambda column, seed: F.array_min(F.transform(column, lambda h: F.xxhash64(h, F.lit(seed))))
    bands = lambda column: F.posexplode(F.array(*[lowest(column, s) for s in range(HASHES)])).alias("band", "value")
    index = small_side(known.select("license", "span", F.col("shingles").alias("template"), bands("shingles")))
    held = F.size(F.array_intersect("window", "template"))
    return (
        windows.select("*", bands("window"))
        .join(index, ["span", "band", "value"])
        .filter(100 * held >= percent * F.size("template"))
        .select("doc_id", "license", (held / F.size("template")).alias("containment"), "place")
    )
