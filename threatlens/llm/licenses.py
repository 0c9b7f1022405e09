"""Licence scan: find texts that carry a licence notice, by MinHash over short windows.

Everything is DataFrame functions. A window is the shingles that start at three neighbouring words,
and every third word begins a window. Templates are cut into windows at every word. A document's
window is compared with those of templates that share one of its minima, and kept if the text around
it holds nearly all shingles of the whole template, and no larger share of another licence's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
WINDOW = 3
STRIDE = 3
BANDS = 24
"""A template of a single shingle fills a third of a window at least, so it is missed with a chance
of (2/3)^24, less than 1 in 10,000; longer templates fill whole windows."""
CONTAINED = 0.8
MAX_TEMPLATE_WINDOWS = 100_000
"""Template windows are broadcast up to this number, and joined by shuffle beyond it."""

NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
"""Short notices by which texts state common licences. ``BSD`` opens all BSD licences alike."""

TEXTS = [
    ("MIT", "Licensed under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so"""),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-3.0", """under the terms of the GNU General Public License as published by the Free Software Foundation,
        either version 3 of the License"""),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-2.0", """under the terms of the GNU General Public License as published by the Free Software Foundation;
        either version 2 of the License"""),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-3.0", """under the terms of the GNU Lesser General Public License as published by the Free Software Foundation,
        either version 3 of the License"""),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-2.1", """under the terms of the GNU Lesser General Public License as published by the Free Software Foundation;
        either version 2.1 of the License"""),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("AGPL-3.0", """under the terms of the GNU Affero General Public License as published by the Free Software Foundation,
        either version 3 of the License"""),
    ("BSD-3-Clause", """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
        promote products derived from this software without specific prior written permission"""),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("MPL-1.1", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-ND-4.0", "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    ("CC-BY-NC-SA-4.0", "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    ("CC-BY-NC-ND-4.0", "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
]
"""What the licences' own texts and the usual file headers say, up to where it tells them apart."""


def _shingles(text: Column) -> Column:
    """Hashes of all runs of five words, in order; null or empty if there are fewer words.

    The higher-order functions here keep Spark from putting the split into the loops over windows.
    """
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    return F.transform(F.array(words), lambda w: F.when(
        F.size(w) >= SHINGLE,
        F.transform(F.sequence(F.lit(0), F.size(w) - SHINGLE), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE)]))))[0]


def _windows(rows: DataFrame, stride: int) -> DataFrame:
    """A row for each window of ``shingles`` and band, with the window's ``least`` hash in the band."""
    starts = F.when(F.size("shingles") > 0, F.sequence(F.lit(0), F.size("shingles") - 1, F.lit(stride)))
    split = rows.withColumn("at", F.explode(starts)).withColumn("band", F.explode(F.array(*map(F.lit, range(BANDS)))))
    inside = [F.get("shingles", F.col("at") + i) for i in range(WINDOW)]
    minima = [F.when(one.isNotNull(), F.xxhash64(one, "band")) for one in inside]
    return split.withColumn("least", F.least(*minima)).drop("band")


def template_windows(templates: DataFrame) -> DataFrame:
    """Minima of all windows of ``text``, with the ``license`` and the shingles of its template."""
    rows = templates.select("license", _shingles(F.col("text")).alias("shingles"))
    # A window that runs past the template's end is one of fewer shingles; whole ones make it needless.
    whole = _windows(rows, 1).where(F.col("at") <= F.greatest(F.size("shingles") - WINDOW, F.lit(0)))
    return whole.select("least", "license", F.col("shingles").alias("template")).distinct()


def rival_templates(templates: DataFrame) -> DataFrame:
    """For each ``template``, those of other licences that share a shingle with it, as ``rivals``."""
    rows = templates.select("license", _shingles(F.col("text")).alias("template")).where(F.size("template") > 0)
    single = rows.withColumn("shingle", F.explode("template"))
    other = single.select("shingle", F.col("license").alias("other"), F.col("template").alias("rival"))
    return (single.join(other, "shingle").where("license <> other")
            .groupBy("license", "template").agg(F.collect_set("rival").alias("rivals")))


def _share(template: Column, near: Column) -> Column:
    return F.size(F.array_intersect(template, near)) / F.size(F.array_distinct(template))


def scan(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """``doc_id``, ``license``, ``contained`` (share of the template's shingles found, 0.8 or more)
    and ``word`` (about where the notice stands), one row for each document and licence.

    ``templates`` has ``license`` and ``text``; templates under five words match nothing, nor do
    null or empty texts. Case and punctuation do not count. Where the text holds more of another licence's
    template, only that one counts; of equals, both. Documents without a match have no row.
    """
    known = template_windows(templates)
    if known.limit(MAX_TEMPLATE_WINDOWS + 1).count() <= MAX_TEMPLATE_WINDOWS:
        known = F.broadcast(known)
    windows = _windows(docs.select("doc_id", _shingles(F.col("text")).alias("shingles")), STRIDE)
    length = F.size("template")
    first = F.greatest(F.col("at") - length, F.lit(0))
    near = F.slice("shingles", first + 1, length * 2 + WINDOW)
    near_each = windows.join(known, "least").select("doc_id", "license", "at", "template", near.alias("near"))
    found = (near_each.withColumn("contained", _share(F.col("template"), F.col("near"))).where(F.col("contained") >= CONTAINED)
             .join(rival_templates(templates), ["license", "template"], "left"))
    beaten = F.exists("rivals", lambda rival: _share(rival, F.col("near")) > F.col("contained"))
    return (found.where(~F.coalesce(beaten, F.lit(False)))
            .groupBy("doc_id", "license").agg(F.max("contained").alias("contained"), F.min("at").alias("word")))
