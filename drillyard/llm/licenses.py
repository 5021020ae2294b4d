"""Licence notices and texts in documents, by Dice coefficient over word bigrams.

A passage may begin and end anywhere, across lines. A join on bigrams finds the
documents that share enough of a template with it; there, every run of shared
bigrams can begin or end a passage, since dropping shared words at an end never
raises the coefficient. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Licence notices by SPDX identifier; whole licences are in license_texts.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
     "file except in compliance with the License. You may obtain a copy of the License at "
     "http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
     "and associated documentation files (the \"Software\"), to deal in the Software without restriction, "
     "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
     "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
     "furnished to do so, subject to the following conditions:"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the "
     "terms of the GNU General Public License as published by the Free Software Foundation, either version "
     "3 of the License, or (at your option) any later version."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 "
     "International License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
     "copy of the MPL was not distributed with this file, You can obtain one at "
     "http://mozilla.org/MPL/2.0/."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
     "without fee is hereby granted, provided that the above copyright notice and this permission notice "
     "appear in all copies."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or "
     "neighboring rights to this work."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
     "International License."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    *((f"{short}-{version}-or-later", f"This {thing} is free software; you can redistribute it and/or modify it under "
       f"the terms of the GNU {name} as published by the Free Software Foundation; either version {number} of the "
       "License, or (at your option) any later version.")
      for short, version, number, thing, name in [
          ("GPL", "2.0", "2", "program", "General Public License"),
          ("LGPL", "2.1", "2.1", "library", "Lesser General Public License"),
          ("LGPL", "3.0", "3", "library", "Lesser General Public License"),
          ("AGPL", "3.0", "3", "program", "Affero General Public License")]),
]
TEXTS = Path(__file__).parent / "license_texts"


def known_templates() -> list[tuple[str, str]]:
    """All notices and whole licences by SPDX identifier."""
    return NOTICES + [(path.stem, path.read_text(encoding="utf-8")) for path in sorted(TEXTS.glob("*.txt"))]


def normalised_words(text: Column) -> Column:
    """Lower-case words and numbers, ASCII punctuation and white space dropped."""
    return F.array_remove(F.split(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def bigrams(text: Column) -> Column:
    """Pairs of neighbouring words in order, as hashes."""
    def pairs(words: Column) -> Column:
        return F.slice(F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.xxhash64(a, b)),
                       1, F.greatest(F.size(words) - 1, F.lit(0)))

    # passing the words through a lambda keeps them from being split again for each use
    return F.flatten(F.transform(F.array(normalised_words(text)), pairs))


def passages_from(hits: Column, at: Column, size: Column, longest: Column) -> Column:
    """The best passage that begins with the hit of index ``at``.

    ``hits`` are the shared bigrams in order with their ``place`` and the place
    ``before`` where the same one stood last; a repeated one counts once. ``size``
    is the number of bigrams in the template.
    """
    start = F.get(hits, at)["place"]

    def grow(state: Column, hit: Column) -> Column:
        shared = state["shared"] + F.when(hit["before"] >= start, 0).otherwise(1)
        foreign = state["foreign"] + hit["place"] - state["last"] - 1
        dice = 2 * shared / (shared + foreign + size)
        better = dice > state["best"]["dice"]
        best = F.struct(F.when(better, shared).otherwise(state["best"]["shared"]).alias("shared"),
                        F.when(better, dice).otherwise(state["best"]["dice"]).alias("dice"),
                        start.alias("start"), F.when(better, hit["place"]).otherwise(state["best"]["end"]).alias("end"))
        return F.struct(shared.alias("shared"), foreign.alias("foreign"), hit["place"].alias("last"), best.alias("best"))

    none = F.lit(0)
    first = F.struct(none.alias("shared"), none.alias("foreign"), (start - 1).alias("last"),
                     F.struct(none.alias("shared"), F.lit(0.0).alias("dice"), start.alias("start"),
                              start.alias("end")).alias("best"))
    return F.aggregate(F.slice(hits, at + 1, longest), first, grow, lambda state: state["best"])


def apart(passages: Column) -> Column:
    """The passages, best first, that overlap no better one."""
    return F.aggregate(passages, F.slice(passages, 1, 0), lambda taken, p: F.when(
        F.exists(taken, lambda t: (t["start"] <= p["end"]) & (p["start"] <= t["end"])), taken)
        .otherwise(F.concat(taken, F.array(p))))


def find_licenses(documents: DataFrame, templates: list[tuple[str, str]] | None = None,
                  threshold: float = 0.8) -> DataFrame:
    """Per document, the licences that its passages match, best first.

    ``licenses`` holds (dice, license, passages): the best coefficient and in how
    many passages it was found. Of overlapping passages the one that shares most with
    its template counts. Null and empty texts, and texts without a match, have an
    empty list; a text of one word has no bigrams. Rows that repeat a doc_id give one
    row. Only doc_id and text are read.
    """
    spark = documents.sparkSession
    rows = [(n, *template) for n, template in enumerate(templates or known_templates())]
    known = (spark.createDataFrame(rows, "template int, license string, text string")
             .withColumn("pairs", bigrams(F.col("text")))
             .select("template", "license", F.array_distinct("pairs").alias("pairs"),
                     F.ceil(F.size("pairs") * ((2 - threshold) / threshold)).cast("int").alias("longest"))
             .withColumn("size", F.size("pairs")))
    parts = F.broadcast(known.select("template", "size", F.explode("pairs").alias("pair")))
    docs = documents.select("doc_id", F.col("text").cast("string"))
    # a passage reaches the threshold only with this share of the template's bigrams
    likely = (docs.select("doc_id", F.explode(F.array_distinct(bigrams(F.col("text")))).alias("pair"))
              .join(parts, "pair").groupBy("doc_id", "template", "size").count()
              .where(F.col("count") >= F.col("size") * (threshold / (2 - threshold)) - 1e-9)
              .select(F.col("doc_id").alias("likely_id"), "template"))
    words = (docs.join(likely, F.col("doc_id").eqNullSafe(F.col("likely_id")))
             .select("doc_id", F.xxhash64("text").alias("version"), "template", "text").distinct()
             .select("doc_id", "version", "template", F.posexplode(bigrams(F.col("text"))).alias("place", "pair")))
    same = Window.partitionBy("doc_id", "version", "template", "pair").orderBy("place")
    hits = (words.join(parts.drop("size"), ["template", "pair"])
            .withColumn("before", F.lag("place").over(same))
            .groupBy("doc_id", "version", "template")
            .agg(F.sort_array(F.collect_list(F.struct("place", "before"))).alias("hits"))
            .join(F.broadcast(known.drop("pairs")), "template"))
    begins = F.filter(F.sequence(F.lit(0), F.size("hits") - 1), lambda at: (at == 0) | (
        F.get("hits", at - 1)["place"] < F.get("hits", at)["place"] - 1))
    passages = (hits.select("doc_id", "version", "license", F.explode(F.transform(
                    begins, lambda at: passages_from(F.col("hits"), at, F.col("size"), F.col("longest")))).alias("p"))
                .where(F.col("p.dice") >= threshold - 1e-9)
                .groupBy("doc_id", "version")
                .agg(F.sort_array(F.collect_list(F.struct(
                    "p.shared", "p.dice", (-F.col("p.start")).alias("early"), "license", "p.start", "p.end")),
                    asc=False).alias("passages"))
                .select("doc_id", F.explode(apart(F.col("passages"))).alias("p")))
    found = (passages.groupBy("doc_id", "p.license")
             .agg(F.max("p.dice").alias("dice"), F.count(F.lit(1)).alias("passages"))
             .groupBy(F.col("doc_id").alias("found_id"))
             .agg(F.sort_array(F.collect_list(F.struct("dice", "license", "passages")), asc=False)
                  .alias("licenses")))
    return (documents.select("doc_id").distinct()
            .join(found, F.col("doc_id").eqNullSafe(F.col("found_id")), "left")
            .select("doc_id", F.coalesce("licenses", F.array().cast(found.schema["licenses"].dataType))
                    .alias("licenses")))


def licensed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices in the documents below ``tables``."""
    found = find_licenses(spark.read.parquet(f"{tables}/documents.parquet"))
    best = F.get("licenses", F.lit(0))
    return found.select("doc_id", best["license"].alias("license"), best["dice"].alias("dice"), "licenses")
