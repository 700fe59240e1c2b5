"""The licence of every file: from a notice in it, or from the nearest licence file above it.

Notices are the lines of a text that speak of a licence, the passages that start like a licence's
standard header, across line breaks and comment marks, and licence files as a whole. Each is compared
with the standard headers and full texts of licences by the cosine of their TF-IDF vectors, as a join
on shared terms. An SPDX line names its licence itself.
A file without a notice of its own takes the licence of the nearest directory above it that holds a
licence file, found by joining directories with their ancestors. All steps are DataFrame
expressions. Repeated notices are compared once, and only files' paths and notices are shuffled.
"""

from __future__ import annotations

import re
from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.components import stored

GNU = (("GPL", "", "1"), ("GPL", "", "2"), ("GPL", "", "3"), ("LGPL", "Library ", "2"), ("LGPL", "Lesser ", "2.1"),
       ("LGPL", "Lesser ", "3"), ("AGPL", "Affero ", "3"))
GNU_NOTICES = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as "
    "published by the Free Software Foundation, either version {} of the License, or (at your option) any later "
    "version.",
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
    "version {} as published by the Free Software Foundation.",
    "Licensed under the GNU {}General Public License, version {}.",
)
CREATIVE_COMMONS = (("BY", "Attribution"), ("BY-NC", "Attribution-NonCommercial"), ("BY-SA", "Attribution-ShareAlike"),
                    ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
CREATIVE_COMMONS_NOTICES = (
    "Licensed under CC {0} 4.0.",
    "licensed under a Creative Commons {1} 4.0 International License.",
    "terms and conditions of this Creative Commons {1} 4.0 International Public License",  # in the licence's full text
)
# Licence and the wording of a notice that grants it.
HEADERS = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("ISC", "Licensed under the ISC License."),
    ("Apache-1.1", "Licensed under the Apache License, Version 1.1."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
                   "in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This program is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0, Creative Commons Attribution 4.0 International."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    *((f"{name}-{float(version)}", notice.format(kind, version)) for name, kind, version in GNU
      for notice in GNU_NOTICES),
    *((f"CC-{name}-4.0", notice.format(name, title)) for name, title in CREATIVE_COMMONS
      for notice in CREATIVE_COMMONS_NOTICES),
)
# Full texts, without the title and copyright line of those that are used as headers too.
TEXTS = tuple((file.name.removesuffix(".txt"), file.read_text(encoding="utf-8"))
              for file in sorted(package_files("shoplake.llm").joinpath("licenses").iterdir(), key=lambda f: f.name))
TEMPLATES = HEADERS + TEXTS
# Longer templates are licence files, not headers. In characters.
LONGEST_HEADER = 2000
OPENING_WORDS = 3
NOTICE = r"(?i)\blicen[cs]e|permission is hereby granted|redistribution and use|permission to use, copy"
SPDX_NAME = r"\(*[\w.+:-]*[\w+]\)*"
SPDX = (r"(?i)SPDX-License-Identifier:[ \t]*(?!none\b|noassertion\b)"
        rf"({SPDX_NAME}(?:[ \t]+(?:and|or|with)[ \t]+{SPDX_NAME})*)")
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)([-._].*)?$"


def terms(text: Column) -> Column:
    """Lower-cased words and version numbers."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"), F.lit(0))


def plain(text: str) -> str:
    """The terms of a template, joined by spaces."""
    return " ".join(re.findall(r"[^\W_]+(?:[.-][^\W_]+)*", text.lower()))


def passages(text: Column, templates) -> Column:
    """The passages of a text that start like a header template, each as long as that template."""
    lengths: dict[str, set[int]] = {}
    for words in (plain(wording) for _, wording in templates):
        if len(words) <= LONGEST_HEADER:
            lengths.setdefault(" ".join(words.split()[:OPENING_WORDS]), set()).add(len(words))
    joined = F.array_join(terms(text), " ")

    def starting(opening: str, sizes: list[int]) -> Column:
        pattern = rf"\b(?=({re.escape(opening)}\b.{{0,{sizes[-1] - len(opening)}}}+))"
        return F.flatten(F.transform(F.regexp_extract_all(joined, F.lit(pattern), F.lit(1)), lambda passage: F.array(
            *[F.trim(F.substring(passage, 1, size)) for size in sizes])))

    return F.concat(*[starting(opening, sorted(sizes)) for opening, sizes in lengths.items()])


def template_table(spark: SparkSession, templates) -> DataFrame:
    """``license``, ``notice`` and ``rank`` of each template: 0 if another licence's text starts with it, else 1."""
    words = [(name, plain(text)) for name, text in templates]
    rows = F.array(*[F.struct(
        F.lit(name).alias("license"), F.lit(text).alias("notice"),
        F.lit(int(not any(other != name and longer.startswith(text + " ") for other, longer in words))).alias("rank"))
        for name, text in words])
    return spark.range(1).select(F.inline(rows))


def matched_notices(notices: DataFrame, templates: DataFrame, similarity: float) -> DataFrame:
    """The closest template of each distinct ``notice`` (with its ``files``), if it is close enough.

    A term's weight falls with the number of files whose notices use it. A licence named by an SPDX
    line has rank 2 and similarity 1; its name leaves out whether later versions are allowed too.
    """
    number = stored(notices.select("notice", "files", F.xxhash64("notice").alias("id")), "notices")
    used = number.select("id", "files", F.explode(terms(F.col("notice"))).alias("term"))
    model = templates.select(F.xxhash64("notice").alias("template"), "license", "rank",
                             F.explode(terms(F.col("notice"))).alias("model_term"))
    spread = used.groupBy("id", "files", "term").count().groupBy("term").agg(F.sum("files").alias("in_files"))
    every = number.agg(F.coalesce(F.sum("files"), F.lit(0))).first()[0]
    weight = 1 + F.log((1 + F.lit(every)) / (1 + F.coalesce("in_files", F.lit(0))))

    def weighted(frequency: DataFrame, key: str, term: str) -> DataFrame:
        """Terms' weights in each text, scaled to a vector of length 1."""
        counts = frequency.groupBy(key, term).count()
        vector = counts.join(spread, counts[term] == spread["term"], "left").select(
            key, counts[term].alias("of_term"), (F.col("count") * weight).alias("w"))
        length = vector.groupBy(key).agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("length"))
        return vector.join(length, key).select(key, "of_term", (F.col("w") / F.col("length")).alias("w"))

    known = weighted(model, "template", "model_term").withColumnRenamed("w", "model_w")
    names = model.groupBy("template").agg(F.min("license").alias("license"), F.max("rank").alias("rank"))
    best = F.max(F.struct("rank", "similarity", "license"))
    named = F.explode(F.regexp_extract_all("notice", F.lit(SPDX), F.lit(1))).alias("license")
    declared = number.select("notice", named)
    declared = declared.select("notice", F.lit(2).alias("rank"), F.lit(1.0).alias("similarity"), F.regexp_replace(
        "license", r"(?i)(?<=\d)(\+|-only\b|-or-later\b)", "").alias("license"))
    return (weighted(used, "id", "term").join(known, "of_term")
            .groupBy("id", "template").agg(F.sum(F.col("w") * F.col("model_w")).alias("similarity"))
            .where(F.col("similarity") >= similarity).join(names, "template")
            .groupBy("id").agg(best.alias("best"))
            .join(number, "id").select("notice", "best.*").unionByName(declared))


def ancestors(directory: Column) -> Column:
    """The directory and all above it, the root (empty) included, each with its depth."""
    parts = F.filter(F.split(directory, "/"), lambda p: p != "")
    return F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(parts, F.lit(1), n), "/").alias("above")))


def scan_licenses(files: DataFrame, id_col: str = "doc_id", path_col: str = "path", text_col: str = "text",
                  templates=TEMPLATES, similarity: float = 0.8) -> DataFrame:
    """``doc_id``, ``path``, ``license``, ``similarity``, ``inherited_from`` of every row.

    ``similarity`` is the cosine of the notice that decided, at least the one asked for. For a
    licence taken from a directory above, ``inherited_from`` is that directory (empty for the root)
    and otherwise NULL. Of several licences one named by an SPDX line wins, then the closest match,
    then the last by name. Wording that several licences start with counts only if nothing else matches.

    Files without a licence have NULLs. A NULL text counts as empty, and a NULL path as a file in the
    root. Repeated rows give a row each. Other columns are ignored; an empty table gives no rows.
    """
    path = F.coalesce(path_col, F.lit(""))
    name = F.element_at(F.split(path, "/"), -1)
    directory = F.array_join(F.filter(F.split(F.regexp_replace(path, "[^/]*$", ""), "/"), lambda p: p != ""), "/")
    text = F.coalesce(text_col, F.lit(""))
    lines = F.filter(F.split(text, r"\R"), lambda line: line.rlike(NOTICE))
    found = F.when(text.rlike(NOTICE), F.array_distinct(F.concat(
        F.transform(lines, lambda line: F.trim(line)), passages(text, templates))))
    rows = stored(files.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), F.col(path_col).alias("path"),
        directory.alias("directory"), name.rlike(LICENSE_FILE).alias("is_license"),
        F.when(name.rlike(LICENSE_FILE), F.array_union(F.array(F.trim(text)), F.coalesce(found, F.array())))
        .otherwise(found).alias("notices")), "license-files")

    notices = rows.select("row", "directory", "is_license", F.explode("notices").alias("notice"))
    matches = matched_notices(notices.groupBy("notice").agg(F.count("*").alias("files")),
                              template_table(files.sparkSession, templates), similarity)
    best = F.max(F.struct("rank", "similarity", "license")).alias("best")
    named = notices.join(matches, "notice")
    own = named.groupBy("row").agg(best)
    holders = named.where("is_license").groupBy(F.col("directory").alias("above")).agg(best)
    nearest = F.max(F.struct("depth", "above", "best")).alias("nearest")
    inherited = (rows.select("directory").distinct()
                 .select("directory", F.inline(ancestors(F.col("directory")))).join(holders, "above")
                 .groupBy("directory").agg(nearest))
    return (rows.join(own, "row", "left").join(inherited, "directory", "left")
            .withColumn("inherited_from", F.when(F.col("best").isNull(), F.col("nearest.above")))
            .withColumn("best", F.coalesce("best", "nearest.best"))
            .select("doc_id", "path", "best.license", "best.similarity", "inherited_from"))
