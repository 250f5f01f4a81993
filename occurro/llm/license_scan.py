"""Licences of files, from their notices and from licence files above them.

Every line that reads like a notice, and the heading and whole text of every
licence file, is compared with licence templates by the cosine of sparse TF-IDF
vectors. What a licence file is headed with counts before its text, and its text
before single lines, since licences mention each other. A file without a notice of
its own takes the licence of the nearest folder above it that has a licence file.
Built-in expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from occurro.llm.common import stored

# The Creative Commons licences by their short names, and what the versions call themselves.
_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
            "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
            "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_COMMONS_VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
# Short notices and the openings of the licence texts.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004. Terms and conditions for use, reproduction, and distribution"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007. Everyone is permitted to copy and distribute verbatim "
                "copies of this license document, but changing it is not allowed"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MIT", "Licensed under the MIT License"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("ISC", "Licensed under the ISC License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("GPL-2.0", "Licensed under the GPL v2"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991. Everyone is permitted to copy and distribute verbatim "
                "copies of this license document, but changing it is not allowed"),
    ("GPL-3.0", "Licensed under the GPL v3"),
    ("LGPL-2.1", "Licensed under the LGPL v2.1"),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "Licensed under the LGPL v3"),
    ("AGPL-3.0", "Licensed under the AGPL v3"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "Licensed under the MPL 2.0"),
    ("EPL-2.0", "Licensed under the EPL 2.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("Unlicense", "Released under the Unlicense"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "Licensed under CC0 1.0"),
    ("CC0-1.0", "This work is licensed under a Creative Commons CC0 1.0 Universal License"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    *((f"CC-{short}-{version}", text) for short, name in _COMMONS.items() for version, reach in _COMMONS_VERSIONS.items()
      for text in (f"Licensed under CC {short} {version}",
                   f"This work is licensed under a Creative Commons {name} {version} {reach} License",
                   f"Creative Commons Legal Code {name} {version} {reach}")),
    # What licence texts are headed with.
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("Artistic-1.0", "The Artistic License"),
    ("Artistic-2.0", "The Artistic License 2.0"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("GFDL-1.2", "GNU Free Documentation License Version 1.2, November 2002"),
    ("GFDL-1.3", "GNU Free Documentation License Version 1.3, 3 November 2008"),
    ("GPL-1.0", "GNU General Public License Version 1, February 1989"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("ISC", "ISC License"),
    ("LGPL-2.0", "GNU Library General Public License Version 2, June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("MIT", "The MIT License (MIT)"),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
]
# Words of which a notice has one at least, in any case.
NOTICE = r"(?i)licen[cs]|copyright|permission|redistribut"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.-].*)?$"
LEAST_COSINE = 0.6
PARAGRAPH_END = r"\n\s*\n"


def _terms(text: str | Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _weights(units: DataFrame, keys: list[str], frequencies: DataFrame, total: int) -> DataFrame:
    """Unit TF-IDF vectors as rows (keys, term, weight)."""
    terms = units.select(*keys, F.explode(_terms(F.col("text"))).alias("term")).groupBy(*keys, "term").agg(F.count("*").alias("n"))
    weighed = terms.join(frequencies, "term", "left").withColumn(
        "weight", (1 + F.log("n")) * F.log(F.lit(total + 1) / F.coalesce("files", F.lit(1)) + 1))
    norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy(*keys)))
    return weighed.select(*keys, "term", (F.col("weight") / norm).alias("weight"))


def scan_licences(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = LEAST_COSINE,
                  path_col: str = "path", text_col: str = "text") -> DataFrame:
    """(path, licence, score, found_in): each path's licence, its cosine, and the file it was found in.

    A licence file is known by its first paragraph or first two, else by its whole
    text, else by its nearest line. Of equally near templates the first by name counts. Files without a licence
    of their own or above them have nulls. Null and empty texts have no notice. Rows
    that repeat a path count as one file; a null path can inherit nothing.
    """
    spark = files.sparkSession
    texts = files.select(F.col(path_col).alias("path"), F.col(text_col).cast("string").alias("text"))
    named = F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE)
    lines = texts.where(F.col("text").rlike(NOTICE)).select(
        "path", F.explode(F.filter(F.split("text", "\n"), lambda x: x.rlike(NOTICE))).alias("text"), F.lit(2).alias("place"))
    paragraphs = F.split(F.regexp_replace("text", r"^\s+", ""), PARAGRAPH_END, 3)
    of_files = texts.where(named).select("path", F.inline(F.array(
        F.struct(F.get(paragraphs, F.lit(0)).alias("text"), F.lit(0).alias("place")),
        F.struct(F.array_join(F.slice(paragraphs, 1, 2), " ").alias("text"), F.lit(0).alias("place")),
        F.struct(F.col("text"), F.lit(1).alias("place")))))
    # The same notice stands in many files: each wording is compared once.
    units = lines.union(of_files).where("text IS NOT NULL").withColumn("unit", F.xxhash64("text"))
    model = spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(templates)], "template int, licence string, text string")
    wordings = units.groupBy("unit").agg(F.first("text").alias("text"))
    vocabulary = wordings.select("text").union(model.select("text")).select(F.explode(_terms(F.col("text"))).alias("term")).distinct()
    counted = texts.select(F.explode(F.array_distinct(_terms(F.col("text")))).alias("term")).groupBy("term").agg(F.count("*").alias("files"))
    frequencies = stored(counted.join(vocabulary, "term"), "term-files")
    total = texts.count()
    near = (_weights(wordings, ["unit"], frequencies, total).alias("u")
            .join(F.broadcast(_weights(model, ["template", "licence"], frequencies, total)).alias("t"), "term")
            .groupBy("unit", "template", "licence").agg(F.sum(F.col("u.weight") * F.col("t.weight")).alias("score"))
            .where(F.col("score") >= least)
            .groupBy("unit").agg(F.min(F.struct((-F.col("score")).alias("score"), "licence")).alias("best")))
    own = (units.select("path", "unit", "place").join(near, "unit")
           .groupBy("path").agg(F.min_by("best", F.struct("place", "best")).alias("best"))
           .select("path", F.col("best.licence").alias("licence"), (-F.col("best.score")).alias("score")))
    parts = F.split("path", "/")
    folder = F.array_join(F.slice(parts, F.lit(1), F.size(parts) - 1), "/")
    of_folder = (own.where(named).withColumn("folder", folder).groupBy("folder")
                 .agg(F.min(F.struct((-F.col("score")).alias("score"), "path", "licence")).alias("above")))
    paths = texts.select("path").distinct()
    above = (paths.where("path IS NOT NULL").select("path", F.explode(F.sequence(F.lit(0), F.size(parts) - 1)).alias("depth"))
             .withColumn("folder", F.array_join(F.slice(parts, F.lit(1), F.col("depth")), "/"))
             .join(of_folder, "folder").groupBy("path").agg(F.max_by("above", "depth").alias("above")))
    return (paths.join(own, "path", "left").join(above, "path", "left")
            .select(F.col("path").alias(path_col), F.coalesce("licence", "above.licence").alias("licence"),
                    F.coalesce("score", -F.col("above.score")).alias("score"),
                    F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("above.path")).alias("found_in")))
