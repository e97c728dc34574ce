"""Licences of files: found in their texts, or inherited from their folders.

Every line, paragraph and header of a file, and a licence file as a whole, is
compared with standard licence texts and notices by the cosine of their TF-IDF
vectors. A file without a notice of
its own takes the licence of the nearest folder above it that has a licence
file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staysense.llm.common import stage
from staysense.session import attach_scalars

MIN_SIMILARITY = 0.6
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"

MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), "
    "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
    "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
)
MIT_REST = (
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. "
    "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, "
    "FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER "
    "LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS "
    "IN THE SOFTWARE."
)
BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation "
    "and/or other materials provided with the distribution. "
)
BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software "
    "without specific prior written permission. "
)
BSD_REST = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE "
    "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE "
    "LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE "
    "GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT "
    "LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH "
    "DAMAGE."
)
ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above "
    "copyright notice and this permission notice appear in all copies."
)


def gnu(name: str, version: str, dated: str) -> tuple[str, ...]:
    """Short notice, standard header and title of a GNU licence."""
    return (
        f"This work is licensed under the GNU {name}, version {version}",
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        f"GNU {name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
        f"GNU {name} Version {version}, {dated}",
    )


#: Standard texts, headers and short notices by SPDX identifier.
TEMPLATES = {
    "AGPL-3.0": gnu("Affero General Public License", "3", "19 November 2007"),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    "BSD-2-Clause": (BSD_GRANT + BSD_REST, BSD_GRANT),
    "BSD-3-Clause": (
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file",
        BSD_GRANT + BSD_NAMES + BSD_REST,
        BSD_GRANT + BSD_NAMES,
    ),
    "CC-BY-4.0": ("This work is licensed under a Creative Commons Attribution 4.0 International License",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0",),
    "GPL-2.0": gnu("General Public License", "2", "June 1991"),
    "GPL-3.0": gnu("General Public License", "3", "29 June 2007"),
    "ISC": (ISC,),
    "LGPL-2.1": gnu("Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": gnu("Lesser General Public License", "3", "29 June 2007"),
    "MIT": ("Released under the MIT License", MIT_GRANT + " " + MIT_REST, MIT_GRANT),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, "
        "You can obtain one at http://mozilla.org/MPL/2.0/.",
        "Mozilla Public License Version 2.0",
    ),
}


def passages(text: Column, path: Column) -> Column:
    """Parts of a text that may hold a notice of several lines.

    These are its paragraphs, which lines without a letter or digit divide,
    the comment it begins with, and a licence file as a whole.
    """
    paragraphs = F.filter(F.split(text, r"\n[^\p{L}0-9\n]*+(?=\n)"), lambda p: F.contains(F.ltrim(p, F.lit("\n")), F.lit("\n")))
    lines = F.split(text, "\n")
    code = F.array_position(F.transform(lines, lambda line: line.rlike(r"^\s*+[\p{L}0-9]")), F.lit(True)).cast("int")
    marked = F.array_join(F.slice(lines, F.lit(1), F.when(code > 0, code - 1).otherwise(F.size(lines))), "\n")
    header = F.when(F.ltrim(text).startswith("/*"), F.substring_index(text, "*/", 1)).otherwise(marked)
    return F.concat(paragraphs, F.array(header), F.when(path.rlike(LICENSE_FILE), F.array(text)).otherwise(F.array().cast("array<string>")))


def terms(text: Column) -> Column:
    """Lower-cased words and version numbers."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}0-9]+(?:[.-][\p{L}0-9]+)*"), F.lit(0))


def template_weights(spark: SparkSession, templates: dict[str, tuple[str, ...]], lines: DataFrame) -> DataFrame:
    """TF-IDF of the templates' terms, each template with length 1: (license, template, term, idf, weight).

    ``lines`` has one array of terms per line of the corpus. Document
    frequencies are counted over all of them, for the templates' terms only.
    """
    wanted = spark.createDataFrame([(name, i, text) for name, texts in templates.items() for i, text in enumerate(texts)], "license string, template int, text string")
    wanted = wanted.select("license", "template", F.explode(terms(F.col("text"))).alias("term")).groupBy("license", "template", "term").agg(F.count("*").alias("tf"))
    vocabulary = F.array(*(F.lit(r.term) for r in wanted.select("term").distinct().collect()))
    counts = lines.select(F.explode(F.array_append(F.array_intersect("terms", vocabulary), F.lit(""))).alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    total = counts.where("term = ''").agg(F.coalesce(F.max("df"), F.lit(0)).alias("total"))
    idf = F.log((F.col("total") + 2) / (F.coalesce("df", F.lit(0)) + 1))
    weighted = attach_scalars(wanted.join(counts, "term", "left"), total).select("license", "template", "term", idf.alias("idf"), (F.col("tf") * idf).alias("weight"))
    length = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy("license", "template")))
    return stage(weighted.withColumn("weight", F.col("weight") / length), "license-terms")


def telling_terms(weights: DataFrame, min_similarity: float) -> list[str]:
    """Terms of which a line must have one to be similar enough to any template.

    A template's lightest terms are left out as long as their joint length
    stays below ``min_similarity``: a line that shares only those cannot
    reach it.
    """
    lightest = Window.partitionBy("license", "template").orderBy("weight", "term")
    length = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(lightest))
    return [r.term for r in weights.withColumn("length", length).where(F.col("length") >= min_similarity).select("term").distinct().collect()]


def may_match(weights: DataFrame, min_similarity: float) -> Callable[[Column], Column]:
    """A test that every array of terms similar enough to a template passes.

    A cosine cannot exceed the length of the template's weights on the shared
    terms. The first checks need one term, then each term's largest weight in
    any template; the last one goes through the templates.
    """
    squares: dict[tuple, dict[str, float]] = {}
    for r in weights.collect():
        squares.setdefault((r.license, r.template), {})[r.term] = r.weight**2
    largest: dict[str, float] = {}
    for terms_of in squares.values():
        largest |= {t: max(w, largest.get(t, 0.0)) for t, w in terms_of.items()}
    if not largest:
        return lambda terms: F.lit(False)

    def as_map(values: dict[str, float]) -> Column:
        return F.map_from_arrays(F.array(*map(F.lit, values)), F.array(*map(F.lit, values.values())))

    def reaches(found: Column, values: Column) -> Column:
        total = F.aggregate(found, F.lit(0.0), lambda sum, term: sum + F.coalesce(values[term], F.lit(0.0)))
        return total >= min_similarity**2 * (1 - 1e-9)

    telling, vocabulary = (F.array(*map(F.lit, t)) for t in (telling_terms(weights, min_similarity), largest))
    any_template, templates = as_map(largest), F.array(*map(as_map, squares.values()))

    def test(terms: Column) -> Column:
        shared = F.array_intersect(terms, vocabulary)
        return F.arrays_overlap(terms, telling) & reaches(shared, any_template) & F.exists(templates, lambda one: reaches(shared, one))

    return test


def notices(files: DataFrame, weights: DataFrame, min_similarity: float) -> DataFrame:
    """The most similar template of each file with a notice: (line, license, similarity).

    ``files`` has line and ``notices``, an array of arrays of terms. Terms of
    no template only lengthen a notice, each with the templates' mean weight.
    """
    each = files.select("line", F.posexplode("notices").alias("at", "terms")).select("line", "at", F.explode("terms").alias("term"))
    counted = each.groupBy("line", "at", "term").agg(F.count("*").alias("tf"))
    idf = weights.select("term", "idf").distinct()
    own = attach_scalars(counted.join(F.broadcast(idf), "term", "left"), idf.agg(F.avg("idf").alias("usual")))
    own = own.withColumn("own", F.col("tf") * F.coalesce("idf", "usual")).select("line", "at", "term", "own")
    length = own.groupBy("line", "at").agg(F.sqrt(F.sum(F.col("own") * F.col("own"))).alias("length"))
    # The templates are few, so their terms are broadcast.
    dots = own.join(F.broadcast(weights.select("license", "template", "term", "weight")), "term").groupBy("line", "at", "license", "template").agg(F.sum(F.col("own") * F.col("weight")).alias("dot"))
    similar = dots.join(length, ["line", "at"]).withColumn("similarity", F.round(F.col("dot") / F.col("length"), 6)).where(F.col("similarity") >= min_similarity)
    best = F.max_by(F.struct("license", "similarity"), F.struct("similarity", "license"))
    return similar.groupBy("line").agg(best.alias("best")).select("line", "best.*")


def file_licenses(
    files: DataFrame, id_col: str = "doc_id", path_col: str = "path", text_col: str = "text", templates: dict[str, tuple[str, ...]] = TEMPLATES, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """The licence of every file: doc_id, path, license, similarity, license_folder.

    A file's own notice counts first; ``similarity`` is null where the licence
    comes from ``license_folder``. Files without either have a null licence,
    as do null and empty texts outside licensed folders. A null path has no
    folder. Of several licence files in a folder the most similar one holds.
    Each row is judged by itself, repeated rows too.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    lines = F.split(text, "\n")
    weights = template_weights(files.sparkSession, templates, files.select(F.explode(lines).alias("text")).select(terms(F.col("text")).alias("terms")))
    similar_enough = may_match(weights, min_similarity)
    found = F.filter(F.transform(F.concat(lines, passages(text, F.coalesce(F.col(path_col).cast("string"), F.lit("")))), terms), similar_enough)
    scanned = files.select(F.col(id_col).alias("doc_id"), F.col(path_col).cast("string").alias("path"), F.monotonically_increasing_id().alias("line"), found.alias("notices"))
    scanned = stage(scanned.withColumn("folder", F.regexp_replace("path", "[^/]*$", "")), "license-notices")
    own = scanned.drop("notices").join(notices(scanned, weights, min_similarity), "line", "left")
    own = stage(own, "own-licenses")

    declared = own.where(F.col("path").rlike(LICENSE_FILE) & F.col("license").isNotNull())
    declared = declared.groupBy("folder").agg(F.max_by("license", F.struct("similarity", "license")).alias("inherited"))
    declared = stage(declared.withColumnRenamed("folder", "license_folder"), "licensed-folders")
    # Each folder once, with itself and all folders above it.
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.concat(F.slice(parts, F.lit(1), n - 1), F.array(F.lit(""))), "/"))
    folders = stage(own.where("license is null and folder is not null").select("folder").distinct().select("folder", F.explode(above).alias("license_folder")), "folders")
    nearest = folders.join(declared, "license_folder").groupBy("folder").agg(F.max_by(F.struct("license_folder", "inherited"), F.length("license_folder")).alias("from"))
    nearest = stage(nearest.select("folder", "from.*"), "licensed-folders")
    inherits = F.col("license").isNull()
    return own.join(nearest, "folder", "left").select(
        "doc_id", "path", F.coalesce("license", "inherited").alias("license"), "similarity", F.when(inherits, F.col("license_folder")).alias("license_folder")
    )
