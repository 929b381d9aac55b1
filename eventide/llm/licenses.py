"""Finding the licence of every file of a tree.

Whole licence files, header comments, paragraphs and sentences that speak of a licence or
copyright are compared with the full texts, standard headers and short notices of known
licences: both become sparse TF-IDF vectors of words, weighted by how rare a word is among
all such passages of the corpus, and the nearest template by cosine wins. Files without a
notice of their own take the licence of the nearest directory above them that holds a
licence file.

All steps are DataFrame operations. Each distinct passage is compared once.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import sized, stored

#: Short notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0",),
    "MIT": ("Released under the MIT License", "Licensed under the MIT License"),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License", "Use of this source code is governed by a BSD-style license"),
    "GPL-2.0": ("Licensed under the GNU General Public License, version 2",),
    "GPL-3.0": ("Licensed under the GNU General Public License, version 3",
                "This work is licensed under the GNU General Public License, version 3"),
    "LGPL-3.0": ("Licensed under the GNU Lesser General Public License, version 3",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0", "Licensed under a Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
}
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or (at your option)
any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more
details. You should have received a copy of the {name} along with this program. If not, see
<https://www.gnu.org/licenses/>."""
#: Headers that the licences ask for at the start of each file.
HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "GPL-2.0": _GNU_HEADER.format(name="GNU General Public License", version="2"),
    "GPL-3.0": _GNU_HEADER.format(name="GNU General Public License", version="3"),
    "LGPL-2.1": _GNU_HEADER.format(name="GNU Lesser General Public License", version="2.1"),
    "LGPL-3.0": _GNU_HEADER.format(name="GNU Lesser General Public License", version="3"),
    "AGPL-3.0": _GNU_HEADER.format(name="GNU Affero General Public License", version="3"),
}
SPEAKS_OF_LICENCE = r"(?i)licen[cs]e|copyright|permission is hereby granted|permission to use|redistribution and use"
BLANK_LINE = r"\n[ \t\r]*\n"
NO_LINE_COMMENT = r"(?m)^(?![ \t]*(?:[#;%]|//|--))"
SENTENCE_END = r"(?<=[.;!?])\s+|\n"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying)([.-][^/]*)?$"


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _vectors(terms: DataFrame, keys: Sequence[str], weights: DataFrame, rarest: float) -> DataFrame:
    """``keys``, ``term`` and ``weight`` of vectors of length one; unseen terms weigh ``rarest``."""
    weighted = (terms.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("tf")).join(weights, "term", "left")
                .withColumn("raw", (1 + F.log("tf")) * F.coalesce("idf", F.lit(rarest))))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(*keys)))
    return weighted.select(*keys, "term", (F.col("raw") / norm).alias("weight"))


def known_licenses() -> dict[str, list[str]]:
    """Short notices, standard headers and full texts by SPDX identifier."""
    texts = {p.stem: p.read_text(encoding="utf-8") for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}
    # The Affero licence is the GPL under its own name, but for a section on use over networks.
    texts["AGPL-3.0"] = texts["GPL-3.0"].replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL")
    names = sorted({*NOTICES, *HEADERS, *texts})
    return {n: [*NOTICES.get(n, ()), *(t[n] for t in (HEADERS, texts) if n in t)] for n in names}


def match_notices(passages: DataFrame, notices: Mapping[str, Sequence[str]], min_cosine: float) -> DataFrame:
    """The nearest licence of each distinct passage: ``id``, ``license``, ``similarity``.

    ``passages`` has ``id``, ``passage`` and ``n``, how often it occurs. Of equally near
    licences the last by name wins; passages nearer to none than ``min_cosine`` are left out.
    """
    terms = stored(passages.select("id", "n", F.explode(_words(F.col("passage"))).alias("term")))
    total = passages.agg(F.sum("n")).first()[0] or 0
    weights = stored(terms.distinct().groupBy("term").agg(F.sum("n").alias("df"))
                     .select("term", (F.log((1.0 + total) / (1 + F.col("df"))) + 1).alias("idf")))
    rarest = float(math.log(1 + total) + 1)
    listed = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(i).alias("notice"), F.lit(text).alias("text"))
                       for name, texts in notices.items() for i, text in enumerate(texts)])
    known = passages.sparkSession.range(1).select(F.inline(listed))
    templates = stored(_vectors(known.select("license", "notice", F.explode(_words(F.col("text"))).alias("term")),
                                ["license", "notice"], weights, rarest).withColumnRenamed("weight", "expected"))
    cosines = (_vectors(terms, ["id"], weights, rarest).join(F.broadcast(templates), "term")  # as small as the notices
               .groupBy("id", "license", "notice").agg(F.sum(F.col("weight") * F.col("expected")).alias("similarity")))
    best = F.max(F.struct(F.round("similarity", 9).alias("similarity"), "license")).alias("best")
    return (cosines.where(F.col("similarity") >= min_cosine).groupBy("id").agg(best)
            .select("id", "best.license", "best.similarity"))


def _passages(path: Column, text: Column) -> Column:
    """What to compare of a file, as structs of ``rank`` and ``passage``; higher ranks see more of the wording.

    3: a whole licence file; 2: the comment a file starts with, and all paragraphs that speak
    of a licence, together; 1: each such paragraph; 0: each such sentence.
    """
    start = F.ltrim(F.regexp_replace(text, r"^\s+", ""))
    code = F.regexp_instr(start, F.lit(NO_LINE_COMMENT))
    comment = (F.when(start.startswith("/*"), F.substring_index(start, "*/", 1))
               .when(start.startswith("<!--"), F.substring_index(start, "-->", 1))
               .when(code > 1, F.substring(start, F.lit(1), code - 1)).when(code == 0, start))
    speaking = [F.filter(F.split(text, cut), lambda s: s.rlike(SPEAKS_OF_LICENCE)) for cut in (BLANK_LINE, SENTENCE_END)]
    ranked = [(3, F.array(F.when(path.rlike(LICENCE_FILE), text))), (2, F.array(comment, F.array_join(speaking[0], "\n\n"))),
              (1, speaking[0]), (0, speaking[1])]
    structs = [F.arrays_zip(F.array_repeat(F.lit(rank), F.size(found)).alias("rank"), found.alias("passage")) for rank, found in ranked]
    return F.filter(F.concat(*structs), lambda p: p["passage"].rlike(SPEAKS_OF_LICENCE))


def scan_licenses(files: DataFrame, notices: Mapping[str, Sequence[str]] | None = None, min_cosine: float = 0.7,
                  max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Licence of every file.

    ``files`` needs ``path`` (with ``/`` between directories) and ``text``; other columns are
    ignored. ``notices`` are the templates by licence, :func:`known_licenses` if not given. A
    licence file is one named so (``LICENSE``, ``COPYING.txt``); it speaks for its directory and
    all below, until a nearer one does. Any other file's notice speaks for that file alone.

    Returns one row per input row: ``path``, ``license`` (null if none is known),
    ``found`` (``notice`` or ``inherited``), ``similarity`` and ``declared_in``, the path of
    the file with the notice. A whole licence file or header counts before its single
    sentences, which may name other licences; of several notices alike the most similar counts,
    for a file as for a directory. Rows that share a path are one file; a null path has no licence.
    """
    speaking = files.where(F.col("path").isNotNull() & F.col("text").rlike(SPEAKS_OF_LICENCE))
    said = stored(speaking.select("path", F.explode(_passages(F.col("path"), F.col("text"))).alias("p"))
                  .select("path", "p.rank", F.md5("p.passage").alias("id"), "p.passage"))
    distinct = stored(said.groupBy("id").agg(F.first("passage").alias("passage"), F.count(F.lit(1)).alias("n")))
    nearest = match_notices(distinct, notices or known_licenses(), min_cosine)
    own = stored(said.drop("passage").join(sized(stored(nearest), max_broadcast_rows), "id").groupBy("path")
                 .agg(F.max(F.struct("rank", "similarity", "license")).alias("own")))

    directory = F.regexp_replace("path", r"/?[^/]*$", "")
    declared = (own.where(F.col("path").rlike(LICENCE_FILE)).groupBy(directory.alias("above"))
                .agg(F.max(F.struct("own.similarity", "own.license", "path")).alias("by")))
    parts = F.filter(F.split("directory", "/"), lambda p: p != "")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda i: F.array_join(F.slice(parts, F.lit(1), i), "/"))
    inherited = (files.where("path is not null").select(directory.alias("directory")).distinct()
                 .select("directory", F.posexplode(above).alias("depth", "above"))
                 .join(declared.withColumn("above", F.regexp_replace("above", "^/+", "")), "above")
                 .groupBy("directory").agg(F.max_by("by", "depth").alias("by")))
    return (files.select("path", directory.alias("directory"))
            .join(own.select("path", "own"), "path", "left")
            .join(sized(stored(inherited), max_broadcast_rows), "directory", "left")
            .select("path", F.coalesce("own.license", "by.license").alias("license"),
                    F.when(F.col("own").isNotNull(), "notice").when(F.col("by").isNotNull(), "inherited").alias("found"),
                    F.coalesce("own.similarity", "by.similarity").alias("similarity"),
                    F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("by.path")).alias("declared_in")))
