"""Find the licence of every file, by its own notice or the nearest licence file above it.

Files are compared with licence templates by the cosine of their sparse TF-IDF vectors.
Templates are the full licence texts in ``licence_texts``, the standard file headers and
short notices.  Three kinds of passages are compared, and a file takes its licence from the
first kind that is close enough to a template:

1. the whole text of a licence file (``LICENSE``, ``COPYING``);
2. whole blocks, such as a header: lines up to the next empty one, where a word hints at a licence;
3. the single lines with such a word.

Each distinct passage is scored once, however many files repeat it, and document
frequencies of its words are counted over all files.  A file without a licence of its own
takes that of the licence file in its own or its nearest ancestor directory.

Only DataFrame functions run here.  Defined cases: null or empty texts have no notice; a
null path has no directory to inherit from; of several notices of a kind the closest match
counts, ties going to the name that sorts first; rows that repeat an id and path share the
best match of their texts and are answered each; very long texts are compared whole; an
empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce
from importlib.resources import files as package_files
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbor.llm.storage import stored

# Licences by identifier, with the names that notices use for them.
NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "Apache-2.0": ["Apache License, Version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0"],
}
# Standard file headers.  That of the GNU licences is the same but for name and version.
HEADERS = {
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
                  "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
                  "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
                  '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
                  "specific language governing permissions and limitations under the License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
               "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
}
GNU_HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by "
              "the Free Software Foundation, either version {version} of the License, or (at your option) any later version. This "
              "program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty "
              "of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. You should have received a "
              "copy of the {name} along with this program. If not, see <https://www.gnu.org/licenses/>.")
MIN_COSINE = 0.7
# Words on a smaller share of the files count as about this rare, so weights don't depend on the number of files.
RARE_SHARE = 0.001
# Every template has one of these words; blocks and lines without them are not compared.
HINTS = ["licence", "license", "permission", "redistribut", "rights reserved", "creative commons", "cc0", "cc by", "cc-by"]
_LICENCE_FILE = r"(?i)^(licen[cs]e|copying)([.-].*)?$"
# Names and years of copyright holders say nothing about the licence.
_HOLDER = r"(?im)(copyright\s+)?(\(c\)|©|copyright\s+(?=[0-9]{4}))[^\n]*?(all rights reserved|$)"
WHOLE_FILE, BLOCK, LINE = range(3)


def templates() -> list[tuple[str, str]]:
    """(licence, text) of every template."""
    found = [("All-Rights-Reserved", "All rights reserved"), *HEADERS.items()]
    for licence, names in NAMES.items():
        found += [(licence, f"{lead} {name}".strip()) for name in names for lead in ("", "Licensed under the", "Released under the",
                                                                                  "This work is licensed under the")]
        found += [(licence, f"{lead} {licence}") for lead in ("License:", "SPDX-License-Identifier:")]
        if names[0].startswith("GNU"):
            name, version = names[0].split(", version ")
            found.append((licence, GNU_HEADER.format(name=name, version=version)))
            found += [(licence, f"SPDX-License-Identifier: {licence}-{end}") for end in ("only", "or-later")]
    folder = package_files("arbor.llm").joinpath("licence_texts")
    full = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in folder.iterdir() if f.name.endswith(".txt")}
    # The Affero licence is the general one under its own name but for one section.
    full["AGPL-3.0"] = full["GPL-3.0"].replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL")
    return found + sorted(full.items())


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda t: t != "")


def _terms(text: Column) -> Column:
    return _words(F.regexp_replace(text, _HOLDER, "$3"))


def _hints(text: Column) -> Column:
    return reduce(or_, [F.lower(text).contains(word) for word in HINTS])


def _passages(files: DataFrame, id_col: str, path_col: str, text_col: str) -> DataFrame:
    """(id, path, kind, passage, text): what is compared of each file."""
    def hinted(parts: Column, kind: int) -> Column:
        return F.transform(F.filter(parts, _hints), lambda x: F.struct(F.lit(kind).alias("kind"), F.trim(x).alias("text")))

    text = F.col(text_col)
    whole = F.when(_is_licence_file(F.col(path_col)), F.array(F.struct(F.lit(WHOLE_FILE).alias("kind"), text.alias("text"))))
    # Most texts have no such word at all and are not split.
    within = F.when(_hints(text), F.concat(hinted(F.split(text, r"\n\s*\n"), BLOCK), hinted(F.split(text, "\n"), LINE)))
    parts = F.concat(F.coalesce(whole, F.array()), F.coalesce(within, F.array()))
    return (files.where(text.isNotNull())
                 .select(F.col(id_col).alias("id"), F.col(path_col).alias("path"), F.explode(F.array_distinct(parts)).alias("part"))
                 .select("id", "path", "part.kind", F.md5("part.text").alias("passage"), "part.text"))


def closest_templates(files: DataFrame, passages: DataFrame, text_col: str) -> DataFrame:
    """(passage, licence, cosine) of the closest template of each distinct passage."""
    spark = files.sparkSession
    known = (spark.createDataFrame([(n, *row) for n, row in enumerate(templates())], "template int, licence string, text string")
                  .select("template", "licence", F.explode(_terms(F.col("text"))).alias("term"))
                  .groupBy("template", "licence", "term").agg(F.count("*").alias("times")))
    terms = stored(passages.groupBy("passage").agg(F.first("text").alias("text"))
                           .select("passage", F.explode(_terms(F.col("text"))).alias("term"))
                           .groupBy("passage", "term").agg(F.count("*").alias("times")), "passage-terms")
    total = files.count()
    rarity = stored(files.select(F.explode(F.array_distinct(_words(F.col(text_col)))).alias("term"))
                         .groupBy("term").agg(F.count("*").alias("n"))
                         .join(known.select("term").union(terms.select("term")).distinct(), "term", "left_semi")
                         .select("term", (1 - F.log(F.col("n") / F.lit(total) + RARE_SHARE)).alias("idf")), "rarity")
    # Only words of templates can be missing from every file.
    unseen = 1 - F.log(F.lit(RARE_SHARE))

    def weighted(counts: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        rows = counts.join(rarity, "term", "left").withColumn("weight", F.col("times") * F.coalesce("idf", unseen))
        return rows, rows.groupBy(key).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))

    known_rows, known_norms = weighted(known, "template")
    known_rows = (known_rows.join(known_norms, "template")
                            .select("template", "licence", "term", (F.col("weight") / F.col("norm")).alias("share")))
    rows, norms = weighted(terms, "passage")
    # The templates are a fixed set of some thousand words.
    return (rows.join(F.broadcast(known_rows), "term")
                .groupBy("passage", "template", "licence").agg(F.sum(F.col("weight") * F.col("share")).alias("product"))
                .join(norms, "passage").withColumn("cosine", F.round(F.col("product") / F.col("norm"), 6))
                .where(F.col("cosine") >= MIN_COSINE)
                .groupBy("passage").agg(F.min(F.struct((-F.col("cosine")).alias("order"), "licence", "cosine")).alias("best"))
                .select("passage", "best.licence", "best.cosine"))


def _folder(path: Column) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


def _is_licence_file(path: Column) -> Column:
    return F.regexp_extract(path, "[^/]*$", 0).rlike(_LICENCE_FILE)


def scan_licences(files: DataFrame, id_col: str = "file_id", path_col: str = "path", text_col: str = "text") -> DataFrame:
    """Per file: id, path, ``licence``, ``cosine`` and ``origin``.

    ``origin`` is ``notice``, the directory the licence comes from, or null without a licence.
    """
    passages = stored(_passages(files, id_col, path_col, text_col), "licence-passages")
    own = stored(passages.drop("text").join(closest_templates(files, passages, text_col), "passage").groupBy("id", "path")
                         .agg(F.min(F.struct("kind", (-F.col("cosine")).alias("order"), "licence", "cosine")).alias("best"))
                         .select("id", "path", "best.licence", "best.cosine"), "own-licences")

    granted = (own.where(_is_licence_file(F.col("path"))).groupBy(_folder(F.col("path")).alias("above"))
                  .agg(F.min(F.struct((-F.col("cosine")).alias("order"), "licence", "cosine")).alias("grant")))
    # Directories are resolved once each, then joined to their files.
    parts = F.split("folder", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    inherited = (files.where(F.col(path_col).isNotNull()).select(_folder(F.col(path_col)).alias("folder")).distinct()
                      .select("folder", F.explode(F.array_distinct(ancestors)).alias("above")).join(granted, "above")
                      .groupBy("folder").agg(F.max_by(F.struct("grant.licence", "grant.cosine", "above"), F.length("above")).alias("from")))
    each = files.select(F.col(id_col).alias("id"), F.col(path_col).alias("path"), _folder(F.col(path_col)).alias("folder"))
    own = own.withColumnsRenamed({"id": "own_id", "path": "own_path"})
    return (each.join(own, F.col("id").eqNullSafe(F.col("own_id")) & F.col("path").eqNullSafe(F.col("own_path")), "left")
                .join(inherited, "folder", "left")
                .select(F.col("id").alias(id_col), F.col("path").alias(path_col),
                        F.coalesce("licence", "from.licence").alias("licence"), F.coalesce("cosine", "from.cosine").alias("cosine"),
                        F.when(F.col("licence").isNotNull(), "notice").otherwise(F.col("from.above")).alias("origin")))
