"""Finding the licence that applies to each file of a source tree.

Every line of a file, and every run of words as long as a notice, also across line breaks, is
compared with licence notices by the cosine of sparse TF-IDF vectors, with term frequencies
counted over all lines of the corpus. Neighbouring licences differ by a version number or one
word only, so a match must also hold the words that tell its notice from others. Files without
a notice of their own take the licence of the nearest directory above them that has a licence
file. Only built-in functions and joins are used.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashvault.llm.rows import saved

# Customary notices: licence id (SPDX) and text.
SINGLE_NOTICES = (
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Proprietary", "All rights reserved."),
)
# Licences whose notice also stands in the texts of others; these give way, the first one most.
GENERAL_LICENSES = ("Proprietary", "BSD-2-Clause")
LEAST_COSINE = 0.75


def _customary_notices() -> tuple[tuple[str, str], ...]:
    """The single notices and those that follow one wording for a family of licences."""
    found = list(SINGLE_NOTICES)
    for name in ("MIT", "ISC", "Zlib"):
        found.append((name, f"Released under the {name} License."))
    for version in ("1.0", "1.1", "2.0"):
        found.append((f"Apache-{version}", f"Licensed under the Apache License, Version {version}."))
        found.append((f"Apache-{version}", f"The Apache Software License, Version {version}"))
    for short, kind, versions in (("GPL", "General", "1 2 3"), ("LGPL", "Lesser General", "2.1 3"), ("AGPL", "Affero General", "3")):
        for version in versions.split():
            name = f"{short}-{float(version)}"
            terms = f"under the terms of the GNU {kind} Public License"
            found += [
                (f"{name}-only", f"This work is licensed under the GNU {kind} Public License, version {version}."),
                (f"{name}-only", f"{terms} version {version} as published by the Free Software Foundation"),
                (f"{name}-or-later", f"licensed under the GNU {kind} Public License, version {version} or any later version"),
                (f"{name}-or-later", f"{terms} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version"),
            ]
    for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        for version in ("2.0", "2.5", "3.0", "4.0"):
            found.append((f"CC-{kind}-{version}", f"Licensed under CC {kind} {version}."))
    return (*found, *((name, f"SPDX-License-Identifier: {name}") for name in sorted({n for n, _ in found} - {"Proprietary"})))


NOTICES = _customary_notices()

_LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-][a-z0-9.-]+)?$"


def _words(text: Column) -> Column:
    """The terms of a text in order; a full stop counts only inside a number or version, a
    hyphen only beside a letter or digit."""
    plain = F.regexp_replace(F.lower(text), r"\.(?![0-9])", " ")
    return F.array_remove(F.split(plain, r"[^a-z0-9.-]+(?:-+[^a-z0-9.-]+)*"), "")


def _terms(text: Column) -> Column:
    """Distinct terms of a text."""
    return F.array_distinct(_words(text))


def _spans(files: DataFrame, rare: DataFrame) -> DataFrame:
    """file, span, size and terms of the runs of words around rare words of notices. `rare` has
    each such word with the lengths of its notices: their words (span) and how many of them
    are distinct. A run with fewer distinct terms than the notice counts as if others filled
    it up."""
    words = files.select("file", _words(F.col("text")).alias("words"))
    found = words.select("file", "words", F.posexplode("words").alias("at", "term")).join(F.broadcast(rare), "term")
    longest = F.array_max("lengths.span")
    begin = F.greatest(F.col("at") + 2 - longest, F.lit(1))
    near = found.select("file", "lengths", F.slice("words", begin, F.col("at") + 1 + longest - begin).alias("near"), (F.col("at") + 2 - begin).alias("place"))

    def runs(length: Column) -> Column:
        # Those that hold the rare word itself, or all words of a shorter text.
        last = F.greatest(F.least(F.col("place"), F.size("near") - length["span"] + 1), F.lit(1))
        first = F.sequence(F.least(F.greatest(F.col("place") - length["span"] + 1, F.lit(1)), last), last)
        return F.transform(first, lambda i: F.struct(length["span"].alias("span"), length["distinct"].alias("distinct"), F.array_distinct(F.slice("near", i, length["span"])).alias("terms")))

    cut = near.select("file", F.explode(F.flatten(F.transform("lengths", runs))).alias("run"))
    return cut.select("file", "run.span", F.greatest(F.size("run.terms"), "run.distinct").alias("size"), "run.terms")


def _telling_words(notices: Sequence[tuple[str, set[str]]]) -> list[tuple[list[str], list[str]]]:
    """For each notice (licence, terms) the terms that a match must hold and those that it must
    not: its version numbers, and what differs from notices of other licences that are the
    same but for one or two words."""
    found = []
    for name, terms in notices:
        close = [other for others, other in notices if others != name and len(terms - other) <= 2 and len(other - terms) <= 2 and terms & other]
        numbers = {t for t in terms if any(c.isdigit() for c in t)}
        found.append((sorted(numbers.union(*(terms - other for other in close))), sorted(set().union(*(other - terms for other in close)))))
    return found


def _notice_hits(files: DataFrame, notices: Sequence[tuple[str, str]], least: float, general: Sequence[str]) -> DataFrame:
    """The best notice of every file with one: file, license and score."""
    spark = files.sparkSession

    def table(rows: list[dict], schema: str) -> DataFrame:
        return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))

    listed = [{"notice": i, "license": name, "text": text} for i, (name, text) in enumerate(notices)]
    split = table(listed, "notice: int, license: string, text: string").select("notice", "license", _words(F.col("text")).alias("words")).orderBy("notice").collect()
    telling = _telling_words([(r["license"], set(r["words"])) for r in split])
    ranks = {name: rank for rank, name in enumerate(general)}
    templates = table(
        [
            {"notice": r["notice"], "license": r["license"], "rank": ranks.get(r["license"], len(ranks)), "length": len(r["words"]), "terms": sorted(set(r["words"])), "must": must, "never": never}
            for r, (must, never) in zip(split, telling)
        ],
        "notice: int, license: string, rank: int, length: int, terms: array<string>, must: array<string>, never: array<string>",
    )
    vocabulary = sorted({t for r in split for t in r["words"]})

    def in_notices(terms: str) -> Column:
        return F.filter(terms, lambda term: term.isin(vocabulary))

    lines = files.select("file", F.explode(F.split("text", "\r?\n")).alias("line")).select("file", _terms(F.col("line")).alias("terms"))
    known = lines.select("file", F.size("terms").alias("size"), in_notices("terms").alias("terms")).where("size > 0")
    # Texts are split once. Lines without any known term are kept only to be counted.
    known = saved(known.withColumn("file", F.when(F.size("terms") > 0, F.col("file"))))
    # A line can reach the cosine only if enough of its terms are in some notice.
    near = F.size("terms") >= least * least * F.col("size")
    seen = known.groupBy().agg(F.count("*").alias("lines"))
    counts = known.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    # One row per vocabulary term; a term outside the vocabulary weighs as if seen once.
    rarest = (F.log((F.col("lines") + 1) / 2) + 1).alias("rarest")
    terms = saved(
        templates.select(F.explode("terms").alias("term")).distinct().join(counts, "term", "left").join(F.broadcast(seen))
        .select("term", (F.log((F.col("lines") + 1) / (F.greatest(F.coalesce("n", F.lit(1)), F.lit(1)) + 1)) + 1).alias("idf"), rarest)
    )
    weights = templates.select("notice", "length", F.size("terms").alias("distinct"), F.explode("terms").alias("term")).join(F.broadcast(terms), "term")
    norms = weights.groupBy("notice").agg(F.sqrt(F.sum(F.col("idf") ** 2)).alias("notice_norm"))
    weights = saved(weights.join(F.broadcast(norms), "notice"))

    # The most common terms of a notice cannot reach the cosine without one of the others.
    common = Window.partitionBy("notice").orderBy("idf", "term")
    reached = F.sum(F.col("idf") ** 2).over(common) >= 0.999 * least**2 * F.col("notice_norm") ** 2
    length = F.struct(F.col("length").alias("span"), "distinct")
    rare = weights.select("term", length.alias("length"), reached.alias("reached")).where("reached").groupBy("term").agg(F.collect_set("length").alias("lengths"))
    spans = _spans(files, rare).withColumn("terms", in_notices("terms"))

    # Equal lines and spans are scored once.
    candidates = known.select("file", F.lit(0).alias("span"), "size", "terms").union(spans).where(near)
    candidates = saved(candidates.withColumn("terms", F.array_sort("terms")).distinct())
    shapes = candidates.select("span", "size", "terms").distinct()
    parts = shapes.select("span", "size", "terms", F.explode("terms").alias("term")).join(F.broadcast(terms), "term")
    line_norms = parts.groupBy("span", "size", "terms").agg(F.sum(F.col("idf") ** 2).alias("inside"), F.first("rarest").alias("rarest"))
    line_norm = F.sqrt(F.col("inside") + (F.col("size") - F.size("terms")) * F.col("rarest") ** 2)
    compared = parts.select("span", "size", "terms", "term").join(F.broadcast(weights), "term").where("span = 0 OR span = length")
    dots = compared.groupBy("span", "size", "terms", "notice", "notice_norm").agg(F.sum(F.col("idf") ** 2).alias("dot"))
    scored = dots.join(line_norms, ["span", "size", "terms"]).withColumn("score", F.least(F.round(F.col("dot") / (F.col("notice_norm") * line_norm), 9), F.lit(1.0))).where(F.col("score") >= least)
    told = templates.select("notice", "license", "rank", "length", "must", "never")
    right = (F.size(F.array_except("must", "terms")) == 0) & ~F.arrays_overlap("never", "terms")
    best = scored.join(F.broadcast(told), "notice").where(right).groupBy("span", "size", "terms").agg(F.max(F.struct("rank", "score", "length", "license")).alias("best"))
    return candidates.join(best, ["span", "size", "terms"]).groupBy("file").agg(F.max("best").alias("best")).select("file", "best.license", "best.score")


def scan_licenses(
    files: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, least: float = LEAST_COSINE, general: Sequence[str] = GENERAL_LICENSES
) -> DataFrame:
    """The licence of every file of `files` (path, text).

    Returns path, license, found (`header`: in the file itself, `directory`: inherited) and
    score, the cosine of the notice it comes from. Of several notices the most similar one
    counts, of equally similar ones the longest; those of `general` licences count only where
    no other is found. License, found and score are null if nothing applies, as for a null path without a
    notice. Null and empty texts have no notice. Rows with the same path are one file and keep
    a row each. Other columns are not used.
    """
    rows = files.select("path", "text", F.coalesce("path", F.lit("")).alias("file"))
    hits = saved(_notice_hits(rows, notices, least, general))
    folder, name = F.regexp_extract("file", r"^(.*)/[^/]*$", 1), F.regexp_extract("file", r"([^/]*)$", 1)
    roots = hits.where(name.rlike(_LICENSE_FILE)).groupBy(folder.alias("root")).agg(F.max(F.struct("score", "license")).alias("of_root"))
    # Only directories are matched with the directories above them.
    folders = rows.select(folder.alias("folder")).distinct()
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    nearest = (
        folders.select("folder", F.explode(F.array_distinct(above)).alias("root"))
        .join(roots, "root")
        .groupBy("folder")
        .agg(F.max(F.struct(F.length("root").alias("depth"), "of_root")).alias("near"))
        .select("folder", F.col("near.of_root").alias("of_root"))
    )
    joined = rows.select("path", "file", folder.alias("folder")).join(hits, "file", "left").join(nearest, "folder", "left")
    found = F.when(F.col("license").isNotNull(), "header").when(F.col("of_root").isNotNull() & F.col("path").isNotNull(), "directory")
    inherited = found == "directory"
    return joined.select(
        "path",
        F.when(inherited, F.col("of_root.license")).otherwise(F.col("license")).alias("license"),
        found.alias("found"),
        F.when(inherited, F.col("of_root.score")).otherwise(F.col("score")).alias("score"),
    )
