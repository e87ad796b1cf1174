"""Find the license of every file, with DataFrame functions only.

Lines that speak of a license are compared with known notices by the cosine of
their TF-IDF vectors.  A file without a notice of its own takes the license of the
nearest directory above it that has a license file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwatch.llm.rows import keeps_columns
from billwatch.plans.staging import materialize

#: Short notices and the first words of license texts, as their authors publish them.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
                " Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
)
SPEAKS_OF_LICENSE = r"(?i)licen[sc]e|copyright|public domain|spdx|hereby granted|redistribut|free software"
LICENSE_FILE = r"(?i)^(license|licence|copying|unlicense)([.-].*)?$"


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda t: t != "")


def notice_licenses(notices: DataFrame, templates: DataFrame, least: float = 0.6) -> DataFrame:
    """For each different ``notice`` (with its number of ``files``) the most similar template's ``license`` and ``score``.

    Term weights are counted over the notices of all files.  Ties go to the license
    first by name; notices below ``least`` have no row.
    """
    spark = notices.sparkSession
    both = notices.select("notice", "files", F.lit(None).cast("string").alias("license")).union(
        templates.select("notice", F.lit(1), "license"))
    terms = materialize(spark, both.select("notice", "files", "license", F.explode(_terms(F.col("notice"))).alias("term")).groupBy(
        "notice", "files", "license", "term").agg(F.count("*").alias("tf")), "terms")
    total = both.agg(F.sum("files").alias("total"))
    weights = terms.groupBy("term").agg(F.sum("files").alias("df")).join(F.broadcast(total)).select(
        "term", F.log(1 + F.col("total") / F.col("df")).alias("idf"))
    weighted = materialize(spark, terms.join(weights, "term").select(
        "notice", "license", "term", (F.col("tf") * F.col("idf")).alias("w")), "terms")
    norms = weighted.groupBy("notice", "license").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    known = weighted.where("license is not null").select(F.col("notice").alias("template"), F.col("license").alias("name"), "term",
                                                         F.col("w").alias("v"))
    dots = weighted.where("license is null").join(known, "term").groupBy("notice", "template", "name").agg(
        F.sum(F.col("w") * F.col("v")).alias("dot"))
    scored = dots.join(norms.where("license is null").select("notice", "norm"), "notice").join(
        norms.where("license is not null").select(F.col("notice").alias("template"), F.col("license").alias("name"),
                                                  F.col("norm").alias("other")), ["template", "name"])
    score = F.round(F.col("dot") / F.col("norm") / F.col("other"), 9)
    best = scored.groupBy("notice").agg(F.min(F.struct((-score).alias("less"), "name")).alias("best"))
    return best.select("notice", F.col("best.name").alias("license"), (-F.col("best.less")).alias("score")).where(
        F.col("score") >= least)


@keeps_columns("path", "text")
def scan_licenses(files: DataFrame, path: str = "path", text: str = "text", templates: DataFrame | None = None,
                  least: float = 0.6) -> DataFrame:
    """Add ``license``, its ``score``, its ``origin`` and ``license_dir`` to every file; the text is left out.

    ``origin`` is ``own`` for a notice in the file itself and ``inherited`` for that of
    the nearest ancestor directory with a license file, which ``license_dir`` names.
    Files with neither, a null path included, have nulls.  Where a directory has
    several license files, the most frequent license counts, then the first by name.
    """
    spark = files.sparkSession
    if templates is None:
        templates = spark.range(1).select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("license"), F.lit(notice).alias("notice")) for name, notice in TEMPLATES])))
    lines = F.filter(F.split(F.col(f"`{text}`"), r"\r?\n"), lambda line: line.rlike(SPEAKS_OF_LICENSE))
    notice = F.when(F.col(f"`{text}`").rlike(SPEAKS_OF_LICENSE), F.array_join(lines, "\n"))
    names = [c for c in files.columns if c not in (text, "license", "score", "origin", "license_dir")]
    parts = F.split(F.col(f"`{path}`"), "/")
    given = materialize(spark, files.select(*[f"`{c}`" for c in names], notice.alias("notice"), F.when(
        F.size(parts) > 1, F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/")).otherwise(
        F.when(F.col(f"`{path}`").isNotNull(), "")).alias("_dir"), F.element_at(parts, -1).rlike(LICENSE_FILE).alias("_whole")), "files")
    # Equal notices are scored once, however many files carry them.
    known = materialize(spark, notice_licenses(given.where("notice is not null").groupBy("notice").agg(
        F.count("*").alias("files")), templates, least), "notices")
    own = given.join(known, "notice", "left")
    counts = own.where("_whole and license is not null").groupBy("_dir", "license").agg(
        F.count("*").alias("n"), F.max("score").alias("score"))
    granted = counts.groupBy(F.col("_dir").alias("license_dir")).agg(
        F.min(F.struct((-F.col("n")).alias("less"), "license", "score")).alias("granted"))
    # Each different directory looks at itself and all directories above it.
    above = own.where("license is null and _dir is not null").select("_dir").distinct().withColumn("_parts", F.split("_dir", "/"))
    above = above.select("_dir", F.explode(F.sequence(F.lit(0), F.size("_parts"))).alias("depth"), "_parts").select(
        "_dir", "depth", F.array_join(F.slice("_parts", F.lit(1), F.col("depth")), "/").alias("license_dir"))
    nearest = materialize(spark, above.join(granted, "license_dir").groupBy("_dir").agg(
        F.max(F.struct("depth", "license_dir", "granted")).alias("found")).select(
        "_dir", "found.license_dir", F.col("found.granted.license").alias("_license"), F.col("found.granted.score").alias("_score")),
        "directories")
    bare = F.col("license").isNull()
    return own.join(nearest, "_dir", "left").select(
        *[f"`{c}`" for c in names], F.coalesce("license", "_license").alias("license"), F.coalesce("score", "_score").alias("score"),
        F.when(~bare, "own").when(F.col("_license").isNotNull(), "inherited").alias("origin"),
        F.when(bare, F.col("license_dir")).alias("license_dir"))
