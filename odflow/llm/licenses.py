"""Licence scans: recognise licence notices and texts, and pass a directory's licence on to its files.

Words around each mention of licensing are compared with known notices by the cosine of their sparse TF-IDF
vectors. Line breaks, comment marks and what else stands on the line play no part. A file without a notice of its own takes the licence of the nearest directory at or above its
own that has a licence file. Everything is joins and grouped sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.llm.common import let, shared_side
from odflow.session import RoundTables

MIN_SIMILARITY = 0.75
LICENCE_FILE = r"(?i)^(licen[sc]es?|copying|unlicense)(\.\w+)?$"
MENTION = r"(?i)licen[sc]|copyright|permission|redistribut|public domain|creative commons|CC[ -](BY|0)"
ANCHOR = r"^(licen[sc]|copyright|permission|redistribut|domain|creative|cc)"
TERM = r"\p{L}+|\p{N}+(?:\.\p{N}+)*"

# Usual notices and key sentences of common licences, by SPDX identifier.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
)


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), 0)


def _passages(files: DataFrame, anchors: DataFrame) -> DataFrame:
    """Stretches of words that may be a notice: ``(digest, template, passage)``, the passage as a list of terms.

    Where a text and a notice share a word about licensing, the text is cut to the notice's length so that this word has
    the same place in both.
    """
    reach = F.lit(anchors.agg(F.max("length")).first()[0] or 1)

    def around(terms: Column) -> Column:
        places = F.filter(F.sequence(F.lit(1), F.greatest(F.size(terms), F.lit(1))), lambda i: F.get(terms, i - 1).rlike(ANCHOR))
        begin = lambda i: F.greatest(i - reach, F.lit(1))
        return F.transform(places, lambda i: F.struct(F.get(terms, i - 1).alias("anchor"), (i - begin(i)).alias("before"), F.slice(terms, begin(i), 2 * reach).alias("words")))

    mentions = files.where(F.col("text").rlike(MENTION)).select(F.xxhash64("text").alias("digest"), F.inline(let(_terms(F.col("text")), around))).distinct()
    first = F.greatest(F.col("before") - F.col("offset"), F.lit(0))
    length = F.col("length") + F.least(F.col("before") - F.col("offset"), F.lit(0))
    return mentions.join(shared_side(anchors, 64), "anchor").select("digest", "template", F.slice("words", first + 1, length).alias("passage"))


def notice_matches(files: DataFrame, templates: DataFrame) -> DataFrame:
    """The best licence of each distinct text of ``files`` with a notice: ``(digest, licence, similarity)``.

    ``templates`` has ``licence`` and ``passage``. Terms weigh more the fewer templates have them, and most if none has,
    so other words count against a match. Of equal matches the longer notice wins, then the first licence in the alphabet.
    """
    tables = RoundTables(files.sparkSession, "licences")
    known = templates.select(F.xxhash64("licence", "passage").alias("template"), "licence", _terms(F.col("passage")).alias("terms")).distinct()
    known = tables.keep(known.withColumn("length", F.size("terms")))
    n = float(known.count())
    rarity = lambda df: F.log((1 + F.lit(n)) / (1 + df)) + 1
    counts = known.select("template", F.explode("terms").alias("term")).groupBy("template", "term").agg(F.count(F.lit(1)).alias("other"))
    idf = tables.keep(counts.groupBy("term").agg(rarity(F.count(F.lit(1))).alias("idf")))
    weight = lambda n: F.col(n) * F.col("idf")
    vectors = counts.join(idf, "term").select("template", "term", weight("other").alias("other"))
    lengths = vectors.groupBy("template").agg(F.sqrt(F.sum(F.col("other") ** 2)).alias("template_length"))
    anchors = tables.keep(known.select("template", "length", F.posexplode("terms").alias("offset", "anchor")).where(F.col("anchor").rlike(ANCHOR)))

    passages = tables.keep(_passages(files, anchors).withColumn("place", F.xxhash64("passage")))
    terms = passages.select("template", "place", "passage").distinct().select("template", "place", F.explode("passage").alias("term"))
    weighed = terms.groupBy("template", "place", "term").agg(F.count(F.lit(1)).alias("n")).join(shared_side(idf, 64), "term", "left")
    weighed = weighed.withColumn("idf", F.coalesce("idf", rarity(F.lit(0)))).select("template", "place", "term", weight("n").alias("weight"))
    products = weighed.join(vectors, ["template", "term"], "left").groupBy("template", "place").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("length_here"), F.sum(F.col("weight") * F.col("other")).alias("product")
    )
    similarity = F.round(F.col("product") / F.col("length_here") / F.col("template_length"), 9)
    similar = products.join(lengths, "template").select("template", "place", similarity.alias("similarity")).where(F.col("similarity") >= MIN_SIMILARITY)
    return (
        passages.select("digest", "template", "place").join(similar, ["template", "place"]).join(known.select("template", "licence", "length"), "template")
        .groupBy("digest").agg(F.min(F.struct(-F.col("similarity"), -F.col("length"), "licence", "similarity")).alias("best"))
        .select("digest", "best.licence", "best.similarity")
    )


def _directory(path: Column) -> Column:
    """Path up to its last slash, empty for a bare name."""
    return F.regexp_extract(path, r"(?s)^(.*)/[^/]*$", 1)


def file_licences(files: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """The licence of every row of ``files (doc_id, path, text)``, found or inherited.

    Returns ``(doc_id, path, licence, basis, similarity, licence_dir)``. ``basis`` is ``notice`` for a file
    with a notice of its own, ``inherited`` with the directory it comes from, or null. Several licence files
    in a directory count as the one that matches best. A null path inherits nothing, a null text has no
    notice, repeated rows stay repeated, and other columns are ignored.
    """
    spark = files.sparkSession
    tables = RoundTables(spark, "file-licences")
    if templates is None:
        templates = spark.createDataFrame(list(TEMPLATES), "licence string, passage string")
    matches = tables.keep(notice_matches(files, templates))
    noticed = tables.keep(
        files.select("doc_id", "path", F.xxhash64("text").alias("digest")).join(shared_side(matches, 64), "digest", "left")
        .select("doc_id", "path", _directory(F.col("path")).alias("dir"), "licence", "similarity")
    )
    name = F.regexp_extract("path", r"[^/]*$", 0)
    given = (
        noticed.where(F.col("licence").isNotNull() & name.rlike(LICENCE_FILE))
        .groupBy(F.col("dir").alias("licence_dir")).agg(F.min(F.struct(-F.col("similarity"), "licence")).alias("best"))
        .select("licence_dir", F.col("best.licence").alias("dir_licence"))
    )
    # Directories are looked up once each, however many files they hold.
    parts = F.split("dir", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda k: F.struct(k.alias("depth"), F.array_join(F.slice(parts, 1, k), "/").alias("licence_dir")))
    nearest = tables.keep(
        noticed.where("licence is null and dir is not null").select("dir").distinct()
        .select("dir", F.explode(above).alias("up")).select("dir", "up.depth", "up.licence_dir")
        .join(given, "licence_dir")
        .groupBy("dir").agg(F.max(F.struct("depth", "licence_dir", "dir_licence")).alias("up"))
        .select("dir", "up.licence_dir", "up.dir_licence")
    )
    own = F.col("licence").isNotNull()
    return noticed.join(shared_side(nearest, 256), "dir", "left").select(
        "doc_id", "path", F.coalesce("licence", "dir_licence").alias("licence"),
        F.when(own, "notice").when(F.col("dir_licence").isNotNull(), "inherited").alias("basis"),
        "similarity", F.when(~own, F.col("licence_dir")).alias("licence_dir"),
    )
