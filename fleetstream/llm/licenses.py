"""Finding license notices in documents by MinHash bands over text windows.

Documents and license texts are cut into windows of a few word shingles. Windows
that share a smallest hash in any band name a license to look for at that place;
there the exact share of the license's shingles decides. Statements shorter than a
shingle are looked up as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fleetstream.llm.common import broadcast_if_small, materialise, token_hashes

#: Usual statements and notices of public licenses: name, text.
STATEMENTS = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("All-rights-reserved", "All rights reserved"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("BSD", "under the BSD License"),
    ("BSD", "under the terms of the BSD License"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
                "software and accompanying documentation covered by this license"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("ISC", "under the ISC License"),
    ("MIT", "under the MIT License"),
    ("MIT", "under the terms of the MIT License"),
    ("MIT", "The MIT License (MIT)"),
    ("MIT", "MIT License Copyright (c)"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("Public-domain", "released into the public domain"),
    ("Public-domain", "dedicated to the public domain"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("WTFPL", "Do What The Fuck You Want To Public License"),
    ("Zlib", "This software is provided as-is, without any express or implied warranty. In no event will the authors be "
             "held liable for any damages arising from the use of this software"),
)
#: Licenses that are cited by title and version: short name, title, versions.
TITLES = (
    ("Apache", "Apache License", ("2.0",)),
    ("Apache", "Apache Software License", ("1.0", "1.1", "2.0")),
    ("Artistic", "Artistic License", ("1.0", "2.0")),
    ("BSL", "Boost Software License", ("1.0",)),
    ("CDDL", "Common Development and Distribution License", ("1.0", "1.1")),
    ("EPL", "Eclipse Public License", ("1.0", "2.0")),
    ("EUPL", "European Union Public Licence", ("1.1", "1.2")),
    ("GFDL", "GNU Free Documentation License", ("1.1", "1.2", "1.3")),
    ("MPL", "Mozilla Public License", ("1.0", "1.1", "2.0")),
    ("ODbL", "Open Database License", ("1.0",)),
)
CITED = ("{} {}", "{}, Version {}", "{} v{}", "{}, v. {}")
#: GNU licenses: short name, title, versions; the empty one stands for notices that name none.
GNU = (
    ("GPL", "GNU General Public License", ("", "1", "2", "3")),
    ("LGPL", "GNU Library General Public License", ("", "2")),
    ("LGPL", "GNU Lesser General Public License", ("", "2", "2.1", "3")),
    ("AGPL", "GNU Affero General Public License", ("", "3")),
)
GNU_HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms of the {} as published "
              "by the Free Software Foundation")
GNU_CITED = ("{}, version {}", "{} v{}", "licensed under the {}, version {}", "licensed under the {} v{}", "version {1} of the {0}",
             GNU_HEADER + ", either version {} of the License")
#: Conditions of Creative Commons licenses and how their titles spell them.
COMMONS = {"BY": ("Attribution",), "BY-SA": ("Attribution-ShareAlike", "Attribution-Share Alike"),
           "BY-NC": ("Attribution-NonCommercial", "Attribution-Non-Commercial"),
           "BY-ND": ("Attribution-NoDerivatives", "Attribution-NoDerivs"),
           "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", "Attribution-Noncommercial-Share Alike"),
           "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs")}
COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
#: Identifiers in source files that are not built from a name and version above: license, identifier.
IDENTIFIERS = (("0BSD", "0BSD"), ("BSD", "BSD-2-Clause"), ("BSD", "BSD-3-Clause"), ("CC0-1.0", "CC0-1.0"), ("ISC", "ISC"),
               ("MIT", "MIT"), ("Unlicense", "Unlicense"), ("WTFPL", "WTFPL"), ("Zlib", "Zlib"))
IDENTIFIED = "SPDX-License-Identifier: {}"


def gnu_name(name: str, version: str) -> str:
    return f"{name}-{version}{'' if '.' in version else '.0'}" if version else name


NOTICES = (
    *STATEMENTS,
    *((name, IDENTIFIED.format(identifier)) for name, identifier in IDENTIFIERS),
    *((name, IDENTIFIED.format(name)) for name in sorted({f"{name}-{version}" for name, _, versions in TITLES for version in versions})),
    *((name, IDENTIFIED.format(name + ending)) for name in sorted({gnu_name(name, version) for name, _, versions in GNU
                                                                   for version in versions if version})
      for ending in ("", "-only", "-or-later")),
    *((gnu_name(name, version), form.format(name, version)) for name, version in sorted(
        {(name, version) for name, _, versions in GNU for version in versions if version})
      for form in ("under the {}v{}", "under the {} v{}", "under the {} version {}")),
    *((f"{name}-{version}", form.format(title, version)) for name, title, versions in TITLES for version in versions
      for form in CITED),
    *((gnu_name(name, version), form.format(title, version))
      for name, title, versions in GNU for version in versions
      for form in (GNU_CITED if version else ("under the {}", GNU_HEADER))),
    *((f"CC-{terms}-{version}", form.format(version)) for terms, titles in COMMONS.items() for version in COMMONS_VERSIONS
      for form in (f"CC {terms} {{}}", f"SPDX-License-Identifier: CC-{terms}-{{}}", f"creativecommons.org/licenses/{terms}/{{}}", *(f"Creative Commons {t} {{}}" for t in titles))),
)
SHINGLE = 5
CONTAINED = 0.8
#: Shingles in a window, and from one window of a document to the next.
WINDOW, STEP = 4, 2
#: Bands of one smallest hash. A license of a single shingle is a quarter of its
#: window and still collides with a probability of 1 - (3/4)^32 = 0.9999.
BANDS = 32


def notices(spark: SparkSession) -> DataFrame:
    """``license, notice``: the built-in statements."""
    return spark.createDataFrame(list(NOTICES), "license string, notice string")


def bands(frame: DataFrame, words: str, step: int, *keep: str) -> DataFrame:
    """One row per band of every window in ``words``: ``at``, the window's first word, and the ``least`` hash."""
    places = F.size(words) - SHINGLE
    placed = frame.select(*keep, words, F.explode(
        F.when(places >= 0, F.sequence(F.lit(0), places, F.lit(step)))).alias("at"))
    hashes = placed.select(*keep, words, "at", *[
        F.when(F.col("at") + k <= places, F.xxhash64(*[F.get(words, F.col("at") + k + i) for i in range(SHINGLE)]))
        .alias(f"_{k}") for k in range(WINDOW)])
    # Each constant turns the hashes into another random order.
    orders = hashes.select("*", F.explode(F.array(*[F.xxhash64(F.lit(band)) for band in range(BANDS)])).alias("_order"))
    return orders.select(*keep, words, "at", F.least(
        *[F.col(f"_{k}").bitwiseXOR(F.col("_order")) for k in range(WINDOW)]).alias("least"))


def run_hash(words: str, at: Column, length: int) -> Column:
    """Hash of ``length`` words from ``at`` on; null if there are not so many."""
    return F.when(at + length <= F.size(words), F.xxhash64(*[F.get(words, at + i) for i in range(length)]))


def shingles(words: Column, length: Column) -> Column:
    """Hashes of all runs of ``length`` words in an array of word hashes."""
    return F.when(F.size(words) >= length, F.transform(F.sequence(F.lit(1), F.size(words) - length + 1),
                                                       lambda i: F.xxhash64(F.slice(words, i, length))))


def best(found: DataFrame) -> DataFrame:
    """Matches in ``found`` whose words no better match covers: one that holds more words, or as many of a shorter notice."""
    rank = F.struct("held", "containment")
    over = found.select("doc_id", "text", F.explode(F.sequence("word", "last")).alias("word"), F.col("last").alias("_last"),
                        rank.alias("_rank")).distinct()
    ours, better = found.withColumn("rank", rank).alias("a"), over.alias("b")
    same = [F.col(f"a.{name}") == F.col(f"b.{name}") for name in ("doc_id", "text", "word")]
    return ours.join(better, [*same, F.col("a.last") <= F.col("_last"), F.col("rank") < F.col("_rank")], "left_anti")


def find_licenses(docs: DataFrame, templates: DataFrame | None = None, id_col: str = "doc_id",
                  text_col: str = "text", contained: float = CONTAINED) -> DataFrame:
    """License notices in documents: ``doc_id, license, containment, word``.

    ``templates`` (``license, notice``; the built-in ones by default) is a small table
    that fits in memory. A notice is found where at least ``contained`` of its
    five-word shingles stand together in the document, a notice of fewer than five
    words where it stands as a whole; case and punctuation do not matter. ``word`` is
    where the first one begins, counted in words. Texts and notices without words,
    null ones too, match nothing. Where notices of several licenses match the same
    words, the one that explains most of them counts. Rows with the same id count as one document, and so do rows
    without an id whose texts are equal.
    """
    templates = notices(docs.sparkSession) if templates is None else templates
    length = F.least(F.size("theirs"), F.lit(SHINGLE))
    known = (templates.select("license", token_hashes(F.col("notice")).alias("theirs")).distinct()
             .where(F.size("theirs") > 0).withColumn("notice", F.xxhash64("license", "theirs"))
             .withColumn("length", length).withColumn("parts", F.array_distinct(shingles(F.col("theirs"), length))))
    wanted = bands(known, "theirs", 1, "notice").groupBy("least", "notice").agg(F.min("at").alias("their_at"))
    whole = known.select("notice", F.coalesce(*[F.when(F.size("theirs") == n, run_hash("theirs", F.lit(0), n))
                                                for n in range(1, SHINGLE)]).alias("run")).where("run is not null")
    # Rows without an id are told apart by their texts.
    key = F.struct(F.col(id_col).alias("id"), F.when(F.col(id_col).isNull(), F.md5(text_col)).alias("digest"))
    ours = docs.select(key.alias("doc_id"), token_hashes(F.col(text_col)).alias("ours"))
    start = F.greatest(F.col("at") - F.col("their_at") - WINDOW, F.lit(0))
    near = (bands(ours, "ours", STEP, "doc_id").join(F.broadcast(wanted), "least")
            .select("doc_id", "notice", (start - start % WINDOW).alias("word")))
    runs = (ours.select("doc_id", "ours", F.posexplode("ours").alias("word", "_first"))
            .select("doc_id", "word", F.explode(F.array(*[run_hash("ours", F.col("word"), n) for n in range(1, SHINGLE)])).alias("run")))
    short = runs.join(F.broadcast(whole), "run").select("doc_id", "notice", "word")
    places = materialise(near.unionByName(short).distinct(), "license-places")
    region = shingles(F.slice("ours", F.col("word") + 1, F.size("theirs") + 4 * WINDOW), F.col("length"))
    found = (ours.join(broadcast_if_small(places), "doc_id").join(F.broadcast(known), "notice")
             .select("doc_id", F.xxhash64("ours").alias("text"), "license", "word", "parts", "length", region.alias("region"))
             .select("doc_id", "text", "license", "word", "length", F.size("parts").alias("parts"),
                     F.array_remove(F.transform("parts", lambda part: F.array_position("region", part)), 0).alias("found"))
             .select("doc_id", "text", "license", (F.col("word") + F.array_min("found") - 1).cast("int").alias("word"),
                     (F.col("word") + F.array_max("found") + F.col("length") - 2).cast("int").alias("last"),
                     (F.size("found") / F.col("parts")).alias("containment"),
                     (F.size("found") + F.col("length") - 1).alias("held"))
             .where(F.col("containment") >= contained).distinct())
    return (best(materialise(found, "license-matches"))
            .groupBy("doc_id", "license").agg(F.max("containment").alias("containment"), F.min("word").alias("word"))
            .withColumn("doc_id", F.col("doc_id.id")))
