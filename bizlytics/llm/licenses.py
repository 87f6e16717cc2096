"""Licence notices in documents: a paragraph classifier over word n-grams, confirmed by templates.

A notice may fill a line or be wrapped over several, so every line and every whole paragraph (up to a
blank line) is judged by the classifier.  Training, scoring and comparison are Spark ML and column
functions; texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "unknown"

# Usual short notices of each licence family, in lower case and without punctuation.
NOTICES = {
    "apache": (
        "licensed under the apache license version 2 0",
        "spdx license identifier apache 2 0",
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
    ),
    "bsd": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
        "use of this source code is governed by a bsd style license",
        "spdx license identifier bsd 3 clause",
    ),
    "cc": (
        "licensed under cc by nc 4 0",
        "licensed under cc by sa 4 0",
        "this work is licensed under a creative commons attribution 4 0 international license",
    ),
    "epl": (
        "this program and the accompanying materials are made available under the terms of the eclipse public license 2 0",
        "spdx license identifier epl 2 0",
    ),
    "gpl": (
        "spdx license identifier gpl 3 0 or later",
        "this work is licensed under the gnu general public license version 3",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
    ),
    "isc": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
        "spdx license identifier isc",
    ),
    "lgpl": (
        "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license",
        "spdx license identifier lgpl 3 0 or later",
    ),
    "mit": (
        "released under the mit license",
        "spdx license identifier mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    ),
    "mpl": (
        "this source code form is subject to the terms of the mozilla public license v 2 0",
        "spdx license identifier mpl 2 0",
    ),
    "unlicense": (
        "this is free and unencumbered software released into the public domain",
        "spdx license identifier unlicense",
    ),
}

# What reads like a notice, whether or not its family is known.
GRANT = r"(?is)\b(?:licen[cs]ed|released|distributed|published|available|use[ds]?|governed)\s+(?:under|by)\b.{0,80}\blicen[cs]e|spdx-license-identifier:|permission\b.{0,120}\bhereby granted"


def _parts(notice: str) -> set[str]:
    """The words of a notice and its pairs of neighbouring words."""
    own = notice.split()
    return {*own, *map(" ".join, zip(own, own[1:]))}


VOCABULARY = sorted(set().union(*(_parts(n) for notices in NOTICES.values() for n in notices)))


def _words(paragraph: Column) -> Column:
    """Runs of letters and digits, in lower case."""
    return F.array_remove(F.split(F.lower(paragraph), r"[^\p{L}\p{N}]+"), "")


def _grams(tokens: Column) -> Column:
    """The words and pairs of neighbouring words that stand in any notice."""
    words = [g for g in VOCABULARY if " " not in g]
    pairs = [g for g in VOCABULARY if " " in g]
    found = lambda t: F.filter(t, lambda w: w.isin(words))
    # A pair is only put together behind a word of the notices.
    pair = lambda t: lambda w, i: F.when(w.isin(words), F.concat_ws(" ", w, F.get(t, i + 1)))
    return F.transform(F.array(tokens), lambda t: F.concat(found(t), F.filter(F.transform(t, pair(t)), lambda p: p.isin(pairs))))[0]


def _paragraphs(docs: DataFrame, text: str, key: str) -> DataFrame:
    lines = docs.select(F.col(key).alias("doc"), F.posexplode(F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)).alias("line", "paragraph"))
    return lines.where(F.col("paragraph").rlike(r"[\p{L}\p{N}]"))


def _units(docs: DataFrame, text: str, key: str) -> DataFrame:
    """Every line that isn't blank, and every paragraph of more lines: doc, block (first line), line, n_lines, paragraph, grams."""
    lines = docs.select(F.col(key).alias("doc"), F.split(text, "\n", -1).alias("lines"))
    # The first line of a paragraph starts with its number, and blank lines become breaks: one split then gives all paragraphs.
    blank = lambda l: ~l.rlike(r"\S")
    first = lambda i: (i == 0) | blank(F.get("lines", i - 1))
    marked = F.transform("lines", lambda l, i: F.when(blank(l), "\n\n").when(first(i), F.concat(i.cast("string"), F.lit(":"), l)).otherwise(l))
    blocks = lines.select("doc", F.explode(F.split(F.array_join(marked, "\n"), "\n\n+")).alias("b")).where("b != ''")
    blocks = blocks.select("doc", F.substring_index("b", ":", 1).cast("int").alias("block"), F.expr("substr(b, instr(b, ':') + 1)").alias("whole"))
    blocks = blocks.withColumn("lines", F.split("whole", "\n", -1)).withColumn("words", F.transform("lines", _words))
    unit = lambda line, n, paragraph, words: F.struct(line.alias("line"), n.alias("n_lines"), paragraph.alias("paragraph"), _grams(words).alias("grams"))
    single = F.transform("lines", lambda l, i: unit(F.col("block") + i, F.lit(1), l, F.get("words", i)))
    whole = F.array(unit(F.col("block"), F.size("lines"), F.col("whole"), F.flatten("words")))
    units = blocks.select("doc", "block", F.explode(F.when(F.size("lines") > 1, F.concat(single, whole)).otherwise(single)).alias("u"))
    return units.select("doc", "block", "u.*")


def _likeness(grams: Column, notices: tuple[str, ...]) -> Column:
    """Greatest share of a notice's words and word pairs that stand in the paragraph."""
    shares = []
    for notice in notices:
        parts = sorted(_parts(notice))
        shares.append(F.size(F.array_intersect(grams, F.array(*map(F.lit, parts)))) / F.lit(len(parts)))
    return F.greatest(*shares) if len(shares) > 1 else shares[0]


def fit(docs: DataFrame, text: str = "text", key: str = "doc_id", max_rows: int = 2000) -> tuple[PipelineModel, float]:
    """The classifier and the least probability of a family that counts.

    Each notice teaches its family with every word left out in turn.  Paragraphs of about
    ``max_rows`` documents, picked by a hash of their key, teach what is no licence; those that hold a
    quarter of a notice may be a piece of one and are left out.  The bound is what one in a thousand of them exceeds, and at least 0.5.
    """
    spark = docs.sparkSession
    families = [UNKNOWN, *sorted(NOTICES)]
    rows = []
    for i, family in enumerate(families[1:], 1):
        for notice in NOTICES[family]:
            own = notice.split()
            rows += [(float(i), " ".join(own[:j] + own[j + 1 :])) for j in range(len(own))] + [(float(i), notice)] * 5
    taught = spark.createDataFrame(rows, "label double, paragraph string").select("label", _grams(_words(F.col("paragraph"))).alias("grams"))
    share = min(1.0, max_rows / max(1, docs.count()))
    some = docs.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30)) + 1)
    plain = _paragraphs(some, text, key).select(F.lit(0.0).alias("label"), _grams(_words(F.col("paragraph"))).alias("grams"))
    plain = plain.where(F.exists(F.array("grams"), lambda g: F.greatest(*(_likeness(g, n) for n in NOTICES.values())) < 0.25))
    model = Pipeline(
        stages=[
            CountVectorizerModel.from_vocabulary(VOCABULARY, inputCol="grams", outputCol="features").setBinary(True),
            LogisticRegression(family="multinomial", maxIter=25, regParam=1e-3),
        ]
    ).fit(taught.union(plain).repartition(4))  # few rows: many small tasks would only cost time
    other = model.transform(plain).select((1 - vector_to_array("probability")[0]).alias("p"))
    return model, max([0.5, *other.approxQuantile("p", [0.999], 0.0005)])


def scan(docs: DataFrame, model: PipelineModel, least: float, likeness: float = 0.6, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per licence notice: ``key``, line (from 0), n_lines, family, probability, likeness, paragraph.

    The likeliest family counts when all of them together reach a probability of ``least`` and one of
    its notices is found in the line or paragraph to at least ``likeness``.  What reads like a notice but fits no family is
    ``unknown``.  A paragraph is returned only for a notice that none of its lines holds alone.
    Null and empty texts have no notices.
    """
    families = sorted(NOTICES)
    scored = model.transform(_units(docs, text, key)).withColumn("chance", vector_to_array("probability"))
    # Only what the classifier takes for a licence, or what reads like one, is compared with the notices.
    low = F.lower("paragraph")
    reads = (low.contains("licen") | low.contains("hereby granted")) & F.col("paragraph").rlike(GRANT)
    scored = scored.where((1 - F.col("chance")[0] >= least) | reads)
    scored = scored.withColumn("found", F.array(*(_likeness(F.col("grams"), NOTICES[f]) for f in families)))
    place = F.col("prediction").cast("int")  # 0 is unknown
    own = F.when(place > 0, F.get("found", place - 1))
    fits = F.coalesce((1 - F.col("chance")[0] >= least) & (own >= likeness), F.lit(False))
    named = scored.select(
        "doc", "block", "line", "n_lines", "paragraph",
        F.when(fits, F.get(F.array(*map(F.lit, families)), place - 1)).otherwise(UNKNOWN).alias("family"),
        F.when(fits, F.get("chance", place)).otherwise(F.col("chance")[0]).alias("probability"),
        F.when(fits, own).otherwise(F.array_max("found")).alias("likeness"),
    ).where((F.col("family") != UNKNOWN) | F.col("paragraph").rlike(GRANT))
    block, family = Window.partitionBy("doc", "block"), Window.partitionBy("doc", "block", "family")
    named = named.withColumn("known", F.max(F.col("family") != UNKNOWN).over(block)).withColumn("least", F.min("n_lines").over(family))
    named = named.where(((F.col("family") != UNKNOWN) | ~F.col("known")) & (F.col("n_lines") == F.col("least")))
    return named.select(F.col("doc").alias(key), F.col("line").cast("long").alias("line"), "n_lines", "family", "probability", "likeness", "paragraph")
