"""License notices in texts, by an exact set-similarity join with DataFrame functions only.

A template is the set of words of a notice, and a block a run of a text's words; a template is found
in a block that holds enough of its words.  All template words are ordered by the number of texts
that have them, rarest first.  A block can only reach a template's share of words if one of the
template's rarest words, its prefix, is among the rarest of the block, so blocks and templates are
joined on prefix words alone.  Pairs whose sizes, or whose words left after the shared one, are too
few are dropped before the sets are compared (Chaudhuri, Ganti and Kaushik, "A primitive operator for
similarity joins in data cleaning", ICDE 2006; Xiao et al., "Efficient similarity joins for near
duplicate detection", WWW 2008).  These filters lose no pair.

Blocks are twice as long as the longest template and begin every half block, so every passage of a
template's length lies whole in one of them.
"""

from __future__ import annotations

from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.tables import load


class Template(NamedTuple):
    """Words that show a license: in this order and side by side (``phrase``), or ``percent`` of them in a block."""

    label: str
    text: str
    percent: int = 85
    phrase: bool = False


TEMPLATES = [
    Template("mit", "under the mit license", 100, phrase=True),
    Template("apache-2", "apache license version 2", 100, phrase=True),
    Template("cc-by-nc", "cc by nc", 100, phrase=True),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"
                    " and associated documentation files"),
    Template("apache-2", "you may not use this file except in compliance with the license you may obtain a copy at apache org"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"
                    " provided that the following conditions are met"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the"
                    " gnu general public license"),
    Template("gpl", "licensed under the gnu general public license"),
    Template("mpl-2", "this source code form is subject to the terms of the mozilla public license"),
    Template("cc-by-sa", "licensed under the creative commons attribution sharealike license"),
]
#: A word is a run of other characters than ASCII ones that are neither letters nor digits.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """The words of a text; A-Z count as a-z."""
    # The Kelvin sign is the one other character that lower() turns into an ASCII letter alone.
    return F.regexp_extract_all(F.lower(F.replace(text, F.lit("K"), F.lit("�"))), F.lit(WORD), F.lit(0))


def _strings(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]) if values else F.array().cast("array<string>")


def _by_rarity(words: DataFrame, vocabulary: list[str]) -> list[str]:
    """The vocabulary by the number of texts that have the word, rarest first, then by the word."""
    texts = dict(words.select(F.explode(F.array_intersect(_strings(vocabulary), "words")).alias("word"))
                 .groupBy("word").count().collect())
    return sorted(vocabulary, key=lambda w: (texts.get(w, 0), w))


def _prefix_index(spark: SparkSession, templates: list[Template], order: list[str]) -> DataFrame:
    """One row per template and prefix word, with the word's place among the template's, rarest first."""
    rows = []
    for t in templates:
        own = sorted(set(t.text.split()), key=order.index)
        needed = max(1, ceil(t.percent * len(own) / 100))
        phrase = _strings(t.text.split()) if t.phrase else F.lit(None)
        rows += [F.struct(F.lit(own[i]).alias("token"), F.lit(i).alias("place"), F.lit(t.label).alias("label"), _strings(own).alias("template"),
                          F.lit(needed).alias("needed"), phrase.cast("array<string>").alias("phrase")) for i in range(len(own) - needed + 1)]
    return spark.range(1).select(F.inline(F.array(*rows)))


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    templates: list[Template] | None = None) -> DataFrame:
    """One row per row of ``docs``: the licenses that its text names.

    ``n_words`` counts the words, ``n_base`` the places where a phrase stands, and ``first_word`` and
    ``last_word`` are the smallest and largest word number at which one begins.  ``base_labels`` are
    the labels of those phrases, ``labels`` those of all templates found, each sorted, distinct and
    joined by commas; ``score`` is the largest share of a found template's words, 0 without any.

    Null, empty and wordless texts have no words and no labels.  Long texts are read whole, block by
    block.  Repeated rows each stay a row, an empty table gives none, and other columns are ignored.
    """
    templates = TEMPLATES if templates is None else templates
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), _words(F.coalesce(F.col(text_col), F.lit(""))).alias("words"))
    order = _by_rarity(rows, sorted({w for t in templates for w in t.text.split()}))
    index = _prefix_index(docs.sparkSession, templates, order)
    half = max(len(t.text.split()) for t in templates)
    fewest = min(max(1, ceil(t.percent * len(set(t.text.split())) / 100)) for t in templates)

    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(half))
    blocks = rows.select(
        "row", "id", F.size("words").cast("long").alias("n_words"),
        F.explode(F.transform(starts, lambda s: F.struct(s.alias("start"), F.slice("words", s + 1, 2 * half).alias("words")))).alias("block"))
    # The intersection keeps the order of its first side: the block's template words, rarest first.
    blocks = blocks.select("row", "id", "n_words", "block.*", F.array_intersect(_strings(order), "block.words").alias("known"))
    prefix = F.slice("known", F.lit(1), F.greatest(F.size("known") - (fewest - 1), F.lit(0)))
    after = F.least(F.size("template") - F.col("place"), F.size("known") - F.col("at"))
    shared = F.array_intersect("template", "known")
    # A pair meets on each shared prefix word; it counts at the first one.
    found = (F.size("known") >= F.col("needed")) & (after >= F.col("needed")) & (
        F.size(shared) >= F.col("needed")) & (F.get(shared, F.lit(0)) == F.col("token"))
    # A place belongs to the block in whose first half it begins.
    places = F.filter(F.sequence(F.lit(0), F.lit(half - 1)), lambda i: F.slice("words", i + 1, F.size("phrase")) == F.col("phrase"))
    pairs = (blocks.select("*", F.posexplode_outer(prefix).alias("at", "token"))
             .join(F.broadcast(index), "token", "left")
             .withColumn("found", F.coalesce(found, F.lit(False)))
             .where("found or (start = 0 and coalesce(at, 0) = 0)")
             .select("row", "id", "n_words", "start", "label", "phrase", (F.size(shared) / F.size("template")).alias("share"), "found",
                     F.when(F.col("found") & F.col("phrase").isNotNull(), places).alias("places"))
             .withColumn("found", F.col("found") & (F.col("phrase").isNull() | (F.size("places") > 0))))
    stands = F.col("found") & F.col("phrase").isNotNull()

    def labels(where: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(where, F.col("label")))), ",")

    return pairs.groupBy("row").agg(
        F.first("id").alias(id_col), F.first("n_words").alias("n_words"),
        F.coalesce(F.sum(F.when(stands, F.size("places"))), F.lit(0)).cast("long").alias("n_base"),
        F.min(F.when(stands, F.col("start") + F.array_min("places"))).cast("long").alias("first_word"),
        F.max(F.when(stands, F.col("start") + F.array_max("places"))).cast("long").alias("last_word"),
        labels(stands).alias("base_labels"), labels(F.col("found")).alias("labels"),
        F.coalesce(F.max(F.when(F.col("found"), F.col("share"))), F.lit(0.0)).alias("score")).drop("row")


def run_license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of all ``documents``."""
    return license_notices(load(spark, tables_dir, "documents"))
