"""License mentions in documents, found by diagonal voting over word pairs.

Every pair of neighbouring words is joined with the positions of that pair in
the license templates. Hits that lie on one diagonal (document position minus
template position) vote for one occurrence; neighbouring diagonals are merged,
so a word added or left out does not split it, and an occurrence counts once
enough of the template's pairs are found in a span of the template's size.

Everything is DataFrame expressions; only the fixed template table is
broadcast. Null texts count as empty. Null or repeated ids and repeated rows
keep their own rows; other columns are not read.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuecast.llm.rows import KEYS, row_keys
from queuecast.plans.common import load

# Phrases whose every exact occurrence counts, by label.
PHRASES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}

# Sentences of the licenses themselves and of their usual notices; an
# occurrence may differ from them in a few words.
PASSAGES = {
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of "
                "this software and associated documentation files the software to deal in the "
                "software without restriction",
    "apache-notice": "you may not use this file except in compliance with the license you may "
                     "obtain a copy of the license at",
    "gpl-notice": "you can redistribute it and or modify it under the terms of the gnu general "
                  "public license as published by the free software foundation",
    "bsd-text": "redistribution and use in source and binary forms with or without modification "
                "are permitted provided that the following conditions are met",
    "mozilla-notice": "this source code form is subject to the terms of the mozilla public license",
    "creative-commons": "this work is licensed under a creative commons attribution",
}

PASSAGE_SHARE = 0.7  # of a passage's word pairs that an occurrence must hold
DIAGONAL_GAP = 2  # words added or left out between two parts of an occurrence

# Everything that is not a word character: ASCII other than digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _templates(spark: SparkSession) -> DataFrame:
    rows = []
    for exact, texts in ((True, PHRASES), (False, PASSAGES)):
        for label, text in texts.items():
            words = re.findall(r"\w+", text)
            rows += [(label, exact, len(words) - 1, at, *pair)
                     for at, pair in enumerate(zip(words, words[1:]))]
    return spark.createDataFrame(rows, "label string, exact boolean, pairs int, at int, "
                                       "first string, second string").withColumn(
        "pair_hash", F.xxhash64("first", "second"))


def _words(text: str = "text"):
    """The lower-cased words, with an empty string where the text starts or ends with a separator."""
    return F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), SEPARATORS)


def license_occurrences(documents: DataFrame) -> DataFrame:
    """(row keys, label, exact, first_word, share): one row per license phrase or passage found.

    ``documents`` has the two row keys and ``text``.
    """
    words = documents.select(*KEYS, _words().alias("words"))
    pairs = (words.select(*KEYS, "words", F.posexplode("words").alias("at_word", "word"))
             .select(*KEYS, (F.col("at_word") - (F.col("words")[0] == "").cast("int")).alias("word_at"),
                     F.col("word").alias("word_1"),
                     F.get("words", F.col("at_word") + 1).alias("word_2")))
    templates = F.broadcast(_templates(documents.sparkSession))
    hits = pairs.join(templates, (F.xxhash64("word_1", "word_2") == F.col("pair_hash"))
                      & (F.col("word_1") == F.col("first")) & (F.col("word_2") == F.col("second")))
    diagonals = (hits.groupBy(*KEYS, "label", "exact", "pairs", (F.col("word_at") - F.col("at")).alias("diagonal"))
                 .agg(F.collect_set("at").alias("found")))
    in_order = Window.partitionBy(*KEYS, "label").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(in_order) > F.when(F.col("exact"), 0).otherwise(DIAGONAL_GAP)
    merged = (diagonals.withColumn("starts", F.coalesce(apart, F.lit(True)).cast("int"))
              .withColumn("occurrence", F.sum("starts").over(in_order))
              .groupBy(*KEYS, "label", "exact", "pairs", "occurrence")
              .agg(F.min("diagonal").alias("first_word"), F.max("diagonal").alias("last_diagonal"),
                   F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("n_found")))
    share = F.col("n_found") / F.col("pairs")
    return (merged.withColumn("share", share)
            .where(F.when(F.col("exact"), share == 1).otherwise(
                (share >= PASSAGE_SHARE)
                & (F.col("last_diagonal") - F.col("first_word") <= F.col("pairs") / 2)))
            .select(*KEYS, "label", "exact", F.greatest("first_word", F.lit(0)).alias("first_word"), "share"))


def scanned_documents(documents: DataFrame) -> DataFrame:
    """Per document (doc_id, text): word count, phrase places and labels, and the best match's share."""
    found = license_occurrences(documents.select(*row_keys("doc_id", "text"), "text"))
    place = F.when(F.col("exact"), F.col("first_word"))
    by_row = found.groupBy(*KEYS).agg(
        F.count(place).alias("n_base"), F.min(place).cast("long").alias("first_word"),
        F.max(place).cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.max("share").alias("score"))
    words = F.size("words") - (F.col("words")[0] == "").cast("int") - (F.element_at("words", -1) == "").cast("int")
    counted = (documents.select("doc_id", *row_keys("doc_id", "text"), _words().alias("words"))
               .select("doc_id", *KEYS, F.greatest(words, F.lit(0)).cast("long").alias("n_words")))
    return counted.join(by_row, KEYS, "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan every document for license phrases and license text."""
    return scanned_documents(load(spark, sf_dir, "documents", "doc_id", "text"))
