"""License texts and notices found by diagonal voting.

Spark joins the hashes of all rolling word pairs of every text to their positions in a set of
templates. Matches on one diagonal (text position minus template position) vote for the same
place; neighbouring diagonals merge, so that a word left out or added does not split a place, and
the covered share of the template decides what is reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.llm.words import NOT_ALPHANUMERIC, hashed_words, rolling

GRAM = 2
"""Words in a rolling run; the shortest phrases have two."""

# Phrases that name a license, with the label each gives.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Opening words of well-known license notices, with the label each gives.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files": "notice:mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in "
    "compliance with the license": "notice:apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu "
    "general public license as published by the free software foundation": "notice:gpl",
    "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met": "notice:bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee "
    "is hereby granted": "notice:isc",
    "this source code form is subject to the terms of the mozilla public license": "notice:mpl",
    "this work is licensed under a creative commons attribution": "notice:cc",
}
NOTICE_SHARE = 0.7
"""Share of a notice's word pairs that must stand at one place."""
DRIFT = 3
"""Diagonals this near to each other belong to one place of a notice."""


def _grams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice: word counts, and per run its row, position in the text and hash."""
    for words in hashed_words(column, NOT_ALPHANUMERIC):
        hashes, at = rolling(words, GRAM)
        row = np.searchsorted(words.starts, at, side="right") - 1
        yield words.counts, row, at - words.starts[row], hashes.view(np.int64)


def template_table(spark: SparkSession, templates: dict[str, tuple[str, bool]]) -> DataFrame:
    """(gram, template, at, runs, label, is_phrase) for all rolling runs of the templates."""
    rows = []
    for k, (text, (label, phrase)) in enumerate(templates.items()):
        for counts, _, at, hashes in _grams(pa.array([text])):
            rows += [(int(h), k, int(a), int(counts[0]) - GRAM + 1, label, phrase) for h, a in zip(hashes, at, strict=True)]
    schema = "gram long, template int, at int, runs int, label string, is_phrase boolean"
    return spark.createDataFrame(rows, schema)


def scan_licenses(
    documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES
) -> DataFrame:
    """Places of license phrases and notices in every whole text.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z as a-z. Returns a
    row for each input row: doc_id, n_words, n_base (places of phrases), first_word and last_word
    (smallest and largest start of a place, from 0), base_labels (of phrases), labels (of notices
    too) and score (the largest covered share of a template). Without a place the starts are null,
    the labels empty strings and the score 0 or the best partial cover. A null text counts as
    empty; null and repeated ids are kept, each row with its own places.
    """
    spark = documents.sparkSession
    templates = {**{t: (x, True) for t, x in phrases.items()}, **{t: (x, False) for t, x in notices.items()}}

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for counts, row, _, hashes in _grams(batch.column(1)):
                offsets = np.searchsorted(row, np.arange(len(counts) + 1)).astype(np.int32)
                part = batch.slice(first, len(counts))
                runs = pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(counts.astype(np.int64)), runs], ["doc_id", "text_key", "n_words", "grams"]
                )
                first += len(counts)

    # rows with the same id and text have the same places, so id and text hash identify a row's places
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("text_key"))
    words = texts.mapInArrow(split, "doc_id long, text_key long, n_words long, grams array<long>")
    hits = words.select("doc_id", "text_key", F.posexplode("grams").alias("pos", "gram")).join(
        F.broadcast(template_table(spark, templates)), "gram"  # a few hundred rows, fixed by the templates
    )
    diagonals = hits.groupBy("doc_id", "text_key", "template", "label", "is_phrase", "runs", (F.col("pos") - F.col("at")).alias("start")).agg(
        F.collect_set("at").alias("covered")  # at most the template's own runs
    )
    # a phrase must stand whole on its diagonal; a notice may drift over neighbouring ones
    drift = F.when(F.col("is_phrase"), F.col("start")).otherwise(F.floor(F.col("start") / (DRIFT + 1)))
    near = F.explode(F.when(F.col("is_phrase"), F.array(drift)).otherwise(F.array(drift, drift + 1))).alias("place")
    places = (
        diagonals.select("*", near)
        .groupBy("doc_id", "text_key", "template", "label", "is_phrase", "runs", "place")
        .agg(F.min("start").alias("start"), F.size(F.array_distinct(F.flatten(F.collect_list("covered")))).alias("votes"))
        .withColumn("share", F.col("votes") / F.col("runs"))
    )
    base = F.col("is_phrase") & (F.col("votes") == F.col("runs"))
    label = F.when(base | (~F.col("is_phrase") & (F.col("share") >= NOTICE_SHARE)), F.col("label"))
    found = places.groupBy("doc_id", "text_key").agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set(label)), ",").alias("labels"),
        F.max("share").alias("score"),
    )
    rows = words.select("doc_id", "text_key", "n_words").alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & F.col("d.text_key").eqNullSafe(F.col("f.text_key"))
    return rows.join(found.alias("f"), same, "left").select(
        "d.doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
