"""Find license notices in whole texts by diagonal voting, with DataFrame functions only.

Every run of ``GRAM`` words of a document is hashed and joined to the places where it stands in known
notices. A hit votes for the diagonal document place - notice place. Neighbouring diagonals are
merged, as an added or missing word shifts the rest of a notice by one, and a span counts if it
holds at least ``MIN_COVERAGE`` of the notice's word runs. Then its words are compared with the
notice's: as many of the longer of the two must be the same, in place. Where notices claim the same
words, only the best match stays, so that a GPL notice is not an LGPL notice too. The notices are a fixed list in this
module, so their side of the join is broadcast. Besides, the license names that stand in a text
word by word are listed with their places.

Defined results: a null or empty text has no words and no labels; rows that repeat a doc_id are
judged by their own text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifetable.plans.common import literal_rows

GRAM = 4  # words
MIN_COVERAGE = 0.6
SHIFT = 3  # words between diagonals of one span
NAMED_SCORE = 0.5  # of a text that only names a license

# License names as they stand in texts, and their labels.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Opening or whole notices of common licenses, and their labels.
NOTICES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("gpl", "it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("lgpl", "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by", "Licensed under CC BY 4.0."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-nc-sa", "Licensed under CC BY-NC-SA 4.0."),
]


def word_array(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all characters beyond ASCII, in lower case."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _grams(df: DataFrame, keys: list[str], text: str) -> DataFrame:
    """(keys, place, gram): the hash of each run of ``GRAM`` words, by its first word."""
    hashed = df.select(*keys, F.transform(word_array(F.col(text)), lambda w: F.xxhash64(w)).alias("w"))
    long_enough = hashed.filter(F.size("w") >= GRAM)
    shifted = [F.slice("w", k + 1, F.size("w") - (GRAM - 1)).alias(f"w{k}") for k in range(GRAM)]
    runs = long_enough.select(*keys, *shifted).select(*keys, F.posexplode(F.arrays_zip(*[f"w{k}" for k in range(GRAM)])).alias("place", "run"))
    return runs.select(*keys, "place", F.xxhash64(*[f"run.w{k}" for k in range(GRAM)]).alias("gram"))


def _best_matches(spans: DataFrame, keys: list[str]) -> DataFrame:
    """``spans`` without those that share over half of the shorter one's words with a better match."""
    along = Window.partitionBy(*keys).orderBy("first_word", "last_word", "notice")
    reached = F.max("last_word").over(along.rowsBetween(Window.unboundedPreceding, -1))
    numbered = spans.withColumn("apart", F.coalesce(F.col("first_word") > reached, F.lit(True)).cast("int")).withColumn("place", F.sum("apart").over(along))
    span = F.struct((-F.col("likeness")).alias("unlike"), (-F.col("same_words")).alias("fewer"), "notice", "label", "first_word", "last_word", "coverage")
    gathered = numbered.groupBy(*keys, "place").agg(F.sort_array(F.collect_list(span)).alias("found"))

    def share_words(a: Column, b: Column) -> Column:
        shared = F.least(a["last_word"], b["last_word"]) - F.greatest(a["first_word"], b["first_word"]) + 1
        return 2 * shared > F.least(a["last_word"] - a["first_word"], b["last_word"] - b["first_word"]) + 1

    def add(kept: Column, x: Column) -> Column:
        return F.when(F.exists(kept, lambda k: share_words(k, x)), kept).otherwise(F.concat(kept, F.array(x)))

    best = gathered.select(*keys, F.explode(F.aggregate("found", F.slice("found", 1, 0), add)).alias("best"))
    return best.select(*keys, *[f"best.{c}" for c in ("label", "first_word", "last_word", "coverage")])


def notice_spans(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """(keys, label, first_word, last_word, coverage) of each notice found in a text."""
    rows = [(k, label, notice) for k, (label, notice) in enumerate(NOTICES)]
    notices = _grams(literal_rows(docs.sparkSession, rows, "notice int, label string, words string"), ["notice", "label"], "words")
    notices = notices.withColumn("of", F.count("*").over(Window.partitionBy("notice"))).withColumnRenamed("place", "notice_place")
    hits = _grams(docs, keys, text).join(F.broadcast(notices), "gram")
    same = [*keys, "notice", "label", "of"]
    votes = (
        hits.select(*same, "notice_place", (F.col("place") - F.col("notice_place")).alias("diagonal"))
        .distinct()
        .groupBy(*same, "diagonal")
        .agg(F.count("*").alias("votes"), F.min("notice_place").alias("low"), F.max("notice_place").alias("high"), F.collect_list("notice_place").alias("runs"))
    )
    along = Window.partitionBy(*keys, "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > SHIFT, F.lit(True)).cast("int")
    numbered = votes.withColumn("apart", apart).withColumn("span", F.sum("apart").over(along))
    spans = numbered.groupBy(*same, "span").agg(
        F.least(F.lit(1.0), F.sum("votes") / F.col("of")).alias("coverage"),
        F.min(F.col("diagonal") + F.col("low")).alias("first_word"),
        F.max(F.col("diagonal") + F.col("high") + GRAM - 1).alias("last_word"),
        F.flatten(F.collect_list("runs")).alias("runs"),
    )
    # Equal runs have equal words, so the notice's words in them are those that the text has too.
    same_words = F.size(F.array_distinct(F.flatten(F.transform("runs", lambda k: F.sequence(k, k + (GRAM - 1))))))
    longer = F.greatest(F.col("of") + (GRAM - 1), F.col("last_word") - F.col("first_word") + 1)
    compared = spans.filter(F.col("coverage") >= MIN_COVERAGE).withColumn("same_words", same_words).withColumn("likeness", F.col("same_words") / longer)
    return _best_matches(compared.filter(F.col("likeness") >= MIN_COVERAGE), keys)


def named_places(words: Column) -> Column:
    """(start, label) of each place in a word array where a license name stands."""

    def at(word: Column, place: Column) -> Column:
        found = F.lit(None).cast("struct<start: bigint, label: string>")
        for name, label in NAMES.items():
            *before, last = name.split()
            start = place - len(before)
            same = [F.get(words, start + k) == w for k, w in enumerate(before)]
            found = F.when(reduce(Column.__and__, same, word == last), F.struct(start.cast("bigint").alias("start"), F.lit(label).alias("label"))).otherwise(found)
        return found

    return F.filter(F.transform(words, at), lambda x: x.isNotNull())


def license_report(docs: DataFrame) -> DataFrame:
    """One row per document: words, places of license names, labels of names and notices, and a score.

    The score is the coverage of the best notice, and at least ``NAMED_SCORE`` if a name stands in the text.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("row"), "text")
    spans = notice_spans(rows, ["row"]).groupBy("row").agg(F.collect_set("label").alias("found"), F.max("coverage").alias("coverage"))
    last_words = sorted({name.split()[-1] for name in NAMES})
    may_name = reduce(Column.__or__, [F.contains(F.lower("text"), F.lit(w)) for w in last_words])
    words = rows.select("doc_id", "row", may_name.alias("may_name"), word_array(F.col("text")).alias("w"))
    named = words.select(
        "doc_id", "row", F.size("w").cast("long").alias("n_words"),
        F.when(F.col("may_name"), named_places(F.col("w"))).otherwise(F.array().cast("array<struct<start: bigint, label: string>>")).alias("places"),
    )
    places = F.col("places")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return named.join(spans, "row", "left").select(
        "doc_id",
        "n_words",
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places["start"]).alias("first_word"),
        F.array_max(places["start"]).alias("last_word"),
        joined(places["label"]).alias("base_labels"),
        joined(F.concat(places["label"], F.coalesce("found", F.array().cast("array<string>")))).alias("labels"),
        F.greatest(F.coalesce("coverage", F.lit(0.0)), F.when(F.size(places) > 0, NAMED_SCORE).otherwise(0.0)).alias("score"),
    )
