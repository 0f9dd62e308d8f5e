"""License notices in texts, found where a notice's word runs line up along a diagonal.

Every run of four words is hashed and joined to the same runs of known notices.
Each match votes for the difference between its place in the text and its
place in the notice.  A copied notice puts its votes on one such diagonal, or
on neighbouring ones where words were put in or left out.  Neighbours are
merged into a span, and the span's words are compared with the notice's.

Everything here is made of Spark's own column functions.  Words are runs of
letters, digits and non-ASCII characters, with A-Z lower-cased, counted from 0.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words in a run; no notice is shorter.
RUN = 4
#: Diagonals up to this far apart belong to one copy of a notice.
MAX_SHIFT = 8
#: A span counts as the notice if it holds this share of its words, and at most this share of other ones.
MIN_SHARE, MAX_EXTRA = 0.8, 0.1

#: Phrases that name a license by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: The wording that each license asks to be put in files, or by which texts usually refer to it.
NOTICES = [
    ("mit", "Released under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    (
        "apache",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("gpl", "licensed under the GNU General Public License"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version.",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("agpl", "GNU Affero General Public License"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
]
#: Creative Commons licenses by short code and by name, in their current and previous versions.
CREATIVE_COMMONS = {
    "by": "Creative Commons Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
NOTICES += [
    (f"cc-{code}", notice)
    for code, name in CREATIVE_COMMONS.items()
    for version in ("4.0 International", "3.0 Unported")
    for notice in (f"CC {code} {version[:3]}", f"{name} {version}")
]


def _notice_words(notice: str) -> list[str]:
    return [word for word in re.split(BREAKS, notice.lower()) if word]


def _words(text: Column) -> Column:
    """All words of a text, in order; null counts as empty."""
    ascii_only = F.length(text) == F.octet_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), BREAKS), "")


def _with_next(words: str, count: int) -> Column:
    """For each word, a struct `w0`, `w1`, ... of it and the following ones; null beyond the end."""
    size = F.size(words) + 1
    return F.arrays_zip(*[F.slice(words, k + 1, size).alias(f"w{k}") for k in range(count)])


def _phrase_places(words: str, phrases: dict[str, str]) -> Column:
    """Start and label of every place where a phrase's words stand one after another."""
    split = {tuple(_notice_words(phrase)): label for phrase, label in phrases.items()}
    label = F.lit(None).cast("string")

    def found(run: Column) -> Column:
        chosen = label
        for phrase, name in split.items():
            fits = F.lit(True)
            for k, word in enumerate(phrase):
                fits = fits & (run[f"w{k}"] == word)
            chosen = F.when(fits, name).otherwise(chosen)
        return chosen

    runs = _with_next(words, max(map(len, split)))
    places = F.filter(F.transform(runs, lambda run, k: F.struct(k.alias("start"), found(run).alias("label"))), lambda place: place["label"].isNotNull())
    last_words = F.array(*[F.lit(word) for word in sorted({phrase[-1] for phrase in split})])
    return F.when(F.arrays_overlap(words, last_words), places).otherwise(F.array().cast("array<struct<start:int,label:string>>"))


def _runs(words: Column) -> Column:
    return F.xxhash64(*[words[f"w{k}"] for k in range(RUN)])


def _notice_runs(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """Hash, notice number, place and size of every run of the notices."""
    rows = [
        (number, place, len(words), tuple(words[place : place + RUN]))
        for number, words in enumerate(_notice_words(notice) for _, notice in notices)
        for place in range(len(words) - RUN + 1)
    ]
    fields = ", ".join(f"w{k}: string" for k in range(RUN))
    table = spark.createDataFrame(rows, f"notice int, place int, size int, run struct<{fields}>")
    return table.select(_runs(F.col("run")).alias("hash"), "notice", "place", "size")


def _spans(texts: DataFrame, notices: list[tuple[str, str]]) -> DataFrame:
    """For each `id` and `digest` of `texts`, `shares`: how much of which notice stands where."""
    spark = texts.sparkSession
    runs = texts.select("id", "digest", F.posexplode(_with_next("words", RUN)).alias("at", "run"))
    votes = runs.withColumn("hash", _runs(F.col("run"))).join(F.broadcast(_notice_runs(spark, notices)), "hash")
    # A set, so repeated rows of one text count once; it never outgrows the notice.
    diagonals = votes.groupBy("id", "digest", "notice", "size", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.min("at").alias("start"), F.max("at").alias("last"), F.collect_set(F.struct("place", "run")).alias("runs")
    )
    order = Window.partitionBy("id", "digest", "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > MAX_SHIFT, F.lit(True))
    copies = (
        diagonals.withColumn("apart", apart.cast("int"))
        .withColumn("copy", F.sum("apart").over(order))
        .groupBy("id", "digest", "notice", "size", "copy")
        .agg(F.min("start").alias("start"), (F.max("last") + RUN).alias("stop"), F.flatten(F.collect_list("runs")).alias("runs"))
    )
    wording = F.from_json(F.lit(_json_words(notices)), "array<array<string>>")
    known = F.get(wording, F.col("notice"))
    held = F.flatten(
        F.transform("runs", lambda r: F.array(*[F.struct((r["place"] + k).alias("place"), r["run"][f"w{k}"].alias("word")) for k in range(RUN)]))
    )
    labels = F.array(*[F.lit(label) for label, _ in notices])
    checked = copies.withColumn("known", known).withColumn(
        "same", F.size(F.array_distinct(F.transform(F.filter(held, lambda w: F.get("known", w["place"]) == w["word"]), lambda w: w["place"])))
    )
    extra = F.col("stop") - F.col("start") - F.col("same")
    span = F.struct(
        "start",
        "stop",
        F.get(labels, F.col("notice")).alias("label"),
        (F.col("same") / F.col("size")).alias("share"),
        ((F.col("same") >= MIN_SHARE * F.col("size")) & (extra <= MAX_EXTRA * F.col("size"))).alias("whole"),
    )
    return checked.select("id", "digest", span.alias("span")).groupBy("id", "digest").agg(F.array_sort(F.collect_list("span")).alias("notices"))


def _json_words(notices: list[tuple[str, str]]) -> str:
    return "[" + ",".join("[" + ",".join(f'"{word}"' for word in _notice_words(notice)) + "]" for _, notice in notices) + "]"


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """`docs` (`doc_id`, `text`) with license phrases and notices instead of `text`.

    `n_words` counts the words.  `phrases` holds `start` and `label` of every
    phrase, `notices` the `start`, `stop`, `label` and `share` of every span
    that shares a run of words with a notice, and whether it is `whole`: the
    notice but for small changes.  Null and empty texts have none, repeated
    rows have the same results each.  Columns of `docs` with these names are
    replaced.
    """
    texts = docs.select(
        F.struct(*[name for name in docs.columns if name not in ("text", "n_words", "phrases", "notices")]).alias("row"),
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"),
        F.xxhash64("text").alias("digest"),
        _words(F.col("text").cast("string")).alias("words"),
    )
    counted = texts.select(
        "row", "id", "digest", F.size("words").cast("long").alias("n_words"), _phrase_places("words", phrases).alias("phrases")
    )
    found = counted.join(_spans(texts.drop("row"), notices), ["id", "digest"], "left")
    none = F.array().cast("array<struct<start:int,stop:int,label:string,share:double,whole:boolean>>")
    return found.select("row.*", "n_words", "phrases", F.coalesce("notices", none).alias("notices"))


def labels_of(*names: Column) -> Column:
    """Distinct labels, sorted and joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(F.concat(*names))), ",")
