"""License notices in documents: exact phrases, and notices found by the words they share.

Notices are found by an exact set-similarity join.  Each document is cut into
overlapping blocks; a block names a license when it holds at least
``CONTAINED`` of the distinct words of that license's notice.  Words are
ordered by how many documents hold them, rarest first, and three filters spare
comparisons without losing a match:

- prefix: a block that holds enough of a notice holds one of its few rarest
  words, so only blocks with such a word meet the notice at all;
- length: the block must hold as many notice words as the notice needs;
- position: after the shared word, both sides must have enough words left.

What remains is compared in full.  Everything is a built-in DataFrame
operation; documents without a rare notice word are never cut into blocks.
"""

from __future__ import annotations

import math
import string
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import stored

CONTAINED = 0.9

#: Phrases that name a license wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Notices by which works declare their license.
NOTICES = {
    "apache": "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc-by-sa": "Licensed under CC BY-SA 4.0",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files, to deal in the Software without restriction",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "unlicense": "This is free and unencumbered software released into the public domain",
}

_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of ``text`` (letters A-Z in lower case, digits, characters beyond ASCII); none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, _BETWEEN), "")


def _literal_words(text: str) -> list[str]:
    lowered = "".join(c if c.isalnum() else " " for c in text.lower())
    return list(dict.fromkeys(lowered.split()))


def _texts(values: Sequence[str]) -> Column:
    return F.array(*map(F.lit, values)) if values else F.array().cast("array<string>")


def places(words: Column, phrase: str) -> Column:
    """Every position in ``words``, from 0, where the words of ``phrase`` follow each other."""
    parts = phrase.split()

    def stands(i: Column) -> Column:
        return reduce(Column.__and__, [F.get(words, i + k) == part for k, part in enumerate(parts)])

    held = reduce(Column.__and__, [F.array_contains(words, part) for part in parts])
    starts = F.sequence(F.lit(0), F.size(words) - 1)
    return F.when(held, F.filter(starts, stands)).otherwise(F.array().cast("array<int>"))


def word_order(words: DataFrame, vocabulary: Sequence[str]) -> list[str]:
    """``vocabulary`` by the number of rows of ``words`` that hold each word, rarest first.

    Only the counts of these words reach the driver.
    """
    held = words.select(F.explode(F.array_intersect(_texts(vocabulary), "words")).alias("word"))
    counts = {r["word"]: r["n"] for r in held.groupBy("word").agg(F.count("*").alias("n")).collect()}
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def notice_matches(blocks: DataFrame, notices: Mapping[str, Sequence[str]], contained: float) -> DataFrame:
    """All pairs of a block and a notice it holds ``contained`` of: the columns of ``blocks``, ``label``, ``share``.

    ``blocks.tokens`` and the words of each notice are distinct and in the
    same global order.
    """
    needs = {label: math.ceil(contained * len(words)) for label, words in notices.items()}
    heads = [
        (label, word, place, len(words), needs[label], list(words))
        for label, words in notices.items()
        for place, word in enumerate(words[: len(words) - needs[label] + 1])
    ]
    rare = blocks.sparkSession.createDataFrame(
        heads, "label string, word string, notice_place int, notice_size int, need int, notice array<string>"
    )
    left = F.size("tokens") - F.col("place")
    shared = F.size(F.array_intersect("tokens", "notice"))
    return (
        blocks.filter(F.size("tokens") >= min(needs.values()))
        .select("*", F.posexplode("tokens").alias("place", "word"))
        .filter(left >= min(needs.values()))
        .join(rare, "word")
        .filter((F.size("tokens") >= F.col("need")) & (F.least(left, F.col("notice_size") - F.col("notice_place")) >= F.col("need")))
        .filter(shared >= F.col("need"))
        .select(*blocks.columns, "label", (shared / F.col("notice_size")).alias("share"))
    )


def license_labels(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    notices: Mapping[str, str] = NOTICES,
    contained: float = CONTAINED,
) -> DataFrame:
    """Licenses named in every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``base_places`` (where each phrase of
    ``phrases`` stands, in words from 0, sorted), ``base_labels``, ``labels``
    (those of ``notices`` too) and ``score``: 1 where a phrase stands, else the
    largest share of a notice found, else 0.  Null and empty texts have no
    words.  Repeated rows each get their own result.  Other columns are
    ignored; an empty table gives an empty result.
    """
    sets = {label: _literal_words(text) for label, text in notices.items()}
    vocabulary = sorted({w for words in sets.values() for w in words})
    texts = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    order = word_order(texts, vocabulary)
    rank = {word: i for i, word in enumerate(order)}
    sets = {label: sorted(words, key=rank.get) for label, words in sets.items()}
    rarest = sorted({w for words in sets.values() for w in words[: len(words) - math.ceil(contained * len(words)) + 1]})

    # A notice of up to half a block lies whole in one of the overlapping blocks.
    half = 2 * max(len(text.split()) for text in notices.values())
    starts = F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(half))
    blocks = F.transform(starts, lambda at: F.array_intersect(_texts(order), F.slice("words", at, 2 * half)))
    names = {f"phrase{i}": label for i, label in enumerate(phrases.values())}
    rows = stored(
        texts.select(
            "doc_id",
            F.xxhash64("words").alias("key"),
            F.size("words").cast("long").alias("n_words"),
            *[places(F.col("words"), phrase).alias(name) for phrase, name in zip(phrases, names)],
            F.when(F.arrays_overlap("words", _texts(rarest)), blocks).alias("blocks"),
        ),
        "license-blocks",
    )
    cut = rows.filter("blocks is not null").select("doc_id", "key", F.explode(F.array_distinct("blocks")).alias("tokens"))
    by_notice = (
        notice_matches(cut, sets, contained)
        .groupBy(F.col("doc_id").alias("_id"), F.col("key").alias("_key"))
        .agg(F.collect_set("label").alias("_labels"), F.max("share").alias("_share"))
    )
    base = F.array_compact(F.array(*[F.when(F.size(name) > 0, F.lit(label)) for name, label in names.items()]))
    return (
        rows.join(by_notice, rows["doc_id"].eqNullSafe(by_notice["_id"]) & (rows["key"] == by_notice["_key"]), "left")
        .select(
            "doc_id",
            "n_words",
            F.array_sort(F.concat(*names)).alias("base_places"),
            F.array_sort(F.array_distinct(base)).alias("base_labels"),
            F.array_sort(F.array_union(base, F.coalesce("_labels", F.array().cast("array<string>")))).alias("labels"),
            F.when(F.size(base) > 0, 1.0).otherwise(F.coalesce("_share", F.lit(0.0))).alias("score"),
        )
    )
