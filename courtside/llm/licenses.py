"""License notices in documents, found by diagonals of shared word triples.

Every triple of neighbouring words is joined to the places where it stands in
a license template. A copy of a template puts its triples on one diagonal: the
document position less the template position stays the same. Inserted or
missing words move the rest of a copy to a diagonal close by. Neighbouring
diagonals are merged and the span's words compared with the template's by edit
distance. Spark has that for letters, so each word of a template becomes one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM = 3
#: Diagonals of one template no further apart than this belong to one copy.
MAX_SHIFT = 5
#: A notice counts if its errors (inserted, missing and changed words) leave this share of its length.
MIN_SHARE = 0.8

#: Phrases that count only word for word: (label, phrase).
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

#: What follows "SPDX-License-Identifier" for each license, word for word: (label, identifier).
IDENTIFIERS = (
    ("agpl-3", "agpl 3 0"),
    ("apache-2", "apache 2 0"),
    ("bsd", "bsd 2 clause"),
    ("bsd", "bsd 3 clause"),
    ("cc-by", "cc by 4 0"),
    ("cc-by-nc", "cc by nc 4 0"),
    ("cc-by-nc-nd", "cc by nc nd 4 0"),
    ("cc-by-nc-sa", "cc by nc sa 4 0"),
    ("cc-by-nd", "cc by nd 4 0"),
    ("cc-by-sa", "cc by sa 4 0"),
    ("gpl-2", "gpl 2 0"),
    ("gpl-3", "gpl 3 0"),
    ("isc", "isc"),
    ("lgpl-2", "lgpl 2 1"),
    ("lgpl-3", "lgpl 3 0"),
    ("mit", "mit"),
    ("mpl-2", "mpl 2 0"),
    ("unlicense", "unlicense"),
)

#: Standard notices, which may have small changes: (label, text).
NOTICES = (
    ("agpl-3", "licensed under the gnu affero general public license version 3"),
    ("agpl-3", "under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license"),
    (
        "apache-2",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at"
        " http www apache org licenses license 2 0",
    ),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("cc-by-nc-nd", "licensed under a creative commons attribution noncommercial noderivatives 4 0 international license"),
    ("cc-by-nc-sa", "licensed under a creative commons attribution noncommercial sharealike 4 0 international license"),
    ("cc-by-nd", "licensed under a creative commons attribution noderivatives 4 0 international license"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license"),
    ("gpl-2", "licensed under the gnu general public license version 2"),
    ("gpl-2", "under the terms of the gnu general public license as published by the free software foundation either version 2 of the license"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("gpl-3", "under the terms of the gnu general public license as published by the free software foundation either version 3 of the license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl-2", "under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license"),
    ("lgpl-3", "licensed under the gnu lesser general public license version 3"),
    ("lgpl-3", "under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
)


def words_of(text: Column) -> Column:
    """The words of a text with A-Z in lower case; a null text has none."""
    # The Kelvin sign is the only other character with an ASCII lower case.
    plain = F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ĸ"))
    return F.regexp_extract_all(F.lower(plain), F.lit(WORD), F.lit(0))


def template_grams(spark: SparkSession) -> DataFrame:
    """One row per word triple of every template, with its hash and place and all words of the template.

    ``exact`` templates count only word for word; ``base`` ones are the phrases.
    """
    rows = [(label, text, True, True) for label, text in PHRASES]
    rows += [(label, f"spdx license identifier {text}", True, False) for label, text in IDENTIFIERS]
    rows += [(label, text, False, False) for label, text in NOTICES]
    structs = [
        F.struct(F.lit(i).alias("template"), F.lit(a).alias("label"), F.split(F.lit(b), " ").alias("all"), F.lit(c).alias("exact"), F.lit(d).alias("base"))
        for i, (a, b, c, d) in enumerate(rows)
    ]
    grams = spark.range(1).select(F.inline(F.array(*structs))).withColumn("place", F.explode(F.sequence(F.lit(0), F.size("all") - GRAM)))
    gram = F.slice("all", F.col("place") + 1, GRAM)
    return grams.select("template", "label", "exact", "base", "all", "place", gram.alias("gram"), _hash("gram_words", gram))


def _hash(name: str, gram: Column) -> Column:
    return F.xxhash64(*[gram[i] for i in range(GRAM)]).alias(name)


def _letter(all_words: Column, word: Column) -> Column:
    """The letter that stands for a word of a template; A for any other word."""
    return F.char(F.lit(65) + F.coalesce(F.array_position(all_words, word), F.lit(0)))


def _closest_span(around: Column, template: Column, size: Column) -> Column:
    """(errors, start, end): the span of the document closest to a template, from where the diagonal meets ``around``.

    A copy keeps to its diagonal at its start or at its end.
    """

    def span(first: Column, length: Column) -> Column:
        errors = F.levenshtein(F.substr(around, first + MAX_SHIFT + 1, length), template)
        return F.struct(errors.alias("errors"), first.alias("start"), (first + length - 1).alias("end"))

    shifts = F.sequence(F.lit(-MAX_SHIFT), F.lit(MAX_SHIFT))
    return F.array_min(F.concat(F.transform(shifts, lambda j: span(F.lit(0), size + j)), F.transform(shifts, lambda j: span(j, size - j))))


def find_licenses(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: its words, the places of license phrases and the labels of all notices.

    Reads ``doc_id`` and ``text``. ``n_base`` counts the places where a phrase
    stands word for word, ``first_word`` and ``last_word`` are the first and
    last of them, ``base_labels`` their labels; ``labels`` adds those of near
    copies of notices and license identifiers, and ``score`` is the share of its
    template that the best copy has without errors. Where copies of several notices overlap, the closest counts.
    Rows without any, also with null or empty text, have 0, null and empty
    labels. Repeated rows and null ids keep a row each.
    """
    grams = template_grams(docs.sparkSession)
    # A first entry that meets the one template row without words keeps documents that share nothing.
    marker = docs.sparkSession.range(1).selectExpr(
        "-1 template", "'' label", "false exact", "false base", "array('') all", "-1 place", "cast(null as array<string>) gram", "0L gram_words"
    )
    numbered = docs.select("doc_id", words_of(F.col("text")).alias("words")).withColumn("row", F.monotonically_increasing_id())
    last = F.size("words") - GRAM
    rolling = F.when(last < 0, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.xxhash64(*[F.get("words", i + j) for j in range(GRAM)]))
    )
    hashed = numbered.withColumn("hashes", F.concat(F.array(F.lit(0).cast("long")), rolling))
    each = hashed.select("row", "doc_id", "words", F.posexplode_outer("hashes").alias("at", "gram_words"))
    hits = each.join(F.broadcast(grams.union(marker)), "gram_words")
    real = (F.col("at") == 0) & (F.col("template") == -1) | (F.col("at") > 0) & (F.slice("words", F.greatest("at", F.lit(1)), GRAM) == F.col("gram"))
    diagonal = F.col("at") - 1 - F.col("place")
    reach = F.sequence(diagonal - MAX_SHIFT, diagonal + F.size("all") + MAX_SHIFT - 1)
    around = F.array_join(F.transform(reach, lambda i: _letter(F.col("all"), F.get("words", i))), "")
    letters = F.array_join(F.transform("all", lambda w: _letter(F.col("all"), w)), "")
    about = ("doc_id", "n_words", "label", "exact", "base", "size")
    hits = hits.where(real).select(
        "row", "doc_id", F.size("words").alias("n_words"), "template", "label", "exact", "base", F.size("all").alias("size"), diagonal.alias("diagonal"),
        around.alias("around"), letters.alias("letters"),
    )
    diagonals = hits.groupBy("row", "template", "diagonal").agg(*[F.first(c).alias(c) for c in (*about, "around", "letters")])
    as_is = F.struct(
        F.levenshtein(F.substr("around", F.lit(MAX_SHIFT + 1), F.col("size")), "letters").alias("errors"), F.lit(0).alias("start"), (F.col("size") - 1).alias("end")
    )
    diagonals = diagonals.withColumn("span", F.when(F.col("exact"), as_is).otherwise(_closest_span(F.col("around"), F.col("letters"), F.col("size"))))
    ordered = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal", 1).over(ordered) > MAX_SHIFT)
    copy = F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(ordered)
    place = F.struct("span.errors", (F.col("diagonal") + F.col("span.start")).alias("start"), (F.col("diagonal") + F.col("span.end")).alias("end"))
    copies = diagonals.withColumn("copy", copy).groupBy("row", "template", "copy").agg(*[F.first(c).alias(c) for c in about], F.min(place).alias("best"))
    share = F.when(F.col("template") >= 0, 1 - F.col("best.errors") / F.col("size"))
    copies = copies.select("*", "best.start", "best.end", share.alias("share"))
    copies = copies.withColumn("rival", ~F.col("exact") & F.coalesce(F.col("share") >= MIN_SHARE, F.lit(False)))
    # Neighbouring copies that overlap are rivals for one place in the text.
    earlier = Window.partitionBy("row", "rival").orderBy("start", "end", "template", "copy")
    free = F.coalesce(F.col("start") > F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    copies = copies.withColumn("free", free.cast("int")).withColumn("spot", F.sum("free").over(earlier))
    closest = F.max("share").over(Window.partitionBy("row", "rival", "spot"))
    copies = copies.withColumn("found", F.when(F.col("exact"), F.col("share") == 1).otherwise(F.col("rival") & (F.col("share") == closest)))
    found = F.coalesce("found", F.lit(False))
    whole = F.col("base") & found

    def listed(which: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")

    return copies.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.first("n_words").cast("long").alias("n_words"),
        F.count_if(whole).alias("n_base"),
        F.min(F.when(whole, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(whole, F.col("start"))).cast("long").alias("last_word"),
        listed(whole).alias("base_labels"),
        listed(found).alias("labels"),
        F.coalesce(F.max(F.when(found, F.col("share"))), F.lit(0.0)).alias("score"),
    ).drop("row")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The license notices of every document."""
    return find_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
