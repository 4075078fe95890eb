from __future__ import annotations

import re

from courtside.llm.licenses import PHRASES, WORD, find_licenses


def by_hand(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(WORD, lower)
    found = [(i, label) for label, p in PHRASES for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    places = [i for i, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found}))


def test_phrases_are_found_word_for_word(spark):
    texts = [
        "Released under the MIT License. Again: UNDER THE\nMIT-LICENSE",
        "Licensed under the Apache License, Version 2.0 and CC BY-NC 4.0",
        "under the mit a license cc by cc by nc",
        "under the Mit licence, çc by nc, cc by ncé, cc by nc",
        "cc by",
        None,
        "",
    ]
    rows = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r["doc_id"]: (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for r in rows}
    assert found == {i: by_hand(t) for i, t in enumerate(texts)}


def test_notices_are_found_with_small_changes(spark):
    notice = "This work is licensed under the GNU General Public License, version 3."
    changed = (
        "Permission is hereby granted, free of charge, to any other person obtaining a copy of this software and associated documentation files"
    )
    rows = find_licenses(spark.createDataFrame([(1, notice), (2, changed), (3, "permission is hereby granted")], "doc_id long, text string")).collect()
    found = {r["doc_id"]: (r["labels"], r["base_labels"], r["score"]) for r in rows}
    assert found[1] == ("gpl-3", "", 1.0)
    assert found[2][0] == "mit" and 0.8 <= found[2][2] < 1
    assert found[3] == ("", "", 0.0)


def test_the_closest_notice_counts(spark):
    texts = {
        "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": "cc-by-nc-sa",
        "licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
        "Licensed under the GNU General Public License, either version 3": "gpl-3",
        "Licensed under the GNU General Public License, version 2. Licensed under the GNU General Public License, version 3.": "gpl-2,gpl-3",
        "SPDX-License-Identifier: Apache-2.0": "apache-2",
        "SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3",
        "SPDX-License-Identifier: EPL-2.0": "",
        "Permission is granted to any person to use the general public library": "",
    }
    rows = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r["labels"] for r in sorted(rows)] == list(texts.values())
    assert all(r["base_labels"] == "" for r in rows)


def test_odd_rows_keep_a_row_each(odd_docs, no_docs):
    found = sorted((r["doc_id"] or 0, r["n_words"]) for r in find_licenses(odd_docs).collect())
    assert found == [(0, 5), (1, 15), (1, 15), (2, 0), (3, 0), (4, 0), (5, 15), (6, 1), (7, 30_000)]
    assert find_licenses(no_docs).count() == 0
