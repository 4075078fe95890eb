from __future__ import annotations

import pytest

#: A table with what real ones have now and then: null and empty texts, repeated rows, a null id,
#: a very long text, and columns named like those that the operators make.
ODD_ROWS = [
    (1, "the cat sat on the mat and looked at the moon for a long while"),
    (1, "the cat sat on the mat and looked at the moon for a long while"),
    (2, None),
    (3, ""),
    (4, " \n\t "),
    (5, "the cat sat on the mat and looked at the moon for a long while"),
    (6, "one"),
    (7, "word " * 30_000),
    (None, "a row without an id"),
]
CLASHING = ("part", "rank", "words", "row", "bits", "first", "spans", "score", "rate", "host", "path", "component_id")


@pytest.fixture
def odd_docs(spark):
    rows = spark.createDataFrame(ODD_ROWS, "doc_id long, text string")
    return rows.selectExpr("*", "'en' lang", *(f"'x' {name}" for name in CLASHING)).repartition(3)


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")
