from __future__ import annotations

import os

from pyspark.sql import functions as F

from courtside.llm.language import document_languages, fit_languages, held_out, identify_languages, in_known_languages


def test_held_out_documents_get_their_language(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = document_languages(spark, folder)
    labelled = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    right = found.where("held_out").join(labelled, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_labels_of_held_out_documents_teach_nothing(spark):
    docs = spark.range(60).selectExpr("id doc_id", "'some words to learn from' text")
    docs = docs.withColumn("lang", F.when(held_out(F.col("doc_id")), "held").otherwise("known"))
    assert fit_languages(docs).langs == ["known"]


def test_odd_rows(odd_docs, no_docs):
    model = fit_languages(odd_docs)
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify_languages(odd_docs, model).collect()}
    assert found[2] == found[3] == found[4] == ("und", 0.0)
    assert found[1][0] == found[7][0] == found[None][0] == "en"
    kept = in_known_languages(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {1, 5, 6, 7, None}
    nothing = fit_languages(no_docs)
    assert {r["lang_pred"] for r in identify_languages(odd_docs, nothing).collect()} == {"und"}
    assert in_known_languages(no_docs).count() == 0


def test_text_in_another_script_is_in_no_known_language(spark):
    rows = [(i, "the cat sat on the mat and looked at the moon", "en") for i in range(30)]
    docs = spark.createDataFrame([*rows, (99, "кошка сидела на коврике и смотрела на луну", None)], "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in in_known_languages(docs).collect()} == set(range(30))
