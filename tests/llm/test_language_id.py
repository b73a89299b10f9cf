from __future__ import annotations

import os

from pyspark.sql import functions as F

from storeline.llm.language_id import identify, in_known_language, language_report, train


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    held_out = language_report(spark, folder).where("held_out").join(docs, "doc_id")
    right, n = held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 1000
    assert right >= 0.98


def test_odd_texts_and_missing_labels(spark):
    rows = [(1, "the cat sat on the mat and the dog", "en"), (2, "der hund und die katze sind nicht da", "de"),
            (3, None, "de"), (4, "the " * 100_000, None), (5, "12 34 !!", "en"), (6, "", "en"), (6, "und die", "de"),
            (None, "and the", "en"), (8, "ß", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("x"))
    got = {r.row.doc_id: (r.lang_pred, r.score) for r in identify(docs, train(docs)).collect()}
    assert got[1][0] == got[4][0] == "en"
    assert got[2][0] == "de"
    assert got[3] == got[5] == ("und", 0.0)
    assert all(0 <= score <= 1 for _, score in got.values())
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert train(unlabelled) is None
    assert {r.lang_pred for r in identify(docs, None).collect()} == {"und"}
    assert identify(docs.limit(0), train(docs)).collect() == []
    assert in_known_language(unlabelled).count() == len(rows)


def test_numbers_written_with_other_signs_are_no_letters(spark):
    docs = spark.createDataFrame([(1, "½ ² Ⅷ 12", None), (2, "a ½", None), (3, "the cat", "en"), (4, "und die", "de")],
                                 "doc_id long, text string, lang string")
    got = {r.row.doc_id: r.lang_pred for r in identify(docs, train(docs)).collect()}
    assert got[1] == "und" and got[2] != "und"
