import random

from pyspark.sql import functions as F

from tests.llm.rows import SCHEMA, prose, vocabulary
from tillroll.llm import common, language


def test_made_up_languages(spark):
    rng = random.Random(11)
    words = {f"l{i}": vocabulary(300, seed=20 + i) for i in range(70)}
    rows = [(i, prose(rng, words[f"l{i % 70}"], 60), f"l{i % 70}", "web") for i in range(1400)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language.learn(docs.filter("doc_id % 4 != 2"))
    extra = spark.createDataFrame([(-1, None, "l1", "x"), (-2, "", None, "x"), (-3, "12 - 3?", "l1", "x"), (-4, "日本", "l1", "x")], SCHEMA)
    got = docs.union(extra).select("doc_id", "lang", language.identify("text", model, spark).alias("f")).collect()
    assert len(got) == len(rows) + 4
    apart = [r for r in got if r.doc_id >= 0 and r.doc_id % 4 == 2]
    assert sum(r.lang == r.f.lang for r in apart) >= 0.95 * len(apart)
    assert all(0 <= r.f.score <= 1 for r in got)
    odd = {r.doc_id: r.f.lang for r in got if r.doc_id < 0}
    assert odd[-1] == odd[-2] == odd[-3] == "und" and odd[-4] != "und"


def test_accuracy_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = language.document_languages(spark, folder)
    docs = common.documents(spark, folder)
    assert found.count() == docs.count()
    apart = found.filter("held_out and lang_pred != 'und'").join(docs.select("doc_id", "lang").dropna(), "doc_id")
    assert apart.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words", None, "x")], SCHEMA)
    model = language.learn(docs.filter("lang is not null"))
    (row,) = docs.select(language.identify("text", model, spark).alias("f")).collect()
    assert row.f.lang == "und" and row.f.score == 0
