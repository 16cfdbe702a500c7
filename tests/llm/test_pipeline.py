import corpus_pipeline
from tests.llm.rows import SCHEMA
from tests.llm.test_duplicates import make_rows


def test_each_stage_takes_what_the_last_one_left(spark, tmp_path):
    docs = spark.createDataFrame(make_rows(), SCHEMA).selectExpr("*", "length(text) as n_chars")
    docs = docs.selectExpr("doc_id", "text", "lang", "source", "cast(n_chars as bigint) n_chars")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        docs.write.parquet(str(tmp_path / name.replace(" ", "_")))
        docs = spark.read.parquet(str(tmp_path / name.replace(" ", "_")))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert docs.count() > 0
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {
        r.doc_id for r in docs.select("doc_id").distinct().collect()
    }
