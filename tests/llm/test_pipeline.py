"""The stages over a small corpus; its key is made up for the test."""

import corpus_pipeline
from daily_rollup.workspace import fresh_dir
from tests.llm.builders import prose, tokenizer_path


def test_each_decision_takes_effect(spark):
    tokenizer_path()
    data = fresh_dir(spark, "corpus")
    item = prose(500, 20)
    texts = {1: prose(1, 80), 2: prose(1, 80), 3: "123 ---", 4: None, 5: f"{item} {prose(3, 40)}", 6: prose(4, 60) + " AKIA" + "Z9" * 9}
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{data}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{data}/benchmark.parquet")
    docs, kept = corpus_pipeline.documents(spark, data), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, data), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append(sorted(r["doc_id"] for r in docs.select("doc_id").collect()))
    assert kept == [[1, 2, 5, 6], [1, 5, 6], [1, 6], [1, 6]]
    assert docs.filter("doc_id = 6").first()["text"].endswith(" [secret]")
    assert sorted({r["doc_id"] for r in corpus_pipeline.run(spark, data).collect()}) == [1, 6]
