import pyarrow as pa

from daily_rollup.llm import quality
from tests.llm.builders import documents, prose


def _text(i):
    return prose(i, 40) if i % 3 else " | ".join(prose(i, 40).upper().split())


def test_held_out_texts_get_their_label(spark):
    docs = documents(spark, [(i, _text(i)) for i in range(240)])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(1000, 1), (5, None)], "doc_id long, quality int")
    voters = quality.train_voters(docs, labels)
    odd = documents(spark, [(900, None), (901, ""), (902, "x"), (202, _text(202))])
    scores = [(r["doc_id"], r["score"]) for r in quality.score_quality(docs.union(odd), voters).collect()]
    assert len(scores) == 244 and all(0 <= s <= 1 for _, s in scores)
    assert all((s >= quality.THRESHOLD) == (i % 3 > 0) for i, s in scores if 200 <= i < 240)
    assert dict(scores)[900] == dict(scores)[901] == voters.mean


def test_nothing_labelled(spark):
    docs = documents(spark, [(1, "a text"), (2, None)])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.train_voters(docs, labels) is None
    assert [r["score"] for r in quality.score_quality(docs, None).collect()] == [0.5, 0.5]


def test_counts_do_not_depend_on_neighbouring_texts():
    alone = next(quality.count_pairs(pa.array(["ab ab"])))
    among = next(quality.count_pairs(pa.array(["zz", "ab ab", None, "q"])))
    assert (among[1] == alone[0]).all() and not among[2].any()
