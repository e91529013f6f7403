import zlib

from daily_rollup.llm.sharding import assign_shards
from tests.llm.builders import documents, prose


def test_shards_are_near_equal_and_slots_gapless(spark):
    rows = [(i, prose(i % 50, 5 + i % 90), f"s{i % 3}") for i in range(1500)] + [(2000 + i, "the same text", "s0") for i in range(700)]
    docs = spark.createDataFrame([*rows, (9000, None, None), (9001, "", "s1"), (9001, "", "s1")], "doc_id long, text string, source string")
    found = assign_shards(docs, 7, ["source", "doc_id"]).toPandas()
    texts = {i: (t or "").encode() for i, t, _ in rows}
    assert len(found) == docs.count() and set(found.shard) == set(range(7))
    assert all(r.size == len(texts[r.doc_id]) + 16 and r.text_crc32 == zlib.crc32(texts[r.doc_id]) for r in found.itertuples() if r.doc_id in texts)
    sizes = found.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 2 * found["size"].max()
    assert all(sorted(own) == list(range(len(own))) for _, own in found.groupby("shard").slot)


def test_copies_of_a_text_stay_in_one_shard(spark):
    """Their metadata differ; only the copies that fill more than a shard are dealt out."""
    rows = [(i, prose(i % 400, 40), f"s{i % 7}") for i in range(2000)] + [(5000 + i, prose(999, 40), f"s{i % 5}") for i in range(900)]
    found = assign_shards(spark.createDataFrame(rows, "doc_id long, text string, source string"), 8, ["source", "doc_id"]).toPandas()
    shards = found.groupby("text_crc32").shard.nunique()
    assert shards.pop(zlib.crc32(prose(999, 40).encode())) > 1 and set(shards) == {1}
    sizes = found.groupby("shard")["size"].sum()
    assert sizes.max() < 1.1 * sizes.min()


def test_small_inputs(spark):
    assert assign_shards(documents(spark, []), 4, ["doc_id"]).count() == 0
    assert assign_shards(documents(spark, [(1, "a"), (2, None)]), 4, ["doc_id", "score"]).count() == 2
