import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from daily_rollup.llm import compression_model as model
from daily_rollup.llm import text as tx
from tests.llm.builders import VOCABULARY, documents, prose


def _trie(texts):
    """The model of some texts, each repeated as often as given."""
    data, offsets = tx.flat(pa.array(list(texts)))
    runs, sizes = model.byte_runs(data, offsets)
    return model.ContextTrie([model.level_counts(runs, np.repeat(list(texts.values()), sizes), level) for level in range(model.ORDER + 1)])


def test_chances_of_all_next_bytes_sum_to_one():
    trie = _trie({"abra abrac": 3, "abrac": 2, "cad a": 1, "a": 4, "": 2})
    for before in (b"", b"a", b"abr", b"abra", b"zz", b"xab", b"cad", b"bra a"):
        context = int.from_bytes(before, "big") << 8
        following = np.array([context | byte for byte in range(256)], dtype=np.uint64)
        assert abs((10 ** trie.log_probability(following)).sum() - 1) < 1e-9


def test_escape_excludes_what_the_longer_context_has_seen():
    trie = _trie({"ab": 1, "cb": 1, "cd": 1})
    # Only b has followed "a": the escape costs 1/2 once, as shorter contexts that end in "a" know no other byte.
    # Without context b is excluded, which leaves 10 bytes of 5 kinds: three closing spaces and ends, a, c twice and d.
    found = trie.log_probability(np.array([int.from_bytes(b"ad", "big")], dtype=np.uint64))[0]
    assert abs(found - math.log10(1 / 2 * 1 / (10 + 5))) < 1e-9


def test_scores_match_a_model_held_in_one_place(spark, monkeypatch):
    texts = [*(prose(i, 60) for i in range(12)), "", None, "The  END", "the\nend", "unseen ÿ 한국"]
    data, offsets = tx.flat(pa.array(texts))
    runs, sizes = model.byte_runs(tx.LOWER[data], offsets)
    own = np.repeat(np.arange(len(texts)), sizes)
    taught = own < 10
    trie = model.ContextTrie([model.level_counts(runs[taught], np.ones(taught.sum()), level) for level in range(model.ORDER + 1)])
    expected = np.bincount(own, weights=trie.log_probability(runs))
    monkeypatch.setattr(tx, "BLOCK_BYTES", 500)
    docs = documents(spark, list(enumerate(texts))).repartition(5)
    found = {r["doc_id"]: r["score"] for r in model.score_texts(docs.withColumn("teaches", docs["doc_id"] < 10)).collect()}
    assert np.allclose([found[i] for i in range(len(texts))], expected, atol=1e-4)


def test_texts_score_higher_than_their_words_in_another_order(spark):
    # Made-up sentences in which certain words follow each other.
    draw = random.Random(1)
    pairs = [(VOCABULARY[i], VOCABULARY[i + 1]) for i in range(0, 200, 2)]
    texts = [[w for pair in draw.choices(pairs, k=100) for w in pair] for _ in range(40)]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)] + [(100 + i, " ".join(draw.sample(texts[i], 200))) for i in range(30, 40)]
    docs = documents(spark, rows)
    scores = {r["doc_id"]: r["score"] for r in model.score_texts(docs.withColumn("teaches", docs["doc_id"] < 30)).collect()}
    assert all(scores[i] > scores[100 + i] for i in range(30, 40))


def test_base_and_counts_match_plain_counting(spark):
    texts = {1: "The cat  the", 2: None, 3: "", 4: "a cat sat", 5: "unseen the", 6: prose(1, 300), 7: prose(1, 300)}
    teaches = {1, 2, 4, 6}
    docs = documents(spark, list(texts.items()))
    found = model.score_texts(docs.withColumn("teaches", docs["doc_id"].isin(*teaches))).collect()
    tokens = {i: [*(t or "").lower().split(), "\n"] for i, t in texts.items()}
    counts = Counter(w for i in teaches for w in tokens[i])
    total, distinct = sum(counts.values()), len(counts)
    assert len(found) == len(texts)
    for r in found:
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        assert abs(r["base_score"] - base) < 1e-6 and r["score"] < 0
    scores = {r["doc_id"]: r["score"] for r in found}
    assert scores[6] == scores[7] and scores[2] == scores[3]
    assert model.score_texts(documents(spark, []).selectExpr("doc_id", "text", "true AS teaches")).count() == 0


def test_known_language_is_likelier_than_noise(spark):
    rows = [(i, prose(i, 200)) for i in range(10)] + [(10, prose(77, 50)), (11, " ".join(w[::-1] for w in prose(77, 50).split()))]
    docs = documents(spark, rows)
    scores = {r["doc_id"]: r["score"] for r in model.score_texts(docs.withColumn("teaches", docs["doc_id"] < 10)).collect()}
    assert scores[10] > scores[11]
