import random

import numpy as np

from daily_rollup.llm import language
from tests.llm.builders import documents

#: Syllables of three made-up languages.
SYLLABLES = {"aa": ["the", "ing", "of", "wh"], "bb": ["é", "eau", "qu", "oi"], "cc": ["sch", "ung", "ü", "keit"]}


def _text(lang, seed, words=60):
    draw = random.Random(f"{lang}{seed}")
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(words))


def test_held_out_texts_are_recognised(spark):
    rows = [(i, _text(lang, i), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 30)]
    network = language.train_network(spark.createDataFrame([*rows, (99, None, "aa"), (98, "x", None)], "doc_id long, text string, lang string"))
    assert network.classes == ["aa", "bb", "cc"]
    tests = [(i, _text(lang, i + 1000, 200)) for i, lang in enumerate(["aa", "bb", "cc"] * 5)]
    odd = [(90, None), (91, ""), (92, "123 --- !"), (0, tests[0][1])]
    found = language.identify_languages(documents(spark, tests + odd), network).select("row.doc_id", "lang_pred", "score").collect()
    by_id = {r["doc_id"]: r for r in found}
    assert len(found) == 19 and all(by_id[i]["lang_pred"] == ["aa", "bb", "cc"][i % 3] for i in range(15))
    assert all(by_id[i]["lang_pred"] == "und" and by_id[i]["score"] == 0 for i in (90, 91, 92))


def test_texts_with_the_same_long_opening_are_told_apart(spark):
    opening = _text("aa", "opening", 400) + " "
    rows = [(i, opening + _text(lang, i, 600), lang) for i, lang in enumerate(["bb", "cc"] * 30)]
    network = language.train_network(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = [(i, _text(lang, i + 1000, 200)) for i, lang in enumerate(["bb", "cc"] * 10)]
    found = language.identify_languages(documents(spark, tests), network).select("row.doc_id", "lang_pred").collect()
    assert all(lang == ["bb", "cc"][i % 2] for i, lang in found)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert language.train_network(docs) is None
    assert [r["lang_pred"] for r in language.identify_languages(docs, None).collect()] == ["und"]
    assert language.keep_identified(docs.limit(0)).count() == 0


def test_gradients_match_small_differences():
    draw = np.random.default_rng(1)
    network = language.ByteNetwork(["a", "b"])
    windows, labels = draw.integers(97, 100, (4, 12)).astype(np.uint8), np.array([0, 1, 1, 0])

    def loss():
        return -np.log(network.chances(network.peaks(windows))[np.arange(4), labels]).mean()

    gradient = network.gradients(windows, labels)
    for weights, own, place in ((network.dense, gradient[-2], (3, 1)), (network.bias, gradient[-1], (0,)), (network.filters[1], gradient[1], (1, 98, 2))):
        before, step = weights[place], 1e-2
        weights[place] = before + step
        up = loss()
        weights[place] = before - step
        down = loss()
        weights[place] = before
        assert abs((up - down) / (2 * step) - own[place]) < 2e-3
