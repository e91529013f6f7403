import hashlib
import random
import re

from daily_rollup.llm.decontamination import benchmark_passages, find_passages, remove_contaminated
from tests.llm.builders import documents, prose


def _items(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def test_passages_are_found_word_for_word(spark):
    item, short = prose(1, 20), "Only three words"
    benchmark = _items(spark, [(1, item), (2, short), (3, None), (3, ""), (1, item)])
    words = item.split()
    rows = [
        (1, prose(5, 30) + " " + item.upper() + ", " + prose(6, 30)),
        (2, " ".join(words[:12])),  # one word short of a window
        (3, f"-- ONLY, three\nwords -- {' '.join(words[4:17])}"),
        (4, None), (5, ""), (6, "only three"), (7, "words only three words only three words"),
    ]
    found = {r["row"]["doc_id"]: r for r in find_passages(documents(spark, rows), benchmark).collect()}
    assert [tuple(p) for p in found[1]["passages"]] == [(30, 20, "1")] and found[1]["items"] == ["1"] and found[1]["n_words"] == 80
    assert found[2]["n_hit"] == 0 and found[2]["items"] == []
    assert found[3]["n_hit"] == 16 and found[3]["items"] == ["1", "2"]
    assert (found[4]["n_words"], found[5]["n_words"], found[6]["n_hit"], found[7]["n_hit"]) == (0, 0, 0, 6)


def test_slices_of_the_benchmark_give_the_same_result(spark, monkeypatch):
    items = [(i, prose(i, 15)) for i in range(6)]
    docs = documents(spark, [(i, " ".join(t for _, t in items[i : i + 2])) for i in range(5)])
    whole = find_passages(docs, _items(spark, items)).select("row.doc_id", "n_hit", "items").orderBy("doc_id").collect()
    monkeypatch.setattr("daily_rollup.llm.decontamination.SLICE_CHARS", 150)
    assert find_passages(docs, _items(spark, items)).select("row.doc_id", "n_hit", "items").orderBy("doc_id").collect() == whole


def test_affected_documents_go_and_columns_stay(spark):
    docs = documents(spark, [(1, prose(1, 30)), (2, prose(2, 30)), (3, None)])
    kept = remove_contaminated(docs, _items(spark, [(1, prose(1, 14))]))
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [2, 3]
    assert remove_contaminated(docs, _items(spark, [])).count() == 3
    assert remove_contaminated(documents(spark, []), _items(spark, [(1, "a b")])).count() == 0


def test_passages_of_different_items_stay_apart(spark):
    first, second = prose(1, 15), prose(2, 15)
    benchmark = _items(spark, [(1, first), (2, second), (3, f"{prose(3, 5)} {second}")])
    found = find_passages(documents(spark, [(1, f"{first} {second}"), (2, f"{first} x {first}")]), benchmark).orderBy("row.doc_id").collect()
    assert sorted(tuple(p) for p in found[0]["passages"]) == [(0, 15, "1"), (15, 15, "2"), (15, 15, "3")] and found[0]["n_hit"] == 30
    assert sorted(tuple(p) for p in found[1]["passages"]) == [(0, 15, "1"), (16, 15, "1")]


def _brute_force(docs, items, size=13):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for item, text in items:
        own = words(text)
        for i in range(max(1, len(own) - size + 1) if own else 0):
            windows.setdefault(tuple(own[i : i + size]), set()).add(str(item))
    found = {}
    for doc, text in docs:
        own, hit, names = words(text), set(), set()
        for i in range(len(own)):
            for length in {len(w) for w in windows}:
                if i + length <= len(own) and (window := tuple(own[i : i + length])) in windows:
                    hit.update(range(i, i + length))
                    names |= windows[window]
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        found[doc] = (len(own), len(hit), len(names), digest, bool(hit) and 20 * len(hit) >= len(own))
    return found


def test_the_query_equals_a_search_for_every_window(spark, scratch):
    draw = random.Random(5)
    items = [(i, prose(i, draw.choice([3, 12, 13, 14, 40]))) for i in range(60)] + [(60, None), (61, "?!"), (62, prose(1, 40)), (1, prose(1, 20))]
    docs = [(i, " ".join([prose(900 + i, draw.randrange(400)), (items[i % 60][1] or "").title(), "Ünd", items[(7 * i) % 60][1][: draw.randrange(300)]])) for i in range(120)]
    docs += [(200, None), (201, ""), (202, "... \n"), (203, prose(3, 100_000) + " " + items[4][1])]
    documents(spark, docs).write.parquet(f"{scratch}/documents.parquet")
    _items(spark, items).write.parquet(f"{scratch}/benchmark.parquet")
    found = benchmark_passages(spark, scratch).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) for r in found} == _brute_force(docs, items)
