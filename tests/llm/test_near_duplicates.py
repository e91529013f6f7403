import random

import numpy as np
import pytest

from daily_rollup.llm.components import connected_components
from daily_rollup.llm.near_duplicates import band_values, drop_near_duplicates, group_near_duplicates
from tests.llm.builders import VOCABULARY, documents, prose


def _shingles(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _brute_force(rows, size, percent=80):
    sets = {i: _shingles(t, size) for i, t in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i]) for i in sets}


def _rows():
    draw, rows = random.Random(4), []
    for group in range(6):
        words = prose(group, 120).split()
        for copy in range(5):
            own = list(words)
            for _ in range(copy * 3):
                own[draw.randrange(len(own))] = draw.choice(VOCABULARY)
            rows.append((len(rows), " ".join(own).title() if copy == 1 else "\n".join(own)))
    return [*rows, (90, None), (91, ""), (92, " \n"), (93, "one"), (94, "ONE"), (95, "one two"), (96, "two one")]


def test_groups_match_a_comparison_of_all_pairs(spark):
    rows = _rows()
    for size in (2, 5):
        found = group_near_duplicates(documents(spark, rows), shingle=size).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == _brute_force(rows, size)


def test_large_families_are_compared_in_blocks(spark, monkeypatch):
    rows = _rows()
    monkeypatch.setattr("daily_rollup.llm.near_duplicates.BLOCK_SHINGLES", 150)
    found = group_near_duplicates(documents(spark, rows), shingle=2).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == _brute_force(rows, 2)


def test_near_copies_are_found_among_many_texts_with_common_passages(spark):
    passages, draw = [prose(i, 12).split() for i in range(20)], random.Random(8)

    def assembled(seed):
        return [w for i in sorted(draw.sample(range(20), 10)) for w in passages[i]] + prose(seed, 10).split()

    rows, pairs = [(i, " ".join(assembled(100 + i))) for i in range(3000)], range(3000, 3100, 2)
    for first in pairs:
        words = assembled(100 + first)
        rows += [(first, " ".join(words)), (first + 1, " ".join(words[:-12] + prose(101 + first, 12).split()))]
    found = {r["doc_id"]: r["component_id"] for r in group_near_duplicates(documents(spark, rows), shingle=2).collect()}
    assert all(found[first] == found[first + 1] for first in pairs)


def test_one_of_each_group_stays(spark):
    docs = documents(spark, [(3, prose(1, 50)), (1, prose(1, 50)), (2, prose(2, 50)), (4, None), (5, None)])
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 4, 5]
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    found = dict(connected_components(links).collect())
    assert found == dict.fromkeys(range(41), 0) | {100: 100, 101: 100}


@pytest.mark.parametrize("common,own", [(4, (1, 0)), (8, (1, 1)), (16, (2, 2)), (32, (4, 4))])
def test_small_sets_at_the_threshold_always_share_a_band(common, own):
    draw = np.random.default_rng(common)
    for _ in range(3000):
        hashes = draw.integers(0, 1 << 63, common + sum(own), dtype=np.uint64) * np.uint64(2)
        first, second = np.sort(hashes[: common + own[0]]), np.sort(np.delete(hashes, range(common, common + own[0])))
        assert set(band_values(first)) & set(band_values(second))
