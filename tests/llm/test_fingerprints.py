import random
from itertools import combinations

import xxhash

from daily_rollup.llm import fingerprints
from tests.llm.builders import VOCABULARY, documents, prose


def _fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _groups(prints: dict[int, int]) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


def _rows():
    draw, rows = random.Random(3), []
    for family in range(8):
        words = prose(family, 300).split()
        for copy in range(12):
            own = list(words)
            for _ in range(copy // 2):
                own[draw.randrange(len(own))] = draw.choice(VOCABULARY)
            rows.append((len(rows), "\t ".join(own).upper() if copy == 1 else " ".join(own)))
    odd = [None, "", " \n\v", "one", "ONE ", "one two three", " one  two three four", "one two three four five", "Ünï çødé   wörds und　mehr davon"]
    return [*rows, *((100 + i, t) for i, t in enumerate(odd)), (120, prose(1, 300))]


def test_groups_match_a_comparison_of_all_pairs(spark):
    rows = _rows()
    prints = {i: _fingerprint(t) for i, t in rows}
    expected = {i: (f"{prints[i]:016x}", group) for i, group in _groups(prints).items()}
    found = fingerprints.group_by_fingerprint(documents(spark, rows, "bits string, fingerprint string, node string, places string")).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in found} == expected
    assert len({group for _, group in expected.values()}) < len(rows) - 30


def test_any_four_places_hold_a_triple():
    assert len(fingerprints.TRIPLES) == 20
    assert all(any(set(t) <= set(places) for t in fingerprints.TRIPLES) for places in combinations(range(8), 4))


def _classes(seed: int) -> dict[int, int]:
    """Fingerprints in dense clusters: few bits of some centres are turned over."""
    draw, found = random.Random(seed), {}
    for centre in [draw.getrandbits(64) for _ in range(6)]:
        for _ in range(60):
            found[centre ^ sum(1 << bit for bit in draw.sample(range(64), draw.randint(0, 7)))] = None
    return {i: bits for i, bits in enumerate(found)}


def test_large_entries_are_compared_in_blocks(spark, monkeypatch):
    classes = _classes(1)
    expected = _groups(classes)
    rows = [(i, bits - (1 << 64) if bits >> 63 else bits) for i, bits in classes.items()]
    for entry_rows in (4096, 7):
        monkeypatch.setattr(fingerprints, "ENTRY_ROWS", entry_rows)
        links = [tuple(r) for r in fingerprints.fingerprint_links(spark.createDataFrame(rows, "doc_id long, bits long")).collect()]
        group = {i: i for i in classes}
        for _ in classes:
            for a, b in links:
                group[a] = group[b] = min(group[a], group[b])
        assert group == expected


def test_a_very_long_text_and_an_empty_table(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "VOTES", 1000)
    text = " ".join(prose(i, 500) for i in range(60))
    found = fingerprints.group_by_fingerprint(documents(spark, [(5, text), (4, text + " end")])).collect()
    assert {r["doc_id"]: r["fingerprint"] for r in found} == {5: f"{_fingerprint(text):016x}", 4: f"{_fingerprint(text + ' end'):016x}"}
    assert {r["component_id"] for r in found} == {4}
    assert fingerprints.group_by_fingerprint(documents(spark, [])).count() == 0
