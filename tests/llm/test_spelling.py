import random
import re
from collections import Counter

from daily_rollup.llm import spelling
from tests.llm.builders import documents


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i:] == b[i + 1 :] if len(a) < len(b) else a[i + 1 :] == b[i + 1 :])


def _brute_force(texts):
    runs = [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for t in texts for w in re.findall(spelling.LETTERS, t or "")]
    counts = {w: n for w, n in Counter(runs).items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in best.items() if counts[v] >= 5 * counts[w]}
    result = {}
    for word in counts:
        root = word
        while root in form:
            root = form[root]
        result[word] = (form.get(word), root, counts[word], len(near[word]), counts.get(form.get(word)))
    return result


def _texts():
    """Made-up words over few letters, so that many are one edit apart, and slips of frequent words."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcé", k=draw.randint(6, 8))) for _ in range(400)]
    texts = [" ".join([w] * draw.choice([5, 6, 30, 160, 900])) for w in words]
    texts += ["Station, station; STATION " * 60, "statiom " * 5, "ststion\n" * 7, "Élan élan " * 9, "aaaaaa-" * 8, "aaaaaaa " * 50, "aaaaaaaa " * 300]
    return [*texts, texts[0], None, "", "12 + 3", "short words only here"]


def test_variants_match_a_comparison_of_all_words(spark):
    texts = _texts()
    found = spelling.spelling_variants(documents(spark, list(enumerate(texts)), "word string, n string, near string, run string")).collect()
    expected = _brute_force(texts)
    assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in found} == expected
    assert len(found) == len(expected)
    assert expected["aaaaaa"][:2] == ("aaaaaaa", "aaaaaaaa") and expected["statiom"][0] == "station"


def test_pivots_share_no_letter_and_are_rarest_together():
    assert spelling.pivots([(0, 5), (1, 1), (2, 5)]) == [0, 2]
    assert spelling.pivots([(0, 9), (3, 2), (4, 1), (6, 3)]) == [4, 6]


def test_a_very_long_text_and_an_empty_table(spark):
    found = spelling.spelling_variants(documents(spark, [(1, "weather " * 300_000 + "wether " * 6)])).collect()
    assert {r["word"]: (r["root"], r["n"]) for r in found} == {"weather": ("weather", 300_000), "wether": ("weather", 6)}
    assert spelling.spelling_variants(documents(spark, [])).count() == 0
