import math
import random

import pytest
from pyspark.sql import functions as F

from daily_rollup.llm import hard_negatives, ranking

SCHEMA = "vec_id long, embedding array<float>, label int, score string, rank int, slot int, vector string"


def _vectors(spark, rows):
    return spark.createDataFrame([(*r, None, None, None, None) for r in rows], SCHEMA)


def _brute_force(rows):
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in sorted(rows, key=lambda r: r[0], reverse=True) if v and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    usable = {i: row for i, row in usable.items() if len(row[1]) == 8}
    expected = set()
    for anchor, (label, vector) in usable.items():
        if anchor % 10:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, (_, v) in usable.items() if i != anchor)
        for score, positive in [(-s, i) for s, i in scores if usable[i][0] == label][:5]:
            window = [(-s, i) for s, i in scores if usable[i][0] != label and 50 * score <= -100 * s <= 95 * score]
            expected |= {(anchor, positive, rank + 1, i, score, s) for rank, (s, i) in enumerate(window[:3])}
    return expected


def _rows():
    """Clustered vectors in eighths, so that many scores tie and all are exact in single precision."""
    draw = random.Random(2)
    centres = [[draw.randint(-6, 6) / 8 for _ in range(8)] for _ in range(5)]
    rows = [(i, [x + draw.randint(-2, 2) / 8 for x in draw.choice(centres)], draw.randrange(4)) for i in range(400)]
    rows += [(500 + i, rows[0][1], i % 2) for i in range(40)]
    odd = [(600, None, 1), (610, [1.0] * 8, None), (620, [None] * 8, 1), (630, [math.nan] * 8, 1), (640, [math.inf] * 8, 1), (650, [0.0] * 8, 1), (660, [1.0] * 3, 1), (670, [-9.0] * 8, 77), (680, [], 2)]
    return [*rows, *odd, rows[20]]


@pytest.mark.parametrize("anchor_rows,scores,exact", [(4096, 1 << 21, 1 << 53), (7, 300, 1)])
def test_negatives_match_a_comparison_of_all_rows(spark, monkeypatch, anchor_rows, scores, exact):
    monkeypatch.setattr(ranking, "QUERY_ROWS", anchor_rows)
    monkeypatch.setattr(hard_negatives, "SCORES", scores)
    monkeypatch.setattr(hard_negatives, "EXACT", exact)
    found = hard_negatives.mine_hard_negatives(_vectors(spark, _rows()), F.col("vec_id") % 10 == 0).collect()
    expected = _brute_force(_rows())
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 400


def test_without_rows_anchors_or_rivals_there_are_no_negatives(spark):
    every, none = F.lit(True), F.lit(False)
    assert hard_negatives.mine_hard_negatives(_vectors(spark, []), every).count() == 0
    assert hard_negatives.mine_hard_negatives(_vectors(spark, _rows()[:9]), none).count() == 0
    assert hard_negatives.mine_hard_negatives(_vectors(spark, [(i, [1.0, 2.0], 3) for i in range(5)]), every).count() == 0
