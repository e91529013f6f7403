import numpy as np
from pyspark.sql import functions as F

from daily_rollup.llm import neighbours, ranking


def _exact(vectors, queries, k):
    ids = np.array(sorted(vectors))
    rows = np.array([vectors[i] for i in ids])
    rows = rows / np.linalg.norm(rows, axis=1)[:, None]
    found = {}
    for q in queries:
        scores = (rows @ rows[np.searchsorted(ids, q)]).round(12)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
        found[q] = ids[order].tolist()
    return found


def test_recall_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 40)
    monkeypatch.setattr(ranking, "QUERY_ROWS", 7)
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 16))
    vectors = {i: (centres[i % 12] + 0.3 * draw.normal(size=16)).tolist() for i in range(1500)}
    vectors |= {2000 + i: vectors[50] for i in range(90)}  # many copies of one vector
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [1.0, None] * 8), (9004, [1.0]), (9050, []), (100, vectors[100])]
    clashing = "leaf string, leaves string, kind string, part string, score string, query_id string"
    table = spark.createDataFrame([(*row, *[None] * 6) for row in [*vectors.items(), *odd]], f"vec_id long, embedding array<double>, {clashing}")
    found = neighbours.nearest_vectors(table, F.col("vec_id") % 50 == 0, 5).collect()
    queries = [i for i in vectors if i % 50 == 0]
    exact, got = _exact(vectors, queries, 5), {q: [] for q in queries}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        got[r["query_id"]].append(r["vec_id"])
    assert set(got) == set(queries) and all(len(v) == 5 for v in got.values())
    assert got[50] == [2000, 2001, 2002, 2003, 2004]
    assert np.mean([len(set(got[q]) & set(exact[q])) / 5 for q in queries]) >= 0.9


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(50, [1.0, 0.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<double>")
    assert [tuple(r)[:3] for r in neighbours.nearest_vectors(table, F.col("vec_id") == 50, 5).collect()] == [(50, 1, 1)]
    assert neighbours.nearest_vectors(table.limit(0), F.col("vec_id") == 50, 5).count() == 0


def test_queries_in_small_leaves_get_all_their_rows(spark):
    draw = np.random.default_rng(3)
    directions = draw.normal(size=(11, 8)).tolist()
    vectors = [(i, directions[i % 10]) for i in range(1, 1000)] + [(5000, directions[10])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(table, F.col("vec_id").isin(50, 5000), 5).collect()
    assert sorted((r["query_id"], r["rank"]) for r in found) == [(q, rank) for q in (50, 5000) for rank in range(1, 6)]
