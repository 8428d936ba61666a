"""Vector operators against brute force on small invented vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from rosterlab.llm import near_vectors, neighbours
from rosterlab.llm.storage import written

ROWS = "vec_id long, embedding array<float>, label int"


def _vectors(spark, count=600, width=16):
    rng = np.random.default_rng(4)
    data = rng.normal(size=(count, width))
    data[count // 2 :] = data[rng.integers(0, 20, count - count // 2)] + rng.normal(scale=0.12, size=(count - count // 2, width))
    data = data.astype(np.float32)
    rows = [(n, v.tolist(), n % 3) for n, v in enumerate(data)]
    nan, none = [float("nan")] * width, [None] * width
    odd = [(101000, None, 1), (101020, [0.0] * width, 1), (101040, nan, 1), (101060, none, 1), (0, data[0].tolist(), 0), (101080, data[0].tolist(), None)]
    return spark.createDataFrame(rows + odd, ROWS), data.astype(float)


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CELL_ROWS", 60)
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", 20)
    rows, data = _vectors(spark)
    found = {r.vec_id: r for r in near_vectors.similar_vectors(rows).collect()}
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    label = np.arange(len(data)) % 3
    links = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    group = np.arange(len(data))
    while True:
        new = np.where(links, group, len(data)).min(1)
        if (new == group).all():
            break
        group = new
    assert [found[n].n_links for n in range(len(data))] == (links.sum(1) - 1).tolist()
    assert [found[n].component_id for n in range(len(data))] == group.tolist()
    assert all(found[n].n_links == 0 and found[n].kept for n in (101000, 101020, 101040, 101060, 101080))
    assert near_vectors.similar_vectors(rows.limit(0)).count() == 0


def test_recall_of_nearest_vectors(spark):
    rows, data = _vectors(spark, 3000)
    found = neighbours.nearest_vectors(rows, rows.filter("vec_id % 20 = 0"), nearest=10).collect()
    got = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = total = 0
    for query in range(0, 3000, 20):
        scores = data @ data[query]
        scores[query] = -np.inf
        best = set(np.argsort(-scores, kind="stable")[:10].tolist())
        hits, total = hits + len(best & {n for n, _ in got[query]}), total + 10
        assert all(n >= len(data) or np.isclose(s, scores[n]) for n, s in got[query])
        assert [s for _, s in got[query]] == sorted((s for _, s in got[query]), reverse=True)
    assert hits / total >= 0.9
    assert not {101000, 101020, 101040, 101060} & set(got)
    assert neighbours.nearest_vectors(rows.limit(0), rows.limit(0)).count() == 0


def test_few_candidates_are_all_found(spark):
    rnd = np.random.default_rng(12)
    vectors = rnd.normal(size=(15, 8))
    vectors[3] = vectors[4]  # a tie for every query
    rows = spark.createDataFrame([(n, v.tolist(), "x") for n, v in enumerate(vectors)], "vec_id long, embedding array<double>, score string")
    found = {}
    for r in neighbours.nearest_vectors(rows, rows).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id))
    for query, vector in enumerate(vectors):
        order = sorted((n for n in range(15) if n != query), key=lambda n: (-float(np.round(vector @ vectors[n], 12)), n))
        assert [n for _, n in sorted(found[query])] == order


def test_queries_visit_fewer_cells_of_clustered_vectors():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(50, 32))
    rows = np.repeat(centres, 80, axis=0) + 0.1 * rng.normal(size=(4000, 32))
    longest = np.sqrt((rows**2).sum(1)).max()
    shares = []
    for per_table in (3, 5):
        hashing = neighbours.ProbingHash(32, longest, 0.7, per_table)
        cells = hashing.cells(rows)
        held = np.bincount(cells, minlength=hashing.buckets**neighbours.TABLES)
        assert hashing.probes(rows[:5], held, len(rows)).dot(held).tolist() == [len(rows)] * 5
        visited = hashing.probes(rows[::40], held, 21)
        assert (visited @ held >= 21).all()
        shares.append((visited @ held).mean() / len(rows))
    assert shares[1] < shares[0] < 1


def test_links_do_not_depend_on_the_number_of_cells(spark, monkeypatch):
    rows, _ = _vectors(spark)
    found = []
    for rows_per_cell, most in ((20, 3), (20, 1024)):
        monkeypatch.setattr(near_vectors, "CELL_ROWS", rows_per_cell)
        monkeypatch.setattr(near_vectors, "MOST_CELLS", most)
        found.append(sorted(map(tuple, near_vectors.similar_vectors(rows).collect())))
    assert found[0] == found[1] and any(links for _, links, _, _ in found[0])


def test_each_vector_is_stored_once_however_many_cells_there_are(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CELL_ROWS", 10)
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", 20)
    stored = []

    def noted(df):
        stored.append(written(df))
        return stored[-1]

    monkeypatch.setattr(near_vectors, "written", noted)
    rng = np.random.default_rng(8)
    rows = spark.createDataFrame([(n, v.tolist(), n % 2) for n, v in enumerate(rng.normal(size=(400, 16)))], ROWS)
    near_vectors.similar_vectors(rows).count()
    held = [df.select(F.sum(F.size("items"))).first()[0] for df in stored if "items" in df.columns]
    assert held == [400]
