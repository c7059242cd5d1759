from __future__ import annotations

import numpy as np

from quayside.llm.prefix_forest import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def exact(ids, vectors, queries, count):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    out = {}
    for q in queries:
        scores = (unit * unit[ids == q]).sum(1)
        order = [i for i in np.lexsort((ids, -scores.round(12))) if ids[i] != q][:count]
        out[int(q)] = [int(ids[i]) for i in order]
    return out


def test_recall_on_spread_out_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(6000, 64)) + 0.5 * rng.normal(size=(6, 64))[rng.integers(0, 6, 6000)]).astype("f4")
    df = spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(vectors)], SCHEMA).repartition(4)
    found = {}
    for row in nearest_neighbours(df, df.filter("vec_id % 50 = 0"), 5).collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
    truth = exact(np.arange(6000), vectors.astype(float), np.arange(0, 6000, 50), 5)
    assert found.keys() == truth.keys() and all(len(f) == 5 for f in found.values())
    assert np.mean([len({*found[q]} & {*truth[q]}) / 5 for q in truth]) >= 0.9


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [1.0, 1.0]), (3, [0.0, 0.0]), (4, None), (5, [1.0, None]),
            (6, [float("nan"), 1.0]), (7, [float("inf"), 1.0]), (8, []), (9, [1.0, 0.0, 0.0]), (10, [1.0, 0.0])]
    df = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    found = nearest_neighbours(df, df, 2).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [
        (0, 1), (0, 10), (1, 0), (1, 10), (2, 0), (2, 1), (10, 0), (10, 1)]
    assert abs(found[4].score - 0.5 ** 0.5) < 1e-12
    assert nearest_neighbours(df.limit(0), df, 2).count() == 0


def test_blocks_are_not_broadcast(spark, capsys):
    df = spark.createDataFrame([(i, [1.0, i + 1.0], "") for i in range(20)], SCHEMA)
    nearest_neighbours(df, df, 2).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
