"""Hard negatives against brute force.  All vectors are made up for the test."""

import math

import numpy as np
from pyspark.sql import functions as F

from millrace.llm import hard_negatives

SCHEMA = "vec_id LONG, embedding ARRAY<FLOAT>, label INT, row STRING, score STRING"


def brute_force(rows, every, positives=5, negatives=3):
    use = {i: (label, [math.floor(256 * float(x)) for x in v]) for i, v, label in rows
           if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = set()
    for a, (kind, q) in use.items():
        if a % every:
            continue
        scored = sorted((-dot(q, v), i, label) for i, (label, v) in use.items())
        for p, positive, _ in [r for r in scored if r[2] == kind and r[1] != a][:positives]:
            fits = [(s, i) for s, i, label in scored if label != kind and 50 * -p <= 100 * -s <= 95 * -p]
            out |= {(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(fits[:negatives], 1)}
    return out


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = []
    centres = rng.normal(size=(3, 20))
    for i in range(500):
        v = centres[i % 3] * (i % 7 > 1) + rng.normal(size=20) * (0.3 + i % 4)
        rows.append((i, (v / np.linalg.norm(v)).astype(np.float32).tolist(), i % 3))
    rows += [(600 + i, rows[10][1], i % 2) for i in range(40)]                     # equal vectors
    rows += [(700, None, 1), (701, rows[0][1], None), (702, [None] * 20, 1), (703, [float("nan")] * 20, 1), (704, [float("inf")] * 20, 1),
             (705, [], 1), (710, [0.0] * 20, 2), (None, rows[1][1], 1), (720, rows[3][1][:7], 0), (730, [-x for x in rows[4][1]], 9)]
    df = spark.createDataFrame([(*r, "x", "y") for r in [*rows, rows[20]]], SCHEMA).repartition(5)
    want = brute_force(rows, 10)
    assert len(want) > 300
    for block in (4096, 100):
        monkeypatch.setattr(hard_negatives, "BLOCK", block)
        got = [tuple(r) for r in hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect()]
        assert len(got) == len(want) and set(got) == want
    assert hard_negatives.mine_hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_scores_of_large_components_are_exact(spark):
    rows = [(i, [float(10**k * (i + 1)), 3.0, -float(i)], i % 2) for k in (0, 4, 6) for i in range(0, 12)]
    for k in range(3):
        some = rows[12 * k:12 * k + 12]
        got = hard_negatives.mine_hard_negatives(spark.createDataFrame([(*r, "", "") for r in some], SCHEMA), F.col("vec_id") % 3 == 0)
        assert {tuple(r) for r in got.collect()} == brute_force(some, 3)


def test_dimensions_left_out_of_the_index_lose_no_pair():
    rng = np.random.default_rng(1)
    x, q = (np.round(rng.normal(size=(n, 40)) * 30 / (1 + np.arange(40))) for n in (300, 20))
    scores = hard_negatives.PartialScores(q, x)
    full = (q @ x.T).astype(int)
    for share in (0.9, 0.5, 0.2, -1.0):
        a, r, s = scores.reaching(scores.most * share)
        assert set(zip(a.tolist(), r.tolist(), s.tolist())) == {(i, j, full[i, j]) for i, j in zip(*np.nonzero(full >= scores.most[:, None] * share))}
        assert share < 0.9 or scores.indexed.min() < 5
