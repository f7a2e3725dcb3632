"""Exact median pooling by ranking, against a per-banner median in Python."""

from __future__ import annotations

import random
import statistics

from adlens.operators import pooling

SCHEMA = "monthly_campaign_id bigint, banner_name string, features array<double>"


def python_medians(rows, dim):
    groups = {}
    for campaign, banner, features in rows:
        groups.setdefault((campaign, banner), []).append(features)
    out = {}
    for key, vectors in groups.items():
        medians = []
        for i in range(dim):
            seen = [v[i] for v in vectors if v is not None and i < len(v) and v[i] is not None]
            medians.append(statistics.median(seen) if seen else None)
        out[key] = medians
    return out


def test_median_pool_matches_python_with_a_hot_banner(spark):
    rng = random.Random(7)
    rows = []
    # One banner holds most frames, so its values span many sorted partitions.
    for _ in range(3000):
        rows.append((1, "hot", [rng.choice([0.5, 1.0, 2.0, rng.random()]) for _ in range(3)]))
    rows += [
        (1, "even", [1.0, 4.0, None]),
        (1, "even", [3.0, 2.0, None]),
        (2, "odd", [5.0, 5.0, 7.0]),
        (2, "odd", [1.0, 5.0, None]),
        (2, "odd", [9.0, 5.0, 8.0]),
        (None, "no campaign", [2.0, 6.0, 1.0]),
        (None, "no campaign", [4.0, 0.0, 3.0]),
        (3, None, [1.5]),
        (3, "empty", None),
        (4, "all null", [None, None, None]),
    ]
    frames = spark.createDataFrame(rows, SCHEMA).repartition(8)
    got = {
        (r.monthly_campaign_id, r.banner_name): [r[f"feature{i}"] for i in range(3)]
        for r in pooling.pool(frames, 3, "median").collect()
    }
    assert got == python_medians(rows, 3)
