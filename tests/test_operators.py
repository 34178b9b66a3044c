"""Operators against brute-force answers on rows built here.

The point sets are made up for the test: one hot group holding most rows,
duplicate coordinates, a group of one, and rows without tags.
"""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from sightline.operators.neighbours import nearest_in_group
from sightline.operators.similarity import tag_jaccard_top
from sightline.operators.topk import rank_all


def test_rank_all_matches_a_sort(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice([None, 1.0, 2.0, 3.0]), rnd.choice(["b", "a", None])) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, v double, s string").repartition(7)
    got = rank_all(df, [F.col("v").desc_nulls_last(), F.col("s").asc_nulls_last(), F.asc("id")], "r")
    got = {r["id"]: r["r"] for r in got.collect()}

    def key(t):
        return (t[1] is None, -(t[1] or 0), t[2] is None, t[2] or "", t[0])
    want = {t[0]: i + 1 for i, t in enumerate(sorted(rows, key=key))}
    assert got == want


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2)
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_in_group_matches_brute_force(spark):
    rnd = random.Random(11)
    pts = []
    for i in range(700):  # hot group, clustered around two centres, some duplicates
        c = (30.0, 120.0) if i % 2 else (30.4, 120.5)
        lat, lon = c[0] + rnd.gauss(0, 0.05), c[1] + rnd.gauss(0, 0.05)
        pts.append(("hot", i, round(lat, 3), round(lon, 3)))
    pts += [("small", 1000 + i, 40.0 + rnd.random(), 116.0 + rnd.random()) for i in range(12)]
    pts += [("alone", 2000, 25.0, 110.0)]
    pts += [("hot", 3000 + i, 30.2, 120.2) for i in range(40)]  # many places on one spot
    pts += [("hot", 4000, 35.0, 125.0)]  # a far-off outlier
    df = spark.createDataFrame(pts, "g string, id long, lat double, lon double")
    got = {}
    for r in nearest_in_group(df, "g", "id", 8).collect():
        got.setdefault(r["s_key"], []).append((r["rank"], r["t_key"], r["distance_km"]))
    for g, i, lat, lon in pts:
        others = [(round(_haversine((lat, lon), (b[2], b[3])), 9), b[1]) for b in pts if b[0] == g and b[1] != i]
        want = sorted(others)[:8]
        mine = sorted(got.get(i, []))
        assert [t for _, t, _ in mine] == [t for _, t in want], i
        assert all(math.isclose(d, w[0], abs_tol=1e-8) for (_, _, d), w in zip(mine, want))


def test_tag_jaccard_top_matches_brute_force(spark):
    rnd = random.Random(5)
    vocab = ["夜游", "古镇", "公园", "博物馆", "温泉", "乐园"]
    rows = [("hot", i, rnd.sample(vocab, rnd.randint(0, 3))) for i in range(300)]
    rows += [("cold", 900 + i, rnd.sample(vocab, 2)) for i in range(5)] + [(None, 999, ["夜游"])]
    df = spark.createDataFrame(rows, "g string, id long, tags array<string>")
    got = {}
    for r in tag_jaccard_top(df, "g", "id", "tags", 8).collect():
        got.setdefault(r["s_key"], []).append((r["rank"], r["t_key"], r["jaccard"], r["shared"]))
    for g, i, tags in rows:
        if g is None or not tags:
            assert i not in got
            continue
        cand = []
        for g2, j, t2 in rows:
            common = set(tags) & set(t2)
            if g2 == g and j != i and common:
                cand.append((-len(common) / len(set(tags) | set(t2)), j, "、".join(sorted(common)[:6])))
        want = sorted(cand)[:8]
        mine = sorted(got.get(i, []))
        assert [(t, s) for _, t, _, s in mine] == [(j, s) for _, j, s in want]
