"""Answers to travellers' requests, and the map export."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from sightline.plans import requests
from sightline.plans.places import wide_place_table
from sightline.plans.requests import request_by_algorithm
from sightline.sources.files import csv_exported

from conftest import data_root


def great_circle(lat1, lon1, lat2, lon2):
    """Kilometres between two points; 0 where one is unknown."""
    if any(math.isnan(x) for x in (lat1, lon1, lat2, lon2)):
        return 0.0
    a, b, c, d = map(math.radians, (lat1, lon1, lat2, lon2))
    half = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1, math.sqrt(half)))


def test_every_request_gets_eight_distinct_places(spark):
    root = data_root("sf0.01")
    rows = requests.request_recommendations(spark, root).collect()
    named = {r["plan_id"]: r["poi_id"] for r in requests.request_places(spark, root).collect()}
    by_plan = {}
    for r in rows:
        by_plan.setdefault(r["plan_id"], []).append(r)
    assert by_plan.keys() == named.keys()
    steps = ["similar", "city", "all"]
    for plan, mine in by_plan.items():
        mine.sort(key=lambda r: r["pos"])
        assert [r["pos"] for r in mine] == list(range(1, 9))
        found = [r["poi_id"] for r in mine]
        assert len(set(found)) == 8 and named[plan] not in found
        order = [steps.index(r["origin"]) for r in mine]
        assert order == sorted(order)


def test_texts_survive_the_csv_export(spark, scratch):
    # Invented names with everything that a CSV file could trip over.
    names = ['say "hi"', "a,b", "two\nlines", "two\r\nlines", " padded ", "back\\slash", "🌊", "", None]
    df = spark.createDataFrame(list(enumerate(names)), "id long, name string").coalesce(1)
    back = csv_exported(df, scratch + "/out")
    assert {r["id"]: r["name"] for r in back.collect()} == {
        i: name or None for i, name in enumerate(names)}
    first = spark.read.format("binaryFile").load(scratch + "/out/*.csv").select(
        F.hex(F.substring("content", 1, 3))).first()[0]
    assert first == "EFBBBF"


def test_every_algorithm_answers_requests(spark):
    root = data_root("sf0.01")
    lists = {}
    for r in request_by_algorithm(spark, root).collect():
        lists.setdefault((r["plan_id"], r["algorithm"]), []).append(r)
    assert {a for _, a in lists} == {"als", "content", "geo", "rule"}
    named = {r["plan_id"]: r["poi_id"] for r in requests.request_places(spark, root).collect()}
    for (plan, algorithm), rows in lists.items():
        rows.sort(key=lambda r: r["pos"])
        assert [r["pos"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 8
        assert algorithm == "als" or named[plan] not in {r["poi_id"] for r in rows}
        assert [r["score"] for r in rows] == sorted((r["score"] for r in rows), reverse=True)
