"""Refreshes that break off or find nothing new, and reports built from several sources."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sightline.plans import search, visitors
from sightline.sources.tables import read_table

from conftest import data_root

SMALL = data_root("sf0.001")


def test_word_cloud_weighs_its_sources_alike(spark):
    comments = [r for r in read_table(spark, SMALL, "poi_comments").collect() if (r["content"] or "").strip(" ")]
    newest = sorted(comments, key=lambda r: (r["created_at"], r["comment_id"]))[-visitors.NEWEST_COMMENTS:]
    words = {r["word"].strip(" ") for r in read_table(spark, SMALL, "theme_words").collect()} - {""}
    sources = [Counter({r["preference"]: r["user_count"] for r in visitors.preference_portrait(spark, SMALL).collect()}),
               Counter({(r["city_name"] or "").strip(): r["user_count"] for r in visitors.tourist_cities(spark, SMALL).collect()}),
               Counter(w for r in newest for w in words if w in r["content"]), Counter()]
    tokens = Counter(t for r in newest for t in set(re.split(r"[\W_]+", r["content"])) if len(t) > 1)
    sources[3].update({t: n for t, n in tokens.items() if n <= 60})
    want = Counter()
    for source in sources:
        for term, n in source.items():
            want[term] += 1000 * n / sum(source.values())
    want.pop("", None)
    got = visitors.word_cloud(spark, SMALL).collect()
    assert len(got) == min(36, len(want)) and got[0]["display_weight"] == 100
    for r, (_, weight) in zip(got, want.most_common()):
        assert r["weight"] == pytest.approx(weight, abs=0.001) == pytest.approx(want[r["term"]], abs=0.001)


def test_themes_come_from_the_word_list(spark):
    # Invented places and words.
    places = spark.createDataFrame(
        [("A", i, text, 1.0 * i, 1, "P", "R", None, None, None, 30.0, 120.0) for i, text in enumerate(
            ["blue lake", "lake mall mall2", "tower"])] + [("B", 9, "tower", 1.0, 1, "P", "R", None, None, None, 30.0, 120.0)],
        "city_name string, poi_id long, poi_name string, heat_score double, comment_count int, province string, "
        "region_name string, tag_list string, short_feature string, sight_level string, latitude double, longitude double")
    words = spark.createDataFrame([(1, "theme", "water", "lake", 1), (2, "theme", "water", "mall", -1),
                                   (3, "theme", "water", "mall2", -1), (4, "preference", "x", "tower", 1)],
                                  "word_id long, kind string, topic string, word string, effect int")
    got = {(r["city_name"], r["theme"], r["poi_id"], r["fallback"]) for r in search.theme_places_of(places, words).collect()}
    assert got == {("A", "water", 0, False), ("B", "water", 9, True)}
