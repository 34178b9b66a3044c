"""Hit rates of the recommendation lists against hand-made steps."""

from __future__ import annotations

from datetime import datetime

import pytest

from sightline.plans.hit_rate import hit_rates, next_places, recommender_hit_rate

from conftest import data_root


def test_steps_and_rates(spark):
    # Made-up events: (user, place, day, rating); a rating of None marks a favourite.
    events = [(1, 10, 3, None), (1, 11, 1, 5), (1, 11, 9, None), (1, 12, 3, 4), (2, 11, 1, None),
              (2, 10, 2, 3), (2, 13, 1, 0), (0, 10, 1, None), (0, 11, 2, None)]
    table = lambda rows: spark.createDataFrame(
        [(u, p, datetime(2024, 1, d), r) for u, p, d, r in rows],
        "user_id long, poi_id long, created_at timestamp, rating int")
    steps = next_places(table([e for e in events if e[3] is None]),
                        table([e for e in events if e[3] is not None]))
    assert {tuple(r) for r in steps.collect()} == {(11, 10, 2), (10, 12, 1)}
    lists = spark.createDataFrame([("x", 11, 9, 1), ("x", 11, 10, 2), ("x", 10, 11, 1), ("y", 10, 12, 1)],
                                  "list_name string, a long, b long, rank int")
    rates = {r[0]: tuple(r)[1:] for r in hit_rates(steps, lists, ["x", "y", "z"]).collect()}
    assert rates["x"] == (3, 2, pytest.approx(2 / 3), pytest.approx(1 / 3))
    assert rates["y"] == (1, 1, 1.0, 1.0) and rates["z"] == (0, 0, None, None)


def test_all_six_lists_are_tested(spark):
    rows = recommender_hit_rate(spark, data_root("sf0.001")).collect()
    assert len(rows) == 6 and all(0 <= r["hits"] <= r["steps"] for r in rows)
