"""Recommendation lists against scoring every pair."""

from __future__ import annotations

import pytest
from sightline.plans.features import place_scores
from sightline.plans.places import wide_place_table

from conftest import data_root


def test_province_ranks_need_no_task_per_province(spark):
    scores = place_scores(spark, data_root("sf0.01"))
    assert "Window" not in scores._jdf.queryExecution().executedPlan().toString()
    rows = [r for r in scores.collect() if r["province"] is not None]
    for province in {r["province"] for r in rows}:
        mine = sorted((r for r in rows if r["province"] == province),
                      key=lambda r: (-r["composite_score"], r["poi_id"]))
        assert [r["province_rank"] for r in mine] == list(range(1, len(mine) + 1))
