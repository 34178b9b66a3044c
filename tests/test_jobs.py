"""Invariants of jobs whose exact output is not fixed: models, sketches, routes."""

from __future__ import annotations

import json
import math
from pyspark.sql import functions as F

from sightline.plans import flow_model, rankings, refresh, routes
from sightline.plans import visitors
from sightline.plans.places import wide_place_table
from sightline.plans.reference_sql import reference_sql

from conftest import data_root

SMALL = data_root("sf0.01")


def test_commenters_approx_within_five_percent(spark, duck):
    got = {r["city_name"]: r for r in visitors.commenters_per_city_approx(spark, SMALL).collect()}
    want = duck(SMALL).execute("SELECT city_name, count(*), count(DISTINCT user_id) FROM poi_comments "
                              "GROUP BY city_name").fetchall()
    assert len(got) == len(want)
    for city, n, users in want:
        assert got[city]["comment_count"] == n
        assert abs(got[city]["approx_users"] - users) <= 0.05 * users


def test_flow_models_pick_lower_test_error(spark):
    t = flow_model.flow_model_tuning(spark, SMALL).collect()
    tests = [r for r in t if r["phase"] == "test"]
    chosen = [r for r in tests if r["chosen"]]
    assert len(tests) == 2 and len(chosen) == 1
    assert chosen[0]["rmse"] == min(r["rmse"] for r in tests)
    assert len([r for r in t if r["phase"] == "valid"]) == 4


def test_routes_respect_days_and_tag_caps(spark):
    stops = routes.route_planning(spark, SMALL)
    settings = routes.plan_settings(spark, SMALL)
    per_plan = stops.groupBy("plan_id").agg(F.count("*").alias("n"),
                                            F.count_distinct("poi_id").alias("d"),
                                            F.max("day_no").alias("last_day"))
    j = per_plan.join(settings, "plan_id")
    assert j.where(F.col("n") != F.col("d")).count() == 0
    assert j.where(F.col("n") > F.col("target")).count() == 0
    assert j.where(F.col("last_day") > F.col("days")).count() == 0
    spent = stops.groupBy("plan_id").agg(F.sum("price").alias("spent")).join(settings, "plan_id")
    assert spent.where(F.col("spent") > F.col("ticket_limit") + 1e-6).count() == 0
    tags = stops.groupBy("plan_id", "main_tag").count().join(settings, "plan_id")
    assert tags.where(F.col("count") > F.col("tag_limit")).count() == 0
    items = routes.plan_flatten(spark, SMALL)
    assert items.where(~F.col("item_time").rlike("^[0-2][0-9]:[0-5][0-9]$")).count() == 0


def test_result_tables_audit(spark, scratch):
    audit = {r["table_name"]: r["row_count"]
             for r in refresh.poi_result_tables(spark, SMALL, scratch).collect()}
    assert len(audit) == 21
    n = wide_place_table(spark, SMALL).count()
    assert audit["filter_listing"] == n and audit["hot_top100"] == min(100, n)


def test_result_load_infers_types(spark, scratch):
    types = {(r[0], r[1]): r[2] for r in refresh.result_load_typed(spark, SMALL, scratch).collect()}
    assert types[("city_dashboard", "poi_count")] == "bigint"
    assert types[("city_dashboard", "avg_price")] in ("double", "bigint")
    assert types[("hot_top100", "poi_name")] == types[("filter_listing", "short_feature")] == "string"


def test_overview_payload_is_json(spark, duck):
    payload = json.loads(rankings.overview_document_of(wide_place_table(spark, SMALL))
                         .first()["payload"])
    want = json.loads(duck(SMALL).execute(reference_sql("overview_document")).fetchone()[0])
    assert payload.keys() == want.keys()
    assert all(math.isclose(payload[k], want[k]) for k in want)


def test_plan_budget_breakdown_adds_up(spark):
    items = routes.plan_flatten(spark, SMALL)
    want = {r[0]: r[1] for r in items.groupBy("plan_id").agg(
        F.sum(F.coalesce("estimate", F.lit(0.0)))).collect()}
    got = routes.plan_budget_breakdown(spark, SMALL).collect()
    assert len(got) == len(want)
    for r in got:
        parts = sum((r[f"{k}_total"] or 0.0) for k in ("ticket", "meal", "transport", "hotel"))
        assert abs(parts - want[r["plan_id"]]) < 0.05
        assert abs(r["estimated_total"] - parts) < 0.05


def test_plan_day_areas_one_per_day(spark):
    areas = routes.plan_day_areas(spark, SMALL)
    days = routes.route_planning(spark, SMALL).select("plan_id", "day_no").distinct()
    assert areas.count() == days.count()
    assert areas.where(F.col("area").isNull() | (F.col("stops_in_area") < 1)).count() == 0


def test_theme_places_have_no_cut(spark):
    from sightline.plans import search
    ranks = search.theme_places(spark, data_root("sf0.1")).groupBy("city_name", "theme").agg(
        {"theme_rank": "max", "poi_id": "count"}).collect()
    assert all(r["max(theme_rank)"] == r["count(poi_id)"] for r in ranks)
    assert max(r["count(poi_id)"] for r in ranks) > 30
