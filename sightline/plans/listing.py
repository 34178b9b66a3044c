"""Listing views: mode-sorted lists, quick picks, scatter points, forecast peaks, outlooks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.scores import composite_score
from sightline.operators.topk import rank_all, top_n, top_n_per_group
from sightline.plans.flow import city_flow_stats, stored_series
from sightline.plans.forecast import city_forecast_of, place_forecast
from sightline.plans.places import wide_place_table


def _z(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("double")


def mode_orders() -> dict[str, list[Column]]:
    """Listing orders by mode; missing numbers count as 0, ties end on poi_id."""
    s, h, c, p = _z("comment_score"), _z("heat_score"), _z("comment_count"), _z("price")
    return {
        "balanced": [composite_score().desc(), F.asc("poi_id")],
        "rating": [s.desc(), h.desc(), c.desc(), F.asc("poi_id")],
        "hot": [h.desc(), c.desc(), s.desc(), F.asc("poi_id")],
        "review": [c.desc(), s.desc(), h.desc(), F.asc("poi_id")],
        "budget": [p.asc(), s.desc(), h.desc(), F.asc("poi_id")],
    }


def listing_by_mode(spark: SparkSession, root: str) -> DataFrame:
    """Every place's position in each of the five listing orders.

    Each mode is its own distributed sort (no single-partition window).
    """
    w = wide_place_table(spark, root).select(
        "poi_id", "poi_name", "city_name", "price", "comment_score", "comment_count", "heat_score")
    parts = [rank_all(w, order, "mode_rank").select(F.lit(mode).alias("mode"), "mode_rank",
                                                    "poi_id", "poi_name")
             for mode, order in mode_orders().items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Quick picks in priority order: title and the listing mode it comes from.
PICKS = [("综合首选", "balanced"), ("评分首选", "rating"), ("人气首选", "hot"), ("低价首选", "budget")]
FILL_TITLE = "其他好去处"
PICK_COUNT = 3


def unique_picks(spark: SparkSession, root: str) -> DataFrame:
    """Three distinct quick picks: best balanced, best rated, hottest, cheapest, then fill.

    Each candidate is a global top-1 (or the listing head for the fill), so
    at most seven rows meet in the final ordering.
    """
    w = wide_place_table(spark, root)
    orders = mode_orders()
    cands = [top_n(w, orders[mode], 1, "_r").select(
        F.lit(i).alias("priority"), F.lit(title).alias("title"), "poi_id", "poi_name")
        for i, (title, mode) in enumerate(PICKS)]
    fill = top_n(w, [F.col("heat_score").desc_nulls_last(), F.col("comment_count").desc_nulls_last(),
                     F.col("poi_name").asc_nulls_last(), F.asc("poi_id")], PICK_COUNT, "_r").select(
        (F.col("_r") + len(PICKS)).alias("priority"), F.lit(FILL_TITLE).alias("title"),
        "poi_id", "poi_name")
    allc = cands[0]
    for c in cands[1:] + [fill]:
        allc = allc.unionByName(c)
    first = allc.groupBy("poi_id").agg(F.min_by(F.struct("priority", "title", "poi_name"),
                                                F.col("priority")).alias("f"))
    return top_n(first.select("poi_id", "f.*"), [F.asc("priority")], PICK_COUNT, "pick_no").select(
        "pick_no", "title", "poi_id", "poi_name")


def scatter_top80(spark: SparkSession, root: str) -> DataFrame:
    """The 80 most-reviewed places as price/score/heat points (values clamped for plotting)."""
    w = wide_place_table(spark, root)
    top = top_n(w, [F.col("comment_count").desc_nulls_last(), F.asc("poi_id")], 80, "point_no")
    return top.select("point_no", "poi_id", "poi_name",
                      F.greatest(F.lit(0.0), _z("price")).alias("price_value"),
                      F.greatest(F.lit(0.0), _z("comment_score")).alias("score_value"),
                      F.greatest(F.lit(1.0), _z("heat_score")).alias("heat_value"),
                      "comment_count")


def forecast_peaks(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest place-day forecasts overall and each city-day's largest twelve."""
    rows = place_forecast(stored_series(spark, root))
    overall = top_n(rows, [F.desc("forecast_flow"), F.asc("poi_id"), F.asc("forecast_date")],
                    10, "peak_rank").select(F.lit("overall").alias("scope"), "peak_rank", "poi_id",
                                            "poi_name", "city_name", "forecast_date", "forecast_flow")
    per_day = top_n_per_group(rows, ["city_name", "forecast_date"],
                              [F.desc("forecast_flow"), F.asc("poi_id")], 12, "peak_rank").select(
        F.lit("city_day").alias("scope"), "peak_rank", "poi_id", "poi_name", "city_name",
        "forecast_date", "forecast_flow")
    return overall.unionByName(per_day)


# Lowest ratio of a strong and of a noticeable effect on a city's flow.
HOLIDAY_EFFECT = (1.4, 1.1)
RAIN_EFFECT = (0.5, 0.25)


def effect_tier(ratio: str, bounds: tuple[float, float]) -> Column:
    """强 (strong), 中 (noticeable) or 弱 (weak); a city without the ratio is weak."""
    strong, noticeable = bounds
    return F.when(F.col(ratio) >= strong, "强").when(F.col(ratio) >= noticeable, "中").otherwise("弱")


def city_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Per city over its forecast days: mean temperature, rain and flow, impact tiers."""
    series = stored_series(spark, root)
    cities = city_forecast_of(place_forecast(series))
    stats = city_flow_stats(series).select("city_name", "holiday_lift_ratio", "rain_drop_ratio")
    out = cities.groupBy("city_name").agg(
        F.round(F.avg("avg_temperature"), 1).alias("avg_temperature"),
        F.round(F.avg("avg_precipitation"), 1).alias("avg_precipitation"),
        F.round(F.avg("forecast_flow"), 0).cast("long").alias("avg_forecast_flow"))
    return out.join(stats, "city_name", "left").select(
        "city_name", "avg_temperature", "avg_precipitation", "avg_forecast_flow",
        effect_tier("holiday_lift_ratio", HOLIDAY_EFFECT).alias("holiday_tier"),
        effect_tier("rain_drop_ratio", RAIN_EFFECT).alias("rain_tier"))


LOCATION_PLACES = 50


def location_options(spark: SparkSession, root: str) -> DataFrame:
    """Province → city → place cascade: per city its 50 hottest place names.

    The per-city limit is applied before gathering the names, so a city's
    list is bounded whatever its size.
    """
    w = wide_place_table(spark, root).where(
        F.col("province").isNotNull() & F.col("city_name").isNotNull()
        & (F.trim("city_name") != ""))
    top = top_n_per_group(w, ["province", "city_name"], [
        F.col("heat_score").desc_nulls_last(), F.asc("poi_id")], LOCATION_PLACES, "_r")
    return top.groupBy("province", "city_name").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_r", "poi_name"))),
                    lambda s: s["poi_name"]).alias("places"))


HEAVY_RAIN_MM = 10
CROWDED_HEAT = 7


def place_visit_advice(spark: SparkSession, root: str) -> DataFrame:
    """Per forecast place: when to go, what to do about rain, and whom it suits.

    Rain is the heaviest of the coming week at the place.
    """
    rain = place_forecast(stored_series(spark, root)).groupBy("poi_id").agg(
        F.max("precipitation").alias("max_forecast_rain"))
    places = wide_place_table(spark, root).select(
        "poi_id", "city_name", "heat_score", "is_kid", "is_night_tour", "is_free",
        F.coalesce("tag_list", F.lit("")).contains("馆").alias("indoor"))
    night, wet = F.col("is_night_tour") == 1, F.col("max_forecast_rain") >= HEAVY_RAIN_MM
    return rain.join(places, "poi_id").select(
        "poi_id", "city_name", "max_forecast_rain",
        F.when(night, "天黑后去").when(F.col("heat_score") >= CROWDED_HEAT, "开门就去")
        .otherwise("全天可去").alias("visit_window"),
        F.when(wet & F.col("indoor"), "室内参观").when(wet, "改天再去")
        .when(F.col("max_forecast_rain") > 0, "带伞").otherwise("无需准备").alias("rain_plan"),
        F.when(F.col("is_kid") == 1, "带孩子的家庭").when(night, "晚上出门的人")
        .when(F.col("is_free") == 1, "预算少的人").otherwise("所有人").alias("audience"))


SUGGESTIONS = 12


def search_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """The 12 best distinct place names that the standing keyword finds.

    A name stands where its best hit does; repeated names are merged first, so
    they never crowd others out.
    """
    from sightline.plans.search import SEARCH_KEYWORD, hit_order, keyword_hits
    hits = keyword_hits(wide_place_table(spark, root), SEARCH_KEYWORD)
    coldest = F.coalesce(-F.col("heat_score"), F.lit(float("inf")))
    best = hits.groupBy("poi_name").agg(
        F.min(F.struct("tier", coldest.alias("cold"), "poi_id", "heat_score")).alias("hit"))
    return top_n(best.select("poi_name", "hit.*"), hit_order(), SUGGESTIONS, "suggestion_no").select(
        "suggestion_no", "poi_name", "poi_id")
