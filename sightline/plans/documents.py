"""Travel plans as nested documents for the plan page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators.joins import sized_broadcast
from sightline.operators.storage import kept
from sightline.plans.places import wide_place_table
from sightline.plans.routes import plan_settings, route_stops
from sightline.plans.trips import plan_title
from sightline.session import output_path
from sightline.sources.files import json_documents
from sightline.sources.tables import read_table


def days_of(stops: DataFrame, places: DataFrame) -> DataFrame:
    """Per plan and day: its stops in order and the district that most of them are in."""
    located = stops.select("plan_id", "day_no", "stop_no", "poi_id").join(
        places.select("poi_id", F.when(F.col("district_name") != "", F.col("district_name")).alias("area")),
        "poi_id", "left")
    # A day has a handful of stops, so its areas are counted inside the row.
    days = located.groupBy("plan_id", "day_no").agg(
        F.sort_array(F.collect_list(F.struct("stop_no", "poi_id")))["poi_id"].alias("poi_ids"),
        F.collect_list("area").alias("areas"))
    often = F.transform(F.array_distinct("areas"), lambda a: F.struct(
        (-F.size(F.filter("areas", lambda x: x == a))).alias("n"), a.alias("area")))
    return days.select("plan_id", "day_no", "poi_ids", F.array_min(often)["area"].alias("area"))


def documents_of(plans: DataFrame, days: DataFrame, guides: DataFrame) -> DataFrame:
    """One row per plan (plan_id, title, city, n_days) with all its days and its city's guide.

    Days without a stop are listed too. A day gets the guide's note on hotels
    if that note is about the day's area.
    """
    by_day = days.groupBy("plan_id").agg(F.map_from_entries(F.collect_list(
        F.struct("day_no", F.struct("poi_ids", "area")))).alias("by_day"))
    guides = guides.select(F.col("destination").alias("city"), "hotel", "traffic", "food", "tips")
    known = plans.join(by_day, "plan_id", "left").join(sized_broadcast(guides), "city", "left")

    def day(number):
        found = F.try_element_at("by_day", number)
        return F.struct(
            number.alias("day_no"), F.coalesce(found["poi_ids"], F.array().cast("array<bigint>")).alias("poi_ids"),
            found["area"].alias("area"),
            F.when(F.contains("hotel", found["area"]), F.col("hotel")).alias("lodging"))
    return known.select(
        "plan_id", "title", "city", F.transform(F.sequence(F.lit(1), "n_days"), day).alias("days"),
        "traffic", "food", "tips")


def plan_documents(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every travel plan as one JSON document with its days, their stops and the city's guide."""
    titles = read_table(spark, root, "travel_plans").select("plan_id", plan_title().alias("title"))
    settings = plan_settings(spark, root).select(
        "plan_id", F.col("plan_city").alias("city"), F.col("days").alias("n_days"))
    days = kept(days_of(route_stops(spark, root), wide_place_table(spark, root)))
    documents = documents_of(titles.join(settings, "plan_id"), days,
                             read_table(spark, root, "destination_guides"))
    return json_documents(documents, output_path(spark, "plan_documents", out_dir))
