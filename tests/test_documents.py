"""Plan documents: nested days, areas and guide notes."""

from __future__ import annotations

from pyspark.sql import functions as F

from sightline.plans import documents
from sightline.plans.routes import route_stops
from sightline.sources.files import json_documents

from conftest import data_root


def test_days_areas_and_lodging(spark, scratch):
    # Made-up plans; texts hold everything that a JSON file could trip over.
    odd = 'say "hi"\r\nback\\slash  🌊'
    stops = spark.createDataFrame(
        [(1, 1, 2, 11), (1, 1, 1, 12), (1, 1, 3, 13), (1, 3, 1, 14), (2, 1, 1, 15)],
        "plan_id long, day_no int, stop_no int, poi_id long")
    places = spark.createDataFrame(
        [(11, "b"), (12, "a"), (13, ""), (14, "hill"), (15, None)], "poi_id long, district_name string")
    plans = spark.createDataFrame([(1, odd, "X", 3), (2, "t", "Y", 1), (3, None, None, 1)],
                                  "plan_id long, title string, city string, n_days int")
    guides = spark.createDataFrame([("X", "stay near the hill", "bus", [odd, "soup"], None)],
                                   "destination string, hotel string, traffic string, food array<string>, tips string")
    made = documents.documents_of(plans, documents.days_of(stops, places), guides)
    rows = {r["plan_id"]: r for r in json_documents(made, scratch + "/out").collect()}
    assert [tuple(d) for d in rows[1]["days"]] == [
        (1, [12, 11, 13], "a", "stay near the hill"), (2, [], None, None), (3, [14], "hill", "stay near the hill")]
    assert (rows[1]["title"], rows[1]["food"], rows[1]["tips"]) == (odd, [odd, "soup"], None)
    assert [tuple(d) for d in rows[2]["days"]] == [(1, [15], None, None)] and rows[2]["traffic"] is None
    assert [tuple(d) for d in rows[3]["days"]] == [(1, [], None, None)]


def test_every_plan_has_a_document_with_all_its_stops(spark):
    root = data_root("odd")
    docs = documents.plan_documents(spark, root)
    plans = spark.read.parquet(f"{root}/travel_plans.parquet")
    assert docs.count() == plans.count()
    listed = docs.select("plan_id", F.inline("days")).select(
        "plan_id", "day_no", F.posexplode("poi_ids").alias("i", "poi_id"))
    stops = route_stops(spark, root).select("plan_id", "day_no", F.col("stop_no") - 1, "poi_id")
    assert listed.count() == stops.count() and listed.exceptAll(stops).isEmpty()
