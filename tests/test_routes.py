"""The route planner's short lists against a walk over all places."""

from __future__ import annotations

from pyspark.sql import functions as F

from sightline.plans import routes

from conftest import data_root


def test_short_lists_choose_the_same_stops_as_all_places(spark):
    root = data_root("sf0.01")
    settings = routes.plan_settings(spark, root).where("plan_city IS NOT NULL").persist()
    scored = routes.scored_places(spark, root, settings.select(*routes.WISH).distinct()).persist()
    everything = {}
    for r in scored.collect():
        everything.setdefault(tuple(r[c] for c in routes.WISH), []).append(r)
    chosen = settings.join(routes.short_lists(scored), routes.WISH).withColumn(
        "ids", F.transform(routes.chosen_stops(F.col("choice")), lambda x: x["poi_id"]))
    got = chosen.collect()
    assert len(got) > 100
    for plan in got:
        names, tags, spent, want = set(), {}, 0.0, []
        for p in sorted(everything[tuple(plan[c] for c in routes.WISH)],
                        key=lambda p: (-p["score"], p["poi_id"])):
            if len(want) == plan["target"] or p["poi_name"] in names:
                continue
            names.add(p["poi_name"])
            if tags.get(p["main_tag"], 0) < plan["tag_limit"] and (
                    p["price"] == 0 or spent + p["price"] <= plan["ticket_limit"]):
                want.append(p["poi_id"])
                tags[p["main_tag"]] = tags.get(p["main_tag"], 0) + 1
                spent += p["price"]
        assert plan["ids"] == want


def test_wishes_of_one_city_are_ranked_in_several_tasks(spark, monkeypatch):
    """Wishes and places made up for the test."""
    monkeypatch.setattr(routes, "ROWS_A_TASK", 200)
    wishes = spark.createDataFrame([("A", f"t{i}", "", "low") for i in range(40)] + [("B", "", "", "mid")], routes.WISH)
    places = spark.createDataFrame([("A", i) for i in range(50)] + [("B", 50), ("C", 51)], ["plan_city", "poi_id"])
    split, every = routes.in_parts(wishes, places)
    rows = split.join(every, ["plan_city", "part"]).select(
        *routes.WISH, "poi_id", F.spark_partition_id().alias("task")).collect()
    assert len({(r["theme"], r["poi_id"]) for r in rows}) == len(rows) == 40 * 50 + 1
    assert len({(r["plan_city"], r["theme"], r["task"]) for r in rows}) == 41      # a wish stays whole
    assert len({r["task"] for r in rows if r["plan_city"] == "A"}) > 2


def test_each_stop_is_the_nearest_left(spark):
    # Invented points on a line, visited from the first one.
    df = spark.createDataFrame([
        ([(1, 30.0, 120.5), (2, 30.0, 120.1), (3, 30.0, 120.6), (4, 30.0, 120.3)],), ([],)],
        "stops array<struct<poi_id: int, latitude: double, longitude: double>>")
    got = df.select(F.transform(routes.nearest_next(F.col("stops")), lambda x: x["poi_id"])).collect()
    assert [r[0] for r in got] == [[1, 3, 4, 2], []]
