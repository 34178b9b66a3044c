"""Answers to what travellers ask for in free text when they start a plan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.operators.storage import kept
from sightline.operators.topk import top_n_per_group
from sightline.plans.features import place_features
from sightline.plans.places import wide_place_table
from sightline.plans.ratings import als_live_recs
from sightline.plans.recommend import LIST_LENGTH, MODES, best_by_algorithm, default_of, hybrid_of
from sightline.sources.tables import read_table


def requests_of(spark: SparkSession, root: str) -> DataFrame:
    """Per request: the place as typed, the plan's destination and the mode."""
    plans = read_table(spark, root, "travel_plans").select(
        "plan_id", F.trim("destination").alias("destination"))
    mode = F.trim("mode")
    return read_table(spark, root, "plan_requests").join(plans, "plan_id", "left").select(
        "plan_id", F.trim("place_name").alias("typed"), "destination",
        F.when(mode.isin(*MODES), mode).otherwise("balanced").alias("mode"))


def pieces(text: str, longest: int) -> Column:
    """All distinct parts of a non-empty text, up to ``longest`` characters."""
    size = F.length(text)
    return F.array_distinct(F.flatten(F.transform(
        F.sequence(F.lit(1), size),
        lambda i: F.transform(F.sequence(F.lit(1), F.least(F.lit(longest), size - i + 1)),
                              lambda n: F.substring(F.col(text), i, n)))))


def places_named(w: DataFrame, requests: DataFrame) -> DataFrame:
    """The best match of every request (plan_id, match_tier, poi_id).

    "Contains" is an equality on parts of the texts: names, regions and typed
    texts are short, so their parts are few, and every join is a hash join.
    Matches are reduced to the best one per typed text and city first, however
    many requests type the same.
    """
    asked = kept(requests.where("typed != ''").select("typed").distinct())
    longest = asked.agg(F.max(F.length("typed"))).first()[0] or 1
    places = w.select("poi_id", "city_name", "poi_name", "region_name", F.struct(
        F.coalesce(-F.col("heat_score"), F.lit(float("inf"))).alias("cold"), "poi_id").alias("place"))
    named = places.where("poi_name != ''")
    by_name = named.withColumn("typed", F.explode(pieces("poi_name", longest))).join(asked, "typed")
    # No part longer than the longest name can be one, however much was typed.
    longest_name = named.agg(F.max(F.length("poi_name"))).first()[0] or 1
    within = asked.withColumn("poi_name", F.explode(pieces("typed", longest_name))).join(named, "poi_name")
    regions = (places.where("region_name != ''").select("region_name").distinct()
               .withColumn("typed", F.explode(pieces("region_name", longest))).join(asked, "typed"))
    by_region = regions.join(places, "region_name")
    tier = F.when(F.col("poi_name") == F.col("typed"), 1).otherwise(2)
    columns = ["typed", "city_name", F.struct(tier.alias("tier"), "place").alias("match")]
    matches = by_name.select(*columns).unionByName(within.select(*columns)).unionByName(
        by_region.select(*columns))
    local = kept(matches.groupBy("typed", "city_name").agg(F.min("match").alias("local")))
    anywhere = local.groupBy("typed").agg(F.min("local").alias("anywhere"))
    found = (requests.join(anywhere, "typed", "left").join(
        local.withColumnRenamed("city_name", "destination"), ["typed", "destination"], "left"))
    return found.select(
        "plan_id", F.coalesce(F.col("local.tier"), F.col("anywhere.tier") + 2).alias("match_tier"),
        F.coalesce("local.place.poi_id", "anywhere.place.poi_id").alias("poi_id"))


def request_places(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue place that each traveller named: exact name, part of it, then anywhere."""
    return places_named(wide_place_table(spark, root), requests_of(spark, root))


def answers(requests: DataFrame, named: DataFrame, lists: DataFrame, defaults: DataFrame,
            n: int = LIST_LENGTH) -> DataFrame:
    """``n`` places per request: similar ones, the destination's defaults, then any defaults.

    At most n similar places and the named one itself can be missing from a
    default list, so its first 2n + 1 places always suffice. A destination
    with fewer defaults than that is passed over by the first 4n + 2 overall.
    """
    asked = requests.join(named.select("plan_id", F.col("poi_id").alias("named")), "plan_id").select(
        "plan_id", "mode", "destination", "named")
    similar = kept(asked.join(lists.select(
        F.col("source_poi_id").alias("named"), "mode", F.col("target_poi_id").alias("poi_id"),
        F.col("recommend_rank").cast("long").alias("position"), F.col("final_score").alias("score")),
        ["named", "mode"]).select("plan_id", "mode", "poi_id", F.lit(0).alias("step"), "position", "score"))
    full = similar.groupBy("plan_id").count().where(F.col("count") >= n)
    open_ = asked.join(full, "plan_id", "left_anti")
    enough = 2 * n + 1
    ranked = defaults.select("mode", "poi_id", "city_name", F.col("default_rank").alias("position"),
                             F.col("best_score").alias("score"))
    in_city = top_n_per_group(ranked, ["mode", "city_name"], [F.asc("position")], enough, "_r").drop("_r")
    rest = ["plan_id", "mode", "poi_id", "step", "position", "score", "named"]
    local = open_.join(in_city.withColumnRenamed("city_name", "destination"), ["mode", "destination"]).withColumn(
        "step", F.lit(1)).select(*rest)
    overall = open_.join(F.broadcast(ranked.where(F.col("position") <= 2 * enough)), "mode").where(
        ~F.col("city_name").eqNullSafe(F.col("destination"))).withColumn("step", F.lit(2)).select(*rest)
    fill = (local.unionByName(overall).where(~F.col("poi_id").eqNullSafe(F.col("named"))).drop("named")
            .join(similar.select("plan_id", "poi_id"), ["plan_id", "poi_id"], "left_anti"))
    order = Window.partitionBy("plan_id").orderBy("step", "position")
    origin = F.element_at(F.array(F.lit("similar"), F.lit("city"), F.lit("all")), F.col("step") + 1)
    return similar.unionByName(fill).withColumn("pos", F.row_number().over(order)).where(
        F.col("pos") <= n).select("plan_id", "pos", "mode", "poi_id", origin.alias("origin"), "score")


def request_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Eight places for every traveller's request, in the mode that it asks for."""
    features = kept(place_features(wide_place_table(spark, root)))
    lists = kept(hybrid_of(features))
    requests = kept(requests_of(spark, root))
    return answers(requests, places_named(features, requests), lists, default_of(lists, features))


def request_by_algorithm(spark: SparkSession, root: str, n: int = LIST_LENGTH) -> DataFrame:
    """``n`` places for every request by each algorithm alone, so that the page can offer the choice.

    The factor model answers for the plan's owner; content, distance and rules
    answer for the place that the request names, and give nothing without one.
    Lists are made once per named place, however many requests name it.
    """
    features = kept(place_features(wide_place_table(spark, root)))
    requests = requests_of(spark, root)
    named = kept(places_named(features, requests).where("poi_id IS NOT NULL").select(
        "plan_id", F.col("poi_id").alias("source_poi_id")))
    lists = best_by_algorithm(features, named.select(F.col("source_poi_id").alias("poi_id")).distinct(), n)
    by_place = named.join(lists, "source_poi_id").select(
        "plan_id", "algorithm", "pos", F.col("target_poi_id").alias("poi_id"), "score")
    owners = requests.select("plan_id").join(
        read_table(spark, root, "travel_plans").select("plan_id", "user_id"), "plan_id")
    factors = als_live_recs(spark, root).where(F.col("recommend_rank") <= n)
    return by_place.unionByName(owners.join(factors, "user_id").select(
        "plan_id", F.lit("als").alias("algorithm"), F.col("recommend_rank").cast("int").alias("pos"),
        "poi_id", "score"))
