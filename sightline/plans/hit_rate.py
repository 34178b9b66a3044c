"""How often travellers' next place was on the list of the place before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.operators.storage import kept
from sightline.plans.features import place_features
from sightline.plans.places import wide_place_table
from sightline.plans.recommend import MODES, hybrid_of
from sightline.plans.search import geo_nearest_of, tag_similar_of
from sightline.sources.tables import read_table


def next_places(favourites: DataFrame, comments: DataFrame) -> DataFrame:
    """(a, b, n): n travellers turned to place b right after place a.

    A traveller's places are ordered by the first event at each. Events are
    merged per traveller and place first, so repeats cost nothing later.
    """
    events = favourites.select("user_id", "poi_id", "created_at").unionByName(
        comments.where("rating > 0").select("user_id", "poi_id", "created_at"))
    first = events.where("user_id > 0 AND poi_id > 0").groupBy("user_id", "poi_id").agg(
        F.min("created_at").alias("since"))
    order = Window.partitionBy("user_id").orderBy("since", "poi_id")
    return first.select(F.col("poi_id").alias("a"), F.lead("poi_id").over(order).alias("b")).where(
        "b IS NOT NULL").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))


def hit_rates(steps: DataFrame, lists: DataFrame, names: list[str]) -> DataFrame:
    """Hits and mean reciprocal rank of each list of ``names`` over ``steps`` (a, b, n).

    ``lists`` holds (list_name, a, b, rank). Only steps from places that have a
    list count for it; a list without any gets NULL rates.
    """
    offered = lists.groupBy("a").agg(F.collect_set("list_name").alias("names"))
    tested = steps.join(offered, "a").select("a", "b", "n", F.explode("names").alias("list_name"))
    sums = tested.join(lists, ["list_name", "a", "b"], "left").groupBy("list_name").agg(
        F.sum("n").alias("steps"), F.sum(F.when(F.col("rank").isNotNull(), F.col("n"))).alias("hits"),
        F.sum(F.col("n") / F.col("rank")).alias("reciprocal"))
    every = steps.sparkSession.createDataFrame([(x,) for x in names], "list_name string")

    def total(c: str):
        return F.coalesce(c, F.lit(0))
    return every.join(sums, "list_name", "left").select(
        "list_name", total("steps").alias("steps"), total("hits").alias("hits"),
        (total("hits") / F.col("steps")).alias("hit_rate"),
        (total("reciprocal") / F.col("steps")).alias("mean_reciprocal_rank"))


def recommender_hit_rate(spark: SparkSession, root: str) -> DataFrame:
    """Hit rate of the four recommendation modes, of similar tags and of the nearest places."""
    places = kept(wide_place_table(spark, root))

    def ranked(df: DataFrame, name, rank: str) -> DataFrame:
        return df.select(name.alias("list_name"), F.col("source_poi_id").alias("a"),
                         F.col("target_poi_id").alias("b"), F.col(rank).alias("rank"))
    lists = (ranked(hybrid_of(place_features(places)), F.col("mode"), "recommend_rank")
             .unionByName(ranked(tag_similar_of(places), F.lit("tags"), "sim_rank"))
             .unionByName(ranked(geo_nearest_of(places), F.lit("nearest"), "nn_rank")))
    steps = next_places(read_table(spark, root, "favorite_events"), read_table(spark, root, "poi_comments"))
    return hit_rates(steps, kept(lists), [*MODES, "tags", "nearest"])
