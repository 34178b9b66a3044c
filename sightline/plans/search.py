"""Neighbour lists and search over the wide place table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.functions.clean import tag_array
from sightline.functions.scores import has_coordinates
from sightline.operators.joins import sized_broadcast
from sightline.operators.neighbours import nearest_in_group
from sightline.operators.similarity import tag_jaccard_top
from sightline.operators.topk import rank_all, top_n, top_n_per_group
from sightline.plans.features import topic_words
from sightline.plans.places import wide_place_table
from sightline.sources.tables import read_table


def geo_nearest_of(w: DataFrame, k: int = 8) -> DataFrame:
    pts = w.where(F.col("city_name").isNotNull() & has_coordinates("latitude", "longitude")).select(
        "city_name", "poi_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    nn = nearest_in_group(pts, "city_name", "poi_id", k)
    return nn.select(F.col("s_key").alias("source_poi_id"), F.col("rank").cast("int")
                     .alias("nn_rank"), F.col("t_key").alias("target_poi_id"), "distance_km")


def geo_nearest8(spark: SparkSession, root: str) -> DataFrame:
    """For every place, the eight nearest other places of its city."""
    return geo_nearest_of(wide_place_table(spark, root))


def tag_similar_of(w: DataFrame, k: int = 8) -> DataFrame:
    places = w.select("city_name", "poi_id", tag_array("tag_list").alias("tags"))
    top = tag_jaccard_top(places, "city_name", "poi_id", "tags", k)
    return top.select(F.col("s_key").alias("source_poi_id"), F.col("rank").cast("int")
                      .alias("sim_rank"), F.col("t_key").alias("target_poi_id"),
                      F.col("jaccard").cast("double"), F.col("shared").alias("shared_tags"))


def tag_similar8(spark: SparkSession, root: str) -> DataFrame:
    """For every place, the eight same-city places whose tag sets overlap most."""
    return tag_similar_of(wide_place_table(spark, root))


# --- keyword search ---------------------------------------------------------------

def search_text():
    parts = ["poi_name", "province", "city_name", "region_name", "tag_list", "short_feature"]
    return F.lower(F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in parts]))


def keyword_search_of(w: DataFrame, keyword: str, n: int = 20) -> DataFrame:
    """Exact-name hits first, then name contains, then any searchable text contains."""
    top = top_n(keyword_hits(w, keyword), hit_order(), n, "hit_rank")
    return top.select("hit_rank", "poi_id", "poi_name", F.col("tier").cast("int"))


def hit_order():
    return [F.asc("tier"), F.col("heat_score").desc_nulls_last(), F.asc("poi_id")]


def keyword_hits(w: DataFrame, keyword: str) -> DataFrame:
    """All places that a keyword finds, with the tier of the match."""
    name = F.coalesce(F.col("poi_name"), F.lit(""))
    tier = (F.when(name == keyword, 0).when(name.contains(keyword), 1)
            .when(search_text().contains(keyword.lower()), 2))
    return w.select("poi_id", "poi_name", "heat_score", tier.alias("tier")).where(
        F.col("tier").isNotNull())


SEARCH_KEYWORD = "古镇"   # "ancient town": the standing search of the listing page


def place_keyword_search(spark: SparkSession, root: str) -> DataFrame:
    """Places ranked for the keyword 古镇 (ancient town), 20 best."""
    return keyword_search_of(wide_place_table(spark, root), SEARCH_KEYWORD)


# --- faceted search -----------------------------------------------------------------

def price_group_match(group: str):
    p = F.coalesce(F.col("price"), F.lit(0.0))
    return {"免费": p == 0, "0-100": (p > 0) & (p <= 100), "100-250": (p > 100) & (p <= 250),
            "250+": p > 250}[group]


def faceted_search_of(w: DataFrame, province: str | None = None, city: str | None = None,
                      price_group: str | None = None, tag: str | None = None,
                      keyword: str | None = None) -> DataFrame:
    """Places matching every given facet, positioned in listing order."""
    cond = F.lit(True)
    if province is not None:
        cond = cond & (F.col("province") == province)
    if city is not None:
        cond = cond & (F.col("city_name") == city)
    if price_group is not None:
        cond = cond & price_group_match(price_group)
    if tag is not None:
        cond = cond & F.array_contains(tag_array("tag_list"), tag)
    if keyword is not None:
        k = keyword.lower()
        cond = cond & (F.lower(F.coalesce("poi_name", F.lit(""))).contains(k)
                       | F.lower(F.coalesce("tag_list", F.lit(""))).contains(k))
    order = [F.col("heat_score").desc_nulls_last(), F.col("comment_count").desc_nulls_last(),
             F.col("poi_name").asc_nulls_last(), F.asc("poi_id")]
    return rank_all(w.where(cond).select("poi_id", "heat_score", "comment_count", "poi_name"),
                    order, "pos").select("pos", "poi_id")


def faceted_search(spark: SparkSession, root: str) -> DataFrame:
    """Places priced 0-100 carrying the night-tour tag 夜游, in listing order."""
    return faceted_search_of(wide_place_table(spark, root), price_group="0-100", tag="夜游")


# --- theme places ---------------------------------------------------------------------

def theme_places_of(w: DataFrame, words: DataFrame) -> DataFrame:
    """Per city and theme of the word list, the themed places with coordinates, hottest first.

    A place is themed when its text has a word for the theme and no more words
    against it than for it. A (city, theme) with no themed place falls back to all
    the city's places with coordinates. The word list is a fixed reference table, so
    each place meets a handful of themes.
    """
    themes = sized_broadcast(topic_words(words).where("kind = 'theme'"), 10_000)
    text = F.concat_ws(" ", "poi_name", "city_name", "province", "region_name", "tag_list", "short_feature",
                       F.col("sight_level").cast("string"))

    def hits(words_column: str) -> Column:
        return F.size(F.filter(words_column, lambda x: F.col("text").contains(x)))
    p = (w.where(F.col("city_name").isNotNull() & has_coordinates("latitude", "longitude"))
         .select("city_name", "poi_id", "poi_name", "heat_score", "comment_count", text.alias("text"))
         .join(themes, F.lit(True)).withColumn("include_hits", hits("words_for"))
         .withColumn("exclude_hits", hits("words_against"))
         .withColumn("themed", (F.col("include_hits") > 0) & (F.col("exclude_hits") <= F.col("include_hits")))
         .withColumnRenamed("topic", "theme"))
    any_themed = F.max("themed").over(Window.partitionBy("city_name", "theme"))
    listed = p.withColumn("fallback", ~any_themed).where(F.col("themed") | F.col("fallback"))
    return top_n_per_group(listed, ["city_name", "theme"], [
        F.col("heat_score").desc_nulls_last(), F.col("comment_count").desc_nulls_last(),
        F.asc("poi_id")], None, "theme_rank").select(
        "city_name", "theme", "theme_rank", "poi_id", "poi_name", "heat_score",
        "comment_count", "include_hits", "exclude_hits", "fallback")


def theme_places(spark: SparkSession, root: str) -> DataFrame:
    """Per city and travel theme, all its themed places (all places when none)."""
    return theme_places_of(wide_place_table(spark, root), read_table(spark, root, "theme_words"))
