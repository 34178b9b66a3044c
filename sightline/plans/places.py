"""The cleaned wide place table and the dashboards and summaries built on it.

The wide table has one row per place: the catalogue row chosen among
duplicates, its province, its latest review snapshot and its cleaned tag
list. Its three inputs are each reduced to one row per ``poi_id`` by an
aggregate with a partial step on the map side (a place repeated many times
ships one row per task), and the three results are joined on that key; the
fixed-size city dimension is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.clean import (
    KID_TAGS, NIGHT_MARK, any_tag_contains, distance_class, half_up, price_level,
    split_tag_cell, tag_array, to_number)
from sightline.operators.joins import sized_broadcast
from sightline.sources.sinks import row_counts, write_named
from sightline.sources.tables import read_table

WIDE_COLUMNS = [
    "poi_id", "poi_name", "province", "city_name", "district_name", "region_name", "price",
    "is_free", "has_video", "sight_level", "latitude", "longitude", "distance_km",
    "distance_level", "comment_score", "comment_count", "heat_score", "score_level",
    "heat_level", "tag_list", "tag_count", "short_feature", "price_level", "is_kid",
    "is_night_tour",
]

_BASE_TEXT = ["poi_name", "city_name", "district_name", "region_name", "sight_level",
              "distance_level", "short_feature"]
_BASE_KEEP = ["region_id", "city_id", "price", "is_free", "has_video", "latitude",
              "longitude", "distance_km", "updated_at"]


def chosen_catalogue_rows(base: DataFrame) -> DataFrame:
    """One catalogue row per poi_id: smallest region_id (NULL last), then newest.

    ``min_by`` over a sort-key struct is an ordinary aggregate, so it is
    combined map-side; the remaining text fields only break full ties.
    """
    key = F.struct(
        F.col("region_id").isNull(), F.col("region_id"),
        (-F.unix_micros("updated_at")), F.col("poi_name"), F.col("city_name"),
        F.col("price"), F.col("short_feature"))
    payload = F.struct(*[F.col(c) for c in _BASE_TEXT + _BASE_KEEP])
    return (base.groupBy("poi_id").agg(F.min_by(payload, key).alias("b"))
            .select("poi_id", "b.*"))


def latest_review(comment_daily: DataFrame) -> DataFrame:
    """Latest review snapshot per poi_id (ties: more comments, then more heat)."""
    key = F.struct("stat_date", "comment_count", "heat_score", "comment_score",
                   "score_level", "heat_level")
    payload = F.struct("comment_score", "comment_count", "heat_score", "score_level",
                       "heat_level")
    return (comment_daily.groupBy("poi_id").agg(F.max_by(payload, key).alias("r"))
            .select("poi_id", "r.*"))


def place_tags(tag_rel: DataFrame) -> DataFrame:
    """Sorted distinct cleaned tags per poi_id.

    ``collect_set`` de-duplicates inside each map task before the shuffle;
    a place has a handful of distinct tags, so each group stays small.
    """
    exploded = tag_rel.select("poi_id", F.explode(split_tag_cell("tag_name")).alias("tag"))
    return exploded.groupBy("poi_id").agg(F.array_sort(F.collect_set("tag")).alias("tags"))


def build_wide_table(base: DataFrame, tag_rel: DataFrame, comment_daily: DataFrame,
                     city_dim: DataFrame) -> DataFrame:
    """The wide place table from already-read raw frames."""
    trimmed = base.select("poi_id", *[F.trim(c).alias(c) for c in _BASE_TEXT], *_BASE_KEEP)
    chosen = chosen_catalogue_rows(trimmed)
    provinces = sized_broadcast(city_dim.select(
        F.col("city_id").alias("dim_city_id"), F.col("province_name").alias("province")))
    w = (chosen
         .join(latest_review(comment_daily), "poi_id", "left")
         .join(place_tags(tag_rel), "poi_id", "left")
         .join(provinces, F.col("city_id") == F.col("dim_city_id"), "left"))
    tags = F.coalesce(F.col("tags"), F.array().cast("array<string>"))
    return w.select(
        "poi_id", "poi_name", "province", "city_name", "district_name", "region_name",
        to_number("price").alias("price"), "is_free", "has_video", "sight_level", "latitude",
        "longitude", "distance_km", "distance_level", "comment_score", "comment_count",
        "heat_score", "score_level", "heat_level",
        F.array_join(tags, "|").alias("tag_list"), F.size(tags).cast("int").alias("tag_count"),
        "short_feature", price_level(to_number("price")).alias("price_level"),
        any_tag_contains(tags, *KID_TAGS).alias("is_kid"),
        any_tag_contains(tags, NIGHT_MARK).alias("is_night_tour"))


def wide_place_table(spark: SparkSession, root: str) -> DataFrame:
    """The wide place table built from the raw tables under ``root`` (not written)."""
    return build_wide_table(read_table(spark, root, "poi_base"),
                            read_table(spark, root, "poi_tag_relation"),
                            read_table(spark, root, "poi_comment_daily"),
                            read_table(spark, root, "city_dim"))


PLACE_SOURCES = ("poi_base", "poi_tag_relation", "poi_comment_daily", "city_dim")


def poi_wide_table(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Build, audit and write the wide place table; return the written table.

    Prints the row count of each source and of the table read back, the
    checks that show a refresh ran completely.
    """
    sources = {n: read_table(spark, root, n) for n in PLACE_SOURCES}
    audit = {r.table_name: r.row_count for r in row_counts(spark, sources).collect()}
    wide = build_wide_table(*(sources[n] for n in PLACE_SOURCES))
    written = write_named(spark, wide, "poi_wide_table", out_dir)
    audit["poi_wide_table"] = written.count()
    print("poi_wide_table audit:", audit)
    return written.select(*WIDE_COLUMNS)


# --- dashboards and summaries over the wide table -------------------------

def _means(prefix: str = "avg_") -> list:
    return [half_up(F.avg("price"), 2).alias(f"{prefix}price"),
            half_up(F.avg("comment_score"), 2).alias(f"{prefix}score"),
            half_up(F.avg("heat_score"), 2).alias(f"{prefix}heat")]


def city_dashboard_of(w: DataFrame) -> DataFrame:
    return w.groupBy("province", "city_name").agg(
        F.count_distinct("poi_id").alias("poi_count"), *_means(),
        F.sum("is_free").cast("long").alias("free_count"),
        half_up(F.avg("is_free"), 4).alias("free_ratio"),
        F.sum("comment_count").cast("long").alias("total_comments"))


def city_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Per (province, city): places, mean price/score/heat, free places, comments."""
    return city_dashboard_of(wide_place_table(spark, root))


def province_dashboard_of(w: DataFrame) -> DataFrame:
    return w.groupBy("province").agg(
        F.count_distinct("city_name").alias("city_count"),
        F.count_distinct("poi_id").alias("poi_count"), *_means(),
        F.sum("is_free").cast("long").alias("free_count"),
        half_up(F.avg("is_free"), 4).alias("free_ratio"))


def province_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Per province: cities, places, mean price/score/heat, free places and ratio."""
    return province_dashboard_of(wide_place_table(spark, root))


def city_summary_of(w: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    free = F.sum("is_free").cast("long")
    return w.groupBy("province", "city_name").agg(
        n.alias("poi_count"), *_means(), free.alias("free_poi_count"),
        half_up(free / n, 4).alias("free_ratio"),
        F.count_if(F.col("comment_score") >= 4.5).alias("high_score_poi_count"),
        F.count_if(F.col("sight_level") == "5A").alias("five_a_poi_count"),
        F.sum("comment_count").cast("long").alias("comment_total"))


def city_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per (province, city): place, free, high-score and 5A counts, means, comments."""
    return city_summary_of(wide_place_table(spark, root))


def region_summary_of(w: DataFrame) -> DataFrame:
    return w.groupBy("city_name", "region_name").agg(
        F.count(F.lit(1)).alias("poi_count"), *_means(),
        F.sum("comment_count").cast("long").alias("comment_total"))


def region_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per (city, scenic region): places, means and comment total."""
    return region_summary_of(wide_place_table(spark, root))


def place_tag_rows(w: DataFrame, *keep: str) -> DataFrame:
    """One row per (place, tag) of the wide table's tag list."""
    return w.select(*keep, F.explode(tag_array("tag_list")).alias("tag_name"))


def tag_counts_of(w: DataFrame) -> DataFrame:
    return place_tag_rows(w, "poi_id").groupBy("tag_name").agg(
        F.count(F.lit(1)).alias("poi_count"))


def tag_top_of(w: DataFrame, n: int) -> DataFrame:
    return (tag_counts_of(w).orderBy(F.desc("poi_count"), F.asc("tag_name")).limit(n)
            .select("tag_name", "poi_count"))


def tag_top20(spark: SparkSession, root: str) -> DataFrame:
    """The 20 tags carried by the most places."""
    return tag_top_of(wide_place_table(spark, root), 20)


def tag_top100(spark: SparkSession, root: str) -> DataFrame:
    """The 100 tags carried by the most places."""
    return tag_top_of(wide_place_table(spark, root), 100)


def city_tag_summary_of(w: DataFrame) -> DataFrame:
    return place_tag_rows(w, "city_name").groupBy("city_name", "tag_name").agg(
        F.count(F.lit(1)).alias("poi_count"))


def city_tag_summary(spark: SparkSession, root: str) -> DataFrame:
    """Number of places per (city, tag)."""
    return city_tag_summary_of(wide_place_table(spark, root))


def price_distribution_of(w: DataFrame) -> DataFrame:
    return w.groupBy("price_level").agg(F.count(F.lit(1)).alias("poi_count"))


def price_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Number of places per price level."""
    return price_distribution_of(wide_place_table(spark, root))


def score_distribution_of(w: DataFrame) -> DataFrame:
    return w.groupBy("score_level").agg(F.count(F.lit(1)).alias("poi_count"))


def score_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Number of places per raw review score label."""
    return score_distribution_of(wide_place_table(spark, root))


def distance_distribution_of(w: DataFrame) -> DataFrame:
    return (w.groupBy(distance_class("distance_level").alias("distance_level"))
            .agg(F.count(F.lit(1)).alias("poi_count")))


def distance_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Number of places per normalised distance class."""
    return distance_distribution_of(wide_place_table(spark, root))


# Review-score bands: label, lower bound (inclusive), upper bound (exclusive).
SCORE_BANDS = [("4.8-5.0", 4.8, 5.01), ("4.5-4.7", 4.5, 4.8), ("4.0-4.4", 4.0, 4.5),
               ("3.5-3.9", 3.5, 4.0), ("3.0以下", -1.0, 3.5)]


def _band_of(value, bands) -> F.Column:
    expr = None
    for label, lo, hi in bands:
        cond = (value >= lo) & (value < hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def score_bins_of(w: DataFrame) -> DataFrame:
    """Place counts per fixed score band, zero-filled.

    The bands are a five-row constant; counting happens in one aggregate
    over the places and the constant is right-joined to keep empty bands.
    """
    spark = w.sparkSession
    score = F.coalesce(F.col("comment_score"), F.lit(0.0))
    counts = (w.select(_band_of(score, SCORE_BANDS).alias("score_band"))
              .where(F.col("score_band").isNotNull())
              .groupBy("score_band").agg(F.count(F.lit(1)).alias("n")))
    bands = spark.createDataFrame([(b[0],) for b in SCORE_BANDS], "score_band string")
    return (F.broadcast(bands).join(counts, "score_band", "left")
            .select("score_band", F.coalesce("n", F.lit(0)).cast("long").alias("poi_count")))


def score_bins(spark: SparkSession, root: str) -> DataFrame:
    """Places in five fixed review-score bands, empty bands included."""
    return score_bins_of(wide_place_table(spark, root))


# Price bands of the listing statistics: label, lower (exclusive), upper (inclusive).
PRICE_BANDS = [("免费", -0.01, 0.01), ("0-100", 0.01, 100.01), ("100-250", 100.01, 250.01),
               ("250+", 250.01, None)]


def price_band_stats_of(w: DataFrame) -> DataFrame:
    spark = w.sparkSession
    price = F.coalesce(F.col("price"), F.lit(0.0))
    band = None
    for label, lo, hi in PRICE_BANDS:
        cond = (price > lo) if hi is None else ((price > lo) & (price <= hi))
        band = F.when(cond, label) if band is None else band.when(cond, label)
    pos_score = F.when(F.col("comment_score") > 0, F.col("comment_score"))
    pos_heat = F.when(F.col("heat_score") > 0, F.col("heat_score"))
    stats = (w.select(band.alias("label"), pos_score.alias("s"), pos_heat.alias("h"))
             .where(F.col("label").isNotNull())
             .groupBy("label").agg(
                 F.count(F.lit(1)).alias("n"), F.min("s").alias("mn"), F.max("s").alias("mx"),
                 F.median("s").alias("md"), F.avg("h").alias("ah")))
    labels = spark.createDataFrame([(b[0],) for b in PRICE_BANDS], "label string")
    z = F.lit(0.0)
    return (F.broadcast(labels).join(stats, "label", "left").select(
        "label", F.coalesce("n", F.lit(0)).cast("long").alias("poi_count"),
        F.coalesce("mn", z).alias("min_score"), F.coalesce("mx", z).alias("max_score"),
        F.coalesce("md", z).cast("double").alias("median_score"),
        F.coalesce("ah", z).alias("avg_heat")))


def price_band_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per price band: count, min/max/median positive score, mean positive heat."""
    return price_band_stats_of(wide_place_table(spark, root))


def score_heat_quadrant_of(w: DataFrame) -> DataFrame:
    """Flags against the means of positive values.

    The two means come from one global aggregate (a single row), joined
    back by broadcast rather than through an unpartitioned window.
    """
    s = F.coalesce(F.col("comment_score"), F.lit(0.0))
    h = F.coalesce(F.col("heat_score"), F.lit(0.0))
    means = w.agg(F.avg(F.when(s > 0, s)).alias("ms"), F.avg(F.when(h > 0, h)).alias("mh"))
    return w.crossJoin(F.broadcast(means)).select(
        "poi_id",
        F.coalesce(s >= F.col("ms"), F.lit(False)).alias("high_score"),
        F.coalesce(h >= F.col("mh"), F.lit(False)).alias("high_heat"))


def score_heat_quadrant(spark: SparkSession, root: str) -> DataFrame:
    """Whether each place's score and heat reach the mean of positive values."""
    return score_heat_quadrant_of(wide_place_table(spark, root))


def province_tag_leaders_of(w: DataFrame) -> DataFrame:
    from sightline.operators.topk import top_n_per_group
    counts = (place_tag_rows(w.where(F.col("province").isNotNull()), "province")
              .groupBy("province", "tag_name").agg(F.count(F.lit(1)).alias("n")))
    top2 = top_n_per_group(counts, ["province"], [F.desc("n"), F.asc("tag_name")], 2, "r")
    return top2.groupBy("province").agg(
        F.max(F.when(F.col("r") == 1, F.col("tag_name"))).alias("primary_tag"),
        F.max(F.when(F.col("r") == 1, F.col("n"))).cast("long").alias("primary_count"),
        F.max(F.when(F.col("r") == 2, F.col("tag_name"))).alias("secondary_tag"),
        F.max(F.when(F.col("r") == 2, F.col("n"))).cast("long").alias("secondary_count"))


def province_tag_leaders(spark: SparkSession, root: str) -> DataFrame:
    """The two tags carried by the most places of each province."""
    return province_tag_leaders_of(wide_place_table(spark, root))


def filter_options_of(w: DataFrame) -> DataFrame:
    def opts(c: str):
        v = F.when(F.col(c) != "", F.col(c))
        return F.array_sort(F.collect_set(v)).alias(
            {"province": "provinces", "city_name": "cities"}.get(c, c + "s"))
    lists = w.agg(opts("province"), opts("city_name"), opts("price_level"),
                  opts("score_level"), opts("distance_level"))
    tags = tag_counts_of(w).agg(F.transform(
        F.array_sort(F.collect_list(F.struct((-F.col("poi_count")).alias("k"), "tag_name"))),
        lambda s: s["tag_name"]).alias("tags"))
    return lists.crossJoin(tags)


def filter_options(spark: SparkSession, root: str) -> DataFrame:
    """One row of sorted option lists for the search filters."""
    return filter_options_of(wide_place_table(spark, root))


def canonical_places_of(w: DataFrame, city_dim: DataFrame) -> DataFrame:
    """Official city and province of each place; aliases folded, unknowns dropped."""
    official = city_dim.where(F.col("parent_city").isNull()).select(
        F.col("city_name").alias("official"), F.col("province_name").alias("canon_province"))
    alias = city_dim.where(F.col("parent_city").isNotNull()).select(
        F.col("city_name").alias("alias"), F.col("parent_city").alias("alias_of"))
    # Each dimension row is one name, so the two lookups give at most one
    # match per place; both sides are the fixed-size dimension.
    by_name = (w.select("poi_id", "city_name")
               .join(sized_broadcast(alias), F.col("city_name") == F.col("alias"), "left")
               .withColumn("canon", F.when(F.col("alias").isNull(), F.col("city_name"))
                           .otherwise(F.col("alias_of"))))
    # A name that is both an official city and an alias counts as official.
    is_official = sized_broadcast(official.select(F.col("official").alias("o2")))
    by_name = (by_name.join(is_official, F.col("city_name") == F.col("o2"), "left")
               .withColumn("canon", F.when(F.col("o2").isNotNull(), F.col("city_name"))
                           .otherwise(F.col("canon"))))
    return (by_name.join(sized_broadcast(official), F.col("canon") == F.col("official"))
            .select("poi_id", F.col("official").alias("city_name"),
                    F.col("canon_province").alias("province")))


def canonical_places(spark: SparkSession, root: str) -> DataFrame:
    """Every place mapped to its official city and province."""
    return canonical_places_of(wide_place_table(spark, root),
                               read_table(spark, root, "city_dim"))
