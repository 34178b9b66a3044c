"""Rankings and listings over the wide place table.

Global top-n lists plan as TakeOrderedAndProject (each task keeps its own n
best); per-group top-n use ``row_number() <= n``, which Spark turns into a
partial WindowGroupLimit ahead of the shuffle. Every order ends on
``poi_id`` so ranks are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.clean import half_up, tag_array
from sightline.functions.scores import has_coordinates, rank_score, value_score
from sightline.functions.text import gcj02_to_bd09, price_text
from sightline.operators.topk import rank_all, top_n, top_n_per_group
from sightline.plans.places import wide_place_table
from sightline.session import output_path
from sightline.sources.files import csv_exported
from sightline.sources.sinks import write_named


def _d(c: str) -> Column:
    return F.col(c).desc_nulls_last()


def _a(c: str) -> Column:
    return F.col(c).asc_nulls_last()


def hot_order() -> list[Column]:
    return [_d("heat_score"), _d("comment_count"), _d("comment_score"), _a("poi_id")]


def rank_order() -> list[Column]:
    return [_d("rank_score"), _d("heat_score"), _a("poi_id")]


DETAIL_COLUMNS = ["poi_id", "poi_name", "city_name", "region_name", "price", "comment_score",
                  "comment_count", "heat_score", "sight_level", "tag_text", "short_feature",
                  "latitude", "longitude"]


def city_top8_of(w: DataFrame) -> DataFrame:
    scored = w.withColumn("rank_score", rank_score())
    top = top_n_per_group(scored, ["city_name"], rank_order(), 8, "city_rank")
    return top.select("province", "city_name", "city_rank", "poi_id", "poi_name", "region_name",
                      "price", "comment_score", "heat_score",
                      half_up("rank_score", 4).alias("rank_score"))


def city_top8(spark: SparkSession, root: str) -> DataFrame:
    """The eight best places of each city name by the composite rank score."""
    return city_top8_of(wide_place_table(spark, root))


def province_top8_of(w: DataFrame) -> DataFrame:
    scored = w.withColumn("rank_score", rank_score())
    top = top_n_per_group(scored, ["province"], rank_order(), 8, "province_rank")
    return top.select("province", "province_rank", "city_name", "poi_id", "poi_name",
                      "region_name", "price", "comment_score", "heat_score",
                      half_up("rank_score", 4).alias("rank_score"))


def province_top8(spark: SparkSession, root: str) -> DataFrame:
    """The eight best places of each province by the composite rank score."""
    return province_top8_of(wide_place_table(spark, root))


def hot_top100_of(w: DataFrame) -> DataFrame:
    order = [_d("heat_score"), _d("comment_count"), _a("poi_id")]
    return top_n(w, order, 100, "hot_rank").select(
        "hot_rank", "poi_id", "poi_name", "city_name", "province", "region_name", "price",
        "comment_score", "comment_count", "heat_score")


def hot_top100(spark: SparkSession, root: str) -> DataFrame:
    """The 100 hottest places overall."""
    return hot_top100_of(wide_place_table(spark, root))


def home_hot10_of(w: DataFrame) -> DataFrame:
    return top_n(w, hot_order(), 10, "rank_no").select(
        "rank_no", "poi_id", "poi_name", "city_name", "region_name", "heat_score",
        "comment_score", "comment_count", "price")


def home_hot10(spark: SparkSession, root: str) -> DataFrame:
    """The ten hottest places for the home page."""
    return home_hot10_of(wide_place_table(spark, root))


def city_top10_of(w: DataFrame) -> DataFrame:
    top = top_n_per_group(w, ["city_name"], hot_order(), 10, "rank_no")
    return top.select("city_name", "rank_no", "poi_id", "poi_name", "region_name", "heat_score",
                      "comment_score", "comment_count", "price")


def city_top10(spark: SparkSession, root: str) -> DataFrame:
    """The ten hottest places of every city."""
    return city_top10_of(wide_place_table(spark, root))


def listing_order() -> list[Column]:
    return [_d("heat_score"), _d("comment_count"), _a("poi_name"), _a("poi_id")]


def filter_listing_of(w: DataFrame) -> DataFrame:
    listing = w.select(
        "poi_id", "poi_name", "province", "city_name", "district_name", "region_name", "price",
        "price_level", "comment_score", "comment_count", "score_level", "heat_score",
        "heat_level", "is_free", "distance_km", "distance_level", "sight_level",
        F.col("tag_list").alias("tag_text"), "is_kid", "is_night_tour", "short_feature",
        "latitude", "longitude")
    return rank_all(listing, listing_order(), "listing_rank")


def filter_listing(spark: SparkSession, root: str) -> DataFrame:
    """The full searchable listing with its default order as listing_rank."""
    return filter_listing_of(wide_place_table(spark, root))


def _detail(w: DataFrame) -> DataFrame:
    return w.withColumn("tag_text", F.col("tag_list"))


def hot_top20_of(w: DataFrame) -> DataFrame:
    return top_n(_detail(w), hot_order(), 20, "rank_no").select("rank_no", *DETAIL_COLUMNS)


def hot_top20(spark: SparkSession, root: str) -> DataFrame:
    """The 20 hottest places for the detail page."""
    return hot_top20_of(wide_place_table(spark, root))


def free_order() -> list[Column]:
    return [_d("comment_score"), _d("heat_score"), _d("comment_count"), _a("poi_id")]


def free_top20_of(w: DataFrame) -> DataFrame:
    return top_n(_detail(w).where(F.col("is_free") == 1), free_order(), 20, "rank_no").select(
        "rank_no", *DETAIL_COLUMNS)


def free_top20(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best free places by score, heat and comments."""
    return free_top20_of(wide_place_table(spark, root))


def family_top20_of(w: DataFrame) -> DataFrame:
    return top_n(_detail(w).where(F.col("is_kid") == 1), hot_order(), 20, "rank_no").select(
        "rank_no", *DETAIL_COLUMNS)


def family_top20(spark: SparkSession, root: str) -> DataFrame:
    """The 20 hottest places suited to children."""
    return family_top20_of(wide_place_table(spark, root))


def night_top20_of(w: DataFrame) -> DataFrame:
    return top_n(_detail(w).where(F.col("is_night_tour") == 1), hot_order(), 20,
                 "rank_no").select("rank_no", *DETAIL_COLUMNS)


def night_top20(spark: SparkSession, root: str) -> DataFrame:
    """The 20 hottest places with a night visit."""
    return night_top20_of(wide_place_table(spark, root))


def value_order() -> list[Column]:
    return [_d("ranking_score"), _d("heat_score"), _d("comment_count"),
            _d("comment_score"), _a("poi_id")]


def value_top20_of(w: DataFrame) -> DataFrame:
    scored = _detail(w).withColumn("ranking_score", value_score())
    return top_n(scored, value_order(), 20, "rank_no").select(
        "rank_no", *DETAIL_COLUMNS, half_up("ranking_score", 6).alias("ranking_score"))


def value_top20(spark: SparkSession, root: str) -> DataFrame:
    """The 20 places with the best value for money."""
    return value_top20_of(wide_place_table(spark, root))


RANKING_BUILDERS = {
    "hot": hot_top20_of, "value": value_top20_of, "free": free_top20_of,
    "family": family_top20_of, "night": night_top20_of,
}


def ranking_bundle_of(spark: SparkSession, w: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write the five detail rankings and one combined JSON document.

    Returns the combined rows (ranking, rank_no and the place columns);
    the document is one row whose payload maps ranking name to its list.
    """
    parts = []
    for name, build in RANKING_BUILDERS.items():
        ranked = build(w)
        if "ranking_score" not in ranked.columns:
            ranked = ranked.withColumn("ranking_score", F.lit(None).cast("double"))
        written = write_named(spark, ranked, f"ranking_{name}", out_dir)
        parts.append(written.select(F.lit(name).alias("ranking"), *written.columns))
    combined = parts[0]
    for p in parts[1:]:
        combined = combined.unionByName(p)
    doc = combined.groupBy("ranking").agg(F.sort_array(F.collect_list(F.struct(
        "rank_no", *[c for c in combined.columns if c not in ("ranking", "rank_no")]))).alias("rows"))
    payload = doc.agg(F.to_json(F.map_from_entries(F.collect_list(
        F.struct("ranking", "rows")))).alias("payload"))
    write_named(spark, payload, "ranking_bundle_document", out_dir)
    return combined


def ranking_bundle(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the hot, value, free, family and night rankings and their document."""
    return ranking_bundle_of(spark, wide_place_table(spark, root))


def overview_document_of(w: DataFrame) -> DataFrame:
    figures = w.agg(
        F.count_distinct("poi_id").alias("poi_count"),
        F.count_distinct("city_name").alias("city_count"),
        F.count_distinct("province").alias("province_count"),
        F.count_if(F.col("is_free") == 1).alias("free_count"),
        F.coalesce(F.sum("comment_count"), F.lit(0)).cast("long").alias("total_comments"),
        half_up(F.avg("comment_score"), 2).alias("avg_score"),
        half_up(F.avg("heat_score"), 2).alias("avg_heat"))
    return figures.select(F.to_json(F.struct(*figures.columns)).alias("payload"))


def overview_document(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The home-page overview as a one-row JSON document, written as a table."""
    return write_named(spark, overview_document_of(wide_place_table(spark, root)),
                       "overview_document", out_dir)


def geo_preview_of(w: DataFrame) -> DataFrame:
    has_geo = (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
               & (F.col("latitude") != 0) & (F.col("longitude") != 0))
    return w.where(has_geo).select(
        "poi_id", "poi_name", "province", "city_name", "region_name", "latitude", "longitude",
        F.array_join(F.slice(tag_array("tag_list"), 1, 3), " | ").alias("tag_text"),
        F.concat(F.col("poi_name"), F.lit(" 空间预览")).alias("preview_title"))


def geo_preview_table(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Map preview rows of places with usable coordinates, written as a table."""
    return write_named(spark, geo_preview_of(wide_place_table(spark, root)),
                       "geo_preview_table", out_dir)


def map_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every place for the panorama map as CSV: map coordinates and price label, read back."""
    w = wide_place_table(spark, root)
    located = has_coordinates("latitude", "longitude")
    shifted = gcj02_to_bd09("longitude", "latitude")
    rows = w.select("poi_id", "poi_name", located.alias("has_coordinate"),
                    F.when(located, shifted["lng"]).alias("map_longitude"),
                    F.when(located, shifted["lat"]).alias("map_latitude"),
                    price_text("price", F.bround).alias("price_text"))
    # Names are never missing, so an empty one is restored as such.
    return csv_exported(rows, output_path(spark, "map_export", out_dir)).fillna("", ["poi_name"])
