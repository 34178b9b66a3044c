"""Refresh jobs: source audits, catalogue validation, result tables and typed loads."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators.joins import sized_broadcast
from sightline.operators.storage import kept
from sightline.plans import places, rankings
from sightline.session import output_path
from sightline.sources.releases import publish
from sightline.sources.sinks import row_counts, write_named, write_table
from sightline.sources.tables import RAW_TABLES, read_table


def source_row_audit(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every raw input table as stored (repeats and invalid rows included)."""
    return row_counts(spark, {n: read_table(spark, root, n) for n in RAW_TABLES})


# --- catalogue validation ----------------------------------------------------------

def place_validation_of(base: DataFrame, city_dim: DataFrame) -> DataFrame:
    """Catalogue rows failing any check, with every reason in sorted order.

    Repeated ids are found by a per-id count joined back (an aggregate, so
    an id repeated many times is combined map-side), unknown cities by a
    join with the fixed-size city list.
    """
    price = F.trim("price")
    bad_price = (price.isNull() | (price == "") | price.try_cast("double").isNull()
                 | (price.try_cast("double") < 0))
    no_geo = (F.col("latitude").isNull() | F.col("longitude").isNull()
              | (F.col("latitude") == 0) | (F.col("longitude") == 0))
    repeats = base.groupBy("poi_id").agg(F.count(F.lit(1)).alias("_n"))
    known = sized_broadcast(city_dim.select(F.col("city_name").alias("_known")).distinct())
    j = (base.join(repeats, "poi_id", "left")
         .join(known, F.trim("city_name") == F.col("_known"), "left"))
    reasons = F.array_sort(F.filter(F.array(
        F.when(bad_price, "bad_price"), F.when(no_geo, "no_coordinates"),
        F.when(F.col("_known").isNull(), "unknown_city"),
        F.when(F.col("_n") > 1, "repeated_id")), lambda x: x.isNotNull()))
    return (j.select("poi_id", "region_id", "updated_at", reasons.alias("reasons"))
            .where(F.size("reasons") > 0))


def place_validation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Catalogue rows that fail basic checks, written to the quarantine table."""
    bad = place_validation_of(read_table(spark, root, "poi_base"),
                              read_table(spark, root, "city_dim"))
    return write_named(spark, bad, "poi_quarantine", out_dir)


# --- the 21 result tables ----------------------------------------------------------

RESULT_TABLES = {
    "city_dashboard": places.city_dashboard_of,
    "province_dashboard": places.province_dashboard_of,
    "city_top8": rankings.city_top8_of,
    "province_top8": rankings.province_top8_of,
    "hot_top100": rankings.hot_top100_of,
    "home_hot10": rankings.home_hot10_of,
    "tag_top20": lambda w: places.tag_top_of(w, 20),
    "price_distribution": places.price_distribution_of,
    "score_distribution": places.score_distribution_of,
    "city_summary": places.city_summary_of,
    "city_tag_summary": places.city_tag_summary_of,
    "city_top10": rankings.city_top10_of,
    "filter_listing": rankings.filter_listing_of,
    "hot_top20": rankings.hot_top20_of,
    "value_top20": rankings.value_top20_of,
    "free_top20": rankings.free_top20_of,
    "family_top20": rankings.family_top20_of,
    "night_top20": rankings.night_top20_of,
    "admin_city_summary": places.city_summary_of,
    "region_summary": places.region_summary_of,
    "tag_top100": lambda w: places.tag_top_of(w, 100),
}


def publish_results(spark: SparkSession, root: str, store: str, number: int,
                    builders: Mapping[str, Callable[[DataFrame], DataFrame]] = RESULT_TABLES) -> None:
    """Compute all result tables anew and show them to readers together, as one release."""
    wide = kept(places.wide_place_table(spark, root))
    publish(spark, store, number, ((name, build(wide)) for name, build in builders.items()))


def poi_result_tables(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Nightly refresh: write the wide table once, then overwrite all 21 result tables.

    Every result reads the stored wide table instead of recomputing it, and
    the returned audit is the row count of each table read back from storage.
    """
    wide = places.poi_wide_table(spark, root, out_dir)
    written = {name: write_named(spark, build(wide), name, out_dir)
               for name, build in RESULT_TABLES.items()}
    return row_counts(spark, written)


# --- typed load of exported result files ----------------------------------------------

LOADED_TYPES = ("bigint", "double", "date", "timestamp")


def column_names(headers: list[str]) -> list[str]:
    """Lower-case names of letters, digits and single underscores, each different.

    A header without any letter or digit is named by its position; of headers that
    come out alike, the later ones get a number.
    """
    names: list[str] = []
    for position, header in enumerate(headers, 1):
        words = "".join(c if c.isalnum() else " " for c in header.lower()).split()
        name = base = "_".join(words) or f"column_{position}"
        number = 1
        while name in names:
            number += 1
            name = f"{base}_{number}"
        names.append(name)
    return names


def read_as(text: Column, kind: str) -> Column:
    """``text`` as a value of type ``kind``, NULL where that would lose something.

    Whole numbers beyond 64 bits are no doubles: the last digits would change.
    """
    value = text.try_cast(kind)
    return F.when(~text.rlike(r"^[+-]?\d+$") | text.try_cast("bigint").isNotNull(), value) \
        if kind == "double" else value


def narrowest_types(table: DataFrame) -> dict[str, str]:
    """For each text column the first of ``LOADED_TYPES`` that holds all its values, else string.

    One aggregate over the table; blank values fit every type, a column of blanks stays text.
    """
    def filled(c: str) -> Column:
        return F.nullif(F.trim(F.col(f"`{c}`")), F.lit(""))
    checks = [F.struct(F.count(filled(c)).alias("filled"), *[
        F.count(read_as(filled(c), kind)).alias(kind) for kind in LOADED_TYPES]).alias(c) for c in table.columns]
    found = table.agg(*checks).first()
    return {c: next((k for k in LOADED_TYPES if found[c]["filled"] and found[c][k] == found[c]["filled"]),
                    "string") for c in table.columns}


def load_typed(spark: SparkSession, csv_path: str, target: str) -> tuple[DataFrame, dict[str, str]]:
    """Load a CSV file with headers into a table whose types follow from all values."""
    text = spark.read.csv(csv_path, header=True, multiLine=True, escape='"')
    text = text.toDF(*column_names(text.columns))
    types = narrowest_types(text)
    return write_table(text.select(*[
        F.col(c) if kind == "string" else read_as(F.trim(c), kind).alias(c) for c, kind in types.items()]),
        target), types


EXPORTED_RESULTS = ("city_dashboard", "hot_top100", "filter_listing")


def result_load_typed(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Export result tables as header CSV, load them back with inferred types.

    Returns one row per loaded column: table, cleaned name, inferred type.
    """
    w = places.wide_place_table(spark, root)
    builders = {"city_dashboard": places.city_dashboard_of,
                "hot_top100": rankings.hot_top100_of, "filter_listing": rankings.filter_listing_of}
    rows = []
    for name in EXPORTED_RESULTS:
        csv_dir = output_path(spark, f"export_csv/{name}", out_dir)
        df = builders[name](w)
        # Header text as an export tool would write it: mixed case and spaces.
        df = df.toDF(*[c.replace("_", " ").title() for c in df.columns])
        df.write.mode("overwrite").option("header", True).option("escape", '"').csv(csv_dir)
        loaded, types = load_typed(spark, csv_dir, output_path(spark, f"typed/{name}", out_dir))
        rows += [(name, c, t) for c, t in types.items()]
    return spark.createDataFrame(rows, "table_name string, column_name string, inferred_type string")


# --- keys between the raw tables ------------------------------------------------------

# Referring columns of each key column.
KEY_RELATIONS = {
    ("poi_base", "poi_id"): ("poi_tag_relation.poi_id", "poi_comment_daily.poi_id", "flow_daily.poi_id",
                             "favorite_events.poi_id", "poi_comments.poi_id"),
    ("city_dim", "city_id"): ("poi_base.city_id",),
    ("app_users", "user_id"): ("favorite_events.user_id", "poi_comments.user_id", "travel_plans.user_id"),
    ("travel_plans", "plan_id"): ("plan_items.plan_id", "plan_requests.plan_id"),
    ("poi_comments", "comment_id"): ("poi_comments.parent_id",),
}


def key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Missing and dangling keys of every relation between the raw tables.

    Rows are counted per key before they meet the target's keys, so a key
    that many rows carry is joined once.
    """
    out = None
    for (table, key), referring in KEY_RELATIONS.items():
        known = read_table(spark, root, table).select(F.col(key).alias("key")).distinct().withColumn(
            "known", F.lit(True))
        for relation in referring:
            source, column = relation.split(".")
            per_key = read_table(spark, root, source).groupBy(F.col(column).alias("key")).agg(
                F.count(F.lit(1)).alias("n"))
            dangling = F.col("key").isNotNull() & F.col("known").isNull()

            def rows(condition=F.lit(True)):
                return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0).cast("long"))
            counts = per_key.join(known, "key", "left").agg(
                rows().alias("row_count"), rows(F.col("key").isNull()).alias("null_rows"),
                rows(dangling).alias("dangling_rows"), F.count_if(dangling).alias("dangling_keys"))
            part = counts.select(F.lit(relation).alias("relation"), F.lit(f"{table}.{key}").alias("target"),
                                 "*")
            out = part if out is None else out.unionByName(part)
    return out
