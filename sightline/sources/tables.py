"""Typed reads of the raw input tables.

Every table is read with an explicit schema, so a changed export fails
loudly instead of silently changing types, and Parquet column pruning and
filter pushdown apply to everything downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_TS, _DT = T.TimestampType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "city_dim": _schema(
        ("city_id", _L), ("city_name", _S), ("province_name", _S), ("parent_city", _S),
        ("longitude", _D), ("latitude", _D)),
    "destination_guides": _schema(
        ("destination", _S), ("search_text", _S), ("traffic", _S), ("hotel", _S),
        ("attractions", T.ArrayType(_S)), ("food", T.ArrayType(_S)), ("tips", _S)),
    "poi_base": _schema(
        ("poi_id", _L), ("region_id", _I), ("city_id", _L), ("poi_name", _S), ("city_name", _S),
        ("district_name", _S), ("region_name", _S), ("price", _S), ("is_free", _I),
        ("has_video", _I), ("sight_level", _S), ("latitude", _D), ("longitude", _D),
        ("distance_km", _D), ("distance_level", _S), ("short_feature", _S), ("updated_at", _TS)),
    "poi_tag_relation": _schema(("poi_id", _L), ("tag_name", _S)),
    "poi_comment_daily": _schema(
        ("poi_id", _L), ("stat_date", _DT), ("comment_score", _D), ("comment_count", _I),
        ("heat_score", _D), ("score_level", _S), ("heat_level", _S)),
    # date is read as text on purpose: the feed carries malformed dates that
    # must be rejected row by row, not fail the scan.
    "flow_daily": _schema(
        ("date", _S), ("poi_id", _L), ("poi_name", _S), ("city_name", _S), ("weekday", _I),
        ("is_holiday", _I), ("holiday_name", _S), ("temperature", _D), ("precipitation", _D),
        ("humidity", _D), ("wind_speed", _D), ("flow", _D)),
    "app_users": _schema(
        ("user_id", _L), ("username", _S), ("role", _S), ("nickname", _S), ("gender", _S),
        ("age", _I), ("city_name", _S), ("phone", _S), ("email", _S),
        ("travel_preference", _S), ("budget_level", _S), ("created_at", _TS)),
    "favorite_events": _schema(
        ("event_id", _L), ("user_id", _L), ("poi_id", _L), ("poi_name", _S), ("province", _S),
        ("city_name", _S), ("region_name", _S), ("created_at", _TS)),
    "poi_comments": _schema(
        ("comment_id", _L), ("user_id", _L), ("poi_id", _L), ("poi_name", _S), ("province", _S),
        ("city_name", _S), ("rating", _I), ("content", _S), ("created_at", _TS),
        ("parent_id", _L)),
    "travel_plans": _schema(
        ("plan_id", _L), ("user_id", _L), ("title", _S), ("destination", _S),
        ("start_date", _DT), ("end_date", _DT), ("budget", _D), ("note", _S),
        ("created_at", _TS), ("updated_at", _TS)),
    "plan_items": _schema(
        ("item_id", _L), ("plan_id", _L), ("day_no", _I), ("item_time", _S), ("item_type", _S),
        ("title", _S), ("location", _S), ("note", _S), ("source", _S), ("created_at", _TS)),
    "theme_words": _schema(("word_id", _L), ("kind", _S), ("topic", _S), ("word", _S), ("effect", _I)),
    "plan_requests": _schema(
        ("plan_id", _L), ("theme", _S), ("preference", _S), ("place_name", _S), ("mode", _S)),
}

# Exports of the operational systems, whose arrival a refresh audits. The word
# list is kept by hand, and requests are written by the plans' own page.
RAW_TABLES = tuple(t for t in SCHEMAS if t not in ("theme_words", "plan_requests"))


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table of the folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
