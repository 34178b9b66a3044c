"""Boundary values of the column rules, on small rows built here (odd ones included)."""

from __future__ import annotations

from pyspark.sql import functions as F

from sightline.functions.clean import (
    distance_class, half_even, half_up, price_level, split_tag_cell, to_number)
from sightline.functions.scores import haversine_km, rank_score, value_score


def one_col(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_price_level_bounds(spark):
    got = one_col(spark, [-1.0, 0.0, 0.01, 99.99, 100.0, 249.9, 250.0, None],
                  price_level, "double")
    assert got == ["0元免费", "0元免费", "0-100元", "0-100元", "100-250元", "100-250元",
                   "250元以上", "250元以上"]


def test_to_number_reads_trimmed_numbers_only(spark):
    got = one_col(spark, [" 68 ", "67.99", "", "abc", "免费", "--", "-1", None], to_number)
    assert got == [68.0, 67.99, None, None, None, None, -1.0, None]


def test_split_tag_cell(spark):
    got = one_col(spark, ["['夜游', '乐园']", "历史人文，漂流/纪念馆", " 峡谷 ", "a|b;c；d、e,f", "", None],
                  split_tag_cell)
    assert got == [["夜游", "乐园"], ["历史人文", "漂流", "纪念馆"], ["峡谷"],
                   ["a", "b", "c", "d", "e", "f"], [], None]


def test_distance_class(spark):
    got = one_col(spark, [" 0-5km", "步行可达", "5-10km", "城区周边", "50km以上", "跨城目的地", "未知", "", None,
                          "other"], distance_class)
    assert got == ["市中心", "市中心", "近郊", "近郊", "远郊", "远郊", "未知距离", "未知距离", "未知距离", "未知距离"]


def test_rounding_of_float_noise(spark):
    # 4.1, 4.0, 3.9 and 4.1 average to 4.0249999999999995 in binary floating point.
    mean = (4.1 + 4.0 + 3.9 + 4.1) / 4
    assert one_col(spark, [mean, 2.5, -2.5], lambda c: half_up(c, 2), "double")[0] == 4.03
    assert one_col(spark, [2.5, 3.5, 0.25], lambda c: half_even(c, 0), "double")[:2] == [2.0, 4.0]


def test_rank_and_value_scores(spark):
    df = spark.createDataFrame(
        [(5.0, 4.5, 99, 0.0), (5.0, 4.5, 99, None), (None, 4.5, 99, 0.0), (5.0, 4.5, None, 10.0)],
        "heat_score double, comment_score double, comment_count int, price double")
    r = [row[0] for row in df.select(rank_score()).collect()]
    assert abs(r[0] - (2.0 + 13.5 + 0.2 * 4.605170185988092 + 0.1)) < 1e-9
    assert abs(r[1] - (r[0] - 0.1)) < 1e-9
    assert r[2] is None and r[3] is None
    v = [row[0] for row in df.select(value_score()).collect()]
    assert abs(v[1] - (4.5 * 0.45 + 5 * 0.35 + 99 / 10000 * 2 - 2)) < 1e-9
    assert abs(v[3] - (4.5 * 0.45 + 5 * 0.35 + 2 - 10 / 500 * 2)) < 1e-9


def test_haversine_zero_for_missing_coordinates(spark):
    df = spark.createDataFrame([(30.0, 120.0, 30.0, 121.0), (0.0, 120.0, 30.0, 121.0),
                                (None, 120.0, 30.0, 121.0)], "a double, b double, c double, d double")
    d = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert abs(d[0] - 96.3) < 0.5 and d[1] == 0.0 and d[2] == 0.0


def test_column_names_are_clean_and_different():
    from sightline.plans.refresh import column_names
    assert column_names(["Poi  Count", "poi-count", "%", "城市 名", "poi count 2"]) == [
        "poi_count", "poi_count_2", "column_3", "城市_名", "poi_count_2_2"]


def test_narrowest_types_lose_no_value(spark):
    from sightline.plans.refresh import narrowest_types
    df = spark.createDataFrame(
        [("1", "1", "12345678901234567890", "2025-01-02", " ", "x"), ("-2", "1.5", "3", None, None, "3"),
         ("", "2e3", "4.5", "2025-02-03", "", "4")], "a string, b string, c string, d string, e string, f string")
    assert narrowest_types(df) == {"a": "bigint", "b": "double", "c": "string", "d": "date",
                                   "e": "string", "f": "string"}


def test_legs_take_the_cheapest_quick_way(spark):
    from sightline.plans.routes import clock, way_to_travel
    df = spark.createDataFrame([(0.5,), (3.0,), (8.0,), (20.0,), (300.0,)], "km double")
    got = [(r[0]["mode"], r[0]["cost"]) for r in df.select(way_to_travel(F.col("km"))).collect()]
    assert got == [("步行", 0.0), ("步行", 0.0), ("公共交通", 4.4), ("出租车", 61.0), ("城际列车", 150.0)]
    assert one_col(spark, [9.0, 12.999], clock, "double") == ["09:00", "13:00"]


def test_price_texts_and_parsing(spark):
    from sightline.functions.text import parse_price_range, price_band_text, price_text
    assert one_col(spark, [0.0, None, 68.4, 68.5], price_text, "double") == ["免费", "免费", "¥68", "¥69"]
    assert one_col(spark, [100.0], lambda c: price_band_text(c, 0.2, suffix="/晚"), "double") == ["¥80-120/晚"]
    got = one_col(spark, ["¥80-120/晚", "约 45 元", "免费", None], parse_price_range)
    assert [tuple(r) if r else None for r in got][:3] == [(80.0, 100.0, 120.0), (45.0, 45.0, 45.0),
                                                          (None, None, None)]


def test_gcj02_to_bd09_matches_formula(spark):
    import math
    from sightline.functions.text import gcj02_to_bd09
    df = spark.createDataFrame([(116.404, 39.915)], "lng double, lat double")
    r = df.select(gcj02_to_bd09("lng", "lat").alias("p")).first()["p"]
    x, y = 116.404, 39.915
    z = math.sqrt(x * x + y * y) + 0.00002 * math.sin(y * math.pi * 3000.0 / 180.0)
    t = math.atan2(y, x) + 0.000003 * math.cos(x * math.pi * 3000.0 / 180.0)
    assert abs(r["lng"] - (z * math.cos(t) + 0.0065)) < 1e-9
    assert abs(r["lat"] - (z * math.sin(t) + 0.006)) < 1e-9
