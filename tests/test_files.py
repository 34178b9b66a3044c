"""File sources and sinks: exact round trips on small rows built here."""

from __future__ import annotations

from pyspark.sql import types as T

from sightline.sources import files

ROWS = [(1, "城墙, \"东门\"", 3.5), (2, "line\nbreak", None), (3, "", 0.0)]
SCHEMA = "id int, name string, score double"


def test_csv_round_trip_typed_and_text(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    files.write_csv(df, scratch + "/csv")
    typed = files.read_csv_typed(spark, scratch + "/csv", df.schema)
    assert sorted(typed.collect()) == sorted(
        [(1, "城墙, \"东门\"", 3.5), (2, "line\nbreak", None), (3, None, 0.0)])
    text = files.read_csv_text(spark, scratch + "/csv")
    cast = files.cast_columns(text, {"id": "int", "score": "double"})
    assert sorted(r["id"] for r in cast.collect()) == [1, 2, 3]


def test_bad_cells_become_null(spark, scratch):
    bad = spark.createDataFrame([("x", "abc"), ("2", "1.5")], "id string, score string")
    cast = files.cast_columns(bad, {"id": "int", "score": "double"})
    assert sorted(cast.collect(), key=str) == sorted([(None, None), (2, 1.5)], key=str)


def test_json_document_round_trip(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    doc = files.json_document(df)
    assert doc.count() == 1
    back = files.read_json_document(spark, doc, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    broken = spark.createDataFrame([("not json",)], "payload string")
    assert files.read_json_document(spark, broken, df.schema).count() == 0


def test_empty_table_then_appends(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    files.create_empty_like(df, scratch + "/t")
    assert spark.read.parquet(scratch + "/t").count() == 0
    files.append_rows(df, scratch + "/t")
    back = files.append_rows(df, scratch + "/t")
    assert back.count() == 6 and back.schema == df.schema
    files.append_rows(df, scratch + "/p", ["id", "name"])
    assert spark.read.parquet(scratch + "/p").columns == ["id", "name"]


def test_json_records_file(spark, scratch):
    path = scratch + "/guides.json"
    # Made-up guide records for the test.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('[{"destination": "川河", "search_text": "川河 夜市"},\n {"destination": "禾寿"}]')
    schema = T.StructType([T.StructField("destination", T.StringType()),
                           T.StructField("search_text", T.StringType())])
    got = files.read_json_records(spark, path, schema).collect()
    assert [r["destination"] for r in got] == ["川河", "禾寿"]
