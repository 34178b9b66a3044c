"""File sources and sinks besides Parquet: header CSV, JSON documents, appends.

CSV exports are read either all as text (then cast by the query with
``try_cast``, so a bad cell becomes NULL instead of failing the job) or
with an explicit schema; nothing infers types by sampling.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with every column as text."""
    return (spark.read.option("header", True).option("multiLine", True)
            .option("escape", '"').csv(path))


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Header CSV read with an explicit schema; malformed cells become NULL."""
    return (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            .option("mode", "PERMISSIVE").schema(schema).csv(path))


def cast_columns(df: DataFrame, casts: Mapping[str, str]) -> DataFrame:
    """Text columns cast by name with ``try_cast``; other columns kept."""
    return df.select(*[F.col(c).try_cast(casts[c]).alias(c) if c in casts else F.col(c)
                       for c in df.columns])


def write_csv(df: DataFrame, path: str) -> None:
    """Header CSV, overwriting the folder."""
    df.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)


BYTE_ORDER_MARK = "\ufeff"   # tells spreadsheet programs that a file is UTF-8
ROWS_PER_FILE = 1_000_000   # a file with line breaks in its values is read by one task


def csv_exported(df: DataFrame, path: str) -> DataFrame:
    """``df`` as header CSV files with a byte-order mark, read back with its own types.

    Quotes, separators, line breaks and outer white space of values survive; an
    empty text comes back as NULL, since CSV has no other sign for it.
    """
    first, *others = df.columns
    exact = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False,
             "ignoreTrailingWhiteSpace": False}
    (df.toDF(BYTE_ORDER_MARK + first, *others).write.mode("overwrite").options(**exact)
     .option("maxRecordsPerFile", ROWS_PER_FILE).csv(path))
    return df.sparkSession.read.options(**exact).option("multiLine", True).option(
        "lineSep", "\n").schema(df.schema).csv(path)


def json_document(df: DataFrame, column: str = "payload") -> DataFrame:
    """All rows of ``df`` as one JSON array document in a one-row table.

    Only for small, bounded results (a ranking, an overview); the rows are
    gathered into one value by design.
    """
    return df.agg(F.to_json(F.collect_list(F.struct(*df.columns))).alias(column))


def read_json_document(spark: SparkSession, doc: DataFrame, schema: T.StructType,
                       column: str = "payload") -> DataFrame:
    """Rows of a JSON array document; a document that does not parse yields no rows."""
    parsed = doc.select(F.from_json(column, T.ArrayType(schema)).alias("rows"))
    return parsed.select(F.explode_outer("rows").alias("r")).where(
        F.col("r").isNotNull()).select("r.*")


def json_documents(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as one JSON document per row, read back with its own types."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return df.sparkSession.read.schema(df.schema).json(path)


def read_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A JSON file holding a list of records (whole-file JSON)."""
    return spark.read.option("multiLine", True).schema(schema).json(path)


def create_empty_like(df: DataFrame, path: str) -> None:
    """Create an empty table at ``path`` with the columns and types of ``df``."""
    df.where(F.lit(False)).write.mode("overwrite").parquet(path)


def append_rows(df: DataFrame, path: str, columns: list[str] | None = None) -> DataFrame:
    """Append ``df`` (or just ``columns`` of it) to the table at ``path``; return it read back."""
    (df.select(*columns) if columns else df).write.mode("append").parquet(path)
    return df.sparkSession.read.parquet(path)
