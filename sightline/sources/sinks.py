"""Writing tables and auditing row counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.session import output_path


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return it read back.

    Reading the written files back cuts the lineage: later steps start from
    the stored table, and a lost executor costs a re-read, not a recompute.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_named(spark: SparkSession, df: DataFrame, name: str,
                out_dir: str | None = None) -> DataFrame:
    return write_table(df, output_path(spark, name, out_dir))


def row_counts(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each DataFrame, computed as one union of counts."""
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    if not parts:
        schema = T.StructType([T.StructField("table_name", T.StringType()),
                               T.StructField("row_count", T.LongType())])
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
