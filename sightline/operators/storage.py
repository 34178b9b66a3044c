"""Keeping an intermediate result that several later steps read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from sightline.session import shared_dir


def kept(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there.

    An eager, reliable checkpoint: later steps read the stored rows instead
    of recomputing them, a lost executor costs a re-read rather than a
    recompute, the lineage is cut, and nothing is held in executor memory or
    in the session's cache between jobs.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark) + "/rdd")
    return df.checkpoint(eager=True)


def packed(df: DataFrame) -> DataFrame:
    """Like ``kept``, as compressed Parquet: for long tables whose values repeat.

    A step reads only the columns that it uses. Rows may come back in other
    partitions than they were written from.
    """
    path = f"{shared_dir(df.sparkSession)}/packed-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
