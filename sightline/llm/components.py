"""Connected components of links held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.corpus import stored


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); the component is its smallest id.

    Works by alternating contraction: each id first hands its larger neighbours
    to its smallest neighbour, then points itself and its smaller neighbours at
    the smallest one. Links shrink to stars in a few rounds, whatever the shape.
    Only link rows move; a hub's neighbours are never gathered in one place.
    Ends when a round changes no link.
    """
    pairs = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .filter("u > v").distinct(), "links")
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        spread = (both.join(low, "u").filter(F.col("v") > F.col("u"))
                  .select(F.col("v").alias("u"), F.col("low").alias("v"))
                  .filter("u > v").distinct())
        low = spread.groupBy("u").agg(F.min("v").alias("low"))
        joined = spread.join(low, "u")
        packed = joined.select("u", F.col("low").alias("v")).unionByName(
            joined.select(F.col("v").alias("u"), F.col("low").alias("v")))
        packed = stored(packed.filter("u > v").distinct(), "links")
        changed = packed.exceptAll(pairs).limit(1).count()
        pairs = packed
        if not changed:
            break
    return pairs.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        pairs.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
