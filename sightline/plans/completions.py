"""Names for the type-ahead of the place search.

Every beginning of a name is a row, with the best names that it may become. Tasks keep
the best names of each beginning before rows are shuffled, so a single letter that
begins half of all names costs no more than a rare one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators.topk import top_n_per_group
from sightline.plans.places import wide_place_table

NAMES_SHOWN = 12


def completions_of(places: DataFrame, n: int = NAMES_SHOWN) -> DataFrame:
    """The ``n`` best names per kind, scope and typed beginning.

    Scope '' spans everything; cities are also listed within their province and
    places within their city.
    """
    def listed(kind: str, name: str, scope: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), scope.alias("scope"), F.col(name).alias("name"))
    everywhere = F.lit("")
    entries = F.array(
        listed("province", "province", everywhere),
        listed("city", "city_name", everywhere), listed("city", "city_name", F.nullif("province", everywhere)),
        listed("place", "poi_name", everywhere), listed("place", "poi_name", F.nullif("city_name", everywhere)))
    names = (places.select(F.explode(entries).alias("e"), F.coalesce("heat_score", F.lit(0.0)).alias("heat"))
             .select("e.*", "heat").where("scope IS NOT NULL AND name <> ''")
             .groupBy("kind", "scope", "name").agg(F.max("heat").alias("weight")))
    typed = names.withColumn("lower", F.lower("name")).withColumn(
        "typed", F.explode(F.transform(F.sequence(F.lit(1), F.length("lower")),
                                       lambda k: F.substring("lower", 1, k))))
    order = [F.desc(F.col("lower") == F.col("typed")), F.desc("weight"), F.asc("name")]
    return top_n_per_group(typed, ["kind", "scope", "typed"], order, n, "pos").select(
        "kind", "scope", "typed", "pos", "name", "weight")


def name_completions(spark: SparkSession, root: str) -> DataFrame:
    """For every beginning a visitor may type, the best names of provinces, cities and places."""
    return completions_of(wide_place_table(spark, root))
