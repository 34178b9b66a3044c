"""How good the seven-day forecast would have been in every past week.

All weeks are tested in one pass. Weeks are counted back from the last day of the
series; a week's forecast knows only what lies before it. A place's state is carried
into the week by a window over its days, typical weather by running sums per city and
weekday, so the history is read once, however many weeks it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.functions.clean import half_up
from sightline.operators.joins import sized_broadcast
from sightline.operators.storage import packed
from sightline.plans.flow import TIE_BREAK, flow_series
from sightline.plans.forecast import STATE, flow_factor, holiday_flag

WEEK = 7


def weather_before(series: DataFrame) -> DataFrame:
    """Mean weather of (city_name, weekday) over all weeks before ``week``."""
    sums = series.groupBy("city_name", "weekday", "week").agg(
        F.sum("temperature").alias("t"), F.sum("precipitation").alias("p"), F.count(F.lit(1)).alias("n"))
    past = Window.partitionBy("city_name", "weekday").orderBy("week")
    so_far = past.rowsBetween(Window.unboundedPreceding, 0)

    def mean(c: str) -> Column:
        return half_up(F.sum(c).over(so_far) / F.sum("n").over(so_far), 4)
    means = sums.select("city_name", "weekday", "week", mean("t").alias("w_temp"), mean("p").alias("w_precip"),
                        F.coalesce(F.lead("week").over(past), F.lit(0)).alias("until"))
    # A mean holds from the week after its last row up to the week with the next one.
    return means.where("week < until").withColumn("week", F.explode(F.sequence(F.col("week") + 1, "until")))


def backtest_of(series: DataFrame) -> DataFrame:
    """Errors per cutoff (the day before a tested week) and city."""
    series = packed(series)
    last_day = series.agg(F.max("date").alias("last_day"))        # one row
    dated = series.crossJoin(F.broadcast(last_day)).withColumn(
        "week", (-F.floor(F.datediff("last_day", "date") / WEEK)).cast("int"))
    # Dealt by place once, for its days and for the window over them.
    days = dated.repartition("poi_id").groupBy("poi_id", "date", "week", "last_day").agg(
        F.max("flow").alias("actual"),
        F.max_by(F.struct(*STATE), F.struct("flow", *TIE_BREAK)).alias("state"))
    before = Window.partitionBy("poi_id").orderBy("week").rangeBetween(Window.unboundedPreceding, -1)
    known = days.withColumn("state", F.max_by("state", "date").over(before)).where("state IS NOT NULL").select(
        "week", "date", "actual", "state.*", F.weekday("date").alias("weekday"),
        F.date_add("last_day", WEEK * (F.col("week") - 1)).alias("cutoff"))
    rows = known.join(sized_broadcast(packed(weather_before(dated))), ["city_name", "weekday", "week"], "left")
    factor = flow_factor(holiday_flag("date"), F.col("weekday"), F.coalesce("w_precip", "precipitation"),
                         F.coalesce("w_temp", "temperature"))
    error = F.greatest(F.lit(0.0), F.col("flow") * factor) - F.col("actual")
    base = F.when(F.col("actual") > 0, F.col("actual")).otherwise(1.0)
    return rows.withColumn("error", error).groupBy("cutoff", "city_name").agg(
        F.count(F.lit(1)).alias("place_days"), F.avg(F.abs("error")).alias("mae"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
        F.avg(100 * F.abs("error") / base).alias("mape"))


def flow_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Error of the seven-day forecast in every past week, per city."""
    return backtest_of(flow_series(spark, root))
