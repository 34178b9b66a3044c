"""Days on which a place had far more or fewer visitors than is usual there."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.plans.flow import flow_series

MIN_DATES = 8        # dates of a weekday that a place needs before anything counts as usual
MAX_SPREADS = 5      # deviations up to so many times the usual spread are ordinary
HEAVY_RAIN = 15      # mm a day


def middle(values: Column) -> Column:
    """Median of a non-empty array: the middle value, or the mean of the middle two."""
    ordered, n = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def anomalies_of(series: DataFrame) -> DataFrame:
    """Unusual days of a clean flow series, with holiday or rain as cause where either fits.

    Median and median deviation are taken per place and weekday, which single
    wild days cannot move. Repeated rows of a date are merged before the
    shuffle by place, so a group holds one entry a week and stays small.
    """
    days = series.groupBy("poi_id", "date").agg(
        F.max("flow").alias("flow"), F.bool_or(F.col("is_holiday") == 1).alias("holiday"),
        F.bool_or(F.col("precipitation") >= HEAVY_RAIN).alias("rain"))
    usual = days.groupBy("poi_id", F.weekday("date").alias("weekday")).agg(
        F.collect_list(F.struct("date", "flow", "holiday", "rain")).alias("days")).where(
        F.size("days") >= MIN_DATES).withColumn("usual_flow", middle(F.col("days.flow")))
    spread = middle(F.transform("days", lambda d: F.abs(d["flow"] - F.col("usual_flow"))))
    apart = F.col("flow") - F.col("usual_flow")
    cause = F.when(F.col("holiday"), "holiday").when(F.col("rain"), "rain").otherwise("unexplained")
    return usual.withColumn("spread", spread).where("spread > 0").select(
        "poi_id", "weekday", "usual_flow", "spread", F.inline("days")).where(
        F.abs(apart) > MAX_SPREADS * F.col("spread")).select(
        "poi_id", "date", "weekday", "flow", "usual_flow", (apart / F.col("spread")).alias("deviation"),
        cause.alias("cause"))


def flow_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Days with unusually many or few visitors per place, and what explains them."""
    return anomalies_of(flow_series(spark, root))
