"""Tree models of daily flow: tuning on a date split, refit, selection, reports.

The feature table is persisted once and reused by every fit. Two candidate
parameter sets per model family are fitted on the inner training dates and
scored on the validation dates; the better one is refitted on all training
dates and scored on the test dates, and the family with the lower test RMSE
is kept. Only the two split dates and the few metric rows reach the Spark driver.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators.storage import kept
from sightline.plans.flow import FEATURE_COLUMNS, add_features, flow_series, series_profile_of, time_parts
from sightline.session import output_path

# Candidate parameters per model family.
CANDIDATES = {
    "dt": [
        {"maxDepth": 8, "maxBins": 64, "minInstancesPerNode": 30},
        {"maxDepth": 10, "maxBins": 64, "minInstancesPerNode": 20},
    ],
    "gbt": [
        {"maxIter": 24, "maxDepth": 6, "maxBins": 64, "stepSize": 0.08, "subsamplingRate": 0.9},
        {"maxIter": 32, "maxDepth": 8, "maxBins": 64, "stepSize": 0.06, "subsamplingRate": 0.85},
    ],
}
SEED = 42


# Learner of each model family, by its name in pyspark.ml.regression.
LEARNERS = {"dt": "DecisionTreeRegressor", "gbt": "GBTRegressor"}


def fit_trees(family: str, params: dict, rows: DataFrame):
    """A tree model of ``flow``; ``rows`` carry the feature vector."""
    from pyspark.ml import regression
    return getattr(regression, LEARNERS[family])(labelCol="flow", seed=SEED, **params).fit(rows)


def with_vector(rows: DataFrame) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler
    return VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features").transform(rows)


def predict(model, rows: DataFrame, column: str = "prediction") -> DataFrame:
    """``rows`` with the model's flow in ``column``; visitors are never fewer than none."""
    return model.setPredictionCol(column).transform(rows).withColumn(
        column, F.greatest(F.col(column), F.lit(0.0)))


def metrics(pred: DataFrame) -> dict:
    """RMSE, MAE, MAPE (denominator 1 where flow <= 0) and R², in one aggregate."""
    err = F.col("prediction") - F.col("flow")
    denom = F.when(F.col("flow") > 0, F.col("flow")).otherwise(1.0)
    r = pred.agg(F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mae"),
                 F.avg(F.abs(err) / denom).alias("mape"), F.sum(err * err).alias("sse"),
                 F.var_pop("flow").alias("var"), F.count(F.lit(1)).alias("n")).first()
    sst = (r["var"] or 0.0) * r["n"]
    r2 = 1 - r["sse"] / sst if sst else 0.0
    return {"rmse": r["rmse"], "mae": r["mae"], "mape": r["mape"], "r2": r2, "rows": r["n"]}


@dataclass
class FlowModelRun:
    trials: list           # dicts: family, phase, trial_no, params, metrics
    best_family: str
    models: dict           # family -> model fitted on all training dates
    test: DataFrame        # test-part feature rows
    split_dates: tuple


def run_flow_models(features: DataFrame) -> FlowModelRun:
    features = kept(with_vector(features))
    _, d1, d2 = time_parts(features)
    train = features.where(F.col("date") <= F.lit(d1))
    inner = features.where(F.col("date") <= F.lit(d2))
    valid = features.where((F.col("date") > F.lit(d2)) & (F.col("date") <= F.lit(d1)))
    test = features.where(F.col("date") > F.lit(d1))
    trials, models, test_rmse = [], {}, {}
    for family, grid in CANDIDATES.items():
        best = None
        for i, params in enumerate(grid, start=1):
            m = metrics(predict(fit_trees(family, params, inner), valid))
            trials.append({"family": family, "phase": "valid", "trial_no": i,
                           "params": params, **m})
            if best is None or m["rmse"] < best[1]["rmse"]:
                best = (params, m)
        model = fit_trees(family, best[0], train)
        m = metrics(predict(model, test))
        trials.append({"family": family, "phase": "test", "trial_no": 0, "params": best[0], **m})
        models[family], test_rmse[family] = model, m["rmse"]
    best_family = min(test_rmse, key=lambda k: test_rmse[k])
    return FlowModelRun(trials, best_family, models, test, (d1, d2))


def tuning_table(spark: SparkSession, run: FlowModelRun) -> DataFrame:
    rows = [(t["family"], t["phase"], t["trial_no"], json.dumps(t["params"], sort_keys=True),
             float(t["rmse"]), float(t["mae"]), float(t["mape"]), float(t["r2"]), int(t["rows"]),
             t["family"] == run.best_family and t["phase"] == "test") for t in run.trials]
    schema = ("model string, phase string, trial_no int, params string, rmse double, "
              "mae double, mape double, r2 double, row_count long, chosen boolean")
    return spark.createDataFrame(rows, schema)


def flow_model_tuning(spark: SparkSession, root: str) -> DataFrame:
    """Validation trials and test scores of both tree families; the chosen one flagged."""
    return tuning_table(spark, run_flow_models(add_features(flow_series(spark, root))))


def test_predictions_of(run: FlowModelRun, n: int = 300) -> DataFrame:
    """The ``n`` test rows that the chosen model misses most, values rounded for display."""
    rows = run.test
    by_family = {family: f"{family}_prediction" for family in run.models}
    for family, column in by_family.items():
        rows = predict(run.models[family], rows, column)
    rows = rows.withColumn("prediction", F.col(by_family[run.best_family])).withColumn(
        "abs_error", F.abs(F.col("prediction") - F.col("flow")))
    # Cut before rounding, which could let a smaller error in.
    worst = rows.orderBy(F.desc("abs_error"), "poi_id", "date").limit(n).withColumnsRenamed(
        {"date": "actual_date", "flow": "actual_flow"})
    visitors = ["actual_flow", "prediction", "abs_error", *by_family.values()]
    worst = worst.withColumns({c: F.round(c).cast("long") for c in visitors} | {
        c: F.round(c, 1) for c in ("temperature", "precipitation")})
    return worst.select("poi_id", "poi_name", "city_name", "actual_date", *visitors[:3], "temperature",
                        "precipitation", "weekday", "is_holiday", "holiday_name", *visitors[3:])


def flow_test_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The 300 test rows with the largest error of the chosen model, with both models."""
    return test_predictions_of(run_flow_models(add_features(flow_series(spark, root))))


def importance_table(spark: SparkSession, run: FlowModelRun) -> DataFrame:
    values = run.models[run.best_family].featureImportances.toArray()
    rows = sorted(((name, round(float(v), 6)) for name, v in zip(FEATURE_COLUMNS, values)),
                  key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame(rows, "feature_name string, importance double")


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Importance of each of the 13 features in the chosen flow model, sorted."""
    return importance_table(spark, run_flow_models(add_features(flow_series(spark, root))))


REPORT_SCHEMA = (
    "model string, train_rows long, valid_rows long, test_rows long, place_count long, city_count long, "
    "first_date date, last_date date, test_from date, settings string, rmse double, mae double, r2 double, "
    "mape double, chosen boolean")


def training_report_of(features: DataFrame, run: FlowModelRun, out_dir: str | None = None) -> DataFrame:
    """Size and span of the parts, settings and test errors of both models; written as one JSON document.

    ``mape`` is in percent.
    """
    spark = features.sparkSession
    rows = {r["part"]: r for r in time_parts(features)[0].groupBy("part").agg(
        F.sum("row_count").alias("n"), F.min("date").alias("first")).collect()}
    sizes = [rows[p]["n"] if p in rows else 0 for p in ("train", "valid", "test")]
    whole = series_profile_of(features).first()
    table = [(t["family"], *sizes, whole["poi_count"], whole["city_count"], whole["min_date"], whole["max_date"],
              rows["test"]["first"], json.dumps(t["params"], sort_keys=True), t["rmse"], t["mae"], t["r2"],
              100 * t["mape"], t["family"] == run.best_family) for t in run.trials if t["phase"] == "test"]
    report = spark.createDataFrame(table, REPORT_SCHEMA)
    document = report.agg(F.to_json(F.sort_array(F.collect_list(F.struct("*")))).alias("value"))
    document.write.mode("overwrite").text(output_path(spark, "flow_training_report.json", out_dir))
    return report


def flow_training_report(spark: SparkSession, root: str) -> DataFrame:
    """How the training of both flow models went, and which one was chosen."""
    features = kept(add_features(flow_series(spark, root)))
    return training_report_of(features, run_flow_models(features))


def flow_forecast_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The whole visitor-flow job; returns the row count of every table it wrote.

    Cleans the feed (with quarantine), builds and stores the features, tunes
    and selects the tree model, forecasts seven days per place and city, and
    writes the impact, cluster and report tables.
    """
    from sightline.plans import flow as fl
    from sightline.plans import forecast as fc
    from sightline.sources.sinks import row_counts, write_named

    clean = fl.flow_clean(spark, root, out_dir)
    features = write_named(spark, add_features(clean), "flow_features", out_dir)
    run = run_flow_models(features)
    out = {
        "flow_clean": clean, "flow_features": features,
        "flow_model_tuning": tuning_table(spark, run),
        "flow_test_predictions": test_predictions_of(run),
        "feature_importance": importance_table(spark, run),
    }
    place = write_named(spark, fc.future_forecast_of(clean), "future_forecast_7d", out_dir)
    city = fc.city_forecast_of(place)
    out.update({
        "future_forecast_7d": place, "city_forecast": city,
        "refine_city_forecast": fc.refine_city_forecast_of(city, fc.weekday_profile_of(clean)),
        "weather_day_summary": fl.weather_day_summary_of(clean),
        "holiday_summary": fl.holiday_summary_of(clean),
        "city_flow_impact_top30": fl.city_flow_impact_top30_of(clean),
        "overall_impact": fl.overall_impact_of(clean),
        "city_clusters": fl.city_clusters_of(clean),
        "series_profile": fl.series_profile_of(clean),
    })
    out["training_report"] = training_report_of(features, run, out_dir)
    written = {name: (df if name in ("flow_clean", "flow_features", "future_forecast_7d")
                      else write_named(spark, df, name, out_dir)) for name, df in out.items()}
    return row_counts(spark, written)
