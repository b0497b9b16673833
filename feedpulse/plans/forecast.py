"""Activity forecasts: damped local trend models, model grid, backtests and model choice.

Spark prepares the daily series (history plus future rows) and turns every
loop of the analysis into a grouping key: model, backtest window, fold and
segment. Each group - one short series - is fitted by
:mod:`feedpulse.models.dlt` inside ``applyInPandas``; scores and the model
choice are aggregates over the predictions.

Models: 1 linear global trend, no regressor; 2 loglinear, none; 3 linear,
dau; 4 loglinear, dau; 5 linear, dau and anomaly; 6 loglinear, dau and
anomaly. Regressor coefficients are non-negative. Future dau is a forecast
of dau (model 1 on the dau series); future anomaly comes from the marks.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import as_date, on_days, utc_day
from feedpulse.models.dlt import Z90, fit_dlt, forecast
from feedpulse.plans.series import SPAN_FIRST, SERIES_UNTIL, TRAIN_UNTIL, future_frame, total_activity_series, \
    with_flag
from feedpulse.session import job_path, source_tag
from feedpulse.sources.sinks import write_table
from feedpulse.sources.tables import Logs

HORIZON = 30

# Model number, global trend and regressors of the six compared models.
MODELS = [(1, "linear", "none"), (2, "loglinear", "none"), (3, "linear", "dau"), (4, "loglinear", "dau"),
          (5, "linear", "dau,anomaly"), (6, "loglinear", "dau,anomaly")]

FIT_OUT = ("event_date date, is_future boolean, actual double, prediction_5 double, prediction double, "
           "prediction_95 double, trend double, regression double")
COEF_OUT = "term string, estimate double, std_error double, n int, n_params int, loglik double, bic double"


def _regressor_names(spec: str) -> list[str]:
    return [] if spec == "none" else spec.split(",")


def _prepare(pdf: pd.DataFrame):
    pdf = pdf.sort_values("t")
    hist = pdf[~pdf["is_future"]]
    fut = pdf[pdf["is_future"]]
    names = _regressor_names(str(pdf["regressors"].iloc[0]))
    kind = str(pdf["global_trend"].iloc[0])
    y = hist["y"].to_numpy(dtype=float)
    mu = float(np.nanmean(y)) if len(y) else 0.0
    sd = float(np.nanstd(y, ddof=1)) if len(y) > 1 else 1.0
    sd = sd if np.isfinite(sd) and sd > 0 else 1.0
    keep, xh, xf = [], [], []
    for name in names:
        col = hist[name].to_numpy(dtype=float)
        s = float(np.std(col, ddof=1)) if len(col) > 1 else 0.0
        if s > 0:
            m = float(np.mean(col))
            keep.append(name)
            xh.append((col - m) / s)
            xf.append((fut[name].to_numpy(dtype=float) - m) / s)
    x_hist = np.column_stack(xh) if xh else np.zeros((len(hist), 0))
    x_fut = np.column_stack(xf) if xf else np.zeros((len(fut), 0))
    z = (y - mu) / sd
    good = ~np.isnan(z)
    fit = fit_dlt(z[good], hist["t"].to_numpy(dtype=float)[good], x_hist[good], kind)
    return pdf, hist, fut, names, keep, mu, sd, fit, x_fut


def _fit_group(keys: list[str]):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, hist, fut, _, _, mu, sd, fit, x_fut = _prepare(pdf)
        good = ~np.isnan(hist["y"].to_numpy(dtype=float))
        h = hist[good]
        rows = []
        past = pd.DataFrame({"event_date": h["event_date"].to_numpy(), "is_future": False,
                             "actual": h["y"].to_numpy(dtype=float),
                             "prediction": mu + sd * fit.fitted,
                             "trend": mu + sd * fit.trend_part, "regression": sd * fit.reg_part})
        past["prediction_5"] = past["prediction"] - Z90 * sd * fit.sigma
        past["prediction_95"] = past["prediction"] + Z90 * sd * fit.sigma
        rows.append(past)
        if len(fut):
            pred, psd, trend_part, reg = forecast(fit, fut["t"].to_numpy(dtype=float), x_fut)
            ahead = pd.DataFrame({"event_date": fut["event_date"].to_numpy(), "is_future": True,
                                  "actual": fut["y"].to_numpy(dtype=float), "prediction": mu + sd * pred,
                                  "trend": mu + sd * trend_part, "regression": sd * reg})
            ahead["prediction_5"] = ahead["prediction"] - Z90 * sd * psd
            ahead["prediction_95"] = ahead["prediction"] + Z90 * sd * psd
            rows.append(ahead)
        out = pd.concat(rows, ignore_index=True)
        for k in keys:
            out[k] = pdf[k].iloc[0]
        return out[keys + ["event_date", "is_future", "actual", "prediction_5", "prediction", "prediction_95",
                           "trend", "regression"]]
    return run


def _coef_group(keys: list[str]):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, _, _, names, keep, _, _, fit, _ = _prepare(pdf)
        se = np.sqrt(np.clip(np.diag(fit.cov), 0, None))
        terms = [("global_intercept", fit.coef[0], se[0]), ("global_slope", fit.coef[1], se[1])]
        for name in names:
            if name in keep:
                i = 2 + keep.index(name)
                terms.append((name, fit.coef[i], se[i]))
            else:
                terms.append((name, 0.0, np.nan))
        dof = max(fit.n - fit.n_params, 1)
        terms += [("level_smoothing", fit.p, np.nan), ("slope_smoothing", fit.q, np.nan),
                  ("damping", fit.d, np.nan), ("noise_sigma", fit.sigma, fit.sigma / np.sqrt(2 * dof))]
        out = pd.DataFrame(terms, columns=["term", "estimate", "std_error"])
        out["n"], out["n_params"], out["loglik"], out["bic"] = fit.n, fit.n_params, fit.loglik, fit.bic
        for k in keys:
            out[k] = pdf[k].iloc[0]
        return out[keys + ["term", "estimate", "std_error", "n", "n_params", "loglik", "bic"]]
    return run


def _key_schema(df: DataFrame, keys: list[str]) -> str:
    return ", ".join(f"{k} {df.schema[k].dataType.simpleString()}" for k in keys)


def fit_series(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One DLT fit per ``keys`` group: in-sample rows and forecasts of the future rows, in original units.

    ``rows`` holds keys, event_date, t, y, is_future, global_trend, regressors
    and the regressor columns dau and anomaly.
    """
    cols = list(dict.fromkeys([*keys, "event_date", "t", "y", "is_future", "global_trend", "regressors", "dau",
                               "anomaly"]))
    schema = f"{_key_schema(rows, keys)}, {FIT_OUT}"
    return rows.select(*cols).groupBy(*keys).applyInPandas(_fit_group(keys), schema)


def fit_coefficients(rows: DataFrame, keys: list[str]) -> DataFrame:
    cols = list(dict.fromkeys([*keys, "event_date", "t", "y", "is_future", "global_trend", "regressors", "dau",
                               "anomaly"]))
    schema = f"{_key_schema(rows, keys)}, {COEF_OUT}"
    return rows.select(*cols).groupBy(*keys).applyInPandas(_coef_group(keys), schema)


def model_specs(models: list[tuple[int, str, str]] = MODELS) -> F.Column:
    return F.array(*[F.struct(F.lit(n).alias("model_number"), F.lit(g).alias("global_trend"),
                              F.lit(r).alias("regressors")) for n, g, r in models])


def with_specs(rows: DataFrame, models: list[tuple[int, str, str]] = MODELS) -> DataFrame:
    """Repeats the series rows once per model specification (a handful of models)."""
    return rows.select("*", F.explode(model_specs(models)).alias("_spec")).select(
        "*", "_spec.model_number", "_spec.global_trend", "_spec.regressors").drop("_spec")


def history_rows(series: DataFrame, response: str, first_day: dt.date) -> DataFrame:
    return series.select("event_date", F.datediff("event_date", F.lit(first_day)).alias("t"),
                         F.col(response).cast("double").alias("y"), F.col("dau").cast("double").alias("dau"),
                         F.col("anomaly").cast("double").alias("anomaly"), F.lit(False).alias("is_future"))


def dau_forecast(series: DataFrame, future: DataFrame, first_day: dt.date) -> DataFrame:
    """Forecast of dau for the future days: model 1 (linear trend, no regressor) on the dau series."""
    hist = history_rows(series, "dau", first_day)
    fut = future.select("event_date", F.datediff("event_date", F.lit(first_day)).alias("t"),
                        F.lit(None).cast("double").alias("y"), F.lit(None).cast("double").alias("dau"),
                        F.col("anomaly").cast("double").alias("anomaly"), F.lit(True).alias("is_future"))
    rows = with_specs(hist.unionByName(fut), [(1, "linear", "none")])
    return fit_series(rows, ["model_number"]).where("is_future").select(
        "event_date", F.col("prediction").alias("dau_forecast"), F.col("prediction_5").alias("dau_5"),
        F.col("prediction_95").alias("dau_95"))


def forecast_rows(series: DataFrame, future: DataFrame, first_day: dt.date) -> DataFrame:
    """History rows of total activity plus future rows carrying forecast dau and the marked flag."""
    hist = history_rows(series, "total_activity", first_day)
    dau = dau_forecast(series, future, first_day)
    fut = future.join(dau, "event_date").select(
        "event_date", F.datediff("event_date", F.lit(first_day)).alias("t"), F.lit(None).cast("double").alias("y"),
        F.col("dau_forecast").alias("dau"), F.col("anomaly").cast("double").alias("anomaly"),
        F.lit(True).alias("is_future"))
    return hist.unionByName(fut)


# -------------------------------------------------------------- backtests

def backtest_splits(series: DataFrame, first_day: dt.date, min_train: int = 7, step: int = 7,
                    horizon: int = 7) -> DataFrame:
    """Rolling and expanding folds: which days train and which test each fold.

    Days are numbered by their offset from the first day (the series is
    gap-free); fold k tests positions min_train+(k-1)*step .. +horizon-1.
    """
    pos = series.select("event_date", F.datediff("event_date", F.lit(first_day)).alias("pos"))
    n = series.agg(F.count(F.lit(1)).alias("_n"))
    folds = F.sequence(F.lit(1), F.greatest(F.lit(0), F.floor((F.col("_n") - min_train - horizon) / step) + 1))
    fold_ids = n.select(F.explode(folds).alias("fold")).where(F.col("fold") >= 1)
    test_start = min_train + (F.col("fold") - 1) * step
    windows = fold_ids.select("fold", F.explode(F.array(F.lit("rolling"), F.lit("expanding"))).alias("window"))
    span = windows.select("window", "fold", test_start.alias("_ts"),
                          F.when(F.col("window") == "rolling", test_start - min_train).otherwise(F.lit(0))
                          .alias("_lo"))
    ranges = span.select("window", "fold", "_ts", F.explode(
        F.sequence("_lo", F.col("_ts") + horizon - 1)).alias("pos"))
    return (ranges.join(pos, "pos")
            .select("window", F.col("fold").cast("int").alias("fold"), "event_date",
                    F.when(F.col("pos") < F.col("_ts"), "train").otherwise("test").alias("role")))


def backtest_predictions(series: DataFrame, first_day: dt.date, min_train: int = 7, step: int = 7,
                         horizon: int = 7) -> DataFrame:
    """Each model refitted on every fold's training days; predictions of its test days."""
    splits = backtest_splits(series, first_day, min_train, step, horizon)
    hist = history_rows(series, "total_activity", first_day)
    rows = (splits.join(hist.drop("is_future"), "event_date")
            .withColumn("is_future", F.col("role") == "test"))
    fits = fit_series(with_specs(rows), ["model_number", "window", "fold"])
    return fits.where("is_future").select("model_number", "window", "fold", "event_date", "actual", "prediction")


SCORES = ["mae", "mse", "smape", "wmape", "mape", "rmsse"]


def scale_of_differences(series: DataFrame, col: str = "total_activity") -> DataFrame:
    """One row: mean squared day-to-day difference of ``col`` (the RMSSE scale)."""
    prev = series.select(F.date_add("event_date", 1).alias("event_date"), F.col(col).alias("_prev"))
    return (series.join(prev, "event_date")
            .agg(F.avg((F.col(col) - F.col("_prev")).cast("double") ** 2).alias("_scale")))


def forecast_scores(predictions: DataFrame, series: DataFrame) -> DataFrame:
    """MAE, MSE, SMAPE, WMAPE, MAPE and RMSSE per model and window, all folds pooled."""
    e = F.col("prediction") - F.col("actual")
    a = F.col("actual")
    agg = predictions.groupBy("model_number", "window").agg(
        F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse"),
        F.avg(F.when(a != 0, F.abs(e / a))).alias("mape"),
        F.avg(F.when((a != 0) | (F.col("prediction") != 0),
                     2 * F.abs(e) / (F.abs(a) + F.abs(F.col("prediction"))))).alias("smape"),
        F.try_divide(F.sum(F.abs(e)), F.nullif(F.sum(F.abs(a)), F.lit(0.0))).alias("wmape"))
    scale = scale_of_differences(series).withColumn("_one", F.lit(1))
    scored = (agg.withColumn("_one", F.lit(1)).join(F.broadcast(scale), "_one")
              .withColumn("rmsse", F.sqrt(F.try_divide(F.col("mse"), F.nullif(F.col("_scale"), F.lit(0.0))))))
    return (scored.select("model_number", "window", *SCORES)
            .unpivot(["model_number", "window"], SCORES, "score", "value")
            .select(F.col("model_number").cast("int").alias("model_number"), "window", "score", "value"))


def best_model(scores: DataFrame) -> DataFrame:
    """Per window and score: the model with the smallest non-NULL value, the lower number on ties."""
    return (scores.where(F.col("value").isNotNull()).groupBy("window", "score")
            .agg(F.min_by("model_number", F.struct("value", "model_number")).alias("model_number"),
                 F.min("value").alias("value")))


def information_criterion(rows: DataFrame) -> DataFrame:
    """BIC of each model fitted on the full series, ranked; the lowest is the best."""
    coef = fit_coefficients(with_specs(rows), ["model_number"])
    per = coef.groupBy("model_number").agg(F.first("n").alias("n"), F.first("n_params").alias("n_params"),
                                           F.first("loglik").alias("loglik"), F.first("bic").alias("bic"))
    specs = rows.sparkSession.createDataFrame(MODELS, "model_number int, global_trend string, regressors string")
    w = Window.partitionBy(F.lit(0)).orderBy("bic", "model_number")
    return (per.join(specs, "model_number")
            .select("model_number", "global_trend", "regressors", F.lit("BIC").alias("criterion"), "n", "n_params",
                    "loglik", "bic", F.row_number().over(w).alias("rank"))
            .withColumn("is_best", F.col("rank") == 1))


# ---------------------------------------------------------------- segments

def segment_activity_rows(feed: DataFrame, marks: DataFrame, first_day: dt.date, until: dt.date,
                          periods: int = HORIZON) -> DataFrame:
    """Daily feed activity per os and per age value, gap-free, plus future rows with the flag."""
    rows = on_days(feed, first_day, until).where(F.col("action").isNotNull())
    segs = rows.select(utc_day("ts").alias("event_date"),
                       F.explode(F.array(
                           F.struct(F.lit("os").alias("dimension"),
                                    F.coalesce(F.col("os"), F.lit("unknown")).alias("dimension_value")),
                           F.struct(F.lit("age").alias("dimension"),
                                    F.coalesce(F.col("age").cast("string"), F.lit("unknown"))
                                    .alias("dimension_value")))).alias("s"))
    counts = segs.groupBy("event_date", "s.dimension", "s.dimension_value").agg(F.count(F.lit(1)).alias("y"))
    last = until + dt.timedelta(days=periods)
    grid = (counts.select("dimension", "dimension_value").distinct()
            .select("dimension", "dimension_value",
                    F.explode(F.sequence(F.lit(first_day), F.lit(last))).alias("event_date")))
    full = grid.join(counts, ["dimension", "dimension_value", "event_date"], "left")
    full = with_flag(full, marks, "flag")
    return full.select("dimension", "dimension_value", "event_date",
                       F.datediff("event_date", F.lit(first_day)).alias("t"),
                       F.when(F.col("event_date") <= F.lit(until), F.coalesce(F.col("y"), F.lit(0)))
                       .cast("double").alias("y"),
                       F.lit(None).cast("double").alias("dau"), F.col("anomaly").cast("double").alias("anomaly"),
                       (F.col("event_date") > F.lit(until)).alias("is_future"),
                       F.lit("linear").alias("global_trend"), F.lit("anomaly").alias("regressors"))


# --------------------------------------------------------------------- jobs

def _series(spark: SparkSession, data_dir: str, until: dt.date = SERIES_UNTIL):
    logs = Logs(spark, data_dir)
    series = total_activity_series(logs.feed, logs.messages, logs.day_marks, SPAN_FIRST, until)
    return logs, series


def _full_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    logs, series = _series(spark, data_dir)
    series = series.cache()
    return forecast_rows(series, future_frame(series, logs.day_marks, HORIZON), SPAN_FIRST)


FORECAST_COLUMNS = ["event_date", "prediction_5", "prediction", "prediction_95"]


def run_dlt_forecast(spark: SparkSession, data_dir: str, global_trend: str = "linear") -> DataFrame:
    rows = with_specs(_full_rows(spark, data_dir), [(1 if global_trend == "linear" else 2, global_trend, "none")])
    return fit_series(rows, ["model_number"]).where("is_future").select(*FORECAST_COLUMNS)


def run_forecast_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    fits = fit_series(with_specs(_full_rows(spark, data_dir)), ["model_number", "global_trend", "regressors"])
    return fits.where("is_future").select(F.col("model_number").cast("int").alias("model_number"), "global_trend",
                                          "regressors", *FORECAST_COLUMNS)


def run_forecast_with_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model 5 (linear trend, dau and anomaly, non-negative coefficients): history fit and 30-day forecast."""
    rows = _full_rows(spark, data_dir)
    fits = fit_series(with_specs(rows, [MODELS[4]]), ["model_number"])
    regs = rows.select("event_date", "dau", "anomaly")
    return fits.join(regs, "event_date").select("event_date", "is_future", "actual", "dau", "anomaly",
                                                "prediction_5", "prediction", "prediction_95", "trend", "regression")


def run_forecast_chained_dau(spark: SparkSession, data_dir: str) -> DataFrame:
    """DAU forecast first, then model 6 of total activity with that forecast as future dau."""
    logs, series = _series(spark, data_dir)
    series = series.cache()
    future = future_frame(series, logs.day_marks, HORIZON)
    dau = dau_forecast(series, future, SPAN_FIRST)
    rows = forecast_rows(series, future, SPAN_FIRST)
    fits = fit_series(with_specs(rows, [MODELS[5]]), ["model_number"]).where("is_future")
    return dau.join(fits, "event_date").select("event_date", "dau_forecast", "dau_5", "dau_95", "prediction_5",
                                               "prediction", "prediction_95")


def run_forecast_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    coef = fit_coefficients(with_specs(_full_rows(spark, data_dir)), ["model_number"])
    return coef.select(F.col("model_number").cast("int").alias("model_number"), "term", "estimate", "std_error")


def run_forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    fits = fit_series(with_specs(_full_rows(spark, data_dir)), ["model_number"])
    return fits.select(F.col("model_number").cast("int").alias("model_number"), "event_date", "is_future",
                       "prediction", "trend", "regression")


def run_activity_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model 6 with forecast dau: history and 30 future days, plus the coefficients as a side table."""
    rows = with_specs(_full_rows(spark, data_dir), [MODELS[5]])
    tag = source_tag(data_dir)
    write_table(fit_coefficients(rows, ["model_number"]), job_path(spark, "activity_forecast", tag, "coefficients"))
    target = job_path(spark, "activity_forecast", tag, "forecast")
    fits = fit_series(rows, ["model_number"]).select(
        "event_date", F.when(~F.col("is_future"), F.col("actual")).alias("actual"), "prediction_5", "prediction",
        "prediction_95", "trend", "regression")
    write_table(fits, target)
    return spark.read.parquet(target)


def _backtest_series(spark: SparkSession, data_dir: str, until: dt.date = TRAIN_UNTIL) -> DataFrame:
    return _series(spark, data_dir, until)[1]


def run_backtest_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest_splits(_backtest_series(spark, data_dir), SPAN_FIRST)


def run_backtest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest_predictions(_backtest_series(spark, data_dir), SPAN_FIRST)


def run_forecast_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    series = _backtest_series(spark, data_dir).cache()
    return forecast_scores(backtest_predictions(series, SPAN_FIRST), series)


def run_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    series = _backtest_series(spark, data_dir).cache()
    return best_model(forecast_scores(backtest_predictions(series, SPAN_FIRST), series))


def run_forecast_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest, score and choose; predictions and scores are written as side tables."""
    series = _backtest_series(spark, data_dir).cache()
    tag = source_tag(data_dir)
    pred_path = job_path(spark, "model_selection", tag, "backtest_predictions")
    write_table(backtest_predictions(series, SPAN_FIRST), pred_path)
    score_path = job_path(spark, "model_selection", tag, "scores")
    write_table(forecast_scores(spark.read.parquet(pred_path), series), score_path)
    return best_model(spark.read.parquet(score_path)).select("window", "score", "model_number", "value")


def run_information_criterion_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    _, series = _series(spark, data_dir)
    return information_criterion(history_rows(series, "total_activity", SPAN_FIRST))


def run_segment_activity_forecast(spark: SparkSession, data_dir: str, until=SERIES_UNTIL) -> DataFrame:
    """30-day forecasts of daily feed activity for every os and age value, one fit per series."""
    logs = Logs(spark, data_dir)
    rows = segment_activity_rows(logs.feed, logs.day_marks, SPAN_FIRST, as_date(until))
    fits = fit_series(rows, ["dimension", "dimension_value"])
    return fits.where("is_future").select("dimension", "dimension_value", *FORECAST_COLUMNS)


# ------------------------------------------------ SQL statements of the results
# DuckDB SQL of the fold layout over the activity series up to 2026-05-10 (70 days, 7/7/7).

BACKTEST_SPLITS_SQL = """
WITH d AS (SELECT CAST(x AS DATE) AS event_date, CAST(x AS DATE) - DATE '2026-03-02' AS pos
           FROM generate_series(DATE '2026-03-02', DATE '2026-05-10', INTERVAL 1 DAY) t(x)),
f AS (SELECT CAST(k AS INT) AS fold, 7 + (k - 1) * 7 AS ts FROM range(1, 10) t(k)),
w AS (SELECT 'rolling' AS "window" UNION ALL SELECT 'expanding')
SELECT w."window", f.fold, d.event_date, CASE WHEN d.pos < f.ts THEN 'train' ELSE 'test' END AS role
FROM w, f, d
WHERE d.pos <= f.ts + 6 AND d.pos >= CASE WHEN w."window" = 'rolling' THEN f.ts - 7 ELSE 0 END
"""
