"""Model jobs: fit the mean and volatility models, and diagnose their residuals.

The mean model is an AR(2) on the 24-hour difference of the log series
with a regression on the missing flag; its residuals, scaled by 10, feed
a zero-mean EGARCH(1,1,1) Student-t volatility model.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogcast.operators import correlation as C
from smogcast.operators import egarch as EG
from smogcast.operators import meanmodel as MM
from smogcast.operators.student_t import t_quantile
from smogcast.operators.tasks import per_key_tasks
from smogcast.plans import sqlparts as _q
from smogcast.plans.training import fourier_terms_of, training_frame_of
from smogcast.session import fresh_dir
from smogcast.sources import registry as R
from smogcast.sources import tables

#: Residuals are multiplied by this before the volatility model sees them.
RESID_SCALE = 10.0
#: Lags at which the Ljung-Box statistic is reported.
LJUNG_BOX_LAGS = (10, 24, 48)
#: Longest lag searched for the volatility half-life.
HALF_LIFE_MAX_LAG = 300
#: Percentile of absolute scaled residuals used as the empirical band multiplier.
SHOCK_PERCENTILE = 0.975
RV_WINDOW = 72
RV_MIN_ROWS = 24


# ---------------------------------------------------------------- mean models

def fit_mean_model(frame: DataFrame, min_rows: int = 100) -> DataFrame:
    """Conditional least-squares mean model per station, with its forecast state."""
    grams = MM.mean_model_gram(frame)
    fits = MM.solve_grams(grams, "location_id", ("phi1", "phi2", "b"), min_rows, zero_g_column="x_varies")
    w_desc = Window.partitionBy("location_id").orderBy(F.col("hour_utc").desc())
    tail = (frame.withColumn("_rd", F.row_number().over(w_desc)).where(F.col("_rd") <= 26)
            .groupBy("location_id").agg(
                F.max("hour_utc").alias("last_ts"),
                F.first("log_offset").alias("log_offset"),
                F.transform(F.array_sort(F.collect_list(F.struct("hour_utc", "y"))), lambda s: s["y"]).alias("tail")))
    return fits.join(tail, "location_id").select(
        "location_id", "phi1", "phi2", "b", "sigma2", "log_offset", "n", "loglik", "aic", "last_ts", "tail")


def mean_model_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit each station's mean model on its training frame."""
    return fit_mean_model(training_frame_of(tables.archive_records(spark, tables_dir, parameter="pm25")))


def seasonal_ar_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exploratory AR(2) x seasonal AR(1)_24 fit on the 24-hour-differenced log series."""
    frame = training_frame_of(tables.archive_records(spark, tables_dir, parameter="pm25")).withColumn(
        "ly", F.when(F.col("pm25") > 0, F.ln("pm25")))
    grams = MM.seasonal_ar_gram(frame, y="ly")
    fits = MM.solve_grams(grams, "location_id", ("phi1", "phi2", "seasonal_phi"), 100)
    return fits.select("location_id", "phi1", "phi2", "seasonal_phi", "sigma2", "n", "loglik", "aic")


def fitted_values(frame: DataFrame, models: DataFrame) -> DataFrame:
    """One-step fitted values and residuals of each station's mean model over its frame.

    ``models`` has location_id, phi1, phi2, b, log_offset (one row per
    station); y is recomputed with the model's own log offset.
    """
    m = models.select("location_id", F.col("phi1").alias("_p1"), F.col("phi2").alias("_p2"),
                      F.col("b").alias("_b"), F.col("log_offset").alias("_off"))
    f = frame.select("location_id", "hour_utc", "imputed", "is_missing").join(m, "location_id")
    f = f.withColumn("y", F.ln(F.col("imputed") + F.col("_off"))) \
        .withColumn("_u", F.col("y") - F.col("_b") * F.col("is_missing"))
    w = Window.partitionBy("location_id").orderBy("hour_utc")
    u = F.col("_u")
    d1 = F.lag(u, 1).over(w) - F.lag(u, 25).over(w)
    d2 = F.lag(u, 2).over(w) - F.lag(u, 26).over(w)
    y_hat = F.col("_b") * F.col("is_missing") + F.lag(u, 24).over(w) + F.col("_p1") * d1 + F.col("_p2") * d2
    out = f.select("location_id", "hour_utc", "y", "is_missing", "_off",
                   F.when(F.row_number().over(w) > 26, y_hat).alias("y_hat"))
    return out.select("location_id", "hour_utc", "y", "is_missing", "y_hat",
                      (F.col("y") - F.col("y_hat")).alias("resid"),
                      (F.exp("y_hat") - F.col("_off")).alias("level_hat"))


def registry_mean(registry: DataFrame, require_vol: bool = False) -> DataFrame:
    latest = R.latest_models(registry, require_vol)
    return latest.select("location_id", "model_id", "mean.phi1", "mean.phi2", "mean.b", "mean.log_offset", "vol")


def fitted_residuals_of(archive: DataFrame, registry: DataFrame) -> DataFrame:
    return fitted_values(training_frame_of(archive), registry_mean(registry))


def fitted_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-step fitted values and residuals of each station's saved mean model."""
    return fitted_residuals_of(tables.archive_records(spark, tables_dir, parameter="pm25"), tables.model_registry(spark, tables_dir))


def normality(fitted: DataFrame) -> DataFrame:
    """Jarque-Bera test of the residuals per station: n, skewness, kurtosis (3 for a normal distribution), jb_stat, p_value.

    Stations with fewer than two residuals, or only equal ones, have no row.
    """
    x = F.col("resid")
    moments = fitted.where(x.isNotNull()).groupBy("location_id").agg(
        F.count(x).alias("n"), F.skewness(x).alias("skewness"), (F.kurtosis(x) + 3).alias("kurtosis"), (F.min(x) < F.max(x)).alias("_varies"))
    tested = moments.where("_varies").drop("_varies").withColumn(
        "jb_stat", F.col("n") / 6 * (F.col("skewness") ** 2 + (F.col("kurtosis") - 3) ** 2 / 4))
    return tested.withColumn("p_value", F.exp(-F.col("jb_stat") / 2))


def scaled_residuals(fitted: DataFrame) -> DataFrame:
    """r = 10 x residual on observed rows with a residual: location_id, hour_utc, r."""
    return fitted.where((F.col("is_missing") == 0) & F.col("resid").isNotNull()).select(
        "location_id", "hour_utc", (F.col("resid") * RESID_SCALE).alias("r"))


def realised_vol(fitted: DataFrame) -> DataFrame:
    r = scaled_residuals(fitted)
    w = Window.partitionBy("location_id").orderBy("hour_utc")
    frame = w.rowsBetween(-(RV_WINDOW - 1), 0)
    return r.select("location_id", "hour_utc", F.abs("r").alias("abs_r"),
                    F.when(F.count("r").over(frame) >= RV_MIN_ROWS, F.avg(F.abs("r")).over(frame)).alias("rv"),
                    F.lead("hour_utc").over(w).isNull().alias("is_last"))


def realised_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling mean absolute scaled residual over the last 72 observed rows."""
    return realised_vol(fitted_residuals(spark, tables_dir))


def shock_quantile_of(fitted: DataFrame) -> DataFrame:
    r = scaled_residuals(fitted)
    return r.groupBy("location_id").agg(F.count("r").alias("n"),
                                        F.percentile(F.abs("r"), SHOCK_PERCENTILE).alias("crit"))


def shock_quantile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """97.5th percentile of absolute scaled residuals per station."""
    return shock_quantile_of(fitted_residuals(spark, tables_dir))


# ---------------------------------------------------------------- volatility models

def standardised_of(fitted: DataFrame, vol_models: DataFrame) -> DataFrame:
    """Conditional sigma, z, z^2 per observed row under each station's volatility parameters.

    ``vol_models``: location_id, omega, alpha, gamma, beta (one row per station).
    """
    r = scaled_residuals(fitted).join(vol_models.select("location_id", "omega", "alpha", "gamma", "beta"),
                                      "location_id")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("hour_utc")
        rr = pdf["r"].to_numpy(dtype=float)
        p = pdf.iloc[0]
        sigma, z, z2, _ = EG.standardise(rr, p["omega"], p["alpha"], p["gamma"], p["beta"])
        return pd.DataFrame({"location_id": pdf["location_id"].to_numpy(), "hour_utc": pdf["hour_utc"].to_numpy(),
                             "r": rr, "sigma": sigma, "z": z, "z2": z2})

    return per_key_tasks(r, "location_id").groupBy("location_id").applyInPandas(
        run, "location_id bigint, hour_utc timestamp, r double, sigma double, z double, z2 double")


def registry_vol(registry: DataFrame) -> DataFrame:
    latest = R.latest_models(registry, require_vol=True)
    return latest.select("location_id", "vol.omega", "vol.alpha", "vol.gamma", "vol.beta", "vol.nu")


def standardised_residuals_of(archive: DataFrame, registry: DataFrame) -> DataFrame:
    return standardised_of(fitted_residuals_of(archive, registry), registry_vol(registry))


def standardised_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conditional volatility, standardised residuals and squares under the saved volatility model."""
    return standardised_residuals_of(tables.archive_records(spark, tables_dir, parameter="pm25"),
                                     tables.model_registry(spark, tables_dir))


def ljung_box_of(std: DataFrame, lags=LJUNG_BOX_LAGS) -> DataFrame:
    a = C.acf(std, "location_id", "hour_utc", "z2", max(lags))
    out = None
    for h in lags:
        q = a.where((F.col("lag") >= 1) & (F.col("lag") <= h)).groupBy("location_id").agg(
            F.first("n").alias("n"),
            F.sum(F.col("acf") * F.col("acf") / (F.col("n") - F.col("lag"))).alias("_s"))
        q = q.where(F.lit(h) < F.col("n")).select(
            "location_id", F.lit(h).alias("lag"), (F.col("n") * (F.col("n") + 2) * F.col("_s")).alias("q_stat"))
        q = q.withColumn("p_value", C.ljung_box_p_value(F.col("q_stat"), h))
        out = q if out is None else out.unionByName(q)
    return out


def residual_ljung_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ljung-Box tests of squared standardised residuals at lags 10, 24 and 48."""
    return ljung_box_of(standardised_residuals(spark, tables_dir))


def half_life_of(fitted: DataFrame, max_lag: int = HALF_LIFE_MAX_LAG) -> DataFrame:
    r2 = scaled_residuals(fitted).withColumn("r2", F.col("r") * F.col("r"))
    a = C.acf(r2, "location_id", "hour_utc", "r2", max_lag)
    return a.groupBy("location_id").agg(
        F.min(F.when((F.col("lag") >= 1) & (F.col("acf") < 0.5), F.col("lag"))).cast("int").alias("half_life_hours"),
        F.max(F.when(F.col("lag") == 24, F.col("acf"))).alias("acf_24"),
        F.max(F.when(F.col("lag") == 72, F.col("acf"))).alias("acf_72"),
    ).select("location_id", "half_life_hours", (F.col("half_life_hours") / 24.0).alias("half_life_days"),
             "acf_24", "acf_72")


def volatility_half_life(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First lag where the ACF of squared scaled residuals drops below one half."""
    return half_life_of(fitted_residuals(spark, tables_dir))


def qq_of(std: DataFrame, vol_models: DataFrame) -> DataFrame:
    z = std.select("location_id", "z").join(vol_models.select("location_id", "nu"), "location_id")
    w = Window.partitionBy("location_id").orderBy("z")
    ranked = z.select("location_id", "z", "nu", F.row_number().over(w).cast("long").alias("i"),
                      F.count(F.lit(1)).over(Window.partitionBy("location_id")).alias("n"))
    ranked = ranked.where(F.col("n") >= 3)
    last = F.pow(F.lit(0.5), 1.0 / F.col("n"))
    m = (F.when(F.col("i") == F.col("n"), last).when(F.col("i") == 1, 1 - last)
         .otherwise((F.col("i") - 0.3175) / (F.col("n") + 0.365)))
    pts = ranked.withColumn("theoretical", t_quantile(m, F.col("nu")))
    line = pts.groupBy("location_id").agg(F.regr_slope("z", "theoretical").alias("slope"),
                                          F.regr_intercept("z", "theoretical").alias("intercept"))
    return pts.join(line, "location_id").select("location_id", "i", "theoretical", F.col("z").alias("ordered"),
                                                "slope", "intercept")


def residual_qq_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted standardised residuals against Student-t quantiles, with the fitted line."""
    reg = tables.model_registry(spark, tables_dir)
    arch = tables.archive_records(spark, tables_dir, parameter="pm25")
    return qq_of(standardised_residuals_of(arch, reg), registry_vol(reg))


VOL_FIT_SCHEMA = ("location_id bigint, omega double, alpha double, gamma double, beta double, nu double, "
                  "n bigint, loglik double, aic double, converged boolean, last_log_var double, last_resid double")


def fit_volatility(resid: DataFrame, min_rows: int = 100) -> DataFrame:
    """EGARCH(1,1,1)-t maximum-likelihood fit per station on scaled residuals (location_id, hour_utc, r)."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("hour_utc")
        r = pdf["r"].to_numpy(dtype=float)
        if len(r) < min_rows:
            return pd.DataFrame(columns=VOL_FIT_SCHEMA_COLS)
        res = EG.fit(r)
        om, al, ga, be, nu = res["params"][:5]
        lns2 = EG.filter_log_var(r, om, al, ga, be)
        return pd.DataFrame([{
            "location_id": int(pdf["location_id"].iloc[0]), "omega": om, "alpha": al, "gamma": ga, "beta": be,
            "nu": nu, "n": len(r), "loglik": res["loglik"], "aic": 10 - 2 * res["loglik"],
            "converged": res["converged"], "last_log_var": float(lns2[-1]), "last_resid": float(r[-1])}])

    data = per_key_tasks(resid.select("location_id", "hour_utc", "r"), "location_id")
    return data.groupBy("location_id").applyInPandas(run, VOL_FIT_SCHEMA)


VOL_FIT_SCHEMA_COLS = [c.split()[0] for c in VOL_FIT_SCHEMA.split(", ")]


def volatility_model_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-mean EGARCH(1,1,1) Student-t fit per station on its scaled observed residuals."""
    fitted = fitted_residuals(spark, tables_dir)
    return fit_volatility(scaled_residuals(fitted)).select(
        "location_id", "omega", "alpha", "gamma", "beta", "nu", "n", "loglik", "aic", "converged")


FOURIER_FIT_SCHEMA = ("location_id bigint, omega double, alpha double, gamma double, beta double, nu double, "
                      "delta_sin_24 double, delta_cos_24 double, delta_sin_168 double, delta_cos_168 double, "
                      "n bigint, loglik double, aic double, converged boolean")


def fit_fourier_volatility(resid_with_terms: DataFrame, min_rows: int = 100) -> DataFrame:
    """EGARCH fit with daily and weekly sine-cosine terms in the log-variance equation."""
    names = ["sin_24", "cos_24", "sin_168", "cos_168"]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("hour_utc")
        r = pdf["r"].to_numpy(dtype=float)
        if len(r) < min_rows:
            return pd.DataFrame(columns=[c.split()[0] for c in FOURIER_FIT_SCHEMA.split(", ")])
        design = pdf[names].to_numpy(dtype=float)
        res = EG.fit(r, design)
        p = res["params"]
        return pd.DataFrame([{
            "location_id": int(pdf["location_id"].iloc[0]), "omega": p[0], "alpha": p[1], "gamma": p[2],
            "beta": p[3], "nu": p[4], "delta_sin_24": p[5], "delta_cos_24": p[6], "delta_sin_168": p[7],
            "delta_cos_168": p[8], "n": len(r), "loglik": res["loglik"], "aic": 2 * 9 - 2 * res["loglik"],
            "converged": res["converged"]}])

    return per_key_tasks(resid_with_terms, "location_id").groupBy("location_id").applyInPandas(
        run, FOURIER_FIT_SCHEMA)


def fourier_volatility_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EGARCH volatility fit with Fourier regressors in the log-variance, per station.

    The regressors are indexed by observed-row position (as the terms
    are), and the residual series is the same as the plain fit's.
    """
    archive = tables.archive_records(spark, tables_dir, parameter="pm25")
    registry = tables.model_registry(spark, tables_dir)
    frame = training_frame_of(archive)
    r = scaled_residuals(fitted_values(frame, registry_mean(registry)))
    terms = fourier_terms_of(frame)
    return fit_fourier_volatility(r.join(terms.drop("t"), ["location_id", "hour_utc"]))


# ---------------------------------------------------------------- training and summaries

def model_training(spark: SparkSession, tables_dir: str, target_dir: str | None = None,
                   trained_at: dt.datetime | None = None) -> DataFrame:
    """Train and save per-station mean and volatility models from the archive.

    The training frame is written once to the run folder (cutting its
    lineage), the mean model is fitted on it, its scaled residuals feed
    the EGARCH fit, and one registry row per station is appended to the
    model store, which is returned.
    """
    run = target_dir or fresh_dir(spark, "model_training")
    training_frame_of(tables.archive_records(spark, tables_dir, parameter="pm25")).write.mode("errorifexists").parquet(f"{run}/frame")
    frame = spark.read.parquet(f"{run}/frame")
    mean = fit_mean_model(frame)
    mean.write.mode("errorifexists").parquet(f"{run}/mean")
    mean = spark.read.parquet(f"{run}/mean")
    vol = fit_volatility(scaled_residuals(fitted_values(frame, mean)))
    stamp = F.lit(trained_at).cast("timestamp") if trained_at else F.current_timestamp()
    rows = mean.join(vol, "location_id", "left").select(
        F.xxhash64("location_id", stamp).alias("model_id"), "location_id", stamp.alias("trained_at"),
        F.col("last_ts").alias("train_end"),
        F.struct(mean["phi1"], mean["phi2"], mean["b"], mean["sigma2"], mean["log_offset"], mean["loglik"],
                 mean["aic"], mean["n"]).alias("mean"),
        F.when(vol["omega"].isNotNull(), F.struct(
            vol["omega"], vol["alpha"], vol["gamma"], vol["beta"], vol["nu"], F.lit(RESID_SCALE).alias("scale"),
            vol["loglik"], vol["aic"], vol["last_log_var"], vol["last_resid"], vol["converged"])).alias("vol"))
    R.save_models(rows, f"{run}/models")
    return R.load_models(spark, f"{run}/models")


SUMMARY_SCHEMA = ("location_id bigint, model string, term string, estimate double, std_error double, "
                  "loglik double, aic double, bic double, n bigint, jb_stat double, jb_p_value double")
SUMMARY_COLUMNS = [c.split()[0] for c in SUMMARY_SCHEMA.split(", ")]


def _jarque_bera(x: np.ndarray):
    n = len(x)
    if n < 3:
        return None, None
    c = x - x.mean()
    m2 = float(np.mean(c ** 2))
    if m2 <= 0:
        return None, None
    skew = float(np.mean(c ** 3)) / m2 ** 1.5
    kurt = float(np.mean(c ** 4)) / m2 ** 2
    jb = n / 6.0 * (skew ** 2 + (kurt - 3.0) ** 2 / 4.0)
    return jb, math.exp(-jb / 2.0)


def _hessian_se(f, x: np.ndarray) -> np.ndarray:
    """Standard errors from a central-difference Hessian of a log-likelihood at its maximum."""
    k = len(x)
    h = 1e-4 * np.maximum(1.0, np.abs(x))
    H = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            def at(di, dj):
                y = np.array(x, dtype=float)
                y[i] += di
                y[j] += dj
                return f(y)
            val = (at(h[i], h[j]) - at(h[i], -h[j]) - at(-h[i], h[j]) + at(-h[i], -h[j])) / (4 * h[i] * h[j])
            H[i, j] = H[j, i] = val
    try:
        cov = np.linalg.inv(-H)
        return np.sqrt(np.where(np.diag(cov) > 0, np.diag(cov), np.nan))
    except np.linalg.LinAlgError:
        return np.full(k, np.nan)


def _vol_rows(key: int, r: np.ndarray, design: np.ndarray) -> list[dict]:
    """The terms of the volatility model with the lower AIC."""
    n = len(r)
    plain = EG.fit(r)
    seasonal = EG.fit(r, design, nested=plain)
    aic = lambda res: 2 * len(res["params"]) - 2 * res["loglik"]
    model, res, des = ("volatility", plain, None) if aic(plain) <= aic(seasonal) else ("volatility_fourier", seasonal, design)
    p, k = res["params"], len(res["params"])
    se = _hessian_se(lambda x: EG.loglik(r, x, des), p)
    lns2 = EG.filter_log_var(r, p[0], p[1], p[2], p[3], des @ p[5:] if des is not None else None)
    jb, jbp = _jarque_bera(r / np.exp(0.5 * lns2))
    terms = [*EG.PARAM_NAMES, "delta_sin_24", "delta_cos_24", "delta_sin_168", "delta_cos_168"]
    return [{"location_id": key, "model": model, "term": term, "estimate": float(est), "std_error": float(s), "loglik": res["loglik"],
             "aic": aic(res), "bic": k * math.log(n) - 2 * res["loglik"], "n": n, "jb_stat": jb, "jb_p_value": jbp}
            for term, est, s in zip(terms, p, se)]


def summary_of(archive: DataFrame, registry: DataFrame) -> DataFrame:
    """Coefficients with standard errors, likelihood, AIC, BIC and Jarque-Bera per station and model.

    The mean model is the station's latest saved one, with Gauss-Newton
    errors from its Gram matrix on the training frame.  The volatility model
    is the one with the lower AIC of a plain fit to the scaled residuals and
    one with Fourier terms.
    """
    frame = training_frame_of(archive)
    saved = registry_mean(registry)
    with_y = frame.join(saved.select("location_id", F.col("log_offset").alias("_off")), "location_id") \
        .withColumn("y", F.ln(F.col("imputed") + F.col("_off")))
    grams = MM.mean_model_gram(with_y).join(saved.select("location_id", "phi1", "phi2", "b"), "location_id")

    def mean_rows(batches):
        for pdf in batches:
            out = []
            for _, row in pdf.iterrows():
                n = int(row["n"])
                if n < 3:
                    continue
                G = MM.gram_from_row(row)
                a1, a2, g = float(row["phi1"]), float(row["phi2"]), float(row["b"])
                s = MM.ssr(G, a1, a2, g)
                se = MM.coefficient_errors(G, a1, a2, g, n)
                ll = MM.gaussian_loglik(s, n) if s > 0 else float("nan")
                for term, est, e in zip(("phi1", "phi2", "b"), (a1, a2, g), se):
                    out.append({"location_id": int(row["location_id"]), "model": "mean", "term": term,
                                "estimate": est, "std_error": float(e), "loglik": ll, "aic": 8 - 2 * ll,
                                "bic": 4 * math.log(n) - 2 * ll, "n": n, "jb_stat": None, "jb_p_value": None})
            yield pd.DataFrame(out, columns=SUMMARY_COLUMNS)

    fitted = fitted_values(frame, saved)
    tests = normality(fitted).select("location_id", "jb_stat", F.col("p_value").alias("jb_p_value"))
    mean_part = grams.mapInPandas(mean_rows, SUMMARY_SCHEMA).drop("jb_stat", "jb_p_value").join(tests, "location_id", "left")
    r = scaled_residuals(fitted)
    terms = fourier_terms_of(frame).drop("t")
    data = r.join(terms, ["location_id", "hour_utc"])

    def vol_rows(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("hour_utc")
        if len(pdf) < 100:
            return pd.DataFrame(columns=SUMMARY_COLUMNS)
        design = pdf[["sin_24", "cos_24", "sin_168", "cos_168"]].to_numpy(dtype=float)
        return pd.DataFrame(_vol_rows(int(pdf["location_id"].iloc[0]), pdf["r"].to_numpy(dtype=float), design),
                            columns=SUMMARY_COLUMNS)

    vol_part = per_key_tasks(data, "location_id").groupBy("location_id").applyInPandas(vol_rows, SUMMARY_SCHEMA)
    return mean_part.unionByName(vol_part)


def model_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-station coefficient table with errors, AIC, BIC and residual normality tests."""
    return summary_of(tables.archive_records(spark, tables_dir, parameter="pm25"), tables.model_registry(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LATEST_MODEL = """
m AS (SELECT location_id, "mean".phi1 AS p1, "mean".phi2 AS p2, "mean".b AS b, "mean".log_offset AS off
      FROM model_registry
      QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY trained_at DESC, model_id DESC) = 1)"""

#: Fitted values of the latest mean models, as CTE ``fitted``, and scaled residuals as ``sr``.
FITTED_RESIDUALS_CTE = _q.TRAINING_FRAME + "," + _LATEST_MODEL + """,
f AS (SELECT frame.location_id, hour_utc, is_missing, ln(imputed + off) AS y, p1, p2, b, off,
        row_number() OVER (PARTITION BY frame.location_id ORDER BY hour_utc) AS rn
      FROM frame JOIN m USING (location_id)),
u AS (SELECT *, y - b * is_missing AS u FROM f),
l AS (SELECT *, lag(u, 1) OVER w AS u1, lag(u, 2) OVER w AS u2, lag(u, 24) OVER w AS u24,
        lag(u, 25) OVER w AS u25, lag(u, 26) OVER w AS u26
      FROM u WINDOW w AS (PARTITION BY location_id ORDER BY hour_utc)),
fitted AS (
  SELECT location_id, hour_utc, y, is_missing, off,
    CASE WHEN rn > 26 THEN b * is_missing + u24 + p1 * (u1 - u25) + p2 * (u2 - u26) END AS y_hat
  FROM l),
sr AS (SELECT location_id, hour_utc, 10 * (y - y_hat) AS r FROM fitted WHERE is_missing = 0 AND y_hat IS NOT NULL)"""

#: One-step fitted values and residuals under each station's latest saved mean model.
FITTED_RESIDUALS_SQL = "WITH " + FITTED_RESIDUALS_CTE + """
SELECT location_id, hour_utc, y, is_missing, y_hat, y - y_hat AS resid, exp(y_hat) - off AS level_hat FROM fitted"""

#: Rolling mean absolute scaled residual over 72 observed rows (at least 24).
REALISED_VOLATILITY_SQL = "WITH " + FITTED_RESIDUALS_CTE + """
SELECT location_id, hour_utc, abs(r) AS abs_r,
  CASE WHEN count(r) OVER w >= 24 THEN avg(abs(r)) OVER w END AS rv,
  hour_utc = max(hour_utc) OVER (PARTITION BY location_id) AS is_last
FROM sr WINDOW w AS (PARTITION BY location_id ORDER BY hour_utc ROWS BETWEEN 71 PRECEDING AND CURRENT ROW)"""

#: 97.5th percentile of absolute scaled residuals.
SHOCK_QUANTILE_SQL = "WITH " + FITTED_RESIDUALS_CTE + """
SELECT location_id, count(*) AS n, quantile_cont(abs(r), 0.975) AS crit FROM sr GROUP BY ALL"""

#: First lag below one half in the ACF of squared scaled residuals.
VOLATILITY_HALF_LIFE_SQL = "WITH " + FITTED_RESIDUALS_CTE + """,
x AS (SELECT location_id, row_number() OVER (PARTITION BY location_id ORDER BY hour_utc) AS t,
        r * r - avg(r * r) OVER (PARTITION BY location_id) AS c, count(*) OVER (PARTITION BY location_id) AS n
      FROM sr),
den AS (SELECT location_id, sum(c * c) AS d, max(n) AS n FROM x GROUP BY ALL),
ac AS (SELECT a.location_id, a.t - b.t AS lag, sum(a.c * b.c) / max(den.d) AS acf
       FROM x a JOIN x b ON a.location_id = b.location_id AND a.t - b.t BETWEEN 1 AND 300
       JOIN den ON den.location_id = a.location_id
       WHERE a.t - b.t <= den.n - 1 AND den.d > 0
       GROUP BY ALL)
SELECT den.location_id, CAST(min(lag) FILTER (WHERE acf < 0.5) AS INTEGER) AS half_life_hours,
  min(lag) FILTER (WHERE acf < 0.5) / 24.0 AS half_life_days,
  max(acf) FILTER (WHERE lag = 24) AS acf_24, max(acf) FILTER (WHERE lag = 72) AS acf_72
FROM den LEFT JOIN ac USING (location_id) WHERE den.d > 0 GROUP BY den.location_id"""

_STANDARDISED = FITTED_RESIDUALS_CTE + """,
x AS (SELECT location_id, hour_utc, r, row_number() OVER (PARTITION BY location_id ORDER BY hour_utc) AS t FROM sr),
v AS (SELECT location_id, vol.omega AS omega, vol.alpha AS alpha, vol.gamma AS gamma, vol.beta AS beta
      FROM model_registry WHERE vol IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY trained_at DESC, model_id DESC) = 1),
init AS (SELECT location_id, ln(sum(pow(0.94, t - 1) * r * r) / sum(pow(0.94, t - 1))) AS h1
         FROM x WHERE t <= 75 GROUP BY ALL),
rec(location_id, t, h) AS (
  SELECT init.location_id, 1, h1 FROM init JOIN v USING (location_id)
  UNION ALL
  SELECT rec.location_id, rec.t + 1,
    omega + alpha * (abs(x.r / exp(rec.h / 2)) - sqrt(2 / pi())) + gamma * (x.r / exp(rec.h / 2)) + beta * rec.h
  FROM rec JOIN x ON x.location_id = rec.location_id AND x.t = rec.t JOIN v ON v.location_id = rec.location_id),
std AS (SELECT x.location_id, hour_utc, t, r, exp(h / 2) AS sigma, r / exp(h / 2) AS z, pow(r / exp(h / 2), 2) AS z2
        FROM x JOIN rec USING (location_id, t))"""

#: Conditional sigma, z and z^2 under the latest saved volatility model, by recursion.
STANDARDISED_RESIDUALS_SQL = "WITH RECURSIVE " + _STANDARDISED + """
SELECT location_id, hour_utc, r, sigma, z, z2 FROM std"""

#: Ljung-Box statistics of squared standardised residuals at lags 10, 24 and 48.
RESIDUAL_LJUNG_BOX_SQL = "WITH RECURSIVE " + _STANDARDISED + """,
c AS (SELECT location_id, t, z2 - avg(z2) OVER (PARTITION BY location_id) AS c,
        count(*) OVER (PARTITION BY location_id) AS n FROM std),
den AS (SELECT location_id, sum(c * c) AS d, max(n) AS n FROM c GROUP BY ALL),
ac AS (SELECT a.location_id, a.t - b.t AS k, sum(a.c * b.c) AS s FROM c a JOIN c b
       ON a.location_id = b.location_id AND a.t - b.t BETWEEN 1 AND 48 GROUP BY ALL),
h AS (SELECT unnest([10, 24, 48]) AS lag),
q AS (SELECT den.location_id, h.lag, den.n * (den.n + 2) * sum(pow(ac.s / den.d, 2) / (den.n - ac.k)) AS q_stat
      FROM den JOIN h ON h.lag < den.n JOIN ac ON ac.location_id = den.location_id AND ac.k <= h.lag
      WHERE den.d > 0 GROUP BY den.location_id, h.lag, den.n),
terms AS (SELECT q.location_id, q.lag, q.q_stat, unnest(range(0, CAST(q.lag / 2 AS BIGINT))) AS j FROM q)
SELECT location_id, lag, q_stat, exp(-q_stat / 2) * sum(pow(q_stat / 2, j) / factorial(CAST(j AS INTEGER))) AS p_value
FROM terms GROUP BY location_id, lag, q_stat"""
