"""Forecast jobs: carry saved models onto fresh data, forecast, band and score.

Point forecasts are a JVM-side recursion (``aggregate`` over the last 26
log values).  Volatility bands come from seeded EGARCH path simulation,
run per station in ``mapInPandas`` over the one-row-per-station model
table; the seed is derived from (seed, station) so results never depend
on partitioning.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogcast.functions import labels
from smogcast.functions.timeutil import add_hours, utc_hour_label
from smogcast.operators import egarch as EG
from smogcast.operators.meanmodel import forecast_path
from smogcast.operators.tasks import per_key_tasks
from smogcast.plans import models as MD
from smogcast.plans import sqlparts as _q
from smogcast.plans.serving import latest_hour_status, latest_series
from smogcast.plans.training import training_frame_of
from smogcast.plans.volatility import refreshed_volatility
from smogcast.sources import registry as R
from smogcast.sources import tables

#: Log shift used on serving data (the serving series keeps zeros).
SERVING_OFFSET = 0.005
DEFAULT_HORIZON = 12
MAX_HORIZON = 72
STATE_LENGTH = 26
BAND_Z = 1.96
DEFAULT_SEED = 20250101
DEFAULT_SIMS = 1000
CLIP_LOW, CLIP_HIGH = 0.0, 1500.0


def check_horizon(h: int) -> int:
    if not isinstance(h, int) or isinstance(h, bool) or not 1 <= h <= MAX_HORIZON:
        raise ValueError(f"horizon must be an integer in 1..{MAX_HORIZON}, got {h!r}")
    return h


def _state_of(series: DataFrame, value_col, key: str = "location_id", order: str = "hour_utc") -> DataFrame:
    """Per key: last_ts and the last 26 values of ``value_col`` in time order."""
    w_desc = Window.partitionBy(key).orderBy(F.col(order).desc())
    recent = series.select(key, order, value_col.alias("_v")).withColumn("_rd", F.row_number().over(w_desc)) \
        .where(F.col("_rd") <= STATE_LENGTH)
    return recent.groupBy(key).agg(
        F.max(order).alias("last_ts"), F.count(F.lit(1)).alias("_len"),
        F.transform(F.array_sort(F.collect_list(F.struct(order, "_v"))), lambda s: s["_v"]).alias("state")
    ).where(F.col("_len") == STATE_LENGTH).drop("_len")


def refresh_state(stored: DataFrame, registry: DataFrame, offset: float = SERVING_OFFSET) -> DataFrame:
    """Saved coefficients carried onto the latest serving data: the last 26 log values per station."""
    latest = R.latest_models(registry).select("location_id", "model_id", "mean.phi1", "mean.phi2", "vol")
    series = latest_series(stored, STATE_LENGTH)
    state = _state_of(series, F.ln(F.col("pm25") + F.lit(offset)))
    return latest.join(state, "location_id")


def model_state_refresh(spark: SparkSession, tables_dir: str, offset: float = SERVING_OFFSET) -> DataFrame:
    """Each station's saved mean coefficients with its latest serving state (26 log values)."""
    s = refresh_state(tables.stored_readings(spark, tables_dir), tables.model_registry(spark, tables_dir), offset)
    return s.select("location_id", "model_id", "phi1", "phi2", "last_ts", "state")


def explode_forecast(states: DataFrame, h: int, keep: list[str]) -> DataFrame:
    """One row per station and step with ts and mean_log from the state recursion."""
    path = forecast_path(F.col("state"), F.col("phi1"), F.col("phi2"), h)
    return states.select("location_id", "last_ts", *keep, F.posexplode(path).alias("_i", "mean_log")).select(
        "location_id", *keep, (F.col("_i") + 1).cast("int").alias("step"),
        add_hours("last_ts", F.col("_i") + 1).alias("ts"), "mean_log")


def mean_forecast_of(stored: DataFrame, registry: DataFrame, h: int = DEFAULT_HORIZON,
                     offset: float = SERVING_OFFSET, keep: list[str] | None = None) -> DataFrame:
    check_horizon(h)
    st = refresh_state(stored, registry, offset)
    fc = explode_forecast(st, h, keep or [])
    return fc.withColumn("mean", F.exp("mean_log") - F.lit(offset))


def mean_forecast(spark: SparkSession, tables_dir: str, h: int = DEFAULT_HORIZON,
                  offset: float = SERVING_OFFSET) -> DataFrame:
    """Point forecast of the next h hours per station from the saved mean model and fresh data."""
    fc = mean_forecast_of(tables.stored_readings(spark, tables_dir), tables.model_registry(spark, tables_dir), h, offset)
    return fc.select("location_id", "step", "ts", "mean_log", "mean")


# ---------------------------------------------------------------- simulation

SIM_SCHEMA = "location_id bigint, step int, vol double, q_lo double, q_mid double, q_hi double"


def simulate(params: DataFrame, h: int, sims: int, seed: int, levels=(0.05, 0.5, 0.95),
             scale: float = 10.0) -> DataFrame:
    """Simulate EGARCH paths per station and summarise each step.

    ``params``: location_id, omega, alpha, gamma, beta, nu, last_log_var,
    last_resid and, optionally, ``mean_log`` (array of h) and ``offset``.
    vol_j = sqrt(mean path variance) / scale (step 1 exact); q_* are
    percentiles over paths of exp(mean_log_j + r_j / scale) - offset when
    mean_log is given.
    """
    has_mean = "mean_log" in params.columns
    cols = ["location_id", "omega", "alpha", "gamma", "beta", "nu", "last_log_var", "last_resid"] + \
        (["mean_log", "offset"] if has_mean else [])

    def run(batches):
        for pdf in batches:
            out = []
            for _, p in pdf.iterrows():
                rng = EG.seed_for(seed, int(p["location_id"]))
                lns2, z = EG.simulate_log_var(rng, p["omega"], p["alpha"], p["gamma"], p["beta"], p["nu"],
                                              p["last_log_var"], p["last_resid"], h, sims)
                with np.errstate(all="ignore"):
                    var = np.exp(lns2)
                    vol = np.sqrt(var.mean(axis=0)) / scale
                    vol[0] = np.exp(0.5 * lns2[0, 0]) / scale
                if has_mean:
                    with np.errstate(all="ignore"):
                        shocks = np.sqrt(var) * z
                        values = np.exp(np.asarray(p["mean_log"], dtype=float)[None, :] + shocks / scale) - p["offset"]
                    qs = np.percentile(values, [100 * q for q in levels], axis=0)
                else:
                    qs = np.full((3, h), np.nan)
                for j in range(h):
                    out.append((int(p["location_id"]), j + 1, float(vol[j]), float(qs[0][j]), float(qs[1][j]),
                                float(qs[2][j])))
            yield pd.DataFrame(out, columns=["location_id", "step", "vol", "q_lo", "q_mid", "q_hi"])

    return per_key_tasks(params.select(*cols), "location_id").mapInPandas(run, SIM_SCHEMA)


def _vol_params(df: DataFrame) -> DataFrame:
    return df.select("location_id", "vol.omega", "vol.alpha", "vol.gamma", "vol.beta", "vol.nu",
                     "vol.last_log_var", "vol.last_resid")


def with_band(mean: DataFrame, volatility: DataFrame) -> DataFrame:
    """Point forecasts with the band of 1.96 volatilities on both sides; all three are null where a station has no volatility."""
    out = mean.join(volatility.select("location_id", "step", "vol"), ["location_id", "step"], "left")
    return out.select("location_id", "step", "ts", "mean", "vol",
                      (F.col("mean") - BAND_Z * F.col("vol")).alias("lower"),
                      (F.col("mean") + BAND_Z * F.col("vol")).alias("upper"))


def hybrid_of(stored: DataFrame, registry: DataFrame, h: int = DEFAULT_HORIZON, sims: int = DEFAULT_SIMS,
              seed: int = DEFAULT_SEED, offset: float = SERVING_OFFSET) -> DataFrame:
    saved = _vol_params(R.latest_models(registry).where(F.col("vol").isNotNull()))
    return with_band(mean_forecast_of(stored, registry, h, offset), simulate(saved, h, sims, seed))


def hybrid_forecast(spark: SparkSession, tables_dir: str, h: int = DEFAULT_HORIZON, sims: int = DEFAULT_SIMS,
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """Serving forecast: mean path from the saved mean model on fresh data, with the volatility band."""
    return hybrid_of(tables.stored_readings(spark, tables_dir), tables.model_registry(spark, tables_dir), h, sims, seed)


def current_volatility(stored: DataFrame, registry: DataFrame, h: int = DEFAULT_HORIZON, sims: int = DEFAULT_SIMS,
                       seed: int = DEFAULT_SEED, offset: float = SERVING_OFFSET) -> DataFrame:
    """Volatility of the next h hours, simulated from each model's state after the latest readings (step 1 is exact).

    It is NaN, not NULL, where a model's variance has left the range of numbers: NULL means that there is no volatility model.
    """
    state = refreshed_volatility(stored, registry, offset).withColumnsRenamed({"log_var": "last_log_var", "resid": "last_resid"})
    return simulate(state, h, sims, seed).select("location_id", "step", F.coalesce("vol", F.lit(float("nan"))).alias("vol"))


def current_forecast(stored: DataFrame, registry: DataFrame, h: int = DEFAULT_HORIZON, sims: int = DEFAULT_SIMS,
                     seed: int = DEFAULT_SEED, offset: float = SERVING_OFFSET) -> DataFrame:
    """Forecast and band of every station, both from its latest readings."""
    return with_band(mean_forecast_of(stored, registry, h, offset), current_volatility(stored, registry, h, sims, seed, offset))


def volatility_forecast(spark: SparkSession, tables_dir: str, h: int = DEFAULT_HORIZON, sims: int = DEFAULT_SIMS,
                        seed: int = DEFAULT_SEED) -> DataFrame:
    """Forecast volatility per step: square root of the mean simulated variance, divided by ten, from the latest readings on."""
    check_horizon(h)
    return current_volatility(tables.stored_readings(spark, tables_dir), tables.model_registry(spark, tables_dir), h, sims, seed)


def normal_band(spark: SparkSession, tables_dir: str, h: int = DEFAULT_HORIZON, sims: int = DEFAULT_SIMS,
                seed: int = DEFAULT_SEED) -> DataFrame:
    """The dashboard band: mean forecast plus and minus 1.96 current volatilities, unclipped."""
    stored, registry = tables.stored_readings(spark, tables_dir), tables.model_registry(spark, tables_dir)
    return current_forecast(stored, registry, h, sims, seed).where(F.col("vol").isNotNull())


# ---------------------------------------------------------------- training-end forecasts

def training_state(archive: DataFrame, models: DataFrame, drop_last: int = 0) -> DataFrame:
    """Per station: the last 26 adjusted log values u = y - b x of its training frame.

    y uses the model's own log offset; ``drop_last`` hours are held out
    first (the state then ends just before them).
    """
    frame = training_frame_of(archive)
    m = models.select("location_id", "model_id", "mean.phi1", "mean.phi2", "mean.b",
                      F.col("mean.log_offset").alias("offset"), "vol")
    f = frame.join(m.select("location_id", "b", "offset"), "location_id")
    if drop_last:
        w_desc = Window.partitionBy("location_id").orderBy(F.col("hour_utc").desc())
        f = f.withColumn("_rd", F.row_number().over(w_desc)).where(F.col("_rd") > drop_last)
    u = F.ln(F.col("imputed") + F.col("offset")) - F.col("b") * F.col("is_missing")
    st = _state_of(f, u)
    return m.join(st, "location_id")


def empirical_of(archive: DataFrame, registry: DataFrame, h: int = 24) -> DataFrame:
    latest = R.latest_models(registry)
    st = training_state(archive, latest)
    fc = explode_forecast(st, h, ["offset"]).withColumn("mean", F.exp("mean_log") - F.col("offset"))
    fitted = MD.fitted_residuals_of(archive, registry)
    crit = MD.shock_quantile_of(fitted).select("location_id", "crit")
    sigma = MD.realised_vol(fitted).where(F.col("is_last") & F.col("rv").isNotNull()).select(
        "location_id", F.col("rv").alias("sigma"))
    out = fc.join(crit, "location_id").join(sigma, "location_id")
    return out.select("location_id", "step", "ts", "mean", (F.col("mean") - F.col("crit") * F.col("sigma")).alias("lower"),
                      (F.col("mean") + F.col("crit") * F.col("sigma")).alias("upper"))


def empirical_band(spark: SparkSession, tables_dir: str, h: int = 24) -> DataFrame:
    """Training-end forecast with a constant band: shock quantile x latest realised volatility."""
    return empirical_of(tables.archive_records(spark, tables_dir, parameter="pm25"), tables.model_registry(spark, tables_dir), h)


def quantile_of(archive: DataFrame, registry: DataFrame, h: int = 24, sims: int = 5000, ci: float = 90.0,
                seed: int = DEFAULT_SEED, holdout: int = 0) -> DataFrame:
    latest = R.latest_models(registry, require_vol=True)
    st = training_state(archive, latest, drop_last=holdout)
    fc = explode_forecast(st, h, ["offset"])
    paths = fc.groupBy("location_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("step", "mean_log"))), lambda s: s["mean_log"]).alias("mean_log"),
        F.first("offset").alias("offset"))
    params = _vol_params(st).join(paths, "location_id")
    lo, hi = (100 - ci) / 200.0, 1 - (100 - ci) / 200.0
    sim = simulate(params, h, sims, seed, levels=(lo, 0.5, hi))
    out = fc.join(sim, ["location_id", "step"])
    clip = lambda c: F.least(F.greatest(c, F.lit(CLIP_LOW)), F.lit(CLIP_HIGH))
    return out.select("location_id", "step", "ts", F.col("q_mid").alias("median"), clip(F.col("q_lo")).alias("lower"),
                      clip(F.col("q_hi")).alias("upper"), "mean_log", "offset")


def quantile_forecast(spark: SparkSession, tables_dir: str, h: int = 24, sims: int = 5000, ci: float = 90.0,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """Median and 90% band of simulated 24-hour PM2.5 paths from the saved models."""
    q = quantile_of(tables.archive_records(spark, tables_dir, parameter="pm25"), tables.model_registry(spark, tables_dir), h, sims, ci, seed)
    return q.select("location_id", "step", "ts", "median", "lower", "upper")


def forecast_evaluation(spark: SparkSession, tables_dir: str, sims: int = 5000, seed: int = DEFAULT_SEED,
                        pairing: str = "time") -> DataFrame:
    """Hold out each station's last 24 training hours, forecast them, and score the forecast.

    ``pairing="time"`` (default) scores each forecast hour against the
    actual of the same hour.  ``pairing="position"`` reproduces a
    misaligned evaluation: step j is scored against the j-th of the 24
    hours that end at the forecast origin, which flatters a model that
    repeats the previous day.
    """
    if pairing not in ("time", "position"):
        raise ValueError(f"pairing must be 'time' or 'position', not {pairing!r}")
    archive = tables.archive_records(spark, tables_dir, parameter="pm25")
    q = quantile_of(archive, tables.model_registry(spark, tables_dir), 24, sims, 90.0, seed, holdout=24)
    frame = training_frame_of(archive).where(F.col("pm25").isNotNull()).select(
        "location_id", F.col("hour_utc").alias("ts"), F.col("pm25").alias("actual"))
    if pairing == "time":
        pairs = q.join(frame, ["location_id", "ts"])
    else:
        origin = q.where(F.col("step") == 1).select("location_id", add_hours("ts", -1).alias("_origin"))
        prior = frame.join(origin, "location_id").where(
            (F.col("ts") <= F.col("_origin")) & (F.col("ts") > add_hours("_origin", -24)))
        prior = prior.select("location_id", "actual",
                             (24 - F.floor((F.unix_micros("_origin") - F.unix_micros("ts")) / 3_600_000_000))
                             .cast("int").alias("step"))
        pairs = q.join(prior, ["location_id", "step"])
    return score(pairs.withColumn("point", F.exp("mean_log") - F.col("offset")))


def score(pairs: DataFrame) -> DataFrame:
    """Accuracy of forecasts paired with actuals (location_id, actual, point, lower, upper).

    mae, rmse, bias (forecast minus actual), coverage (% of actuals inside
    [lower, upper], edges included) and tail_mae (over actuals above 150,
    NULL when there are none).
    """
    err = F.col("point") - F.col("actual")
    inside = (F.col("lower") <= F.col("actual")) & (F.col("actual") <= F.col("upper"))
    return pairs.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(err).alias("bias"), (100.0 * F.avg(F.when(inside, 1.0).otherwise(0.0))).alias("coverage"),
        F.avg(F.when(F.col("actual") > 150, F.abs(err))).alias("tail_mae"))


# ---------------------------------------------------------------- serving views

def forecast_outlook(spark: SparkSession, tables_dir: str, h: int = DEFAULT_HORIZON, sims: int = DEFAULT_SIMS,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Peak level and hour, average, risk score and advisory per station, with today's status."""
    stored = tables.stored_readings(spark, tables_dir)
    fc = hybrid_of(stored, tables.model_registry(spark, tables_dir), h, sims, seed)
    summary = fc.groupBy("location_id").agg(
        F.max("mean").alias("_peak"),
        F.min_by("ts", F.struct((-F.col("mean")).alias("m"), F.col("ts").alias("t"))).alias("peak_ts"),
        F.avg("mean").alias("_avg"), F.avg("vol").alias("_risk"))
    summary = summary.select("location_id", F.bround("_peak", 1).alias("peak"), "peak_ts",
                             utc_hour_label("peak_ts").alias("peak_label"), F.bround("_avg", 1).alias("average"),
                             F.bround("_risk", 2).alias("risk_score"))
    summary = summary.withColumn("outlook", labels.advisory("peak"))
    status = latest_hour_status(stored).select("location_id", F.col("status").alias("current_status"))
    return summary.join(status, "location_id", "left")


def forecast_timeline(spark: SparkSession, tables_dir: str, history: int = 48, h: int = DEFAULT_HORIZON,
                      sims: int = DEFAULT_SIMS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Recent history and the forecast with its band in one table, per station."""
    stored = tables.stored_readings(spark, tables_dir)
    hist = latest_series(stored, history).select(
        "location_id", F.col("hour_utc").alias("ts"), F.lit("history").alias("kind"), F.col("pm25").alias("value"),
        F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"))
    fc = hybrid_of(stored, tables.model_registry(spark, tables_dir), h, sims, seed).select(
        "location_id", "ts", F.lit("forecast").alias("kind"), F.col("mean").alias("value"), "lower", "upper")
    return hist.unionByName(fc)


# ---------------------------------------------------------------- reference SQL (DuckDB)

#: Latest saved coefficients with the last 26 serving log values per station.
MODEL_STATE_REFRESH_SQL = "WITH " + _q.SERVING_SERIES + """,
m AS (SELECT location_id, model_id, "mean".phi1 AS phi1, "mean".phi2 AS phi2 FROM model_registry
      QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY trained_at DESC, model_id DESC) = 1),
recent AS (SELECT location_id, hour_utc, ln(pm25 + 0.005) AS y FROM series
           QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY hour_utc DESC) <= 26),
st AS (SELECT location_id, max(hour_utc) AS last_ts, list(y ORDER BY hour_utc) AS state, count(*) AS k
       FROM recent GROUP BY ALL)
SELECT m.location_id, model_id, phi1, phi2, last_ts, state FROM m JOIN st USING (location_id) WHERE k = 26"""

#: Twelve-step mean forecast from the refreshed state, by recursion.
MEAN_FORECAST_SQL = "WITH RECURSIVE " + _q.SERVING_SERIES + """,
m AS (SELECT location_id, "mean".phi1 AS phi1, "mean".phi2 AS phi2 FROM model_registry
      QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY trained_at DESC, model_id DESC) = 1),
recent AS (SELECT location_id, hour_utc, ln(pm25 + 0.005) AS y FROM series
           QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY hour_utc DESC) <= 26),
st AS (SELECT location_id, max(hour_utc) AS last_ts, list(y ORDER BY hour_utc) AS state, count(*) AS k
       FROM recent GROUP BY ALL),
p AS (SELECT m.location_id, phi1, phi2, last_ts, state FROM m JOIN st USING (location_id) WHERE k = 26),
rec(location_id, j, acc, phi1, phi2, last_ts) AS (
  SELECT location_id, 0, state, phi1, phi2, last_ts FROM p
  UNION ALL
  SELECT location_id, j + 1,
    list_append(acc, acc[len(acc) - 23] + phi1 * (acc[len(acc)] - acc[len(acc) - 24])
                     + phi2 * (acc[len(acc) - 1] - acc[len(acc) - 25])),
    phi1, phi2, last_ts
  FROM rec WHERE j < 12)
SELECT location_id, CAST(j AS INTEGER) AS step, last_ts + j * INTERVAL 1 HOUR AS ts, acc[len(acc)] AS mean_log,
  exp(acc[len(acc)]) - 0.005 AS mean
FROM rec WHERE j >= 1"""


#: Training-end 24-hour forecast with the constant empirical band, by recursion.
EMPIRICAL_BAND_SQL = "WITH RECURSIVE " + MD.FITTED_RESIDUALS_CTE + """,
crit AS (SELECT location_id, quantile_cont(abs(r), 0.975) AS crit FROM sr GROUP BY ALL),
rvs AS (SELECT location_id, hour_utc, CASE WHEN count(r) OVER w >= 24 THEN avg(abs(r)) OVER w END AS rv,
          hour_utc = max(hour_utc) OVER (PARTITION BY location_id) AS is_last
        FROM sr WINDOW w AS (PARTITION BY location_id ORDER BY hour_utc ROWS BETWEEN 71 PRECEDING AND CURRENT ROW)),
sig AS (SELECT location_id, rv AS sigma FROM rvs WHERE is_last AND rv IS NOT NULL),
ust AS (SELECT location_id, max(hour_utc) AS last_ts, list(u ORDER BY hour_utc) AS state, count(*) AS k,
          any_value(p1) AS phi1, any_value(p2) AS phi2, any_value(off) AS off
        FROM (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY hour_utc DESC) <= 26)
        GROUP BY ALL),
rec(location_id, j, acc, phi1, phi2, last_ts, off) AS (
  SELECT location_id, 0, state, phi1, phi2, last_ts, off FROM ust WHERE k = 26
  UNION ALL
  SELECT location_id, j + 1,
    list_append(acc, acc[len(acc) - 23] + phi1 * (acc[len(acc)] - acc[len(acc) - 24])
                     + phi2 * (acc[len(acc) - 1] - acc[len(acc) - 25])),
    phi1, phi2, last_ts, off
  FROM rec WHERE j < 24),
fc AS (SELECT location_id, CAST(j AS INTEGER) AS step, last_ts + j * INTERVAL 1 HOUR AS ts,
         exp(acc[len(acc)]) - off AS mean FROM rec WHERE j >= 1)
SELECT fc.location_id, step, ts, mean, mean - crit * sigma AS lower, mean + crit * sigma AS upper
FROM fc JOIN crit USING (location_id) JOIN sig USING (location_id)"""
