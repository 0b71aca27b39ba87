"""Volatility brought up to the latest readings, without fitting the model again.

A saved volatility model holds its state at the end of its training data.  The
same recursion carries that state on over the hours since then, so a forecast
starts from how restless the air is now.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogcast.functions.timeutil import add_hours
from smogcast.operators.egarch import SQRT_2_OVER_PI
from smogcast.operators.readings import serving_hourly
from smogcast.plans import sqlparts as _q
from smogcast.plans.serving import series_since
from smogcast.sources import registry as R
from smogcast.sources import tables

#: Log shift used on serving data, and the factor by which residuals are scaled.
SERVING_OFFSET, SCALE = 0.005, 10.0
#: Hours before the first new one that its residual draws on.
LOOKBACK = 26


def next_log_var(log_var: Column, resid: Column) -> Column:
    """Log variance of the next hour, from the model's columns omega, alpha, gamma and beta.

    It is infinite or NaN once the variance has left the range of numbers.
    """
    z = resid * F.exp(-log_var / 2)
    return F.col("omega") + F.col("alpha") * (F.abs(z) - SQRT_2_OVER_PI) + F.col("gamma") * z + F.col("beta") * log_var


def new_residuals(stored: DataFrame, models: DataFrame, offset: float = SERVING_OFFSET) -> DataFrame:
    """The scaled residual of every grid hour after its model's training data: location_id, hour_utc, resid.

    An hour needs 26 grid hours before it.  Only the hours from there on are put on the grid.
    """
    start = add_hours("train_end", 1 - LOOKBACK)
    hourly = serving_hourly(stored).join(models.select("location_id", start.alias("start")), "location_id")
    y = series_since(hourly, "start").select("location_id", "hour_utc", F.ln(F.col("pm25") + offset).alias("y"))
    by_hour = Window.partitionBy("location_id").orderBy("hour_utc")
    ago = lambda hours: F.lag("y", hours).over(by_hour)
    lags = y.select("location_id", "hour_utc", (F.col("y") - ago(24)).alias("d0"), (ago(1) - ago(25)).alias("d1"), (ago(2) - ago(26)).alias("d2"))
    rows = lags.where(F.col("d2").isNotNull()).join(models.select("location_id", "train_end", "phi1", "phi2"), "location_id")
    return rows.where(F.col("hour_utc") > F.col("train_end")).select(
        "location_id", "hour_utc", (SCALE * (F.col("d0") - F.col("phi1") * F.col("d1") - F.col("phi2") * F.col("d2"))).alias("resid"))


def refreshed_volatility(stored: DataFrame, registry: DataFrame, offset: float = SERVING_OFFSET) -> DataFrame:
    """Each station's latest volatility model with its state after the latest hour.

    Columns: location_id, model_id, the model's omega, alpha, gamma, beta and
    nu, n_new (hours applied), state_ts, log_var, resid and next_vol.  Stations
    without new hours keep the saved state; those whose latest model has no
    volatility part are left out.
    """
    models = R.latest_models(registry).where(F.col("vol").isNotNull()).select(
        "location_id", "model_id", "train_end", "mean.phi1", "mean.phi2", "vol.omega", "vol.alpha", "vol.gamma", "vol.beta", "vol.nu",
        "vol.last_log_var", "vol.last_resid")
    new = (new_residuals(stored, models, offset).groupBy("location_id")
           .agg(F.array_sort(F.collect_list(F.struct("hour_utc", "resid"))).alias("new")))
    hours = F.coalesce("new", F.array().cast("array<struct<hour_utc:timestamp,resid:double>>"))
    saved = F.struct(F.col("last_log_var").alias("log_var"), F.col("last_resid").alias("resid"))
    state = F.aggregate(hours, saved, lambda s, hour: F.struct(next_log_var(s["log_var"], s["resid"]).alias("log_var"), hour["resid"].alias("resid")))
    return models.join(new, "location_id", "left").withColumn("state", state).select(
        "location_id", "model_id", "omega", "alpha", "gamma", "beta", "nu", F.size(hours).cast("long").alias("n_new"),
        F.coalesce(F.element_at("new", -1)["hour_utc"], "train_end").alias("state_ts"), "state.log_var", "state.resid",
        (F.exp(next_log_var(F.col("state.log_var"), F.col("state.resid")) / 2) / SCALE).alias("next_vol"))


def volatility_state_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's saved volatility state carried on to its latest readings, with the volatility of the next hour."""
    state = refreshed_volatility(tables.stored_readings(spark, tables_dir), tables.model_registry(spark, tables_dir))
    return state.select("location_id", "model_id", "n_new", "state_ts", "log_var", "resid", "next_vol")


# ---------------------------------------------------------------- reference SQL (DuckDB)

#: The state recursion over the hours since training, as a fold over the list of their residuals.
VOLATILITY_STATE_REFRESH_SQL = "WITH " + _q.SERVING_SERIES + """,
m AS (SELECT location_id, model_id, train_end, "mean".phi1 AS phi1, "mean".phi2 AS phi2, vol FROM model_registry
      QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY trained_at DESC, model_id DESC) = 1),
d AS (SELECT location_id, hour_utc, ln(pm25 + 0.005) - lag(ln(pm25 + 0.005), 24) OVER w AS d FROM series
      WINDOW w AS (PARTITION BY location_id ORDER BY hour_utc)),
r AS (SELECT location_id, hour_utc, d, lag(d) OVER w AS d1, lag(d, 2) OVER w AS d2 FROM d
      WINDOW w AS (PARTITION BY location_id ORDER BY hour_utc)),
n AS (SELECT location_id, count(*) AS n_new, max(hour_utc) AS ts,
        list({'lv': CAST(0 AS DOUBLE), 'r': 10 * (d - phi1 * d1 - phi2 * d2)} ORDER BY hour_utc) AS hours
      FROM r JOIN m USING (location_id) WHERE hour_utc > train_end AND d2 IS NOT NULL GROUP BY ALL),
s AS (SELECT location_id, model_id, coalesce(n_new, 0) AS n_new, coalesce(ts, train_end) AS state_ts, vol,
        list_reduce(coalesce(hours, []), lambda s, x: {
          'lv': vol.omega + vol.alpha * (abs(s.r / exp(s.lv / 2)) - sqrt(2 / pi())) + vol.gamma * s.r / exp(s.lv / 2) + vol.beta * s.lv,
          'r': x.r}, {'lv': vol.last_log_var, 'r': vol.last_resid}) AS s
      FROM m LEFT JOIN n USING (location_id) WHERE vol IS NOT NULL)
SELECT location_id, model_id, n_new, state_ts, s.lv AS log_var, s.r AS resid,
  exp((vol.omega + vol.alpha * (abs(s.r / exp(s.lv / 2)) - sqrt(2 / pi())) + vol.gamma * s.r / exp(s.lv / 2) + vol.beta * s.lv) / 2) / 10 AS next_vol
FROM s"""
