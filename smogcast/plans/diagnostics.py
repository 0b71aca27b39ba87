"""Audit and diagnostic jobs: autocorrelation, stationarity, seasonality, volatility."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogcast.operators import correlation as C
from smogcast.operators import stats as S
from smogcast.plans import sqlparts as _q
from smogcast.plans.serving import serving_frame, serving_series
from smogcast.session import ensure_checkpoint_dir
from smogcast.plans.training import training_frame_of
from smogcast.sources import tables

ACF_LAGS = 72


def training_acf(archive: DataFrame, max_lag: int = ACF_LAGS) -> DataFrame:
    """ACF of each station's non-null filled PM2.5, rows compacted (lags count rows, not hours)."""
    frame = training_frame_of(archive).where(F.col("pm25").isNotNull())
    return C.acf(frame, "location_id", "hour_utc", "pm25", max_lag)


def autocorrelation(spark: SparkSession, tables_dir: str, max_lag: int = ACF_LAGS) -> DataFrame:
    """Sample ACF of each station's hourly PM2.5 with 95% Bartlett bands."""
    a = training_acf(tables.archive_records(spark, tables_dir, parameter="pm25"), max_lag)
    return C.bartlett_band(a, "location_id").select("location_id", "lag", "acf", "band")


def partial_autocorrelation(spark: SparkSession, tables_dir: str, max_lag: int = ACF_LAGS) -> DataFrame:
    """Yule-Walker partial autocorrelation of each station's hourly PM2.5 with a 95% band."""
    a = training_acf(tables.archive_records(spark, tables_dir, parameter="pm25"), max_lag)
    return S.pacf_by_key(a, "location_id")


def adf_of(stored: DataFrame) -> DataFrame:
    return S.adf_by_key(serving_series(stored), "location_id", "hour_utc", "pm25")


def stationarity_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Augmented Dickey-Fuller test of each station's serving series, lag chosen by AIC."""
    return adf_of(tables.stored_readings(spark, tables_dir))


def decomposition_of(stored: DataFrame) -> DataFrame:
    return S.decompose(serving_series(stored), "location_id", "hour_utc", "pm25")


def daily_decomposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend, 24-hour seasonal and residual parts of each station's serving series."""
    d = decomposition_of(tables.stored_readings(spark, tables_dir))
    return d.select("location_id", "hour_utc", "observed", "trend", "seasonal", "resid")


def strength_of(stored: DataFrame) -> DataFrame:
    d = decomposition_of(stored)
    return d.groupBy("location_id").agg(F.stddev_pop("seasonal").alias("strength")) \
        .withColumn("strong", F.col("strength") > 1.0)


def seasonal_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread (population std) of each station's daily seasonal component; strong above 1."""
    return strength_of(tables.stored_readings(spark, tables_dir))


def volatility_of(series: DataFrame) -> DataFrame:
    w = Window.partitionBy("location_id").orderBy("hour_utc")
    d = series.select("location_id", (F.col("pm25") - F.lag("pm25").over(w)).alias("d"))
    return d.groupBy("location_id").agg(
        F.count("d").alias("n_diffs"), F.when(F.count("d") >= 2, F.var_samp("d")).alias("score"))


def volatility_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample variance of hour-on-hour changes of each station's serving series."""
    return volatility_of(serving_series(tables.stored_readings(spark, tables_dir)))


def audit_of_frame(frame: DataFrame) -> DataFrame:
    """The audit from a serving frame (location_id, hour_utc, pm25, observed)."""
    gaps = frame.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("hours"), F.count(F.when(~F.col("observed"), 1)).alias("gaps_before"))
    series = frame.select("location_id", "hour_utc", "pm25")
    adf = S.adf_by_key(series, "location_id", "hour_utc", "pm25").select(
        "location_id", F.col("p_value").alias("adf_p_value"), "stationary")
    strength = S.decompose(series, "location_id", "hour_utc", "pm25").groupBy("location_id").agg(
        F.stddev_pop("seasonal").alias("seasonal_strength")).withColumn(
        "strong_daily", F.col("seasonal_strength") > 1.0)
    vol = volatility_of(series).select("location_id", F.col("score").alias("volatility"))
    out = gaps.join(adf, "location_id", "left").join(strength, "location_id", "left").join(vol, "location_id", "left")
    return out.select("location_id", "hours", "adf_p_value", "stationary", "seasonal_strength", "strong_daily",
                      "volatility", F.col("gaps_before").cast("long"), F.lit(0).cast("long").alias("missing_after"))


def audit_report(stored: DataFrame) -> DataFrame:
    """Per-station audit: stationarity, daily seasonality, volatility and gaps, as flags.

    The serving frame feeds four statistics, so it is built once and cut
    from its lineage with a reliable checkpoint (in the shared checkpoint
    folder) instead of being recomputed from the readings four times.
    """
    ensure_checkpoint_dir(stored.sparkSession)
    return audit_of_frame(serving_frame(stored).checkpoint(eager=True))


def data_audit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-station audit of the serving series with flag columns."""
    return audit_report(tables.stored_readings(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

#: ACF (lags 0..min(72, n - 1)) of the compacted training series with Bartlett bands.
AUTOCORRELATION_SQL = "WITH " + _q.TRAINING_FRAME + """,
x AS (SELECT location_id, row_number() OVER (PARTITION BY location_id ORDER BY hour_utc) AS t,
        pm25 - avg(pm25) OVER (PARTITION BY location_id) AS c,
        count(*) OVER (PARTITION BY location_id) AS n
      FROM frame WHERE pm25 IS NOT NULL),
den AS (SELECT location_id, sum(c * c) AS d FROM x GROUP BY ALL),
lags AS (SELECT location_id, unnest(range(0, 73)) AS lag FROM den WHERE d > 0),
num AS (SELECT l.location_id, l.lag, sum(a.c * b.c) AS s, max(a.n) AS n
        FROM lags l JOIN x a ON a.location_id = l.location_id
        JOIN x b ON b.location_id = a.location_id AND b.t = a.t - l.lag
        GROUP BY ALL),
r AS (SELECT num.location_id, lag, s / d AS acf, n FROM num JOIN den USING (location_id) WHERE lag <= n - 1 AND n >= 2)
SELECT location_id, lag, acf,
  CASE WHEN lag = 0 THEN 0.0 ELSE 1.959964 * sqrt((1 + 2 * coalesce(sum(CASE WHEN lag > 0 THEN acf * acf END)
    OVER (PARTITION BY location_id ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / n) END AS band
FROM r"""

#: Additive daily decomposition of the serving series.
DAILY_DECOMPOSITION_SQL = "WITH " + _q.SERVING_SERIES + """,
b AS (SELECT location_id, hour_utc, pm25 AS observed,
        row_number() OVER w - 1 AS t, count(*) OVER (PARTITION BY location_id) AS n,
        (sum(pm25) OVER (w ROWS BETWEEN 11 PRECEDING AND 11 FOLLOWING)
          + 0.5 * lag(pm25, 12) OVER w + 0.5 * lead(pm25, 12) OVER w) / 24 AS tr
      FROM series WINDOW w AS (PARTITION BY location_id ORDER BY hour_utc)),
c AS (SELECT *, CASE WHEN t >= 12 AND t <= n - 13 THEN tr END AS trend, t % 24 AS phase FROM b WHERE n >= 48),
pm AS (SELECT location_id, phase, avg(observed - trend) AS m FROM c GROUP BY ALL),
sea AS (SELECT location_id, phase, m - avg(m) OVER (PARTITION BY location_id) AS seasonal FROM pm)
SELECT c.location_id, hour_utc, observed, trend, seasonal, observed - trend - seasonal AS resid
FROM c JOIN sea USING (location_id, phase)"""

#: Population spread of the seasonal component.
SEASONAL_STRENGTH_SQL = "WITH d AS (" + DAILY_DECOMPOSITION_SQL.replace("WITH ", "WITH ", 1) + """)
SELECT location_id, stddev_pop(seasonal) AS strength, stddev_pop(seasonal) > 1.0 AS strong FROM d GROUP BY ALL"""

#: Sample variance of hour-on-hour changes of the serving series.
VOLATILITY_SCORE_SQL = "WITH " + _q.SERVING_SERIES + """,
d AS (SELECT location_id, pm25 - lag(pm25) OVER (PARTITION BY location_id ORDER BY hour_utc) AS d FROM series)
SELECT location_id, count(d) AS n_diffs, CASE WHEN count(d) >= 2 THEN var_samp(d) END AS score FROM d GROUP BY ALL"""
