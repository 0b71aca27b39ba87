"""Profiling jobs: what the archive and the series look like before modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogcast.operators import profile as P
from smogcast.operators.correlation import lagged_corr, pairwise_corr
from smogcast.operators.readings import archive_parameter, parse_archive
from smogcast.plans import sqlparts as _q
from smogcast.plans.training import training_frame_of
from smogcast.schemas import SOURCES
from smogcast.sources import tables

ARCHIVE_TEXT_COLUMNS = ["location", "datetime", "parameter", "units", "value", "source_file"]


def numeric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of parsed archive values per station and parameter (repeats counted)."""
    a = parse_archive(tables.archive_records(spark, tables_dir).select("location_id", "parameter", "datetime", "value"))
    return P.describe_numeric(a, ["location_id", "parameter"], "num")


def categorical_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled count, distinct count, most frequent value and its count for each archive text column."""
    return P.describe_categorical(tables.archive_records(spark, tables_dir), ARCHIVE_TEXT_COLUMNS)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null and null counts of every top-level column of every source table."""
    out = None
    for name in SOURCES:
        part = P.null_profile(tables.read_table(spark, tables_dir, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot numbers of raw PM2.5 values per station (any datetime, no range filter)."""
    a = parse_archive(archive_parameter(tables.archive_records(spark, tables_dir, parameter="pm25").select(
        "location_id", "parameter", "datetime", "value")))
    return P.box_stats(a, ["location_id"], "num")


def value_histogram(spark: SparkSession, tables_dir: str, bins: int = 50) -> DataFrame:
    """Fifty-bin density histogram of each station's filled hourly PM2.5."""
    frame = training_frame_of(tables.archive_records(spark, tables_dir, parameter="pm25"))
    return P.density_histogram(frame, ["location_id"], "pm25", bins)


def kernel_density(spark: SparkSession, tables_dir: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of each station's filled hourly PM2.5 on a 200-point grid."""
    frame = training_frame_of(tables.archive_records(spark, tables_dir, parameter="pm25"))
    return P.kernel_density(frame, "location_id", "pm25", points)


def value_lag_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2 x 2 Pearson matrix of hourly PM2.5 and its one-hour lag per station."""
    frame = training_frame_of(tables.archive_records(spark, tables_dir, parameter="pm25"))
    pairs = frame.select("location_id", "pm25", "lag1")
    names = ["pm25", "lag1"]
    cells = F.explode(F.array(*[
        F.struct(F.lit(r).alias("row_var"), F.lit(c).alias("col_var"), F.col(r).alias("x"), F.col(c).alias("y"))
        for r in names for c in names]))
    long = pairs.select("location_id", cells.alias("_c")).select("location_id", "_c.*")
    return pairwise_corr(long, ["location_id", "row_var", "col_var"], "x", "y", "corr", "n_pairs")


def lag_correlation(spark: SparkSession, tables_dir: str, max_lag: int = 24) -> DataFrame:
    """Pearson correlation of hourly PM2.5 with itself k clock hours earlier, k = 1..24."""
    frame = training_frame_of(tables.archive_records(spark, tables_dir, parameter="pm25"))
    return lagged_corr(frame, "location_id", "hour_utc", "pm25", max_lag)


# ---------------------------------------------------------------- reference SQL (DuckDB)

#: Parsed archive values summarised per station and parameter.
NUMERIC_PROFILE_SQL = f"""
WITH v AS (SELECT location_id, parameter, {_q.decimal('value')} AS v FROM archive_records)
SELECT location_id, parameter, count(v) AS n, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std,
  min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
  max(v) AS max
FROM v WHERE v IS NOT NULL GROUP BY ALL"""

#: Filled count, distinct count, top value and its frequency per archive text column.
CATEGORICAL_PROFILE_SQL = """
WITH long AS (
  UNPIVOT (SELECT location, datetime, parameter, units, value, source_file FROM archive_records)
  ON location, datetime, parameter, units, value, source_file INTO NAME column_name VALUE v),
c AS (SELECT column_name, v, count(*) AS c FROM long GROUP BY ALL),
top AS (SELECT column_name, v AS top, c AS freq FROM c
        QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY c DESC, v ASC) = 1)
SELECT column_name, sum(c) AS count, count(*) AS distinct, any_value(top) AS top, any_value(freq) AS freq
FROM c JOIN top USING (column_name) GROUP BY column_name"""

#: Box-plot numbers of raw PM2.5 values.
BOX_STATS_SQL = f"""
WITH v AS (SELECT location_id, {_q.decimal('value')} AS v FROM archive_records WHERE parameter = 'pm25'),
q AS (SELECT location_id, count(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
        quantile_cont(v, 0.75) AS q3 FROM v WHERE v IS NOT NULL GROUP BY ALL),
w AS (SELECT q.*, q3 - q1 AS iqr,
        (SELECT min(v) FROM v WHERE v.location_id = q.location_id AND v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
        (SELECT max(v) FROM v WHERE v.location_id = q.location_id AND v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
      FROM q)
SELECT location_id, n, q1, median, q3, iqr, lower_whisker, upper_whisker,
  (SELECT count(*) FROM v WHERE v.location_id = w.location_id AND (v < lower_whisker OR v > upper_whisker)) AS n_outliers
FROM w"""

#: Fifty-bin density histogram of the filled hourly series.
VALUE_HISTOGRAM_SQL = "WITH " + _q.TRAINING_FRAME + """,
v AS (SELECT location_id, pm25 AS v FROM frame WHERE pm25 IS NOT NULL),
r AS (SELECT location_id, count(*) AS n, min(v) AS lo, max(v) AS hi FROM v GROUP BY ALL),
bins AS (SELECT location_id, n, lo, hi, unnest(range(0, 50)) AS bin FROM r WHERE hi > lo),
c AS (SELECT v.location_id, least(floor((v - lo) / ((hi - lo) / 50)), 49) AS bin, count(*) AS cnt
      FROM v JOIN r USING (location_id) WHERE hi > lo GROUP BY ALL)
SELECT b.location_id, b.bin, lo + b.bin * (hi - lo) / 50 AS lower,
  CASE WHEN b.bin = 49 THEN hi ELSE lo + (b.bin + 1) * (hi - lo) / 50 END AS upper,
  coalesce(cnt, 0) AS count, coalesce(cnt, 0) / (n * (hi - lo) / 50) AS density
FROM bins b LEFT JOIN c ON c.location_id = b.location_id AND c.bin = b.bin
UNION ALL
SELECT location_id, 0, lo, lo, n, NULL FROM r WHERE hi = lo"""

#: Gaussian KDE on a 200-point grid with Scott bandwidth.
KERNEL_DENSITY_SQL = "WITH " + _q.TRAINING_FRAME + """,
v AS (SELECT location_id, pm25 AS v FROM frame WHERE pm25 IS NOT NULL),
s AS (SELECT location_id, count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) AS lo, max(v) AS hi
      FROM v GROUP BY ALL HAVING count(*) >= 2 AND stddev_samp(v) > 0),
kg AS (SELECT location_id, n, h, unnest(range(0, 200)) AS point, lo - 3 * h AS x0, (hi - lo + 6 * h) / 199 AS step, hi FROM s),
gx AS (SELECT *, CASE WHEN point = 199 THEN hi + 3 * h ELSE x0 + point * step END AS x FROM kg)
SELECT gx.location_id, point, x, sum(exp(-pow(x - v.v, 2) / (2 * h * h))) / (n * h * sqrt(2 * pi())) AS density
FROM gx JOIN v USING (location_id) GROUP BY gx.location_id, point, x, n, h"""

#: 2 x 2 correlation matrix of pm25 and lag1.
VALUE_LAG_CORRELATION_MATRIX_SQL = "WITH " + _q.TRAINING_FRAME + """,
cells AS (
  SELECT location_id, r.name AS row_var, c.name AS col_var,
    CASE r.name WHEN 'pm25' THEN pm25 ELSE lag1 END AS x, CASE c.name WHEN 'pm25' THEN pm25 ELSE lag1 END AS y
  FROM frame, (VALUES ('pm25'), ('lag1')) r(name), (VALUES ('pm25'), ('lag1')) c(name)),
p AS (SELECT * FROM cells WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT location_id, row_var, col_var,
  CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN corr(x, y) END AS corr, count(*) AS n_pairs
FROM p GROUP BY ALL"""

#: Correlation of hourly PM2.5 with itself k clock hours earlier.
LAG_CORRELATION_SQL = "WITH " + _q.TRAINING_FRAME + """,
k AS (SELECT unnest(range(1, 25)) AS lag),
fh AS (SELECT location_id, CAST(epoch(hour_utc) / 3600 AS BIGINT) AS hr, pm25 FROM frame WHERE pm25 IS NOT NULL),
a AS (SELECT location_id, hr - lag AS want, lag, pm25 FROM fh CROSS JOIN k),
p AS (SELECT a.location_id, a.lag, a.pm25 AS x, fh.pm25 AS y
      FROM a JOIN fh ON fh.location_id = a.location_id AND fh.hr = a.want)
SELECT s.location_id, k.lag, CASE WHEN count(x) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN corr(x, y) END AS corr,
  count(x) AS n_pairs
FROM (SELECT DISTINCT location_id FROM frame) s CROSS JOIN k LEFT JOIN p ON p.location_id = s.location_id AND p.lag = k.lag
GROUP BY s.location_id, k.lag"""


def _null_profile_sql() -> str:
    parts = []
    for table, schema in SOURCES.items():
        for f in schema.fields:
            parts.append(f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, "
                         f"'{f.dataType.simpleString()}' AS data_type, count(\"{f.name}\") AS non_null, "
                         f"count(*) - count(\"{f.name}\") AS nulls FROM {table}")
    return "\nUNION ALL\n".join(parts)


#: Non-null and null counts of every top-level column of the five source tables.
NULL_PROFILE_SQL = _null_profile_sql()
