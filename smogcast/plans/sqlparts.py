"""DuckDB SQL fragments shared by the reference queries that state what jobs return.

The reference queries run in DuckDB over the same tables registered as
views under their own names.  They are written independently of the
Spark plans (grids from generate_series, gap positions from window
frames) so that agreement between the two is evidence, not repetition.
"""


def instant(col: str) -> str:
    """ISO date-time text to TIMESTAMPTZ; NULL when invalid; no offset means UTC."""
    return (f"(CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?(Z|[+-]\\d{{2}}:\\d{{2}})?') "
            f"THEN try_cast(CASE WHEN regexp_matches({col}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {col} ELSE {col} || 'Z' END AS TIMESTAMPTZ) END)")


def decimal(col: str) -> str:
    """Trimmed decimal text to a finite DOUBLE; junk, NaN and infinity give NULL."""
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?') "
            f"AND isfinite(try_cast({t} AS DOUBLE)) THEN try_cast({t} AS DOUBLE) END)")


def hour(col: str) -> str:
    """Start of the UTC hour of a TIMESTAMPTZ."""
    return f"to_timestamp(floor(epoch_us({col}) / 3600000000) * 3600)"


#: Training PM2.5 readings, deduplicated, as CTE ``td`` (location_id, ts, sensors_id, v).
TRAINING_READINGS = f"""
tr AS (
  SELECT * FROM (
    SELECT location_id, sensors_id, {instant('datetime')} AS ts, {decimal('value')} AS v
    FROM archive_records WHERE parameter = 'pm25')
  WHERE ts IS NOT NULL AND v > 0 AND v <= 500),
td AS (
  SELECT location_id, ts, sensors_id, v FROM tr
  QUALIFY row_number() OVER (PARTITION BY location_id, ts ORDER BY sensors_id, v) = 1)"""

#: Training hourly grid as CTE ``grid`` (location_id, hour_utc, pm25, n_readings).
TRAINING_GRID = TRAINING_READINGS + f""",
hr AS (SELECT location_id, {hour('ts')} AS hour_utc, avg(v) AS pm25, count(*) AS n FROM td GROUP BY ALL),
bounds AS (SELECT location_id, min(hour_utc) AS lo, max(hour_utc) AS hi FROM hr GROUP BY ALL),
g AS (SELECT location_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_utc FROM bounds),
grid AS (
  SELECT g.location_id, g.hour_utc, hr.pm25, coalesce(hr.n, 0) AS n_readings
  FROM g LEFT JOIN hr USING (location_id, hour_utc))"""

#: The grid after the ffill(2) / time-interpolate(5) / bfill(2) cascade, as CTE ``cascade``.
TRAINING_CASCADE = TRAINING_GRID + """,
pos AS (
  SELECT *,
    max(CASE WHEN pm25 IS NOT NULL THEN rn END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS prev_rn,
    last_value(pm25 IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a,
    min(CASE WHEN pm25 IS NOT NULL THEN rn END) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_rn,
    first_value(pm25 IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b
  FROM (SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY hour_utc) AS rn FROM grid)
  WINDOW w AS (PARTITION BY location_id ORDER BY hour_utc)),
cascade AS (
  SELECT location_id, hour_utc, n_readings,
    CASE WHEN pm25 IS NOT NULL THEN pm25
         WHEN rn - prev_rn <= 2 THEN a
         WHEN rn - prev_rn <= 7 THEN a + (b - a) * (rn - prev_rn - 2) / (next_rn - prev_rn - 2)
         WHEN rn - prev_rn > next_rn - prev_rn - 3 THEN b END AS filled_pm25,
    pm25 IS NULL AS was_empty
  FROM pos)"""

#: The model-ready training frame as CTE ``frame``.
TRAINING_FRAME = TRAINING_CASCADE + """,
lagged AS (
  SELECT location_id, hour_utc, filled_pm25 AS pm25,
    lag(filled_pm25) OVER (PARTITION BY location_id ORDER BY hour_utc) AS lag1,
    row_number() OVER (PARTITION BY location_id ORDER BY hour_utc) AS rn
  FROM cascade),
frame AS (
  SELECT location_id, hour_utc, pm25, lag1, CAST(pm25 IS NULL AS INTEGER) AS is_missing,
    coalesce(pm25, 0.0) AS imputed,
    min(CASE WHEN pm25 > 0 THEN pm25 END) OVER (PARTITION BY location_id) / 2 AS log_offset
  FROM lagged WHERE rn > 1)"""

#: Valid serving readings of stored_readings as CTE ``sv`` (location_id, captured_at_utc, v, hour_utc).
SERVING_READINGS = f"""
sv AS (
  SELECT location_id, captured_at_utc, pm25_value AS v, {hour('captured_at_utc')} AS hour_utc
  FROM stored_readings
  WHERE pm25_value IS NOT NULL AND NOT isnan(pm25_value) AND pm25_value >= 0 AND pm25_value <= 500)"""

#: Gap-free serving series as CTE ``series`` (location_id, hour_utc, pm25).
SERVING_SERIES = SERVING_READINGS + f""",
sh AS (SELECT location_id, hour_utc, avg(v) AS pm25 FROM sv GROUP BY ALL),
sb AS (SELECT location_id, min(hour_utc) AS lo, max(hour_utc) AS hi FROM sh GROUP BY ALL),
sg AS (SELECT location_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_utc FROM sb),
sj AS (
  SELECT sg.location_id, sg.hour_utc, sh.pm25,
    last_value(sh.pm25 IGNORE NULLS) OVER (PARTITION BY sg.location_id ORDER BY sg.hour_utc) AS a,
    max(CASE WHEN sh.pm25 IS NOT NULL THEN sg.hour_utc END) OVER (PARTITION BY sg.location_id ORDER BY sg.hour_utc) AS ta,
    first_value(sh.pm25 IGNORE NULLS) OVER (PARTITION BY sg.location_id ORDER BY sg.hour_utc ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b,
    min(CASE WHEN sh.pm25 IS NOT NULL THEN sg.hour_utc END) OVER (PARTITION BY sg.location_id ORDER BY sg.hour_utc ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS tb
  FROM sg LEFT JOIN sh USING (location_id, hour_utc)),
series AS (
  SELECT location_id, hour_utc,
    coalesce(pm25, a + (b - a) * (epoch(hour_utc) - epoch(ta)) / (epoch(tb) - epoch(ta))) AS pm25
  FROM sj)"""
