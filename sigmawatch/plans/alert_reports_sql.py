"""DuckDB statements of the alert table reports."""

from __future__ import annotations

from sigmawatch.plans.sqlparts import day

ALERT_HIGH_WATER_MARKS_SQL = """
SELECT test, metric, max(sample_timestamp) AS last_sample_timestamp,
  make_timestamp(CAST(round(max(sample_timestamp) * 1000000) AS BIGINT)) AS last_sample_time, count(*) AS alerts
FROM narrow_alerts GROUP BY test, metric
"""

WIDE_ALERT_HIGH_WATER_MARKS_SQL = """
SELECT test, machine_type, max(sample_date) AS last_sample_date, count(*) AS alerts,
  count(DISTINCT sample_uri) AS distinct_samples
FROM wide_alerts GROUP BY test, machine_type
"""

_ALERT_DAY = day("sample_timestamp")

ALERT_COUNTS_BY_ROUTE_SQL = f"""
SELECT s_zone, r_zone, test, metric, {_ALERT_DAY} AS alert_day, count(*) AS rows,
  count(DISTINCT (sample_uri, test, metric)) AS alerts,
  count(DISTINCT (sample_uri, test, metric)) FILTER (WHERE alert_condition LIKE '% above mean%') AS high,
  count(DISTINCT (sample_uri, test, metric)) FILTER (WHERE alert_condition LIKE '% below mean%') AS low
FROM narrow_alerts GROUP BY ALL
"""

ALERT_RATE_BY_METRIC_SQL = f"""
WITH s AS (SELECT DISTINCT test, metric, {day()} AS day, sample_uri FROM raw_samples),
a AS (SELECT DISTINCT test, metric, {_ALERT_DAY} AS day, sample_uri FROM narrow_alerts),
k AS (SELECT test, metric, day FROM s UNION SELECT test, metric, day FROM a),
c AS (
  SELECT k.test, k.metric, k.day,
    (SELECT count(*) FROM s WHERE s.test = k.test AND s.metric = k.metric AND s.day = k.day) AS samples,
    (SELECT count(*) FROM a WHERE a.test = k.test AND a.metric = k.metric AND a.day = k.day) AS alerted,
    (SELECT count(*) FROM a JOIN s USING (test, metric, day, sample_uri)
       WHERE a.test = k.test AND a.metric = k.metric AND a.day = k.day) AS alerted_in_samples
  FROM k)
SELECT *, CASE WHEN samples > 0 THEN alerted_in_samples / samples END AS rate FROM c
"""

ALERT_RECURRENCE_SQL = f"""
SELECT s_zone, r_zone, test, metric, count(DISTINCT {_ALERT_DAY}) AS days, count(DISTINCT sample_uri) AS alerts,
  min({_ALERT_DAY}) AS first_day, max({_ALERT_DAY}) AS last_day
FROM narrow_alerts GROUP BY s_zone, r_zone, test, metric HAVING count(DISTINCT {_ALERT_DAY}) >= 3
"""

ALERT_EPISODES_SQL = """
WITH one AS (
  SELECT sample_uri, test, metric, s_zone, r_zone, min(sample_timestamp) AS ts, max(sample_value) AS v
  FROM narrow_alerts GROUP BY sample_uri, test, metric, s_zone, r_zone),
g AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 6 * 3600 THEN 1 ELSE 0 END AS st
  FROM one WINDOW w AS (PARTITION BY s_zone, r_zone, test, metric ORDER BY ts, sample_uri)),
e AS (SELECT *, sum(st) OVER (PARTITION BY s_zone, r_zone, test, metric ORDER BY ts, sample_uri
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep FROM g)
SELECT s_zone, r_zone, test, metric, make_timestamp(CAST(round(min(ts) * 1000000) AS BIGINT)) AS "start",
  make_timestamp(CAST(round(max(ts) * 1000000) AS BIGINT)) AS "end", count(*) AS alerts, max(v) AS max_sample_value
FROM e GROUP BY s_zone, r_zone, test, metric, ep
"""

ALERT_SEVERITY_TOP_SQL = f"""
WITH one AS (
  SELECT * FROM narrow_alerts
  QUALIFY row_number() OVER (PARTITION BY sample_uri, test, metric
    ORDER BY sample_timestamp DESC, std_dev DESC NULLS LAST) = 1),
d AS (SELECT *, CASE WHEN std_dev != 0 THEN abs(sample_value - hist_avg) / std_dev END AS deviation,
        {_ALERT_DAY} AS day FROM one)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY deviation DESC, sample_uri) AS rank, sample_uri, test,
  metric, s_zone, r_zone, sample_value, hist_avg, deviation
FROM d WHERE deviation IS NOT NULL
QUALIFY rank <= 10
"""

WIDE_ALERT_COUNTS_BY_NETWORK_CONFIG_SQL = """
WITH one AS (
  SELECT * FROM wide_alerts
  QUALIFY row_number() OVER (PARTITION BY sample_uri, test, metric ORDER BY table_name, alert_condition) = 1)
SELECT metric, network_tier, nic_type, placement_group_style, mtu, count(*) AS alerts,
  count(*) FILTER (WHERE sample_value > threshhold) AS high,
  count(*) FILTER (WHERE NOT (sample_value > threshhold) OR sample_value IS NULL OR threshhold IS NULL) AS low,
  count(DISTINCT machine_type) AS machine_types
FROM one GROUP BY ALL
"""
