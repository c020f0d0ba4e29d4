"""DuckDB statements of the queries on recoveries, faulty zones and thresholds."""

from __future__ import annotations

from sigmawatch.plans.sqlparts import SERIES_COLUMNS, day

_LATENCY = "test = 'ping' AND metric = 'Average Latency'"
_USED = "value IS NOT NULL AND NOT isnan(value)"
_ROUTE = "sending_zone, receiving_zone, machine_type, ip_type"

ALERT_RECOVERY_TIMES_SQL = f"""
WITH s AS (
  SELECT "timestamp" AS t, value, {SERIES_COLUMNS}
  FROM (SELECT DISTINCT ON (sample_uri) * FROM raw_samples WHERE {_LATENCY}) WHERE {_USED} AND value >= 0),
a AS (
  SELECT DISTINCT {_ROUTE}, sample_uri, sample_timestamp, threshhold, side FROM (
    SELECT *, {SERIES_COLUMNS}, CASE WHEN contains(alert_condition, ' above mean') THEN 'high' ELSE 'low' END AS side
    FROM narrow_alerts WHERE {_LATENCY})),
later AS (
  SELECT a.*, s.t, CASE WHEN side = 'high' THEN s.value <= threshhold ELSE s.value >= threshhold END AS normal
  FROM a LEFT JOIN s ON s.sending_zone = a.sending_zone AND s.receiving_zone = a.receiving_zone
    AND s.machine_type = a.machine_type AND s.ip_type = a.ip_type AND s.t > a.sample_timestamp),
back AS (
  SELECT *, min(t) FILTER (WHERE normal) OVER (
    PARTITION BY {_ROUTE}, sample_uri, sample_timestamp, threshhold, side) AS recovered_at FROM later)
SELECT {_ROUTE}, sample_uri, sample_timestamp, threshhold, side, recovered_at,
  recovered_at - sample_timestamp AS recovery_s,
  count(t) FILTER (WHERE recovered_at IS NULL OR t < recovered_at) AS abnormal_samples
FROM back GROUP BY ALL
"""

_JUDGED = f"""
s AS (
  SELECT test, metric, value, {day()} AS day, {SERIES_COLUMNS}
  FROM (SELECT DISTINCT ON (sample_uri) * FROM raw_samples
        WHERE ({_LATENCY}) OR (test = 'iperf' AND metric = 'Throughput')) WHERE {_USED}),
u AS (
  SELECT test, metric, value, day, {_ROUTE}, CASE WHEN test = 'ping' THEN '' ELSE sending_thread_count END AS threads
  FROM s WHERE sending_zone IS NOT NULL AND receiving_zone IS NOT NULL AND machine_type IS NOT NULL
    AND ip_type IS NOT NULL AND (test = 'ping' OR sending_thread_count IS NOT NULL)),
d AS (SELECT DISTINCT test, metric, {_ROUTE}, threads, day FROM u),
h AS (
  SELECT test, metric, {_ROUTE}, threads, d.day, avg(u.value) AS mu, stddev_samp(u.value) AS sigma
  FROM d JOIN u USING (test, metric, {_ROUTE}, threads)
  WHERE u.day BETWEEN d.day - 10 AND d.day - 1 GROUP BY ALL HAVING count(*) >= 2),
j AS (SELECT * FROM u JOIN h USING (test, metric, {_ROUTE}, threads, day))"""

ZONE_FAULT_REPORT_SQL = f"""
WITH {_JUDGED},
f AS (
  SELECT {_ROUTE}, day, CAST(bool_or(value > mu + 4 * sigma AND value > mu + mu * 0.05) AS BIGINT) AS slow
  FROM j WHERE test = 'ping' GROUP BY ALL),
z AS (SELECT DISTINCT zone FROM (SELECT sending_zone AS zone FROM f UNION ALL SELECT receiving_zone FROM f))
SELECT zone, day, count(*) FILTER (WHERE inside) AS series, CAST(sum(slow) FILTER (WHERE inside) AS BIGINT) AS slow,
  avg(slow) FILTER (WHERE inside) AS slow_share, avg(slow) FILTER (WHERE NOT inside) AS other_slow_share
FROM (SELECT z.zone, f.day, f.slow, z.zone IN (f.sending_zone, f.receiving_zone) AS inside FROM z, f)
GROUP BY zone, day HAVING count(*) FILTER (WHERE inside) > 0
"""

ALERT_THRESHOLD_BACKTEST_SQL = f"""
WITH {_JUDGED},
k AS (
  SELECT test, metric, k FROM (VALUES ('ping', 'Average Latency'), ('iperf', 'Throughput')) scope(test, metric),
    (SELECT unnest([1, 2, 3, 4, 5, 6]) AS k)),
r AS (
  SELECT k.test, k.metric, k.k, j.value IS NOT NULL AS met, value > mu + k * sigma AND value > mu + mu * 0.05 AS high,
    value < mu - k * sigma AND value > mu - mu * 0.05 AS low, value < mu - k * sigma AND value <= mu - mu * 0.05 AS silent,
    ({_ROUTE}, threads) AS series
  FROM k LEFT JOIN j ON j.test = k.test AND j.metric = k.metric)
SELECT test, metric, CAST(k AS BIGINT) AS k, count(*) FILTER (WHERE met) AS judged, count(*) FILTER (WHERE high) AS high,
  count(*) FILTER (WHERE low) AS low, count(*) FILTER (WHERE silent) AS silent_drops,
  count(DISTINCT series) FILTER (WHERE high OR low) AS alerting_series
FROM r GROUP BY test, metric, k
"""
