"""DuckDB statements of the baseline queries (entry / run date 2024-03-31, N = 10)."""

from __future__ import annotations

from sigmawatch.plans.sqlparts import PARSED_COLUMNS, SERIES_COLUMNS, day, ts

_USED = "value IS NOT NULL AND NOT isnan(value)"
_LAT_KEYS = "sending_region, receiving_region, sending_zone, receiving_zone, machine_type, ip_type, test, metric"


def _snapshot(test: str, metric: str, extra_key: str = "") -> str:
    keys = _LAT_KEYS + (f", {extra_key}" if extra_key else "")
    return f"""
WITH s AS (
  SELECT DISTINCT ON (sample_uri) * FROM raw_samples
  WHERE test = '{test}' AND metric = '{metric}' AND {day()} BETWEEN DATE '2024-03-21' AND DATE '2024-03-30'),
p AS (SELECT value, test, metric, {PARSED_COLUMNS} FROM s)
SELECT DATE '2024-03-31' AS entry_date, {keys}, CAST(10 AS BIGINT) AS hist_range_days,
  avg(value) AS hist_avg, stddev_samp(value) AS std_dev
FROM p WHERE {_USED} GROUP BY {keys}
"""


LATENCY_BASELINE_SNAPSHOT_SQL = _snapshot("ping", "Average Latency")
THROUGHPUT_BASELINE_SNAPSHOT_SQL = _snapshot("iperf", "Throughput", "sending_thread_count")

_METRIC_KEYS = ("sending_region, receiving_region, sending_zone, receiving_zone, machine_type, ip_type, "
                "sending_thread_count, test, metric, unit")

METRIC_BASELINE_SNAPSHOT_SQL = f"""
WITH s AS (
  SELECT DISTINCT ON (sample_uri) * FROM raw_samples
  WHERE {day()} BETWEEN DATE '2024-03-21' AND DATE '2024-03-30'),
p AS (SELECT value, test, metric, unit, {PARSED_COLUMNS} FROM s)
SELECT DATE '2024-03-31' AS entry_date, {_METRIC_KEYS}, CAST(10 AS BIGINT) AS hist_range_days,
  count(value) AS n_samples, avg(value) AS hist_avg, stddev_samp(value) AS std_dev
FROM p WHERE {_USED} GROUP BY {_METRIC_KEYS}
"""

BASELINE_HISTORY_BACKFILL_SQL = f"""
WITH s AS (
  SELECT DISTINCT ON (sample_uri) * FROM raw_samples WHERE test = 'ping' AND metric = 'Average Latency'),
p AS (SELECT value, test, metric, {day('"timestamp"')} AS d, {PARSED_COLUMNS} FROM s WHERE {_USED}),
days AS (SELECT CAST(e AS DATE) AS e FROM range(TIMESTAMP '2024-03-11', TIMESTAMP '2024-04-01', INTERVAL 1 DAY) t(e))
SELECT days.e AS entry_date, {_LAT_KEYS}, CAST(10 AS BIGINT) AS hist_range_days,
  avg(value) AS hist_avg, stddev_samp(value) AS std_dev
FROM days JOIN p ON p.d BETWEEN days.e - INTERVAL 10 DAY AND days.e - INTERVAL 1 DAY
GROUP BY days.e, {_LAT_KEYS}
"""


def _latest(table: str, keys: str) -> str:
    return f"""
SELECT * FROM {table}
WHERE hist_range_days = 10 AND entry_date >= DATE '2024-03-01'
QUALIFY row_number() OVER (PARTITION BY {keys}, hist_range_days
  ORDER BY entry_date DESC, hist_avg DESC NULLS LAST, std_dev DESC NULLS LAST) = 1
"""


LATEST_LATENCY_BASELINE_SQL = _latest("latency_baselines", _LAT_KEYS)
LATEST_THROUGHPUT_BASELINE_SQL = _latest("throughput_baselines", _LAT_KEYS + ", sending_thread_count")

LATENCY_BASELINE_BOUNDS_SQL = f"""
SELECT *, hist_avg + std_dev * 4 AS upper_bound, hist_avg - std_dev * 4 AS lower_bound,
  hist_avg + hist_avg * 0.05 AS upper_bound_percentage, hist_avg - hist_avg * 0.05 AS lower_bound_percentage
FROM ({LATEST_LATENCY_BASELINE_SQL})
"""

_DAILY = f"""
SELECT * FROM latency_baselines
QUALIFY row_number() OVER (PARTITION BY {_LAT_KEYS}, hist_range_days, entry_date
  ORDER BY hist_avg DESC NULLS LAST, std_dev DESC NULLS LAST) = 1
"""

BASELINE_VALIDITY_RANGES_SQL = f"""
SELECT *, entry_date AS valid_from,
  CAST(lead(entry_date) OVER (PARTITION BY {_LAT_KEYS}, hist_range_days ORDER BY entry_date) - INTERVAL 1 DAY AS DATE)
    AS valid_to
FROM ({_DAILY})
"""

BASELINE_DRIFT_SQL = f"""
WITH d AS (
  SELECT *, lag(entry_date) OVER w AS prev_entry_date, lag(hist_avg) OVER w AS prev_avg,
    lag(std_dev) OVER w AS prev_std
  FROM ({_DAILY})
  WINDOW w AS (PARTITION BY {_LAT_KEYS}, hist_range_days ORDER BY entry_date))
SELECT {_LAT_KEYS}, hist_range_days, entry_date, prev_entry_date, hist_avg, hist_avg - prev_avg AS avg_change,
  CASE WHEN prev_avg != 0 THEN (hist_avg - prev_avg) / prev_avg END AS pct_change,
  std_dev - prev_std AS std_change, CAST(entry_date - prev_entry_date AS BIGINT) AS gap_days
FROM d WHERE prev_entry_date IS NOT NULL
"""

_PARSED_ALL = f"SELECT *, {PARSED_COLUMNS} FROM raw_samples"

STALE_BASELINES_SQL = f"""
WITH usable AS (
  SELECT {_LAT_KEYS}, max(entry_date) AS last_entry_date FROM latency_baselines
  WHERE hist_range_days = 10 AND entry_date >= DATE '2024-03-01' GROUP BY {_LAT_KEYS}),
p AS ({_PARSED_ALL}),
recent AS (SELECT * FROM p WHERE {day()} BETWEEN DATE '2024-03-29' AND DATE '2024-03-31')
SELECT u.*, (SELECT make_timestamp(CAST(round(max(q."timestamp") * 1000000) AS BIGINT)) FROM p q
    WHERE q.sending_region = u.sending_region AND q.receiving_region = u.receiving_region
      AND q.sending_zone = u.sending_zone AND q.receiving_zone = u.receiving_zone
      AND q.machine_type = u.machine_type AND q.ip_type = u.ip_type AND q.test = u.test AND q.metric = u.metric)
    AS last_sample_time
FROM usable u
WHERE NOT EXISTS (SELECT 1 FROM recent r
  WHERE r.sending_region = u.sending_region AND r.receiving_region = u.receiving_region
    AND r.sending_zone = u.sending_zone AND r.receiving_zone = u.receiving_zone
    AND r.machine_type = u.machine_type AND r.ip_type = u.ip_type AND r.test = u.test AND r.metric = u.metric)
"""

_SIX = "sending_region, receiving_region, sending_zone, receiving_zone, machine_type, ip_type"
_SIX_EQ = " AND ".join(f"b.{c} = k.{c}" for c in _SIX.split(", "))

UNBASELINED_SERIES_SQL = f"""
WITH p AS (
  SELECT DISTINCT ON (sample_uri) sample_uri, {PARSED_COLUMNS} FROM raw_samples
  WHERE test = 'ping' AND metric = 'Average Latency' AND {day()} BETWEEN DATE '2024-03-29' AND DATE '2024-03-31'),
k AS (SELECT {_SIX}, count(*) AS samples FROM p GROUP BY {_SIX}),
b AS (SELECT * FROM latency_baselines WHERE test = 'ping' AND metric = 'Average Latency')
SELECT k.*, CASE
    WHEN k.sending_region IS NULL OR k.receiving_region IS NULL OR k.sending_zone IS NULL
      OR k.receiving_zone IS NULL OR k.machine_type IS NULL OR k.ip_type IS NULL THEN 'null_key'
    WHEN EXISTS (SELECT 1 FROM b WHERE {_SIX_EQ}) THEN 'stale'
    ELSE 'missing' END AS reason
FROM k
WHERE NOT EXISTS (SELECT 1 FROM b WHERE {_SIX_EQ} AND b.hist_range_days = 10 AND b.entry_date >= DATE '2024-03-01')
"""

_SERIES = "sending_zone, receiving_zone, machine_type, ip_type, sending_thread_count, test, metric, unit"


def _window_values(first: str, last: str) -> str:
    return f"""
  SELECT DISTINCT ON (sample_uri) value, "timestamp", test, metric, unit, {SERIES_COLUMNS} FROM raw_samples
  WHERE {day()} BETWEEN DATE '{first}' AND DATE '{last}'"""


SEASONAL_HOUR_BASELINE_SQL = f"""
WITH s AS ({_window_values('2024-03-17', '2024-03-30')})
SELECT DATE '2024-03-31' AS entry_date, {_SERIES}, CAST(hour({ts()}) AS BIGINT) AS hour, count(*) AS n,
  avg(value) AS hist_avg, stddev_samp(value) AS std_dev
FROM s WHERE {_USED} GROUP BY ALL
"""

MEDIAN_MAD_BASELINE_SQL = f"""
WITH s AS (SELECT * FROM ({_window_values('2024-03-21', '2024-03-30')}) WHERE {_USED}),
m AS (SELECT {_SERIES}, count(*) AS n, median(value) AS median FROM s GROUP BY ALL)
SELECT DATE '2024-03-31' AS entry_date, m.*, (
  SELECT median(abs(s.value - m.median)) FROM s
  WHERE s.sending_zone IS NOT DISTINCT FROM m.sending_zone AND s.receiving_zone IS NOT DISTINCT FROM m.receiving_zone
    AND s.machine_type IS NOT DISTINCT FROM m.machine_type AND s.ip_type IS NOT DISTINCT FROM m.ip_type
    AND s.sending_thread_count IS NOT DISTINCT FROM m.sending_thread_count AND s.test IS NOT DISTINCT FROM m.test
    AND s.metric IS NOT DISTINCT FROM m.metric AND s.unit IS NOT DISTINCT FROM m.unit) AS mad
FROM m
"""
