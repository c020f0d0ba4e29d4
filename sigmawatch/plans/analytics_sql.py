"""DuckDB statements of the series analytics (run date 2024-03-31)."""

from __future__ import annotations

from sigmawatch.plans.sqlparts import SERIES_COLUMNS, day, region, ts

_SERIES = "sending_zone, receiving_zone, machine_type, ip_type, sending_thread_count, test, metric, unit"
_USED = "value IS NOT NULL AND NOT isnan(value)"


def _distinct(where: str = "TRUE") -> str:
    return (f"SELECT *, {SERIES_COLUMNS} FROM (SELECT DISTINCT ON (sample_uri) * FROM raw_samples "
            f"WHERE {where})")


DAILY_SERIES_STATS_SQL = f"""
SELECT {_SERIES}, {day()} AS sample_date, count(*) AS samples, count(value) FILTER (WHERE {_USED}) AS n,
  avg(value) FILTER (WHERE {_USED}) AS mean, min(value) FILTER (WHERE {_USED}) AS min_value,
  max(value) FILTER (WHERE {_USED}) AS max_value, stddev_samp(value) FILTER (WHERE {_USED}) AS std_dev
FROM ({_distinct()}) GROUP BY ALL
"""

ROUTE_LATENCY_MATRIX_SQL = f"""
SELECT sending_region, receiving_region, count(*) AS n, avg(value) AS mean_ms, max(value) AS max_ms,
  count(DISTINCT (sending_zone, receiving_zone)) AS routes
FROM (SELECT *, {region('sending_zone', 'sending_region')}, {region('receiving_zone', 'receiving_region')}
      FROM ({_distinct("test = 'ping' AND metric = 'Average Latency' AND unit = 'ms'")}))
WHERE {_USED} GROUP BY ALL
"""

MACHINE_TYPE_THROUGHPUT_RANKING_SQL = f"""
WITH g AS (
  SELECT sending_thread_count, machine_type, count(*) AS n, median(value) AS median_mbps
  FROM ({_distinct("test = 'iperf' AND metric = 'Throughput'")})
  WHERE {_USED} AND value >= 0 AND machine_type IS NOT NULL AND sending_thread_count IS NOT NULL GROUP BY ALL)
SELECT sending_thread_count, row_number() OVER (PARTITION BY sending_thread_count
  ORDER BY median_mbps DESC, machine_type) AS rank, machine_type, n, median_mbps
FROM g QUALIFY rank <= 10
"""

TOP_NOISY_SERIES_SQL = f"""
WITH g AS (
  SELECT {_SERIES}, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std_dev
  FROM ({_distinct()}) WHERE {_USED} GROUP BY ALL HAVING count(*) >= 5 AND avg(value) > 0)
SELECT row_number() OVER (ORDER BY std_dev / mean DESC, n DESC, sending_zone NULLS FIRST,
  receiving_zone NULLS FIRST, machine_type NULLS FIRST, ip_type NULLS FIRST, sending_thread_count NULLS FIRST,
  test NULLS FIRST, metric NULLS FIRST, unit NULLS FIRST) AS rank, {_SERIES}, n, mean, std_dev,
  std_dev / mean AS cv
FROM g QUALIFY rank <= 20
"""

SERIES_GAP_REPORT_SQL = f"""
WITH s AS (
  SELECT *, lag("timestamp") OVER (PARTITION BY {_SERIES} ORDER BY "timestamp", sample_uri) AS prev
  FROM ({_distinct()}))
SELECT {_SERIES}, {ts('prev')} AS gap_start, {ts()} AS gap_end, ("timestamp" - prev) / 3600.0 AS gap_hours
FROM s WHERE ("timestamp" - prev) / 3600.0 > 48
"""

RUN_OVER_RUN_CHANGE_SQL = f"""
WITH s AS (
  SELECT *, lag(value) OVER w AS prev_value, lag(run_uri) OVER w AS prev_run_uri
  FROM ({_distinct()}) WHERE {_USED}
  WINDOW w AS (PARTITION BY {_SERIES} ORDER BY "timestamp", sample_uri))
SELECT sample_uri, run_uri, value, prev_run_uri, prev_value, value - prev_value AS change,
  CASE WHEN prev_value != 0 THEN (value - prev_value) / prev_value END AS pct_change
FROM s WHERE prev_value IS NOT NULL
"""

ROLLING_ZSCORE_SQL = f"""
WITH s AS (
  SELECT sample_uri, value, count(value) OVER w AS prev_n, avg(value) OVER w AS prev_mean,
    stddev_samp(value) OVER w AS prev_std
  FROM ({_distinct("test = 'ping' AND metric = 'Average Latency'")}) WHERE {_USED}
  WINDOW w AS (PARTITION BY sending_zone, receiving_zone, machine_type, ip_type ORDER BY "timestamp", sample_uri
               ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING))
SELECT sample_uri, value, prev_n, prev_mean, prev_std,
  CASE WHEN prev_n >= 2 AND prev_std != 0 THEN (value - prev_mean) / prev_std END AS z
FROM s
"""

THREAD_SCALING_EFFICIENCY_SQL = f"""
WITH g AS (
  SELECT sending_zone, receiving_zone, machine_type, ip_type, CAST(sending_thread_count AS BIGINT) AS threads,
    count(*) AS n, avg(value) AS mean_mbps
  FROM ({_distinct("test = 'iperf' AND metric = 'Throughput'")})
  WHERE {_USED} AND value >= 0 AND sending_zone IS NOT NULL AND receiving_zone IS NOT NULL
    AND machine_type IS NOT NULL AND ip_type IS NOT NULL AND regexp_full_match(sending_thread_count, '[+-]?[0-9]+')
  GROUP BY ALL)
SELECT g.*, CASE WHEN o.mean_mbps != 0 THEN g.mean_mbps / o.mean_mbps END AS speedup
FROM g LEFT JOIN g o ON o.threads = 1 AND o.sending_zone = g.sending_zone AND o.receiving_zone = g.receiving_zone
  AND o.machine_type = g.machine_type AND o.ip_type = g.ip_type
"""

ZONE_PAIR_SYMMETRY_SQL = f"""
WITH g AS (
  SELECT sending_zone AS a, receiving_zone AS b, count(*) AS n, avg(value) AS m
  FROM ({_distinct("test = 'ping' AND metric = 'Average Latency' AND unit = 'ms'")})
  WHERE {_USED} AND sending_zone IS NOT NULL AND receiving_zone IS NOT NULL AND sending_zone != receiving_zone
  GROUP BY ALL)
SELECT x.a AS zone_a, x.b AS zone_b, x.n AS n_ab, y.n AS n_ba, x.m AS mean_ab, y.m AS mean_ba,
  CASE WHEN least(x.m, y.m) != 0 THEN greatest(x.m, y.m) / least(x.m, y.m) END AS ratio
FROM g x JOIN g y ON x.a = y.b AND x.b = y.a WHERE x.a < x.b
"""

HOURLY_LATENCY_ROLLUP_SQL = f"""
SELECT sending_zone, receiving_zone, date_trunc('hour', {ts()}) AS window_start, count(*) AS n, avg(value) AS mean,
  min(value) AS min_value, max(value) AS max_value
FROM ({_distinct("test = 'ping' AND metric = 'Average Latency'")}) WHERE {_USED} GROUP BY ALL
"""

SLIDING_DAY_LATENCY_SQL = f"""
WITH s AS (SELECT * FROM ({_distinct("test = 'ping' AND metric = 'Average Latency'")}) WHERE {_USED}),
w AS (SELECT DISTINCT sending_zone, receiving_zone,
        unnest(range(date_trunc('hour', {ts()}) - INTERVAL 23 HOUR, date_trunc('hour', {ts()}) + INTERVAL 1 HOUR,
                     INTERVAL 1 HOUR)) AS window_start FROM s)
SELECT w.sending_zone, w.receiving_zone, w.window_start, count(*) AS n, avg(s.value) AS mean
FROM w JOIN s ON w.sending_zone IS NOT DISTINCT FROM s.sending_zone
  AND w.receiving_zone IS NOT DISTINCT FROM s.receiving_zone
  AND {ts('s."timestamp"')} >= w.window_start AND {ts('s."timestamp"')} < w.window_start + INTERVAL 24 HOUR
GROUP BY ALL
"""

IPERF_NETPERF_AGREEMENT_SQL = f"""
WITH s AS (
  SELECT * FROM ({_distinct("((test = 'iperf' AND metric = 'Throughput') OR "
                            "(test = 'netperf' AND metric = 'TCP_STREAM_Throughput')) AND unit = 'Mbits/sec'")})
  WHERE {_USED} AND sending_zone IS NOT NULL AND receiving_zone IS NOT NULL AND machine_type IS NOT NULL),
g AS (SELECT sending_zone, receiving_zone, machine_type, {day()} AS day,
        avg(value) FILTER (WHERE test = 'iperf') AS iperf_mean,
        avg(value) FILTER (WHERE test = 'netperf') AS netperf_mean FROM s GROUP BY ALL)
SELECT *, CASE WHEN netperf_mean != 0 THEN iperf_mean / netperf_mean END AS ratio
FROM g WHERE iperf_mean IS NOT NULL AND netperf_mean IS NOT NULL
"""

NETWORK_TIER_COMPARISON_SQL = """
SELECT metric, unit, network_tier, vm_1_gce_nic_type, vm_1_placement_group_style, vm_1_mtu, count(*) AS n,
  avg(value) AS mean, stddev_samp(value) AS std_dev,
  count(DISTINCT (sending_zone, receiving_zone, machine_type)) AS series
FROM (SELECT DISTINCT ON (sample_uri) * FROM typed_samples) WHERE value IS NOT NULL AND NOT isnan(value)
GROUP BY ALL
"""

QUANTILE_BASELINE_ALERTS_SQL = f"""
WITH s AS (SELECT *, {day()} AS d FROM ({_distinct()}) WHERE {_USED}),
h AS (
  SELECT {_SERIES}, count(*) AS history_n, list_sort(list(value)) AS vals
  FROM s WHERE d BETWEEN DATE '2024-03-19' AND DATE '2024-03-28' GROUP BY ALL HAVING count(*) >= 20),
t AS (SELECT *, vals[CAST(ceil(0.99 * history_n) AS BIGINT)] AS threshold FROM h)
SELECT s.sample_uri, s.sending_zone, s.receiving_zone, s.machine_type, s.ip_type, s.sending_thread_count, s.test,
  s.metric, s.unit, s.value, t.threshold, t.history_n
FROM s JOIN t ON s.sending_zone IS NOT DISTINCT FROM t.sending_zone
  AND s.receiving_zone IS NOT DISTINCT FROM t.receiving_zone AND s.machine_type IS NOT DISTINCT FROM t.machine_type
  AND s.ip_type IS NOT DISTINCT FROM t.ip_type AND s.sending_thread_count IS NOT DISTINCT FROM t.sending_thread_count
  AND s.test IS NOT DISTINCT FROM t.test AND s.metric IS NOT DISTINCT FROM t.metric AND s.unit IS NOT DISTINCT FROM t.unit
WHERE s.d BETWEEN DATE '2024-03-29' AND DATE '2024-03-31' AND s.value > t.threshold
"""

HEAVY_ROUTE_SHARE_SQL = f"""
WITH g AS (SELECT sending_zone, receiving_zone, machine_type, count(*) AS samples FROM ({_distinct()}) GROUP BY ALL)
SELECT row_number() OVER (ORDER BY samples DESC, sending_zone NULLS FIRST, receiving_zone NULLS FIRST,
  machine_type NULLS FIRST) AS rank, sending_zone, receiving_zone, machine_type, samples,
  samples / (SELECT sum(samples) FROM g) AS share
FROM g QUALIFY rank <= 10
"""

LATENCY_TREND_FORECAST_SQL = f"""
WITH s AS (
  SELECT *, ("timestamp" - epoch(TIMESTAMP '2024-03-31 00:00:00')) / 86400.0 AS x
  FROM ({_distinct(f"{day()} BETWEEN DATE '2024-03-18' AND DATE '2024-03-31'")}) WHERE {_USED})
SELECT {_SERIES}, count(*) AS n, regr_slope(value, x) AS slope_per_day,
  regr_intercept(value, x) + regr_slope(value, x) AS forecast,
  CASE WHEN var_samp(value) > 0 THEN regr_r2(value, x) END AS r2
FROM s GROUP BY ALL HAVING count(*) >= 10 AND count(DISTINCT "timestamp") >= 2
"""

RAW_NETWORK_HISTORY_ALERTS_SQL = f"""
WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY {_SERIES} ORDER BY "timestamp" DESC, sample_uri DESC) AS rn
  FROM ({_distinct("test = 'netperf' AND metric IN ('TCP_RR_Latency_p50', 'TCP_STREAM_Throughput') AND "
                   + day() + " BETWEEN DATE '2024-03-20' AND DATE '2024-03-31'")})),
h AS (SELECT {_SERIES}, count(value) FILTER (WHERE {_USED}) AS n,
        avg(value) FILTER (WHERE {_USED}) AS mu, stddev_samp(value) FILTER (WHERE {_USED}) AS sd
      FROM s WHERE rn > 1 GROUP BY ALL),
c AS (SELECT * FROM s WHERE rn = 1 AND {_USED})
SELECT c.sending_zone, c.receiving_zone, c.machine_type, c.ip_type, c.sending_thread_count, c.test, c.metric, c.unit,
  c.sample_uri, c.value, h.mu AS hist_avg, h.sd AS std_dev, h.n,
  CASE WHEN c.value > h.mu + h.sd AND c.value > h.mu + h.mu * 0.05 THEN 'high' ELSE 'low' END AS side
FROM c JOIN h ON c.sending_zone IS NOT DISTINCT FROM h.sending_zone
  AND c.receiving_zone IS NOT DISTINCT FROM h.receiving_zone AND c.machine_type IS NOT DISTINCT FROM h.machine_type
  AND c.ip_type IS NOT DISTINCT FROM h.ip_type AND c.sending_thread_count IS NOT DISTINCT FROM h.sending_thread_count
  AND c.test IS NOT DISTINCT FROM h.test AND c.metric IS NOT DISTINCT FROM h.metric AND c.unit IS NOT DISTINCT FROM h.unit
WHERE (c.value > h.mu + h.sd AND c.value > h.mu + h.mu * 0.05) OR (c.value < h.mu - h.sd AND c.value > h.mu - h.mu * 0.05)
"""
