"""DuckDB statements of the sample inspection queries (run date 2024-03-31)."""

from __future__ import annotations

from sigmawatch.plans.sqlparts import PARSED_COLUMNS, day, label, ts

_RAW = 'test, metric, value, unit, "timestamp", labels, sample_uri, run_uri'

PARSE_SAMPLE_LABELS_SQL = f"""
SELECT {_RAW}, thedate, vm1_zone, vm2_zone, sending_zone, receiving_zone, vm1_region, vm2_region, sending_region,
  receiving_region, machine_type, ip_type, sending_thread_count
FROM (SELECT *, {ts()} AS thedate, {PARSED_COLUMNS} FROM raw_samples)
"""

TYPED_SAMPLE_VIEW_SQL = f"""
SELECT test, metric, value, unit, {ts()} AS date_time, {day()} AS sample_date, vm1_zone AS vm_1_zone,
  vm2_zone AS vm_2_zone, sending_zone, receiving_zone, sending_region, receiving_region, machine_type, ip_type,
  sending_thread_count, sample_uri, run_uri, labels
FROM (SELECT *, {PARSED_COLUMNS} FROM (SELECT DISTINCT ON (sample_uri) * FROM raw_samples))
"""

RECENT_SAMPLE_WINDOW_SQL = f"""
SELECT {_RAW}, {day()} AS sample_date FROM raw_samples
WHERE test = 'iperf' AND metric = 'Throughput' AND {day()} BETWEEN DATE '2024-03-29' AND DATE '2024-03-31'
"""

SAMPLES_SINCE_LAST_ALERT_SQL = f"""
SELECT {_RAW} FROM raw_samples
WHERE test = 'ping' AND metric = 'Average Latency' AND "timestamp" > (
  SELECT max(sample_timestamp) FROM narrow_alerts WHERE test = 'ping' AND metric = 'Average Latency')
"""

SAMPLES_HIDDEN_BY_MARK_SQL = f"""
WITH scopes AS (
  SELECT * FROM (VALUES ('ping', 'Average Latency'), ('iperf', 'Throughput')) v(t, m)),
marks AS (
  SELECT t, m, (SELECT max(sample_timestamp) FROM narrow_alerts a WHERE a.test = t AND a.metric = m) AS mark
  FROM scopes),
s AS (
  SELECT DISTINCT ON (sample_uri) r.* FROM raw_samples r
  WHERE {day('r."timestamp"')} BETWEEN DATE '2024-03-29' AND DATE '2024-03-31')
SELECT s.test, s.metric, s.sample_uri, s."timestamp", marks.mark, marks.mark - s."timestamp" AS behind_s
FROM s JOIN marks ON s.test = marks.t AND s.metric = marks.m
WHERE (marks.mark IS NULL OR s."timestamp" <= marks.mark)
  AND NOT EXISTS (SELECT 1 FROM narrow_alerts a WHERE a.test = s.test AND a.metric = s.metric
                  AND a.sample_uri = s.sample_uri)
"""

_KEYS8 = ["sending_region", "receiving_region", "sending_zone", "receiving_zone", "machine_type", "ip_type",
          "test", "metric"]

SAMPLE_BREACH_SIDES_SQL = f"""
WITH b AS (
  SELECT * FROM latency_baselines WHERE hist_range_days = 10 AND entry_date >= DATE '2024-03-01'
  QUALIFY row_number() OVER (PARTITION BY {', '.join(_KEYS8)}
    ORDER BY entry_date DESC, hist_avg DESC NULLS LAST, std_dev DESC NULLS LAST) = 1),
s AS (
  SELECT *, {PARSED_COLUMNS} FROM (SELECT DISTINCT ON (sample_uri) * FROM raw_samples
  WHERE test = 'ping' AND metric = 'Average Latency' AND {day()} BETWEEN DATE '2024-03-29' AND DATE '2024-03-31'))
SELECT s.sample_uri, s.value, b.hist_avg, b.std_dev,
  CASE WHEN b.std_dev IS NOT NULL AND b.std_dev != 0 THEN (s.value - b.hist_avg) / b.std_dev END AS z,
  CASE WHEN s.value IS NULL OR isnan(s.value) OR b.std_dev IS NULL OR isnan(b.std_dev) OR isnan(b.hist_avg)
         THEN 'none'
       WHEN s.value > b.hist_avg + b.std_dev * 4 AND s.value > b.hist_avg + b.hist_avg * 0.05 THEN 'high'
       WHEN s.value < b.hist_avg - b.std_dev * 4 AND s.value > b.hist_avg - b.hist_avg * 0.05 THEN 'low_band'
       WHEN s.value < b.hist_avg - b.std_dev * 4 AND s.value < b.hist_avg - b.hist_avg * 0.05 THEN 'low_severe'
       ELSE 'none' END AS side
FROM s JOIN b ON {' AND '.join(f's.{c} = b.{c}' for c in _KEYS8)}
"""

_RANK_KEYS = ("sending_region, receiving_region, sending_zone, receiving_zone, machine_type, ip_type, "
              "vm_1_gce_egress_bandwidth_tier, vm_1_gce_nic_type, network_tier, vm_1_placement_group_style, "
              "vm_1_mtu, sending_thread_count, unit, metric")
_TYPED = ("sending_region, receiving_region, sending_zone, receiving_zone, machine_type, ip_type, test, metric, "
          "unit, vm_1_gce_egress_bandwidth_tier, vm_1_gce_nic_type, network_tier, vm_1_placement_group_style, "
          "vm_1_mtu, sending_thread_count, value, date_time, sample_uri, run_uri")
_WINDOW = ("metric IN ('TCP_RR_Latency_p50', 'TCP_STREAM_Throughput', 'Throughput') AND "
           "CAST(make_timestamp(epoch_us(date_time)) AS DATE) BETWEEN DATE '2024-03-20' AND DATE '2024-03-31'")

RANK_SAMPLES_BY_RECENCY_SQL = f"""
SELECT {_TYPED}, row_number() OVER (PARTITION BY {_RANK_KEYS} ORDER BY date_time DESC, sample_uri DESC) AS row_num
FROM typed_samples WHERE {_WINDOW}
"""

SERIES_HISTORY_STATS_SQL = f"""
SELECT sending_region, receiving_region, sending_zone, receiving_zone, machine_type, ip_type,
  vm_1_gce_egress_bandwidth_tier, vm_1_gce_nic_type, network_tier, vm_1_placement_group_style, vm_1_mtu,
  sending_thread_count, unit, test, metric, CAST(10 AS BIGINT) AS hist_range_days, count(value) AS n,
  avg(value) AS hist_avg, stddev_samp(value) AS std_dev
FROM ({RANK_SAMPLES_BY_RECENCY_SQL}) WHERE row_num != 1
GROUP BY ALL
"""

LATEST_SAMPLE_PER_SERIES_SQL = f"""
WITH scope AS (SELECT arg_max(test, sample_date) AS t, arg_max(machine_type, sample_date) AS mt FROM wide_alerts),
mark AS (SELECT max(sample_date) AS m FROM wide_alerts, scope WHERE test = scope.t AND machine_type = scope.mt)
SELECT {_TYPED} FROM ({RANK_SAMPLES_BY_RECENCY_SQL}), mark WHERE row_num = 1 AND date_time > mark.m
"""

NORMALIZED_METRIC_VALUES_SQL = """
WITH f AS (SELECT * FROM (VALUES ('us', 'us', 1.0), ('ms', 'us', 1000.0), ('s', 'us', 1000000.0),
  ('seconds', 'us', 1000000.0), ('Mbits/sec', 'Mbits/sec', 1.0), ('Gbits/sec', 'Mbits/sec', 1000.0),
  ('Kbits/sec', 'Mbits/sec', 0.001)) v(unit, canon, factor))
SELECT t.sample_uri, t.metric, t.unit, t.value, coalesce(f.canon, t.unit) AS unit_norm,
  CASE WHEN f.unit IS NULL THEN t.value ELSE t.value * f.factor END AS value_norm, f.unit IS NOT NULL AS converted
FROM typed_samples t LEFT JOIN f ON t.unit = f.unit
"""

DUPLICATE_SAMPLE_REPORT_SQL = """
WITH c AS (SELECT sample_uri, count(*) AS copies FROM raw_samples GROUP BY sample_uri HAVING count(*) >= 2),
d AS (SELECT sample_uri, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM raw_samples) GROUP BY sample_uri),
f AS (SELECT DISTINCT ON (sample_uri) sample_uri, test, metric, "timestamp" FROM raw_samples
      ORDER BY sample_uri, "timestamp", test, metric)
SELECT c.sample_uri, c.copies, d.distinct_rows, f.test, f.metric, f."timestamp"
FROM c JOIN d USING (sample_uri) JOIN f USING (sample_uri)
"""

RUN_SUMMARY_SQL = f"""
WITH s AS (SELECT DISTINCT ON (sample_uri) * FROM raw_samples),
first_label AS (SELECT DISTINCT ON (run_uri) run_uri, labels FROM s ORDER BY run_uri, sample_uri)
SELECT s.run_uri, count(*) AS samples, array_to_string(list_sort(list_distinct(list(s.test))), ',') AS tests,
  make_timestamp(CAST(round(min(s."timestamp") * 1000000) AS BIGINT)) AS first_time,
  make_timestamp(CAST(round(max(s."timestamp") * 1000000) AS BIGINT)) AS last_time,
  any_value(fl.sending_zone) AS sending_zone, any_value(fl.receiving_zone) AS receiving_zone,
  max(CASE WHEN s.metric = 'End to End Runtime' THEN s.value END) AS runtime_s,
  count(*) FILTER (WHERE s.value IS NULL OR isnan(s.value) OR s.value < 0) AS invalid
FROM s JOIN (SELECT run_uri, {label('sending_zone')}, {label('receiving_zone')} FROM first_label) fl
  ON s.run_uri = fl.run_uri
GROUP BY s.run_uri
"""
