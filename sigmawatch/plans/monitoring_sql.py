"""DuckDB statements of the monitoring cycle and the upgraded alerts table, as of 2024-03-31."""

from __future__ import annotations

from sigmawatch.plans.alerting_sql import SCHEDULED_ALERT_RUN_SQL
from sigmawatch.plans.baselining_sql import LATENCY_BASELINE_SNAPSHOT_SQL, THROUGHPUT_BASELINE_SNAPSHOT_SQL
from sigmawatch.plans.sqlparts import day, label


def _rebuilt(table: str, snapshot: str) -> str:
    return f"""{table} AS (
  SELECT * FROM main.{table} WHERE NOT (entry_date = DATE '2024-03-31' AND hist_range_days = 10)
  UNION ALL BY NAME SELECT * FROM ({snapshot}))"""


DAILY_MONITORING_CYCLE_SQL = f"""
WITH raw_samples AS (
  SELECT DISTINCT ON (sample_uri) * FROM main.raw_samples
  WHERE value >= 0 AND NOT isnan(value) AND labels IS NOT NULL),
{_rebuilt("latency_baselines", LATENCY_BASELINE_SNAPSHOT_SQL)},
{_rebuilt("throughput_baselines", THROUGHPUT_BASELINE_SNAPSHOT_SQL)}
SELECT * FROM ({SCHEDULED_ALERT_RUN_SQL})
"""

NARROW_ALERTS_UPGRADE_SQL = f"""
WITH known AS (SELECT sample_uri, max(labels) AS found FROM raw_samples GROUP BY sample_uri),
a AS (
  SELECT n.*, coalesce(n.labels, known.found) AS read_from FROM narrow_alerts n LEFT JOIN known USING (sample_uri)),
parsed AS (
  SELECT a.* EXCLUDE (labels, read_from), a.labels AS stored, read_from AS labels FROM a)
SELECT s_reg, r_reg, s_zone, r_zone, hist_avg, threshhold, sample_value, alert, sample_date, test, metric,
  hist_entry_date, std_dev, alert_condition, run_uri, sample_uri, sample_timestamp, stored AS labels,
  {label("vm_1_machine_type", "machine_type")}, {label("ip_type")}, {label("sending_thread_count")},
  hist_entry_date > CAST({day("sample_timestamp")} AS VARCHAR) AS baseline_after_sample
FROM parsed
"""
