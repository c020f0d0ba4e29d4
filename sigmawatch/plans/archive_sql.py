"""DuckDB statement of the long-term statistics, straight from all samples."""

from __future__ import annotations

from sigmawatch.plans.sqlparts import SERIES_COLUMNS, day

LONG_TERM_STATS_SQL = f"""
WITH s AS (
  SELECT test, metric, unit, {SERIES_COLUMNS}, {day()} < DATE '2024-03-31' - 11 AS old,
    CASE WHEN NOT isnan(value) THEN value END AS v
  FROM (SELECT DISTINCT ON (sample_uri) * FROM raw_samples))
SELECT test, metric, unit, sending_zone, receiving_zone, machine_type, ip_type, sending_thread_count,
  count(*) FILTER (WHERE old) AS archived, count(*) FILTER (WHERE NOT old) AS kept, count(v) AS n, avg(v) AS mean,
  min(v) AS min_value, max(v) AS max_value, stddev_samp(v) AS std_dev
FROM s GROUP BY ALL
"""
