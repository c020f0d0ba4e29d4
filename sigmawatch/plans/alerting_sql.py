"""DuckDB statements of the detection queries, run as of 2024-03-31 with default parameters."""

from __future__ import annotations

from sigmawatch.plans.sqlparts import PARSED_COLUMNS, day, micros, num_text, rnd, ts, ts_text


def _latest(table: str, keys: str, as_of_minus_30: str, days: int = 10) -> str:
    return f"""
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY {keys}
        ORDER BY entry_date DESC, hist_avg DESC NULLS LAST, std_dev DESC NULLS LAST) AS rn
    FROM {table}
    WHERE hist_range_days = {days} AND entry_date >= DATE '{as_of_minus_30}') WHERE rn = 1"""


LATENCY_KEYS_SQL = ("sending_region, receiving_region, sending_zone, receiving_zone, machine_type, "
                    "ip_type, hist_range_days, test, metric")
THROUGHPUT_KEYS_SQL = LATENCY_KEYS_SQL + ", sending_thread_count"


def narrow_detection_sql(*, test: str, metric: str, table: str, keys_sql: str, join_keys: list[str],
                         k: int, p: float, high_only: bool, low_rule: str, labels: bool,
                         as_of: str = "2024-03-31", window_start: str = "2024-03-29",
                         baseline_from: str = "2024-03-01") -> str:
    cond = " AND ".join(f"b.{c} = s.{c}" for c in join_keys)
    ub, lb = f"(b.hist_avg + b.std_dev * {k})", f"(b.hist_avg - b.std_dev * {k})"
    ubp, lbp = f"(b.hist_avg + b.hist_avg * {p})", f"(b.hist_avg - b.hist_avg * {p})"
    high = f"(s.value > {ub} AND s.value > {ubp})"
    low_pct = f"s.value > {lbp}" if low_rule == "band" else f"s.value < {lbp}"
    low = f"(s.value < {lb} AND {low_pct})"
    rule = high if high_only else f"({high} OR {low})"
    v2, m2 = rnd("s.value", 2), rnd("b.hist_avg", 2)
    msg_head = f"'value (' || {num_text(v2)} || ') {k} std devs '"
    return f"""
WITH baseline AS ({_latest(table, keys_sql, baseline_from)}),
mark AS (SELECT max(sample_timestamp) AS m FROM narrow_alerts WHERE test = '{test}' AND metric = '{metric}'),
s AS (
  SELECT r.*, {ts('r."timestamp"')} AS thedate, {micros('r."timestamp"')} AS us,
    {PARSED_COLUMNS}
  FROM raw_samples r, mark
  WHERE r.test = '{test}' AND r.metric = '{metric}' AND r."timestamp" > mark.m
    AND {day('r."timestamp"')} BETWEEN DATE '{window_start}' AND DATE '{as_of}')
SELECT b.sending_region AS s_reg, b.receiving_region AS r_reg, b.sending_zone AS s_zone,
  b.receiving_zone AS r_zone, {m2} AS hist_avg,
  CASE WHEN s.value > {ub} THEN {rnd(ub, 3)} ELSE {rnd(lb, 3)} END AS threshhold,
  {v2} AS sample_value, (s.value > {ub} OR s.value < {lb}) AS alert,
  {ts_text('s.thedate', 's.us')} AS sample_date, s.test, b.metric,
  CAST(b.entry_date AS VARCHAR) AS hist_entry_date, b.std_dev,
  CASE WHEN s.value > {ub} THEN {msg_head} || 'above mean (' || {num_text(m2)} || ')'
       ELSE {msg_head} || 'below mean (' || {num_text(m2)} || ')' END AS alert_condition,
  s.run_uri, s.sample_uri, s."timestamp" AS sample_timestamp{', s.labels' if labels else ''}
FROM baseline b JOIN s ON {cond}
WHERE NOT isnan(s.value) AND NOT isnan(b.hist_avg) AND NOT isnan(b.std_dev) AND {rule}
"""


_LAT_JOIN = ["sending_region", "receiving_region", "sending_zone", "receiving_zone", "machine_type",
             "ip_type", "test", "metric"]

LATENCY_ALERTS_SQL = narrow_detection_sql(
    test="ping", metric="Average Latency", table="latency_baselines", keys_sql=LATENCY_KEYS_SQL,
    join_keys=_LAT_JOIN, k=4, p=0.05, high_only=True, low_rule="band", labels=True)

THROUGHPUT_ALERTS_SQL = narrow_detection_sql(
    test="iperf", metric="Throughput", table="throughput_baselines", keys_sql=THROUGHPUT_KEYS_SQL,
    join_keys=_LAT_JOIN + ["sending_thread_count"], k=5, p=0.05, high_only=False, low_rule="band",
    labels=False)

THROUGHPUT_DROP_ALERTS_SQL = narrow_detection_sql(
    test="iperf", metric="Throughput", table="throughput_baselines", keys_sql=THROUGHPUT_KEYS_SQL,
    join_keys=_LAT_JOIN + ["sending_thread_count"], k=5, p=0.05, high_only=False, low_rule="symmetric",
    labels=False)

METRIC_ALERTS_SQL = narrow_detection_sql(
    test="iperf", metric="Throughput", table="throughput_baselines", keys_sql=THROUGHPUT_KEYS_SQL,
    join_keys=_LAT_JOIN + ["sending_thread_count"], k=1, p=0.15, high_only=False, low_rule="band",
    labels=True)

SCHEDULED_ALERT_RUN_SQL = (f"SELECT * FROM ({LATENCY_ALERTS_SQL}) UNION ALL BY NAME "
                           f"SELECT *, CAST(NULL AS VARCHAR) AS labels FROM ({THROUGHPUT_ALERTS_SQL})")

_NET_RANK = ("sending_region, receiving_region, machine_type, ip_type, vm_1_gce_egress_bandwidth_tier, "
             "vm_1_gce_nic_type, network_tier, vm_1_placement_group_style, sending_zone, receiving_zone, "
             "unit, metric, vm_1_mtu, sending_thread_count")
_NET_JOIN = ["sending_region", "receiving_region", "sending_zone", "receiving_zone", "machine_type", "ip_type",
             "test", "metric", "vm_1_gce_egress_bandwidth_tier", "vm_1_gce_nic_type", "network_tier",
             "vm_1_placement_group_style", "vm_1_mtu", "sending_thread_count"]


def network_history_sql(*, mark_filter: str, table_name: str = "typed_samples", k: int = 1, p: float = 0.05,
                        days: int = 10, first: str = "2024-03-20", as_of: str = "2024-03-31") -> str:
    cond = " AND ".join(f"h.{c} = c.{c}" for c in _NET_JOIN)
    ub, lb = f"(h.hist_avg + h.std_dev * {k})", f"(h.hist_avg - h.std_dev * {k})"
    ubp, lbp = f"h.hist_avg + (h.hist_avg * {p})", f"h.hist_avg - (h.hist_avg * {p})"
    v5, m5 = rnd("c.value", 5), rnd("h.hist_avg", 5)
    us = "epoch_us(c.date_time)"
    return f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {_NET_RANK} ORDER BY date_time DESC, sample_uri DESC) AS row_num
  FROM typed_samples
  WHERE metric IN ('TCP_RR_Latency_p50', 'TCP_STREAM_Throughput', 'Throughput')
    AND CAST(make_timestamp(epoch_us(date_time)) AS DATE) BETWEEN DATE '{first}' AND DATE '{as_of}'),
h AS (
  SELECT {_NET_RANK}, test, avg(value) AS hist_avg, stddev_samp(value) AS std_dev
  FROM ranked WHERE row_num != 1
  GROUP BY {_NET_RANK}, test),
c AS (SELECT * FROM ranked WHERE row_num = 1 AND ({mark_filter}))
SELECT h.sending_region, h.receiving_region, h.sending_zone, h.receiving_zone, c.test, c.metric,
  c.machine_type, CAST({days} AS BIGINT) AS hist_range_days, CAST(c.vm_1_mtu AS VARCHAR) AS mtu,
  c.vm_1_gce_egress_bandwidth_tier AS egress_bandwidth_tier, c.vm_1_gce_nic_type AS nic_type,
  c.network_tier, c.vm_1_placement_group_style AS placement_group_style,
  {m5} AS hist_avg, {v5} AS sample_value, c.date_time AS sample_date,
  {ts_text('make_timestamp(' + us + ')', us)} AS sample_date_str, c.run_uri, c.sample_uri,
  CASE WHEN c.value > {ub} THEN {rnd(ub, 5)} ELSE {rnd(lb, 5)} END AS threshhold,
  (c.value > {ub} OR c.value < {lb}) AS alert,
  CASE WHEN c.value > {ub} THEN 'value (' || {num_text(v5)} || ') 1 std devs above mean (' || {num_text(m5)} || ')'
       ELSE 'value (' || {num_text(v5)} || ') 1 std devs below mean ({days})' END AS alert_condition,
  '{table_name}' AS table_name, c.sending_thread_count
FROM h JOIN c ON {cond}
  AND NOT isnan(c.value) AND NOT isnan(h.hist_avg) AND NOT isnan(h.std_dev)
  AND ((c.value > {ub} AND c.value > {ubp}) OR (c.value < {lb} AND c.value > {lbp}))
"""


ALL_SCOPE_NETWORK_ALERTS_SQL = network_history_sql(mark_filter="""(
    SELECT max(w.sample_date) FROM wide_alerts w
    WHERE w.test = ranked.test AND w.machine_type = ranked.machine_type) IS NULL
  OR date_time > (SELECT max(w.sample_date) FROM wide_alerts w
    WHERE w.test = ranked.test AND w.machine_type = ranked.machine_type)""")

NETWORK_HISTORY_ALERTS_SQL = network_history_sql(mark_filter="""date_time > (
    SELECT max(w.sample_date) FROM wide_alerts w, (
      SELECT arg_max(test, sample_date) AS t, arg_max(machine_type, sample_date) AS mt FROM wide_alerts) s
    WHERE w.test = s.t AND w.machine_type = s.mt)""")
