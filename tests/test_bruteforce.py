"""Queries without a SQL statement, checked against plain Python over the collected rows."""

import datetime as dt
import math
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from sigmawatch.plans import alerting as A
from sigmawatch.plans import analytics as N
from sigmawatch.plans import inspection as I

SERIES = ["sending_zone", "receiving_zone", "machine_type", "ip_type", "sending_thread_count", "test", "metric",
          "unit"]
LABEL_OF = {"machine_type": "vm_1_machine_type"}


def lab(labels, key):
    if labels is None:
        return None
    m = re.search(r"\|" + re.escape(key) + r":(.*?)\|", labels)
    return m.group(1) if m else None


def region(labels, key):
    if labels is None:
        return None
    m = re.search(r"\|" + re.escape(key) + r":(.*?-.*?)-.*?\|", labels, re.S)
    return m.group(1) if m else None


def samples(folder):
    rows = pq.read_table(os.path.join(folder, "raw_samples.parquet")).to_pylist()
    seen, out = set(), []
    for r in rows:
        if r["sample_uri"] in seen:
            continue
        seen.add(r["sample_uri"])
        out.append(r)
    return rows, out


def key_of(r):
    return tuple(r[c] if c in ("test", "metric", "unit") else lab(r["labels"], LABEL_OF.get(c, c)) for c in SERIES)


def used(r):
    return r["value"] is not None and not math.isnan(r["value"])


def utc_day(ts):
    return dt.datetime.fromtimestamp(round(ts * 1e6) / 1e6, dt.timezone.utc).date()


def stdev(xs):
    if len(xs) < 2:
        return None
    m = sum(xs) / len(xs)
    return math.sqrt(sum((x - m) ** 2 for x in xs) / (len(xs) - 1))


def close(a, b, rel=1e-7):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)


@pytest.fixture(scope="module")
def data(sf001):
    return samples(sf001)


def test_label_key_inventory(spark, sf001, data):
    _, distinct = data
    stats = defaultdict(lambda: {"samples": 0, "empty": 0, "repeated": 0, "values": set(), "maxlen": 0})
    for r in distinct:
        if r["labels"] is None:
            continue
        pieces = [p for p in re.findall(r"\|[^|]*\|", r["labels"]) if re.match(r"^\|[^:|]*:", p)]
        per = defaultdict(list)
        for p in pieces:
            k, v = re.match(r"^\|([^:|]*):(.*)\|$", p).groups()
            per[k].append(v)
        for k, vs in per.items():
            st = stats[k]
            st["samples"] += 1
            st["empty"] += vs[0] == ""
            st["repeated"] += len(vs) >= 2
            st["values"].add(vs[0])
            st["maxlen"] = max(st["maxlen"], max(len(v) for v in vs))
    got = {r.label_key: (r.samples, r.empty, r.repeated, r.distinct_values, r.max_value_length)
           for r in I.label_key_inventory(spark, sf001).collect()}
    want = {k: (v["samples"], v["empty"], v["repeated"], len(v["values"]), v["maxlen"]) for k, v in stats.items()}
    assert got == want


def test_label_key_inventory_sorts_no_texts(spark, scratch):
    """Made-up samples, one of them stored twice; no task has to sort whole label texts."""
    rows = [("u1", "|a:x|,|a:yy|,|b:|"), ("u1", "|a:x|,|a:yy|,|b:|"), ("u2", "|a:x|,|b:z|"), ("u3", "|a:x|,|b:z|"), ("u4", None), ("u5", "|c|")]
    spark.createDataFrame(rows, "sample_uri string, labels string").write.parquet(os.path.join(scratch, "raw_samples.parquet"))
    found = I.label_key_inventory(spark, scratch)
    assert {tuple(r) for r in found.collect()} == {("a", 3, 0, 1, 1, 2), ("b", 3, 1, 0, 2, 1)}
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()


def test_sample_validation_report(spark, sf001, data):
    rows, _ = data
    counts = defaultdict(int)
    seen = defaultdict(int)
    for r in rows:
        scope = (r["test"], r["metric"])
        seen[r["sample_uri"]] += 1
        if seen[r["sample_uri"]] > 1:
            counts[scope + ("repeated",)] += 1
        v, labels = r["value"], r["labels"]
        checks = {
            "null_value": v is None,
            "nan_value": v is not None and math.isnan(v),
            "negative_value": v is not None and not math.isnan(v) and v < 0,
            "null_labels": labels is None,
            "no_ip_type": labels is not None and "|ip_type:" not in labels,
            "empty_ip_type": lab(labels, "ip_type") == "",
            "odd_zone": any(z is not None and z.count("-") < 2
                            for z in (lab(labels, "sending_zone"), lab(labels, "receiving_zone"))),
            "untrimmed": labels is not None and any(v2 != v2.strip() for v2 in re.findall(r"\|[^:|]*:([^|]*)\|", labels)),
        }
        for name, hit in checks.items():
            if hit:
                counts[scope + (name,)] += 1
    got = {(r.test, r.metric, r.problem): r.rows for r in I.sample_validation_report(spark, sf001).collect()}
    assert got == dict(counts)


def test_point_in_time_latency(spark, sf001, data):
    rows, _ = data
    base = pq.read_table(os.path.join(sf001, "latency_baselines.parquet")).to_pylist()
    alerts = pq.read_table(os.path.join(sf001, "narrow_alerts.parquet")).to_pylist()
    mark = max(a["sample_timestamp"] for a in alerts if a["test"] == "ping" and a["metric"] == "Average Latency")
    keys = ["sending_region", "receiving_region", "sending_zone", "receiving_zone", "machine_type", "ip_type", "test",
            "metric"]
    by_key = defaultdict(list)
    for b in base:
        if b["hist_range_days"] == 10 and all(b[k] is not None for k in keys):
            by_key[tuple(b[k] for k in keys)].append(b)
    want = []
    as_of = dt.date(2024, 3, 31)
    for r in rows:
        if r["test"] != "ping" or r["metric"] != "Average Latency" or r["timestamp"] <= mark:
            continue
        d = utc_day(r["timestamp"])
        if not (as_of - dt.timedelta(days=2) <= d <= as_of) or not used(r):
            continue
        lb = r["labels"]
        k = (region(lb, "sending_zone"), region(lb, "receiving_zone"), lab(lb, "sending_zone"),
             lab(lb, "receiving_zone"), lab(lb, "vm_1_machine_type"), lab(lb, "ip_type"), r["test"], r["metric"])
        cands = [b for b in by_key.get(k, []) if d - dt.timedelta(days=30) <= b["entry_date"] <= d]
        if not cands:
            continue
        b = max(cands, key=lambda b: (b["entry_date"], b["hist_avg"] if b["hist_avg"] is not None else -1e300,
                                      b["std_dev"] if b["std_dev"] is not None else -1e300))
        mu, sd, v = b["hist_avg"], b["std_dev"], r["value"]
        if mu is None or sd is None or math.isnan(mu) or math.isnan(sd):
            continue
        if v > mu + 4 * sd and v > mu + mu * 0.05:
            want.append((r["sample_uri"], b["entry_date"].isoformat()))
    got = [(r.sample_uri, r.hist_entry_date)
           for r in A.point_in_time_latency_alerts(spark, sf001, as_of="2024-03-31").collect()]
    assert sorted(got) == sorted(want)


def test_approx_percentiles_rank_error(spark, sf001, data):
    _, distinct = data
    series = defaultdict(list)
    for r in distinct:
        if r["test"] == "ping" and r["metric"] == "Average Latency" and used(r):
            series[(lab(r["labels"], "sending_zone"), lab(r["labels"], "receiving_zone"))].append(r["value"])
    got = {(r.sending_zone, r.receiving_zone): r for r in N.approx_latency_percentiles(spark, sf001).collect()}
    assert got.keys() == series.keys()
    for k, xs in series.items():
        xs.sort()
        n = len(xs)
        assert got[k].n == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            value = getattr(got[k], name)
            ranks = [i + 1 for i, x in enumerate(xs) if x == value]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1


def test_approx_distinct_within_five_percent(spark, sf001, data):
    rows, _ = data
    series, runs, uris = defaultdict(set), defaultdict(set), defaultdict(set)
    for r in rows:
        k = (r["test"], utc_day(r["timestamp"]))
        series[k].add(key_of(r))
        runs[k].add(r["run_uri"])
        uris[k].add(r["sample_uri"])
    got = {(r.test, r.day): r for r in N.approx_distinct_series(spark, sf001).collect()}
    assert got.keys() == series.keys()
    for k in series:
        assert got[k].samples == len(uris[k])
        assert abs(got[k].series - len(series[k])) <= max(1, 0.05 * len(series[k]))
        assert abs(got[k].runs - len(runs[k])) <= max(1, 0.05 * len(runs[k]))


def test_route_clusters_separate_distinct_shapes(spark, scratch):
    from sigmawatch.sources.schemas import RAW_SAMPLES

    # Made-up routes: three with a morning peak, three with an evening peak.
    base = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc).timestamp()
    rows = []
    for route in range(6):
        peak = 8 if route < 3 else 20
        for dayn in range(3):
            for hour in range(24):
                v = 100.0 * (1 + route) * (3.0 if hour == peak else 1.0)
                labels = f"|receiving_zone:b-c-{route}|,|sending_zone:a-b-{route}|"
                rows.append(("ping", "Average Latency", v, "ms", base + dayn * 86400 + hour * 3600, labels,
                             f"s{route}-{dayn}-{hour}", "r"))
    spark.createDataFrame(rows, RAW_SAMPLES).write.parquet(os.path.join(scratch, "raw_samples.parquet"))
    got = {r.sending_zone: (r.cluster, r.peak_hour)
           for r in N.route_latency_clusters(spark, scratch, k=2).collect()}
    morning = {got[f"a-b-{i}"][0] for i in range(3)}
    evening = {got[f"a-b-{i}"][0] for i in range(3, 6)}
    assert len(morning) == 1 and len(evening) == 1 and morning != evening
    assert {got[f"a-b-{i}"][1] for i in range(3)} == {8}


def test_weekly_route_report(spark, sf001, data):
    _, distinct = data
    alerts = pq.read_table(os.path.join(sf001, "narrow_alerts.parquet")).to_pylist()

    def week(day):
        return day - dt.timedelta(days=day.weekday())

    lat, thr, seen = defaultdict(list), defaultdict(list), set()
    for r in distinct:
        if not used(r):
            continue
        k = (lab(r["labels"], "sending_zone"), lab(r["labels"], "receiving_zone"), week(utc_day(r["timestamp"])))
        seen.add(k)
        if r["test"] == "ping" and r["metric"] == "Average Latency":
            lat[k].append(r["value"])
        if r["test"] == "iperf" and r["metric"] == "Throughput":
            thr[k].append(r["value"])
    al = defaultdict(set)
    for a in alerts:
        k = (a["s_zone"], a["r_zone"], week(utc_day(a["sample_timestamp"])))
        al[k].add((a["sample_uri"], a["test"], a["metric"]))
    got = {(r.sending_zone, r.receiving_zone, r.week_start): r for r in N.weekly_route_report(spark, sf001).collect()}
    assert set(got) == seen | set(al)
    for k, r in got.items():
        xs = sorted(lat.get(k, []))
        assert r.latency_n == len(xs) and r.alerts == len(al.get(k, ()))
        assert close(r.latency_mean, sum(xs) / len(xs) if xs else None)
        ts = thr.get(k, [])
        assert close(r.throughput_mean, sum(ts) / len(ts) if ts else None)
        if xs:
            target = math.ceil(0.95 * len(xs))
            ranks = [i + 1 for i, x in enumerate(xs) if x == r.latency_p95]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * len(xs) + 1
        else:
            assert r.latency_p95 is None
