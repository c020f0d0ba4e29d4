"""Hand-computed cases: bounds, rules, marks, windows and the latest-versus-history quirks.

All rows are made up for the tests.
"""

import datetime as dt

from sigmawatch.operators.detectors import LATENCY, THROUGHPUT, NetworkSpec, detect, network_history_detect
from sigmawatch.sources.schemas import (
    LATENCY_BASELINES,
    NARROW_ALERTS,
    RAW_SAMPLES,
    THROUGHPUT_BASELINES,
    TYPED_SAMPLES,
    WIDE_ALERTS,
)

AS_OF = dt.date(2024, 1, 30)
LABELS = ("|vm_1_zone:us-east1-b|,|vm_2_zone:europe-west1-c|,|sending_zone:us-east1-b|,"
          "|receiving_zone:europe-west1-c|,|vm_1_machine_type:n1-standard-16|,|ip_type:internal|,"
          "|sending_thread_count:1|")
KEYS = ("us-east1", "europe-west1", "us-east1-b", "europe-west1-c", "n1-standard-16", "internal")


def epoch(y, m, d, hh=0, mm=0, ss=0.0):
    return dt.datetime(y, m, d, hh, mm, tzinfo=dt.timezone.utc).timestamp() + ss


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SAMPLES)


def sample(value, ts, uri, test="ping", metric="Average Latency", labels=LABELS):
    return (test, metric, value, "ms", ts, labels, uri, "run-1")


def lat_baseline(spark, mu=100.0, sd=1.0, entry=dt.date(2024, 1, 29), days=10):
    return spark.createDataFrame([(entry, *KEYS, "ping", "Average Latency", days, mu, sd)], LATENCY_BASELINES)


def thr_baseline(spark, mu=100.0, sd=1.0, entry=dt.date(2024, 1, 29)):
    return spark.createDataFrame([(entry, *KEYS, "iperf", "Throughput", "1", 10, mu, sd)], THROUGHPUT_BASELINES)


def prior(spark, test="ping", metric="Average Latency", ts=None):
    ts = epoch(2024, 1, 28, 12) if ts is None else ts
    row = (None, None, "z", "z", 1.0, 1.0, 1.0, True, "x", test, metric, "2024-01-01", 1.0, "c", "r", "s", ts, None)
    return spark.createDataFrame([row], NARROW_ALERTS)


VALUES = [106.0, 105.0, 104.5, 100.0, 96.0, 95.5, 95.0, 50.0, None, float("nan")]


def _values_samples(spark, test, metric):
    return raw(spark, [sample(v, epoch(2024, 1, 29, 1) + i, f"s{i}", test, metric) for i, v in enumerate(VALUES)])


def test_latency_rule_boundaries(spark):
    spec = LATENCY.with_options(k=4, p=0.05)
    out = detect(_values_samples(spark, "ping", "Average Latency"), lat_baseline(spark), prior(spark), AS_OF, spec)
    rows = out.collect()
    assert [r.sample_value for r in rows] == [106.0]
    r = rows[0]
    assert r.threshhold == 104.0 and r.alert is True and r.hist_avg == 100.0
    assert r.alert_condition == "value (106) 4 std devs above mean (100)"
    assert r.hist_entry_date == "2024-01-29" and r.labels == LABELS


def test_throughput_rule_boundaries(spark):
    spec = THROUGHPUT.with_options(k=4, p=0.05)
    s = _values_samples(spark, "iperf", "Throughput")
    rows = detect(s, thr_baseline(spark), prior(spark, "iperf", "Throughput"), AS_OF, spec).collect()
    got = {r.sample_value: (r.threshhold, r.alert_condition) for r in rows}
    assert got == {
        106.0: (104.0, "value (106) 4 std devs above mean (100)"),
        95.5: (96.0, "value (95.5) 4 std devs below mean (100)"),
    }
    assert "labels" not in rows[0].asDict()


def test_symmetric_low_rule_catches_severe_drops(spark):
    spec = THROUGHPUT.with_options(k=4, p=0.05, low_rule="symmetric")
    s = _values_samples(spark, "iperf", "Throughput")
    rows = detect(s, thr_baseline(spark), prior(spark, "iperf", "Throughput"), AS_OF, spec).collect()
    assert sorted(r.sample_value for r in rows) == [50.0, 106.0]


def test_no_mark_means_no_rows_unless_cold_start(spark):
    s = _values_samples(spark, "ping", "Average Latency")
    empty = spark.createDataFrame([], NARROW_ALERTS)
    assert detect(s, lat_baseline(spark), empty, AS_OF, LATENCY).count() == 0
    assert detect(s, lat_baseline(spark), empty, AS_OF, LATENCY.with_options(cold_start="all")).count() == 1
    other_scope = prior(spark, "iperf", "Throughput")
    assert detect(s, lat_baseline(spark), other_scope, AS_OF, LATENCY).count() == 0


def test_mark_and_window(spark):
    mark = epoch(2024, 1, 28, 12)
    rows = [
        sample(106.0, mark, "at_mark"),
        sample(106.0, mark - 10, "before_mark"),
        sample(106.0, epoch(2024, 1, 27, 23), "day_27"),
        sample(106.0, epoch(2024, 1, 28, 23), "day_28"),
        sample(106.0, epoch(2024, 1, 30, 23, 59, 59.9), "day_30"),
        sample(106.0, epoch(2024, 1, 31), "day_31"),
    ]
    out = detect(raw(spark, rows), lat_baseline(spark), prior(spark, ts=mark), AS_OF, LATENCY)
    assert sorted(r.sample_uri for r in out.collect()) == ["day_28", "day_30"]


def test_baseline_choice(spark):
    # Newest 10-day snapshot within 30 days wins even if a newer 7-day one exists; too old ones
    # are ignored; a snapshot dated after the sample is still used.
    b = spark.createDataFrame([
        (dt.date(2023, 12, 30), *KEYS, "ping", "Average Latency", 10, 100.0, 1.0),
        (dt.date(2024, 1, 29), *KEYS, "ping", "Average Latency", 7, 200.0, 1.0),
        (dt.date(2024, 1, 31), *KEYS, "ping", "Average Latency", 10, 50.0, 1.0),
        (dt.date(2024, 1, 31), *KEYS, "ping", "Average Latency", 10, 40.0, 1.0),
    ], LATENCY_BASELINES)
    s = raw(spark, [sample(60.0, epoch(2024, 1, 29, 3), "a")])
    rows = detect(s, b, prior(spark), AS_OF, LATENCY).collect()
    assert [(r.hist_avg, r.hist_entry_date) for r in rows] == [(50.0, "2024-01-31")]
    only_old = b.where("entry_date = DATE'2023-12-30'")
    assert detect(raw(spark, [sample(106.0, epoch(2024, 1, 29, 3), "a")]), only_old, prior(spark), AS_OF,
                  LATENCY).count() == 0
    day_31 = dt.date(2023, 12, 31)
    ok = only_old.selectExpr(f"DATE'{day_31}' AS entry_date", *[c for c in only_old.columns if c != "entry_date"])
    assert detect(raw(spark, [sample(106.0, epoch(2024, 1, 29, 3), "a")]), ok, prior(spark), AS_OF,
                  LATENCY).count() == 1


def test_missing_label_never_matches(spark):
    no_ip = LABELS.replace("|ip_type:internal|,", "")
    b = spark.createDataFrame([(dt.date(2024, 1, 29), *KEYS[:5], None, "ping", "Average Latency", 10, 100.0, 1.0),
                               (dt.date(2024, 1, 29), *KEYS[:5], "", "ping", "Average Latency", 10, 100.0, 1.0)],
                              LATENCY_BASELINES)
    s = raw(spark, [sample(106.0, epoch(2024, 1, 29, 3), "a", labels=no_ip)])
    assert detect(s, b, prior(spark), AS_OF, LATENCY).count() == 0


def test_thread_count_must_match_for_throughput(spark):
    other = LABELS.replace("|sending_thread_count:1|", "|sending_thread_count:2|")
    s = raw(spark, [sample(106.0, epoch(2024, 1, 29, 3), "a", "iperf", "Throughput", other)])
    assert detect(s, thr_baseline(spark), prior(spark, "iperf", "Throughput"), AS_OF,
                  THROUGHPUT.with_options(k=4)).count() == 0


# Latest-versus-history ------------------------------------------------------------------------

NET = ("us-east1", "europe-west1", "us-east1-b", "europe-west1-c", "n2-standard-80", "internal")


def typed_row(value, when, uri, unit="us", test="netperf", metric="TCP_RR_Latency_p50", nic="vnic-std"):
    return (*NET[:4], NET[4], NET[5], test, metric, unit, "basic", nic, "premium", "none", 1460, "1", value,
            when, uri, "run")


def wide_prior(spark, test="netperf", machine="n2-standard-80", when=dt.datetime(2024, 1, 1)):
    row = (None, None, None, None, test, "m", machine, 10, "1460", None, None, None, None, 1.0, 1.0, when, "x",
           "r", "s", 1.0, True, "c", "t", "1")
    return spark.createDataFrame([row], WIDE_ALERTS)


def run_net(spark, rows, spec=NetworkSpec(k=4, p=0.05), alerts=None):
    typed = spark.createDataFrame(rows, TYPED_SAMPLES)
    return network_history_detect(typed, alerts or wide_prior(spark), AS_OF, "views.tests", spec,
                                  test_type="netperf", machine_type="n2-standard-80").collect()


def hours(h):
    return dt.datetime(2024, 1, 29, 0, 0) + dt.timedelta(hours=h)


def test_network_history_boundaries(spark):
    hist = [typed_row(v, hours(i), f"h{i}") for i, v in enumerate([99.0, 100.0, 101.0])]
    expected = {106.0: "high", 105.0: None, 104.5: None, 100.0: None, 96.0: None, 95.5: "low", 95.0: None,
                50.0: None}
    for v, side in expected.items():
        rows = run_net(spark, hist + [typed_row(v, hours(10), "cand")])
        assert len(rows) == (0 if side is None else 1), v
        if side == "high":
            assert rows[0].alert_condition == "value (106) 1 std devs above mean (100)"
            assert rows[0].threshhold == 104.0 and rows[0].mtu == "1460"
        if side == "low":
            assert rows[0].alert_condition == "value (95.5) 1 std devs below mean (10)"
            assert rows[0].threshhold == 96.0


def test_network_history_needs_history(spark):
    assert run_net(spark, [typed_row(500.0, hours(1), "only")]) == []
    two = [typed_row(100.0, hours(0), "a"), typed_row(500.0, hours(1), "b")]
    assert run_net(spark, two) == []  # one history value: deviation NULL
    flat = [typed_row(100.0, hours(0), "a"), typed_row(100.0, hours(1), "b")]
    assert run_net(spark, flat + [typed_row(104.0, hours(2), "c")], NetworkSpec(k=1, p=0.05)) == []
    assert len(run_net(spark, flat + [typed_row(106.0, hours(2), "c")], NetworkSpec(k=1, p=0.05))) == 1


def test_network_history_second_newest_outlier_is_history(spark):
    rows = [typed_row(v, hours(i), f"h{i}") for i, v in enumerate([99.0, 100.0, 101.0])]
    rows += [typed_row(500.0, hours(5), "outlier"), typed_row(100.0, hours(6), "newest")]
    assert run_net(spark, rows) == []


def test_network_history_keeps_other_copies_of_newest(spark):
    # Two stored copies of the newest sample: one is the candidate, the other stays in history.
    rows = [typed_row(v, hours(i), f"h{i}") for i, v in enumerate([99.0, 100.0, 101.0])]
    rows += [typed_row(130.0, hours(9), "new"), typed_row(130.0, hours(9), "new")]
    got = run_net(spark, rows, NetworkSpec(k=1, p=0.05))
    assert len(got) == 1
    assert abs(got[0].hist_avg - 107.5) < 1e-9  # mean of 99, 100, 101, 130


def test_network_history_two_units_give_two_rows(spark):
    rows = [typed_row(v, hours(i), f"u{i}") for i, v in enumerate([99.0, 100.0, 101.0])]
    rows += [typed_row(v, hours(i), f"m{i}", unit="ms") for i, v in enumerate([99.0, 100.0, 101.0])]
    rows += [typed_row(106.0, hours(10), "cand")]
    got = run_net(spark, rows)
    # The 'us' series' candidate meets both units' history; the 'ms' series' newest (100 at hour 2)
    # is its own candidate and does not breach.
    assert sorted(r.sample_uri for r in got) == ["cand", "cand"]


def test_network_history_null_attribute_never_matches(spark):
    rows = [typed_row(v, hours(i), f"h{i}", nic=None) for i, v in enumerate([99.0, 100.0, 101.0, 106.0])]
    assert run_net(spark, rows) == []


def test_network_history_mark_scope(spark):
    rows = [typed_row(v, hours(i), f"h{i}") for i, v in enumerate([99.0, 100.0, 101.0, 106.0])]
    late = wide_prior(spark, when=dt.datetime(2024, 1, 30))
    assert run_net(spark, rows, alerts=late) == []
    other = wide_prior(spark, machine="other")
    assert run_net(spark, rows, alerts=other) == []


def test_extra_columns_tell_series_apart(spark):
    spec = THROUGHPUT.with_options(k=4, extra_columns=("machine_type", "ip_type", "sending_thread_count"))
    s = _values_samples(spark, "iperf", "Throughput")
    rows = detect(s, thr_baseline(spark), prior(spark, "iperf", "Throughput"), AS_OF, spec).collect()
    assert {(r.machine_type, r.ip_type, r.sending_thread_count) for r in rows} == {("n1-standard-16", "internal", "1")}
    assert rows[0].asDict().keys() >= {"alert_condition", "machine_type"}
