"""Properties of the detectors on the stored tables."""

import datetime as dt

from frames import assert_same_rows, spark_rows
from sigmawatch.operators.detectors import LATENCY, THROUGHPUT, detect
from sigmawatch.sources.readers import Tables

AS_OF = dt.date(2024, 3, 31)


def test_fewer_rows_as_k_grows(spark, sf001):
    t = Tables(spark, sf001)
    for spec, base in ((LATENCY, t.latency_baselines()), (THROUGHPUT, t.throughput_baselines())):
        counts = [detect(t.raw_samples(), base, t.narrow_alerts(), AS_OF,
                         spec.with_options(k=k, sides="high")).count() for k in (0.5, 1, 2, 4, 8)]
        assert counts == sorted(counts, reverse=True), counts
        assert counts[0] > counts[-1]


def test_independent_of_partitioning_and_order(spark, sf001):
    t = Tables(spark, sf001)
    spec = THROUGHPUT.with_options(k=1, p=0.15)
    plain = detect(t.raw_samples(), t.throughput_baselines(), t.narrow_alerts(), AS_OF, spec)
    shuffled = detect(t.raw_samples().repartition(7).sortWithinPartitions("sample_uri"),
                      t.throughput_baselines().repartition(3), t.narrow_alerts().repartition(2), AS_OF, spec)
    assert assert_same_rows(spark_rows(shuffled), spark_rows(plain)) > 0


def test_independent_of_session_time_zone(spark, sf001):
    from sigmawatch.plans import alerting as A
    from sigmawatch.plans import analytics as N

    def run():
        return [spark_rows(A.scheduled_alert_run(spark, sf001, as_of="2024-03-31")),
                spark_rows(A.network_history_alerts(spark, sf001, as_of="2024-03-31")),
                spark_rows(N.hourly_latency_rollup(spark, sf001))]

    utc = run()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for a, b in zip(other, utc):
        assert_same_rows(a, b)
