"""Physical plans: filters reach the scan, no Cartesian products, no Python in the plans."""

import pytest

from sigmawatch.plans import alerting as A
from sigmawatch.plans import analytics as N
from sigmawatch.plans import inspection as I


def plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_latency_scan_is_pruned_and_filtered(spark, sf001):
    text = plan(A.latency_alerts(spark, sf001, as_of="2024-03-31"))
    assert "PushedFilters: [IsNotNull(test), IsNotNull(metric), IsNotNull(timestamp), EqualTo(test,ping)" in text
    assert "GreaterThan(timestamp," in text  # the high-water mark
    assert "LessThan(timestamp," in text  # the run window
    assert "ReadSchema: struct<test:string,metric:string,value:double,timestamp:double,labels:string" in text
    assert "unit" not in text.split("raw_samples.parquet")[1].split("ReadSchema")[1].split(">")[0]


def test_network_history_scan_is_filtered(spark, sf001):
    text = plan(A.network_history_alerts(spark, sf001, as_of="2024-03-31"))
    assert "In(metric, [TCP_RR_Latency_p50,TCP_STREAM_Throughput,Throughput])" in text
    assert "GreaterThanOrEqual(date_time," in text


QUERIES = [
    (A.latency_alerts, {}), (A.throughput_alerts, {}), (A.network_history_alerts, {}),
    (A.all_scope_network_alerts, {}), (A.point_in_time_latency_alerts, {}),
     (I.rank_samples_by_recency, {}),
    (I.series_history_stats, {}), (N.run_over_run_change, {}), (N.rolling_zscore, {}),
    (N.sliding_day_latency, {}), (N.series_gap_report, {}),
]


@pytest.mark.parametrize("fn,kw", QUERIES, ids=[f.__name__ for f, _ in QUERIES])
def test_no_cartesian_product_or_python(spark, sf001, fn, kw):
    text = plan(fn(spark, sf001, **kw))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "FlatMapGroupsInPandas"):
        assert bad not in text, f"{fn.__name__}: {bad}"


def test_series_windows_are_split_by_range(spark, sf001):
    text = plan(I.rank_samples_by_recency(spark, sf001))
    # The per-row window is partitioned by the series and its range, never the series alone.
    window_lines = [line for line in text.splitlines() if "Window [row_number()" in line]
    assert window_lines and all("_range" in line for line in window_lines)
