"""Label parsing and text formats against their definitions."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sigmawatch.functions.labels import label_region, label_value
from sigmawatch.functions.timefmt import number_text, timestamp_text, utc_date_of_epoch, week_start_monday


def regex_value(labels, key):
    if labels is None:
        return None
    m = re.search(r"\|" + re.escape(key) + r":(.*?)\|", labels)
    return m.group(1) if m else None


def regex_region(labels, key):
    if labels is None:
        return None
    m = re.search(r"\|" + re.escape(key) + r":(.*?-.*?)-.*?\|", labels, re.S)
    return m.group(1) if m else None


# Made-up label strings covering the odd cases.
ODD_LABELS = [
    None,
    "",
    "|sending_zone:vela-east2-c|,|ip_type:internal|",
    "|sending_zone:vela-east2-c|,|sending_zone:terra-west1-a|",  # repeated key: first wins
    "|ip_type:|,|sending_zone:velahub|,|vm_1_machine_type:n1-standard-16|",  # empty value, short zone
    "|sending_zone:terra-edge|,|receiving_zone:a-b-c|",
    "|sending_zone:us-east-1a|",
    "|sending_zone:no-close-bar",
    "|ip_type: internal|,|ip_type:Internal|",
    "sending_zone:missing-leading-bar|",
    "|sending_zone:a-b|-c|",
]


def test_label_functions_match_regex(spark):
    df = spark.createDataFrame([(x,) for x in ODD_LABELS], "labels string")
    keys = ["sending_zone", "receiving_zone", "ip_type", "vm_1_machine_type"]
    cols = [label_value("labels", k).alias("v_" + k) for k in keys]
    cols += [label_region("labels", k).alias("r_" + k) for k in keys]
    rows = df.select("labels", *cols).collect()
    for r in rows:
        for k in keys:
            assert r["v_" + k] == regex_value(r["labels"], k), (r["labels"], k)
            assert r["r_" + k] == regex_region(r["labels"], k), (r["labels"], k)


label_text = st.lists(st.sampled_from(list("|:-,abz ") + ["ip_type", "sending_zone"]), max_size=16).map("".join)


@settings(max_examples=25, deadline=None)
@given(st.lists(label_text, min_size=1, max_size=8))
def test_label_functions_property(spark, texts):
    df = spark.createDataFrame([(x,) for x in texts], "labels string")
    rows = df.select("labels", label_value("labels", "sending_zone").alias("v"),
                     label_region("labels", "sending_zone").alias("r"),
                     label_value("labels", "ip_type").alias("i")).collect()
    for r in rows:
        assert r["v"] == regex_value(r["labels"], "sending_zone")
        assert r["r"] == regex_region(r["labels"], "sending_zone")
        assert r["i"] == regex_value(r["labels"], "ip_type")


def test_timestamp_text(spark):
    micros = [0, 500_000, 123_000, 123_456, 1, 999_999_000]
    base = dt.datetime(2024, 3, 5, 10, 11, 12, tzinfo=dt.timezone.utc)
    epoch = int(base.timestamp()) * 1_000_000
    df = spark.createDataFrame([(epoch + m,) for m in micros], "us long")
    got = [r[0] for r in df.select(timestamp_text(F.timestamp_micros("us"))).collect()]
    assert got == [
        "2024-03-05 10:11:12+00",
        "2024-03-05 10:11:12.500+00",
        "2024-03-05 10:11:12.123+00",
        "2024-03-05 10:11:12.123456+00",
        "2024-03-05 10:11:12.000001+00",
        "2024-03-05 10:27:51.999+00",
    ]


def test_timestamp_text_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1709633472.25,)], "t double")
        got = df.select(timestamp_text(F.timestamp_micros(F.round(F.col("t") * 1e6).cast("long"))),
                        utc_date_of_epoch("t").cast("string")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got[0] == "2024-03-05 10:11:12.250+00"
    assert got[1] == "2024-03-05"


def test_number_text(spark):
    vals = [106.0, 95.5, 127.22, 0.0, 10000000.0, 0.1, 5675.53708]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    two = [r[0] for r in df.select(number_text(F.round("v", 2), 2)).collect()]
    assert two == ["106", "95.5", "127.22", "0", "10000000", "0.1", "5675.54"]
    five = [r[0] for r in df.select(number_text(F.round("v", 5), 5)).collect()]
    assert five[-1] == "5675.53708"


def test_round_halves_away_from_zero(spark):
    df = spark.createDataFrame([(1.005,), (-2.675,), (2.5,)], "v double")
    assert [r[0] for r in df.select(F.round("v", 2)).collect()] == [1.01, -2.68, 2.5]


def test_week_start_monday(spark):
    days = [dt.date(2024, 3, d) for d in (3, 4, 5, 10, 11)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(week_start_monday("d")).collect()]
    assert got == [dt.date(2024, 2, 26), dt.date(2024, 3, 4), dt.date(2024, 3, 4), dt.date(2024, 3, 4),
                   dt.date(2024, 3, 11)]
