"""Incidents, fastest paths, change impact and archiving against plain versions over small made-up rows."""

import itertools
import math
import os
import random
import statistics
from collections import defaultdict

import pytest
from frames import assert_same_rows, duckdb_rows, spark_rows
from sigmawatch.plans import archive, zones
from sigmawatch.plans.archive_sql import LONG_TERM_STATS_SQL
from sigmawatch.plans.change_impact import change_impact_report, false_discovery, rank_sum_test
from sigmawatch.plans.jobs import read_ingested
from sigmawatch.plans.zones import alert_incidents, fastest_paths, fastest_zone_paths, incidents
from sigmawatch.operators.samples import with_sample_date
from sigmawatch.sources.readers import read_table
from sigmawatch.sources.schemas import NARROW_ALERTS, RAW_SAMPLES
from sigmawatch.sources.sinks import replace_partitions, stage

DAY = 86_400.0


def plain_incidents(alerts):
    """day, zone: (incident, routes, alerts), by looking through all zones again for each incident."""
    found, days = {}, defaultdict(set)
    for s, r, t, *ids in alerts:
        days[int(t // DAY)].add((s, r, *ids))
    for day, rows in days.items():
        left, number = {row[:2] for row in rows}, 0
        while left:
            zones = {z for route in left for z in route}
            zone = min(zones, key=lambda z: (-sum(z in route for route in left), z))
            taken, number = {route for route in left if zone in route}, number + 1
            found[day, zone] = (number, len(taken), len({row[2:] for row in rows if row[:2] in taken}))
            left -= taken
    return found


def test_incidents_equal_a_plain_search(spark):
    rng = random.Random(3)
    alerts = [(rng.choice("abcdefgé"), rng.choice("abcdefgé"), float(rng.randrange(5 * int(DAY))), f"u{rng.randrange(90)}", "ping", "m")
              for _ in range(120)]
    alerts += alerts[:30]
    columns = "s_zone string, r_zone string, sample_timestamp double, sample_uri string, test string, metric string"
    rows = incidents(spark.createDataFrame([*alerts, (None, "a", 1.0, "u", "t", "m")], columns)).collect()
    got = {((r.day.toordinal() - 719163), r.zone): (r.incident, r.routes, r.alerts) for r in rows}
    assert got == plain_incidents(alerts) and len(rows) == len(got)
    assert incidents(spark.createDataFrame([], NARROW_ALERTS)).count() == 0


def test_every_stored_alert_is_in_one_incident(spark, sf001):
    alerts = spark.read.parquet(os.path.join(sf001, "narrow_alerts.parquet")).collect()
    want = plain_incidents([(r.s_zone, r.r_zone, r.sample_timestamp, r.sample_uri, r.test, r.metric) for r in alerts])
    rows = alert_incidents(spark, sf001).collect()
    assert {(r.day.toordinal() - 719163, r.zone): (r.incident, r.routes, r.alerts) for r in rows} == want
    assert all(r.first_alert <= r.last_alert for r in rows)


def plain_distances(legs):
    best = dict(legs)
    every = {z for pair in legs for z in pair}
    for k, i, j in itertools.product(every, repeat=3):
        if i != j and (i, k) in best and (k, j) in best:
            best[i, j] = min(best.get((i, j), math.inf), best[i, k] + best[k, j])
    return best


def check_paths(rows, legs):
    assert {(r.sending_zone, r.receiving_zone): r.ms for r in rows} == pytest.approx(plain_distances(legs), rel=1e-9)
    for r in rows:
        stops = [r.sending_zone, *r.relays, r.receiving_zone]
        assert len(set(stops)) == len(stops)
        assert sum(legs[leg] for leg in zip(stops, stops[1:])) == pytest.approx(r.ms, rel=1e-9)


def test_fastest_paths(spark):
    """A long chain, a free circle, and a part that nothing leads to."""
    legs = {(f"z{i:02d}", f"z{i + 1:02d}"): 1.0 + i % 3 for i in range(19)}
    legs |= {("z03", "a"): 0.0, ("a", "b"): 0.0, ("b", "z03"): 0.0, ("z00", "z19"): 1000.0, ("x", "y"): 5.0}
    schema = "sending_zone string, receiving_zone string, ms double"
    check_paths(fastest_paths(spark.createDataFrame([(*pair, ms) for pair, ms in legs.items()], schema)).collect(), legs)
    assert fastest_paths(spark.createDataFrame([], schema)).count() == 0


def test_paths_end_when_only_rounding_differs(spark, monkeypatch):
    """A chain of 16 made-up legs is joined in four rounds, also when its pairs lie in several blocks."""
    rng, staged = random.Random(5), []
    legs = {(f"z{i:02d}", f"z{i + 1:02d}"): rng.random() for i in range(16)}
    monkeypatch.setattr(zones, "ZONES", 6, raising=False)
    monkeypatch.setattr(zones, "stage", lambda df, name: (staged.append(name), stage(df, name))[1])
    rows = [(*pair, ms) for pair, ms in legs.items()]
    check_paths(fastest_paths(spark.createDataFrame(rows, "sending_zone string, receiving_zone string, ms double")).collect(), legs)
    assert staged.count("paths") == 1 + 4


def test_stored_zones_are_joined(spark, sf001):
    found = fastest_zone_paths(spark, sf001).withColumnRenamed("best_ms", "ms").collect()
    check_paths(found, {(r.sending_zone, r.receiving_zone): r.direct_ms for r in found if r.direct_ms is not None})


@pytest.mark.parametrize("ranges", [None, 25])
def test_rank_sums_equal_all_pairs(spark, ranges):
    rng = random.Random(8)
    rows = [(key, float(round(rng.gauss(10 + shift * later, 3))), later)
            for key, n, shift in (("moved", 300, 2), ("same", 60, 0), (None, 40, 1)) for later in (False, True) for _ in range(n)]
    rows += [("flat", 5.0, False), ("flat", 5.0, True), ("one side", 1.0, True), ("two", 1.0, False), ("two", 2.0, True)]
    frame = spark.createDataFrame(rows, "k string, value double, later boolean").selectExpr("struct(k) AS series", "value", "later")
    got = {r.series.k: r for r in rank_sum_test(frame, "series", ranges).collect()}
    assert set(got) == {"moved", "same", None, "flat", "two"}
    for key, r in got.items():
        before, after = ([v for k, v, late in rows if k == key and late == side] for side in (False, True))
        wins = sum((a > b) + (a == b) / 2 for a in after for b in before)
        n, pairs = len(before) + len(after), len(before) * len(after)
        ties = sum(t**3 - t for t in map((before + after).count, set(before + after)))
        spread = math.sqrt(pairs / 12 * (n + 1 - ties / (n * (n - 1))))
        p = math.erfc(abs(wins - pairs / 2) / spread / math.sqrt(2)) if spread else 1.0
        assert (r.n_before, r.n_after, r.median_before, r.median_after) == (
            len(before), len(after), statistics.median(before), statistics.median(after))
        assert (r.higher, r.p_value) == pytest.approx((wins / pairs, p), rel=1e-9)


def test_false_discovery_rate(spark):
    rng = random.Random(1)
    p = sorted(rng.choice([0.0, 1.0, rng.random(), round(rng.random(), 1)]) for _ in range(200))
    want = [min(p[j] * len(p) / (j + 1) for j in range(i, len(p))) for i in range(len(p))]
    got = false_discovery(spark.createDataFrame(list(enumerate(p)), "id long, p_value double")).orderBy("id").collect()
    assert [r.q_value for r in got] == pytest.approx(want, rel=1e-12)


def test_change_impact_of_stored_samples(spark, sf001):
    rows = change_impact_report(spark, sf001).collect()
    assert rows and all(r.n_before and r.n_after and 0 <= r.p_value <= r.q_value <= 1 for r in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_archived_statistics_equal_those_of_all_samples(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = archive.archive_old_samples(spark, folder, as_of="2024-03-31")
    assert_same_rows(spark_rows(got), duckdb_rows(LONG_TERM_STATS_SQL, folder), rel=1e-7)


def test_archiving_can_stop_and_go_on(spark, scratch, monkeypatch):
    def samples(first, last):
        return with_sample_date(spark.createDataFrame(
            [("ping", "m", float(i % 7), "ms", i * DAY / 4, "|ip_type:x|", f"u{i}", "r") for i in range(first, last)], RAW_SAMPLES))

    def stats():
        stored = read_table(spark, target, archive.ARCHIVE, missing_ok=True)
        (row,) = archive.long_term_stats(stored, read_ingested(spark, source)).collect()
        return row.archived, row.kept, row.n, round(row.std_dev, 9)

    source, target = os.path.join(scratch, "samples"), os.path.join(scratch, "archive")
    replace_partitions(samples(0, 80), source, ["sample_date"])
    spread = round(statistics.stdev(i % 7 for i in range(80)), 9)
    assert stats() == (0, 80, 80, spread)

    def stop_at_samples(df, path, *rest):
        if path == source:
            raise InterruptedError
        replace_partitions(df, path, *rest)

    with monkeypatch.context() as patched:
        patched.setattr(archive, "replace_partitions", stop_at_samples)
        with pytest.raises(InterruptedError):
            archive.archive_job(spark, source, target, "1970-01-21", 11)
    for _ in range(2):
        archive.archive_job(spark, source, target, "1970-01-21", 11)
        assert stats() == (36, 44, 80, spread)
    replace_partitions(samples(100, 101).selectExpr("* EXCEPT (sample_date)", "DATE '1970-01-02' AS sample_date"), source, ["sample_date"])
    archive.archive_job(spark, source, target, "1970-01-21", 11)
    assert stats()[:3] == (37, 44, 81)
