"""Change points and the search for later samples against plain loops over small made-up series."""

import math
import os
import random
import statistics
import tempfile

import pytest

from sigmawatch.operators.seek import first_within
from sigmawatch.plans import latency_events as L
from sigmawatch.sources.schemas import RAW_SAMPLES

LABELS = "|ip_type:{ip}|,|receiving_zone:b|,|sending_zone:a|,|vm_1_machine_type:n2|"


@pytest.fixture(scope="module")
def drifting(spark):
    """Series that rise for a while, so that much of one chunk's sum reaches the next."""
    rng, rows = random.Random(4), []
    for ip, length in (("hot", 700), ("short", 20), ("flat", 50), (None, 90)):
        for n in range(length):
            value = 5.0 if ip == "flat" else rng.gauss(10, 1) + (0.6 if n % 200 > 120 else 0)
            labels = LABELS.format(ip=ip) if ip else "|sending_zone:a|"
            rows.append(("ping", "Average Latency", value, "us", float(n // 2), labels, f"{ip}-{n:04d}", "r"))
        rows.append(("ping", "Average Latency", math.nan, "us", 3.0, LABELS.format(ip=ip), f"{ip}-nan", "r"))
    root = tempfile.mkdtemp(prefix="sigmawatch-run-")
    rng.shuffle(rows)
    spark.createDataFrame(rows + rows[:40], RAW_SAMPLES).write.parquet(os.path.join(root, "raw_samples.parquet"))
    return root, rows


@pytest.mark.parametrize("chunk, ranges", [(10_000, None), (3, 30)])
def test_change_points_equal_a_plain_loop(spark, drifting, chunk, ranges):
    root, rows = drifting
    series, want = {}, {}
    for row in rows:
        if not math.isnan(row[2]):
            series.setdefault(row[5], []).append((row[4], row[6], row[2]))
    for samples in series.values():
        samples.sort()
        start = [v for _, _, v in samples[:20]]
        total, spread = 0.0, statistics.stdev(start)
        for _, uri, value in samples[20:] if spread else ():
            total = max(0.0, total + (value - statistics.fmean(start)) / spread - 0.5)
            if total > 5:
                want[uri], total = total, 0.0
    got = {r.sample_uri: r.cusum for r in L.cusum_change_points(spark, root, chunk=chunk, ranges=ranges).collect()}
    assert len(want) > 5 and got == pytest.approx(want, rel=1e-9)


@pytest.mark.parametrize("fanout", [2, 256])
def test_first_later_sample_within_the_limit(spark, fanout):
    rng = random.Random(6)
    keys = ["a", "b", None, "c"]
    samples = [(rng.choice(keys[:3]), float(rng.randrange(60)), float(rng.randrange(100))) for _ in range(300)]
    events = [(n, rng.choice(keys), float(rng.randrange(-2, 62)), float(rng.randrange(-5, 105)), n % 2 == 0) for n in range(80)]
    found = first_within(spark.createDataFrame(samples, "k string, t double, value double"),
                         spark.createDataFrame(events, "id int, k string, t double, limit double, high boolean"), ["k"], fanout)
    got = {r.id: (r.found_t, r.passed) for r in found.collect()}
    for n, key, t, limit, high in events:
        later = sorted((s, v) for k, s, v in samples if k == key and key is not None and s > t)
        hit = next((s for s, v in later if (v <= limit if high else v >= limit)), None)
        assert got[n] == (hit, sum(1 for s, _ in later if hit is None or s < hit)), n
    assert len(got) == len(events)
