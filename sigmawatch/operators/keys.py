"""Series key lists: the columns within which values are comparable."""

from __future__ import annotations

# Route, machine and measurement: the series of the stored latency baselines.
BASE = [
    "sending_region", "receiving_region", "sending_zone", "receiving_zone",
    "machine_type", "ip_type", "test", "metric",
]

# Network configuration of advanced-network samples.
NET = [
    "vm_1_gce_egress_bandwidth_tier", "vm_1_gce_nic_type", "network_tier",
    "vm_1_placement_group_style", "vm_1_mtu", "sending_thread_count",
]

LATENCY_KEYS = BASE
THROUGHPUT_KEYS = BASE + ["sending_thread_count"]

# Latest-versus-history job: samples are ranked per series without the test, history is grouped
# with the test and unit, and candidates meet their history on the series with test, without unit.
NETWORK_RANK_KEYS = [c for c in BASE if c != "test"] + NET + ["unit"]
NETWORK_GROUP_KEYS = NETWORK_RANK_KEYS + ["test"]
NETWORK_JOIN_KEYS = BASE + NET

# A measured series of raw samples, for profiling and analytics.
SERIES = [
    "sending_zone", "receiving_zone", "machine_type", "ip_type", "sending_thread_count",
    "test", "metric", "unit",
]

# Metrics the latest-versus-history job tests.
NETWORK_METRICS = ["TCP_RR_Latency_p50", "TCP_STREAM_Throughput", "Throughput"]
