"""Declared schemas of the input tables and of the two alert tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(spec: str) -> StructType:
    kinds = {
        "string": StringType(),
        "double": DoubleType(),
        "long": LongType(),
        "boolean": BooleanType(),
        "date": DateType(),
        "timestamp": TimestampType(),
    }
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, kinds[kind], True))
    return StructType(fields)


RAW_SAMPLES = _schema(
    "test string, metric string, value double, unit string, timestamp double, labels string, "
    "sample_uri string, run_uri string"
)

TYPED_SAMPLES = _schema(
    "sending_region string, receiving_region string, sending_zone string, receiving_zone string, "
    "machine_type string, ip_type string, test string, metric string, unit string, "
    "vm_1_gce_egress_bandwidth_tier string, vm_1_gce_nic_type string, network_tier string, "
    "vm_1_placement_group_style string, vm_1_mtu long, sending_thread_count string, value double, "
    "date_time timestamp, sample_uri string, run_uri string"
)

LATENCY_BASELINES = _schema(
    "entry_date date, sending_region string, receiving_region string, sending_zone string, "
    "receiving_zone string, machine_type string, ip_type string, test string, metric string, "
    "hist_range_days long, hist_avg double, std_dev double"
)

THROUGHPUT_BASELINES = _schema(
    "entry_date date, sending_region string, receiving_region string, sending_zone string, "
    "receiving_zone string, machine_type string, ip_type string, test string, metric string, "
    "sending_thread_count string, hist_range_days long, hist_avg double, std_dev double"
)

NARROW_ALERTS = _schema(
    "s_reg string, r_reg string, s_zone string, r_zone string, hist_avg double, threshhold double, "
    "sample_value double, alert boolean, sample_date string, test string, metric string, "
    "hist_entry_date string, std_dev double, alert_condition string, run_uri string, "
    "sample_uri string, sample_timestamp double, labels string"
)

WIDE_ALERTS = _schema(
    "sending_region string, receiving_region string, sending_zone string, receiving_zone string, "
    "test string, metric string, machine_type string, hist_range_days long, mtu string, "
    "egress_bandwidth_tier string, nic_type string, network_tier string, "
    "placement_group_style string, hist_avg double, sample_value double, sample_date timestamp, "
    "sample_date_str string, run_uri string, sample_uri string, threshhold double, alert boolean, "
    "alert_condition string, table_name string, sending_thread_count string"
)

TABLE_SCHEMAS = {
    "raw_samples": RAW_SAMPLES,
    "typed_samples": TYPED_SAMPLES,
    "latency_baselines": LATENCY_BASELINES,
    "throughput_baselines": THROUGHPUT_BASELINES,
    "narrow_alerts": NARROW_ALERTS,
    "wide_alerts": WIDE_ALERTS,
}
