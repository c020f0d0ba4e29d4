"""Table schemas, readers and sinks."""

from sigmawatch.sources.readers import Tables, read_named_table, read_table
from sigmawatch.sources.schemas import (
    LATENCY_BASELINES,
    NARROW_ALERTS,
    RAW_SAMPLES,
    THROUGHPUT_BASELINES,
    TYPED_SAMPLES,
    WIDE_ALERTS,
)

__all__ = [
    "LATENCY_BASELINES",
    "NARROW_ALERTS",
    "RAW_SAMPLES",
    "THROUGHPUT_BASELINES",
    "TYPED_SAMPLES",
    "Tables",
    "WIDE_ALERTS",
    "read_named_table",
    "read_table",
]
