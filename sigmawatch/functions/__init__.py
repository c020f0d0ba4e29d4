"""Column functions: label parsing, time conversion and the text formats of alert rows."""

from sigmawatch.functions.labels import label_columns, label_region, label_value
from sigmawatch.functions.timefmt import (
    epoch_date_range,
    epoch_to_timestamp,
    number_text,
    timestamp_date_range,
    timestamp_text,
    utc_date,
    utc_date_of_epoch,
)

__all__ = [
    "epoch_date_range",
    "epoch_to_timestamp",
    "label_columns",
    "label_region",
    "label_value",
    "number_text",
    "timestamp_date_range",
    "timestamp_text",
    "utc_date",
    "utc_date_of_epoch",
]
