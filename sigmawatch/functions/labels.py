"""Reading dimensions out of the packed ``labels`` string.

Samples carry their dimensions as ``|key:value|`` pairs joined by commas. Two readings are used:

* the value of a key: the text after the first ``|key:`` up to the next ``|``; NULL when the key
  is absent (or never closed). A present empty value is ``''``. This is the first capture of
  ``\\|key:(.*?)\\|``.
* the region of a zone key: the first capture of ``\\|key:(.*?-.*?)-.*?\\|``, i.e. the text after
  ``|key:`` up to (not including) its second hyphen, provided a ``|`` follows somewhere after that
  hyphen. A zone with fewer than two hyphens can therefore run into later labels; that text is
  the result.

Both are one ``regexp_substr`` each (NULL when there is no match), trimmed with ``substr``; they
stay inside whole-stage codegen and stop at the first occurrence, which matters for labels of
several kilobytes.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label keys read by the detectors, with the column name each one becomes.
LABEL_COLUMNS = {
    "vm1_zone": "vm_1_zone",
    "vm2_zone": "vm_2_zone",
    "sending_zone": "sending_zone",
    "receiving_zone": "receiving_zone",
    "machine_type": "vm_1_machine_type",
    "ip_type": "ip_type",
    "sending_thread_count": "sending_thread_count",
}

# Region columns and the zone label each is read from.
REGION_COLUMNS = {
    "vm1_region": "vm_1_zone",
    "vm2_region": "vm_2_zone",
    "sending_region": "sending_zone",
    "receiving_region": "receiving_zone",
}


def _first_match(labels: Column, key: str, tail: str) -> Column:
    """The first match of ``|key:`` followed by ``tail``; NULL when there is none."""
    return F.regexp_substr(labels, F.lit(r"\|" + re.escape(key) + ":" + tail))


# ``\|key:(.*?)\|`` matches exactly what ``\|key:[^|]*\|`` matches (the lazy value stops at the
# first bar), and ``\|key:(.*?-.*?)-.*?\|`` exactly what ``\|key:[^-]*-[^-]*-[^|]*\|`` matches.
# The bar-free and hyphen-free classes need no backtracking, and the literal prefix lets the
# regex engine skip through long labels.


def label_value(labels: Column | str, key: str) -> Column:
    """Value of ``key`` in packed labels: first occurrence, NULL if absent, '' if empty."""
    labels = F.col(labels) if isinstance(labels, str) else labels
    m = _first_match(labels, key, "[^|]*\\|")
    prefix = len(key) + 2
    return m.substr(F.lit(prefix + 1), F.length(m) - F.lit(prefix + 1))


def label_region(labels: Column | str, key: str) -> Column:
    """Region of zone ``key``: the value up to its second hyphen (may cross a bar, see module doc)."""
    labels = F.col(labels) if isinstance(labels, str) else labels
    m = _first_match(labels, key, "[^-]*-[^-]*-[^|]*\\|")
    prefix = len(key) + 2
    return F.substring_index(m.substr(F.lit(prefix + 1), F.length(m)), "-", 2)


def label_columns(labels: Column | str = "labels", *, regions: bool = True, vm: bool = True,
                  threads: bool = True) -> dict[str, Column]:
    """All parsed dimension columns, by output name."""
    cols: dict[str, Column] = {}
    for name, key in LABEL_COLUMNS.items():
        if not vm and name.startswith("vm"):
            continue
        if not threads and name == "sending_thread_count":
            continue
        cols[name] = label_value(labels, key)
    if regions:
        for name, key in REGION_COLUMNS.items():
            if not vm and name.startswith("vm"):
                continue
            cols[name] = label_region(labels, key)
    return cols
