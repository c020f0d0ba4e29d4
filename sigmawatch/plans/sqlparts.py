"""Fragments for the DuckDB statements that state independently what some queries return.

They are used only to check the Spark plans: each statement reads the tables as views under
their own names and spells the rules out in plain SQL (regular expressions for labels, decimal
rounding, text built by concatenation).
"""

from __future__ import annotations


def label(key: str, alias: str | None = None) -> str:
    """Value of a packed label, NULL when absent (a regex miss gives '' in DuckDB)."""
    pattern = rf"'\|{key}:(.*?)\|'"
    return (f"CASE WHEN regexp_matches(labels, {pattern}) "
            f"THEN regexp_extract(labels, {pattern}, 1) END AS {alias or key}")


def region(key: str, alias: str) -> str:
    pattern = rf"'\|{key}:(.*?-.*?)-.*?\|'"
    return (f"CASE WHEN regexp_matches(labels, {pattern}) "
            f"THEN regexp_extract(labels, {pattern}, 1) END AS {alias}")


def micros(col: str = '"timestamp"') -> str:
    return f"CAST(round({col} * 1000000) AS BIGINT)"


def ts(col: str = '"timestamp"') -> str:
    return f"make_timestamp({micros(col)})"


def day(col: str = '"timestamp"') -> str:
    return f"CAST({ts(col)} AS DATE)"


def rnd(expr: str, digits: int) -> str:
    """Round halves away from zero on the shortest decimal text of a double."""
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 18)), {digits}) AS DOUBLE)"


def num_text(expr: str) -> str:
    """Shortest text of a double, without a trailing '.0'."""
    return f"regexp_replace(CAST({expr} AS VARCHAR), '\\.0$', '')"


def ts_text(ts_expr: str, micros_expr: str) -> str:
    frac = f"({micros_expr} % 1000000)"
    return (f"(strftime({ts_expr}, '%Y-%m-%d %H:%M:%S') || CASE WHEN {frac} = 0 THEN '' "
            f"WHEN {frac} % 1000 = 0 THEN '.' || lpad(CAST({frac} // 1000 AS VARCHAR), 3, '0') "
            f"ELSE '.' || lpad(CAST({frac} AS VARCHAR), 6, '0') END || '+00')")


PARSED_COLUMNS = ",\n    ".join([
    label("vm_1_zone", "vm1_zone"), label("vm_2_zone", "vm2_zone"),
    label("sending_zone"), label("receiving_zone"),
    region("vm_1_zone", "vm1_region"), region("vm_2_zone", "vm2_region"),
    region("sending_zone", "sending_region"), region("receiving_zone", "receiving_region"),
    label("vm_1_machine_type", "machine_type"), label("ip_type"), label("sending_thread_count"),
])

SERIES_COLUMNS = ",\n    ".join([
    label("sending_zone"), label("receiving_zone"), label("vm_1_machine_type", "machine_type"),
    label("ip_type"), label("sending_thread_count"),
])
