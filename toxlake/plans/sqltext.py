"""Builders for the DuckDB SQL texts that state what some jobs return.

The SQL constants beside the jobs are generated from the declared column
lists, so a query over 200 columns does not have to be typed out by hand.
Each text runs over views named like the input tables.
"""

from __future__ import annotations


def q(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def present_sql(col: str, is_float: bool) -> str:
    return f"({q(col)} IS NOT NULL AND NOT isnan({q(col)}))" if is_float else f"({q(col)} IS NOT NULL)"


def values_list(names: list[str], alias: str = "column_name") -> str:
    rows = ", ".join(f"({lit(n)})" for n in names)
    return f"(SELECT * FROM (VALUES {rows}) AS v({alias}))"
