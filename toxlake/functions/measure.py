"""Parsing measurement texts such as ``LD50; rat; oral; > 1,463 mg/kg/4H``.

Four shapes occur in landed responses:

* ``METRIC; species; route; [qualifier] value unit[/duration]``
* ``METRIC (species) [qualifier] value unit[/duration]``
* ``species METRIC route: [qualifier] value unit[/duration]``
* ``METRIC Species route [qualifier] value unit[/duration]``

The value may have an exponent or be a range such as ``100-200``, whose upper end
is kept apart; a unit may have several parts, a power or the addition ``bw``.

Each part is one ``regexp_extract``; the first shape that matches wins.  A
text without a metric or without a value and unit is a reject.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Metric words recognised in measurement texts (case-insensitive).
METRICS = ["LD50", "LDLo", "LC50", "TD50", "BCF"]
_METRIC = r"(?i:ld50|ldlo|lc50|td50|bcf)"
_NUMBER = r"([0-9][0-9,]*(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"
_VALUE = (rf"(>=|<=|>|<|~|=)?\s*{_NUMBER}(?:\s*(?:-|–|to)\s*{_NUMBER})?\s*"
          r"([A-Za-zµ%]+(?:/[A-Za-z][A-Za-z0-9^]*)*(?:\s+bw)?)(?:/([0-9]+\s*[A-Za-z]+))?\s*$")

_ROUTE = r"[A-Za-z][A-Za-z-]*"  # a route is a word, never a qualifier sign

SHAPES = [
    # (pattern, group of species, group of route or 0)
    (rf"^\s*{_METRIC}\s*;\s*([^;]+?)\s*;\s*([^;]+?)\s*;\s*" + _VALUE, 1, 2),
    (rf"^\s*{_METRIC}\s*\(([^)]+)\)\s*" + _VALUE, 1, 0),
    (rf"^\s*(.+?)\s+{_METRIC}\s+({_ROUTE})\s*:\s*" + _VALUE, 1, 2),
    (rf"^\s*{_METRIC}\s+(.+?)\s+({_ROUTE})\s+" + _VALUE, 1, 2),
]


def _pick(text: Column, part: str) -> Column:
    out = F.lit(None).cast("string")
    for pattern, species_group, route_group in reversed(SHAPES):
        value_base = 1 + (1 if species_group else 0) + (1 if route_group else 0)
        groups = {"species": species_group, "route": route_group, "qualifier": value_base,
                  "number": value_base + 1, "number_to": value_base + 2, "unit": value_base + 3, "duration": value_base + 4}
        g = groups[part]
        got = F.regexp_extract(text, pattern, g) if g else F.lit(None).cast("string")
        out = F.when(text.rlike(pattern), F.when(got != "", got)).otherwise(out)
    return out


def parse_measure(text: Column) -> Column:
    """Struct of metric, species, route, qualifier, value, unit, duration and the upper end of a range (null parts when absent)."""
    metric = F.upper(F.regexp_extract(text, rf"({_METRIC})", 1))
    number = _pick(text, "number")
    return F.struct(
        F.when(metric != "", metric).alias("metric"),
        F.lower(_pick(text, "species")).alias("species"),
        F.lower(_pick(text, "route")).alias("route"),
        F.coalesce(_pick(text, "qualifier"), F.when(number.isNotNull(), F.lit("="))).alias("qualifier"),
        F.regexp_replace(number, ",", "").try_cast("double").alias("value"),
        _pick(text, "unit").alias("unit"),
        _pick(text, "duration").alias("duration"),
        F.regexp_replace(_pick(text, "number_to"), ",", "").try_cast("double").alias("value_to"),
    )


def is_parsed(parsed: Column) -> Column:
    return parsed["metric"].isNotNull() & parsed["value"].isNotNull() & parsed["unit"].isNotNull()


def first_measurement(text: Column, units: list[str]) -> Column:
    """The first number or range of ``text`` with one of ``units``: struct of qualifier, low, high and unit, null without one.

    The longest unit counts, in exact case, and it has to end there: ``5 mg/kg/4H``
    has a duration, while ``5 g/kg/day`` is a daily dose and no match for ``g/kg``.
    """
    number = r"(?:[0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|\.[0-9]+"
    unit = "|".join(rf"\Q{u}\E" for u in sorted(units, key=len, reverse=True))
    pattern = (r"(?:(>\s*=|<\s*=|>|<|~)[\s\p{Z}]*)?(?<![\p{L}\p{N}_])(?<![0-9][.,])" rf"({number})(?:[-–]({number}))?"
               rf"[\s\p{{Z}}]*({unit})" r"(?=\z|[\s\p{Z},;).]|/[0-9]+[\s\p{Z}]*[A-Za-z])")
    group = lambda i: F.regexp_extract(text, pattern, i)
    value = lambda digits: F.regexp_replace(digits, ",", "").try_cast("double")
    sign = F.regexp_replace(group(1), r"\s", "")
    found = F.struct(F.when(sign == "", "=").otherwise(sign).alias("qualifier"), value(group(2)).alias("low"),
                     F.coalesce(value(group(3)), value(group(2))).alias("high"), group(4).alias("unit"))
    return F.when(text.rlike(pattern), found)
