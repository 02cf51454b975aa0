"""Mining landed JSON responses with native Spark expressions.

A response body holds nested ``Section`` lists; metric texts sit under keys
named ``String`` at any depth.  The text is scanned with one regular
expression instead of being parsed into a tree, which keeps document order
(a parsed VARIANT sorts object keys) and stays inside the JVM.

Why the scan is exact on valid JSON: outside string values every quote is
structural; inside a string value every quote is escaped.  A ``"String"``
whose opening quote is not preceded by a backslash, and which is followed by
``:``, is therefore an object key.  The value pattern consumes one JSON
string with possessive quantifiers, so long texts do not deepen the regex
stack.  Keys spelled with ``\\u`` escapes match as well.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, functions as F

# Toxicity metric words looked for in the mined texts (lower case).
DEFAULT_PATTERNS = ["ld50", "ldlo", "lc50", "td50", "bcf"]

# Path of the single metric text in a narrow response.
FIXED_PATH = "$.Record.Section[0].Section[0].Section[0].Information[0].Value.StringWithMarkup[0].String"


def _key_pattern(key: str) -> str:
    parts = []
    for ch in key:
        code = f"{ord(ch):04x}"
        hex_part = "".join(f"[{d}{d.upper()}]" if d.isalpha() else d for d in code)
        parts.append(f"(?:{ch}|\\\\u{hex_part})")
    return "".join(parts)


def member_value_regex(key: str = "String") -> str:
    """Regex whose group 1 is the raw JSON string value of every ``key`` member."""
    string_value = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")'
    return r'(?<!\\)"' + _key_pattern(key) + r'"\s*+:\s*+' + string_value


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_valid_json(text: Column) -> Column:
    """True when ``text`` is exactly one JSON value; object keys may repeat.

    The text is set into an object before an end mark, which is only read when
    everything ahead of it parses.  A second try inside a list rules out texts
    that would add members of their own.
    """
    def ends(before: str, after: str) -> Column:
        whole = F.concat(F.lit(f'{{"v":{before}'), text, F.lit(f'{after},"~end":1}}'))
        return F.from_json(whole, "`~end` int", _STRICT)["~end"].isNotNull()

    return F.coalesce(ends("", "") & ends("[", "]"), F.lit(False))


def unescape_json_string(raw: Column) -> Column:
    """Decode a raw JSON string literal (with its quotes) into its text."""
    return F.get(F.from_json(F.concat(F.lit("["), raw, F.lit("]")), "array<string>"), 0)


def string_members(text: Column, key: str = "String") -> Column:
    """All string values of members named ``key``, in document order, unescaped."""
    raw = F.regexp_extract_all(text, F.lit(member_value_regex(key)), 1)
    return F.transform(raw, unescape_json_string)


def mentions_any(text: Column, patterns: list[str]) -> Column:
    lowered = F.lower(text)
    pats = F.array(*[F.lit(p.lower()) for p in patterns])
    return F.exists(pats, lambda p: F.contains(lowered, p))


def mine_strings(body: Column, patterns: list[str] | None = None) -> Column:
    """Metric texts of a JSON body: ``String`` members mentioning any pattern.

    Null when the body is null or not valid JSON, ``[]`` when nothing matches.
    """
    patterns = patterns or DEFAULT_PATTERNS
    found = F.filter(string_members(body), lambda s: mentions_any(s, patterns))
    return F.when(is_valid_json(body), found)


def _path_schema(path: str, leaf: str) -> str:
    """The JSON schema that reads only the member at ``path``, made of keys and ``[0]``."""
    kind = leaf
    for step in reversed(re.findall(r"\.([^.\[]+)|(\[0\])", path)):
        kind = f"struct<`{step[0]}`:{kind}>" if step[0] else f"array<{kind}>"
    return kind


def fixed_path_string(body: Column, path: str = FIXED_PATH) -> Column:
    """The string at ``path``; null when absent, not a string, or the body is not JSON.

    ``path`` is made of keys and ``[0]``.  Of repeated keys the last counts.
    """
    found = F.from_json(body, _path_schema(path, "variant"), _STRICT)
    for key, _ in re.findall(r"\.([^.\[]+)|(\[0\])", path):
        found = found[key] if key else F.get(found, 0)
    return F.when(is_valid_json(body) & (F.schema_of_variant(found) == F.lit("STRING")), F.try_variant_get(found, "$", "string"))
