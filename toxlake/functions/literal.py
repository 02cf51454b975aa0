"""Safe decoding of Python-literal text into JSON.

Old work-list snapshots stored responses as the ``repr`` of a Python dict
(single quotes, ``None``, ``True``).  The text is read with
``ast.literal_eval``, which builds values from literals only and never runs
code, and then written out as JSON.  Only dicts, lists, strings, numbers,
booleans and ``None`` are accepted.
"""

from __future__ import annotations

import ast
import json
import math

import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def _plain(value) -> bool:
    if value is None or isinstance(value, (bool, str)):
        return True
    if isinstance(value, int):
        return True
    if isinstance(value, float):
        return math.isfinite(value)
    if isinstance(value, list):
        return all(_plain(v) for v in value)
    if isinstance(value, dict):
        return all(isinstance(k, (str, int, float, bool)) or k is None for k in value) \
            and all(_plain(v) for v in value.values())
    return False


def literal_text_to_json(text: str | None) -> str | None:
    """JSON text of a Python literal; None when the text is not such a literal."""
    if text is None:
        return None
    try:
        value = ast.literal_eval(text)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None
    if not _plain(value):
        return None
    try:
        return json.dumps(value, ensure_ascii=False, allow_nan=False)
    except (ValueError, TypeError, RecursionError):
        return None


@pandas_udf(T.StringType())
def literal_to_json(texts: pd.Series) -> pd.Series:
    """Vectorised :func:`literal_text_to_json` (Arrow batches)."""
    return texts.map(literal_text_to_json, na_action="ignore")
