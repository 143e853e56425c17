"""JSON validity on top of Spark's variant parser.

``try_parse_json`` reads the first JSON value of a text and ignores whatever
follows it, so ``{"a": 1} trailing {text}`` would count as valid. A document is
accepted here only when its first value ends at its last non-space character:
with string literals removed, the bracket depth returns to zero only at the end.

Spark's parser also refuses objects that repeat a key and the bare numbers NaN and Infinity.
:func:`with_json` reads what it refused again in Python, where the last of repeated keys counts.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .geometry import computed_once

# A JSON string literal, written so that Java's regex engine loops instead of
# recursing per character (long strings would otherwise overflow the stack).
_STRINGS = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def ends_cleanly(text: Column) -> Column:
    """True when the (trimmed) text is one bracketed JSON value with nothing after it."""
    no_strings = F.regexp_replace(text, _STRINGS, "")
    brackets = F.regexp_replace(no_strings, r"[^\[\]{}]", "")
    chars = F.filter(F.split(brackets, ""), lambda c: c != "")
    n = F.size(chars)
    walk = F.aggregate(
        chars,
        F.struct(F.lit(0).alias("d"), F.lit(False).alias("early"), F.lit(0).alias("i")),
        lambda acc, c: F.struct(
            (acc["d"] + F.when(c.isin("{", "["), 1).otherwise(-1)).alias("d"),
            (acc["early"] | (((acc["d"] + F.when(c.isin("{", "["), 1).otherwise(-1)) == 0)
                             & (acc["i"] < n - 1))).alias("early"),
            (acc["i"] + 1).alias("i"),
        ),
    )
    last_is_close = F.regexp_replace(text, r"\s+$", "").rlike(r"[}\]]$")
    return last_is_close & ~walk["early"]


def strict_json(text: Column) -> Column:
    """The parsed variant of ``text`` when it is exactly one JSON object or array, else NULL."""
    return F.when(ends_cleanly(text), F.try_parse_json(text))


def _rewritten(text: str | None) -> str | None:
    """The same value in JSON that Spark reads, or None if ``text`` isn't one JSON value."""
    if text is None:
        return None
    try:
        return json.dumps(json.loads(text, parse_constant=str), ensure_ascii=False)
    except (ValueError, RecursionError):
        return None


def with_json(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with the variant ``name`` of the JSON value in its column ``text``, NULL where that isn't valid JSON.

    Only texts that Spark's own parser refuses reach the Python workers. Bare NaN and Infinity become strings.
    """
    read = df.withColumn(name, strict_json(F.col(text)))
    read = computed_once(read, read.columns)
    again = F.pandas_udf(lambda texts: pd.Series([_rewritten(t) for t in texts], dtype=object), "string")
    refused = F.when(F.col(name).isNull(), F.col(text))
    return read.withColumn(name, F.coalesce(name, F.try_parse_json(again(refused))))
