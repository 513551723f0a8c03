"""Typing of attribute values read from documents, as built-in column expressions.

Values arrive as text with their JSON kind (``string``, ``number``, ``boolean``,
``null``, ``array`` or ``object``); XML values are always ``string``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as true by the lenient truth rule (after trimming white space);
# everything else is false, including TRUE.
TRUE_WORDS = ["1", "true", "True", "yes", "Yes"]

_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_ws(value: Column) -> Column:
    return F.regexp_replace(value, r"^\s+|\s+$", "")


def coerce_boolean(value: Column, kind: Column) -> Column:
    """Lenient truth: NULL stays NULL; true only for 1, true, True, yes, Yes."""
    return F.when(kind.isNull() | (kind == "null") | value.isNull(), F.lit(None).cast("boolean")).otherwise(
        strip_ws(value).isin(*TRUE_WORDS)
    )


def _finite(d: Column) -> Column:
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def coerce_double(value: Column, kind: Column) -> Column:
    """DOUBLE typing: numbers, booleans as 1.0/0.0, numeric text; NULL otherwise."""
    text = strip_ws(value)
    return (
        F.when(kind == "number", _finite((value).try_cast("double")))
        .when(kind == "boolean", F.when(value == "true", F.lit(1.0)).otherwise(F.lit(0.0)))
        .when((kind == "string") & text.rlike(_DECIMAL_TEXT), _finite((text).try_cast("double")))
    )


def coerce_bigint(value: Column, kind: Column) -> Column:
    """BIGINT typing: numbers truncated toward zero, booleans as 1/0, integer text; NULL otherwise."""
    text = strip_ws(value)
    as_double = _finite((value).try_cast("double"))
    return (
        F.when(
            kind == "number",
            F.when(value.rlike(_INTEGER_TEXT), (value).try_cast("bigint")).otherwise((as_double).try_cast("bigint")),
        )
        .when(kind == "boolean", F.when(value == "true", F.lit(1)).otherwise(F.lit(0)).cast("bigint"))
        .when((kind == "string") & text.rlike(_INTEGER_TEXT), (text).try_cast("bigint"))
    )
