"""Text renderings and name rules, as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The JVM renders doubles as '<digit>.<digits>E<exp>' outside [1e-3, 1e7).
_JAVA_SCI = r"^(-?)(\d)\.(\d+)E(-?\d+)$"


def double_text(value: Column) -> Column:
    """Render a double as the shortest round-trip decimal with a fractional digit.

    ``62.4``, ``100.0``, ``12345678.9``; scientific form (``1e-05``, ``1.5e+16``)
    only below 1e-4 or from 1e16, with ``nan`` / ``inf`` for non-finite values.
    Built from the JVM's shortest-digit rendering, re-laid-out where its switch to
    exponent form differs.
    """
    java = value.cast("string")
    sign = F.regexp_extract(java, _JAVA_SCI, 1)
    lead = F.regexp_extract(java, _JAVA_SCI, 2)
    frac = F.regexp_extract(java, _JAVA_SCI, 3)
    exp = F.regexp_extract(java, _JAVA_SCI, 4).cast("int")
    frac_digits = F.when(frac == "0", F.lit("")).otherwise(frac)
    digits = F.concat(lead, frac_digits)
    n = F.length(digits)
    one = F.lit(1)
    # fixed layout for an exponent k in [0, 16): point after k+1 digits
    fixed_big = F.when(
        n <= exp + 1,
        F.concat(digits, F.repeat(F.lit("0"), exp + 1 - n), F.lit(".0")),
    ).otherwise(F.concat(F.substr(digits, one, exp + 1), F.lit("."), F.substr(digits, exp + 2)))
    # fixed layout for an exponent of -4: 0.000ddd
    fixed_small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    mantissa = F.when(frac_digits == "", lead).otherwise(F.concat(lead, F.lit("."), frac_digits))
    exp_text = F.concat(
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(exp).cast("string"), 2, "0"),
    )
    scientific = F.concat(mantissa, F.lit("e"), exp_text)
    relaid = F.concat(
        sign,
        F.when((exp >= 0) & (exp < 16), fixed_big).when(exp == -4, fixed_small).otherwise(scientific),
    )
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(value), F.lit("nan"))
        .when(value == F.lit(float("inf")), F.lit("inf"))
        .when(value == F.lit(float("-inf")), F.lit("-inf"))
        .when(java.rlike(_JAVA_SCI), relaid)
        .otherwise(java)
    )


def value_text(value: Column, data_type: str) -> Column:
    """Text form of a typed table cell: doubles as :func:`double_text`, others cast."""
    if data_type in ("double", "float"):
        return double_text(value.cast("double"))
    if data_type == "boolean":
        return F.when(value, F.lit("true")).when(~value, F.lit("false"))
    return value.cast("string")


def type_suffix(type_name: Column) -> Column:
    """Table suffix of an event or object type: its Unicode letters and digits, lower-cased."""
    return F.lower(F.regexp_replace(type_name, r"[^\p{L}\p{N}]", ""))


def sanitize_table_name(name: Column) -> Column:
    """Each maximal run of characters outside ``[A-Za-z0-9_]`` becomes one underscore."""
    return F.regexp_replace(name, r"[^A-Za-z0-9_]+", "_")


def file_stem(path: Column) -> Column:
    """Last path component without its final extension."""
    last = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.when(last.rlike(r"^.+\.[^.]*$"), F.regexp_extract(last, r"^(.*)\.[^.]*$", 1)).otherwise(last)


def file_format(path: Column) -> Column:
    """Format decided by the lower-cased extension of the path's last component.

    Leading dots of a name do not start an extension (``.json`` has none,
    ``.notes.json`` has ``.json``).
    """
    last = F.lower(F.regexp_replace(F.regexp_extract(path, r"([^/]*)$", 1), r"^\.+", ""))
    ext = F.regexp_extract(last, r"\.([^.]*)$", 1)
    return (
        F.when(ext == "json", "json")
        .when(ext == "xml", "xml")
        .when(ext == "zip", "zip")
        .when(ext.isin("sqlite", "sqlite3", "db"), "sqlite")
        .otherwise("unknown")
    )
