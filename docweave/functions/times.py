"""Parsing of stored time text into instants, and the epoch-second rules.

Event-log tables keep times as text in many forms.  A time is *usable* when it is
a real calendar date ``YYYY-MM-DD``, optionally followed by a space or ``T`` and a
valid ``HH:MM:SS`` with an optional fraction, then an optional ``Z`` or ``±HH:MM``
zone (no zone means UTC).  Everything else -- ``0000-00-00``, ``n/a``, empty text,
surrounding spaces, impossible dates such as 31 February -- is unusable.

All functions here are built-in column expressions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anatomy of a usable time: date, optional clock time with fraction, optional zone.
USABLE_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[ T](\d{2}:\d{2}:\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?)?\z"
)

MICROS_PER_SECOND = 1_000_000


def parse_instant(text: Column | str) -> Column:
    """Usable time text to a UTC ``timestamp`` with microsecond precision, else NULL.

    One regular expression validates the layout; the parts then sit at fixed
    positions.  The date and clock are validated strictly by the datetime parser
    (so month 00 or 31 February give NULL); the zone offset is applied; digits of
    the fraction beyond microseconds are truncated.
    """
    text = F.col(text) if isinstance(text, str) else text
    matches = text.rlike(USABLE_TIME_PATTERN)
    has_clock = F.length(text) > 10
    date = F.substring(text, 1, 10)
    clock = F.when(has_clock, F.substring(text, 12, 8)).otherwise(F.lit("00:00:00"))
    tail = F.substring(text, 20, 1 << 20)
    zone = F.regexp_extract(tail, r"(Z|[+-]\d{2}:\d{2})$", 1)
    zone = F.when((zone == "") | (zone == "Z"), F.lit("+00:00")).otherwise(zone)
    whole = F.try_to_timestamp(F.concat(date, F.lit(" "), clock, zone), F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    fraction = F.regexp_extract(tail, r"^\.(\d{1,6})", 1)
    micros = F.rpad(fraction, 6, "0").cast("long")
    instant = F.timestamp_micros(F.unix_micros(whole) + micros)
    return F.when(matches, instant)


def iso_text(instant: Column | str) -> Column:
    """A UTC ``timestamp`` as ISO text, with a fraction only where there is one."""
    return F.regexp_replace(F.date_format(instant, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"), r"\.?0*Z$", "Z")


def instant_micros(text: Column | str) -> Column:
    """Usable time text to microseconds since the epoch (UTC), else NULL."""
    return F.unix_micros(parse_instant(text))


def epoch_seconds_rounded(micros: Column) -> Column:
    """Microseconds to whole seconds, rounding to nearest with halves to even.

    Pure integer arithmetic, so no precision is lost for any instant.
    """
    whole = F.floor(micros / F.lit(MICROS_PER_SECOND)).cast("long")
    rest = micros - whole * F.lit(MICROS_PER_SECOND)
    half = MICROS_PER_SECOND // 2
    return (
        F.when(rest > half, whole + 1)
        .when(rest < half, whole)
        .otherwise(whole + F.pmod(whole, F.lit(2)))
    )


def epoch_seconds_floor(micros: Column) -> Column:
    """Microseconds to whole seconds, truncating toward negative infinity."""
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_SECOND))) / F.lit(MICROS_PER_SECOND)).cast("long")


def event_epoch(text: Column | str) -> Column:
    """Epoch seconds of an event time: the instant rounded half to even; NULL if unusable."""
    return epoch_seconds_rounded(instant_micros(text))


def history_epoch(text: Column | str) -> Column:
    """Epoch second of an object change: the instant truncated; 0 if unusable."""
    return F.coalesce(epoch_seconds_floor(instant_micros(text)), F.lit(0).cast("long"))


# --- document time strings -------------------------------------------------------

# English month abbreviations, as used by JavaScript Date strings and RFC 2822.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
# English weekday abbreviations (optional in RFC 2822, present in JavaScript dates).
WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]

_MON = "(" + "|".join(MONTHS) + ")"
_DAY = "(?:(?:" + "|".join(WEEKDAYS) + "),? +)?"
# JavaScript Date.toString(): 'Www Mmm DD YYYY HH:MM:SS GMT+HHMM (zone name)'.
JS_DATE_PATTERN = (
    r"^" + _DAY + _MON + r" +(\d{1,2}) +(\d{4}) +(\d{2}):(\d{2}):(\d{2}) +GMT([+-]\d{4})(?: +\([^)]*\))?$"
)
# RFC 2822: '[Www, ]DD Mmm YYYY HH:MM:SS ±HHMM' (GMT or UTC meaning +0000).
RFC2822_PATTERN = r"^" + _DAY + r"(\d{1,2}) +" + _MON + r" +(\d{4}) +(\d{2}):(\d{2}):(\d{2}) +([+-]\d{4}|GMT|UTC)$"


def _month_number(name: Column) -> Column:
    expr = None
    for i, m in enumerate(MONTHS, start=1):
        expr = (F.when(name == m, F.lit(i)) if expr is None else expr.when(name == m, F.lit(i)))
    return expr


def _from_parts(year, month, day, hh, mi, ss, zone) -> Column:
    zone = F.when(zone.isin("GMT", "UTC"), F.lit("+0000")).otherwise(zone)
    text = F.format_string(
        "%s-%02d-%02d %s:%s:%s%s",
        year, month, day.cast("int"), hh, mi, ss, zone,
    )
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ssZ"))


def normalize_timestamp(text: Column | str) -> Column:
    """Rewrite JavaScript-style and RFC 2822 date text to UTC ISO ``...T..:..:...mmmZ``.

    Text starting with a digit and containing ``T`` is already ISO-like and passes
    through; text matching neither named form (or naming an impossible date) is
    returned unchanged.  NULL stays NULL.
    """
    text = F.col(text) if isinstance(text, str) else text

    def g(pattern: str, i: int) -> Column:
        return F.regexp_extract(text, pattern, i)

    js = _from_parts(
        g(JS_DATE_PATTERN, 3), _month_number(g(JS_DATE_PATTERN, 1)), g(JS_DATE_PATTERN, 2),
        g(JS_DATE_PATTERN, 4), g(JS_DATE_PATTERN, 5), g(JS_DATE_PATTERN, 6), g(JS_DATE_PATTERN, 7),
    )
    rfc = _from_parts(
        g(RFC2822_PATTERN, 3), _month_number(g(RFC2822_PATTERN, 2)), g(RFC2822_PATTERN, 1),
        g(RFC2822_PATTERN, 4), g(RFC2822_PATTERN, 5), g(RFC2822_PATTERN, 6), g(RFC2822_PATTERN, 7),
    )

    def iso(ts: Column) -> Column:
        return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")

    passthrough = text.rlike(r"^[0-9]") & text.contains("T")
    return (
        F.when(text.isNull(), F.lit(None).cast("string"))
        .when(passthrough, text)
        .when(text.rlike(JS_DATE_PATTERN) & js.isNotNull(), iso(js))
        .when(text.rlike(RFC2822_PATTERN) & rfc.isNotNull(), iso(rfc))
        .otherwise(text)
    )
