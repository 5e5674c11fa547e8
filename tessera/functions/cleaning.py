"""Column expressions that type the raw text fields of sales and log records.

Every function returns a built-in Spark expression, so cleaning stays inside
whole-stage code generation.  Bad values become NULL through the ``try_``
forms instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = "[ \\t\\n\\x0B\\f\\r]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing ASCII white space."""
    return F.regexp_replace(_col(c), f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def first_word(c: Column | str) -> Column:
    """Trim, then cut before the first space; an empty result is NULL.

    ``' 10.1.2.3 proxy'`` gives ``10.1.2.3`` and ``'LOGIN retry'`` gives
    ``LOGIN``.
    """
    return F.nullif(F.substring_index(strip_ws(c), " ", 1), F.lit(""))


def _or_fail(value: Column, source: Column | str, what: str) -> Column:
    """``value``, but an error where only the cleaned value is NULL."""
    raw = _col(source)
    return F.when(value.isNotNull() | raw.isNull(), value) \
        .otherwise(F.raise_error(F.concat(F.lit(f"not {what}: "), raw.cast("string"))))


def price_to_long(c: Column | str, strict: bool = False) -> Column:
    """Integer price from text such as ``13,000`` or `` 250 ``.

    Every comma is removed and surrounding white space trimmed; what remains
    must be an optional sign and decimal digits that fit a signed 64-bit
    integer, else NULL (``1200.50``, ``1 200``, ``n/a``, empty).  With ``strict`` such
    a text fails the job instead.
    """
    cleaned = strip_ws(F.regexp_replace(_col(c), ",", ""))
    price = F.when(cleaned.rlike("^[+-]?[0-9]+$"), cleaned.try_cast("bigint"))
    return _or_fail(price, c, "an integer price") if strict else price


def day_label(c: Column | str) -> Column:
    """The last ``digits/digits`` match of a sale time, else the whole text.

    Matches are found left to right without overlap, so ``1/2/24 6:17`` gives
    ``1/2`` and ``3/4/24 9:00 (resubmitted 1/5)`` gives ``1/5``.  The year is
    ignored on purpose: labels of different years merge.
    """
    col = _col(c)
    matches = F.regexp_extract_all(col, F.lit(r"([0-9]+/[0-9]+)"), 1)
    return F.coalesce(F.try_element_at(matches, F.lit(-1)), col)


SALE_TIME_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$"


def sale_date(c: Column | str) -> Column:
    """Calendar date of a sale time written ``M/d/yy H:mm``, else NULL.

    The year means 20yy, the hour runs 0 to 23 and the minute has two
    digits; the date must exist (no 2/30).  Anything after the minutes gives NULL.
    """
    text = strip_ws(c)

    def part(i: int) -> Column:
        return F.regexp_extract(text, SALE_TIME_PATTERN, i).try_cast("int")

    ok = text.rlike(SALE_TIME_PATTERN) & (part(4) <= 23)
    iso = F.format_string("20%s-%s-%s", F.regexp_extract(text, SALE_TIME_PATTERN, 3),
                          F.lpad(F.regexp_extract(text, SALE_TIME_PATTERN, 1), 2, "0"),
                          F.lpad(F.regexp_extract(text, SALE_TIME_PATTERN, 2), 2, "0"))
    return F.when(ok, F.try_to_date(iso, "yyyy-MM-dd"))


EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$"


def event_time(c: Column | str, strict: bool = False) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.fraction]`` (24-hour clock, no zone).

    The text is trimmed first; anything else (``T`` separators, zones, epoch
    digits, impossible dates or times) gives NULL, or fails the job with ``strict``.
    Microseconds are kept.
    """
    text = strip_ws(c)
    time = F.when(text.rlike(EVENT_TIME_PATTERN), text.try_cast("timestamp_ntz"))
    return _or_fail(time, c, "an event time") if strict else time


EPOCH = "1970-01-01 00:00:00"


def micros_since_epoch(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a ``timestamp_ntz``, free of any time zone.

    Built from the date and the clock fields, which ``timestamp_ntz`` holds as
    wall-clock values; differencing timestamps directly would pass them through
    the session zone and shift times across daylight-saving changes.
    """
    t = _col(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint")
    clock = F.hour(t).cast("bigint") * 3600 + F.minute(t).cast("bigint") * 60
    seconds = (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("bigint")
    return days * 86_400_000_000 + clock * 1_000_000 + seconds


def time_from_micros(micros: Column | str) -> Column:
    """The ``timestamp_ntz`` so many microseconds after 1970-01-01 00:00:00."""
    return F.timestamp_add("MICROSECOND", _col(micros), F.lit(EPOCH).cast("timestamp_ntz"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end`` (both ``timestamp_ntz``)."""
    return micros_since_epoch(end) - micros_since_epoch(start)


def floor_seconds(micros: Column) -> Column:
    """Whole seconds in a microsecond count, rounded toward negative infinity."""
    whole = micros - F.pmod(micros, F.lit(1_000_000))
    return (whole / F.lit(1_000_000)).cast("bigint")


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a ``timestamp_ntz``.

    The fraction is dropped before any later subtraction, so 00:00:00.9 and
    00:00:03.1 end up three seconds apart.
    """
    return floor_seconds(micros_since_epoch(ts))


def truncate_ntz(ts: Column | str, unit_micros: int) -> Column:
    """Round a ``timestamp_ntz`` down to a whole ``unit_micros`` since 1970, staying zone-free.

    ``date_trunc`` would return a zoned timestamp and truncate in the session
    zone; this stays on the wall clock.
    """
    micros = micros_since_epoch(ts)
    return F.timestamp_add("MICROSECOND", -F.pmod(micros, F.lit(unit_micros)), _col(ts))
