"""Column expressions for the messy text of the raw exports.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text the tills and the courier app write for a missing value; matched
# exactly and case-sensitively.
SENTINELS = ("", "null", "NaN")

# A modifier list: comma-separated non-negative integers, spaces allowed
# around each piece.
ID_LIST_PATTERN = r"^ *[0-9]+ *(, *[0-9]+ *)*\z"

# The pickup time format couriers type.
PICKUP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Unit words couriers append to distances and durations (lower case only).
UNIT_PATTERN = "[a-z]+"


def null_sentinels(col: Column) -> Column:
    """NULL where the text is one of the missing-value sentinels."""
    return F.when(~col.isin(*SENTINELS), col)


def is_id_list(col: Column) -> Column:
    """True for a parsable id list, NULL for NULL, False otherwise."""
    return col.rlike(ID_LIST_PATTERN)


def parse_id_list(col: Column) -> Column:
    """Parse an id list into ``array<bigint>`` in written order.

    NULL text gives an empty array, never NULL. Pieces are trimmed of spaces;
    callers filter invalid lists first with :func:`is_id_list`.
    """
    pieces = F.transform(F.split(col, ","),
                         lambda p: F.trim(p).try_cast("bigint"))
    return F.when(col.isNull(), F.array().cast("array<bigint>")).otherwise(pieces)


def strip_units(col: Column) -> Column:
    """Remove every run of lower-case letters and trim spaces; '' gives NULL."""
    stripped = F.trim(F.regexp_replace(col, UNIT_PATTERN, ""))
    return F.when(stripped != "", stripped)


def parse_distance(col: Column) -> Column:
    """Distance text such as ``'23.4 km'`` as ``decimal(9,1)`` km.

    Unreadable text (``'12.5KM'``) gives NULL.
    """
    return strip_units(col).try_cast("decimal(9,1)")


def parse_duration(col: Column) -> Column:
    """Duration text such as ``'20 mins'`` as whole minutes.

    Unreadable text (``'9 Minutes'`` leaves ``'9 M'``) gives NULL.
    """
    return strip_units(col).try_cast("int")


def parse_pickup(col: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text as ``timestamp_ntz``; anything else NULL."""
    return F.when(col.rlike(PICKUP_PATTERN), col.try_cast("timestamp_ntz"))


def bad_value(raw: Column, parsed: Column, empty: Column) -> Column:
    """True when a raw value is present, not empty, and failed to parse."""
    return raw.isNotNull() & ~empty & parsed.isNull()


def customer_key(col: Column) -> Column:
    """Loyalty customer key: trailing spaces removed, upper-cased.

    The source database compares customer ids ignoring case and trailing
    spaces, so ``'c000012345 '`` and ``'C000012345'`` are one customer.
    """
    return F.upper(F.rtrim(col))


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("SECOND", start, end)


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` in decimal with at least 15 fractional digits.

    ``numerator`` is an integer or a decimal with few fractional digits and
    ``denominator`` a count; keeping both precisions small lets Spark keep a
    wide result scale, so rounding the result half-up afterwards matches
    rounding the exact fraction. A zero denominator gives NULL.
    """
    return F.try_divide(numerator.cast("decimal(21,1)"),
                        denominator.cast("decimal(14,0)"))


def round_half_up(col: Column, digits: int, precision: int) -> Column:
    """Round a decimal half away from zero into ``decimal(precision, digits)``."""
    return F.round(col, digits).cast(f"decimal({precision},{digits})")
