"""Column expressions that conform raw source text into typed warehouse values.

All of these are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layouts the sources use for points in time.
ISO_INSTANT = "yyyy-MM-dd'T'HH:mm:ss'Z'"  # encounters, medications, procedures: 2020-02-29T10:59:00Z
US_TIME = "MM/dd/yyyy hh:mm:ss a"  # the US-style variant: 02/29/2020 11:01:00 PM
FEED_TIME = "yyyy-MM-dd HH:mm:ss.SSS"  # the completion feed: 2020-04-03 04:54:05.000
ISO_DATE = "yyyy-MM-dd"  # condition start and stop

MONEY = "decimal(18,2)"
# A plain decimal number: optional sign, digits, optional fraction. '12,50', '1.2.3' and 'N/A' fail.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

COVID_PATTERN = "covid"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: str | Column, *formats: str) -> Column:
    """Read text as a wall-clock timestamp (no zone) trying each layout in turn; NULL if none fits.

    Parsing is strict: impossible dates (month 13, 30 February) and trailing text give NULL.
    """
    c = _col(c)
    tries = [F.try_to_timestamp(F.concat(c, F.lit("+00:00")), F.lit(f"{fmt}XXX")) for fmt in formats]
    parsed = tries[0] if len(tries) == 1 else F.coalesce(*tries)
    # The layouts carry no zone. Read as UTC and counted from the epoch, the wall clock stays as
    # written in every session zone, hours skipped by daylight saving included.
    seconds = F.unix_micros(parsed).cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def event_time(c: str | Column) -> Column:
    """Encounter-style time text: ISO instant or US style."""
    return parse_time(c, ISO_INSTANT, US_TIME)


def feed_time(c: str | Column) -> Column:
    """Completion-feed time text: millisecond ISO or US style."""
    return parse_time(c, FEED_TIME, US_TIME)


def clinical_date(c: str | Column) -> Column:
    """A clinical date given as a date or as an ISO/US time; NULL when unreadable."""
    c = _col(c)
    return F.coalesce(F.try_to_timestamp(c, F.lit(ISO_DATE)).cast("date"), event_time(c).cast("date"))


def hour_boundaries(start: str | Column, end: str | Column) -> Column:
    """Hour boundaries crossed from start to end: both truncated to the hour, then subtracted.

    10:59 to 11:01 is 1, 10:00 to 10:59 is 0, 11:01 to 10:59 is -1. Computed from the calendar
    date and hour of each side, so no time zone can shift it.
    """
    start, end = _col(start), _col(end)
    days = F.datediff(F.to_date(end), F.to_date(start))
    return (days * 24 + F.hour(end) - F.hour(start)).cast("int")


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Exact elapsed hours, seconds and fractions included, as a double."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return micros / F.lit(3_600_000_000.0)


def date_key(c: str | Column) -> Column:
    """Integer calendar key yyyyMMdd of a date or timestamp (2020-02-29 gives 20200229)."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def money(c: str | Column) -> Column:
    """A double dollar amount as decimal(18,2), rounded half up on its decimal text."""
    return _col(c).cast(MONEY)


def is_decimal_text(c: str | Column) -> Column:
    """True when text is empty or a plain decimal number; false for anything else."""
    c = _col(c)
    return (c == "") | c.rlike(DECIMAL_TEXT)


def money_text(c: str | Column) -> Column:
    """Money given as text: empty reads as 0, a decimal number rounds half up to cents, else NULL."""
    c = _col(c)
    return (
        F.when(c == "", F.lit(0).cast(MONEY))
        .when(c.rlike(DECIMAL_TEXT), c.try_cast(MONEY))
    )


def money_text_strict(c: str | Column) -> Column:
    """Money text that must be a decimal number; empty or anything else gives NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast(MONEY))


def covid_flag(c: str | Column, pattern: str = COVID_PATTERN) -> Column:
    """'Yes' when the text contains the pattern in any letter case, else 'No'."""
    return F.when(is_covid(c, pattern), F.lit("Yes")).otherwise(F.lit("No"))


def is_covid(c: str | Column, pattern: str = COVID_PATTERN) -> Column:
    """Boolean form of :func:`covid_flag`; NULL text is not COVID."""
    return F.coalesce(F.lower(_col(c)).contains(pattern.lower()), F.lit(False))


def encounter_class(c: str | Column) -> Column:
    """Encounter class conformed: trimmed and lower case."""
    return F.lower(F.trim(_col(c)))


def text_length(c: str | Column) -> Column:
    """Characters (code points) after removing trailing spaces; leading spaces count."""
    return F.length(F.rtrim(_col(c)))


def month_text(c: str | Column) -> Column:
    """yyyy-MM text of a timestamp or date."""
    return F.date_format(_col(c), "yyyy-MM")


UUID_TEXT = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def packed_key(c: str | Column) -> Column:
    """A text key as bytes that are cheap to shuffle: a UUID as its 16 bytes, other text as it is.

    The first byte says which, so different keys stay different; :func:`unpacked_key` gives the text back.
    """
    c = _col(c)
    uuid = F.concat(F.lit(b"\x00"), F.unhex(F.translate(c, "-", "")))
    return F.when(c.rlike(UUID_TEXT), uuid).otherwise(F.concat(F.lit(b"\x01"), c.cast("binary")))


def unpacked_key(c: str | Column) -> Column:
    """The text of a key packed by :func:`packed_key`."""
    c = _col(c)
    digits = F.lower(F.hex(F.substring(c, 2, 16)))
    uuid = F.concat_ws("-", *[F.substring(digits, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
    return F.when(F.substring(c, 1, 1) == F.lit(b"\x00"), uuid).otherwise(F.substring(c, 2, 2**31 - 1).cast("string"))
