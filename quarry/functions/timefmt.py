"""Access-log time parsing.

A valid time is exactly ``dd/MM/yyyy:HH:mm:ss`` naming a real date and time.
The shape is checked with a pattern and the value with Spark's strict
parser, so day 32, unpadded fields, ISO forms and trailing text give null.
The hour and the day are taken from the text as written, so the session
time zone never shifts them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions._cols import as_col

LOG_TIME_FORMAT = "dd/MM/yyyy:HH:mm:ss"
LOG_TIME_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_TIME_OF_DAY_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
_LENIENT_SHAPE = r"^([0-9]{1,30})/([0-9]{1,30})/([0-9]{1,30}):([0-9]{1,30}):([0-9]{1,30}):([0-9]{1,30})"


def is_log_time(s) -> Column:
    """True when ``s`` is a strict log time naming a real date and time.

    The strict parser rejects days, months, hours, minutes and seconds that
    do not exist; the session time zone cannot change the outcome, because
    a local time inside a daylight-saving gap is shifted, not rejected.
    """
    c = as_col(s)
    return c.rlike(LOG_TIME_SHAPE) & F.try_to_timestamp(c, F.lit(LOG_TIME_FORMAT)).isNotNull()


def parse_log_time(s) -> Column:
    """Wall-clock timestamp (``timestamp_ntz``, as written, no zone) of a
    strict log time text, or null.

    Built from the six digit groups without any time zone, so no session
    zone (or daylight-saving gap) can shift it; a date or time that does not
    exist gives null, and seconds are checked separately because 60 would
    roll over.  Costlier than ``is_log_time``; use it where the time value
    itself is needed.
    """
    c = as_col(s)

    def part(pos: int, width: int) -> Column:
        return F.substring(c, pos, width).try_cast("int")

    second = part(18, 2)
    built = F.try_make_timestamp_ntz(part(7, 4), part(4, 2), part(1, 2), part(12, 2), part(15, 2), second)
    return F.when(c.rlike(LOG_TIME_SHAPE) & (second <= 59), built)


def log_instant(s) -> Column:
    """The instant of a valid log time read as UTC (the zone field is not
    used), or null.  Differences between instants are exact whatever the
    session time zone; use ``parse_log_time`` for the wall-clock value."""
    c = as_col(s)
    read_as_utc = F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit(LOG_TIME_FORMAT + " xx"))
    return F.when(c.rlike(LOG_TIME_SHAPE), read_as_utc)


def log_hour(s) -> Column:
    """Two-digit hour text of a valid log time, or null."""
    c = as_col(s)
    return F.when(is_log_time(c), F.substring(c, 12, 2))


def log_day(s) -> Column:
    """Calendar date of a valid log time as written, or null."""
    c = as_col(s)
    return F.when(is_log_time(c), F.to_date(F.substring(c, 1, 10), "dd/MM/yyyy"))


def log_day_text(s) -> Column:
    """The ``dd/MM/yyyy`` part of a log time whose shape and time of day are
    valid, else null.  The day itself may not exist: ``day_from_text`` tells,
    and after grouping by this text it has one value per group to parse."""
    c = as_col(s)
    return F.when(c.rlike(_TIME_OF_DAY_SHAPE), F.substring(c, 1, 10))


def day_from_text(s) -> Column:
    """Calendar date of a ``dd/MM/yyyy`` text, or null when there is no such day."""
    return F.try_to_timestamp(as_col(s), F.lit("dd/MM/yyyy")).cast("date")


def lenient_log_hour(s) -> Column:
    """Hour of a log time read leniently, as a lenient calendar parser would.

    Fields may be unpadded and out of range; they roll over into the next
    unit (day 32 of March is 1 April, hour 25 is 01 of the next day), and
    text after the seconds is ignored.  The time is wall-clock time in the
    session time zone: one that a clock change skips is an hour later.
    Texts that do not start with six numeric fields give null.
    """
    c = as_col(s)
    day, month, year, hour, minute, second = (F.regexp_extract(c, _LENIENT_SHAPE, i).try_cast("decimal(38,0)") for i in range(1, 7))
    seconds = hour * 3600 + minute * 60 + second
    of_day = F.pmod(seconds, F.lit(86400)).cast("int")
    # Clocks have only changed on days that a calendar of ordinary size holds.
    near = year.between(1, 9998) & (month <= 1200) & (day <= 36500) & (seconds <= 86400 * 36500)
    first = F.when(near, F.make_date(year.cast("int"), F.lit(1), F.lit(1)))
    date = F.date_add(F.add_months(first, month.cast("int") - 1), (day - 1 + F.floor(seconds / 86400)).cast("int"))
    clock = F.try_make_timestamp(F.year(date), F.month(date), F.dayofmonth(date), F.floor(of_day / 3600).cast("int"),
                                 F.floor(of_day / 60).cast("int") % 60, of_day % 60)
    hour_of_day = F.coalesce(F.hour(clock), F.floor(of_day / 3600).cast("int"))
    shaped = c.rlike(_LENIENT_SHAPE)
    return F.when(shaped, F.lpad(hour_of_day.cast("string"), 2, "0"))
