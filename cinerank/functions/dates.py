"""Date parsing for the rating and tag logs.

The logs carry local date-times as text in several shapes
(``1998/7/4  3:05:09 PM``, ``2013-07-02 18:04:11``, ``2011/09/30``) plus junk.
Only the leading calendar date is used: after trimming, a four-digit year,
``/`` or ``-``, a one- or two-digit month, the same separator, a one- or
two-digit day, then the end of the text or a space.  The date must exist in
the Gregorian calendar.  The stored value is epoch milliseconds of midnight
that day in a fixed zone, so results never depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinerank.schemas import DATE_ZONE

# Leading characters up to U+0020 are skipped (the text is read trimmed); the
# date is then followed by a space or by nothing but such characters.
_DATE_PREFIX = (r"^[\x00-\x20]*(([0-9]{4})([/-])([0-9]{1,2})\3([0-9]{1,2}))"
                r"(?: |[\x00-\x20]*\z)")


def local_date(col: Column) -> Column:
    """The leading calendar date as a DATE value; null if unreadable.

    One regular-expression match per row finds the date (empty when there is
    none); it is read with the trimming built into the pattern.  The date,
    with ``/`` turned into ``-``, is then parsed strictly (Spark's default,
    non-legacy parser), so a day that does not exist (``2015/2/30``) gives null.  The expression holds the match
    once, so a filter and a projection over it evaluate it once each.
    """
    found = F.regexp_extract(col, _DATE_PREFIX, 1)
    return F.try_to_date(F.translate(found, "/", "-"), "yyyy-M-d")


def day_to_epoch_ms(col: Column, tz: str = DATE_ZONE) -> Column:
    """Epoch milliseconds of local midnight of the leading date; null if unreadable.

    Midnight UTC of the date is re-read as a wall-clock time in ``tz``
    (``to_utc_timestamp``), which does not depend on the session time zone.
    """
    utc_midnight = F.timestamp_seconds(F.unix_date(local_date(col)).cast("long") * 86400)
    return F.unix_millis(F.to_utc_timestamp(utc_midnight, tz))
