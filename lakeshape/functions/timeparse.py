"""Turning event time text into timestamps, epoch seconds and day labels.

Event producers write ``created`` several ways.  Accepted forms:

* ISO-8601 ``YYYY-MM-DD`` then ``T`` or a space then ``hh:mm:ss``, an optional
  fraction and an optional ``Z`` or ``+hh:mm``/``-hh:mm`` offset (no offset
  means UTC);
* 1 to 11 digits: epoch seconds;
* 12 or 13 digits: epoch milliseconds.

Anything else (junk, impossible dates, empty text, null) gives null, never an
error, so one bad line cannot fail a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time as accepted for event times: date, 'T' or space, time, optional
# fraction, then an offset or nothing.  Years with a sign (before 0 or after 9999) come without
# fraction and offset.
_DATETIME = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?"
_SIGNED_DATETIME = r"(?:\+\d{5,6}|-(?!0+-)\d{4,6})-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"
ISO_WITH_OFFSET = "^" + _DATETIME + r"(?:Z|[+-]\d{2}:\d{2})\z"
ISO_WITHOUT_OFFSET = "^(?:" + _DATETIME + "|" + _SIGNED_DATETIME + r")\z"
EPOCH_SECONDS_TEXT = r"^\d{1,11}\z"
EPOCH_MILLIS_TEXT = r"^\d{12,13}\z"
DAY_LABEL_FORMAT = "yyyy MM dd"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _iso_time(text: Column) -> Column:
    """The instant of an ISO date-time, microseconds kept, or null.

    A plain cast reads more forms than are accepted, and takes text without an offset as
    local time, so only matching text reaches it, and always with an offset.
    """
    utc = F.when(text.rlike(ISO_WITH_OFFSET), text).when(text.rlike(ISO_WITHOUT_OFFSET), F.concat(text, F.lit("Z")))
    return utc.try_cast("timestamp")


def parse_event_time(c) -> Column:
    """``created`` text as a TIMESTAMP (microseconds kept), or null."""
    text = _as_col(c)
    return (
        F.when(text.rlike(EPOCH_SECONDS_TEXT), F.timestamp_seconds(text.cast("bigint")))
        .when(text.rlike(EPOCH_MILLIS_TEXT), F.timestamp_millis(text.cast("bigint")))
        .otherwise(_iso_time(text))
    )


def parse_iso_time(c) -> Column:
    """ISO-8601 date-time text (as accepted for events) as a TIMESTAMP, or null."""
    return _iso_time(_as_col(c))


# A mail date such as 'Sat, 03 Feb 2024 20:07:08 +0000'; the weekday is not checked.
MAIL_DATETIME = r"^[A-Za-z]{3}, (\d{1,2} [A-Za-z]{3} \d{4} \d{2}:\d{2}:\d{2} [+-]\d{4})\z"


def parse_mail_time(c) -> Column:
    """Text like ``Sat, 03 Feb 2024 20:07:08 +0000`` (any offset) as a TIMESTAMP, or null."""
    stamp = F.regexp_extract(_as_col(c), MAIL_DATETIME, 1)
    return F.try_to_timestamp(F.when(stamp != "", stamp), F.lit("d MMM yyyy HH:mm:ss xx"))


def epoch_seconds_of_text(c) -> Column:
    """``created`` text as whole epoch seconds (BIGINT), fraction dropped, or null."""
    text = _as_col(c)
    return (
        F.when(text.rlike(EPOCH_SECONDS_TEXT), text.cast("bigint"))
        .when(text.rlike(EPOCH_MILLIS_TEXT), _exact_div(text.cast("bigint"), 1000))
        .otherwise(F.unix_seconds(_iso_time(text)))
    )


def _exact_div(x: Column, n: int) -> Column:
    """Floor division of a BIGINT column by a positive constant, without doubles."""
    return ((x - F.pmod(x, F.lit(n))) / F.lit(n)).cast("bigint")


def floor_epoch_seconds(ts) -> Column:
    """Whole seconds from 1970-01-01T00:00:00Z, rounding toward the earlier second."""
    return _exact_div(F.unix_micros(_as_col(ts)), 1_000_000)


def epoch_day(seconds) -> Column:
    """The UTC calendar DATE of epoch seconds, independent of the session time zone."""
    s = _as_col(seconds)
    return F.date_from_unix_date(_exact_div(s, 86400).cast("int"))


def day_label(seconds) -> Column:
    """Epoch seconds as a ``yyyy MM dd`` UTC day label; null stays null."""
    return F.date_format(epoch_day(seconds), DAY_LABEL_FORMAT)
