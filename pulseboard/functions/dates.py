"""Date and time parsing.

Both parsers are strict: a value that is not exactly in the expected form gives
null instead of a guess, and nothing throws under ANSI mode (``try_`` forms).
Day and hour buckets are computed from epoch seconds, so they are UTC whatever the
session time zone is.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# month/day/four-digit year; month and day may carry a leading zero.
_ORDER_DATE_FORM = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"

# 'EEE MMM dd HH:mm:ss Z yyyy', e.g. 'Fri Sep 15 04:09:27 +0000 2017'. The weekday
# must be an English abbreviation but is not checked against the date.
_TWEET_TIME_FORM = (
    r"^(?i:mon|tue|wed|thu|fri|sat|sun) [A-Za-z]{3} [0-9]{2} "
    r"[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}$"
)


def parse_order_date(c: Column) -> Column:
    """Order date text (M/d/yyyy) -> date; null unless the whole value is a real date."""
    return F.when(c.rlike(_ORDER_DATE_FORM), F.try_to_date(c, "M/d/yyyy"))


def parse_tweet_timestamp(c: Column) -> Column:
    """Tweet creation time -> timestamp (an instant), honouring the numeric offset.

    Spark's parser rejects the weekday field, so it is validated by the shape check
    and cut off before parsing.
    """
    return F.when(
        c.rlike(_TWEET_TIME_FORM),
        F.try_to_timestamp(F.substring(c, 5, 64), F.lit("MMM dd HH:mm:ss Z yyyy")),
    )


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def month_start(d: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(d, "month")
