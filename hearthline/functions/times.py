"""UTC date and time arithmetic, computed on epoch seconds to be independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthline.functions.text import first_match

MINUTE_S = 60
HOUR_S = 3_600
DAY_S = 86_400
SECOND_US = 1_000_000
DAY_US = DAY_S * SECOND_US


def period_number(timestamp: Column, period_s: int) -> Column:
    """Return the index of the ``period_s``-second period containing the timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / period_s)


def utc_hour(timestamp: Column) -> Column:
    return F.timestamp_seconds(period_number(timestamp, HOUR_S) * HOUR_S)


def utc_day(timestamp: Column) -> Column:
    return F.date_from_unix_date(period_number(timestamp, DAY_S).cast("int"))


def utc_week(timestamp: Column) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return F.trunc(utc_day(timestamp), "week")


def micros_between(start: Column, end: Column) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def whole_days_between(start: Column, end: Column) -> Column:
    """Count the complete 24-hour periods from ``start`` to ``end``."""
    return F.call_function("div", micros_between(start, end), F.lit(DAY_US)).cast("int")


def parse_leading_date(text: Column) -> Column:
    """Parse a leading ISO date such as 2019-03-07, or return null if it is missing or invalid."""
    return first_match(text, r"\A((?!0000)\d{4}-\d\d-\d\d)").try_cast("date")


def age_on(as_of_date: Column, birth_date: Column) -> Column:
    """Return the age in completed years on the given date."""
    before_birthday = F.month(as_of_date) * 100 + F.day(as_of_date) < F.month(
        birth_date
    ) * 100 + F.day(birth_date)
    return F.year(as_of_date) - F.year(birth_date) - before_birthday.cast("int")


def snapshot_name(finished_at: Column) -> Column:
    """Build a run's snapshot name, such as ``listings_data_05-10-2024_18-04-09``."""
    day = utc_day(finished_at)
    return F.format_string(
        "listings_data_%02d-%02d-%04d_%02d-%02d-%02d",
        F.day(day),
        F.month(day),
        F.year(day),
        F.pmod(period_number(finished_at, HOUR_S), F.lit(24)),
        F.pmod(period_number(finished_at, MINUTE_S), F.lit(60)),
        F.pmod(F.unix_seconds(finished_at), F.lit(60)),
    )


def snapshot_time(file_name: Column) -> Column:
    """Parse the timestamp in a snapshot's file name, or return null if it is missing or invalid."""
    timestamp_str = first_match(
        file_name, r"(\d\d-\d\d-(?!0000)\d{4}_\d\d-\d\d-\d\d)\.json\z"
    )
    return F.try_to_timestamp(
        F.concat(timestamp_str, F.lit("Z")), F.lit("dd-MM-yyyy_HH-mm-ssX")
    )
