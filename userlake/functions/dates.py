"""ISO 8601 parsing and date arithmetic in UTC."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_ISO_MINUTE_PATTERN = rf"{ISO_DATE}[T ]\d\d:\d\d"
_ISO_SECOND_PATTERN = rf"{_ISO_MINUTE_PATTERN}:\d\d(?:\.\d+)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_ISO_MINUTE_LENGTH = len("yyyy-MM-ddTHH:mm")


def parse_timestamp(text: Column, strict: bool = False) -> Column:
    """Parse an ISO 8601 date or date-time, assuming UTC if it has no offset.

    Invalid input returns null; with ``strict``, it fails the job unless it is null or blank. The format
    is validated first because a plain cast also accepts year-only and time-only strings, resolving the
    latter against the current date.
    """
    trimmed = F.btrim(text, F.lit(" \t\r\n"))

    def matches_pattern(pattern: str) -> Column:
        return trimmed.rlike(rf"^{pattern}\z")

    # A time zone suffix makes the cast several times slower, so omit it when the session is already in UTC.
    utc_suffix = F.when(F.current_timezone().isin("UTC", "Etc/UTC"), "").otherwise("Z")
    normalized = (
        F.when(matches_pattern(_ISO_SECOND_PATTERN), F.concat(trimmed, utc_suffix))
        .when(
            matches_pattern(ISO_DATE), F.concat(trimmed, F.lit("T00:00:00"), utc_suffix)
        )
        .when(matches_pattern(_ISO_SECOND_PATTERN + _UTC_OFFSET_PATTERN), trimmed)
        .when(
            matches_pattern(_ISO_MINUTE_PATTERN),
            F.concat(trimmed, F.lit(":00"), utc_suffix),
        )
        .when(
            matches_pattern(_ISO_MINUTE_PATTERN + _UTC_OFFSET_PATTERN),
            F.overlay(trimmed, F.lit(":00"), _ISO_MINUTE_LENGTH + 1, 0),
        )
    )
    timestamp = normalized.try_cast("timestamp")
    if not strict:
        return timestamp
    error_message = F.concat(F.lit("not an ISO 8601 date or date-time: "), text)
    return F.coalesce(timestamp, F.when(trimmed != "", F.raise_error(error_message)))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column) -> Column:
    """Truncate a timestamp to the first day of its month in UTC."""
    return F.trunc(utc_date(timestamp), "month")


def parse_utc_date(text: Column) -> Column:
    """Parse an ISO 8601 string to a UTC date, returning null if it is invalid."""
    return utc_date(parse_timestamp(text))


def year_month(date_col: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(date_col, "yyyy-MM")


def signup_date_parts(signup_day: Column) -> dict[str, Column]:
    """Return the sign-up year, month and day, keyed by their silver column names."""
    return {
        "ano_cadastro": F.year(signup_day),
        "mes_cadastro": F.month(signup_day),
        "dia_cadastro": F.day(signup_day),
    }


def tenure_days(signup_day: Column, as_of: date | None = None) -> Column:
    """Count calendar days from sign-up to ``as_of`` (default: today in UTC); negative for later sign-ups."""
    return F.datediff(
        F.lit(as_of) if as_of else utc_date(F.current_timestamp()), signup_day
    )


def format_epoch_seconds(seconds: Column) -> Column:
    """Format Unix epoch seconds as ``yyyy-MM-ddTHH:mm:ss`` in UTC."""
    timestamp_ntz = F.timestamp_add(
        "SECOND", seconds, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    return F.replace(timestamp_ntz.cast("string"), F.lit(" "), F.lit("T"))
