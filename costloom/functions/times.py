"""Date and TIMESTAMP_NTZ helpers, all independent of the session time zone."""

from datetime import date, datetime

from costloom.functions.sql import quoted

# Accepted sheet date formats, followed by a space or the end of the string: yyyy-M-d, yyyy/M/d and yyyyMMdd.
_SEPARATED_DATE_PATTERN = r"^(?!0000)(\d{4}([-/])\d\d?\2\d\d?)(?: |\z)"
_COMPACT_DATE_PATTERN = r"^(?!0000)(\d{8})(?: |\z)"
_COMPACT_DATE_PARTS_PATTERN = r"(\d{4})(\d\d)(\d\d)"

_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def date_literal(day: date) -> str:
    return f"DATE '{day.isoformat()}'"


def timestamp_literal(timestamp: datetime) -> str:
    return f"TIMESTAMP_NTZ '{timestamp.replace(tzinfo=None).isoformat()}'"


def day_start(day: date) -> str:
    return f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'"


def parse_date(text: str) -> str:
    """Parse the leading date in manually entered text, returning null for malformed or invalid dates."""
    separated = f"replace(regexp_extract({text}, {quoted(_SEPARATED_DATE_PATTERN)}, 1), '/', '-')"
    digits = f"regexp_extract({text}, {quoted(_COMPACT_DATE_PATTERN)}, 1)"
    compact = (
        f"regexp_replace({digits}, {quoted(_COMPACT_DATE_PARTS_PATTERN)}, '$1-$2-$3')"
    )
    return f"coalesce(try_cast({separated} AS date), try_cast({compact} AS date))"


def to_whole_seconds(milliseconds: str) -> str:
    """Convert milliseconds to seconds, truncating toward zero."""
    return f"({milliseconds} div 1000)"


def seconds_between(start: str, end: str) -> str:
    """Return the seconds from `start` to `end`, truncating both to milliseconds first."""
    start_seconds, end_seconds = (
        f"floor(cast({timestamp} - {_ORIGIN} AS decimal(20,6)), 3)"
        for timestamp in (start, end)
    )
    return f"cast({end_seconds} - {start_seconds} AS decimal(20,3))"


def time_bucket_index(
    timestamp: str, bucket_seconds: int, offset_seconds: int = 0
) -> str:
    """Return the index of the fixed-width time bucket containing the timestamp plus `offset_seconds`."""
    return f"((cast({timestamp} - {_ORIGIN} AS bigint) + {offset_seconds}) div {bucket_seconds})"


def time_bucket_start(timestamp: str, bucket_seconds: int) -> str:
    """Return the start of the fixed-width time bucket containing the timestamp."""
    return f"({_ORIGIN} + cast({time_bucket_index(timestamp, bucket_seconds)} * {bucket_seconds} AS INTERVAL SECOND))"


def format_timestamp_millis(timestamp: str) -> str:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss.SSS, truncating to milliseconds.

    Avoids `date_format`, which converts through the session time zone and shifts times that fall in a DST gap.
    """
    text = f"cast({timestamp} AS string)"
    return f"concat(split_part({text}, '.', 1), '.', rpad(split_part({text}, '.', 2), 3, '0'))"


def format_timestamp_unpadded(timestamp: str) -> str:
    """Format a timestamp as yyyy/M/d H:m:s, the format the cost update uses for sheet dates."""
    date_parts = f"year({timestamp}), '/', month({timestamp}), '/', day({timestamp})"
    time_parts = (
        f"hour({timestamp}), ':', minute({timestamp}), ':', second({timestamp})"
    )
    return f"concat({date_parts}, ' ', {time_parts})"
