"""SQL expressions that parse FHIR date and dateTime strings.

Spark's cast alone is too lenient: it accepts other formats, and discards both the precision and the
original UTC offset. Each function takes and returns SQL strings. Valid values are ASCII, so lengths
are measured in bytes, which avoids scanning the string.
"""

from cohortflow.functions.moments import DAY, HOUR, MINUTE

_OFFSET_PATTERN = r"Z|[+-](?:0\d|1[0-3]):[0-5]\d|[+-]14:00"
_FULL_PRECISION_PATTERN = (
    rf"-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?+(?:{_OFFSET_PATTERN}|)"
)
_PARTIAL_DATE_PATTERN = r"(?:-\d\d){0,2}"
_DATETIME_PATTERN = (
    rf"^(?!0000)\d\d\d\d(?:{_FULL_PRECISION_PATTERN}|{_PARTIAL_DATE_PATTERN})\z"
)

_DAYS_FROM_YEAR_1_TO_1970 = 719_162


def local_start(text: str) -> str:
    """Parse a string to its earliest local timestamp, ignoring the offset; null if invalid."""
    without_offset = (
        f"left({text}, octet_length({text}) - IF({_has_numeric_offset(text)}, 6, 0))"
    )
    local_ts = f"try_cast(trim(TRAILING 'Z' FROM {without_offset}) AS TIMESTAMP_NTZ)"
    return f"IF({text} RLIKE r'{_DATETIME_PATTERN}', {local_ts}, NULL)"


def offset_minutes(text: str) -> str:
    """Extract a valid string's offset in minutes east of UTC, or 0 if it has none."""
    hours = f"try_cast(substr({text}, -6, 3) AS INT)"
    minutes = f"try_cast(overlay(substr({text}, -6) PLACING '' FROM 2 FOR 3) AS INT)"
    return f"IF({_has_numeric_offset(text)}, {hours} * 60 + {minutes}, 0)"


def epoch_millis(local_ts: str) -> str:
    """Convert a local timestamp to epoch milliseconds.

    Counting from year 1 keeps the dividend non-negative, so integer division always rounds down.
    """
    since_year_1 = (
        f"({local_ts} - TIMESTAMP_NTZ '0001-01-01') div INTERVAL 1 MILLISECOND"
    )
    return f"({since_year_1} - {_DAYS_FROM_YEAR_1_TO_1970 * DAY})"


def precision_range_millis(text: str, local_ts: str) -> str:
    """Return the milliseconds between a valid string's earliest and latest possible instants."""
    days = f"datediff(add_months({local_ts}, IF(octet_length({text}) = 4, 12, 1)), {local_ts})"
    return (
        f"CASE WHEN octet_length({text}) > 10 THEN 0L"
        f" WHEN octet_length({text}) = 10 THEN {DAY - 1}L"
        f" ELSE {days} * {DAY}L - 1 END"
    )


def classify_time_format(text: str, parsed: str) -> str:
    """Classify a time string as missing, unreadable, year, month, day, local or zoned."""
    return f"""CASE
        WHEN {text} IS NULL THEN 'missing'
        WHEN {parsed} IS NULL THEN 'unreadable'
        WHEN octet_length({text}) = 4 THEN 'year'
        WHEN octet_length({text}) = 7 THEN 'month'
        WHEN octet_length({text}) = 10 THEN 'day'
        WHEN endswith({text}, 'Z') OR {_has_numeric_offset(text)} THEN 'zoned'
        ELSE 'local'
    END"""


def format_utc(millis: str) -> str:
    """Format epoch milliseconds as 2019-01-01T00:00:00.000Z, regardless of session time zone."""
    ms_of_day = f"pmod({millis}, {DAY})"
    date_part = f"string(date_from_unix_date(int(({millis} - {ms_of_day}) div {DAY})))"
    time_parts = f"{ms_of_day} div {HOUR}, {ms_of_day} div {MINUTE} % 60, {ms_of_day} div 1000 % 60, {ms_of_day} % 1000"
    return f"format_string('%sT%02d:%02d:%02d.%03dZ', {date_part}, {time_parts})"


def _has_numeric_offset(text: str) -> str:
    return f"contains(substr({text}, 20), ':')"
