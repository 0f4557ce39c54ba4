"""Plain-Python helpers for FHIR times, periods, ages and coded concepts."""

import calendar
import math
import re
from datetime import UTC, date, datetime, timedelta
from typing import NamedTuple

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
CODE_SYSTEM_PREFIX = "http://terms.example/cs/"
VALUESET_PREFIX = "http://terms.example/vs/"

_TIME_PATTERN = re.compile(
    r"(\d{4})(?:-(\d\d)(?:-(\d\d)(?:T(\d\d):(\d\d):(\d\d)(?:\.(\d+))?(Z|[+-]\d\d:\d\d)?)?)?)?",
    re.ASCII,
)


class Time(NamedTuple):
    lo: float
    hi: float
    first_day: date
    last_day: date
    offset: int = 0
    form: str = "zoned"

    @property
    def full(self):
        return self.form in ("local", "zoned")

    @property
    def day(self):
        return self.first_day if self.full or self.form == "day" else None


class Period(NamedTuple):
    start: Time
    end: Time

    @property
    def length(self):
        return (
            (self.end.day - self.start.day).days
            if self.start.day and self.end.day
            else None
        )


UNBOUNDED_START = Time(-math.inf, -math.inf, date.min, date.min, form="unbounded")
UNBOUNDED_END = Time(math.inf, math.inf, date.max, date.max, form="unbounded")


def midnight(day):
    return (day - EPOCH.date()).days * DAY_MS


def millis_to_timestamp(millis):
    if millis is None or math.isinf(millis):
        return None
    return EPOCH + timedelta(milliseconds=millis)


def earliest(time):
    return millis_to_timestamp(time.lo) if time else None


def get_period_bounds(period):
    return (
        (millis_to_timestamp(period.start.lo), millis_to_timestamp(period.end.hi))
        if period
        else (None, None)
    )


def add_months(day, months):
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def parse_time(text):
    match = _TIME_PATTERN.fullmatch(text or "")
    if not match:
        return None
    year, month, day, hour, minute, second = (
        part and int(part) for part in match.groups()[:6]
    )
    fraction, zone = match.groups()[6:]
    try:
        if month is None:
            first_day, last_day, precision = (
                date(year, 1, 1),
                date(year, 12, 31),
                "year",
            )
        elif day is None:
            first_day, precision = date(year, month, 1), "month"
            last_day = first_day.replace(day=calendar.monthrange(year, month)[1])
        else:
            first_day = last_day = date(year, month, day)
            precision = "day"
        if hour is None:
            return Time(
                midnight(first_day),
                midnight(last_day) + DAY_MS - 1,
                first_day,
                last_day,
                0,
                precision,
            )
        datetime(year, month, day, hour, minute, second)
    except ValueError:
        return None
    offset = 0
    if zone and zone != "Z":
        offset = (int(zone[1:3]) * 60 + int(zone[4:])) * (-1 if zone[0] == "-" else 1)
        if abs(offset) > 840 or int(zone[4:]) > 59:
            return None
    millis = int(((fraction or "") + "000")[:3])
    instant = (
        midnight(first_day)
        + ((hour * 60 + minute - offset) * 60 + second) * 1000
        + millis
    )
    return Time(
        instant, instant, first_day, last_day, offset, "zoned" if zone else "local"
    )


def parse_period(raw_period):
    start, end = (
        parse_time((raw_period or {}).get(bound)) for bound in ("start", "end")
    )
    if not (start or end) or (start and end and start.lo > end.hi):
        return None
    return Period(start or UNBOUNDED_START, end or UNBOUNDED_END)


def resolve_choice(resource, choice):
    """Return the type and value of a choice element's first non-null alternative."""
    value_types = "date_time period instant timing age range string boolean".split()
    if choice == "value":
        value_types = ["quantity", "concept", "string", "boolean"]
    candidates = (
        (value_type, resource.get(f"{choice}_{value_type}"))
        for value_type in value_types
    )
    return next(
        ((value_type, value) for value_type, value in candidates if value is not None),
        ("none", None),
    )


def parse_interval(resource, choice, birth=None):
    value_type, value = resolve_choice(resource, choice)
    if value_type in ("date_time", "instant"):
        return parse_period({"start": value, "end": value})
    if value_type == "period":
        return parse_period(value)
    if value_type not in ("age", "range") or not (birth and birth.day):
        return None
    min_age, max_age = (
        (value, value) if value_type == "age" else (value["low"], value["high"])
    )
    try:
        first_day = _get_date_at_age(birth.day, min_age)
        last_day = add_months(_get_date_at_age(birth.day, max_age), 12) - timedelta(
            days=1
        )
    except (ValueError, OverflowError):
        return None
    start = midnight(first_day)
    end = midnight(last_day) + DAY_MS - 1
    if start > end:
        return None
    return Period(
        Time(start, start, first_day, first_day), Time(end, end, last_day, last_day)
    )


def _get_date_at_age(birth_date, age):
    if not age or age["value"] is None or age["value"] < 0:
        raise ValueError("no usable age")
    count = int(age["value"])
    match age["unit"]:
        case "a" | "year" | "years":
            return add_months(birth_date, 12 * count)
        case "mo" | "month" | "months":
            return add_months(birth_date, count)
        case "wk" | "week" | "weeks":
            return birth_date + timedelta(weeks=count)
        case "d" | "day" | "days":
            return birth_date + timedelta(days=count)
    raise ValueError("not a calendar unit")


def get_possible_ages(birth, time):
    def get_age_in_years(birth_date, day):
        return (
            day.year
            - birth_date.year
            - ((day.month, day.day) < (birth_date.month, birth_date.day))
        )

    if not (birth and time):
        return []
    return range(
        get_age_in_years(birth.last_day, time.first_day),
        get_age_in_years(birth.first_day, time.last_day) + 1,
    )


def is_age_in_range(birth, time, min_age, max_age=math.inf):
    """Return True if all possible ages are in range, False if none are, or None if uncertain."""
    results = {min_age <= age <= max_age for age in get_possible_ages(birth, time)}
    return results.pop() if len(results) == 1 else None


def all_of(*conditions):
    return False if False in conditions else None if None in conditions else True


def any_of(*conditions):
    return True if True in conditions else None if None in conditions else False


class MeasurementPeriod(NamedTuple):
    """A measurement period with inclusive start and end dates."""

    first: date
    last: date

    @property
    def start(self):
        return midnight(self.first)

    @property
    def end(self):
        return midnight(self.last) + DAY_MS - 1

    @property
    def opening(self):
        return Time(self.start, self.start, self.first, self.first)

    def has_day(self, time):
        return (
            bool(time) and self.first <= time.first_day and time.last_day <= self.last
        )

    def has_instant(self, time):
        return bool(time) and self.start <= time.lo and time.hi <= self.end

    def overlaps(self, period):
        return (
            bool(period) and period.start.hi <= self.end and period.end.lo >= self.start
        )

    def looks_back_on(self, time, years):
        lookback_start = midnight(add_months(self.last, -12 * years)) + DAY_MS - 1
        return lookback_start <= time.lo and time.hi < self.end


def calendar_year(year):
    return MeasurementPeriod(date(year, 1, 1), date(year, 12, 31))


def codings(concept):
    """Return the (system, code) pairs of a concept or a list of concepts."""
    if isinstance(concept, list):
        return [pair for item in concept for pair in codings(item)]
    return [
        (c.get("system"), c.get("code")) for c in entries((concept or {}).get("coding"))
    ]


def get_first_coding(concept):
    return (codings(concept) or [(None, None)])[0]


def has(concept, system, *codes):
    return any(
        (CODE_SYSTEM_PREFIX + system, code) in codings(concept) for code in codes
    )


def entries(items):
    return [item or {} for item in items or []]


def tail(reference):
    return None if reference is None else reference.rpartition("/")[2]
