"""Times of uncertain precision, and the three-valued tests on them.

A clinical time may be as coarse as a year, so it is held as the first and last millisecond it can
stand for. A test is true if it holds for all of them, false if it holds for none, and null
otherwise. Instants are epoch milliseconds, which keeps results independent of the session's time
zone.

The classes here name columns and build expressions; they hold no data::

    visit = Span.column("visit")
    encounters.where(CALENDAR_2019.days.contains(visit.days))
"""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Stands in for the missing side of a period. It lies beyond the years 1 to 9999 in either
# direction, so ordinary comparisons treat it as "before, or after, every time".
UNBOUNDED = 3_125_000 * DAY

_EPOCH = date(1970, 1, 1)


def _three_valued_boolean(always: str, never: str) -> Column:
    # Unlike a CASE, this form is reduced to `always` wherever only true matters, as in a filter.
    return F.expr(f"({always}) OR (NULL AND NOT ({never}))")


def _to_uncertain(value: Uncertain | int) -> Uncertain:
    return (
        value if isinstance(value, Uncertain) else Uncertain(f"{value}L", f"{value}L")
    )


@dataclass(frozen=True)
class Uncertain:
    """A whole number known only to lie from `lo` to `hi`, both SQL expressions."""

    lo: str
    hi: str

    def __le__(self, other: Uncertain | int) -> Column:
        other = _to_uncertain(other)
        return _three_valued_boolean(
            f"{self.hi} <= {other.lo}", f"{self.lo} > {other.hi}"
        )

    def __lt__(self, other: Uncertain | int) -> Column:
        other = _to_uncertain(other)
        return _three_valued_boolean(
            f"{self.hi} < {other.lo}", f"{self.lo} >= {other.hi}"
        )

    def __ge__(self, other: Uncertain | int) -> Column:
        return Uncertain.__le__(_to_uncertain(other), self)

    def __gt__(self, other: Uncertain | int) -> Column:
        return Uncertain.__lt__(_to_uncertain(other), self)

    def between(self, low: Uncertain | int, high: Uncertain | int) -> Column:
        """Whether the value lies from `low` to `high`, both included."""
        return Span(_to_uncertain(low), _to_uncertain(high)).contains(self)

    @property
    def least(self) -> Column:
        return F.expr(self.lo)

    @property
    def greatest(self) -> Column:
        return F.expr(self.hi)

    @property
    def value(self) -> Column:
        """The number itself; null unless it is known exactly and bounded."""
        return F.expr(
            f"IF({self.lo} = {self.hi} AND abs({self.lo}) < {UNBOUNDED}, {self.lo}, NULL)"
        )


@dataclass(frozen=True)
class Moment(Uncertain):
    """A time: its earliest and latest instant, and the offset it was written in (minutes east)."""

    offset: str = "0"

    @classmethod
    def column(cls, name: str) -> Moment:
        """The moment in a struct column made by `operators.times.with_moment`."""
        return cls(f"{name}.lo", f"{name}.hi", f"{name}.offset")

    @classmethod
    def at(cls, millis: str) -> Moment:
        """An exact instant in UTC, given as a SQL expression of epoch milliseconds."""
        return cls(f"({millis})", f"({millis})")

    @classmethod
    def of_timestamp(cls, timestamp: str) -> Moment:
        return cls.at(f"unix_millis({timestamp})")

    @property
    def earliest(self) -> Column:
        """The earliest instant as a timestamp; null if unbounded."""
        return _to_timestamp(self.lo)

    @property
    def latest(self) -> Column:
        """The latest instant as a timestamp; null if unbounded."""
        return _to_timestamp(self.hi)

    @property
    def day(self) -> Uncertain:
        """The date as it was written, whatever the offset, in days since 1970-01-01."""
        return Uncertain(self._day_of(self.lo), self._day_of(self.hi))

    @property
    def date(self) -> Column:
        """The date as it was written; null unless the time names a day."""
        return F.expr(f"date_from_unix_date({self._named_day})")

    @property
    def midnight(self) -> Moment:
        """00:00 of the time's day in its own offset; null unless the time names a day."""
        instant = f"({self._named_day} * {DAY} - {self.offset} * {MINUTE})"
        return Moment(instant, instant, self.offset)

    def plus(self, millis: int) -> Moment:
        """The time a fixed duration later, or earlier if negative. Unbounded stays unbounded."""
        return self._moved(str(millis), str(millis))

    def plus_months(self, months: int) -> Moment:
        """The same clock time some calendar months on; a missing day becomes the month's last."""

        def distance(day: str) -> str:
            return f"(unix_date(add_months(date_from_unix_date({day}), {months})) - {day}) * {DAY}"

        return self._moved(distance(self.day.lo), distance(self.day.hi))

    def plus_years(self, years: int) -> Moment:
        return self.plus_months(12 * years)

    def in_years_before(
        self, years: int, anchor: Moment, inclusive: bool = False
    ) -> Column:
        """Whether the time is at most `years` before `anchor`, which counts only if `inclusive`."""
        return self.between(
            anchor.plus_years(-years), anchor if inclusive else anchor.plus(-1)
        )

    def _moved(self, lo_by: str, hi_by: str) -> Moment:
        lo, hi = (
            f"({instant} + IF(abs({instant}) < {UNBOUNDED}, {distance}, 0))"
            for instant, distance in ((self.lo, lo_by), (self.hi, hi_by))
        )
        return Moment(lo, hi, self.offset)

    def _day_of(self, instant: str) -> str:
        return f"floor(({instant} + {self.offset} * {MINUTE}) / {DAY})"

    @property
    def _named_day(self) -> str:
        names_day = f"{self.hi} - {self.lo} < {DAY} AND abs({self.lo}) < {UNBOUNDED}"
        return f"IF({names_day}, {self._day_of(self.lo)}, NULL)"


class Instant(Moment):
    """An exact UTC instant that is known in advance, so arithmetic on it stays out of the plan."""

    def __init__(self, millis: int):
        super().__init__(f"{millis}L", f"{millis}L")
        self.millis = millis

    @classmethod
    def start_of(cls, day: date) -> Instant:
        return cls((day - _EPOCH).days * DAY)

    @property
    def day(self) -> Uncertain:
        return _to_uncertain(self.millis // DAY)

    def plus(self, millis: int) -> Instant:
        return Instant(self.millis + millis)

    def plus_months(self, months: int) -> Instant:
        days, clock = divmod(self.millis, DAY)
        today = _EPOCH + timedelta(days=days)
        year, month = divmod(today.year * 12 + today.month - 1 + months, 12)
        moved = date(year, month + 1, min(today.day, monthrange(year, month + 1)[1]))
        return Instant.start_of(moved).plus(clock)


def _to_timestamp(instant: str) -> Column:
    return F.expr(
        f"IF(abs({instant}) < {UNBOUNDED}, timestamp_millis({instant}), NULL)"
    )


@dataclass(frozen=True)
class Span:
    """An interval that includes both bounds: two moments, or two day numbers after `days`."""

    start: Moment | Uncertain
    end: Moment | Uncertain

    @staticmethod
    def column(name: str) -> Span:
        """The span in a struct column made by `with_period` or `with_interval`."""
        return Span(Moment.column(f"{name}.start"), Moment.column(f"{name}.end"))

    @staticmethod
    def of(value: Span | Uncertain) -> Span:
        """A span as it is; a lone time as the span from itself to itself."""
        return value if isinstance(value, Span) else Span(value, value)

    @property
    def days(self) -> Span:
        """The same interval in calendar days, for tests that ignore clock times and offsets."""
        return Span(self.start.day, self.end.day)

    def contains(self, inner: Span | Uncertain) -> Column:
        inner = Span.of(inner)
        return _three_valued_boolean(
            f"{self.start.hi} <= {inner.start.lo} AND {inner.end.hi} <= {self.end.lo}",
            f"{self.start.lo} > {inner.start.hi} OR {inner.end.lo} > {self.end.hi}",
        )

    def overlaps(self, other: Span) -> Column:
        """Whether the two intervals share an instant."""
        return _three_valued_boolean(
            f"{self.start.hi} <= {other.end.lo} AND {other.start.hi} <= {self.end.lo}",
            f"{self.start.lo} > {other.end.hi} OR {other.start.lo} > {self.end.hi}",
        )

    def clipped_to(self, limits: Span) -> Column:
        """The shared part as `struct<start, end>` of instants; null unless the two overlap."""
        shared = F.expr(
            f"named_struct('start', greatest({self.start.lo}, {limits.start.lo}),"
            f" 'end', least({self.end.hi}, {limits.end.hi}))"
        )
        return F.when(self.overlaps(limits), shared)

    @property
    def length_days(self) -> Column:
        """Midnights crossed, not 24-hour periods; null unless both bounds name a day."""
        return F.datediff(self.end.date, self.start.date)

    def timestamps(self, start: str = "start_at", end: str = "end_at") -> list[Column]:
        """The outer bounds as two named timestamp columns, null where unbounded."""
        return [self.start.earliest.alias(start), self.end.latest.alias(end)]


def through_next_day(first: Moment, last: Moment) -> Span:
    """From the midnight that begins `first`'s day to the end of the day after `last`'s."""
    return Span(first.midnight, last.midnight.plus(2 * DAY - 1))


def day_of_or_day_after(time: Moment) -> Span:
    """The time's day and the next, open at both ends: the first midnight is left out."""
    both_days = through_next_day(time, time)
    return Span(both_days.start.plus(1), both_days.end)


@dataclass(frozen=True)
class MeasurementPeriod(Span):
    """The whole UTC days over which a measure is evaluated."""

    first_day: date
    last_day: date

    @classmethod
    def of_days(cls, first_day: date, last_day: date) -> MeasurementPeriod:
        if first_day > last_day:
            raise ValueError(
                f"the period starts on {first_day}, after its last day {last_day}"
            )
        end = Instant.start_of(last_day).plus(DAY - 1)
        return cls(Instant.start_of(first_day), end, first_day, last_day)

    @classmethod
    def of_year(cls, year: int) -> MeasurementPeriod:
        return cls.of_days(date(year, 1, 1), date(year, 12, 31))

    def starting_earlier(self, days: int | None = None) -> MeasurementPeriod:
        """The period with so many days before it, or with all time before it."""
        first = 1 if days is None else max(self.first_day.toordinal() - days, 1)
        return MeasurementPeriod.of_days(date.fromordinal(first), self.last_day)

    def may_hold(self, text: str) -> Column:
        """A loose test on time text that every time inside the period passes, in any offset.

        Put it beside the exact test. It needs no parsing and reaches the scan, which can then skip
        the row groups of other years.
        """
        after = date.fromordinal(
            min(self.last_day.toordinal() + 2, date.max.toordinal())
        )
        if self.first_day == date.min:
            return F.expr(f"{text} < '{after}'")
        return F.expr(
            f"{text} >= '{self.first_day - timedelta(days=1)}' AND {text} < '{after}'"
        )

    def __str__(self) -> str:
        return f"{self.first_day}_{self.last_day}"


CALENDAR_2019 = MeasurementPeriod.of_year(2019)
