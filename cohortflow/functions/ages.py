"""Expressions for calendar ages and the date on which an age is reached."""

from cohortflow.functions.moments import Moment, Uncertain

TODAY = Moment.of_timestamp("current_timestamp()")

# Exceeds the number of days from year 1 to year 9999, so a larger age is invalid in any unit.
_MAX_AGE_VALUE = 4_000_000


def age_in_days(birth: Moment, on: Moment = TODAY) -> Uncertain:
    """Return the number of days between the two local dates."""
    return Uncertain(
        f"({on.day.lo} - {birth.day.hi})", f"({on.day.hi} - {birth.day.lo})"
    )


def age_in_months(birth: Moment, on: Moment = TODAY) -> Uncertain:
    """Return the age in whole months, counting a month once the birth day of month is reached."""
    return _completed_age_units(birth, on, months=1)


def age_in_years(birth: Moment, on: Moment = TODAY) -> Uncertain:
    """Return the age in whole years. A 29 February birthday falls on 1 March in non-leap years."""
    return _completed_age_units(birth, on, months=12)


def date_at_age_sql(birth_date: str, age: str) -> str:
    """Return SQL for the date on which an age quantity is reached, truncating fractional ages.

    The result is null if the age is missing or negative, or its unit is not a calendar unit.
    """
    unit_interval = f"""CASE
        WHEN {age}.unit IN ('a', 'year', 'years') THEN make_interval(1)
        WHEN {age}.unit IN ('mo', 'month', 'months') THEN make_interval(0, 1)
        WHEN {age}.unit IN ('wk', 'week', 'weeks') THEN make_interval(0, 0, 1)
        WHEN {age}.unit IN ('d', 'day', 'days') THEN make_interval(0, 0, 0, 1)
    END"""
    is_valid = f"{age}.value >= 0 AND {age}.value < {_MAX_AGE_VALUE}"
    return f"IF({is_valid}, {birth_date} + {unit_interval} * int({age}.value), NULL)"


def _completed_age_units(birth: Moment, on: Moment, months: int) -> Uncertain:
    # Treating every month as 32 days reduces counting whole months to a floor division.
    def to_ordinal(epoch_day: str) -> str:
        date = f"date_from_unix_date({epoch_day})"
        return f"((year({date}) * 12 + month({date})) * 32 + day({date}))"

    def units_between(start_day: str, end_day: str) -> str:
        return (
            f"floor(({to_ordinal(end_day)} - {to_ordinal(start_day)}) / {32 * months})"
        )

    return Uncertain(
        units_between(birth.day.hi, on.day.lo), units_between(birth.day.lo, on.day.hi)
    )
