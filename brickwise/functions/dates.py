"""Column expressions for mixed-format calendar dates and ages."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from brickwise import config
from brickwise.functions.text import utrim

# Accepted shapes: four-digit years, one- or two-digit days and months.
_YMD_DASH = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
_XXY_DASH = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$"
_YMD_SLASH = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$"
_XXY_SLASH = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"


def _date(y: Column, m: Column, d: Column) -> Column:
    """The calendar date, or NULL when the parts do not name a real day."""
    return F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-M-d")


def parse_mixed_date(c: str | Column) -> Column:
    """Parse a mixed-format date text.

    Text with a dash is read year-month-day, else day-month-year, else
    month-day-year. Text without a dash is read year/month/day, else
    month/day/year, else day/month/year. The first reading that is a real
    date wins; everything else (two-digit years, month names, times,
    impossible days) gives NULL.
    """
    t = utrim(F.col(c) if isinstance(c, str) else c)

    def part(pattern: str, i: int) -> Column:
        return F.regexp_extract(t, pattern, i)

    ymd_dash = _date(part(_YMD_DASH, 1), part(_YMD_DASH, 2), part(_YMD_DASH, 3))
    dmy_dash = _date(part(_XXY_DASH, 3), part(_XXY_DASH, 2), part(_XXY_DASH, 1))
    mdy_dash = _date(part(_XXY_DASH, 3), part(_XXY_DASH, 1), part(_XXY_DASH, 2))
    ymd_slash = _date(part(_YMD_SLASH, 1), part(_YMD_SLASH, 2), part(_YMD_SLASH, 3))
    mdy_slash = _date(part(_XXY_SLASH, 3), part(_XXY_SLASH, 1), part(_XXY_SLASH, 2))
    dmy_slash = _date(part(_XXY_SLASH, 3), part(_XXY_SLASH, 2), part(_XXY_SLASH, 1))
    return (
        F.when(t.rlike(_YMD_DASH), ymd_dash)
        .when(t.rlike(_XXY_DASH), F.coalesce(dmy_dash, mdy_dash))
        .when(t.rlike(_YMD_SLASH), ymd_slash)
        .when(t.rlike(_XXY_SLASH), F.coalesce(mdy_slash, dmy_slash))
    )


def age_in_years(birth_date: str | Column, as_of: _dt.date = config.DEFAULT_AS_OF) -> Column:
    """Whole days from the birth date to as_of, over 365.25, rounded half up to 0.1."""
    b = F.col(birth_date) if isinstance(birth_date, str) else birth_date
    days = F.datediff(F.lit(as_of), b)
    return F.round(days / F.lit(config.DAYS_PER_YEAR), 1)


def clamp(c: str | Column, low: float, high: float) -> Column:
    """Clamp into [low, high]; NULL stays NULL (least/greatest would not keep it)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c < low, F.lit(low)).when(c > high, F.lit(high)).otherwise(c)
