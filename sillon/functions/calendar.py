"""Calendar columns: strict ISO date parsing, climatic season, week starts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sillon.config import SEASON_BY_MONTH

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_iso_date(text: Column) -> Column:
    """A date when the text is exactly yyyy-MM-dd and a real calendar day, else NULL."""
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def is_bad_date_text(text: Column) -> Column:
    """True for non-NULL text that is not a valid yyyy-MM-dd date."""
    return text.isNotNull() & parse_iso_date(text).isNull()


def season_of_month(month: Column) -> Column:
    """Climatic season label of a month number 1..12."""
    return F.element_at(F.array(*[F.lit(s) for s in SEASON_BY_MONTH]), month)


def week_start(date: Column) -> Column:
    """The Monday on or before the date."""
    return F.trunc(date, "week")


def iso_week(date: Column) -> Column:
    """ISO-8601 week number."""
    return F.weekofyear(date)


def sundays_after(last: Column, n: int) -> Column:
    """Array of the n Sundays strictly after ``last``."""
    first = F.next_day(last, "Sun")
    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.date_add(first, i * 7))
