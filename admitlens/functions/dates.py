"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

SECONDS_PER_WEEK = 7 * 86400
# 1970-01-05 was a Monday; weeks start there, every 7 days, in UTC.
MONDAY_OFFSET_SECONDS = 4 * 86400


def week_start(ts) -> Column:
    """Monday 00:00 UTC of the week holding ``ts``."""
    s = F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)
    start = (F.floor((s - F.lit(MONDAY_OFFSET_SECONDS)) / F.lit(SECONDS_PER_WEEK))
             * F.lit(SECONDS_PER_WEEK) + F.lit(MONDAY_OFFSET_SECONDS))
    return F.timestamp_seconds(start)


MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"
_MONTH = "(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)"

# A whole number of one or two digits, white space and a month: 'Accepted on 6 Mar'.
DAY_AND_MONTH = rf"(?iU)(?<!\d)(\d{{1,2}})\s+{_MONTH}"
# A date as the board shows it: 'March 21, 2026'.
LONG_DATE = rf"(?iU)^\s*{_MONTH}[a-z]*\s+(\d{{1,2}}),\s*(\d{{4}})\s*$"


def _date(year: Column, month_name: Column, day: Column) -> Column:
    """The date, or NULL where there is no such day."""
    month = (F.instr(F.lit(MONTHS.lower()), F.lower(month_name)) + F.lit(2)) / 3
    return F.concat_ws("-", year.cast("string"), month.cast("int").cast("string"), day).try_cast("date")


def decision_date(detail: str, added: str) -> Column:
    """The latest day on or before ``added`` that the decision's day and month can mean.

    It lies in the year of ``added`` or the year before; NULL if either text
    names no date.
    """
    shown, parts = F.col(added), F.col(detail)
    posted = _date(F.regexp_extract(shown, LONG_DATE, 3), F.regexp_extract(shown, LONG_DATE, 1),
                   F.regexp_extract(shown, LONG_DATE, 2))
    day, month = (F.regexp_extract(parts, DAY_AND_MONTH, i) for i in (1, 2))
    same_year, year_before = (_date(F.year(posted) - back, month, day) for back in (0, 1))
    return F.when(month != "", F.coalesce(F.when(same_year <= posted, same_year), year_before))
