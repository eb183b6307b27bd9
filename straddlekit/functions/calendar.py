"""Calendar rules of the research: week buckets, month stamps, date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_bucket(d: Column | str) -> Column:
    """Seven-day block of the year counted from 1 January: 1 to 53.

    This is not the ISO week: 2021-01-01 is week 1 and 31 December is week 53.
    """
    d = F.col(d) if isinstance(d, str) else d
    return ((F.dayofyear(d) - 1) / 7).cast("int") + 1


def month_stamp(year: Column | str, month: Column | str) -> Column:
    """The 15th of a month, the date every monthly row is stamped with."""
    year = F.col(year) if isinstance(year, str) else year
    month = F.col(month) if isinstance(month, str) else month
    return F.make_date(year, month, F.lit(15))


def distance_to_mid_month(d: Column | str) -> Column:
    """Days between the day of month of ``d`` and the 15th."""
    d = F.col(d) if isinstance(d, str) else d
    return F.abs(F.dayofmonth(d) - 15)


def _parse(text: Column, pattern: str, fmt: str) -> Column:
    # The regular expression fixes the shape (digits, separators, four-digit
    # year); try_to_date then rejects impossible days such as 02/30.
    return F.when(text.rlike(pattern), F.try_to_date(text, fmt))


def parse_us_date(text: Column | str) -> Column:
    """``M/D/YYYY`` with one- or two-digit month and day; NULL otherwise."""
    text = F.col(text) if isinstance(text, str) else text
    return _parse(text, r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy")


def parse_dotted_date(text: Column | str) -> Column:
    """``D.M.YYYY`` after trimming spaces, one- or two-digit day and month."""
    text = F.col(text) if isinstance(text, str) else text
    return _parse(F.trim(text), r"^\d{1,2}\.\d{1,2}\.\d{4}$", "d.M.yyyy")


def parse_year_month(text: Column | str) -> Column:
    """The 15th of the month named by a ``YYYYMM`` period; NULL for other rows.

    Surrounding spaces are ignored.  Annual rows (four digits), titles and
    footers give NULL.
    """
    text = F.col(text) if isinstance(text, str) else text
    t = F.trim(text)
    ok = t.rlike(r"^\d{4}(0[1-9]|1[0-2])$")
    return F.when(ok, F.make_date(F.substring(t, 1, 4).cast("int"), F.substring(t, 5, 2).cast("int"), F.lit(15)))


def parse_decimal(text: Column | str) -> Column:
    """A decimal number written as text, after trimming; NULL for anything else.

    Codes such as ``C`` or ``B``, empty text and words like ``NaN`` are not
    numbers.
    """
    text = F.col(text) if isinstance(text, str) else text
    t = F.trim(text)
    return F.when(
        t.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), t.try_cast("double")
    )


def parse_iso_date(text: Column | str) -> Column:
    """``YYYY-MM-DD`` for a day that exists; NULL otherwise."""
    text = F.col(text) if isinstance(text, str) else text
    return _parse(text, r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd")


def parse_integer(text: Column | str) -> Column:
    """A whole number written as text, also with an exponent (``1e+05``); NULL for anything else."""
    text = F.col(text) if isinstance(text, str) else text
    t = F.trim(text)
    exact = F.when(t.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), t.try_cast("decimal(38,9)"))
    return F.when(exact == F.floor(exact), exact.try_cast("long"))
