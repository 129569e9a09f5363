"""File periods: the year and month a trip file is filed under.

A trip file is named ``..._YYYY-MM.parquet``; that name, not the pickup time,
says which month the file belongs to.  A name without the pattern, or with a
month outside 01-12, carries no valid period and its rows are kept out of
every layer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four digits, a dash, two digits and the Parquet suffix at the end of a name.
PERIOD_PATTERN = r"(\d{4})-(\d{2})\.parquet$"
VALID_PERIOD_PATTERN = r"\d{4}-(0[1-9]|1[0-2])\.parquet$"


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_year(name: str | Column) -> Column:
    """Year carried by a file name or path; NULL without the pattern."""
    n = _as_col(name)
    return F.when(n.rlike(PERIOD_PATTERN), F.regexp_extract(n, PERIOD_PATTERN, 1).cast("int"))


def name_month(name: str | Column) -> Column:
    """Month carried by a file name or path, as read (00 and 13 included)."""
    n = _as_col(name)
    return F.when(n.rlike(PERIOD_PATTERN), F.regexp_extract(n, PERIOD_PATTERN, 2).cast("int"))


def name_problem(name: str | Column) -> Column:
    """``no_period``, ``bad_month`` or NULL for a valid file name."""
    month = name_month(name)
    return (
        F.when(month.isNull(), F.lit("no_period"))
        .when(~month.between(1, 12), F.lit("bad_month"))
    )


def has_valid_period(name: str | Column) -> Column:
    return F.coalesce(_as_col(name).rlike(VALID_PERIOD_PATTERN), F.lit(False))


def valid_name_period(name: str | Column) -> tuple[Column, Column]:
    """Year and month of a name known to carry a valid period.

    They are taken from their fixed places before the suffix.  Where every
    row has its own file name, this is much cheaper than the pattern.
    """
    n = _as_col(name)
    return F.substring(n, -15, 4).try_cast("int"), F.substring(n, -10, 2).try_cast("int")
