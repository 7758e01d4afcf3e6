"""Date parsing and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/year with one- or two-digit month and day and a four-digit year.
MONTH_DAY_YEAR = "M/d/yyyy"
_LAYOUT = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def parse_mdy(c: str | Column) -> Column:
    """Parse ``M/d/yyyy`` text to a date.

    ``'3/6/2021'`` and ``'03/06/2021'`` both give 2021-03-06.  NULL, days that
    do not exist (``'2/30/2021'``) and other layouts (``'2022-07-15'``,
    two-digit years, three-digit months, signs) give NULL instead of failing the
    job.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(_LAYOUT), F.try_to_date(col, MONTH_DAY_YEAR))


def month_text(c: str | Column) -> Column:
    """``yyyy-MM`` text of a date (NULL stays NULL)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_format(col, "yyyy-MM")
