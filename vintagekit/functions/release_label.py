"""Dating of release labels shaped ``R<yyyy>Q<q>``.

A release is dated to the first month of its quarter: ``R2021Q2`` is ``2021-04``.
The split is positional and does no validation, so a malformed label splits the
same way; an unknown quarter gives a NULL month and a NULL date (``concat``
propagates NULL, unlike ``concat_ws``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month in which each quarter starts, keyed by the quarter text of a label.
QUARTER_START_MONTHS = {"1": "01", "2": "04", "3": "07", "4": "10"}


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def release_year(label: Column | str) -> Column:
    """Characters 2-5 of the label."""
    return F.substring(_as_col(label), 2, 4)


def release_quarter(label: Column | str) -> Column:
    """Characters 7 to the end of the label."""
    lab = _as_col(label)
    return lab.substr(F.lit(7), F.greatest(F.length(lab) - 6, F.lit(0)))


def quarter_start_month(quarter: Column | str) -> Column:
    """'1'..'4' to '01', '04', '07', '10'; anything else to NULL (no ELSE branch)."""
    q = _as_col(quarter)
    expr = None
    for qtext, month in QUARTER_START_MONTHS.items():
        expr = F.when(q == qtext, F.lit(month)) if expr is None else expr.when(q == qtext, F.lit(month))
    return expr


def release_year_month(label: Column | str) -> Column:
    """``yyyy-mm`` of the quarter's first month; NULL when the quarter is unknown."""
    return F.concat(release_year(label), F.lit("-"), quarter_start_month(release_quarter(label)))
