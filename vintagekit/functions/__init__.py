"""Column expressions used across the engine; all are built-in Spark functions."""

from vintagekit.functions.counts import (
    LONG_MAX,
    LONG_MIN,
    difference_clamped,
    lenient_from_digits,
    lenient_long,
    signed_digits,
    sum_clamped,
    sum_clamped_agg,
)
from vintagekit.functions.release_label import (
    release_year,
    release_quarter,
    quarter_start_month,
    release_year_month,
)

__all__ = [
    "lenient_long",
    "lenient_from_digits",
    "signed_digits",
    "sum_clamped",
    "sum_clamped_agg",
    "difference_clamped",
    "LONG_MAX",
    "LONG_MIN",
    "release_year",
    "release_quarter",
    "quarter_start_month",
    "release_year_month",
]
