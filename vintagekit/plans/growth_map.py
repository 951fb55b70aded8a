"""The growth map: when each institution and degree level first appeared, with
how many graduates, where it is, plus one subtotal row per map point and date.

Plan shape (one lazy plan):

    history scan (pruned to 8 columns, total-row codes pushed down)
      -> lenient count sum -> map-side collapse of repeats -> exchange
      -> window per key (first release + donor) -> backfill, drop zeros
      -> crosswalk (one row per opeid) inner join
      -> locations (one record per UNITID) inner join
      -> project 8 columns -> union with its own per-point sums

Both sides of the final union share one detail plan, so Spark reuses its
exchanges instead of recomputing the history work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagekit.operators.history import first_appearance, total_counts_long
from vintagekit.operators.lookup import (
    drop_code,
    lookup,
    smallest_record_per_key,
    smallest_value_per_key,
)
from vintagekit.operators.margins import append_margin, margin_sum
from vintagekit.operators.relational import delete_null

# Output columns of the map, in order.
MAP_COLUMNS = ("opeid", "grad_count", "date_release", "degree_level", "name", "st", "lat", "lon")
# Crosswalk match-method code meaning "no match".
NO_MATCH_SOURCE = "5"
# Location fields taken together from one record, and their names on the map.
LOCATION_FIELDS = ("NAME", "STFIP", "LAT", "LON")
LOCATION_OUTPUT = ("name", "st", "lat", "lon")
# Degree-level code of the appended subtotal rows.
SUBTOTAL_CODE = "00"


def clean_crosswalk(crosswalk: DataFrame) -> DataFrame:
    """Crosswalk without no-match rows, one ``unitid`` (smallest) per ``opeid``."""
    kept = drop_code(crosswalk, "source", NO_MATCH_SOURCE)
    return smallest_value_per_key(kept, "opeid", "ipedsmatch", out_value="unitid")


def one_location_per_key(locations: DataFrame) -> DataFrame:
    """Locations reduced to the smallest (NAME, STFIP, LAT, LON) record per UNITID."""
    return smallest_record_per_key(locations, "UNITID", LOCATION_FIELDS, LOCATION_OUTPUT)


def first_appearance_rows(history: DataFrame, date_parts: bool = False) -> DataFrame:
    """First appearance per institution and degree level, dated, zeros backfilled."""
    return first_appearance(total_counts_long(history), date_parts=date_parts)


def crosswalk_ids(first: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Translate institution ids to location ids; untranslatable rows are dropped."""
    return lookup(first, clean_crosswalk(crosswalk), "institution", "opeid", "inner")


def attach_locations(translated: DataFrame, locations: DataFrame) -> DataFrame:
    """Add name, state and coordinates from one location record; misses dropped."""
    located = lookup(translated, one_location_per_key(locations), "unitid", "UNITID", "inner")
    return delete_null(located, "name")


def project_map_rows(located: DataFrame) -> DataFrame:
    """The eight map columns, ``institution`` renamed to ``opeid``."""
    return located.select(
        F.col("institution").alias("opeid"), "grad_count", "date_release", "degree_level",
        "name", "st", "lat", "lon",
    )


def map_detail_rows(history: DataFrame, crosswalk: DataFrame, locations: DataFrame) -> DataFrame:
    """Detail rows of the map, before subtotals."""
    first = first_appearance_rows(history)
    return project_map_rows(attach_locations(crosswalk_ids(first, crosswalk), locations))


def growth_map(history: DataFrame, crosswalk: DataFrame, locations: DataFrame) -> DataFrame:
    """Detail rows plus one ``'00'`` subtotal per (opeid, date, name, st, lat, lon)."""
    detail = map_detail_rows(history, crosswalk, locations)
    return append_margin(detail, margin_sum(detail), "degree_level", SUBTOTAL_CODE)
