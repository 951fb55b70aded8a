"""Jobs that write: the staged history table, incremental loads, the end-to-end
refresh, the CSV export, and the stored first-appearance table.

Every job writes below a fresh folder under the session's shared checkpoint
folder (``spark.checkpoint.dir``) and returns a lazy DataFrame over what it
stored or produced.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagekit.plans.discovery_jobs import release_discovery
from vintagekit.plans.growth_map import MAP_COLUMNS, growth_map
from vintagekit.plans.first_appearance_store import first_appearance_upsert
from vintagekit.plans.history_store import INGEST_COLUMNS, HistoryStore
from vintagekit.plans.ingest_jobs import RELEASE_INGEST_SQL
from vintagekit.plans.map_jobs import GROWTH_MAP_SQL
from vintagekit.plans.sql_text import DATE_RELEASE_SQL, FIRST_APPEARANCE_ROWS_SQL
from vintagekit.sources import csv_lines as C
from vintagekit.operators.releases import pending
from vintagekit.session import fresh_dir
from vintagekit.sources.sinks import write_csv
from vintagekit.sources.snapshots import read_table_at, write_table
from vintagekit.sources.tables import read_table

STAGED_COLUMNS = (
    "vintage", "source_file", "inst_level", "institution", "degree_level", "grad_cohort", "cipcode",
    "y1_ipeds_count", "y5_ipeds_count", "y10_ipeds_count", "ingested_at",
)


def stage_history(history: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Keep the history as a table partitioned by release and return it read back.

    Writing to an existing target fails and leaves it unchanged unless
    ``replace`` is set, in which case the target holds only the new rows once
    they are all written, and the old ones until then.
    """
    write_table(history, path, ("vintage",), replace=replace)
    return read_table_at(history.sparkSession, path, history.schema)


def stage_table_sink_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release history written as a release-partitioned table and read back."""
    history = read_table(spark, tables_dir, "release_rows")
    staged = stage_history(history, fresh_dir(spark, "staged-history"))
    return staged.select(*STAGED_COLUMNS)


def history_incremental_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History after appending every not-yet-landed release file exactly once."""
    base = read_table(spark, tables_dir, "release_rows")
    store = HistoryStore(spark, fresh_dir(spark, "history-store"))
    store.load(read_table(spark, tables_dir, "release_lines"), base)
    return store.history(base)


@dataclass
class RefreshResult:
    """Outputs of one refresh: files still to fetch, per-file load counts, map rows."""

    pending_releases: DataFrame
    loaded_files: DataFrame
    map_rows: DataFrame


def refresh(spark: SparkSession, tables_dir: str, store_root: str, export_path: str | None = None) -> RefreshResult:
    """End-to-end refresh: list pending releases, load new files once, rebuild the map.

    Rerunning against the same store loads nothing new and gives the same rows.
    """
    pages = read_table(spark, tables_dir, "index_pages")
    manifest = release_discovery(pages).select("vintage", "url", "file_name").distinct()
    to_fetch = pending(manifest, read_table(spark, tables_dir, "landed_files"))
    base = read_table(spark, tables_dir, "release_rows")
    store = HistoryStore(spark, store_root)
    loaded = store.load(read_table(spark, tables_dir, "release_lines"), base).files
    history = store.history(base)
    rows = growth_map(history, read_table(spark, tables_dir, "crosswalk_rows"),
                      read_table(spark, tables_dir, "school_locations"))
    # The map is computed once, kept as a snapshot next to the history it came
    # from, and both the export and the returned rows read that snapshot.
    snapshot = f"{store.root}/map_rows/{uuid.uuid4().hex}"
    rows.write.parquet(snapshot)
    rows = spark.read.schema(rows.schema).parquet(snapshot)
    if export_path is not None:
        write_csv(rows, export_path, MAP_COLUMNS)
    return RefreshResult(to_fetch, loaded, rows)


def growth_map_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map rows after loading newly landed release files into history once."""
    root = fresh_dir(spark, "refresh")
    result = refresh(spark, tables_dir, f"{root}/store", f"{root}/growth_map_csv")
    return result.map_rows


def viz_csv_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The map rows as written CSV lines (header once, minimal quoting)."""
    history = read_table(spark, tables_dir, "release_rows")
    rows = growth_map(history, read_table(spark, tables_dir, "crosswalk_rows"),
                      read_table(spark, tables_dir, "school_locations"))
    path = fresh_dir(spark, "growth-map-csv")
    write_csv(rows, path, MAP_COLUMNS)
    return spark.read.option("lineSep", "\r\n").text(path).select(F.col("value").alias("line"))



def first_appearance_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored first appearances after merging each newly published release in turn."""
    history = read_table(spark, tables_dir, "release_rows")
    lines = read_table(spark, tables_dir, "release_lines")
    new_rows = C.wide_rows(C.records(C.tokenize(lines), INGEST_COLUMNS), INGEST_COLUMNS)
    return first_appearance_upsert(spark, fresh_dir(spark, "first-appearance"), history, new_rows)


# --- SQL statements of the results ------------------------------------------------------------

def _history_after_load_sql() -> str:
    """release_rows plus the accepted rows of files not in it (DuckDB)."""
    cols = "vintage, source_file, institution, degree_level, inst_level, grad_cohort, cipcode, " \
           "y1_ipeds_count, y5_ipeds_count, y10_ipeds_count"
    return (f"(SELECT {cols} FROM release_rows UNION ALL SELECT {cols} FROM ({RELEASE_INGEST_SQL}) ing "
            f"WHERE ing.source_file NOT IN (SELECT DISTINCT source_file FROM release_rows))")


def _map_sql_over(history_sql: str) -> str:
    return GROWTH_MAP_SQL.replace("FROM release_rows WHERE", f"FROM {history_sql} AS hist WHERE")


def _first_appearance_sql_over(history_sql: str) -> str:
    rows = FIRST_APPEARANCE_ROWS_SQL.replace("FROM release_rows WHERE", f"FROM {history_sql} AS hist WHERE")
    return (f"SELECT vintage, institution, degree_level, grad_count, {DATE_RELEASE_SQL} AS date_release "
            f"FROM ({rows})")


STAGE_TABLE_SINK_SQL = f"SELECT {', '.join(STAGED_COLUMNS)} FROM release_rows"

GROWTH_MAP_REFRESH_SQL = _map_sql_over(_history_after_load_sql())


def _upsert_history_sql() -> str:
    cols = "vintage, institution, degree_level, inst_level, grad_cohort, cipcode, " \
           "y1_ipeds_count, y5_ipeds_count, y10_ipeds_count"
    return f"(SELECT {cols} FROM release_rows UNION ALL SELECT {cols} FROM ({RELEASE_INGEST_SQL}) ing)"


FIRST_APPEARANCE_UPSERT_SQL = _first_appearance_sql_over(_upsert_history_sql())


def _csv_field_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN '' WHEN regexp_matches(CAST({c} AS VARCHAR), '[,\"\\r\\n]') "
            f"THEN '\"' || replace(CAST({c} AS VARCHAR), '\"', '\"\"') || '\"' ELSE CAST({c} AS VARCHAR) END")


def _viz_csv_sql() -> str:
    body = " || ',' || ".join(_csv_field_sql(c) for c in MAP_COLUMNS)
    return (f"SELECT '{','.join(MAP_COLUMNS)}' AS line UNION ALL "
            f"SELECT {body} AS line FROM ({GROWTH_MAP_SQL})")


VIZ_CSV_EXPORT_SQL = _viz_csv_sql()
