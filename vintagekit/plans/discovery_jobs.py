"""Jobs that find releases on fetched listing pages and decide what to fetch.

Listing pages need an HTML tokenizer, so these jobs have no SQL statement of
their result; the tests check them against hand-built pages instead.  The
landed-file audit is plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagekit.operators.releases import (
    landed_file_audit,
    pending,
    release_links,
    release_manifest,
    release_place,
    renumber,
)
from vintagekit.sources.html_pages import page_checks, parsed_pages, require_valid, table_links
from vintagekit.sources.tables import read_table

# Where a release is published, and the name it is stored under once landed.
RELEASE_URL_TEMPLATE = "https://stats.example.org/outcomes/VINTAGE/all/outcomes_all.csv.gz"
RELEASE_FILE_PATTERN = "outcomes_all_VINTAGE.csv.gz"


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_pages(read_table(spark, tables_dir, "index_pages"))


def html_table_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link targets of anchors directly in cells of non-header rows of each page's table."""
    return table_links(_parsed(spark, tables_dir))


def html_single_table_check_job(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Per page: tables, listed anchors without href, validity and reason."""
    checks = page_checks(_parsed(spark, tables_dir))
    return require_valid(checks) if strict else checks


def _valid_links(pages: DataFrame) -> DataFrame:
    """Links of the usable pages; every page is parsed once."""
    usable = (F.col("listing.n_tables") == 1) & (F.col("listing.n_missing_href") == 0)
    return table_links(parsed_pages(pages).where(usable))


def release_link_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release labels linked from valid pages, with the links' positions."""
    return release_links(_valid_links(read_table(spark, tables_dir, "index_pages"))).select("page_id", "position", "vintage")


def release_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Once per listed release: download address, stored file name and default name."""
    labels = release_links(_valid_links(read_table(spark, tables_dir, "index_pages")))
    return release_manifest(labels, RELEASE_URL_TEMPLATE, RELEASE_FILE_PATTERN)


def release_discovery(pages: DataFrame) -> DataFrame:
    """Per valid page, its release links renumbered in page order, with address and file name."""
    links = renumber(release_links(_valid_links(pages)), "page_id", "position")
    return links.select("page_id", "position", "vintage", release_place(RELEASE_URL_TEMPLATE).alias("url"),
                        release_place(RELEASE_FILE_PATTERN).alias("file_name"))


def release_discovery_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release labels each valid listing page links to, with download address and file name."""
    return release_discovery(read_table(spark, tables_dir, "index_pages"))


def pending_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed releases whose file has not landed yet."""
    found = release_discovery(read_table(spark, tables_dir, "index_pages"))
    manifest = found.select("vintage", "url", "file_name").distinct()
    return pending(manifest, read_table(spark, tables_dir, "landed_files"))


LANDED_FILE_AUDIT_SQL = """
WITH l AS (
  SELECT *, regexp_replace(file_name, '\\.(part|tmp)$', '') AS base,
         size_bytes > 0 AND NOT regexp_matches(file_name, '\\.(part|tmp)$') AS complete
  FROM landed_files),
latest AS (
  SELECT base, path, modified_at, row_number() OVER (PARTITION BY base ORDER BY modified_at DESC, path) AS rn
  FROM l WHERE complete)
SELECT l.base AS file_name, count(*) FILTER (WHERE complete) AS n_copies,
       count(*) FILTER (WHERE NOT complete) AS n_unfinished,
       count(DISTINCT md5) FILTER (WHERE complete) AS n_checksums,
       any_value(latest.path) AS latest_path, any_value(latest.modified_at) AS latest_modified
FROM l LEFT JOIN latest ON latest.base = l.base AND latest.rn = 1
GROUP BY l.base
"""


def landed_file_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file name: copies, unfinished downloads, checksums and latest copy."""
    return landed_file_audit(read_table(spark, tables_dir, "landed_files"))


def release_landing_lag(pages: DataFrame, landed: DataFrame) -> DataFrame:
    """Per release label: when a valid listing page first linked it, when a
    complete copy of one of its files first landed, copies landed, and the lag
    in days (NULL when either side is missing).

    Release labels come from the page links and from the label inside landed
    file names; unfinished downloads are left out.  Listing pages are fetched
    snapshots, so a negative lag means the file landed before any fetched
    snapshot listed its release.
    """
    fetched = pages.select("page_id", "fetched_at")
    listed = release_discovery(pages).join(fetched, "page_id").groupBy("vintage").agg(
        F.min("fetched_at").alias("first_listed_at"))
    complete = landed.filter((F.col("size_bytes") > 0) & ~F.col("file_name").rlike(r"\.(part|tmp)\z"))
    label = F.regexp_extract("file_name", r"R[0-9]{4}Q[0-9]", 0)
    copies = complete.withColumn("vintage", label).filter(F.col("vintage") != "").groupBy("vintage").agg(
        F.min("modified_at").alias("first_landed_at"), F.count(F.lit(1)).alias("n_complete_copies"))
    both = listed.join(copies, "vintage", "full_outer")
    return both.select(
        "vintage", "first_listed_at", "first_landed_at",
        F.coalesce("n_complete_copies", F.lit(0)).cast("bigint").alias("n_complete_copies"),
        F.datediff(F.to_date("first_landed_at"), F.to_date("first_listed_at")).alias("lag_days"),
    )


def release_landing_lag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long after first being listed each release landed."""
    return release_landing_lag(read_table(spark, tables_dir, "index_pages"),
                               read_table(spark, tables_dir, "landed_files"))
