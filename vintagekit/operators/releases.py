"""Release discovery: labels from listing links, download manifest, pending files.

All steps are plain relational operators over small tables of pages, links and
files; nothing is fetched or listed on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A release folder link: R, four digits, Q, quarter 1-4, slash; full match.
RELEASE_LINK_PATTERN = r"^R[0-9]{4}Q[1-4]/\z"
# A landed file that is still being downloaded or was left behind.
UNFINISHED_SUFFIX = r"\.(part|tmp)\z"


def release_links(links: DataFrame, href: str = "href") -> DataFrame:
    """Links naming a release folder, turned into release labels (slash removed).

    Repeated links stay, with their positions.
    """
    kept = links.filter(F.col(href).rlike(RELEASE_LINK_PATTERN))
    label = F.col(href).substr(F.lit(1), F.length(href) - 1)
    return kept.withColumn("vintage", label).drop(href)


def renumber(df: DataFrame, group: str, order: str, name: str = "position") -> DataFrame:
    """1-based order of rows within each group (one page's links)."""
    w = Window.partitionBy(group).orderBy(order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def release_place(template: str, token: str = "VINTAGE") -> Column:
    """An address or file name with the row's release label in it."""
    return F.replace(F.lit(template), F.lit(token), F.col("vintage"))


def release_manifest(vintages: DataFrame, url_template: str, file_pattern: str, token: str = "VINTAGE") -> DataFrame:
    """One row per distinct release: download address, stored file name, default name."""
    v = vintages.select("vintage").distinct()
    url, name = release_place(url_template, token), release_place(file_pattern, token)
    return v.select(
        "vintage", url.alias("url"), name.alias("file_name"),
        F.substring_index(url, "/", -1).alias("default_name"),
    )


def pending(manifest: DataFrame, landed: DataFrame, file_name: str = "file_name") -> DataFrame:
    """Manifest rows whose file name matches no landed file exactly."""
    names = landed.select(F.col(file_name).alias("_landed")).distinct()
    return manifest.join(names, manifest[file_name] == names["_landed"], "left_anti")


def landed_file_audit(landed: DataFrame) -> DataFrame:
    """Per file name (an unfinished-download suffix removed): complete copies,
    unfinished rows, distinct checksums, and the latest complete copy.

    The latest copy is the largest ``modified_at``, ties to the smallest path,
    taken as ``min(struct(-micros, path))`` in one map-side combined aggregate.
    """
    base = F.regexp_replace(F.col("file_name"), UNFINISHED_SUFFIX, "")
    complete = (F.col("size_bytes") > 0) & ~F.col("file_name").rlike(UNFINISHED_SUFFIX)
    latest = F.struct((-F.unix_micros("modified_at")).alias("k"), F.col("path").alias("p"),
                      F.col("modified_at").alias("t"))
    agg = landed.withColumn("_base", base).withColumn("_complete", complete).groupBy("_base").agg(
        F.count(F.when(F.col("_complete"), F.lit(1))).alias("n_copies"),
        F.count(F.when(~F.col("_complete"), F.lit(1))).alias("n_unfinished"),
        F.count_distinct(F.when(F.col("_complete"), F.col("md5"))).alias("n_checksums"),
        F.min(F.when(F.col("_complete"), latest)).alias("_latest"),
    )
    return agg.select(
        F.col("_base").alias("file_name"), "n_copies", "n_unfinished", "n_checksums",
        F.col("_latest.p").alias("latest_path"), F.col("_latest.t").alias("latest_modified"),
    )
