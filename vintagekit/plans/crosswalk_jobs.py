"""Jobs that study the crosswalk itself: id clusters and name-based suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagekit.operators.graph import bipartite_components, component_table
from vintagekit.operators.lookup import drop_code
from vintagekit.operators.name_match import suggest_locations
from vintagekit.plans.growth_map import NO_MATCH_SOURCE, clean_crosswalk
from vintagekit.sources.tables import read_table


def crosswalk_id_clusters(crosswalk: DataFrame) -> DataFrame:
    """Institution and location ids linked directly or through other ids, clustered.

    Nodes: every opeid of the cleaned crosswalk (no-match rows removed) and every
    non-empty ipedsmatch; each row with a non-empty ipedsmatch is an edge.  The
    cluster id is the smallest opeid of the component.
    """
    kept = drop_code(crosswalk, "source", NO_MATCH_SOURCE)
    edges = kept.filter(F.col("ipedsmatch") != "").select(
        F.col("opeid").alias("left"), F.col("ipedsmatch").alias("right"))
    left_nodes = kept.select(F.col("opeid").alias("left"))
    left, right = bipartite_components(edges, left_nodes)
    return component_table(left, right, "opeid", "unitid")


def crosswalk_id_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected clusters of institution ids and location ids in the crosswalk."""
    return crosswalk_id_clusters(read_table(spark, tables_dir, "crosswalk_rows"))


CROSSWALK_ID_CLUSTERS_SQL = """
WITH RECURSIVE k AS (SELECT * FROM crosswalk_rows WHERE source IS DISTINCT FROM '5'),
e AS (SELECT DISTINCT opeid, ipedsmatch FROM k WHERE ipedsmatch <> ''),
reach(opeid, other) AS (
  SELECT DISTINCT opeid, opeid FROM k
  UNION
  SELECT r.opeid, e2.opeid FROM reach r JOIN e e1 ON e1.opeid = r.other JOIN e e2 ON e2.ipedsmatch = e1.ipedsmatch),
lab AS (SELECT opeid, min(other) AS cluster_id FROM reach GROUP BY opeid),
nodes AS (
  SELECT 'opeid' AS node_type, opeid AS node_id, cluster_id FROM lab
  UNION ALL
  SELECT 'unitid', e.ipedsmatch, min(lab.cluster_id) FROM e JOIN lab USING (opeid) GROUP BY e.ipedsmatch)
SELECT node_type, node_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM nodes
"""


def crosswalk_name_match(history: DataFrame, crosswalk: DataFrame, locations: DataFrame) -> DataFrame:
    """Location suggestions for institutions of the history the crosswalk cannot translate.

    An institution is untranslatable when it has no crosswalk row other than
    no-match rows.  Its name is the smallest crosswalk name listed for it (no-match
    rows carry names too); institutions with no name anywhere cannot be matched.
    """
    known = clean_crosswalk(crosswalk)
    institutions = history.select(F.col("institution").alias("opeid")).distinct()
    untranslated = institutions.join(known.select("opeid"), "opeid", "left_anti")
    names = crosswalk.groupBy("opeid").agg(F.min(F.trim("instnm")).alias("instnm"))
    unmatched = untranslated.join(names, "opeid")
    locs = locations.select("UNITID", "NAME", "STFIP")
    return suggest_locations(unmatched, known, locs)


def crosswalk_name_match_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggested location ids for institutions the crosswalk cannot translate."""
    return crosswalk_name_match(read_table(spark, tables_dir, "release_rows"),
                                read_table(spark, tables_dir, "crosswalk_rows"),
                                read_table(spark, tables_dir, "school_locations"))


def name_match_accuracy(crosswalk: DataFrame, locations: DataFrame) -> DataFrame:
    """Held-out check of the matcher: every known match is hidden and suggested
    from its name, with its own match left out of the learned signals.

    Returns one row: ``n_known, n_suggested, n_correct``.
    """
    known = clean_crosswalk(crosswalk).filter(F.col("unitid") != "")
    names = crosswalk.groupBy("opeid").agg(F.min(F.trim("instnm")).alias("instnm"))
    hidden = known.join(names, "opeid")
    locs = locations.select("UNITID", "NAME", "STFIP")
    sugg = suggest_locations(hidden.select("opeid", "instnm", F.col("unitid").alias("self_unitid")), known, locs)
    scored = hidden.join(sugg.select("opeid", "suggested_unitid"), "opeid", "left")
    return scored.agg(
        F.count(F.lit(1)).alias("n_known"),
        F.count("suggested_unitid").alias("n_suggested"),
        F.count(F.when(F.col("suggested_unitid") == F.col("unitid"), F.lit(1))).alias("n_correct"),
    )


def name_match_accuracy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of the name-based suggestions on the crosswalk's known matches."""
    return name_match_accuracy(read_table(spark, tables_dir, "crosswalk_rows"),
                               read_table(spark, tables_dir, "school_locations"))
