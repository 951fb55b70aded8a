"""Suggest location ids for institutions by name, learned from known matches.

Names are compared after normalising: lower case, common accented Latin
letters folded to their base letter, anything but letters and digits turned
into single spaces.  Two keys are tried: the whole name, and the name without
a campus suffix (the text after the first comma or " - ").

What is learned from known crosswalk matches:

* state prior - institution ids sharing their first six characters (one parent
  institution and its branches) tend to sit in the states where their matched
  siblings are, so a candidate in such a state scores higher;
* taken locations - a location already matched to another institution is less
  likely to be the answer, so it scores lower.

Candidates are joined on the name key after reducing locations to the smallest
id per (key, state, taken or not) - exact, since only that id of its class can
win - so a popular name yields at most two candidates per state and the join
never grows with how many locations share a name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accented Latin letters and the base letters they fold to, position by position.
ACCENTED = "áàâäãåāéèêëēíìîïīóòôöõōúùûüūñçýÿ"
FOLDED = "aaaaaaaeeeeeiiiiiooooooouuuuuncyy"


def name_key(name: Column) -> Column:
    """Normalised comparison key of a name."""
    folded = F.translate(F.lower(name), ACCENTED, FOLDED)
    return F.trim(F.regexp_replace(folded, r"[^a-z0-9]+", " "))


def base_name_key(name: Column) -> Column:
    """Key of the name without a campus suffix."""
    base = F.regexp_replace(name, r"(,| - ).*\z", "")
    return name_key(base)


def _location_candidates(locations: DataFrame, key: Column, method: str) -> DataFrame:
    """Candidate locations per (name key, state, taken or not): the smallest id.

    A suggestion's score depends only on the method, the state and whether the
    location is taken, and ties go to the smallest id, so within each such
    class only its smallest id can ever win: the reduction is exact.
    """
    keyed = locations.select(key.alias("_key"), "UNITID", "NAME", "STFIP", "_is_taken").filter(F.col("_key") != "")
    best = keyed.groupBy("_key", "STFIP", "_is_taken").agg(F.min(F.struct("UNITID", "NAME")).alias("_loc"))
    return best.select("_key", F.col("STFIP").alias("cand_st"), F.col("_loc.UNITID").alias("cand_unitid"),
                       F.col("_loc.NAME").alias("cand_name"), F.lit(method).alias("method"))


def suggest_locations(unmatched: DataFrame, known: DataFrame, locations: DataFrame) -> DataFrame:
    """Best location suggestion per unmatched institution.

    ``unmatched``: ``opeid, instnm`` and optionally ``self_unitid`` - a known
    match to leave out of the learned signals (held-out evaluation);
    ``known``: ``opeid, unitid`` (clean matches); ``locations``: ``UNITID, NAME,
    STFIP``.  Returns ``opeid, instnm, suggested_unitid, suggested_name,
    suggested_st, method, score, n_candidates``.
    """
    if "self_unitid" not in unmatched.columns:
        unmatched = unmatched.withColumn("self_unitid", F.lit(None).cast("string"))
    loc_st = locations.groupBy(F.col("UNITID").alias("_loc_id")).agg(F.min("STFIP").alias("_st"))
    matched = known.join(loc_st, known["unitid"] == loc_st["_loc_id"]).select(
        "opeid", "unitid", F.substring("opeid", 1, 6).alias("_family"), "_st")
    # Signals as counts, so a held-out institution's own match can be subtracted.
    family_states = matched.groupBy("_family", F.col("_st").alias("_fam_st")).agg(
        F.count_distinct("opeid").alias("_fam_n"))
    taken = matched.groupBy(F.col("unitid").alias("_taken")).agg(F.count_distinct("opeid").alias("_taken_n"))
    locs = locations.join(taken.select(F.col("_taken").alias("UNITID"), F.lit(True).alias("_is_taken")),
                          "UNITID", "left").withColumn("_is_taken", F.coalesce("_is_taken", F.lit(False)))
    cands = _location_candidates(locs, name_key(F.col("NAME")), "name").unionByName(
        _location_candidates(locs, base_name_key(F.col("NAME")), "base_name"))
    u = unmatched.select(
        "opeid", "instnm", "self_unitid", F.substring("opeid", 1, 6).alias("_family"),
        F.explode(F.array(
            F.struct(name_key(F.col("instnm")).alias("_key"), F.lit("name").alias("method")),
            F.struct(base_name_key(F.col("instnm")).alias("_key"), F.lit("base_name").alias("method")),
        )).alias("_k"),
    ).select("opeid", "instnm", "self_unitid", "_family", "_k._key", "_k.method")
    u = u.join(loc_st.select(F.col("_loc_id").alias("self_unitid"), F.col("_st").alias("_self_st")),
               "self_unitid", "left")
    pairs = u.join(cands, ["_key", "method"])
    # A held-out institution's own match stops being "taken" once its own use is
    # left out, which can change its class; add it as a candidate explicitly.
    own = locations.select(F.col("UNITID").alias("self_unitid"), F.col("UNITID").alias("cand_unitid"),
                           F.col("NAME").alias("cand_name"), F.col("STFIP").alias("cand_st"),
                           name_key(F.col("NAME")).alias("_nk"), base_name_key(F.col("NAME")).alias("_bk"))
    own_pairs = u.join(own, "self_unitid").filter(
        ((F.col("method") == "name") & (F.col("_key") == F.col("_nk")))
        | ((F.col("method") == "base_name") & (F.col("_key") == F.col("_bk")))).drop("_nk", "_bk")
    pairs = pairs.unionByName(own_pairs).dropDuplicates(["opeid", "method", "cand_unitid"])
    pairs = pairs.join(family_states, (pairs["_family"] == family_states["_family"])
                       & (pairs["cand_st"] == family_states["_fam_st"]), "left").drop(family_states["_family"])
    pairs = pairs.join(taken, pairs["cand_unitid"] == taken["_taken"], "left")
    own_state = F.when(F.col("_self_st").eqNullSafe(F.col("cand_st")), F.lit(1)).otherwise(F.lit(0))
    own_taken = F.when(F.col("self_unitid").eqNullSafe(F.col("cand_unitid")), F.lit(1)).otherwise(F.lit(0))
    in_family_state = (F.coalesce(F.col("_fam_n"), F.lit(0)) - own_state) > 0
    taken_by_other = (F.coalesce(F.col("_taken_n"), F.lit(0)) - own_taken) > 0
    score = (
        F.when(F.col("method") == "name", F.lit(2)).otherwise(F.lit(1))
        + F.when(in_family_state, F.lit(1)).otherwise(F.lit(0))
        - F.when(taken_by_other, F.lit(1)).otherwise(F.lit(0))
    )
    ranked = pairs.withColumn("score", score)
    # Best = highest score, then smallest id; negate the score so one min() decides.
    pick = F.struct((-F.col("score")).alias("s"), F.col("cand_unitid").alias("u"), F.col("cand_name").alias("n"),
                    F.col("cand_st").alias("st"), F.col("method").alias("m"))
    best = ranked.groupBy("opeid", "instnm").agg(
        F.min(pick).alias("_best"), F.count_distinct("cand_unitid").alias("n_candidates"))
    return best.select(
        "opeid", "instnm",
        F.col("_best.u").alias("suggested_unitid"), F.col("_best.n").alias("suggested_name"),
        F.col("_best.st").alias("suggested_st"), F.col("_best.m").alias("method"),
        (-F.col("_best.s")).alias("score"), "n_candidates",
    )
