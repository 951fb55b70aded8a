"""Approximate views, sampling, id clusters and name suggestions."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from vintagekit.plans.audit_jobs import (
    approx_distinct_institutions_job,
    approx_grad_count_quantiles_job,
    stratified_release_sample_job,
)
from vintagekit.plans.crosswalk_jobs import crosswalk_id_clusters, name_match_accuracy
from vintagekit.plans.growth_map import first_appearance_rows
from vintagekit.sources.tables import read_table


def test_distinct_estimate_within_five_percent(spark, sf01):
    est = dict(approx_distinct_institutions_job(spark, sf01).collect())
    exact = dict(read_table(spark, sf01, "release_rows").groupBy("vintage").agg(
        F.count_distinct("institution")).collect())
    assert est.keys() == exact.keys()
    assert all(abs(est[v] - exact[v]) <= 0.05 * exact[v] for v in exact)


def test_quantile_ranks_within_tolerance(spark, sf01):
    got = {r.degree_level: r for r in approx_grad_count_quantiles_job(spark, sf01).collect()}
    first = first_appearance_rows(read_table(spark, sf01, "release_rows")).filter("grad_count IS NOT NULL")
    values = defaultdict(list)
    for r in first.select("degree_level", "grad_count").collect():
        values[r.degree_level].append(r.grad_count)
    assert got.keys() == values.keys()
    for level, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[level].n == n
        for q, value in ((0.5, got[level].p50), (0.9, got[level].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_sample_size_and_reproducible(spark, sf01):
    a = stratified_release_sample_job(spark, sf01)
    b = stratified_release_sample_job(spark, sf01)
    assert sorted(a.collect(), key=str) == sorted(b.collect(), key=str)
    sizes = dict(a.groupBy("vintage").count().collect())
    totals = dict(read_table(spark, sf01, "release_rows").groupBy("vintage").count().collect())
    for v, n in totals.items():
        k = sizes.get(v, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
        if n >= 1000:
            assert k > 0


def test_clusters_match_union_find(spark):
    # Made-up crosswalk: a chain through shared ids, a no-match row, an empty match.
    rows = [("A", "1", "1"), ("B", "1", "1"), ("B", "2", "2"), ("C", "2", "3"), ("D", "3", "1"),
            ("E", "", "1"), ("F", "4", "5"), ("G", "5", "1"), ("H", "5", "4"), ("A", "1", "1")]
    xw = spark.createDataFrame(rows, "opeid string, ipedsmatch string, source string")
    got = {(r.node_type, r.node_id): (r.cluster_id, r.cluster_size) for r in crosswalk_id_clusters(xw).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for o, u, s in rows:
        if s == "5":
            continue
        find(("opeid", o))
        if u:
            a, b = find(("opeid", o)), find(("unitid", u))
            parent[a] = b
    comps = defaultdict(list)
    for node in list(parent):
        comps[find(node)].append(node)
    want = {}
    for members in comps.values():
        cid = min(n[1] for n in members if n[0] == "opeid")
        for n in members:
            want[n] = (cid, len(members))
    assert got == want


def test_name_suggestions_held_out_accuracy(spark, data_root):
    import os

    tables = os.path.join(data_root, "sf0.1")
    r = name_match_accuracy(read_table(spark, tables, "crosswalk_rows"),
                            read_table(spark, tables, "school_locations")).first()
    assert r.n_known > 100
    assert r.n_correct / r.n_known >= 0.9


def test_long_chain_and_star_components(spark):
    from vintagekit.operators.graph import components

    # Made-up graph: a 40-node chain in shuffled id order, a star, and a lone node.
    chain = [(f"c{(i * 7) % 40:02d}", f"c{((i + 1) * 7) % 40:02d}") for i in range(39)]
    star = [("s00", f"s{i:02d}") for i in range(1, 15)]
    edges = spark.createDataFrame(chain + star, "a string, b string")
    nodes = spark.createDataFrame([(n,) for e in chain + star for n in e] + [("z",)], "node string")
    got = dict(components(edges, nodes).collect())
    chain_nodes = {n for e in chain for n in e}
    assert {got[n] for n in chain_nodes} == {min(chain_nodes)}
    assert {got[n] for e in star for n in e} == {"s00"}
    assert got["z"] == "z"


def test_name_suggestions_match_brute_force(spark):
    from vintagekit.operators.name_match import suggest_locations

    # Made-up locations: same names in one state, taken and free, campus suffixes.
    locs = [("900001", "Maple College", "06"), ("900002", "Maple College", "06"), ("900003", "Maple College", "48"),
            ("900004", "Oak Institute, North Campus", "12"), ("900005", "Oak Institute", "12"),
            ("900006", "Élan University", "36"), ("900007", "Elan University", "36")]
    known = [("01000100", "900001"), ("01000200", "900005")]
    unmatched = [("01000101", "Maple College "), ("02000100", "maple college"), ("01000201", "Oak Institute, South"),
                 ("03000100", "Elan University"), ("04000100", "Unknown School")]
    got = {r.opeid: (r.suggested_unitid, r.score) for r in suggest_locations(
        spark.createDataFrame([(o, n.strip()) for o, n in unmatched], "opeid string, instnm string"),
        spark.createDataFrame(known, "opeid string, unitid string"),
        spark.createDataFrame(locs, "UNITID string, NAME string, STFIP string")).collect()}

    import re
    import unicodedata

    def key(s):
        s = unicodedata.normalize("NFKD", s.lower()).encode("ascii", "ignore").decode()
        return re.sub(r"[^a-z0-9]+", " ", s).strip()

    def base(s):
        return key(re.split(r",| - ", s)[0])

    st = {u: s for u, _, s in locs}
    fam = {(o[:6], st[u]) for o, u in known}
    taken = {u for _, u in known}
    want = {}
    for o, n in unmatched:
        n = n.strip()
        best = None
        for u, name, s in locs:
            for method, k_u, k_l, w in (("name", key(n), key(name), 2), ("base_name", base(n), base(name), 1)):
                if k_u and k_u == k_l:
                    score = w + ((o[:6], s) in fam) - (u in taken)
                    cand = (-score, u)
                    best = cand if best is None or cand < best else best
        if best is not None:
            want[o] = (best[1], -best[0])
    assert got == want
