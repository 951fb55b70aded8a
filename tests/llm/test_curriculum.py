"""Mixing sources: targets by hand-made resharing, schedules by numeric integration."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from vintagekit.llm.curriculum import SCHEDULES, areas, due_time, mix_sources, training_order

DOCS = "doc_id long, text string, source string, size long, bucket string"  # the last two clash with inner names


def _frame(spark, rows):
    return spark.createDataFrame([(i, t, s, -1, "x") for i, t, s in rows], DOCS).repartition(3)


def _targets(sizes):
    """Share by weight, fix what is above three times its source, and share the rest again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    fixed = {}
    while True:
        left = sum(sizes.values()) - sum(fixed.values())
        free = [s for s in order if s not in fixed]
        if not free:
            return fixed
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = [s for s in free if share[s] > 3 * sizes[s]]
        if not above:
            return fixed | share
        fixed |= {s: 3 * sizes[s] for s in above}


def test_targets_are_met_and_positions_follow_the_schedule(spark):
    rng = np.random.default_rng(6)
    rows = [(i, "w " * int(rng.integers(1, 60)), str(rng.choice(["a", "b", "c", "d", "é", "~"], p=[.02, .5, .2, .2, .04, .04])))
            for i in range(3000)]
    rows += [(5000, None, "b"), (5001, "", None), (5002, " \t\n", None), (5003, "two words", None), (None, "no id", "b"), (7, rows[7][1], rows[7][2])]
    rows += [(6000, "long " * 20_000, "c")]
    df = _frame(spark, rows)
    found = mix_sources(df).collect()
    assert len(found) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    want = _targets(sizes)
    for r in found:
        taken[r.source] += r.taken
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        assert 0 <= r.taken <= 3 * r["size"] and r.taken == sum(p.words for p in r.passes)
        assert all(0 < p.position <= 1 for p in r.passes)
    for source in sizes:
        assert abs(taken[source] - want[source]) <= 1

    # Half-way through training, each source has given the share that its schedule says.
    turn = {s: k % 3 for k, s in enumerate(sorted(s for s in sizes if s))}
    for source in "bd":
        early = sum(p.words for r in found if r.source == source for p in r.passes if p.position <= 0.5)
        steps = areas(SCHEDULES[turn[source]])
        first, last = SCHEDULES[turn[source]]
        assert early / want[source] == pytest.approx(float((first + (first + last) / 2) / 2 / 2 / steps[-1]), abs=0.02)

    order = training_order(mix_sources(df))
    positions = [r.position for r in order.collect()]
    assert positions == sorted(positions) and len(positions) == sum(len(r.passes) for r in found)
    assert sorted(map(str, mix_sources(df.repartition(5)).collect())) == sorted(map(str, found))  # reruns agree


def test_due_time_inverts_the_area(spark):
    schedule = (0, 3, 0, 0, 2)
    time = np.linspace(0, 1, 40_001)
    weight = np.interp(time, np.linspace(0, 1, 5), schedule)
    area = np.concatenate([[0], np.cumsum((weight[1:] + weight[:-1]) / 2)])
    shares = [(k + 1) / 50 for k in range(50)]
    df = spark.createDataFrame([(s,) for s in shares], "share double")
    for share, at in df.select("share", due_time(df.share, schedule)).collect():
        assert np.interp(at, time, area / area[-1]) == pytest.approx(share, abs=1e-6)


def test_tables_without_words(spark):
    assert mix_sources(_frame(spark, [(1, "x", "a")]).limit(0)).count() == 0
    rows = mix_sources(_frame(spark, [(1, None, "a"), (2, "", None)])).collect()
    assert [(r.target, r.taken, r.passes) for r in rows] == [(0, 0, [])] * 2
