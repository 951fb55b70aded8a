"""Physical plan shapes: pushdown, pruning, shuffles, reuse, and no Python in the hot path."""

from __future__ import annotations

from vintagekit.operators.history import first_appearance, total_counts_long
from vintagekit.plans.map_jobs import growth_map_job
from vintagekit.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_filters_pushed_and_columns_pruned(spark, sf001):
    plan = _formatted(spark, growth_map_job(spark, sf001))
    assert "EqualTo(inst_level,I)" in plan
    assert "EqualTo(grad_cohort,0000)" in plan
    assert "EqualTo(cipcode,00)" in plan
    assert "Or(IsNull(source),Not(EqualTo(source,5)))" in plan
    assert "y1_p25_earnings" not in plan and "ingested_at" not in plan


def test_first_appearance_two_exchanges_no_python(spark, sf001):
    df = first_appearance(total_counts_long(read_table(spark, sf001, "release_rows")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_count" in plan  # repeats collapsed map-side, before the first exchange
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_growth_map_reuses_detail_shuffles(spark, sf001):
    df = growth_map_job(spark, sf001)
    df.collect()
    plan = _plan(df)
    assert "ReusedExchange" in plan
    assert "EvalPython" not in plan


def test_crosswalk_join_reuses_institution_partitioning(spark, sf001):
    from vintagekit.plans.growth_map import crosswalk_ids, first_appearance_rows

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = crosswalk_ids(first_appearance_rows(read_table(spark, sf001, "release_rows")),
                           read_table(spark, sf001, "crosswalk_rows"))
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan
    # history side: collapse exchange + one exchange on institution; dimension side: one.
    assert plan.count("Exchange hashpartitioning") == 3
