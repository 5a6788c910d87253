"""Checks on physical plans: the jobs stay in the JVM, shuffle once per
block, and push pruning and filters into the Parquet scan."""

from riskloom.plans import history as H

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "MapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_jobs_have_no_python_stages(spark, sf001):
    jobs = [H.instalment_behaviour_block, H.card_recent_statistics, H.bureau_two_level_rollup,
            H.pos_recent_status_shares, H.previous_category_shares, H.applicants_with_instalment_block]
    for job in jobs:
        plan = _plan(job(spark, sf001))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_one_shuffle_per_rollup_block(spark, sf001):
    for job in (H.instalment_behaviour_block, H.bureau_balance_rollup, H.bureau_numeric_rollup):
        plan = _plan(job(spark, sf001))
        assert plan.count("Exchange hashpartitioning") == 1, job.__name__


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(H.instalment_behaviour_block(spark, sf001))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "num_instalment_version" not in scan and "num_instalment_number" not in scan
    assert "days_entry_payment" in scan


def test_window_filter_reaches_scan(spark, sf001):
    plan = _plan(H.pos_recent_rollup(spark, sf001))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "GreaterThanOrEqual(months_balance,-12)" in scan


def test_feature_join_chain_shuffles_each_side_once(spark, sf001):
    from riskloom.plans import features as FS

    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold",
                                            "spark.sql.adaptive.enabled")}
    # Sort-merge joins throughout, as when every block is too large to broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(FS.features_v3(spark, sf001))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    # Applicants once, five blocks once each, and the credit-level join of
    # bureau with its monthly rollup: blocks keep their aggregate partitioning.
    assert plan.count("Exchange hashpartitioning") == 8
    assert plan.count("SortMergeJoin") == 6


def test_final_model_features_are_computed_once(spark, sf001):
    """Not once for labelled applicants and again for the others."""
    from riskloom.plans import scoring

    plan = scoring.v2_one_hot_matrix(spark, sf001)[0]._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Union") == 1  # of the applicants
