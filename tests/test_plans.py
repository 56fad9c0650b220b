"""Plan shape: no cartesian products, no row-at-a-time Python UDFs, pruned Parquet scans."""

import pytest

from lifetable.plans import cohort_data, grading, modeling

PLANNED = {
    "grade_survival_report": grading.grade_survival_report,
    "logrank_by_endpoint": grading.logrank_by_endpoint,
    "grade_concordance_by_endpoint": grading.grade_concordance_by_endpoint,
    "pattern_features": cohort_data.pattern_features,
    "current_followup": cohort_data.current_followup,
    "fold_balance_check": cohort_data.fold_balance_check,
    "feature_set_projection": modeling.feature_set_projection,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(PLANNED))
def test_plan_has_no_cartesian_product_or_row_udf(spark, sf001, name):
    plan = _plan(PLANNED[name](spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_tile_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(cohort_data.pattern_shares(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "tiles" in line]
    assert scans
    for line in scans:
        assert "processed_at" not in line and "slide_id" not in line


def test_outcome_filter_reaches_the_scan(spark, sf001):
    plan = _plan(grading.drop_missing_outcome_query(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "IsNotNull(OS)" in scan
    assert "HashAggregate" in plan  # de-duplication happens after the pushed filter
