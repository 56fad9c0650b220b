import pytest

from lifetable.plans import cohort_data, grading, modeling, reference_sql
from tests.oracle import assert_same

QUERIES = {
    "drop_missing_outcome": grading.drop_missing_outcome_query,
    "drop_no_followup": grading.drop_no_followup_query,
    "endpoint_long": grading.endpoint_long_query,
    "filter_graded": grading.filter_graded_query,
    "one_vs_rest_groups": grading.one_vs_rest_groups,
    "ordinal_grade_score": grading.ordinal_grade_score,
    "km_confidence_band": grading.km_confidence_band,
    "logrank_by_endpoint": grading.logrank_by_endpoint,
    "pattern_features": cohort_data.pattern_features,
    "tile_quality_audit": cohort_data.tile_quality_audit,
    "followup_refresh": cohort_data.followup_refresh,
    "concordance_by_feature": modeling.concordance_by_feature,
    "grade_survival_report": grading.grade_survival_report,
    "g1_vs_rest_report": grading.g1_vs_rest_report,
    "g3_vs_rest_report": grading.g3_vs_rest_report,
    "who_grade_survival_report": grading.who_grade_survival_report,
    "threshold_report": modeling.threshold_report,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, sf01, name):
    assert_same(QUERIES[name](spark, sf01), sf01, reference_sql.ALL[name])
