"""Index of the reference SQL texts by query name."""

from lifetable.plans import cohort_data_sql as D
from lifetable.plans import grading_sql as G

ALL = {
    "kaplan_meier": G.KAPLAN_MEIER_BY_GRADE,
    "survival_at_horizon_by_grade": G.SURVIVAL_AT_60_BY_GRADE,
    "at_risk_table": G.AT_RISK_BY_GRADE,
    "grade_concordance": G.GRADE_CONCORDANCE_PAIRS,
    "recode_grade": G.RECODED_GRADES,
    "who_grade": G.WHO_GRADE,
    "event_counts": G.EVENT_COUNTS,
    "censor_at_horizon": G.CENSORED_AT_60,
    "median_survival_by_grade": G.MEDIAN_SURVIVAL_BY_GRADE,
    "logrank_test": G.LOGRANK_ONE_VS_REST,
    "pairwise_logrank": G.PAIRWISE_LOGRANK,
    "multivariate_logrank": G.MULTIVARIATE_LOGRANK,
    "who_vs_reported_grade": G.WHO_VS_REPORTED,
    "cohort_quality_audit": G.COHORT_QUALITY_AUDIT,
    "grade_concordance_by_endpoint": G.GRADE_CONCORDANCE_BY_ENDPOINT,
    "km_by_endpoint_grade": G.KM_BY_ENDPOINT_GRADE,
    "drop_missing_outcome": G.OUTCOME_PRESENT,
    "drop_no_followup": G.OUTCOME_WITH_FOLLOWUP,
    "endpoint_long": G.ENDPOINTS_LONG,
    "filter_graded": G.KNOWN_GRADES_ONLY,
    "one_vs_rest_groups": G.ONE_VS_REST_LABELS,
    "ordinal_grade_score": G.ORDINAL_GRADE,
    "km_confidence_band": G.KM_BAND_BY_GRADE,
    "logrank_by_endpoint": G.LOGRANK_BY_ENDPOINT_AND_HORIZON,
    "grade_survival_report": G.GRADE_REPORT_SUMMARY,
    "g1_vs_rest_report": G.G1_VS_REST_SUMMARY,
    "g3_vs_rest_report": G.G3_VS_REST_SUMMARY,
    "who_grade_survival_report": G.WHO_GRADE_REPORT_SUMMARY,
    "threshold_report": G.THRESHOLD_REPORT_AT_MEDIAN,
    "pattern_shares": D.PATTERN_SHARES,
    "overall_features": D.OVERALL_TILE_STATISTICS,
    "fold_manifest_load": D.LONG_FOLD_MANIFEST,
    "apply_splits": D.FOLD_MEMBERS,
    "fold_balance_check": D.FOLD_BALANCE,
    "followup_latency_audit": D.FOLLOWUP_LATENCY,
    "risk_cutoff": D.RISK_CUTOFFS,
    "assign_risk_group": D.RISK_GROUPS_AT_TRAIN_MEDIAN,
    "manifest_coverage": D.MANIFEST_COVERAGE,
    "pattern_features": D.PATTERN_STATISTICS_LONG,
    "tile_quality_audit": D.TILE_QUALITY_COUNTS,
    "followup_refresh": D.REFRESHED_COHORT,
    "concordance_by_feature": D.FEATURE_CONCORDANCE,
}
