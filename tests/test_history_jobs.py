import pytest

from riskloom.plans import history as H
from tests.compare import assert_same_rows

CASES = [
    (H.instalment_payment_behaviour, H.PAYMENT_BEHAVIOUR_SQL),
    (H.card_utilization, H.UTILIZATION_SQL),
    (H.bureau_delinquency, H.DELINQUENCY_FLAG_SQL),
    (H.applicant_age_bands, H.AGE_BAND_SQL),
    (H.card_balance_float32, H.FINITE_FLOAT32_SQL),
    (H.recent_card_statements, H.RECENT_FILTER_SQL),
    (H.bureau_numeric_rollup, H.NUMERIC_ROLLUP_SQL),
    (H.previous_category_shares, H.CATEGORY_SHARES_SQL),
    (H.bureau_applicant_status_shares, H.BUREAU_APPLICANT_STATUS_SHARES_SQL),
    (H.bureau_status_migration, H.BUREAU_STATUS_MIGRATION_SQL),
    (H.instalment_behaviour_block, H.INST2_BLOCK_SQL),
    (H.bureau_balance_rollup, H.BUREAU_BALANCE_ROLLUP_SQL),
    (H.bureau_balance_status_shares, H.BUREAU_STATUS_SHARES_SQL),
    (H.bureau_with_balance_block, H.ENRICH_CHILD_SQL),
    (H.bureau_two_level_rollup, H.TWO_LEVEL_ROLLUP_SQL),
    (H.pos_recent_rollup, H.RECENT_ROLLUP_SQL),
    (H.pos_recent_status_shares, H.POS_STATUS_RECENT_SHARES_SQL),
    (H.card_recent_statistics, H.CC_RECENT_BLOCK_SQL),
    (H.applicants_with_instalment_block, H.ATTACH_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_expected_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    con = request.getfixturevalue("duck001" if which == "sf001" else "duck_odd")
    result = job(spark, folder)
    expected = con.execute(sql).df()
    assert_same_rows(result, expected)
