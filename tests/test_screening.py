"""Feature screening against counting pairs over values computed from the raw tables by DuckDB."""

import numpy as np
import pytest

from riskloom.operators.boosting import pair_auc
from riskloom.plans.history import RECENT_ROLLUP_SQL, TWO_LEVEL_ROLLUP_SQL
from riskloom.plans.screening import feature_screening

VALUES = {
    ("application", "ext_source_2", None, "value"): "SELECT sk_id_curr, ext_source_2 AS v FROM application_train",
    ("application", "occupation_type", None, "share"):
        "SELECT sk_id_curr, (occupation_type IS NULL)::INT AS v FROM application_train",
    ("application", "code_gender", "F", "share"): "SELECT sk_id_curr, (code_gender = 'F')::INT AS v FROM application_train",
    ("prev", "name_contract_status", "Refused", "share"):
        "SELECT sk_id_curr, avg(coalesce(name_contract_status = 'Refused', false)::INT) AS v FROM previous_application GROUP BY 1",
    ("prev", "amt_annuity", None, "count"): "SELECT sk_id_curr, count(amt_annuity) AS v FROM previous_application GROUP BY 1",
    ("bureau3", "bb2__months_balance__min", None, "mean"):
        f"SELECT sk_id_curr, value_mean AS v FROM ({TWO_LEVEL_ROLLUP_SQL}) WHERE source_column = 'bb2__months_balance__min'",
    ("bureau3", "bb2__status", "C", "max"): """
        SELECT sk_id_curr, max(s) AS v FROM bureau LEFT JOIN (
            SELECT sk_id_bureau, avg(coalesce(status = 'C', false)::INT) AS s FROM bureau_balance GROUP BY 1
        ) USING (sk_id_bureau) GROUP BY 1""",
    ("pos_last6", "cnt_instalment", None, "mean"):
        f"SELECT sk_id_curr, value_mean AS v FROM ({RECENT_ROLLUP_SQL}) WHERE source_column = 'cnt_instalment' AND window_months = 6",
}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_screening_matches_counting_pairs(spark, request, tables):
    folder = request.getfixturevalue(tables)
    duck = request.getfixturevalue("duck001" if tables == "sf001" else "duck_odd")
    rows = feature_screening(spark, folder).collect()
    found = {tuple(r)[:4]: r for r in rows}
    assert len(found) == len(rows) > 300
    for feature, sql in VALUES.items():
        joined = duck.execute(f"SELECT target, v FROM application_train JOIN ({sql}) USING (sk_id_curr) WHERE v IS NOT NULL").df()
        row = found[feature]
        assert row.n == len(joined), feature
        expected = pair_auc(joined["target"].to_numpy(), joined["v"].to_numpy().astype(np.float32))
        assert row.auc == pytest.approx(expected, abs=1e-9), feature
