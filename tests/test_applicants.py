import math

import pytest

from riskloom.functions.names import unique_clean_names
from riskloom.plans import applicants as A
from riskloom.plans import features as FS
from tests.compare import assert_same_rows

CASES = [
    (A.catalog_summary, A.LOAD_TABLES_SQL),
    (A.instalments_projected, A.SCAN_PROJECTED_SQL),
    (A.applicants_base, A.PREPARE_BASE_SQL),
    (A.test_aligned_to_train, A.ALIGN_SCHEMA_SQL),
    (A.applicants_union, A.UNION_SPLITS_SQL),
    (A.applicants_numeric_matrix, A.NUMERIC_MATRIX_SQL),
    (A.applicant_class_weights, A.CLASS_WEIGHTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_applicant_jobs_match_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    con = request.getfixturevalue("duck001" if which == "sf001" else "duck_odd")
    assert_same_rows(job(spark, folder), con.execute(sql).df())


def test_folds_balanced_and_deterministic(spark, sf001):
    folds = A.applicant_folds(spark, sf001)
    rows = folds.groupBy("label", "fold").count().collect()
    for label in (0, 1):
        sizes = [r["count"] for r in rows if r["label"] == label]
        assert max(sizes) - min(sizes) <= 1
    again = A.applicant_folds(spark, sf001).repartition(7)
    assert folds.exceptAll(again).count() == 0
    assert folds.count() == folds.select("sk_id_curr").distinct().count()


def test_holdout_quota(spark, sf001):
    part = A.applicant_holdout(spark, sf001)
    n = part.count()
    valid = part.where("part = 'valid'")
    assert valid.count() == math.ceil(0.15 * n - 1e-9)
    for r in part.groupBy("label").agg({"*": "count"}).collect():
        nv = valid.where(f"label = {r['label']}").count()
        assert abs(nv - 0.15 * r["count(1)"]) < 1


def test_profile_card_columns(spark, sf001):
    prof = {r["column_name"]: r for r in A.card_schema_profile(spark, sf001).collect()}
    assert prof["sk_dpd"]["source_type"] == "int"
    assert prof["months_balance"]["narrow_type"] == "string"
    assert prof["amt_balance"]["narrow_type"] == "double"  # 3.9e39 balances overflow floats
    assert prof["name_contract_status"]["is_categorical"]


def test_clean_names_unique_ignoring_case():
    names = unique_clean_names(["a b", "a-b", "a_b_1", "A B", "Cash loans (x)"])
    assert names == ["a_b", "a_b_1", "a_b_1_1", "A_B_2", "Cash_loans_x"]


def test_value_names(spark, sf001):
    rows = A.applicant_value_names(spark, sf001).collect()
    clean = [r["clean_name"].lower() for r in rows]
    assert len(clean) == len(set(clean))
    assert all(r["raw_name"] for r in rows)


def test_feature_sets_one_row_per_applicant(spark, sf001, duck001):
    n = duck001.execute(
        "SELECT (SELECT count(*) FROM application_train) + (SELECT count(*) FROM application_test)"
    ).fetchall()[0][0]
    for build in (FS.features_v1, FS.features_v2, FS.features_v3):
        df = build(spark, sf001)
        assert df.count() == n
        assert df.select("sk_id_curr").distinct().count() == n
    matrix = FS.v3_train_test_matrix(spark, sf001)
    types = {t for c, t in matrix.dtypes if c not in ("sk_id_curr", "split", "label")}
    assert types == {"float"}


def test_feature_coverage(spark, sf001):
    rows = FS.feature_coverage(spark, sf001).collect()
    v3_cols = len(FS.features_v3(spark, sf001).columns) - 3
    for split in ("train", "test"):
        mine = [r for r in rows if r["split"] == split]
        assert sum(r["n_columns"] for r in mine) == v3_cols
        assert all(0.0 <= r["null_share"] <= 1.0 for r in mine)
    assert {r["block"] for r in rows} >= {"base", "bureau", "prev", "bureau3", "inst2"}
