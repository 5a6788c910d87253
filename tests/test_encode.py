"""Encoding text columns, small and large."""

from pyspark.sql import functions as F

from riskloom.operators import encode, ordered
from riskloom.operators.encode import numeric_matrix, one_hot_joint


def test_a_column_with_many_values_is_ranked_by_spark(spark, monkeypatch):
    rows = spark.range(30_000).select(
        F.col("id").alias("sk_id_curr"), F.lit("train").alias("split"),
        F.when(F.col("id") % 7 > 0, F.concat(F.lit("é\U0001f600"), F.hash(F.col("id") % 20_000).cast("string"))).alias("free text"),
        F.when(F.col("id") % 2 > 0, "odd").otherwise("even").alias("small"),
    )
    seen = []
    fit = encode.fit_vocabulary
    monkeypatch.setattr(encode, "fit_vocabulary", lambda df, columns: seen.extend(columns) or fit(df, columns))
    matrix, names = numeric_matrix(rows, keep=["sk_id_curr"])
    found = matrix.toPandas().set_index("sk_id_curr")
    texts = {r["sk_id_curr"]: r["free text"] for r in rows.collect()}
    place = {text: n for n, text in enumerate(sorted({t for t in texts.values() if t}))}
    assert "free text" not in seen and len(place) > 15_000
    code = found[names[1]]
    assert all(code[key] == place.get(text, -1) for key, text in texts.items())
    assert set(found[names[2]]) == {0.0, 1.0}
    assert ordered.ranked_values(rows.limit(0), "small", "rank").isEmpty()


def test_one_hot_values(spark, sf001, duck001):
    """Each indicator against SQL, for values of train and test alike."""
    train, test = (spark.read.parquet(f"{sf001}/application_{part}.parquet") for part in ("train", "test"))
    matrix, names = one_hot_joint(train, test)
    for name, condition in (
        ("code_gender_F", "code_gender = 'F'"), ("occupation_type_nan", "occupation_type IS NULL"),
        ("flag_own_car_Y", "flag_own_car = 'Y'"),
    ):
        sql = " UNION ALL ".join(f"SELECT sk_id_curr FROM application_{part} WHERE {condition}" for part in ("train", "test"))
        expected = {row[0] for row in duck001.execute(sql).fetchall()}
        assert name in names
        assert {r[0] for r in matrix.where(F.col(name) == 1).select("sk_id_curr").collect()} == expected
        assert matrix.where(F.col(name).isNull() | ~F.col(name).isin(0.0, 1.0)).isEmpty()
