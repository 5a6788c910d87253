"""Calibrating default probabilities: isotonic and logistic (Platt) maps.

Both calibrators are fitted on one row per distinct score (isotonic) or per
(score, label) pair (Platt), weighted by row counts. That pre-aggregation is a
partial aggregate in every task, so the learners see at most one row per
distinct value however many rows share a score.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.metrics import expected_calibration_error, pointwise_metrics, ranking_metrics


def score_groups(scored: DataFrame, y: str = "y", p: str = "p") -> DataFrame:
    """One row per distinct score: ``p, n, y_mean``."""
    return (
        scored.where(F.col(p).isNotNull() & F.col(y).isNotNull())
        .groupBy(F.col(p).cast("double").alias("p"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(F.col(y).cast("double")).alias("y_mean"),
        )
    )


def fit_isotonic(scored: DataFrame, y: str = "y", p: str = "p") -> IsotonicRegressionModel:
    """Non-decreasing least-squares map from score to default rate.

    Fitted on the per-score means weighted by their row counts, which has the
    same solution as fitting every row. Outside the fitted range the map is
    clipped to its end values; between scores it interpolates linearly.
    """
    groups = score_groups(scored, y, p)
    points = VectorAssembler(inputCols=["p"], outputCol="features").transform(groups)
    learner = IsotonicRegression(
        featuresCol="features", labelCol="y_mean", weightCol="n", isotonic=True
    )
    return learner.fit(points)


def apply_isotonic(model: IsotonicRegressionModel, df: DataFrame, p: str, out: str) -> DataFrame:
    feats = "__iso_features"
    assembled = VectorAssembler(inputCols=[p], outputCol=feats).transform(
        df.withColumn(p, F.col(p).cast("double"))
    )
    fitted = model.copy().setFeaturesCol(feats).setPredictionCol(out).transform(assembled)
    return fitted.drop(feats)


def isotonic_table(scored: DataFrame, y: str = "y", p: str = "p") -> DataFrame:
    """``p, n, y_mean, fitted`` for every distinct score."""
    model = fit_isotonic(scored, y, p)
    groups = score_groups(scored, y, p)
    return apply_isotonic(model, groups, "p", "fitted").select(
        "p", F.col("n").cast("bigint"), "y_mean", "fitted"
    )


def fit_platt(scored: DataFrame, y: str = "y", p: str = "p") -> tuple[float, float, int]:
    """Intercept ``a`` and slope ``b`` of ``1 / (1 + exp(-(a + b p)))``
    minimising ``0.5 b^2 + sum of log losses`` (the intercept is not
    penalised); also the number of rows used.

    The raw score itself is the feature, not its logit. MLlib's weighted
    objective is the mean loss plus ``regParam / 2 * b^2``, so ``regParam``
    is ``1 / n``.
    """
    pairs = (
        scored.where(F.col(p).isNotNull() & F.col(y).isNotNull())
        .groupBy(F.col(p).cast("double").alias("p"), F.col(y).cast("double").alias("y"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )
    n = int(pairs.agg(F.sum("w")).first()[0] or 0)
    points = VectorAssembler(inputCols=["p"], outputCol="features").transform(pairs)
    learner = LogisticRegression(
        featuresCol="features",
        labelCol="y",
        weightCol="w",
        regParam=1.0 / max(n, 1),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=1000,
        tol=1e-12,
        family="binomial",
    )
    model = learner.fit(points)
    return float(model.intercept), float(model.coefficients[0]), n


def platt_map(a: float, b: float, p: str | Column) -> Column:
    pp = F.col(p) if isinstance(p, str) else p
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(a) + F.lit(b) * pp.cast("double"))))


def compare_calibrators(scored: DataFrame, y: str = "y", p: str = "p") -> DataFrame:
    """In-sample ``name, auc, brier, logloss, ece_15, mean_pred, chosen`` for
    the isotonic and Platt maps; the lower Brier score is chosen, isotonic on
    a tie."""
    both = calibrated_both(scored, y, p)
    long = both.select(
        F.col(y).alias("y"),
        F.inline(
            F.array(
                F.struct(F.lit("isotonic").alias("name"), F.col("p_iso").alias("q")),
                F.struct(F.lit("platt").alias("name"), F.col("p_platt").alias("q")),
            )
        ),
    )
    ranks = ranking_metrics(long, ["name"], "y", "q").select("name", "auc")
    points = pointwise_metrics(long, ["name"], "y", "q").select(
        "name", "brier", "logloss", "mean_pred"
    )
    ece = expected_calibration_error(long, ["name"], 15, "y", "q").withColumnRenamed(
        "ece", "ece_15"
    )
    table = points.join(ranks, "name").join(ece, "name").collect()
    rows = {r["name"]: r for r in table}
    chosen = "isotonic" if rows["isotonic"]["brier"] <= rows["platt"]["brier"] else "platt"
    data = [
        (name, r["auc"], r["brier"], r["logloss"], r["ece_15"], r["mean_pred"], name == chosen)
        for name, r in sorted(rows.items())
    ]
    return scored.sparkSession.createDataFrame(
        data,
        "name string, auc double, brier double, logloss double, ece_15 double, "
        "mean_pred double, chosen boolean",
    )


def calibrated_both(scored: DataFrame, y: str = "y", p: str = "p") -> DataFrame:
    """The scored rows with ``p_iso`` and ``p_platt`` beside the raw score."""
    iso = fit_isotonic(scored, y, p)
    a, b, _ = fit_platt(scored, y, p)
    valid = scored.where(F.col(p).isNotNull() & F.col(y).isNotNull())
    out = apply_isotonic(iso, valid, p, "p_iso")
    return out.withColumn("p_platt", platt_map(a, b, p))


class ChosenCalibrator:
    """The calibrator chosen on training scores, ready to map new scores."""

    def __init__(self, method: str, isotonic: IsotonicRegressionModel, a: float, b: float):
        self.method = method
        self.isotonic = isotonic
        self.a = a
        self.b = b

    def apply(self, df: DataFrame, p: str = "p", out: str = "p_cal") -> DataFrame:
        if self.method == "isotonic":
            return apply_isotonic(self.isotonic, df, p, out)
        return df.withColumn(out, platt_map(self.a, self.b, p))


def choose_calibrator(scored: DataFrame, y: str = "y", p: str = "p") -> ChosenCalibrator:
    """Fit both maps and keep the one with the lower in-sample Brier score."""
    iso = fit_isotonic(scored, y, p)
    a, b, _ = fit_platt(scored, y, p)
    valid = scored.where(F.col(p).isNotNull() & F.col(y).isNotNull())
    both = apply_isotonic(iso, valid, p, "p_iso").withColumn("p_platt", platt_map(a, b, p))
    yy = F.col(y).cast("double")
    briers = both.agg(
        F.avg(F.pow(F.col("p_iso") - yy, 2)).alias("iso"),
        F.avg(F.pow(F.col("p_platt") - yy, 2)).alias("platt"),
    ).first()
    method = "isotonic" if briers["iso"] <= briers["platt"] else "platt"
    return ChosenCalibrator(method, iso, a, b)
