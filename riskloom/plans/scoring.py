"""Training and scoring jobs: cross-validated V3 scores, the fold ensemble,
the class-weighted final model on V2 one-hot features, and the end-to-end
scoring run that writes every result file.

The model matrix is written to the shared checkpoint folder before training,
which cuts the long lineage of the feature plan (a lost executor re-reads it
instead of re-running every rollup), and so are the scores that many small
evaluation jobs read.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.operators.bins import calibration_table, score_histogram
from riskloom.operators.boosting import (
    BoostSettings,
    ModelSet,
    fit_models,
    mean_probability,
    split_counts,
)
from riskloom.operators.calibration import choose_calibrator
from riskloom.operators.encode import numeric_matrix, one_hot_matrix
from riskloom.operators.metrics import auc_gain, pointwise_metrics, ranking_metrics
from riskloom.operators.reasons import explain_scores
from riskloom.operators.splits import stratified_folds, stratified_holdout
from riskloom.plans.evaluation import fold_aucs, metrics_record, report_tables
from riskloom.plans.features import features_v2, v3_matrix
from riskloom.session import scratch_path, stored
from riskloom.sources import sinks
from riskloom.sources.tables import read_table

KEY = "sk_id_curr"
DEFAULT_SETTINGS = BoostSettings()
FINAL_SETTINGS = BoostSettings(step_size=0.05, patience=120)


@dataclass
class CrossValidated:
    oof: DataFrame  # sk_id_curr, fold, label, p
    test: DataFrame  # sk_id_curr, p (mean of the fold models)
    models: ModelSet


def with_parts(matrix: DataFrame, divide: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The matrix, written, with the part that ``divide`` puts each labelled row in; NULL for
    the others.

    Parts only depend on keys and labels, so they are known before the features are computed,
    and the wide rows are written once."""
    labelled = F.col("split") == "train"
    parts = divide(stored(matrix.where(labelled).select(KEY, "label"), "labels"))
    parts = parts.withColumnRenamed(KEY, "__key")
    return stored(matrix.join(parts, (F.col(KEY) == F.col("__key")) & labelled, "left").drop("__key"), "matrix")


def fit_folds(
    matrix: DataFrame, features: list[str], settings: BoostSettings, k: int, seed: int
) -> tuple[ModelSet, DataFrame]:
    """One model per fold of the labelled rows, which never saw it, and the written matrix
    with their ``fold``."""
    matrix = with_parts(matrix, lambda labels: stratified_folds(labels, k, seed).select(KEY, "fold"))
    return fit_models(matrix.where("fold IS NOT NULL"), features, range(k), settings, KEY, part="fold"), matrix


def cross_validate(
    matrix: DataFrame,
    features: list[str],
    settings: BoostSettings = DEFAULT_SETTINGS,
    k: int = 5,
    seed: int = 42,
) -> CrossValidated:
    """One model per fold of the labelled rows; each scores its held-out fold
    and the test rows, and test scores are averaged over the folds."""
    models, matrix = fit_folds(matrix, features, settings, k, seed)
    oof = mean_probability(models, matrix.where("fold IS NOT NULL"), [KEY, "fold", "label"], held_out="fold")
    oof = oof.select(KEY, F.col("fold").cast("int"), F.col("label").cast("int"), "p")
    test = mean_probability(models, matrix.where(F.col("split") == "test"), [KEY])
    return CrossValidated(stored(oof, "oof"), stored(test, "test"), models)


def v3_cross_validated(spark: SparkSession, root: str) -> CrossValidated:
    matrix, features = v3_matrix(spark, root)
    return cross_validate(matrix, features)


def oof_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each labelled applicant scored by the fold model that never saw it."""
    return v3_cross_validated(spark, root).oof


def fold_ensemble(spark: SparkSession, root: str) -> DataFrame:
    """Test applicants scored with the mean probability of the fold models."""
    return v3_cross_validated(spark, root).test


def fold_auc(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold AUC per fold with their mean and population deviation."""
    return fold_aucs(v3_cross_validated(spark, root).oof, y="label")


def fit_holdout(
    matrix: DataFrame, features: list[str], settings: BoostSettings, share: float = 0.15, seed: int = 42,
    weigh_defaults: bool = False,
) -> tuple[ModelSet, DataFrame]:
    """One model on a seeded, label-balanced part of the labelled rows, and the written matrix
    with ``held_out`` 1 where they decided when to stop, else 0."""
    held_out = (F.col("part") == "valid").cast("int").alias("held_out")
    matrix = with_parts(matrix, lambda labels: stratified_holdout(labels, share, seed).select(KEY, held_out))
    rows = matrix.where("held_out IS NOT NULL")
    return fit_models(rows, features, [1], settings, KEY, part="held_out", weigh_defaults=weigh_defaults), matrix


def boosted_fit(spark: SparkSession, root: str) -> DataFrame:
    """One fit on the V3 features with a seeded 85/15 split: the validation
    AUC after every boosting round and the rounds kept by early stopping."""
    matrix, features = v3_matrix(spark, root)
    models, _ = fit_holdout(matrix.where(F.col("split") == "train"), features, DEFAULT_SETTINGS)
    booster = models.boosters[0]
    rows = [(i + 1, a, i < booster.n_trees) for i, a in enumerate(booster.round_aucs)]
    return spark.createDataFrame(rows, "round int, auc double, kept boolean")


@dataclass
class FinalModel:
    models: ModelSet
    n_train: int
    n_valid: int
    pos_weight: float
    holdout_auc: float | None


def train_final_model(
    matrix: DataFrame, features: list[str], settings: BoostSettings = FINAL_SETTINGS,
    share: float = 0.15, seed: int = 42,
) -> tuple[FinalModel, DataFrame]:
    """One class-weighted model on a seeded, label-balanced 85% split, and the written matrix;
    positives weigh ``n_neg / max(n_pos, 1)`` of the training part."""
    models, matrix = fit_holdout(matrix, features, settings, share, seed, weigh_defaults=True)
    rows = matrix.where("held_out IS NOT NULL")
    counts = {(r["held_out"], r["label"]): r["count"] for r in rows.groupBy("held_out", "label").count().collect()}
    n_pos, n_neg = counts.get((0, 1), 0), counts.get((0, 0), 0)
    scored = mean_probability(models, rows.where("held_out = 1"), ["label"]).withColumnRenamed("label", "y")
    auc = ranking_metrics(scored).first()["auc"]
    n_valid = sum(n for (held_out, _), n in counts.items() if held_out)
    return FinalModel(models, n_pos + n_neg, n_valid, n_neg / max(n_pos, 1), auc), matrix


def v2_one_hot_matrix(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    """V2 features of both splits with every text column one-hot encoded."""
    return one_hot_matrix(features_v2(spark, root), (KEY, "split", "label"))


def v2_trained(spark: SparkSession, root: str) -> tuple[FinalModel, DataFrame]:
    """The final model and the matrix it was trained on (both splits)."""
    return train_final_model(*v2_one_hot_matrix(spark, root))


def v2_final_model(spark: SparkSession, root: str) -> FinalModel:
    return v2_trained(spark, root)[0]


def final_model(spark: SparkSession, root: str) -> DataFrame:
    """Split sizes, positive weight and holdout AUC of the final model."""
    fm = v2_final_model(spark, root)
    return spark.createDataFrame(
        [(fm.n_train, fm.n_valid, fm.pos_weight, fm.holdout_auc)],
        "n_train bigint, n_valid bigint, pos_weight double, holdout_auc double",
    )


def most_used(models: ModelSet, number: int, top: int) -> list[tuple[int, str, int]]:
    """``rank, feature, importance`` of the features that most splits of a model use."""
    counts = split_counts(models, number)
    ranked = sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:top]
    return [(i, name, n) for i, (name, n) in enumerate(ranked, 1)]


def top_features(spark: SparkSession, fm: FinalModel, top: int = 30) -> DataFrame:
    rows = most_used(fm.models, 0, top)
    return spark.createDataFrame(rows, "rank int, feature string, importance bigint")


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """The 30 features of the final model used by the most splits."""
    return top_features(spark, v2_final_model(spark, root))


def v2_final_model_run(spark: SparkSession, root: str) -> DataFrame:
    """The V2 job end to end: all-time features, joint one-hot encoding, one
    class-weighted model, its holdout AUC and its top features."""
    fm = v2_final_model(spark, root)
    top = top_features(spark, fm)
    return top.select(
        "rank",
        "feature",
        "importance",
        F.lit(fm.holdout_auc).alias("holdout_auc"),
        F.lit(fm.models.boosters[0].n_trees).alias("n_trees"),
        F.lit(len(fm.models.features)).alias("n_features"),
    )


def scoring_run(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Raw tables to written results: V3 features, five-fold boosted trees,
    test scores, metrics, calibration and diagnostic tables under ``out_dir``.

    Returns the written test score file, read back.
    """
    cv = v3_cross_validated(spark, root)
    base = out_dir.rstrip("/")
    app = read_table(spark, root, "application_train").select(KEY, "code_gender", "days_birth")
    train = cv.oof.withColumnRenamed("label", "y").join(app, KEY, "inner").persist()
    sub_path = sinks.write_scores(cv.test, f"{base}/submission_best_v3.csv")
    metrics = metrics_record(train, cv.test, "v3")
    tables = report_tables(train)
    sinks.write_results(f"{base}/results", metrics, tables)
    chosen = choose_calibrator(train)
    calibrated = chosen.apply(cv.test, "p", "p_cal")
    sinks.write_scores(calibrated, f"{base}/submission_v3_calibrated_{chosen.method}.csv",
                       score="p_cal")
    hist = score_histogram(
        train.select(F.lit("oof").alias("score_set"), "p").unionByName(
            cv.test.select(F.lit("test").alias("score_set"), "p")
        )
    )
    sinks.write_small_csv(hist, f"{base}/score_histograms.csv")
    return sinks.read_scores(spark, sub_path)


def v3_scoring_run(spark: SparkSession, root: str) -> DataFrame:
    """The end-to-end V3 scoring run, writing under the shared scratch folder."""
    return scoring_run(spark, root, scratch_path(spark, "v3-run"))


def fold_importance(spark: SparkSession, root: str, top: int = 30) -> DataFrame:
    """Per fold model of the V3 cross-validation, its ``top`` features by
    split count (over the trees it keeps), to see what the ensemble leans on."""
    cv = v3_cross_validated(spark, root)
    rows = [(f, *row) for f in range(len(cv.models.boosters)) for row in most_used(cv.models, f, top)]
    return spark.createDataFrame(rows, "fold int, rank int, feature string, importance bigint")


def score_decile_report(spark: SparkSession, root: str) -> DataFrame:
    """Applicants, defaults and score range per decile of the out-of-fold V3
    scores, lowest scores first, to set the cut-offs of a credit policy."""
    return decile_report(v3_cross_validated(spark, root).oof)


def decile_report(oof: DataFrame) -> DataFrame:
    """``decile, n, n_default, default_rate, p_min, p_max`` of scored, labelled
    rows. Tied scores share a decile; an empty decile keeps its row."""
    bins = calibration_table(oof, y="label")
    order = Window.orderBy("bin")  # ten rows at most
    defaults = F.round(F.col("event_rate") * F.col("n")).cast("bigint")
    return bins.select(
        F.row_number().over(order).alias("decile"),
        "n",
        F.coalesce(defaults, F.lit(0)).alias("n_default"),
        F.col("event_rate").alias("default_rate"),
        "p_min",
        "p_max",
    )


# Prefixes of the blocks that V3 adds to V1.
V3_ONLY = ("bureau3__", "inst2__", "pos_last", "cc_last")


def feature_set_scores(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Cross-validated scores with the V1, V2 and V3 features, on the same folds with the
    same settings. V1 is a part of V3, so both are read from one matrix. One set's models don't
    fill a cluster, so the sets are fitted side by side."""
    v3, names = v3_matrix(spark, root)
    v3 = stored(v3, "matrix")
    v2 = numeric_matrix(features_v2(spark, root), keep=(KEY, "split", "label"))
    sets = {"v1": (v3, [n for n in names if not n.startswith(V3_ONLY)]), "v2": v2, "v3": (v3, names)}
    with ThreadPoolExecutor(len(sets)) as pool:
        fits = {name: pool.submit(cross_validate, matrix, features) for name, (matrix, features) in sets.items()}
        return {name: fit.result().oof for name, fit in fits.items()}


def feature_set_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated score quality of the V1, V2 and V3 features, to decide which set to
    score with."""
    rows = []
    for name, oof in feature_set_scores(spark, root).items():
        rank = ranking_metrics(oof, y="label").first()
        point = pointwise_metrics(oof, y="label").first()
        folds = [r["auc"] for r in fold_aucs(oof, y="label").orderBy("fold").collect()]
        rows.append((name, rank["n"], rank["auc"], rank["average_precision"],
                     point["brier"], point["logloss"], folds))
    return spark.createDataFrame(
        rows, "feature_set string, n bigint, auc double, pr_auc double, brier double, "
        "logloss double, fold_auc array<double>",
    )


def feature_set_gain(spark: SparkSession, root: str) -> DataFrame:
    """Whether a richer feature set ranks the same applicants better by more than chance."""
    scores = feature_set_scores(spark, root)
    pairs = [("v1", "v2"), ("v1", "v3"), ("v2", "v3")]
    rows = [(*pair, *auc_gain(*(scores[name] for name in pair), KEY, "label")) for pair in pairs]
    return spark.createDataFrame(
        rows, "baseline string, challenger string, n bigint, auc_baseline double, "
        "auc_challenger double, gain double, std_error double, p_value double",
    )


def gender_gap_reasons(spark: SparkSession, root: str) -> DataFrame:
    """What each feature adds to the final model's log odds for women and for men among the
    test applicants, and the gap between them; the row without a feature has the log odds."""
    fm, matrix = v2_trained(spark, root)
    people = read_table(spark, root, "application_test").select(KEY, F.col("code_gender").alias("gender"))
    rows = matrix.where(F.col("split") == "test").join(people.where(F.col("gender").isin("F", "M")), KEY)
    parts = stored(explain_scores(fm.models, rows, ["gender"]), "reasons")
    return mean_contributions(parts, [n for n, used in split_counts(fm.models).items() if used])


def mean_contributions(parts: DataFrame, features: list[str]) -> DataFrame:
    """``feature, mean_f, mean_m, gap`` of explained scores with a ``gender``.

    Contributions of 0 have no row, so sums are divided by the applicants, each of whom has
    one row for the base. Without applicants of a gender its mean and the gap are NULL."""
    genders = {"mean_f": "F", "mean_m": "M"}
    people = {r["gender"]: r["count"] for r in parts.where("feature IS NULL").groupBy("gender").count().collect()}

    def means(value: str) -> list[Column]:
        return [
            (F.coalesce(F.sum(F.when(F.col("gender") == g, F.col(value))), F.lit(0.0)) / F.lit(people.get(g))).alias(name)
            for name, g in genders.items()
        ]

    names = parts.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    each = parts.where("feature IS NOT NULL").select("feature", "gender", "contribution")
    each = names.join(each, "feature", "left").groupBy("feature").agg(*means("contribution"))
    odds = parts.where("feature IS NULL").withColumn("odds", F.log(F.col("p") / (1 - F.col("p"))))
    whole = odds.agg(*means("odds")).select(F.lit(None).cast("string").alias("feature"), *genders)
    return each.union(whole).withColumn("gap", F.col("mean_m") - F.col("mean_f"))


def score_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Why each test applicant got its score from the final model: the log-odds
    of default split into a base (null feature) and one contribution per
    feature, the strongest risk first, for reasons given with a refusal."""
    fm, matrix = v2_trained(spark, root)
    parts = explain_scores(fm.models, matrix.where(F.col("split") == "test"), [KEY])
    order = Window.partitionBy(KEY, F.isnull("feature")).orderBy(F.desc("contribution"), "feature")
    rank = F.when(F.col("feature").isNotNull(), F.row_number().over(order))
    return parts.select(KEY, "feature", "contribution", rank.alias("reason_rank"), "p")
