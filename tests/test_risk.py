"""Tests for scorecard fitting (vs. a Newton solver), the train/test split, and metrics (vs. pairwise AUC)."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, sequence, when

from loanloom.operators import evaluation, features, scorecard
from loanloom.plans import risk
from loanloom.queries import risk as risk_queries
from loanloom.sources.folders import Folder
from loanloom.sources.schemas import LOANS, SCORECARD
from tests.books import frame, loan, collect_sorted_rows, write_input_tables


@pytest.fixture(scope="module")
def sample(spark, data_root) -> Folder:
    return Folder(spark, str(data_root / "sf0.01"))


def terms(spark, scale: float, **coefficients: float):
    rows = [
        dict(zip(SCORECARD.columns, (name, 0.0, scale, value)))
        for name, value in coefficients.items()
    ]
    return frame(spark, SCORECARD, rows)


def fit_newton_reference(loans) -> np.ndarray:
    """Return the intercept and coefficients that minimize the class-balanced, L2-regularized log-loss."""
    rows = features.build_feature_table(loans).filter("is_complete").collect()
    raw_features = np.array(
        [
            [row[name] for name in features.NUMERIC_FEATURES] + row.region_flags
            for row in rows
        ],
        float,
    )
    labels = np.array([row.is_bad for row in rows])
    scaled = (raw_features - raw_features.mean(0)) / np.where(
        np.ptp(raw_features, axis=0) > 0, raw_features.std(0), 1
    )
    design = np.column_stack([np.ones(len(rows)), scaled])
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([0.0] + [1.0] * raw_features.shape[1])
    beta = np.zeros(design.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-design @ beta))
        hessian = design.T @ (design * (weights * p * (1 - p))[:, None]) + penalty
        beta -= np.linalg.solve(
            hessian, design.T @ (weights * (p - labels)) + penalty @ beta
        )
    return beta


def compute_pairwise_auc(rows) -> float | None:
    bad, good = (
        np.array([row.default_prob for row in rows if row.is_bad == label])
        for label in (1, 0)
    )
    return (
        float((np.sign(bad[:, None] - good[None, :]).mean() + 1) / 2)
        if len(bad) and len(good)
        else None
    )


def assert_fit_is_optimal(loans):
    regions = sorted({row.region for row in loans.select("region").dropna().collect()})[
        1:
    ]
    names = [
        "intercept",
        *features.NUMERIC_FEATURES,
        *(f"region_{region}" for region in regions),
    ]
    fitted = {term.feature: term.coefficient for term in scorecard.fit(loans).collect()}
    assert fitted == pytest.approx(
        dict(zip(names, fit_newton_reference(loans))), abs=1e-4
    )


def test_fit_finds_optimum(sample):
    assert_fit_is_optimal(sample.read(LOANS))


def test_fit_finds_optimum_on_edge_case_loans_with_region_shuffle_join(
    spark, awkward_dir, small_keys_are_hot
):
    assert_fit_is_optimal(Folder(spark, awkward_dir).read(LOANS))


def test_fit_finds_optimum_when_rare_regions_have_one_class(spark, data_root):
    rare_loans = [
        loan(1, region="XA"),
        loan(2, region="XB", loan_status="defaulted"),
        loan(3, region="XC", term_months=0),
    ]
    assert_fit_is_optimal(
        Folder(spark, str(data_root / "sf0.1"))
        .read(LOANS)
        .union(frame(spark, LOANS, rare_loans))
    )


def test_fit_handles_constant_features_and_separable_classes(spark):
    loans = [
        loan(
            n,
            interest_rate=f"0.{n + 10}",
            loan_status="defaulted" if n > 6 else "active",
        )
        for n in range(10)
    ]
    assert_fit_is_optimal(frame(spark, LOANS, loans))


def test_split_holds_out_20_percent_per_class_regardless_of_partitioning(sample):
    loans = sample.read(LOANS)
    split = collect_sorted_rows(features.split(loans))
    assert split == collect_sorted_rows(
        features.split(loans.repartition(7).sortWithinPartitions(desc("loan_id")))
    )
    assert len(split) == loans.filter("term_months != 0").count()
    counts = Counter(row[1:] for row in split)
    for label in (0, 1):
        assert counts[label, "test"] == round(
            (counts[label, "test"] + counts[label, "train"]) / 5
        )
    for quarter in np.array_split([row[2] == "test" for row in split], 4):
        assert quarter.mean() == pytest.approx(0.2, abs=0.06)


def test_seed_changes_holdout_rows_but_not_size(sample):
    loans = sample.read(LOANS)
    first, second = (
        collect_sorted_rows(
            loans.filter(features.holdout_condition(loans, seed=seed)), "loan_id"
        )
        for seed in (1, 2)
    )
    assert first != second and len(first) == len(second)


def test_training_job_saves_reproducible_model_and_correct_holdout_metrics(
    spark, sample, tmp_path, out
):
    loans = sample.read(LOANS)
    path = sample.find(LOANS)
    scored = risk.train_and_score(spark, path, out)
    assert {table.stem for table in Path(out).iterdir()} == {
        "scorecard_weights",
        "coefficients",
        "scored_portfolio",
        "holdout_metrics",
        "holdout_roc_curve",
        "holdout_class_report",
        "grade_summary",
        "calibration",
    }
    rescored = risk.score_portfolio(
        spark, path, Folder(spark, out).find(SCORECARD), str(tmp_path / "again")
    )
    assert collect_sorted_rows(rescored) == collect_sorted_rows(scored)
    full_fit_auc = compute_pairwise_auc(
        scorecard.score(loans, scorecard.fit(loans)).collect()
    )
    assert compute_pairwise_auc(scored.collect()) > max(full_fit_auc - 0.02, 0.6)

    holdout_rows = scored.join(
        features.split(loans).filter("split = 'test'"), "loan_id", "left_semi"
    ).collect()
    metrics = risk.evaluate_holdout(spark, path).first()
    assert metrics.auc == pytest.approx(
        compute_pairwise_auc(holdout_rows)
    ) and metrics.auc == pytest.approx(full_fit_auc, abs=0.1)
    assert metrics.tp == sum(
        row.is_bad and row.default_prob >= 0.35 for row in holdout_rows
    )
    assert (
        metrics.test_rows
        == len(holdout_rows)
        == metrics.tn + metrics.fp + metrics.fn + metrics.tp
    )
    assert metrics[3:] == pytest.approx(
        tuple(spark.read.parquet(f"{out}/holdout_metrics.parquet").first())
    )


def test_holdout_loans_do_not_leak_into_model(spark, awkward_dir):
    loans = Folder(spark, awkward_dir).read(LOANS)
    is_holdout = features.holdout_condition(loans)
    altered = loans.withColumn(
        "interest_rate", when(is_holdout, 9).otherwise(col("interest_rate"))
    )
    assert collect_sorted_rows(
        scorecard.fit(altered, is_holdout)
    ) == collect_sorted_rows(scorecard.fit(loans, is_holdout))


def test_jobs_complete_with_empty_model_when_no_loans_are_bad(spark, tmp_path, out):
    path = Folder(
        spark,
        write_input_tables(tmp_path / "data", {LOANS: [loan(n) for n in range(10)]}),
    ).find(LOANS)
    assert risk.fit_scorecard(spark, path, out).isEmpty()
    assert (
        collect_sorted_rows(
            risk.train_and_score(spark, path, out), "default_prob", "risk_grade"
        )
        == [(None, None)] * 10
    )
    assert collect_sorted_rows(risk.evaluate_holdout(spark, path)) == [
        (10, 8, 2, *[None] * 7)
    ]


def test_jobs_complete_on_empty_input(spark, empty_dir):
    assert risk_queries.credit_risk_job(spark, empty_dir).isEmpty()
    assert collect_sorted_rows(risk_queries.holdout_evaluation(spark, empty_dir)) == [
        (0, 0, 0, *[None] * 7)
    ]


def test_features_rank_by_absolute_coefficient_then_name(spark):
    coefficients = {"intercept": 9.0, "b": -0.5, "a": -0.5, "c": -0.7, "d": 0.0}
    ranking = scorecard.rank_coefficients(terms(spark, 1.0, **coefficients))
    assert collect_sorted_rows(ranking, "importance_rank", "feature") == [
        (None, "intercept"),
        *enumerate("cabd", 1),
    ]
    assert collect_sorted_rows(
        scorecard.strongest_features(ranking), "direction", "feature"
    ) == [("negative", "c")]


def test_extreme_log_odds_yield_valid_probabilities(spark):
    loans = frame(spark, LOANS, [loan(1), loan(2, disbursement_amount="-10000")])
    scored = scorecard.score(loans, terms(spark, 0.0, disbursement_amount=1.0))
    assert collect_sorted_rows(scored, "default_prob", "risk_grade") == [
        (0.0, "A – Low Risk"),
        (1.0, "D – High Risk"),
    ]


def test_tied_scores_yield_chance_auc_and_one_calibration_bin(spark):
    scored = spark.range(50).selectExpr(
        "int(id < 10) AS is_bad", "0.35D AS default_prob"
    )
    assert collect_sorted_rows(evaluation.auc_and_confusion(scored)) == [
        (0.5, 0, 40, 0, 10, 0.2, 1.0)
    ]
    assert collect_sorted_rows(
        evaluation.calibration(scored), "prob_bucket", "loan_count"
    ) == [(1, 50)]


@pytest.mark.parametrize(
    "squeeze", [1, 1e-9], ids=["spread scores", "scores crowded into one bin"]
)
def test_approximate_auc_is_within_tolerance_for_every_source(sample, squeeze):
    scored = scorecard.score(sample.read(LOANS), sample.read(SCORECARD))
    scored = scored.withColumn("default_prob", col("default_prob") * squeeze)
    loans = scored.collect()
    estimates = evaluation.approximate_auc(scored, ["source_system"]).collect()
    assert sum(row.bad_count + row.good_count for row in estimates) == len(loans)
    for row in estimates:
        exact_auc = compute_pairwise_auc(
            [
                loan_row
                for loan_row in loans
                if loan_row.source_system == row.source_system
            ]
        )
        assert row.auc == (
            None if exact_auc is None else pytest.approx(exact_auc, abs=0.005)
        )


def test_small_source_with_clustered_scores_does_not_affect_other_auc_estimates(spark):
    large_source = spark.range(10_000).selectExpr(
        "'large' AS source", "int(id % 7 = 0) AS is_bad", "id / 10001 AS default_prob"
    )
    small_source = spark.range(2).selectExpr(
        "string(NULL)", "int(id)", "0.5D + id * 1e-9"
    )
    [baseline] = collect_sorted_rows(
        evaluation.approximate_auc(large_source, ["source"])
    )
    assert baseline != collect_sorted_rows(evaluation.auc(large_source, ["source"]))[0]
    assert collect_sorted_rows(
        evaluation.approximate_auc(large_source.union(small_source), ["source"])
    ) == [(None, 1, 1, 1.0), baseline]


def test_model_supports_more_than_100k_regions(spark, monkeypatch):
    monkeypatch.setattr(scorecard, "MAX_ITERATIONS", 3)
    numbered = frame(spark, LOANS, [loan(1)]).withColumn(
        "n", explode(sequence(lit(0), lit(100_100)))
    )
    status = when(col("n") % 2 == 1, "defaulted").otherwise("active")
    loans = numbered.withColumns(
        {"loan_id": F.hex("n"), "region": F.hex("n"), "loan_status": status}
    )
    model = scorecard.fit(loans)
    assert model.count() == 100_100 + len(features.NUMERIC_FEATURES) + 1
    assert (
        scorecard.score(loans, model)
        .filter("region != '0' AND is_bad != int(default_prob > 0.5)")
        .isEmpty()
    )
