"""Jobs that train, evaluate and apply the default risk scorecard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, struct, when

from loanloom.operators import evaluation, features, scorecard
from loanloom.policy import DECISION_THRESHOLD
from loanloom.sources.folders import Folder, read_table
from loanloom.sources.schemas import LOANS, SCORECARD

SCORED_PORTFOLIO = "scored_portfolio"
COEFFICIENTS = "coefficients"


def standardize_features(
    spark: SparkSession, loans_path: str, output_dir: str
) -> DataFrame:
    """Save each feature's mean and scale over loans with complete data, and return their standardized features."""
    loans = read_table(spark, loans_path, LOANS)
    feature_profile = features.profile(loans, training=features.is_complete())
    Folder(spark, output_dir).write(
        "feature_scales", feature_profile.scales.drop("position")
    )
    return features.standardized(loans, feature_profile)


def fit_scorecard(spark: SparkSession, loans_path: str, output_dir: str) -> DataFrame:
    """Fit and save a scorecard on all loans with complete data, and return its ranked coefficients.

    If either class is missing, no model can be fitted and empty tables are written.
    """
    model = scorecard.fit(read_table(spark, loans_path, LOANS))
    ranking = scorecard.rank_coefficients(model)
    Folder(spark, output_dir).write_all(
        {
            SCORECARD.name: model,
            COEFFICIENTS: ranking,
            "strongest_features": scorecard.strongest_features(ranking),
        }
    )
    return ranking


def evaluate_holdout(
    spark: SparkSession, loans_path: str, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Fit a scorecard on the training set and evaluate it on the holdout set.

    A probability at or above ``threshold`` predicts a default. Metrics are null if either set is missing a class.
    """
    loans = read_table(spark, loans_path, LOANS)
    is_test = features.holdout_condition(loans)
    model = scorecard.fit(loans, held_out=is_test)
    test_predictions = scorecard.score(loans.filter(is_test), model).dropna(
        subset="default_prob"
    )
    metrics = evaluation.auc_and_confusion(test_predictions, threshold)
    row_counts = struct(
        count("*").alias("model_rows"),
        count_if(~is_test).alias("train_rows"),
        count_if(is_test).alias("test_rows"),
    )
    return metrics.withColumn(
        "sizes", loans.filter(features.is_complete()).agg(row_counts).scalar()
    ).select(
        "sizes.*",
        *[when(isnotnull("auc"), col(name)).alias(name) for name in metrics.columns]
    )


def score_portfolio(
    spark: SparkSession, loans_path: str, scorecard_path: str, output_dir: str
) -> DataFrame:
    """Score and grade every loan with a stored scorecard, and write the result."""
    scored = scorecard.score(
        read_table(spark, loans_path, LOANS),
        read_table(spark, scorecard_path, SCORECARD),
    )
    return Folder(spark, output_dir).write(SCORED_PORTFOLIO, scored)


def train_and_score(
    spark: SparkSession,
    loans_path: str,
    output_dir: str,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Train a scorecard, evaluate it on the holdout set, then score, grade and write the whole portfolio.

    During evaluation, a probability at or above ``threshold`` predicts a default.
    If the training set is missing a class, probabilities and grades are null and the model table is empty.
    """
    loans = read_table(spark, loans_path, LOANS)
    output = Folder(spark, output_dir)
    is_test = features.holdout_condition(loans)
    model = scorecard.fit(loans, held_out=is_test)
    scored = output.write(SCORED_PORTFOLIO, scorecard.score(loans, model))
    predictions = scored.dropna(subset="default_prob")
    test_predictions = predictions.filter(is_test)
    output.write_all(
        {
            "holdout_metrics": lambda: evaluation.auc_and_confusion(
                test_predictions, threshold
            ),
            "holdout_roc_curve": lambda: evaluation.roc_curve(test_predictions),
            "holdout_class_report": evaluation.classification_report(
                evaluation.compute_confusion_matrix(test_predictions, threshold)
            ),
            "calibration": lambda: evaluation.calibration(predictions),
            "grade_summary": evaluation.grade_summary(predictions),
            SCORECARD.name: model,
            COEFFICIENTS: lambda: scorecard.rank_coefficients(model),
        }
    )
    return scored
