"""Credit risk queries: feature engineering, training, scoring and evaluation."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators import evaluation, features, scorecard
from loanloom.plans import origination, risk
from loanloom.queries.inputs import table_paths, tables
from loanloom.runtime import new_scratch_path
from loanloom.sources.schemas import INCOMING, LOANS, SCORECARD


def _load_scored_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecard.score(*tables(spark, data_dir, LOANS, SCORECARD))


def credit_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a scorecard, write its evaluation results and return the scored and graded portfolio."""
    return risk.train_and_score(
        spark, *table_paths(spark, data_dir, LOANS), new_scratch_path(spark)
    )


def intake_to_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk grade distribution of each batch's new loans and its drift from the core book."""
    input_paths = table_paths(spark, data_dir, INCOMING, LOANS, SCORECARD)
    return origination.grade_new_business(spark, *input_paths, new_scratch_path(spark))


def risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label and origination-time features for each loan."""
    return features.build_feature_table(*tables(spark, data_dir, LOANS))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split loans with complete features 80/20 into training and test sets, stratified by label."""
    return features.split(*tables(spark, data_dir, LOANS))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standardized feature values for loans with complete features."""
    return risk.standardize_features(
        spark, *table_paths(spark, data_dir, LOANS), new_scratch_path(spark)
    )


def fit_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a scorecard on all loans with complete features and return its ranked coefficients."""
    return risk.fit_scorecard(
        spark, *table_paths(spark, data_dir, LOANS), new_scratch_path(spark)
    )


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a scorecard on 80% of the loans and evaluate it on the 20% holdout set."""
    return risk.evaluate_holdout(spark, *table_paths(spark, data_dir, LOANS))


def score_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and grade every loan with the stored scorecard."""
    return risk.score_portfolio(
        spark, *table_paths(spark, data_dir, LOANS, SCORECARD), new_scratch_path(spark)
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored scorecard's ROC curve over the whole portfolio."""
    return evaluation.roc_curve(_load_scored_loans(spark, data_dir))


def auc_and_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored scorecard's exact ROC AUC and confusion matrix."""
    return evaluation.auc_and_confusion(_load_scored_loans(spark, data_dir))


def approx_auc_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored scorecard's approximate AUC for each origination channel."""
    auc_df = evaluation.approximate_auc(
        _load_scored_loans(spark, data_dir), ["source_system"]
    )
    return auc_df.withColumnRenamed("auc", "approx_auc")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored scorecard's precision, recall and F1 for good and bad loans."""
    return evaluation.classification_report(
        evaluation.compute_confusion_matrix(_load_scored_loans(spark, data_dir))
    )


def grade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize exposure, pricing and the actual bad rate by risk grade."""
    return evaluation.grade_summary(_load_scored_loans(spark, data_dir))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted default probabilities with actual bad rates across ten bins."""
    return evaluation.calibration(_load_scored_loans(spark, data_dir))
