"""Evaluation metrics for the risk model. Scored inputs have ``is_bad`` and ``default_prob`` columns.

Loans are first counted per distinct score, and running totals of those counts are computed in partitions,
which avoids both pairwise comparison of loans and a single-partition sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    inline,
    lit,
    log,
    octet_length,
    struct,
    to_json,
    when,
)

from loanloom.functions.labels import create_literal_df, literal_columns
from loanloom.functions.money import coalesce_zero, safe_ratio, total
from loanloom.operators.frames import union_by_name
from loanloom.operators.skew import broadcast_or_salted_join, running_totals
from loanloom.policy import DECISION_THRESHOLD, RISK_GRADES, WORST_GRADE
from loanloom.runtime import materialize_with_size

GRADES = (*(name for _, name in RISK_GRADES), WORST_GRADE)
# Additive smoothing for each grade's count, so the population stability index stays finite for empty grades.
STABILITY_SMOOTHING = 0.5
CALIBRATION_BINS = 10
AUC_BINS = 4096
AUC_TOLERANCE = 0.005


def _class_counts() -> list[Column]:
    return [
        count_if(col("is_bad") == 1).alias("bad"),
        count_if(col("is_bad") == 0).alias("good"),
    ]


def _ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce_zero(safe_ratio(numerator, denominator))


def _pair_fraction(pair_count: Column) -> Column:
    """Aggregate pair counts into a fraction of all bad-good pairs. Uses doubles to avoid 64-bit overflow."""
    return safe_ratio(F.sum(pair_count), F.sum("bad").cast("double") * F.sum("good"))


def _auc() -> Column:
    """Aggregate the AUC: the fraction of bad-good pairs where the bad loan scores higher, counting ties as half."""
    return _pair_fraction(expr("bad * (good_so_far - good / 2)"))


def _count_by_score(scored: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Count ``bad`` and ``good`` loans per distinct score, with the cumulative good count in ``good_so_far``."""
    counts = scored.groupBy(*group_by, "default_prob").agg(*_class_counts())
    return running_totals(counts, group_by, ["default_prob"], good_so_far=col("good"))


def _class_totals_and_auc() -> list[Column]:
    return [
        F.sum("bad").alias("bad_count"),
        F.sum("good").alias("good_count"),
        _auc().alias("auc"),
    ]


def auc(scored: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute class counts and the exact area under the ROC curve, which is null if either class is absent."""
    return (
        _count_by_score(scored, group_by)
        .groupBy(*group_by)
        .agg(*_class_totals_and_auc())
    )


def approximate_auc(
    scored: DataFrame, group_by: Sequence[str], tolerance: float = AUC_TOLERANCE
) -> DataFrame:
    """Approximate :func:`auc` to within ``tolerance``, using a fixed number of score bins per group.

    Pairs in the same bin count as ties and are each off by at most 0.5, which gives a guaranteed error bound.
    Only groups whose scores are so concentrated that the bound exceeds the tolerance fall back to the exact AUC.
    """
    score = col("default_prob")
    bin_counts = scored.groupBy(*group_by, floor(score * AUC_BINS).alias("bin")).agg(
        *_class_counts(), (F.min(score) < F.max(score)).alias("is_mixed")
    )
    group_key = to_json(struct(*group_by)).alias("group")
    exceeds_tolerance = coalesce_zero("error_bound") > tolerance
    estimates, fallback_bytes = materialize_with_size(
        bin_counts.withColumn(
            "good_so_far",
            F.sum("good").over(Window.partitionBy(*group_by).orderBy("bin")),
        )
        .groupBy(*group_by)
        .agg(
            *_class_totals_and_auc(),
            _pair_fraction(expr("IF(is_mixed, bad * (good / 2), 0)")).alias(
                "error_bound"
            ),
        ),
        size=when(exceeds_tolerance, octet_length(group_key)),
    )
    within_tolerance = estimates.filter(~exceeds_tolerance).drop("error_bound")
    if not fallback_bytes:
        return within_tolerance
    fallback_groups = estimates.filter(exceeds_tolerance).select(
        group_key, "error_bound"
    )
    fallback_rows = broadcast_or_salted_join(
        scored.select("*", group_key),
        fallback_groups,
        fallback_bytes,
        "group",
        scored.columns,
    ).dropna(subset="error_bound")
    return union_by_name([within_tolerance, auc(fallback_rows, group_by)])


def roc_curve(scored: DataFrame) -> DataFrame:
    """Compute a ROC point for each distinct score, rounded to eight decimals and numbered in descending order."""
    threshold = F.round("default_prob", 8).cast("decimal(9,8)").alias("threshold")
    counts = (
        scored.groupBy(threshold)
        .agg(*_class_counts())
        .withColumn("descent", -col("threshold"))
    )
    points = running_totals(
        counts, [], ["descent"], point_no=lit(1), tp=col("bad"), fp=col("good")
    )
    class_totals = scored.agg(struct(*_class_counts())).scalar()
    curve = points.withColumn("classes", class_totals).select(
        "point_no",
        "threshold",
        "tp",
        "fp",
        safe_ratio(col("tp"), col("classes.bad")).alias("tpr"),
        safe_ratio(col("fp"), col("classes.good")).alias("fpr"),
    )
    origin = dict.fromkeys(("point_no", "tp", "fp", "tpr", "fpr"), 0)
    schema = "point_no bigint, tp bigint, fp bigint, tpr double, fpr double"
    return union_by_name(
        [curve, create_literal_df(scored.sparkSession, [origin], schema)]
    )


def _confusion_columns(threshold: float) -> list[Column]:
    """Build confusion matrix aggregates for rows that hold a score and its ``bad`` and ``good`` loan counts."""
    predicted_bad = col("default_prob") >= threshold
    cells = {
        "tn": ("good", ~predicted_bad),
        "fp": ("good", predicted_bad),
        "fn": ("bad", ~predicted_bad),
        "tp": ("bad", predicted_bad),
    }
    counts = {
        name: coalesce_zero(F.sum(when(condition, col(count_column))))
        for name, (count_column, condition) in cells.items()
    }
    return [
        *[counts[name].alias(name) for name in cells],
        _ratio_or_zero(counts["tp"], counts["tp"] + counts["fp"]).alias(
            "bad_precision"
        ),
        _ratio_or_zero(counts["tp"], counts["tp"] + counts["fn"]).alias("bad_recall"),
    ]


def compute_confusion_matrix(
    scored: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute the confusion matrix counts, precision and recall, with bad loans as the positive class."""
    return scored.selectExpr("default_prob", "is_bad AS bad", "1 - is_bad AS good").agg(
        *_confusion_columns(threshold)
    )


def auc_and_confusion(
    scored: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return one row with the exact ``auc`` and the columns of :func:`compute_confusion_matrix`."""
    return _count_by_score(scored).agg(
        _auc().alias("auc"), *_confusion_columns(threshold)
    )


def classification_report(confusion_matrix: DataFrame) -> DataFrame:
    """Compute per-class and averaged precision, recall and F1 from :func:`compute_confusion_matrix` output."""
    tn, fp, fn, tp = (col(name) for name in ("tn", "fp", "fn", "tp"))
    loan_count = tn + fp + fn + tp

    def compute_metrics(
        true_pos: Column, false_pos: Column, false_neg: Column
    ) -> list[Column]:
        predicted = true_pos + false_pos
        actual = true_pos + false_neg
        return [
            _ratio_or_zero(true_pos, predicted),
            _ratio_or_zero(true_pos, actual),
            _ratio_or_zero(2 * true_pos, predicted + actual),
        ]

    def build_row(label: str, metrics: Sequence[Column], support: Column) -> Column:
        metric_columns = [
            metric.alias(f"{name}_score")
            for name, metric in zip(("precision", "recall", "f1"), metrics)
        ]
        return struct(
            *literal_columns(label=label), *metric_columns, support.alias("support")
        )

    good_metrics = compute_metrics(tn, fn, fp)
    bad_metrics = compute_metrics(tp, fp, fn)
    report_rows = array(
        build_row("Good", good_metrics, tn + fp),
        build_row("Bad", bad_metrics, tp + fn),
        build_row(
            "macro avg",
            [(g + b) / 2 for g, b in zip(good_metrics, bad_metrics)],
            loan_count,
        ),
        build_row(
            "weighted avg",
            [
                _ratio_or_zero(g * (tn + fp) + b * (tp + fn), loan_count)
                for g, b in zip(good_metrics, bad_metrics)
            ],
            loan_count,
        ),
    )
    return confusion_matrix.select(
        inline(report_rows), _ratio_or_zero(tn + tp, loan_count).alias("accuracy")
    )


def grade_summary(scored: DataFrame) -> DataFrame:
    """Summarize exposure, average interest rate, and predicted and actual bad rates by risk grade."""
    return scored.groupBy("risk_grade").agg(
        F.count("*").alias("loan_count"),
        total("disbursement_amount").alias("total_exposure"),
        avg("is_bad").alias("actual_bad_rate"),
        safe_ratio(F.sum("interest_rate"), F.count("interest_rate")).alias("avg_rate"),
        avg("default_prob").alias("avg_prob"),
    )


def calibration(scored: DataFrame, num_bins: int = CALIBRATION_BINS) -> DataFrame:
    """Compare predicted and actual bad rates in equal-width, right-closed bins over the observed score range."""
    score = col("default_prob")
    min_score, max_score = scored.agg(F.min(score), F.max(score)).first()
    upper_edges = (
        []
        if min_score == max_score
        else [
            min_score + (max_score - min_score) * i / num_bins
            for i in range(1, num_bins)
        ]
    )
    bucket = sum(((score > edge).cast("int") for edge in upper_edges), lit(1))
    return scored.groupBy(bucket.alias("prob_bucket")).agg(
        F.count("*").alias("loan_count"),
        avg(score).alias("mean_predicted"),
        avg("is_bad").alias("actual_bad_rate"),
    )


def grade_drift(
    batches: DataFrame, scored: DataFrame, baseline: DataFrame
) -> DataFrame:
    """Compare each batch's grade distribution with a scored baseline book, including empty batches and grades.

    ``stability_index`` is the population stability index (PSI); it is null if the batch or the baseline is empty.
    """
    grade = col("risk_grade")
    loan_count = col("loan_count")
    baseline_by_grade = dict(
        zip(GRADES, baseline.agg(*[count_if(grade == name) for name in GRADES]).first())
    )
    baseline_count = coalesce(
        *[when(grade == name, count) for name, count in baseline_by_grade.items()]
    )
    batch_window = Window.partitionBy("batch_date")
    baseline_total = lit(sum(baseline_by_grade.values()))

    def compute_smoothed_share(grade_count: Column, total_count: Column) -> Column:
        return when(
            total_count > 0,
            safe_ratio(
                grade_count + STABILITY_SMOOTHING,
                total_count + STABILITY_SMOOTHING * len(GRADES),
            ),
        )

    actual_share = compute_smoothed_share(loan_count, col("batch_size"))
    expected_share = compute_smoothed_share(baseline_count, baseline_total)
    return (
        union_by_name(
            [
                batches.select(
                    "batch_date", explode(lit(list(GRADES))).alias("risk_grade")
                ),
                scored,
            ]
        )
        .filter(grade.isNotNull())
        .groupBy("batch_date", grade)
        .agg(
            F.count("default_prob").alias("loan_count"),
            total("disbursement_amount").alias("total_exposure"),
            avg("default_prob").alias("avg_prob"),
        )
        .withColumn("batch_size", F.sum(loan_count).over(batch_window))
        .withColumns(
            {
                "batch_share": safe_ratio(loan_count, col("batch_size")),
                "book_share": safe_ratio(baseline_count, baseline_total),
                "stability_index": F.sum(
                    (actual_share - expected_share) * log(actual_share / expected_share)
                ).over(batch_window),
            }
        )
        .drop("batch_size")
    )
