"""Logistic regression scorecard for default risk, fitted with MLlib and stored and applied as a table of model terms.

Each term is a row of ``feature``, ``feature_mean``, ``feature_scale`` and ``coefficient``. Region cardinality is
unbounded, so region terms are joined to the loans and never collected to the driver.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Interaction, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    get,
    lit,
    min_by,
    nullif,
    struct,
    substr,
    when,
)

from loanloom.functions.labels import band, nested_literal, create_literal_df
from loanloom.functions.money import coalesce_zero
from loanloom.operators import features
from loanloom.operators.features import NUMERIC_FEATURES, REGION_PREFIX
from loanloom.operators.skew import broadcast_or_salted_join, running_totals
from loanloom.policy import RISK_GRADES, WORST_GRADE
from loanloom.runtime import materialize
from loanloom.sources.schemas import SCORECARD

INTERCEPT = "intercept"
MAX_ITERATIONS = 500
TOLERANCE = 1e-12
# Partial gradients are summed in nondeterministic order. Rounding off the resulting floating-point noise
# makes the model reproducible.
COEFFICIENT_PLACES = 6

SCORED_COLUMNS = (
    "loan_id",
    "disbursement_id",
    "loan_status",
    "is_bad",
    "disbursement_amount",
    "interest_rate",
    "term_months",
    "source_system",
    "region",
    "default_prob",
    "risk_grade",
)


def _unscaled_coefficient() -> Column:
    """Return the change in log-odds per unit of the unscaled feature. A zero scale is treated as 1."""
    return col("coefficient") / coalesce(nullif("feature_scale", lit(0.0)), lit(1.0))


def _deterministic_sum(value: Column) -> Column:
    """Sum doubles as decimals so that the aggregate does not depend on row order."""
    return coalesce_zero(F.sum(value.cast("decimal(38,18)"))).cast("double")


def rank_coefficients(terms: DataFrame) -> DataFrame:
    """Return coefficients and odds ratios, ranking features by absolute coefficient. The intercept has no rank."""
    is_feature = col("feature") != INTERCEPT
    terms_with_sort_key = terms.withColumn("descent", -F.abs("coefficient"))
    return running_totals(
        terms_with_sort_key, [], ["descent", "feature"], place=is_feature.cast("int")
    ).select(
        "feature",
        "coefficient",
        exp("coefficient").alias("odds_ratio"),
        when(is_feature, col("place").cast("int")).alias("importance_rank"),
    )


def strongest_features(ranked_terms: DataFrame) -> DataFrame:
    """Return the features with the most positive and most negative effect on risk, where they exist."""
    direction = when(col("coefficient") > 0, "positive").otherwise("negative")
    return (
        ranked_terms.filter("importance_rank IS NOT NULL AND coefficient != 0")
        .groupBy(direction.alias("direction"))
        .agg(
            min_by(
                struct("feature", "coefficient", "odds_ratio"), "importance_rank"
            ).alias("strongest")
        )
        .select("direction", "strongest.*")
    )


def score(loans: DataFrame, terms: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each loan with its label, ``default_prob`` and ``risk_grade``. The last two are null if ``terms`` is empty.

    Null values and unknown features are treated as 0 before scaling. ``extra_columns`` are passed through to the output.
    """
    feature = col("feature")
    feature_columns = features.numeric_features()
    baseline_contribution = when(feature == INTERCEPT, col("coefficient")).otherwise(
        -_unscaled_coefficient() * col("feature_mean")
    )
    lookup_bytes, baseline_log_odds, *slopes = terms.agg(
        features.estimate_lookup_bytes("feature"),
        _deterministic_sum(baseline_contribution),
        *[
            F.max(when(feature == name, _unscaled_coefficient()))
            for name in feature_columns
        ],
    ).first()
    region_coefficients = terms.filter(feature.startswith(REGION_PREFIX)).select(
        substr(feature, lit(len(REGION_PREFIX) + 1)).alias("region"),
        _unscaled_coefficient().alias("regional"),
    )
    contributions = (
        slope * coalesce_zero(value)
        for slope, value in zip(slopes, feature_columns.values())
        if slope
    )
    probability = 1 / (
        1 + exp(-sum(contributions, coalesce_zero("regional") + baseline_log_odds))
    )
    return (
        broadcast_or_salted_join(
            loans, region_coefficients, lookup_bytes, "region", ["loan_id"]
        )
        .withColumns(
            {
                "is_bad": features.label(),
                "default_prob": (
                    probability if lookup_bytes else lit(None).cast("double")
                ),
            }
        )
        .withColumn("risk_grade", band(col("default_prob"), RISK_GRADES, WORST_GRADE))
        .selectExpr(*SCORED_COLUMNS, *extra_columns)
    )


def fit(loans: DataFrame, held_out: Column | None = None) -> DataFrame:
    """Fit model terms on complete loan records outside the holdout set. Return no rows if either class is missing.

    The objective is the log-loss with balanced class weights plus an L2 penalty of half the sum of the squared
    coefficients of the standardized features.
    """
    is_training = (
        features.is_complete()
        if held_out is None
        else features.is_complete() & ~held_out
    )
    profile = features.profile(loans, is_training)
    if not (profile.bad_count and profile.good_count):
        return create_literal_df(loans.sparkSession, [], SCORECARD.schema)
    row_count = profile.bad_count + profile.good_count
    class_size = when(col("is_bad") == 1, profile.bad_count).otherwise(
        profile.good_count
    )
    training_df = _with_feature_vector(
        features.select_model_inputs(loans.filter(is_training)), profile
    )
    # MLlib averages the loss while the objective above sums it, so regParam is 1 / row_count.
    regression = LogisticRegression(
        labelCol="is_bad",
        weightCol="weight",
        regParam=1 / row_count,
        standardization=False,
        family="binomial",
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    model = regression.fit(
        training_df.select(
            "features", "is_bad", (row_count / 2 / class_size).alias("weight")
        )
    )
    # MLlib holds one coefficient per feature in memory; feature names stay in the DataFrame.
    coefficient = get(
        nested_literal(model.coefficients.toArray().tolist(), "array<double>"),
        "position",
    )
    terms = profile.scales.withColumn("coefficient", coefficient).drop("position")
    intercept = terms.agg(
        lit(INTERCEPT),
        lit(0.0),
        lit(1.0),
        model.intercept
        + _deterministic_sum(_unscaled_coefficient() * col("feature_mean")),
    )
    return materialize(
        terms.union(intercept).withColumn(
            "coefficient", F.round("coefficient", COEFFICIENT_PLACES)
        )
    )


def _with_feature_vector(
    inputs: DataFrame, profile: features.TrainingProfile
) -> DataFrame:
    """Add the ``features`` vector, with each feature divided by its scale.

    Features are not centered, so the vector stays sparse regardless of the number of regions. Centering would only
    shift the unregularized intercept, which the caller adjusts after fitting.
    """
    input_columns = list(NUMERIC_FEATURES)
    inputs = inputs.withColumns(
        {
            s["feature"]: col(s["feature"]) / s["feature_scale"]
            for s in profile.numeric_scales
        }
    )
    if profile.region_count:
        # Interacting a categorical column with a numeric one yields a sparse one-hot vector scaled by the numeric value.
        nominal_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": profile.region_count}
        }
        inputs = profile.with_region(inputs).select(
            "*",
            coalesce_zero(col("place") - 1).alias(
                "region_index", metadata=nominal_metadata
            ),
            coalesce_zero(1 / col("feature_scale")).alias("region_value"),
        )
        interaction_columns = (
            ["region_index", "region_value"]
            if profile.region_count > 1
            else ["region_value"]
        )
        inputs = Interaction(
            inputCols=interaction_columns, outputCol="region_flags"
        ).transform(inputs)
        input_columns.append("region_flags")
    return VectorAssembler(inputCols=input_columns, outputCol="features").transform(
        inputs
    )
