"""Feature engineering for the risk model: the label, origination-time features, holdout split and scaling.

Post-disbursement data, such as payments and charge-offs, is excluded from the features to avoid target leakage.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    first,
    get,
    grouping,
    lit,
    nullif,
    octet_length,
    row_number,
    sequence,
    shiftright,
    sqrt,
    stddev_pop,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from loanloom import policy
from loanloom.functions.labels import create_literal_df
from loanloom.operators.frames import any_of, union_by_name
from loanloom.operators.lifecycle import is_bad
from loanloom.operators.skew import broadcast_or_salted_join, running_totals
from loanloom.runtime import materialize

NUMERIC_FEATURES = (
    "disbursement_amount",
    "interest_rate",
    "term_months",
    "monthly_payment",
    "is_partner",
)
REGION_PREFIX = "region_"
SCALE_COLUMNS = ("feature", "feature_mean", "feature_scale")
SCALE_SCHEMA = "feature string, feature_mean double, feature_scale double"

# Finding a class's holdout cutoff sorts only one of its 2**SPLIT_BUCKET_BITS hash buckets.
SPLIT_BUCKET_BITS = 14


@dataclass(frozen=True)
class TrainingProfile:
    """Feature scaling parameters and class counts computed from the training set.

    Only the numeric scales are held on the driver. ``regions`` has one row per region except the first (the baseline),
    with its 1-based index in ``place`` and its scale. It has ``region_count`` rows and takes at most ``size`` bytes.
    """

    numeric_scales: list[dict]
    regions: DataFrame
    region_count: int
    size: int
    bad_count: int
    good_count: int

    @property
    def scales(self) -> DataFrame:
        """Scaling parameters of all features by 0-based ``position``: numeric features first, then regions."""
        numeric_rows = [
            {"position": position, **scale}
            for position, scale in enumerate(self.numeric_scales)
        ]
        position = (col("place") + len(NUMERIC_FEATURES) - 1).alias("position")
        region_scales = self.regions.select(
            position, "feature", "feature_mean", "feature_scale"
        )
        return union_by_name(
            [
                create_literal_df(
                    region_scales.sparkSession,
                    numeric_rows,
                    f"position int, {SCALE_SCHEMA}",
                ),
                region_scales,
            ]
        )

    def with_region(self, loans: DataFrame) -> DataFrame:
        """Add the ``place`` and ``feature_scale`` of each loan's region; null for a baseline or missing region."""
        return broadcast_or_salted_join(
            loans,
            self.regions.select("region", "place", "feature_scale"),
            self.size,
            "region",
            ["loan_id"],
        )


def estimate_lookup_bytes(column_name: str) -> Column:
    """Return an aggregate estimating the size in bytes of a lookup table with a string and a few numbers per row."""
    return coalesce(F.sum(octet_length(column_name) + 64), lit(0))


def _indicator(condition: Column) -> Column:
    return when(condition, 1).otherwise(0)


def label() -> Column:
    """Return the binary label: 1 for a bad loan, otherwise 0."""
    return _indicator(is_bad())


def numeric_features() -> dict[str, Column]:
    """Return the expression for each feature except region, by name. The monthly payment excludes interest."""
    amount, rate, term = (col(name).cast("double") for name in NUMERIC_FEATURES[:3])
    is_partner = _indicator(col("source_system") == policy.PARTNER)
    return dict(
        zip(
            NUMERIC_FEATURES, (amount, rate, term, try_divide(amount, term), is_partner)
        )
    )


def is_complete() -> Column:
    """Return whether all of a loan's numeric features are non-null. Training and testing use only these loans."""
    return ~any_of(feature.isNull() for feature in numeric_features().values())


def select_model_inputs(loans: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select each loan's ID, ``is_bad`` label, numeric features, ``region`` and any extra columns."""
    feature_columns = [
        feature.alias(name) for name, feature in numeric_features().items()
    ]
    return loans.select(
        "loan_id", label().alias("is_bad"), *feature_columns, "region", *extra_columns
    )


def build_feature_table(loans: DataFrame) -> DataFrame:
    """Build each loan's label and features, one-hot encoding the region with the first dropped as the baseline."""
    observation = Observation()
    metrics = (count("*").alias("count"), estimate_lookup_bytes("region").alias("size"))
    regions = materialize(
        loans.select("region").dropna().distinct().observe(observation, *metrics)
    )
    region_count = observation.get["count"]
    size_bytes = observation.get["size"]
    indexed_regions = running_totals(
        regions, [], ["region"], region_count, number=lit(1)
    )
    region_flags = transform(
        array_repeat(lit(0), region_count - 1),
        lambda _, i: _indicator(col("number") == i + 2),
    )
    extra_columns = region_flags.alias("region_flags"), is_complete().alias(
        "is_complete"
    )
    return select_model_inputs(
        broadcast_or_salted_join(
            loans, indexed_regions, size_bytes, "region", ["loan_id"]
        ),
        *extra_columns,
    ).drop("region")


def holdout_condition(
    loans: DataFrame,
    test_fraction: float = policy.TEST_FRACTION,
    seed: int = policy.SPLIT_SEED,
) -> Column:
    """Return a predicate that selects a holdout set of the complete loans, stratified by label.

    The loans with the lowest seeded hashes are held out, so the split is exact to one loan and independent of
    row order and partitioning. To avoid sorting a whole class, counts per hash bucket locate the bucket that
    contains the cutoff, and only that bucket is ranked.
    """
    loan_hash = xxhash64(lit(seed), "loan_id")
    bucket = shiftright(loan_hash, 64 - SPLIT_BUCKET_BITS)
    hashed_loans = loans.filter(is_complete()).select(
        label().alias("is_bad"),
        "loan_id",
        loan_hash.alias("draw"),
        bucket.alias("bucket"),
    )
    class_window = Window.partitionBy("is_bad")
    holdout_count = F.round(F.sum("count").over(class_window) * test_fraction)
    preceding_count = F.sum("count").over(class_window.orderBy("bucket")) - col("count")
    bucket_counts = (
        hashed_loans.groupBy("is_bad", "bucket")
        .count()
        .withColumn("cut_at", holdout_count - preceding_count)
    )
    # At most one bucket per class passes this filter, so at most two rows are broadcast and collected.
    cutoff_buckets = bucket_counts.filter("cut_at BETWEEN 1 AND count")
    cutoffs = (
        hashed_loans.join(broadcast(cutoff_buckets), ["is_bad", "bucket"])
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy("is_bad", "bucket").orderBy("draw", "loan_id")
            ),
        )
        .filter("place = cut_at")
        .collect()
    )
    return is_complete() & any_of(
        (label() == cutoff.is_bad)
        & (
            (loan_hash < cutoff.draw)
            | ((loan_hash == cutoff.draw) & (col("loan_id") <= cutoff.loan_id))
        )
        for cutoff in cutoffs
    )


def split(loans: DataFrame) -> DataFrame:
    """Return each complete loan with its label and its ``split``, either ``train`` or ``test``."""
    split_name = when(holdout_condition(loans), "test").otherwise("train")
    return loans.filter(is_complete()).select(
        "loan_id", label().alias("is_bad"), split_name.alias("split")
    )


def profile(loans: DataFrame, training: Column) -> TrainingProfile:
    """Compute feature means and population standard deviations over the loans matching ``training``, in one pass.

    A constant feature gets scale 1. Regions are taken from all loans, so the feature set is independent of the split.
    """

    def compute_mean_and_scale(name: str) -> Column:
        value = when(col("training"), col(name).cast("double"))
        has_variance = F.min(value) < F.max(value)
        return struct(
            coalesce(when(has_variance, avg(value)), F.min(value), lit(0.0)).alias(
                "mean"
            ),
            when(has_variance, stddev_pop(value)).otherwise(1.0).alias("scale"),
        ).alias(name)

    region_stats = materialize(
        select_model_inputs(loans, training.alias("training"))
        .rollup("region")
        .agg(
            grouping("region").alias("is_total"),
            count_if("training").alias("loans"),
            count_if(expr("training AND is_bad = 1")).alias("bad"),
            *map(compute_mean_and_scale, NUMERIC_FEATURES),
        )
    )
    total_row, num_regions, size_bytes = region_stats.agg(
        first(when(col("is_total") == 1, struct("*")), True),
        count("region"),
        estimate_lookup_bytes("region"),
    ).first()
    train_count, bad_count = (total_row.loans, total_row.bad) if total_row else (0, 0)
    numeric_scales = [
        dict(zip(SCALE_COLUMNS, (name, *total_row[name])))
        for name in NUMERIC_FEATURES
        if train_count
    ]

    loans_per_region = region_stats.select("region", "loans").dropna()
    region_share = col("loans") / max(train_count, 1)
    regions = running_totals(
        loans_per_region, [], ["region"], num_regions, number=lit(1)
    ).select(
        "region",
        (col("number") - 1).cast("int").alias("place"),
        concat(lit(REGION_PREFIX), "region").alias("feature"),
        region_share.alias("feature_mean"),
        coalesce(
            nullif(sqrt(region_share * (1 - region_share)), lit(0.0)), lit(1.0)
        ).alias("feature_scale"),
    )
    return TrainingProfile(
        numeric_scales,
        regions.filter("place > 0"),
        max(num_regions - 1, 0),
        size_bytes,
        bad_count,
        train_count - bad_count,
    )


def standardized(loans: DataFrame, training_profile: TrainingProfile) -> DataFrame:
    """Return one row per complete loan and feature, with the scaling parameters and the standardized value."""
    numeric_count = len(NUMERIC_FEATURES)
    position = col("position")
    feature_rows = (
        training_profile.with_region(loans.filter(is_complete()))
        .select(
            "loan_id", "place", array(*numeric_features().values()).alias("numbers")
        )
        .withColumn(
            "position",
            explode(
                sequence(lit(0), lit(numeric_count + training_profile.region_count - 1))
            ),
        )
    )
    value = coalesce(
        get("numbers", position),
        _indicator(position == col("place") + numeric_count - 1),
    )
    scaled_value = (value - col("feature_mean")) / col("feature_scale")
    with_scales = broadcast_or_salted_join(
        feature_rows,
        training_profile.scales,
        training_profile.size,
        "position",
        ["loan_id"],
    )
    return with_scales.select(
        "loan_id", *SCALE_COLUMNS, scaled_value.alias("scaled_value")
    )
