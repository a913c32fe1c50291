"""Reconcile changes carried forward from earlier runs with the current core tables.

Incremental jobs work on snapshots while the core system keeps changing. Each carried-forward change therefore
records the core values it was based on, and the next run compares them with the current values.
Only stored rows that may match a carried-forward row are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from loanloom.functions.money import MONEY, MONEY_TOTAL, total
from loanloom.operators import payments
from loanloom.operators.frames import union_by_name
from loanloom.operators.payments import PAYMENT_ID
from loanloom.operators.skew import HotKeys, split_by_bloom_filter
from loanloom.sources.schemas import PAYMENT_FEED, PAYMENTS, Field, Table

# Reconciliation statuses for the ``fate`` column. NEW and PENDING rows are carried forward.
NEW = "new"
PENDING = "holds"
ABSORBED = "taken_in"
SUPERSEDED = "overruled"
RETRACTED = "retracted"

_FEED_FIELDS = tuple(field for field in PAYMENT_FEED.fields if field in PAYMENTS.fields)
_FEED_VALUE_FIELDS = [field for field in _FEED_FIELDS if field.name != PAYMENT_ID]
_LOAN_AMOUNT_COLUMNS = ("loan_id", "repayment_principal", "repayment_interest")

# Feed rows merged by a run that differ from the core payments table. ``replaced`` holds the original core values,
# or null if there was no core row.
FEED_UPDATES = Table(
    "feed_updates",
    (
        *_FEED_FIELDS,
        Field(
            "replaced",
            f"struct<{Table('values', tuple(_FEED_VALUE_FIELDS)).schema}>",
            required=False,
        ),
    ),
)
# Feed payments applied to a run's schedule but not yet to the core schedule. ``paid_in_core`` is the loan's
# total paid amount in the core schedule when the payment was first applied.
APPLIED_PAYMENTS = Table(
    "applied_payments",
    (
        Field(PAYMENT_ID),
        Field("loan_id"),
        Field("repayment_principal", MONEY),
        Field("repayment_interest", MONEY),
        Field("paid_in_core", MONEY_TOTAL),
    ),
)


def is_carried_forward() -> Column:
    """Return whether a row's status is ``NEW`` or ``PENDING``, so it carries forward to the next run."""
    return col("fate").isin(NEW, PENDING)


def _feed_values_struct() -> Column:
    return struct(*[field.name for field in _FEED_VALUE_FIELDS])


def _select_stored_values(stored: DataFrame, alias: str) -> DataFrame:
    return stored.select(PAYMENT_ID, _feed_values_struct().alias(alias)).distinct()


def diff_against_stored(stored: DataFrame, merged: DataFrame) -> DataFrame:
    """Return the merged rows that differ from the stored rows, with the previous values in ``replaced``."""
    joined = merged.join(_select_stored_values(stored, "replaced"), PAYMENT_ID, "left")
    return FEED_UPDATES.conform(
        joined.filter(~_feed_values_struct().eqNullSafe(col("replaced")))
    )


def reconcile_updates(updates: DataFrame, stored: DataFrame) -> DataFrame:
    """Run a three-way comparison of each update, the row it replaced and the currently stored row.

    Sets ``fate`` to ``PENDING`` if the stored row is unchanged, ``ABSORBED`` if it now matches the update, and
    ``SUPERSEDED`` if it was otherwise modified, inserted or deleted: later corrections override older messages.
    """
    current_values = col("stored_now")
    status = (
        when(current_values.eqNullSafe(col("replaced")), PENDING)
        .when(current_values == _feed_values_struct(), ABSORBED)
        .otherwise(SUPERSEDED)
    )
    return updates.join(
        _select_stored_values(stored, "stored_now"), PAYMENT_ID, "left"
    ).withColumn("fate", status)


def reconcile_applied_payments(
    applied: DataFrame, stored: DataFrame, feed: DataFrame
) -> DataFrame:
    """Add ``is_stored`` and ``is_retracted`` flags to each applied payment.

    A payment is retracted if the core table or the feed shows it as no longer applicable, or with a different
    loan ID or amounts.
    """
    versions = union_by_name(
        [
            stored.withColumn("is_stored", lit(True)),
            feed.withColumn("is_stored", lit(False)),
        ]
    )
    candidates, _ = split_by_bloom_filter(versions, applied, PAYMENT_ID)
    applicable_values = when(
        payments.is_applicable(), struct(*_LOAN_AMOUNT_COLUMNS)
    ).alias("counting")
    has_changed = isnotnull("is_stored") & ~struct(*_LOAN_AMOUNT_COLUMNS).eqNullSafe(
        col("counting")
    )
    return (
        applied.join(
            candidates.select(PAYMENT_ID, "is_stored", applicable_values).distinct(),
            PAYMENT_ID,
            "left",
        )
        .groupBy(*applied.columns)
        .agg(
            (count_if("is_stored") > 0).alias("is_stored"),
            bool_or(has_changed).alias("is_retracted"),
        )
    )


def find_in_transit_payments(
    feed: DataFrame,
    stored: DataFrame,
    schedule: DataFrame,
    reconciled: DataFrame | None = None,
) -> DataFrame:
    """Return new feed payments and those from :func:`reconcile_applied_payments`, with their status in ``fate``.

    A payment is deferred to a later run while its loan has no schedule. An applied payment is ``ABSORBED`` once its
    ID is stored and its loan's paid total has changed. A payment corrected by the feed appears as both
    ``RETRACTED`` and ``NEW``.
    """
    unretracted = reconciled and reconciled.filter("NOT is_retracted")
    candidates = union_by_name(
        [
            payments.unseen(
                payments.select_applicable_amounts(feed),
                union_by_name([stored, unretracted]),
            ),
            reconciled,
        ]
    )
    paid_totals = schedule.groupBy("loan_id").agg(
        total(expr("paid_principal + paid_interest")).alias("paid_now")
    )
    joined = HotKeys.find(union_by_name([feed, reconciled]), "loan_id").join(
        candidates, paid_totals, "left", [PAYMENT_ID]
    )
    status = when(isnotnull("paid_now"), NEW)
    paid_in_core = col("paid_now")
    if reconciled is not None:
        status = (
            when(isnull("paid_in_core"), status)
            .when(col("is_retracted"), RETRACTED)
            .when(expr("is_stored AND paid_now != paid_in_core"), ABSORBED)
            .otherwise(PENDING)
        )
        paid_in_core = coalesce("paid_in_core", "paid_now")
    classified = joined.withColumns({"fate": status, "paid_in_core": paid_in_core})
    return classified.select(*APPLIED_PAYMENTS.columns, "fate").dropna(subset="fate")
