"""Convert accepted raw records into typed loans for the core tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    length,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from loanloom.functions.money import coalesce_zero, total
from loanloom.operators import constraints, gate, ledger
from loanloom.operators.frames import any_of, union_by_name
from loanloom.operators.skew import HotKeys, split_by_bloom_filter
from loanloom.sources.schemas import LOAN_COLUMNS, LOAN_FIELDS, Field

BAD_TYPE = "bad_type"
BAD_VALUE = "bad_value"
DUPLICATE = "duplicate"
BOOKED = "booked"

# Reasons a booked loan is disputed when its source file is redelivered.
ALTERED_REASON = "its file now has other values for it"
WITHDRAWN_REASON = "its file no longer has an accepted record for it"

# The key includes the content hash, so a row corrected in place counts as a new record.
RECORD_KEY = ["row_index", "content_hash"]
LOAN_ID_COLUMNS = ("loan_id", "disbursement_id")
BOOKING_TOTAL_COLUMNS = (
    "installment_count",
    "scheduled_principal",
    "scheduled_interest",
    "ledger_legs",
)


def add_content_hash(records: DataFrame) -> DataFrame:
    """Add a ``content_hash`` of each record's batch and values to identify it across runs.

    The hash is stable across redeliveries as long as the record's position and values are unchanged.
    """
    hash_columns = records.drop("received_at", "delivery_no").columns
    return records.withColumn(
        "content_hash", xxhash64(*hash_columns, *map(isnull, LOAN_COLUMNS))
    )


def _cast_field(field: Field) -> Column:
    """Cast an accepted record's field to its declared type. Required strings cannot be blank, so they pass through."""
    return (
        col(field.name)
        if field.required and field.width
        else constraints.cast_cell(field).alias(field.name)
    )


def _violates_type_or_width(field: Field) -> Column:
    """Return whether an accepted record's field exceeds its maximum length or is null after casting."""
    value = col("loan")[field.name]
    return length(value) > field.width if field.width else value.isNull()


def screen_records(validated: DataFrame) -> DataFrame:
    """Add the typed ``loan`` struct to each validated record, and its first failure reason, if any, as ``obstacle``.

    Intake validation only checks that dates, terms and codes are present. The loan table also needs them to be valid.
    """
    check_violations = [
        constraints.violates_check(field, f"loan.{field.name}")
        for field in LOAN_FIELDS
        if field.check
    ]
    failure_reason = (
        when(col("validation_status") == gate.REJECTED, gate.REJECTED)
        .when(any_of(map(_violates_type_or_width, LOAN_FIELDS)), BAD_TYPE)
        .when(any_of(check_violations), BAD_VALUE)
    )
    return validated.withColumn(
        "loan", struct(*map(_cast_field, LOAN_FIELDS))
    ).withColumn("obstacle", failure_reason)


def select_bookable_loans(
    screened: DataFrame, arrival_columns: Sequence[str], taken: DataFrame
) -> DataFrame:
    """Return the valid, deduplicated loans to book, with their record keys.

    A record must be the first occurrence of both its loan ID and its disbursement ID, ordered by
    ``arrival_columns`` and then ``row_index``, and neither ID may exist in ``taken``.
    """
    valid_loans = screened.filter(isnull("obstacle")).select(
        *arrival_columns, *RECORD_KEY, "loan.*"
    )

    def deduplicate_by(id_column: str) -> DataFrame:
        # Only one row per ID is kept, so every task discards the other rows of a hot ID before the shuffle.
        row_number = F.row_number().over(
            Window.partitionBy(id_column).orderBy(*arrival_columns, "row_index")
        )
        return (
            valid_loans.withColumn("turn", row_number)
            .filter("turn = 1")
            .join(taken.select(id_column), id_column, "left_anti")
        )

    return (
        deduplicate_by("loan_id")
        .join(deduplicate_by("disbursement_id"), RECORD_KEY, "left_semi")
        .drop("turn")
    )


def compute_booking_totals(new_loans: DataFrame, schedule: DataFrame) -> DataFrame:
    """Compute the installment count, scheduled amounts and ledger leg count for each newly booked record."""
    installment_totals = schedule.groupBy("loan_id").agg(
        count("*").alias("installment_count"),
        total("due_principal").alias("scheduled_principal"),
        total("due_interest").alias("scheduled_interest"),
    )
    transactions = ledger.booking_transactions(new_loans, schedule)
    leg_counts = transactions.groupBy("loan_id").agg(
        F.sum(size("legs.suffix")).alias("ledger_legs")
    )
    return (
        new_loans.select("loan_id", *RECORD_KEY)
        .join(installment_totals, "loan_id")
        .join(leg_counts, "loan_id")
        .drop("loan_id")
    )


def with_outcome(screened: DataFrame, bookings: DataFrame) -> DataFrame:
    """Join the ``bookings`` to their records and add each record's ``outcome``."""
    outcome = coalesce("obstacle", "booked", lit(DUPLICATE))
    joined = screened.join(
        bookings.withColumn("booked", lit(BOOKED)), RECORD_KEY, "left"
    )
    return joined.withColumn("outcome", outcome).drop("obstacle", "booked")


def select_unbookable_records(
    screened: DataFrame, arrival_columns: Sequence[str], new_loans: DataFrame
) -> DataFrame:
    """Return the records that passed intake validation but were not booked, with their raw values and a ``reason``."""
    outcomes = with_outcome(
        screened.filter(col("validation_status") == gate.ACCEPTED),
        new_loans.select(*RECORD_KEY),
    )
    unbooked = outcomes.filter(col("outcome") != BOOKED)
    return unbooked.select(
        "row_index", *arrival_columns, *LOAN_COLUMNS, col("outcome").alias("reason")
    )


def summarize_by_file(files: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Count each file's accepted records by outcome and aggregate the totals of its booked loans."""
    outcome = col("outcome")
    return (
        union_by_name([files.select("file_name"), outcomes])
        .groupBy("file_name")
        .agg(
            count_if(outcome.isin(BAD_TYPE, BAD_VALUE)).alias("unfit_records"),
            count_if(outcome == DUPLICATE).alias("duplicate_records"),
            count_if(outcome == BOOKED).alias("booked_loans"),
            total("scheduled_principal").alias("booked_amount"),
            coalesce_zero(F.sum("installment_count")).alias("installment_count"),
            total("scheduled_interest").alias("scheduled_interest"),
            coalesce_zero(F.sum("ledger_legs")).alias("ledger_legs"),
        )
    )


def find_disputed_records(
    booked: DataFrame, files: DataFrame, accepted: DataFrame
) -> DataFrame:
    """Return previously booked records that match no accepted record in the redelivery of their source file.

    Raw values are compared with null-safe equality. ``disputed_in`` is the number of the conflicting delivery.
    """
    candidates, _ = split_by_bloom_filter(booked, files, "file_name")
    delivery_numbers = files.selectExpr("file_name", "delivery_no AS disputed_in")
    previously_booked = HotKeys.find(candidates, "file_name").join(
        candidates, delivery_numbers, "inner", ["row_index"]
    )
    raw_values = struct(*LOAN_COLUMNS).alias("cells")
    unmatched = previously_booked.select("*", raw_values).join(
        accepted.select("file_name", raw_values), ["file_name", "cells"], "left_anti"
    )
    accepted_ids = accepted.select(
        "file_name", "loan_id", lit(ALTERED_REASON).alias("reason")
    ).distinct()
    disputes = unmatched.join(accepted_ids, ["file_name", "loan_id"], "left").fillna(
        WITHDRAWN_REASON, "reason"
    )
    return disputes.select(
        "file_name", "delivery_no", "row_index", *LOAN_COLUMNS, "disputed_in", "reason"
    )


def summarize_deliveries(
    deliveries: DataFrame,
    metrics: DataFrame,
    booked: DataFrame,
    disputes: DataFrame,
    previous_metrics: DataFrame | None,
) -> DataFrame:
    """Return one row per delivery with its quality metrics, booked loan totals and disputed loan count.

    An unchanged delivery reuses its file's ``previous_metrics`` and books no loans.
    """
    metric_columns = (
        "malformed_lines",
        "total_records",
        "rejected_records",
        "overall_quality_score",
    )
    unchanged = deliveries.filter("NOT is_changed").selectExpr(
        "file_name", "delivery_no - 1 AS delivery_no"
    )
    reused_metrics = previous_metrics and previous_metrics.join(
        unchanged, ["file_name", "delivery_no"], "left_semi"
    )
    summary_inputs = [
        deliveries.select("file_name", "delivery_no"),
        metrics,
        reused_metrics,
        booked.select("file_name", "loan.disbursement_amount"),
        disputes.select("file_name", lit(1).alias("disputed_loans")),
    ]
    return (
        union_by_name(summary_inputs)
        .groupBy("file_name")
        .agg(
            *[F.max(name).alias(name) for name in ("delivery_no", *metric_columns)],
            count("disbursement_amount").alias("booked_loans"),
            total("disbursement_amount").alias("booked_amount"),
            coalesce_zero(F.sum("disputed_loans")).alias("disputed_loans"),
        )
    )
