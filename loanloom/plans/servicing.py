"""Loan servicing jobs: full builds for boarded loans, and incremental updates of the core book since its last close."""

from dataclasses import asdict
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from loanloom.functions.labels import create_literal_df
from loanloom.operators import ledger, lifecycle, overlays, payments, schedules
from loanloom.operators.frames import union_by_name
from loanloom.operators.overlays import (
    APPLIED_PAYMENTS,
    FEED_UPDATES,
    is_carried_forward,
)
from loanloom.operators.payments import PAYMENT_ID
from loanloom.operators.skew import HotKeys, split_by_bloom_filter
from loanloom.plans.audit import reconcile
from loanloom.policy import ServicingPolicy
from loanloom.runtime import concurrently, materialize, written
from loanloom.sources.folders import Folder, RunStore
from loanloom.sources.schemas import (
    ACCOUNTS,
    BOARDED_LOANS,
    LEDGER,
    LOANS,
    OFFERS,
    PAYMENT_FEED,
    PAYMENTS,
    SCHEDULE,
    TRANSFERS,
)

RETIRED_UPDATES = "retired_updates"
RETIRED_PAYMENTS = "retired_payments"
WITHDRAWN_CHANGES = "withdrawn_changes"
STATUS_CHANGES = "status_changes"


class ServicingTables(NamedTuple):
    """Servicing output tables, derived from loans, payments and transfer offers."""

    loans: DataFrame
    schedule: DataFrame
    transfers: DataFrame
    entries: DataFrame


def service_loans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    as_of: date,
    policy: ServicingPolicy = ServicingPolicy(),
) -> DataFrame:
    """Service the boarded loans through ``as_of``, write the five core tables and return a per-loan summary.

    Each step reads the tables written by earlier steps. The output is a complete core book,
    so it can be used as input to the audit, portfolio and risk jobs.
    """
    source = Folder(spark, data_dir)
    return lifecycle.summarize_servicing(
        *_write_servicing_tables(source, source.apart(output_dir), as_of, policy)
    )


def _write_servicing_tables(
    source: Folder, output: Folder, as_of: date, policy: ServicingPolicy
) -> ServicingTables:
    boarded_loans = source.read(BOARDED_LOANS)
    payment_attempts = output.write(
        PAYMENTS.name,
        payments.select_payments_for_loans(source.read(PAYMENT_FEED), boarded_loans),
    )
    payment_totals = payments.aggregate_pools(
        payment_attempts.filter(payments.is_applicable())
    )
    schedule = output.write(
        SCHEDULE.name,
        schedules.build_serviced(boarded_loans, payment_totals, as_of, policy),
    )
    loan_statuses = lifecycle.compute_loan_status(schedule, policy.charge_off_days)
    loans = output.write(
        LOANS.name, LOANS.conform(lifecycle.assign_status(boarded_loans, loan_statuses))
    )
    transfers = output.write(
        TRANSFERS.name, lifecycle.price_transfers(loans, source.read(OFFERS))
    )
    entries = ledger.entries(
        ledger.all_transactions(loans, schedule, payment_attempts, transfers),
        source.read(ACCOUNTS),
    )
    return ServicingTables(
        loans, schedule, transfers, output.write(LEDGER.name, entries)
    )


def _build_servicing_tables(
    source: Folder, as_of: date, policy: ServicingPolicy
) -> ServicingTables:
    boarded_loans = source.read(BOARDED_LOANS)
    applicable_payments = materialize(
        payments.select_payments_for_loans(
            source.read(PAYMENT_FEED).filter(payments.is_applicable()), boarded_loans
        )
    )
    # Recomputing a loan's installments is cheaper than storing them, so materialize only the payment totals.
    schedule = schedules.build_serviced(
        boarded_loans,
        materialize(payments.aggregate_pools(applicable_payments)),
        as_of,
        policy,
    )
    loans = materialize(
        lifecycle.assign_status(
            boarded_loans,
            lifecycle.compute_loan_status(schedule, policy.charge_off_days),
        )
    )
    transfers = lifecycle.price_transfers(loans, source.read(OFFERS))
    entries = ledger.entries(
        ledger.all_transactions(loans, schedule, applicable_payments, transfers),
        source.read(ACCOUNTS),
    )
    return ServicingTables(loans, schedule, transfers, entries)


def build_general_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    as_of: date,
    policy: ServicingPolicy = ServicingPolicy(),
) -> DataFrame:
    """Write the full ledger for the boarded loans through ``as_of``, without writing the other four core tables."""
    source = Folder(spark, data_dir)
    return source.apart(output_dir).write(
        LEDGER.name, _build_servicing_tables(source, as_of, policy).entries
    )


def compare_policies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    as_of: date,
    policy: ServicingPolicy = ServicingPolicy(),
) -> DataFrame:
    """Service the boarded loans under a proposed policy and return the per-loan impact relative to the standard policy.

    Writes the proposed core tables, their reconciliation results, the comparison and both policies' settings.
    """
    source = Folder(spark, data_dir)
    standard_policy = ServicingPolicy()
    output = source.apart(output_dir)
    standard_tables, proposed_tables = concurrently(
        spark,
        [
            lambda: _build_servicing_tables(source, as_of, standard_policy),
            lambda: _write_servicing_tables(source, output, as_of, policy),
        ],
    )
    settings = [
        {"policy": policy_label, "setting": name, "value": str(value)}
        for policy_label, compared_policy in (
            ("standard", standard_policy),
            ("proposed", policy),
        )
        for name, value in {"as_of": as_of, **asdict(compared_policy)}.items()
    ]
    comparison, *_ = concurrently(
        spark,
        [
            lambda: output.write(
                "policy_impact",
                lifecycle.compute_policy_impact(standard_tables, proposed_tables),
            ),
            lambda: output.write(
                "settings",
                create_literal_df(
                    spark, settings, "policy string, setting string, value string"
                ),
            ),
            lambda: reconcile(spark, output_dir, output_dir),
        ],
    )
    return comparison


def load_validated_feed(source: Folder, core_loans: DataFrame) -> DataFrame:
    """Return the deduplicated payment feed with a rejection ``reason`` column, which is null for valid messages."""
    known_loans = union_by_name([core_loans, source.read(BOARDED_LOANS)])
    return written(payments.validate_feed(source.read(PAYMENT_FEED), known_loans))


def merge_payment_feed(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Upsert the feed's valid payments into a snapshot of the payments table, and quarantine the invalid ones.

    Each run starts from the current core book, reapplies the updates from earlier runs and then merges the feed.
    An earlier update is carried forward only while the core row it replaced is unchanged; otherwise it is written to
    ``retired_updates`` with its outcome in ``fate``. Readers see the old snapshot until the new one is committed.
    Returns the snapshot's rows, with this run's action on each in ``merge_action``. Stored rows that cannot match
    an update are copied without a shuffle.
    """
    source = Folder(spark, data_dir)
    run_store = RunStore(spark, output_dir)
    previous_run = run_store.latest()
    validated_feed = load_validated_feed(source, source.read(LOANS))
    previous_updates = previous_run and previous_run.read(FEED_UPDATES)
    valid_payments = validated_feed.filter(isnull("reason"))
    stored_payments = source.read(PAYMENTS)
    output_tables = {"quarantine": validated_feed.filter(isnotnull("reason"))}
    merge_target, unaffected_rows = payments.split_for_merge(
        stored_payments, union_by_name([previous_updates, valid_payments])
    )
    if previous_run:
        reconciled_updates = materialize(
            overlays.reconcile_updates(
                previous_updates,
                split_by_bloom_filter(stored_payments, previous_updates, PAYMENT_ID)[0],
            )
        )
        merge_target, output_tables[RETIRED_UPDATES] = (
            payments.merge(
                merge_target, reconciled_updates.filter(is_carried_forward())
            ),
            reconciled_updates.filter(~is_carried_forward()),
        )
    merged = written(payments.merge(merge_target, valid_payments))
    changed_rows = merged.filter("merge_action != 'unchanged'")
    rows_to_diff = merged if previous_run else changed_rows
    output_tables[FEED_UPDATES.name] = overlays.diff_against_stored(
        split_by_bloom_filter(stored_payments, rows_to_diff, PAYMENT_ID)[0],
        rows_to_diff,
    )
    with run_store.new() as run:
        snapshot = run.write_all(
            {
                PAYMENTS.name: union_by_name(
                    [unaffected_rows, merged.drop("merge_action")]
                ),
                **output_tables,
            }
        )[PAYMENTS.name]
    merge_actions = changed_rows.select(PAYMENT_ID, "merge_action")
    candidate_rows, unmatched_rows = split_by_bloom_filter(
        snapshot, merge_actions, PAYMENT_ID
    )
    return union_by_name(
        [candidate_rows.join(merge_actions, PAYMENT_ID, "left"), unmatched_rows]
    ).fillna("unchanged", "merge_action")


def _load_in_transit_payments(source: Folder, previous_run: Folder | None) -> DataFrame:
    """Return feed payments not yet in the core schedule and those the previous run applied, classified by ``fate``."""
    feed = source.read(PAYMENT_FEED)
    stored_payments = source.read(PAYMENTS)
    reconciled_payments = previous_run and materialize(
        overlays.reconcile_applied_payments(
            previous_run.read(APPLIED_PAYMENTS), stored_payments, feed
        )
    )
    return materialize(
        overlays.find_in_transit_payments(
            feed, stored_payments, source.read(SCHEDULE), reconciled_payments
        )
    )


def _split_in_transit_payments(in_transit: DataFrame) -> dict[str, DataFrame]:
    return {
        APPLIED_PAYMENTS.name: APPLIED_PAYMENTS.conform(
            in_transit.filter(is_carried_forward())
        ),
        RETIRED_PAYMENTS: in_transit.filter(~is_carried_forward()),
    }


def allocate_new_payments(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Apply new payments to a snapshot of the stored schedule, and return the installments that received an allocation.

    Each run starts from the current core schedule, reapplies earlier runs' payments that it does not yet reflect,
    and then applies the new ones. A payment that has since been reversed or corrected is not reapplied, which reopens
    the amounts it paid, and is written to ``retired_payments``. The schedule and its applied payments are committed
    together to prevent double counting. Installments that no payment can affect are copied without a shuffle.
    """
    source = Folder(spark, data_dir)
    run_store = RunStore(spark, output_dir)
    previous_run = run_store.latest()
    schedule = source.read(SCHEDULE)
    in_transit = _load_in_transit_payments(source, previous_run)
    hot_keys = HotKeys.find(schedule, "loan_id")

    def aggregate_payments(outcome: str) -> DataFrame:
        return payments.aggregate_pools(in_transit.filter(col("fate") == outcome))

    candidate_rows, unaffected_rows = schedules.split_for_payments(schedule, in_transit)
    if previous_run:
        candidate_rows = SCHEDULE.conform(
            schedules.allocate(
                candidate_rows, aggregate_payments(overlays.PENDING), hot_keys
            )
        )
    allocated = written(
        schedules.allocate(candidate_rows, aggregate_payments(overlays.NEW), hot_keys)
    )
    allocation_columns = (
        "applied_principal",
        "applied_interest",
        "paid_principal",
        "paid_interest",
        "installment_settled_flag",
    )
    with run_store.new() as run:
        return run.write_all(
            {
                SCHEDULE.name: union_by_name(
                    [unaffected_rows, SCHEDULE.conform(allocated)]
                ),
                "allocations": allocated.filter(schedules.has_applied_amount()).select(
                    *SCHEDULE.primary_key, *allocation_columns
                ),
                **_split_in_transit_payments(in_transit),
            }
        )["allocations"]


def roll_forward(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    as_of: date,
    policy: ServicingPolicy = ServicingPolicy(),
) -> DataFrame:
    """Roll snapshots of the schedule and loans forward to ``as_of``, and return the loans whose status changed.

    Each run starts from the current core book and reapplies earlier runs' payments that have not since been
    reversed or corrected. Its tables are committed atomically, and ``status_changes`` contains every difference
    from the stored statuses. The result excludes changes identical to those reported by the previous run, and
    ``withdrawn_changes`` lists previously reported changes for loans that have reverted to their stored status.
    """
    source = Folder(spark, data_dir)
    run_store = RunStore(spark, output_dir)
    previous_run = run_store.latest()
    loans = source.read(LOANS)
    schedule = source.read(SCHEDULE)
    in_transit = _load_in_transit_payments(source, previous_run)
    hot_keys = HotKeys.find(schedule, "loan_id")
    # Aging joins every installment to its loan, so allocation shares that shuffle instead of skipping unaffected rows.
    allocated = schedules.allocate(
        schedule,
        payments.aggregate_pools(in_transit.filter(is_carried_forward())),
        hot_keys,
    )
    aged_schedule = SCHEDULE.conform(
        schedules.recompute_overdue(
            allocated, loans, as_of, policy.penalty_multiplier, hot_keys
        )
    )
    with run_store.new() as run:
        aged_schedule = run.write_all(
            {SCHEDULE.name: aged_schedule, **_split_in_transit_payments(in_transit)}
        )[SCHEDULE.name]
        loan_statuses = lifecycle.compute_loan_status(
            aged_schedule, policy.charge_off_days
        )
        changes = run.write(
            STATUS_CHANGES, lifecycle.status_changes(loans, loan_statuses)
        )
        run.write(LOANS.name, lifecycle.upsert_status_changes(loans, changes))
        if previous_run:
            previous_changes = previous_run.read_like(STATUS_CHANGES, changes)
            run.write(
                WITHDRAWN_CHANGES,
                previous_changes.join(changes, "loan_id", "left_anti"),
            )
            changes = changes.subtract(previous_changes)
    return changes
