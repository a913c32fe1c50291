"""Month-end close job for the core loan book."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from loanloom.operators import adjustments, ledger, lifecycle, payments, schedules
from loanloom.operators.frames import union_by_name
from loanloom.operators.payments import PAYMENT_ID
from loanloom.operators.skew import HotKeys
from loanloom.plans.audit import reconcile
from loanloom.plans.servicing import load_validated_feed
from loanloom.policy import ServicingPolicy
from loanloom.runtime import concurrently, materialize, settings_supplied
from loanloom.sources.folders import Folder, RunStore
from loanloom.sources.schemas import (
    ACCOUNTS,
    LEDGER,
    LOANS,
    PAYMENTS,
    SCHEDULE,
    TRANSFERS,
)

# Each run stores a full snapshot of the book. Read the highly compressed files in small splits to avoid spills.
COMPACT_FILES_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.files.maxPartitionBytes": "16m",
}


def close_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    closing_date: date,
    feed_dir: str = "",
    policy: ServicingPolicy = ServicingPolicy(),
) -> DataFrame:
    """Restate scheduled core loans from their full payment history and adjust the ledger to match.

    The payment feed is merged first, so reversed payments are not applied. Returns the adjustments. Those that
    would unbalance a transaction are quarantined; the rest are appended to the existing ledger entries.

    Each run writes a full snapshot of the core book with its trial balance and reconciliation. The output depends
    only on the inputs, so reruns do not duplicate adjustments and closing an already closed book posts none. The
    feed and the boarded loans are read from ``feed_dir``, which defaults to ``data_dir``.
    """
    data = Folder(spark, data_dir)
    existing_entries = data.read(LEDGER)
    accounts = data.read(ACCOUNTS)
    with settings_supplied(spark, COMPACT_FILES_CONF), RunStore(
        spark, output_dir
    ).new() as run:
        validated_feed = load_validated_feed(
            Folder(spark, feed_dir or data_dir), data.read(LOANS)
        )
        loans, transactions, orphaned_installments = _restate_book(
            data, validated_feed, run, closing_date, policy
        )
        differences = adjustments.find_posting_differences(
            transactions, existing_entries, loans, closing_date
        )
        # Orphaned installments need no ledger entries, so append them to the schedule only after entries are aggregated.
        differences, _ = concurrently(
            spark,
            [
                lambda: run.write("adjustments", differences),
                lambda: run.append(SCHEDULE.name, orphaned_installments),
            ],
        )
        adjusting_entries = adjustments.build_adjusting_entries(
            differences.filter("NOT is_held"), accounts, closing_date
        )
        closed_tables = run.write_all(
            {
                LEDGER.name: union_by_name([existing_entries, adjusting_entries]),
                LOANS.name: union_by_name(
                    [loans, data.read(LOANS).join(loans, "loan_id", "left_anti")]
                ),
                TRANSFERS.name: data.read(TRANSFERS),
                ACCOUNTS.name: accounts,
                "held_adjustments": differences.filter("is_held"),
            }
        )
        balances = ledger.trial_balance(closed_tables[LEDGER.name], accounts)
        concurrently(
            spark,
            [
                lambda: run.write("trial_balance", balances),
                lambda: reconcile(spark, run.path, run.path),
            ],
        )
    return differences.drop("transaction_type")


def _restate_book(
    data: Folder,
    validated_feed: DataFrame,
    run: Folder,
    closing_date: date,
    policy: ServicingPolicy,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write the merged payments and the restated installments.

    Returns the restated loans, their expected transactions, and the existing installments with no matching loan.
    """
    core_loans = data.read(LOANS)
    existing_schedule = data.read(SCHEDULE)
    valid_feed = validated_feed.filter(isnull("reason"))
    merge_candidates, unchanged_payments = payments.split_for_merge(
        data.read(PAYMENTS), valid_feed
    )
    merged_payments = run.write_all(
        {
            PAYMENTS.name: union_by_name(
                [
                    unchanged_payments,
                    PAYMENTS.conform(payments.merge(merge_candidates, valid_feed)),
                ]
            ),
            "refused_payments": validated_feed.filter(isnotnull("reason")),
        }
    )[PAYMENTS.name]

    applicable_payments = merged_payments.filter(
        payments.is_applicable() & (col("transaction_date") <= closing_date)
    )
    hot_keys = HotKeys.find(existing_schedule, "loan_id")
    matched_installments, orphaned_installments = (
        hot_keys.join(
            existing_schedule, core_loans.select("loan_id"), how, ["installment_no"]
        )
        for how in ("left_semi", "left_anti")
    )
    pools = payments.aggregate_pools(applicable_payments)
    restated_schedule = schedules.restate(
        matched_installments,
        core_loans,
        pools,
        closing_date,
        policy.penalty_multiplier,
        hot_keys,
    )
    schedule = run.write(SCHEDULE.name, restated_schedule)
    loans_with_status = lifecycle.assign_status(
        core_loans, lifecycle.compute_loan_status(schedule, policy.charge_off_days)
    )
    loans = materialize(
        LOANS.conform(loans_with_status.filter(isnotnull("max_overdue_days")))
    )
    matched_payments = HotKeys.find(applicable_payments, "loan_id").join(
        applicable_payments, loans.select("loan_id"), "left_semi", [PAYMENT_ID]
    )
    matched_transfers = data.read(TRANSFERS).join(loans, "loan_id", "left_semi")
    return (
        loans,
        ledger.all_transactions(loans, schedule, matched_payments, matched_transfers),
        SCHEDULE.conform(orphaned_installments),
    )
