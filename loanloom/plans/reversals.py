"""Job that applies payment reversals to the core loan book."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from loanloom.operators import lifecycle, payments, reversals, schedules
from loanloom.operators.frames import union_by_name
from loanloom.operators.payments import PAYMENT_ID
from loanloom.operators.skew import HotKeys, split_by_bloom_filter, split_by_keys
from loanloom.plans.servicing import load_validated_feed
from loanloom.policy import ServicingPolicy
from loanloom.runtime import concurrently, materialize, written
from loanloom.sources.folders import Folder, RunStore
from loanloom.sources.schemas import LEDGER, LOANS, PAYMENTS, SCHEDULE

REVERSAL_EFFECTS = "reversal_effects"


def reverse_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    as_of: date,
    feed_dir: str = "",
    policy: ServicingPolicy = ServicingPolicy(),
) -> DataFrame:
    """Reverse stored payments that the feed no longer marks as successful, and return the effect on each loan.

    Affected loans are recomputed from their remaining applicable payments, so any overpayment offsets a reversal
    before an installment reopens. Penalties, status and charge-offs are restated, and reversing entries cancel the
    payment's posted entries. Reversals for unknown or unscheduled loans are quarantined.

    Each run atomically commits snapshots of the payments, schedule, loans and ledger. Rows of unaffected loans are
    copied without a shuffle. The output depends only on the inputs, so neither a rerun nor a run on the job's own
    output reverses a payment twice. The feed and the boarded loans are read from ``feed_dir``, which defaults to
    ``data_dir``.
    """
    loans, schedule, existing_payments, ledger = map(
        Folder(spark, data_dir).read, (LOANS, SCHEDULE, PAYMENTS, LEDGER)
    )
    valid_feed = load_validated_feed(Folder(spark, feed_dir or data_dir), loans).filter(
        isnull("reason")
    )
    merge_candidates, unchanged_payments = payments.split_for_merge(
        existing_payments, valid_feed
    )
    merged_payments = PAYMENTS.conform(payments.merge(merge_candidates, valid_feed))
    reversed_payments = materialize(
        reversals.reversed_payments(existing_payments, valid_feed)
    )

    # Only the candidate installments are reprocessed. The rest of the schedule is scanned once more to copy it.
    candidate_installments, passthrough_installments = split_by_bloom_filter(
        schedule, reversed_payments, "loan_id"
    )
    candidate_installments = written(candidate_installments)
    loan_summary = materialize(
        reversals.summarize_by_loan(
            reversed_payments,
            split_by_bloom_filter(loans, reversed_payments, "loan_id")[0],
            candidate_installments,
        )
    )
    valid_summary = loan_summary.filter(isnull("reason"))
    reasons = loan_summary.select("loan_id", "reason")
    reversed_payments = materialize(
        HotKeys.find(reversed_payments, "loan_id").join(
            reversed_payments, reasons, "inner", [PAYMENT_ID]
        )
    )
    valid_reversals = reversed_payments.filter(isnull("reason"))
    affected_loans, unaffected_loans = split_by_keys(loans, valid_summary, "loan_id")
    affected_installments, unaffected_installments = split_by_keys(
        candidate_installments, valid_summary, "loan_id", ["installment_no"]
    )

    with RunStore(spark, output_dir).new() as run:
        current_payments, affected_loans, affected_installments, balances = (
            concurrently(
                spark,
                [
                    lambda: run.write(
                        PAYMENTS.name,
                        union_by_name([unchanged_payments, merged_payments]),
                    ),
                    lambda: materialize(affected_loans),
                    lambda: materialize(affected_installments),
                    lambda: materialize(
                        reversals.compute_posted_balances(valid_reversals, ledger)
                    ),
                ],
            )
        )
        applicable_payments = materialize(
            split_by_bloom_filter(
                current_payments.filter(payments.is_applicable()),
                valid_summary,
                "loan_id",
            )[0]
        )
        hot_keys = HotKeys.find(affected_installments, "loan_id")

        def restate_schedule(*payment_dfs: DataFrame) -> DataFrame:
            pools = payments.aggregate_pools(
                payments.select_applicable_amounts(union_by_name(payment_dfs))
            )
            return materialize(
                schedules.restate(
                    affected_installments,
                    affected_loans,
                    pools,
                    as_of,
                    policy.penalty_multiplier,
                    hot_keys,
                )
            )

        schedule_before, schedule_after = concurrently(
            spark,
            [
                lambda: restate_schedule(applicable_payments, valid_reversals),
                lambda: restate_schedule(applicable_payments),
            ],
        )
        loan_states = (
            reversals.compute_loan_state(installments, policy.charge_off_days)
            for installments in (schedule_before, schedule_after)
        )
        effects = run.write(
            REVERSAL_EFFECTS,
            reversals.compute_reversal_effects(valid_summary, *loan_states, balances),
        )
        run.write_all(
            {
                SCHEDULE.name: union_by_name(
                    [passthrough_installments, unaffected_installments, schedule_after]
                ),
                LOANS.name: union_by_name(
                    [
                        unaffected_loans,
                        lifecycle.upsert_status_changes(affected_loans, effects),
                    ]
                ),
                LEDGER.name: union_by_name(
                    [ledger, reversals.build_reversing_entries(balances, as_of)]
                ),
                "quarantine": reversed_payments.filter(isnotnull("reason")),
            }
        )
    return effects
