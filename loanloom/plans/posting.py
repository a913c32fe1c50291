"""Job that incrementally posts core book events to the ledger."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators import ledger
from loanloom.operators.frames import union_by_name
from loanloom.sources.folders import Folder, RunStore
from loanloom.sources.schemas import (
    ACCOUNTS,
    LEDGER,
    LOANS,
    PAYMENTS,
    SCHEDULE,
    TRANSFERS,
)

# Maps each transaction type to its source event table and posting rule.
POSTING_RULES = {
    "disbursement": (LOANS, ledger.disbursements),
    "interest_accrual": (SCHEDULE, ledger.interest_accruals),
    "overdue_interest_accrual": (SCHEDULE, ledger.overdue_accruals),
    "repayment": (
        PAYMENTS,
        lambda payments: ledger.repayment_transactions(payments.distinct()),
    ),
    "charge_off": (LOANS, ledger.charge_offs),
    "loan_transfer": (TRANSFERS, ledger.sales),
}


def read_current_ledger(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Return the core book's ledger entries plus those appended by :func:`post_events` in ``output_dir``."""
    return union_by_name(
        [
            Folder(spark, data_dir).read(LEDGER),
            RunStore(spark, output_dir).read_all(LEDGER.name),
        ]
    )


def post_events(
    spark: SparkSession, data_dir: str, output_dir: str, transaction_type: str
) -> DataFrame:
    """Append unposted events of the given type to the ledger and return the new entries.

    The ledger consists of the core book's entries, which are never rewritten, plus those of every completed run in
    ``output_dir``. Each run commits atomically, and reruns are idempotent.
    """
    if transaction_type not in POSTING_RULES:
        raise ValueError(
            f"The transaction type must be one of {', '.join(POSTING_RULES)}."
        )
    data = Folder(spark, data_dir)
    runs = RunStore(spark, output_dir)
    event_table, posting_rule = POSTING_RULES[transaction_type]
    posted_entries = read_current_ledger(spark, data_dir, output_dir)
    new_entries = ledger.entries(
        ledger.filter_unposted(posting_rule(data.read(event_table)), posted_entries),
        data.read(ACCOUNTS),
    )
    with runs.new() as run:
        return run.write(LEDGER.name, new_entries)
