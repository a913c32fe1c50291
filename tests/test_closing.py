"""Test the month-end close and policy comparison against hand-calculated results."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import arrow_udf

from loanloom.operators.adjustments import find_posting_differences
from loanloom.plans.closing import close_month
from loanloom.plans.servicing import compare_policies
from loanloom.policy import DECLINING, IntakePolicy, ServicingPolicy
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
)
from tests.books import (
    CHART_OF_ACCOUNTS,
    make_installment,
    leg,
    loan,
    make_offer,
    make_payment,
    collect_sorted_rows,
    write_input_tables,
)
from tests.scans import ScanCounter


def test_close_backs_out_reversed_payments_holds_unbalanced_transactions_and_is_idempotent(
    spark, tmp_path, out
):
    disbursement_id = loan(1)["disbursement_id"]
    close_date = date(2025, 3, 30)
    settled_fields = {
        "paid_principal": "365",
        "paid_interest": "10",
        "installment_settled_flag": True,
    }
    tables = {
        LOANS: [loan(1, disbursement_amount="730"), loan(2)],
        SCHEDULE: [
            make_installment("LN1", 1, "2025-02-28", "365", "10", **settled_fields),
            make_installment("LN1", 2, "2025-03-31", "365", "10"),
            make_installment("LN9", 1, "2025-02-28", "1", "1"),
        ],
        PAYMENTS: [make_payment("P1", "LN1", "365", "10")] * 2,
        PAYMENT_FEED: [
            make_payment("P1", "LN1", "365", "10", payment_status="reversed"),
            make_payment("P2", "LN1", "0", "4", repayment_total_amount="5"),
            make_payment("P3", "LN1", "365", "0", day="2025-03-31"),
            make_payment("P4", "LN2", "1", "1"),
        ],
        LEDGER: [
            *[leg(disbursement_id, "DR", 730, 0, account_code="1301")] * 2,
            leg(disbursement_id, "CR", 0, 730),
            leg("P1", "DR_BANK", 375, 0),
            leg("P1", "CR_PRINCIPAL", 0, 365, account_code="1301"),
            leg("P1", "CR_INTEREST", 0, 10, account_code="1320", accounting_date=None),
            leg("LATER", "DR", 7, 0, accounting_date="2025-03-31"),
            leg("OTHER", "DR", 7, 0, loan_id="LN2"),
        ],
        ACCOUNTS: CHART_OF_ACCOUNTS,
    }
    held_rows = [("P2", "1002", "5.00", True), ("P2", "1320", "-4.00", True)]
    columns = "transaction_id", "account_code", "adjustment", "is_held"
    # The penalty is 365 * 12% * 1.5 / 365 * 30 days.
    assert collect_sorted_rows(
        close_month(
            spark, write_input_tables(tmp_path / "data", tables), out, close_date
        ),
        *columns,
    ) == [
        ("ACCRUAL_LN1_01", "1320", "10.00", False),
        ("ACCRUAL_LN1_01", "4610", "-10.00", False),
        (disbursement_id, "1301", "-730.00", False),
        ("OD_ACCRUAL_LN1_01", "1321", "5.40", False),
        ("OD_ACCRUAL_LN1_01", "4611", "-5.40", False),
        ("P1", "1002", "-375.00", False),
        ("P1", "1301", "365.00", False),
        ("P1", "1320", "10.00", False),
        *held_rows,
    ]
    latest_run = RunStore(spark, out).latest()
    assert collect_sorted_rows(latest_run.read(LOANS), "loan_id", "loan_status") == [
        ("LN1", "defaulted"),
        ("LN2", "active"),
    ]
    for table, expected_count in ((SCHEDULE, 3), (PAYMENTS, 4), (LEDGER, 16)):
        stored_df = spark.read.parquet(latest_run.location(table.name))
        assert (stored_df.columns, stored_df.count()) == (table.columns, expected_count)

    assert (
        collect_sorted_rows(
            close_month(
                spark, latest_run.path, out, close_date, feed_dir=str(tmp_path / "data")
            ),
            *columns,
        )
        == held_rows
    )
    assert RunStore(spark, out).latest().read(LEDGER).count() == 16


def test_expected_transactions_are_evaluated_once_and_held_if_unbalanced_overall(
    spark, tmp_path
):
    def make_transaction(
        transaction_id: str, loan_id: str, debit: int, credit: int
    ) -> tuple:
        legs = [
            None,
            ("1002", Decimal(debit), Decimal(0)),
            ("1301", Decimal(0), Decimal(credit)),
        ]
        return transaction_id, loan_id, "repayment", None, legs

    # The debit leg of LOPSIDED is already posted correctly, and the two SHARED rows balance only in aggregate.
    rows = [
        make_transaction("LOPSIDED", "LN1", 5, 4),
        make_transaction("SHARED", "LN1", 3, 1),
        make_transaction("SHARED", "LN9", 1, 3),
    ]
    transactions = spark.createDataFrame(
        rows,
        "transaction_id string, loan_id string, transaction_type string, accounting_date date,"
        " legs array<struct<account_code string, debit_amount decimal(15,2), credit_amount decimal(15,2)>>",
    )
    rows_evaluated = spark.sparkContext.accumulator(0)

    @arrow_udf("string")
    def count_rows(transaction_ids):
        rows_evaluated.add(len(transaction_ids))
        return transaction_ids

    source = Folder(
        spark,
        write_input_tables(
            tmp_path, {LOANS: [loan(1)], LEDGER: [leg("LOPSIDED", "DR", 5, 0)]}
        ),
    )
    instrumented_df = transactions.withColumn(
        "transaction_id", count_rows("transaction_id")
    )
    differences = find_posting_differences(
        instrumented_df, source.read(LEDGER), source.read(LOANS), date(2030, 1, 1)
    )
    assert collect_sorted_rows(
        differences, "transaction_id", "account_code", "adjustment", "is_held"
    ) == [
        ("LOPSIDED", "1301", "-4.00", True),
        ("SHARED", "1002", "3.00", False),
        ("SHARED", "1301", "-1.00", False),
    ]
    assert rows_evaluated.value == len(rows)


def test_close_scans_schedule_and_ledger_three_times_each(
    spark, tmp_path, out, monkeypatch
):
    tables = {
        LOANS: [loan(1)],
        SCHEDULE: [
            make_installment(loan_id, 1, "2025-02-28", "365", "10")
            for loan_id in ("LN1", "LN9", None)
        ],
        LEDGER: [leg("T1", "DR", 5, 0)] * 2 + [leg("T2", "DR", 5, 0, loan_id=None)],
        ACCOUNTS: CHART_OF_ACCOUNTS,
    }
    data_dir = write_input_tables(tmp_path / "data", tables)
    counter = ScanCounter(spark)
    counter.watch_folder(monkeypatch, data_dir, SCHEDULE, LEDGER)
    adjustments = close_month(spark, data_dir, out, date(2025, 3, 31))
    assert collect_sorted_rows(
        adjustments.filter("posted_amount != 0"), "transaction_id", "adjustment"
    ) == [("T1", "-10.00")]
    assert RunStore(spark, out).latest().read(SCHEDULE).count() == 3
    assert counter.rows == {
        table.name: 3 * len(tables[table]) for table in (SCHEDULE, LEDGER)
    }


def test_close_writes_ledger_with_zstd_and_preserves_session_codec(
    spark, tmp_path, out
):
    tables = {
        LOANS: [loan(1)],
        LEDGER: [leg("T1", "DR", 5, 0)],
        ACCOUNTS: CHART_OF_ACCOUNTS,
    }
    close_month(
        spark, write_input_tables(tmp_path / "data", tables), out, date(2025, 3, 31)
    )
    footers = [
        pq.read_metadata(file)
        for file in Path(out).glob(f"run-*/{LEDGER.name}.parquet/part-*")
    ]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}
    assert spark.conf.get("spark.sql.parquet.compression.codec") == "snappy"


def test_loan_book_reconciles_with_declining_interest_and_earlier_charge_off(
    spark, tmp_path, out
):
    tables = {
        BOARDED_LOANS: [
            loan(1, disbursement_amount="7300", term_months=2),
            loan(2, term_months=0, loan_status="odd"),
        ],
        PAYMENT_FEED: [make_payment("P1", "LN1", "3650", "73")] * 2,
        OFFERS: [
            make_offer(1, "LN1", "NPL", "0.5"),
            make_offer(2, "LN1", "ABS", "0.1"),
        ],
        ACCOUNTS: CHART_OF_ACCOUNTS,
    }
    proposed = ServicingPolicy(
        DECLINING, charge_off_days=90, penalty_multiplier=Decimal(2)
    )
    impact = compare_policies(
        spark,
        write_input_tables(tmp_path / "data", tables),
        out,
        date(2025, 7, 9),
        proposed,
    )
    # The second installment of 3650 is 100 days overdue, for a penalty of 180 or 240. The standard policy sells 7300 at
    # 10% off; the proposed one writes off 3890 and sells it at 50% off. Debits: -36.50 + 60 + 3890 + (3890 - 7300).
    assert collect_sorted_rows(impact) == [
        (
            "LN1",
            "defaulted",
            "written_off",
            "2025-06-29",
            "-36.50",
            "60.00",
            "3890.00",
            "-4625.00",
            "503.50",
        ),
        ("LN2", "odd", "odd", None, "0.00", "0.00", "0.00", "0.00", "0.00"),
    ]
    failed_checks = spark.read.parquet(f"{out}/verdict.parquet").filter("NOT passed")
    assert collect_sorted_rows(failed_checks, "check_name", "sample_keys") == [
        ("Principal Balance Check", ["LN2"])
    ]
    assert ("proposed", "charge_off_days", "90") in collect_sorted_rows(
        spark.read.parquet(f"{out}/settings.parquet")
    )


@pytest.mark.parametrize(
    ("policy", "settings"),
    [
        (ServicingPolicy, ["annuity"]),
        (ServicingPolicy, [DECLINING, 0]),
        (IntakePolicy, [Decimal(0)]),
    ],
)
def test_invalid_policy_settings_are_rejected(policy, settings):
    with pytest.raises(ValueError):
        policy(*settings)
