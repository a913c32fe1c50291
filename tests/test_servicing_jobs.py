"""Tests for the output, failure recovery and idempotency of the servicing and posting jobs."""

from datetime import date

import pytest

from loanloom.plans import audit, posting, servicing
from loanloom.sources.folders import Folder, RunStore
from loanloom.sources.schemas import (
    ACCOUNTS,
    BOARDED_LOANS,
    CORE_TABLES,
    LEDGER,
    LOANS,
    OFFERS,
    PAYMENT_FEED,
    PAYMENTS,
    SCHEDULE,
)
from tests.books import (
    AS_OF,
    CHART_OF_ACCOUNTS,
    make_installment,
    leg,
    loan,
    make_offer,
    make_payment,
    collect_sorted_rows,
    write_input_tables,
)

TWO_INSTALLMENTS = [
    make_installment("LN1", 1, "2025-02-28", "100", "10"),
    make_installment("LN1", 2, "2025-03-31", "100", "10"),
]


def test_servicing_is_idempotent_and_output_reconciles(spark, tmp_path, out):
    feed = [
        make_payment("P1", "LN1", "2000", "100"),
        make_payment("P2", "LN2", "1", "1", payment_status="failed"),
    ]
    tables = {
        BOARDED_LOANS: [loan(1), loan(2, accounting_date="2026-04-30")],
        PAYMENT_FEED: [*feed, *feed, make_payment("P3", "LN9", "5", "5")],
        OFFERS: [make_offer(1, "LN1", "NPL", "0.8")],
        ACCOUNTS: CHART_OF_ACCOUNTS,
    }
    data_dir = write_input_tables(tmp_path / "data", tables)

    def run_servicing():
        servicing.service_loans(spark, data_dir, out, AS_OF)
        return [
            collect_sorted_rows(Folder(spark, out).read(table)) for table in CORE_TABLES
        ]

    snapshot = run_servicing()
    assert [len(rows) for rows in snapshot] == [2, 12, 2, 46, 1]
    assert run_servicing() == snapshot
    report = audit.reconcile(spark, out, str(tmp_path / "audit"))
    assert (
        collect_sorted_rows(
            report, "issue_count", "passed", "all_passed", "sample_keys"
        )
        == [(0, True, True, [])] * 4
    )


def test_servicing_rejects_overwriting_core_tables_in_input_dir(spark, empty_dir):
    with pytest.raises(ValueError, match="would replace"):
        servicing.service_loans(spark, empty_dir, f"file://{empty_dir}/", AS_OF)


def test_merge_upserts_and_quarantines_atomically(spark, tmp_path, out, stop_at):
    existing = [
        make_payment("P1", "LN1", "9", "1", repayment_overdue_interest="3"),
        make_payment("P2", "LN1", None, "1"),
    ]
    feed = [
        make_payment("P1", "LN1", "9", "1", payment_status="reversed"),
        make_payment("P2", "LN1", "-1", "5"),
        make_payment("P3", "LN1", "5", "5"),
        make_payment("P4", "LN9", "5", "5"),
        make_payment("P5", "LN1", "5", "5", accounting_date=None),
    ]
    data_dir = write_input_tables(
        tmp_path / "data",
        {LOANS: [loan(1)], PAYMENTS: existing * 2, PAYMENT_FEED: feed * 2},
    )
    merged = servicing.merge_payment_feed(spark, data_dir, out)
    runs = RunStore(spark, out)
    assert collect_sorted_rows(
        merged, "repayment_transaction_id", "repayment_overdue_interest", "merge_action"
    ) == [
        ("P1", "3.00", "updated"),
        ("P2", "0.00", "unchanged"),
        ("P3", "0.00", "inserted"),
    ]
    assert collect_sorted_rows(
        runs.read_all("quarantine"), "repayment_transaction_id", "reason"
    ) == [
        ("P2", "repayment_principal is not allowed"),
        ("P4", "loan_id is unknown"),
        ("P5", "accounting_date is null"),
    ]
    snapshot = collect_sorted_rows(runs.latest().read(PAYMENTS))
    assert set(
        collect_sorted_rows(
            servicing.merge_payment_feed(spark, data_dir, out), "merge_action"
        )
    ) == {("unchanged",)}

    next_payments = [*existing, make_payment("P7", "LN1", "7", "7")]
    next_feed = [make_payment("P6", "LN1", "1", "1")]
    next_data_dir = write_input_tables(
        tmp_path / "later",
        {LOANS: [loan(1)], PAYMENTS: next_payments, PAYMENT_FEED: next_feed},
    )
    with stop_at("quarantine"):
        servicing.merge_payment_feed(spark, next_data_dir, out)
    assert collect_sorted_rows(runs.latest().read(PAYMENTS)) == snapshot
    merged = servicing.merge_payment_feed(spark, next_data_dir, out)
    assert collect_sorted_rows(
        merged, "repayment_transaction_id", "payment_status", "merge_action"
    ) == [
        ("P1", "reversed", "unchanged"),
        ("P2", "successful", "unchanged"),
        ("P3", "successful", "unchanged"),
        ("P6", "successful", "inserted"),
        ("P7", "successful", "unchanged"),
    ]
    assert spark.read.parquet(runs.latest().find(PAYMENTS)).columns == PAYMENTS.columns


def test_no_payment_is_allocated_twice(spark, tmp_path, out, stop_at):
    existing, first, second = (
        make_payment(payment_id, "LN1", "60", "10") for payment_id in ("P0", "P1", "P2")
    )

    def run_allocation(run_name, feed):
        data_dir = write_input_tables(
            tmp_path / run_name,
            {SCHEDULE: TWO_INSTALLMENTS, PAYMENTS: [existing], PAYMENT_FEED: feed},
        )
        return collect_sorted_rows(
            servicing.allocate_new_payments(spark, data_dir, out)
        )

    with stop_at("applied_payments"):
        run_allocation("stopped", [existing, first])
    assert run_allocation("restart", [existing, first, first]) == [
        ("LN1", 1, "60.00", "10.00", "60.00", "10.00", False)
    ]
    assert run_allocation("rerun", [existing, first]) == []
    assert run_allocation("next day", [first, second]) == [
        ("LN1", 1, "40.00", "0.00", "100.00", "10.00", True),
        ("LN1", 2, "20.00", "10.00", "20.00", "10.00", False),
    ]


def test_allocation_reflects_core_table_changes_between_runs(spark, tmp_path, out):
    feed = [make_payment("P1", "LN1", "60", "0"), make_payment("P2", "LN2", "30", "0")]

    def run_allocation(
        run_name: str, paid_in_core: dict, core_payments: list
    ) -> tuple[list, list]:
        schedule = [
            make_installment(loan_id, 1, "2025-02-28", "100", "0", paid_principal=paid)
            for loan_id, paid in paid_in_core.items()
        ]
        data_dir = write_input_tables(
            tmp_path / run_name,
            {SCHEDULE: schedule, PAYMENTS: core_payments, PAYMENT_FEED: feed},
        )
        applied = collect_sorted_rows(
            servicing.allocate_new_payments(spark, data_dir, out),
            "loan_id",
            "applied_principal",
        )
        output_schedule = spark.read.parquet(
            RunStore(spark, out).latest().find(SCHEDULE)
        )
        assert output_schedule.columns == SCHEDULE.columns
        return applied, [
            paid
            for _, paid in collect_sorted_rows(
                output_schedule, "loan_id", "paid_principal"
            )
        ]

    assert run_allocation("LN2 has no schedule yet", {"LN1": 0}, []) == (
        [("LN1", "60.00")],
        ["60.00"],
    )
    assert run_allocation("P1 is only stored", {"LN1": 0, "LN2": 0}, feed[:1]) == (
        [("LN2", "30.00")],
        ["60.00", "30.00"],
    )
    assert run_allocation("P1 is taken in", {"LN1": 60, "LN2": 5}, feed[:1]) == (
        [],
        ["60.00", "35.00"],
    )


def test_roll_forward_applies_write_offs_and_recoveries_idempotently(
    spark, tmp_path, out, stop_at
):
    written_off = loan(
        1,
        loan_status="written_off",
        charge_off_date="2025-06-28",
        charge_off_amount="9",
    )
    tables = {
        LOANS: [written_off, loan(2), loan(3)],
        SCHEDULE: [
            *TWO_INSTALLMENTS,
            make_installment("LN2", 1, "2025-03-31", "1333.34", "10"),
        ],
        PAYMENT_FEED: [make_payment("P1", "LN1", "200", "20")],
    }
    data_dir = write_input_tables(tmp_path / "data", tables)

    def run_roll_forward():
        changes = collect_sorted_rows(
            servicing.roll_forward(spark, data_dir, out, date(2025, 7, 29))
        )
        return changes, [
            collect_sorted_rows(RunStore(spark, out).latest().read(table))
            for table in (LOANS, SCHEDULE)
        ]

    with stop_at(LOANS.name):
        run_roll_forward()
    changes, snapshot = run_roll_forward()
    assert changes == [
        ("LN1", "written_off", "closed", None, None),
        ("LN2", "active", "written_off", "2025-07-29", "1412.24"),
    ]
    assert [row[-4:] for row in snapshot[0]] == [
        ("closed", "CA", None, None),
        ("written_off", "CA", "2025-07-29", "1412.24"),
        ("active", "CA", None, None),
    ]
    assert run_roll_forward() == ([], snapshot)

    tables[LOANS].append(loan(4))
    tables[SCHEDULE].append(make_installment("LN4", 1, "2025-03-31", "1333.34", "10"))
    data_dir = write_input_tables(tmp_path / "grown", tables)
    changes, next_snapshot = run_roll_forward()
    assert changes == [("LN4", "active", "written_off", "2025-07-29", "1412.24")]
    assert [rows[:-1] for rows in next_snapshot] == snapshot


@pytest.mark.parametrize("transaction_type", posting.POSTING_RULES)
def test_posting_is_idempotent(spark, awkward_dir, out, transaction_type):
    posted_count = posting.post_events(
        spark, awkward_dir, out, transaction_type
    ).count()
    assert posted_count > 0
    assert posting.post_events(spark, awkward_dir, out, transaction_type).isEmpty()
    existing_count = Folder(spark, awkward_dir).read(LEDGER).count()
    assert (
        posting.read_current_ledger(spark, awkward_dir, out).count()
        == existing_count + posted_count
    )


def test_single_existing_leg_marks_transaction_as_posted(spark, tmp_path, out):
    tables = {
        LOANS: [loan(1), loan(2)],
        LEDGER: [leg(loan(1)["disbursement_id"], "DR", 1, 0, transaction_type="fee")],
    }
    legs = posting.post_events(
        spark, write_input_tables(tmp_path / "data", tables), out, "disbursement"
    )
    assert collect_sorted_rows(legs, "loan_id", "account_code", "signed_amount") == [
        ("LN2", "1002", "-10000.00"),
        ("LN2", "1301", "10000.00"),
    ]


def test_unknown_transaction_type_is_rejected(spark, empty_dir, out):
    with pytest.raises(ValueError, match="must be one of"):
        posting.post_events(spark, empty_dir, out, "fee")
