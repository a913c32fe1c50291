"""Tests for the payment reversal job and for how incremental jobs handle reversals and corrections."""

import pytest

from loanloom.operators import reversals
from loanloom.plans import servicing
from loanloom.plans.reversals import reverse_payments
from loanloom.sources.folders import Folder, RunStore
from loanloom.sources.schemas import LEDGER, LOANS, PAYMENT_FEED, PAYMENTS, SCHEDULE
from tests.books import (
    AS_OF,
    make_installment,
    leg,
    loan,
    make_payment,
    collect_sorted_rows,
    write_input_tables,
)
from tests.scans import ScanCounter

SUCCESSFUL_PAYMENT = make_payment("P1", "LN1", "365", "0")
REVERSED_PAYMENT = SUCCESSFUL_PAYMENT | {"payment_status": "reversed"}
SINGLE_LOAN_TABLES = {
    LOANS: [loan(1)],
    SCHEDULE: [make_installment("LN1", 1, "2025-02-28", "365", "0")],
}


def latest(spark, output_dir: str, *tables) -> list:
    return [
        collect_sorted_rows(RunStore(spark, output_dir).latest().read(table))
        for table in tables
    ]


def read_latest_run_rows(
    spark, output_dir: str, table_name: str, *columns: str
) -> list:
    return collect_sorted_rows(
        spark.read.parquet(RunStore(spark, output_dir).latest().location(table_name)),
        *columns,
    )


def test_core_correction_overrides_older_feed_update_only_for_changed_rows(
    spark, tmp_path, out
):
    stored_payments = [
        make_payment(payment_id, "LN1", "9", "1")
        for payment_id in ("kept", "changed", "removed")
    ]
    new_payments = [
        make_payment(payment_id, "LN1", "5", "5")
        for payment_id in ("waiting", "taken in", "denied")
    ]
    feed = [
        *(row | {"payment_status": "reversed"} for row in stored_payments),
        *new_payments,
    ]
    initial_dir = write_input_tables(
        tmp_path / "first",
        {LOANS: [loan(1)], PAYMENTS: stored_payments, PAYMENT_FEED: feed},
    )
    servicing.merge_payment_feed(spark, initial_dir, out)

    # The feed has no penalty interest column, so changing only that column is not a conflict.
    updated_payments = [
        stored_payments[0] | {"repayment_overdue_interest": "2"},
        stored_payments[1] | {"payment_status": "failed"},
    ]
    updated_payments += [
        new_payments[1],
        new_payments[2] | {"payment_status": "reversed"},
    ]
    updated_dir = write_input_tables(
        tmp_path / "later", {LOANS: [loan(1)], PAYMENTS: updated_payments * 2}
    )
    expected = [
        ("changed", "failed", "0.00"),
        ("denied", "reversed", "0.00"),
        ("kept", "reversed", "2.00"),
        ("taken in", "successful", "0.00"),
        ("waiting", "successful", "0.00"),
    ]
    retired_updates = [
        ("changed", "overruled"),
        ("denied", "overruled"),
        ("removed", "overruled"),
        ("taken in", "taken_in"),
    ]
    for expected_retired in (retired_updates, []):
        merged_df = servicing.merge_payment_feed(spark, updated_dir, out)
        assert (
            collect_sorted_rows(
                merged_df,
                "repayment_transaction_id",
                "payment_status",
                "repayment_overdue_interest",
            )
            == expected
        )
        assert (
            read_latest_run_rows(
                spark,
                out,
                servicing.RETIRED_UPDATES,
                "repayment_transaction_id",
                "fate",
            )
            == expected_retired
        )
        assert read_latest_run_rows(
            spark, out, "feed_updates", "repayment_transaction_id"
        ) == [("kept",), ("waiting",)]


@pytest.mark.parametrize(
    ("change", "paid"),
    [
        ({PAYMENTS: [REVERSED_PAYMENT]}, "0.00"),
        ({PAYMENTS: [REVERSED_PAYMENT], PAYMENT_FEED: [SUCCESSFUL_PAYMENT]}, "0.00"),
        ({PAYMENT_FEED: [REVERSED_PAYMENT, REVERSED_PAYMENT]}, "0.00"),
        ({PAYMENT_FEED: [make_payment("P1", "LN1", "36.50", "0")]}, "36.50"),
    ],
    ids=[
        "in the core book",
        "with the old message still in the feed",
        "in the feed",
        "corrected amount",
    ],
)
def test_incremental_allocation_retracts_payment_and_matches_full_recompute(
    spark, tmp_path, out, change, paid
):
    servicing.allocate_new_payments(
        spark,
        write_input_tables(
            tmp_path / "first",
            SINGLE_LOAN_TABLES | {PAYMENT_FEED: [SUCCESSFUL_PAYMENT]},
        ),
        out,
    )
    updated_dir = write_input_tables(tmp_path / "later", SINGLE_LOAN_TABLES | change)
    recompute_dir = str(tmp_path / "fresh")
    results = [
        collect_sorted_rows(
            servicing.allocate_new_payments(spark, updated_dir, output_dir)
        )
        for output_dir in (out, recompute_dir)
    ]
    assert results[0] == results[1] and latest(spark, out, SCHEDULE) == latest(
        spark, recompute_dir, SCHEDULE
    )
    assert read_latest_run_rows(
        spark, out, SCHEDULE.name, "paid_principal", "installment_settled_flag"
    ) == [(paid, False)]
    assert read_latest_run_rows(
        spark, out, servicing.RETIRED_PAYMENTS, "repayment_principal", "fate"
    ) == [("365.00", "retracted")]


def test_retraction_reallocates_later_payments_to_earlier_installments(
    spark, tmp_path, out, small_keys_are_hot
):
    base_tables = {
        SCHEDULE: [
            make_installment("LN1", installment_no, "2025-02-28", "100", "0")
            for installment_no in (1, 2, 3)
        ]
    }
    feed = [make_payment(f"P{number}", "LN1", "70", "0") for number in (1, 2, 3)]
    servicing.allocate_new_payments(
        spark,
        write_input_tables(tmp_path / "first", base_tables | {PAYMENT_FEED: feed}),
        out,
    )
    updated_dir = write_input_tables(
        tmp_path / "later",
        base_tables | {PAYMENTS: [feed[0] | {"payment_status": "failed"}]},
    )
    assert servicing.allocate_new_payments(spark, updated_dir, out).isEmpty()
    assert read_latest_run_rows(
        spark, out, SCHEDULE.name, "installment_no", "paid_principal"
    ) == [
        (1, "100.00"),
        (2, "40.00"),
        (3, "0.00"),
    ]


def test_roll_forward_after_reversals_matches_full_recompute(spark, tmp_path, out):
    written_off_loan = loan(
        2,
        loan_status="written_off",
        charge_off_date="2025-06-28",
        charge_off_amount="9",
    )
    base_tables = {
        LOANS: [loan(1), written_off_loan, loan(3)],
        SCHEDULE: [
            make_installment(f"LN{number}", 1, "2025-02-28", "365", "0")
            for number in (1, 2, 3)
        ],
    }
    feed = [
        SUCCESSFUL_PAYMENT,
        make_payment("P2", "LN2", "365", "0"),
        make_payment("P3", "LN3", "65", "0"),
    ]
    status_changes_df = servicing.roll_forward(
        spark,
        write_input_tables(tmp_path / "first", base_tables | {PAYMENT_FEED: feed}),
        out,
        AS_OF,
    )
    assert collect_sorted_rows(status_changes_df, "new_status") == [
        ("closed",),
        ("closed",),
        ("written_off",),
    ]

    reversed_payments = [row | {"payment_status": "reversed"} for row in feed]
    updated_dir = write_input_tables(
        tmp_path / "later", base_tables | {PAYMENTS: reversed_payments}
    )
    recompute_dir = str(tmp_path / "fresh")
    for output_dir in (out, recompute_dir):
        assert collect_sorted_rows(
            servicing.roll_forward(spark, updated_dir, output_dir, AS_OF)
        ) == [
            (loan_id, "active", "written_off", "2025-06-28", "442.40")
            for loan_id in ("LN1", "LN3")
        ]
    assert latest(spark, out, LOANS, SCHEDULE) == latest(
        spark, recompute_dir, LOANS, SCHEDULE
    )
    assert read_latest_run_rows(
        spark, out, servicing.WITHDRAWN_CHANGES, "loan_id", "new_status"
    ) == [("LN2", "closed")]


@pytest.fixture
def reversal_book() -> dict:
    """Return input tables in which LN1's only payment and a surplus LN2 payment are reversed.

    LN3 has no reversals, LN4 has no schedule, and LN5 is missing from the loans table.
    """
    stored_payments = [
        SUCCESSFUL_PAYMENT,
        *(
            make_payment(f"P{number}", f"LN{number}", "365", "0")
            for number in (2, 3, 4, 5)
        ),
    ]
    reversed_payments = [
        row | {"payment_status": "reversed", "loan_id": "LN1"}
        for row in stored_payments
        if row["loan_id"] != "LN3"
    ]
    leg_specs = {"DR_BANK": (365, 0, "1002"), "CR_PRINCIPAL": (0, 365, "1301")}
    ledger_entries = [
        leg(
            payment_id,
            suffix,
            debit,
            credit,
            account_code=account,
            transaction_type="repayment",
        )
        for payment_id in ("P1", "P4")
        for suffix, (debit, credit, account) in leg_specs.items()
    ]
    settled_fields = {"paid_principal": "365", "installment_settled_flag": True}
    return {
        LOANS: [loan(number, loan_status="closed") for number in (1, 2, 3, 4)],
        SCHEDULE: [
            make_installment(
                f"LN{number}", 1, "2025-02-28", "365", "0", **settled_fields
            )
            for number in (1, 2, 3, 5)
        ],
        PAYMENTS: [
            *stored_payments,
            SUCCESSFUL_PAYMENT,
            make_payment("P6", "LN2", "400", "0"),
        ],
        PAYMENT_FEED: reversed_payments * 2,
        LEDGER: [*ledger_entries, ledger_entries[0]],
    }


def test_reversal_job_restates_loans_offsets_ledger_and_quarantines_unmatched(
    spark, tmp_path, out, reversal_book, stop_at
):
    data_dir = write_input_tables(tmp_path / "data", reversal_book)
    with stop_at(LEDGER.name):
        reverse_payments(spark, data_dir, out, AS_OF)
    assert RunStore(spark, out).latest() is None
    assert collect_sorted_rows(reverse_payments(spark, data_dir, out, AS_OF)) == [
        (
            "LN1",
            1,
            "365.00",
            "365.00",
            "0.00",
            1,
            "77.40",
            "closed",
            "written_off",
            "2025-06-28",
            "442.40",
            "730.00",
        ),
        (
            "LN2",
            1,
            "365.00",
            "0.00",
            "0.00",
            0,
            "0.00",
            "closed",
            "closed",
            None,
            None,
            "0.00",
        ),
    ]
    assert read_latest_run_rows(
        spark, out, SCHEDULE.name, "loan_id", "paid_principal", "overdue_days"
    ) == [
        ("LN1", "0.00", 430),
        *((loan_id, "365.00", 0) for loan_id in ("LN2", "LN3", "LN5")),
    ]
    assert read_latest_run_rows(
        spark, out, LOANS.name, "loan_status", "charge_off_amount"
    ) == [
        *[("closed", None)] * 3,
        ("written_off", "442.40"),
    ]
    statuses = dict(
        read_latest_run_rows(
            spark, out, PAYMENTS.name, "repayment_transaction_id", "payment_status"
        )
    )
    assert [
        payment_id for payment_id, status in statuses.items() if status == "successful"
    ] == ["P3", "P6"]
    assert read_latest_run_rows(
        spark, out, "quarantine", "repayment_transaction_id", "reason"
    ) == [
        ("P4", reversals.NO_SCHEDULE),
        ("P5", reversals.UNKNOWN_LOAN),
    ]
    latest_run = RunStore(spark, out).latest()
    original_ledger_df = Folder(spark, data_dir).read(LEDGER)
    assert original_ledger_df.exceptAll(latest_run.read(LEDGER)).isEmpty()
    reversing_entries_df = latest_run.read(LEDGER).exceptAll(original_ledger_df)
    assert collect_sorted_rows(
        reversing_entries_df,
        "transaction_id",
        "account_code",
        "debit_amount",
        "credit_amount",
        "accounting_date",
    ) == [
        ("P1", "1002", "0.00", "730.00", "2026-05-04"),
        ("P1", "1301", "365.00", "0.00", "2026-05-04"),
    ]

    tables = (LOANS, SCHEDULE, PAYMENTS, LEDGER)
    rerun_dir = str(tmp_path / "again")
    assert reverse_payments(
        spark, latest_run.path, rerun_dir, AS_OF, feed_dir=data_dir
    ).isEmpty()
    assert latest(spark, rerun_dir, *tables) == latest(spark, out, *tables)


def test_reversal_job_scans_schedule_twice_and_preserves_null_key_rows(
    spark, tmp_path, out, reversal_book, monkeypatch
):
    null_key_payments = [
        make_payment(None, "LN1", "1", "0"),
        make_payment("P7", None, "1", "0"),
    ]
    conflicting_payments = [
        make_payment("P8", "LN3", "1", "0", payment_status=status)
        for status in ("failed", "successful")
    ]
    tables = reversal_book | {
        SCHEDULE: [
            *reversal_book[SCHEDULE],
            *[make_installment(None, 1, "2025-02-28", "1", "0")] * 2,
        ],
        PAYMENTS: [*reversal_book[PAYMENTS], *null_key_payments, *conflicting_payments],
        PAYMENT_FEED: [
            *reversal_book[PAYMENT_FEED],
            make_payment("P7", "LN1", "1", "0", payment_status="reversed"),
        ],
    }
    data_dir = write_input_tables(tmp_path / "data", tables)
    scan_counter = ScanCounter(spark)
    scan_counter.watch_folder(monkeypatch, data_dir, SCHEDULE)
    assert collect_sorted_rows(
        reverse_payments(spark, data_dir, out, AS_OF), "loan_id", "reopened_principal"
    ) == [
        ("LN1", "364.00"),
        ("LN2", "0.00"),
    ]
    # P7 is stored with a null loan ID, so it does not match any per-loan quarantine reason.
    assert read_latest_run_rows(
        spark, out, "quarantine", "repayment_transaction_id"
    ) == [("P4",), ("P5",)]
    assert read_latest_run_rows(spark, out, SCHEDULE.name, "loan_id") == [
        (None,),
        (None,),
        ("LN1",),
        ("LN2",),
        ("LN3",),
        ("LN5",),
    ]
    assert scan_counter.rows[SCHEDULE.name] == 2 * len(tables[SCHEDULE])


def test_withdrawn_reversal_restores_original_tables(
    spark, tmp_path, out, reversal_book, small_keys_are_hot
):
    reverse_payments(
        spark, write_input_tables(tmp_path / "first", reversal_book), out, AS_OF
    )
    updated_dir = write_input_tables(
        tmp_path / "later", reversal_book | {PAYMENT_FEED: [SUCCESSFUL_PAYMENT]}
    )
    assert reverse_payments(spark, updated_dir, out, AS_OF).isEmpty()
    tables = LOANS, SCHEDULE, LEDGER
    assert latest(spark, out, *tables) == [
        collect_sorted_rows(Folder(spark, updated_dir).read(table)) for table in tables
    ]
