"""Tests for schedules, loan status, sales and postings: a worked example, boundary cases and a payment replay."""

from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from loanloom.operators import ledger, lifecycle, payments, reconciliation, schedules
from loanloom.sources.folders import Folder
from loanloom.sources.schemas import (
    ACCOUNTS,
    BOARDED_LOANS,
    LOANS,
    OFFERS,
    PAYMENT_FEED,
    TRANSFERS,
)
from tests.books import (
    AS_OF,
    CHART_OF_ACCOUNTS,
    frame,
    loan,
    make_offer,
    make_payment,
    collect_sorted_rows,
    make_transfer,
)

ONE_PAYMENT = [make_payment("P1", "LN1", "2000.00", "100.00")]
DAY_120 = date(2025, 7, 29)


def service(spark, loans, feed, as_of):
    boarded = frame(spark, BOARDED_LOANS, loans)
    pools = payments.aggregate_pools(
        payments.select_applicable_amounts(frame(spark, PAYMENT_FEED, feed))
    )
    schedule = schedules.build_serviced(boarded, pools, as_of)
    return schedule, lifecycle.assign_status(
        boarded, lifecycle.compute_loan_status(schedule)
    )


def test_example_loan_from_schedule_to_ledger(spark):
    schedule, loans = service(spark, [loan(1)], ONE_PAYMENT * 2, DAY_120)
    columns = (
        "due_date",
        "due_principal",
        "paid_principal",
        "installment_settled_flag",
        "overdue_days",
    )
    assert collect_sorted_rows(schedule, *columns, "overdue_interest_due") == [
        ("2025-02-28", "1666.67", "1666.67", True, 0, "0.00"),
        ("2025-03-31", "1666.67", "333.33", False, 120, "78.90"),
        ("2025-04-30", "1666.67", "0.00", False, 90, "73.97"),
        ("2025-05-31", "1666.67", "0.00", False, 59, "48.49"),
        ("2025-06-30", "1666.67", "0.00", False, 29, "23.84"),
        ("2025-07-31", "1666.65", "0.00", False, 0, "0.00"),
    ]
    charge_off = collect_sorted_rows(
        loans, "loan_status", "charge_off_date", "charge_off_amount"
    )
    assert charge_off == [("written_off", "2025-07-29", "8225.20")]

    sales = lifecycle.price_transfers(
        loans, frame(spark, OFFERS, [make_offer(1, "LN1", "NPL", "0.8")])
    )
    assert collect_sorted_rows(sales) == [
        (
            "TRF000001",
            "LN1",
            "2025-08-28",
            "NPL",
            "8225.20",
            "1645.04",
            "0.8000",
            "Buyer 1",
        )
    ]

    transactions = ledger.all_transactions(
        loans, schedule, frame(spark, PAYMENT_FEED, ONE_PAYMENT), sales
    )
    entries = ledger.entries(
        transactions, frame(spark, ACCOUNTS, CHART_OF_ACCOUNTS)
    ).checkpoint()
    assert dict(collect_sorted_rows(entries.groupBy("transaction_type").count())) == {
        "disbursement": 2,
        "interest_accrual": 12,
        "overdue_interest_accrual": 8,
        "repayment": 3,
        "charge_off": 2,
        "loan_transfer": 3,
    }
    assert collect_sorted_rows(
        entries.filter("entry_id = 'AE_TRF000001_DR_LOSS'"), "signed_amount"
    ) == [("6580.16",)]
    assert reconciliation.find_unbalanced_transactions(entries).isEmpty()


@pytest.mark.parametrize(
    ("feed", "as_of", "status"),
    [
        (ONE_PAYMENT, date(2025, 7, 28), "defaulted"),
        ([], date(2025, 2, 28), "active"),
        ([make_payment("P1", "LN1", "10000", "0")], AS_OF, "active"),
        ([make_payment("P1", "LN1", "99999", "600")], date(2025, 3, 1), "closed"),
        (
            [
                make_payment(s, "LN1", "10000", "600", payment_status=s)
                for s in ("failed", "reversed")
            ],
            AS_OF,
            "written_off",
        ),
    ],
    ids=[
        "119 days late",
        "due today",
        "only interest unpaid",
        "prepaid with surplus",
        "nothing succeeded",
    ],
)
def test_loan_status_boundary_cases(spark, feed, as_of, status):
    _, loans = service(spark, [loan(1)], feed, as_of)
    assert collect_sorted_rows(loans, "loan_status") == [(status,)]


def test_unschedulable_loan_keeps_its_status(spark):
    invalid_fields = [
        {"term_months": 0},
        {"term_months": -1},
        {"term_months": None},
        {"accounting_date": None},
    ]
    schedule, loans = service(
        spark,
        [loan(n, loan_status="in_review", **f) for n, f in enumerate(invalid_fields)],
        [],
        AS_OF,
    )
    assert schedule.isEmpty()
    assert (
        collect_sorted_rows(loans, "loan_status", "max_overdue_days")
        == [("in_review", None)] * 4
    )


def test_payment_totals_above_max_decimal_amount_are_treated_as_overpayment(spark):
    feed = [
        make_payment(f"P{number}", f"LN{number % 2}", "9999999999999.99", 0)
        for number in range(6)
    ]
    schedule, _ = service(
        spark, [loan(0, term_months=0), loan(1, term_months=1)], feed, AS_OF
    )
    assert collect_sorted_rows(schedule, "loan_id", "paid_principal") == [
        ("LN1", "10000.00")
    ]


def test_declining_balance_interest_uses_outstanding_principal(spark):
    schedule = schedules.build_declining(
        frame(spark, BOARDED_LOANS, [loan(1, term_months=3)])
    )
    assert collect_sorted_rows(
        schedule, "installment_no", "opening_principal", "due_principal", "due_interest"
    ) == [
        (1, "10000.00", "3333.33", "100.00"),
        (2, "6666.67", "3333.33", "66.67"),
        (3, "3333.34", "3333.34", "33.33"),
    ]


def test_closed_form_servicing_matches_window_based_allocation(spark, awkward_dir):
    inputs = Folder(spark, awkward_dir)
    loans = inputs.read(BOARDED_LOANS)
    pools = payments.aggregate_pools(
        payments.select_applicable_amounts(inputs.read(PAYMENT_FEED))
    )
    closed_form = schedules.build_serviced(loans, pools, AS_OF).drop(
        "installment_settled_flag"
    )
    windowed = schedules.recompute_overdue(
        schedules.allocate(schedules.build_flat(loans), pools), loans, AS_OF
    )
    assert collect_sorted_rows(closed_form) == collect_sorted_rows(
        windowed, *closed_form.columns
    )


def test_allocation_trace_matches_sequential_payment_replay(spark, awkward_dir):
    inputs = Folder(spark, awkward_dir)
    loans = inputs.read(BOARDED_LOANS)
    feed = inputs.read(PAYMENT_FEED)
    outstanding = {row.loan_id: {} for row in loans.collect()}
    for row in schedules.build_flat(loans).orderBy("installment_no").collect():
        outstanding[row.loan_id][row.installment_no] = [
            row.due_principal,
            row.due_interest,
        ]
    expected = defaultdict(lambda: [0, 0])
    ordered_payments = (
        feed.filter(payments.is_applicable())
        .distinct()
        .orderBy("transaction_date", payments.PAYMENT_ID)
    )
    for payment in ordered_payments.filter(col("loan_id").isin(*outstanding)).collect():
        for component, remaining in enumerate(
            (payment.repayment_principal, payment.repayment_interest)
        ):
            for installment_no, balances in [
                *outstanding[payment.loan_id].items(),
                (0, [remaining, remaining]),
            ]:
                applied = min(remaining, balances[component])
                if applied > 0:
                    balances[component] -= applied
                    remaining -= applied
                    expected[payment.repayment_transaction_id, installment_no][
                        component
                    ] = applied
    trace = schedules.trace_payment_allocations(loans, feed).collect()
    assert len(trace) == len(expected)
    assert {
        (row[0], row.installment_no): [row.applied_principal, row.applied_interest]
        for row in trace
    } == expected


def test_transfers_use_best_valid_offer_and_are_numbered_by_loan_id(spark):
    loans = [
        loan(
            10,
            loan_status="written_off",
            charge_off_date="2025-06-28",
            charge_off_amount="0",
        ),
        loan(2, loan_status="defaulted"),
        loan(3, loan_status="written_off"),
        loan(4),
    ]
    offers = [
        make_offer(1, "LN2", "NPL", "0.01"),
        make_offer(2, "LN2", "ABS", "0.01", counterparty=None),
        make_offer(4, "LN2", "ABS", "0.1"),
        make_offer(3, "LN2", "ABS", "0.1"),
        make_offer(5, "LN10", "NPL", "-0.05"),
        make_offer(6, "LN3", "NPL", "0.5"),
        make_offer(7, "LN4", "ABS", "0.5"),
    ]
    sales = lifecycle.price_transfers(
        frame(spark, LOANS, loans), frame(spark, OFFERS, offers)
    )
    assert collect_sorted_rows(
        sales,
        "transfer_id",
        "loan_id",
        "transfer_date",
        "transfer_price",
        "counterparty",
    ) == [
        ("TRF000001", "LN10", "2025-07-28", "10500.00", "Buyer 5"),
        ("TRF000002", "LN2", "2025-03-02", "9000.00", "Buyer 3"),
    ]


def test_sales_post_loss_gain_or_neither(spark):
    sales = frame(
        spark,
        TRANSFERS,
        [
            make_transfer(n, "100", price, "0")
            for n, price in enumerate(("80", "100", "130"))
        ],
    )
    entries = ledger.entries(
        ledger.sales(sales), frame(spark, ACCOUNTS, CHART_OF_ACCOUNTS)
    )
    gain_loss_entries = entries.filter(~col("account_code").isin("1002", "1301"))
    assert collect_sorted_rows(
        gain_loss_entries, "entry_id", "account_name", "signed_amount"
    ) == [
        ("AE_TRF0_DR_LOSS", "Account 7120", "20.00"),
        ("AE_TRF2_CR_GAIN", None, "-30.00"),
    ]
    assert entries.count() == 8
    assert collect_sorted_rows(
        reconciliation.sales_without_discount(sales), "transfer_id"
    ) == [("TRF1",), ("TRF2",)]


@pytest.mark.parametrize("serviced", [False, True])
def test_million_month_schedule_is_complete_and_split_across_partitions(
    spark, serviced
):
    loans = [
        loan(1, term_months=1_000_003, disbursement_amount="2000007.00"),
        loan(2),
        loan(3, term_months=None),
    ]
    if serviced:
        schedule, _ = service(
            spark, loans, [make_payment("P1", "LN1", "150001.00", "0")], AS_OF
        )
    else:
        schedule = schedules.build_flat(frame(spark, BOARDED_LOANS, loans))
    sums = [
        F.sum(name) for name in ("installment_no", "due_principal", "paid_principal")
    ]
    partition_stats = (
        schedule.groupBy(spark_partition_id(), "loan_id")
        .agg(count("*"), *sums)
        .collect()
    )
    long_loan_stats = [row[2:] for row in partition_stats if row.loan_id == "LN1"]
    assert list(map(sum, zip(*long_loan_stats))) == [
        1_000_003,
        sum(range(1_000_004)),
        2_000_007,
        150_001 * serviced,
    ]
    assert max(long_loan_stats)[0] < 350_000 and [
        row[1:3] for row in partition_stats if row.loan_id != "LN1"
    ] == [("LN2", 6)]
