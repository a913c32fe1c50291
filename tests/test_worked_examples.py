"""Test queries against hand-calculated results on two synthetic datasets."""

from concurrent.futures import ThreadPoolExecutor
from math import log, sqrt

import pytest

from loanloom.operators import reconciliation, schedules
from loanloom.queries.catalog import QUERIES
from loanloom.sources.schemas import (
    ACCOUNTS,
    INCOMING,
    LEDGER,
    LOANS,
    PAYMENTS,
    SCHEDULE,
    SCORECARD,
    TRANSFERS,
)
from tests.books import (
    CHART_OF_ACCOUNTS,
    frame,
    make_installment,
    leg,
    loan,
    make_payment,
    record,
    collect_sorted_rows,
    make_transfer,
    write_input_tables,
)

PARTNER_FIELDS = {"source_system": "partner_platform"}
SETTLED_FIELDS = {
    "paid_principal": "100",
    "paid_interest": "10",
    "installment_settled_flag": True,
}


def make_disbursement_id(number: int) -> str:
    return loan(number)["disbursement_id"]


def terms(
    number: int,
    amount: int,
    rate: str,
    term: int,
    status: str,
    day: str | None,
    **overrides,
) -> dict:
    loan_fields = {
        "disbursement_amount": amount,
        "interest_rate": rate,
        "term_months": term,
        "loan_status": status,
    }
    return loan(number, **loan_fields, transaction_date=day, **overrides)


def overdue(days: int, penalty: str) -> dict:
    flags = {"installment_overdue_flag": True, "loan_overdue_flag": True}
    return {**flags, "overdue_days": days, "overdue_interest_due": penalty}


PORTFOLIO_TABLES = {
    LOANS: [
        terms(1, 1000, "0.1", 6, "active", "2026-01-31"),
        terms(
            2,
            3000,
            "0.2",
            6,
            "written_off",
            "2026-01-15",
            charge_off_date="2026-03-02",
            charge_off_amount=2000,
            **PARTNER_FIELDS,
        ),
        terms(3, 1000, "0.3", 12, "defaulted", "2026-03-01"),
        terms(4, 3000, "0.2", 12, "closed", None),
    ],
    SCHEDULE: [
        make_installment("LN1", 1, "2026-02-28", "100", "10", **SETTLED_FIELDS),
        make_installment("LN1", 2, "2026-03-31", "100", "10"),
        make_installment(
            "LN2",
            1,
            "2025-11-02",
            "300",
            "30",
            paid_principal="50",
            **overdue(121, "12"),
        ),
        make_installment("LN3", 1, "2025-12-01", "100", "0", **overdue(120, "3")),
        make_installment("LN9", 1, "2026-03-31", "5", "5"),
    ],
    PAYMENTS: [
        *[make_payment("P1", "LN1", 100, 10, "2026-02-28")] * 2,
        make_payment("P2", "LN2", 50, 0, "2026-02-01"),
        make_payment("P3", "LN2", 7, 0, "2026-03-05", payment_status="failed"),
        make_payment("P4", "LN9", 7, 0, "2026-03-06", payment_status="reversed"),
        make_payment("P5", "LN2", 7, 0, "2026-03-07", payment_status="pending"),
    ],
    TRANSFERS: [
        make_transfer(2, 2000, 400, "0.8"),
        make_transfer(3, 1000, 1100, "-0.1", transfer_type="ABS"),
        make_transfer(9, 100, 25, "0.7501"),
    ],
    LEDGER: [
        *[leg("A", "DR", 100, 0)] * 2,
        leg("B", "CR", 0, 30, accounting_date="2025-03-01"),
        leg("C", "DR", 5, 0, accounting_date=None),
        leg("D", "CR", 0, 1, account_code="9999"),
    ],
    INCOMING: [
        record(11),
        record(12, customer_id="", term_months=None, **PARTNER_FIELDS),
        record(13, source_system=None, disbursement_amount="-1"),
        record(14, batch_date="2025-03-01", region=""),
        record(15, loan_id=" "),
    ],
    ACCOUNTS: CHART_OF_ACCOUNTS,
    # The odds triple per 10 percentage points of interest, so the probabilities are 1/4, 1/2, 3/4 and 1/2.
    SCORECARD: [
        {
            "feature": "interest_rate",
            "feature_mean": 0.2,
            "feature_scale": 0.1,
            "coefficient": log(3),
        }
    ],
}
EXPECTED_PORTFOLIO_RESULTS = {
    "first_missing_field": [
        (
            12,
            "LN12",
            make_disbursement_id(12),
            "MISSING_REQUIRED_FIELD",
            "strong",
            "customer_id",
        ),
        (
            13,
            "LN13",
            make_disbursement_id(13),
            "MISSING_REQUIRED_FIELD",
            "strong",
            "source_system",
        ),
    ],
    "issues_by_code": [
        ("2025-02-01", "strong", "INVALID_AMOUNT", 1, 5, "MISSING_REQUIRED_FIELD"),
        (
            "2025-02-01",
            "strong",
            "MISSING_REQUIRED_FIELD",
            4,
            5,
            "MISSING_REQUIRED_FIELD",
        ),
        ("2025-03-01", "soft", "MISSING_OPTIONAL_FIELD", 1, 0, "N/A"),
    ],
    "rejection_by_source": [
        (False, None, 1, 0, 1, "100.00"),
        (False, "internal_core", 3, 2, 1, "33.33"),
        (False, "partner_platform", 1, 0, 1, "100.00"),
        (True, None, 5, 2, 3, "60.00"),
    ],
    "table_census": [
        (LEDGER.name, None, 5),
        (LOANS.name, None, 4),
        *[
            (LOANS.name, status, 1)
            for status in ("active", "closed", "defaulted", "written_off")
        ],
        *[
            (TRANSFERS.name, *group_count)
            for group_count in [(None, 3), ("ABS", 1), ("NPL", 2)]
        ],
        *[
            (SCHEDULE.name, *group_count)
            for group_count in [(None, 5), ("false", 3), ("true", 2)]
        ],
        *[
            (PAYMENTS.name, *group_count)
            for group_count in [
                (None, 6),
                ("failed", 1),
                ("pending", 1),
                ("reversed", 1),
                ("successful", 3),
            ]
        ],
    ],
    "trial_balance": [
        ("1002", None, "Account 1002", "asset", "5.00", "0.00", "5.00", None),
        (
            "1002",
            "2025-01",
            "Account 1002",
            "asset",
            "200.00",
            "0.00",
            "200.00",
            "200.00",
        ),
        (
            "1002",
            "2025-03",
            "Account 1002",
            "asset",
            "0.00",
            "30.00",
            "-30.00",
            "170.00",
        ),
        ("9999", "2025-01", None, None, "0.00", "1.00", "-1.00", "-1.00"),
    ],
    "term_distribution": [(6, 2), (12, 2)],
    "status_distribution": [
        ("active", 1, "1000.00", "10.00", "25.00"),
        ("closed", 1, "3000.00", "20.00", "25.00"),
        ("defaulted", 1, "1000.00", "30.00", "25.00"),
        ("written_off", 1, "3000.00", "20.00", "25.00"),
    ],
    "vintage_status": [
        *[
            ("2026-01", *group_count)
            for group_count in [("active", 1), ("defaulted", 0), ("written_off", 1)]
        ],
        *[
            ("2026-03", *group_count)
            for group_count in [("active", 0), ("defaulted", 1), ("written_off", 0)]
        ],
    ],
    "vintage_loss_curves": [
        ("2026-01", 0, "4000.00", 0, "0.00", 0.0),
        ("2026-01", 1, "4000.00", 0, "0.00", 0.0),
        ("2026-01", 2, "4000.00", 1, "2000.00", 50.0),
        ("2026-03", 0, "1000.00", 0, "0.00", 0.0),
    ],
    "source_comparison": [
        ("internal_core", 3, 5000 / 3, 1 / 3, False, True, 200 / 3),
        ("partner_platform", 1, 3000.0, 1.0, True, False, 200 / 3),
    ],
    "monthly_repayments": [
        ("2026-02", 2, 0, 0, 0, "160.00"),
        ("2026-03", 0, 1, 1, 1, "0.00"),
    ],
    "payment_failures_by_status": [
        (None, 1, 0, 0, "0.00", None),
        ("active", 1, 1, 0, "110.00", 0.0),
        ("written_off", 1, 1, 1, "50.00", 0.5),
    ],
    "collection_rate": [
        ("active", 1, "110.00", "220.00", "50.00"),
        ("defaulted", 1, "0.00", "100.00", "0.00"),
        ("written_off", 1, "50.00", "330.00", "15.15"),
    ],
    "transfer_summary": [
        (None, 3, "3100.00", "1525.00", "48.34", "1575.00"),
        ("ABS", 1, "1000.00", "1100.00", "-10.00", "-100.00"),
        ("NPL", 2, "2100.00", "425.00", "77.51", "1675.00"),
    ],
    "standardize_features": [
        row
        for number, amount, rate, partner, monthly, term in [
            (1, -1, -1, -1, -1, -1),
            (2, 1, 0, 3, 3, -1),
            (3, -1, 1, -1, -2, 1),
            (4, 1, 0, -1, 0, 1),
        ]
        for row in [
            (f"LN{number}", "disbursement_amount", 2000, 1000, amount),
            (f"LN{number}", "interest_rate", 0.2, sqrt(0.005), rate * sqrt(2)),
            (f"LN{number}", "is_partner", 0.25, sqrt(3) / 4, partner / sqrt(3)),
            (
                f"LN{number}",
                "monthly_payment",
                250,
                250 / 3 * sqrt(3.5),
                monthly / sqrt(3.5),
            ),
            (f"LN{number}", "term_months", 9, 3, term),
        ]
    ],
    "roc_curve": [
        (0, None, 0, 0, 0.0, 0.0),
        (1, "0.75000000", 1, 0, 0.5, 0.0),
        (2, "0.50000000", 2, 1, 1.0, 0.5),
        (3, "0.25000000", 2, 2, 1.0, 1.0),
    ],
    "classification_report": [
        ("Bad", 2 / 3, 1.0, 0.8, 2, 0.75),
        ("Good", 1.0, 0.5, 2 / 3, 2, 0.75),
        ("macro avg", 5 / 6, 0.75, 11 / 15, 4, 0.75),
        ("weighted avg", 5 / 6, 0.75, 11 / 15, 4, 0.75),
    ],
    "grade_summary": [
        ("A – Low Risk", 1, "1000.00", 0.0, 0.1, 0.25),
        ("C – Elevated Risk", 2, "6000.00", 0.5, 0.2, 0.5),
        ("D – High Risk", 1, "1000.00", 1.0, 0.3, 0.75),
    ],
    "status_consistency_audit": [
        ("LN2", "charge_off_amount", "2000.00", "262.00"),
        ("LN3", "charge_off_amount", None, "103.00"),
        ("LN3", "charge_off_date", None, "2026-03-31"),
        ("LN3", "loan_status", "defaulted", "written_off"),
    ],
    "portfolio_analysis_job": [
        (
            4,
            "2026-01-15",
            "2026-03-01",
            "8000.00",
            2000.0,
            20.0,
            6,
            2,
            50.0,
            25.0,
            "2000.00",
            25.0,
        )
        + (2, "400.00", "15.00", 75.0, 2, 1, "160.00", 100 / 3, "1575.00")
    ],
}

# The data contains one deliberate violation of each audit rule.
INVALID_TABLES = {
    LOANS: [
        terms(1, 200, "0.1", 2, "active", "2025-01-31", region="TOO LONG"),
        terms(2, 100, "0.5", 1, "written_off", None),
        terms(3, 100, "0.1", 3, "active", "2025-01-31"),
    ],
    SCHEDULE: [
        make_installment("LN1", 1, "2025-02-28", "100", "10", **SETTLED_FIELDS),
        make_installment("LN1", 3, "2025-04-30", "100", "10", **overdue(73, "0")),
        make_installment(
            "LN2", 1, "2025-02-28", "99.98", "10", installment_settled_flag=True
        ),
        make_installment("LN9", 1, "2025-02-28", "5", "-5", overdue_days=4),
    ],
    PAYMENTS: [
        *[make_payment("P1", "LN1", 100, 11)] * 2,
        make_payment("P2", "LN8", 1, 0, payment_status="lost", accounting_date=None),
    ],
    TRANSFERS: [
        make_transfer(1, 100, 100, "0.2", transfer_date="2026-03-01"),
        make_transfer(2, 100, 20, "0.8"),
    ],
    LEDGER: [
        leg(make_disbursement_id(1), "DR", 200, 0, account_code="1301"),
        leg(make_disbursement_id(1), "CR", 0, 200),
        leg(make_disbursement_id(2), "DR", "100.02", 0, account_code="9999"),
        leg(make_disbursement_id(2), "CR", 0, 100),
        leg("P1", "DR", 110, 0),
        leg("P1", "CR", 0, 110, account_code="1301"),
        leg("STRAY", "DR", 0, 0),
    ],
    INCOMING: [
        record(1),
        record(11, loan_id=None),
        record(12, disbursement_amount="0"),
        record(13, interest_rate="0.37"),
        record(14, disbursement_id="DISB1"),
        record(15),
        record(15, row_index=16),
        record(17, region=""),
    ],
    ACCOUNTS: CHART_OF_ACCOUNTS,
}
EXPECTED_INVALID_RESULTS = {
    "required_and_width_audit": [
        (LOANS.name, make_disbursement_id(1), "region", "TOO_LONG"),
        (LOANS.name, make_disbursement_id(2), "transaction_date", "NOT_NULL"),
        (PAYMENTS.name, "P2", "accounting_date", "NOT_NULL"),
    ],
    "unique_key_audit": [(PAYMENTS.name, "pk_repayment_transactions", "P1", 2)],
    "foreign_key_audit": [
        (SCHEDULE.name, "fk_schedule_loan", "LN9:1", "LN9"),
        (PAYMENTS.name, "fk_repay_loan", "P2", "LN8"),
    ],
    "check_constraint_audit": [
        (LOANS.name, make_disbursement_id(2), "interest_rate"),
        (SCHEDULE.name, "LN9:1", "due_interest"),
        (PAYMENTS.name, "P2", "payment_status"),
    ],
    "dictionary_rules_audit": [
        ("DISCOUNT_MISMATCH", TRANSFERS.name, "TRF1", "LN1"),
        ("INELIGIBLE_TRANSFER", TRANSFERS.name, "TRF1", "LN1"),
        ("MISSING_CHARGE_OFF_DATE", LOANS.name, "LN2", "LN2"),
        ("UNKNOWN_ACCOUNT", LEDGER.name, f"AE_{make_disbursement_id(2)}_DR", "LN1"),
    ],
    "schedule_integrity_audit": [
        ("LN1", None, "INSTALLMENTS_INCOMPLETE"),
        ("LN1", None, "LOAN_FLAG_MISMATCH"),
        ("LN1", 3, "PENALTY_MISMATCH"),
        ("LN2", 1, "SETTLED_FLAG_MISMATCH"),
        ("LN3", None, "INSTALLMENTS_INCOMPLETE"),
        ("LN9", 1, "OVERDUE_FLAG_MISMATCH"),
    ],
    "schedule_payment_tieout": [
        ("LN1", "100.00", "100.00", "0.00", "11.00", "10.00", "1.00")
    ],
    "cash_tieout": [
        (make_disbursement_id(3), "-100.00", None, "NOT_POSTED"),
        ("P1", "111.00", "110.00", "AMOUNT_DIFFERS"),
        ("STRAY", None, "0.00", "NO_SOURCE"),
        ("TRF2", "20.00", None, "NOT_POSTED"),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the queries concurrently, since a single query leaves most cores idle."""
    portfolio_dir, invalid_dir = (
        write_input_tables(tmp_path_factory.mktemp("book"), tables)
        for tables in (PORTFOLIO_TABLES, INVALID_TABLES)
    )
    input_dirs = dict.fromkeys(
        EXPECTED_PORTFOLIO_RESULTS, portfolio_dir
    ) | dict.fromkeys([*EXPECTED_INVALID_RESULTS, "audit_rules_job"], invalid_dir)
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda name: collect_sorted_rows(
                    QUERIES[name](spark, input_dirs[name])
                ),
                name,
            )
            for name in input_dirs
        }


@pytest.mark.parametrize("name", EXPECTED_PORTFOLIO_RESULTS | EXPECTED_INVALID_RESULTS)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == [
        pytest.approx(row)
        for row in (EXPECTED_PORTFOLIO_RESULTS | EXPECTED_INVALID_RESULTS)[name]
    ]


def test_each_numbered_audit_rule_detects_one_violation(results):
    assert [count for *_, count in results["audit_rules_job"].result()] == [1] * 12


def test_transaction_exceeding_int64_cents_is_summed_exactly(spark):
    ledger_df = frame(spark, LEDGER, [leg("T", "DR", "9999999999999.99", 0)] * 10_000)
    assert collect_sorted_rows(
        reconciliation.imbalances_by_loan(ledger_df), "imbalance"
    ) == [("99999999999999900.00",)]
    assert collect_sorted_rows(
        reconciliation.find_unbalanced_transactions(ledger_df), "net_signed_amount"
    ) == [("99999999999999900.00",)]


def test_term_spanning_multiple_chunks_generates_each_installment_once(
    spark, monkeypatch
):
    monkeypatch.setattr(schedules, "INSTALLMENTS_PER_STRETCH", 3)
    schedule_df = schedules.build_flat(
        frame(spark, LOANS, [loan(1, term_months=6), loan(2, term_months=7)])
    )
    expected = [("LN1", n) for n in range(1, 7)] + [("LN2", n) for n in range(1, 8)]
    assert collect_sorted_rows(schedule_df, "loan_id", "installment_no") == expected
