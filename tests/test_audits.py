"""Test that audits detect injected errors and report no findings for a valid loan book."""

from pathlib import Path

import pytest

from loanloom.operators import quality, reconciliation
from loanloom.operators.gate import RecordValidator
from loanloom.plans import audit, servicing
from loanloom.queries import constraints as constraint_queries
from loanloom.queries import reconciliation as reconciliation_queries
from loanloom.sources.schemas import (
    ACCOUNTS,
    BOARDED_LOANS,
    INCOMING,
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
    frame,
    make_installment,
    leg,
    loan,
    make_offer,
    make_payment,
    record,
    collect_sorted_rows,
    write_input_tables,
)


@pytest.fixture(scope="module")
def sound_dir(spark, tmp_path_factory) -> str:
    """Directory of valid core tables freshly written by the servicing job."""
    tables = {
        BOARDED_LOANS: [loan(1), loan(2)],
        PAYMENT_FEED: [
            make_payment("P1", "LN1", "2000", "100"),
            make_payment("P2", "LN2", "10000", "600"),
        ],
        OFFERS: [make_offer(1, "LN1", "NPL", "0.8123")],
        ACCOUNTS: CHART_OF_ACCOUNTS,
        INCOMING: [record(3)],
    }
    input_dir, output_dir = (
        write_input_tables(tmp_path_factory.mktemp(name), tables)
        for name in ("boarded", "sound")
    )
    servicing.service_loans(spark, input_dir, output_dir, AS_OF)
    return output_dir


@pytest.mark.parametrize(
    "query",
    [
        constraint_queries.required_and_width_audit,
        constraint_queries.unique_key_audit,
        constraint_queries.foreign_key_audit,
        constraint_queries.check_constraint_audit,
        constraint_queries.column_type_audit,
        constraint_queries.dictionary_rules_audit,
        reconciliation_queries.cash_tieout,
        reconciliation_queries.schedule_payment_tieout,
        reconciliation_queries.repayment_exceeds_balance,
    ],
)
def test_valid_loan_book_has_no_findings(spark, sound_dir, query):
    assert query(spark, sound_dir).collect() == []


def test_every_audit_rule_writes_output_even_without_findings(spark, sound_dir, out):
    counts = audit.run_audit_rules(spark, sound_dir, out)
    assert collect_sorted_rows(counts, "rule_id", "finding_count") == [
        (rule_id, 0) for rule_id in audit.AUDIT_RULES
    ]
    assert {path.stem for path in Path(out).iterdir()} == set(audit.AUDIT_RULES)
    assert "interest_rate" in spark.read.parquet(f"{out}/V-003.parquet").columns


def test_audit_runs_only_selected_rules(spark, awkward_dir, out):
    assert collect_sorted_rows(
        audit.run_audit_rules(spark, awkward_dir, out, ["V-009", "V-009"]), "rule_id"
    ) == [("V-009",)]
    with pytest.raises(ValueError, match="V-999"):
        audit.run_audit_rules(spark, awkward_dir, out, ["V-999"])


def test_reconciliation_samples_ten_rows_per_failed_check(spark, awkward_dir, out):
    results = audit.reconcile(spark, awkward_dir, out).collect()
    samples = spark.read.parquet(f"{out}/sample_failures.parquet")
    assert all(
        row.issue_count > 10 and len(row.sample_keys) == 10 and not row.all_passed
        for row in results
    )
    reported_keys = sorted(
        (row.check_name, key) for row in results for key in row.sample_keys
    )
    assert collect_sorted_rows(samples, "check_name", "row_key") == reported_keys


def test_one_cent_difference_fails_exact_checks_but_passes_audit_rules(spark):
    amounts = {1: "10000.00", 2: "10000.01", 3: "9999.98"}
    loans = frame(spark, LOANS, [loan(number) for number in (*amounts, 4)])
    schedule = frame(
        spark,
        SCHEDULE,
        [
            make_installment(f"LN{n}", 1, "2025-02-28", due, 0)
            for n, due in amounts.items()
        ],
    )
    assert collect_sorted_rows(
        reconciliation.find_principal_mismatches(loans, schedule), "loan_id"
    ) == [("LN2",), ("LN3",), ("LN4",)]
    assert collect_sorted_rows(
        reconciliation.principal_mismatches(loans, schedule), "loan_id", "discrepancy"
    ) == [("LN3", "0.02")]

    legs = [
        row
        for n, debit in amounts.items()
        for row in (leg(f"T{n}", "DR", debit, 0), leg(f"T{n}", "CR", 0, "10000"))
    ]
    ledger = frame(
        spark,
        LEDGER,
        [*legs, leg("T4", "DR", 5, 0), leg("T4", "CR", 0, 5, signed_amount=5)],
    )
    assert collect_sorted_rows(
        reconciliation.find_unbalanced_transactions(ledger), "transaction_id"
    ) == [("T2",), ("T3",), ("T4",)]
    assert collect_sorted_rows(
        reconciliation.imbalances_by_loan(ledger), "transaction_id", "imbalance"
    ) == [("T3", "0.02")]


def test_excess_principal_counts_only_the_amount_above_the_balance(spark):
    payments = [
        make_payment("P1", "LN1", "9000", 0),
        make_payment("P2", "LN1", "1500", 0),
    ]
    payments.append(make_payment("P0", "LN1", "7", 0, "2025-03-01"))
    duplicates = [make_payment("P9", "LN2", "10000", 0)] * 3
    overpayments = reconciliation.find_payments_exceeding_balance(
        frame(spark, LOANS, [loan(1), loan(2)]),
        frame(spark, PAYMENTS, payments + duplicates),
    )
    assert collect_sorted_rows(
        overpayments,
        "repayment_transaction_id",
        "cumulative_principal",
        "excess_principal",
    ) == [
        ("P0", "10507.00", "7.00"),
        ("P2", "10500.00", "500.00"),
    ]


def test_rejection_rate_equal_to_threshold_misses_kpi_target(spark):
    records = [
        record(0, loan_id=None),
        record(1, region=None),
        *map(record, range(2, 20)),
    ]
    loans, schedule, ledger = (
        frame(spark, table, []) for table in (LOANS, SCHEDULE, LEDGER)
    )
    validated_df = RecordValidator().judge(frame(spark, INCOMING, records), loans)
    assert collect_sorted_rows(
        quality.kpi_scorecard(validated_df, loans, schedule, ledger),
        "kpi",
        "kpi_value",
        "met",
    ) == [
        ("accounting_balance_pass_rate", None, None),
        ("quality_score", 96.0, True),
        ("rejection_rate", 5.0, False),
        ("schedule_principal_match_rate", None, None),
        ("soft_warning_rate", 5.0, True),
    ]
