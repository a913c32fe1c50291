"""Test intake validation and data quality metrics, using synthetic invalid records."""

import re
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import length

from loanloom.operators import gate, quality, skew
from loanloom.operators.gate import RecordValidator, ValidationRule
from loanloom.sources.schemas import INCOMING, LEDGER, LOANS, SCHEDULE
from tests.books import frame, loan, record, collect_sorted_rows

BOOKED_ID = loan(500)["disbursement_id"]


def judge(spark, records, validator=None, **options):
    return (validator or RecordValidator()).judge(
        frame(spark, INCOMING, records), frame(spark, LOANS, [loan(500)] * 2), **options
    )


@pytest.fixture(scope="module")
def hundred(spark):
    """Validation results for 100 records, 11 of which violate one rule each."""
    overrides = {
        0: {"loan_id": None},
        1: {"disbursement_id": None},
        2: {"disbursement_id": loan(3)["disbursement_id"]},
        4: {"disbursement_id": BOOKED_ID},
        5: {"disbursement_amount": "-10000"},
        6: {"interest_rate": "0.55"},
        7: {"accounting_date": None},
        8: {"source_system": None},
        9: {"disbursement_id": "DISB-9"},
        10: {"region": None},
    }
    return judge(
        spark, [record(index, **overrides.get(index, {})) for index in range(100)]
    )


def test_error_log_lists_row_errors_then_batch_and_history_duplicates(hundred):
    assert collect_sorted_rows(
        RecordValidator().error_log(hundred),
        "log_position",
        "row_index",
        "error_message",
    ) == [
        (1, 0, "loan_id is required but missing."),
        (2, 1, "disbursement_id is required but missing."),
        (3, 5, "disbursement_amount must be greater than 0."),
        (4, 6, "interest_rate must be greater than 0 and no more than 36%."),
        (5, 7, "accounting_date is required but missing."),
        (6, 8, "source_system is required but missing."),
        (7, 9, "disbursement_id must follow format DISBYYYYMMDDNNNNNN."),
        (8, 10, "region is missing but record can still be accepted."),
        (9, 2, "disbursement_id is duplicated within the incoming batch."),
        (10, 3, "disbursement_id is duplicated within the incoming batch."),
        (11, 4, "disbursement_id already exists in historical/core data."),
    ]


def test_quality_metrics_and_findings_for_ten_rejections_and_one_warning(hundred):
    errors = RecordValidator().errors(hundred)
    metrics = quality.compute_batch_metrics(hundred, errors)
    assert collect_sorted_rows(metrics) == [
        ("2025-02-01", 100, 90, 10, "0.9000", "0.1000", 10, 1, "0.0100", "92.90")
    ]
    findings = quality.report_findings(metrics, quality.issue_summary(errors)).first()
    assert (
        findings.rejection_band,
        findings.idempotency_risk,
        findings.capture_gap,
    ) == ("high", True, True)
    assert findings.top_issues == [
        "DUPLICATE_IN_BATCH:disbursement_id:2",
        "MISSING_OPTIONAL_FIELD:region:1",
        "MISSING_REQUIRED_FIELD:accounting_date:1",
    ]


def test_validation_rules_at_boundary_values(spark):
    cases = [
        ({"interest_rate": "0.36"}, []),
        ({"interest_rate": "0.36004"}, ["INVALID_INTEREST_RATE"]),
        ({"interest_rate": "0"}, ["INVALID_INTEREST_RATE"]),
        ({"interest_rate": "11.5%"}, ["INVALID_INTEREST_RATE_TYPE"]),
        ({"disbursement_amount": " +7. "}, []),
        ({"disbursement_amount": ""}, ["MISSING_REQUIRED_FIELD"]),
        (
            {"disbursement_amount": "\t"},
            ["INVALID_AMOUNT_TYPE", "MISSING_REQUIRED_FIELD"],
        ),
        (
            {"disbursement_id": "DISB20250131000777\n"},
            ["INVALID_DISBURSEMENT_ID_FORMAT"],
        ),
        (
            {
                "transaction_date": "soon",
                "term_months": "-1",
                "loan_status": "unheard of",
            },
            [],
        ),
    ]
    errors = RecordValidator().errors(
        judge(
            spark,
            [record(index, **overrides) for index, (overrides, _) in enumerate(cases)],
        )
    )
    expected = [
        (index, code) for index, (_, codes) in enumerate(cases) for code in codes
    ]
    assert collect_sorted_rows(errors, "row_index", "error_code") == expected


@pytest.mark.parametrize("salted", [False, True])
def test_in_batch_check_flags_all_duplicates_but_ignores_missing_ids_and_other_batches(
    spark, request, salted
):
    if salted:
        request.getfixturevalue("small_keys_are_hot")
    ids = [BOOKED_ID] * 3 + [None] * 3 + [""] * 3
    records = [
        record(index, disbursement_id=disbursement_id)
        for index, disbursement_id in enumerate(ids)
    ]
    records.append(record(9, disbursement_id=BOOKED_ID, batch_date="2025-03-01"))
    validator = RecordValidator(rules=[])
    assert collect_sorted_rows(
        validator.errors(judge(spark, records, validator)), "error_code", "row_index"
    ) == [
        *[("DUPLICATE_IN_BATCH", index) for index in (0, 1, 2)],
        *[("DUPLICATE_WITH_HISTORY", index) for index in (0, 1, 2, 9)],
    ]
    duplicates = gate.repeated_ids(frame(spark, INCOMING, records))
    assert collect_sorted_rows(duplicates, "disbursement_id", "occurrence_count") == [
        (None, 3),
        ("", 3),
        (BOOKED_ID, 3),
    ]


def test_sequential_validation_adds_only_accepted_ids_to_history(spark):
    amounts = ["-1", "100", "100", "-1"]
    records = [
        record(
            1,
            row_index=index,
            batch_date=f"2025-0{index + 2}-01",
            disbursement_amount=amount,
        )
        for index, amount in enumerate(amounts)
    ]
    validated_df = judge(spark, records, in_sequence=True).withColumn(
        "known", RecordValidator().breaks(gate.DUPLICATE_WITH_HISTORY)
    )
    assert collect_sorted_rows(
        validated_df, "row_index", "validation_status", "known"
    ) == [
        (0, "rejected", False),
        (1, "accepted", False),
        (2, "rejected", True),
        (3, "rejected", True),
    ]


def test_validator_supports_custom_rate_cap_and_rules(spark):
    large_amount_rule = ValidationRule(
        "disbursement_amount",
        "LARGE",
        "is unusually large.",
        length("disbursement_amount") > 9,
        "soft",
    )
    validator = RecordValidator(
        [*gate.build_loan_rules(rate_cap=Decimal("0.10")), large_amount_rule]
    )
    validated_df = judge(
        spark,
        [record(1), record(2, interest_rate="0.1", disbursement_amount="9000000.00")],
        validator,
    )
    assert collect_sorted_rows(validated_df, "row_index", "validation_status") == [
        (1, "rejected"),
        (2, "accepted"),
    ]
    assert collect_sorted_rows(
        validator.errors(validated_df), "row_index", "error_message"
    ) == [
        (1, "interest_rate must be greater than 0 and no more than 10%."),
        (2, "disbursement_amount is unusually large."),
    ]


def test_rejected_loan_counts_as_corrected_only_if_accepted_in_later_batch(spark):
    records = [
        record(
            index,
            loan_id="A",
            batch_date=f"2025-0{month}-01",
            disbursement_amount=amount,
        )
        for index, (month, amount) in enumerate(
            [(2, "1"), (3, "-1"), (3, "1"), (4, "-1"), (5, "1")]
        )
    ]
    records += [
        record(7, loan_id="B", interest_rate="2"),
        record(8, loan_id=" "),
        record(9),
    ]
    assert collect_sorted_rows(quality.track_resubmissions(judge(spark, records))) == [
        ("A", "2025-03-01", 2, "2025-05-01", 61),
        ("B", "2025-02-01", 1, None, None),
    ]


def test_monitoring_scales_shuffle_partitions_with_row_count(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(skew, "AGGREGATED_ROWS_PER_TASK", 1)
    row_count = 3 * spark.sparkContext.defaultParallelism
    tables = [
        (INCOMING, [*map(record, range(row_count))]),
        (LOANS, [loan(500)]),
        (SCHEDULE, []),
        (LEDGER, []),
    ]
    quality.monthly_monitoring(
        *(frame(spark, *table) for table in tables), date(2026, 5, 1)
    ).explain()
    shuffles = re.findall(
        r"Exchange hashpartitioning\(_slot\S+ _key\S+ (\d+)\), (\w+)",
        capsys.readouterr().out,
    )
    assert shuffles == [(str(row_count + 2), "REPARTITION_BY_NUM")] * 2


@pytest.mark.parametrize("in_sequence", [False, True])
def test_validation_results_are_independent_of_partition_count(
    spark, monkeypatch, small_keys_are_hot, in_sequence
):
    ids = [BOOKED_ID, None, loan(1)["disbursement_id"]] * 4
    records = [
        record(index, disbursement_id=disbursement_id)
        for index, disbursement_id in enumerate(ids)
    ]
    records += [record(20), record(20, batch_date="2025-03-01")]
    expected = sorted(judge(spark, records, in_sequence=in_sequence).collect(), key=str)
    monkeypatch.setattr(skew, "AGGREGATED_ROWS_PER_TASK", 1)
    assert (
        sorted(judge(spark, records, in_sequence=in_sequence).collect(), key=str)
        == expected
    )
