"""Audit, reconciliation and export jobs that read the core tables without modifying them."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from loanloom.functions.labels import literal_columns
from loanloom.functions.text import is_empty
from loanloom.operators import constraints, gate, reconciliation
from loanloom.operators.frames import union_by_name
from loanloom.policy import SOFT, STRONG
from loanloom.runtime import concurrently, materialize
from loanloom.sources.csv_tables import read_csv
from loanloom.sources.folders import Folder
from loanloom.sources.schemas import (
    CORE_TABLES,
    INCOMING,
    LEDGER,
    LOANS,
    PAYMENTS,
    SCHEDULE,
    TRANSFERS,
    Table,
)


class AuditRule(NamedTuple):
    """An audit rule. ``find`` takes one DataFrame per entry in ``tables``, in order, and returns the findings."""

    rule_type: str
    error_code: str
    tables: tuple[Table, ...]
    find: Callable[..., DataFrame]


def _audit_rule_from_validation(error_code: str) -> AuditRule:
    """Wrap the validation rule for ``error_code`` as an audit rule that returns failing records and their invalid values."""

    def find_violations(incoming: DataFrame) -> DataFrame:
        (rule,) = (rule for rule in gate.build_loan_rules() if rule.code == error_code)
        output_columns = dict.fromkeys(
            ("row_index", "loan_id", "disbursement_id", rule.field)
        )
        return incoming.filter(rule.fails).select(
            *output_columns,
            *literal_columns(error_code=error_code, rule_type=STRONG, field=rule.field),
        )

    return AuditRule(STRONG, error_code, (INCOMING,), find_violations)


def _find_already_booked(incoming: DataFrame, loans: DataFrame) -> DataFrame:
    labels = literal_columns(
        error_code=gate.DUPLICATE_WITH_HISTORY,
        rule_type=STRONG,
        field="disbursement_id",
    )
    return gate.in_history(incoming, loans).select(
        "row_index", "loan_id", "disbursement_id", *labels
    )


def _find_missing_region(incoming: DataFrame) -> DataFrame:
    labels = literal_columns(
        error_code=gate.MISSING_OPTIONAL_FIELD, rule_type=SOFT, field="region"
    )
    return incoming.filter(is_empty(col("region"))).select(
        "row_index", "loan_id", "disbursement_id", *labels
    )


AUDIT_RULES = {
    "V-001": AuditRule(
        STRONG, gate.MISSING_REQUIRED_FIELD, (INCOMING,), gate.first_missing_field
    ),
    "V-002": _audit_rule_from_validation(gate.INVALID_AMOUNT),
    "V-003": _audit_rule_from_validation(gate.INVALID_INTEREST_RATE),
    "V-004": _audit_rule_from_validation(gate.INVALID_DISBURSEMENT_ID_FORMAT),
    "V-005": AuditRule(STRONG, gate.DUPLICATE_IN_BATCH, (INCOMING,), gate.repeated_ids),
    "V-006": AuditRule(
        STRONG, gate.DUPLICATE_WITH_HISTORY, (INCOMING, LOANS), _find_already_booked
    ),
    "V-007": AuditRule(
        STRONG,
        reconciliation.ACCOUNTING_IMBALANCE,
        (LEDGER,),
        reconciliation.imbalances_by_loan,
    ),
    "V-008": AuditRule(
        STRONG,
        reconciliation.SCHEDULE_PRINCIPAL_MISMATCH,
        (LOANS, SCHEDULE),
        reconciliation.principal_mismatches,
    ),
    "V-009": AuditRule(
        STRONG,
        reconciliation.MISSING_CHARGE_OFF_AMOUNT,
        (LOANS,),
        reconciliation.missing_charge_offs,
    ),
    "V-010": AuditRule(
        STRONG,
        reconciliation.TRANSFER_PRICE_EXCEEDS_FACE,
        (TRANSFERS,),
        reconciliation.sales_without_discount,
    ),
    "V-101": AuditRule(
        SOFT, gate.MISSING_OPTIONAL_FIELD, (INCOMING,), _find_missing_region
    ),
    "V-102": AuditRule(
        SOFT,
        reconciliation.MISSING_OVERDUE_INTEREST,
        (SCHEDULE,),
        reconciliation.missing_penalties,
    ),
}


def run_audit_rules(
    spark: SparkSession, data_dir: str, output_dir: str, rules: Sequence[str] = ()
) -> DataFrame:
    """Run the given audit rules (all by default), write each rule's findings even if empty, and return the counts."""
    unknown_rules = [rule_id for rule_id in rules if rule_id not in AUDIT_RULES]
    if unknown_rules:
        raise ValueError(
            f"Unknown audit rules: {', '.join(unknown_rules)}. Choose from {', '.join(AUDIT_RULES)}."
        )
    data = Folder(spark, data_dir)
    output = Folder(spark, output_dir)

    def run_rule(rule_id: str) -> DataFrame:
        rule = AUDIT_RULES[rule_id]
        findings = output.write(rule_id, rule.find(*map(data.read, rule.tables)))
        labels = literal_columns(
            rule_id=rule_id, rule_type=rule.rule_type, error_code=rule.error_code
        )
        return findings.agg(*labels, count("*").alias("finding_count"))

    return union_by_name(
        concurrently(
            spark,
            [
                partial(run_rule, rule_id)
                for rule_id in dict.fromkeys(rules or AUDIT_RULES)
            ],
        )
    )


def reconcile(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Run the four consistency checks and write each check's result and up to ten failing rows.

    A failed check does not raise an exception: all checks run and the job completes normally.
    """
    data = Folder(spark, data_dir)
    checks = reconciliation.build_consistency_checks(
        *map(data.read, (LOANS, SCHEDULE, PAYMENTS, LEDGER))
    )
    failures = materialize(reconciliation.union_failures(checks))
    output_tables = Folder(spark, output_dir).write_all(
        {
            "verdict": reconciliation.verdict(list(checks), failures),
            "sample_failures": reconciliation.sample_failures(failures),
        }
    )
    return output_tables["verdict"]


def export_core_csv(
    spark: SparkSession, data_dir: str, output_dir: str, compression: str = "gzip"
) -> DataFrame:
    """Export the five core tables as CSV and return control totals computed by reading the files back.

    Uncompressed CSV is many times larger than Parquet. Set ``compression`` to ``none`` to disable compression.
    """
    data = Folder(spark, data_dir)
    output = data.apart(output_dir)

    def export_and_compute_totals(table: Table) -> DataFrame:
        path = output.write_csv(table.name, data.read(table), compression)
        return constraints.compute_control_totals(table, read_csv(spark, path, table))

    return union_by_name(
        concurrently(
            spark, [partial(export_and_compute_totals, table) for table in CORE_TABLES]
        )
    )


def export_outputs_csv(
    spark: SparkSession, data_dir: str, output_dir: str, tables: Sequence[str]
) -> None:
    """Export tables that other jobs wrote, such as accepted, rejected or quality_metrics, as CSV."""
    data = Folder(spark, data_dir)
    output = Folder(spark, output_dir)
    concurrently(
        spark,
        [
            partial(output.write_csv, name, spark.read.parquet(data.location(name)))
            for name in tables
        ],
    )
