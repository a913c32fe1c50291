"""Queries that validate tables against their declared schemas and constraints."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators import constraints
from loanloom.plans import audit
from loanloom.queries.inputs import tables
from loanloom.runtime import new_scratch_path
from loanloom.sources.schemas import (
    ACCOUNTS,
    CORE_TABLES,
    INCOMING,
    LEDGER,
    LOANS,
    TRANSFERS,
)


def _load_core_tables(spark: SparkSession, data_dir: str) -> constraints.TableFrames:
    return dict(zip(CORE_TABLES, tables(spark, data_dir, *CORE_TABLES)))


def required_and_width_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in required columns and strings that exceed their declared length in the five core tables."""
    return constraints.find_null_and_width_violations(
        _load_core_tables(spark, data_dir)
    )


def unique_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary key and unique key values in the core tables."""
    return constraints.find_duplicate_keys(_load_core_tables(spark, data_dir))


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned installments, payments, ledger entries and transfers with no matching booked loan."""
    return constraints.find_orphan_rows(_load_core_tables(spark, data_dir))


def check_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find core table values that violate their range, format or allowed-value constraints."""
    return constraints.find_check_violations(_load_core_tables(spark, data_dir))


def column_type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming values that exceed the loan table's column lengths or do not fit its date and numeric types."""
    return constraints.find_type_violations(*tables(spark, data_dir, INCOMING))


def dictionary_rules_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing charge-off dates, unknown accounts, discount mismatches and transfers of ineligible loans."""
    return constraints.find_business_rule_violations(
        *tables(spark, data_dir, LOANS, LEDGER, TRANSFERS, ACCOUNTS)
    )


def table_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for each core table, in total and by its main category."""
    return constraints.count_rows_by_category(_load_core_tables(spark, data_dir))


def core_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the core tables as CSV, read them back and return their control totals."""
    return audit.export_core_csv(spark, data_dir, new_scratch_path(spark))
