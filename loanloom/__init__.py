"""Loan data on Spark: intake validation, servicing, ledger, audits, analytics and credit risk."""

__version__ = "0.1.0"
