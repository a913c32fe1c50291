"""Command-line entry point. Each job's options come from its signature, and its help text from its docstring."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame

from loanloom.plans import (
    audit,
    closing,
    intake,
    monitoring,
    onboarding,
    origination,
    portfolio,
    posting,
    redelivery,
    reversals,
    risk,
    servicing,
)
from loanloom.queries.catalog import run_query
from loanloom.runtime import build_session
from loanloom.streaming import intake as intake_streams
from loanloom.streaming import loans as loan_streams
from loanloom.streaming import payments as payment_streams
from loanloom.streaming.running import await_queries

JOBS: dict[str, Callable] = {
    "validate": intake.validate_incoming,
    "export-error-log": intake.export_error_log,
    "read-files": intake.read_files,
    "ingest-files": intake.ingest_files,
    "onboard": onboarding.onboard_loans,
    "book-deliveries": onboarding.book_deliveries,
    "book-redeliveries": redelivery.book_redeliveries,
    "grade-new-business": origination.grade_new_business,
    "monitor-quality": monitoring.monitor_quality,
    "monthly-reports": monitoring.write_monthly_reports,
    "monitor-month-end": monitoring.monitor_month_end,
    "service": servicing.service_loans,
    "general-ledger": servicing.build_general_ledger,
    "compare-policies": servicing.compare_policies,
    "merge-payments": servicing.merge_payment_feed,
    "allocate-payments": servicing.allocate_new_payments,
    "roll-forward": servicing.roll_forward,
    "reverse-payments": reversals.reverse_payments,
    "close-month": closing.close_month,
    "post": posting.post_events,
    "reconcile": audit.reconcile,
    "audit": audit.run_audit_rules,
    "export-core": audit.export_core_csv,
    "export-outputs": audit.export_outputs_csv,
    "analyse-portfolio": portfolio.analyse_portfolio,
    "standardize": risk.standardize_features,
    "fit-scorecard": risk.fit_scorecard,
    "evaluate-holdout": risk.evaluate_holdout,
    "score": risk.score_portfolio,
    "train-and-score": risk.train_and_score,
    "stream-gate": intake_streams.start_gate,
    "stream-deliveries": intake_streams.start_delivery_log,
    "stream-booking": loan_streams.start_booking,
    "stream-scoring": loan_streams.start_scoring,
    "stream-repayments": payment_streams.start_repayment_ledger,
    "stream-schedule": payment_streams.start_schedule_updates,
    "stream-collections": payment_streams.start_daily_collections,
    "query": run_query,
}

_OPTION_KINDS = {
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[str]: {"nargs": "+"},
    Decimal: {"type": Decimal},
    float: {"type": float},
    int: {"type": int},
    int | None: {"type": int},
}
_OPTION_HELP = {
    "interval": 'keep running and look for new files this often, e.g. "1 minute"',
    "files_per_step": "the most files that one micro-batch takes",
    "done_suffix": 'take a file only once a marker with its name and this suffix has landed, e.g. ".done"',
}


def _add_arguments(parser: argparse.ArgumentParser, target: Callable) -> None:
    """Add one option per parameter of ``target``, expanding dataclass parameters into one option per field."""
    for name, parameter in inspect.signature(target).parameters.items():
        required = parameter.default is parameter.empty
        if is_dataclass(parameter.annotation):
            _add_arguments(parser, parameter.annotation)
        elif name != "spark":
            default_help = (
                None
                if required or not parameter.default
                else f"{parameter.default} if not given"
            )
            parser.add_argument(
                "--" + name.replace("_", "-"),
                required=required,
                default=argparse.SUPPRESS,
                help=_OPTION_HELP.get(name, default_help),
                **_OPTION_KINDS.get(parameter.annotation, {}),
            )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="loanloom", description="Run a loan data job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job).replace(":func:", "").replace("`", "")
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_arguments(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job to completion and show the first rows if it returns a DataFrame."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    spark = build_session()
    for name, parameter in inspect.signature(job).parameters.items():
        if is_dataclass(config := parameter.default):
            options[name] = replace(
                config,
                **{
                    f.name: options.pop(f.name)
                    for f in fields(config)
                    if f.name in options
                },
            )
    result = job(spark, **options)
    if "pace" in options:
        await_queries(result)
    elif isinstance(result, DataFrame):
        result.show(truncate=40)
