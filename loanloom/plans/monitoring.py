"""Data quality jobs: batch metrics, monthly reports and month-end monitoring."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial
from hashlib import sha256
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, collect_list, sort_array, struct

from loanloom.operators import quality
from loanloom.operators.frames import union_by_name
from loanloom.plans.ingestion import IngestionOutput
from loanloom.policy import IntakePolicy
from loanloom.runtime import distribute_library
from loanloom.sources import filesystem, schemas
from loanloom.sources.folders import Folder

MONTHLY_MONITORING = "monthly_monitoring"
MAX_REPORT_NAME_LENGTH = 160

_REJECTION_FINDINGS = {
    "high": "Rejections are high. Review the batch before anything downstream relies on it.",
    "some": "Some records were rejected. Return them to their source for correction.",
    "none": "No record was rejected.",
}
_FLAG_FINDINGS = {
    "idempotency_risk": "Disbursement IDs were repeated. Check that senders do not submit a payout twice.",
    "capture_gap": "Required fields were missing. Check how the senders capture and export them.",
    "has_soft_warnings": "Optional fields were missing. That blocks nothing, but it weakens regional analysis.",
}


def monitor_quality(
    spark: SparkSession,
    validated_dir: str,
    output_dir: str,
    policy: IntakePolicy = IntakePolicy(),
) -> DataFrame:
    """Compute and write quality metrics and ranked issues for the validated batches."""
    validated_folder = Folder(spark, validated_dir)
    validated = union_by_name(
        [
            validated_folder.read(schemas.ACCEPTED),
            validated_folder.read(schemas.REJECTED),
        ]
    )
    errors = validated_folder.read(schemas.ERROR_LOG)
    written_tables = Folder(spark, output_dir).write_all(
        {
            schemas.QUALITY_METRICS.name: quality.compute_batch_metrics(
                validated, errors, policy
            ),
            schemas.ISSUES.name: quality.issue_summary(errors),
        }
    )
    return written_tables[schemas.QUALITY_METRICS.name]


def write_monthly_reports(
    spark: SparkSession, quality_dir: str, output_dir: str, report_date: date
) -> DataFrame:
    """Write one Markdown quality report per batch and return the underlying findings.

    ``quality_dir`` contains either metrics by batch date or file ingestion runs.
    """
    quality_folder = Folder(spark, quality_dir)
    output = Folder(spark, output_dir)
    ingestion_output = IngestionOutput(spark, quality_dir)
    tables = (schemas.QUALITY_METRICS, schemas.ISSUES)
    if ingestion_output.runs.latest():
        batch_key, (metrics, issues) = "file_name", (
            ingestion_output.current(table.name) for table in tables
        )
    else:
        batch_key, (metrics, issues) = "batch_date", map(quality_folder.read, tables)
    findings = output.write(
        "report_findings", quality.report_findings(metrics, issues, batch_key)
    )
    issue_struct = struct(
        "issue_rank", "rule_type", "field", "error_code", "issue_count"
    )
    # The collected lists stay small because a batch has at most one issue per rule.
    issue_lists = issues.groupBy(batch_key).agg(
        sort_array(collect_list(issue_struct)).alias("issues")
    )
    reports = findings.drop("overall_quality_score", "rejection_rate").join(
        metrics, batch_key
    )
    distribute_library(spark)
    write_partition = partial(
        _write_reports, filesystem.qualify_path(spark, output_dir), report_date
    )
    reports.join(issue_lists, batch_key, "left").withColumnRenamed(
        batch_key, "name"
    ).foreachPartition(write_partition)
    return findings


def _write_reports(folder: str, report_date: date, batches: Iterable[Row]) -> None:
    fs, root = filesystem.resolve_arrow_path(folder)
    for batch in batches:
        name = quote(str(batch.name), safe="")
        if len(name) > MAX_REPORT_NAME_LENGTH:
            name = (
                f"{name[:MAX_REPORT_NAME_LENGTH]}-{sha256(name.encode()).hexdigest()}"
            )
        with fs.open_output_stream(f"{root}/quality-report-{name}.md") as file:
            file.write(_render_report(batch, report_date).encode())


def _render_markdown_table(header: Sequence[str], rows: Sequence[Sequence]) -> str:
    return "\n".join(
        "| " + " | ".join(map(str, cells)) + " |"
        for cells in (header, ["---"] * len(header), *rows)
    )


def _render_report(batch: Row, report_date: date) -> str:
    metrics = [
        ("Records", f"{batch.total_records:,}"),
        ("Accepted", f"{batch.accepted_records:,} ({batch.acceptance_rate:.2%})"),
        ("Rejected", f"{batch.rejected_records:,} ({batch.rejection_rate:.2%})"),
        ("Blocking errors", f"{batch.strong_error_count:,}"),
        (
            "Warnings",
            f"{batch.soft_warning_count:,} (on {batch.soft_warning_rate:.2%} of records)",
        ),
        ("Quality score", f"{batch.overall_quality_score} of 100"),
    ]
    findings = [_REJECTION_FINDINGS[batch.rejection_band]]
    findings += [finding for flag, finding in _FLAG_FINDINGS.items() if batch[flag]]
    issues = "No issues were found."
    if batch.has_issues:
        issues = _render_markdown_table(
            ("Rank", "Severity", "Field", "Code", "Count"), batch.issues
        )
        top_issues = (
            f"{issue.error_code} in `{issue.field}` ({issue.issue_count:,})"
            for issue in batch.issues[: quality.TOP_ISSUE_COUNT]
        )
        findings.append(f"Most frequent: {', '.join(top_issues)}.")
    sections = (
        f"# Data quality of the batch {batch.name}",
        f"Reported on {report_date}.",
        "## Metrics",
        _render_markdown_table(("Measure", "Value"), metrics),
        "## Issues",
        issues,
        "## Findings",
        "\n".join(f"- {finding}" for finding in findings),
    )
    return "\n\n".join(sections) + "\n"


def monitor_month_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    run_date: date,
    policy: IntakePolicy = IntakePolicy(),
) -> DataFrame:
    """Write error and mismatch rates for all months before the month of ``run_date``, overwriting their partitions."""
    data = Folder(spark, data_dir)
    output = Folder(spark, output_dir)
    inputs = map(
        data.read, (schemas.INCOMING, schemas.LOANS, schemas.SCHEDULE, schemas.LEDGER)
    )
    monthly_metrics = quality.monthly_monitoring(*inputs, run_date, policy)
    output.replace_partitions(MONTHLY_MONITORING, monthly_metrics, "month")
    return output.read_like(MONTHLY_MONITORING, monthly_metrics).filter(
        col("month") < run_date.isoformat()[:7]
    )
