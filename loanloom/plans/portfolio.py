"""Portfolio analytics job for the core loan book."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators import delinquency, portfolio, quality
from loanloom.sources import filesystem
from loanloom.sources.folders import Folder, read_table
from loanloom.sources.schemas import ERROR_LOG, LOANS, PAYMENTS, SCHEDULE, TRANSFERS


def analyse_portfolio(
    spark: SparkSession, data_dir: str, output_dir: str, error_log_path: str = ""
) -> DataFrame:
    """Write the composition, lifecycle, aging, repayment and loan sale tables, and return the headline metrics.

    If an error log exists at ``error_log_path``, also writes its issue counts by error code.
    """
    data = Folder(spark, data_dir)
    output = Folder(spark, output_dir)
    loans = data.read(LOANS)
    detail_tables = {
        "monthly_repayments": portfolio.monthly_repayments(data.read(PAYMENTS)),
        "overdue_aging": delinquency.overdue_aging(data.read(SCHEDULE)),
        "transfer_summary": portfolio.transfer_summary(data.read(TRANSFERS)),
        "value_histograms": lambda: portfolio.compute_histograms(loans),
        "term_distribution": portfolio.term_distribution(loans),
        "status_distribution": portfolio.status_distribution(loans),
        "vintage_status": portfolio.vintage_status(loans),
        "region_exposure": portfolio.region_exposure(loans),
        "source_comparison": portfolio.source_comparison(loans),
    }
    if error_log_path and filesystem.exists(spark, error_log_path):
        detail_tables["issues_by_code"] = quality.issues_by_code(
            read_table(spark, error_log_path, ERROR_LOG)
        )
    written_tables = output.write_all(detail_tables)
    headline_inputs = (
        "term_distribution",
        "overdue_aging",
        "monthly_repayments",
        "transfer_summary",
    )
    return output.write(
        "headline",
        portfolio.headline(loans, *[written_tables[name] for name in headline_inputs]),
    )
