"""Queries on the composition, delinquency and collections of the core loan portfolio."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators import delinquency, portfolio
from loanloom.plans.portfolio import analyse_portfolio
from loanloom.queries.book_dates import FIRST_MONTH_END_DATE, LAST_CLOSE_DATE
from loanloom.queries.inputs import tables
from loanloom.runtime import new_scratch_path
from loanloom.sources.schemas import LOANS, PAYMENTS, SCHEDULE, TRANSFERS


def portfolio_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the portfolio detail tables and return the summary metrics."""
    return analyse_portfolio(spark, data_dir, new_scratch_path(spark))


def value_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of loan amounts and interest rates."""
    return portfolio.compute_histograms(*tables(spark, data_dir, LOANS))


def term_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans by term."""
    return portfolio.term_distribution(*tables(spark, data_dir, LOANS))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loan count, exposure, average interest rate and portfolio share per loan status."""
    return portfolio.status_distribution(*tables(spark, data_dir, LOANS))


def approx_portfolio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of loan amount and interest rate per loan status."""
    return portfolio.approximate_quantiles(*tables(spark, data_dir, LOANS))


def vintage_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans by origination month and current status."""
    return portfolio.vintage_status(*tables(spark, data_dir, LOANS))


def vintage_loss_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative charge-offs by origination month and months on book, through the last close date."""
    return portfolio.vintage_loss_curves(
        *tables(spark, data_dir, LOANS), LAST_CLOSE_DATE
    )


def region_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exposure and bad-loan rate per region, flagging the largest exposure and the highest and lowest rates."""
    return portfolio.region_exposure(*tables(spark, data_dir, LOANS))


def source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare origination channels by loan count, average loan size and bad-loan rate."""
    return portfolio.source_comparison(*tables(spark, data_dir, LOANS))


def aging_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all installments by days-past-due bucket."""
    return delinquency.compute_aging_buckets(*tables(spark, data_dir, SCHEDULE))


def overdue_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate overdue installments by days-past-due bucket, with each bucket's share of overdue principal."""
    return delinquency.overdue_aging(*tables(spark, data_dir, SCHEDULE))


def delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute roll rates between delinquency buckets for consecutive month-ends, through the last close date."""
    return delinquency.compute_roll_rates(
        *tables(spark, data_dir, LOANS, SCHEDULE, PAYMENTS),
        FIRST_MONTH_END_DATE,
        LAST_CLOSE_DATE
    )


def monthly_repayments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payment attempts by status and sum the amount collected for each month."""
    return portfolio.monthly_repayments(*tables(spark, data_dir, PAYMENTS))


def payment_failures_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the payment failure rate per loan status."""
    return portfolio.payment_failures_by_status(
        *tables(spark, data_dir, PAYMENTS, LOANS)
    )


def collection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute collections as a percentage of the amount due over the full schedule, per loan status."""
    return portfolio.collection_rate(*tables(spark, data_dir, SCHEDULE, LOANS))


def transfer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate face value, proceeds, average discount and loss by transfer type."""
    return portfolio.transfer_summary(*tables(spark, data_dir, TRANSFERS))
