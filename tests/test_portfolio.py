"""Tests for portfolio analytics edge cases and the accuracy of approximate aggregations."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from pathlib import Path

import pytest

from loanloom.operators import delinquency, portfolio
from loanloom.plans import intake
from loanloom.plans.portfolio import analyse_portfolio
from loanloom.queries.ledger import approx_ledger_activity
from loanloom.queries.portfolio import approx_portfolio_quantiles
from loanloom.sources.folders import Folder
from loanloom.sources.schemas import INCOMING, LOANS, PAYMENTS, SCHEDULE
from tests.books import frame, make_installment, loan, make_payment, collect_sorted_rows
from tests.comparison import connect_duckdb


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_dir(request, data_root) -> str:
    return (
        str(data_root / "sf0.1")
        if request.param == "sample"
        else request.getfixturevalue(f"{request.param}_dir")
    )


def test_histogram_bins_include_lower_bound_and_constant_column_has_one_bin(spark):
    amounts = ["0.10", "0.19", "0.20", "0.40", "0.70"]
    bins_df = portfolio.compute_histograms(
        frame(
            spark,
            LOANS,
            [loan(n, disbursement_amount=amount) for n, amount in enumerate(amounts)],
        )
    )
    assert collect_sorted_rows(bins_df, "measure", "bin_no", "loan_count") == [
        *[
            ("amount_thousands", bin_no, count)
            for bin_no, count in enumerate([2, 1, 0, 1, 0, 1], 1)
        ],
        ("rate_pct", 1, 5),
    ]


def test_aging_buckets_include_upper_bound(spark):
    partially_paid = make_installment("LN1", 1, "2025-02-28", 10, 1, paid_principal=4)
    overdue_cases = [
        {"overdue_days": days, "installment_overdue_flag": days > 0}
        for days in (0, 1, 30, 31, 120, 121)
    ]
    schedule_df = frame(
        spark, SCHEDULE, [partially_paid | overrides for overrides in overdue_cases]
    )
    assert collect_sorted_rows(
        delinquency.compute_aging_buckets(schedule_df),
        "aging_bucket",
        "unpaid_principal",
    ) == [
        ("1-30 DPD", "12.00"),
        ("120+ DPD (Charge-off)", "6.00"),
        ("31-60 DPD", "6.00"),
        ("91-120 DPD", "6.00"),
        ("Current", "6.00"),
    ]
    assert collect_sorted_rows(
        delinquency.overdue_aging(schedule_df), "aging_bucket", "principal_share_pct"
    ) == [
        ("1-30 DPD", 40.0),
        ("120+ DPD", 20.0),
        ("31-60 DPD", 20.0),
        ("61-90 DPD", 0.0),
        ("91-120 DPD", 20.0),
    ]


def test_roll_rates_track_bucket_transitions_until_loan_is_paid(spark):
    transitions_df = delinquency.compute_roll_rates(
        frame(spark, LOANS, [loan(1)]),
        frame(spark, SCHEDULE, [make_installment("LN1", 1, "2025-02-28", 100, 1)]),
        frame(
            spark,
            PAYMENTS,
            [make_payment("P1", "LN1", 50, 0)] * 2
            + [make_payment("P2", "LN1", 50, 0, "2025-05-31")],
        ),
        date(2024, 12, 31),
        date(2025, 5, 31),
    )
    assert collect_sorted_rows(transitions_df, "month", "from_bucket", "to_bucket") == [
        ("2025-02", "Current", "Current"),
        ("2025-03", "Current", "31-60 DPD"),
        ("2025-04", "31-60 DPD", "61-90 DPD"),
        ("2025-05", "61-90 DPD", "Paid"),
    ]


def test_region_exposure_breaks_ties_by_ascending_region_name(spark):
    loans_df = frame(
        spark,
        LOANS,
        [loan(n, region=region) for n, region in enumerate(("ca", "TX", "NY", None))],
    )
    assert collect_sorted_rows(
        portfolio.region_exposure(loans_df),
        "region",
        "is_largest",
        "is_worst",
        "is_best",
    ) == [
        ("NY", True, True, True),
        ("TX", False, False, False),
        ("ca", False, False, False),
    ]


def test_analysis_adds_issue_counts_only_if_error_log_exists(
    spark, awkward_dir, tmp_path, out
):
    error_log_path = f"{tmp_path}/error_log.parquet"
    analyse_portfolio(spark, awkward_dir, out, error_log_path)
    table_names = {path.stem for path in Path(out).iterdir()}
    assert (
        len(table_names) == 10
        and {"value_histograms", "overdue_aging", "headline"} < table_names
    )
    intake.validate_incoming(
        spark, *map(Folder(spark, awkward_dir).find, (INCOMING, LOANS)), str(tmp_path)
    )
    analyse_portfolio(spark, awkward_dir, out, error_log_path)
    assert {path.stem for path in Path(out).iterdir()} - table_names == {
        "issues_by_code"
    }


def test_approx_percentiles_are_within_rank_error_tolerance(spark, any_dir):
    values_by_group = defaultdict(list)
    for row in Folder(spark, any_dir).read(LOANS).collect():
        for measure in ("disbursement_amount", "interest_rate"):
            values_by_group[row.loan_status, measure].append(float(row[measure]))
    estimates = approx_portfolio_quantiles(spark, any_dir).collect()
    assert len(estimates) == 6 * len(values_by_group)
    for status, measure, percentile, count, estimate in estimates:
        sorted_values = sorted(values_by_group[status, measure])
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        tolerance = 0.001 * count + 1
        assert count == len(sorted_values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_approx_ledger_activity_is_within_five_percent(spark, any_dir):
    with connect_duckdb(any_dir) as connection:
        exact_rows = connection.sql(
            """SELECT coalesce(month, 'all'), count(*), count(DISTINCT loan_id), count(DISTINCT transaction_id)
               FROM (SELECT *, coalesce(strftime(accounting_date, '%Y-%m'), 'undated') AS month FROM accounting_entries)
               GROUP BY ROLLUP (month) ORDER BY 1"""
        ).fetchall()
    approx_rows = collect_sorted_rows(approx_ledger_activity(spark, any_dir))
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)
