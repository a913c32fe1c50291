"""End-to-end test of loan origination, from validation to risk grading. The records and scorecard are synthetic."""

import math
from pathlib import Path

import pytest

from loanloom.operators.scorecard import SCORED_COLUMNS
from loanloom.plans.origination import SCORED_LOANS, grade_new_business
from loanloom.queries.inputs import table_paths
from loanloom.sources.schemas import INCOMING, LOANS, SCORECARD
from tests.books import loan, record, collect_sorted_rows, write_input_tables


def test_each_new_loan_is_graded_once_and_rerun_is_idempotent(spark, tmp_path, out):
    partner_fields = {"source_system": "partner_platform"}
    scorecard_rows = [("intercept", 0, 1, -1), ("is_partner", 0, 1, 2)]
    tables = {
        LOANS: [loan(501), loan(502), loan(503), loan(504, **partner_fields)],
        INCOMING: [
            record(1, **partner_fields),
            record(2, region=" ", **partner_fields),
            record(3, interest_rate="9"),
            record(4, term_months="0"),
            record(1, row_index=5, batch_date="2025-03-01"),
        ],
        SCORECARD: [dict(zip(SCORECARD.columns, row)) for row in scorecard_rows],
    }
    input_paths = table_paths(
        spark, write_input_tables(tmp_path / "data", tables), INCOMING, LOANS, SCORECARD
    )

    def read_outputs() -> dict:
        return {
            path.stem: collect_sorted_rows(spark.read.parquet(str(path)))
            for path in Path(out).glob("*.parquet")
        }

    drift_rows = collect_sorted_rows(grade_new_business(spark, *input_paths, out))
    smoothed_shares = [
        (0.5 / 4, 3.5 / 6),
        (0.5 / 4, 0.5 / 6),
        (0.5 / 4, 0.5 / 6),
        (2.5 / 4, 1.5 / 6),
    ]
    expected_psi = pytest.approx(
        sum((p - q) * math.log(p / q) for p, q in smoothed_shares)
    )
    expected_probability = pytest.approx(1 / (1 + math.exp(-1)))
    assert drift_rows[0] == (
        "2025-02-01",
        "A – Low Risk",
        0,
        "0.00",
        None,
        0.0,
        0.75,
        expected_psi,
        "80.00",
    )
    assert drift_rows[3] == (
        "2025-02-01",
        "D – High Risk",
        2,
        "20000.00",
        expected_probability,
        1.0,
        0.25,
        expected_psi,
        "80.00",
    )
    assert [(row[2], row[5], row[7]) for row in drift_rows[4:]] == [(0, None, None)] * 4

    outputs = read_outputs()
    assert [(row[0], row[-1]) for row in outputs["quarantine"]] == [
        (4, "bad_value"),
        (5, "duplicate"),
    ]
    assert spark.read.parquet(f"{out}/{SCORED_LOANS}.parquet").columns == [
        *SCORED_COLUMNS,
        "batch_date",
    ]
    assert outputs["term_distribution"] == [(6, 2)] and [
        row[:2] for row in outputs["region_exposure"]
    ] == [("CA", 1)]
    assert (
        len(outputs),
        len(outputs["accepted"]),
        len(outputs["rejected"]),
        len(outputs["error_log"]),
    ) == (11, 4, 1, 2)
    grade_new_business(spark, *input_paths, out)
    assert read_outputs() == outputs
