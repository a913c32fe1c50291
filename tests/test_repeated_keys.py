"""Check that duplicate key detection is exact and shuffles full key values only for duplicate candidates."""

from collections import Counter

import pytest

from loanloom.operators import constraints
from loanloom.sources.schemas import LEDGER, SCHEDULE
from tests.books import frame, collect_sorted_rows


@pytest.mark.parametrize(
    "bits", [1, constraints.FINGERPRINT_BITS], ids=["colliding", "usual"]
)
def test_duplicate_counts_are_exact_with_nulls_edge_cases_and_hash_collisions(
    spark, monkeypatch, bits
):
    monkeypatch.setattr(constraints, "FINGERPRINT_BITS", bits)
    unique_keys = [
        ("LN1", installment_no)
        for installment_no in (-64, 0, 1, 64, 65, None, 2**31 - 1)
    ] + [("ln1", 1), ("LN1 ", 1)]
    duplicate_keys = [
        ("LN1", -1),
        ("LN1", 63),
        ("LN2", None),
        (None, 1),
        (None, None),
        ("", -(2**31)),
    ]
    entry_ids = ["E1", "e1", "E1 ", "E2", "E2", "E2", None, None, "", ""]
    tables = {
        SCHEDULE: frame(
            spark,
            SCHEDULE,
            [
                dict(zip(SCHEDULE.primary_key, key))
                for key in unique_keys + duplicate_keys * 2
            ],
        ),
        LEDGER: frame(
            spark, LEDGER, [{"entry_id": entry_id} for entry_id in entry_ids]
        ),
    }
    actual = collect_sorted_rows(
        constraints.find_duplicate_keys(tables),
        "table_name",
        "key_value",
        "occurrence_count",
    )
    expected = [
        (SCHEDULE.name, key, 2)
        for key in ("LN1:-1", "LN1:63", "LN2", "1", "", ":-2147483648")
    ]
    expected += [(LEDGER.name, "E2", 3), (LEDGER.name, "", 2), (LEDGER.name, "", 2)]
    assert Counter(actual) == Counter(expected)
    assert (
        constraints.find_duplicate_keys(
            {table: frame(spark, table, []) for table in tables}
        ).collect()
        == []
    )


def test_keys_are_filtered_by_fingerprint_before_full_key_shuffle(spark, capsys):
    ledger_df = spark.range(1000, numPartitions=2).selectExpr(
        "concat('E', id % 999) AS entry_id"
    )
    duplicates_df = constraints.find_duplicate_keys({LEDGER: ledger_df})
    duplicates_df.explain()
    upstream_plan = capsys.readouterr().out.split("Exchange hashpartitioning(entry_id")[
        1
    ]
    assert (
        "LeftSemi" in upstream_plan
        and "Exchange hashpartitioning(_print" in upstream_plan
    )
    assert collect_sorted_rows(duplicates_df, "key_value", "occurrence_count") == [
        ("E0", 2)
    ]


def test_duplicate_candidates_exclude_loans_with_unique_installments(spark):
    keys_df = spark.range(10_001, numPartitions=2).selectExpr(
        "concat('LN', id div 20 % 500) AS loan_id", "int(id % 20) AS installment_no"
    )
    assert (
        collect_sorted_rows(constraints._find_duplicate_candidates(keys_df), "loan_id")
        == [("LN0",)] * 21
    )
