"""Tests for the physical plans Spark would use at scale: shuffle counts, predicate pushdown and column pruning."""

import re

import pytest

from loanloom.operators import payments, quality, schedules, skew
from loanloom.operators.skew import split_by_bloom_filter
from loanloom.queries.book_dates import MONITORING_RUN_DATE
from loanloom.queries.catalog import QUERIES
from loanloom.sources.folders import Folder
from loanloom.sources.schemas import (
    INCOMING,
    LEDGER,
    LOANS,
    PAYMENT_FEED,
    PAYMENTS,
    SCHEDULE,
)


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    """Return a function that gets a query's physical plan, with auto-broadcast disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.shuffle.partitions", str(2 * spark.sparkContext.defaultParallelism)
    )
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")

    def explain(query_name: str) -> str:
        QUERIES[query_name](session, awkward_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("row_rule_errors", 0),
        ("column_type_audit", 0),
        ("stratified_split", 0),
        ("build_schedule", 1),
        ("accounting_balance_check", 1),
        ("check_constraint_audit", 1),
        ("duplicate_errors", 2),
        ("accrue_overdue", 2),
        ("principal_balance_check", 2),
        ("serviced_schedule", 3),
        ("assign_loan_status", 4),
        ("delinquency_roll_rates", 6),
    ],
)
def test_plan_has_no_redundant_shuffles(plan_of, name, shuffles):
    plan = plan_of(name)
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)


@pytest.fixture
def sized_by_legs(spark, awkward_dir, monkeypatch) -> str:
    """Set the target to one row per task and return a regex matching a shuffle sized by the ledger row count."""
    monkeypatch.setattr(skew, "AGGREGATED_ROWS_PER_TASK", 1)
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        Folder(spark, awkward_dir).read(LEDGER).count() + 1,
    )
    return rf"Exchange hashpartitioning\(transaction_id#\d+, {num_partitions}\), REPARTITION_BY_NUM"


@pytest.mark.parametrize(
    "name", ["accounting_balance_check", "accounting_imbalance_by_loan"]
)
def test_ledger_aggregation_partition_count_scales_with_ledger_size(
    plan_of, sized_by_legs, name
):
    assert re.search(sized_by_legs, plan := plan_of(name))
    assert "Aggregate" not in plan.split("Exchange")[-1]


def test_scorecard_partition_count_scales_with_ledger_size(plan_of, sized_by_legs):
    assert re.search(sized_by_legs, plan_of("kpi_scorecard"))


def test_monthly_monitoring_partition_count_scales_with_ledger_size(
    spark, awkward_dir, capsys, sized_by_legs
):
    input_dfs = map(
        Folder(spark, awkward_dir).read, (INCOMING, LOANS, SCHEDULE, LEDGER)
    )
    quality.monthly_monitoring(*input_dfs, MONITORING_RUN_DATE).explain()
    assert re.search(sized_by_legs, capsys.readouterr().out)


def count_single_row_tasks(spark, data_dir: str, *tables) -> int:
    """Return the expected task count for the given tables at a target of one row per task."""
    row_count = sum(Folder(spark, data_dir).read(table).count() for table in tables)
    return max(spark.sparkContext.defaultParallelism, row_count + 1)


@pytest.mark.parametrize("name", ["kpi_scorecard", "principal_balance_check"])
def test_loan_schedule_join_partition_count_scales_with_schedule_size(
    spark, awkward_dir, plan_of, monkeypatch, name
):
    monkeypatch.setattr(skew, "AGGREGATED_ROWS_PER_TASK", 1)
    shuffles = re.findall(
        r"Exchange hashpartitioning\(loan_id#\d+, (\d+)\), (\w+)", plan_of(name)
    )
    assert (
        shuffles
        == [
            (
                str(count_single_row_tasks(spark, awkward_dir, SCHEDULE)),
                "REPARTITION_BY_NUM",
            )
        ]
        * 2
    )


def test_serviced_schedule_has_no_shuffle_or_sort_after_explode(plan_of):
    plan_after_explode = plan_of("serviced_schedule").split("Generate explode")[0]
    assert not re.search("Exchange|Sort|Window", plan_after_explode)


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    assert re.search(
        r"PushedFilters: .*EqualTo\(payment_status,successful\)",
        plan_of("serviced_schedule"),
    )
    assert "ReadSchema: struct<disbursement_id:string>" in plan_of("duplicate_errors")


@pytest.mark.parametrize(
    "name", ["row_rule_errors", "grade_summary", "payment_installment_trace"]
)
def test_constants_are_folded_and_not_parsed_per_row(plan_of, small_keys_are_hot, name):
    assert not re.search("from_json|JsonToStructs", plan_of(name))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidate_df, unmatched_df = split_by_bloom_filter(
        spark.range(200_000), spark.range(0, 200_000, 10), "id"
    )
    assert (
        unmatched_df.filter("id % 10 = 0").isEmpty()
        and candidate_df.count() == 200_000 - unmatched_df.count() < 20_100
    )


@pytest.mark.parametrize(
    ("split", "table"),
    [(payments.split_for_merge, PAYMENTS), (schedules.split_for_payments, SCHEDULE)],
)
def test_rows_unaffected_by_feed_are_not_shuffled(
    spark, awkward_dir, capsys, split, table
):
    input_folder = Folder(spark, awkward_dir)
    affected_df, unaffected_df = split(
        input_folder.read(table), input_folder.read(PAYMENT_FEED)
    )
    unaffected_df.explain()
    probe_side_plan = capsys.readouterr().out.split("BroadcastExchange")[0]
    assert "FileScan" in probe_side_plan and not re.search(
        "Exchange|Sort|Window", probe_side_plan
    )
    assert (
        0
        < unaffected_df.count()
        == input_folder.read(table).count() - affected_df.count()
    )
