"""Tests that the skew helpers match standard Spark operations and distribute hot keys across partitions."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, spark_partition_id

from loanloom.operators import skew
from loanloom.operators.skew import HotKeys, running_totals
from loanloom.streaming.payments import deduplicate_locally
from tests.books import collect_sorted_rows
from tests.comparison import assert_matches_sql, get_queries_with_sql
from tests.scans import ScanCounter


def make_skewed_df(spark, num_rows: int):
    """Build a DataFrame in which a third of the rows share one key and some keys are null."""
    return spark.range(num_rows).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 10 != 1 THEN string(id div 4) END AS key",
        "IF(id % 17 = 0, NULL, CAST(pmod(hash(id), 1000) / 100 - 2 AS decimal(15,2))) AS amount",
        "string(hash(id)) AS label",
    )


def test_hot_key_is_detected_and_salted_evenly(spark):
    df = make_skewed_df(spark, 300_000)
    hot_keys = HotKeys.find(df, "key")
    assert set(hot_keys.values) - {None} == {"hot"}
    max_bucket_rows = (
        hot_keys.deal(df, ["id"])
        .groupBy(skew.SLOT)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_bucket_rows < 1.2 * 100_000 / hot_keys.ways


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = make_skewed_df(spark, 400)
    lookup = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("5", 3), (None, 4)], "key string, found int"
    )
    salted = HotKeys("key", ["hot", "6"], ways=5).join(df, lookup, how, ["id"])
    assert collect_sorted_rows(salted) == collect_sorted_rows(
        df.join(lookup, "key", how)
    )


@pytest.mark.parametrize("group_by", [[], ["key"]])
@pytest.mark.parametrize("size", [0, 1, 5000])
def test_running_totals_match_window_aggregation(
    spark, small_keys_are_hot, group_by, size
):
    df = make_skewed_df(spark, size)
    window = Window.partitionBy(*group_by).orderBy("label", "id")
    expected = df.select(
        "*", coalesce(F.sum("amount").over(window), lit(0)), count("*").over(window)
    )
    actual = running_totals(
        df, group_by, ["label", "id"], balance=col("amount"), position=lit(1)
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


def test_running_totals_split_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered = running_totals(
        make_skewed_df(session, 300_000), ["key"], ["label", "id"], position=lit(1)
    )
    partition_stats = numbered.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"), F.max("position").alias("last")
    )
    max_partition_rows, max_position = partition_stats.agg(
        F.max("rows"), F.max("last")
    ).first()
    assert max_position == 100_000 and max_partition_rows < 25_000


def test_running_totals_with_many_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5000")
    numbered = running_totals(session.range(150_000), [], ["id"], position=lit(1))
    assert numbered.filter("position = id + 1").count() == 150_000


@pytest.mark.parametrize(
    "name",
    [
        "validation_error_log",
        "files_to_report_job",
        "stream_gate",
        "merge_payment_feed",
        "payment_installment_trace",
        "repayment_exceeds_balance",
        "foreign_key_audit",
        "dictionary_rules_audit",
        "general_ledger",
        "allocate_new_payments",
        "accrue_overdue",
        "roll_forward_core_book",
        "delinquency_roll_rates",
        "schedule_integrity_audit",
        "roc_curve",
        "auc_and_confusion",
    ],
)
def test_queries_match_sql_with_salted_keys_and_split_groups(
    spark, awkward_dir, small_keys_are_hot, name
):
    query, sql = get_queries_with_sql()[name]
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)


def test_local_deduplication_keeps_one_row_per_message_per_partition(spark):
    payment_id = "CASE WHEN id % 3 = 0 THEN 'flood' WHEN id > 1 THEN string(id) END AS repayment_transaction_id"
    deduplicated = deduplicate_locally(
        spark.range(3000, numPartitions=4).selectExpr(payment_id)
    )
    counts = dict(deduplicated.groupBy("repayment_transaction_id").count().collect())
    assert counts == {"flood": 4, None: 1} | {
        str(number): 1 for number in range(2, 3000) if number % 3
    }


@pytest.mark.parametrize("keys", [["key"], ["key", "label"], ["key", "half"]])
def test_aggregate_partitioned_matches_group_by_and_bounds_groups_per_task(
    spark, monkeypatch, keys
):
    monkeypatch.setattr(skew, "AGGREGATED_ROWS_PER_TASK", 4000)
    df = make_skewed_df(spark, 120_000).withColumn("half", expr("nullif(id % 2, 0)"))
    aggregates = F.sum("amount"), count("*")
    actual = (
        skew.aggregate_partitioned(df, keys, *aggregates)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert Counter(row[:-1] for row in actual) == Counter(
        map(tuple, df.groupBy(*keys).agg(*aggregates).collect())
    )
    assert max(Counter(row.task for row in actual).values()) < 4400


@pytest.mark.parametrize(
    ("loan", "scans"),
    [("id", 2), ("IF(id % 5 = 0, NULL, id)", 3)],
    ids=["even", "hot null"],
)
def test_aggregate_partitioned_scans_input_once_for_planning_and_once_per_branch(
    spark, monkeypatch, loan, scans
):
    monkeypatch.setattr(skew, "AGGREGATED_ROWS_PER_TASK", 200)
    df = spark.range(1000, numPartitions=2).selectExpr(
        f"{loan} AS loan", "nullif(id div 10, 0) AS event"
    )
    counter = ScanCounter(spark)
    keys = ["loan", "event"]
    actual = skew.aggregate_partitioned(
        counter.watch("rows", df), keys, count("*")
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        map(tuple, df.groupBy(*keys).count().collect())
    )
    assert counter.rows["rows"] == scans * 1000


def test_aggregate_partitioned_returns_no_rows_for_empty_input(spark):
    for df in (
        spark.range(0),
        spark.range(5).filter("false"),
        spark.range(5).filter("id > 5"),
    ):
        assert skew.aggregate_partitioned(df, ["id"], count("*")).collect() == []
