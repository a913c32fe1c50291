"""Tests that a micro-batch reads only new input and files that may match it. Files it must skip are made unreadable."""

import os
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import format_string, lit

from loanloom.operators.key_ranges import KEY_RANGE_SCHEMA, find_candidate_files
from loanloom.sources.folders import Folder, RunStore
from loanloom.sources.schemas import BOARDED_LOANS, INCOMING, LOANS, PAYMENT_FEED
from loanloom.streaming import intake, payments
from loanloom.streaming.batching import BatchBuffer
from loanloom.streaming.running import TriggerConfig, await_queries
from loanloom.streaming.tables import HistoryTable, IndexedTable, MicroBatchTable
from tests.books import (
    arrow,
    loan,
    make_payment,
    record,
    collect_sorted_rows,
    unreadable,
)


def write_numbered_file(directory: Path, file_number: int, table, rows: list) -> Path:
    directory.mkdir(exist_ok=True)
    path = directory / f"file {file_number}.parquet"
    pq.write_table(arrow(table, rows), path)
    os.utime(path, (file_number, file_number))
    return path


def test_closing_batch_skips_consumed_files_and_previous_validation_results(
    spark, empty_dir, landing, out
):
    def process_available_files() -> None:
        await_queries(
            intake.start_gate(
                spark, str(landing), f"{empty_dir}/{LOANS.name}.parquet", out, trigger
            )
        )

    trigger = TriggerConfig(files_per_step=1)
    march_batch = {"batch_date": "2025-03-01"}
    consumed_files = [
        write_numbered_file(landing, 1, INCOMING, [record(1), record(2, loan_id=None)]),
        write_numbered_file(landing, 2, INCOMING, []),
    ]
    process_available_files()
    write_numbered_file(
        landing,
        3,
        INCOMING,
        [record(1, row_index=3, **march_batch), record(4, **march_batch)],
    )
    write_numbered_file(
        landing,
        4,
        INCOMING,
        [record(4, row_index=5, **march_batch), record(2, row_index=6, **march_batch)],
    )
    result_files = [
        file
        for name in ("accepted", "rejected")
        for file in Path(out, f"{name}.parquet").rglob("part-*")
    ]
    with unreadable([*consumed_files, *result_files]):
        process_available_files()
    validation_results = intake.GateTables(Folder(spark, out)).verdicts()
    assert collect_sorted_rows(
        validation_results, "row_index", "validation_status", "in_history"
    ) == [
        (1, "accepted", False),
        (2, "rejected", False),
        (3, "rejected", True),
        (4, "rejected", False),
        (5, "rejected", False),
        (6, "accepted", False),
    ]
    manifest = BatchBuffer(
        Folder(spark, out), str(landing), trigger
    ).consumed_files.read()
    assert [file.rpartition("%20")[2] for (file,) in collect_sorted_rows(manifest)] == [
        f"{n}.parquet" for n in (1, 2, 3, 4)
    ]


def test_payment_reads_loan_from_state_and_upserts_only_that_loan(spark, tmp_path, out):
    feed_dir = tmp_path / "feed"
    boarded_dir = tmp_path / "boarded"
    loans_file = write_numbered_file(
        boarded_dir,
        1,
        BOARDED_LOANS,
        [loan(number, term_months=1) for number in (1, 2)],
    )
    write_numbered_file(feed_dir, 1, PAYMENT_FEED, [make_payment("P1", "LN1", 30, 0)])
    await_queries(
        payments.start_schedule_updates(spark, str(feed_dir), str(boarded_dir), out)
    )
    write_numbered_file(
        feed_dir,
        2,
        PAYMENT_FEED,
        [make_payment("P2", "LN2", 5, 0), make_payment("P3", "LN9", 5, 0)],
    )
    with unreadable([loans_file]):
        await_queries(
            payments.start_schedule_updates(spark, str(feed_dir), str(boarded_dir), out)
        )
    paid = collect_sorted_rows(
        payments.read_current_schedule(spark, out), "loan_id", "paid_principal"
    )
    assert paid == [("LN1", "30.00"), ("LN2", "5.00")]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/schedule_upserts.parquet/step=1"), "loan_id"
    ) == [("LN2",)]


def test_history_lookup_prunes_files_by_key_range(spark, out, monkeypatch):
    monkeypatch.setattr("loanloom.streaming.tables.STEPS_PER_BUNDLE", 2)
    monkeypatch.setattr("loanloom.streaming.tables.KEYS_PER_FILE", 50)
    history = HistoryTable(MicroBatchTable(Folder(spark, out), "ids", "id string"))

    def make_ids(*bounds: int):
        return spark.range(*bounds, numPartitions=1).select(
            format_string("D%04d", "id").alias("id")
        )

    # The first four micro-batches have interleaved keys, so key ranges can prune their files only after compaction.
    for batch_id, bounds in enumerate(
        [*((start, 400, 4) for start in range(4)), (400, 450), (450, 500)]
    ):
        history.write(make_ids(*bounds), batch_id)
    assert history.read().distinct().count() == history.read().count() == 500
    assert len(history.read().inputFiles()) == 10

    candidates = history.matching(make_ids(120, 500, 350), 6)
    assert len(candidates.inputFiles()) == 2 and collect_sorted_rows(
        candidates
    ) == collect_sorted_rows(make_ids(100, 150).union(make_ids(450, 500)))
    assert (
        history.matching(make_ids(500, 900), 6).inputFiles()
        == history.matching(make_ids(450, 500), 5).inputFiles()
        == []
    )


def test_key_ranges_are_inclusive_and_may_overlap(spark, small_keys_are_hot):
    long_key = "x" * 500
    ranges = [
        ("ends", "a", "c"),
        ("starts", "c", "e"),
        ("point", "c", "c"),
        ("wide", "", "z"),
        ("gap", "d", "w"),
    ]
    ranges += [("no keys", None, None), ("cut", long_key[:128], long_key[:128])]
    keys = spark.createDataFrame([("c",), ("c",), (None,), (long_key,)], "id string")
    candidate_files = find_candidate_files(
        spark.createDataFrame(ranges, KEY_RANGE_SCHEMA), keys, "id"
    )
    assert candidate_files == ["cut", "ends", "point", "starts", "wide"]


def test_core_table_files_are_reindexed_only_when_changed(spark, tmp_path, out):
    core_path = tmp_path / "core.parquet"
    files = [
        write_numbered_file(
            core_path, part, LOANS, [loan(10 * part + number) for number in range(3)]
        )
        for part in (1, 2, 3)
    ]
    indexed_loans = IndexedTable(
        RunStore(spark, out), str(core_path), LOANS, "disbursement_id"
    )

    def find_candidate_loan_ids(number: int) -> list:
        keys = spark.range(1).select(
            lit(loan(number)["disbursement_id"]).alias("disbursement_id")
        )
        return [
            loan_id
            for (loan_id,) in collect_sorted_rows(
                indexed_loans.matching(keys), "loan_id"
            )
        ]

    assert find_candidate_loan_ids(21) == ["LN20", "LN21", "LN22"]
    write_numbered_file(core_path, 3, LOANS, [loan(77)])
    with unreadable(files[:2]):
        assert (find_candidate_loan_ids(77), find_candidate_loan_ids(31)) == (
            ["LN77"],
            [],
        )
    assert len(list(RunStore(spark, out).complete())) == 2
