"""Test that streaming results match the reference SQL regardless of input arrival, restarts and replays."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loanloom.queries import streams_sql
from loanloom.queries.servicing_sql import BUILD_SCHEDULE
from loanloom.sources.folders import Folder
from loanloom.sources.schemas import (
    ACCOUNTS,
    BOARDED_LOANS,
    INCOMING,
    LEDGER,
    LOANS,
    PAYMENT_FEED,
    SCHEDULE,
    SCORECARD,
)
from loanloom.streaming import intake, loans, payments
from loanloom.streaming.running import (
    STATE_STORE_DEFAULTS,
    TriggerConfig,
    await_queries,
)
from loanloom.streaming.tables import HistoryTable, MicroBatchTable, UpsertTable
from tests.books import (
    arrow,
    delete_last_commits,
    loan,
    make_payment,
    record,
    collect_sorted_rows,
)
from tests.comparison import assert_matches_sql, connect_duckdb


@pytest.fixture
def deliver(spark, awkward_dir, tmp_path, out, monkeypatch):
    """Run a stream over a table split into three files, with a restart and a replay before the last file."""
    monkeypatch.setattr("loanloom.streaming.tables.STEPS_PER_SNAPSHOT", 1)
    monkeypatch.setattr("loanloom.streaming.tables.STEPS_PER_BUNDLE", 1)

    def run_stream(start_stream, table, *static_tables) -> None:
        source = Folder(spark, awkward_dir)
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()
        rows = pq.read_table(source.find(table))
        chunks = [rows.take(list(range(offset, len(rows), 3))) for offset in range(3)]
        if table is INCOMING:
            # Split the first three intake batches across two files so that each spans two micro-batches.
            is_early = pc.is_in(
                rows["batch_date"], pc.unique(rows["batch_date"]).sort()[:3]
            )
            early_rows = rows.filter(is_early)
            chunks = [
                *(
                    early_rows.take(list(range(offset, len(early_rows), 2)))
                    for offset in (0, 1)
                ),
                rows.filter(pc.invert(is_early)),
            ]
        for file_indices in ((0, 1), (2,)):
            for index in file_indices:
                pq.write_table(chunks[index], landing_dir / f"{index}.parquet")
                os.utime(landing_dir / f"{index}.parquet", (index + 1, index + 1))
            delete_last_commits(out)
            await_queries(
                start_stream(
                    spark,
                    str(landing_dir),
                    *map(source.find, static_tables),
                    out,
                    TriggerConfig(files_per_step=1),
                )
            )

    return run_stream


def assert_table_matches_sql(df, sql: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        columns = connection.sql(sql).columns
    assert assert_matches_sql(df.select(*columns), sql, data_dir) > 0


def test_intake_validation_records_history_and_is_idempotent_on_replay(
    spark, deliver, awkward_dir, out
):
    deliver(intake.start_gate, INCOMING, LOANS)
    tables = intake.GateTables(Folder(spark, out))
    assert_table_matches_sql(tables.verdicts(), streams_sql.STREAM_GATE, awkward_dir)
    history_ids = collect_sorted_rows(tables.history.read(), "disbursement_id")
    assert history_ids == collect_sorted_rows(
        tables.accepted.read(), "disbursement_id"
    ) and len(history_ids) == len(set(history_ids))
    logged_errors_df = (
        tables.error_log.read()
        .filter("rule_type = 'strong'")
        .select("row_index")
        .distinct()
    )
    assert collect_sorted_rows(logged_errors_df) == collect_sorted_rows(
        tables.rejected.read(), "row_index"
    )


def write_file_atomically(directory, filename: str, table, rows: list) -> None:
    """Write rows to a temporary Parquet file, then rename it so that readers never see a partial file."""
    directory.mkdir(exist_ok=True)
    pq.write_table(arrow(table, rows), directory / "_arriving")
    (directory / "_arriving").rename(directory / filename)


def test_intake_validates_full_batch_once_closed_across_restarts(
    spark, empty_dir, tmp_path, out
):
    landing_dir = tmp_path / "landing"
    tables = intake.GateTables(Folder(spark, out))

    def run_validation() -> list:
        history_path = f"{empty_dir}/{LOANS.name}.parquet"
        trigger = TriggerConfig("100 milliseconds", files_per_step=1)
        (query,) = intake.start_gate(
            spark, str(landing_dir), history_path, out, trigger
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return collect_sorted_rows(
            tables.verdicts(), "row_index", "validation_status", "in_history"
        )

    write_file_atomically(landing_dir, "1.parquet", INCOMING, [record(1), record(2)])
    assert run_validation() == []
    delete_last_commits(out)
    write_file_atomically(
        landing_dir,
        "2.parquet",
        INCOMING,
        [record(1, row_index=3), record(2, row_index=4, batch_date="2025-03-01")],
    )
    expected_february = [
        (1, "rejected", False),
        (2, "accepted", False),
        (3, "rejected", False),
    ]
    assert run_validation() == expected_february
    (landing_dir / "2025-03-01.closed").touch()
    assert run_validation() == [*expected_february, (4, "rejected", True)]


def test_loan_boarded_mid_stream_gets_schedule_immediately(spark, tmp_path, out):
    feed_dir = tmp_path / "feed"
    boarded_dir = tmp_path / "boarded"
    write_file_atomically(
        feed_dir, "1.parquet", PAYMENT_FEED, [make_payment("P1", "LN2", 30, 0)]
    )
    write_file_atomically(
        boarded_dir, "1.parquet", BOARDED_LOANS, [loan(1, term_months=1)]
    )
    (query,) = payments.start_schedule_updates(
        spark, str(feed_dir), str(boarded_dir), out, TriggerConfig("100 milliseconds")
    )
    try:
        query.processAllAvailable()
        write_file_atomically(
            boarded_dir, "2.parquet", BOARDED_LOANS, [loan(2, term_months=1)]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    schedule_df = payments.read_current_schedule(spark, out)
    assert collect_sorted_rows(schedule_df, "loan_id", "paid_principal") == [
        ("LN1", "0.00"),
        ("LN2", "30.00"),
    ]


def test_every_loan_is_booked_once(spark, deliver, awkward_dir, out):
    deliver(loans.start_booking, BOARDED_LOANS, ACCOUNTS)
    assert_table_matches_sql(
        Folder(spark, out).read(LEDGER), streams_sql.STREAM_LOAN_BOOKING, awkward_dir
    )
    assert_table_matches_sql(
        Folder(spark, out).read(SCHEDULE), BUILD_SCHEDULE, awkward_dir
    )


def test_every_loan_is_scored_once(spark, deliver, awkward_dir, out):
    deliver(loans.start_scoring, BOARDED_LOANS, SCORECARD)
    assert_table_matches_sql(
        Folder(spark, out).read(loans.LOAN_SCORES),
        streams_sql.STREAM_SCORE_LOANS,
        awkward_dir,
    )


def test_every_successful_payment_is_posted_or_quarantined_once(
    spark, deliver, awkward_dir, out
):
    deliver(payments.start_repayment_ledger, PAYMENT_FEED, ACCOUNTS)
    ledger_df = Folder(spark, out).read(LEDGER)
    assert_table_matches_sql(
        ledger_df, streams_sql.STREAM_REPAYMENT_LEDGER, awkward_dir
    )
    successful_df = (
        Folder(spark, awkward_dir)
        .read(PAYMENT_FEED)
        .filter("payment_status = 'successful'")
        .distinct()
    )
    assert (
        spark.read.parquet(f"{out}/quarantine.parquet").count()
        == successful_df.count() - ledger_df.count() / 3
        > 0
    )


def test_every_payment_is_applied_to_schedule_once(spark, deliver, awkward_dir, out):
    deliver(payments.start_schedule_updates, PAYMENT_FEED, BOARDED_LOANS)
    assert_table_matches_sql(
        payments.read_current_schedule(spark, out),
        streams_sql.STREAM_SCHEDULE_UPDATES,
        awkward_dir,
    )


def test_daily_totals_count_late_and_duplicate_messages_once(
    spark, deliver, awkward_dir, out
):
    deliver(payments.start_daily_collections, PAYMENT_FEED)
    assert_table_matches_sql(
        payments.read_current_daily_collections(spark, out),
        streams_sql.STREAM_DAILY_COLLECTIONS,
        awkward_dir,
    )


def test_upserts_persist_across_snapshots_and_reads_skip_superseded_batches(
    spark, out, monkeypatch
):
    monkeypatch.setattr("loanloom.streaming.tables.STEPS_PER_SNAPSHOT", 2)
    table = UpsertTable(
        MicroBatchTable(Folder(spark, out), "values", "id bigint, value int"), key="id"
    )
    table.upsert(spark.range(4).selectExpr("id", "-1 AS value"), 0)
    expected = dict.fromkeys(range(4), -1)
    for batch_id, key in enumerate((0, 1, 1, 7, 2, 1), 1):
        table.upsert(
            spark.range(key, key + 1).selectExpr("id", f"{batch_id} AS value"), batch_id
        )
        expected[key] = batch_id
        assert dict(collect_sorted_rows(table.current())) == expected
    for superseded_id in range(4):
        table.steps.write(
            spark.range(99, 100).selectExpr("id", "0 AS value"), superseded_id
        )
    assert dict(collect_sorted_rows(table.current())) == expected


def test_history_is_read_from_compacted_files_and_is_idempotent_on_replay(
    spark, out, monkeypatch
):
    monkeypatch.setattr("loanloom.streaming.tables.STEPS_PER_BUNDLE", 2)
    history = HistoryTable(MicroBatchTable(Folder(spark, out), "ids", "id bigint"))
    batch_ids = [0, 3, 4, 9, 10]
    for batch_id in [*batch_ids, batch_ids[-1]]:
        history.write(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    for index, batch_id in enumerate(batch_ids):
        assert collect_sorted_rows(history.before(batch_id)) == [
            (earlier_id,) for earlier_id in batch_ids[:index]
        ]
    assert (
        sorted(row.id for row in history.read().collect()) == batch_ids
        and len(history.read().inputFiles()) == 3
    )


def test_payments_arriving_before_their_loan_are_not_lost(spark, tmp_path, out):
    feed_dir = tmp_path / "feed"
    boarded_dir = tmp_path / "boarded"
    for directory in (feed_dir, boarded_dir):
        directory.mkdir()

    def ingest_batch(file_number: int, new_loans: list, new_payments: list) -> list:
        pq.write_table(
            arrow(BOARDED_LOANS, new_loans), boarded_dir / f"{file_number}.parquet"
        )
        pq.write_table(
            arrow(PAYMENT_FEED, new_payments), feed_dir / f"{file_number}.parquet"
        )
        await_queries(
            payments.start_schedule_updates(spark, str(feed_dir), str(boarded_dir), out)
        )
        return collect_sorted_rows(
            payments.read_current_schedule(spark, out), "loan_id", "paid_principal"
        )

    assert ingest_batch(1, [], [make_payment("P1", "LN1", 30, 0)]) == []
    assert ingest_batch(2, [loan(1, term_months=1)], []) == [("LN1", "30.00")]
    assert ingest_batch(
        3, [], [make_payment("P1", "LN1", 30, 0), make_payment("P2", "LN1", 5, 0)]
    ) == [("LN1", "35.00")]


def test_running_stream_processes_new_files_and_uses_rocksdb_state_store(
    spark, tmp_path, out
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (query,) = payments.start_daily_collections(
        spark, str(landing_dir), out, TriggerConfig(interval="100 milliseconds")
    )
    try:
        for file_number in (1, 2):
            feed = arrow(
                PAYMENT_FEED,
                [make_payment(f"P{n}", "LN1", 9, 1) for n in range(file_number)],
            )
            pq.write_table(feed, tmp_path / "arriving")
            (tmp_path / "arriving").rename(landing_dir / f"{file_number}.parquet")
            query.processAllAvailable()
            assert collect_sorted_rows(
                payments.read_current_daily_collections(spark, out), "attempt_count"
            ) == [(file_number,)]
        assert (
            "rocksdbGetCount"
            in query.lastProgress["stateOperators"][0]["customMetrics"]
        )
    finally:
        query.stop()
    assert [spark.conf.get(key, None) for key in STATE_STORE_DEFAULTS] == [None] * len(
        STATE_STORE_DEFAULTS
    )


def test_failing_stream_raises(spark, tmp_path, out):
    # Simulate corrupt input with a text file that has a .parquet extension.
    (tmp_path / "feed.parquet").write_text("not a table")
    with pytest.raises(StreamingQueryException):
        await_queries(
            payments.start_daily_collections(spark, str(tmp_path / "feed.parquet"), out)
        )
