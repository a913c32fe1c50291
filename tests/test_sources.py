"""Tests for reading and writing tables. All file contents are synthetic."""

import gzip
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from loanloom import runtime
from loanloom.plans import audit
from loanloom.sources import filesystem, parquet_tables
from loanloom.sources.csv_tables import read_csv
from loanloom.sources.folders import Folder, RunStore, read_table
from loanloom.sources.schemas import ACCOUNTS, CORE_TABLES, LOANS, SCHEDULE
from tests.books import arrow, frame, make_installment, collect_sorted_rows


def test_core_tables_round_trip_through_csv_and_rerun_overwrites_export(
    spark, awkward_dir, out
):
    audit.export_core_csv(spark, awkward_dir, out)
    audit.export_core_csv(spark, awkward_dir, out)
    for table in CORE_TABLES:
        original = Folder(spark, awkward_dir).read(table).replace("", None)
        assert collect_sorted_rows(
            Folder(spark, out).read(table)
        ) == collect_sorted_rows(original)


def test_gzip_core_export_matches_uncompressed_csv(spark, awkward_dir, tmp_path):
    totals = audit.export_core_csv(spark, awkward_dir, str(tmp_path / "packed"))
    assert collect_sorted_rows(totals) == collect_sorted_rows(
        audit.export_core_csv(spark, awkward_dir, str(tmp_path / "plain"), "none")
    )
    compressed = [file.read_bytes() for file in tmp_path.glob("packed/*/part-*.csv.gz")]
    uncompressed = [file.read_bytes() for file in tmp_path.glob("plain/*/part-*.csv")]
    assert sorted(map(gzip.decompress, compressed)) == sorted(uncompressed)
    assert 2 * sum(map(len, compressed)) < sum(map(len, uncompressed))


def test_special_characters_round_trip_through_csv(spark, out):
    texts = [
        '"',
        '""',
        '"a',
        'a"',
        '" "',
        "\r",
        "\n",
        "a\rb",
        "\r\n",
        "\\",
        '\\"',
        ",",
        "#",
        "\t",
        "\0",
    ]
    texts += ["NULL", "0010"]
    accounts = frame(
        spark,
        ACCOUNTS,
        [dict.fromkeys(ACCOUNTS.columns, text) for text in texts] + [{}],
    )
    path = Folder(spark, out).write_csv("texts", accounts)
    assert collect_sorted_rows(read_csv(spark, path, ACCOUNTS)) == collect_sorted_rows(
        accounts
    )


def test_csv_matches_columns_by_name_and_defaults_only_missing_columns(spark, tmp_path):
    path = tmp_path / "schedule.csv"
    path.write_text(
        "due_interest,note,installment_settled_flag,loan_id,installment_no,due_date,due_principal,paid_interest\r\n"
        + "".join(
            f"1.5,x,{flag},007,{n},2025-02-28,10,\r\n"
            for n, flag in enumerate(("0", "1", "False", "True"))
        )
    )
    assert collect_sorted_rows(read_csv(spark, str(path), SCHEDULE)) == [
        (
            "007",
            n,
            "2025-02-28",
            False,
            False,
            n % 2 == 1,
            "10.00",
            "0.00",
            "1.50",
            None,
            0,
            "0.00",
            "0.00",
        )
        for n in range(4)
    ]


def test_csv_accepts_byte_order_mark(spark, tmp_path):
    path = tmp_path / "accounts.csv"
    path.write_text(
        "account_code,account_name,account_type\n0100,Café,asset\n",
        encoding="utf-8-sig",
    )
    assert collect_sorted_rows(read_csv(spark, str(path), ACCOUNTS)) == [
        ("0100", "Café", "asset")
    ]


def test_csv_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "account_code,account_name,account_type\n1,Cash,asset\n"
    )
    (tmp_path / "b.csv").write_text(
        "account_name,account_code,account_type\nLoans,2,asset\n"
    )
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path), ACCOUNTS).collect()


def test_csv_with_malformed_value_fails(spark, tmp_path):
    path = tmp_path / "schedule.csv"
    path.write_text(
        "loan_id,installment_no,due_date,due_principal,due_interest\nLN1,1,2025-02-28,ten,1\n"
    )
    with pytest.raises(Exception, match="ten"):
        read_csv(spark, str(path), SCHEDULE).collect()


def test_error_names_missing_required_column(spark):
    with pytest.raises(ValueError, match="needs the columns customer_id"):
        LOANS.conform(frame(spark, LOANS, []).drop("customer_id", "region"))


def test_parquet_defaults_optional_columns_and_enforces_required_columns(spark, out):
    base_df = spark.sql(
        "SELECT 'LN1' loan_id, 1 installment_no, DATE '2025-02-28' due_date"
    )
    base_df.selectExpr(
        "*",
        *[
            f"CAST(1 AS decimal(15,2)) due_{component}"
            for component in ("principal", "interest")
        ],
    ).write.parquet(out)
    assert collect_sorted_rows(
        read_table(spark, out, SCHEDULE), "paid_principal", "loan_overdue_flag"
    ) == [("0.00", False)]
    with pytest.raises(ValueError, match="needs the columns disbursement_id"):
        read_table(spark, out, LOANS)


@pytest.mark.parametrize("names", ["ab", "ba"])
def test_parquet_defaults_missing_columns_per_file(spark, tmp_path, names):
    new_schema_rows = [
        make_installment("LN1", n, "2025-02-28", 400, 1, paid_principal=value)
        for n, value in ((1, 305.56), (2, None))
    ]
    old_schema_table = arrow(
        SCHEDULE, [make_installment("LN1", 3, "2025-02-28", 400, 1)]
    ).drop(["paid_principal", "loan_overdue_flag"])
    for name, arrow_table in zip(
        names, (old_schema_table, arrow(SCHEDULE, new_schema_rows))
    ):
        pq.write_table(arrow_table, tmp_path / f"{name}.parquet")
    schedule = read_table(spark, str(tmp_path), SCHEDULE)
    assert collect_sorted_rows(
        schedule, "installment_no", "paid_principal", "loan_overdue_flag"
    ) == [
        (1, "305.56", False),
        (2, None, False),
        (3, "0.00", False),
    ]
    assert collect_sorted_rows(
        schedule.filter("paid_principal = 0"), "installment_no"
    ) == [(3,)]
    assert schedule.columns == SCHEDULE.columns and not any(
        field.metadata for field in schedule.schema
    )


@pytest.mark.parametrize(
    ("without_tasks", "reachable"), [(16, True), (0, True), (0, False)]
)
def test_error_names_file_missing_required_column(
    spark, tmp_path, monkeypatch, without_tasks, reachable
):
    monkeypatch.setattr(parquet_tables, "MAX_FOOTERS_WITHOUT_TASKS", without_tasks)
    monkeypatch.setattr(filesystem, "opens_in_tasks", lambda _: reachable)
    arrow_table = arrow(
        SCHEDULE, [make_installment("LN1", 1, "2025-02-28", 1, 1)]
    ).drop("loan_id")
    partition_dir = tmp_path / "loan_id=LN1"
    partition_dir.mkdir()
    for name in "abz":
        pq.write_table(arrow_table, partition_dir / f"{name}.parquet")
    (partition_dir / "empty.parquet").touch()
    assert (
        collect_sorted_rows(read_table(spark, str(tmp_path), SCHEDULE), "loan_id")
        == [("LN1",)] * 3
    )
    pq.write_table(arrow_table.drop("due_date"), partition_dir / "in between.parquet")
    with pytest.raises(
        ValueError,
        match="needs the columns due_date, which .*/in between.parquet lacks",
    ):
        read_table(spark, str(tmp_path), SCHEDULE)


def test_csv_file_is_splittable_unless_multiline(spark, tmp_path):
    session = spark.newSession()
    path = tmp_path / "accounts.csv"
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    lines = [
        "account_code,account_name,account_type",
        *(f'{n},"Cash, petty",asset' for n in range(500)),
    ]
    path.write_text("\n".join(lines))
    accounts = read_csv(session, str(path), ACCOUNTS)
    assert accounts.rdd.getNumPartitions() > 10 and accounts.count() == 500

    path.write_text("\n".join([*lines, '500,"two\nlines",asset']))
    with pytest.raises(Exception, match="MALFORMED"):
        read_csv(session, str(path), ACCOUNTS).select("account_code").collect()
    assert read_csv(session, str(path), ACCOUNTS, multi_line=True).count() == 501


def test_error_names_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="loan_transactions"):
        Folder(spark, str(tmp_path)).read(LOANS)


def test_run_store_ignores_incomplete_runs(spark, out):
    runs = RunStore(spark, out)
    assert runs.latest() is None and runs.read_all("numbers") is None
    with runs.new() as first_run:
        first_run.write("numbers", spark.range(1))
    with pytest.raises(InterruptedError), runs.new() as interrupted_run:
        interrupted_run.write("numbers", spark.range(10, 20))
        raise InterruptedError
    assert runs.latest() == first_run
    with runs.new() as third_run:
        third_run.write("numbers", spark.range(1, 2))
    assert collect_sorted_rows(runs.read_all("numbers")) == [(0,), (1,)]


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    """Build a stub SparkSession, since tests cannot start a cluster."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_paths_are_unique_under_configured_checkpoint_dir():
    cluster_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert runtime.new_scratch_path(cluster_session).startswith(
        "hdfs:///shared/loanloom-"
    )
    assert runtime.new_scratch_path(cluster_session) != runtime.new_scratch_path(
        cluster_session
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(make_stub_session(master, {}))


def test_local_mode_reuses_one_temp_dir():
    local_session = make_stub_session("local[2]", {})
    assert runtime.get_shared_dir(local_session) == runtime.get_shared_dir(
        local_session
    )
