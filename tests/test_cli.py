"""Tests for CLI argument parsing and job dispatch."""

from datetime import date
from decimal import Decimal
from functools import wraps

import pytest

from loanloom import cli
from loanloom.policy import DECLINING, ServicingPolicy
from loanloom.sources.folders import Folder
from loanloom.sources.schemas import BOARDED_LOANS, SCORECARD
from loanloom.streaming.loans import LOAN_SCORES


@pytest.mark.parametrize("arguments", [[], *([job] for job in cli.JOBS)], ids=str)
def test_help(capsys, arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*arguments, "--help"])
    assert exc_info.value.code == 0 and "usage: loanloom" in capsys.readouterr().out


def test_as_of_date_is_required(capsys):
    with pytest.raises(SystemExit):
        cli.main(["service", "--data-dir", "in", "--output-dir", "out"])
    assert "--as-of" in capsys.readouterr().err


def test_batch_job_prints_result(spark, capsys, awkward_dir, out):
    cli.main(
        [
            "audit",
            "--data-dir",
            awkward_dir,
            "--output-dir",
            out,
            "--rules",
            "V-009",
            "V-010",
        ]
    )
    stdout = capsys.readouterr().out
    assert "MISSING_CHARGE_OFF_AMOUNT" in stdout and "V-001" not in stdout


def test_streaming_job_processes_all_available_input(spark, awkward_dir, out):
    source = Folder(spark, awkward_dir)
    path_args = [
        "--loans-path",
        source.find(BOARDED_LOANS),
        "--scorecard-path",
        source.find(SCORECARD),
    ]
    cli.main(
        ["stream-scoring", *path_args, "--output-dir", out, "--files-per-step", "1"]
    )
    assert (
        Folder(spark, out).read(LOAN_SCORES).count()
        == source.read(BOARDED_LOANS).count()
    )


def test_named_query_is_saved_and_exported_as_csv(spark, awkward_dir, out):
    cli.main(
        [
            "query",
            "--name",
            "overdue_aging",
            "--data-dir",
            awkward_dir,
            "--output-dir",
            out,
        ]
    )
    cli.main(
        [
            "export-outputs",
            "--data-dir",
            out,
            "--output-dir",
            out,
            "--tables",
            "overdue_aging",
        ]
    )
    exported_df = spark.read.csv(f"{out}/overdue_aging.csv", header=True)
    assert exported_df.count() == 5 and exported_df.columns[0] == "aging_bucket"
    with pytest.raises(ValueError, match="Choose from"):
        cli.main(["query", "--name", "nothing", "--data-dir", awkward_dir])


def test_policy_flags_override_only_specified_defaults(spark, monkeypatch):
    captured = {}
    monkeypatch.setitem(
        cli.JOBS,
        "service",
        wraps(cli.JOBS["service"])(lambda _, **kwargs: captured.update(kwargs)),
    )
    policy_args = ["--interest-method", "declining", "--penalty-multiplier", "2.5"]
    cli.main(
        [
            "service",
            "--data-dir",
            "in",
            "--output-dir",
            "out",
            "--as-of",
            "2026-05-04",
            *policy_args,
        ]
    )
    assert (captured["as_of"], captured["policy"]) == (
        date(2026, 5, 4),
        ServicingPolicy(DECLINING, 120, Decimal("2.5")),
    )
