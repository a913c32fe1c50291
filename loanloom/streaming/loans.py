"""Streaming jobs for incoming loans. They are stateless because each loan is processed independently."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanloom.operators import ledger, schedules, scorecard
from loanloom.runtime import materialize
from loanloom.sources.folders import Folder, read_table
from loanloom.sources.schemas import (
    ACCOUNTS,
    BOARDED_LOANS,
    LEDGER,
    SCHEDULE,
    SCORECARD,
    Field,
    Table,
)
from loanloom.streaming.running import TriggerConfig

LOAN_SCORES = Table(
    "loan_scores",
    (Field("loan_id"), Field("default_prob", "double"), Field("risk_grade")),
)


def start_booking(
    spark: SparkSession,
    loans_path: str,
    accounts_path: str,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> list[StreamingQuery]:
    """Append each incoming loan's installments to the schedule, and its disbursement and interest to the ledger."""
    output = Folder(spark, output_dir)
    loans_df = pace.read(spark, loans_path, BOARDED_LOANS)
    schedule_df = schedules.build_flat(loans_df)
    entries_df = ledger.entries(
        ledger.booking_transactions(loans_df, schedule_df),
        read_table(spark, accounts_path, ACCOUNTS),
    )
    return [
        pace.append(entries_df, output, LEDGER.name),
        pace.append(schedule_df, output, SCHEDULE.name),
    ]


def start_scoring(
    spark: SparkSession,
    loans_path: str,
    scorecard_path: str,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> list[StreamingQuery]:
    """Append each incoming loan's default probability and risk grade, using the scorecard loaded at startup."""
    model_df = materialize(read_table(spark, scorecard_path, SCORECARD))
    scores_df = scorecard.score(pace.read(spark, loans_path, BOARDED_LOANS), model_df)
    return [
        pace.append(
            scores_df.select(*LOAN_SCORES.columns),
            Folder(spark, output_dir),
            LOAN_SCORES.name,
        )
    ]
