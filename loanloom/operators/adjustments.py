"""Reconcile the ledger against the loan book's expected transactions and build adjusting entries."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_position,
    coalesce,
    col,
    concat,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    md5,
    octet_length,
    posexplode,
    struct,
    to_json,
    when,
)

from loanloom.functions.money import MONEY_TOTAL, clip_at_zero, coalesce_zero, total
from loanloom.operators.frames import union_by_name
from loanloom.operators.skew import (
    HotKeys,
    aggregate_partitioned,
    broadcast_or_salted_join,
)
from loanloom.policy import TRANSACTION_TYPES
from loanloom.runtime import materialize_with_size, written
from loanloom.sources.schemas import LEDGER

_RECONCILIATION_KEY = ("loan_id", "transaction_id", "account_code")


def find_posting_differences(
    required: DataFrame, posted: DataFrame, loans: DataFrame, cutoff_date: date
) -> DataFrame:
    """Return net differences between required and posted legs of the given loans, per loan, transaction and account.

    ``required`` holds the transactions generated by the posting rules, and ``posted`` holds the ledger legs. Rows
    dated after ``cutoff_date`` are excluded; rows with a null date are included. A difference is flagged ``is_held``
    if the required legs of its transaction do not balance, since posting it would unbalance the ledger.

    The legs are built and shuffled once, partitioned by loan because legs of the same loan compress well together.
    Only totals with a difference or an imbalance are materialized for the downstream steps.
    """
    net_amount = expr("debit_amount - credit_amount")
    transaction_types = lit(list(TRANSACTION_TYPES))
    in_period = isnull("accounting_date") | (col("accounting_date") <= cutoff_date)
    # Encode the transaction type as an integer so the large aggregation does not fall back to a sort aggregate.
    type_code = (
        array_position(transaction_types, col("transaction_type"))
        .cast("int")
        .alias("kind")
    )
    required_legs = _explode_legs(required.filter(in_period)).select(
        *_RECONCILIATION_KEY,
        type_code,
        net_amount.alias("required_amount"),
        "imbalance",
    )
    amount_aggs = [
        total(name).alias(name)
        for name in ("required_amount", "posted_amount", "imbalance")
    ]
    has_difference = expr("required_amount != posted_amount")
    legs = union_by_name(
        [
            written(required_legs),
            posted.filter(in_period).select(
                *_RECONCILIATION_KEY, type_code, net_amount.alias("posted_amount")
            ),
        ]
    )
    totals = aggregate_partitioned(
        legs, _RECONCILIATION_KEY, *amount_aggs, F.max("kind").alias("kind")
    )
    totals = written(totals.filter(has_difference | (col("imbalance") != 0)))
    hold_flags = (
        totals.filter("imbalance != 0")
        .groupBy("transaction_id")
        .agg((F.sum("imbalance") != 0).alias("is_held"))
    )
    return (
        HotKeys.find(totals, "loan_id")
        .join(
            totals.filter(has_difference),
            loans.select("loan_id"),
            "left_semi",
            ["transaction_id"],
        )
        .join(hold_flags.filter("is_held"), "transaction_id", "left")
        .select(
            *_RECONCILIATION_KEY,
            "required_amount",
            "posted_amount",
            expr("required_amount - posted_amount")
            .cast(MONEY_TOTAL)
            .alias("adjustment"),
            isnotnull("is_held").alias("is_held"),
            coalesce(get(transaction_types, col("kind") - 1), lit("adjustment")).alias(
                "transaction_type"
            ),
        )
    )


def _explode_legs(transactions: DataFrame) -> DataFrame:
    """Return one row per leg, with the transaction's ``imbalance`` (debits minus credits) on its first leg only."""

    def add_net_amount(acc: Column, leg: Column) -> Column:
        return (acc + coalesce_zero(leg["debit_amount"] - leg["credit_amount"])).cast(
            MONEY_TOTAL
        )

    with_imbalance = transactions.withColumn(
        "imbalance", aggregate("legs", lit(0).cast(MONEY_TOTAL), add_net_amount)
    )
    legs = with_imbalance.select(
        "*", posexplode(array_compact("legs")).alias("place", "leg")
    ).select("*", "leg.*")
    return legs.withColumn("imbalance", when(col("place") == 0, col("imbalance")))


def build_adjusting_entries(
    adjustments: DataFrame, accounts: DataFrame, close_date: date
) -> DataFrame:
    """Build one ledger leg per difference, dated ``close_date`` and assigned to the transaction it corrects."""
    account_names, size_bytes = materialize_with_size(
        accounts.select("account_code", "account_name"),
        octet_length(to_json(struct("*"))),
    )
    amount = col("adjustment")
    entry_columns = {
        "entry_id": concat(
            lit(f"ADJ_{close_date:%Y%m%d}_"),
            md5(to_json(struct(*_RECONCILIATION_KEY, "posted_amount"))),
        ),
        "transaction_date": lit(close_date),
        "accounting_date": lit(close_date),
        "debit_amount": clip_at_zero(amount),
        "credit_amount": clip_at_zero(-amount),
        "signed_amount": amount,
    }
    return LEDGER.conform(
        broadcast_or_salted_join(
            adjustments, account_names, size_bytes, "account_code", ["transaction_id"]
        ).withColumns(entry_columns)
    )
