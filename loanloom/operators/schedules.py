"""Build repayment schedules from loan terms, allocate payments to them and compute overdue status.

Schedules built here have uniform installments, so the amount due before installment n is a multiplication and
servicing needs only row-level arithmetic. Stored schedules may be irregular and need running totals per loan.
All their steps share one shuffle unless a loan has an extremely large number of installments.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    call_function,
    col,
    concat,
    datediff,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    when,
)

from loanloom.functions.dates import month_index
from loanloom.functions.money import (
    MONEY,
    clip_at_zero,
    divide_amount,
    from_cents,
    allocate_from_pool,
    to_cents,
    zero_amount,
)
from loanloom.operators import payments
from loanloom.operators.frames import union_by_name
from loanloom.operators.payments import PAYMENT_ID
from loanloom.operators.skew import HotKeys, running_totals, split_by_bloom_filter
from loanloom.policy import (
    DAYS_PER_YEAR,
    DECLINING,
    PENALTY_MULTIPLIER,
    ServicingPolicy,
)
from loanloom.runtime import get_parallelism
from loanloom.sources.schemas import SCHEDULE

# The only inputs to a schedule other than payments.
TERMS = ("accounting_date", "disbursement_amount", "interest_rate", "term_months")
# Payments are allocated to each component independently.
COMPONENTS = ("principal", "interest")
# Explode terms in chunks so that an extreme term cannot produce an oversized array or a straggler task.
INSTALLMENTS_PER_STRETCH = 50_000


def _split_term_into_chunks(
    loans: DataFrame, pools: DataFrame | None = None
) -> DataFrame:
    """Return one row per term chunk, starting at ``first_no``, repartitioned and joined to ``pools`` if given.

    If every term fits in one chunk, rows are partitioned by loan so that later per-loan steps reuse the shuffle.
    For stored tables this check uses file statistics. It cannot run on a streaming DataFrame.
    """
    term = col("term_months")
    num_partitions = get_parallelism(loans.sparkSession)

    def join_pools(df: DataFrame) -> DataFrame:
        return df if pools is None else payments.with_pools(df, pools)

    if (
        not loans.isStreaming
        and not loans.filter(term > INSTALLMENTS_PER_STRETCH).count()
    ):
        return join_pools(loans.repartition(num_partitions, "loan_id")).withColumn(
            "first_no", lit(1)
        )
    chunk_starts = sequence(
        lit(1), greatest(term, lit(1)), lit(INSTALLMENTS_PER_STRETCH)
    )
    return (
        join_pools(loans)
        .withColumn("first_no", explode(chunk_starts))
        .repartition(num_partitions, "loan_id", "first_no")
    )


def _with_installment_terms(loans: DataFrame) -> DataFrame:
    """Add the installment amounts and the ``installments`` count, which is 0 if the loan cannot be scheduled."""
    amount = col("disbursement_amount")
    term = col("term_months")
    monthly_terms = loans.withColumns(
        {
            "installments": when(
                (term >= 1) & isnotnull("accounting_date"), term
            ).otherwise(0),
            "monthly_principal": divide_amount(amount, term),
            "monthly_interest": divide_amount(amount * col("interest_rate"), 12),
        }
    )
    remainder = amount - col("monthly_principal") * (col("installments") - 1)
    return monthly_terms.withColumns(
        {
            "final_principal": when(col("installments") > 0, remainder.cast(MONEY)),
            "final_interest": col("monthly_interest"),
        }
    )


def _due_amount(component: str, number: Column) -> Column:
    return when(number == col("installments"), col(f"final_{component}")).otherwise(
        col(f"monthly_{component}")
    )


def _cumulative_due_before(component: str, number: Column) -> Column:
    """Return the cumulative amount due before the given installment."""
    return clip_at_zero(col(f"monthly_{component}")) * (number - 1)


def _cumulative_due_through(component: str, number: Column) -> Column:
    """Return the cumulative amount due up to and including the given installment."""
    cumulative_due = _cumulative_due_before(component, number) + clip_at_zero(
        _due_amount(component, number)
    )
    return when(number > 0, cumulative_due).otherwise(0)


def _next_unpaid_installment(component: str, paid: Column) -> Column:
    """Return the number of the first installment not fully covered by ``paid``, or the last if all are covered."""
    monthly_due = col(f"monthly_{component}")
    paid_count = when(monthly_due > 0, call_function("div", paid, monthly_due))
    return least(paid_count + 1, "installments").cast("int")


def _explode_installments(chunks: DataFrame) -> DataFrame:
    """Explode each chunk into one row per installment, with its number, due date and due amounts."""
    number = col("installment_no")
    installment_count = col("installments")
    first_no = col("first_no")
    last_no = first_no + least(
        installment_count - first_no, lit(INSTALLMENTS_PER_STRETCH - 1)
    )
    due_amounts = {
        f"due_{component}": _due_amount(component, number) for component in COMPONENTS
    }
    exploded_df = chunks.withColumn(
        "installment_no",
        explode(when(installment_count > 0, sequence(first_no, last_no))),
    )
    return exploded_df.withColumns(
        {"due_date": add_months("accounting_date", number), **due_amounts}
    )


def is_fully_paid() -> Column:
    """Return whether an installment's principal and interest are both paid in full."""
    return expr("paid_principal >= due_principal AND paid_interest >= due_interest")


def build_flat(loans: DataFrame) -> DataFrame:
    """Build unpaid monthly installments with equal principal and flat interest. The last absorbs the rounding remainder."""
    return SCHEDULE.conform(
        _explode_installments(_with_installment_terms(_split_term_into_chunks(loans)))
    )


def build_declining(loans: DataFrame) -> DataFrame:
    """Build monthly installments with equal principal and declining-balance interest."""
    repaid_principal = col("monthly_principal") * (col("installment_no") - 1)
    return (
        _explode_installments(_with_installment_terms(_split_term_into_chunks(loans)))
        .withColumn(
            "opening_principal",
            (col("disbursement_amount") - repaid_principal).cast(MONEY),
        )
        .withColumn(
            "due_interest",
            divide_amount(col("opening_principal") * col("interest_rate"), 12),
        )
        .select(
            "loan_id",
            "installment_no",
            "due_date",
            "opening_principal",
            "due_principal",
            "due_interest",
        )
    )


def _explode_paid_installments(chunks_with_pools: DataFrame) -> DataFrame:
    """Explode installments with paid amounts. Those before ``front_*`` are paid in full; that one may be partly paid."""
    number = col("installment_no")
    next_unpaid_columns = {}
    remainders = {}
    paid_amounts = {}
    for c in COMPONENTS:
        pool = col(f"{c}_pool")
        next_unpaid = col(f"front_{c}")
        next_unpaid_columns[f"front_{c}"] = _next_unpaid_installment(c, pool)
        remainders[f"remainder_{c}"] = allocate_from_pool(
            pool, _cumulative_due_before(c, next_unpaid), _due_amount(c, next_unpaid)
        ).cast(MONEY)
        paid_amounts[f"paid_{c}"] = (
            when(number < next_unpaid, clip_at_zero(col(f"monthly_{c}")))
            .when(number == next_unpaid, col(f"remainder_{c}"))
            .otherwise(zero_amount())
        )
    installments = _explode_installments(
        chunks_with_pools.withColumns(next_unpaid_columns).withColumns(remainders)
    )
    return installments.withColumns(paid_amounts).withColumn(
        "installment_settled_flag", is_fully_paid()
    )


def build_paid(loans_with_pools: DataFrame) -> DataFrame:
    """Build schedules and allocate each loan's two payment pools, oldest installment first, without aging them."""
    return SCHEDULE.conform(
        _explode_paid_installments(
            _with_installment_terms(_split_term_into_chunks(loans_with_pools))
        )
    )


def build_serviced(
    loans: DataFrame,
    pools: DataFrame,
    as_of: date,
    policy: ServicingPolicy = ServicingPolicy(),
) -> DataFrame:
    """Build schedules, allocate payment pools and compute overdue status at ``as_of``. Any pool surplus is dropped.

    With flat interest, pools are joined before loans are exploded, so installments are never shuffled or sorted.
    """
    if policy.interest_method == DECLINING:
        return restate(
            build_declining(loans), loans, pools, as_of, policy.penalty_multiplier
        )
    elapsed_months = month_index(lit(as_of)) - month_index("accounting_date")
    due_count = least(
        elapsed_months
        - (add_months("accounting_date", elapsed_months) >= as_of).cast("int"),
        "installments",
    )
    chunks_with_pools = (
        _with_installment_terms(_split_term_into_chunks(loans, pools))
        .withColumn("fallen_due", due_count)
        .withColumn(
            "loan_overdue_flag",
            col("principal_pool")
            < _cumulative_due_through("principal", col("fallen_due")),
        )
    )
    return SCHEDULE.conform(
        _with_overdue(
            _explode_paid_installments(chunks_with_pools),
            as_of,
            policy.penalty_multiplier,
        )
    )


def restate(
    schedule: DataFrame,
    loans: DataFrame,
    pools: DataFrame,
    as_of: date,
    penalty_multiplier: Decimal,
    hot_loans: HotKeys | None = None,
) -> DataFrame:
    """Recompute any schedule's payment allocation and overdue status, reusing only its due dates and due amounts.

    Pass precomputed ``hot_loans`` to avoid rescanning the schedule for hot keys.
    """
    unpaid_schedule = SCHEDULE.conform(
        schedule.select(
            "loan_id", "installment_no", "due_date", "due_principal", "due_interest"
        )
    )
    hot_loans = hot_loans or HotKeys.find(schedule, "loan_id")
    paid_schedule = allocate(unpaid_schedule, pools, hot_loans).withColumn(
        "installment_settled_flag", is_fully_paid()
    )
    return SCHEDULE.conform(
        recompute_overdue(paid_schedule, loans, as_of, penalty_multiplier, hot_loans)
    )


def penalty(days: Column, multiplier: Decimal = PENALTY_MULTIPLIER) -> Column:
    """Return the penalty interest on an installment's unpaid principal over ``days``, at a multiple of the loan's rate."""
    unpaid_principal = col("due_principal") - col("paid_principal")
    return divide_amount(
        unpaid_principal * col("interest_rate") * lit(multiplier) * days, DAYS_PER_YEAR
    )


def _with_overdue(
    installments: DataFrame, as_of: date, penalty_multiplier: Decimal
) -> DataFrame:
    """Set the overdue flag, days and penalty. Unpaid interest alone never makes an installment overdue."""
    days_past_due = datediff(lit(as_of), "due_date")
    is_overdue = col("installment_overdue_flag")
    overdue_condition = (days_past_due > 0) & expr(
        "paid_principal < due_principal AND NOT installment_settled_flag"
    )
    return installments.withColumn(
        "installment_overdue_flag", overdue_condition
    ).withColumns(
        {
            "overdue_days": when(is_overdue, days_past_due).otherwise(0),
            "overdue_interest_due": when(
                is_overdue, penalty(days_past_due, penalty_multiplier)
            ).otherwise(zero_amount()),
        }
    )


def allocate(
    schedule: DataFrame, pools: DataFrame, hot_loans: HotKeys | None = None
) -> DataFrame:
    """Allocate new payment pools to a stored schedule's outstanding amounts, oldest unsettled installment first.

    Returns every installment, with its allocation in ``applied_principal`` and ``applied_interest``.
    Pass precomputed ``hot_loans`` to avoid rescanning the schedule for hot keys.
    """
    hot_keys = hot_loans or HotKeys.find(schedule, "loan_id")
    is_settled = col("installment_settled_flag")
    outstanding_amounts = {}
    running_total_inputs = {}
    applied_amounts = {}
    paid_amounts = {}
    for c in COMPONENTS:
        unpaid_amount = col(f"due_{c}") - col(f"paid_{c}")
        outstanding_cents = col(f"claim_{c}")
        outstanding_amounts[f"claim_{c}"] = when(
            ~is_settled & (unpaid_amount > 0), to_cents(unpaid_amount)
        ).otherwise(0)
        running_total_inputs[f"claimed_{c}"] = outstanding_cents
        applied_cents = allocate_from_pool(
            col(f"{c}_pool"), col(f"claimed_{c}") - outstanding_cents, outstanding_cents
        )
        applied_amounts[f"applied_{c}"] = when(
            applied_cents > 0, from_cents(applied_cents)
        ).otherwise(zero_amount())
        paid_amounts[f"paid_{c}"] = (col(f"paid_{c}") + col(f"applied_{c}")).cast(MONEY)
    cumulative_df = hot_keys.running_totals(
        schedule.withColumns(outstanding_amounts),
        ["installment_no"],
        **running_total_inputs,
    )
    pools_in_cents = pools.withColumns(
        {f"{c}_pool": to_cents(col(f"{c}_pool")) for c in COMPONENTS}
    )
    return (
        hot_keys.join(cumulative_df, pools_in_cents, "left", ["installment_no"])
        .withColumns(applied_amounts)
        .withColumns(paid_amounts)
        .withColumn(
            "installment_settled_flag",
            when(has_applied_amount(), is_fully_paid()).otherwise(is_settled),
        )
        .select(*schedule.columns, *applied_amounts)
    )


def split_for_payments(
    schedule: DataFrame, new_payments: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split a schedule into installments the new payments may apply to and those that can skip :func:`allocate`."""
    is_settled = col("installment_settled_flag").eqNullSafe(True)
    candidates, unmatched_df = split_by_bloom_filter(
        schedule.filter(~is_settled), new_payments, "loan_id"
    )
    return candidates, union_by_name([unmatched_df, schedule.filter(is_settled)])


def has_applied_amount() -> Column:
    """Return whether ``applied_principal`` or ``applied_interest`` is positive."""
    return expr("applied_principal > 0 OR applied_interest > 0")


def recompute_overdue(
    schedule: DataFrame,
    loans: DataFrame,
    as_of: date,
    penalty_multiplier: Decimal = PENALTY_MULTIPLIER,
    hot_loans: HotKeys | None = None,
) -> DataFrame:
    """Recompute a stored schedule's overdue flags, days and penalties for a new date.

    An overdue installment has a null penalty if its loan is missing, because the interest rate is unknown.
    Pass precomputed ``hot_loans`` to avoid rescanning the schedule for hot keys.
    """
    hot_keys = hot_loans or HotKeys.find(schedule, "loan_id")
    schedule_with_rates = hot_keys.join(
        schedule, loans.select("loan_id", "interest_rate"), "left", ["installment_no"]
    )
    aged_schedule = _with_overdue(schedule_with_rates, as_of, penalty_multiplier)
    flagged_schedule = hot_keys.flag_groups(
        aged_schedule,
        "loan_overdue_flag",
        col("installment_overdue_flag"),
        ["installment_no"],
    )
    return flagged_schedule.select(*schedule.columns)


def trace_payment_allocations(loans: DataFrame, payment_feed: DataFrame) -> DataFrame:
    """Return the amount of each payment allocated to each installment. Installment 0 holds any surplus.

    A loan's payments and installments both map to ranges of a cumulative amount. The installments that overlap
    a payment are found by division, which avoids joining payments to the schedule.
    """
    applicable_payments = payment_feed.filter(payments.is_applicable())
    deduplicated_payments = payments.deduplicate_payments(
        applicable_payments,
        "loan_id",
        "transaction_date",
        *[f"repayment_{c}" for c in COMPONENTS],
    )
    due_columns = [
        f"{prefix}_{c}" for prefix in ("monthly", "final") for c in COMPONENTS
    ]
    terms = _with_installment_terms(loans).select(
        "loan_id",
        "installments",
        *[to_cents(col(name)).alias(name) for name in due_columns],
    )
    repayment_cents = {c: to_cents(col(f"repayment_{c}")) for c in COMPONENTS}
    payment_ranges = running_totals(
        HotKeys.find(applicable_payments, "loan_id").join(
            deduplicated_payments, terms, "inner", [PAYMENT_ID]
        ),
        group_by=["loan_id"],
        order_by=["transaction_date", PAYMENT_ID],
        **{f"end_{c}": repayment_cents[c] for c in COMPONENTS},
    ).withColumns(
        {f"start_{c}": col(f"end_{c}") - repayment_cents[c] for c in COMPONENTS}
    )
    number = col("installment_no")

    def get_installment_range(c: str) -> Column:
        return sequence(
            _next_unpaid_installment(c, col(f"start_{c}")),
            _next_unpaid_installment(c, col(f"end_{c}")),
        )

    def compute_applied_cents(c: str) -> Column:
        start = col(f"start_{c}")
        end = col(f"end_{c}")
        overlap = least(end, _cumulative_due_through(c, number)) - greatest(
            start, _cumulative_due_before(c, number)
        )
        return clip_at_zero(when(number > 0, overlap).otherwise(col(f"surplus_{c}")))

    surpluses = {
        f"surplus_{c}": col(f"end_{c}")
        - greatest(f"start_{c}", _cumulative_due_through(c, col("installments")))
        for c in COMPONENTS
    }
    candidates = array_distinct(
        concat(*map(get_installment_range, COMPONENTS), array(lit(0)))
    )
    return (
        payment_ranges.withColumns(surpluses)
        .withColumn("installment_no", explode(candidates))
        .select(
            PAYMENT_ID,
            "loan_id",
            number,
            *[compute_applied_cents(c).alias(f"applied_{c}") for c in COMPONENTS],
        )
        .filter(has_applied_amount())
        .withColumns(
            {f"applied_{c}": from_cents(col(f"applied_{c}")) for c in COMPONENTS}
        )
    )
