"""The lender's business constants: code lists, limits, weights and thresholds."""

from dataclasses import dataclass
from decimal import Decimal

# Origination channels.
INTERNAL = "internal_core"
PARTNER = "partner_platform"
SOURCE_SYSTEMS = (INTERNAL, PARTNER)

# Loan lifecycle statuses. The risk model labels defaulted and written-off loans as bad.
ACTIVE = "active"
CLOSED = "closed"
DEFAULTED = "defaulted"
WRITTEN_OFF = "written_off"
LOAN_STATUSES = (ACTIVE, CLOSED, DEFAULTED, WRITTEN_OFF)
BAD_STATUSES = (DEFAULTED, WRITTEN_OFF)

# Payment attempt statuses.
SUCCESSFUL = "successful"
FAILED = "failed"
REVERSED = "reversed"
PAYMENT_STATUSES = (SUCCESSFUL, FAILED, REVERSED)

# Loan transfer types: non-performing loan sale or securitization.
NPL = "NPL"
ABS = "ABS"
TRANSFER_TYPES = (NPL, ABS)

# Ledger transaction types.
TRANSACTION_TYPES = (
    "disbursement",
    "interest_accrual",
    "overdue_interest_accrual",
    "repayment",
    "charge_off",
    "loan_transfer",
)

# Validation rule severities: a strong rule rejects the record, a soft rule only warns.
STRONG = "strong"
SOFT = "soft"

# Lending terms. Flat interest accrues on the disbursed amount, declining interest on the outstanding principal.
FLAT = "flat"
DECLINING = "declining"
RATE_CAP = Decimal("0.36")
PENALTY_MULTIPLIER = Decimal("1.5")
DAYS_PER_YEAR = 365
CHARGE_OFF_DAYS = 120

# Maximum difference allowed by the numbered audit rules.
AUDIT_TOLERANCE = Decimal("0.01")

# Points deducted from a batch's quality score of 100 if all its records are rejected, or all have a warning.
REJECTION_WEIGHT = 70
WARNING_WEIGHT = 10
HIGH_REJECTION_RATE = Decimal("0.10")

# Delinquency buckets as (maximum days past due, label), followed by the open-ended final bucket.
AGING_BUCKETS = (
    (30, "1-30 DPD"),
    (60, "31-60 DPD"),
    (90, "61-90 DPD"),
    (120, "91-120 DPD"),
)
SEVERE_BUCKET = "120+ DPD"

# Risk model: test set fraction, split seed, and the probability threshold for classifying a loan as bad.
TEST_FRACTION = 0.2
SPLIT_SEED = 42
DECISION_THRESHOLD = 0.35

# Risk grades as (maximum default probability, label), followed by the grade for all higher probabilities.
RISK_GRADES = (
    (0.35, "A – Low Risk"),
    (0.45, "B – Moderate Risk"),
    (0.55, "C – Elevated Risk"),
)
WORST_GRADE = "D – High Risk"


@dataclass(frozen=True)
class IntakePolicy:
    """Settings for the jobs that validate and score incoming batches."""

    rate_cap: Decimal = RATE_CAP
    rejection_weight: int = REJECTION_WEIGHT
    warning_weight: int = WARNING_WEIGHT

    def __post_init__(self) -> None:
        if self.rate_cap <= 0 or not (
            0 <= self.rejection_weight <= 100 and 0 <= self.warning_weight <= 100
        ):
            raise ValueError(
                "The rate cap must be positive, and the score weights must lie from 0 to 100."
            )


@dataclass(frozen=True)
class ServicingPolicy:
    """Settings for the loan servicing jobs. The interest method applies only when building schedules."""

    interest_method: str = FLAT
    charge_off_days: int = CHARGE_OFF_DAYS
    penalty_multiplier: Decimal = PENALTY_MULTIPLIER

    def __post_init__(self) -> None:
        if self.interest_method not in (FLAT, DECLINING):
            raise ValueError(f"The interest method must be {FLAT} or {DECLINING}.")
        if self.charge_off_days < 1 or self.penalty_multiplier < 0:
            raise ValueError(
                "A charge-off takes at least a day, and the penalty multiplier may not be negative."
            )
