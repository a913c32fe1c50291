"""Table definitions shared by the readers, default value handling and audits."""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from loanloom import policy
from loanloom.functions.money import MONEY, RATE


@dataclass(frozen=True)
class Field:
    """A column definition. ``check`` is a SQL check constraint, with ``{0}`` as the column name placeholder."""

    name: str
    type: str = "string"
    width: int | None = None
    required: bool = True
    default: bool | int | None = None
    check: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition.

    ``unique`` maps constraint names to unique keys; ``loan_link`` names the foreign key constraint to the loans table.
    """

    name: str
    fields: tuple[Field, ...]
    primary_key: tuple[str, ...] = ()
    unique: Mapping[str, tuple[str, ...]] = field(default_factory=dict, hash=False)
    loan_link: str | None = None

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{column.name} {column.type}" for column in self.fields)

    @property
    def keys(self) -> dict[str, tuple[str, ...]]:
        """The primary key and unique keys, by constraint name."""
        return {f"pk_{self.name}": self.primary_key, **self.unique}

    def lacking(self, existing: Collection[str]) -> list[str]:
        """Return the required columns that are missing from ``existing`` and have no default."""
        return [
            c.name
            for c in self.fields
            if c.name not in existing and c.required and c.default is None
        ]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select exactly the declared columns, in order, and cast them to their declared types.

        A missing column is filled with its default, or null if it is optional. Existing nulls are preserved.
        """
        existing = set(df.columns)
        if missing := self.lacking(existing):
            raise ValueError(f"{self.name} needs the columns {', '.join(missing)}.")
        defaults = {
            c.name: "NULL" if c.default is None else c.default
            for c in self.fields
            if c.name not in existing
        }
        return df.selectExpr(
            *[
                f"CAST({defaults.get(c.name, c.name)} AS {c.type}) {c.name}"
                for c in self.fields
            ]
        )


def _build_in_check(allowed_values: Iterable[str]) -> str:
    return "{0} IN (" + ", ".join(f"'{value}'" for value in allowed_values) + ")"


_POSITIVE_CHECK = "{0} > 0"
_NON_NEGATIVE_CHECK = "{0} >= 0"
_LOAN_ID = Field("loan_id", width=20)
_EVENT_DATE_FIELDS = (
    Field("transaction_date", "date"),
    Field("accounting_date", "date"),
)

# Loan attributes known at disbursement.
LOAN_FIELDS = (
    _LOAN_ID,
    Field(
        "disbursement_id",
        width=30,
        check="startswith({0}, 'DISB') AND length({0}) = 18",
    ),
    Field("customer_id", width=20),
    Field("source_system", width=30, check=_build_in_check(policy.SOURCE_SYSTEMS)),
    *_EVENT_DATE_FIELDS,
    Field("disbursement_amount", MONEY, check=_POSITIVE_CHECK),
    Field("interest_rate", RATE, check=f"{{0}} > 0 AND {{0}} <= {policy.RATE_CAP}"),
    Field("term_months", "int", check=_POSITIVE_CHECK),
    Field("loan_status", width=20, check=_build_in_check(policy.LOAN_STATUSES)),
    Field("region", width=5, required=False),
)
LOAN_COLUMNS = [column.name for column in LOAN_FIELDS]
REQUIRED_LOAN_COLUMNS = [column.name for column in LOAN_FIELDS if column.required]

_PAYMENT_FIELDS = (
    Field("repayment_transaction_id", width=40),
    _LOAN_ID,
    *_EVENT_DATE_FIELDS,
    Field("repayment_total_amount", MONEY, check=_POSITIVE_CHECK),
    Field("repayment_principal", MONEY, check=_NON_NEGATIVE_CHECK),
    Field("repayment_interest", MONEY, check=_NON_NEGATIVE_CHECK),
)
_PAYMENT_STATUS = Field(
    "payment_status", width=20, check=_build_in_check(policy.PAYMENT_STATUSES)
)

# Core loan book tables.

LOANS = Table(
    "loan_transactions",
    (
        *LOAN_FIELDS,
        Field("charge_off_date", "date", required=False),
        Field("charge_off_amount", MONEY, required=False),
    ),
    primary_key=("disbursement_id",),
    unique={"uq_loan_id": ("loan_id",)},
)
SCHEDULE = Table(
    "repayment_schedule",
    (
        _LOAN_ID,
        Field("installment_no", "int"),
        Field("due_date", "date"),
        Field("loan_overdue_flag", "boolean", default=False),
        Field("installment_overdue_flag", "boolean", default=False),
        Field("installment_settled_flag", "boolean", default=False),
        Field("due_principal", MONEY, check=_NON_NEGATIVE_CHECK),
        Field("paid_principal", MONEY, default=0, check=_NON_NEGATIVE_CHECK),
        Field("due_interest", MONEY, check=_NON_NEGATIVE_CHECK),
        Field("paid_interest", MONEY, default=0, check=_NON_NEGATIVE_CHECK),
        Field("overdue_days", "int", default=0, check=_NON_NEGATIVE_CHECK),
        Field("overdue_interest_due", MONEY, default=0, check=_NON_NEGATIVE_CHECK),
        Field("overdue_interest_paid", MONEY, default=0, check=_NON_NEGATIVE_CHECK),
    ),
    primary_key=("loan_id", "installment_no"),
    loan_link="fk_schedule_loan",
)
PAYMENTS = Table(
    "repayment_transactions",
    (
        *_PAYMENT_FIELDS,
        Field("repayment_overdue_interest", MONEY, default=0),
        _PAYMENT_STATUS,
    ),
    primary_key=("repayment_transaction_id",),
    loan_link="fk_repay_loan",
)
LEDGER = Table(
    "accounting_entries",
    (
        Field("entry_id", width=60),
        Field("transaction_id", width=50),
        _LOAN_ID,
        Field(
            "transaction_type",
            width=30,
            check=_build_in_check(policy.TRANSACTION_TYPES),
        ),
        *_EVENT_DATE_FIELDS,
        Field("account_code", width=10),
        Field("account_name", width=60),
        Field("debit_amount", MONEY, default=0, check=_NON_NEGATIVE_CHECK),
        Field("credit_amount", MONEY, default=0, check=_NON_NEGATIVE_CHECK),
        Field("signed_amount", MONEY),
    ),
    primary_key=("entry_id",),
    loan_link="fk_entry_loan",
)
TRANSFERS = Table(
    "loan_transfers",
    (
        Field("transfer_id", width=20),
        _LOAN_ID,
        Field("transfer_date", "date"),
        Field("transfer_type", width=10, check=_build_in_check(policy.TRANSFER_TYPES)),
        Field("face_value", MONEY, check=_POSITIVE_CHECK),
        Field("transfer_price", MONEY, check=_POSITIVE_CHECK),
        Field("discount_rate", RATE, check="{0} >= 0 AND {0} < 1"),
        Field("counterparty", width=60),
    ),
    primary_key=("transfer_id",),
    unique={"uq_transfer_loan": ("loan_id",)},
    loan_link="fk_transfer_loan",
)
CORE_TABLES = (LOANS, SCHEDULE, PAYMENTS, LEDGER, TRANSFERS)

# Raw input tables. Values remain strings until validated, so invalid values reach the error log unchanged.

_BATCH_DATE = Field("batch_date", "date")
_ROW_INDEX = Field("row_index", "bigint")
INCOMING = Table(
    "loan_transactions_incoming",
    (_ROW_INDEX, _BATCH_DATE, *(Field(name, required=False) for name in LOAN_COLUMNS)),
)
UPLOADS = Table(
    "incoming_files",
    (Field("file_name"), Field("received_at", "timestamp_ntz"), Field("content")),
)

# Servicing and scoring inputs.

BOARDED_LOANS = Table("boarded_loans", LOAN_FIELDS)
PAYMENT_FEED = Table(
    "payment_feed",
    (*_PAYMENT_FIELDS, _PAYMENT_STATUS, Field("received_at", "timestamp_ntz")),
)
OFFERS = Table(
    "transfer_offers",
    (
        Field("offer_id", "bigint"),
        _LOAN_ID,
        Field("transfer_type"),
        Field("discount_rate", RATE),
        Field("lag_days", "int"),
        Field("counterparty"),
    ),
)
ACCOUNTS = Table(
    "chart_of_accounts",
    (Field("account_code"), Field("account_name"), Field("account_type")),
)
SCORECARD = Table(
    "scorecard_weights",
    (
        Field("feature"),
        Field("feature_mean", "double"),
        Field("feature_scale", "double"),
        Field("coefficient", "double"),
    ),
)

# Intermediate tables consumed by downstream jobs.

_VALIDATION_FIELDS = (Field("validation_status"), Field("has_soft_warning", "boolean"))
_ISSUE_FIELDS = (Field("rule_type"), Field("field"), Field("error_code"))
ACCEPTED = Table("accepted", (*INCOMING.fields, *_VALIDATION_FIELDS))
REJECTED = Table("rejected", (*INCOMING.fields, *_VALIDATION_FIELDS))
ERROR_LOG = Table(
    "error_log",
    (
        _BATCH_DATE,
        Field("log_position", "bigint"),
        _ROW_INDEX,
        Field("loan_id", required=False),
        Field("disbursement_id", required=False),
        *_ISSUE_FIELDS,
        Field("error_message"),
    ),
)
QUALITY_METRICS = Table(
    "quality_metrics",
    (
        _BATCH_DATE,
        Field("total_records", "bigint"),
        Field("accepted_records", "bigint"),
        Field("rejected_records", "bigint"),
        Field("acceptance_rate", "decimal(5,4)"),
        Field("rejection_rate", "decimal(5,4)"),
        Field("strong_error_count", "bigint"),
        Field("soft_warning_count", "bigint"),
        Field("soft_warning_rate", "decimal(5,4)"),
        Field("overall_quality_score", "decimal(5,2)"),
    ),
)
ISSUES = Table(
    "issue_summary",
    (
        _BATCH_DATE,
        *_ISSUE_FIELDS,
        Field("issue_count", "bigint"),
        Field("issue_rank", "int"),
    ),
)
