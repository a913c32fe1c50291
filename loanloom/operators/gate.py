"""Validate untrusted disbursement records before they are loaded into the core tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lit,
    nullif,
    struct,
    to_json,
    when,
)

from loanloom.functions import text
from loanloom.functions.labels import literal_columns
from loanloom.operators.frames import (
    any_of,
    pack_bitmask,
    bit_label_columns,
    explode_bitmask,
    union_by_name,
)
from loanloom.operators.skew import (
    HotKeys,
    fits_one_task,
    find_hot_keys,
    running_totals,
    estimate_task_count,
)
from loanloom.policy import RATE_CAP, SOFT, STRONG
from loanloom.sources.schemas import REQUIRED_LOAN_COLUMNS

ACCEPTED = "accepted"
REJECTED = "rejected"

MISSING_REQUIRED_FIELD = "MISSING_REQUIRED_FIELD"
MISSING_OPTIONAL_FIELD = "MISSING_OPTIONAL_FIELD"
INVALID_AMOUNT = "INVALID_AMOUNT"
INVALID_AMOUNT_TYPE = "INVALID_AMOUNT_TYPE"
INVALID_INTEREST_RATE = "INVALID_INTEREST_RATE"
INVALID_INTEREST_RATE_TYPE = "INVALID_INTEREST_RATE_TYPE"
INVALID_DISBURSEMENT_ID_FORMAT = "INVALID_DISBURSEMENT_ID_FORMAT"
DUPLICATE_IN_BATCH = "DUPLICATE_IN_BATCH"
DUPLICATE_WITH_HISTORY = "DUPLICATE_WITH_HISTORY"

# Optional history column identifying the batch in which an ID was accepted.
ACCEPTED_FROM = "accepted_from"

_ID_COLUMN = "disbursement_id"
_ID_PATTERN = r"\ADISB[0-9]{14}\z"
_VIOLATIONS_COLUMN = "faults"


@dataclass(frozen=True, eq=False)
class ValidationRule:
    """A single-field check, violated where ``fails`` is true. ``message`` is appended to the field name."""

    field: str
    code: str
    message: str
    fails: Column
    severity: str = STRONG


def build_loan_rules(rate_cap: Decimal = RATE_CAP) -> list[ValidationRule]:
    """Build the default row-level validation rules, in error log order."""
    amount = col("disbursement_amount")
    rate = col("interest_rate")
    disbursement_id = col(_ID_COLUMN)
    return [
        *[
            ValidationRule(
                name,
                MISSING_REQUIRED_FIELD,
                "is required but missing.",
                text.is_blank(col(name)),
            )
            for name in REQUIRED_LOAN_COLUMNS
        ],
        ValidationRule(
            "disbursement_amount",
            INVALID_AMOUNT_TYPE,
            "must be numeric.",
            ~text.is_number(amount) & (amount != ""),
        ),
        ValidationRule(
            "disbursement_amount",
            INVALID_AMOUNT,
            "must be greater than 0.",
            ~text.is_positive(amount) & text.is_number(amount),
        ),
        ValidationRule(
            "interest_rate",
            INVALID_INTEREST_RATE_TYPE,
            "must be numeric.",
            ~text.is_number(rate) & (rate != ""),
        ),
        ValidationRule(
            "interest_rate",
            INVALID_INTEREST_RATE,
            f"must be greater than 0 and no more than {rate_cap:%}.",
            text.is_number(rate)
            & (~text.is_positive(rate) | text.exceeds(rate, rate_cap)),
        ),
        ValidationRule(
            _ID_COLUMN,
            INVALID_DISBURSEMENT_ID_FORMAT,
            "must follow format DISBYYYYMMDDNNNNNN.",
            ~disbursement_id.rlike(_ID_PATTERN) & (disbursement_id != ""),
        ),
        ValidationRule(
            "region",
            MISSING_OPTIONAL_FIELD,
            "is missing but record can still be accepted.",
            text.is_blank(col("region")),
            SOFT,
        ),
    ]


class RecordValidator:
    """Applies row-level rules and two duplicate checks to batches of incoming records.

    Records are keyed by the ``batch`` column and ``row_index``. All rules are evaluated independently.
    :meth:`judge` stores each record's violations in the ``faults`` bitmask, which the other methods read.
    Batches are ordered by the ``arrival`` column, which defaults to the batch column.
    """

    def __init__(
        self,
        rules: Sequence[ValidationRule] | None = None,
        batch: str = "batch_date",
        arrival: str | None = None,
    ):
        self.batch, self.arrival = batch, arrival or batch
        self.row_rules = build_loan_rules() if rules is None else list(rules)
        self.duplicate_rules = [
            ValidationRule(
                _ID_COLUMN,
                DUPLICATE_IN_BATCH,
                "is duplicated within the incoming batch.",
                col("_repeated"),
            ),
            ValidationRule(
                _ID_COLUMN,
                DUPLICATE_WITH_HISTORY,
                "already exists in historical/core data.",
                col("_known"),
            ),
        ]
        self.rules = [*self.row_rules, *self.duplicate_rules]

    def check_rows(self, incoming: DataFrame) -> DataFrame:
        """Add the ``faults`` bitmask for row-level rules only, without a shuffle."""
        return incoming.withColumn(
            _VIOLATIONS_COLUMN, pack_bitmask([rule.fails for rule in self.row_rules])
        )

    def judge(
        self, incoming: DataFrame, history: DataFrame, in_sequence: bool = False
    ) -> DataFrame:
        """Validate records, adding ``faults``, ``validation_status`` and ``has_soft_warning``.

        ``history`` holds the existing disbursement IDs. Batches are validated independently unless ``in_sequence``
        is set, in which case IDs accepted in one batch count as history for later batches. An ID is not a
        duplicate for its own ``accepted_from`` batch, so that batch can be redelivered.
        """
        flagged = self._mark_duplicates(self.check_rows(incoming), history, in_sequence)
        duplicate_mask = pack_bitmask(
            [rule.fails for rule in self.duplicate_rules], first_bit=len(self.row_rules)
        )
        return flagged.select(
            *incoming.columns,
            col(_VIOLATIONS_COLUMN).bitwiseOR(duplicate_mask).alias(_VIOLATIONS_COLUMN),
        ).select(
            "*",
            when(self._breaks_severity(STRONG), REJECTED)
            .otherwise(ACCEPTED)
            .alias("validation_status"),
            self._breaks_severity(SOFT).alias("has_soft_warning"),
        )

    def breaks(self, *codes: str) -> Column:
        """Return whether a validated record violates a rule with any of the given error codes."""
        return self._has_fault([rule.code in codes for rule in self.rules])

    def accepted(self, validated: DataFrame) -> DataFrame:
        """Return the records with no ``STRONG`` violations."""
        return validated.filter(col("validation_status") == ACCEPTED).drop(
            _VIOLATIONS_COLUMN
        )

    def rejected(self, validated: DataFrame) -> DataFrame:
        """Return the records with a ``STRONG`` violation, leaving their values unchanged."""
        return validated.filter(col("validation_status") == REJECTED).drop(
            _VIOLATIONS_COLUMN
        )

    def errors(self, validated: DataFrame) -> DataFrame:
        """Return one row per record and violated rule, unordered."""
        return self._described(self._error_bits(validated))

    def error_log(self, validated: DataFrame) -> DataFrame:
        """Return the errors with a 1-based ``log_position`` within each batch.

        Row-level errors come first, ordered by record and rule. Duplicate errors follow, ordered by rule and record.
        """
        section = greatest(col("bit"), lit(len(self.row_rules) - 1))
        errors = self._error_bits(validated).withColumn("section", section)
        numbered = running_totals(
            errors, [self.batch], ["section", "row_index", "bit"], log_position=lit(1)
        )
        return self._described(numbered, "log_position")

    def _has_fault(self, rule_flags: Sequence[bool]) -> Column:
        return (
            col(_VIOLATIONS_COLUMN).bitwiseAND(
                sum(
                    1 << bit
                    for bit, is_selected in enumerate(rule_flags)
                    if is_selected
                )
            )
            != 0
        )

    def _breaks_severity(self, severity: str) -> Column:
        return self._has_fault([rule.severity == severity for rule in self.rules])

    def _error_bits(self, validated: DataFrame) -> DataFrame:
        violations = explode_bitmask(validated, _VIOLATIONS_COLUMN, len(self.rules))
        return violations.select(self.batch, "row_index", "loan_id", _ID_COLUMN, "bit")

    def _described(self, errors: DataFrame, *position_columns: str) -> DataFrame:
        labels = [
            {
                "rule_type": rule.severity,
                "field": rule.field,
                "error_code": rule.code,
                "error_message": f"{rule.field} {rule.message}",
            }
            for rule in self.rules
        ]
        return errors.select(
            self.batch,
            *position_columns,
            "row_index",
            "loan_id",
            _ID_COLUMN,
            *bit_label_columns(labels),
        )

    def _mark_duplicates(
        self, checked: DataFrame, history: DataFrame, in_sequence: bool
    ) -> DataFrame:
        """Add the ``_repeated`` and ``_known`` duplicate flags, shuffling the records by ID only once.

        Hot IDs are salted by batch. An ID that is hot within a single batch is known to be duplicated without
        counting, so its rows are salted by row index, as are rows without an ID. For large inputs, both the
        records and the history are repartitioned according to their row counts.
        """
        keyed = checked.withColumn("_key", nullif(col(_ID_COLUMN), lit("")))
        key = col("_key")
        hot_keys = HotKeys.find(keyed, "_key")
        key_in_batch = when(
            key.isin(hot_keys.values), to_json(struct(self.batch, "_key"))
        )
        is_hot_in_batch = (
            key_in_batch.isin(find_hot_keys(keyed, key_in_batch))
            if any(hot_keys.values)
            else lit(False)
        )
        salted = hot_keys.deal(
            keyed, [self.batch, when(key.isNull() | is_hot_in_batch, col("row_index"))]
        )

        existing_ids, previously_accepted = history.selectExpr(
            f"{_ID_COLUMN} AS _key", "true AS _booked"
        ), lit(False)
        if in_sequence:
            previously_accepted = col("_passed_in") < col(self.arrival)
        if ACCEPTED_FROM in history.columns:
            is_booked = when(isnull(ACCEPTED_FROM), True).alias("_booked")
            existing_ids = history.select(
                col(_ID_COLUMN).alias("_key"), is_booked, ACCEPTED_FROM
            )
            previously_accepted = coalesce(
                col(ACCEPTED_FROM) != col(self.batch), previously_accepted
            )
        already_exists = col("_booked") | previously_accepted
        existing_ids = union_by_name(
            [existing_ids, self._passing_ids(keyed) if in_sequence else None]
        )
        aggregations = [
            F.min(name).alias(name) for name in existing_ids.columns if name != "_key"
        ]
        existing_ids = hot_keys.replicate(existing_ids)
        if fits_one_task(checked):
            salted = salted.repartition(*hot_keys.join_columns)
        else:
            num_partitions = estimate_task_count(checked, history)
            salted, existing_ids = (
                df.repartition(num_partitions, *hot_keys.join_columns)
                for df in (salted, existing_ids)
            )
        existing_ids = existing_ids.groupBy(*hot_keys.join_columns).agg(*aggregations)

        # Counting first lets the join reuse both the window's shuffle and its sort.
        occurrence_count = count("_key").over(
            Window.partitionBy(*hot_keys.join_columns, self.batch)
        )
        flagged = salted.withColumn(
            "_repeated", is_hot_in_batch | (occurrence_count > 1)
        )
        return flagged.join(existing_ids, hot_keys.join_columns, "left").withColumn(
            "_known", already_exists
        )

    def _passing_ids(self, keyed: DataFrame) -> DataFrame:
        """Return the batches that would accept each ID if it were new: it occurs once, with no ``STRONG`` violation."""
        return (
            keyed.groupBy("_key", col(self.arrival).alias("_passed_in"))
            .agg(
                ((count("*") == 1) & ~bool_or(self._breaks_severity(STRONG))).alias(
                    "passes"
                )
            )
            .filter("passes")
            .drop("passes")
        )


def first_missing_field(incoming: DataFrame) -> DataFrame:
    """Return one row per incomplete record, naming its first null or empty required field (without trimming)."""
    missing_checks = {name: text.is_empty(col(name)) for name in REQUIRED_LOAN_COLUMNS}
    return incoming.filter(any_of(missing_checks.values())).select(
        "row_index",
        "loan_id",
        _ID_COLUMN,
        *literal_columns(error_code=MISSING_REQUIRED_FIELD, rule_type=STRONG),
        coalesce(
            *[when(is_missing, name) for name, is_missing in missing_checks.items()]
        ).alias("field"),
    )


def repeated_ids(incoming: DataFrame) -> DataFrame:
    """Return disbursement IDs duplicated within a batch, with their counts. Null and empty IDs are included."""
    return (
        incoming.groupBy("batch_date", _ID_COLUMN)
        .agg(count("*").alias("occurrence_count"))
        .filter(col("occurrence_count") > 1)
        .select(
            "*",
            *literal_columns(
                error_code=DUPLICATE_IN_BATCH, rule_type=STRONG, field=_ID_COLUMN
            ),
        )
    )


def in_history(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Return the records whose disbursement ID already exists in ``history``, one row per record."""
    records_with_id = incoming.filter(col(_ID_COLUMN) != "")
    return HotKeys.find(records_with_id, _ID_COLUMN).join(
        records_with_id, history.select(_ID_COLUMN), "left_semi", ["row_index"]
    )
