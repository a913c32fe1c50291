"""Builders for small test tables. All loans, names and data errors are synthetic."""

import os
import random
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from loanloom.sources import schemas
from loanloom.sources.schemas import Table

AS_OF = date(2026, 5, 4)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(15,2)": pa.decimal128(15, 2),
    "decimal(6,4)": pa.decimal128(6, 4),
}
INPUT_TABLES = (
    *schemas.CORE_TABLES,
    schemas.INCOMING,
    schemas.UPLOADS,
    schemas.BOARDED_LOANS,
    schemas.PAYMENT_FEED,
    schemas.OFFERS,
    schemas.ACCOUNTS,
    schemas.SCORECARD,
)


def _coerce_value(value, data_type: str):
    if value is not None and data_type.startswith("decimal"):
        return Decimal(str(value))
    return (
        date.fromisoformat(value)
        if data_type == "date" and isinstance(value, str)
        else value
    )


def arrow(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the declared schema. Dates and amounts may be passed as strings."""
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in table.fields]
    )
    coerced = [
        {
            field.name: _coerce_value(row.get(field.name), field.type)
            for field in table.fields
        }
        for row in rows
    ]
    return pa.Table.from_pylist(coerced, schema)


def frame(spark, table: Table, rows: Iterable[Mapping]):
    return spark.createDataFrame(arrow(table, rows), table.schema)


def write_input_tables(
    data_dir: Path, tables: Mapping[Table, Iterable[Mapping]]
) -> str:
    """Write every input table to a directory as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            arrow(table, tables.get(table, [])), data_dir / f"{table.name}.parquet"
        )
    return str(data_dir)


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, converting dates and decimals to strings."""
    selected_df = df.select(*columns) if columns else df
    rows = [
        tuple(str(v) if isinstance(v, (Decimal, date)) else v for v in row)
        for row in selected_df.collect()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def to_csv_text(*records: Mapping) -> str:
    """Render the records' loan columns as CSV text with a header."""
    lines = schemas.LOAN_COLUMNS, *(
        [row[name] for name in schemas.LOAN_COLUMNS] for row in records
    )
    return "\n".join(map(",".join, lines))


def write_landing_file(
    landing_dir: Path, file_name: str, mtime: float, *records: Mapping
) -> None:
    """Write a CSV file to the landing directory and set its modification time, in epoch seconds."""
    (landing_dir / file_name).write_text(to_csv_text(*records))
    os.utime(landing_dir / file_name, (mtime, mtime))


@contextmanager
def unreadable(paths: Iterable[Path]) -> Iterator[None]:
    """Temporarily zero-fill files, preserving size and timestamps, so that any attempt to read them fails."""

    def overwrite(path: Path, content: bytes) -> None:
        original_stat = path.stat()
        path.write_bytes(content)
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    original_contents = {path: path.read_bytes() for path in paths}
    assert original_contents
    for path, content in original_contents.items():
        overwrite(path, bytes(len(content)))
    yield
    for path, content in original_contents.items():
        overwrite(path, content)


def delete_last_commits(output_dir: str) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a micro-batch and committing it."""
    for commits_dir in Path(output_dir).glob("*.checkpoint/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def loan(number: int, **changes) -> dict:
    return {
        "loan_id": f"LN{number}",
        "disbursement_id": f"DISB20250131{number:06d}",
        "customer_id": f"CUST{number}",
        "source_system": "internal_core",
        "transaction_date": "2025-01-31",
        "accounting_date": "2025-01-31",
        "disbursement_amount": "10000.00",
        "interest_rate": "0.1200",
        "term_months": 6,
        "loan_status": "active",
        "region": "CA",
        **changes,
    }


def record(number: int, **changes) -> dict:
    """Build a valid incoming record."""
    return {
        **loan(number, term_months="6"),
        "row_index": number,
        "batch_date": "2025-02-01",
        **changes,
    }


def make_payment(
    payment_id: str,
    loan_id: str | None,
    principal,
    interest,
    day: str = "2025-02-28",
    **changes,
) -> dict:
    return {
        "repayment_transaction_id": payment_id,
        "loan_id": loan_id,
        "transaction_date": day,
        "accounting_date": day,
        "repayment_total_amount": Decimal(str(principal or 0))
        + Decimal(str(interest or 0)),
        "repayment_principal": principal,
        "repayment_interest": interest,
        "repayment_overdue_interest": 0,
        "payment_status": "successful",
        "received_at": datetime.combine(date.fromisoformat(day), time(12)),
        **changes,
    }


def make_installment(
    loan_id: str, number: int, due_date, principal, interest, **changes
) -> dict:
    return {
        **{field.name: field.default for field in schemas.SCHEDULE.fields},
        "loan_id": loan_id,
        "installment_no": number,
        "due_date": due_date,
        "due_principal": principal,
        "due_interest": interest,
        **changes,
    }


def leg(transaction_id: str, suffix: str, debit, credit, **changes) -> dict:
    return {
        "entry_id": f"AE_{transaction_id}_{suffix}",
        "transaction_id": transaction_id,
        "loan_id": "LN1",
        "transaction_type": "disbursement",
        "transaction_date": "2025-01-31",
        "accounting_date": "2025-01-31",
        "account_code": "1002",
        "account_name": "Cash",
        "debit_amount": debit,
        "credit_amount": credit,
        "signed_amount": Decimal(str(debit)) - Decimal(str(credit)),
        **changes,
    }


def make_transfer(number: int, face, price, discount, **changes) -> dict:
    return {
        "transfer_id": f"TRF{number}",
        "loan_id": f"LN{number}",
        "transfer_date": "2025-09-01",
        "transfer_type": "NPL",
        "face_value": face,
        "transfer_price": price,
        "discount_rate": discount,
        "counterparty": "Buyer",
        **changes,
    }


def make_offer(number: int, loan_id: str, offer_type: str, discount, **changes) -> dict:
    return {
        "offer_id": number,
        "loan_id": loan_id,
        "transfer_type": offer_type,
        "discount_rate": discount,
        "lag_days": 30,
        "counterparty": f"Buyer {number}",
        **changes,
    }


CHART_OF_ACCOUNTS = [
    {"account_code": code, "account_name": f"Account {code}", "account_type": "asset"}
    for code in ("1002", "1301", "1311", "1320", "1321", "4610", "4611", "7111", "7120")
]

_EDGE_CASE_TEXTS = [
    "",
    " ",
    'a "b", c',
    "line\nbreak",
    "cr\r\nlf",
    "back\\slash\\",
    "#note",
    " padded ",
]
_EDGE_CASE_TEXTS += ["é" * 70, "😀" * 5]
_EDGE_CASE_VALUES = {
    "loan_id": [None, "", "\N{EM SPACE}", "LN1", "NEW7", "NEW8", "L" * 21],
    "disbursement_id": [
        *(None, "", " ", "DISB20250131000002\n", "DISB" + "１" * 14),
        *("DISB20250131000001", "DISB" + "0" * 14),
    ],
    "customer_id": [None, "\t", "C" * 3000],
    "source_system": [
        None,
        "",
        "Partner_Platform",
        "internal_core ",
        "partner_platform",
    ],
    "transaction_date": [
        None,
        "2025-02-30",
        "2025-2-3",
        " 2024-02-29\t",
        "2025-01-01T00:00",
    ],
    "accounting_date": ["\xa0", "2025-02", "20250101", "2024-02-29 "],
    "disbursement_amount": [
        *(None, "", "\t", "7500d", "NaN", "1_0"),
        *("0", "-0.0", "+7.", ".5", "1e4", "0.004", "0.005", "1e13"),
    ],
    "interest_rate": [
        *(None, "\N{IDEOGRAPHIC SPACE}", "inf"),
        *(
            "0",
            "0.36",
            "0.36004",
            "3.6e-1",
            "0.360000000000000000001",
            "0.00004",
            "100",
        ),
    ],
    "term_months": [None, "0", "-6", "+1", " 120 ", "12.0", "2147483648"],
    "loan_status": ["", "ACTIVE", "written_off"],
    "region": [None, "", " " * 7, "Calif.", "😀" * 5],
}


def make_edge_case_tables(
    seed: int = 7, num_loans: int = 90
) -> dict[Table, list[dict]]:
    """Generate a loan dataset full of edge cases that still respects the tables' keys.

    It includes nulls, duplicates, negative and tiny amounts, rounding ties, out-of-order schedules and text that
    needs quoting. The data is skewed: one loan has a third of all payments.
    """
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_edge_case(default, *edge_cases):
        return choice(edge_cases) if rng.random() < 0.15 else default

    def random_date() -> date:
        return maybe_edge_case(
            date(2025, 1, 1) + timedelta(rng.randrange(500)),
            date(2025, 1, 31),
            date(2025, 12, 4),
            AS_OF,
        )

    def random_amount(limit: int) -> Decimal:
        return (
            Decimal(
                maybe_edge_case(
                    rng.randrange(100 * limit), 0, 1, 50, -rng.randrange(100 * limit)
                )
            )
            / 100
        )

    def random_loan_id() -> str:
        return "LN0" if rng.random() < 1 / 3 else f"LN{rng.randrange(num_loans + 5)}"

    def with_duplicates(rows: list[dict]) -> list[dict]:
        return rng.sample(
            rows + rng.choices(rows, k=len(rows) // 5), k=len(rows) + len(rows) // 5
        )

    def random_loan(number: int) -> dict:
        return loan(
            number,
            customer_id=maybe_edge_case(f"CUST{number // 2}", *_EDGE_CASE_TEXTS),
            source_system=maybe_edge_case(
                choice(["internal_core", "partner_platform"]), "Partner_Platform", ""
            ),
            transaction_date=maybe_edge_case(random_date(), None),
            accounting_date=maybe_edge_case(random_date(), None),
            disbursement_amount=random_amount(3000),
            interest_rate=maybe_edge_case(
                Decimal(rng.randrange(3600)) / 10000, "0", "-0.05", "0.36", "1.5"
            ),
            term_months=maybe_edge_case(choice([1, 2, 3, 6, 12]), None, 0, -3, 101),
            loan_status=maybe_edge_case(
                choice(["active", "closed", "defaulted", "written_off"]),
                "ACTIVE",
                "written_off ",
            ),
            region=maybe_edge_case(
                choice(["CA", "NY", "TX"]), None, "", "ca", "a.b`c", "ｚ", "😀"
            ),
            charge_off_date=maybe_edge_case(random_date(), None),
            charge_off_amount=maybe_edge_case(random_amount(2000), None),
        )

    def random_payment(number: int) -> dict:
        paid_on = random_date()
        row = make_payment(
            f"PAY{number}",
            random_loan_id(),
            maybe_edge_case(random_amount(900), None),
            maybe_edge_case(random_amount(60), None),
            str(paid_on),
        )
        return row | {
            "accounting_date": maybe_edge_case(paid_on, None, random_date()),
            "repayment_total_amount": maybe_edge_case(
                row["repayment_total_amount"], None, random_amount(500)
            ),
            "repayment_overdue_interest": maybe_edge_case(0, "1.50"),
            "payment_status": maybe_edge_case(
                "successful", "failed", "failed", "reversed", "Successful"
            ),
            "received_at": datetime.combine(paid_on, time.max)
            + timedelta(microseconds=maybe_edge_case(0, 1, 10**13)),
        }

    def random_installment(loan_id: str, number: int) -> dict:
        principal = random_amount(500)
        interest = random_amount(30)
        return make_installment(
            loan_id,
            number,
            maybe_edge_case(
                date(2025, 6, 4) + timedelta(31 * number),
                random_date(),
                date(2026, 1, 4),
            ),
            principal,
            interest,
            paid_principal=choice([0, principal, principal, random_amount(500)]),
            paid_interest=choice([0, interest, interest, random_amount(30)]),
            installment_settled_flag=rng.random() < 0.5,
            installment_overdue_flag=rng.random() < 0.4,
            overdue_days=choice([-1, 0, 1, 30, 31, 60, 61, 90, 91, 120, 121]),
            overdue_interest_due=choice([0, random_amount(20)]),
        )

    def random_ledger_entries(transaction_id: str) -> list[dict]:
        amount = random_amount(900)
        loan_id = random_loan_id()
        sides = {
            "DR": (amount, 0),
            "CR": (0, amount + Decimal(maybe_edge_case(0, 1, 2)) / 100),
        }
        return [
            leg(
                transaction_id,
                suffix,
                debit,
                credit,
                signed_amount=maybe_edge_case(debit - credit, None, credit - debit),
            )
            | {
                "loan_id": maybe_edge_case(loan_id, random_loan_id()),
                "transaction_type": maybe_edge_case("repayment", "fee"),
                "transaction_date": maybe_edge_case(random_date(), None),
                "accounting_date": maybe_edge_case(random_date(), None),
                "account_code": maybe_edge_case(
                    choice(["1002", "1301"]), "01002", "6013"
                ),
                "account_name": maybe_edge_case("Cash", None, *_EDGE_CASE_TEXTS),
            }
            for suffix, (debit, credit) in sides.items()
        ]

    def random_transfer(number: int) -> dict:
        return make_transfer(
            number,
            face=maybe_edge_case("1000", "0", "-1000"),
            price=choice(["200", "200.10", "200.11", "1000", "1200"]),
            discount=maybe_edge_case("0.8", "1", "-0.2"),
            loan_id=random_loan_id(),
            transfer_date=random_date(),
            transfer_type=choice(["NPL", "ABS", "npl"]),
            counterparty=choice([None, *_EDGE_CASE_TEXTS]),
        )

    def random_record(number: int) -> dict:
        row = record(
            1000 + rng.randrange(3 * num_loans),
            loan_id=f"NEW{rng.randrange(4 * num_loans)}",
        )
        row |= {
            "row_index": number * 7919 - 10**4,
            "batch_date": date(2025, 2 + number % 5, 1),
        }
        return row | {
            name: choice(values)
            for name, values in _EDGE_CASE_VALUES.items()
            if rng.random() < 0.08
        }

    def random_upload(number: int) -> dict:
        def format_csv_field(value: str | None) -> str:
            unquoted = (value or choice(["", "N/A", "null"])).replace("\n", "")
            return maybe_edge_case(
                unquoted, '"' + unquoted + '"', '"a ""b"", c"', 'mid"quote'
            )

        header = rng.sample(
            [*schemas.LOAN_COLUMNS, "desk", "region"], k=maybe_edge_case(13, 9)
        )
        lines = [
            ",".join(format_csv_field(row.get(name)) for name in header)
            for row in map(random_record, range(number))
        ]
        lines = [
            maybe_edge_case(
                line,
                line + ",x",
                line.rpartition(",")[0],
                line + ',"cut ""off',
                "",
                " ",
                lines[0],
            )
            for line in lines
        ]
        prefix = choice(["", "\N{ZERO WIDTH NO-BREAK SPACE}", "\n"])
        line_end = choice(["\n", "\r\n"])
        content = prefix + line_end.join([",".join(header), *lines])
        return {
            "file_name": f"upload {number}.csv",
            "received_at": datetime(2025, 1, 1),
            "content": content,
        }

    loans = [random_loan(number) for number in range(num_loans)]
    payments = [random_payment(number) for number in range(5 * num_loans)]
    redelivered = [
        row | {"payment_status": choice([row["payment_status"], "reversed"])}
        for row in payments[:num_loans]
    ]
    feed = redelivered + [
        random_payment(number) for number in range(5 * num_loans, 11 * num_loans)
    ]
    posted_ids = [
        *[row["disbursement_id"] for row in loans[::2]],
        *[f"PAY{number}" for number in range(0, 5 * num_loans, 2)],
        *[
            pattern.format(number)
            for number in range(0, num_loans, 3)
            for pattern in (
                "ACCRUAL_LN{}_01",
                "OD_ACCRUAL_LN{}_02",
                "CHARGEOFF_LN{}",
                "TRF{}",
            )
        ],
    ]
    feed = [
        row | {"loan_id": maybe_edge_case(row["loan_id"], row["loan_id"], None)}
        for row in feed
    ]
    valid_batch_record = record(999_999, row_index=2**62, batch_date="2026-06-01")
    weights = [
        ("intercept", 5, 0, -0.3),
        ("interest_rate", 0.15, 0.1, 0.4),
        ("monthly_payment", 400, 900, 0.2),
        ("is_partner", 0.5, 0, 0.3),
        ("region_NY", 0.3, 0.4, -0.2),
        ("region_", 0, 1, 1),
        ("shoe_size", 1, 2, 0.1),
    ]
    return {
        schemas.LOANS: loans,
        schemas.SCHEDULE: [
            random_installment(f"LN{number}", installment_no)
            for number in range(5, num_loans + 5)
            for installment_no in rng.sample([*range(1, 13), 100], k=choice([1, 2, 9]))
        ],
        schemas.PAYMENTS: with_duplicates(payments),
        schemas.LEDGER: with_duplicates(
            [
                row
                for transaction_id in posted_ids
                for row in random_ledger_entries(transaction_id)
            ]
        ),
        schemas.TRANSFERS: [random_transfer(number) for number in range(num_loans)],
        schemas.INCOMING: [
            *map(random_record, range(8 * num_loans)),
            valid_batch_record,
        ],
        schemas.UPLOADS: [
            *map(random_upload, range(25)),
            random_upload(0) | {"file_name": "empty.csv", "content": ""},
        ],
        schemas.BOARDED_LOANS: [random_loan(number) for number in range(num_loans)],
        schemas.PAYMENT_FEED: with_duplicates(feed),
        schemas.OFFERS: [
            make_offer(
                number,
                random_loan_id(),
                choice(["NPL", "ABS"]),
                maybe_edge_case(choice(["0.5", "0.8125"]), None, "1", "-0.1"),
            )
            | {
                "lag_days": maybe_edge_case(30, None, -5),
                "counterparty": maybe_edge_case(f"Buyer {number}", None),
            }
            for number in range(6 * num_loans)
        ],
        schemas.ACCOUNTS: CHART_OF_ACCOUNTS,
        schemas.SCORECARD: [
            dict(zip(schemas.SCORECARD.columns, weight)) for weight in weights
        ],
    }
