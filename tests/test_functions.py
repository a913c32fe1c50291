"""Test column functions against Python's decimal and csv modules, using synthetic edge cases."""

import csv
import itertools
import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, when

from loanloom.functions import csv_lines, dates, labels, money, text


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def test_is_blank_matches_only_null_empty_or_unicode_whitespace(spark):
    blank = [None, "", *text.WHITE_SPACE, text.WHITE_SPACE]
    non_blank = [" x ", "\N{ZERO WIDTH SPACE}", "\x1f", "\N{ZERO WIDTH NO-BREAK SPACE}"]
    assert evaluate(spark, text.is_blank, blank + non_blank) == [True] * len(blank) + [
        False
    ] * len(non_blank)


def test_to_decimal_trims_unicode_whitespace(spark):
    padded = [f"{space}1.5{space}" for space in text.WHITE_SPACE]
    assert set(
        evaluate(spark, lambda col: text.to_decimal(col, money.MONEY), padded)
    ) == {Decimal("1.50")}


def test_numeric_string_checks_match_exact_decimal_comparisons(spark):
    values = [
        "".join(chars)
        for size in range(5)
        for chars in itertools.product("03.e+- d", repeat=size)
    ]
    values += [
        "0.36",
        "36e-2",
        "+.360",
        "0.36" + "0" * 60 + "1",
        "0.35" + "9" * 60,
        "3" + "6" + "0" * 400 + "1e-403",
    ]
    values += [
        "1e-400",
        "-1e-400",
        "1e400",
        "0e400",
        "NaN",
        "Infinity",
        "0x1p3",
        "1f",
        "1_000",
        "１２",
        "1,5",
        "1\n2",
    ]
    limit = Decimal("0.36")

    def check_bounds(col):
        return when(
            text.is_number(col), array(text.is_positive(col), text.exceeds(col, limit))
        )

    def compute_expected(value):
        if re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", value.strip()
        ):
            return [Decimal(value) > 0, Decimal(value) > limit]
        return None

    assert dict(zip(values, evaluate(spark, check_bounds, values))) == {
        value: compute_expected(value) for value in values
    }


@pytest.mark.parametrize(
    ("convert", "cases"),
    [
        (
            lambda col: text.to_decimal(col, money.MONEY),
            {
                "1.005": Decimal("1.01"),
                "-.005": Decimal("-0.01"),
                "1.004" + "9" * 60: Decimal("1.00"),
                "1.25e4": Decimal("12500.00"),
                "9999999999999.994": Decimal("9999999999999.99"),
                "9999999999999.995": None,
                "0e100": Decimal(0),
                "1e-999999999": Decimal(0),
                "1e999999999": None,
                "7500d": None,
            },
        ),
        (
            text.to_int,
            {
                " +12 ": 12,
                "0" * 50 + "7": 7,
                "-2147483648": -(2**31),
                "2147483648": None,
                "12.0": None,
            },
        ),
        (
            text.to_date,
            {
                " 2024-02-29": date(2024, 2, 29),
                **dict.fromkeys(("2025-02-29", "2025-2-3", "2025-02", "0000-01-01")),
            },
        ),
    ],
    ids=["decimal", "int", "date"],
)
def test_conversions_return_null_for_malformed_or_out_of_range_values(
    spark, convert, cases
):
    assert dict(zip(cases, evaluate(spark, convert, cases))) == cases


def test_quotients_are_rounded_once_and_half_away_from_zero(spark):
    rng = random.Random(1)
    pairs = [
        (Decimal(rng.randint(-(10**6), 10**6)) / 100, rng.choice([2, -4, 8, 12, 365]))
        for _ in range(500)
    ]
    # Just below a rounding tie, where double rounding would incorrectly round up.
    pairs.append((Decimal(5 * 10**15) - Decimal("0.01"), 10**18))
    df = spark.createDataFrame(
        [*pairs, (Decimal(1), 0)], "top decimal(25,2), bottom bigint"
    )
    with localcontext(prec=60):
        expected = [
            (dividend / divisor).quantize(Decimal("0.01"), ROUND_HALF_UP)
            for dividend, divisor in pairs
        ]
    assert expected[-1] == 0
    assert [
        row[0] for row in df.select(money.rounded_quotient(df.top, df.bottom)).collect()
    ] == [*expected, None]


def test_divide_amount_is_exact_up_to_max_int_divisor(spark):
    max_int = 2**31 - 1
    pairs = [
        (Decimal("0.05"), 2),
        (Decimal("-0.05"), 2),
        (Decimal("9999999999999.99"), 7),
        (Decimal(1), -8),
    ]
    pairs += [
        (Decimal(max_int) / 200 + offset * Decimal("1e-9"), max_int)
        for offset in (-1, 0, 1)
    ]
    df = spark.createDataFrame(pairs, "amount decimal(27,9), parts int")
    expected = [
        (amount / divisor).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for amount, divisor in pairs
    ]
    assert [
        row[0] for row in df.select(money.divide_amount(df.amount, df.parts)).collect()
    ] == expected


def test_line_parsing_matches_csv_module(spark):
    lines = [
        "".join(chars)
        for size in range(1, 7)
        for chars in itertools.product('a," ', repeat=size)
    ]
    lines.append('"' + 'long ""cell"", ' * 20_000 + '",\\')
    csv.field_size_limit(10**6)

    def compute_expected(line):
        first_row, *remaining_rows = csv.reader([line, "next line"])
        return first_row if remaining_rows else None

    parsed = evaluate(
        spark,
        lambda line: when(~csv_lines.has_unclosed_quote(line), csv_lines.cells(line)),
        lines,
    )
    assert dict(zip(lines, parsed)) == {line: compute_expected(line) for line in lines}


def test_bands_include_their_upper_bound(spark):
    bands = evaluate(
        spark,
        lambda v: labels.band(v, ((30, "a"), (60, "b")), "c"),
        [-1, 30, 31, 60, 61, None],
        "int",
    )
    assert bands == ["a", "a", "b", "b", "c", None]


def test_zero_pad_does_not_truncate(spark):
    assert evaluate(
        spark, lambda _: labels.zero_pad("value", 2), [7, 42, 120], "int"
    ) == ["07", "42", "120"]


def test_month_label(spark):
    assert evaluate(spark, dates.month_label, [date(2025, 12, 31), None], "date") == [
        "2025-12",
        None,
    ]
