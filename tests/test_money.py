"""Tests comparing money arithmetic with exact fractions across the full range of the decimal type."""

from decimal import Decimal
from fractions import Fraction
from random import Random

import pyarrow as pa
import pytest

from costloom.functions import money
from costloom.functions.sql import quoted
from tests.by_hand import over, round_money, multiply
from tests.support import settings


def random_amount(rng: Random, max_digits: int) -> Decimal | None:
    bound = 10 ** rng.randint(0, max_digits)
    micros = rng.choice(
        [rng.randrange(bound)] * 6 + [bound - 1, bound // 2, bound // 10, 0, None]
    )
    return None if micros is None else Decimal(f"{rng.choice([1, 1, -1]) * micros}e-6")


def evaluate(spark, rows: list[dict], *expressions: str) -> list:
    """Evaluate the last expression per row; earlier ones add helper columns. `sum_*` columns use DECIMAL(28, 6)."""
    schema = pa.schema(
        {
            name: pa.decimal128(28 if name.startswith("sum") else 18, 6)
            for name in rows[0]
        }
    )
    df = spark.createDataFrame(pa.Table.from_pylist(rows, schema)).coalesce(1)
    return (
        df.selectExpr("*", *expressions[:-1])
        .selectExpr(expressions[-1])
        .toArrow()
        .column(0)
        .to_pylist()
    )


@pytest.fixture(scope="module")
def amounts():
    rng = Random(7)
    precisions = {"a": 18, "b": 18, "c": 18, "sum_a": 28, "sum_b": 28}
    return [
        {name: random_amount(rng, precision) for name, precision in precisions.items()}
        for _ in range(5000)
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("expression", "exact"),
    [
        (money.product("a", "b"), lambda row: multiply(row["a"], row["b"])),
        (money.quotient("a", "b"), lambda row: over(row["a"], row["b"])),
        (
            money.quotient("sum_a", "sum_b"),
            lambda row: over(row["sum_a"], row["sum_b"]),
        ),
        (
            money.scaled("a", "b", "c"),
            lambda row: over(multiply(row["a"], row["b"]), row["c"]),
        ),
        (
            money.share("sum_a", "a", "b", "3"),
            lambda row: multiply(row["sum_a"], row["a"], row["b"], 3),
        ),
    ],
    ids=["product", "quotient", "quotient of sums", "scaled", "share"],
)
def test_results_are_exact_or_null(spark, amounts, ansi, expression, exact):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, amounts, expression) == [
            round_money(exact(row)) for row in amounts
        ]


@pytest.mark.parametrize("divisor", [Decimal(1), Decimal("3.28084")])
def test_sum_with_quotient_is_rounded_only_once(spark, amounts, divisor):
    def compute_exact(row):
        terms = multiply(row["a"], row["b"], row["c"]), over(row["sum_a"], row["sum_b"])
        return None if None in terms else sum(terms) / Fraction(divisor)

    mean_expr = f"{money.quotient_attos('sum_a', 'sum_b')} AS mean"
    total_expr = money.rounded_sum(money.share_attos("a", "b", "c"), "mean", divisor)
    assert evaluate(spark, amounts, mean_expr, total_expr) == [
        round_money(compute_exact(row)) for row in amounts
    ]


@pytest.mark.parametrize("divisor", [Decimal(1), Decimal("3.28084")])
def test_tiny_quotient_breaks_rounding_tie(spark, divisor):
    half = divisor / 2
    tiny = Decimal("1e-6")
    huge = Decimal("3e21")
    rows = [
        {"a": sign * half, "b": tiny, "sum_a": offset * tiny, "sum_b": huge}
        for sign in (1, -1)
        for offset in (1, 0, -1)
    ]
    mean_expr = f"{money.quotient_attos('sum_a', 'sum_b')} AS mean"
    total_expr = money.rounded_sum(money.share_attos("1", "a", "b"), "mean", divisor)
    assert evaluate(spark, rows, mean_expr, total_expr) == [
        tiny,
        tiny,
        0,
        0,
        -tiny,
        -tiny,
    ]


def test_quotient_just_below_midpoint_rounds_down(spark):
    rows = [{"a": Decimal(250_000), "b": Decimal("500000000000.000001")}]
    assert evaluate(spark, rows, money.quotient("a", "b")) == [0]


def test_share_has_no_intermediate_rounding(spark):
    rows = [{"sum_a": Decimal("1.000001"), "a": Decimal("0.5"), "b": Decimal(10)}]
    assert evaluate(spark, rows, money.share("sum_a", "a", "b")) == [
        Decimal("5.000005")
    ]


def test_price_text_uses_plain_notation_with_six_decimals(spark):
    expected = [
        "1234.500000",
        "-0.500000",
        "0.000000",
        "0.000001",
        "999999999999.999999",
        None,
    ]
    rows = [{"a": text and Decimal(text)} for text in expected]
    assert evaluate(spark, rows, money.price_text("a")) == expected


@pytest.mark.parametrize(
    "text", ["it's", "back\\slash", "${spark.app.name}", "不良率", "%_", ""]
)
def test_quoted_literal_round_trips_through_spark(spark, text):
    assert spark.range(1).selectExpr(quoted(text)).first()[0] == text
