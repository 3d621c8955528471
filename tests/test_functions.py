"""Tests for the SQL expression builders."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest

from tests.helpers import create_df
from tillhouse.functions import (
    contains_word,
    literal,
    money_mean,
    money_share,
    money_sum,
    one_of,
    percentage,
    ratio,
    title_case,
)


def evaluate(spark, expression: str):
    return spark.sql(f"SELECT {expression}").first()[0]


@pytest.mark.parametrize(
    "value",
    [
        None,
        True,
        -3,
        Decimal("1.50"),
        "it's a \\ \n {x} %",
        date(2025, 3, 9),
        datetime(2025, 3, 9, 2, 30, 0, 7),
    ],
)
def test_literal_round_trip(spark, value):
    assert evaluate(spark, literal(value)) == value


def test_one_of_returns_false_for_empty_list(spark):
    assert evaluate(spark, one_of("1", [])) is False


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("  x-ray MK.ii ", "X-Ray Mk.Ii"),
        ("O'NEIL", "O'neil"),
        ("\téLODIE DU", "\tÉlodie du"),
        ("2in1 (new)", "2in1 (New)"),
        ("", ""),
        (None, None),
    ],
)
def test_title_case(spark, text, expected):
    assert evaluate(spark, title_case(literal(text))) == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("half-BROKEN", True),
        ("un_broken", True),
        ("unbroken broken2", False),
        ("ébroken", False),
        ("\U0001d400broken", False),
        (f"{'fine ' * 8000}broken", True),
    ],
    ids=[
        "hyphen",
        "underscore",
        "inside",
        "accent",
        "astral letter",
        "end of a long text",
    ],
)
def test_contains_word(spark, text, expected):
    assert evaluate(spark, contains_word(literal(text), "broken")) is expected


def test_ratios_round_exact_halves_away_from_zero(spark):
    assert evaluate(spark, percentage("23", "160")) == Decimal("14.38")
    assert evaluate(spark, ratio("-1", "8")) == Decimal("-0.13")
    assert evaluate(spark, ratio("4999999999", "1000000000000")) == 0
    assert evaluate(spark, ratio("1", "0")) is None


def test_money_share_is_exact_for_small_and_large_amounts(spark):
    rng = Random(1)
    cents = [
        (rng.randint(-500, 500), rng.choice([8, 160, 4000, 7, 20_000]))
        for _ in range(500)
    ]
    cents += [(10**17, 3 * 10**16), (5, 0), (5, -1)]
    parts, totals = (
        [Decimal(value).scaleb(-2) for value in values] for values in zip(*cents)
    )
    amounts_df = create_df(spark, part=parts, whole=totals)
    for part, total, share in amounts_df.selectExpr(
        "*", money_share("part", "whole")
    ).collect():
        assert share == (
            (100 * part / total).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if total > 0
            else 0
        )


def test_money_aggregates_preserve_precision_and_ignore_nulls(spark):
    amounts_df = create_df(
        spark, amount=[Decimal("9999999999999999.98"), Decimal("-0.01"), None]
    )
    total, average = amounts_df.selectExpr(
        money_sum("amount"), money_mean("amount")
    ).first()
    assert (total, average) == (
        Decimal("9999999999999999.97"),
        Decimal("4999999999999999.99"),
    )
    assert amounts_df.filter("amount IS NULL").selectExpr(
        money_sum("amount"), money_mean("amount")
    ).first() == (None, None)
