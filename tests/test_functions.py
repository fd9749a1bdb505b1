"""Tests for column expressions, with hand-computed expected values. Names and addresses are synthetic."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillwork.functions import dates, logic, money, text
from tillwork.functions.random import random_choice, uniform
from tillwork.operators.customers import churn_level, group_size


@pytest.fixture
def applied(spark):
    """Return a helper that applies a column function to literal values and maps each input to its result."""

    def evaluate(column_fn, values, data_type="string"):
        results = (
            spark.range(1)
            .select(*(column_fn(F.lit(value).cast(data_type)) for value in values))
            .first()
        )
        return dict(zip(values, results, strict=True))

    return evaluate


def test_dollars_rounds_half_away_from_zero(applied):
    expected = {
        "1234.125": "$1,234.13",
        "-5.5": "$-5.50",
        "-0.001": "$0.00",
        "-1234567.005": "$-1,234,567.01",
        None: None,
    }
    assert applied(money.dollars, expected, "decimal(20,3)") == expected


def test_dollar_formatting_round_trips(applied):
    expected = {
        value: Decimal(value) for value in ("0.00", "-1234.50", "999999999999999999.99")
    }
    assert (
        applied(
            lambda amount: money.parse_dollars(money.dollars(amount)),
            expected,
            money.TOTAL,
        )
        == expected
    )


def test_mean_rounds_half_away_from_zero(spark):
    amounts = spark.createDataFrame(
        [(Decimal("1.00"),), (Decimal("1.01"),), (None,)], "amount decimal(10,2)"
    )
    means = amounts.agg(money.mean("amount"), money.mean(-F.col("amount")))
    assert means.first() == (Decimal("1.01"), Decimal("-1.01"))


def test_percentage_is_null_for_zero_or_null_denominator(applied):
    expected = {0: None, None: None, 800: Decimal("0.13"), -3: Decimal("-33.33")}
    assert (
        applied(
            lambda denominator: money.percentage(F.lit(1), denominator),
            expected,
            "bigint",
        )
        == expected
    )


def test_top_group_size_is_exact(applied):
    expected = {0: 0, 1: 1, 20: 3, 21: 4}
    assert (
        applied(lambda population: group_size(population, 15), expected, "bigint")
        == expected
    )
    assert applied(lambda population: group_size(population, 7), [100], "bigint") == {
        100: 7
    }


def test_churn_level_thresholds_are_exclusive(applied):
    expected = {None: None, -1: "Active", 30: "Active", 31: "Low Risk"}
    expected |= {60: "Low Risk", 61: "Medium Risk", 90: "Medium Risk", 91: "High Risk"}
    assert applied(churn_level, expected, "int") == expected


def test_only_two_word_ascii_names_are_title_cased(applied):
    expected = {"ANA RUIZ": "Ana Ruiz", "bo McKel": "Bo Mckel", None: None}
    expected |= {
        name: name
        for name in ("ana de sol", " al bo", "al  bo", "éva nagy", "jo ann\n", "")
    }
    assert applied(text.proper_name, expected) == expected


def test_only_leading_ascii_letter_is_capitalized(applied):
    expected = {
        "rake XL": "Rake XL",
        "z": "Z",
        "élan": "élan",
        " rake": " rake",
        "3 pans": "3 pans",
        "": "",
    }
    assert applied(text.capitalized, expected) == expected


def test_email_requires_dot_after_at_sign(applied):
    expected = {
        "a@b.c": True,
        "@.": True,
        "a@b\n.c": True,
        "a.b@c": False,
        "": False,
        None: None,
    }
    assert applied(text.looks_like_email, expected) == expected


def test_dates_parse_strictly(applied):
    invalid_dates = [
        "2023-02-29",
        "2024-6-3",
        "2024-06-09 ",
        "2024-06-09\n",
        "2024-06-12T08:00",
        "0000-01-01",
        "",
        None,
    ]
    expected = {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_dates)
    assert applied(text.parse_date, expected) == expected


def test_decimals_parse_strictly_without_double_rounding(applied):
    expected = {
        "007.5": Decimal("7.50"),
        "-0.005": Decimal("-0.01"),
        "1.00" + "4" + "9" * 50: Decimal("1.00"),
    }
    expected |= dict.fromkeys(
        ["99999999.995", "9" * 60, "1e3", "7.", ".5", "+1", " 4", "4\n", "1,5", "٤", ""]
    )
    assert (
        applied(lambda number: text.parse_decimal(number, money.MONEY), expected)
        == expected
    )


@pytest.mark.usefixtures("far_from_utc")
def test_utc_date_ignores_session_time_zone(applied):
    expected = {
        datetime(2024, 7, 1, 23, 59, 59, 999_999, tzinfo=UTC): date(2024, 7, 1),
        datetime(2024, 7, 2, tzinfo=UTC): date(2024, 7, 2),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC): date(1969, 12, 31),
    }
    assert applied(dates.utc_date, expected, "timestamp") == expected


def test_unknown_labels_sort_first(applied):
    expected = {"High": 1, "Low": 2, "low": 0, "High,Low": 0, "": 0, None: 0}
    assert (
        applied(lambda label: logic.label_sort_key(label, ["High", "Low"]), expected)
        == expected
    )


def test_random_samples_are_uniform_and_uncorrelated(spark):
    samples = spark.range(30_000).select(
        uniform(1, "a", "id").alias("a"),
        random_choice(range(2, 8, 2), 1, "b", "id").alias("b"),
    )
    assert samples.agg(F.avg("a")).first()[0] == pytest.approx(0.5, abs=0.01)
    assert samples.corr("a", "b") == pytest.approx(0, abs=0.02)
    assert dict(samples.groupBy("b").count().collect()) == pytest.approx(
        {2: 10_000, 4: 10_000, 6: 10_000}, rel=0.05
    )
