"""Tests for PII pseudonymization. All personal data defined here is synthetic."""

import ipaddress
import random
import re
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    get_executed_plan,
    generate_prose,
    uses_python_udf,
    with_conflicting_columns,
)
from tillwork.llm.feistel import FeistelCipher
from tillwork.llm.pii import pseudonymize, depseudonymize
from tillwork.llm.queries import pseudonymized_documents, read_table

KEY = "a key for the tests"
VALID_PII = {
    "Jo.Doe+news7@mail.example.com": "email",
    "josé_9@example.org": "email",
    "maria@exämple.org": "email",
    "4111111111111111": "card",
    "8171999927660000": "card",
    "9792 0200 0000 0001": "card",
    "4111 1111 1111 1111": "card",
    "5555-5555-5555-4444": "card",
    "3782 822463 10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "MT84 MALT 0110 0001 2345 MTLC AST0 01S": "iban",
    "667-01-9999": "ssn",
    "2001:db8:85a3:0:0:8a2e:370:7334": "ip_address",
    "fe80::1ff:fe23:4567:890a": "ip_address",
    "00:00:5E:00:53:AF": "mac_address",
    "00-00-5e-00-53-af": "mac_address",
    "192.0.2.55": "ip_address",
    "+1 (212) 555-0123": "phone",
    "212.555.0123": "phone",
    "+12125550123": "phone",
    "+44 20 7946 0958": "phone",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "February 29, 2024": "date",
    "29 February 2024": "date",
    "1900-01-01": "date",
    "2099/12/31": "date",
}
INVALID_PII = [
    "4111-1111-1111-1112",
    "378282246310006",
    "9111111111111111",
    "41111111111111111111111",
    "id4111111111111111",
    "0.4111111111111111",
    "GB83 WEST 1234 5698 7654 32",
    "666-12-3456",
    "123-00-4567",
    "256.1.1.1",
    "1.2.3.4.5",
    "01.2.3.4",
    "years[2000::2]",
    "2001:db8:1:2:3::4:5:6:7",
    "24-01-05-10-30-59",
    "0a:1b:2c:3d:4e:5f:6a:7b",
    "1700000000004",
    "123-456-7890",
    "2023-02-29",
    "1899-12-31",
    "0000-00-00",
    "1582-10-10",
    "June 31, 2020",
    "version 2.0 costs 1,299.00 @ home",
    "٤١١١١١١١١١١١١١١١",
]


def luhn_remainder(number):
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", number))]
    return (
        sum(sum(divmod(digit * (1 + pos % 2), 10)) for pos, digit in enumerate(digits))
        % 10
    )


def layout(text):
    return re.sub("[0-9]", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", text)))


@pytest.fixture(scope="module")
def pseudonyms(spark):
    rows = pseudonymize(
        create_documents_df(
            spark, [f"é ({value}), or {value}." for value in VALID_PII]
        ),
        KEY,
    ).collect()
    pseudonym_by_value = {}
    for (value, kind), row in zip(VALID_PII.items(), rows):
        pseudonym_by_value[value] = pseudonym = row.pseudonyms[0].value
        assert (
            row.pseudonyms == [(kind, pseudonym)] * 2
            and row.text == f"é ({pseudonym}), or {pseudonym}."
        )
    return pseudonym_by_value


def test_feistel_cipher_is_invertible_permutation_of_domain(spark):
    radices = [3, 10, 1, 7]
    domain = [list(digits) for digits in product(*map(range, radices))]
    rows = spark.createDataFrame([(digits,) for digits in domain], "digits array<int>")
    rows = rows.withColumn(
        "there", FeistelCipher(KEY).permute("test", F.col("digits"), F.lit(radices))
    )
    rows = rows.withColumn(
        "back",
        FeistelCipher(KEY, inverse=True).permute(
            "test", F.col("there"), F.lit(radices)
        ),
    )
    rows = rows.withColumn(
        "other",
        FeistelCipher("another").permute("test", F.col("digits"), F.lit(radices)),
    ).collect()
    assert sorted(row.there for row in rows) == domain == [row.back for row in rows]
    assert sum(row.there in (row.digits, row.other) for row in rows) < 10


def test_pseudonyms_differ_from_originals_and_preserve_format(pseudonyms):
    for value, pseudonym in pseudonyms.items():
        assert pseudonym != value
        assert layout(pseudonym) == layout(value) or "February" in value


def test_pseudonyms_are_valid_for_their_pii_type(pseudonyms):
    for value in (value for value, kind in VALID_PII.items() if kind == "card"):
        assert (pseudonyms[value][0], luhn_remainder(pseudonyms[value])) == (
            value[0],
            0,
        )
    for iban in (
        pseudonyms[value].replace(" ", "")
        for value, kind in VALID_PII.items()
        if kind == "iban"
    ):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    assert ipaddress.IPv4Address(pseudonyms["192.0.2.55"])
    assert ipaddress.IPv6Address(pseudonyms["fe80::1ff:fe23:4567:890a"]).is_link_local
    assert re.fullmatch(
        r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}", pseudonyms["+1 (212) 555-0123"]
    )
    assert pseudonyms["+44 20 7946 0958"].startswith("+44 ") and pseudonyms[
        "josé_9@example.org"
    ].endswith(".org")


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    def get_last_digits(value):
        return re.sub(r"\D", "", pseudonyms[value])[-10:]

    assert get_last_digits("4111111111111111") == get_last_digits("4111 1111 1111 1111")
    assert (
        get_last_digits("+1 (212) 555-0123")
        == get_last_digits("212.555.0123")
        == get_last_digits("+12125550123")
    )
    assert (
        pseudonyms["00:00:5E:00:53:AF"].lower().replace(":", "-")
        == pseudonyms["00-00-5e-00-53-af"]
    )
    formats = {
        "29.02.2024": "%d.%m.%Y",
        "02/29/2024": "%m/%d/%Y",
        "February 29, 2024": "%B %d, %Y",
    }
    parsed_dates = {
        datetime.strptime(pseudonyms[value], fmt).date()
        for value, fmt in formats.items()
    }
    assert parsed_dates == {date.fromisoformat(pseudonyms["2024-02-29"])}


def test_adjacent_text_does_not_affect_detection_or_pseudonyms(spark):
    card = "4111 1111 1111 1111"
    iban = "BE68 5390 0754 7034"
    pairs = [(str(year), card) for year in range(2015, 2030)] + [
        (card, "1227"),
        (card, "2024/01/05"),
        (card, card),
    ]
    pairs += [
        ("4322", card),
        ("+49 30 123456", card),
        ("+44 20 7946 0958", card),
        (iban, "ASAP"),
        (iban, "50 euros"),
    ]
    texts = [text for left, right in pairs for text in (left, right, f"{left} {right}")]
    actual = [
        row.text
        for row in pseudonymize(create_documents_df(spark, texts), KEY).collect()
    ]
    assert actual[2::3] == [
        f"{left} {right}" for left, right in zip(actual[::3], actual[1::3])
    ]
    assert not any(card in text or iban in text for text in actual)


def test_short_date_formats_map_to_same_date(spark):
    formats = {
        "1987-03-04": "%Y-%m-%d",
        "3/4/1987": "%m/%d/%Y",
        "4.3.1987": "%d.%m.%Y",
        "04-03-1987": "%d-%m-%Y",
    }
    formats |= {
        "Mar 4, 1987": "%b %d, %Y",
        "4 Mar 1987": "%d %b %Y",
        "March 04, 1987": "%B %d, %Y",
    }
    rows = pseudonymize(create_documents_df(spark, formats), KEY).collect()
    (parsed_date,) = {
        datetime.strptime(row.text, fmt).date()
        for row, fmt in zip(rows, formats.values())
    }
    assert parsed_date != date(1987, 3, 4)


def test_invalid_pii_and_edge_case_texts_are_unchanged(spark):
    rows = pseudonymize(
        create_documents_df(spark, INVALID_PII + EDGE_CASE_TEXTS), KEY
    ).collect()
    assert [(row.text, row.pseudonyms) for row in rows] == [
        (text, []) for text in INVALID_PII + EDGE_CASE_TEXTS
    ]


def test_pseudonymization_round_trips_including_long_texts(
    spark, far_from_utc, tmp_path
):
    texts = [
        *VALID_PII,
        " and ".join(list(VALID_PII) * 100),
        generate_prose(random.Random(5), 20_000) + " 192.0.2.55",
        "1" * 200_000,
    ]
    pseudonymize(create_documents_df(spark, texts), KEY).write.parquet(
        output_path := str(tmp_path / "hidden")
    )
    restored = collect_by_id(depseudonymize(spark.read.parquet(output_path), KEY))
    assert [restored[doc_id].text for doc_id in range(len(texts))] == texts
    assert [
        len(restored[len(VALID_PII) + offset].pseudonyms) for offset in range(3)
    ] == [100 * len(VALID_PII), 1, 0]


def test_handles_duplicates_conflicting_columns_and_empty_input(spark):
    docs_df = spark.createDataFrame(
        [(None, "192.0.2.55")] * 2, "doc_id bigint, text string"
    )
    first, second = pseudonymize(
        with_conflicting_columns(docs_df, "pseudonyms", "values"), KEY
    ).collect()
    assert first == second and (
        len(first.pseudonyms),
        first["values"],
        first["a.b"],
    ) == (1, "my values", "my a.b")
    assert not pseudonymize(create_documents_df(spark, []), KEY).collect()


def test_job_replaces_all_and_only_pii_without_python_udf_or_shuffle(spark, extract):
    result_df = pseudonymized_documents(spark, extract)
    assert not uses_python_udf(result_df) and "Exchange" not in get_executed_plan(
        result_df
    )
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\b\d{16}\b|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b"
    )
    rows_by_id = collect_by_id(result_df)
    for row in read_table(spark, extract, "documents").collect():
        pseudonymized_text = rows_by_id[row.doc_id].text
        assert pii_pattern.split(pseudonymized_text) == pii_pattern.split(row.text)
        for value in pii_pattern.findall(row.text):
            is_invalid_card = value.isdigit() and luhn_remainder(value) != 0
            assert (value in pseudonymized_text) == is_invalid_card
    assert sum(row.n_replaced for row in rows_by_id.values()) > 20
