"""Tests for format-preserving PII pseudonymisation. All keys, addresses and numbers are synthetic."""

import ipaddress
import re
from datetime import date, datetime

import pytest

from martwright.llm.pii import pseudonymise, depseudonymise
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
)
from tests.support import make_df, collect_row_counts

KEY = "made-up key"
PII_SAMPLES = {
    "email": [
        "Jo.Doe+7@mail.example.com",
        "jo.doe+7@MAIL.example.com",
        "a@example.org",
        "josé@example.org",
    ],
    "iban": [
        "GB82 WEST 1234 5698 7654 32",
        "GB82WEST12345698765432",
        "DE89370400440532013000",
    ],
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "4111-1111-1111-1111",
        "3782 822463 10005",
    ],
    "ssn": ["078-05-1120"],
    "ip_address": ["192.0.2.17", "203.0.113.255"],
    "phone": [
        "+1 (212) 555-0142",
        "212-555-0142",
        "+12125550142",
        "+44 20 7946 0958",
        "+442079460958",
    ],
    "date": ["2021-03-05", "05.03.2021", "03/05/2021", "March 5, 2021", "5 March 2021"],
}
NON_PII_SAMPLES = (
    "4111111111111112 GB83WEST12345698765432 666-05-1120 192.0.2.256 1.2.3.4.5 2021-02-30 version 4.0. "
    "@name 12345 x4111111111111111 0.4111111111111111 +123 e3b3ed3cc8548923d6 "
    "rows[1::2] 2021:12:30 fe80:: 2001:db8::1::2 12:30:45 Feb 30th, 2021 1.2021.03.05.7 7-2021-03-05-9 1/03/05/2021"
)
# Maps each text template to the PII values that fill its placeholders.
PII_BY_TEMPLATE = {
    "{} 2021": ["BE68 5390 0754 7034"],
    "{} BANK {} 12": ["BE68 5390 0754 7034", "ES91 2100 0418 4502 0005 1332"],
    "to {}.": ["MT84 MALT 0110 0001 2345 MTLC AST0 01S"],
    "{}/12/25": ["4111111111111111"],
    "{}/{}": ["212-555-0142", "212-555-0143"],
    "{}-{} or {}-{}": ["2021-03-05", "2021-04-06", "03/05/2021", "04/06/2021"],
    "scan-{}.pdf log_{}T10:00": ["2021-03-05", "2021.04.06"],
    "'{}' <{}>": ["sean.o'neil@example.org", "ann@bücher.example"],
    "[{}]:80 {}: {}/48": [
        "2001:db8:85a3::8a2e:370:7334",
        "FE80::1FF:FE23:4567:890A",
        "2001:db8:12::",
    ],
    "{}; {}; {}; {}": [
        "Nov. 21st, 2021",
        "05-DEC-2021",
        "3rd of march 2021",
        "12-25-2021",
    ],
}


@pytest.fixture(scope="module")
def originals(spark):
    rows = [
        (kind, value, f"é😀 {value}, then ({value}).")
        for kind in PII_SAMPLES
        for value in PII_SAMPLES[kind]
    ]
    return make_df(spark, "kind string, value string, text string", rows)


@pytest.fixture(scope="module")
def pseudonyms(originals):
    pseudonym_by_value = {}
    for row in pseudonymise(originals, KEY).collect():
        first, second = (
            row.text[span.start : span.end] for span in row.pii if span.kind == row.kind
        )
        assert (
            first == second != row.value and row.text == f"é😀 {first}, then ({first})."
        )
        pseudonym_by_value[row.value] = first
    return pseudonym_by_value


def test_pseudonyms_preserve_format(pseudonyms):
    def to_format_mask(text):
        return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))

    assert all(
        to_format_mask(value) == to_format_mask(pseudonym)
        for value, pseudonym in pseudonyms.items()
        if "March" not in value
    )


def test_pseudonyms_pass_checksum_and_range_validation(pseudonyms):
    for card in PII_SAMPLES["card"]:
        digits = [int(char) for char in reversed(pseudonyms[card]) if char.isdigit()]
        assert (
            sum(digits[::2])
            + sum(2 * digit - 9 * (digit > 4) for digit in digits[1::2])
        ) % 10 == 0
    for iban in PII_SAMPLES["iban"]:
        account = pseudonyms[iban].replace(" ", "")
        assert (
            int("".join(str(int(char, 36)) for char in account[4:] + account[:4])) % 97
            == 1
        )
    assert all(
        int(octet) < 256
        for address in PII_SAMPLES["ip_address"]
        for octet in pseudonyms[address].split(".")
    )


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    for variants in (
        PII_SAMPLES["email"][:2],
        PII_SAMPLES["iban"][:2],
        PII_SAMPLES["card"][:3],
        PII_SAMPLES["phone"][3:],
    ):
        assert (
            len({re.sub(r"[ \-]", "", pseudonyms[value].lower()) for value in variants})
            == 1
        )
    assert (
        len(
            {
                re.sub(r"\D", "", pseudonyms[value])[-10:]
                for value in PII_SAMPLES["phone"][:3]
            }
        )
        == 1
    )
    date_formats = zip(
        PII_SAMPLES["date"],
        ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%B %d, %Y", "%d %B %Y"],
    )
    assert (
        len(
            {
                datetime.strptime(pseudonyms[value], date_format)
                for value, date_format in date_formats
            }
        )
        == 1
    )


def test_depseudonymise_requires_matching_key(originals):
    pseudonymised_df = pseudonymise(originals, KEY)
    assert collect_row_counts(
        depseudonymise(pseudonymised_df, KEY), "text"
    ) == collect_row_counts(originals, "text")
    assert not collect_row_counts(
        depseudonymise(pseudonymised_df, "another key"), "text"
    ) & collect_row_counts(originals, "text")
    assert "Exchange" not in get_physical_plan(pseudonymised_df)


def test_distinct_values_have_distinct_pseudonyms(spark):
    addresses = [".".join(f"{i:04}") for i in range(10_000)]
    days = [date.fromordinal(730_000 + i).isoformat() for i in range(1000)]
    actual = (
        pseudonymise(
            make_df(spark, "text string", [(" ".join(addresses + days),)]), KEY
        )
        .first()
        .text.split()
    )
    assert (
        sorted(actual[:10_000]) == addresses
        and len(set(map(date.fromisoformat, actual[10_000:]))) == 1000
    )
    assert not any(
        original == pseudonym for original, pseudonym in zip(addresses + days, actual)
    )


def test_pseudonymises_adjacent_values_at_end_of_long_text(spark, pseudonyms):
    values = [
        value
        for kind in ("phone", "card", "email", "ip_address", "date", "ssn")
        for value in PII_SAMPLES[kind]
    ]
    prefix = generate_text(1, 50_000)
    row = pseudonymise(
        make_df(spark, "body string, pii int", [(" ".join([prefix, *values]), 1)]),
        KEY,
        "body",
    ).first()
    assert row.body == " ".join([prefix, *map(pseudonyms.get, values)])
    assert [row.body[span.start : span.end] for span in row.pii] == list(
        map(pseudonyms.get, values)
    )


def test_detects_pii_adjacent_to_numbers_and_punctuation(spark):
    rows = [
        (template, template.format(*values))
        for template, values in PII_BY_TEMPLATE.items()
    ]
    docs_df = make_df(spark, "template string, text string", rows)
    pseudonymised_df = pseudonymise(docs_df, KEY)
    for row in pseudonymised_df.collect():
        replacements, values = [
            row.text[span.start : span.end] for span in row.pii
        ], PII_BY_TEMPLATE[row.template]
        assert (
            len(replacements) == len(values)
            and not set(replacements) & set(values)
            and row.text == row.template.format(*replacements)
        )
    assert collect_row_counts(
        depseudonymise(pseudonymised_df, KEY), "text"
    ) == collect_row_counts(docs_df, "text")


def test_ipv6_pseudonyms_are_consistent_across_abbreviations(spark):
    text = "2001:db8::370:7334 2001:0DB8:0000:0000:0000:0000:0370:7334 2001:db8:0:0:0:0:370:7334"
    pseudonymised_text = (
        pseudonymise(make_df(spark, "text string", [(text,)]), KEY).first().text
    )
    (address,) = set(map(ipaddress.ip_address, pseudonymised_text.split()))
    assert address != ipaddress.ip_address(text.split()[0]) and len(
        pseudonymised_text
    ) == len(text)


def test_numeric_dates_preserve_width_and_day_month_order(spark):
    days = [date.fromordinal(date(2020, 1, 1).toordinal() + i) for i in range(366)]
    text = " ".join(
        f"{day:%d/%m/%Y %m-%d-%Y} {day.day}.{day.month}.{day.year}" for day in days
    )
    pseudonymised_df = pseudonymise(make_df(spark, "text string", [(text,)]), KEY)
    pairs = list(zip(text.split(), pseudonymised_df.first().text.split(), strict=True))
    assert all(
        original != pseudonym and len(original) == len(pseudonym)
        for original, pseudonym in pairs
    )
    assert depseudonymise(pseudonymised_df, KEY).first().text == text


def test_input_without_pii_is_unchanged_and_empty_key_is_rejected(spark):
    docs_df = create_documents_df(
        spark, [*make_edge_case_rows(), (50, NON_PII_SAMPLES)]
    )
    pseudonymised_df = pseudonymise(docs_df, KEY)
    assert collect_row_counts(
        pseudonymised_df.filter("size(pii) = 0").drop("pii")
    ) == collect_row_counts(docs_df)
    assert pseudonymise(create_documents_df(spark, []), KEY).isEmpty()
    with pytest.raises(ValueError, match="key"):
        pseudonymise(docs_df, "")
