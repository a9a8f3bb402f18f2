"""Value-level tests for column expressions. All addresses and corrupted values are synthetic."""

import sys
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallybook.functions import emails, text, values
from tallybook.functions.csv_text import BACKSLASH_DIALECT, COMMA_DIALECT, TAB_DIALECT
from tallybook.functions.months import Month
from tallybook.sources.local_rows import create_local_df
from tests.awkward_data import INVALID_AMOUNTS, INVALID_DATE_STRINGS


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each key of `expected` to its value."""

    def assert_results(expression, expected):
        input_df = create_local_df(
            spark, [(value,) for value in expected], "value string"
        )
        assert (
            dict(input_df.select("value", expression(F.col("value"))).collect())
            == expected
        )

    return assert_results


def test_scrub_replaces_special_characters_without_trimming(check):
    check(
        text.scrub,
        {
            "O'Neil": "O Neil",
            " Ann;": " Ann ",
            "a\r\nb": "a  b",
            '%\0\t\\"_': " " * 6,
            None: None,
        },
    )


def test_clean_replaces_special_characters_and_trims(check):
    check(
        text.clean,
        {
            " Ann;": "Ann",
            "a\r\nb": "a  b",
            "\xa0Bo": "Bo",
            '%\0\t\\"': "",
            "a_b@x": "a b@x",
            None: None,
        },
    )


def test_scrub_and_clean_match_python_reference_on_unicode_input(check):
    translation = str.maketrans(dict.fromkeys("\0\n\r\t'\"\\%_;", " "))
    samples = [f"{chr(code)} a{chr(code)}b{chr(code)}" for code in range(0x3100)]
    check(text.scrub, {sample: sample.translate(translation) for sample in samples})
    check(
        text.clean,
        {sample: sample.translate(translation).strip() for sample in samples},
    )


def test_whitespace_matches_python_isspace(check):
    spaces = [
        character
        for character in map(chr, range(sys.maxunicode))
        if character.isspace()
    ]
    assert sorted(text.WHITE_SPACE) == spaces
    invisible_chars = [chr(code) for code in (0x1B, 0x180E, 0x200B, 0xFEFF)]
    check(
        text.has_content,
        {
            **dict.fromkeys([*spaces, "", ";_"], False),
            **dict.fromkeys(invisible_chars, True),
        },
    )
    check(text.plain_form, {f"{space}A{space} B{space}": "a b" for space in spaces})


def test_read_amount_returns_decimal_or_null(check):
    valid_amounts = {
        "$1,200.50": "1200.50",
        " 150.5 ": "150.50",
        "-$3": "-3",
        "007": "7",
        "9" * 16: "9" * 16,
    }
    check(
        values.read_amount,
        {raw: Decimal(amount) for raw, amount in valid_amounts.items()},
    )
    check(values.read_amount, dict.fromkeys([*INVALID_AMOUNTS, None, "", " "]))


def test_read_date_returns_date_or_null(check):
    check(
        values.read_date,
        dict.fromkeys(["2025-07-04", "7/4/2025", " 07/04/2025 "], date(2025, 7, 4)),
    )
    check(
        values.read_date,
        dict.fromkeys([*INVALID_DATE_STRINGS, "2/29/2100", "0/1/2025", None, ""]),
    )


def test_read_date_supports_custom_formats(check):
    expected = {
        "4.7.2025": date(2025, 7, 4),
        "20250704": date(2025, 7, 4),
        "4x7x2025": None,
        "7/4/2025": None,
    }
    check(lambda value: values.read_date(value, ["d.M.yyyy", "yyyyMMdd"]), expected)


def test_date_format_requires_full_year_month_and_day(spark):
    with pytest.raises(ValueError, match="M/d/yy"):
        values.read_date("value", ["M/d/yy"])


def test_read_client_id_returns_integer_or_null(check):
    check(
        values.read_client_id,
        {
            " 010 ": 10,
            "9" * 18: 10**18 - 1,
            "9" * 19: None,
            "1.0E+3": None,
            "7\n": None,
        },
    )


def test_is_unparseable_flags_only_non_blank_invalid_values(check):
    expected = {
        None: False,
        "": False,
        "  ": False,
        "5": False,
        "TBD": True,
        "\t": True,
    }
    check(
        lambda value: values.is_unparseable(value, values.read_amount(value)), expected
    )


def test_email_validation_rules(check):
    def build_flags(email):
        return F.array(
            emails.is_valid_email(email),
            emails.has_bad_email_chars(email),
            emails.has_multiple_at(email),
        )

    expected = dict.fromkeys(
        ["a@x.example", "A_b-9@x", "none", ""], [True, False, False]
    )
    expected |= dict.fromkeys(
        ["a+b@x", "a b@x", "a@x\n", "\xe9@x", "a^@x"], [False, True, False]
    )
    expected |= {
        "a@@x": [False, False, True],
        "a@x,\nb@x": [False, True, True],
        None: [False, None, None],
    }
    check(build_flags, expected)


def test_extracts_email_addresses_from_free_text(check):
    check(
        emails.addresses_in,
        {"Al <A@x.example>; b@y.z/a@X.example": ["a@x.example", "b@y.z"]},
    )
    check(emails.addresses_in, {"a@b @c.d e@.f g@h.": []})


@pytest.mark.parametrize(
    ("dialect", "expected"),
    [
        (
            COMMA_DIALECT,
            {
                'a,"b,""c""\n",': ["a", 'b,"c"\n', ""],
                '12" tile,"",x': ['12" tile', "", "x"],
                "": [""],
            },
        ),
        (BACKSLASH_DIALECT, {r'"a\",b","c\\",d\e': ['a",b', "c\\", r"d\e"]}),
        (TAB_DIALECT, {'a,b\t"c\td"': ["a,b", "c\td"]}),
        (COMMA_DIALECT, {'"' + 'x"",' * 50_000 + '",y': ['x",' * 50_000, "y"]}),
    ],
)
def test_dialect_splits_records_into_fields(check, dialect, expected):
    check(dialect.fields, expected)
    check(
        dialect.field_count,
        {record: len(fields) for record, fields in expected.items()},
    )


def test_month_parsing_formatting_and_last_day():
    assert Month.parse("2024-2") == Month.parse("2024-02") == (2024, 2)
    assert (str(Month(2024, 2)), Month(2024, 2).last_day) == (
        "2024-02",
        date(2024, 2, 29),
    )
