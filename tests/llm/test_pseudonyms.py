# All PII in this file is synthetic test data.
import re
from datetime import date, datetime

import pytest

from tallybook.llm import queries
from tallybook.llm.feistel import FeistelPermutation
from tallybook.llm.pseudonyms import DATE_ORDINALS, pseudonymize, replace_pii, restore
from tests.llm.corpus import collect_multiset, documents, make_edge_case_rows

KEY = b"test key"
PII_SAMPLES = {
    "email": ["Zoé.Lee+7@mail.example.com"],
    "iban": ["GB82WEST12345698765432", "GB82 WEST 1234 5698 7654 32"],
    "card": ["4111111111111111", "4111-1111-1111-1111", "3782 822463 10005"],
    "ssn": ["123-45-6789"],
    "date": ["2024-02-29", "02/29/2024", "29.02.2024"],
    "ip": ["192.0.2.14"],
    "phone": ["+1 (202) 555-0142", "202-555-0142", "+12025550142", "+44 20 7946 0958"],
}


def pseudonym(value, key=KEY):
    return replace_pii(value, FeistelPermutation(key))[0]


@pytest.mark.parametrize("count", [2, 3, 10, 64, 1000])
def test_feistel_permutation_is_invertible_with_no_fixed_points(count):
    permuted = [
        FeistelPermutation(KEY).number(value, count, "a") for value in range(count)
    ]
    assert sorted(permuted) == list(range(count)) and all(
        new != old for old, new in enumerate(permuted)
    )
    assert [
        FeistelPermutation(KEY, -1).number(value, count, "a") for value in permuted
    ] == list(range(count))


@pytest.mark.parametrize(
    "kind, value",
    [(kind, value) for kind, values in PII_SAMPLES.items() for value in values],
)
def test_pseudonyms_are_valid_and_format_preserving(kind, value):
    text, seen = f"see {value}.", set()
    for key in (str(i).encode() for i in range(100)):
        masked, spans = replace_pii(text, FeistelPermutation(key))
        assert spans == [(kind, 4, 4 + len(value))] and masked != text
        assert re.sub(r"[^\W\d]", "a", re.sub(r"\d", "0", masked)) == re.sub(
            r"[^\W\d]", "a", re.sub(r"\d", "0", text)
        )
        assert replace_pii(masked, FeistelPermutation(key, -1)) == (text, spans)
        seen.add(masked)
    assert len(seen) > 95


def test_pseudonyms_are_consistent_across_formats():
    def get_pseudonym_digits(values):
        return {re.sub(r"\D", "", pseudonym(value))[-10:] for value in values}

    assert (
        len(get_pseudonym_digits(PII_SAMPLES["card"][:2]))
        == len(get_pseudonym_digits(PII_SAMPLES["phone"][:3]))
        == len(get_pseudonym_digits(PII_SAMPLES["iban"]))
        == 1
    )
    formats = ["%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y"]
    assert (
        len(
            {
                datetime.strptime(pseudonym(value), fmt)
                for value, fmt in zip(PII_SAMPLES["date"], formats)
            }
        )
        == 1
    )


def test_invalid_values_are_unchanged():
    text = "4111111111111112 2023-02-29 666-45-6789 300.1.1.1 1.2.3.4.5 GB83WEST12345698765432 v2.0 12345 a@b +5 2024"
    assert replace_pii(text, FeistelPermutation(KEY)) == (text, [])


def test_pseudonymization_round_trips_on_sample_data(spark, sample_dir):
    def collect_pii(df):
        pii_pattern = r"\S+@\S+|\b\d{16}\b|\d+(?:\.\d+){3}|\(\d{3}\) \d{3}-\d{4}"
        return {
            value for row in df.collect() for value in re.findall(pii_pattern, row.text)
        }

    def fails_luhn(value):
        return (
            value.isdigit()
            and sum(
                map(int, value[1::2] + "".join(str(2 * int(d)) for d in value[::2]))
            )
            % 10
            > 0
        )

    docs = queries.read_table(spark, sample_dir, "documents").select("doc_id", "text")
    masked = queries.pseudonymized_documents(spark, sample_dir)
    before = collect_pii(docs)
    after = collect_pii(masked)
    assert len(after) == len(before) > 0 and after & before == set(
        filter(fails_luhn, before)
    )
    assert collect_multiset(
        restore(masked, queries.PUBLIC_KEY.encode()).select("doc_id", "text")
    ) == collect_multiset(docs)


def test_handles_edge_case_rows(spark):
    def make_rows(card):
        return make_edge_case_rows() + [(8, "1 " * 100_000 + "or " + card), (9, card)]

    docs = documents(spark, make_rows(PII_SAMPLES["card"][0]), clashing=True)
    masked_card = pseudonym(PII_SAMPLES["card"][0])
    assert collect_multiset(
        pseudonymize(docs, KEY).drop("replaced")
    ) == collect_multiset(documents(spark, make_rows(masked_card), clashing=True))
    assert pseudonymize(documents(spark, []), KEY).collect() == []


@pytest.mark.parametrize(
    "before, value, after",
    [
        ("ref 2024 ", "4111 1111 1111 1111", " ok"),
        ("IBAN ", "BE68 5390 0754 7034", " FROM ME"),
        ("to ", "MT84 MALT 0110 0001 2345 MTLC AST0 01S", "."),
        ("born ", "25/12/1980", ""),
        ("born ", "1980/12/25", ""),
        ("on ", "March 5, 1980", ", at noon"),
        ("on ", "5 March 1980", ""),
    ],
)
def test_detects_pii_regardless_of_context(before, value, after):
    text, spans = replace_pii(before + value + after, FeistelPermutation(KEY))
    assert [span[1:] for span in spans] == [(len(before), len(before + value))]
    assert text.startswith(before) and text.endswith(after) and value not in text


def test_date_pseudonyms_are_consistent_across_numeric_and_text_formats():
    formats = [
        "{0:%Y-%m-%d}",
        "{0:%Y/%m/%d}",
        "{0:%m/%d/%Y}",
        "{0:%B} {0.day}, {0.year}",
        "{0.day} {0:%B %Y}",
    ]
    for day in map(date.fromordinal, DATE_ORDINALS[::97]):
        text = "; ".join([*formats, "{0:%d/%m/%Y}"]).format(day)
        masked, spans = replace_pii(text, FeistelPermutation(KEY))
        assert len(spans) == 6 and masked.startswith(
            "; ".join(formats).format(date.fromisoformat(masked[:10]))
        )
        assert replace_pii(masked, FeistelPermutation(KEY, step=-1))[0] == text
