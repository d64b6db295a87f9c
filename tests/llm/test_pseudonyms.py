"""Test that pseudonyms are format-preserving, valid, consistent and reversible. All PII here is synthetic."""

import ipaddress
import re
from datetime import datetime
from itertools import product

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallymill.llm import reports
from tallymill.llm.feistel import permute
from tallymill.llm.pseudonyms import pseudonymize
from tests.llm.corpus import create_documents_df, uses_python_udf
from tests.support import assert_same_rows, collect_rows

KEY = "made-up key"
VALID_PII_VALUES = {
    "card": ["4111111111111111", "4111-1111-1111-1111", "3782 822463 10005"],
    "iban": [
        "GB82WEST12345698765432",
        "GB82 WEST 1234 5698 7654 32",
        "BE68 5390 0754 7034",
        "NO9386011117947",
    ],
    "ssn": ["078-05-1120", "899-99-9999", "667-01-0001"],
    "phone": ["+1 (202) 555-0143", "202-555-0143", "+44 20 7946 0958"],
    "ip": ["192.0.2.17", "255.255.10.99"],
    "email": ["jo.doe7@example.com", "JO.DOE7@Example.com", "Renée+x@mail.example.org"],
    "date": [
        "2020-02-29",
        "02/29/2020",
        "29.02.2020",
        "February 29, 2020",
        "29 February 2020",
    ],
}
INVALID_PII_TEXT = "4111111111111112, 666-12-3456, 123-00-4567, 256.1.1.1, 1.2.3.4.5, 2021-02-29, 1850-01-01, x4111111111111111"


def run_pseudonymize(spark, texts, key=KEY, reverse=False) -> list[tuple]:
    return collect_rows(
        pseudonymize(
            create_documents_df(spark, enumerate(texts)), key, reverse=reverse
        ).select("text", "replaced")
    )


def extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def passes_luhn(value: str) -> bool:
    terms = [
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(extract_digits(value)[::-1])
    ]
    return sum(sum(divmod(term, 10)) for term in terms) % 10 == 0


def passes_mod_97(value: str) -> bool:
    normalized = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in normalized[4:] + normalized[:4]))
        % 97
        == 1
    )


def test_feistel_network_permutes_full_domain_reversibly(spark):
    domain = [list(symbols) for symbols in product(range(3), range(10), range(7))]
    radices = F.lit([3, 10, 7])
    permuted_col = permute(F.col("symbols"), radices, key=KEY)
    restored_col = permute(permuted_col, radices, key=KEY, reverse=True)
    permuted, restored = zip(
        *collect_rows(
            spark.createDataFrame(zip(domain), "symbols array<int>").select(
                permuted_col, restored_col
            )
        )
    )
    assert sorted(permuted) == list(restored) == domain
    assert sum(old == new for old, new in zip(domain, permuted)) < 8


def test_pseudonyms_are_valid_and_consistent_across_formats(spark):
    originals = [
        (pii_type, value)
        for pii_type, values in VALID_PII_VALUES.items()
        for value in values
    ]
    pseudonyms = {pii_type: [] for pii_type in VALID_PII_VALUES}
    for (pii_type, value), (pseudonym, replaced_types) in zip(
        originals, run_pseudonymize(spark, [value for _, value in originals])
    ):
        assert replaced_types == [pii_type] and pseudonym != value
        assert pii_type == "date" or re.sub(r"\w", "x", pseudonym) == re.sub(
            r"\w", "x", value
        )
        pseudonyms[pii_type].append(pseudonym)

    assert all(map(passes_luhn, pseudonyms["card"])) and extract_digits(
        pseudonyms["card"][0]
    ) == extract_digits(pseudonyms["card"][1])
    assert all(map(passes_mod_97, pseudonyms["iban"])) and pseudonyms["iban"][
        0
    ] == pseudonyms["iban"][1].replace(" ", "")
    assert all(
        re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", value)
        for value in pseudonyms["ssn"]
    )
    assert extract_digits(pseudonyms["phone"][0]) == "1" + extract_digits(
        pseudonyms["phone"][1]
    )
    assert all(map(ipaddress.ip_address, pseudonyms["ip"]))
    assert (
        pseudonyms["email"][0]
        == pseudonyms["email"][1].lower()
        != pseudonyms["email"][1]
    )
    date_formats = ["%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y", "%B %d, %Y", "%d %B %Y"]
    assert (
        len(
            {datetime.strptime(*pair) for pair in zip(pseudonyms["date"], date_formats)}
        )
        == 1
    )


def test_reversal_requires_the_same_key(spark):
    text = (
        "😀 ("
        + ") and, ".join(
            value for values in VALID_PII_VALUES.values() for value in values
        )
        + ". At 2020-01-01T10:00!"
    )
    ((pseudonymized, replaced_types),) = run_pseudonymize(spark, [text])
    assert len(replaced_types) == sum(map(len, VALID_PII_VALUES.values())) + 1
    assert run_pseudonymize(spark, [pseudonymized], reverse=True) == [
        (text, replaced_types)
    ]
    assert run_pseudonymize(spark, [pseudonymized], "another key", reverse=True)[0][
        0
    ] not in (text, pseudonymized)


def test_iban_match_stops_at_expected_length_and_requires_valid_check_digits(spark):
    (pseudonymized, replaced_types), invalid_result = run_pseudonymize(
        spark, ["BE68 5390 0754 7034 BIC 1234", "BE69 5390 0754 7034"]
    )
    assert (
        replaced_types == ["iban"]
        and pseudonymized.endswith(" BIC 1234")
        and "5390 0754 7034" not in pseudonymized
    )
    assert invalid_result == ("BE69 5390 0754 7034", [])


def test_invalid_pii_and_edge_case_rows_are_unchanged(spark):
    rows = [
        (1, INVALID_PII_TEXT),
        (2, None),
        (2, None),
        (None, ""),
        (3, "1" * 100_000 + " word" * 100_000),
    ]
    docs_df = create_documents_df(spark, rows).withColumn("replaced", F.lit(0))
    result_df = pseudonymize(docs_df, KEY)
    assert result_df.columns == docs_df.columns and not uses_python_udf(result_df)
    assert_same_rows(
        result_df.select("doc_id", "text", "replaced", "row"),
        [(*row, [], "row") for row in rows],
    )
    assert run_pseudonymize(spark, []) == []


def test_report_replaces_all_pii_and_preserves_other_text(spark, typical):
    pii_pattern = re.compile(
        r"\b\d{16}\b|\b[\w.]+@|\+1 \(\d+\) \d+-\d+|\b(?:\d+\.){3}\d+"
    )
    before = dict(
        collect_rows(
            pq.read_table(f"{typical}/documents.parquet", columns=["doc_id", "text"])
        )
    )
    after = dict(
        collect_rows(
            reports.pseudonymized_texts(spark, typical).select("doc_id", "text")
        )
    )
    assert after.keys() == before.keys() and after != before
    for doc_id, text in before.items():
        assert pii_pattern.sub("", after[doc_id]) == pii_pattern.sub("", text)
        invalid_cards = {
            value
            for value in pii_pattern.findall(text)
            if value.isdigit() and not passes_luhn(value)
        }
        assert (
            set(pii_pattern.findall(after[doc_id])) & set(pii_pattern.findall(text))
            == invalid_cards
        )
