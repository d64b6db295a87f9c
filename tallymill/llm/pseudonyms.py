"""Format-preserving pseudonymisation of PII, using only built-in Spark expressions.

Card, bank account (IBAN), social security and phone numbers, IPv4 and email addresses and dates are detected by regex
and validated. Each is then mapped through a keyed Feistel permutation of all valid values in its format. A card or
account number maps to another with valid check digits, and a date to another date in the same format. The mapping is
deterministic and one-to-one: equal values get equal pseudonyms across documents and runs, regardless of punctuation,
and different values never collide. It needs no lookup table or shuffle. Anyone with the key can reverse it.

The key is a literal in the query plan. Set ``spark.sql.redaction.string.regex`` to redact it from plans and event logs.
The date domain is small, so an attacker who can have chosen values pseudonymised can enumerate the mapping.

Edge cases: null text stays null and has no replacements. Values that fail validation are left unchanged. Rows are
processed independently, so null or duplicate ids have no effect. Other columns pass through unless an output column
has the same name. Empty input returns empty output.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.feistel import permute
from tallymill.llm.rows import let

# Takes the symbols, their radices and an optional tweak, and returns the permuted symbols.
Permutation = Callable[..., Column]


class PiiType(NamedTuple):
    """A PII category: its regex, and a function that pseudonymises a value or returns null if it is invalid."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, Permutation], Column]


_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
# Factors of the 73,049 days in that range, since a Feistel network needs two halves.
_DAY_RADICES = (17, 4297)
# Characters in an email's local part are replaced within their own alphabet. Unlisted characters are preserved.
_ALPHABETS = (string.digits, string.ascii_lowercase, "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ")
# Maps each IBAN length (ISO 13616) to the countries that use it.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE GI IL",
    24: "AD CZ ES RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL CY HU PL",
    29: "BR UA",
    31: "MT",
}


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``replacements``."""
    segments = F.zip_with(
        F.split(text, pattern),
        replacements,
        lambda segment, new: F.concat_ws("", segment, new),
    )
    return F.array_join(segments, "")


def _extract_numbers(value: Column, pattern: str = r"\d") -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0).cast("array<int>")


def _permute_digits(digits: Column, permutation: Permutation) -> Column:
    return permutation(digits, F.array_repeat(F.lit(10), F.size(digits)))


def _append_luhn_digit(digits: Column) -> Column:
    """Append the Luhn check digit to ``digits``."""
    weighted = F.transform(F.reverse(digits), lambda digit, i: digit * (2 - i % 2))
    total = F.aggregate(
        weighted,
        F.lit(0),
        lambda acc, term: acc + term - F.when(term > 9, 9).otherwise(0),
    )
    return F.array_append(digits, F.pmod(-total, 10))


def _pseudonymize_card(value: Column, permutation: Permutation) -> Column:
    digits = _extract_numbers(value)
    payload = F.slice(digits, 1, F.size(digits) - 1)
    pseudonym = let(_permute_digits(payload, permutation), _append_luhn_digit)
    return F.when(
        _append_luhn_digit(payload) == digits, _replace_matches(value, r"\d", pseudonym)
    )


def _iban_pattern() -> str:
    """Build a regex for compact or space-grouped IBANs. Per-country lengths keep the next word out of a match."""
    countries = {
        length: codes.replace(" ", "|") for length, codes in _IBAN_LENGTHS.items()
    }
    patterns = [
        rf"(?:{codes})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
        for length, codes in countries.items()
    ]
    return rf"(?=[A-Z][A-Z]\d\d)(?:{'|'.join(patterns)})"


def _pseudonymize_iban(value: Column, permutation: Permutation) -> Column:
    """Permute the account digits and recompute the check digits, preserving the country code and other letters."""
    country = F.left(value, F.lit(2))
    account = F.substr(value, F.lit(5))

    def update_mod97(remainder: Column, symbol: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(symbol, 36, 10)).cast("int") % 97
        )

    def build_iban(bban: Column) -> Column:
        symbols = F.regexp_extract_all(
            F.concat(bban, country, F.lit("00")), F.lit(r"\w"), 0
        )
        return F.format_string(
            "%s%02d%s", country, 98 - F.aggregate(symbols, F.lit(0), update_mod97), bban
        )

    permuted_account = _replace_matches(
        account, r"\d", _permute_digits(_extract_numbers(account), permutation)
    )
    return F.when(build_iban(account) == value, let(permuted_account, build_iban))


def _pseudonymize_ssn(value: Column, permutation: Permutation) -> Column:
    """Map a valid SSN to another. In a valid SSN no part is zero, and the area number is below 900 and not 666."""
    area, group, serial = [_extract_numbers(value, r"\d+")[i] for i in range(3)]
    ranks = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    pseudonym = let(
        permutation(ranks, F.lit([898, 99, 9999])),
        lambda new: F.format_string(
            "%03d-%02d-%04d",
            new[0] + 1 + (new[0] >= 665).cast("int"),
            new[1] + 1,
            new[2] + 1,
        ),
    )
    return F.when(
        area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0), pseudonym
    )


def _pseudonymize_phone(value: Column, permutation: Permutation) -> Column:
    """Permute all digits but the first of a country code, so North American numbers map alike with or without it."""
    digits = _extract_numbers(value)
    prefix_length = (value.startswith("+") | (F.size(digits) > 10)).cast("int")
    permuted_digits = _permute_digits(
        F.slice(digits, prefix_length + 1, F.size(digits)), permutation
    )
    return _replace_matches(
        value, r"\d", F.concat(F.slice(digits, 1, prefix_length), permuted_digits)
    )


def _pseudonymize_ip_address(value: Column, permutation: Permutation) -> Column:
    """Pseudonymise an IPv4 address, preserving the number of digits in each octet."""
    octets = _extract_numbers(value, r"\d+")
    offsets = F.transform(
        octets, lambda octet: F.when(octet < 10, 0).when(octet < 100, 10).otherwise(100)
    )
    radices = F.transform(
        octets,
        lambda octet: F.when(octet < 10, 10).when(octet < 100, 90).otherwise(156),
    )
    ranks = permutation(
        F.zip_with(octets, offsets, lambda octet, offset: octet - offset), radices
    )
    pseudonym = _replace_matches(
        value,
        r"[1-9]\d*|0(?!\d)",
        F.zip_with(ranks, offsets, lambda rank, offset: rank + offset),
    )
    return F.when(F.array_max(octets) <= 255, pseudonym)


def _pseudonymize_email(value: Column, permutation: Permutation) -> Column:
    """Pseudonymise the local part, preserving its case and punctuation. The domain is unchanged."""
    local_part = F.substring_index(value, "@", 1)
    domain = F.substring_index(value, "@", -1)
    char_pattern = f"(?iu)[{''.join(_ALPHABETS)}](?<=[\\x00-\\xFF])"
    characters = F.regexp_extract_all(local_part, F.lit(char_pattern), 0)

    def get_alphabet(character: Column) -> Column:
        return F.filter(
            F.lit(list(_ALPHABETS)),
            lambda alphabet: alphabet.contains(F.lower(character)),
        )[0]

    def replace_character(character: Column, rank: Column) -> Column:
        replacement = F.substring(get_alphabet(character), rank + 1, 1)
        return F.when(character == F.lower(character), replacement).otherwise(
            F.upper(replacement)
        )

    ranks = F.transform(
        characters,
        lambda character: F.instr(get_alphabet(character), F.lower(character)) - 1,
    )
    radices = F.transform(
        characters, lambda character: F.length(get_alphabet(character))
    )
    pseudonym = F.zip_with(
        characters, permutation(ranks, radices, F.lower(domain)), replace_character
    )
    return F.concat_ws(
        "@", _replace_matches(local_part, char_pattern, pseudonym), domain
    )


def dates_written_as(notation: str) -> PiiType:
    """Build the PII type for dates from 1900 to 2099 in the format ``notation``, which may use ``yyyy``, ``MMMM``,
    ``MM``, ``M``, ``dd`` and ``d``."""
    token_patterns = {
        "yyyy": r"\d{4}",
        "MMMM": "[A-Z][a-z]{2,8}",
        "MM": r"\d\d",
        "M": r"\d\d?",
        "dd": r"\d\d",
        "d": r"\d\d?",
    }
    pattern = "".join(
        token_patterns.get(token, re.escape(token))
        for token in re.findall("y+|M+|d+|.", notation)
    )

    def pseudonymize_date(value: Column, permutation: Permutation) -> Column:
        parsed_date = F.try_to_date(value, notation)
        radix = _DAY_RADICES[1]
        day_offset = F.datediff(parsed_date, F.lit(_FIRST_DAY))
        halves = permutation(
            F.array(F.floor(day_offset / radix).cast("int"), day_offset % radix),
            F.lit(list(_DAY_RADICES)),
        )
        new_date = F.date_add(
            F.lit(_FIRST_DAY), let(halves, lambda new: new[0] * radix + new[1])
        )
        is_valid = parsed_date.between(_FIRST_DAY, _LAST_DAY) & (
            F.date_format(parsed_date, notation) == value
        )
        return F.when(is_valid, F.date_format(new_date, notation))

    return PiiType("date", pattern, pseudonymize_date)


# Where patterns overlap, the first type for which the value is valid takes precedence.
PII_TYPES = (
    PiiType(
        "email",
        r"[\p{L}\p{N}_][\p{L}\p{N}._%+-]{0,63}+@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++){1,8}",
        _pseudonymize_email,
    ),
    PiiType("iban", _iban_pattern(), _pseudonymize_iban),
    PiiType(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymize_card,
    ),
    PiiType("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    PiiType(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+[1-9](?:[ ()-]{0,2}\d){7,14}",
        _pseudonymize_phone,
    ),
    PiiType("ip", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ip_address),
    *map(
        dates_written_as,
        ["yyyy-MM-dd", "MM/dd/yyyy", "dd.MM.yyyy", "MMMM d, yyyy", "d MMMM yyyy"],
    ),
)


def pseudonymize(
    docs: DataFrame,
    key: str,
    pii_types: Sequence[PiiType] = PII_TYPES,
    reverse: bool = False,
) -> DataFrame:
    """Pseudonymise PII in ``text`` and add a ``replaced`` array with the type of each replaced value, in order.

    With ``reverse``, restore the original values from pseudonyms generated with the same key.
    """
    if not key:
        raise ValueError("the key must not be empty")
    alternatives = "|".join(pii_type.pattern for pii_type in pii_types)
    # Do not match inside a longer word or dotted number, but allow a time to follow a date.
    pii_pattern = (
        rf"(?<![A-Za-z\d])(?<!\d\.(?=\d))(?:{alternatives})(?!(?!T\d)[A-Za-z\d]|\.\d)"
    )

    def find_replacement(value: Column) -> Column:
        def try_pseudonymize(pii_type: PiiType) -> Column:
            pseudonym = pii_type.pseudonym(
                value, partial(permute, key=f"{key}|{pii_type.name}", reverse=reverse)
            )
            return F.when(value.rlike(rf"\A(?:{pii_type.pattern})\z"), pseudonym)

        type_names = F.lit([pii_type.name for pii_type in pii_types])
        candidates = F.arrays_zip(
            type_names.alias("kind"),
            F.array(*map(try_pseudonymize, pii_types)).alias("new"),
        )
        return F.get(
            F.filter(candidates, lambda candidate: candidate["new"].isNotNull()), 0
        )

    def apply_replacements(replacements: Column) -> Column:
        new_values = F.zip_with(
            replacements,
            matches,
            lambda replacement, old: F.coalesce(replacement["new"], old),
        )
        new_text = F.when(
            F.size(replacements) > 0, _replace_matches(text, pii_pattern, new_values)
        ).otherwise(text)
        return (
            F.col("row")
            .withField("text", new_text)
            .withField("replaced", F.array_compact(replacements["kind"]))
        )

    text = F.col("row.text").cast("string")
    matches = F.when(
        text.rlike(r"[\d@]"), F.regexp_extract_all(text, F.lit(pii_pattern), 0)
    ).otherwise(F.array())
    rows = docs.select(F.struct("*").alias("row"))
    return rows.select(
        F.inline(
            F.transform(
                F.array(F.transform(matches, find_replacement)), apply_replacements
            )
        )
    )
