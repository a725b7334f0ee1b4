"""Detection patterns, normalization and surrogate generators for each kind of PII.

A *mention* is a matched text span: a preserved prefix, such as a country code or "password=",
followed by a *body*. Normalizing the body's separators or case gives the *value* that identifies an
entity. Surrogates are generated per value, then formatted to match each body's separators and case.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat,
    conv,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    repeat,
    reverse,
    sequence,
    size,
    split,
    substr,
    transform,
    upper,
    when,
    xxhash64,
)

from storyhour.llm import pii_lexicon as lexicon

# Attempts that preserve the exact format. Later ones relax it so an unused surrogate always exists.
STRICT_ATTEMPTS = 8
# Attempts that pick a real name from the lexicon. Later ones generate synthetic names.
_LISTED_NAME_ATTEMPTS = 2


class PiiKind(NamedTuple):
    """Detection and replacement rules for one kind of PII.

    ``draw`` generates a surrogate from a value, random seed and attempt number. ``layout`` is "exact"
    if the body equals the value, "cased" if only case varies, or "grouped" if only separators vary.
    """

    name: str
    draw: Callable[[Column, Column, Column], Column]
    layout: str
    pattern: str = ""
    prefix: str = ""


def case_when(cases: Iterable[tuple[Column, Column]]) -> Column:
    """Build a CASE WHEN expression from ordered (condition, result) pairs."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, when(*first))


def normalize_value(body: Column, layout: Column) -> Column:
    """Return the canonical value shared by all mentions of an entity."""
    alphanumeric = regexp_replace(body, r"\P{Alnum}", "")
    return (
        when(layout == "cased", lower(body))
        .when(layout == "grouped", alphanumeric)
        .otherwise(body)
    )


def match_format(body: Column, layout: Column, value: Column) -> Column:
    """Format ``value`` with the case or separators of ``body``."""

    def match_case(char: Column, index: Column) -> Column:
        original_char = body.substr(index + 1, lit(1))
        return when(original_char.rlike(r"\p{Lu}"), upper(char)).otherwise(char)

    def match_separators(char: Column, index: Column) -> Column:
        value_pos = regexp_count(body.substr(lit(1), index + 1), lit(r"\p{Alnum}"))
        return when(
            char.rlike(r"\p{Alnum}"), value.substr(value_pos, lit(1))
        ).otherwise(char)

    return (
        when(layout == "cased", _map_characters(value, match_case))
        .when(layout == "grouped", _map_characters(body, match_separators))
        .otherwise(value)
    )


def _map_characters(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    return array_join(transform(split(text, ""), func), "")


def _random_int(seed: Column, salt: Column, upper_bound: Column | int) -> Column:
    return pmod(xxhash64(seed, salt), lit(upper_bound)).cast("int")


def _random_char(alphabet: Column, seed: Column, salt: Column) -> Column:
    return alphabet.substr(_random_int(seed, salt, length(alphabet)) + 1, lit(1))


def _randomize_characters(text: Column, seed: Column) -> Column:
    """Randomize letters and digits, preserving script and case. Hex strings remain valid hex."""

    def randomize_char(
        char: Column, index: Column, alphabets: dict[str, str]
    ) -> Column:
        cases = (
            (char.rlike(pattern), lit(alphabet))
            for pattern, alphabet in alphabets.items()
        )
        replacement = _random_char(case_when(cases).otherwise(char), seed, index)
        return when(char.rlike(r"\p{Lu}"), upper(replacement)).otherwise(replacement)

    hex_digits = {"[0-9]": "0123456789", "[a-fA-F]": "abcdef"}
    random_hex = _map_characters(
        text, lambda char, index: randomize_char(char, index, hex_digits)
    )
    random_text = _map_characters(
        text, lambda char, index: randomize_char(char, index, lexicon.ALPHABETS)
    )
    return when(text.rlike(r"^[\p{XDigit}:-]{12,}$"), random_hex).otherwise(random_text)


def _pad_for_attempt(value: Column, attempt: Column) -> Column:
    return concat(value, repeat(lit("0"), (attempt / STRICT_ATTEMPTS).cast("int")))


def _generate_token(value: Column, seed: Column, attempt: Column) -> Column:
    return _randomize_characters(_pad_for_attempt(value, attempt), seed)


def _generate_email(value: Column, seed: Column, attempt: Column) -> Column:
    """Randomize everything but the top-level domain, since a domain can also identify a person."""
    tld_pattern = r"\.[^.]+$"
    randomized = _generate_token(regexp_replace(value, tld_pattern, ""), seed, attempt)
    return concat(randomized, regexp_extract(value, tld_pattern, 0))


def _randomize_digits(text: Column, seed: Column) -> Column:
    def randomize_digit(char: Column, index: Column) -> Column:
        return when(
            char.rlike(r"\d"), _random_int(seed, index, 10).cast("string")
        ).otherwise(char)

    return _map_characters(text, randomize_digit)


def _generate_number(value: Column, seed: Column, attempt: Column) -> Column:
    """Randomize all digits except the first, which marks a trunk prefix or card network."""
    rest = _pad_for_attempt(substr(value, lit(2)), attempt)
    return concat(left(value, lit(1)), _randomize_digits(rest, seed))


def _generate_card_number(value: Column, seed: Column, attempt: Column) -> Column:
    """Generate a card number that passes the Luhn check."""
    payload = _generate_number(left(value, length(value) - 1), seed, attempt)
    weighted = transform(
        split(reverse(payload), ""),
        lambda digit, index: digit.cast("int") * (2 - index % 2),
    )
    total = aggregate(
        weighted, lit(0), lambda acc, n: acc + when(n > 9, n - 9).otherwise(n)
    )
    return concat(payload, pmod(-total, lit(10)).cast("string"))


def _generate_iban(value: Column, seed: Column, _: Column) -> Column:
    """Generate an IBAN with the same country code and valid check digits."""
    country = left(value, lit(2))
    account = _randomize_digits(substr(value, lit(5)), seed)
    numbers = transform(
        split(concat(account, country, lit("00")), ""),
        lambda char: conv(char, 36, 10).cast("int"),
    )
    remainder = aggregate(
        numbers, lit(0), lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _generate_ipv4(value: Column, seed: Column, attempt: Column) -> Column:
    """Generate an IPv4 address below the multicast range, preserving each octet's digit count.

    Later attempts allow valid octets of any length, and finally any three-digit numbers.
    """

    def generate_octet(original: Column, index: Column) -> Column:
        fallback_index = when(attempt < 4 * STRICT_ATTEMPTS, 0).otherwise(4)
        range_index = when(attempt < STRICT_ATTEMPTS, length(original)).otherwise(
            fallback_index
        )
        start = lit([1, 1, 10, 100, 100])[range_index]
        stop = lit([224, 10, 100, 224, 1000])[range_index]
        return (start + _random_int(seed, index, stop - start)).cast("string")

    return array_join(transform(split(value, r"\."), generate_octet), ".")


def _name(role: str, value: Column, seed: Column, attempt: Column) -> Column:
    """Generate a name of the same script and gender: real, or random syllables plus a real suffix."""

    def lexicon_to_array(name_lexicon: lexicon.NameLexicon) -> Column:
        names = lit(getattr(name_lexicon, role).lower())
        if role == "family":
            feminine = lit(name_lexicon.feminine_family.lower())
            names = when(value.rlike(name_lexicon.feminine_ending), feminine).otherwise(
                names
            )
        return array(names, lit(name_lexicon.consonants), lit(name_lexicon.vowels))

    script_lexicon = case_when(
        (value.rlike(rf"^\p{{Is{lex.script}}}"), lexicon_to_array(lex))
        for lex in lexicon.NAME_LEXICONS
    ).otherwise(lexicon_to_array(lexicon.NAME_LEXICONS[0]))
    names = split(script_lexicon[0], " ")
    consonants = script_lexicon[1]
    vowels = script_lexicon[2]
    sampled_name = names[_random_int(seed, lit(0), size(names))]
    syllables = transform(
        sequence(lit(1), (attempt / 4).cast("int") + 2),
        lambda index: concat(
            _random_char(consonants, seed, index), _random_char(vowels, seed, -index)
        ),
    )
    suffix = regexp_substr(
        sampled_name, concat(lit("["), consonants, lit("].{2,3}$|.{2}$"))
    )
    synthetic_name = concat(array_join(syllables, ""), suffix)
    return when(attempt < _LISTED_NAME_ATTEMPTS, sampled_name).otherwise(synthetic_name)


def _any_of(*word_lists: str) -> str:
    return f"(?:{'|'.join(' '.join(word_lists).split())})"


# A mention must not be preceded by a letter or digit.
WORD_START = r"(?<![\p{L}\p{N}])"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_IPV6_GROUP = r"\p{XDigit}{1,4}"
_SECRET_NAME = "(?:pass(?:word|wd)|pwd|secret|token|(?:api|access|secret)[_-]?key)"
_ASSIGNMENT = r"""["']?[ \t]{0,3}[=:][ \t]{0,3}["']?"""
# Except after "password=", require a digit to distinguish a secret from an ordinary word.
_SECRET_LABEL = (
    r"""(?i:pass(?:word|wd)["']? ?= ?["']?"""
    rf"|(?:{_SECRET_NAME}{_ASSIGNMENT}|bearer )"
    r"""(?=[^\s"']{0,64}\d))"""
)
_VENDOR_PREFIX = (
    r"(?:AKIA|ASIA|AIza|gh[pousr]_|glpat-|xox[abpr]-|sk[-_](?:live_|test_)?)"
)
_KEY_BODY = r"(?=[\w-]{0,64}[A-Z\d])[\w-]{16,}"
_PHONE = (
    r"(?:(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|\+[1-9]\d{0,2}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){7,12}"
    r"|0\d(?:[ .]\d\d){4}"
    r"|0\d{2,4}[ /-]\d{3,4} ?\d{4})(?!\d)"
)

# When two patterns match at the same position, the kind listed first takes precedence.
FORMATTED_KINDS = (
    PiiKind(
        "email",
        _generate_email,
        "cased",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    ),
    PiiKind(
        "secret",
        _generate_token,
        "exact",
        _SECRET_LABEL + r"""[^\s"']{3,}\p{Alnum}""",
        _SECRET_LABEL,
    ),
    PiiKind(
        "api_key", _generate_token, "exact", _VENDOR_PREFIX + _KEY_BODY, _VENDOR_PREFIX
    ),
    PiiKind(
        "iban",
        _generate_iban,
        "grouped",
        r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d{4}){2}(?: ?(?=.{0,3}\d)[A-Z\d]{4}){0,4}(?: ?\d{1,3})?\b",
    ),
    # Skip issuer and check digit validation: a mistyped number still leaks most of the real one.
    PiiKind(
        "card",
        _generate_card_number,
        "grouped",
        r"(?<!\d\.)(?:\d{16}|\d{4}(?:[ -]\d{4}){3}|3\d{3}[ -]?\d{6}[ -]?\d{4,5})(?!\d)",
    ),
    PiiKind("social_security", _generate_number, "grouped", r"\d{3}-\d\d-\d{4}(?!\d)"),
    PiiKind(
        "ipv4",
        _generate_ipv4,
        "exact",
        rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    ),
    PiiKind(
        "ipv6",
        _generate_token,
        "cased",
        rf"(?=[\p{{XDigit}}:]{{12}})(?:{_IPV6_GROUP}(?::{_IPV6_GROUP}){{7}}"
        rf"|{_IPV6_GROUP}(?::{_IPV6_GROUP}){{0,5}}:(?::{_IPV6_GROUP}){{1,6}})\b",
    ),
    PiiKind(
        "phone",
        _generate_number,
        "grouped",
        _PHONE,
        r"\+(?:\d{1,3}(?=\D)|\d{1,3}(?=\d{10}$)|\d)|1(?=\D)",
    ),
)
FEMALE_NAME, MALE_NAME, FAMILY_NAME = (
    PiiKind(f"{role}_name", partial(_name, role), "cased")
    for role in ("female", "male", "family")
)
KINDS = (*FORMATTED_KINDS, FEMALE_NAME, MALE_NAME, FAMILY_NAME)

_NAME = r"(?:O')?\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?(?![\p{L}\p{N}])"
_TITLE = _any_of(lexicon.FEMALE_TITLES, lexicon.MALE_TITLES, lexicon.OTHER_TITLES)
_FEMALE_GIVEN_NAME = _any_of(*(lex.female for lex in lexicon.NAME_LEXICONS))
_MALE_GIVEN_NAME = _any_of(*(lex.male for lex in lexicon.NAME_LEXICONS))
_ADDITIONAL_NAME = rf" (?!{_TITLE}(?!\p{{L}})){_NAME}"

# Group 1 captures a person's full name, detected by a preceding title or a known given name.
PERSON_PATTERN = (
    rf"(?=[\p{{Lu}}гκ]){WORD_START}(?:{_TITLE}\.? (?!{_TITLE}(?!\p{{L}}))"
    rf"|(?=(?:{_FEMALE_GIVEN_NAME}|{_MALE_GIVEN_NAME}){_ADDITIONAL_NAME}))({_NAME}(?:{_ADDITIONAL_NAME}){{0,2}})"
)
# Applied to PERSON_PATTERN matches, one per line. Group 1 captures a given name of that gender.
GIVEN_NAME_PATTERNS = {
    kind.name: rf"(?m)(?:^{_any_of(titles)}\.? (?=\S+ )|(?<!\S)(?={known_names} ))(\S+)"
    for kind, titles, known_names in (
        (FEMALE_NAME, lexicon.FEMALE_TITLES, _FEMALE_GIVEN_NAME),
        (MALE_NAME, lexicon.MALE_TITLES, _MALE_GIVEN_NAME),
    )
}
