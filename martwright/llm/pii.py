"""Replace personally identifiable information (PII) with format-preserving pseudonyms.

Each value that passes validation is encoded as an integer, mapped through a keyed Feistel permutation of all values
in its format, and written back with the same punctuation and recomputed check digits. Equal values therefore get the
same pseudonym across documents and runs, regardless of punctuation, without a shuffle or a lookup table. No value
maps to itself, and anyone with the key can reverse the replacement.

Pseudonyms are deterministic and reveal equality, so frequency analysis and context can still re-identify a person.
"""

import ipaddress
import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.batches import with_computed_columns
from martwright.llm.feistel import permute_index

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)

_MONTHS = "January February March April May June July August September October November December".split()
_SHORT_MONTHS = [name[:3] for name in _MONTHS]
_MONTH_NAME_PATTERN = (
    rf"(?P<month>(?i:{'|'.join([*_MONTHS, 'Sept', *_SHORT_MONTHS])}))\.?"
)
_DAY_PATTERN = r"(?P<day>\d\d?)(?P<suffix>st|nd|rd|th)?"
_YEAR_PATTERN = r"(?P<year>(?:19|20)\d\d)"
# Valid IPv4 octet values, keyed by digit count.
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area numbers for US Social Security numbers (SSNs).
_SSN_AREAS = [*range(1, 666), *range(667, 900)]
# Country codes keyed by IBAN length, per ISO 13616.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


@dataclass(frozen=True)
class _Cipher:
    key: bytes
    step: int

    def move(self, tweak: str, values: Sequence, domains: Sequence[Sequence]) -> list:
        """Advance ``values``, one per domain, by ``step`` along a keyed cycle over the domains' Cartesian product."""
        size, encoded = math.prod(map(len, domains)), 0
        for value, domain in zip(values, domains, strict=True):
            encoded = encoded * len(domain) + domain.index(value)
        position = (permute_index(encoded, size, self.key, tweak) + self.step) % size
        encoded = permute_index(position, size, self.key, tweak, inverse=True)
        permuted = []
        for domain in reversed(domains):
            encoded, index = divmod(encoded, len(domain))
            permuted.append(domain[index])
        return permuted[::-1]

    def move_digits(self, tweak: str, digits: str) -> str:
        return "".join(self.move(tweak, digits, [string.digits] * len(digits)))


def _extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def _replace_digits(template: str, digits: str) -> str:
    digit_iter = iter(digits)
    return re.sub(r"\d", lambda _: next(digit_iter), template)


def _compute_luhn_check_digit(digits: str) -> str:
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(digits))
    )
    return str(-sum(sum(divmod(product, 10)) for product in weighted) % 10)


def _compute_iban_check_digits(iban: str) -> str:
    compact = iban.replace(" ", "")
    return f"{98 - int(''.join(str(int(char, 36)) for char in compact[4:] + compact[:2] + '00')) % 97:02}"


def _pseudonymise_email(match: re.Match, cipher: _Cipher) -> str | None:
    """Pseudonymise ASCII letters and digits in the local part, preserving case, other characters and the domain."""
    local_part = list(match["name"])
    indices = [
        index
        for index, char in enumerate(local_part)
        if char.isascii() and char.isalnum()
    ]
    chars = [local_part[index].lower() for index in indices]
    alphabets = [
        string.digits if char.isdigit() else string.ascii_lowercase for char in chars
    ]
    for index, char in zip(
        indices, cipher.move(f"email {match['domain'].lower()}", chars, alphabets)
    ):
        local_part[index] = char.upper() if local_part[index].isupper() else char
    return f"{''.join(local_part)}@{match['domain']}" if indices else None


def _pseudonymise_iban(match: re.Match, cipher: _Cipher) -> str | None:
    """Pseudonymise an IBAN, preserving the country code and any other letters."""
    iban = match[0]
    if not 15 <= len(iban.replace(" ", "")) <= 34 or iban[
        2:4
    ] != _compute_iban_check_digits(iban):
        return None
    account = _replace_digits(
        iban[4:], cipher.move_digits(f"iban {iban[:2]}", _extract_digits(iban[4:]))
    )
    return iban[:2] + _compute_iban_check_digits(iban[:4] + account) + account


def _pseudonymise_card(match: re.Match, cipher: _Cipher) -> str | None:
    """Pseudonymise a card number, preserving the first digit (the major industry identifier)."""
    digits = _extract_digits(match[0])
    if digits[0] not in "23456" or digits[-1] != _compute_luhn_check_digit(digits[:-1]):
        return None
    payload = digits[0] + cipher.move_digits(f"card {digits[0]}", digits[1:-1])
    return _replace_digits(match[0], payload + _compute_luhn_check_digit(payload))


def _pseudonymise_ssn(match: re.Match, cipher: _Cipher) -> str | None:
    parts = [int(part) for part in match[0].split("-")]
    domains = [_SSN_AREAS, range(1, 100), range(1, 10_000)]
    if not all(part in domain for part, domain in zip(parts, domains)):
        return None
    return "{:03}-{:02}-{:04}".format(*cipher.move("ssn", parts, domains))


def _pseudonymise_ipv4(match: re.Match, cipher: _Cipher) -> str | None:
    """Pseudonymise an IPv4 address, preserving each octet's digit count."""
    octets, domains = zip(
        *((int(octet), _OCTET_RANGES[len(octet)]) for octet in match[0].split("."))
    )
    if not all(octet in domain for octet, domain in zip(octets, domains)):
        return None
    return ".".join(map(str, cipher.move("ip", octets, domains)))


def _pseudonymise_ipv6(match: re.Match, cipher: _Cipher) -> str | None:
    """Pseudonymise an IPv6 address, preserving the first group (network type) and leading zeros so short forms stay valid."""
    try:
        ipaddress.IPv6Address(match[0])
    except ValueError:
        return None
    groups = match[0].split(":")
    indices = [
        index for index, group in enumerate(groups) if index and group.lstrip("0")
    ]
    domains = [
        range(16 ** (width - 1), 16**width)
        for width in (len(groups[index].lstrip("0")) for index in indices)
    ]
    for index, value in zip(
        indices,
        cipher.move("ipv6", [int(groups[index], 16) for index in indices], domains),
    ):
        groups[index] = (
            f"{value:0{len(groups[index])}{'X' if match[0].isupper() else 'x'}}"
        )
    return ":".join(groups) if indices else None


def _pseudonymise_nanp_phone(match: re.Match, cipher: _Cipher) -> str:
    digits = _extract_digits(match[0])
    domains = [
        string.digits[2:] if index in (0, 3) else string.digits for index in range(10)
    ]
    return _replace_digits(
        match[0], digits[:-10] + "".join(cipher.move("phone 1", digits[-10:], domains))
    )


def _pseudonymise_international_phone(match: re.Match, cipher: _Cipher) -> str:
    """Pseudonymise a phone number, preserving the first two digits, which identify the country or region."""
    digits = _extract_digits(match[0])
    return _replace_digits(
        match[0], digits[:2] + cipher.move_digits(f"phone {digits[:2]}", digits[2:])
    )


def _date(match: re.Match, cipher: _Cipher) -> str | None:
    """Pseudonymise a date, preserving its format. A given date maps to the same date in every format."""
    month_text = match["month"]
    month = (
        int(month_text)
        if month_text.isdigit()
        else _SHORT_MONTHS.index(month_text[:3].title()) + 1
    )
    try:
        original = date(int(match["year"]), month, int(match["day"]))
    except ValueError:
        return None
    permuted = _permute_date(original, cipher)
    text = match[0]
    replacements = {
        "year": str(permuted.year),
        "month": _format_month_like(month_text, permuted.month),
        "day": f"{permuted.day:0{len(match['day'])}}",
        "suffix": {
            1: "st",
            2: "nd",
            3: "rd",
            21: "st",
            22: "nd",
            23: "rd",
            31: "st",
        }.get(permuted.day, "th"),
    }
    for field in sorted(
        filter(match.groupdict().get, replacements), key=match.start, reverse=True
    ):
        text = (
            text[: match.start(field) - match.start()]
            + replacements[field]
            + text[match.end(field) - match.start() :]
        )
    return text


def _permute_date(original: date, cipher: _Cipher) -> date:
    """Cycle-walk to the next date that is formatted and parsed like the original in every supported format.

    The month and day keep their digit counts, and the day can be mistaken for a month only if the original day can.
    """

    def get_format_signature(value: date) -> tuple[bool, bool, bool]:
        return value.month > 9, value.day > 9, value.day > 12

    permuted = original
    ordinals = range(FIRST_DAY.toordinal(), LAST_DAY.toordinal() + 1)
    while True:
        permuted = date.fromordinal(
            *cipher.move("date", [permuted.toordinal()], [ordinals])
        )
        if get_format_signature(permuted) == get_format_signature(original):
            return permuted


def _format_month_like(template: str, month: int) -> str:
    if template.isdigit():
        return f"{month:0{len(template)}}"
    name = (_MONTHS if template.title() in _MONTHS else _SHORT_MONTHS)[month - 1]
    return (
        name.upper()
        if template.isupper()
        else name.lower() if template.islower() else name
    )


def _compile_with_boundaries(pattern: str, separators: str = ".-") -> re.Pattern:
    """Compile ``pattern`` so it cannot match inside a longer word or a longer number joined by ``separators``."""
    separator_class = f"[{re.escape(separators)}]"
    return re.compile(
        rf"(?<!\w)(?<!\d{separator_class})(?:{pattern})(?!\w|{separator_class}\d)",
        re.ASCII,
    )


_DOMAIN_PATTERN = r"(?:[\w\-]{1,63}+\.){1,8}(?:[A-Za-z]{2,63}|[^\W\d_]{2,63})"
_EMAIL_PATTERN = (
    rf"(?<![\w%+\-])(?!')(?P<name>[\w.%+\-']{{1,64}}+)@(?P<domain>{_DOMAIN_PATTERN})"
)
# The country-specific length is the only way to tell where an IBAN ends and the next word or number begins.
_REGISTERED_IBAN_PATTERN = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)
_GENERIC_IBAN_PATTERN = (
    r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{0,2}\d)?)"
)
# A year-first date may be directly followed by a time, or joined by a dash to another date but not to other numbers.
_YEAR_FIRST_DATE_PATTERN = (
    r"(?<![^\W_])(?:(?<!\d[.\-])|(?<=\d{4}\D\d\d\D\d\d-))"
    rf"{_YEAR_PATTERN}(?P<gap>[.\-/])(?P<month>\d\d)(?P=gap)(?P<day>\d\d)"
    r"(?:(?![.\-]?\d)|(?=-\d{4}\D\d\d\D\d\d))"
)
_CARD_PATTERN = r"\d{13,19}|\d{4}(?P<gap>[ \-])(?:\d{4}(?P=gap)\d{4}(?P=gap)\d{4}|\d{6}(?P=gap)\d{4,5})"
_NANP_PHONE_PATTERN = r"(?:\+1[ .\-]?|1[.\-])?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .\-])[2-9]\d\d[ .\-]\d{4}|\+1 ?[2-9]\d\d ?[2-9]\d{6}"

# Listed in priority order: when matches overlap, the earlier format takes precedence.
_PII_FORMATS: tuple[
    tuple[str, re.Pattern, Callable[[re.Match, _Cipher], str | None]], ...
] = (
    ("email", re.compile(_EMAIL_PATTERN), _pseudonymise_email),
    (
        "iban",
        _compile_with_boundaries(
            rf"(?=[A-Z]{{2}}\d)(?:{_REGISTERED_IBAN_PATTERN}|{_GENERIC_IBAN_PATTERN})"
        ),
        _pseudonymise_iban,
    ),
    (
        "ip_address",
        _compile_with_boundaries(
            r"(?i:(?:[23][\da-f]|f[cde])[\da-f]{2}(?:::?[\da-f]{1,4}){1,7}+(?:::)?)"
        ),
        _pseudonymise_ipv6,
    ),
    (
        "card",
        _compile_with_boundaries(rf"(?<!\+)(?:{_CARD_PATTERN})"),
        _pseudonymise_card,
    ),
    ("ssn", _compile_with_boundaries(r"\d{3}-\d\d-\d{4}"), _pseudonymise_ssn),
    (
        "ip_address",
        _compile_with_boundaries(r"(?:\d{1,3}\.){3}\d{1,3}", "."),
        _pseudonymise_ipv4,
    ),
    ("date", re.compile(_YEAR_FIRST_DATE_PATTERN, re.ASCII), _date),
    (
        "date",
        _compile_with_boundaries(
            rf"(?P<month>\d\d?)/(?P<day>\d\d?)/{_YEAR_PATTERN}", "./"
        ),
        _date,
    ),
    (
        "date",
        _compile_with_boundaries(
            rf"(?P<day>\d\d?)(?P<gap>[./])(?P<month>\d\d?)(?P=gap){_YEAR_PATTERN}", "./"
        ),
        _date,
    ),
    (
        "date",
        _compile_with_boundaries(rf"(?P<day>\d\d?)-(?P<month>\d\d?)-{_YEAR_PATTERN}"),
        _date,
    ),
    (
        "date",
        _compile_with_boundaries(rf"(?P<month>\d\d?)-(?P<day>\d\d?)-{_YEAR_PATTERN}"),
        _date,
    ),
    (
        "date",
        _compile_with_boundaries(
            rf"{_MONTH_NAME_PATTERN} {_DAY_PATTERN},? {_YEAR_PATTERN}", "."
        ),
        _date,
    ),
    (
        "date",
        _compile_with_boundaries(
            rf"{_DAY_PATTERN}(?: of |[ \-]){_MONTH_NAME_PATTERN}(?:,? |-){_YEAR_PATTERN}",
            ".",
        ),
        _date,
    ),
    ("phone", _compile_with_boundaries(_NANP_PHONE_PATTERN), _pseudonymise_nanp_phone),
    (
        "phone",
        _compile_with_boundaries(r"\+[1-9](?:[ .\-()]{0,2}\d){7,14}"),
        _pseudonymise_international_phone,
    ),
)
# Every PII value contains a digit or an @, and ends within _REACH characters of one.
_ANCHOR, _REACH = re.compile(r"[0-9@]"), 600


def pseudonymise(
    docs: DataFrame, key: str | bytes, text_column: str = "text"
) -> DataFrame:
    """Pseudonymise email local parts, IBANs, card numbers, SSNs, phone numbers, IP addresses and dates in each text.

    Adds or overwrites a ``pii`` column with each pseudonym's ``kind`` and its ``start`` and ``end`` as code point offsets
    in the new text. Values that fail validation and all other text are unchanged. A null text stays null and has no
    pseudonyms. Rows are processed independently, so duplicate rows and empty input need no special handling.
    """
    return _rewrite_documents(docs, text_column, key, step=1)


def depseudonymise(
    docs: DataFrame, key: str | bytes, text_column: str = "text"
) -> DataFrame:
    """Reverse ``pseudonymise``.

    Every value is restored, almost always with its original formatting. Month abbreviation is lost if the pseudonym
    falls in May, upper case is lost if an IPv6 pseudonym has no letters, and "Sept" is restored as "Sep".
    """
    return _rewrite_documents(docs, text_column, key, step=-1)


def _rewrite_documents(
    docs: DataFrame, text_column: str, key: str | bytes, step: int
) -> DataFrame:
    if not key:
        raise ValueError("the key must not be empty")
    cipher = _Cipher(key.encode() if isinstance(key, str) else key, step)

    def rewrite_batch(texts: pa.Array) -> list:
        rewritten, spans = zip(
            *(
                _rewrite_text(text, cipher)
                for text in texts.cast(pa.binary()).to_pylist()
            )
        )
        return [pa.array(rewritten, pa.binary()).view(pa.string()), spans]

    docs = docs.withColumn(text_column, F.col(text_column).cast("string"))
    pii_schema = "pii array<struct<kind: string, start: long, end: long>>"
    return with_computed_columns(
        docs, text_column, rewrite_batch, f"`{text_column}` string, {pii_schema}"
    )


def _rewrite_text(
    raw: bytes | None, cipher: _Cipher
) -> tuple[bytes | None, list[tuple[str, int, int]]]:
    text = (raw or b"").decode(errors="surrogateescape")
    parts, spans, cursor, length_delta = [], [], 0, 0
    for span_start, span_end in _find_candidate_spans(text):
        for start, end, kind, pseudonym in _find_replacements(
            text[span_start:span_end], cipher
        ):
            parts += [text[cursor : span_start + start], pseudonym]
            spans.append(
                (
                    kind,
                    span_start + start + length_delta,
                    span_start + start + length_delta + len(pseudonym),
                )
            )
            cursor = span_start + end
            length_delta = length_delta + len(pseudonym) - (end - start)
    return (
        ("".join(parts) + text[cursor:]).encode(errors="surrogateescape")
        if spans
        else raw
    ), spans


def _find_candidate_spans(text: str) -> list[list[int]]:
    """Return the spans that may contain PII, so that most prose can skip pattern matching."""
    spans = []
    for anchor in _ANCHOR.finditer(text):
        start = max(anchor.start() - _REACH, 0)
        end = anchor.end() + _REACH
        if spans and start <= spans[-1][1]:
            spans[-1][1] = end
        else:
            spans.append([start, end])
    return spans


def _find_replacements(text: str, cipher: _Cipher) -> list[tuple[int, int, str, str]]:
    """Return ``(start, end, kind, pseudonym)`` for each valid PII value, sorted by position."""
    replacements = []
    for kind, pattern, pseudonymise_match in _PII_FORMATS:
        masked_parts, cursor, search_start = [], 0, 0
        while match := pattern.search(text, search_start):
            search_start = match.start() + 1
            if (pseudonym := pseudonymise_match(match, cipher)) is not None:
                replacements.append((*match.span(), kind, pseudonym))
                masked_parts += [text[cursor : match.start()], "\0" * len(match[0])]
                cursor = search_start = match.end()
        text = "".join(masked_parts) + text[cursor:]
    return sorted(replacements)
