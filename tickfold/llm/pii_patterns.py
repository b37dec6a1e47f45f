"""PII detection patterns: the base patterns, and the candidate patterns that labelers vote on."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """A half-open range [start, end) of a text, in code points."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def is_card(text: str) -> bool:
    """Return whether `text` has 14 to 19 digits that pass the Luhn check."""
    digits = extract_digits(text)[::-1]
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(digits))
    return (
        14 <= len(digits) <= 19
        and sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0
    )


def is_phone(text: str) -> bool:
    return 10 <= len(extract_digits(text)) <= 15


def is_ip(text: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_iban(text: str) -> bool:
    """Return whether `text` passes the IBAN mod-97 checksum."""
    compact = text.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def is_social_security_number(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


# The `ip` lookbehind does not affect matches. It keeps the search linear on long runs of digits.
_BASE_NUMERIC_PATTERNS = (
    ("ip", re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), is_ip),
    ("card", re.compile(r"[0-9](?:[ -]?[0-9])++"), is_card),
    ("phone", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), is_phone),
)
_REVERSED_LOCAL_PART_PATTERN = re.compile(r"[A-Za-z0-9._%+-]+")
_AT_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")


def find_base_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each base pattern that pass validation.

    Email addresses are matched outwards from the "@", which keeps the search linear on long words.
    """
    search_start = 0
    for domain in _AT_DOMAIN_PATTERN.finditer(text):
        local_part = _REVERSED_LOCAL_PART_PATTERN.match(
            text[search_start : domain.start()][::-1]
        )
        search_start = domain.end() if local_part else domain.start()
        if local_part:
            yield Span("email", domain.start() - local_part.end(), domain.end())
    for kind, pattern, is_valid in _BASE_NUMERIC_PATTERNS:
        matches = pattern.finditer(text)
        yield from (
            Span(kind, *match.span()) for match in matches if is_valid(match[0])
        )


class CandidateKind(NamedTuple):
    """A high-recall pattern for one kind of PII, and the signals its labelers use.

    `hint` is a cheap RE2 prefilter: a text that fails it cannot match `pattern`. If `pattern` has a
    capture group, that group is the span. `layout` matches the standard format, and `cues` lists
    context words that typically precede the span.
    """

    name: str
    hint: str
    pattern: str
    cues: str
    layout: str | None = None
    is_valid: Callable[[str], bool] | None = None


_CAPITAL = r"[A-ZÀ-ÖØ-Þ]"
_NAME = rf"{_CAPITAL}[a-zß-öø-ÿ]{{1,24}}"
_TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Sr", "Sra", "Mme")
_AFTER_TITLE = "|".join(rf"(?<=\b{title}\. )" for title in _TITLES)
_AT = r"(?: ?[\[(]at[\])] ?| at )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"

CANDIDATE_KINDS = (
    CandidateKind(
        "masked_email",
        # RE2's \w is ASCII-only, so the hint accepts any characters in the host.
        hint=r"[\[( ]dot[\]) ]|[\[(]at[\])]| at [^ .]+\.[a-z]{2}",
        pattern=rf"\b[\w.+-]{{1,64}}{_AT}[\w-]{{1,63}}(?:(?:\.|{_DOT})[a-z]{{2,24}}){{1,4}}\b",
        cues="email mail contact write reach",
        layout=r".*(?:[\[(]at[\])]|[\[( ]dot[\]) ]).*",
    ),
    CandidateKind(
        "card_number",
        hint=r"[0-9]{4}[ -]?[0-9]{4}",
        pattern=r"(?<![0-9])(?=([0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9]))",
        cues="card visa mastercard amex credit debit karte carte tarjeta",
        layout=r"[0-9]{15,16}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}",
        is_valid=is_card,
    ),
    CandidateKind(
        "phone_number",
        hint=r"[0-9]{3}[ .-][0-9]{4}",
        pattern=r"(?:\+[0-9]{1,3} )?(?:\([0-9]{2,4}\) ?|\b[0-9]{2,4}[ .-])"
        r"[0-9]{3,4}[ .-][0-9]{4}\b",
        cues="phone tel telephone call mobile cell fax telefon téléphone teléfono",
        layout=r"\+.*|\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}",
    ),
    CandidateKind(
        "national_id",
        hint=r"[0-9]-[0-9]{2}-[0-9]",
        pattern=r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        cues="ssn social security taxpayer",
        is_valid=is_social_security_number,
    ),
    CandidateKind(
        "iban",
        hint=r"[A-Z]{2}[0-9]{2}",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        cues="iban account transfer konto compte cuenta",
        is_valid=is_iban,
    ),
    CandidateKind(
        "birth_date",
        hint=r"[0-9][./-][0-9]{1,2}[./-][0-9]{2}",
        pattern=r"\b(?:[0-9]{4}-[01][0-9]-[0-3][0-9]|[0-3]?[0-9][./][0-3]?[0-9][./][0-9]{4})\b",
        cues="born birth birthday dob geboren né née nacido nacida",
    ),
    CandidateKind(
        "address",
        hint=rf"[0-9] {_NAME} {_CAPITAL}",
        pattern=rf"\b[0-9]{{1,5}}(?: {_NAME}){{2,4}}\b",
        cues="lives living resides address home ship deliver",
    ),
    CandidateKind(
        "name",
        hint=rf"{_CAPITAL}[a-zß-öø-ÿ]+ {_CAPITAL}[a-zß-öø-ÿ]|(?:{'|'.join(_TITLES)})\. ",
        pattern=rf"\b(?={_CAPITAL})(?=((?:{_NAME} |{_AFTER_TITLE}){_NAME})\b)",
        cues="mr mrs ms dr prof dear name named patient regards herr frau mme sr sra",
    ),
)

KINDS = (*BASE_KINDS, *(kind.name for kind in CANDIDATE_KINDS))
