"""Regex-based detection of fixed-format PII. Matching runs in linear time on any input."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMERIC_RUN_RE = re.compile(r"[+0-9][ ().0-9-]{6,}")
_IP_RE = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A half-open code point range `[start, end)`. `kind` is an index into `PII_KINDS`."""

    start: int
    kind: int
    end: int


def find_pattern_spans(text: str, check_cards: bool = True) -> list[Span]:
    """Return the leftmost matches of each kind that pass validation, sorted by start, then kind.

    A match that fails validation is dropped, and its substrings are not retried.
    """
    spans = [
        Span(start, PII_KINDS.index("email"), end) for start, end in _find_emails(text)
    ]
    rules = {
        "ip": (_IP_RE, _is_valid_ipv4),
        "card": (
            _CARD_RE,
            lambda found: _is_valid_card(_extract_digits(found), check_cards),
        ),
        "phone": (_PHONE_RE, lambda found: 10 <= len(_extract_digits(found)) <= 15),
    }
    # Every valid number lies within one numeric run, so most of the text is scanned only once.
    for run in _NUMERIC_RUN_RE.finditer(text):
        for kind, (pattern, is_valid) in rules.items():
            matches = pattern.finditer(text, *run.span())
            spans += (
                Span(m.start(), PII_KINDS.index(kind), m.end())
                for m in matches
                if is_valid(m[0])
            )
    return sorted(spans)


def luhn_sum(digits: list[int]) -> int:
    return sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each email address.

    Scanning backwards from each domain avoids trying to match a local part at every character.
    """
    last_end = 0
    for domain in _EMAIL_DOMAIN_RE.finditer(text):
        min_start = max(last_end, text.rfind("@", last_end, domain.start()) + 1)
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            last_end = domain.end()
            yield start, last_end


def _extract_digits(found: str) -> list[int]:
    return [int(char) for char in found if char.isdigit()]


def _is_valid_ipv4(found: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_valid_card(digits: list[int], check_luhn: bool) -> bool:
    return 14 <= len(digits) <= 19 and not (check_luhn and luhn_sum(digits) % 10)
