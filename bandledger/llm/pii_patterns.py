"""Regex-based detection and validation of structured PII.

Each kind yields its leftmost non-overlapping matches. A match that fails validation is dropped
without retrying a shorter one. All searches run in time linear in the text length.
"""

import re
import string
from collections.abc import Iterator

KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Prefilter: the IP, card and phone patterns can only match inside one of these runs.
_NUMERIC_RUN = re.compile(r"[0-9+][\x20().0-9+-]{6,}")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Return matches as (kind, start, end) in code points, in ``KINDS`` order and then by start."""
    spans = [("email", *span) for span in _find_emails(text)]
    numeric_runs = [run.span() for run in _NUMERIC_RUN.finditer(text)]
    rules = (
        ("ip", _IP, _is_ip_address),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for kind, pattern, is_valid in rules:
        matches = (
            match for run in numeric_runs for match in pattern.finditer(text, *run)
        )
        spans += [(kind, *match.span()) for match in matches if is_valid(match[0])]
    return spans


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by matching each domain and extending backwards over the local part.

    Searching forwards would take quadratic time on long words.
    """
    last_end = 0
    for domain in _DOMAIN.finditer(text):
        min_start = max(last_end, text.rfind("@", last_end, domain.start()) + 1)
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            last_end = domain.end()
            yield start, last_end


def _is_ip_address(match: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))


def _is_card(match: str) -> bool:
    digits = [int(character) for character in reversed(match) if character.isdigit()]
    luhn_doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 16 <= len(digits) <= 19 and (sum(digits[::2]) + luhn_doubled_sum) % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= sum(map(str.isdigit, match)) <= 15
