"""Regex detectors for fixed-format PII: email addresses, IPv4 addresses, card numbers and international phone numbers.

Each kind is matched independently, left to right and without overlaps. Matches that fail validation are dropped
without retrying a shorter match. Every detector runs in linear time on any input.
"""

import re
from collections.abc import Iterator
from string import ascii_letters, digits

_LOCAL_PART_CHARS = f"{ascii_letters}{digits}._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_STRIP_SEPARATORS = str.maketrans("", "", "+ ().-")

# Text without any of these characters cannot match any pattern.
PREFILTER_PATTERN = "[0-9@]"


def passes_luhn(number: str) -> bool:
    """Return whether a card number has a valid Luhn check digit."""
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (doubled + sum(map(int, number[::-2]))) % 10 == 0


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Find emails by scanning outwards from the @. Matching the local part first would be quadratic on long words."""
    min_start = 0
    for match in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : match.start()].rstrip(_LOCAL_PART_CHARS)
        )
        min_start = match.start()
        if start < match.start():
            min_start = match.end()
            yield start, match.end()


def _find_ips(text: str) -> Iterator[tuple[int, int]]:
    for match in _IP.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield match.span()


def _find_cards(text: str) -> Iterator[tuple[int, int]]:
    for match in _CARD.finditer(text):
        if 13 <= len(
            number := match[0].translate(_STRIP_SEPARATORS)
        ) <= 19 and passes_luhn(number):
            yield match.span()


def _find_phones(text: str) -> Iterator[tuple[int, int]]:
    return (
        match.span()
        for match in _PHONE.finditer(text)
        if 9 <= len(match[0].translate(_STRIP_SEPARATORS)) <= 15
    )


_DETECTORS = {
    "email": _find_emails,
    "ip": _find_ips,
    "card": _find_cards,
    "phone": _find_phones,
}
PATTERN_KINDS = tuple(_DETECTORS)


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Return (kind, start, stop) for every match, ordered by kind and then start. Offsets are in code points."""
    return [
        (kind, *span)
        for kind, detector in _DETECTORS.items()
        for span in detector(text)
    ]
