"""Extract rule-based PII matches and candidate identifiers from a single text."""

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from string import ascii_letters, digits
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

MAILBOX_CHARACTERS = ascii_letters + digits + "._%+-"
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]+){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Candidate identifiers are email-like addresses, possibly obfuscated, or codes containing digits.
OBFUSCATED_AT_PATTERN = r"[(\[](?:at|AT)[)\]]"
ADDRESS_PATTERN = re.compile(
    rf"(?<![\w.+-])[\w.+-]++(?:@| ?{OBFUSCATED_AT_PATTERN} ?)[\w-]+(?:(?:\.| ?[(\[](?:dot|DOT)[)\]] ?)[\w-]+)*+"
)
CODE_PATTERN = re.compile(r"[0-9]\w*+(?:[.:/-]{1,2}\w++|\)? \(?[0-9]\w*+)*+")
CODE_PREFIX_PATTERN = re.compile(r"[(+]?(?:\w+[-_]?)?\Z")
MIN_CODE_LENGTH = 6
MIN_CODE_DIGITS = 3
# Prefilter: a text that does not match this pattern cannot contain a mention.
MENTION_HINT_PATTERN = f"[0-9@]|{OBFUSCATED_AT_PATTERN}"

CONTEXT_CHARS = 48
CONTEXT_WORD_PATTERN = re.compile(r"[^\W\d_]+")


class Mention(NamedTuple):
    """A text span [start, end) in code points, with its PII kind if known."""

    kind: str | None
    start: int
    end: int


def find_mentions(text: str) -> list[Mention]:
    """Return the rule matches plus any candidate identifiers that overlap no other mention."""
    mentions = list(find_rule_matches(text))
    if "@" in text or re.search(OBFUSCATED_AT_PATTERN, text):
        mentions += _exclude_overlapping(
            mentions, (match.span() for match in ADDRESS_PATTERN.finditer(text))
        )
    return mentions + _exclude_overlapping(mentions, _find_code_spans(text))


def find_rule_matches(text: str) -> Iterator[Mention]:
    """Yield the leftmost non-overlapping matches of each kind, skipping invalid ones."""
    cursor = 0
    for domain in EMAIL_DOMAIN_PATTERN.finditer(text):
        # Scanning backwards from the @ takes linear time, unlike a regex for the local part.
        start = cursor + len(text[cursor : domain.start()].rstrip(MAILBOX_CHARACTERS))
        cursor = domain.start()
        if start < domain.start():
            cursor = domain.end()
            yield Mention("email", start, domain.end())
    rules = [
        ("ip", IP_PATTERN, _is_ip),
        ("card", CARD_PATTERN, _is_card),
        ("phone", PHONE_PATTERN, _is_phone),
    ]
    for kind, pattern, is_valid in rules:
        yield from (
            Mention(kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
        )


def extract_context_patterns(text: str, mention: Mention) -> list[str]:
    """Return the lexical patterns around a mention, such as "mail me <address>"."""
    value = text[mention.start : mention.end]
    placeholder = (
        "<address>"
        if "@" in value or re.search(OBFUSCATED_AT_PATTERN, value)
        else "<code>"
    )
    before = CONTEXT_WORD_PATTERN.findall(
        text[max(0, mention.start - CONTEXT_CHARS) : mention.start]
    )
    after = CONTEXT_WORD_PATTERN.findall(
        text[mention.end : mention.end + CONTEXT_CHARS]
    )
    return [
        " ".join(
            [*before[len(before) - n_before :], placeholder, *after[:n_after]]
        ).lower()
        for n_before, n_after in [(1, 0), (2, 0), (1, 1), (0, 2)]
        if n_before <= len(before) and n_after <= len(after)
    ]


def _find_code_spans(text: str) -> Iterator[tuple[int, int]]:
    cursor = 0
    for match in CODE_PATTERN.finditer(text):
        if len(_extract_digits(match[0])) >= MIN_CODE_DIGITS:
            min_start = max(cursor, match.start() - CONTEXT_CHARS)
            start = CODE_PREFIX_PATTERN.search(text, min_start, match.start()).start()
            if match.end() - start >= MIN_CODE_LENGTH:
                yield start, match.end()
        cursor = match.end()


def _exclude_overlapping(
    existing: list[Mention], spans: Iterator[tuple[int, int]]
) -> list[Mention]:
    intervals = sorted((mention.start, mention.end) for mention in existing)
    starts = [start for start, _ in intervals]
    max_ends = list(accumulate((end for _, end in intervals), max, initial=0))
    disjoint = (
        (start, end)
        for start, end in spans
        if max_ends[bisect_left(starts, end)] <= start
    )
    return [Mention(None, *span) for span in disjoint]


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    """Return whether the value has 13 to 19 digits and passes the Luhn check."""
    number = _extract_digits(value)
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(number)))
    return 13 <= len(number) <= 19 and sum(n // 10 + n % 10 for n in weighted) % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15
