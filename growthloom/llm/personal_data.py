"""Detect and redact personally identifiable information (PII).

Regular expressions find candidate spans, checksums and range checks validate them, and context words adjust
their confidence scores. PII types with a distinctive format are reported in any context. Types that resemble
ordinary numbers are reported only when supporting context words are present.
"""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column

from growthloom.llm.batches import map_slices, sanitize_text

MIN_SCORE = 0.5
CONTEXT_CHARS = 48
SUPPORT, DOUBT = 0.35, 0.2

# Context words that suggest a match is not PII.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "example sample dummy placeholder version build order invoice serial isbn".split()
)

_WORD_PATTERN = regex.compile(r"\p{L}+")
_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "score": pa.float64()}
)


class Span(NamedTuple):
    """A PII match with zero-based, end-exclusive code point offsets."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one PII type.

    ``pattern`` finds leftmost, non-overlapping candidates; those that fail ``confirm`` are dropped without a
    retry. Set ``may_overrun`` if the pattern can consume trailing words: it is then matched at every offset,
    and invalid candidates are retried with trailing words removed. ``clue`` is a simpler pattern used to
    prefilter texts, so every match must contain it.
    """

    kind: str
    pattern: str
    clue: str
    confirm: Callable[[str], bool]
    score: float
    supporting_words: str
    may_overrun: bool = False

    def spans(self, text: str) -> Iterator[Span]:
        """Yield the validated, scored spans in ``text``."""
        for match in regex.finditer(self.pattern, text, overlapped=self.may_overrun):
            if valid_match := self._confirmed_part(match[0]):
                start = match.start()
                end = match.start() + len(valid_match)
                context = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
                context_words = set(_WORD_PATTERN.findall(context.lower()))
                boost = (
                    SUPPORT
                    if context_words.intersection(self.supporting_words.split())
                    else 0.0
                )
                penalty = DOUBT if context_words & NEGATIVE_CONTEXT_WORDS else 0.0
                yield Span(
                    self.kind,
                    start,
                    end,
                    round(min(self.score + boost, 1.0) - penalty, 2),
                )

    def _confirmed_part(self, candidate: str) -> str:
        while candidate and not self.confirm(candidate):
            candidate = candidate.rpartition(" ")[0] if self.may_overrun else ""
        return candidate


def is_card_number(text: str) -> bool:
    """Return whether ``text`` has 12 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(text)
    products = (
        digit * weight for digit, weight in zip(reversed(digits), cycle((1, 2)))
    )
    return (
        12 <= len(digits) <= 19
        and sum(sum(divmod(product, 10)) for product in products) % 10 == 0
    )


def is_iban(text: str) -> bool:
    """Return whether an IBAN has a valid length and passes the mod-97 check."""
    compact = text.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def is_routing_number(text: str) -> bool:
    """Return whether a US bank routing number has a valid 3-7-1 checksum."""
    return (
        sum(
            digit * weight
            for digit, weight in zip(_extract_digits(text), cycle((3, 7, 1)))
        )
        % 10
        == 0
    )


def is_social_security_number(text: str) -> bool:
    """Return whether a US Social Security number falls within the issued ranges."""
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_ip_address(text: str) -> bool:
    """Return whether every octet is at most 255, ignoring leading zeros."""
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in text.split(".")
    )


def is_ipv6_address(text: str) -> bool:
    """Return whether ``text`` is an IPv6 address. A digit is required, to exclude words like ``add::face``."""
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return bool(_extract_digits(text))


def is_phone_number(text: str) -> bool:
    """Return whether ``text`` has 9 to 15 digits."""
    return 9 <= len(_extract_digits(text)) <= 15


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


_CARD_WORDS = "card credit debit visa mastercard amex karte kreditkarte carte tarjeta"
_IP_WORDS = "ip host server client address adresse dirección"
_PHONE_WORDS = "phone tel telephone mobile call fax telefon téléphone teléfono"

# The lookbehinds in the first two patterns don't affect matches; they keep the search linear on long runs.
RECOGNIZERS = (
    Recognizer(
        kind="email",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
        confirm=bool,
        score=0.9,
        supporting_words="mail email contact write courriel correo",
    ),
    Recognizer(
        kind="ip",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        clue=r"\.[0-9]+\.[0-9]",
        confirm=is_ip_address,
        score=0.7,
        supporting_words=_IP_WORDS,
    ),
    Recognizer(
        kind="card",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        clue=r"[0-9](?:[ -]?[0-9]){11}",
        confirm=is_card_number,
        score=0.8,
        supporting_words=_CARD_WORDS,
    ),
    Recognizer(
        kind="phone",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        clue=r"\+[0-9]",
        confirm=is_phone_number,
        score=0.75,
        supporting_words=_PHONE_WORDS,
    ),
    Recognizer(
        kind="iban",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        clue="[A-Z]{2}[0-9]{2}",
        confirm=is_iban,
        score=0.9,
        supporting_words="iban account bank konto compte cuenta",
        may_overrun=True,
    ),
    Recognizer(
        kind="ipv6",
        pattern=r"\b[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}\b){2,}+",
        clue=":[0-9A-Fa-f]{0,4}:",
        confirm=is_ipv6_address,
        score=0.7,
        supporting_words=_IP_WORDS,
    ),
)

# Lower-precision recognizers. Their matches are dropped if fully covered by spans from earlier recognizers.
FALLBACK_RECOGNIZERS = (
    Recognizer(
        kind="card_among_digits",
        pattern=r"\b[3-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{3,4}\b",
        clue=r"[0-9](?:[ -]?[0-9]){15}",
        confirm=is_card_number,
        score=0.7,
        supporting_words=_CARD_WORDS,
    ),
    Recognizer(
        kind="local_phone",
        pattern=r"(?:\([0-9]{3}\) ?|\b[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b|\b0[0-9](?:[ ./-]?[0-9]){7,11}\b",
        clue=r"[0-9](?:[ ./-]?[0-9]){6}",
        confirm=is_phone_number,
        score=0.3,
        supporting_words=_PHONE_WORDS,
    ),
    Recognizer(
        kind="ssn",
        pattern=r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        clue="-[0-9]{2}-",
        confirm=is_social_security_number,
        score=0.4,
        supporting_words="ssn social security taxpayer",
    ),
    Recognizer(
        kind="routing_number",
        pattern=r"\b[0-9]{9}\b",
        clue="[0-9]{9}",
        confirm=is_routing_number,
        score=0.25,
        supporting_words="routing aba bank wire",
    ),
)


def find_spans(text: Column | str, min_score: float = MIN_SCORE) -> Column:
    """Return all PII matches as an array of ``Span`` structs, sorted by start offset, then recognizer order.

    Null or empty text yields an empty array. Spans of different PII types may overlap.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_find_batch_spans(texts, min_score), pa.list_(_SPAN_TYPE))

    result_type = "array<struct<kind: string, start: int, end: int, score: double>>"
    return map_slices(sanitize_text(text), lambda: detect_batch, result_type)


def redact(text: Column | str, min_score: float = MIN_SCORE) -> Column:
    """Replace each PII match with a placeholder such as ``[EMAIL]``. Null text becomes an empty string.

    Overlapping matches are merged and use the placeholder of the first match.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        spans = _find_batch_spans(texts, min_score)
        redacted = [
            _redact_spans(texts[row].as_py(), row_spans)
            for row, row_spans in enumerate(spans)
            if row_spans
        ]
        return pc.replace_with_mask(
            texts, pa.array(map(bool, spans)), pa.array(redacted, texts.type)
        )

    return map_slices(sanitize_text(text), lambda: redact_batch, "string")


def _find_batch_spans(texts: pa.Array, min_score: float) -> list[list[Span]]:
    recognizers = RECOGNIZERS + FALLBACK_RECOGNIZERS
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    candidate_rows = np.flatnonzero(
        pc.match_substring_regex(texts, "|".join(r.clue for r in recognizers))
    )
    candidates = texts.take(candidate_rows)
    for recognizer in recognizers:
        for index in np.flatnonzero(
            pc.match_substring_regex(candidates, recognizer.clue)
        ):
            matches = [
                span
                for span in recognizer.spans(candidates[index].as_py())
                if span.score >= min_score
            ]
            row_spans = spans[candidate_rows[index]]
            row_spans += (
                _drop_covered_spans(matches, row_spans)
                if matches and recognizer in FALLBACK_RECOGNIZERS
                else matches
            )
    return [sorted(row_spans, key=lambda span: span.start) for row_spans in spans]


def _drop_covered_spans(
    spans: Sequence[Span], existing_spans: Sequence[Span]
) -> list[Span]:
    covered = np.zeros(spans[-1].end, bool)
    for span in existing_spans:
        covered[span.start : span.end] = True
    return [span for span in spans if not covered[span.start : span.end].all()]


def _redact_spans(text: str, spans: Sequence[Span]) -> str:
    parts, position = [], 0
    for span in spans:
        if span.start >= position:
            parts += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join(parts) + text[position:]
