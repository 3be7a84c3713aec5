"""Regex patterns and validators for detecting direct personal identifiers (PII) in text."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallydesk.llm.batches import encode_texts

# (kind, start, exclusive end), with offsets in code points.
Span = tuple[str, int, int]


@dataclass(frozen=True)
class Detector:
    """Detects one kind of identifier as the leftmost non-overlapping matches that pass ``accept``.

    ``hint`` is an RE2 prefilter that must match every text containing the identifier; other texts
    are skipped. A ``fallback`` detector reports only spans not fully covered by earlier detectors.
    """

    kind: str
    pattern: str
    hint: str
    accept: Callable[[str], bool] = bool
    fallback: bool = False


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _is_ip_address(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_sum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(text: str) -> bool:
    return 10 <= len(_extract_digits(text)) <= 15


BASE_DETECTORS = (
    # The domain is optional so that a run without one is consumed once, not retried per character.
    Detector(
        "email",
        r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        hint="@",
        accept=lambda text: "@" in text,
    ),
    Detector(
        "ip", r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}", r"[0-9](\.[0-9]+){3}", _is_ip_address
    ),
    Detector(
        "card", r"[0-9](?:[\x20-]?[0-9])++", r"([0-9][\x20-]?){14}", _is_card_number
    ),
    Detector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", _is_phone_number),
)

# The base patterns miss numbers adjacent to another number. Fall back to common digit groupings.
DETECTORS = (
    *BASE_DETECTORS,
    Detector(
        "adjoining_card",
        r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])",
        r"([0-9][\x20-]?){14}",
        _is_card_number,
        fallback=True,
    ),
    Detector(
        "adjoining_phone",
        r"\+[0-9]{1,3}[\x20.-]?\(?[0-9]{2,4}\)?[\x20.-]?[0-9]{3,4}[\x20.-]?[0-9]{4}(?![0-9])",
        r"\+[0-9]",
        _is_phone_number,
        fallback=True,
    ),
)


def build_phrase_detector(kind: str, phrases: Iterable[str]) -> Detector:
    """Build a case-insensitive, whole-word detector for phrases such as names or conditions."""
    escaped = (re.sub(r"[!-/:-@\[-`{-~]", r"\\\g<0>", phrase) for phrase in phrases)
    alternation = "|".join(sorted(escaped, key=len, reverse=True))
    return Detector(kind, rf"(?i)(?<!\w)(?:{alternation})(?!\w)", f"(?i){alternation}")


def find_identifiers(
    texts: pa.Array, detectors: Sequence[Detector]
) -> dict[int, list[Span]]:
    """Map each matching row's index to its spans, sorted by start and then by detector order."""
    combined_hint = "|".join(f"(?:{detector.hint})" for detector in detectors)
    rows = np.flatnonzero(_matches_pattern(texts, combined_hint))
    candidates = texts.take(rows)
    hint_masks = [_matches_pattern(candidates, detector.hint) for detector in detectors]
    spans_by_row = {}
    for row, text, *hint_matches in zip(
        rows.tolist(), encode_texts(candidates), *hint_masks
    ):
        active_detectors = [
            detector for detector, hit in zip(detectors, hint_matches) if hit
        ]
        if spans := _spans(text.decode(errors="replace"), active_detectors):
            spans_by_row[row] = spans
    return spans_by_row


def _matches_pattern(texts: pa.Array, pattern: str) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, pattern)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


def _spans(text: str, detectors: Iterable[Detector]) -> list[Span]:
    spans, covered = [], np.zeros(len(text), bool)
    for detector in detectors:
        for match in re.finditer(detector.pattern, text):
            if detector.accept(match[0]):
                start, end = match.span()
                if not (detector.fallback and covered[start:end].all()):
                    spans.append((detector.kind, start, end))
                    covered[start:end] = True
    return sorted(spans, key=lambda span: span[1])
