"""Pure-Python reference cell parser, used to cross-check the values Spark reads."""

from __future__ import annotations

import re
from datetime import date, datetime, timezone

from tallydesk.schema import DATE, NUMBER, TEXT, TIME

_PATTERNS = {
    NUMBER: r"[+-]?\d+(\.\d+)?",
    DATE: r"\d{4}-\d{2}-\d{2}",
    TIME: r"\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):\d{2}:\d{2}(Z|[+-]\d{2}:[0-5]\d)?",
}


def parse_cell(cell: str | float | None, data_type: str) -> object:
    """Parse a text cell or JSON number, returning None if it is missing or malformed."""
    if cell in (None, "", "NA", "N/A", "NULL", "NaN"):
        return None
    if data_type == TEXT:
        return cell
    if not isinstance(cell, str):
        return float(cell)
    text = cell.strip(" ")
    if not re.fullmatch(_PATTERNS[data_type], text, re.ASCII):
        return None
    try:
        return {NUMBER: float, DATE: date.fromisoformat, TIME: _parse_timestamp}[
            data_type
        ](text)
    except ValueError:
        return None


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text.removesuffix("Z"))
    return (
        parsed.astimezone(timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )
