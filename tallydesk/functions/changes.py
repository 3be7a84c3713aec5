"""Column expressions for change records: the action, source file month and apply order."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallydesk.functions.cells import NULL_TOKENS
from tallydesk.functions.expressions import literal, to_sql_literals

# Valid actions, in the order they are applied within a file.
ACTIONS = ("delete", "update", "add")
IS_VALID_ACTION = f"action IN ({to_sql_literals(ACTIONS)})"
_ACTION_ORDER_SQL = f"array_position(array({to_sql_literals(ACTIONS)}), action)"

# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# String sort key that puts history rows in apply order: the snapshot, then by file and action.
# The NUL separator sorts lowest, so a file name precedes longer names that have it as a prefix.
APPLY_ORDER_KEY = f"coalesce(file_name || chr(0) || string({_ACTION_ORDER_SQL}), '')"

# Six digits between a file name's last underscore and its last extension.
_MONTH_CODE_PATTERN = "_([0-9]{6})[.][^._]*$"


def normalized_action() -> Column:
    """Return ``action`` trimmed and lowercased, or null if the value is missing."""
    return F.expr(f"""
        CASE
            WHEN {IS_VALID_ACTION} THEN action
            WHEN action NOT IN ({to_sql_literals(NULL_TOKENS)})
                THEN lower(btrim(action, {literal(WHITESPACE)}))
        END""")


def action_order() -> Column:
    """Return a valid ``action``'s apply order within a file: 1 (delete), 2 (update) or 3 (add)."""
    return F.expr(_ACTION_ORDER_SQL)


def month_code() -> Column:
    """Return the ``YYYYMM`` code in ``file_name``, or null. The code is not validated as a date."""
    return F.expr(f"nullif(regexp_extract(file_name, '{_MONTH_CODE_PATTERN}', 1), '')")


def has_month_code(codes: Collection[str]) -> Column:
    """Return whether `month_code` is one of ``codes``; never null.

    The substring filter comes first because it is pushed down, letting the scan skip other months.
    """
    contains_sql = " OR ".join(
        f"contains(file_name, {literal(f'_{code}.')})" for code in sorted(codes)
    )
    return F.expr(contains_sql) & month_code().isin(sorted(codes)).eqNullSafe(True)


def month_code_of(file_name: str) -> str | None:
    """Extract the `month_code` from a single file name, to filter files without opening them."""
    match = re.search(_MONTH_CODE_PATTERN, file_name)
    return match and match[1]


def parse_months(months: str | Iterable[str]) -> frozenset[str]:
    """Parse month codes from a list such as ``"202502, 202503"``, ignoring blank entries."""
    entries = months.split(",") if isinstance(months, str) else months
    return frozenset(map(str.strip, entries)) - {""}
