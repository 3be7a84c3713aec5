"""Table definitions and column types for the contact-center star schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from tallydesk.functions.expressions import identifier

TEXT = "string"
NUMBER = "double"
COUNT = "bigint"
DATE = "date"
TIME = "timestamp"

# Placeholder for blank strings and orphaned foreign keys in the final tables.
UNKNOWN = "Unknown"

# Metadata columns that a change log has in addition to its table's columns.
CHANGE_COLUMNS = {"action": TEXT, "file_name": TEXT}


@dataclass(frozen=True, eq=False)
class Table:
    """Definition of a keyed table. Keys may be null or duplicated; uniqueness is not enforced."""

    name: str
    key: str
    columns: Mapping[str, str]

    @property
    def log_columns(self) -> dict[str, str]:
        """The columns of this table's change log."""
        return {**self.columns, **CHANGE_COLUMNS}

    def columns_of(self, data_type: str) -> list[str]:
        """Return the names of the columns declared as ``data_type``."""
        return [
            name
            for name, declared_type in self.columns.items()
            if declared_type == data_type
        ]


AGENTS = Table(
    "agents",
    key="agent_id",
    columns={
        "agent_id": TEXT,
        "full_name": TEXT,
        "contact_center_id": TEXT,
        "hire_date": DATE,
        "category_id": TEXT,
    },
)

CENTERS = Table(
    "contact_centers",
    key="contact_center_id",
    columns={"contact_center_id": TEXT, "contact_center_name": TEXT, "location": TEXT},
)

CATEGORIES = Table(
    "service_categories",
    key="category_id",
    columns={"category_id": TEXT, "category_name": TEXT, "department": TEXT},
)

INTERACTIONS = Table(
    "interactions",
    key="interaction_id",
    columns={
        "interaction_id": TEXT,
        "timestamp": TIME,
        "channel": TEXT,
        "category_id": TEXT,
        "agent_id": TEXT,
        "contact_center_id": TEXT,
        "interaction_start": TIME,
        "agent_resolution_timestamp": TIME,
        "interaction_end": TIME,
        "call_duration_minutes": NUMBER,
        "satisfaction_rating": NUMBER,
    },
)

# Switchboard log of each contact's customer and queue wait time. This table has no change log.
CONTACT_LOG = Table(
    "contact_log",
    key="contact_id",
    columns={
        "contact_id": COUNT,
        "interaction_id": TEXT,
        "customer_id": COUNT,
        "contact_center_id": TEXT,
        "queued_at": TIME,
        "left_queue_at": TIME,
        "outcome": TEXT,
    },
)

# Interactions reference each dimension through a foreign key named after the dimension's key.
DIMENSIONS = (AGENTS, CENTERS, CATEGORIES)
TABLES = (*DIMENSIONS, INTERACTIONS)

REPORT_KEYS = ("month", "contact_center_name", "department")
REPORT_COLUMNS = {
    **dict.fromkeys(REPORT_KEYS, TEXT),
    "total_interactions": COUNT,
    "total_calls": COUNT,
    "total_call_duration": NUMBER,
}


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise `MissingColumnError`, naming ``source``, if any required column is missing."""
    missing = sorted(set(required) - set(columns))
    if missing:
        raise MissingColumnError(f"{source} has no column {', '.join(missing)}")


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(
        f"{identifier(name)} {data_type}" for name, data_type in columns.items()
    )


def to_string_ddl(names: Iterable[str]) -> str:
    """Build a DDL schema string with every column typed as string, matching the raw data."""
    return to_ddl(dict.fromkeys(names, TEXT))
